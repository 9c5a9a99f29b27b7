"""Exact deduplication of documents by sorting their content.

Texts are compared after lower-casing A to Z. Sampled splitters cut the range of
all texts into partitions, each partition is sorted externally, and equal texts
then lie next to each other, where every text is compared in full with its
neighbours.

A text that many documents share would fill one partition. Such texts show in a
count of text hashes; each takes over a fixed share of all rows, so there are
few, and their rows are cut into slices that sort on their own. What the slices
find is merged afterwards, one row per slice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from threadrank.llm.words import as_row, ascii_lower, read_table, whole_text
from threadrank.session import cut

HOT_SHARE = 0.001
PLACE = ("_start", "_hash", "_slice")


def _placed(docs: DataFrame, text: str) -> DataFrame:
    """Each row of ``docs`` as ``_row``, with the keys that place it in the content order.

    ``_slice`` is null but for texts of over ``HOT_SHARE`` of all rows, of which
    there are at most ``1 / HOT_SHARE``: that bounds the broadcast table.
    """
    folded = F.lower(whole_text(F.col("_row")[text]))  # equal for all texts that count as equal
    spread = F.xxhash64(*[F.col(f"`{c}`") for c, kind in docs.dtypes if c != text and "map<" not in kind and kind != "variant"])
    keyed = docs.select(as_row(docs).alias("_row"), spread.alias("_spread")).withColumns(
        {"_start": F.substr(folded, F.lit(1), F.lit(12)), "_hash": F.xxhash64(folded)}
    )
    slice_rows = max(1.0, docs.count() * HOT_SHARE)
    hot = (
        keyed.groupBy("_hash")
        .agg(F.count("*").alias("_n"))
        .where(F.col("_n") > slice_rows)
        .select("_hash", F.ceil(F.col("_n") / slice_rows).alias("_slices"))
    )
    return keyed.join(F.broadcast(hot), "_hash", "left").select(
        "_row", *PLACE[:2], F.pmod("_spread", "_slices").alias(PLACE[2])
    )


def _neighbours(placed: DataFrame, id_col: str, text: str) -> DataFrame:
    """Sort by content and compare neighbours.

    ``_opens`` and ``_closes`` mark the ends of a run of equal texts, ``_run``
    numbers the runs of one place.
    """
    order = Window.partitionBy(*PLACE).orderBy("_norm", F.col("_id").asc_nulls_first())

    def same(beside: Column) -> Column:
        return F.coalesce(beside == F.col("_norm"), F.lit(False))

    return (
        placed.repartitionByRange(*PLACE)
        .withColumns({"_norm": ascii_lower(F.col("_row")[text]), "_id": F.col("_row")[id_col]})
        .withColumns({"_opens": ~same(F.lag("_norm").over(order)), "_closes": ~same(F.lead("_norm").over(order))})
        .withColumn("_run", F.sum(F.col("_opens").cast("int")).over(order.rowsBetween(Window.unboundedPreceding, 0)))
    )


def drop_exact_copies(docs: DataFrame, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """One document per text, the one with the largest id, with the columns of ``docs``.

    Null texts count as empty. Of rows that tie on the id too, one stays.
    """
    placed = _placed(docs, text)
    common = _neighbours(placed.where(F.col("_slice").isNull()), id_col, text).where("_closes")
    hot = _neighbours(placed.where(F.col("_slice").isNotNull()), id_col, text).where("_closes")
    between = Window.partitionBy("_hash", "_norm").orderBy(F.col("_id").desc_nulls_last(), "_slice")
    hot = hot.withColumn("_rank", F.row_number().over(between)).where("_rank = 1")
    return common.select("_row").unionByName(hot.select("_row")).select("_row.*")


def exact_groups(docs: DataFrame, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """Every document with the copy that stays for its text.

    Returns ``id_col, keep_id, group_size, kept, text_sha256``, one row per input
    row. ``keep_id`` is the largest id among equal texts; null texts count as
    empty. The hash is that of the normalised text.
    """
    rows = cut(
        _neighbours(_placed(docs.select(id_col, text), text), id_col, text).select(
            "_id", "_hash", "_slice", "_run", F.unhex(F.sha2("_norm", 256)).alias("_sha"),
            F.when(F.col("_slice").isNotNull() & F.col("_closes"), F.col("_norm")).alias("_norm"),
        ),
        "content-runs",
    )
    group = Window.partitionBy("_hash", "_run")
    common = rows.where("_slice is null").withColumns(
        {"keep_id": F.max("_id").over(group), "group_size": F.count("*").over(group)}
    )
    hot, run = rows.where("_slice is not null"), ["_hash", "_slice", "_run"]
    runs = hot.groupBy(*run).agg(F.count("*").alias("_n"), F.max("_id").alias("_max"), F.max("_norm").alias("_norm"))
    merged = Window.partitionBy("_hash", "_norm")
    runs = runs.select(*run, F.max("_max").over(merged).alias("keep_id"), F.sum("_n").over(merged).alias("group_size"))
    return common.select(*_report(id_col)).unionByName(hot.join(runs, run).select(*_report(id_col)))


def _report(id_col: str) -> list[Column]:
    return [
        F.col("_id").alias(id_col),
        F.col("keep_id"),
        F.col("group_size").cast("long").alias("group_size"),
        F.col("_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("_sha")).alias("text_sha256"),
    ]


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents are exact copies, and which copy stays."""
    return exact_groups(read_table(spark, data_dir, "documents"))
