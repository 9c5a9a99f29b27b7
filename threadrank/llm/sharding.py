"""Shard a corpus along a Hilbert curve over several metadata columns.

Each column is cut into ranges, numbers at quantiles so that ranges are equally full,
and other values by their rank among the distinct ones, so that a few sources or
languages get a range each. This places a row in a cell of a grid. Rows are sorted by the cells' order on a Hilbert curve
and the sorted run is cut into shards. Neighbours on the curve are neighbours in
every dimension, so each shard covers a small range of each column and a filter
on any of them skips most files.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, NumericType

from threadrank.llm.words import as_row, read_table, whole_text
from threadrank.operators.numbering import numbered

SHARDS = 40
BITS = 4


def hilbert_index(cell: Sequence[int], bits: int) -> int:
    """Position of a grid cell on the Hilbert curve with ``bits`` bits per dimension.

    Level by level from the coarsest, the corner of the current cube that holds
    the cell gives one digit: its rank in Gray code order. The cube inside is
    turned so that its curve enters and leaves where the outer one asks.
    """
    dims, index, entry, axis = len(cell), 0, 0, 0
    full = (1 << dims) - 1

    def turned(x: int, by: int) -> int:
        by %= dims
        return ((x >> by) | (x << (dims - by))) & full

    for level in reversed(range(bits)):
        corner = sum(((x >> level) & 1) << d for d, x in enumerate(cell))
        gray = turned(corner ^ entry, axis + 1)
        rank = reduce(lambda r, s: r ^ (gray >> s), range(1, dims), gray)
        index = index << dims | rank
        start = 0 if rank == 0 else 2 * ((rank - 1) // 2)
        start ^= start >> 1
        ones = rank if rank % 2 else max(rank - 1, 0)
        trailing = (~ones & (ones + 1)).bit_length() - 1
        entry ^= turned(start, dims - (axis + 1) % dims)
        axis = (axis + trailing + 1) % dims if rank else (axis + 1) % dims
    return index


def _range_starts(docs: DataFrame, column: str, ranges: int) -> list:
    """The first value of every range, where the distinct values of a column are cut into equal runs."""
    values = docs.select(F.col(column).alias("value")).where("value IS NOT NULL").distinct()
    ranked = numbered(values, "value", number="rank", total="total")
    starts = ranked.groupBy(F.expr(f"rank * {ranges} div total")).agg(F.min("value")).collect()  # one row per range
    return sorted(r[1] for r in starts)


def curve_position(docs: DataFrame, dimensions: Sequence[str], bits: int = BITS) -> Column:
    """Hilbert position of a row over the named columns of ``docs``; nulls sort below all values."""
    numbers = [f.name for f in docs.schema if f.name in dimensions and isinstance(f.dataType, (NumericType, BooleanType))]
    steps = F.array(*[F.lit(i / 2**bits) for i in range(1, 2**bits)])
    found = docs.agg(*[F.percentile_approx(F.col(c).cast("double"), steps, F.lit(1_000)).alias(c) for c in numbers]).first() if numbers else None

    def above(column: str) -> list[Column]:
        if column in numbers:
            return [F.col(column).cast("double") > F.lit(x) for x in sorted(set(found[column] or []))]
        return [F.col(column) >= F.lit(x) for x in _range_starts(docs, column, 2**bits - 1)]  # nulls lie below the first

    ranges = [F.coalesce(reduce(lambda a, b: a + b, [x.cast("int") for x in above(c)], F.lit(0)), F.lit(0)) for c in dimensions]
    cell = reduce(lambda a, b: a * 2**bits + b, ranges)
    size, dims = 2**bits, len(dimensions)
    order = [hilbert_index([(i // size ** (dims - 1 - d)) % size for d in range(dims)], bits) for i in range(size**dims)]
    return F.get(F.lit(order), cell)


def _placed(docs: DataFrame, dimensions: Sequence[str], shards: int, id_col: str, text: str, bits: int, *carried: Column) -> DataFrame:
    """``_id, size, text_crc32, shard, slot`` of every row, and the columns ``carried`` along."""
    body = whole_text(F.col(text))
    keyed = docs.select(
        F.col(id_col).alias("_id"),
        (F.octet_length(body) + 16).cast("long").alias("size"),
        F.crc32(F.encode(body, "UTF-8")).alias("text_crc32"),
        curve_position(docs, dimensions, bits).alias("_curve"),
        *carried,
    )
    ranked = numbered(keyed, "_curve", "text_crc32", "_id", number="rank", total="total")
    first = F.expr(f"(shard * total + {shards - 1}) div {shards}")
    return ranked.withColumn("shard", F.expr(f"(rank * {shards}) div total").cast("int")).withColumn("slot", (F.col("rank") - first).cast("long"))


def assign_shards(
    docs: DataFrame,
    dimensions: Sequence[str],
    shards: int = SHARDS,
    id_col: str = "doc_id",
    text: str = "text",
    bits: int = BITS,
) -> DataFrame:
    """Shard and slot of every row, shards holding equal numbers of rows (to within one).

    Returns ``id_col, size, text_crc32, shard, slot``. Slots count from 0 without
    gaps in curve order; equal texts in one cell lie together. Null texts count
    as empty. Only these few columns are sorted; texts stay where they are.
    """
    placed = _placed(docs, dimensions, shards, id_col, text, bits)
    return placed.select(F.col("_id").alias(id_col), "size", "text_crc32", "shard", "slot")


def write_shards(docs: DataFrame, path: str, dimensions: Sequence[str], shards: int = SHARDS, id_col: str = "doc_id", text: str = "text") -> None:
    """Write ``docs`` to a new folder, one subfolder ``shard=N`` per shard, rows in curve order.

    Every row is written once, also where ids are null or repeated. The shard
    takes the place of a column of that name.
    """
    placed = _placed(docs, dimensions, shards, id_col, text, BITS, as_row(docs).alias("_doc"))
    ordered = placed.repartition(shards, "shard").sortWithinPartitions("shard", "slot")
    own = [F.col("_doc")[c].alias(c) for c in docs.columns if c != "shard"]
    ordered.select(*own, "shard").write.mode("errorifexists").partitionBy("shard").parquet(path)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard of every document, for files that filters on language, source or id can skip."""
    placed = assign_shards(read_table(spark, data_dir, "documents"), ("lang", "source", "doc_id"))
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
