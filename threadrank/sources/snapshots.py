"""Thread snapshot messages: assembling, parsing, unnesting and scoring relative to ``as_of``.

A message is ``as_of>>post line>>comment line>>...`` with the elements in the
wire layouts of the feed. Trailing carriage returns and newlines are removed.
``as_of`` and every element's time (its first ``|`` field) must carry 1 to 6
fraction digits and the suffix ``+0000``; the post id (field 2 of the first
element) must be an integer. Any failure rejects the whole message.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadrank.functions.columns import (
    INITIAL_SCORE,
    SNAPSHOT_SEP,
    age_days,
    field,
    parse_id,
    parse_snapshot_time,
    split_fields,
    strip_trailing_line_ends,
)
from threadrank.sources.tables import deliveries


def _wire_time(time: Column) -> Column:
    """A time as in the feed, with three fraction digits, or six where three would lose some."""
    text = F.date_format(time, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
    return F.concat(F.regexp_replace(text, "000$", ""), F.lit("+0000"))


def _line(*fields: str) -> Column:
    """An element's wire line. Null fields are empty; in texts, separators and line ends become spaces."""
    texts = {"content", "user_name"}
    values = [F.translate(f, "|>\r\n", "    ") if f in texts else _wire_time(F.col(f)) if f == "ts" else F.col(f).cast("string") for f in fields]
    return F.concat_ws("|", *[F.coalesce(v, F.lit("")) for v in values])


def assemble(posts: DataFrame, comments: DataFrame, roots: DataFrame, live: DataFrame, as_of: Column) -> DataFrame:
    """One message per thread in ``live`` (``post_id``), all its elements by arrival.

    ``roots`` gives the thread of every accepted comment delivery. Columns: seq (that
    of the thread's last element), post_id, as_of, n_elements, value. A message holds
    its whole thread, so the largest thread sets the memory that a task needs.
    """
    post_lines = posts.select("seq", "post_id", _line("ts", "post_id", "user_id", "content", "user_name").alias("line"))
    line = _line("ts", "comment_id", "user_id", "content", "user_name", "parent_comment_id", "parent_post_id")
    wanted = roots.join(live, "post_id", "left_semi").select("seq", "post_id")
    comment_lines = comments.select("seq", line.alias("line")).join(wanted, "seq")
    lines = post_lines.join(live, "post_id", "left_semi").unionByName(comment_lines)
    by_arrival = F.array_sort(F.collect_list(F.struct("seq", "line")))
    threads = lines.groupBy("post_id").agg(F.max("seq").alias("seq"), by_arrival.alias("lines"))
    message = F.concat_ws(SNAPSHOT_SEP, _wire_time(as_of), F.col("lines.line"))
    return threads.select("seq", "post_id", as_of.alias("as_of"), F.size("lines").cast("bigint").alias("n_elements"), message.alias("value"))


def parse_messages(snapshots: DataFrame) -> DataFrame:
    """Distinct messages with ``as_of``, ``post_id``, ``elements`` and ``ok``."""
    parts = F.split(strip_trailing_line_ends("value"), SNAPSHOT_SEP, -1)
    rows = deliveries(snapshots).withColumn("parts", parts)
    elements = F.slice(F.col("parts"), 2, F.greatest(F.size("parts") - 1, F.lit(0)))
    rows = rows.select(
        "seq",
        "batch_no",
        "value",
        parse_snapshot_time(field(F.col("parts"), 0)).alias("as_of"),
        elements.alias("elements"),
    )
    first = F.get(F.col("elements"), F.lit(0))
    post_id = parse_id(field(split_fields(first), 1))
    times_ok = F.forall("elements", lambda x: parse_snapshot_time(F.get(split_fields(x), F.lit(0))).isNotNull())
    ok = (F.size("elements") >= 1) & F.col("as_of").isNotNull() & post_id.isNotNull() & times_ok
    return rows.withColumn("post_id", post_id).withColumn("ok", F.coalesce(ok, F.lit(False)))


def accepted(parsed: DataFrame) -> DataFrame:
    """Accepted messages: ``seq, batch_no, as_of, post_id, elements``."""
    return parsed.where(F.col("ok")).select("seq", "batch_no", "as_of", "post_id", "elements")


def rejected(parsed: DataFrame) -> DataFrame:
    """Rejected messages as given: ``seq, batch_no, value``."""
    return parsed.where(~F.col("ok")).select("seq", "batch_no", "value")


def elements(messages: DataFrame) -> DataFrame:
    """One row per element of an accepted message, the post line at ``pos`` 0."""
    return messages.select(
        "seq", "batch_no", "post_id", "as_of", F.posexplode("elements").alias("pos", "line")
    ).select(
        "seq",
        "batch_no",
        F.col("pos").cast("bigint").alias("pos"),
        "post_id",
        "as_of",
        parse_snapshot_time(F.get(split_fields("line"), F.lit(0))).alias("ts"),
    )


def scores(messages: DataFrame) -> DataFrame:
    """Per batch and post, the summed ``10 - age`` of all snapshot elements (no cut-off)."""
    e = elements(messages)
    return e.groupBy("batch_no", "post_id").agg(
        F.sum(F.lit(INITIAL_SCORE) - age_days("as_of", "ts")).cast("bigint").alias("score")
    )


def score_messages(batches: DataFrame, batch_scores: DataFrame) -> DataFrame:
    """One text message per batch: ``post_id,score`` pairs by post id joined by ``>>``, or ``None``."""
    text = batch_scores.groupBy("batch_no").agg(
        F.array_join(
            F.transform(
                F.array_sort(F.collect_list(F.struct("post_id", "score"))),
                lambda s: F.concat_ws(",", s["post_id"].cast("string"), s["score"].cast("string")),
            ),
            SNAPSHOT_SEP,
        ).alias("message")
    )
    return batches.select("batch_no").distinct().join(text, "batch_no", "left").select(
        "batch_no", F.coalesce("message", F.lit("None")).alias("message")
    )
