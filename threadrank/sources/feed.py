"""The multiplexed wire feed: routing by topic and parsing lines into typed tables.

A feed row is ``batch_no, seq, topic, value``. Only the topics ``posts``,
``comments``, ``likes`` and ``friendships`` (exactly, case and spaces
included) are routed; other rows are ignored. A line has its carriage returns
and newlines stripped from both ends and is split on ``|``:

* posts: ``ts|post_id|user_id|content|user_name``
* comments: ``ts|comment_id|user_id|content|user_name|parent_comment_id|parent_post_id``
* likes: ``ts|user_id|comment_id``
* friendships: ``ts|user_id_1|user_id_2``

Extra fields are ignored. The first 23 characters of ``ts`` must read
``yyyy-MM-ddTHH:mm:ss.SSS`` (taken as UTC; any offset is dropped). Id fields
must be base-10 BIGINTs; a parent that is empty or ``-1`` is absent. A line
failing a check is quarantined with the first failed check as its reason.
Text fields are kept exactly, with no quoting rules.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadrank.functions.columns import (
    field,
    parent_is_valid,
    parse_event_time,
    parse_id,
    parse_parent,
    split_fields,
    strip_line_ends,
)
from threadrank.sources.tables import TOPICS, deliveries

# Per topic: number of fields, and for each output column how it is read from
# the split line: ("time", i), ("id", i), ("parent", i) or ("text", i).
LAYOUTS: dict[str, tuple[int, list[tuple[str, str, int]]]] = {
    "posts": (
        5,
        [("ts", "time", 0), ("post_id", "id", 1), ("user_id", "id", 2), ("content", "text", 3), ("user_name", "text", 4)],
    ),
    "comments": (
        7,
        [
            ("ts", "time", 0),
            ("comment_id", "id", 1),
            ("user_id", "id", 2),
            ("content", "text", 3),
            ("user_name", "text", 4),
            ("parent_comment_id", "parent", 5),
            ("parent_post_id", "parent", 6),
        ],
    ),
    "likes": (3, [("ts", "time", 0), ("user_id", "id", 1), ("comment_id", "id", 2)]),
    "friendships": (3, [("ts", "time", 0), ("user_id_1", "id", 1), ("user_id_2", "id", 2)]),
}

REJECT_REASONS = ("short line", "bad time", "bad id")


def wire_lines(spark, path: str, topic: str, streaming: bool = True) -> DataFrame:
    """Raw wire lines of one topic from text files (one event per line), with the place of each.

    Text files carry no arrival numbers, so ``seq`` and ``batch_no`` are null. The
    columns ``file_time``, ``file`` and ``block`` say where a line comes from; with
    them :func:`threadrank.streaming.text_lines.number_lines` gives the lines their
    numbers, which routing and landing need.
    """
    reader = spark.readStream if streaming else spark.read
    return reader.text(path).select(
        F.lit(None).cast("bigint").alias("batch_no"),
        F.lit(None).cast("bigint").alias("seq"),
        F.lit(topic).alias("topic"),
        F.col("value"),
        F.col("_metadata.file_modification_time").alias("file_time"),
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
    )


def route(feed: DataFrame) -> DataFrame:
    """Feed rows on the four topics, one row per ``seq``; other topics are ignored."""
    return deliveries(feed.where(F.col("topic").isin(*TOPICS))).select("batch_no", "seq", "topic", "value")


def _reader(kind: str, parts: Column, i: int) -> Column:
    raw = field(parts, i)
    if kind == "time":
        return parse_event_time(raw)
    if kind == "id":
        return parse_id(raw)
    if kind == "parent":
        return parse_parent(raw)
    return raw


def _valid(kind: str, parts: Column, i: int) -> Column | None:
    raw = field(parts, i)
    if kind == "id":
        return parse_id(raw).isNotNull()
    if kind == "parent":
        return parent_is_valid(raw)
    return None


def _checks(topic: str, parts: Column) -> Column:
    """The reason a line of ``topic`` is rejected, or null when it is accepted."""
    width, columns = LAYOUTS[topic]
    id_checks = [c for c in (_valid(kind, parts, i) for _, kind, i in columns) if c is not None]
    ids_ok = id_checks[0]
    for check in id_checks[1:]:
        ids_ok = ids_ok & check
    return (
        F.when(F.size(parts) < width, F.lit("short line"))
        .when(parse_event_time(field(parts, 0)).isNull(), F.lit("bad time"))
        .when(~ids_ok, F.lit("bad id"))
    )


def parse_lines(lines: DataFrame) -> DataFrame:
    """Routed lines with ``parts`` (the split line) and ``reason`` (null when accepted)."""
    parts = split_fields(strip_line_ends("value"))
    reason = F.lit(None).cast("string")
    for topic in TOPICS:
        reason = F.when(F.col("topic") == topic, _checks(topic, F.col("parts"))).otherwise(reason)
    return lines.withColumn("parts", parts).withColumn("reason", reason)


def typed(parsed: DataFrame, topic: str) -> DataFrame:
    """Accepted lines of ``topic`` as a typed table: ``seq, batch_no`` and the wire fields."""
    _, columns = LAYOUTS[topic]
    rows = parsed.where((F.col("topic") == topic) & F.col("reason").isNull())
    return rows.select(
        "seq", "batch_no", *[_reader(kind, F.col("parts"), i).alias(name) for name, kind, i in columns]
    )


def typed_schema(topic: str) -> str:
    """The columns of :func:`typed`."""
    types = {"time": "timestamp", "text": "string"}
    return ", ".join(["seq bigint", "batch_no bigint", *[f"{name} {types.get(kind, 'bigint')}" for name, kind, _ in LAYOUTS[topic][1]]])


def rejects(parsed: DataFrame) -> DataFrame:
    """Quarantined lines: ``seq, batch_no, topic, value, reason``."""
    return parsed.where(F.col("reason").isNotNull()).select("seq", "batch_no", "topic", "value", "reason")


def line_status(feed: DataFrame) -> DataFrame:
    """Status of every distinct feed row: ``seq, batch_no, topic, status``."""
    rows = deliveries(feed)
    parsed = parse_lines(rows)
    status = (
        F.when(~F.col("topic").isin(*TOPICS), F.lit("ignored"))
        .when(F.col("reason").isNull(), F.lit("accepted"))
        .otherwise(F.lit("rejected"))
    )
    return parsed.select("seq", "batch_no", "topic", status.alias("status"))
