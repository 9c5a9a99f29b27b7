"""Small hand-built feeds for the tests, with answers worked out by hand.

All rows are made up for the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from threadrank.sources import feed

FEED_SCHEMA = "batch_no bigint, seq bigint, topic string, value string"

# A small feed: (batch_no, seq, topic, value).
SMALL_FEED = [
    (1, 1, "posts", "2010-03-01T10:00:00.000+0000|1|101|first|Ana"),
    (1, 2, "posts", "2010-03-01T12:00:00.000+0000|2|102|second|Bia"),
    (1, 3, "comments", "2010-03-02T09:59:59.999+0000|11|103|direct|Caio||1"),
    (2, 4, "comments", "2010-03-02T10:00:00.000+0000|12|101|depth two|Ana|11|"),
    (2, 5, "comments", "2010-03-03T13:00:00.000+0000|13|102|depth three|Bia|12|"),
    (2, 6, "comments", "2010-03-03T14:00:00.000+0000|14|104|before parent|Davi|15|"),
    (3, 7, "comments", "2010-03-03T15:00:00.000+0000|15|103|direct|Caio||2"),
    (3, 8, "comments", "2010-03-04T00:00:00.000+0000|16|104|unknown post|Davi||99"),
    (3, 9, "likes", "2010-03-04T01:00:00.000+0000|102|11"),
    (3, 10, "friendships", "2010-03-04T02:00:00.000+0000|101|102"),
    (3, 11, "posts", "2010-03-05T16:00:00.000+0000|3|103|third|Caio"),
    (3, 12, "posts", "2010-03-05T17:00:00.000+0000|4|104|fourth|Davi"),
    (3, 13, "comments", "2010-03-20T10:00:00.000+0000|17|102|revival|Bia||1"),
]

# Boards emitted by the change log of SMALL_FEED: seq -> [(post_id, score), ...].
SMALL_FEED_CHANGES = {
    1: [(1, 10)],
    2: [(1, 10), (2, 10)],
    3: [(1, 20), (2, 10)],
    4: [(1, 29), (2, 10)],
    5: [(1, 36), (2, 8)],
    7: [(1, 36), (2, 18)],
    11: [(1, 28), (2, 14), (3, 10)],
    13: [(1, 10)],
}


def feed_frame(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, FEED_SCHEMA)


def typed_tables(spark: SparkSession, rows: list[tuple]) -> tuple[DataFrame, DataFrame]:
    """Posts and comments tables parsed from feed rows."""
    parsed = feed.parse_lines(feed.route(feed_frame(spark, rows)))
    return feed.typed(parsed, "posts"), feed.typed(parsed, "comments")


def comment_line(batch: int, seq: int, ts: str, comment_id: int, parent_comment: str, parent_post: str) -> tuple:
    return (batch, seq, "comments", f"{ts}|{comment_id}|105|made up|Eva|{parent_comment}|{parent_post}")
