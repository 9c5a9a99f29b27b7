"""Readers for the landed feed tables and their cleaning rules.

Each topic is one Parquet table with the wire fields plus two arrival columns:
``seq`` (one arrival order across posts, comments, likes and friendships) and
``batch_no`` (the 4-second micro-batch of arrival). A batch that was landed
twice repeats its rows with the same ``seq``, so ``seq`` identifies a delivery;
a redelivered event gets a new ``seq``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadrank.functions.columns import absent_parent

TOPICS = ("posts", "comments", "likes", "friendships")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One landed table, ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def deliveries(df: DataFrame) -> DataFrame:
    """One row per delivery: rows repeated with the same ``seq`` are copies."""
    return df.dropDuplicates(["seq"])


def in_range_of(stored: DataFrame, column: str, ids: DataFrame) -> DataFrame:
    """Rows of ``stored`` whose ``column`` lies between the least and greatest of the one-column table ``ids``.

    The bounds are literals, so a scan of a large stored table skips the files and
    row groups that lie outside. Without ids there are no rows.
    """
    name = ids.columns[0]
    lo, hi = ids.agg(F.min(name), F.max(name)).first()
    return stored.where(F.col(column).between(lo, hi))


def clean_posts(posts: DataFrame) -> DataFrame:
    """Post deliveries that can be placed in time (non-null ``ts``)."""
    return deliveries(posts.where(F.col("ts").isNotNull()))


def clean_comments(comments: DataFrame) -> DataFrame:
    """Comment deliveries with a time, parent pointers of ``-1`` read as absent."""
    return deliveries(comments.where(F.col("ts").isNotNull())).withColumns(
        {
            "parent_comment_id": absent_parent("parent_comment_id"),
            "parent_post_id": absent_parent("parent_post_id"),
        }
    )


def all_comment_deliveries(comments: DataFrame) -> DataFrame:
    """Every comment delivery, null times included, parents of ``-1`` read as absent."""
    return deliveries(comments).withColumns(
        {
            "parent_comment_id": absent_parent("parent_comment_id"),
            "parent_post_id": absent_parent("parent_post_id"),
        }
    )


def clean_likes(likes: DataFrame) -> DataFrame:
    """Like deliveries; their time is not used by any rule."""
    return deliveries(likes)
