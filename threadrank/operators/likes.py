"""Likes and friendships: like counts per comment and thread, and liker communities.

A community of a comment is a connected component of the friendship graph
restricted to the users who liked that comment (friendship taken both ways,
self pairs ignored). A comment's reach across communities shows whether its
likes come from one circle of friends or from many unrelated users.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadrank.operators.components import connected_components
from threadrank.session import cut


def comment_like_counts(likes: DataFrame, comment_ids: DataFrame) -> DataFrame:
    """Likes and distinct likers per known comment: ``comment_id, n_likes, n_likers``."""
    known = comment_ids.select("comment_id").distinct()
    return (
        likes.join(known, "comment_id", "left_semi")
        .groupBy("comment_id")
        .agg(F.count("*").cast("bigint").alias("n_likes"), F.count_distinct("user_id").cast("bigint").alias("n_likers"))
    )


def thread_like_counts(likes: DataFrame, comment_roots: DataFrame) -> DataFrame:
    """Likes on each thread's comments, attributed to the root post.

    ``comment_roots`` maps ``comment_id`` to ``post_id`` (one row per comment).
    """
    return (
        likes.join(comment_roots.select("comment_id", "post_id"), "comment_id")
        .groupBy("post_id")
        .agg(F.count("*").cast("bigint").alias("n_likes"), F.count_distinct("user_id").cast("bigint").alias("n_likers"))
    )


def liker_edges(likers: DataFrame, friendships: DataFrame) -> DataFrame:
    """Friendships between two likers of the same comment: ``comment_id, a, b``, one row per pair.

    ``likers`` has one row per comment and user. Every friendship looks through
    the likes of the friend who has fewer of them, so popular users and busy
    likers are only looked up.
    """
    likes_of = likers.groupBy("user_id").agg(F.count("*").alias("n"))
    pairs = friendships.select(
        F.least("user_id_1", "user_id_2").alias("x"), F.greatest("user_id_1", "user_id_2").alias("y")
    ).where("x != y").distinct()
    sized = pairs.join(likes_of.toDF("x", "n_x"), "x").join(likes_of.toDF("y", "n_y"), "y")
    x_first = F.col("n_x") <= F.col("n_y")
    directed = sized.select(F.when(x_first, F.col("x")).otherwise(F.col("y")).alias("a"), F.when(x_first, F.col("y")).otherwise(F.col("x")).alias("b"))
    return (
        likers.withColumnRenamed("user_id", "a")
        .join(directed, "a")
        .join(likers.withColumnRenamed("user_id", "b"), ["comment_id", "b"])
        .select("comment_id", "a", "b")
    )


def liker_communities(likes: DataFrame, friendships: DataFrame, comment_ids: DataFrame) -> DataFrame:
    """Per liked known comment: ``comment_id, n_likers, communities, largest_community``."""
    known = comment_ids.select("comment_id").distinct()
    likers = cut(likes.join(known, "comment_id", "left_semi").select("comment_id", "user_id").distinct(), "likers")

    def member(user: str) -> F.Column:
        return F.struct("comment_id", F.col(user).alias("user_id"))

    friends = liker_edges(likers, friendships).select(member("a").alias("src"), member("b").alias("dst"))
    circles = connected_components(friends).groupBy("component").agg(F.count("*").alias("size"))
    linked = circles.groupBy(F.col("component.comment_id").alias("comment_id")).agg(
        F.count("*").alias("circles"), F.sum("size").alias("members"), F.max("size").alias("largest")
    )
    totals = likers.groupBy("comment_id").agg(F.count("*").alias("n_likers"))
    alone = F.col("n_likers") - F.coalesce("members", F.lit(0))
    return totals.join(linked, "comment_id", "left").select(
        "comment_id",
        "n_likers",
        (alone + F.coalesce("circles", F.lit(0))).alias("communities"),
        F.coalesce("largest", F.lit(1)).cast("bigint").alias("largest_community"),
    )
