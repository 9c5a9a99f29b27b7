"""Keyed state tables over micro-batches, computed in batch over a ``batch_no`` column.

Three state policies, each a function of the rows of one key:

* latest batch: all values from the latest batch that carried the key;
* upsert: the first value (smallest ``seq``) of the latest batch that carried
  the key, which is neither first-ever nor last-ever wins;
* history: every value so far, newest batch first, arrival order within a batch.

A key with no new value keeps its state. The streaming jobs apply the same
rules batch by batch; these functions give the state after the last batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _latest_batch_rows(rows: DataFrame, key: str) -> DataFrame:
    """Rows of each key that lie in the key's greatest batch.

    The greatest batch per key is a partial aggregate; the rows are matched to
    it on ``(key, batch_no)``, so a hot key's other batches never meet in one
    task.
    """
    latest = rows.groupBy(key).agg(F.max("batch_no").alias("batch_no"))
    return rows.join(latest, [key, "batch_no"], "left_semi")


def latest_batch(rows: DataFrame, key: str, value: F.Column, name: str) -> DataFrame:
    """State under the latest-batch policy: ``key, batch_no, <name>`` (values by seq)."""
    return (
        _latest_batch_rows(rows, key)
        .groupBy(key, "batch_no")
        .agg(F.array_sort(F.collect_list(F.struct(F.col("seq").alias("s"), value.alias("v")))).alias("vals"))
        .select(key, "batch_no", F.transform("vals", lambda x: x["v"]).alias(name))
    )


def upsert(rows: DataFrame, key: str, value: F.Column, name: str) -> DataFrame:
    """State under the upsert policy: the value of the smallest seq in the greatest batch."""
    rank = F.struct(F.col("batch_no"), -F.col("seq"))
    return rows.groupBy(key).agg(F.max_by(value, rank).alias(name))


def history(rows: DataFrame, key: str, value: F.Column, name: str) -> DataFrame:
    """State under the history policy: all values, newest batch first, then by seq.

    The whole history of a key is one array cell, so a hot key's cell grows
    with its rows; the sort happens after partial per-task lists are merged.
    """
    entries = F.struct((-F.col("batch_no")).alias("nb"), F.col("seq").alias("s"), value.alias("v"))
    return rows.groupBy(key).agg(F.array_sort(F.collect_list(entries)).alias("h")).select(
        key, F.transform("h", lambda x: x["v"]).alias(name)
    )


def direct_rows(comments: DataFrame) -> DataFrame:
    """Comment deliveries that name a post."""
    return comments.where(F.col("parent_post_id").isNotNull())


def direct_state(comments: DataFrame) -> DataFrame:
    """Direct comment id to its post by the upsert rule: ``comment_id, post_id``."""
    return upsert(direct_rows(comments), "comment_id", F.col("parent_post_id"), "post_id")


def reply_mappings(comments: DataFrame) -> DataFrame:
    """Each reply delivery mapped through its parent's direct state as of its batch.

    A reply delivery ``r`` maps to post ``P`` when the parent comment has
    direct rows in batches up to ``r``'s, and the upsert rule over those rows
    gives ``P``. Per parent and batch, the first direct row is kept; the reply
    then takes the entry of the greatest batch not after its own (an as-of
    join whose fan-out is the parent's number of delivery batches).

    Columns: seq, batch_no, comment_id, post_id.
    """
    per_batch = (
        direct_rows(comments)
        .groupBy("comment_id", "batch_no")
        .agg(F.min_by("parent_post_id", "seq").alias("post_id"))
        .select(F.col("comment_id").alias("parent_comment_id"), F.col("batch_no").alias("d_batch"), "post_id")
    )
    replies = comments.where(F.col("parent_comment_id").isNotNull()).select(
        "seq", "batch_no", "comment_id", "parent_comment_id"
    )
    return (
        replies.join(per_batch, "parent_comment_id")
        .where(F.col("d_batch") <= F.col("batch_no"))
        .groupBy("seq", "batch_no", "comment_id")
        .agg(F.max_by("post_id", "d_batch").alias("post_id"))
    )


def reply_post_map(comments: DataFrame) -> DataFrame:
    """Reply id to the post of its parent direct comment, kept as upsert state."""
    return upsert(reply_mappings(comments), "comment_id", F.col("post_id"), "post_id")


def reply_post_history(comments: DataFrame) -> DataFrame:
    """Reply id to the post found for each of its deliveries, newest batch first."""
    return history(reply_mappings(comments), "comment_id", F.col("post_id"), "post_ids")


def comment_post_map(comments: DataFrame) -> DataFrame:
    """Comment id to post: the direct state wins, else the depth-two reply state."""
    direct = direct_state(comments)
    replies = reply_post_map(comments).join(direct.select("comment_id"), "comment_id", "left_anti")
    return direct.unionByName(replies)


def comment_parents_state(comments: DataFrame) -> DataFrame:
    """Comment id to the parent pointers of its latest delivery batch."""
    pair = F.struct("parent_comment_id", "parent_post_id")
    return latest_batch(comments, "comment_id", pair, "parents")


def preview(state: DataFrame, key: str, rows: int = 50) -> DataFrame:
    """The first ``rows`` entries of a state table by key (a top-k, not a sort)."""
    return state.orderBy(key).limit(rows)
