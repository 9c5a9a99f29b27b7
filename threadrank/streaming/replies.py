"""Find the post behind every reply while comments stream in.

A reply names its parent comment, and the post is what that comment named up to
the reply's batch. Both sides are read as streams and joined on the parent:
Spark keeps the rows of both in state by key, so a micro-batch looks up its own
comments only, however old they are, and reads no stored table. A pair comes out
when its second row arrives, so files may be cut and ordered in any way.

A better answer for a reply only ever adds a pair that ranks higher. The table of
pairs therefore just grows, and the state is the best pair of each comment.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from threadrank.functions.columns import absent_parent
from threadrank.operators.state import preview
from threadrank.streaming.sinks import read_or_empty

#: Replies to one comment are joined in this many slices, each with a copy of the comment's few own rows.
SLICES = 8
PAIRS = "seq bigint, batch_no bigint, comment_id bigint, named_batch bigint, named_seq bigint, post_id bigint"


def posts_of_parents(comments: DataFrame, parents: DataFrame) -> DataFrame:
    """Every reply in ``comments`` with each post its parent named up to its batch.

    Both are the same comment deliveries, as two streams (or tables). Rows without
    a parent comment, or whose parent names no post, give no pair; a row that
    landed twice may repeat its pairs. Columns: see ``PAIRS``.
    """
    replies = comments.select(
        "seq", "batch_no", "comment_id", absent_parent("parent_comment_id").alias("parent"), F.pmod(F.hash("seq"), F.lit(SLICES)).alias("slice")
    ).where("parent is not null")
    named = parents.select(
        F.col("comment_id").alias("parent"), F.col("batch_no").alias("named_batch"), F.col("seq").alias("named_seq"),
        absent_parent("parent_post_id").alias("post_id"),
    ).where("post_id is not null")
    named = named.withColumn("slice", F.explode(F.sequence(F.lit(0), F.lit(SLICES - 1))))
    pairs = replies.join(named, ["parent", "slice"]).where("named_batch <= batch_no")
    return pairs.select("seq", "batch_no", "comment_id", "named_batch", "named_seq", "post_id")


def best_posts(pairs: DataFrame) -> DataFrame:
    """Per comment, the post of its first mapped delivery in its latest mapped batch: ``comment_id, post_id``."""
    rank: list[Column] = [F.col("batch_no"), -F.col("seq"), F.col("named_batch"), -F.col("named_seq")]
    return pairs.groupBy("comment_id").agg(F.max_by("post_id", F.struct(*rank)).alias("post_id"))


def store_pairs(out_dir: str, preview_rows: int = 50) -> Callable[[DataFrame, int], None]:
    """The per-micro-batch step: store new pairs and show up to ``preview_rows`` of the comments they map.

    Each micro-batch has a folder of its own, which a retry writes anew.
    """

    def process(batch: DataFrame, epoch: int) -> None:
        path = f"{out_dir}/reply_posts/epoch={epoch}"
        spread = F.pmod(F.hash("seq"), F.lit(SLICES))
        batch.repartition(SLICES, spread).write.mode("overwrite").parquet(path)
        if preview_rows:
            shown = preview(best_posts(batch.sparkSession.read.parquet(path)), "comment_id", preview_rows)
            shown.write.mode("overwrite").parquet(f"{out_dir}/reply_previews/epoch={epoch}")

    return process


def reply_post_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """The reply state: every mapped reply with its post."""
    return best_posts(read_or_empty(spark, f"{out_dir}/reply_posts", PAIRS))
