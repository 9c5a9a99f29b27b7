"""The job that follows which comments the largest circles of friends like."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadrank.operators.circles import circle_boards
from threadrank.session import cut, prepare, scratch_path
from threadrank.sources.tables import read_table
from threadrank.streaming.incremental import last_progress, record_progress, refuse_late
from threadrank.streaming.jobs import file_stream, run_stream, table_glob
from threadrank.streaming.sinks import append_new, part_of, read_or_empty

PAIRS = {"comments": ("comment_id", "user_id"), "likes": ("comment_id", "user_id"), "friendships": ("user_id_1", "user_id_2")}
EVENTS_SCHEMA = "topic string, seq bigint, batch_no bigint, ts timestamp, x bigint, y bigint, part bigint"


def friend_circle_changes(spark: SparkSession, data_dir: str, out_dir: str | None = None, k: int = 3) -> DataFrame:
    """The comments with the largest circles of friends among their likers, whenever the list of the first ``k`` changes.

    Returns ``seq, ts, rank, comment_id, circle_size``. Comments, likes and
    friendships are read as streams and kept in one table of events. Changes are
    appended to the log as far as all three topics have landed; what comes after is
    shown but not stored, since a slower topic may still alter it.
    """
    prepare(spark)
    out = out_dir or scratch_path(spark, "friend_circles_job")
    streams = []
    for topic, (x, y) in PAIRS.items():
        source = file_stream(spark, table_glob(data_dir, topic), read_table(spark, data_dir, topic).schema)
        streams.append(source.select(F.lit(topic).alias("topic"), "seq", "batch_no", "ts", F.col(x).alias("x"), F.col(y).alias("y")))

    def process(batch: DataFrame, epoch: int) -> None:
        refuse_late(batch, f"{out}/events", last_progress(spark, f"{out}/progress"))
        append_new(batch.withColumn("part", part_of()), f"{out}/events")

    run_stream(reduce(DataFrame.unionByName, streams), process, f"{out}/_checkpoint")
    events = read_or_empty(spark, f"{out}/events", EVENTS_SCHEMA)
    placed = events.where(F.col("ts").isNotNull())
    topics = [placed.where(F.col("topic") == t).select("seq", "ts", F.col("x").alias(x), F.col("y").alias(y)) for t, (x, y) in PAIRS.items()]
    changes = cut(circle_boards(*topics, k), "circle_changes")
    reached = events.groupBy("topic").agg(F.max("seq")).collect()  # one row per topic
    if len(reached) == len(PAIRS):
        upto = min(r[1] for r in reached)
        append_new(changes.where(F.col("seq") <= upto).withColumn("part", F.lit(0).cast("bigint")), f"{out}/changes")
        record_progress(spark, f"{out}/progress", upto)
    return changes.select("seq", "ts", F.posexplode("board").alias("at", "entry")).select(
        "seq", "ts", (F.col("at") + 1).cast("bigint").alias("rank"), "entry.comment_id", "entry.circle_size"
    )
