"""Land raw text messages that come without an arrival number."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadrank.operators.numbering import numbered
from threadrank.session import prepare, scratch_path
from threadrank.sources.tables import TOPICS, read_table
from threadrank.streaming.incremental import last_progress, record_progress
from threadrank.streaming.jobs import file_stream, run_stream, table_glob
from threadrank.streaming.sinks import append_new, part_of, read_or_empty

WAITING_SCHEMA = "seq bigint, batch_no bigint, topic string, value string, turn bigint, part bigint"
LANDED_SCHEMA = WAITING_SCHEMA


def _number(waiting: DataFrame, last: int) -> DataFrame:
    """The messages among ``waiting``, numbered on from ``last`` in the columns of the landing table.

    They are ordered by their turn and arrival batch, then by their event time as
    text, then topic, then text.
    """
    topic_order = F.array_position(F.array(*[F.lit(t) for t in ("posts", "comments", "likes", "friendships")]), F.col("topic"))
    messages = waiting.where(F.col("topic").isin(*TOPICS)).select("turn", "batch_no", "topic", "value")
    placed = numbered(messages, F.col("turn"), F.col("batch_no"), F.substr("value", F.lit(1), F.lit(23)), topic_order, F.col("value"))
    return placed.select((F.col("number") + last + 1).alias("seq"), "batch_no", "topic", "value", "turn", part_of().alias("part"))


def _tables(spark: SparkSession, out_dir: str) -> tuple[DataFrame, DataFrame, int]:
    """The landed messages, those that wait for a number, and the last turn that has been numbered."""
    done = last_progress(spark, f"{out_dir}/progress")
    done = -1 if done is None else done
    # Rows after that turn come from an interrupted attempt, which is repeated with the same numbers.
    landed = read_or_empty(spark, f"{out_dir}/landed", LANDED_SCHEMA).where(F.col("turn") <= done)
    return landed, read_or_empty(spark, f"{out_dir}/waiting", WAITING_SCHEMA).where(F.col("turn") > done), done


def number_messages(spark: SparkSession, out_dir: str) -> None:
    """Append the messages of all complete batches to the landing table, numbered on from the last one.

    The newest batch waits, also across runs, until a later one shows that it is complete.
    """
    landed, waiting, _ = _tables(spark, out_dir)
    newest = waiting.agg(F.max("turn")).first()[0]
    ready = waiting.where(F.col("turn") < F.lit(newest))
    reached = ready.agg(F.max("turn")).first()[0]
    if reached is None:
        return
    append_new(_number(ready, landed.agg(F.max("seq")).first()[0] or 0), f"{out_dir}/landed")
    record_progress(spark, f"{out_dir}/progress", reached)


def message_batch(out_dir: str) -> Callable[[DataFrame, int], None]:
    """The per-micro-batch step of the landing job writing under ``out_dir``.

    A message normally takes its turn with its arrival batch. One whose batch has
    been numbered already takes the next turn: it lands behind the others, and
    numbers that have been given out stay.
    """

    def process(batch: DataFrame, epoch: int) -> None:
        _, _, done = _tables(batch.sparkSession, out_dir)
        turn = F.greatest(F.col("batch_no"), F.lit(done + 1))
        append_new(batch.withColumns({"turn": turn, "part": part_of()}), f"{out_dir}/waiting")
        number_messages(batch.sparkSession, out_dir)

    return process


def land_messages(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Give raw messages one lasting order: ``seq, batch_no, topic, value``, numbered from 1.

    The newest batch may still grow in a later run, so it is shown with the numbers
    that it has so far, but not stored yet.
    """
    prepare(spark)
    out = out_dir or scratch_path(spark, "message_landing")
    schema = read_table(spark, data_dir, "feed_lines").schema
    run_stream(file_stream(spark, table_glob(data_dir, "feed_lines"), schema), message_batch(out), f"{out}/_checkpoint")
    landed, open_batch, _ = _tables(spark, out)
    shown = landed.unionByName(_number(open_batch, landed.agg(F.max("seq")).first()[0] or 0))
    return shown.select("seq", "batch_no", "topic", "value")


LAND_MESSAGES_SQL = """
WITH m AS (SELECT DISTINCT seq, batch_no, topic, value FROM feed_lines
           WHERE topic IN ('posts', 'comments', 'likes', 'friendships'))
SELECT row_number() OVER (ORDER BY batch_no, substr(value, 1, 23),
                          list_position(['posts', 'comments', 'likes', 'friendships'], topic), value) AS seq,
       batch_no, topic, value
FROM m
"""
