"""Run the feed jobs on plain text files, which carry no arrival numbers.

Each topic has a folder to which text files are added, one event per line. The lines
of a micro-batch are numbered on from those before it, so any per-micro-batch step
that reads feed rows (``batch_no, seq, topic, value``) can follow.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadrank.operators.numbering import numbered
from threadrank.session import prepare, scratch_path
from threadrank.sources.feed import wire_lines
from threadrank.sources.tables import TOPICS
from threadrank.streaming.jobs import CHANGES_SCHEMA, change_rows, feed_leaderboard_batch, run_stream
from threadrank.streaming.sinks import append_new, read_or_empty

COUNTS_SCHEMA = "epoch bigint, lines bigint, part bigint"


def number_lines(lines: DataFrame, batch_no: int, last: int = 0) -> DataFrame:
    """Lines of text files as feed rows, numbered from ``last + 1``.

    Lines that arrive together are taken by event time (as text), then topic, then by
    their place: the file's time and path, and the position in the file. Equal lines
    therefore stay apart, and the same files give the same numbers again.
    """
    placed = lines.withColumn("row", F.monotonically_increasing_id())  # grows within each block of a file
    topic_order = F.array_position(F.array(*[F.lit(t) for t in TOPICS]), F.col("topic"))
    rows = numbered(placed, F.substr("value", F.lit(1), F.lit(23)), topic_order, "file_time", "file", "block", "row")
    return rows.select(F.lit(batch_no).cast("bigint").alias("batch_no"), (F.col("number") + last + 1).alias("seq"), "topic", "value")


def numbering_lines(out_dir: str, step: Callable[[DataFrame, int], None]) -> Callable[[DataFrame, int], None]:
    """``step``, a job's work on a micro-batch of feed rows, made to take lines of text files.

    The number of lines per micro-batch is stored, so a repeated one starts from the same number.
    """

    def process(batch: DataFrame, epoch: int) -> None:
        spark, path = batch.sparkSession, f"{out_dir}/line_counts"
        before = read_or_empty(spark, path, COUNTS_SCHEMA).where(F.col("epoch") < epoch).agg(F.sum("lines")).first()[0]
        rows = number_lines(batch, epoch, before or 0)
        append_new(spark.createDataFrame([(epoch, rows.count(), 0)], COUNTS_SCHEMA), path, keys=("epoch",))
        step(rows, epoch)

    return process


def text_leaderboard(spark: SparkSession, folders: Mapping[str, str], k: int = 3, out_dir: str | None = None) -> DataFrame:
    """The feed job on text files: wire lines in, change log of the ``k`` leading threads out.

    ``folders`` names the folder of each topic. All new files are read in one
    micro-batch, so that the topics stay together.
    """
    prepare(spark)
    out = out_dir or scratch_path(spark, "text_leaderboard_job")
    lines = reduce(DataFrame.unionByName, [wire_lines(spark, path, topic) for topic, path in folders.items()])
    run_stream(lines, numbering_lines(out, feed_leaderboard_batch(out, k)), f"{out}/_checkpoint")
    return change_rows(read_or_empty(spark, f"{out}/changes", CHANGES_SCHEMA))
