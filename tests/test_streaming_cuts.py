"""Streams give the batch result when files end inside an arrival batch, repeat rows, or follow a killed write."""

from __future__ import annotations

import glob
import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from compare import spark_rows
from threadrank.operators.roots import resolve_roots
from threadrank.operators.threads import thread_elements
from threadrank.sources.tables import read_table
from threadrank.streaming import jobs
from threadrank.streaming.sinks import append_new, part_of


def _write(spark, df, folder, name):
    """Write ``df`` as one Parquet file ``folder/name``."""
    made = tempfile.mkdtemp(prefix="run-", dir=_made(folder.parent))
    df.coalesce(1).write.parquet(f"{made}/table")
    shutil.copyfile(glob.glob(f"{made}/table/*.parquet")[0], _made(folder) / name)


def _made(folder):
    folder.mkdir(parents=True, exist_ok=True)
    return folder


def test_feed_leaderboard_with_lines_landed_again(spark, tables_root, tmp_path):
    data_dir = os.path.join(tables_root, "sf0.001")
    lines = read_table(spark, data_dir, "feed_lines")
    middle = lines.agg(F.percentile_approx("seq", 0.5)).first()[0]
    again = lines.where(F.col("topic").isin("posts", "comments")).orderBy("seq").limit(5)
    folder = tmp_path / "feed_lines.parquet"
    _write(spark, lines.where(F.col("seq") <= middle), folder, "a.parquet")
    _write(spark, lines.where(F.col("seq") > middle).unionByName(again), folder, "b.parquet")
    os.utime(folder / "a.parquet", (1, 1))
    assert spark_rows(jobs.feed_leaderboard(spark, str(tmp_path))) == spark_rows(jobs.feed_leaderboard(spark, data_dir))


def test_write_after_a_killed_first_write(spark, tmp_path):
    _made(tmp_path / "t" / "_temporary" / "0")
    rows = spark.createDataFrame([(1, 0)], "seq bigint, batch_no bigint").withColumn("part", part_of())
    append_new(rows, f"{tmp_path}/t")
    assert spark.read.parquet(f"{tmp_path}/t").count() == 1


def test_extending_a_map_over_a_comment_whose_post_came_between_deliveries(spark):
    post = "seq bigint, batch_no bigint, ts timestamp, post_id bigint, user_id bigint"
    comment = "seq bigint, batch_no bigint, ts timestamp, comment_id bigint, user_id bigint, parent_comment_id bigint, parent_post_id bigint"
    from datetime import datetime

    t = datetime(2020, 1, 1)
    posts = spark.createDataFrame([(1, 0, t, 1, 0), (4, 1, t, 3, 0)], post)
    # Comment 11 answers comment 10 and names post 3, which arrives between its two deliveries.
    early = [(2, 0, t, 10, 0, None, 1)]
    late = [(3, 1, t, 11, 0, 10, 3), (5, 1, t, 11, 0, 10, 3), (6, 1, t, 12, 0, 11, None)]
    whole = resolve_roots(posts, spark.createDataFrame(early + late, comment))
    known = resolve_roots(posts.where("seq < 3"), spark.createDataFrame(early, comment))
    more = resolve_roots(posts, spark.createDataFrame(late, comment), known=known)
    want = [r for r in spark_rows(whole.select("seq", "post_id", "depth")) if r[0] != 2]
    assert spark_rows(more.select("seq", "post_id", "depth")) == want
    assert (6, 1, 3) in [tuple(r) for r in more.select("seq", "post_id", "depth").collect()]


def test_changed_input_gets_new_roots(spark, tables_root, tmp_path):
    from threadrank.plans import inputs

    data_dir = os.path.join(tables_root, "sf0.001")
    for name in ("posts", "comments"):
        _write(spark, read_table(spark, data_dir, name), tmp_path, f"{name}.parquet")
    before = inputs.root_map(spark, f"file:{tmp_path}").count()
    _write(spark, read_table(spark, data_dir, "comments").orderBy("seq").limit(100), tmp_path, "comments.parquet")
    assert inputs.root_map(spark, f"file:{tmp_path}").count() < min(before, 101)
