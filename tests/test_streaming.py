"""Streams equal their batch counterparts, however the input is cut, across a restart."""

from __future__ import annotations

import os
import shutil
import tempfile

from pyspark.sql import functions as F

from compare import spark_rows
from threadrank.operators import state as state_ops
from threadrank.operators.roots import resolve_roots
from threadrank.operators.threads import thread_elements
from threadrank.sources import snapshots
from threadrank.sources.tables import all_comment_deliveries, read_table
from threadrank.streaming import jobs
from threadrank.streaming.jobs import MICRO_BATCH_BYTES
from threadrank.streaming.sinks import append_new, part_of


def _land(df, folder: str, cuts: int) -> list[str]:
    """Write ``df`` as ``cuts`` files by arrival range; return the file folders in order."""
    lo, hi = df.agg(F.min("batch_no"), F.max("batch_no")).first()
    width = (hi - lo) // cuts + 1
    paths = []
    for i in range(cuts):
        part = df.where(F.col("batch_no").between(lo + i * width, lo + (i + 1) * width - 1))
        path = os.path.join(folder, f"landing-{i:03d}")
        part.coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _publish(paths: list[str], stream_dir: str) -> None:
    """Copy landed files into the folder a stream reads, in order."""
    os.makedirs(stream_dir, exist_ok=True)
    for path in paths:
        for name in sorted(os.listdir(path)):
            if name.endswith(".parquet"):
                shutil.copyfile(os.path.join(path, name), os.path.join(stream_dir, f"{os.path.basename(path)}.parquet"))


def _run(spark, stream_dir, schema, process, checkpoint):
    jobs.run_stream(jobs.file_stream(spark, stream_dir, schema), process, checkpoint)


def test_small_files_share_a_micro_batch(spark, monkeypatch):
    work = tempfile.mkdtemp(prefix="run-")
    rows = spark.createDataFrame([(i, i) for i in range(6)], "seq bigint, batch_no bigint")
    _publish(_land(rows, work, 6), f"{work}/in")
    for size, want in ((1, [1] * 6), (MICRO_BATCH_BYTES, [6])):
        monkeypatch.setattr(jobs, "MICRO_BATCH_BYTES", size)
        taken = []
        _run(spark, f"{work}/in", rows.schema, lambda batch, epoch, taken=taken: taken.append(batch.count()), f"{work}/ckpt-{size}")
        assert taken == want


def test_comment_state_stream_equals_batch_across_restart(spark, tables_root):
    data_dir = os.path.join(tables_root, "sf0.001")
    comments = read_table(spark, data_dir, "comments")
    work = tempfile.mkdtemp(prefix="run-")
    files = _land(comments, work, 3)
    stream_dir, out = f"{work}/in", f"{work}/out"
    _publish(files[:2], stream_dir)
    jobs.run_comment_state(spark, stream_dir, comments.schema, out, preview_rows=5)
    _publish(files[2:], stream_dir)
    jobs.run_comment_state(spark, stream_dir, comments.schema, out, preview_rows=5)
    direct = jobs.direct_comment_table(spark, out)
    got = direct.unionByName(jobs.reply_post_table(spark, out).join(direct.select("comment_id"), "comment_id", "left_anti"))
    want = state_ops.comment_post_map(all_comment_deliveries(comments))
    assert spark_rows(got) == spark_rows(want)
    parents = jobs.comment_parents_table(spark, out)
    assert spark_rows(parents) == spark_rows(state_ops.comment_parents_state(all_comment_deliveries(comments)))


def test_snapshot_stream_equals_batch(spark, tables_root):
    data_dir = os.path.join(tables_root, "sf0.01")
    snaps = read_table(spark, data_dir, "snapshots")
    work = tempfile.mkdtemp(prefix="run-")
    stream_dir = f"{work}/in"
    _publish(_land(snaps, work, 4), stream_dir)
    _run(spark, stream_dir, snaps.schema, jobs.snapshot_batch(f"{work}/out"), f"{work}/ckpt")
    got = jobs.snapshot_scores_table(spark, f"{work}/out")
    want = snapshots.scores(snapshots.accepted(snapshots.parse_messages(snaps)))
    assert spark_rows(got) == spark_rows(want)


def test_extended_root_map_equals_full_resolution(spark, tables_root):
    data_dir = os.path.join(tables_root, "odd")
    work = tempfile.mkdtemp(prefix="run-")
    got = jobs.extend_root_map_steps(spark, data_dir, f"{work}/map", f"{work}/progress", batches_per_step=220_000)
    # Running again resumes after the last merged range and changes nothing.
    again = jobs.extend_root_map_steps(spark, data_dir, f"{work}/map", f"{work}/progress", batches_per_step=220_000)
    want = resolve_roots(read_table(spark, data_dir, "posts"), read_table(spark, data_dir, "comments"))
    cols = ["seq", "comment_id", "post_id", "depth"]
    assert spark_rows(got.select(cols)) == spark_rows(want.select(cols))
    assert spark_rows(again.select(cols)) == spark_rows(want.select(cols))


def test_append_is_idempotent(spark):
    work = tempfile.mkdtemp(prefix="run-")
    rows = spark.createDataFrame([(1, 5, "a"), (2, 5, "b"), (2, 5, "b")], "seq bigint, batch_no bigint, v string")
    rows = rows.withColumn("part", part_of())
    append_new(rows, f"{work}/t")
    append_new(rows, f"{work}/t")
    append_new(rows.where("seq = 2"), f"{work}/t")
    assert sorted(r["seq"] for r in spark.read.parquet(f"{work}/t").collect()) == [1, 2]
