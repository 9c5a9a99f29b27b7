"""Assembled thread messages pass through the snapshot jobs and keep every thread's score."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from compare import spark_rows
from threadrank.plans import ingest, scoring


def test_messages_are_accepted_and_score_as_the_threads_do(spark, tables_root):
    data_dir = os.path.join(tables_root, "odd")
    out = tempfile.mkdtemp(prefix="run-")
    messages = ingest.assemble_snapshots(spark, data_dir, out)
    assert messages.count() > 0 and ingest.snapshot_rejects(spark, out).isEmpty()
    found = ingest.snapshot_elements(spark, out).groupBy("post_id").agg(F.count("*"))
    assert spark_rows(found) == spark_rows(messages.select("post_id", "n_elements"))
    ages = scoring.element_ages(spark, data_dir).join(messages.select("post_id"), "post_id", "left_semi")
    want = ages.groupBy("post_id").agg(F.sum("score"))
    assert spark_rows(ingest.snapshot_scores(spark, out).select("post_id", "score")) == spark_rows(want)


def test_landing_a_topic_again_adds_nothing(spark, tables_root):
    data_dir, out = os.path.join(tables_root, "odd"), tempfile.mkdtemp(prefix="run-")
    first = spark_rows(ingest.land_topic(spark, data_dir, "likes", out))
    assert first and spark_rows(ingest.land_topic(spark, data_dir, "likes", out)) == first
