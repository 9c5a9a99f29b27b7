"""Plan shape guards: no all-pairs joins or Python in the plans, filters reach the scans."""

from __future__ import annotations

import os

import pytest

from threadrank.plans import ingest, likes, scoring, state, threads
from threadrank.sources.tables import in_range_of, read_table
from threadrank.streaming.jobs import counting_since

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython")

QUERIES = [
    threads.resolve_roots,
    threads.thread_membership,
    threads.early_children,
    threads.thread_stats,
    scoring.post_scores,
    scoring.daily_top_posts,
    scoring.score_intervals,
    scoring.clock_rewinds,
    state.comment_post_map,
    state.latest_batch_values,
    ingest.feed_rejects,
    ingest.score_messages,
    likes.thread_like_counts,
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", QUERIES, ids=lambda q: q.__name__)
def test_no_all_pairs_or_python(spark, tables_root, query):
    plan = _plan(query(spark, os.path.join(tables_root, "sf0.001")))
    assert not [name for name in FORBIDDEN if name in plan]


def test_horizon_bound_reaches_both_scans(spark, tables_root):
    plan = _plan(scoring.post_scores(spark, os.path.join(tables_root, "sf0.001")))
    scans = [line for line in plan.splitlines() if "FileScan" in line]
    assert len(scans) == 2
    assert all("ts#" in line and ">" in line.split("DataFilters")[1].split("]")[0] for line in scans)


def test_only_needed_columns_are_read(spark, tables_root):
    plan = _plan(scoring.post_scores(spark, os.path.join(tables_root, "sf0.001")))
    posts_scan = next(line for line in plan.splitlines() if "FileScan" in line and "posts.parquet" in line)
    assert "content" not in posts_scan and "user_name" not in posts_scan


def test_stored_tables_of_streams_are_read_by_range(spark, tables_root):
    """What a micro-batch reads of a stored table is bounded by literals that its scan can use."""
    posts = read_table(spark, os.path.join(tables_root, "sf0.001"), "posts")
    named = spark.createDataFrame([(5,), (9,), (None,)], "id long")
    by_id = _plan(in_range_of(posts, "post_id", named))
    assert "GreaterThanOrEqual(post_id,5)" in by_id and "LessThanOrEqual(post_id,9)" in by_id
    assert in_range_of(posts, "post_id", named.where("id > 9")).isEmpty()
    by_time = _plan(counting_since(posts, 1_600_000_000_000_000))
    assert "GreaterThan(ts," in by_time
