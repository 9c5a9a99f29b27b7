"""Approximate queries against exact answers on the test tables."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from threadrank.plans import inputs, threads


def test_commenters_within_five_percent(spark, tables_root):
    data_dir = os.path.join(tables_root, "sf0.01")
    roots = inputs.root_map(spark, data_dir)
    exact = roots.groupBy("post_id").agg(F.count_distinct("user_id").alias("exact"))
    est = threads.approx_thread_commenters(spark, data_dir)
    joined = exact.join(est, "post_id", "full_outer").collect()
    assert joined
    for row in joined:
        assert row["exact"] is not None and row["commenters"] is not None
        assert abs(row["commenters"] - row["exact"]) <= 0.05 * row["exact"]


def test_size_quantiles_rank_within_one_percent(spark, tables_root):
    data_dir = os.path.join(tables_root, "sf0.01")
    sizes = sorted(
        r["n"] for r in inputs.root_map(spark, data_dir).groupBy("post_id").agg(F.count("*").alias("n")).collect()
    )
    n = len(sizes)
    for row in threads.approx_thread_size_quantiles(spark, data_dir).collect():
        q, size = row["q"], row["size"]
        ranks = [i + 1 for i, s in enumerate(sizes) if s == size]
        assert ranks, f"{size} is not a thread size"
        assert min(abs(r - q * n) for r in ranks) <= 0.01 * n + 1
