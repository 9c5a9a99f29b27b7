"""Shards follow the values of their dimensions. All rows are made up."""

from __future__ import annotations

from datetime import date

from threadrank.llm.sharding import assign_shards


def shards_of(spark, rows, dimension, shards):
    docs = spark.createDataFrame([(i, f"text {i}", v) for i, v in enumerate(rows)], f"doc_id bigint, text string, {dimension}")
    found = {r.doc_id: r.shard for r in assign_shards(docs, ("v",), shards).collect()}
    return [{found[i] for i, v in enumerate(rows) if v == value} for value in sorted(set(rows), key=lambda v: (v is not None, v))]


def test_values_with_a_long_common_beginning(spark):
    assert shards_of(spark, [f"common_crawl_{i % 4}" for i in range(80)], "v string", 4) == [{0}, {1}, {2}, {3}]


def test_dates_and_nulls(spark):
    assert shards_of(spark, [None, date(2020, 1, 1), date(2021, 1, 1)] * 20, "v date", 3) == [{0}, {1}, {2}]
    assert shards_of(spark, [None] * 6, "v string", 2) == [{0, 1}]


def test_more_values_than_ranges(spark):
    # 150 values fall into 15 ranges of ten, three to a shard.
    assert shards_of(spark, [f"{i:03}" for i in range(150)], "v string", 5) == [{i // 30} for i in range(150)]
