"""Stored tables that do not exist yet, and tables written side by side."""

from __future__ import annotations

from threadrank.streaming import jobs
from threadrank.streaming.sinks import append_tables, read_or_empty, table_exists


def test_a_missing_table_costs_no_join(spark, tmp_path):
    new = spark.range(10).withColumnRenamed("id", "seq")
    stored = read_or_empty(spark, str(tmp_path / "none"), "seq bigint, part bigint")
    left = new.join(stored, "seq", "left_anti")
    assert stored.dtypes == [("seq", "bigint"), ("part", "bigint")]
    assert "Join" not in left._jdf.queryExecution().optimizedPlan().toString()
    assert left.count() == 10


def test_tables_written_together_take_each_row_once(spark, tmp_path):
    rows = spark.createDataFrame([(1, 0), (1, 0), (2, 1)], "seq bigint, part bigint")
    full, empty = str(tmp_path / "full"), str(tmp_path / "empty")
    for _ in range(2):
        append_tables({full: rows, empty: rows.where("seq > 5")})
    assert sorted(r.seq for r in spark.read.parquet(full).collect()) == [1, 2]
    assert not table_exists(spark, empty)


def test_snapshot_messages_are_parsed_once(spark, tmp_path, monkeypatch):
    plans, write = [], jobs.append_new

    def watched(df, *args, **options):
        plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        write(df, *args, **options)

    monkeypatch.setattr(jobs, "append_new", watched)
    # A message made up for the test.
    good = "2020-01-02T00:00:00.000+0000>>2020-01-01T00:00:00.000+0000|7|1|text|name"
    batch = spark.createDataFrame([(1, 1, good), (2, 1, "no snapshot")], "seq bigint, batch_no bigint, value string")
    jobs.snapshot_batch(str(tmp_path))(batch, 0)
    assert len(plans) == 2 and not any("split(" in plan for plan in plans)
    assert [tuple(r) for r in jobs.snapshot_scores_table(spark, str(tmp_path)).collect()] == [(1, 7, 9)]
    assert spark.read.parquet(f"{tmp_path}/quarantine").first()["value"] == "no snapshot"
