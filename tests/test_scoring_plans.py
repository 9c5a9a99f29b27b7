"""Scores over time must not cost more per element the more elements a thread has."""

from __future__ import annotations

import datetime as dt

from threadrank.operators import scoring


def _elements(spark):
    # Made up for the test: one thread, one element exactly at midnight.
    times = [dt.datetime(2010, 3, 1), dt.datetime(2010, 3, 1, 9), dt.datetime(2010, 3, 2, 9)]
    return spark.createDataFrame([(i, 1, t) for i, t in enumerate(times)], "seq long, post_id long, ts timestamp")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_daily_scores_are_expanded_after_the_last_shuffle(spark):
    daily = scoring.daily_post_scores(_elements(spark))
    plan = _plan(daily)
    assert plan.index("Generate explode") < plan.index("Exchange")
    assert sorted((r.day.day, r.score) for r in daily.collect()) == [(1, 9 + 10), (2, 8 + 9 + 10)]


def test_score_timeline_looks_one_change_ahead(spark, monkeypatch):
    """A frame up to the end of a partition is gone through anew for every row."""
    plans, cut = [], scoring.cut
    monkeypatch.setattr(scoring, "cut", lambda df, name: plans.append(_plan(df)) or cut(df, name))
    timeline = scoring.score_intervals(_elements(spark))
    assert "unboundedfollowing" not in "".join([*plans, _plan(timeline)]).lower()
    starts = sorted((r.start_ts, r.score) for r in timeline.collect())
    assert [score for _, score in starts[:5]] == [10, 20, 19, 28, 27]
    assert max(r.end_ts for r in timeline.collect()) == dt.datetime(2010, 3, 12, 9)
