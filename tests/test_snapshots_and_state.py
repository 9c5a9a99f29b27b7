"""Snapshot scoring and the three state policies on small made-up inputs."""

from __future__ import annotations

from pyspark.sql import functions as F

from fixtures import SMALL_FEED
from threadrank.operators import state
from threadrank.sources import snapshots

LINES = {row[3].split("|")[1]: row[3] for row in SMALL_FEED if row[2] in ("posts", "comments")}


def _message(as_of: str, ids: list[str]) -> str:
    return ">>".join([as_of] + [LINES[i] for i in ids])


M1 = _message("2010-03-05T16:00:00.000+0000", ["1", "11", "12", "13"])
M2 = _message("2010-03-20T10:00:00.000+0000", ["1", "11", "12", "13", "17"])
M3 = _message("2010-03-01T11:59:59.999+0000", ["2"])


def _score_messages(spark, rows):
    df = spark.createDataFrame(rows, "batch_no bigint, seq bigint, value string")
    parsed = snapshots.parse_messages(df)
    scores = snapshots.scores(snapshots.accepted(parsed))
    return {r["batch_no"]: r["message"] for r in snapshots.score_messages(parsed, scores).collect()}


def test_snapshot_messages(spark):
    rows = [
        (1, 1, M1),
        (1, 2, M3),
        (2, 3, M2),
        (3, 4, M1),
        (3, 5, M2 + "\n"),
        (4, 6, "2010-03-05T16:00:00.000+0000"),
        (4, 7, M1.replace("+0000", "+0200", 1)),
        (4, 8, ""),
    ]
    assert _score_messages(spark, rows) == {1: "1,28>>2,11", 2: "1,-21", 3: "1,7", 4: "None"}


def test_snapshot_rejects_and_elements(spark):
    rows = [(1, 1, M1), (1, 2, "2010-03-05T16:00:00.000+0000"), (1, 3, M3.replace("|2|", "|x|", 1))]
    parsed = snapshots.parse_messages(spark.createDataFrame(rows, "batch_no bigint, seq bigint, value string"))
    assert sorted(r["seq"] for r in snapshots.rejected(parsed).collect()) == [2, 3]
    elements = snapshots.elements(snapshots.accepted(parsed)).orderBy("pos").collect()
    assert [r["pos"] for r in elements] == [0, 1, 2, 3]
    assert all(r["post_id"] == 1 for r in elements)


def _policy_rows(spark):
    rows = [(1, 1, "k", "a"), (1, 2, "k", "b"), (2, 3, "j", "x"), (3, 4, "k", "c"), (3, 5, "k", "d")]
    return spark.createDataFrame(rows, "batch_no bigint, seq bigint, key string, value string")


def test_state_policies(spark):
    rows = _policy_rows(spark)
    latest = {r["key"]: r["vals"] for r in state.latest_batch(rows, "key", F.col("value"), "vals").collect()}
    assert latest == {"k": ["c", "d"], "j": ["x"]}
    upsert = {r["key"]: r["v"] for r in state.upsert(rows, "key", F.col("value"), "v").collect()}
    assert upsert == {"k": "c", "j": "x"}
    history = {r["key"]: r["vals"] for r in state.history(rows, "key", F.col("value"), "vals").collect()}
    assert history == {"k": ["c", "d", "a", "b"], "j": ["x"]}
