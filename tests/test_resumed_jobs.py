"""Jobs that are stopped and resumed give the batch result, wherever each topic was cut. All rows are made up."""

from __future__ import annotations

import os
import random
from datetime import datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from compare import spark_rows
from threadrank.operators.roots import resolve_roots
from threadrank.operators.threads import thread_elements
from threadrank.sources.tables import read_table
from threadrank.streaming import jobs, messages

TIME = pa.timestamp("us", tz="UTC")
SCHEMAS = {
    "posts": pa.schema([("seq", pa.int64()), ("batch_no", pa.int64()), ("ts", TIME), ("post_id", pa.int64()), ("user_id", pa.int64())]),
    "comments": pa.schema(
        [("seq", pa.int64()), ("batch_no", pa.int64()), ("ts", TIME)]
        + [(c, pa.int64()) for c in ("comment_id", "user_id", "parent_comment_id", "parent_post_id")]
    ),
    "likes": pa.schema([("seq", pa.int64()), ("batch_no", pa.int64()), ("ts", TIME), ("user_id", pa.int64()), ("comment_id", pa.int64())]),
    "friendships": pa.schema([("seq", pa.int64()), ("batch_no", pa.int64()), ("ts", TIME), ("user_id_1", pa.int64()), ("user_id_2", pa.int64())]),
    "feed_lines": pa.schema([("batch_no", pa.int64()), ("seq", pa.int64()), ("topic", pa.string()), ("value", pa.string())]),
}


def feed(dice, size=60):
    """Posts, and comments that answer earlier and later ones, three arrivals a batch."""
    rows = {"posts": [], "comments": []}
    for seq in range(1, size + 1):
        ts = datetime(2020, 1, 1) + timedelta(hours=7 * seq - dice.choice((0, 0, 30)))
        if seq == 1 or dice.random() < 0.2:
            rows["posts"].append((seq, seq // 3, ts, 1000 + seq, 1))
        else:
            parent = dice.randint(max(1, seq - 12), seq + 1)
            direct = dice.random() < 0.4
            rows["comments"].append((seq, seq // 3, ts, 2000 + seq, 1, None if direct else 2000 + parent, 1000 + parent if direct else None))
    return rows


def land(folder, topic, rows, number):
    """Write rows as the next file of a topic."""
    path = folder / f"{topic}.parquet"
    path.mkdir(exist_ok=True)
    columns = list(zip(*rows, strict=True)) or [[]] * len(SCHEMAS[topic])
    table = pa.table([pa.array(c, f.type) for c, f in zip(columns, SCHEMAS[topic], strict=True)], SCHEMAS[topic])
    pq.write_table(table, path / f"{number}.parquet")
    os.utime(path / f"{number}.parquet", (number + 1, number + 1))


def runs(folder, topics, dice, cuts=2):
    """Land each topic piece by piece, cut at places of its own; yields after each piece."""
    places = {t: [0, *sorted(dice.sample(range(1, len(rows)), cuts)), len(rows)] for t, rows in topics.items()}
    for i in range(cuts + 1):
        for topic, rows in topics.items():
            land(folder, topic, rows[places[topic][i] : places[topic][i + 1]], i)
        yield i


def test_root_map(spark, tmp_path):
    dice = random.Random(1)
    for _ in runs(tmp_path, feed(dice), dice):
        found = jobs.extend_root_map(spark, str(tmp_path), f"{tmp_path}/out")
    posts, comments = (read_table(spark, str(tmp_path), t) for t in ("posts", "comments"))
    assert spark_rows(found) == spark_rows(resolve_roots(posts, comments).select(*found.columns))
    land(tmp_path, "posts", [(0, 0, datetime(2020, 1, 1), 1, 1)], 9)
    with pytest.raises(ValueError, match="out of order"):
        jobs.extend_root_map(spark, str(tmp_path), f"{tmp_path}/out")


def test_messages(spark, tmp_path):
    dice = random.Random(6)
    lines = [(seq // 5, seq, dice.choice(["posts", "likes", "other"]), f"{dice.randint(0, 3)}|same") for seq in range(40)]
    given = {}
    for _ in runs(tmp_path, {"feed_lines": lines}, dice, cuts=3):
        rows = messages.land_messages(spark, str(tmp_path), f"{tmp_path}/out").collect()
        stored = {r.seq: tuple(r)[:4] for r in rows}
        newest = max(r.batch_no for r in rows)
        assert given.items() <= stored.items()  # numbers of complete batches stay
        given = {s: r for s, r in stored.items() if r[1] < newest}
    counted = [m for m in lines if m[2] != "other"]
    want = sorted((b, v, ["posts", "likes"].index(t)) for b, _, t, v in counted)
    assert [(r.seq, r.batch_no, r.value, ["posts", "likes"].index(r.topic)) for r in sorted(rows)] == [(i + 1, *m) for i, m in enumerate(want)]
    land(tmp_path, "feed_lines", [(2, 99, "posts", "late")], 9)  # its batch was numbered long ago
    more = messages.land_messages(spark, str(tmp_path), f"{tmp_path}/out").collect()
    assert len(more) == len(counted) + 1 and given.items() <= {r.seq: tuple(r) for r in more}.items()
