"""Circles of friends against a replay, one event at a time, of a made-up feed."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

from test_resumed_jobs import runs
from threadrank.operators import circles
from threadrank.streaming.circles import friend_circle_changes


def circle(likers, friends):
    best, left = 0, set(likers)
    while left:
        group, front = set(), {left.pop()}
        while front:
            user = front.pop()
            group.add(user)
            near = {v for v in left if frozenset((user, v)) in friends}
            left -= near
            front |= near
        best = max(best, len(group))
    return best


def replay(topics, k=3):
    rows = {r[0]: (topic, *r) for topic, some in topics.items() for r in some if r[2] is not None}
    first_time, likes, friends, board, log = {}, {}, set(), [], []
    for seq in sorted(rows):
        topic, _, _, ts, x, y, *_ = rows[seq]
        if topic == "comments":
            first_time.setdefault(x, ts)
        elif topic == "likes":
            likes.setdefault(y, set()).add(x)
        else:
            friends.add(frozenset((x, y)))
        active = [(-circle(likes[c], friends), c) for c, t in first_time.items() if c in likes and ts - t < timedelta(days=10)]
        now = [(c, -size) for size, c in sorted(active)[:k]]
        if now != board:
            board = now
            log += [(seq, i + 1, c, size) for i, (c, size) in enumerate(now)]
    return log


def test_job_equals_a_replay_wherever_it_is_stopped(spark, tmp_path):
    dice = random.Random(11)
    topics = {"comments": [], "likes": [], "friendships": []}
    for seq in range(1, 501):
        ts = datetime(2020, 1, 1) + timedelta(hours=2 * seq - dice.choice((0, 0, 0, 50)))
        ts = None if dice.random() < 0.02 else ts
        comment, user, other = 100 + dice.randint(seq // 12, seq // 12 + 8), dice.randint(1, 25), dice.randint(1, 25)
        topic = dice.choices(list(topics), (2, 5, 1))[0]
        ids = {"comments": (comment, user, None, None), "likes": (user, comment), "friendships": (user, other)}[topic]
        topics[topic] += [(seq, seq // 4, ts, *ids)] * dice.choice((1, 1, 1, 2))  # some rows landed twice
    for _ in runs(tmp_path, topics, dice, cuts=1):
        got = friend_circle_changes(spark, str(tmp_path), f"{tmp_path}/out").collect()
    want = replay(topics)
    assert sorted((r.seq, r.rank, r.comment_id, r.circle_size) for r in got) == want
    assert max(size for *_, size in want) > 3


def test_comments_liked_by_single_users_are_bounded(spark, monkeypatch):
    start, sizes = datetime(2020, 1, 1), {}
    dice = random.Random(5)
    ids = dice.sample(range(1000, 9000), 600)
    topics = {"comments": [(2 * i, i, start + timedelta(minutes=40 * i), c, 1) for i, c in enumerate(ids)], "friendships": []}
    topics["likes"] = [(2 * i + 1, i, start + timedelta(minutes=40 * i + 1), 1 + i % 7, c) for i, c in enumerate(ids)]
    cut = circles.cut

    def counted(df, name):
        table = cut(df, name)
        sizes[name] = table.count()
        return table

    monkeypatch.setattr(circles, "cut", counted)
    columns = {"comments": "comment_id bigint, x bigint", "likes": "user_id bigint, comment_id bigint", "friendships": "user_id_1 bigint, user_id_2 bigint"}
    tables = [spark.createDataFrame(topics[t], f"seq bigint, batch_no bigint, ts timestamp, {c}") for t, c in columns.items()]
    got = circles.circle_boards(*tables).collect()
    want = {}
    for seq, _, comment, size in replay(topics):
        want.setdefault(seq, []).append((comment, size))
    assert {r.seq: [tuple(e) for e in r.board] for r in got} == want
    assert sizes["contenders"] < 600  # not each comment in every bucket in which it stands
