"""Events put in order, and text lines given their numbers, over stopped and resumed runs. All rows are made up."""

from __future__ import annotations

import os
import random
from datetime import datetime, timedelta

from fixtures import SMALL_FEED, SMALL_FEED_CHANGES
from test_resumed_jobs import runs
from threadrank.sources.feed import wire_lines
from threadrank.sources.tables import TOPICS
from threadrank.streaming import text_lines

HOURS = 3_600_000_000


def events(dice, size=80):
    """Events of all topics, four arrivals a batch, some of them hours or days behind."""
    rows = {t: [] for t in TOPICS}
    for seq in range(1, size + 1):
        ts = datetime(2020, 1, 1) + timedelta(hours=seq - dice.choice((0, 0, 0, 3, 30)))
        topic = TOPICS[seq % 4] if seq < 9 else dice.choice(TOPICS)
        ids = {"posts": (seq, 1), "comments": (seq, 1, None, 1), "likes": (1, seq), "friendships": (1, seq)}[topic]
        rows[topic].append((seq, seq // 4, None if dice.random() < 0.05 else ts, *ids))
    return rows


def expected(rows, delay):
    """Place or lateness of every event, taken one batch after the other."""
    arrived = sorted((r[1], r[0], r[2]) for topic in rows.values() for r in topic if r[2])
    late, in_time = set(), []
    for batch, seq, ts in arrived:
        before = [t for b, _, t in arrived if b < batch]
        if before and ts < max(before) - delay:
            late.add(seq)
        else:
            in_time.append((ts, seq))
    return {seq: None for seq in late} | {seq: i + 1 for i, (_, seq) in enumerate(sorted(in_time))}


def add_lines(folder, name, lines):
    folder.mkdir(exist_ok=True)
    (folder / name).write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")


def test_equal_lines_get_numbers_of_their_own(spark, tmp_path):
    like = "2010-03-04T01:00:00.000+0000|102|11"
    add_lines(tmp_path / "likes", "a.txt", [like, like, "no time"])
    add_lines(tmp_path / "likes", "b.txt", [like, ""])
    rows = text_lines.number_lines(wire_lines(spark, f"{tmp_path}/likes", "likes", streaming=False), 7, last=10)
    assert sorted(tuple(r) for r in rows.collect()) == [(7, n, "likes", v) for n, v in enumerate(["", like, like, like, "no time"], 11)]


def test_leaderboard_from_text_files(spark, tmp_path):
    folders = {t: f"{tmp_path}/{t}" for t in TOPICS}
    for part in ((1, 2), (3,)):
        for topic in TOPICS:
            add_lines(tmp_path / topic, f"{part[0]}.txt", [v for b, _, t, v in SMALL_FEED if t == topic and b in part])
        log = text_lines.text_leaderboard(spark, folders, out_dir=f"{tmp_path}/out").collect()
    boards = {}
    for r in sorted(log, key=lambda r: (r.seq, r.rank)):
        boards.setdefault(r.seq, []).append((r.post_id, r.score))
    assert boards == SMALL_FEED_CHANGES
