"""Root resolution against a one-event-at-a-time replay, on random made-up feeds.

The feeds mix redeliveries with the same or different parent pointers, posts
that arrive between deliveries, unknown parents, self references and cycles,
so every path of the distributed resolution is exercised.
"""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from threadrank.operators.roots import resolve_roots
from threadrank.operators.threads import reply_cycles
from threadrank.sources.tables import clean_comments

POST_IDS = [1, 2, 3]
COMMENT_IDS = list(range(10, 18))
TS = dt.datetime(2010, 3, 1, 10, 0, 0)

event = st.one_of(
    st.tuples(st.just("post"), st.sampled_from(POST_IDS)),
    st.tuples(
        st.just("comment"),
        st.sampled_from(COMMENT_IDS),
        st.one_of(st.none(), st.sampled_from(COMMENT_IDS)),
        st.one_of(st.none(), st.sampled_from(POST_IDS + [99])),
    ),
)


def replay(events):
    """The rules, one event at a time: {seq: (comment_id, root, depth)}."""
    seen_posts, first, accepted = set(), {}, {}
    for seq, ev in enumerate(events, start=1):
        if ev[0] == "post":
            seen_posts.add(ev[1])
            continue
        _, cid, pc, pp = ev
        if pp is not None and pp in seen_posts:
            found = (pp, 1)
        elif pc is not None and pc in first:
            root, depth = accepted[first[pc]][1:]
            found = (root, depth + 1)
        else:
            continue
        accepted[seq] = (cid,) + found
        first.setdefault(cid, seq)
    return accepted


def frames(spark, events):
    posts, comments = [], []
    for seq, ev in enumerate(events, start=1):
        if ev[0] == "post":
            posts.append((seq, seq, TS, ev[1], 7, "made up", "Ana"))
        else:
            comments.append((seq, seq, TS, ev[1], 8, "made up", "Bia", ev[2], ev[3]))
    p = spark.createDataFrame(
        posts, "seq bigint, batch_no bigint, ts timestamp, post_id bigint, user_id bigint, content string, user_name string"
    )
    c = spark.createDataFrame(
        comments,
        "seq bigint, batch_no bigint, ts timestamp, comment_id bigint, user_id bigint, content string, "
        "user_name string, parent_comment_id bigint, parent_post_id bigint",
    )
    return p, c


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(event, min_size=1, max_size=30))
def test_resolution_equals_replay(spark, events):
    posts, comments = frames(spark, events)
    got = {r["seq"]: (r["comment_id"], r["post_id"], r["depth"]) for r in resolve_roots(posts, comments).collect()}
    assert got == replay(events)


def cycles_by_search(events):
    edges = {(ev[1], ev[2]) for ev in events if ev[0] == "comment" and ev[2] is not None}
    out = {}
    for start in {a for a, _ in edges}:
        frontier, length, seen = {start}, 0, set()
        while frontier and start not in out:
            length += 1
            frontier = {b for a, b in edges if a in frontier} - seen
            if start in frontier:
                out[start] = length
            seen |= frontier
    return out


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(event, min_size=1, max_size=30))
def test_cycles_equal_search(spark, events):
    _, comments = frames(spark, events)
    got = {r["comment_id"]: r["cycle_length"] for r in reply_cycles(clean_comments(comments)).collect()}
    assert got == cycles_by_search(events)
