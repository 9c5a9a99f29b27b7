"""Hand-worked answers over a small made-up feed: threading, scores, change log, state."""

from __future__ import annotations

from pyspark.sql import functions as F

from fixtures import SMALL_FEED, comment_line, typed_tables
from threadrank.operators import scoring, state, threads
from threadrank.operators.roots import anchor_comments, resolve_roots
from threadrank.sources.tables import clean_comments, clean_posts


def _roots(spark, rows=SMALL_FEED):
    posts, comments = typed_tables(spark, rows)
    return posts, comments, resolve_roots(posts, comments)


def _elements(posts, roots):
    return threads.thread_elements(clean_posts(posts), roots)


def test_roots_and_depths(spark):
    _, _, roots = _roots(spark)
    got = {r["comment_id"]: (r["post_id"], r["depth"]) for r in roots.collect()}
    assert got == {11: (1, 1), 12: (1, 2), 13: (1, 3), 15: (2, 1), 17: (1, 1)}


def test_orphans_known_posts_and_one_hop(spark):
    posts, comments, roots = _roots(spark)
    c = clean_comments(comments)
    assert sorted(r["comment_id"] for r in threads.orphan_comments(c, roots).collect()) == [14, 16]
    known = threads.comments_on_known_posts(anchor_comments(posts, comments))
    assert sorted(r["comment_id"] for r in known.collect()) == [11, 15, 17]
    hop = {r["comment_id"]: r["post_id"] for r in threads.parent_root_lookup(c, roots).collect()}
    assert hop == {12: 1, 13: 1, 14: None}
    edges = {(r["parent_comment_id"], r["comment_id"]) for r in threads.reply_edges(c).collect()}
    assert edges == {(11, 12), (12, 13), (15, 14)}


def test_ledger_thread_nesting_and_active_posts(spark):
    posts, _, roots = _roots(spark)
    p = clean_posts(posts)
    elements = _elements(posts, roots)
    clock = scoring.clock_micros(elements)
    ledger = {r["post_id"]: (r["own_score"], r["total_score"]) for r in scoring.post_ledger(p, roots, clock).collect()}
    assert ledger == {1: (0, 10), 2: (0, 0), 3: (0, 0), 4: (0, 0)}
    assert scoring.active_posts(p, clock).count() == 0
    nested = {r["post_id"]: [c["comment_id"] for c in r["comments"]] for r in threads.thread_comments(p, roots).collect()}
    assert nested == {1: [11, 12, 13, 17], 2: [15], 3: [], 4: []}


def test_clock_after_ten_events_ignores_orphans(spark):
    posts, _, roots = _roots(spark, SMALL_FEED[:10])
    clock = scoring.event_clock(_elements(posts, roots)).first()
    assert clock["seq"] == 7
    assert str(clock["ts"]) == "2010-03-03 15:00:00"


def test_depth_two_state_maps(spark):
    _, comments, _ = _roots(spark)
    c = clean_comments(comments)
    direct = {r["comment_id"]: r["post_id"] for r in state.direct_state(c).collect()}
    assert direct == {11: 1, 15: 2, 16: 99, 17: 1}
    assert {r["comment_id"]: r["post_id"] for r in state.reply_post_map(c).collect()} == {12: 1}
    assert {r["comment_id"]: r["post_ids"] for r in state.reply_post_history(c).collect()} == {12: [1]}
    mapped = {r["comment_id"]: r["post_id"] for r in state.comment_post_map(c).collect()}
    assert mapped == {11: 1, 12: 1, 15: 2, 16: 99, 17: 1}
    replies = state.latest_batch(state.direct_rows(c), "parent_post_id", F.col("comment_id"), "ids")
    assert {r["parent_post_id"]: r["ids"] for r in replies.collect()} == {1: [17], 2: [15], 99: [16]}


def test_reply_map_sees_parents_of_the_same_batch(spark):
    moved = [r if r[1] != 6 else (3,) + r[1:] for r in SMALL_FEED]
    _, comments, _ = _roots(spark, moved)
    got = {r["comment_id"]: r["post_id"] for r in state.reply_post_map(clean_comments(comments)).collect()}
    assert got == {12: 1, 14: 2}


def _scores_after(spark, extra):
    posts, _, roots = _roots(spark, SMALL_FEED[:5] + extra)
    elements = _elements(posts, roots)
    return {r["post_id"]: r["score"] for r in scoring.post_scores(elements, scoring.clock_micros(elements)).collect()}


def test_edge_cases_on_the_first_five_events(spark):
    assert _scores_after(spark, []) == {1: 36, 2: 8}
    # Comment 13 delivered again counts twice.
    again = [(2, 6, "comments", "2010-03-03T13:00:00.000+0000|13|102|depth three|Bia|12|")]
    assert _scores_after(spark, again) == {1: 46, 2: 8}
    # A late post rewinds the clock; later elements score more than 10.
    late = [(2, 6, "posts", "2010-03-01T12:00:00.000+0000|5|105|late|Eva")]
    assert _scores_after(spark, late) == {1: 45, 2: 10, 5: 10}


def test_two_parents_cycles_and_long_chains(spark):
    ts = "2010-03-03T13:30:00.000+0000"
    cases = [
        comment_line(2, 6, ts, 20, "11", "2"),
        comment_line(2, 7, ts, 21, "11", "99"),
        comment_line(2, 8, ts, 22, "22", ""),
        comment_line(2, 9, ts, 23, "24", ""),
        comment_line(2, 10, ts, 24, "23", ""),
        comment_line(2, 11, ts + "\n", 25, "", "1"),
        comment_line(2, 12, ts, 26, "11", "-1"),
    ]
    chain = [comment_line(3, 100 + i, ts, 1000 + i, str(13 if i == 0 else 999 + i), "") for i in range(200)]
    posts, comments, roots = _roots(spark, SMALL_FEED[:5] + cases + chain)
    got = {r["comment_id"]: (r["post_id"], r["depth"]) for r in roots.collect()}
    assert got[20] == (2, 1)
    assert got[21] == (1, 2)
    assert got[25] == (1, 1)
    assert got[26] == (1, 2)
    assert all(c not in got for c in (22, 23, 24))
    assert all(got[1000 + i] == (1, 4 + i) for i in range(200))
    cycles = {r["comment_id"]: r["cycle_length"] for r in threads.reply_cycles(clean_comments(comments)).collect()}
    assert cycles == {22: 1, 23: 2, 24: 2}


def test_bad_lines_are_rejected_and_text_is_kept(spark):
    from fixtures import feed_frame
    from threadrank.sources import feed

    rows = [
        (1, 1, "comments", "2010-03-02T09:59:59.999+0000|11|103|short"),
        (1, 2, "comments", "2010-03-02T09:59:59.999+0000|1x|103|bad id|Caio||1"),
        (1, 3, "comments", "2010-02-30T09:59:59.999+0000|12|103|bad time|Caio||1"),
        (1, 4, "posts", '2010-03-01T10:00:00.000+0200|1|101|"quoted ação 🙂|Ana'),
        (1, 5, "Posts", "2010-03-01T10:00:00.000+0000|2|101|wrong case|Ana"),
    ]
    parsed = feed.parse_lines(feed.route(feed_frame(spark, rows)))
    reasons = {r["seq"]: r["reason"] for r in feed.rejects(parsed).collect()}
    assert reasons == {1: "short line", 2: "bad id", 3: "bad time"}
    post = feed.typed(parsed, "posts").first()
    assert post["content"] == '"quoted ação 🙂'
    assert str(post["ts"]) == "2010-03-01 10:00:00"
    status = {r["seq"]: r["status"] for r in feed.line_status(feed_frame(spark, rows)).collect()}
    assert status == {1: "rejected", 2: "rejected", 3: "rejected", 4: "accepted", 5: "ignored"}


def test_reply_takes_root_of_earliest_accepted_delivery(spark):
    ts = "2010-03-03T13:30:00.000+0000"
    rows = SMALL_FEED[:5] + [
        # Comment 20 names comment 11 and post 3, which has not arrived yet.
        comment_line(2, 6, ts, 20, "11", "3"),
        (2, 7, "posts", "2010-03-03T13:31:00.000+0000|3|103|third|Caio"),
        # Delivered again after post 3: this delivery is anchored to post 3.
        comment_line(2, 8, ts, 20, "11", "3"),
        # A reply to 20 takes the root of 20's earliest accepted delivery.
        comment_line(2, 9, ts, 21, "20", ""),
    ]
    _, _, roots = _roots(spark, rows)
    got = {r["seq"]: (r["comment_id"], r["post_id"], r["depth"]) for r in roots.collect()}
    assert got[6] == (20, 1, 2)
    assert got[8] == (20, 3, 1)
    assert got[9] == (21, 1, 3)


def test_wire_lines_from_text_files(spark, tmp_path):
    from threadrank.sources import feed

    # Made-up wire lines, one event per line, as a text landing folder.
    folder = tmp_path / "comments"
    folder.mkdir()
    (folder / "part-0.txt").write_text(
        "2010-03-02T09:59:59.999+0000|11|103|direct|Caio||1\n"
        "2010-03-02T10:00:00.000+0000|12|101|depth two|Ana|11|-1\n"
        "2010-03-02T10:00:00.000+0000|oops|101|bad id|Ana|11|\n",
        encoding="utf-8",
    )
    lines = feed.wire_lines(spark, str(folder), "comments", streaming=False)
    parsed = feed.parse_lines(lines)
    typed = {r["comment_id"]: (r["parent_comment_id"], r["parent_post_id"]) for r in feed.typed(parsed, "comments").collect()}
    assert typed == {11: (None, 1), 12: (11, None)}
    assert [r["reason"] for r in feed.rejects(parsed).collect()] == ["bad id"]
