"""The comments that the largest circles of friends like, after every event of the feed.

A comment's circle is the largest set of its likers that friendships between
likers connect. Likes and friendships are only ever added, so a circle never
shrinks, and a comment's sizes over time are a few steps. They follow from the
links that join two groups of likers when links are taken in order of arrival, a
spanning forest. Links of one comment are first thinned in slices, since one that
closes a loop within a slice also closes one in the whole.

The boards are then read off the steps in buckets of consecutive events. Comments
that stand through a whole bucket give a bound, and only steps that reach it are
compared with the bucket's events one by one.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import isqrt

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from threadrank.functions.columns import DAY_MICROS, HORIZON_DAYS, micros
from threadrank.operators.likes import liker_edges
from threadrank.operators.numbering import numbered
from threadrank.session import cut

SLICES = 32
HOUR = DAY_MICROS // 24
LINK = "comment_id long, slice long, seq long, a long, b long, size long"


def _join_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of links sorted by comment, slice and arrival, those that join two groups, with the size of the joined group."""
    current, leader, size = None, {}, {}

    def find(user: int) -> int:
        top = user
        while leader.setdefault(top, top) != top:
            top = leader[top]
        while leader[user] != top:
            leader[user], user = top, leader[user]
        return top

    for batch in batches:
        kept = []
        for comment, part, seq, a, b in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if (comment, part) != current:
                current, leader, size = (comment, part), {}, {}
            a_top, b_top = find(a), find(b)
            if a_top != b_top:
                small, large = sorted((a_top, b_top), key=lambda u: size.get(u, 1))
                leader[small] = large
                size[large] = size.get(a_top, 1) + size.get(b_top, 1)
                kept.append((comment, part, seq, a, b, size[large]))
        columns = list(zip(*kept, strict=True)) or [[]] * 6
        yield pa.record_batch([pa.array(c, pa.int64()) for c in columns], ["comment_id", "slice", "seq", "a", "b", "size"])


def _forest(links: DataFrame) -> DataFrame:
    """The links of each comment and slice that join two groups of its likers."""
    placed = links.repartition("comment_id", "slice").sortWithinPartitions("comment_id", "slice", "seq")
    return placed.select("comment_id", "slice", "seq", "a", "b").mapInArrow(_join_groups, LINK)


def circle_sizes(likes: DataFrame, friendships: DataFrame) -> DataFrame:
    """``comment_id, seq, size``: from which arrival on the circle of a comment has at least that size."""
    likers = cut(likes.groupBy("comment_id", "user_id").agg(F.min("seq").alias("seq")), "likers")
    pair = F.least("user_id_1", "user_id_2").alias("x"), F.greatest("user_id_1", "user_id_2").alias("y")
    friends = friendships.groupBy(*pair).agg(F.min("seq").alias("f_seq"))
    links = (
        liker_edges(likers.select("comment_id", "user_id"), friendships)
        .join(likers.toDF("comment_id", "a", "a_seq"), ["comment_id", "a"])
        .join(likers.toDF("comment_id", "b", "b_seq"), ["comment_id", "b"])
        .join(friends, (F.least("a", "b") == F.col("x")) & (F.greatest("a", "b") == F.col("y")))
        .select("comment_id", "a", "b", F.greatest("a_seq", "b_seq", "f_seq").alias("seq"))
    )
    thinned = _forest(links.withColumn("slice", F.pmod(F.xxhash64("a", "b"), F.lit(SLICES))))
    joined = _forest(thinned.withColumn("slice", F.lit(0).cast("long")))
    alone = likers.groupBy("comment_id").agg(F.min("seq").alias("seq")).withColumn("size", F.lit(1).cast("long"))
    return joined.select("comment_id", "seq", "size").unionByName(alone)


def _steps(sizes: DataFrame, comments: DataFrame) -> DataFrame:
    """``comment_id, size, since, until, ends``: the arrivals between which a known comment has a size, and the clock at which it expires."""
    known = comments.groupBy("comment_id").agg(F.min("seq").alias("c_seq"), F.min_by(micros("ts"), "seq").alias("c_time"))
    shown = sizes.join(known, "comment_id").withColumns(
        {"since": F.greatest("seq", "c_seq"), "ends": F.col("c_time") + HORIZON_DAYS * DAY_MICROS}
    )
    at_once = shown.groupBy("comment_id", "since").agg(F.max("size").alias("size"), F.first("ends").alias("ends"))
    of_comment = Window.partitionBy("comment_id").orderBy("since")
    largest = F.max("size").over(of_comment.rowsBetween(Window.unboundedPreceding, -1))
    grown = at_once.withColumn("before", F.coalesce(largest, F.lit(0))).where("size > before")
    return grown.select("comment_id", "size", "since", F.lead("since").over(of_comment).alias("until"), "ends")


def circle_boards(comments: DataFrame, likes: DataFrame, friendships: DataFrame, k: int = 3) -> DataFrame:
    """``seq, ts, board`` for every event after which the ``k`` leading comments differ from those before.

    ``board`` lists ``comment_id, circle_size``, the largest first and of equal ones
    the smaller id. The inputs hold one row per delivery, each with a time. A comment
    takes part for ten days after the time of its first delivery, by the clock of
    the last event.
    """
    events = comments.select("seq", "ts").unionByName(likes.select("seq", "ts")).unionByName(friendships.select("seq", "ts"))
    placed = numbered(events.withColumn("t", micros("ts")), "seq", number="place", total="total")
    width = F.greatest(F.lit(50), 3 * F.floor(F.sqrt("total"))).cast("long")
    events = cut(placed.withColumn("bucket", F.floor(F.col("place") / width)).select("seq", "ts", "t", "bucket"), "events")
    buckets = cut(events.groupBy("bucket").agg(F.min("seq").alias("lo"), F.min("t").alias("t_lo"), F.max("t").alias("t_hi")), "buckets")

    # The last bucket that a comment can reach, by the hour in which it expires. One row per hour of the feed.
    hour = F.floor(F.col("t_lo") / HOUR)
    first, last, end = buckets.agg(F.min(hour), F.max(hour), F.max("bucket")).first()
    if first is None:
        return events.select("seq", "ts", F.lit(None).cast("array<struct<comment_id:bigint,circle_size:bigint>>").alias("board"))
    hours = events.sparkSession.range(first, last + 1).join(buckets.groupBy(hour.alias("id")).agg(F.max("bucket").alias("b")), "id", "left")
    reach = hours.select(F.col("id").alias("hour"), F.max("b").over(Window.orderBy("id")).alias("reach"))
    at = events.select(F.col("seq").alias("since"), F.col("bucket").alias("from_bucket"))
    to = events.select(F.col("seq").alias("until"), F.col("bucket").alias("to_bucket"))
    steps = _steps(circle_sizes(likes, friendships), comments).join(at, "since").join(to, "until", "left")
    steps = steps.withColumn("hour", F.floor(F.col("ends") / HOUR)).where(F.col("hour") >= first).join(reach, "hour", "left")
    steps = cut(steps.withColumn("to_bucket", F.least(F.coalesce("to_bucket", F.lit(end)), F.coalesce("reach", F.lit(end)))).where("from_bucket <= to_bucket"), "steps")

    def in_buckets(some: DataFrame, start: F.Column, stop: F.Column) -> DataFrame:
        spread = some.where(start <= stop).withColumn("bucket", F.explode(F.sequence(start, stop)))
        return spread.select("comment_id", "size", "since", "until", "ends", "bucket").join(buckets, "bucket").where("ends > t_lo")

    def kth(some: DataFrame, place: str) -> DataFrame:
        """The last of the first ``k`` comments that stand through all of a place: no later one can be on a board there."""
        best = Window.partitionBy(place).orderBy(F.col("size").desc(), "comment_id")
        stands = some.where("since <= lo and (until is null or until > lo) and ends > t_hi")
        ranked = stands.withColumn("nth", F.row_number().over(best)).where(F.col("nth") <= k)
        return ranked.where(F.col("nth") == k).select(place, F.col("size").alias("least"), F.col("comment_id").alias("least_id"))

    within_bound = "least is null or size > least or (size = least and comment_id <= least_id)"
    # Comments that only single users like matter where too few have a larger circle.
    circles = in_buckets(steps.where("size > 1"), F.col("from_bucket"), F.col("to_bucket"))
    bound = cut(kth(circles, "bucket"), "bounds")
    low, high = buckets.join(bound, "bucket", "left_anti").agg(F.min("bucket"), F.max("bucket")).first()
    if low is not None:
        # There are very many of them, so they are first bounded over spans of buckets, then in each bucket.
        width = max(1, isqrt(end))
        span = F.expr(f"bucket div {width}")
        spans = buckets.groupBy(span.alias("span")).agg(F.min("lo").alias("lo"), F.max("t_hi").alias("t_hi"))
        some = steps.where("size = 1").withColumns({"start": F.greatest("from_bucket", F.lit(low)), "stop": F.least("to_bucket", F.lit(high))})
        reached = F.explode(F.sequence(F.expr(f"start div {width}"), F.expr(f"stop div {width}")))
        some = some.where("start <= stop").withColumn("span", reached).join(spans, "span")
        some = cut(some.join(kth(some, "span"), "span", "left").where(within_bound), "single_likes")
        first_in, last_in = F.greatest("start", F.col("span") * width), F.least("stop", F.col("span") * width + (width - 1))
        circles = circles.unionByName(in_buckets(some, first_in, last_in).join(bound, "bucket", "left_anti"))
        bound = cut(kth(circles, "bucket"), "bounds")
    likely = cut(circles.join(bound, "bucket", "left").where(within_bound), "contenders")

    standing = events.join(likely.select("bucket", "comment_id", "size", "since", "until", "ends"), "bucket").where(
        "since <= seq and (until is null or until > seq) and ends > t"
    )
    best = Window.partitionBy("seq").orderBy(F.col("size").desc(), "comment_id")
    ranked = standing.withColumn("place", F.row_number().over(best)).where(F.col("place") <= k)
    entry = F.struct("place", "comment_id", F.col("size").alias("circle_size"))
    boards = ranked.groupBy("seq").agg(F.array_sort(F.collect_list(entry)).alias("board"))  # k entries at most
    none = F.array().cast("array<struct<comment_id:bigint,circle_size:bigint>>")
    plain = F.transform("board", lambda e: F.struct(e["comment_id"].alias("comment_id"), e["circle_size"].alias("circle_size")))
    boards = cut(events.join(boards, "seq", "left").withColumn("board", F.coalesce(plain, none)), "boards")

    ends = boards.groupBy("bucket").agg(F.max_by("board", "seq").alias("closing"))  # one row per bucket
    carried = ends.select("bucket", F.lag("closing").over(Window.orderBy("bucket")).alias("carried"))
    before = F.coalesce(F.lag("board").over(Window.partitionBy("bucket").orderBy("seq")), "carried", none)
    return boards.join(carried, "bucket").withColumn("before", before).where("board != before").select("seq", "ts", "board")
