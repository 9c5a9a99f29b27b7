"""Thread scoring: the event clock, element ages, decayed scores and timelines.

An element (a post delivery or an accepted comment delivery) is worth 10
points, less one per full 24 hours of age, and counts while it is younger than
10 days. A thread's score is the sum over its counting elements, so a new
comment revives an expired post. Ages are whole 24-hour periods rounded down,
negative for elements after the clock.

Elements are ``seq, post_id, ts, is_post`` rows (see
:func:`threadrank.operators.threads.thread_elements`), with ``batch_no`` where
arrival order matters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from threadrank.functions.columns import (
    DAY_MICROS,
    HORIZON_DAYS,
    INITIAL_SCORE,
    age_days,
    clamped_score,
    floor_div,
    linear_score,
    micros,
)
from threadrank.operators.numbering import numbered
from threadrank.session import cut

#: Rows per block where a window over a whole ordered table is taken block by block.
BLOCK_ROWS = 100_000


def event_clock(elements: DataFrame) -> DataFrame:
    """One row: ``seq`` and ``ts`` of the last element by arrival (not the latest time)."""
    last = elements.agg(F.max_by(F.struct("seq", "ts"), "seq").alias("last"))
    return last.select(F.col("last.seq").alias("seq"), F.col("last.ts").alias("ts"))


def clock_micros(elements: DataFrame) -> int | None:
    """The event clock as microseconds since the epoch, or None without elements.

    One small aggregate: the value becomes a literal, so later filters on
    ``ts`` can reach the Parquet scan.
    """
    row = elements.agg(F.max_by(micros("ts"), "seq").alias("clock")).first()
    return None if row is None else row["clock"]


def horizon_start(clock: int, horizon_days: int = HORIZON_DAYS):
    """The earliest time (exclusive) an element can have and still count at ``clock``."""
    return F.timestamp_micros(F.lit(clock - horizon_days * DAY_MICROS).cast("bigint"))


def _clock_lit(clock: int | None):
    return F.timestamp_micros(F.lit(clock).cast("bigint"))


def element_ages(elements: DataFrame, clock: int | None) -> DataFrame:
    """Every element with its age in days and linear score at the clock."""
    age = age_days(_clock_lit(clock), "ts")
    return elements.select(
        "seq", "post_id", "ts", age.alias("age_days"), linear_score(age).alias("score")
    )


def active_elements(elements: DataFrame, clock: int | None, horizon_days: int = HORIZON_DAYS) -> DataFrame:
    """Elements younger than ``horizon_days`` at the clock; future ones count.

    ``age < horizon`` is written as a bound on ``ts`` so it can be pushed down.
    """
    if clock is None:
        return elements.where(F.lit(False)).select("seq", "post_id", "ts")
    bound = F.timestamp_micros(F.lit(clock - horizon_days * DAY_MICROS).cast("bigint"))
    return elements.where(F.col("ts") > bound).select("seq", "post_id", "ts")


def post_scores(elements: DataFrame, clock: int | None, horizon_days: int = HORIZON_DAYS) -> DataFrame:
    """Score per thread at the clock over its active elements; threads without any have no row."""
    active = active_elements(elements, clock, horizon_days)
    return active.groupBy("post_id").agg(
        F.sum(linear_score(age_days(_clock_lit(clock), "ts"))).cast("bigint").alias("score")
    )


def top_k(scores: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` best threads: ``rank, post_id, score`` by score desc, then post id.

    ``orderBy().limit()`` plans as a partial top-k per partition followed by a
    merge of at most ``k`` rows each, never a full sort.
    """
    best = scores.orderBy(F.col("score").desc(), F.col("post_id").asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("score").desc(), F.col("post_id").asc()))
    return best.select(rank.cast("bigint").alias("rank"), "post_id", "score")


def post_ledger(posts: DataFrame, roots: DataFrame, clock: int | None) -> DataFrame:
    """Own and total score per post, every element clamped to ``[0, 10]``.

    ``own_score`` is the value of the post's earliest delivery; ``total_score``
    adds the values of all accepted comment deliveries in its thread.
    """
    now = _clock_lit(clock)
    own = posts.groupBy("post_id").agg(F.min_by("ts", "seq").alias("ts")).select(
        "post_id", clamped_score(age_days(now, "ts")).alias("own_score")
    )
    comments = roots.groupBy("post_id").agg(
        F.sum(clamped_score(age_days(now, "ts"))).alias("comment_score")
    )
    return own.join(comments, "post_id", "left").select(
        "post_id",
        "own_score",
        (F.col("own_score") + F.coalesce("comment_score", F.lit(0))).cast("bigint").alias("total_score"),
    )


def active_posts(posts: DataFrame, clock: int | None, horizon_days: int = HORIZON_DAYS) -> DataFrame:
    """Posts whose earliest delivery is younger than the horizon, with its own score."""
    now = _clock_lit(clock)
    first = posts.groupBy("post_id").agg(F.min_by("ts", "seq").alias("ts"))
    age = age_days(now, "ts")
    return first.where(age < horizon_days).select(
        "post_id", F.least(F.lit(INITIAL_SCORE), linear_score(age)).cast("bigint").alias("own_score")
    )


def revived_posts(
    posts: DataFrame, elements: DataFrame, clock: int | None, horizon_days: int = HORIZON_DAYS
) -> DataFrame:
    """Threads that still score although every delivery of the post itself has expired."""
    now = _clock_lit(clock)
    alive_posts = posts.where(age_days(now, "ts") < horizon_days).select("post_id")
    return post_scores(elements, clock, horizon_days).join(alive_posts, "post_id", "left_anti")


def daily_post_scores(elements: DataFrame, horizon_days: int = HORIZON_DAYS) -> DataFrame:
    """Thread scores at the end of every UTC day of the feed, in event time.

    What an element is worth at the end of a day follows from its own day, and from
    whether it was written exactly at midnight. Elements are counted by these first.
    The counts, a few for each thread and day, are then expanded to the days they can
    count in and summed where they lie, without another shuffle.
    """
    day, midnight = F.to_date("ts"), F.col("ts") == F.date_trunc("day", "ts")
    lo, hi = elements.agg(F.min(day), F.max(day)).first()
    if lo is None:
        return elements.sparkSession.createDataFrame([], "day date, post_id bigint, score bigint")
    counts = elements.groupBy("post_id", day.alias("first"), midnight.cast("int").alias("midnight")).agg(F.count("*").alias("n"))
    age = F.col("later") + F.col("midnight")
    return (
        counts.repartition("post_id")
        .withColumn("later", F.explode(F.sequence(F.lit(0), F.lit(horizon_days - 1))))
        .withColumn("day", F.date_add("first", F.col("later")))
        .where((F.col("day") <= F.lit(hi)) & (age < horizon_days))
        .groupBy("day", "post_id")
        .agg(F.sum(F.col("n") * linear_score(age)).cast("bigint").alias("score"))
    )


def daily_top_posts(daily: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` leading threads per day (a per-day top-k, limited before the shuffle)."""
    w = Window.partitionBy("day").orderBy(F.col("score").desc(), F.col("post_id").asc())
    return (
        daily.withColumn("rank", F.row_number().over(w).cast("bigint"))
        .where(F.col("rank") <= k)
        .select("day", "rank", "post_id", "score")
    )


def score_intervals(elements: DataFrame, horizon_days: int = HORIZON_DAYS) -> DataFrame:
    """Maximal intervals ``[start_ts, end_ts)`` of constant positive score per thread.

    A thread's score changes only at an element's arrival (+10) and at each of
    the next ``horizon_days`` day marks (-1 each). So that a hot thread is not one
    window partition, scores run per (thread, day). They start from what the elements
    of earlier days are worth as the day begins, which follows from the number of
    elements per thread and day. Only a day's last interval ends in a later day.
    """
    left = INITIAL_SCORE - horizon_days + 1  # what an element is still worth on its last day
    dated = elements.select("post_id", micros("ts").alias("t0")).withColumn("day0", floor_div(F.col("t0"), DAY_MICROS))
    changes = dated.withColumn("j", F.explode(F.sequence(F.lit(0), F.lit(horizon_days)))).select(
        "post_id",
        (F.col("day0") + F.col("j")).alias("day"),
        (F.col("t0") + F.col("j") * F.lit(DAY_MICROS)).alias("t"),
        F.when(F.col("j") == 0, F.lit(INITIAL_SCORE)).when(F.col("j") == horizon_days, F.lit(-left)).otherwise(F.lit(-1)).cast("bigint").alias("delta"),
    )
    carried = dated.groupBy("post_id", "day0").agg(F.count("*").alias("n")).withColumn(
        "j", F.explode(F.sequence(F.lit(1), F.lit(horizon_days)))
    ).select(
        "post_id",
        (F.col("day0") + F.col("j")).alias("day"),
        F.lit(None).cast("bigint").alias("t"),  # sorts before the changes of the day
        (F.col("n") * (INITIAL_SCORE + 1 - F.col("j"))).alias("delta"),
    )
    in_day = Window.partitionBy("post_id", "day").orderBy("t")
    points = (
        changes.unionByName(carried)
        .repartition("post_id", "day")
        .groupBy("post_id", "day", "t")
        .agg(F.sum("delta").alias("delta"))
        .withColumn("score", F.sum("delta").over(in_day.rowsBetween(Window.unboundedPreceding, 0)))
        .where(F.col("t").isNotNull() & (F.col("delta") != 0))
        .withColumns({"next": F.lead("t").over(in_day), "is_first": F.lag("t").over(in_day).isNull()})
    )
    points = cut(points.select("post_id", "t", "score", "next", "is_first"), "score_changes")
    # Two rows per thread and day at most.
    edges = points.where(F.col("is_first") | F.col("next").isNull())
    later = F.lead("t").over(Window.partitionBy("post_id").orderBy("t"))
    last = edges.withColumn("later", later).where(F.col("next").isNull()).select("post_id", "t", "score", F.col("later").alias("next"))
    return points.where(F.col("next").isNotNull()).select("post_id", "t", "score", "next").unionByName(last).where(F.col("score") > 0).select(
        "post_id", F.timestamp_micros("t").alias("start_ts"), F.timestamp_micros("next").alias("end_ts"), "score"
    )


def scores_at(elements: DataFrame, moments: DataFrame, horizon_days: int = HORIZON_DAYS, turn: str | None = None) -> DataFrame:
    """``moments`` (``post_id, ts`` and any other columns) with the thread's ``score`` at that time.

    An element adds its full value when it is written and loses a point at each of
    its day marks, so a score is the running sum of these steps. They add up to zero
    for every thread, which lets one running sum go through all threads in turn: it is
    taken in blocks of equal size, and a viral thread is spread over many of them.
    Elements later than a moment do not count; a thread without any scores 0.
    With ``turn``, a column of both tables, elements of the very time of a moment
    count only up to the moment's turn.
    """
    place = F.col(turn) if turn else F.lit(None).cast("bigint")
    wanted = moments.select("post_id").distinct()
    drops = [F.struct(F.lit(d * DAY_MICROS).alias("after"), F.lit(-1).alias("step")) for d in range(1, horizon_days)]
    left = INITIAL_SCORE - horizon_days + 1  # what an element is still worth on its last day
    steps = F.array(
        F.struct(F.lit(0).cast("bigint").alias("after"), F.lit(INITIAL_SCORE).alias("step")),
        *drops,
        F.struct(F.lit(horizon_days * DAY_MICROS).alias("after"), F.lit(-left).alias("step")),
    )
    marks = elements.join(wanted, "post_id", "left_semi").select("post_id", micros("ts").alias("t"), place.alias("turn"), F.explode(steps).alias("s"))
    written = F.when(F.col("s.after") == 0, F.col("turn"))  # points are lost before anything else happens at that time
    points = marks.groupBy("post_id", (F.col("t") + F.col("s.after")).alias("at"), written.alias("turn")).agg(F.sum("s.step").alias("step")).select(
        "post_id", "at", "turn", "step", F.lit(None).cast(moments.schema).alias("moment")
    ).unionByName(
        moments.select("post_id", micros("ts").alias("at"), place.alias("turn"), F.lit(0).cast("bigint").alias("step"), F.struct(*moments.columns).alias("moment"))
    )
    ranked = numbered(points, "post_id", "at", "turn", F.col("moment").isNotNull()).withColumn("block", F.expr(f"number div {BLOCK_ROWS}"))
    before = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    carried = ranked.groupBy("block").agg(F.sum("step").alias("sum")).select(  # one row per block
        "block", F.coalesce(F.sum("sum").over(before), F.lit(0)).alias("carry")
    )
    running = Window.partitionBy("block").orderBy("number").rowsBetween(Window.unboundedPreceding, 0)
    return (
        ranked.withColumn("within", F.sum("step").over(running))
        .where(F.col("moment").isNotNull())
        .join(carried, "block")
        .select("moment.*", (F.col("within") + F.col("carry")).alias("score"))
    )


def clock_rewinds(elements: DataFrame) -> DataFrame:
    """Elements whose time is earlier than that of the element just before them by arrival.

    The arrival order is cut into blocks of equal size. The previous element is found
    inside a block, and for a block's first element, as the last one of the block before.
    """
    e = numbered(elements.select("seq", "ts"), "seq").withColumn("block", F.expr(f"number div {BLOCK_ROWS}"))
    last = e.groupBy((F.col("block") + 1).alias("block")).agg(F.max_by("ts", "seq").alias("carry"))
    return (
        e.withColumn("prev_ts", F.lag("ts").over(Window.partitionBy("block").orderBy("number")))
        .join(last, "block", "left")
        .select("seq", "ts", F.coalesce("prev_ts", "carry").alias("prev_ts"))
        .where(F.col("ts") < F.col("prev_ts"))
    )
