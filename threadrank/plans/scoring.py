"""Scoring queries over a folder of landed tables: clock, ages, scores, timelines.

Each function takes ``(spark, data_dir)``; the ``*_SQL`` constants state the
same results in DuckDB SQL for the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadrank.operators import scoring as ops
from threadrank.plans import inputs
from threadrank.plans.sql_common import with_threads
from threadrank.session import scratch_path, write_table

# Ages at the final clock: the time of the element that arrived last.
_AGES = """
, clock AS (SELECT ts AS now FROM elements ORDER BY seq DESC LIMIT 1),
ages AS (SELECT e.*, CAST(floor((epoch_us(k.now) - epoch_us(e.ts)) / 86400000000.0) AS BIGINT) AS age
         FROM elements e CROSS JOIN clock k)
"""


def event_clock(spark: SparkSession, data_dir: str) -> DataFrame:
    """The logical clock: seq and time of the last accepted element by arrival."""
    return ops.event_clock(inputs.elements(spark, data_dir))


EVENT_CLOCK_SQL = with_threads("SELECT seq, ts FROM elements ORDER BY seq DESC LIMIT 1")


def element_ages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every element's age in whole days and linear score at the final clock."""
    elements = inputs.elements(spark, data_dir)
    return ops.element_ages(elements, ops.clock_micros(elements))


ELEMENT_AGES_SQL = with_threads(_AGES + "SELECT seq, post_id, ts, age AS age_days, 10 - age AS score FROM ages")


def _recent(spark: SparkSession, data_dir: str) -> tuple[DataFrame, int | None]:
    """Elements that can still count at the final clock, and the clock.

    The horizon bound is applied to the raw tables so it reaches the scans.
    """
    clock = ops.clock_micros(inputs.elements(spark, data_dir))
    if clock is None:
        return inputs.elements(spark, data_dir), None
    return inputs.elements(spark, data_dir, after=ops.horizon_start(clock)), clock


def active_elements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Elements younger than ten days at the final clock (future ones included)."""
    elements, clock = _recent(spark, data_dir)
    return ops.active_elements(elements, clock)


ACTIVE_ELEMENTS_SQL = with_threads(_AGES + "SELECT seq, post_id, ts FROM ages WHERE age < 10")


def post_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score per thread at the final clock over its active elements."""
    elements, clock = _recent(spark, data_dir)
    return ops.post_scores(elements, clock)


POST_SCORES_SQL = with_threads(
    _AGES + "SELECT post_id, CAST(sum(10 - age) AS BIGINT) AS score FROM ages WHERE age < 10 GROUP BY post_id"
)


def top_k_posts(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """The three highest-scoring threads at the final clock."""
    elements, clock = _recent(spark, data_dir)
    return ops.top_k(ops.post_scores(elements, clock), k)


TOP_K_POSTS_SQL = with_threads(
    _AGES
    + """
, scores AS (SELECT post_id, CAST(sum(10 - age) AS BIGINT) AS score FROM ages WHERE age < 10 GROUP BY post_id)
SELECT * FROM (
    SELECT CAST(row_number() OVER (ORDER BY score DESC, post_id) AS BIGINT) AS rank, post_id, score FROM scores
) WHERE rank <= 3
"""
)


def post_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Own and total score per post, each element clamped to [0, 10]."""
    elements = inputs.elements(spark, data_dir)
    return ops.post_ledger(
        inputs.posts(spark, data_dir), inputs.root_map(spark, data_dir), ops.clock_micros(elements)
    )


POST_LEDGER_SQL = with_threads(
    _AGES
    + """
, own AS (SELECT post_id, arg_min(age, seq) AS age FROM ages WHERE is_post GROUP BY post_id),
cm AS (SELECT post_id, sum(greatest(0, least(10, 10 - age))) AS s FROM ages WHERE NOT is_post GROUP BY post_id)
SELECT own.post_id, CAST(greatest(0, least(10, 10 - own.age)) AS BIGINT) AS own_score,
       CAST(greatest(0, least(10, 10 - own.age)) + coalesce(cm.s, 0) AS BIGINT) AS total_score
FROM own LEFT JOIN cm ON cm.post_id = own.post_id
"""
)


def active_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts whose own score is still above zero, whatever their comments add."""
    elements = inputs.elements(spark, data_dir)
    return ops.active_posts(inputs.posts(spark, data_dir), ops.clock_micros(elements))


ACTIVE_POSTS_SQL = with_threads(
    _AGES
    + """
, own AS (SELECT post_id, arg_min(age, seq) AS age FROM ages WHERE is_post GROUP BY post_id)
SELECT post_id, CAST(least(10, 10 - age) AS BIGINT) AS own_score FROM own WHERE age < 10
"""
)


def revived_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Threads that still score although the post itself has expired."""
    elements = inputs.elements(spark, data_dir)
    return ops.revived_posts(inputs.posts(spark, data_dir), elements, ops.clock_micros(elements))


REVIVED_POSTS_SQL = with_threads(
    _AGES
    + """
SELECT post_id, CAST(sum(10 - age) FILTER (WHERE age < 10) AS BIGINT) AS score FROM ages GROUP BY post_id
HAVING count(*) FILTER (WHERE age < 10) > 0 AND count(*) FILTER (WHERE is_post AND age < 10) = 0
"""
)


def daily_post_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Thread scores at the end of every day of the feed, in event time."""
    return ops.daily_post_scores(inputs.elements(spark, data_dir))


_DAILY = """
, days AS (SELECT CAST(d AS DATE) AS day
           FROM (SELECT min(CAST(ts AS DATE)) AS lo, max(CAST(ts AS DATE)) AS hi FROM elements) b,
                generate_series(CAST(b.lo AS TIMESTAMP), CAST(b.hi AS TIMESTAMP), INTERVAL 1 DAY) g(d)),
daily AS (
    SELECT day, post_id, CAST(sum(10 - age) AS BIGINT) AS score FROM (
        SELECT d.day, e.post_id,
               CAST(floor((epoch_us(CAST(d.day + 1 AS TIMESTAMP)) - epoch_us(e.ts)) / 86400000000.0) AS BIGINT) AS age
        FROM days d JOIN elements e ON e.ts < CAST(d.day + 1 AS TIMESTAMP)
    ) WHERE age < 10 GROUP BY day, post_id)
"""

DAILY_POST_SCORES_SQL = with_threads(_DAILY + "SELECT day, post_id, score FROM daily")


def daily_top_posts(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """The three leading threads at the end of each day, in event time."""
    return ops.daily_top_posts(ops.daily_post_scores(inputs.elements(spark, data_dir)), k)


DAILY_TOP_POSTS_SQL = with_threads(
    _DAILY
    + """
SELECT * FROM (
    SELECT day, CAST(row_number() OVER (PARTITION BY day ORDER BY score DESC, post_id) AS BIGINT) AS rank,
           post_id, score FROM daily
) WHERE rank <= 3
"""
)


def score_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per thread, maximal time intervals of constant positive score, in event time."""
    return ops.score_intervals(inputs.elements(spark, data_dir))


SCORE_INTERVALS_SQL = with_threads(
    """
, marks AS (SELECT DISTINCT post_id, ts + j * INTERVAL 1 DAY AS t
            FROM elements, range(0, 11) r(j)),
at_mark AS (
    SELECT m.post_id, m.t,
           coalesce(sum(10 - CAST(floor((epoch_us(m.t) - epoch_us(e.ts)) / 86400000000.0) AS BIGINT)), 0) AS score
    FROM marks m LEFT JOIN elements e
      ON e.post_id = m.post_id AND e.ts <= m.t AND m.t < e.ts + INTERVAL 10 DAY
    GROUP BY m.post_id, m.t),
seq AS (SELECT post_id, t, score,
               lag(score, 1, 0) OVER (PARTITION BY post_id ORDER BY t) AS prev
        FROM at_mark),
bounds AS (SELECT post_id, t, score, lead(t) OVER (PARTITION BY post_id ORDER BY t) AS next_t
           FROM seq WHERE score <> prev)
SELECT post_id, t AS start_ts, next_t AS end_ts, CAST(score AS BIGINT) AS score FROM bounds WHERE score > 0
"""
)


def clock_rewinds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Late accepted elements that move the event clock backwards."""
    return ops.clock_rewinds(inputs.elements(spark, data_dir))


CLOCK_REWINDS_SQL = with_threads(
    """
SELECT seq, ts, prev_ts FROM (
    SELECT seq, ts, lag(ts) OVER (ORDER BY seq) AS prev_ts FROM elements
) WHERE ts < prev_ts
"""
)


def retire_threads(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Move threads with nothing under ten days old to an archive; returns one row per thread moved.

    Writes two new tables of thread elements under ``out_dir``: ``live=false``
    is the archive and ``live=true`` what stays, beside the root map
    (``roots``) and all post ids (``posts``), with which a later comment finds
    its thread again and revives it.
    """
    out = out_dir or scratch_path(spark, "retired")
    elements = inputs.elements(spark, data_dir)
    clock = ops.clock_micros(elements)
    last = elements.groupBy("post_id").agg(F.max("ts").alias("last_ts"))
    alive = F.lit(False) if clock is None else F.col("last_ts") > ops.horizon_start(clock)
    write_table(elements.join(last, "post_id").withColumn("live", alive), f"{out}/elements", ["live"])
    write_table(inputs.root_map(spark, data_dir).select("seq", "comment_id", "post_id", "depth"), f"{out}/roots")
    write_table(inputs.posts(spark, data_dir).groupBy("post_id").agg(F.min("seq").alias("seq")), f"{out}/posts")
    stored = spark.read.schema("post_id bigint, last_ts timestamp, live boolean").parquet(f"{out}/elements")
    return stored.where("not live").groupBy("post_id").agg(F.count("*").alias("n_elements"), F.max("last_ts").alias("last_ts"))


RETIRE_THREADS_SQL = with_threads(
    """
SELECT post_id, count(*) AS n_elements, max(ts) AS last_ts FROM elements GROUP BY post_id
HAVING epoch_us((SELECT arg_max(ts, seq) FROM elements)) - epoch_us(max(ts)) >= 864000000000
"""
)
