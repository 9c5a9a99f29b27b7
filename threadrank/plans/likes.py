"""Queries over likes and friendships.

Each function takes ``(spark, data_dir)``; the ``*_SQL`` constants state the
same results in DuckDB SQL for the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadrank.functions.columns import age_days, linear_score
from threadrank.operators import likes as ops
from threadrank.operators.numbering import numbered
from threadrank.operators.scoring import clock_micros, horizon_start, scores_at
from threadrank.operators.threads import first_accepted
from threadrank.plans import inputs
from threadrank.plans.sql_common import with_threads
from threadrank.session import prepare
from threadrank.sources.tables import clean_likes, deliveries, read_table


def _likes(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_likes(read_table(prepare(spark), data_dir, "likes"))


def _comment_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return deliveries(read_table(prepare(spark), data_dir, "comments")).select("comment_id")


def comment_like_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Likes and distinct likers per known comment."""
    return ops.comment_like_counts(_likes(spark, data_dir), _comment_ids(spark, data_dir))


COMMENT_LIKE_COUNTS_SQL = """
WITH l AS (SELECT DISTINCT seq, user_id, comment_id FROM likes)
SELECT comment_id, count(*) AS n_likes, count(DISTINCT user_id) AS n_likers FROM l
WHERE comment_id IN (SELECT comment_id FROM comments) GROUP BY comment_id
"""


def thread_like_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Likes gathered by each thread's comments, attributed to the root post."""
    roots = first_accepted(inputs.root_map(spark, data_dir))
    return ops.thread_like_counts(_likes(spark, data_dir), roots)


THREAD_LIKE_COUNTS_SQL = with_threads(
    """
, l AS (SELECT DISTINCT seq, user_id, comment_id FROM likes),
cr AS (SELECT comment_id, arg_min(post_id, seq) AS post_id FROM roots GROUP BY comment_id)
SELECT cr.post_id, count(*) AS n_likes, count(DISTINCT l.user_id) AS n_likers
FROM l JOIN cr ON cr.comment_id = l.comment_id GROUP BY cr.post_id
"""
)


def like_friend_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per liked comment: its likers, how many friend circles they form, and the largest."""
    friendships = deliveries(read_table(prepare(spark), data_dir, "friendships"))
    return ops.liker_communities(_likes(spark, data_dir), friendships, _comment_ids(spark, data_dir))


LIKE_FRIEND_COMMUNITIES_SQL = """
WITH RECURSIVE
likers AS (SELECT DISTINCT comment_id, user_id FROM (SELECT DISTINCT seq, user_id, comment_id FROM likes)
           WHERE comment_id IN (SELECT comment_id FROM comments)),
f AS (SELECT DISTINCT least(user_id_1, user_id_2) AS a, greatest(user_id_1, user_id_2) AS b
      FROM friendships WHERE user_id_1 <> user_id_2),
e AS (SELECT x.comment_id, f.a, f.b FROM f JOIN likers x ON x.user_id = f.a
      JOIN likers y ON y.user_id = f.b AND y.comment_id = x.comment_id),
u AS (SELECT comment_id, a AS src, b AS dst FROM e UNION SELECT comment_id, b, a FROM e),
reach(comment_id, src, dst) AS (
    SELECT comment_id, user_id, user_id FROM likers
    UNION
    SELECT r.comment_id, r.src, u.dst FROM reach r JOIN u ON u.comment_id = r.comment_id AND u.src = r.dst
),
lab AS (SELECT comment_id, src AS node, min(dst) AS label FROM reach GROUP BY comment_id, src),
sizes AS (SELECT comment_id, label, count(*) AS size FROM lab GROUP BY comment_id, label)
SELECT comment_id, CAST(sum(size) AS BIGINT) AS n_likers, count(*) AS communities,
       CAST(max(size) AS BIGINT) AS largest_community
FROM sizes GROUP BY comment_id
"""


def comment_like_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """All comments ranked by recent likes: ten points a like, less one per day, over ten days."""
    dated = _likes(spark, data_dir).where(F.col("ts").isNotNull())
    likes = dated.join(_comment_ids(spark, data_dir).distinct(), "comment_id", "left_semi")
    clock = clock_micros(likes)
    if clock is None:
        return spark.createDataFrame([], "rank bigint, comment_id bigint, n_likes bigint, score bigint")
    active = likes.where(F.col("ts") > horizon_start(clock))
    points = linear_score(age_days(F.timestamp_micros(F.lit(clock)), "ts"))
    scored = active.groupBy("comment_id").agg(F.count("*").alias("n_likes"), F.sum(points).alias("score"))
    ranked = numbered(scored, F.col("score").desc(), F.col("comment_id").asc())
    return ranked.select((F.col("number") + 1).alias("rank"), "comment_id", "n_likes", "score")


COMMENT_LIKE_RANKING_SQL = """
WITH l AS (SELECT DISTINCT seq, ts, user_id, comment_id FROM likes
           WHERE ts IS NOT NULL AND comment_id IN (SELECT comment_id FROM comments)),
aged AS (SELECT comment_id, CAST(floor((epoch_us((SELECT arg_max(ts, seq) FROM l)) - epoch_us(ts)) / 86400000000.0) AS BIGINT) AS age FROM l),
s AS (SELECT comment_id, count(*) AS n_likes, CAST(sum(10 - age) AS BIGINT) AS score FROM aged WHERE age < 10 GROUP BY comment_id)
SELECT row_number() OVER (ORDER BY score DESC, comment_id) AS rank, comment_id, n_likes, score FROM s
"""


def scores_at_likes(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every like, how high the liked comment's thread stood when it was given."""
    likes = _likes(spark, data_dir).where(F.col("ts").isNotNull()).select("seq", "ts", "comment_id")
    roots = first_accepted(inputs.root_map(spark, data_dir)).select("comment_id", "post_id")
    return scores_at(inputs.elements(spark, data_dir), likes.join(roots, "comment_id").select("seq", "ts", "comment_id", "post_id"))


SCORES_AT_LIKES_SQL = with_threads(
    """
, l AS (SELECT DISTINCT seq, ts, comment_id FROM likes WHERE ts IS NOT NULL),
cr AS (SELECT comment_id, arg_min(post_id, seq) AS post_id FROM roots GROUP BY comment_id)
SELECT l.seq, l.ts, l.comment_id, cr.post_id,
       CAST(coalesce(sum(10 - (epoch_us(l.ts) - epoch_us(e.ts)) // 86400000000), 0) AS BIGINT) AS score
FROM l JOIN cr ON cr.comment_id = l.comment_id
LEFT JOIN elements e ON e.post_id = cr.post_id AND e.ts <= l.ts AND epoch_us(l.ts) - epoch_us(e.ts) < 864000000000
GROUP BY ALL
"""
)
