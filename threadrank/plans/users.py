"""Per user: a profile over all topics, and the threads their friends are active in."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from threadrank.operators import scoring
from threadrank.plans import inputs
from threadrank.plans.sql_common import with_threads
from threadrank.session import cut, prepare
from threadrank.sources.tables import read_table

COUNTS = ("n_posts", "n_comments", "likes_given", "likes_received", "n_friends")


def user_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user: posts, comments, likes given and received, friends, and current name.

    Each topic is reduced to one row per user before the profiles are put
    together, so neither a spam account nor a popular one gathers its rows in
    one task.
    """
    prepare(spark)
    posts, comments, likes, friendships = (read_table(spark, data_dir, n) for n in ("posts", "comments", "likes", "friendships"))
    wrote = comments.select("user_id", "comment_id").distinct()
    liked = likes.select("user_id", "comment_id").distinct()
    per_comment = liked.groupBy("comment_id").agg(F.count("*").alias("n"))
    ends = friendships.select(F.explode(F.array(F.struct("user_id_1", "user_id_2"), F.struct(F.col("user_id_2").alias("user_id_1"), F.col("user_id_1").alias("user_id_2")))).alias("e"))
    friends = ends.select(F.col("e.user_id_1").alias("user_id"), F.col("e.user_id_2").alias("other")).distinct()
    parts = [
        posts.select("user_id", "post_id").distinct().groupBy("user_id").agg(F.count("post_id").alias("n_posts")),
        wrote.groupBy("user_id").agg(F.count("comment_id").alias("n_comments")),
        liked.groupBy("user_id").agg(F.count("comment_id").alias("likes_given")),
        wrote.join(per_comment, "comment_id").groupBy("user_id").agg(F.sum("n").alias("likes_received")),
        friends.groupBy("user_id").agg(F.count_if(F.col("other") != F.col("user_id")).alias("n_friends")),
        posts.select("user_id", "user_name", "seq").unionByName(comments.select("user_id", "user_name", "seq"))
        .where(F.col("user_name").isNotNull())
        .groupBy("user_id")
        .agg(F.max(F.struct("seq", "user_name")).alias("latest")),
    ]
    together = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts).where(F.col("user_id").isNotNull())
    sums = [F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in COUNTS]
    return together.groupBy("user_id").agg(*sums, F.max("latest").alias("latest")).select("user_id", *COUNTS, F.col("latest.user_name").alias("user_name"))


USER_PROFILES_SQL = """
WITH u AS (SELECT user_id FROM posts UNION SELECT user_id FROM comments UNION SELECT user_id FROM likes
           UNION SELECT user_id_1 FROM friendships UNION SELECT user_id_2 FROM friendships),
named AS (SELECT user_id, user_name, seq FROM posts UNION SELECT user_id, user_name, seq FROM comments)
SELECT u.user_id,
       (SELECT count(DISTINCT post_id) FROM posts x WHERE x.user_id = u.user_id) AS n_posts,
       (SELECT count(DISTINCT comment_id) FROM comments x WHERE x.user_id = u.user_id) AS n_comments,
       (SELECT count(DISTINCT comment_id) FROM likes x WHERE x.user_id = u.user_id) AS likes_given,
       (SELECT count(DISTINCT (l.user_id, l.comment_id)) FROM likes l JOIN comments c ON c.comment_id = l.comment_id
        WHERE c.user_id = u.user_id) AS likes_received,
       (SELECT count(DISTINCT CASE WHEN user_id_1 = u.user_id THEN user_id_2 ELSE user_id_1 END) FROM friendships x
        WHERE (user_id_1 = u.user_id OR user_id_2 = u.user_id) AND user_id_1 <> user_id_2) AS n_friends,
       (SELECT arg_max(user_name, seq) FROM named x WHERE x.user_id = u.user_id AND user_name IS NOT NULL) AS user_name
FROM u WHERE u.user_id IS NOT NULL
"""


def friend_feeds(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Per user, the ``k`` threads in which their friends have scored most lately: ``user_id, rank, post_id, score``.

    A friend's element counts as in the thread scores at the final clock. Elements
    are summed up per author and thread before friends are looked up, so a busy
    author brings one row per thread to each friend at most.
    """
    clock = scoring.clock_micros(inputs.elements(spark, data_dir))
    since = scoring.horizon_start(clock or 0)
    written = inputs.posts(spark, data_dir, after=since).select("seq", "ts", "post_id", "user_id").unionByName(
        inputs.root_map(spark, data_dir).where(F.col("ts") > since).select("seq", "ts", "post_id", "user_id")
    )
    authors = written.select("seq", F.col("user_id").alias("friend")).where("friend is not null")
    points = scoring.element_ages(written, clock).join(authors, "seq").groupBy("friend", "post_id").agg(F.sum("score").alias("points"))
    pairs = read_table(spark, data_dir, "friendships").select("user_id_1", "user_id_2").where("user_id_1 != user_id_2")
    friends = pairs.toDF("user_id", "friend").unionByName(pairs.toDF("friend", "user_id")).distinct()
    return feeds_of_friends(friends, cut(points, "author_points"), k)


def feeds_of_friends(friends: DataFrame, points: DataFrame, k: int = 3) -> DataFrame:
    """Per user, the ``k`` threads with the most points of all friends: ``user_id, rank, post_id, score``.

    ``friends`` has one row per ``user_id`` and ``friend``, ``points`` one per
    ``friend`` and ``post_id``, all of them positive.
    """
    found = feed_candidates(friends, points, k)
    busiest = points.select(F.col("friend").alias("busiest"), "post_id", F.col("points").alias("more"))
    scores = found.join(busiest, ["busiest", "post_id"], "left").select("user_id", "post_id", (F.col("points") + F.coalesce("more", F.lit(0))).alias("score"))
    best = Window.partitionBy("user_id").orderBy(F.col("score").desc(), "post_id")
    ranked = scores.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("user_id", F.col("rank").cast("bigint").alias("rank"), "post_id", F.col("score").cast("bigint").alias("score"))


def feed_candidates(friends: DataFrame, points: DataFrame, k: int) -> DataFrame:
    """The threads that can be among a user's best: ``user_id, busiest, post_id, points``.

    ``busiest`` is the user's friend with the most threads, whose points are not in
    ``points`` yet. A thread in which only that friend is active is behind the
    friend's own ``k`` best, so no others of the friend's threads are taken. An
    author who writes everywhere and has many friends thus costs ``k`` rows for each.
    """
    threads = points.groupBy("friend").agg(F.count("*").alias("n"))
    known = cut(friends.join(threads, "friend"), "active_friends")
    busiest = known.groupBy("user_id").agg(F.max(F.struct("n", "friend")).getField("friend").alias("busiest"))
    placed = cut(known.join(busiest, "user_id").select("user_id", "friend", "busiest"), "placed_friends")
    best = Window.partitionBy("friend").orderBy(F.col("points").desc(), "post_id")
    leading = points.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("friend", "post_id", F.lit(0).alias("points"))
    others = placed.where("friend != busiest").join(points, "friend")
    rows = others.unionByName(placed.where("friend = busiest").join(leading, "friend"))
    return rows.groupBy("user_id", "busiest", "post_id").agg(F.sum("points").alias("points"))


FRIEND_FEEDS_SQL = with_threads("""
, clock AS (SELECT ts AS now FROM elements ORDER BY seq DESC LIMIT 1),
wrote AS (SELECT seq, ts, post_id, user_id FROM p UNION ALL SELECT seq, ts, post_id, user_id FROM roots),
friend AS (SELECT user_id_1 AS a, user_id_2 AS b FROM friendships UNION SELECT user_id_2, user_id_1 FROM friendships),
feed AS (SELECT f.a AS user_id, w.post_id,
                CAST(sum(10 - floor((epoch_us(now) - epoch_us(w.ts)) / 86400000000)) AS BIGINT) AS score
         FROM wrote w, clock, friend f
         WHERE f.b = w.user_id AND f.a <> f.b AND w.ts > now - INTERVAL 240 HOUR GROUP BY ALL)
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, post_id) AS rank, post_id, score
FROM feed QUALIFY rank <= 3
""")
