"""Thread-structure queries over a folder of landed tables.

Each function takes ``(spark, data_dir)`` and returns a DataFrame. The
``*_SQL`` constants state the same results in plain DuckDB SQL over the tables
registered as views under their names; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadrank.operators import threads as ops
from threadrank.plans import inputs
from threadrank.plans.sql_common import with_threads
from threadrank.sources.tables import all_comment_deliveries, deliveries, read_table


def resolve_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Root map: each accepted comment delivery with its thread's root post and depth.

    The map is written as a table (see :func:`threadrank.plans.inputs.root_map`).
    """
    return inputs.root_map(spark, data_dir).select("seq", "ts", "comment_id", "post_id", "depth")


RESOLVE_ROOTS_SQL = with_threads("SELECT seq, ts, comment_id, post_id, depth FROM roots")


def direct_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Comment deliveries that name a post, whether or not it exists."""
    return ops.direct_comments(inputs.comments(spark, data_dir))


DIRECT_COMMENTS_SQL = with_threads("SELECT seq, comment_id, pp AS parent_post_id FROM c WHERE pp IS NOT NULL")


def reply_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reply edges (parent comment, child comment), self references kept."""
    return ops.reply_edges(inputs.comments(spark, data_dir))


REPLY_EDGES_SQL = with_threads("SELECT seq, pc AS parent_comment_id, comment_id FROM c WHERE pc IS NOT NULL")


def comments_on_known_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Comment deliveries whose named post had already arrived."""
    return ops.comments_on_known_posts(inputs.anchored_comments(spark, data_dir))


COMMENTS_ON_KNOWN_POSTS_SQL = with_threads(
    "SELECT seq, comment_id, pp AS post_id FROM ca WHERE anchored"
)


def parent_root_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """One hop: each reply delivery with the root of its parent's earliest accepted delivery."""
    return ops.parent_root_lookup(inputs.comments(spark, data_dir), inputs.root_map(spark, data_dir))


PARENT_ROOT_LOOKUP_SQL = with_threads(
    """
SELECT c.seq, c.comment_id,
       (SELECT r.post_id FROM roots r WHERE r.comment_id = c.pc AND r.seq < c.seq
        ORDER BY r.seq LIMIT 1) AS post_id
FROM c WHERE c.pc IS NOT NULL
"""
)


def orphan_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Comment deliveries that never find a root post."""
    return ops.orphan_comments(inputs.comments(spark, data_dir), inputs.root_map(spark, data_dir))


ORPHAN_COMMENTS_SQL = with_threads(
    "SELECT seq, comment_id FROM c WHERE seq NOT IN (SELECT seq FROM roots)"
)


def thread_elements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Post deliveries and accepted comment deliveries, keyed by root post."""
    return inputs.elements(spark, data_dir).select("seq", "post_id", "ts", "is_post")


THREAD_ELEMENTS_SQL = with_threads("SELECT seq, post_id, ts, is_post FROM elements")


def thread_membership(spark: SparkSession, data_dir: str) -> DataFrame:
    """(post, comment) pairs where the comment belongs to the post's thread."""
    return ops.thread_membership(
        inputs.posts(spark, data_dir), inputs.comments(spark, data_dir), inputs.root_map(spark, data_dir)
    )


THREAD_MEMBERSHIP_SQL = with_threads(
    """
SELECT DISTINCT c.pp AS post_id, c.comment_id FROM c WHERE c.pp IN (SELECT post_id FROM p)
UNION
SELECT DISTINCT r.post_id, c.comment_id FROM c JOIN roots r ON r.comment_id = c.pc WHERE c.pp IS NULL
"""
)


def thread_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each post with its thread's comment deliveries nested in arrival order."""
    return ops.thread_comments(inputs.posts(spark, data_dir), inputs.root_map(spark, data_dir))


THREAD_COMMENTS_SQL = with_threads(
    """
SELECT ids.post_id,
       coalesce(list({'seq': r.seq, 'comment_id': r.comment_id} ORDER BY r.seq)
                FILTER (WHERE r.seq IS NOT NULL), []) AS comments,
       count(r.seq) AS n_comments
FROM (SELECT DISTINCT post_id FROM p) ids LEFT JOIN roots r ON r.post_id = ids.post_id
GROUP BY ids.post_id
"""
)


def thread_comment_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The comment deliveries of every thread, one row each, for threads of any size."""
    return inputs.root_map(spark, data_dir).select("post_id", "seq", "comment_id", "depth")


THREAD_COMMENT_ROWS_SQL = with_threads("SELECT post_id, seq, comment_id, depth FROM roots")


def reply_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Comments on reply loops, with the length of their shortest loop."""
    return ops.reply_cycles(inputs.comments(spark, data_dir))


REPLY_CYCLES_SQL = with_threads(
    """
, e AS (SELECT DISTINCT comment_id AS src, pc AS dst FROM c WHERE pc IS NOT NULL),
loop_walk(start, node, len) AS (
    SELECT src, dst, 1 FROM e
    UNION
    SELECT w.start, e.dst, w.len + 1 FROM loop_walk w JOIN e ON e.src = w.node
    WHERE w.node <> w.start AND w.len < (SELECT count(*) FROM e)
)
SELECT start AS comment_id, CAST(min(len) AS BIGINT) AS cycle_length FROM loop_walk WHERE node = start GROUP BY start
"""
)


def early_children(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orphans that arrived before their named post or parent comment."""
    return ops.early_children(
        inputs.posts(spark, data_dir), inputs.comments(spark, data_dir), inputs.root_map(spark, data_dir)
    )


EARLY_CHILDREN_SQL = with_threads(
    """
, orphans AS (SELECT * FROM c WHERE seq NOT IN (SELECT seq FROM roots)),
later AS (
    SELECT o.seq, o.comment_id, p.seq AS parent_seq FROM orphans o JOIN p ON p.post_id = o.pp WHERE p.seq > o.seq
    UNION ALL
    SELECT o.seq, o.comment_id, r.seq FROM orphans o JOIN roots r ON r.comment_id = o.pc WHERE r.seq > o.seq
)
SELECT seq, comment_id, min(parent_seq) AS parent_seq FROM later GROUP BY seq, comment_id
"""
)


def thread_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per post: accepted comments, distinct commenters, deepest reply and last activity."""
    return ops.thread_stats(inputs.posts(spark, data_dir), inputs.root_map(spark, data_dir))


THREAD_STATS_SQL = with_threads(
    """
SELECT ids.post_id,
       count(r.seq) AS n_comments,
       count(DISTINCT r.user_id) AS n_commenters,
       CAST(coalesce(max(r.depth), 0) AS BIGINT) AS max_depth,
       greatest(max(ids.post_ts), max(r.ts)) AS last_ts
FROM (SELECT post_id, max(ts) AS post_ts FROM p GROUP BY post_id) ids
LEFT JOIN roots r ON r.post_id = ids.post_id
GROUP BY ids.post_id
"""
)


def thread_daily_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted comment deliveries per thread and day, to follow how threads grow."""
    return ops.thread_daily_comments(inputs.root_map(spark, data_dir))


THREAD_DAILY_COMMENTS_SQL = with_threads(
    "SELECT post_id, CAST(ts AS DATE) AS day, count(*) AS n_comments FROM roots GROUP BY post_id, CAST(ts AS DATE)"
)


def thread_depth_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted comment deliveries per reply depth."""
    return ops.thread_depth_counts(inputs.root_map(spark, data_dir))


THREAD_DEPTH_COUNTS_SQL = with_threads("SELECT depth, count(*) AS n_rows FROM roots GROUP BY depth")


def approx_thread_commenters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct commenters per thread (HyperLogLog++, well within 5%)."""
    return ops.approx_thread_commenters(inputs.root_map(spark, data_dir))


def approx_thread_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quantiles (0.5, 0.9, 0.99, 0.999) of accepted comments per thread."""
    return ops.approx_thread_size_quantiles(inputs.root_map(spark, data_dir))


def redeliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts and comments delivered more than once under different arrival numbers."""
    posts = deliveries(read_table(spark, data_dir, "posts")).select(
        F.lit("post").alias("kind"), F.col("post_id").alias("id"), "seq"
    )
    comments = all_comment_deliveries(read_table(spark, data_dir, "comments")).select(
        F.lit("comment").alias("kind"), F.col("comment_id").alias("id"), "seq"
    )
    return (
        posts.unionByName(comments)
        .groupBy("kind", "id")
        .agg(
            F.count("*").cast("bigint").alias("deliveries"),
            F.min("seq").alias("first_seq"),
            F.max("seq").alias("last_seq"),
        )
        .where(F.col("deliveries") > 1)
    )


REDELIVERIES_SQL = """
SELECT kind, id, count(DISTINCT seq) AS deliveries, min(seq) AS first_seq, max(seq) AS last_seq
FROM (SELECT 'post' AS kind, post_id AS id, seq FROM posts
      UNION ALL SELECT 'comment', comment_id, seq FROM comments)
GROUP BY kind, id HAVING count(DISTINCT seq) > 1
"""
