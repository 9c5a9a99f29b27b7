"""Thread structure over the root map: edges, orphans, membership, nesting, cycles.

Every function takes cleaned inputs (see :mod:`threadrank.sources.tables`) and,
where the rule depends on roots, the root map from
:func:`threadrank.operators.roots.resolve_roots`.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadrank.session import cut


def direct_comments(comments: DataFrame) -> DataFrame:
    """Deliveries that name a post, whether or not the post exists."""
    return comments.where(F.col("parent_post_id").isNotNull()).select("seq", "comment_id", "parent_post_id")


def reply_edges(comments: DataFrame) -> DataFrame:
    """``(parent_comment_id, comment_id)`` edges of deliveries that name a comment."""
    return comments.where(F.col("parent_comment_id").isNotNull()).select(
        "seq", "parent_comment_id", "comment_id"
    )


def comments_on_known_posts(anchored: DataFrame) -> DataFrame:
    """Deliveries whose named post had already arrived, expired or not."""
    return anchored.where(F.col("anchored")).select("seq", "comment_id", F.col("parent_post_id").alias("post_id"))


def first_accepted(roots: DataFrame) -> DataFrame:
    """Per comment id, its earliest accepted delivery: ``comment_id, first_seq, post_id, depth``."""
    return roots.groupBy("comment_id").agg(
        F.min("seq").alias("first_seq"),
        F.min_by("post_id", "seq").alias("post_id"),
        F.min_by("depth", "seq").alias("depth"),
    )


def parent_root_lookup(comments: DataFrame, roots: DataFrame) -> DataFrame:
    """One hop: each reply delivery gets the root of its parent's earliest accepted delivery.

    The root is null unless that delivery arrived before the reply. It is
    computed for every reply, even one whose named post would win.
    """
    parents = first_accepted(roots).select(
        F.col("comment_id").alias("parent_comment_id"), "first_seq", F.col("post_id").alias("parent_root")
    )
    return (
        comments.where(F.col("parent_comment_id").isNotNull())
        .join(parents, "parent_comment_id", "left")
        .select(
            "seq",
            "comment_id",
            F.when(F.col("first_seq") < F.col("seq"), F.col("parent_root")).alias("post_id"),
        )
    )


def orphan_comments(comments: DataFrame, roots: DataFrame) -> DataFrame:
    """Deliveries that never find a root post."""
    return comments.join(roots.select("seq"), "seq", "left_anti").select("seq", "comment_id")


def thread_elements(posts: DataFrame, roots: DataFrame) -> DataFrame:
    """Bag union of post deliveries and accepted comment deliveries, keyed by root post.

    Columns: seq, post_id, ts, is_post, batch_no.
    """
    return posts.select("seq", "post_id", "ts", F.lit(True).alias("is_post"), "batch_no").unionByName(
        roots.select("seq", "post_id", "ts", F.lit(False).alias("is_post"), "batch_no")
    )


def thread_membership(posts: DataFrame, comments: DataFrame, roots: DataFrame) -> DataFrame:
    """Distinct ``(post_id, comment_id)`` pairs where the comment belongs to the post's thread.

    A comment belongs if a delivery names the post (and the post exists), or
    names no post and answers a comment whose accepted deliveries have that
    root. The two cases are separate equi joins, so the OR never becomes a
    nested loop.
    """
    known = posts.select("post_id").distinct()
    named = comments.where(F.col("parent_post_id").isNotNull()).select(
        F.col("parent_post_id").alias("post_id"), "comment_id"
    ).join(known, "post_id", "left_semi")
    parent_roots = roots.select(F.col("comment_id").alias("parent_comment_id"), "post_id").distinct()
    answered = (
        comments.where(F.col("parent_post_id").isNull() & F.col("parent_comment_id").isNotNull())
        .select("comment_id", "parent_comment_id")
        .distinct()
        .join(parent_roots, "parent_comment_id")
        .select("post_id", "comment_id")
    )
    return named.unionByName(answered).distinct()


def thread_comments(posts: DataFrame, roots: DataFrame) -> DataFrame:
    """Each post with its thread's accepted deliveries nested in arrival order."""
    nested = roots.groupBy("post_id").agg(
        F.array_sort(F.collect_list(F.struct("seq", "comment_id"))).alias("comments")
    )
    empty = F.array().cast("array<struct<seq:bigint,comment_id:bigint>>")
    return (
        posts.select("post_id")
        .distinct()
        .join(nested, "post_id", "left")
        .select("post_id", F.coalesce("comments", empty).alias("comments"))
        .withColumn("n_comments", F.size("comments").cast("bigint"))
    )


def early_children(posts: DataFrame, comments: DataFrame, roots: DataFrame) -> DataFrame:
    """Orphans whose named post or parent comment shows up after them.

    ``parent_seq`` is the smallest later delivery of the named post, or the
    smallest later accepted delivery of the named parent comment.
    """
    orphans = comments.join(roots.select("seq"), "seq", "left_anti").select(
        "seq", "comment_id", "parent_post_id", "parent_comment_id"
    )
    later_posts = (
        orphans.where(F.col("parent_post_id").isNotNull())
        .join(posts.select(F.col("post_id").alias("parent_post_id"), F.col("seq").alias("parent_seq")), "parent_post_id")
        .where(F.col("parent_seq") > F.col("seq"))
        .select("seq", "comment_id", "parent_seq")
    )
    later_parents = (
        orphans.where(F.col("parent_comment_id").isNotNull())
        .join(
            roots.select(F.col("comment_id").alias("parent_comment_id"), F.col("seq").alias("parent_seq")),
            "parent_comment_id",
        )
        .where(F.col("parent_seq") > F.col("seq"))
        .select("seq", "comment_id", "parent_seq")
    )
    return later_posts.unionByName(later_parents).groupBy("seq", "comment_id").agg(
        F.min("parent_seq").alias("parent_seq")
    )


def reply_cycles(comments: DataFrame) -> DataFrame:
    """Comments on a directed cycle of ``comment_id -> parent_comment_id`` edges.

    ``cycle_length`` is the number of distinct comments on the shortest cycle
    through the comment (1 for a self reference).

    A comment normally has a larger id than its parent. On a cycle, the comment
    with the smallest id has not, so the search starts from the few replies whose
    parent's id is not below their own, and follows parents only while their ids
    stay at or above the start. All other replies are only looked up.
    """
    edges = cut(
        comments.where(F.col("parent_comment_id").isNotNull())
        .select(F.col("comment_id").alias("src"), F.col("parent_comment_id").alias("dst"))
        .distinct(),
        "reply_edges",
    )
    starts = edges.where("dst >= src").select(F.col("src").alias("low"), F.col("src").alias("at")).distinct()
    above = _reachable(starts, lambda ends: edges.join(ends, F.col("src") == F.col("at")).where("dst >= low").select("low", F.col("dst").alias("at")))
    walked = cut(edges.join(above, F.col("src") == F.col("at")).where("dst >= low").select("low", "src", "dst"), "walked_edges")
    into = walked.withColumnRenamed("dst", "at")
    back = _reachable(starts, lambda ends: into.join(ends, ["low", "at"]).select("low", F.col("src").alias("at")))
    return _shortest_cycles(cut(into.join(back, ["low", "at"]).select("src", F.col("at").alias("dst")).distinct(), "cycle_edges"))


def _reachable(starts: DataFrame, step: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """All ``low, at`` that repeated steps reach from ``starts``, these included."""
    ends = seen = cut(starts, "reached")
    while not ends.isEmpty():
        ends = cut(step(ends).distinct().join(seen, ["low", "at"], "left_anti"), "reached")
        seen = cut(seen.unionByName(ends), "reached")
    return seen


def _shortest_cycles(edges: DataFrame) -> DataFrame:
    """Length of the shortest cycle through each node, where every edge is on a cycle.

    Paths grow from every node by one edge a round, until they return to it.
    """
    paths = cut(edges.select(F.col("src").alias("start"), F.col("dst").alias("at")), "cycle_paths")
    seen, found, length = paths, [], 1
    while not paths.isEmpty():
        closed = paths.where("start = at").select(F.col("start").alias("comment_id"), F.lit(length).cast("bigint").alias("cycle_length"))
        found.append(closed)
        open_ = paths.join(closed.select(F.col("comment_id").alias("start")), "start", "left_anti")
        longer = open_.join(edges.withColumnRenamed("src", "at"), "at").select("start", F.col("dst").alias("at")).distinct()
        paths = cut(longer.join(seen, ["start", "at"], "left_anti"), "cycle_paths")
        seen = cut(seen.unionByName(paths), "cycle_seen")
        length += 1
    if not found:
        return edges.select(F.col("src").alias("comment_id"), F.col("dst").alias("cycle_length"))
    return reduce(DataFrame.unionByName, found)


def thread_stats(posts: DataFrame, roots: DataFrame) -> DataFrame:
    """Per post: accepted comments, distinct commenters, deepest reply, last activity."""
    per_root = roots.groupBy("post_id").agg(
        F.count("*").alias("n_comments"),
        F.count_distinct("user_id").alias("n_commenters"),
        F.max("depth").alias("max_depth"),
        F.max("ts").alias("comment_ts"),
    )
    per_post = posts.groupBy("post_id").agg(F.max("ts").alias("post_ts"))
    return per_post.join(per_root, "post_id", "left").select(
        "post_id",
        F.coalesce("n_comments", F.lit(0)).cast("bigint").alias("n_comments"),
        F.coalesce("n_commenters", F.lit(0)).cast("bigint").alias("n_commenters"),
        F.coalesce("max_depth", F.lit(0)).cast("bigint").alias("max_depth"),
        F.greatest("post_ts", "comment_ts").alias("last_ts"),
    )


def thread_daily_comments(roots: DataFrame) -> DataFrame:
    """Accepted comment deliveries per thread and UTC day of their time: ``post_id, day, n_comments``."""
    return roots.groupBy("post_id", F.to_date("ts").alias("day")).agg(
        F.count("*").cast("bigint").alias("n_comments")
    )


def thread_depth_counts(roots: DataFrame) -> DataFrame:
    """Accepted comment deliveries per reply depth."""
    return roots.groupBy("depth").agg(F.count("*").cast("bigint").alias("n_rows"))


def approx_thread_commenters(roots: DataFrame) -> DataFrame:
    """Distinct commenters per thread.

    Repeated pairs of thread and commenter are dropped before the shuffle and
    spread over all tasks, so a viral thread never gathers in one; the counts
    are then exact, at any size.
    """
    return (
        roots.select("post_id", "user_id")
        .distinct()
        .groupBy("post_id")
        .agg(F.count("user_id").cast("bigint").alias("commenters"))
    )


def approx_thread_size_quantiles(
    roots: DataFrame, quantiles: tuple[float, ...] = (0.5, 0.9, 0.99, 0.999), accuracy: int = 10_000
) -> DataFrame:
    """Approximate quantiles of thread size (accepted comments per thread).

    ``percentile_approx`` keeps a mergeable sketch per partition, so no thread
    size list is ever gathered in one place; ``accuracy`` 10,000 bounds the
    rank error by ``N / 10,000``.
    """
    sizes = roots.groupBy("post_id").agg(F.count("*").alias("size"))
    qs = F.array(*[F.lit(q) for q in quantiles])
    est = sizes.agg(F.percentile_approx("size", qs, accuracy).alias("sizes"))
    return est.select(
        F.posexplode("sizes").alias("i", "size")
    ).select(
        F.element_at(qs, F.col("i") + 1).cast("double").alias("q"), F.col("size").cast("bigint").alias("size")
    )
