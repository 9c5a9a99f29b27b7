"""Root resolution: attach every comment delivery to the post at the root of its thread.

Comment deliveries are resolved in arrival (``seq``) order:

* a delivery whose ``parent_post_id`` names a post with an earlier delivery
  takes that post as root, at depth 1 (a known post wins);
* otherwise, if ``parent_comment_id`` names a comment with an earlier
  accepted delivery, it takes the root of that comment's *earliest* accepted
  delivery, one level deeper;
* otherwise it is an orphan, and stays one even if its parent shows up later.

A one-delivery-at-a-time replay would need one step per level of the deepest
reply chain. Instead the forest is resolved with pointer doubling: every
delivery points one hop up, and each round replaces a pointer by its target's
pointer, so a chain of length ``d`` resolves in ``log2(d)`` joins. Rounds only
carry the deliveries that are still climbing; resolved ones are written once
and used as the lookup side. Edges always point to a smaller ``seq``, so cycles
and self references cannot loop: they end at a delivery with no earlier parent
and come out as orphans.

Acceptance is found first, on the forest where a reply points at the latest
earlier delivery of its parent comment. That is exact whenever all deliveries
of a comment carry the same parent pointers (a redelivery repeats its payload):
then a comment's accepted deliveries are exactly those from its first accepted
one on, so "some earlier delivery is accepted" equals "the latest earlier
delivery is accepted". Chains therefore end at replies to a comment that is
delivered with different parents; those few comments are settled on their own.
Roots and depths are then found on the forest of chosen
parents (the earliest accepted delivery of the parent comment).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadrank.session import cut, cut_grid
from threadrank.sources.tables import clean_comments, clean_posts, in_range_of



def climb(nodes: DataFrame, max_rounds: int = 64) -> DataFrame:
    """Follow pointers to the end of each chain by pointer doubling.

    ``nodes`` has ``node`` (unique BIGINT), ``ptr`` (the next node, null at a
    terminal) and ``value`` (meaningful at terminals). Every ``ptr`` must name
    an existing node and chains must not loop. Returns ``node``, ``value`` of
    its terminal and ``hops``, the number of edges walked.

    Each round is written once, split into finished and still-climbing rows,
    and finished rows are never rewritten. Only nodes with a child can ever be
    a pointer's target (an ancestor of a target is one too), so they are kept
    apart and only they are read as the lookup side of the next rounds; in a
    reply forest most nodes are leaves.
    """
    value_type = nodes.schema["value"].dataType.simpleString()
    parents = nodes.where(F.col("ptr").isNotNull()).select(F.col("ptr").alias("node")).distinct()
    tagged = nodes.join(parents.withColumn("has_child", F.lit(True)), "node", "left").select(
        "node",
        "ptr",
        F.when(F.col("ptr").isNull(), F.lit(0)).otherwise(F.lit(1)).cast("bigint").alias("hops"),
        F.when(F.col("ptr").isNull(), F.col("value")).alias("value"),
        F.col("ptr").isNull().alias("finished"),
        F.coalesce("has_child", F.lit(False)).alias("has_child"),
    )
    grid = cut_grid(tagged, "finished", "has_child", "climb")
    done_parts: list[DataFrame] = []
    lookup_parts: list[DataFrame] = []

    def collect(grid) -> DataFrame | None:
        for has_child in (True, False):
            part = grid[(True, has_child)]
            if part is not None:
                done_parts.append(part.select("node", "hops", "value"))
                if has_child:
                    lookup_parts.append(part.select("node", "hops", "value"))
        climbing = [
            grid[(False, h)].select("node", "ptr", "hops", F.lit(h).alias("has_child"))
            for h in (True, False)
            if grid[(False, h)] is not None
        ]
        return _union_all(climbing) if climbing else None

    active = collect(grid)
    for _ in range(max_rounds):
        if active is None:
            break
        lookup = _union_all(
            [part.select("node", F.lit(None).cast("bigint").alias("ptr"), "hops", "value") for part in lookup_parts]
            + [
                active.where(F.col("has_child")).select(
                    "node", "ptr", "hops", F.lit(None).cast(value_type).alias("value")
                )
            ]
        ).select(
            F.col("node").alias("t_node"),
            F.col("ptr").alias("t_ptr"),
            F.col("hops").alias("t_hops"),
            F.col("value").alias("t_value"),
        )
        step = active.join(lookup, active["ptr"] == lookup["t_node"], "inner").select(
            "node",
            F.col("t_ptr").alias("ptr"),
            (F.col("hops") + F.col("t_hops")).alias("hops"),
            F.col("t_value").alias("value"),
            F.col("t_ptr").isNull().alias("finished"),
            "has_child",
        )
        active = collect(cut_grid(step, "finished", "has_child", "climb"))
    else:
        raise RuntimeError("pointer chains did not end; the input has a cycle")
    if not done_parts:
        return nodes.select("node", F.lit(0).cast("bigint").alias("hops"), "value").where(F.lit(False))
    return _union_all(done_parts)


def _union_all(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def spread_left_join(rows: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Left join on a key that is null for many rows.

    Those rows match nothing, yet a plain join sends all of them to one task;
    here a second key, which only they have, spreads them by ``seq``.
    """
    apart = F.when(F.col(key).isNull(), F.col("seq")).otherwise(F.lit(0).cast("bigint"))
    keyed = rows.withColumns({"_apart": apart, "_key": F.coalesce(F.col(key), F.lit(0).cast("bigint"))})
    table = lookup.where(F.col(key).isNotNull()).withColumn("_apart", F.lit(0).cast("bigint")).withColumnRenamed(key, "_key")
    return keyed.join(table, ["_key", "_apart"], "left").drop("_key", "_apart")


def anchor_comments(posts: DataFrame, comments: DataFrame) -> DataFrame:
    """Cleaned comment deliveries with ``anchored``: the named post arrived earlier.

    Columns: seq, batch_no, ts, comment_id, user_id, parent_comment_id,
    parent_post_id, anchored.
    """
    first_post = clean_posts(posts).groupBy(F.col("post_id").alias("parent_post_id")).agg(
        F.min("seq").alias("post_seq")
    )
    c = clean_comments(comments).select(
        "seq", "batch_no", "ts", "comment_id", "user_id", "parent_comment_id", "parent_post_id"
    )
    return spread_left_join(c, first_post, "parent_post_id").select(
        "seq",
        "batch_no",
        "ts",
        "comment_id",
        "user_id",
        "parent_comment_id",
        "parent_post_id",
        F.coalesce(F.col("post_seq") < F.col("seq"), F.lit(False)).alias("anchored"),
    )


def _changed_parents(rows: DataFrame) -> DataFrame:
    """``comment_id`` of the comments that are delivered with different parent pointers."""
    kinds = rows.groupBy("comment_id").agg(F.count_distinct(F.struct("parent_comment_id", "parent_post_id")).alias("n"))
    return kinds.where(F.col("n") > 1).select("comment_id")


def _latest_parents(rows: DataFrame, terminal: F.Column) -> DataFrame:
    """``seq, link``: for every reply, the latest earlier delivery of its parent comment."""
    replies = rows.where(~terminal & F.col("parent_comment_id").isNotNull()).select("seq", "parent_comment_id")
    earlier = rows.select(F.col("comment_id").alias("parent_comment_id"), F.col("seq").alias("prior_seq"))
    return (
        replies.join(earlier, "parent_comment_id")
        .where(F.col("prior_seq") < F.col("seq"))
        .groupBy("seq")
        .agg(F.max("prior_seq").alias("link"))
    )


def _accepted(rows: DataFrame, terminal: F.Column, changed: DataFrame) -> DataFrame:
    """Accepted deliveries (``seq``); ``terminal`` is true for those accepted whatever their parent comment.

    Replies to a comment with ``changed`` parents end a chain, as the latest
    delivery of such a comment may be lost where an earlier one was accepted.
    All others climb to the end of their chain; which of the waiting replies are
    accepted then follows from the deliveries of the changed comments alone.
    """
    waits = changed.select(F.col("comment_id").alias("parent_comment_id"), F.lit(True).alias("waits"))
    marked = cut(
        spread_left_join(rows.withColumn("terminal", terminal), waits, "parent_comment_id").withColumn(
            "waits", ~F.col("terminal") & F.coalesce("waits", F.lit(False))
        ),
        "waiting",
    )
    ends = F.col("terminal") | F.col("waits")
    nodes = marked.join(_latest_parents(marked, ends), "seq", "left").select(
        F.col("seq").alias("node"),
        F.col("link").alias("ptr"),
        F.struct("terminal", F.when(F.col("waits"), F.col("seq")).alias("reply")).alias("value"),
    )
    found = cut(climb(nodes).select(F.col("node").alias("seq"), "value.*"), "chain_ends")
    waiting = marked.where("waits").select(F.col("seq").alias("reply"), "parent_comment_id")
    given = cut(
        marked.join(changed, "comment_id", "left_semi")
        .select("seq", F.col("comment_id").alias("parent_comment_id"))
        .join(found, "seq")
        .where("terminal or reply is not null"),
        "changed_deliveries",
    )
    taken, new = None, given.where("terminal")
    while not new.isEmpty():
        first = new.groupBy("parent_comment_id").agg(F.min("seq").alias("first_seq"))
        more = waiting.join(first, "parent_comment_id").where("first_seq < reply").select("reply")
        more = cut(more if taken is None else more.join(taken, "reply", "left_anti"), "taken_replies")
        taken = more if taken is None else cut(taken.unionByName(more), "taken_replies")
        new = given.join(more, "reply", "left_semi")
    accepted = found.where("terminal").select("seq")
    return accepted if taken is None else accepted.unionByName(found.join(taken, "reply", "left_semi").select("seq"))


def resolve_roots(posts: DataFrame, comments: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """The root map: one row per accepted comment delivery.

    Columns: seq, ts, comment_id, post_id (the root post), depth (1 for a
    direct comment), user_id, batch_no.

    ``known`` is an already resolved root map of earlier deliveries (every
    one of them arrived before every row of ``comments``); ``posts`` must
    hold all posts so far. The result then covers only ``comments``, exactly
    as if everything had been resolved at once, which is how a stored map is
    extended one micro-batch at a time.
    """
    if known is not None:
        # Extending a stored map: look up only the posts and parent comments
        # this batch names, never aggregate the whole history.
        batch = clean_comments(comments)
        named_posts = batch.select(F.col("parent_post_id").alias("post_id")).where(F.col("post_id").isNotNull())
        posts = in_range_of(posts, "post_id", named_posts).join(named_posts.distinct(), "post_id", "left_semi")
        named_parents = batch.select(F.col("parent_comment_id").alias("comment_id")).where(
            F.col("comment_id").isNotNull()
        )
        known = in_range_of(known, "comment_id", named_parents).join(named_parents.distinct(), "comment_id", "left_semi")
    rows = anchor_comments(posts, comments)
    if known is not None:
        stored = known.groupBy(F.col("comment_id").alias("parent_comment_id")).agg(
            F.min_by("post_id", "seq").alias("known_root"), F.min_by("depth", "seq").alias("known_depth")
        )
        rows = spread_left_join(rows, stored, "parent_comment_id")
    else:
        rows = rows.withColumns(
            {"known_root": F.lit(None).cast("bigint"), "known_depth": F.lit(None).cast("bigint")}
        )
    rows = cut(rows, "anchored")
    known_parent = F.col("known_root").isNotNull() & ~F.col("anchored")
    terminal_value = (
        F.when(
            F.col("anchored"),
            F.struct(F.col("parent_post_id").alias("root"), F.lit(1).cast("bigint").alias("base")),
        )
        .when(
            known_parent,
            F.struct(F.col("known_root").alias("root"), (F.col("known_depth") + 1).cast("bigint").alias("base")),
        )
    )
    terminal = F.col("anchored") | known_parent
    changed = cut(_changed_parents(rows), "changed_parents")
    if changed.isEmpty():
        found = _roots_by_forest(rows, terminal, terminal_value)
        if found is not None:
            return found
    accepted = cut(rows.join(_accepted(rows, terminal, changed), "seq", "left_semi"), "accepted_rows")
    first_accepted = accepted.groupBy(F.col("comment_id").alias("parent_comment_id")).agg(
        F.min("seq").alias("parent_seq")
    )
    nodes = spread_left_join(accepted, first_accepted, "parent_comment_id").select(
        F.col("seq").alias("node"),
        F.when(~terminal, F.col("parent_seq")).alias("ptr"),
        terminal_value.alias("value"),
    )
    return _root_rows(accepted, climb(nodes))


def _root_rows(accepted: DataFrame, found: DataFrame) -> DataFrame:
    return accepted.join(found.withColumnRenamed("node", "seq"), "seq").select(
        "seq",
        "ts",
        "comment_id",
        F.col("value.root").alias("post_id"),
        (F.col("hops") + F.col("value.base")).alias("depth"),
        "user_id",
        "batch_no",
    )


def _roots_by_forest(rows: DataFrame, terminal: F.Column, terminal_value: F.Column) -> DataFrame | None:
    """Acceptance, roots and depths in one climb over latest-earlier-delivery links.

    The root and depth reached through the latest earlier delivery of the
    parent equal those of its earliest accepted delivery unless some comment
    has accepted deliveries of which only some are anchored to a post (a post
    that arrived between two deliveries). That case is detected afterwards;
    the caller then resolves roots in a second climb over chosen parents.
    """
    links = _latest_parents(rows, terminal)
    nodes = rows.select("seq", terminal.alias("terminal"), terminal_value.alias("tv")).join(links, "seq", "left").select(
        F.col("seq").alias("node"),
        F.when(~F.col("terminal"), F.col("link")).alias("ptr"),
        F.col("tv").alias("value"),
    )
    found = cut(climb(nodes).where(F.col("value").isNotNull()), "forest_roots")
    accepted = rows.join(found.select(F.col("node").alias("seq")), "seq", "left_semi")
    mixed = (
        accepted.groupBy("comment_id")
        .agg(F.count_distinct("anchored").alias("kinds"))
        .where(F.col("kinds") > 1)
    )
    if not mixed.isEmpty():
        return None
    return _root_rows(accepted, found)
