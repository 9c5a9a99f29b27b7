"""Streaming and incremental jobs, and the queries that run them over landed tables.

Every job reads its input with Structured Streaming's file source (a folder
of landed batch files, or one landed table file), does its work per
micro-batch in ``foreachBatch`` with the batch operators, and writes through
the idempotent sinks of :mod:`threadrank.streaming.sinks`. Each job has its
own checkpoint location, so a stopped job resumes where it left off and a
retried micro-batch leaves the stored tables as they were.

The ``(spark, data_dir)`` functions run a job over the landed tables of
``data_dir`` to completion (``availableNow``) and return its final table. With
an ``out_dir`` their tables and checkpoint stay there, and a later call with the
same folder goes on where the last one ended or was stopped.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadrank.functions.columns import DAY_MICROS, HORIZON_DAYS, micros
from threadrank.operators import state as state_ops
from threadrank.operators.leaderboard import leaderboard_boards
from threadrank.operators.threads import thread_elements
from threadrank.operators.roots import resolve_roots
from threadrank.plans.ingest import PARSED_FEED_CTES
from threadrank.plans.leaderboard import BOARDS_BY_ARRIVAL_CTES, EMITTED_ROWS_SQL
from threadrank.plans.sql_common import THREAD_CTES
from threadrank.session import cut, prepare, release_scratch, scratch_mark, scratch_path
from threadrank.sources import feed as feed_src
from threadrank.sources import snapshots as snap_src
from threadrank.sources.tables import TOPICS, all_comment_deliveries, clean_posts, deliveries, read_table
from threadrank.streaming import incremental
from threadrank.streaming.replies import posts_of_parents, reply_post_table, store_pairs
from threadrank.streaming.sinks import BATCHES_PER_PART, append_new, append_tables, append_versions, latest_versions, part_of, read_or_empty, table_exists

# ---------------------------------------------------------------------------
# Running a stream


def table_glob(data_dir: str, name: str) -> str:
    """A file-source path for one landed table, a file or a folder.

    The file source needs a folder or a pattern; this one matches the exact name alone.
    """
    return f"{data_dir.rstrip('/')}/{name}.parque[t]"


def run_stream(
    source: DataFrame,
    process: Callable[[DataFrame, int], None],
    checkpoint: str,
    available_now: bool = True,
    processing_time: str = "4 seconds",
):
    """Start ``process`` on every micro-batch of ``source``.

    With ``available_now`` the query processes what has landed and stops
    (a replay); otherwise it runs on a ``processing_time`` trigger and the
    running query is returned.
    """
    writer = source.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    if available_now:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return query
    return writer.trigger(processingTime=processing_time).start()


#: Bytes of landed files that one micro-batch takes. A micro-batch has a fixed cost of
#: many small Spark jobs, so it must not shrink to the size of the files that happen to land.
MICRO_BATCH_BYTES = 256 << 20


def file_stream(spark: SparkSession, path: str, schema) -> DataFrame:
    """A file stream of landed Parquet batches at ``path``.

    A micro-batch takes the next files up to ``MICRO_BATCH_BYTES``, one at least.
    """
    return spark.readStream.schema(schema).option("maxBytesPerTrigger", MICRO_BATCH_BYTES).parquet(path)


def _replay_ranges(df: DataFrame, width: int) -> list[tuple[int, int]]:
    """Split the arrival batches of ``df`` into consecutive ranges of ``width`` batches."""
    row = df.agg(F.min("batch_no").alias("lo"), F.max("batch_no").alias("hi")).first()
    if row is None or row["lo"] is None:
        return []
    lo, hi = row["lo"], row["hi"]
    return [(a, min(a + width - 1, hi)) for a in range(lo, hi + 1, width)]


# ---------------------------------------------------------------------------
# Event history and the root map, extended one range of batches at a time

#: Arrival batches merged per step of a replay: a week of them.
STEP_BATCHES = 7 * BATCHES_PER_PART
MERGED_SCHEMA = "reached bigint, deliveries bigint, part bigint"


def append_events(spark: SparkSession, data_dir: str, batches_per_step: int = STEP_BATCHES) -> DataFrame:
    """Append-only event history of posts and comments, landed one range of batches at a time.

    Re-landing a range leaves the history unchanged; a redelivery is kept.
    """
    prepare(spark)
    posts = read_table(spark, data_dir, "posts")
    comments = read_table(spark, data_dir, "comments")
    history = scratch_path(spark, "event_history")
    both = posts.select("batch_no").unionByName(comments.select("batch_no"))
    for lo, hi in _replay_ranges(both, batches_per_step):
        in_range = F.col("batch_no").between(lo, hi)
        incremental.append_events(history, posts.where(in_range), comments.where(in_range))
    return read_or_empty(spark, history, incremental.HISTORY_SCHEMA).select("seq", "batch_no", "kind", "id", "ts")


def reached_by_all(*topics: DataFrame) -> int | None:
    """The arrival number up to which every topic has landed, or None while one is empty."""
    ends = [t.agg(F.max("seq")).first()[0] for t in topics]
    return None if None in ends else min(ends)


def extend_root_map_steps(
    spark: SparkSession, data_dir: str, map_path: str, progress_path: str, batches_per_step: int = STEP_BATCHES
) -> DataFrame:
    """Extend the stored root map at ``map_path`` range by range, resuming after the last merged delivery.

    Deliveries are merged up to the arrival number that both topics have reached,
    since a post that still has to land could change what comes after it. The rest
    is resolved for the result but not stored. A new delivery from before the
    merged ones is refused.
    """
    posts = read_table(spark, data_dir, "posts")
    comments = read_table(spark, data_dir, "comments")
    progress = read_or_empty(spark, progress_path, MERGED_SCHEMA)
    done, merged = progress.agg(F.max("reached"), F.max_by("deliveries", "reached")).first()
    if done is not None and _deliveries_until(posts, comments, done) != merged:
        raise ValueError(f"new deliveries from before {done}, which had been processed, have landed: input files are out of order")
    upto = reached_by_all(posts, comments)
    ready = F.col("seq") <= F.lit(upto)
    if done is not None:
        ready &= F.col("seq") > done
    both = posts.select("seq", "batch_no").unionByName(comments.select("seq", "batch_no")).where(ready)
    for lo, hi in _replay_ranges(both, batches_per_step):
        step = ready & F.col("batch_no").between(lo, hi)
        bound = both.where(F.col("batch_no").between(lo, hi)).agg(F.max("seq")).first()[0]
        if bound is None:
            continue
        incremental.extend_root_map(map_path, posts.where(F.col("seq") <= bound), comments.where(step))
        merged = [(bound, _deliveries_until(posts, comments, bound), 0)]
        append_new(spark.createDataFrame(merged, MERGED_SCHEMA), progress_path, keys=("reached",))
    stored = read_or_empty(spark, map_path, incremental.ROOT_MAP_SCHEMA)
    rest = comments if upto is None else comments.where(F.col("seq") > upto)
    return stored.unionByName(resolve_roots(posts, rest, known=stored).withColumn("part", part_of("batch_no")))


def _deliveries_until(posts: DataFrame, comments: DataFrame, seq: int) -> int:
    """How many deliveries of both topics arrived up to ``seq``, copies counted once."""
    both = posts.select("seq").unionByName(comments.select("seq"))
    return both.where(F.col("seq") <= seq).distinct().count()


def extend_root_map(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The root map maintained incrementally: each range of batches resolved against the map so far."""
    prepare(spark)
    base = out_dir or scratch_path(spark, "root_map_job")
    stored = extend_root_map_steps(spark, data_dir, f"{base}/root_map", f"{base}/progress")
    return stored.select("seq", "ts", "comment_id", "post_id", "depth")


# ---------------------------------------------------------------------------
# Snapshot scoring stream

SCORES_SCHEMA = "batch_no bigint, post_id bigint, score bigint, part bigint, version bigint"


def snapshot_batch(out_dir: str) -> Callable[[DataFrame, int], None]:
    """The per-micro-batch step of the snapshot job writing under ``out_dir``.

    Accepted messages and rejects are appended to stored tables; each arrival
    batch touched is then scored alone from its stored messages, and its
    scores and published message are appended as a new version that
    supersedes the batch's earlier ones.
    """

    def process(batch: DataFrame, epoch: int) -> None:
        spark = batch.sparkSession
        mark = scratch_mark()
        # Only rejected messages are stored as given.
        parsed = snap_src.parse_messages(batch).withColumn("value", F.when(~F.col("ok"), F.col("value")))
        parsed = cut(parsed, "parsed_messages")
        append_new(snap_src.rejected(parsed).withColumn("part", part_of()), f"{out_dir}/quarantine")
        accepted = snap_src.accepted(parsed).withColumn("part", part_of())
        append_new(accepted, f"{out_dir}/messages")
        release_scratch(spark, mark)
        touched = deliveries(batch).select("batch_no").distinct()
        stored = read_or_empty(spark, f"{out_dir}/messages", accepted.schema).join(touched, "batch_no", "left_semi")
        scores = snap_src.scores(stored)
        append_versions(scores.withColumn("part", part_of()), f"{out_dir}/scores", ("batch_no", "post_id"), epoch)
        published = snap_src.score_messages(touched, scores).withColumn("part", part_of())
        append_versions(published, f"{out_dir}/published", ("batch_no",), epoch)

    return process


def snapshot_scores_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """Current per-batch scores of the snapshot job: newest version per batch and post."""
    stored = read_or_empty(spark, f"{out_dir}/scores", SCORES_SCHEMA)
    return latest_versions(stored, ("batch_no", "post_id")).select("batch_no", "post_id", "score")


def stream_snapshot_scores(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The snapshot job: snapshots in as a stream, per-batch post scores out and published."""
    prepare(spark)
    out = out_dir or scratch_path(spark, "snapshot_job")
    schema = read_table(spark, data_dir, "snapshots").schema
    run_stream(file_stream(spark, table_glob(data_dir, "snapshots"), schema), snapshot_batch(out), f"{out}/_checkpoint")
    return snapshot_scores_table(spark, out)


# ---------------------------------------------------------------------------
# Comment state tables stream


def comment_state_batch(out_dir: str, preview_rows: int = 50) -> Callable[[DataFrame, int], None]:
    """The per-micro-batch step of the comment state job writing under ``out_dir``.

    Deliveries are merged into a stored comment log (partitioned by arrival
    range). The latest batch of every key touched lies in the touched ranges,
    so the new state of those keys is computed from the touched partitions
    alone and stored as a new version; the state tables are the newest version
    per key. The preview shows up to ``preview_rows`` entries per state table, of
    those that this micro-batch set.
    """

    def process(batch: DataFrame, epoch: int) -> None:
        spark = batch.sparkSession
        if batch.isEmpty():
            return
        rows = state_ops_rows(batch).withColumn("part", part_of())
        append_new(rows, f"{out_dir}/comment_log")
        parts = rows.select("part").distinct()
        lo, hi = rows.agg(F.min("batch_no"), F.max("batch_no")).first()
        log = spark.read.parquet(f"{out_dir}/comment_log")
        # A touched key's latest batch lies in this micro-batch's batch range.
        recent = log.join(F.broadcast(parts), "part", "left_semi").where(F.col("batch_no").between(lo, hi))
        keys = rows.select("comment_id").distinct()

        parents = state_ops.comment_parents_state(recent.join(keys, "comment_id", "left_semi"))
        append_versions(
            parents.withColumn("part", part_of()), f"{out_dir}/comment_parents_versions", ("comment_id", "batch_no"), epoch
        )
        direct = state_ops.direct_rows(recent.join(keys, "comment_id", "left_semi"))
        direct_versions = direct.groupBy("comment_id").agg(
            F.max("batch_no").alias("batch_no"),
            F.max_by("parent_post_id", F.struct(F.col("batch_no"), -F.col("seq"))).alias("post_id"),
        )
        append_versions(
            direct_versions.withColumn("part", part_of()), f"{out_dir}/direct_versions", ("comment_id", "batch_no"), epoch
        )

        if preview_rows:
            changed = {
                "comment_parents_state": parents,
                "direct_comment_state": direct_versions.select("comment_id", "post_id"),
            }
            shown = [
                state_ops.preview(table, "comment_id", preview_rows).select(
                    F.lit(name).alias("table"), F.col("comment_id").alias("key"), F.to_json(F.struct("*")).alias("row")
                )
                for name, table in changed.items()
            ]
            reduce(DataFrame.unionByName, shown).write.mode("overwrite").parquet(f"{out_dir}/previews/epoch={epoch}")

    return process


def state_ops_rows(batch: DataFrame) -> DataFrame:
    """Comment deliveries of a micro-batch as the state tables read them."""
    return all_comment_deliveries(batch).select(
        "seq", "batch_no", "comment_id", "user_id", "parent_comment_id", "parent_post_id"
    )


def comment_parents_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """The comment-parents state: newest stored version per comment."""
    v = latest_versions(spark.read.parquet(f"{out_dir}/comment_parents_versions"), ("comment_id", "batch_no"))
    return v.groupBy("comment_id").agg(F.max_by(F.struct("batch_no", "parents"), "batch_no").alias("s")).select(
        "comment_id", "s.batch_no", "s.parents"
    )


def direct_comment_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """The direct-comment state: newest stored version per comment."""
    v = latest_versions(spark.read.parquet(f"{out_dir}/direct_versions"), ("comment_id", "batch_no"))
    return v.groupBy("comment_id").agg(F.max_by("post_id", "batch_no").alias("post_id"))


def run_comment_state(spark: SparkSession, path: str, schema, out_dir: str, preview_rows: int = 50) -> None:
    """Bring the comment state tables under ``out_dir`` up to what has landed at ``path``.

    Two queries, each with its own checkpoint: one keeps what every comment names,
    the other finds the posts behind replies.
    """
    run_stream(file_stream(spark, path, schema), comment_state_batch(out_dir, preview_rows), f"{out_dir}/_checkpoint")
    pairs = posts_of_parents(file_stream(spark, path, schema), file_stream(spark, path, schema))
    run_stream(pairs, store_pairs(out_dir, preview_rows), f"{out_dir}/_reply_checkpoint")


def stream_comment_post_map(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The state-table job: comments in as a stream, keyed state kept per batch, comment-to-post map out."""
    prepare(spark)
    out = out_dir or scratch_path(spark, "comment_state_job")
    schema = read_table(spark, data_dir, "comments").schema
    run_comment_state(spark, table_glob(data_dir, "comments"), schema, out)
    direct = direct_comment_table(spark, out)
    replies = reply_post_table(spark, out).join(direct.select("comment_id"), "comment_id", "left_anti")
    return direct.unionByName(replies)


# ---------------------------------------------------------------------------
# Feed landing stream

STATUS_SCHEMA = "seq bigint, batch_no bigint, topic string, status string, part bigint"


def landing_batch(out_dir: str) -> Callable[[DataFrame, int], None]:
    """The per-micro-batch step of the feed landing job writing under ``out_dir``."""

    def process(batch: DataFrame, epoch: int) -> None:
        land_feed_rows(batch, out_dir)

    return process


def land_feed_rows(batch: DataFrame, out_dir: str) -> None:
    """Route, parse and land feed rows."""
    mark = scratch_mark()
    parsed = cut(feed_src.parse_lines(feed_src.route(batch)).withColumn("part", part_of()), "parsed_lines")
    tables = {f"{out_dir}/{topic}": feed_src.typed(parsed, topic).withColumn("part", part_of()) for topic in TOPICS}
    tables[f"{out_dir}/quarantine"] = feed_src.rejects(parsed).withColumn("part", part_of())
    tables[f"{out_dir}/status"] = feed_src.line_status(batch).withColumn("part", part_of())
    append_tables(tables)
    release_scratch(batch.sparkSession, mark)


def feed_landing(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Land the raw feed: typed topic tables, a quarantine, and a status per line."""
    prepare(spark)
    out = out_dir or scratch_path(spark, "feed_landing_job")
    schema = read_table(spark, data_dir, "feed_lines").schema
    run_stream(file_stream(spark, table_glob(data_dir, "feed_lines"), schema), landing_batch(out), f"{out}/_checkpoint")
    return read_or_empty(spark, f"{out}/status", STATUS_SCHEMA).select("seq", "batch_no", "topic", "status")


# ---------------------------------------------------------------------------
# Streaming leaderboard

CHANGES_SCHEMA = (
    "seq bigint, ts timestamp, batch_no bigint, board array<struct<post_id:bigint,score:bigint>>, part bigint"
)
ELEMENTS_SCHEMA = "seq bigint, post_id bigint, ts timestamp, is_post boolean, batch_no bigint, part bigint"
LAST_BOARD_SCHEMA = (
    "board array<struct<post_id:bigint,score:bigint>>, slot bigint, part bigint, version bigint"
)


def counting_since(elements: DataFrame, clock: int) -> DataFrame:
    """Elements that still count at ``clock`` (microseconds) or later; the bound reaches the scan."""
    return elements.where(F.col("ts") > F.timestamp_micros(F.lit(clock - HORIZON_DAYS * DAY_MICROS)))


def leaderboard_news(out_dir: str, posts: DataFrame, comments: DataFrame, k: int = 3) -> tuple[int, dict[str, DataFrame]] | None:
    """What one micro-batch adds to the stored posts, root map, elements and change log.

    ``posts`` and ``comments`` are the micro-batch's deliveries, all arriving
    after everything stored. Stored rows of this batch (from an interrupted
    earlier attempt) are ignored, so a retry gives the same rows again. Returns the
    batch's first arrival number and the new rows per table; nothing is written.
    """
    spark = posts.sparkSession
    start = posts.select("seq").unionByName(comments.select("seq")).agg(F.min("seq")).first()[0]
    if start is None:
        return None
    before = F.col("seq") < F.lit(start)
    new_posts = cut(clean_posts(posts).withColumn("part", part_of()), "new_posts")
    all_posts = read_or_empty(spark, f"{out_dir}/posts", new_posts.schema).where(before).unionByName(new_posts)
    roots = f"{out_dir}/root_map"
    known = spark.read.parquet(roots).where(before) if table_exists(spark, roots) else None
    found = cut(resolve_roots(all_posts, comments, known=known).withColumn("part", part_of()), "new_roots")
    new_elements = cut(thread_elements(new_posts, found).withColumn("part", part_of()), "new_elements")
    news = {"posts": new_posts, "root_map": found, "elements": new_elements}
    oldest = new_elements.agg(F.min(micros("ts"))).first()[0]
    if oldest is None:
        return start, news
    earlier = read_or_empty(spark, f"{out_dir}/elements", new_elements.schema).where(before)
    window = counting_since(earlier.unionByName(new_elements), oldest)
    # The last emitted board lives in a small table with one version per
    # micro-batch that emitted, so the change log itself is never scanned.
    last = (
        read_or_empty(spark, f"{out_dir}/last_board", LAST_BOARD_SCHEMA)
        .where(F.col("version") < F.lit(start))
        .agg(F.max_by("board", "version").alias("board"))
        .first()
    )
    previous = None if last is None or last["board"] is None else [(r["post_id"], r["score"]) for r in last["board"]]
    boards = leaderboard_boards(window, k=k, order="arrival", emit_after_seq=start - 1, previous=previous)
    return start, news | {"changes": cut(boards.withColumn("part", part_of()), "new_changes")}


def leaderboard_step(out_dir: str, posts: DataFrame, comments: DataFrame, k: int = 3) -> None:
    """Extend the stored posts, root map, elements and change log with one micro-batch."""
    added = leaderboard_news(out_dir, posts, comments, k)
    if added is None:
        return
    start, news = added
    append_tables({f"{out_dir}/{table}": rows for table, rows in news.items()})
    if "changes" in news:
        newest = news["changes"].agg(F.max_by("board", "seq").alias("board")).where(F.col("board").isNotNull())
        slot = F.lit(0).cast("bigint")
        append_versions(newest.withColumns({"slot": slot, "part": slot}), f"{out_dir}/last_board", ("slot",), start)


def change_rows(changes: DataFrame) -> DataFrame:
    """The change log as ``seq, ts, rank, post_id, score`` rows."""
    return changes.select("seq", "ts", F.posexplode("board").alias("pos", "entry")).select(
        "seq",
        "ts",
        (F.col("pos") + 1).cast("bigint").alias("rank"),
        F.col("entry.post_id").alias("post_id"),
        F.col("entry.score").alias("score"),
    )


def leaderboard_batch(out_dir: str, k: int = 3) -> Callable[[DataFrame, int], None]:
    """Per micro-batch of the typed-table leaderboard job (posts and comments in one stream).

    Arrival numbers are one order over all topics. Rows are held back until every
    topic has reached their number, so a comment never overtakes its post across
    the two sources, and a micro-batch may end anywhere in an arrival batch.
    """

    def process(batch: DataFrame, epoch: int) -> None:
        spark = batch.sparkSession
        progress_path = f"{out_dir}/topic_progress"
        done = incremental.last_progress(spark, f"{out_dir}/leaderboard_progress")
        incremental.refuse_late(batch, f"{out_dir}/pending", done)
        append_new(batch.withColumn("part", part_of()), f"{out_dir}/pending")
        seen = batch.groupBy("topic").agg(F.max("seq").alias("reached"))
        append_new(seen.withColumn("part", F.lit(0).cast("bigint")), progress_path, keys=("topic", "reached"))
        # One row per topic: bounded by the number of topics.
        levels = read_or_empty(spark, progress_path, "topic string, reached bigint").groupBy("topic").agg(F.max("reached")).collect()
        if len(levels) == 2:
            _drain(spark, out_dir, min(r[1] for r in levels), k)

    return process


def _pending(spark: SparkSession, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Posts and comments that have landed but not been processed."""
    rows = spark.read.parquet(f"{out_dir}/pending")
    done = incremental.last_progress(spark, f"{out_dir}/leaderboard_progress")
    if done is not None:
        rows = rows.where(F.col("seq") > done)
    return (
        rows.where(F.col("topic") == "posts").select("seq", "batch_no", "ts", "post_id", "user_id"),
        rows.where(F.col("topic") == "comments").select(
            "seq", "batch_no", "ts", "comment_id", "user_id", "parent_comment_id", "parent_post_id"
        ),
    )


def _drain(spark: SparkSession, out_dir: str, upto: int, k: int) -> None:
    """Process the pending rows up to arrival number ``upto``."""
    posts, comments = (rows.where(F.col("seq") <= upto) for rows in _pending(spark, out_dir))
    bound = posts.select("seq").unionByName(comments.select("seq")).agg(F.max("seq")).first()[0]
    if bound is None:
        return
    leaderboard_step(out_dir, posts, comments, k)
    incremental.record_progress(spark, f"{out_dir}/leaderboard_progress", bound)


def _topic_rows(df: DataFrame, topic: str) -> DataFrame:
    cols = {
        "posts": ["post_id", "user_id"],
        "comments": ["comment_id", "user_id", "parent_comment_id", "parent_post_id"],
    }
    out = df.select("seq", "batch_no", "ts", *cols[topic]).withColumn("topic", F.lit(topic))
    for name in ("post_id", "comment_id", "user_id", "parent_comment_id", "parent_post_id"):
        if name not in out.columns:
            out = out.withColumn(name, F.lit(None).cast("bigint"))
    return out.select(
        "topic", "seq", "batch_no", "ts", "post_id", "comment_id", "user_id", "parent_comment_id", "parent_post_id"
    )


def leaderboard_table(spark: SparkSession, out_dir: str, k: int = 3) -> DataFrame:
    """The change log of the typed-table job: what is stored, and what the rows that still wait add to it for now."""
    changes = read_or_empty(spark, f"{out_dir}/changes", CHANGES_SCHEMA)
    if table_exists(spark, f"{out_dir}/pending"):
        done = incremental.last_progress(spark, f"{out_dir}/leaderboard_progress")
        changes = changes.where(F.col("seq") <= (-1 if done is None else done))
        added = leaderboard_news(out_dir, *_pending(spark, out_dir), k)
        if added and "changes" in added[1]:
            changes = changes.unionByName(added[1]["changes"].select(*changes.columns))
    return change_rows(changes)


def stream_leaderboard(spark: SparkSession, data_dir: str, k: int = 3, out_dir: str | None = None) -> DataFrame:
    """Streaming leaderboard over the typed posts and comments tables; returns the change log.

    What lies beyond the arrival number that both topics have reached is shown in the
    result but not stored: rows that still land in the slower topic may change it.
    """
    prepare(spark)
    out = out_dir or scratch_path(spark, "leaderboard_job")
    p_schema = read_table(spark, data_dir, "posts").schema
    c_schema = read_table(spark, data_dir, "comments").schema
    source = _topic_rows(file_stream(spark, table_glob(data_dir, "posts"), p_schema), "posts").unionByName(
        _topic_rows(file_stream(spark, table_glob(data_dir, "comments"), c_schema), "comments")
    )
    run_stream(source, leaderboard_batch(out, k), f"{out}/_checkpoint")
    return leaderboard_table(spark, out, k)


def feed_leaderboard_batch(out_dir: str, k: int = 3) -> Callable[[DataFrame, int], None]:
    """Per micro-batch of the raw-feed leaderboard job: land the lines, then extend the log."""

    def process(batch: DataFrame, epoch: int) -> None:
        spark, progress_path = batch.sparkSession, f"{out_dir}/leaderboard_progress"
        done = incremental.last_progress(spark, progress_path)
        incremental.refuse_late(batch, f"{out_dir}/landed/status", done)
        land_feed_rows(batch, f"{out_dir}/landed")
        # Lines landed again were processed the first time.
        new = F.lit(True) if done is None else F.col("seq") > done
        bound = batch.where(new).agg(F.max("seq")).first()[0]
        if bound is None:
            return
        posts, comments = (read_or_empty(spark, f"{out_dir}/landed/{t}", feed_src.typed_schema(t)).where(new) for t in ("posts", "comments"))
        leaderboard_step(out_dir, posts, comments, k)
        incremental.record_progress(spark, progress_path, bound)

    return process


def feed_leaderboard(spark: SparkSession, data_dir: str, k: int = 3, out_dir: str | None = None) -> DataFrame:
    """The whole feed job: raw lines in, top-three change log out, on the event clock."""
    prepare(spark)
    out = out_dir or scratch_path(spark, "feed_leaderboard_job")
    schema = read_table(spark, data_dir, "feed_lines").schema
    run_stream(
        file_stream(spark, table_glob(data_dir, "feed_lines"), schema), feed_leaderboard_batch(out, k), f"{out}/_checkpoint"
    )
    return change_rows(read_or_empty(spark, f"{out}/changes", CHANGES_SCHEMA))


# ---------------------------------------------------------------------------
# Plain-SQL statements of the final tables, for the tests. The jobs must end
# where the batch queries do, whatever the micro-batch cuts.

APPEND_EVENTS_SQL = """
SELECT DISTINCT seq, batch_no, 'post' AS kind, post_id AS id, ts FROM posts
UNION
SELECT DISTINCT seq, batch_no, 'comment' AS kind, comment_id AS id, ts FROM comments
"""

FEED_LANDING_SQL = (
    PARSED_FEED_CTES
    + """
SELECT DISTINCT d.seq, d.batch_no, d.topic,
       CASE WHEN d.topic NOT IN ('posts', 'comments', 'likes', 'friendships') THEN 'ignored'
            WHEN r.reason IS NULL THEN 'accepted' ELSE 'rejected' END AS status
FROM (SELECT DISTINCT seq, batch_no, topic FROM feed_lines) d LEFT JOIN r ON r.seq = d.seq
"""
)

FEED_LEADERBOARD_SQL = (
    "WITH RECURSIVE "
    + PARSED_FEED_CTES.strip()[len("WITH") :].strip()
    + """,
fposts AS (SELECT seq, batch_no, ts, ids[2] AS post_id, ids[3] AS user_id FROM r
           WHERE topic = 'posts' AND reason IS NULL),
fcomments AS (SELECT seq, batch_no, ts, ids[2] AS comment_id, ids[3] AS user_id,
                     NULLIF(ids[6], -1) AS parent_comment_id, NULLIF(ids[7], -1) AS parent_post_id
              FROM r WHERE topic = 'comments' AND reason IS NULL),
"""
    + THREAD_CTES.strip().replace("FROM posts", "FROM fposts").replace("FROM comments", "FROM fcomments")
    + "\n"
    + BOARDS_BY_ARRIVAL_CTES
    + EMITTED_ROWS_SQL
)
