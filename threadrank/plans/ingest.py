"""Landing queries: route and parse the wire feed, parse and score thread snapshots.

Each function takes ``(spark, data_dir)``. Queries that land data write it as
tables under the checkpoint directory (one folder per topic, a quarantine
folder for rejected lines) and return what was written. The ``*_SQL``
constants state the same results in DuckDB SQL for the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadrank.operators import scoring
from threadrank.plans import inputs
from threadrank.plans.sql_common import with_threads
from threadrank.session import prepare, scratch_path, write_table
from threadrank.sources import feed, snapshots
from threadrank.sources.tables import read_table
from threadrank.streaming.sinks import append_new, part_of, read_or_empty


def _feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(prepare(spark), data_dir, "feed_lines")


def _snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(prepare(spark), data_dir, "snapshots")


def route_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed lines split by routing key, written as one folder per topic."""
    routed = feed.route(_feed(spark, data_dir))
    out = write_table(routed, scratch_path(spark, "routed_feed"), partition_by=["topic"])
    return out.select("batch_no", "seq", "topic", "value")


def land_topic(spark: SparkSession, data_dir: str, topic: str, out_dir: str | None = None) -> DataFrame:
    """Parse one topic of the feed, append it to ``<out_dir>/<topic>`` and quarantine its rejects.

    Lines that have landed there before are left out. Returns the typed table as written.
    """
    out_dir = out_dir or scratch_path(spark, "landed_feed")
    parsed = feed.parse_lines(feed.route(_feed(spark, data_dir).where(F.col("topic") == topic))).cache()
    typed = feed.typed(parsed, topic)
    try:
        append_new(feed.rejects(parsed).withColumn("part", part_of()), f"{out_dir}/quarantine")
        append_new(typed.withColumn("part", part_of()), f"{out_dir}/{topic}")
    finally:
        parsed.unpersist()
    return read_or_empty(spark, f"{out_dir}/{topic}", typed.schema).select(typed.columns)


def ingest_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Post lines of the feed as a typed post table; bad lines quarantined."""
    return land_topic(spark, data_dir, "posts")


def ingest_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Comment lines of the feed as a typed comment table with both parent pointers."""
    return land_topic(spark, data_dir, "comments")


def ingest_likes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Like lines of the feed as a user-to-comment edge table."""
    return land_topic(spark, data_dir, "likes")


def ingest_friendships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Friendship lines of the feed as sent (not made symmetric)."""
    return land_topic(spark, data_dir, "friendships")


def feed_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed lines on the four topics that fail parsing, with the first failed check."""
    return feed.rejects(feed.parse_lines(feed.route(_feed(spark, data_dir))))


# Feed lines parsed by the landing rules, for the statements below.
PARSED_FEED_CTES = r"""
WITH f AS (SELECT DISTINCT batch_no, seq, topic, value FROM feed_lines
           WHERE topic IN ('posts', 'comments', 'likes', 'friendships')),
l AS (SELECT *, string_split(regexp_replace(value, '^[\r\n]+|[\r\n]+$', '', 'g'), '|') AS parts FROM f),
v AS (SELECT *,
        CASE topic WHEN 'posts' THEN 5 WHEN 'comments' THEN 7 ELSE 3 END AS width,
        CASE WHEN regexp_full_match(substr(parts[1], 1, 23), '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}')
             THEN try_strptime(substr(parts[1], 1, 23), '%Y-%m-%dT%H:%M:%S.%g') END AS ts,
        list_transform(parts, lambda x: CASE WHEN regexp_full_match(x, '[+-]?[0-9]+') THEN TRY_CAST(x AS BIGINT) END) AS ids
      FROM l),
r AS (SELECT *,
        CASE WHEN len(parts) < width THEN 'short line'
             WHEN ts IS NULL THEN 'bad time'
             WHEN topic = 'posts' AND (ids[2] IS NULL OR ids[3] IS NULL) THEN 'bad id'
             WHEN topic = 'comments' AND (ids[2] IS NULL OR ids[3] IS NULL
                  OR (parts[6] <> '' AND ids[6] IS NULL) OR (parts[7] <> '' AND ids[7] IS NULL)) THEN 'bad id'
             WHEN topic IN ('likes', 'friendships') AND (ids[2] IS NULL OR ids[3] IS NULL) THEN 'bad id'
        END AS reason
      FROM v)
"""

INGEST_POSTS_SQL = (
    PARSED_FEED_CTES
    + """
SELECT seq, batch_no, ts, ids[2] AS post_id, ids[3] AS user_id, parts[4] AS content, parts[5] AS user_name
FROM r WHERE topic = 'posts' AND reason IS NULL
"""
)

INGEST_COMMENTS_SQL = (
    PARSED_FEED_CTES
    + """
SELECT seq, batch_no, ts, ids[2] AS comment_id, ids[3] AS user_id, parts[4] AS content, parts[5] AS user_name,
       NULLIF(ids[6], -1) AS parent_comment_id, NULLIF(ids[7], -1) AS parent_post_id
FROM r WHERE topic = 'comments' AND reason IS NULL
"""
)

INGEST_LIKES_SQL = (
    PARSED_FEED_CTES + "SELECT seq, batch_no, ts, ids[2] AS user_id, ids[3] AS comment_id FROM r WHERE topic = 'likes' AND reason IS NULL"
)

INGEST_FRIENDSHIPS_SQL = (
    PARSED_FEED_CTES
    + "SELECT seq, batch_no, ts, ids[2] AS user_id_1, ids[3] AS user_id_2 FROM r "
    + "WHERE topic = 'friendships' AND reason IS NULL"
)

FEED_REJECTS_SQL = PARSED_FEED_CTES + "SELECT seq, batch_no, topic, value, reason FROM r WHERE reason IS NOT NULL"

ROUTE_FEED_SQL = PARSED_FEED_CTES + "SELECT batch_no, seq, topic, value FROM f"


def _parsed_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return snapshots.parse_messages(_snapshots(spark, data_dir))


def ingest_snapshots(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Snapshot messages parsed into as-of time, post id and element lines.

    Rejected messages are written to ``<out_dir>/quarantine``.
    """
    out_dir = out_dir or scratch_path(spark, "landed_snapshots")
    parsed = _parsed_snapshots(spark, data_dir).cache()
    try:
        snapshots.rejected(parsed).write.mode("append").parquet(f"{out_dir}/quarantine")
        snapshots.accepted(parsed).write.mode("append").parquet(f"{out_dir}/snapshots")
    finally:
        parsed.unpersist()
    return spark.read.parquet(f"{out_dir}/snapshots")


def snapshot_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot messages that cannot be scored."""
    return snapshots.rejected(_parsed_snapshots(spark, data_dir))


def snapshot_elements(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per element of each accepted snapshot, with the snapshot's as-of time."""
    return snapshots.elements(snapshots.accepted(_parsed_snapshots(spark, data_dir)))


def snapshot_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per batch and post, the summed linear score of snapshot elements (no age cut-off)."""
    return snapshots.scores(snapshots.accepted(_parsed_snapshots(spark, data_dir)))


def score_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """One message per micro-batch: post scores as ``id,score>>id,score``, or ``None``."""
    parsed = _parsed_snapshots(spark, data_dir)
    return snapshots.score_messages(parsed, snapshots.scores(snapshots.accepted(parsed)))


# Snapshot messages parsed by the snapshot rules, for the statements below.
PARSED_SNAPSHOT_CTES = r"""
WITH s AS (SELECT DISTINCT batch_no, seq, value FROM snapshots),
m AS (SELECT *, string_split(regexp_replace(value, '[\r\n]+$', ''), '>>') AS parts FROM s),
t AS (SELECT *, parts[2:] AS elements,
        list_transform(parts, lambda x: CASE WHEN regexp_full_match(x, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{1,6}\+0000')
                                        THEN TRY_CAST(left(x, length(x) - 5) AS TIMESTAMP) END) AS as_of_parse,
        list_transform(parts[2:], lambda x: string_split(x, '|')[1]) AS el_ts_text
      FROM m),
u AS (SELECT *, as_of_parse[1] AS as_of,
        list_transform(el_ts_text, lambda x: CASE WHEN regexp_full_match(x, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{1,6}\+0000')
                                        THEN TRY_CAST(left(x, length(x) - 5) AS TIMESTAMP) END) AS el_ts,
        CASE WHEN len(parts) >= 2 AND regexp_full_match(coalesce(string_split(parts[2], '|')[2], ''), '[+-]?[0-9]+')
             THEN TRY_CAST(string_split(parts[2], '|')[2] AS BIGINT) END AS post_id
      FROM t),
ok AS (SELECT *, (len(elements) >= 1 AND as_of IS NOT NULL AND post_id IS NOT NULL
                  AND list_count(el_ts) = len(elements)) AS good FROM u),
el AS (SELECT seq, batch_no, post_id, as_of, CAST(i - 1 AS BIGINT) AS pos, el_ts[i] AS ts
       FROM ok, range(1, len(elements) + 1) r(i) WHERE good),
sc AS (SELECT batch_no, post_id,
              CAST(sum(10 - CAST(floor((epoch_us(as_of) - epoch_us(ts)) / 86400000000.0) AS BIGINT)) AS BIGINT) AS score
       FROM el GROUP BY batch_no, post_id)
"""

INGEST_SNAPSHOTS_SQL = PARSED_SNAPSHOT_CTES + "SELECT seq, batch_no, as_of, post_id, elements FROM ok WHERE good"
SNAPSHOT_REJECTS_SQL = PARSED_SNAPSHOT_CTES + "SELECT seq, batch_no, value FROM ok WHERE NOT good"
SNAPSHOT_ELEMENTS_SQL = PARSED_SNAPSHOT_CTES + "SELECT seq, batch_no, pos, post_id, as_of, ts FROM el"
SNAPSHOT_SCORES_SQL = PARSED_SNAPSHOT_CTES + "SELECT batch_no, post_id, score FROM sc"
SCORE_MESSAGES_SQL = (
    PARSED_SNAPSHOT_CTES
    + """
SELECT b.batch_no, coalesce(string_agg(CAST(sc.post_id AS VARCHAR) || ',' || CAST(sc.score AS VARCHAR), '>>'
                                       ORDER BY sc.post_id), 'None') AS message
FROM (SELECT DISTINCT batch_no FROM s) b LEFT JOIN sc ON sc.batch_no = b.batch_no
GROUP BY b.batch_no
"""
)


def assemble_snapshots(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """One snapshot message per thread with an element under ten days old: ``post_id, as_of, n_elements, value``.

    The messages are written as ``<out_dir>/snapshots.parquet``, so every snapshot
    job runs on ``out_dir``. They share the arrival batch of the last element, whose
    time is ``as_of``.
    """
    elements = inputs.elements(spark, data_dir)
    batch_no = elements.agg(F.max_by("batch_no", "seq")).first()[0]
    clock = scoring.clock_micros(elements)
    live = scoring.active_elements(elements, clock).select("post_id").distinct()
    messages = snapshots.assemble(
        inputs.posts(spark, data_dir), inputs.comments(spark, data_dir), inputs.root_map(spark, data_dir), live,
        F.timestamp_micros(F.lit(clock).cast("bigint")),
    ).withColumn("batch_no", F.lit(batch_no).cast("bigint"))
    written = write_table(messages, f"{out_dir or scratch_path(spark, 'assembled')}/snapshots.parquet")
    return written.select("post_id", "as_of", "n_elements", "value")


ASSEMBLE_SNAPSHOTS_SQL = with_threads(r"""
, clock AS (SELECT ts AS now FROM elements ORDER BY seq DESC LIMIT 1),
live AS (SELECT DISTINCT post_id FROM elements, clock WHERE ts > now - INTERVAL 240 HOUR),
texts AS (SELECT DISTINCT seq, 'post' AS kind, content, user_name FROM posts
          UNION SELECT DISTINCT seq, 'comment', content, user_name FROM comments),
clean AS (SELECT seq, kind, coalesce(regexp_replace(content, '[|>\r\n]', ' ', 'g'), '') AS content,
                 coalesce(regexp_replace(user_name, '[|>\r\n]', ' ', 'g'), '') AS user_name FROM texts),
line AS (SELECT p.seq, p.post_id, concat(strftime(p.ts, '%Y-%m-%dT%H:%M:%S.%g+0000'), '|', p.post_id, '|', p.user_id, '|',
                                         t.content, '|', t.user_name) AS text
         FROM p JOIN clean t ON t.seq = p.seq AND t.kind = 'post'
         UNION ALL
         SELECT r.seq, r.post_id, concat(strftime(c.ts, '%Y-%m-%dT%H:%M:%S.%g+0000'), '|', c.comment_id, '|', c.user_id, '|',
                                         t.content, '|', t.user_name, '|', c.pc, '|', c.pp)
         FROM roots r JOIN c ON c.seq = r.seq JOIN clean t ON t.seq = r.seq AND t.kind = 'comment')
SELECT post_id, now AS as_of, count(*) AS n_elements,
       concat(strftime(now, '%Y-%m-%dT%H:%M:%S.%g+0000'), '>>', string_agg(text, '>>' ORDER BY seq)) AS value
FROM line JOIN live USING (post_id), clock GROUP BY post_id, now
""")
