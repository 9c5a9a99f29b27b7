"""State-table queries: keyed state after the last micro-batch, and depth-two maps.

Each function takes ``(spark, data_dir)``; the ``*_SQL`` constants state the
same results in DuckDB SQL for the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadrank.operators import state as ops
from threadrank.operators.threads import first_accepted
from threadrank.plans import inputs
from threadrank.plans.sql_common import with_threads
from threadrank.session import prepare
from threadrank.sources.tables import all_comment_deliveries, deliveries, read_table


def _comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Comment deliveries for state tables: times are not used, so null times count."""
    return all_comment_deliveries(read_table(prepare(spark), data_dir, "comments"))


def _by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    return _comments(spark, data_dir).where(F.col("user_id").isNotNull())


# Comment deliveries as the state queries see them.
_C = """
WITH c AS (SELECT DISTINCT seq, batch_no, comment_id, user_id,
                  NULLIF(parent_comment_id, -1) AS pc, NULLIF(parent_post_id, -1) AS pp
           FROM comments)
"""

# Depth-two mappings of reply deliveries, as the streaming state job builds them.
_MAPPED = (
    _C
    + """
, direct AS (SELECT * FROM c WHERE pp IS NOT NULL),
mapped AS (
    SELECT r.seq, r.batch_no, r.comment_id,
           (SELECT d.pp FROM direct d WHERE d.comment_id = r.pc AND d.batch_no <= r.batch_no
            ORDER BY d.batch_no DESC, d.seq LIMIT 1) AS post_id
    FROM c r WHERE r.pc IS NOT NULL
      AND EXISTS (SELECT 1 FROM direct d WHERE d.comment_id = r.pc AND d.batch_no <= r.batch_no)),
reply_map AS (SELECT comment_id, arg_max(post_id, (batch_no, -seq)) AS post_id FROM mapped GROUP BY comment_id),
direct_map AS (SELECT comment_id, arg_max(pp, (batch_no, -seq)) AS post_id FROM direct GROUP BY comment_id),
cp_map AS (SELECT * FROM direct_map
           UNION ALL SELECT * FROM reply_map WHERE comment_id NOT IN (SELECT comment_id FROM direct_map))
"""
)


def latest_batch_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user: the comment ids of the latest batch that carried the user."""
    return ops.latest_batch(_by_user(spark, data_dir), "user_id", F.col("comment_id"), "vals")


LATEST_BATCH_VALUES_SQL = (
    _C
    + """
, m AS (SELECT user_id, max(batch_no) AS batch_no FROM c WHERE user_id IS NOT NULL GROUP BY user_id)
SELECT m.user_id, m.batch_no, list(c.comment_id ORDER BY c.seq) AS vals
FROM m JOIN c ON c.user_id = m.user_id AND c.batch_no = m.batch_no GROUP BY m.user_id, m.batch_no
"""
)


def upsert_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user: the first comment id of the latest batch that carried the user."""
    return ops.upsert(_by_user(spark, data_dir), "user_id", F.col("comment_id"), "comment_id")


UPSERT_VALUES_SQL = (
    _C
    + """
SELECT user_id, arg_max(comment_id, (batch_no, -seq)) AS comment_id FROM c
WHERE user_id IS NOT NULL GROUP BY user_id
"""
)


def value_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user: every comment id, newest batch first, arrival order within a batch."""
    return ops.history(_by_user(spark, data_dir), "user_id", F.col("comment_id"), "vals")


VALUE_HISTORY_SQL = (
    _C
    + """
SELECT user_id, list(comment_id ORDER BY batch_no DESC, seq) AS vals FROM c
WHERE user_id IS NOT NULL GROUP BY user_id
"""
)


def value_history_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The history of every user's comment ids, one row per value, for users of any activity."""
    return _by_user(spark, data_dir).select("user_id", "batch_no", "seq", "comment_id")


VALUE_HISTORY_ROWS_SQL = _C + "SELECT user_id, batch_no, seq, comment_id FROM c WHERE user_id IS NOT NULL"


def posts_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Post id to the arrival numbers of its latest delivery batch."""
    rows = deliveries(read_table(prepare(spark), data_dir, "posts"))
    return ops.latest_batch(rows, "post_id", F.col("seq"), "seqs")


POSTS_STATE_SQL = """
WITH p AS (SELECT DISTINCT seq, batch_no, post_id FROM posts),
m AS (SELECT post_id, max(batch_no) AS batch_no FROM p GROUP BY post_id)
SELECT m.post_id, m.batch_no, list(p.seq ORDER BY p.seq) AS seqs
FROM m JOIN p ON p.post_id = m.post_id AND p.batch_no = m.batch_no GROUP BY m.post_id, m.batch_no
"""


def comment_parents_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Comment id to the parent pointers of its latest delivery batch."""
    return ops.comment_parents_state(_comments(spark, data_dir))


COMMENT_PARENTS_STATE_SQL = (
    _C
    + """
, m AS (SELECT comment_id, max(batch_no) AS batch_no FROM c GROUP BY comment_id)
SELECT m.comment_id, m.batch_no,
       list({'parent_comment_id': c.pc, 'parent_post_id': c.pp} ORDER BY c.seq) AS parents
FROM m JOIN c ON c.comment_id = m.comment_id AND c.batch_no = m.batch_no GROUP BY m.comment_id, m.batch_no
"""
)


def post_replies_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Post id to the direct comments of the latest batch that named it."""
    rows = ops.direct_rows(_comments(spark, data_dir))
    return ops.latest_batch(rows, "parent_post_id", F.col("comment_id"), "comment_ids")


POST_REPLIES_STATE_SQL = (
    _C
    + """
, d AS (SELECT * FROM c WHERE pp IS NOT NULL),
m AS (SELECT pp, max(batch_no) AS batch_no FROM d GROUP BY pp)
SELECT m.pp AS parent_post_id, m.batch_no, list(d.comment_id ORDER BY d.seq) AS comment_ids
FROM m JOIN d ON d.pp = m.pp AND d.batch_no = m.batch_no GROUP BY m.pp, m.batch_no
"""
)


def direct_comment_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Direct comment id to the post it names, by the upsert rule."""
    return ops.direct_state(_comments(spark, data_dir))


DIRECT_COMMENT_STATE_SQL = _MAPPED + "SELECT comment_id, post_id FROM direct_map"


def reply_post_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reply id to the post of its parent direct comment (depth two only), as upsert state."""
    return ops.reply_post_map(_comments(spark, data_dir))


REPLY_POST_MAP_SQL = _MAPPED + "SELECT comment_id, post_id FROM reply_map"


def reply_post_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reply id to the post found for each of its deliveries, newest batch first."""
    return ops.reply_post_history(_comments(spark, data_dir))


REPLY_POST_HISTORY_SQL = (
    _MAPPED + "SELECT comment_id, list(post_id ORDER BY batch_no DESC, seq) AS post_ids FROM mapped GROUP BY comment_id"
)


def comment_post_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Comment id to post for direct comments and depth-two replies; the direct pointer wins."""
    return ops.comment_post_map(_comments(spark, data_dir))


COMMENT_POST_MAP_SQL = _MAPPED + "SELECT comment_id, post_id FROM cp_map"


def state_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first fifty keys of the comment-parents state after the last batch."""
    return ops.preview(ops.comment_parents_state(_comments(spark, data_dir)), "comment_id", 50)


STATE_PREVIEW_SQL = COMMENT_PARENTS_STATE_SQL.rstrip() + "\nORDER BY m.comment_id LIMIT 50\n"


def root_map_disagreements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Comments where the depth-two state map and full root resolution disagree."""
    full = first_accepted(inputs.root_map(spark, data_dir)).select(
        "comment_id", F.col("post_id").alias("full_root")
    )
    depth2 = ops.comment_post_map(_comments(spark, data_dir)).select(
        "comment_id", F.col("post_id").alias("depth2_root")
    )
    return (
        full.join(depth2, "comment_id", "full_outer")
        .where(~F.col("full_root").eqNullSafe(F.col("depth2_root")))
        .select("comment_id", "full_root", "depth2_root")
    )


ROOT_MAP_DISAGREEMENTS_SQL = with_threads(
    """
, sc AS (SELECT DISTINCT seq, batch_no, comment_id,
                NULLIF(parent_comment_id, -1) AS pc, NULLIF(parent_post_id, -1) AS pp FROM comments),
sdirect AS (SELECT * FROM sc WHERE pp IS NOT NULL),
smapped AS (
    SELECT r.seq, r.batch_no, r.comment_id,
           (SELECT d.pp FROM sdirect d WHERE d.comment_id = r.pc AND d.batch_no <= r.batch_no
            ORDER BY d.batch_no DESC, d.seq LIMIT 1) AS post_id
    FROM sc r WHERE r.pc IS NOT NULL
      AND EXISTS (SELECT 1 FROM sdirect d WHERE d.comment_id = r.pc AND d.batch_no <= r.batch_no)),
sreply AS (SELECT comment_id, arg_max(post_id, (batch_no, -seq)) AS post_id FROM smapped GROUP BY comment_id),
sdmap AS (SELECT comment_id, arg_max(pp, (batch_no, -seq)) AS post_id FROM sdirect GROUP BY comment_id),
depth2 AS (SELECT * FROM sdmap
           UNION ALL SELECT * FROM sreply WHERE comment_id NOT IN (SELECT comment_id FROM sdmap)),
full_map AS (SELECT comment_id, arg_min(post_id, seq) AS post_id FROM roots GROUP BY comment_id)
SELECT coalesce(f.comment_id, d.comment_id) AS comment_id, f.post_id AS full_root, d.post_id AS depth2_root
FROM full_map f FULL OUTER JOIN depth2 d ON d.comment_id = f.comment_id
WHERE f.post_id IS DISTINCT FROM d.post_id
"""
)
