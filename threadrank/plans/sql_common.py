"""Plain-SQL statements of the thread rules, used to check the Spark jobs.

These are written for DuckDB over the landed tables registered as views under
their own names. They state each rule in the most direct way (a recursive CTE,
a brute-force join) rather than the way the Spark jobs compute it, so that an
agreement between the two is meaningful.
"""

# Cleaned deliveries, the root map and thread elements, as CTEs that the
# statements of individual queries build on. Rows repeated with one seq count
# once, rows without a time are ignored, and a parent of -1 is absent.
THREAD_CTES = """
p AS (SELECT DISTINCT seq, batch_no, ts, post_id, user_id FROM posts WHERE ts IS NOT NULL),
c AS (SELECT DISTINCT seq, batch_no, ts, comment_id, user_id,
             NULLIF(parent_comment_id, -1) AS pc, NULLIF(parent_post_id, -1) AS pp
      FROM comments WHERE ts IS NOT NULL),
first_post AS (SELECT post_id, min(seq) AS post_seq FROM p GROUP BY post_id),
ca AS (SELECT c.*, coalesce(fp.post_seq < c.seq, false) AS anchored
       FROM c LEFT JOIN first_post fp ON fp.post_id = c.pp),
acc(seq, comment_id) AS (
    SELECT seq, comment_id FROM ca WHERE anchored
    UNION
    SELECT ca.seq, ca.comment_id FROM ca JOIN acc a ON ca.pc = a.comment_id AND a.seq < ca.seq
),
first_acc AS (SELECT comment_id, min(seq) AS parent_seq FROM acc GROUP BY comment_id),
chosen AS (SELECT ca.seq, ca.ts, ca.comment_id, ca.user_id, ca.pp, ca.anchored,
                  CASE WHEN NOT ca.anchored THEN fa.parent_seq END AS parent_seq
           FROM ca JOIN (SELECT DISTINCT seq FROM acc) a ON a.seq = ca.seq
           LEFT JOIN first_acc fa ON fa.comment_id = ca.pc),
walk(seq, post_id, depth) AS (
    SELECT seq, pp, 1 FROM chosen WHERE anchored
    UNION ALL
    SELECT ch.seq, w.post_id, w.depth + 1 FROM chosen ch JOIN walk w ON ch.parent_seq = w.seq
),
roots AS (SELECT ch.seq, ch.ts, ch.comment_id, w.post_id, CAST(w.depth AS BIGINT) AS depth, ch.user_id
          FROM walk w JOIN chosen ch ON ch.seq = w.seq),
elements AS (SELECT seq, post_id, ts, true AS is_post FROM p
             UNION ALL SELECT seq, post_id, ts, false AS is_post FROM roots)
"""


def with_threads(body: str) -> str:
    """A statement that can use the thread CTEs (``p``, ``c``, ``roots``, ``elements``...)."""
    return "WITH RECURSIVE " + THREAD_CTES.strip() + "\n" + body.strip()
