"""Reply-tree jobs over a store folder, with reference SQL.

The SQL walks each chain one link at a time with a recursive query, carrying
the path to stop at repeats; the Spark jobs compute the same by pointer
jumping (see `operators.threads`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from agora.operators import threads as TH
from agora.sources.store import Forum

_WALK = """
WITH RECURSIVE r AS (SELECT id, parent_id FROM replies),
walk(id, cur, d, path) AS (
  SELECT id, id, 0, [id] FROM r
  UNION ALL
  SELECT w.id, r.parent_id, w.d + 1, list_append(w.path, r.parent_id)
  FROM walk w JOIN r ON r.id = w.cur
  WHERE r.parent_id IS NOT NULL AND r.parent_id IN (SELECT id FROM r) AND NOT list_contains(w.path, r.parent_id)
),
last AS (SELECT id, arg_max(cur, d) AS cur, max(d) AS d, arg_max(path, d) AS path FROM walk GROUP BY id),
ends AS (SELECT l.id, l.cur, l.d, r.parent_id AS end_parent, list_contains(l.path, r.parent_id) AS looped
         FROM last l JOIN r ON r.id = l.cur)
"""

REPLY_THREAD_DEPTH_SQL = _WALK + """
SELECT id, CASE WHEN end_parent IS NULL THEN cur END AS root_id,
       CASE WHEN end_parent IS NULL THEN d END::BIGINT AS depth, end_parent IS NOT NULL AS broken
FROM ends
"""

BROKEN_REPLY_CHAINS_SQL = _WALK + """
SELECT id, CASE WHEN looped THEN 'cycle' ELSE 'missing_parent' END AS problem,
       CASE WHEN looped THEN NULL ELSE end_parent END AS missing_parent_id
FROM ends WHERE end_parent IS NOT NULL
"""

REPLY_ANCESTORS_SQL = _WALK + """
SELECT id, cur AS ancestor_id, d::BIGINT AS distance FROM walk WHERE d >= 1
"""

REPLY_DESCENDANT_COUNTS_SQL = _WALK + """,
c AS (SELECT parent_id AS id, count(*) AS n FROM replies WHERE parent_id IS NOT NULL GROUP BY 1),
dd AS (SELECT cur AS id, count(DISTINCT id) AS n FROM walk WHERE d >= 1 GROUP BY 1)
SELECT r.id, coalesce(c.n, 0) AS num_children, coalesce(dd.n, 0) AS num_descendants
FROM r LEFT JOIN c ON c.id = r.id LEFT JOIN dd ON dd.id = r.id
"""

QUESTION_THREAD_STATS_SQL = _WALK + """,
dep AS (SELECT id, CASE WHEN end_parent IS NULL THEN d END AS depth FROM ends)
SELECT x.question_id, count(*) AS num_replies, count(*) FILTER (WHERE x.parent_id IS NULL) AS num_top_level,
       max(dep.depth)::BIGINT AS max_depth, count(DISTINCT x.user_id) AS num_participants
FROM replies x JOIN dep ON dep.id = x.id
WHERE x.question_id IN (SELECT id FROM questions)
GROUP BY x.question_id
"""

REPLY_THREAD_ORDER_SQL = """
WITH RECURSIVE q AS (SELECT id, parent_id FROM replies WHERE question_id = 1),
l AS (SELECT id, CASE WHEN parent_id IN (SELECT id FROM q) THEN parent_id END AS p FROM q),
t(id, depth, path) AS (
  SELECT id, 0, [id] FROM l WHERE p IS NULL
  UNION ALL
  SELECT l.id, t.depth + 1, list_append(t.path, l.id) FROM t JOIN l ON l.p = t.id
),
placed AS (SELECT id, row_number() OVER (ORDER BY path) AS position, depth::BIGINT AS depth FROM t)
SELECT id, position::BIGINT AS position, depth FROM placed
UNION ALL
SELECT id, ((SELECT count(*) FROM placed) + row_number() OVER (ORDER BY id))::BIGINT, NULL::BIGINT
FROM l WHERE id NOT IN (SELECT id FROM placed)
"""


def reply_thread_depth(spark: SparkSession, folder: str) -> DataFrame:
    """Root and depth of every reply's thread; broken chains flagged."""
    return TH.thread_depth(Forum.load(spark, folder).replies)


def broken_reply_chains(spark: SparkSession, folder: str) -> DataFrame:
    """Replies whose parent chain never reaches a top-level reply, and why."""
    return TH.broken_chains(Forum.load(spark, folder).replies)


def reply_ancestors(spark: SparkSession, folder: str) -> DataFrame:
    """Every reply with every reply above it and the distance."""
    return TH.ancestors(Forum.load(spark, folder).replies)


def reply_descendant_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Direct and total answers below every reply."""
    return TH.descendant_counts(Forum.load(spark, folder).replies)


def reply_thread_order(spark: SparkSession, folder: str, question_id: int = 1) -> DataFrame:
    """One question's replies in depth-first discussion order."""
    return TH.thread_order(Forum.load(spark, folder).replies, question_id)


def question_thread_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Size, top-level count, depth and participants of each question's thread."""
    f = Forum.load(spark, folder)
    return TH.thread_stats(f.questions, f.replies)
