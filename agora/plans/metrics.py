"""Count, karma and summary jobs over a store folder, with reference SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from agora.operators import metrics as M
from agora.operators.expertise import expertise_scores
from agora.session import fresh_output_dir
from agora.sources import tables as S
from agora.sources.store import Forum

NUM_LIKES_FOR_QUESTION_SQL = """
SELECT count(*) AS num_likes FROM (SELECT DISTINCT id FROM question_likes WHERE question_id = 1)
"""
QUESTION_NUM_LIKES_SQL = """
WITH c AS (SELECT question_id, count(*) AS n FROM (SELECT DISTINCT id, question_id FROM question_likes) GROUP BY 1)
SELECT q.id AS question_id, coalesce(c.n, 0) AS num_likes FROM questions q LEFT JOIN c ON c.question_id = q.id
"""
USER_AVERAGE_KARMA_SQL = """
WITH l AS (SELECT DISTINCT id, question_id FROM question_likes WHERE like_status IS NOT NULL),
lq AS (SELECT question_id, count(*) AS n FROM l GROUP BY 1),
a AS (SELECT q.user_id, count(*) AS nq, coalesce(sum(lq.n), 0) AS nl
      FROM questions q LEFT JOIN lq ON lq.question_id = q.id GROUP BY 1)
SELECT u.id AS user_id, a.nl::DOUBLE / a.nq AS avg_karma FROM users u LEFT JOIN a ON a.user_id = u.id
"""
USER_KARMA_GROUPS_SQL = """
WITH l AS (SELECT DISTINCT id, question_id, like_status FROM question_likes),
lq AS (SELECT question_id, count(*) AS n, count(like_status) AS s FROM l GROUP BY 1),
aq AS (SELECT q.id, q.user_id FROM questions q WHERE q.user_id IN (SELECT id FROM users))
SELECT aq.user_id, aq.id AS question_id, lq.s::DOUBLE / lq.n AS ratio FROM aq JOIN lq ON lq.question_id = aq.id
UNION ALL
SELECT DISTINCT aq.user_id, NULL::BIGINT AS question_id, 0.0::DOUBLE AS ratio
FROM aq WHERE aq.id NOT IN (SELECT question_id FROM lq)
"""
LIKE_STATUS_COUNTS_SQL = """
WITH l AS (SELECT DISTINCT id, question_id, lower(trim(like_status)) AS s FROM question_likes),
c AS (SELECT question_id,
             count(*) FILTER (WHERE s IN ('true', 't', '1')) AS num_true,
             count(*) FILTER (WHERE s IN ('false', 'f', '0')) AS num_false,
             count(*) FILTER (WHERE s IS NULL) AS num_null
      FROM l GROUP BY 1)
SELECT q.id AS question_id, coalesce(num_true, 0) AS num_true, coalesce(num_false, 0) AS num_false,
       coalesce(num_null, 0) AS num_null
FROM questions q LEFT JOIN c ON c.question_id = q.id
"""
USER_QUESTION_ENGAGEMENT_SQL = """
WITH a AS (
  SELECT user_id, question_id, 1 AS f, 0 AS l, 0 AS r FROM (SELECT DISTINCT id, user_id, question_id FROM question_follows)
  UNION ALL
  SELECT user_id, question_id, 0, 1, 0 FROM (SELECT DISTINCT id, user_id, question_id FROM question_likes)
  UNION ALL
  SELECT user_id, question_id, 0, 0, 1 FROM replies)
SELECT user_id, question_id, sum(f)::BIGINT AS num_follows, sum(l)::BIGINT AS num_likes, sum(r)::BIGINT AS num_replies
FROM a GROUP BY 1, 2
"""
USER_ACTIVITY_SUMMARY_SQL = """
WITH nq AS (SELECT user_id, count(*) AS n FROM questions GROUP BY 1),
nr AS (SELECT user_id, count(*) AS n FROM replies GROUP BY 1),
nf AS (SELECT user_id, count(*) AS n FROM (SELECT DISTINCT id, user_id FROM question_follows) GROUP BY 1),
nl AS (SELECT user_id, count(*) AS n FROM (SELECT DISTINCT id, user_id FROM question_likes) GROUP BY 1),
ls AS (SELECT question_id, count(*) AS n FROM (SELECT DISTINCT id, question_id FROM question_likes
                                               WHERE like_status IS NOT NULL) GROUP BY 1),
k AS (SELECT q.user_id, coalesce(sum(ls.n), 0) AS s FROM questions q LEFT JOIN ls ON ls.question_id = q.id GROUP BY 1)
SELECT u.id AS user_id, coalesce(nq.n, 0) AS num_questions, coalesce(nr.n, 0) AS num_replies,
       coalesce(nf.n, 0) AS num_follows, coalesce(nl.n, 0) AS num_likes_given,
       CASE WHEN coalesce(nq.n, 0) > 0 THEN k.s::DOUBLE / nq.n END AS avg_karma
FROM users u LEFT JOIN nq ON nq.user_id = u.id LEFT JOIN nr ON nr.user_id = u.id
LEFT JOIN nf ON nf.user_id = u.id LEFT JOIN nl ON nl.user_id = u.id LEFT JOIN k ON k.user_id = u.id
"""
QUESTION_ACTIVITY_SUMMARY_SQL = """
WITH f AS (SELECT question_id, count(*) AS n FROM (SELECT DISTINCT id, question_id FROM question_follows) GROUP BY 1),
l AS (SELECT question_id, count(*) AS n,
             count(*) FILTER (WHERE lower(trim(like_status)) IN ('true', 't', '1')) AS t
      FROM (SELECT DISTINCT id, question_id, like_status FROM question_likes) GROUP BY 1),
r AS (SELECT question_id, count(*) AS n, count(*) FILTER (WHERE parent_id IS NULL) AS top FROM replies GROUP BY 1)
SELECT q.id AS question_id, u.fname AS author_fname, u.lname AS author_lname,
       coalesce(f.n, 0) AS num_follows, coalesce(l.n, 0) AS num_likes, coalesce(l.t, 0) AS num_true_likes,
       coalesce(r.n, 0) AS num_replies, coalesce(r.top, 0) AS num_top_level_replies
FROM questions q LEFT JOIN users u ON u.id = q.user_id LEFT JOIN f ON f.question_id = q.id
LEFT JOIN l ON l.question_id = q.id LEFT JOIN r ON r.question_id = q.id
"""
REPLY_INTERACTIONS_SQL = """
WITH t AS (
  SELECT r.user_id AS from_user_id, p.user_id AS to_user_id FROM replies r JOIN replies p ON p.id = r.parent_id
  UNION ALL
  SELECT r.user_id, q.user_id FROM replies r JOIN questions q ON q.id = r.question_id WHERE r.parent_id IS NULL)
SELECT from_user_id, to_user_id, count(*) AS num_replies FROM t GROUP BY 1, 2
"""


def num_likes_for_question(spark: SparkSession, folder: str, question_id: int = 1) -> DataFrame:
    return M.num_likes_for_question(Forum.load(spark, folder).likes, question_id)


def question_num_likes(spark: SparkSession, folder: str) -> DataFrame:
    f = Forum.load(spark, folder)
    return M.question_num_likes(f.questions, f.likes)


def user_average_karma(spark: SparkSession, folder: str) -> DataFrame:
    f = Forum.load(spark, folder)
    return M.user_average_karma(f.users, f.questions, f.likes)


def user_karma_groups(spark: SparkSession, folder: str) -> DataFrame:
    f = Forum.load(spark, folder)
    return M.user_karma_groups(f.users, f.questions, f.likes)


def like_status_counts(spark: SparkSession, folder: str) -> DataFrame:
    f = Forum.load(spark, folder)
    return M.like_status_counts(f.questions, f.likes)


def user_question_engagement(spark: SparkSession, folder: str) -> DataFrame:
    f = Forum.load(spark, folder)
    return M.user_question_engagement(f.follows, f.likes, f.replies)


def reply_interactions(spark: SparkSession, folder: str) -> DataFrame:
    f = Forum.load(spark, folder)
    return M.reply_interactions(f.replies, f.questions)


def user_expertise_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The forum's experts: answering a high scorer counts more."""
    f = Forum.load(spark, folder)
    return expertise_scores(f.users, f.questions, f.replies)


def _written(spark: SparkSession, df: DataFrame, folder: str, output: str | None, label: str) -> DataFrame:
    """Write a summary as a new run of the table at `output` (a fresh folder in
    the shared folder by default); return it read back."""
    root = output or fresh_output_dir(spark, label)
    S.refuse_input_overlap(root, folder)
    return spark.read.parquet(S.write_run(df, root))


def user_activity_summary(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """One profile row per user, written as a table."""
    f = Forum.load(spark, folder)
    df = M.user_activity_summary(f.users, f.questions, f.replies, f.follows, f.likes)
    return _written(spark, df, folder, output, "user_activity_summary")


def question_activity_summary(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """One row per question with author and counts, written as a table."""
    f = Forum.load(spark, folder)
    df = M.question_activity_summary(f.questions, f.users, f.follows, f.likes, f.replies)
    return _written(spark, df, folder, output, "question_activity_summary")
