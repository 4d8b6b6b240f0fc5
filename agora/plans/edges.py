"""Jobs on follows and likes over a store folder, with reference SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agora.operators import edges as O
from agora.sources.store import Forum, check_statuses, once_per_id, typed_likes

QUESTION_FOLLOW_GROWTH_SQL = """
WITH b AS (SELECT batch_id, lag(batch_id) OVER (ORDER BY batch_id) AS earlier FROM (SELECT DISTINCT batch_id FROM edge_changes)),
n AS (SELECT question_id, batch_id, count(*) AS num_follows FROM edge_changes WHERE kind = 'follow' GROUP BY 1, 2)
SELECT n.question_id, n.batch_id, n.num_follows, n.num_follows - coalesce(p.num_follows, 0) AS growth
FROM n JOIN b USING (batch_id) LEFT JOIN n p ON p.question_id = n.question_id AND p.batch_id = b.earlier
"""

RECIPROCAL_LIKERS_SQL = """
WITH l AS (SELECT l.user_id AS liker, q.user_id AS author, count(DISTINCT l.id) AS n
           FROM question_likes l JOIN questions q ON q.id = l.question_id GROUP BY 1, 2)
SELECT a.liker AS user_a, a.author AS user_b, a.n AS likes_a_to_b, b.n AS likes_b_to_a
FROM l a JOIN l b ON a.liker = b.author AND a.author = b.liker WHERE a.liker < a.author
"""

LIKES_BY_STATUS_SQL = """
SELECT DISTINCT id, user_id, true AS like_status, question_id FROM question_likes
WHERE lower(trim(like_status)) IN ('true', 't', '1')
"""


def question_follow_growth(spark: SparkSession, folder: str) -> DataFrame:
    """New follows per question and arrival batch, against the batch before."""
    return O.follow_growth(Forum.load(spark, folder).edge_changes)


def reciprocal_likers(spark: SparkSession, folder: str) -> DataFrame:
    """Users who like each other's questions, as candidates for vote trading."""
    f = Forum.load(spark, folder)
    return O.reciprocal_likers(f.questions, once_per_id(f.likes.select("id", "user_id", "question_id")))


def likes_by_status(spark: SparkSession, folder: str, status: bool | None = True) -> DataFrame:
    """The like records with a status, or without any (None); unreadable text on any row fails the job."""
    likes = Forum.load(spark, folder).likes
    check_statuses(likes)
    typed = typed_likes(once_per_id(likes)).where(F.col("like_status").eqNullSafe(F.lit(status)))
    return typed.select("id", "user_id", "like_status", "question_id").distinct()
