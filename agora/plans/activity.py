"""Jobs on recent activity over a store folder, with reference SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from agora.operators import activity as O
from agora.sources.store import Forum

USER_RETENTION_SQL = """
WITH a AS (SELECT DISTINCT user_id, date_trunc('week', changed_at)::DATE AS week FROM edge_changes),
p AS (SELECT a.week, ((b.week - a.week) // 7)::INT AS weeks_later, count(*) AS num_users
      FROM a JOIN a b USING (user_id) WHERE b.week >= a.week GROUP BY 1, 2)
SELECT p.week, p.weeks_later, p.num_users, p.num_users / z.num_users AS retention
FROM p JOIN p z ON z.week = p.week AND z.weeks_later = 0
"""

FOLLOWER_DIGEST_SQL = """
WITH f AS (SELECT DISTINCT user_id, question_id FROM question_follows WHERE user_id IN (SELECT id FROM users)),
n AS (SELECT * FROM edge_changes WHERE kind = 'follow' OR (kind = 'like' AND like_id IS NULL))
SELECT f.user_id, f.question_id, any_value(q.title) AS title,
       count(*) FILTER (n.kind = 'follow') AS new_follows, count(*) FILTER (n.kind = 'like') AS new_likes
FROM f JOIN questions q ON q.id = f.question_id JOIN n ON n.question_id = f.question_id AND n.user_id != f.user_id GROUP BY 1, 2
"""


def user_retention(spark: SparkSession, folder: str) -> DataFrame:
    """How many of a week's active users are active again in later weeks."""
    return O.retention(Forum.load(spark, folder).edge_changes)


def follower_digest(spark: SparkSession, folder: str) -> DataFrame:
    """New follows and likes by others on the questions that each user follows."""
    f = Forum.load(spark, folder)
    return O.follower_digest(f.users, f.questions, f.follows, f.edge_changes)
