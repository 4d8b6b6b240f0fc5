"""Ranking jobs over a store folder, with reference SQL for each.

The SQL constants state each result in plain SQL over the raw tables
(registered as views under their table names); tests run them in DuckDB and
compare with the Spark result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from agora.operators import rankings as R
from agora.sources.store import Forum

MOST_FOLLOWED_QUESTIONS_SQL = """
WITH f AS (SELECT DISTINCT id, question_id FROM question_follows),
c AS (SELECT question_id, count(*) AS num_follows FROM f GROUP BY question_id)
SELECT CAST(row_number() OVER (ORDER BY c.num_follows DESC, q.id) AS INTEGER) AS rank,
       q.id, q.title, q.body, q.user_id, c.num_follows
FROM questions q JOIN c ON c.question_id = q.id
ORDER BY rank LIMIT 10
"""

MOST_LIKED_QUESTIONS_SQL = """
WITH l AS (SELECT DISTINCT id, question_id FROM question_likes),
c AS (SELECT question_id, count(*) AS num_likes FROM l GROUP BY question_id)
SELECT CAST(row_number() OVER (ORDER BY c.num_likes DESC, q.id) AS INTEGER) AS rank,
       q.id, q.title, q.body, q.user_id, c.num_likes
FROM questions q JOIN c ON c.question_id = q.id
ORDER BY rank LIMIT 10
"""

MOST_ACTIVE_LIKERS_SQL = """
WITH l AS (SELECT DISTINCT id, user_id, question_id FROM question_likes),
e AS (SELECT l.* FROM l WHERE l.question_id IN (SELECT id FROM questions)),
g AS (SELECT user_id AS liker_id, count(*) AS num_likes, min(question_id) AS first_q
      FROM e GROUP BY user_id),
r AS (SELECT CAST(row_number() OVER (ORDER BY num_likes DESC, liker_id) AS INTEGER) AS rank, *
      FROM g)
SELECT r.rank, r.liker_id, r.num_likes, q.id, q.title, q.body, q.user_id
FROM r JOIN questions q ON q.id = r.first_q
WHERE r.rank <= 10
"""

MOST_REPLIED_QUESTIONS_SQL = """
WITH c AS (SELECT question_id, count(*) AS num_replies FROM replies GROUP BY question_id)
SELECT CAST(row_number() OVER (ORDER BY c.num_replies DESC, q.id) AS INTEGER) AS rank,
       q.id, q.title, q.user_id, c.num_replies
FROM questions q JOIN c ON c.question_id = q.id
ORDER BY rank LIMIT 10
"""

MOST_ACTIVE_REPLIERS_SQL = """
WITH c AS (SELECT user_id, count(*) AS num_replies FROM replies GROUP BY user_id)
SELECT CAST(row_number() OVER (ORDER BY c.num_replies DESC, u.id) AS INTEGER) AS rank,
       u.id, u.fname, u.lname, c.num_replies
FROM users u JOIN c ON c.user_id = u.id
ORDER BY rank LIMIT 10
"""

AUTHOR_KARMA_LEADERBOARD_SQL = """
WITH l AS (SELECT DISTINCT id, question_id FROM question_likes WHERE like_status IS NOT NULL),
lq AS (SELECT question_id, count(*) AS n FROM l GROUP BY question_id),
a AS (SELECT q.user_id, count(*) AS num_questions, coalesce(sum(lq.n), 0) AS status_likes
      FROM questions q LEFT JOIN lq ON lq.question_id = q.id GROUP BY q.user_id)
SELECT CAST(row_number() OVER (ORDER BY a.status_likes::DOUBLE / a.num_questions DESC, u.id) AS INTEGER) AS rank,
       u.id AS user_id, u.fname, u.lname, a.num_questions,
       a.status_likes::DOUBLE / a.num_questions AS avg_karma
FROM users u JOIN a ON a.user_id = u.id
ORDER BY rank LIMIT 10
"""


def most_followed_questions(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """The n questions with the most follow records, ranked."""
    f = Forum.load(spark, folder)
    return R.most_followed_questions(f.questions, f.follows, n)


def most_liked_questions(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """The n questions with the most like records of any status, ranked."""
    f = Forum.load(spark, folder)
    return R.most_liked_questions(f.questions, f.likes, n)


def most_active_likers(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """The n users with the most like records, each with their first liked question."""
    f = Forum.load(spark, folder)
    return R.most_active_likers(f.questions, f.likes, n)


def most_replied_questions(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """The n questions with the most replies at any depth, ranked."""
    f = Forum.load(spark, folder)
    return R.most_replied_questions(f.questions, f.replies, n)


def most_active_repliers(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """The n users who wrote the most replies, ranked."""
    f = Forum.load(spark, folder)
    return R.most_active_repliers(f.users, f.replies, n)


def author_karma_leaderboard(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """The n authors with the highest average karma, ranked."""
    f = Forum.load(spark, folder)
    return R.author_karma_leaderboard(f.users, f.questions, f.likes, n)
