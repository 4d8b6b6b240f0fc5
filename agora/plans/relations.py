"""Relationship jobs over a store folder, with reference SQL for each."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from agora.operators import relations as J
from agora.sources.store import Forum

FOLLOWERS_FOR_QUESTION_SQL = """
SELECT f.id AS follow_id, u.id, u.fname, u.lname
FROM (SELECT DISTINCT id, user_id, question_id FROM question_follows) f JOIN users u ON u.id = f.user_id
WHERE f.question_id = 1
"""
FOLLOWED_QUESTIONS_FOR_USER_SQL = """
SELECT f.id AS follow_id, q.id, q.title, q.body, q.user_id
FROM (SELECT DISTINCT id, user_id, question_id FROM question_follows) f JOIN questions q ON q.id = f.question_id
WHERE f.user_id = 1
"""
LIKERS_FOR_QUESTION_SQL = """
SELECT l.id AS like_id, u.id, u.fname, u.lname
FROM (SELECT DISTINCT id, user_id, question_id FROM question_likes) l JOIN users u ON u.id = l.user_id
WHERE l.question_id = 1
"""
LIKED_QUESTIONS_FOR_USER_SQL = """
SELECT l.id AS like_id, q.id, q.title, q.body, q.user_id
FROM (SELECT DISTINCT id, user_id, question_id FROM question_likes) l JOIN questions q ON q.id = l.question_id
WHERE l.user_id = 1
"""
USER_AUTHORED_QUESTIONS_SQL = """
SELECT u.id AS source_id, q.id, q.title, q.body, q.user_id FROM users u JOIN questions q ON q.user_id = u.id
"""
USER_AUTHORED_REPLIES_SQL = """
SELECT u.id AS source_id, r.id, r.question_id, r.parent_id, r.user_id, r.body
FROM users u JOIN replies r ON r.user_id = u.id
"""
USER_FOLLOWED_QUESTIONS_SQL = """
SELECT u.id AS source_id, f.id AS follow_id, q.id, q.title, q.body, q.user_id
FROM users u JOIN (SELECT DISTINCT id, user_id, question_id FROM question_follows) f ON f.user_id = u.id
JOIN questions q ON q.id = f.question_id
"""
USER_LIKED_QUESTIONS_SQL = """
SELECT u.id AS source_id, l.id AS like_id, q.id, q.title, q.body, q.user_id
FROM users u JOIN (SELECT DISTINCT id, user_id, question_id FROM question_likes) l ON l.user_id = u.id
JOIN questions q ON q.id = l.question_id
"""
QUESTION_FOLLOWERS_SQL = """
SELECT q.id AS source_id, f.id AS follow_id, u.id, u.fname, u.lname
FROM questions q JOIN (SELECT DISTINCT id, user_id, question_id FROM question_follows) f ON f.question_id = q.id
JOIN users u ON u.id = f.user_id
"""
QUESTION_LIKERS_SQL = """
SELECT q.id AS source_id, l.id AS like_id, u.id, u.fname, u.lname
FROM questions q JOIN (SELECT DISTINCT id, user_id, question_id FROM question_likes) l ON l.question_id = q.id
JOIN users u ON u.id = l.user_id
"""
QUESTION_AUTHOR_SQL = """
SELECT q.id AS source_id, u.id, u.fname, u.lname FROM questions q JOIN users u ON u.id = q.user_id
"""
QUESTION_REPLIES_SQL = """
SELECT q.id AS source_id, r.id, r.question_id, r.parent_id, r.user_id, r.body
FROM questions q JOIN replies r ON r.question_id = q.id
"""
REPLY_AUTHOR_SQL = """
SELECT r.id AS source_id, u.id, u.fname, u.lname FROM replies r JOIN users u ON u.id = r.user_id
"""
REPLY_QUESTION_SQL = """
SELECT r.id AS source_id, q.id, q.title, q.body, q.user_id FROM replies r JOIN questions q ON q.id = r.question_id
"""
REPLY_PARENT_SQL = """
SELECT r.id AS source_id, p.id, p.question_id, p.parent_id, p.user_id, p.body
FROM replies r JOIN replies p ON p.id = r.parent_id
"""
REPLY_CHILDREN_SQL = """
SELECT p.id AS source_id, c.id, c.question_id, c.parent_id, c.user_id, c.body
FROM replies p JOIN replies c ON c.parent_id = p.id
"""


def followers_for_question(spark: SparkSession, folder: str, question_id: int = 1) -> DataFrame:
    """Users following one question, one row per follow edge."""
    f = Forum.load(spark, folder)
    return J.followers_for_question(f.follows, f.users, question_id)


def followed_questions_for_user(spark: SparkSession, folder: str, user_id: int = 1) -> DataFrame:
    """Questions one user follows, one row per follow edge."""
    f = Forum.load(spark, folder)
    return J.followed_questions_for_user(f.follows, f.questions, user_id)


def likers_for_question(spark: SparkSession, folder: str, question_id: int = 1) -> DataFrame:
    f = Forum.load(spark, folder)
    return J.likers_for_question(f.likes, f.users, question_id)


def liked_questions_for_user(spark: SparkSession, folder: str, user_id: int = 1) -> DataFrame:
    f = Forum.load(spark, folder)
    return J.liked_questions_for_user(f.likes, f.questions, user_id)


def user_authored_questions(spark: SparkSession, folder: str) -> DataFrame:
    f = Forum.load(spark, folder)
    return J.user_authored_questions(f.users, f.questions)


def user_authored_replies(spark: SparkSession, folder: str) -> DataFrame:
    f = Forum.load(spark, folder)
    return J.user_authored_replies(f.users, f.replies)


def user_followed_questions(spark: SparkSession, folder: str) -> DataFrame:
    f = Forum.load(spark, folder)
    return J.user_followed_questions(f.users, f.follows, f.questions)


def user_liked_questions(spark: SparkSession, folder: str) -> DataFrame:
    f = Forum.load(spark, folder)
    return J.user_liked_questions(f.users, f.likes, f.questions)


def question_followers(spark: SparkSession, folder: str) -> DataFrame:
    f = Forum.load(spark, folder)
    return J.question_followers(f.questions, f.follows, f.users)


def question_likers(spark: SparkSession, folder: str) -> DataFrame:
    f = Forum.load(spark, folder)
    return J.question_likers(f.questions, f.likes, f.users)


def question_author(spark: SparkSession, folder: str) -> DataFrame:
    f = Forum.load(spark, folder)
    return J.question_author(f.questions, f.users)


def question_replies(spark: SparkSession, folder: str) -> DataFrame:
    f = Forum.load(spark, folder)
    return J.question_replies(f.questions, f.replies)


def reply_author(spark: SparkSession, folder: str) -> DataFrame:
    f = Forum.load(spark, folder)
    return J.reply_author(f.replies, f.users)


def reply_question(spark: SparkSession, folder: str) -> DataFrame:
    f = Forum.load(spark, folder)
    return J.reply_question(f.replies, f.questions)


def reply_parent(spark: SparkSession, folder: str) -> DataFrame:
    return J.reply_parent(Forum.load(spark, folder).replies)


def reply_children(spark: SparkSession, folder: str) -> DataFrame:
    return J.reply_children(Forum.load(spark, folder).replies)
