"""Relationship joins: from one key, and from every row of a table at once.

Edge tables (follows, likes) may carry exact copies of a row; each edge id
gives one output row. Repeated (user, question) pairs under different ids are
separate edges and each give a row. Every join is inner: an edge or reference
whose target is missing gives no row.

Joins from the edge side to a user or question go through
`skew.join_to_one`, since one question or one user can hold a large share of
all edges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agora.operators.skew import join_to_one
from agora.sources.store import once_per_id

USER_COLS = ["id", "fname", "lname"]
QUESTION_COLS = ["id", "title", "body", "user_id"]
REPLY_COLS = ["id", "question_id", "parent_id", "user_id", "body"]


def _edges(edges: DataFrame, edge_id: str, **renames: str) -> DataFrame:
    cols = [F.col("id").alias(edge_id)] + [F.col(src).alias(dst) for dst, src in renames.items()]
    return once_per_id(edges.select(*cols))


def _ids(df: DataFrame, alias: str) -> DataFrame:
    return df.select(F.col("id").alias(alias))


# ---- one key -------------------------------------------------------------


def edge_users_for_question(edges: DataFrame, users: DataFrame, question_id: int, edge_id: str) -> DataFrame:
    """Users at the far end of the edges into one question (followers, likers)."""
    e = _edges(edges.where(F.col("question_id") == F.lit(question_id)), edge_id, __uid="user_id")
    return e.join(users, e["__uid"] == users["id"]).select(edge_id, *USER_COLS)


def edge_questions_for_user(edges: DataFrame, questions: DataFrame, user_id: int, edge_id: str) -> DataFrame:
    """Questions at the far end of one user's edges; user_id is the author."""
    e = _edges(edges.where(F.col("user_id") == F.lit(user_id)), edge_id, __qid="question_id")
    return e.join(questions, e["__qid"] == questions["id"]).select(edge_id, *QUESTION_COLS)


def followers_for_question(follows: DataFrame, users: DataFrame, question_id: int) -> DataFrame:
    return edge_users_for_question(follows, users, question_id, "follow_id")


def followed_questions_for_user(follows: DataFrame, questions: DataFrame, user_id: int) -> DataFrame:
    return edge_questions_for_user(follows, questions, user_id, "follow_id")


def likers_for_question(likes: DataFrame, users: DataFrame, question_id: int) -> DataFrame:
    """Every like record counts, whatever its status."""
    return edge_users_for_question(likes, users, question_id, "like_id")


def liked_questions_for_user(likes: DataFrame, questions: DataFrame, user_id: int) -> DataFrame:
    return edge_questions_for_user(likes, questions, user_id, "like_id")


# ---- every row of a table ----------------------------------------------


def user_edge_questions(users: DataFrame, edges: DataFrame, questions: DataFrame, edge_id: str) -> DataFrame:
    """(source_id = user, edge id, question columns) per edge between existing rows."""
    e = _edges(edges, edge_id, source_id="user_id", __qid="question_id")
    e = join_to_one(
        e, _ids(users, "__uid"), "source_id", "__uid", "left_semi", salt_by=[edge_id], hot_source=edges.select("user_id")
    )
    out = join_to_one(e, questions, "__qid", "id", "inner", salt_by=[edge_id], hot_source=edges.select("question_id"))
    return out.select("source_id", edge_id, *QUESTION_COLS)


def question_edge_users(questions: DataFrame, edges: DataFrame, users: DataFrame, edge_id: str) -> DataFrame:
    """(source_id = question, edge id, user columns) per edge between existing rows."""
    e = _edges(edges, edge_id, source_id="question_id", __uid="user_id")
    e = join_to_one(
        e, _ids(questions, "__qid"), "source_id", "__qid", "left_semi", salt_by=[edge_id],
        hot_source=edges.select("question_id"),
    )
    out = join_to_one(e, users, "__uid", "id", "inner", salt_by=[edge_id], hot_source=edges.select("user_id"))
    return out.select("source_id", edge_id, *USER_COLS)


def user_followed_questions(users: DataFrame, follows: DataFrame, questions: DataFrame) -> DataFrame:
    return user_edge_questions(users, follows, questions, "follow_id")


def user_liked_questions(users: DataFrame, likes: DataFrame, questions: DataFrame) -> DataFrame:
    return user_edge_questions(users, likes, questions, "like_id")


def question_followers(questions: DataFrame, follows: DataFrame, users: DataFrame) -> DataFrame:
    return question_edge_users(questions, follows, users, "follow_id")


def question_likers(questions: DataFrame, likes: DataFrame, users: DataFrame) -> DataFrame:
    return question_edge_users(questions, likes, users, "like_id")


def _owned_rows(owner: DataFrame, rows: DataFrame, fk: str, cols: list[str]) -> DataFrame:
    """(source_id = owner id, row columns) for each row whose `fk` is an owner."""
    kept = join_to_one(rows, _ids(owner, "__owner"), fk, "__owner", "left_semi", salt_by=["id"])
    return kept.select(F.col(fk).alias("source_id"), *cols)


def user_authored_questions(users: DataFrame, questions: DataFrame) -> DataFrame:
    return _owned_rows(users, questions, "user_id", QUESTION_COLS)


def user_authored_replies(users: DataFrame, replies: DataFrame) -> DataFrame:
    return _owned_rows(users, replies, "user_id", REPLY_COLS)


def question_replies(questions: DataFrame, replies: DataFrame) -> DataFrame:
    """Every reply on each existing question, at any depth."""
    return _owned_rows(questions, replies, "question_id", REPLY_COLS)


def _referenced_row(rows: DataFrame, fk: str, target: DataFrame, cols: list[str]) -> DataFrame:
    """(source_id = row id, target columns) for each row whose `fk` exists."""
    src = rows.select(F.col("id").alias("source_id"), F.col(fk).alias("__ref"))
    return join_to_one(src, target.select(*cols), "__ref", "id", "inner", salt_by=["source_id"]).select(
        "source_id", *cols
    )


def question_author(questions: DataFrame, users: DataFrame) -> DataFrame:
    return _referenced_row(questions, "user_id", users, USER_COLS)


def reply_author(replies: DataFrame, users: DataFrame) -> DataFrame:
    return _referenced_row(replies, "user_id", users, USER_COLS)


def reply_question(replies: DataFrame, questions: DataFrame) -> DataFrame:
    return _referenced_row(replies, "question_id", questions, QUESTION_COLS)


def reply_parent(replies: DataFrame) -> DataFrame:
    """The reply each reply directly answers; roots and missing parents give no row."""
    return _referenced_row(replies.where(F.col("parent_id").isNotNull()), "parent_id", replies, REPLY_COLS)


def reply_children(replies: DataFrame) -> DataFrame:
    """(source_id = parent, child columns) for each direct answer to an existing reply."""
    children = replies.where(F.col("parent_id").isNotNull())
    kept = join_to_one(children, _ids(replies, "__pid"), "parent_id", "__pid", "left_semi", salt_by=["id"])
    return kept.select(F.col("parent_id").alias("source_id"), *REPLY_COLS)
