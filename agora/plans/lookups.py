"""Lookup jobs over a store folder, with reference SQL for each."""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame, SparkSession

from agora.operators import lookups as L
from agora.sources.store import Forum, once_per_id, read_raw, typed_likes
from agora.schema import spec

FIND_BY_ID_SQL = "SELECT DISTINCT id, title, body, user_id FROM questions WHERE id = 1"
WHERE_EQUALS_SQL = "SELECT id, fname, lname FROM users WHERE fname = 'Admin' AND lname = 'Moderator'"
WHERE_EXPR_SQL = "SELECT id, title, body, user_id FROM questions WHERE user_id = 1 AND length(body) > 500"
FIND_BY_COLUMNS_SQL = (
    "SELECT DISTINCT id, user_id, question_id FROM question_follows WHERE user_id = 1 AND question_id = 1"
)
USERS_BY_NAME_SQL = "SELECT id, fname, lname FROM users WHERE fname || ' ' || lname = 'Admin Moderator'"
QUESTIONS_BY_AUTHOR_SQL = "SELECT id, title, body, user_id FROM questions WHERE user_id = 1"
REPLIES_BY_USER_SQL = "SELECT id, question_id, parent_id, user_id, body FROM replies WHERE user_id = 1"
REPLIES_BY_QUESTION_SQL = "SELECT id, question_id, parent_id, user_id, body FROM replies WHERE question_id = 1"
SCAN_ALL_SQL = "SELECT DISTINCT id, user_id, question_id FROM question_follows"


def _table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    df = read_raw(spark, folder, table)
    return typed_likes(df) if table == "question_likes" else df


def _stored(df: DataFrame, table: str) -> DataFrame:
    return once_per_id(df) if spec(table).may_repeat else df


def scan_all(spark: SparkSession, folder: str, table: str = "question_follows") -> DataFrame:
    """Every stored row of a table; copies sharing an id appear once."""
    return _stored(_table(spark, folder, table), table)


def find_by_id(spark: SparkSession, folder: str, table: str = "questions", id_value: Any = 1) -> DataFrame:
    """The row of `table` with primary key `id_value`, or no row."""
    return _stored(L.find_by_id(_table(spark, folder, table), id_value), table)


def where_equals(
    spark: SparkSession, folder: str, table: str = "users", conditions: dict[str, Any] | None = None
) -> DataFrame:
    """Rows whose named columns equal the given values (AND)."""
    conditions = {"fname": "Admin", "lname": "Moderator"} if conditions is None else conditions
    return _stored(L.where_equals(_table(spark, folder, table), conditions), table)


def where_expr(
    spark: SparkSession, folder: str, table: str = "questions", predicate: str = "user_id = 1 AND length(body) > 500"
) -> DataFrame:
    """Rows for which a trusted Spark SQL predicate holds."""
    return _stored(L.where_expr(_table(spark, folder, table), predicate), table)


def find_by_columns(spark: SparkSession, folder: str, table: str = "question_follows", **columns: Any) -> DataFrame:
    """Dynamic finder: find_by_columns(spark, folder, user_id=1, question_id=1)."""
    columns = columns or {"user_id": 1, "question_id": 1}
    return _stored(L.find_by(_table(spark, folder, table), **columns), table)


def users_by_name(spark: SparkSession, folder: str, name: str = "Admin Moderator") -> DataFrame:
    """Users whose 'fname lname' equals `name` exactly."""
    return L.users_by_name(Forum.load(spark, folder).users, name)


def questions_by_author(spark: SparkSession, folder: str, user_id: int = 1) -> DataFrame:
    return L.questions_by_author(Forum.load(spark, folder).questions, user_id)


def replies_by_user(spark: SparkSession, folder: str, user_id: int = 1) -> DataFrame:
    return L.replies_by_user(Forum.load(spark, folder).replies, user_id)


def replies_by_question(spark: SparkSession, folder: str, question_id: int = 1) -> DataFrame:
    return L.replies_by_question(Forum.load(spark, folder).replies, question_id)
