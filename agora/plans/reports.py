"""Data-quality report jobs over a store folder, with reference SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from agora.operators import quality as Q
from agora.session import fresh_output_dir
from agora.sources import tables as S
from agora.sources.store import Forum

_FK = [
    ("questions", "user_id", "users"),
    ("question_follows", "user_id", "users"),
    ("question_follows", "question_id", "questions"),
    ("replies", "question_id", "questions"),
    ("replies", "parent_id", "replies"),
    ("replies", "user_id", "users"),
    ("question_likes", "user_id", "users"),
    ("question_likes", "question_id", "questions"),
]
_NOT_NULL = [
    ("users", "fname"), ("users", "lname"), ("questions", "title"), ("questions", "body"),
    ("questions", "user_id"), ("question_follows", "user_id"), ("question_follows", "question_id"),
    ("replies", "question_id"), ("replies", "user_id"), ("replies", "body"),
    ("question_likes", "user_id"), ("question_likes", "question_id"),
]
_TABLES = ["users", "questions", "question_follows", "replies", "question_likes"]

CHECK_CONSTRAINTS_SQL = "\nUNION ALL\n".join(
    [
        f"SELECT '{t}' AS table_name, 'primary_key' AS rule, 'id' AS column_name, "
        f"(SELECT coalesce(sum(n), 0) FROM (SELECT id, count(*) AS n FROM {t} GROUP BY id) "
        f"WHERE id IS NULL OR n > 1)::BIGINT AS violations"
        for t in _TABLES
    ]
    + [f"SELECT '{t}', 'not_null', '{c}', (SELECT count(*) FROM {t} WHERE {c} IS NULL)::BIGINT" for t, c in _NOT_NULL]
    + [
        f"SELECT '{t}', 'foreign_key', '{c}', (SELECT count(*) FROM {t} WHERE {c} IS NOT NULL "
        f"AND {c} NOT IN (SELECT id FROM {g} WHERE id IS NOT NULL))::BIGINT"
        for t, c, g in _FK
    ]
    + [f"SELECT 'users', 'max_length', '{c}', (SELECT count(*) FROM users WHERE length({c}) > 140)::BIGINT"
       for c in ("fname", "lname")]
)

DANGLING_REFERENCE_REPORT_SQL = "\nUNION ALL\n".join(
    f"SELECT DISTINCT '{t}' AS table_name, id, '{c}' AS column_name, {c} AS missing_value FROM {t} "
    f"WHERE {c} IS NOT NULL AND {c} NOT IN (SELECT id FROM {g} WHERE id IS NOT NULL)"
    for t, c, g in _FK
)

REPEATED_EDGE_REPORT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, user_id, question_id, count(*) AS num_rows, min(id) AS min_id "
    f"FROM (SELECT DISTINCT id, user_id, question_id FROM {t}) GROUP BY user_id, question_id HAVING count(*) >= 2"
    for t in ("question_follows", "question_likes")
)

DUPLICATE_USER_NAMES_SQL = """
SELECT fname, lname, count(DISTINCT id) AS num_users, min(id) AS min_id
FROM users GROUP BY fname, lname HAVING count(DISTINCT id) >= 2
"""

SIMILAR_USER_NAMES_SQL = """
WITH n AS (SELECT id, fname, lname,
                  lower(trim(nfc_normalize(fname), ' \t\n\r\v\f')) AS norm_fname,
                  lower(trim(nfc_normalize(lname), ' \t\n\r\v\f')) AS norm_lname
           FROM users),
g AS (SELECT norm_fname, norm_lname, count(*) AS group_size FROM n GROUP BY 1, 2
      HAVING count(*) >= 2 AND count(DISTINCT (fname, lname)) >= 2)
SELECT n.id, n.norm_fname, n.norm_lname, g.group_size FROM n JOIN g USING (norm_fname, norm_lname)
"""

IDLE_USERS_SQL = """
SELECT id, fname, lname FROM users
WHERE id NOT IN (SELECT user_id FROM questions WHERE user_id IS NOT NULL)
  AND id NOT IN (SELECT user_id FROM replies WHERE user_id IS NOT NULL)
  AND id NOT IN (SELECT user_id FROM question_follows WHERE user_id IS NOT NULL)
  AND id NOT IN (SELECT user_id FROM question_likes WHERE user_id IS NOT NULL)
"""

UNANSWERED_QUESTIONS_SQL = """
SELECT id, title, body, user_id FROM questions
WHERE id NOT IN (SELECT question_id FROM replies WHERE question_id IS NOT NULL)
"""

SELF_LIKED_QUESTIONS_SQL = """
SELECT DISTINCT l.id AS like_id, l.question_id, l.user_id,
       CASE WHEN lower(trim(l.like_status)) IN ('true', 't', '1') THEN true
            WHEN lower(trim(l.like_status)) IN ('false', 'f', '0') THEN false END AS like_status
FROM question_likes l JOIN questions q ON q.id = l.question_id AND q.user_id = l.user_id
"""


def _tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    f = Forum.load(spark, folder)
    return {name: f.table(name) for name in _TABLES}


def check_constraints(spark: SparkSession, folder: str) -> DataFrame:
    """Violations of every declared key, not-null, foreign-key and length rule."""
    return Q.check_constraints(_tables(spark, folder))


def dangling_reference_report(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Every stored row with a foreign key pointing at nothing, written as a
    quarantine table (to `output`, or a fresh folder in the shared folder)."""
    df = Q.dangling_references(_tables(spark, folder))
    root = output or fresh_output_dir(spark, "dangling_references")
    S.refuse_input_overlap(root, folder)
    return spark.read.parquet(S.write_run(df, f"{root}/quarantine"))


def repeated_edge_report(spark: SparkSession, folder: str) -> DataFrame:
    f = Forum.load(spark, folder)
    return Q.repeated_edges(f.follows, f.likes)


def duplicate_user_names(spark: SparkSession, folder: str) -> DataFrame:
    return Q.duplicate_user_names(Forum.load(spark, folder).users)


def similar_user_names(spark: SparkSession, folder: str) -> DataFrame:
    return Q.similar_user_names(Forum.load(spark, folder).users)


def idle_users(spark: SparkSession, folder: str) -> DataFrame:
    f = Forum.load(spark, folder)
    return Q.idle_users(f.users, f.questions, f.replies, f.follows, f.likes)


def unanswered_questions(spark: SparkSession, folder: str) -> DataFrame:
    f = Forum.load(spark, folder)
    return Q.unanswered_questions(f.questions, f.replies)


def self_liked_questions(spark: SparkSession, folder: str) -> DataFrame:
    f = Forum.load(spark, folder)
    return Q.self_liked_questions(f.questions, f.likes)
