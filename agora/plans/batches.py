"""Batch write jobs over a store folder, with reference SQL.

Results are written as new runs under an output root (a fresh folder in the
shared folder by default) and returned as read back. A job never writes
where it reads. Insert and save jobs record the batches that a published
table holds, so running them again after a stop applies no batch twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agora.operators import batches as B
from agora.session import fresh_output_dir
from agora.sources import tables as S
from agora.sources.store import Forum

_REJECTED = """
rej AS (SELECT batch_id, count(*) AS num_rows, bool_or(fname IS NULL OR lname IS NULL) AS null_name,
               count(id) > count(DISTINCT id) AS repeated_id
        FROM user_changes GROUP BY batch_id),
ok AS (SELECT * FROM user_changes WHERE batch_id NOT IN (SELECT batch_id FROM rej WHERE null_name OR repeated_id))
"""

USER_CHANGE_REJECTIONS_SQL = "WITH " + _REJECTED + "SELECT * FROM rej WHERE null_name OR repeated_id"

BULK_INSERT_USERS_SQL = "WITH " + _REJECTED + """
SELECT change_id, (SELECT coalesce(max(id), 0) FROM users) + row_number() OVER (ORDER BY batch_id, change_id) AS id,
       fname, lname
FROM ok WHERE id IS NULL
"""

SAVE_UPDATE_USERS_SQL = "WITH " + _REJECTED + """,
latest AS (SELECT id, arg_max(fname, batch_id) AS fname, arg_max(lname, batch_id) AS lname
           FROM ok WHERE id IS NOT NULL GROUP BY id)
SELECT u.id, coalesce(l.fname, u.fname) AS fname, coalesce(l.lname, u.lname) AS lname
FROM users u LEFT JOIN latest l ON l.id = u.id
"""

SAVE_USERS_SQL = SAVE_UPDATE_USERS_SQL + """
UNION ALL
SELECT (SELECT coalesce(max(id), 0) FROM users) + row_number() OVER (ORDER BY batch_id, change_id) AS id, fname, lname
FROM ok WHERE id IS NULL
"""

_SUBMISSIONS = """
WITH names AS (SELECT fname, lname, count(DISTINCT id) AS num_users, min(id) AS user_id
               FROM users WHERE fname IS NOT NULL AND lname IS NOT NULL GROUP BY fname, lname),
s AS (SELECT s.*, n.user_id,
             n.user_id IS NOT NULL AND s.title IS NOT NULL AND s.body IS NOT NULL AS resolved
      FROM question_submissions s LEFT JOIN names n ON n.fname = s.fname AND n.lname = s.lname),
b AS (SELECT batch_id, bool_and(resolved) AS accepted FROM s GROUP BY batch_id)
"""

INSERT_WITH_LOOKUP_SQL = _SUBMISSIONS + """
SELECT s.submission_id,
       (SELECT coalesce(max(id), 0) FROM questions) + row_number() OVER (ORDER BY s.batch_id, s.submission_id) AS id,
       s.title, s.body, s.user_id
FROM s JOIN b ON b.batch_id = s.batch_id WHERE b.accepted
"""

SUBMISSION_REJECTIONS_SQL = _SUBMISSIONS + """
SELECT s.submission_id, s.batch_id, s.resolved FROM s JOIN b ON b.batch_id = s.batch_id WHERE NOT b.accepted
"""

RESOLVE_AUTHOR_NAMES_SQL = """
WITH names AS (SELECT fname, lname, count(DISTINCT id) AS num_users, min(id) AS user_id FROM users GROUP BY fname, lname),
used AS (SELECT DISTINCT fname, lname FROM question_submissions WHERE fname IS NOT NULL AND lname IS NOT NULL)
SELECT u.fname, u.lname, coalesce(n.num_users, 0) AS num_users, n.user_id
FROM used u LEFT JOIN names n ON n.fname = u.fname AND n.lname = u.lname
"""


def _root(spark: SparkSession, folder: str, root: str | None, label: str) -> str:
    root = root or fresh_output_dir(spark, label)
    S.refuse_input_overlap(root, folder)
    return root


def user_change_rejections(spark: SparkSession, folder: str) -> DataFrame:
    """Which pending user change batches must be rejected, and why."""
    return B.change_rejections(Forum.load(spark, folder).user_changes)


def _published(spark: SparkSession, root: str, table: str, exported: DataFrame) -> DataFrame:
    """The newest complete run of a table under `root`, else the exported table."""
    path = S.latest_run(spark, f"{root}/{table}")
    return spark.read.parquet(path) if path else exported


def _not_applied(spark: SparkSession, root: str, table: str, record: str, changes: DataFrame) -> DataFrame:
    """`changes` without the batches that the published table already holds.

    A run writes its record of batches first and the table last, under one
    run id. A record counts only if the table's run is complete, so a stop
    between the two writes neither loses a batch nor applies it twice.
    """
    def runs(name: str) -> dict[str, str]:
        return {path.rsplit("/", 1)[1]: path for path in S.complete_runs(spark, f"{root}/{name}")}

    published = runs(table)
    paths = [path for run, path in runs(record).items() if run in published]
    if not paths:
        return changes
    done = spark.read.parquet(*paths).select(F.col("batch_id").alias("__done")).distinct()
    return changes.join(done, F.col("batch_id") == F.col("__done"), "left_anti")


def bulk_insert_users(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Append the new users of accepted batches with dense ids; return them.

    The whole users table with the new rows is published under `root`. Run
    again on the same `root`, the job adds only batches not yet in it.
    """
    f = Forum.load(spark, folder)
    root = _root(spark, folder, root, "users_inserted")
    run_id = S.new_run_id()
    users = _published(spark, root, "users", f.users)
    changes = _not_applied(spark, root, "users", "inserted_batches", f.user_changes)
    new = spark.read.parquet(S.write_run(B.inserted_users(users, changes), f"{root}/users_appended", run_id))
    S.write_run(B.applied_batches(changes), f"{root}/inserted_batches", run_id)
    S.write_run(users.unionByName(new.select("id", "fname", "lname")), f"{root}/users", run_id)
    return new


def save_update_users(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Apply the update rows of accepted batches; return the whole users table."""
    f = Forum.load(spark, folder)
    root = _root(spark, folder, root, "users_updated")
    return spark.read.parquet(S.write_run(B.updated_users(f.users, f.user_changes), f"{root}/users"))


def save_users(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Apply mixed insert-and-update batches as atomic upserts.

    Writes, in one run id: the rejected batches with their reasons, the
    record of applied batches and, last, the new users table. Readers see the
    new table only once its run is complete, so all accepted batches appear
    together or not at all. Run again on the same `root`, the job starts from
    the published table and applies only batches not yet in it.
    """
    f = Forum.load(spark, folder)
    root = _root(spark, folder, root, "users_saved")
    run_id = S.new_run_id()
    users = _published(spark, root, "users", f.users)
    changes = _not_applied(spark, root, "users", "applied_batches", f.user_changes)
    S.write_run(B.change_rejections(changes), f"{root}/rejected_batches", run_id)
    S.write_run(B.applied_batches(changes), f"{root}/applied_batches", run_id)
    return spark.read.parquet(S.write_run(B.saved_users(users, changes), f"{root}/users", run_id))


def insert_with_lookup(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Append submitted questions of accepted batches, authors resolved by
    name; return them. The whole questions table with the new rows is
    published under `root`, where a second run adds no batch twice."""
    f = Forum.load(spark, folder)
    root = _root(spark, folder, root, "questions_inserted")
    run_id = S.new_run_id()
    questions = _published(spark, root, "questions", f.questions)
    submissions = _not_applied(spark, root, "questions", "inserted_batches", f.submissions)
    rows = B.inserted_questions(questions, f.users, submissions)
    new = spark.read.parquet(S.write_run(rows, f"{root}/questions_appended", run_id))
    accepted = B.checked_submissions(f.users, submissions).where("accepted").select("batch_id").distinct()
    S.write_run(accepted, f"{root}/inserted_batches", run_id)
    S.write_run(questions.unionByName(new.select("id", "title", "body", "user_id")), f"{root}/questions", run_id)
    return new


def submission_rejections(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Every submission in a rejected batch, written to a quarantine."""
    f = Forum.load(spark, folder)
    root = _root(spark, folder, root, "submissions_rejected")
    return spark.read.parquet(S.write_run(B.submission_rejections(f.users, f.submissions), f"{root}/quarantine"))


def resolve_author_names(spark: SparkSession, folder: str) -> DataFrame:
    """Each author name used in submissions with its matching user ids."""
    f = Forum.load(spark, folder)
    return B.resolve_author_names(f.users, f.submissions)
