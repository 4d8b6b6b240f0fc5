"""Applying pending writes to several store tables at once.

All new tables of a run are written first, with a record of the batches they
hold; one last small write makes them current together. Readers of
`sources.tables.read_store` see the old tables until then. A run that stopped
earlier left nothing that counts, so running a job again applies every batch
exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agora.operators import batches as B
from agora.operators import edges as O
from agora.plans.batches import _not_applied, _root
from agora.schema import QUESTION_FOLLOWS, QUESTION_LIKES, STORE_TABLES, TableSpec
from agora.sources import tables as S
from agora.sources.store import Forum

EDGE_TABLES = (QUESTION_FOLLOWS, QUESTION_LIKES)

SAVE_EDGE_CHANGES_SQL = """
WITH last AS (SELECT * FROM edge_changes WHERE kind = 'like' AND like_id IS NOT NULL
              QUALIFY row_number() OVER (PARTITION BY like_id ORDER BY change_id DESC) = 1)
SELECT DISTINCT 'question_follows' AS table_name, id, user_id, question_id, NULL::VARCHAR AS like_status FROM question_follows
UNION ALL
SELECT 'question_follows', (SELECT coalesce(max(id), 0) FROM question_follows) + row_number() OVER (ORDER BY change_id),
       user_id, question_id, NULL
FROM edge_changes WHERE kind = 'follow'
UNION ALL
SELECT DISTINCT 'question_likes', l.id, coalesce(c.user_id, l.user_id), coalesce(c.question_id, l.question_id),
       CASE WHEN c.like_id IS NULL THEN l.like_status ELSE c.like_status END
FROM question_likes l LEFT JOIN last c ON c.like_id = l.id
UNION ALL
SELECT 'question_likes', (SELECT coalesce(max(id), 0) FROM question_likes) + row_number() OVER (ORDER BY change_id),
       user_id, question_id, like_status
FROM edge_changes WHERE kind = 'like' AND like_id IS NULL
"""


def _current(spark: SparkSession, forum: Forum, root: str, tables: tuple[TableSpec, ...]) -> dict[str, DataFrame]:
    """The tables published under `root`, or those of the export before the first run."""
    if S.latest_run(spark, f"{root}/published"):
        return S.read_store(spark, root, tables)
    return {t.name: forum.stored(t.name) for t in tables}


class _Run:
    """The writes of one run, read back from where they were written."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark, self.root, self.id = spark, root, S.new_run_id()

    def write(self, name: str, rows: DataFrame) -> DataFrame:
        return self.spark.read.parquet(S.write_run(rows, f"{self.root}/{name}", self.id))

    def pending(self, record: str, changes: DataFrame) -> DataFrame:
        """The rows of batches that no published run holds, which this run records as applied."""
        rows = _not_applied(self.spark, self.root, "published", record, changes)
        self.write(record, rows.select("batch_id").distinct())
        return rows


def _save_edges(run: _Run, follows: DataFrame, likes: DataFrame, changes: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Write both tables with `changes` applied; return them and the replaced likes."""
    replaced = run.write("likes_replaced", O.replaced_likes(likes, changes))
    new_follows, new_likes = O.new_follows(follows, changes), O.new_likes(likes, changes)
    return (
        run.write("question_follows", follows.unionByName(new_follows)),
        run.write("question_likes", O.likes_after(likes, replaced, new_likes)),
        replaced,
    )


def save_edge_changes(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Save arriving follows and likes; return all records of both tables.

    New records get the next ids. A change of a stored like replaces it, the
    last one if there are several. Both tables are published together.
    """
    forum = Forum.load(spark, folder)
    run = _Run(spark, _root(spark, folder, root, "edges_saved"))
    store = _current(spark, forum, run.root, EDGE_TABLES)
    changes = run.pending("applied_edge_batches", forum.edge_changes)
    follows, likes, _ = _save_edges(run, store["question_follows"], store["question_likes"], changes)
    S.publish_store(spark, run.root, run.id, EDGE_TABLES)
    columns = ["id", "user_id", "question_id", "like_status"]
    return (
        follows.withColumn("like_status", F.lit(None).cast("string")).select(F.lit("question_follows").alias("table_name"), *columns)
        .unionByName(likes.select(F.lit("question_likes").alias("table_name"), *columns))
    )


def refresh_store(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Apply all pending writes to the store and report what changed per table.

    User changes come first, then submitted questions, whose authors are
    looked up among the new users, then follows and likes. Rejected batches
    are written with their reason. All five tables are published together.
    Returns (table_name, rows_before, rows_inserted, rows_updated,
    rows_rejected, rows_after).
    """
    forum = Forum.load(spark, folder)
    run = _Run(spark, _root(spark, folder, root, "store"))
    old = _current(spark, forum, run.root, STORE_TABLES)

    changes = run.pending("applied_user_batches", forum.user_changes)
    rejected_users = run.write("rejected_user_batches", B.change_rejections(changes))
    overlay = run.write("users_changed", B.user_overlay(old["users"], changes))
    users = run.write("users", B.apply_overlay(old["users"], overlay))

    submissions = run.pending("applied_submission_batches", forum.submissions)
    rejected_questions = run.write("rejected_submissions", B.submission_rejections(users, submissions))
    asked = B.inserted_questions(old["questions"], users, submissions).select(*old["questions"].columns)
    questions = run.write("questions", old["questions"].unionByName(asked))

    edges = run.pending("applied_edge_batches", forum.edge_changes)
    follows, likes, replaced = _save_edges(run, old["question_follows"], old["question_likes"], edges)
    replies = run.write("replies", old["replies"])

    new = {"users": users, "questions": questions, "question_follows": follows, "replies": replies, "question_likes": likes}
    before, after = ({name: t.select("id").distinct().count() for name, t in tables.items()} for tables in (old, new))
    inserted = {name: after[name] - before[name] for name in new}
    updated = {"users": overlay.count() - inserted["users"], "question_likes": replaced.count()}
    rejected = {
        "users": rejected_users.agg(F.coalesce(F.sum("num_rows"), F.lit(0))).first()[0],
        "questions": rejected_questions.count(),
    }
    report = [(n, before[n], inserted[n], updated.get(n, 0), rejected.get(n, 0), after[n]) for n in new]
    schema = "table_name string, rows_before long, rows_inserted long, rows_updated long, rows_rejected long, rows_after long"
    result = run.write("refresh_report", spark.createDataFrame(report, schema).coalesce(1))
    S.publish_store(spark, run.root, run.id)
    return result
