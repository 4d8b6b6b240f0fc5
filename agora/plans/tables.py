"""Loading, persisting and ingesting the store tables, with reference SQL."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agora.operators.skew import join_to_one
from agora.schema import STORE_TABLES
from agora.session import fresh_output_dir
from agora.sources import tables as S
from agora.sources.store import Forum, typed_likes

_CASE = (
    "CASE WHEN lower(trim(like_status)) IN ('true', 't', '1') THEN true "
    "WHEN lower(trim(like_status)) IN ('false', 'f', '0') THEN false END"
)

LOAD_TYPED_SQL = f"SELECT DISTINCT id, user_id, {_CASE} AS like_status, question_id FROM question_likes"

_DECLARED = {
    "users": [("id", "bigint"), ("fname", "string"), ("lname", "string")],
    "questions": [("id", "bigint"), ("title", "string"), ("body", "string"), ("user_id", "bigint")],
    "question_follows": [("id", "bigint"), ("user_id", "bigint"), ("question_id", "bigint")],
    "replies": [("id", "bigint"), ("question_id", "bigint"), ("parent_id", "bigint"), ("user_id", "bigint"), ("body", "string")],
    "question_likes": [("id", "bigint"), ("user_id", "bigint"), ("like_status", "boolean"), ("question_id", "bigint")],
}

CREATE_TABLES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, {i}::INTEGER AS ordinal, '{d}' AS data_type, "
    f"(SELECT count(*) FROM (SELECT DISTINCT * FROM {t}))::BIGINT AS num_rows"
    for t, cols in _DECLARED.items()
    for i, (c, d) in enumerate(cols, start=1)
)

_FKS = {
    "users": [],
    "questions": [("user_id", "users")],
    "question_follows": [("user_id", "users"), ("question_id", "questions")],
    "replies": [("user_id", "users"), ("question_id", "questions"), ("parent_id", "replies")],
    "question_likes": [("user_id", "users"), ("question_id", "questions")],
}


def _dangling_sql(t: str) -> str:
    if not _FKS[t]:
        return "0"
    conds = " OR ".join(f"({c} IS NOT NULL AND {c} NOT IN (SELECT id FROM {g}))" for c, g in _FKS[t])
    return f"(SELECT count(*) FROM (SELECT DISTINCT * FROM {t}) WHERE {conds})"


INGEST_FORUM_SNAPSHOT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, (SELECT count(*) FROM {t})::BIGINT AS rows_read, "
    f"(SELECT count(*) FROM (SELECT DISTINCT * FROM {t}))::BIGINT AS rows_written, 0::BIGINT AS rows_quarantined, "
    f"{_dangling_sql(t)}::BIGINT AS dangling_refs"
    for t in _DECLARED
)


def load_typed(spark: SparkSession, folder: str) -> DataFrame:
    """Read all five store tables with declared schemas (failing on missing or
    mistyped columns) and return question_likes typed, copies once. Every
    status is read before this returns, so unreadable text always fails."""
    forum = Forum.load(spark, folder)
    S.check_store(forum)
    return typed_likes(forum.stored("question_likes")).select("id", "user_id", "like_status", "question_id")


def create_tables(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Persist the five typed tables under `root` (a fresh folder in the shared
    folder by default) and describe them as read back. Each call adds a new
    complete run, which replaces the previous one for readers."""
    root = root or fresh_output_dir(spark, "store")
    S.refuse_input_overlap(root, folder)
    paths = S.persist_store(Forum.load(spark, folder), root)
    return S.describe_tables(spark, paths)


def _dangling_rows(spark: SparkSession, clean: dict[str, str]) -> dict[str, DataFrame]:
    """Per table: ids of stored rows with at least one dangling reference."""
    stored = {name: spark.read.parquet(path) for name, path in clean.items()}
    out = {}
    for table in STORE_TABLES:
        parts = []
        for fk in table.foreign_keys:
            refs = stored[table.name].select("id", F.col(fk.column).alias("__v")).where(F.col("__v").isNotNull())
            target = stored[fk.target].select(F.col("id").alias("__tid"))
            parts.append(join_to_one(refs, target, "__v", "__tid", "left_anti", salt_by=["id"]).select("id"))
        out[table.name] = reduce(DataFrame.unionByName, parts).distinct() if parts else None
    return out


def ingest_forum_snapshot(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Load a raw export, store clean typed tables and a quarantine with
    reasons under `root`, and report counts per table.

    The clean tables become current together, once all are written
    (`sources.tables.read_store` on `<root>/clean`). A rerun after a stop at
    any point writes a fresh store, so nothing is stored twice.
    """
    root = root or fresh_output_dir(spark, "ingest")
    S.refuse_input_overlap(root, folder)
    run_id = S.new_run_id()
    forum = Forum.load(spark, folder)
    S.check_store(forum)
    clean_paths, quarantine_paths = {}, {}
    for table in STORE_TABLES:
        clean, quarantined = S.ingest_table(forum.table(table.name), table)
        if table.name == "question_likes":
            clean = typed_likes(clean)
        clean_paths[table.name] = S.write_run(clean, f"{root}/clean/{table.name}", run_id)
        quarantine_paths[table.name] = S.write_run(quarantined, f"{root}/quarantine/{table.name}", run_id)
    S.publish_store(spark, f"{root}/clean", run_id)
    dangling = _dangling_rows(spark, clean_paths)
    metrics = ["rows_read", "rows_written", "rows_quarantined", "dangling_refs"]

    def counted(df: DataFrame, table: str, metric: str) -> DataFrame:
        return df.agg(F.count(F.lit(1)).alias("value")).select(
            F.lit(table).alias("table_name"), F.lit(metric).alias("metric"), "value"
        )

    parts = []
    for table in STORE_TABLES:
        sources = [
            forum.table(table.name),
            spark.read.parquet(clean_paths[table.name]),
            spark.read.parquet(quarantine_paths[table.name]),
            dangling[table.name],
        ]
        parts += [counted(df, table.name, m) for df, m in zip(sources, metrics) if df is not None]
    report = (
        reduce(DataFrame.unionByName, parts)
        .groupBy("table_name")
        .agg(*[F.coalesce(F.sum(F.when(F.col("metric") == m, F.col("value"))), F.lit(0)).cast("long").alias(m) for m in metrics])
    )
    return spark.read.parquet(S.write_run(report, f"{root}/report", run_id))
