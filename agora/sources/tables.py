"""Persisting typed tables as versioned Parquet folders.

A table lives under `<root>/<name>/` as one sub-folder per write,
`run=<time>-<random>`. A write never replaces or deletes anything: it adds a
new run folder, and the Parquet committer marks it complete with `_SUCCESS`.
Readers take the newest complete run. A job stopped half-way leaves an
incomplete folder that no reader picks up; running it again writes a complete
one. Listing goes through the Hadoop FileSystem of the session, so the same
code works on HDFS, object stores and local disks.
"""

from __future__ import annotations

import time
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agora.schema import STORE_TABLES, TableSpec, typed_struct
from agora.session import cut_lineage
from agora.sources.store import Forum, check_statuses, once_per_id, typed_likes


def new_run_id() -> str:
    return time.strftime("%Y%m%dT%H%M%S", time.gmtime()) + f"{time.time() % 1:.6f}"[1:] + "-" + uuid.uuid4().hex[:8]


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(p) if st.isDirectory())


def complete_runs(spark: SparkSession, table_dir: str) -> list[str]:
    """Complete run folders of a table, oldest first."""
    return [
        f"{table_dir}/{d}"
        for d in list_dirs(spark, table_dir)
        if d.startswith("run=") and exists(spark, f"{table_dir}/{d}/_SUCCESS")
    ]


def latest_run(spark: SparkSession, table_dir: str) -> str | None:
    runs = complete_runs(spark, table_dir)
    return runs[-1] if runs else None


def write_run(df: DataFrame, table_dir: str, run_id: str | None = None) -> str:
    """Write `df` as a new run of the table at `table_dir`; return its path."""
    path = f"{table_dir.rstrip('/')}/run={run_id or new_run_id()}"
    df.write.mode("errorifexists").parquet(path)
    return path


def read_latest(spark: SparkSession, table_dir: str) -> DataFrame:
    path = latest_run(spark, table_dir)
    if path is None:
        raise FileNotFoundError(f"no complete run under {table_dir}")
    return spark.read.parquet(path)


def refuse_input_overlap(output: str, *inputs: str) -> None:
    """Refuse to write where the job reads: such a plan would destroy its own input."""
    out = output.rstrip("/") + "/"
    for src in inputs:
        s = src.rstrip("/") + "/"
        if out.startswith(s) or s.startswith(out):
            raise ValueError(f"output {output} overlaps input {src}")


def typed_store_table(forum: Forum, table: TableSpec) -> DataFrame:
    """A store table as persisted: declared order and types, copies once."""
    df = forum.stored(table.name)
    if table.name == "question_likes":
        df = typed_likes(df)
    return df.select(*[F.col(f.name).cast(f.dataType) for f in typed_struct(table).fields])


def check_store(forum: Forum) -> None:
    """Fail before anything is written if a part file lacks a declared column or a like status is unreadable."""
    for table in STORE_TABLES:
        forum.check_files(table)
    check_statuses(forum.likes)


def publish_store(
    spark: SparkSession, root: str, run_id: str, tables: tuple[TableSpec, ...] = STORE_TABLES
) -> None:
    """Make the tables written under `root` as `run_id` the current store, all at once."""
    names = spark.createDataFrame([(t.name,) for t in tables], "table_name string")
    write_run(names.coalesce(1), f"{root}/published", run_id)


def read_store(
    spark: SparkSession, root: str, tables: tuple[TableSpec, ...] = STORE_TABLES
) -> dict[str, DataFrame]:
    """The tables of the newest published store; a store written only in part is never seen."""
    record = latest_run(spark, f"{root}/published")
    if record is None:
        raise FileNotFoundError(f"no published store under {root}")
    run = record.rsplit("/", 1)[1]
    return {t.name: spark.read.parquet(f"{root}/{t.name}/{run}") for t in tables}


def persist_store(forum: Forum, root: str, run_id: str | None = None) -> dict[str, str]:
    """Write the five typed store tables under `root` and publish them together; return table -> run path."""
    check_store(forum)
    run_id = run_id or new_run_id()
    paths = {t.name: write_run(typed_store_table(forum, t), f"{root}/{t.name}", run_id) for t in STORE_TABLES}
    publish_store(forum.users.sparkSession, root, run_id)
    return paths


def describe_tables(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """(table_name, column_name, ordinal, data_type, num_rows) read back from
    storage. One count per table; columns come from the stored schema."""
    parts = []
    for name, path in paths.items():
        stored = spark.read.parquet(path)
        cols = F.array(
            *[
                F.struct(
                    F.lit(f.name).alias("column_name"),
                    F.lit(i).alias("ordinal"),
                    F.lit(f.dataType.simpleString()).alias("data_type"),
                )
                for i, f in enumerate(stored.schema.fields, start=1)
            ]
        )
        parts.append(
            stored.agg(F.count(F.lit(1)).alias("num_rows"))
            .select(F.lit(name).alias("table_name"), F.explode(cols).alias("c"), "num_rows")
            .select("table_name", "c.column_name", "c.ordinal", "c.data_type", "num_rows")
        )
    return reduce(DataFrame.unionByName, parts)


def ingest_table(df: DataFrame, table: TableSpec) -> tuple[DataFrame, DataFrame]:
    """Split one raw table into (clean, quarantine).

    An id with one distinct row is stored once; rows with a null id, a null in
    a not-null column, or an id with differing rows go to the quarantine with
    a reason, each raw row as often as it was read. Repeated ids are found on
    the id column alone, and only their rows are compared as a whole, so most
    texts go from the export to the clean table without a shuffle.
    """
    cols = table.column_names
    repeated = cut_lineage(
        df.where(F.col("id").isNotNull()).groupBy(F.col("id").alias("__id"))
        .agg(F.count(F.lit(1)).alias("__n")).where(F.col("__n") > 1).select("__id")
    )
    missing = [F.col(c).isNull() for c in table.not_null if c != "id"]
    any_missing = reduce(lambda a, b: a | b, missing) if missing else F.lit(False)
    incomplete = F.when(F.col("id").isNull(), F.lit("null_id")).when(any_missing, F.lit("null_in_not_null_column"))
    same_id = F.col("id") == F.col("__id")
    single = df.join(repeated, same_id, "left_anti").withColumn("reason", incomplete)

    variants = df.join(repeated, same_id, "left_semi").groupBy(*cols).agg(F.count(F.lit(1)).alias("__n"))
    per_id = variants.groupBy(F.col("id").alias("__id")).agg(F.count(F.lit(1)).alias("__variants"))
    # Written once; the clean table and the quarantine are two cheap filters of it.
    shared = cut_lineage(variants.join(per_id, same_id).withColumn(
        "reason", F.when(F.col("__variants") > 1, F.lit("conflicting_copies")).otherwise(incomplete)
    ))
    clean = single.where(F.col("reason").isNull()).select(*cols).unionByName(
        shared.where(F.col("reason").isNull()).select(*cols)
    )
    quarantined = single.where(F.col("reason").isNotNull()).select(*cols, "reason").unionByName(
        shared.where(F.col("reason").isNotNull())
        .withColumn("__copy", F.explode(F.array_repeat(F.lit(1), F.col("__n").cast("int"))))
        .select(*cols, "reason")
    )
    return clean, quarantined
