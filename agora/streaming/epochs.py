"""Tables kept as the changes of each micro-batch, merged when read.

Each micro-batch adds one run with the rows it changed. A micro-batch that
is repeated after a stop reads only what earlier ones left and replaces its
own run, so nothing is applied twice. Now and then a run holds the whole
merged table, so readers open few runs however long a stream lives.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agora.sources import tables as S

# Runs with changes between two runs with the whole table.
CHANGES_PER_WHOLE = 20

EPOCH = "__epoch"


def _runs(spark: SparkSession, table_dir: str, before: int | None) -> list[tuple[int, bool, str]]:
    """(epoch, whole, path) from the newest whole table on, one per epoch."""
    found: dict[tuple[int, bool], str] = {}
    for path in S.complete_runs(spark, table_dir):
        epoch, kind, _ = path.rsplit("run=", 1)[1].split("-")
        if before is None or int(epoch) < before:
            found[int(epoch), kind == "whole"] = path
    start = max((epoch for epoch, whole in found if whole), default=None)
    return sorted(
        (epoch, whole, path) for (epoch, whole), path in found.items() if start is None or epoch > start or (epoch == start and whole)
    )


def read_changes(spark: SparkSession, table_dir: str, schema: str, before: int | None = None) -> DataFrame:
    """Rows of a table with the micro-batch that wrote each as EPOCH; all but the last row of a key are outdated."""
    rows = spark.createDataFrame([], f"{schema}, {EPOCH} long")
    paths = [path for _, _, path in _runs(spark, table_dir, before)]
    return spark.read.schema(rows.schema).parquet(*paths) if paths else rows


def write_changes(
    df: DataFrame, table_dir: str, epoch: int, schema: str, merge: Callable[[DataFrame], DataFrame]
) -> None:
    """Add the changes of one micro-batch; `merge` takes rows of `read_changes` to the table they make."""
    spark = df.sparkSession

    def write(rows: DataFrame, kind: str) -> None:
        S.write_run(rows.withColumn(EPOCH, F.lit(epoch).cast("long")), table_dir, f"{epoch:020d}-{kind}-{uuid.uuid4().hex[:8]}")

    write(df, "changes")
    if len(_runs(spark, table_dir, epoch + 1)) > CHANGES_PER_WHOLE:
        write(merge(read_changes(spark, table_dir, schema, epoch + 1)), "whole")


def latest(key: str) -> Callable[[DataFrame], DataFrame]:
    """Merges changes by keeping the last row of each key."""

    def merge(rows: DataFrame) -> DataFrame:
        columns = [c for c in rows.columns if c not in (key, EPOCH)]
        last = rows.groupBy(key).agg(F.max_by(F.struct(*columns), EPOCH).alias("__last"))
        return last.select(key, "__last.*")

    return merge


def added(keys: list[str]) -> Callable[[DataFrame], DataFrame]:
    """Merges changes by adding up the counts of each key."""

    def merge(rows: DataFrame) -> DataFrame:
        counts = [c for c in rows.columns if c not in (*keys, EPOCH)]
        return rows.groupBy(*keys).agg(*(F.sum(c).alias(c) for c in counts))

    return merge


def largest(key: str) -> Callable[[DataFrame], DataFrame]:
    """Merges changes by keeping the largest value of each column for a key."""

    def merge(rows: DataFrame) -> DataFrame:
        columns = [c for c in rows.columns if c not in (key, EPOCH)]
        return rows.groupBy(key).agg(*(F.max(c).alias(c) for c in columns))

    return merge
