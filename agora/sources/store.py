"""Reading the forum store: raw exports with their declared schemas.

A store folder holds one Parquet file (or folder) per table, named
`<table>.parquet`. Reads never infer a schema: the file's own schema is checked
against the declaration first, then the file is read with the declared one, so
a missing or differently typed column fails the load instead of turning into
nulls.
"""

from __future__ import annotations

from functools import cached_property, reduce

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from agora.functions.booleans import boolean_text
from agora.schema import (
    EDGE_CHANGES,
    QUESTION_FOLLOWS,
    QUESTION_LIKES,
    QUESTION_SUBMISSIONS,
    QUESTIONS,
    REPLIES,
    USER_CHANGES,
    USERS,
    TableSpec,
    spec,
)


class SchemaMismatch(ValueError):
    """A stored table does not carry the declared columns and types."""


def table_path(folder: str, table: TableSpec | str) -> str:
    name = table if isinstance(table, str) else table.name
    return f"{folder.rstrip('/')}/{name}.parquet"


def check_schema(df: DataFrame, table: TableSpec) -> None:
    """Raise SchemaMismatch unless every declared column is present with its type."""
    found = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for col, dtype in table.columns:
        if col not in found:
            problems.append(f"missing column {col}")
        elif found[col] != dtype:
            problems.append(f"column {col} is {found[col].simpleString()}, declared {dtype.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{table.name}: " + "; ".join(problems))


def read_raw(spark: SparkSession, folder: str, table: TableSpec | str, fmt: str = "parquet") -> DataFrame:
    """One raw table exactly as exported, columns in declared order."""
    table = spec(table) if isinstance(table, str) else table
    path = table_path(folder, table)
    # The footer schema is metadata only; no data is read to check it.
    check_schema(spark.read.format(fmt).load(path), table)
    return spark.read.format(fmt).schema(table.struct()).load(path).select(*table.column_names)


# Stand-ins for a column that a part file lacks. They sort before and after all real
# values, so the scan that looks for them skips every file that has the column.
_ABSENT = {T.LongType(): -(2**63) + 1, T.StringType(): "\U0010ffff"}


def check_part_files(spark: SparkSession, folder: str, table: TableSpec) -> None:
    """Raise SchemaMismatch unless every part file of a table has the declared columns and types.

    Spark merges the schemas of all files, which finds differing types. A
    column that only some files lack would read as null there, so it is read
    with a default value instead, and any row with that value tells on its file.
    """
    path = table_path(folder, table)
    try:
        check_schema(spark.read.option("mergeSchema", True).parquet(path), table)
    except (PySparkException, Py4JJavaError) as error:
        if "CANNOT_MERGE_SCHEMAS" not in str(error):
            raise
        raise SchemaMismatch(f"{table.name}: part files differ in the type of a column") from error
    fields = [
        T.StructField(c, t, True, {"EXISTS_DEFAULT": f"'{_ABSENT[t]}'" if t == T.StringType() else f"{_ABSENT[t]}L"})
        for c, t in table.columns
    ]
    rows = spark.read.schema(T.StructType(fields)).parquet(path)
    found = [rows.where(F.col(c) == F.lit(_ABSENT[t])).select(F.lit(c).alias("column")).limit(1) for c, t in table.columns]
    absent = [r["column"] for r in reduce(DataFrame.unionByName, found).collect()]
    if absent:
        raise SchemaMismatch(f"{table.name}: some part files lack {', '.join(absent)}")


def once_per_id(df: DataFrame) -> DataFrame:
    """Keep one row of each group of exact copies.

    The store re-delivers some edge rows as exact copies under the same id.
    `distinct()` groups on every column, so Catalyst can still push filters on
    any column below it to the scan, and partial aggregation removes most
    copies before the shuffle, which is keyed by whole rows and so spreads a
    hot question or user over all partitions.
    """
    return df.distinct()


def typed_likes(likes: DataFrame) -> DataFrame:
    """question_likes with like_status as BOOLEAN; unreadable text fails the job."""
    return likes.withColumn("like_status", boolean_text(F.col("like_status")))


def check_statuses(likes: DataFrame) -> None:
    """Fail now if any like_status is unreadable.

    Spark skips a value that a query does not need, so a job that must fail
    on bad text reads the column once, and one row reaches the driver.
    """
    typed_likes(likes).agg(F.max("like_status")).collect()


class Forum:
    """The five store tables plus the pending-write tables, as raw exports.

    A table is opened and its schema checked when a job first uses it.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark, self._folder = spark, folder

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Forum:
        return cls(spark, folder)

    @cached_property
    def users(self) -> DataFrame:
        return read_raw(self._spark, self._folder, USERS)

    @cached_property
    def questions(self) -> DataFrame:
        return read_raw(self._spark, self._folder, QUESTIONS)

    @cached_property
    def follows(self) -> DataFrame:
        return read_raw(self._spark, self._folder, QUESTION_FOLLOWS)

    @cached_property
    def replies(self) -> DataFrame:
        return read_raw(self._spark, self._folder, REPLIES)

    @cached_property
    def likes(self) -> DataFrame:
        return read_raw(self._spark, self._folder, QUESTION_LIKES)

    @cached_property
    def user_changes(self) -> DataFrame:
        return read_raw(self._spark, self._folder, USER_CHANGES)

    @cached_property
    def submissions(self) -> DataFrame:
        return read_raw(self._spark, self._folder, QUESTION_SUBMISSIONS)

    @cached_property
    def edge_changes(self) -> DataFrame:
        return read_raw(self._spark, self._folder, EDGE_CHANGES)

    def check_files(self, table: TableSpec) -> None:
        """Fail unless every part file of a table is as declared."""
        check_part_files(self._spark, self._folder, table)

    def table(self, name: str) -> DataFrame:
        return getattr(self, name.removeprefix("question_"))

    def stored(self, name: str) -> DataFrame:
        """A table as the store holds it: copies sharing an id appear once."""
        df = self.table(name)
        return once_per_id(df) if spec(name).may_repeat else df
