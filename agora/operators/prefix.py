"""Distributed running sums and maxima in a global order.

Rows are range-partitioned on the order; each range computes its own running
sum in a window, the totals of the ranges (one row per range, a bounded
table) give each range its offset, and a broadcast join adds it. No task
holds more than one range, however large one group is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from agora.session import cut_lineage

_PID = "__pid"


def prefix_max(df: DataFrame, order: list[Column], value: str, name: str) -> DataFrame:
    """Add `name` = largest `value` of all rows strictly before each row in
    `order` (which must be total); null for the first."""
    ranged = cut_lineage(df.repartitionByRange(*order).withColumn(_PID, F.spark_partition_id()))
    before = Window.partitionBy(_PID).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    earlier = Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    offsets = ranged.groupBy(_PID).agg(F.max(value).alias("__top")).select(_PID, F.max("__top").over(earlier).alias("__earlier"))
    return (
        ranged.withColumn("__local", F.max(value).over(before))
        .join(F.broadcast(offsets), _PID)
        .withColumn(name, F.greatest("__earlier", "__local"))
        .drop(_PID, "__local", "__earlier")
    )


def prefix_sum(df: DataFrame, order: list[Column], value: str, name: str) -> DataFrame:
    """Add `name` = sum of `value` over all rows strictly before each row in
    `order` (which must be total). `value` must be a non-null integer column."""
    # Written once, so that a row stays in its range if an executor is lost.
    ranged = cut_lineage(df.repartitionByRange(*order).withColumn(_PID, F.spark_partition_id()))
    before = Window.partitionBy(_PID).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    totals = ranged.groupBy(_PID).agg(F.sum(value).alias("__total"))
    earlier = Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(_PID, F.coalesce(F.sum("__total").over(earlier), F.lit(0)).alias("__offset"))
    return (
        ranged.withColumn("__local", F.coalesce(F.sum(value).over(before), F.lit(0)))
        .join(F.broadcast(offsets), _PID)
        .withColumn(name, (F.col("__offset") + F.col("__local")).cast("long"))
        .drop(_PID, "__local", "__offset")
    )
