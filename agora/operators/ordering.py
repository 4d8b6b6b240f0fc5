"""Global numbering and ranked top-n without a single-partition window.

`number_rows` gives consecutive numbers in a total order: it range-partitions
on the order, sorts inside each partition, counts rows per partition (one row
per partition reaches the planner) and adds each partition's offset. No task
ever holds more than its own range, so it works for any number of rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from agora.operators.skew import join_to_one
from agora.session import cut_lineage

# Up to this many rows a ranking is taken with a distributed top-n
# (partial top-n per partition, then one merge of at most n rows per
# partition); beyond it with `number_rows`.
TOP_N_MERGE_LIMIT = 100_000

_PID = "__pid"
_POS = "__pos"


def number_rows(df: DataFrame, order: list[Column], name: str, start: Column | int = 0) -> DataFrame:
    """Add `name` = start + 1, 2, ... following `order`, which must be total
    (no ties) for the numbers to be repeatable."""
    start_col = start if isinstance(start, Column) else F.lit(start)
    ranged = df.repartitionByRange(*order).sortWithinPartitions(*order)
    tagged = ranged.withColumn(_PID, F.spark_partition_id()).withColumn(
        _POS, F.monotonically_increasing_id()
    )
    # Materialise once so partition contents and positions are fixed, even if
    # an executor is lost later.
    tagged = cut_lineage(tagged)
    counts = tagged.groupBy(_PID).agg(F.count(F.lit(1)).alias("__n"))
    # One row per partition: small and bounded, so an unpartitioned window and
    # a broadcast are safe here.
    offsets = counts.select(
        _PID,
        F.coalesce(
            F.sum("__n").over(Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("__offset"),
    )
    local = F.col(_POS) - F.shiftleft(F.col(_PID).cast("long"), 33)
    return (
        tagged.join(F.broadcast(offsets), _PID)
        .withColumn(name, start_col + F.col("__offset") + local + 1)
        .drop(_PID, _POS, "__offset")
    )


# Spark limits each group to k rows inside every map task (WindowGroupLimit)
# when k is at most this; beyond it a group would reach its task whole, so
# all rows are numbered across groups instead.
GROUP_LIMIT_MAX_K = 1000


def top_k_per_group(df: DataFrame, group: str, order: list[Column], k: int, rank_name: str = "rank") -> DataFrame:
    """The first `k` rows of each `group` in `order` (total within a group),
    numbered 1..k.

    Written as row_number() over the group filtered to <= k, which Spark
    plans with a partial per-group limit before the shuffle: every map task
    forwards at most k rows of a group, so even a group holding a third of
    all rows reaches its final task as at most k rows per map task. For a k
    above GROUP_LIMIT_MAX_K rows are numbered in one order over all groups,
    and a row's rank is its distance from the first of its group.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    if k > GROUP_LIMIT_MAX_K:
        numbered = number_rows(df, [F.asc(group), *order], "__number")
        starts = numbered.groupBy(F.col(group).alias("__group")).agg(F.min("__number").alias("__start"))
        ranked = join_to_one(numbered, starts, group, "__group", salt_by=["__number"])
        ranked = ranked.withColumn(rank_name, (F.col("__number") - F.col("__start") + 1).cast("int"))
        return ranked.where(F.col(rank_name) <= k).drop("__number", "__group", "__start")
    w = Window.partitionBy(group).orderBy(*order)
    return df.withColumn(rank_name, F.row_number().over(w)).where(F.col(rank_name) <= k)


def top_n(df: DataFrame, order: list[Column], n: int, rank_name: str = "rank") -> DataFrame:
    """The first `n` rows of `df` in `order`, numbered 1.. in `rank_name`.

    `order` must be total. A negative `n` keeps every row.
    """
    if 0 <= n <= TOP_N_MERGE_LIMIT:
        # Spark plans orderBy+limit as a distributed top-n; the window then
        # numbers at most n rows.
        top = df.orderBy(*order).limit(n)
        return top.withColumn(rank_name, F.row_number().over(Window.orderBy(*order)))
    ranked = number_rows(df, order, rank_name)
    ranked = ranked.withColumn(rank_name, F.col(rank_name).cast("int"))
    return ranked if n < 0 else ranked.where(F.col(rank_name) <= n)
