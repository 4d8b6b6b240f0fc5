"""Joins that stay balanced when one key holds a large share of the rows.

A forum has hot keys: one question draws a tenth of all follows, one
moderator writes a large share of replies. A plain shuffle join sends every
row of such a key to one task. `join_to_one` finds the hot keys with one
partially aggregated count over the key column, spreads each hot key's rows
over several salted sub-keys, and copies the matching row of the other side
(which holds at most one row per key) once per sub-key. The hot-key table is
broadcast: it has at most `max_hot_keys` rows by construction, whatever the
data size. The more shuffle partitions a job has, the smaller a key may be and
still be split. Cold keys join exactly as before, with salt 0.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# A key is hot when it holds at least 1/n of the rows, so at most n keys qualify,
# and is cut into pieces of about total/n rows. n is the number of shuffle
# partitions, or this where that is larger.
LEAST_HOT_KEYS = 1000
# Keys with fewer rows than this are never split: a task handles them easily.
MIN_HOT_ROWS = 200_000

_HOT_KEY = "__hot_key"
_SPLITS = "__splits"
_SALT = "__salt"


def _hot_key_limit(spark: SparkSession) -> int:
    return max(LEAST_HOT_KEYS, int(spark.conf.get("spark.sql.shuffle.partitions")))


def hot_keys(
    df: DataFrame,
    key: str,
    max_hot_keys: int | None = None,
    min_rows: int = MIN_HOT_ROWS,
) -> DataFrame:
    """(key, splits) for every key holding >= 1/max_hot_keys of `df`'s rows and
    at least `min_rows` rows; at most `max_hot_keys` rows, so safe to broadcast.
    `splits` is how many pieces the key's rows are cut into."""
    max_hot_keys = max_hot_keys or _hot_key_limit(df.sparkSession)
    total = df.select(F.count(F.lit(1))).scalar()
    piece = F.greatest(total / F.lit(max_hot_keys), F.lit(1.0))
    counts = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("__rows"))
    return (
        counts.where((F.col("__rows") * max_hot_keys >= total) & (F.col("__rows") >= min_rows))
        .select(
            F.col(key).alias(_HOT_KEY),
            F.least(F.ceil(F.col("__rows") / piece), F.lit(max_hot_keys)).cast("int").alias(_SPLITS),
        )
        .where(F.col(_SPLITS) >= 2)
    )


def join_to_one(
    many: DataFrame,
    one: DataFrame,
    many_key: str,
    one_key: str,
    how: str = "inner",
    salt_by: list[str] | None = None,
    max_hot_keys: int | None = None,
    min_rows: int = MIN_HOT_ROWS,
    hot_source: DataFrame | None = None,
    rows_hint: int | None = None,
) -> DataFrame:
    """Join `many` to `one`, where `one` has at most one row per `one_key`.

    `how` is inner, left, left_semi or left_anti (the `many` side is kept).
    The two inputs must not share column names. `salt_by` names columns of
    `many` whose hash picks a row's piece (default: all of them); a stable
    hash, not a random number, so a recomputed task puts each row in the same
    piece after an executor is lost.

    `hot_source` is a one-column DataFrame of key values whose frequencies
    decide which keys are hot, typically the raw key column of the stored
    table `many` was derived from: a narrow scan, where counting `many`
    itself would recompute its whole plan.

    `rows_hint`, when the caller already knows how many rows `many` has: a
    key needs at least `min_rows` rows to be hot, so below that the join is
    planned as a plain join and the hot-key scan is skipped.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"unsupported join type {how!r}")
    clash = set(many.columns) & set(one.columns)
    if clash:
        raise ValueError(f"inputs share column names: {sorted(clash)}")
    if rows_hint is not None and rows_hint < min_rows:
        return many.join(one, many[many_key] == one[one_key], how)
    source = many.select(many_key) if hot_source is None else hot_source.toDF(many_key)
    hot = F.broadcast(hot_keys(source, many_key, max_hot_keys, min_rows))
    salt_cols = [F.col(c) for c in (salt_by or many.columns)]

    m = (
        many.join(hot, F.col(many_key) == F.col(_HOT_KEY), "left")
        .withColumn(
            _SALT,
            F.when(F.col(_SPLITS).isNull(), F.lit(0)).otherwise(
                F.pmod(F.xxhash64(*salt_cols), F.col(_SPLITS)).cast("int")
            ),
        )
        .drop(_HOT_KEY, _SPLITS)
    )
    o = (
        one.join(hot, F.col(one_key) == F.col(_HOT_KEY), "left")
        .withColumn(
            _SALT,
            F.explode(
                F.when(F.col(_SPLITS).isNull(), F.array(F.lit(0))).otherwise(
                    F.sequence(F.lit(0), F.col(_SPLITS) - 1)
                )
            ),
        )
        .drop(_HOT_KEY, _SPLITS)
        .withColumnRenamed(_SALT, "__salt_one")
    )
    cond: Column = (m[many_key] == o[one_key]) & (m[_SALT] == o["__salt_one"])
    out = m.join(o, cond, how)
    return out.drop(_SALT, "__salt_one")
