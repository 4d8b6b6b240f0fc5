"""Salted joins, global numbering, per-group top-k and running sums against
plain computations, on made-up rows with one very hot key."""

from __future__ import annotations

from pyspark.sql import functions as F

from agora.operators.ordering import number_rows, top_k_per_group, top_n
from agora.operators.prefix import prefix_sum
from agora.operators.skew import hot_keys, join_to_one


def skewed(spark, n=3000):
    # Key 1 holds a third of the rows; the rest spread over 200 keys; some keys are null.
    rows = [(i, 1 if i % 3 == 0 else (None if i % 97 == 0 else i % 200 + 2)) for i in range(n)]
    return spark.createDataFrame(rows, "id bigint, k bigint")


def test_hot_keys_are_bounded(spark):
    hot = hot_keys(skewed(spark), "k", max_hot_keys=10, min_rows=10).collect()
    assert [r[0] for r in hot] == [1]
    assert hot[0][1] >= 2


def test_salted_join_equals_plain_join(spark):
    many = skewed(spark)
    one = spark.createDataFrame([(k, f"name{k}") for k in range(0, 150)], "kid bigint, name string")
    for how in ("inner", "left", "left_semi", "left_anti"):
        salted = join_to_one(many, one, "k", "kid", how, salt_by=["id"], max_hot_keys=10, min_rows=10)
        plain = many.join(one, many["k"] == one["kid"], how)
        assert sorted(map(tuple, salted.collect()), key=str) == sorted(map(tuple, plain.collect()), key=str), how


def test_salted_join_plan_spreads_the_hot_key(spark):
    many = skewed(spark)
    one = spark.createDataFrame([(k, f"name{k}") for k in range(0, 150)], "kid bigint, name string")
    salted = join_to_one(many, one, "k", "kid", "inner", salt_by=["id"], max_hot_keys=10, min_rows=10)
    plan = salted._jdf.queryExecution().executedPlan().toString()
    # Rows of hot keys get a hash-chosen piece; the other side is copied per piece.
    assert "xxhash64" in plan and "sequence" in plan and "BroadcastHashJoin" in plan


def test_number_rows_is_dense_and_independent_of_partitions(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5000).alias("v"))
    for parts in (1, 3, 16):
        numbered = number_rows(df.repartition(parts), [F.asc("v")], "n", start=100)
        got = sorted((r.v, r.n) for r in numbered.collect())
        assert got == [(v, v + 101) for v in range(5000)]


def test_top_k_per_group_matches_sorting(spark):
    df = skewed(spark).where(F.col("k").isNotNull()).withColumn("score", F.col("id") % 17)
    got = sorted(tuple(r) for r in top_k_per_group(df, "k", [F.desc("score"), F.asc("id")], 3).select("k", "id", "rank").collect())
    rows = [(r.k, r.id, r.score) for r in df.collect()]
    want = []
    for k in sorted({r[0] for r in rows}):
        members = sorted((r for r in rows if r[0] == k), key=lambda r: (-r[2], r[1]))[:3]
        want += [(k, r[1], i + 1) for i, r in enumerate(members)]
    assert got == sorted(want)


def test_smaller_keys_are_split_when_there_are_more_partitions(spark):
    # Key 0 holds 1/1600 of the rows; every other key is unique.
    df = spark.range(8000).select(F.when(F.col("id") < 5, 0).otherwise(F.col("id")).alias("k"))
    before = spark.conf.get("spark.sql.shuffle.partitions")
    assert hot_keys(df, "k", min_rows=1).collect() == []
    spark.conf.set("spark.sql.shuffle.partitions", "4000")
    try:
        hot = hot_keys(df, "k", min_rows=1)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert [r[0] for r in hot.collect()] == [0]


def test_top_k_beyond_the_group_limit(spark):
    df = spark.range(6000).select((F.col("id") % 2).alias("g"), "id")
    got = top_k_per_group(df, "g", [F.desc("id")], 2000).collect()
    assert sorted((r.g, r["rank"], r.id) for r in got) == [(g, i + 1, 5998 + g - 2 * i) for g in (0, 1) for i in range(2000)]


def test_top_n_without_limit_numbers_everything(spark):
    df = spark.range(0, 300).select((F.col("id") % 10).alias("g"), "id")
    ranked = top_n(df, [F.desc("g"), F.asc("id")], -1).collect()
    assert sorted(r["rank"] for r in ranked) == list(range(1, 301))


def test_prefix_sum(spark):
    rows = [(i, i % 4, (i * 13) % 5) for i in range(400)]
    df = spark.createDataFrame(rows, "id bigint, g bigint, v bigint")
    got = {r.id: r.before for r in prefix_sum(df.repartition(5), [F.asc("g"), F.asc("id")], "v", "before").collect()}
    running, want = 0, {}
    for r in sorted(rows, key=lambda r: (r[1], r[0])):
        want[r[0]] = running
        running += r[2]
    assert got == want
