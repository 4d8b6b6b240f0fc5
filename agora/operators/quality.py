"""Data-quality reports: declared constraints, dangling references, repeated
edges, duplicate and look-alike names, idle users and unanswered questions.

The store never enforced foreign keys or name lengths, so these are reports,
not filters. Foreign-key checks aggregate the referencing column first (one
partial count per distinct value) and then compare distinct values with the
target ids, so a hot value is a single row by the time it is shuffled.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agora.functions.booleans import boolean_text
from agora.functions.names import normal_name
from agora.operators.skew import join_to_one
from agora.schema import NAME_MAX_LENGTH, STORE_TABLES, TableSpec
from agora.session import cut_lineage
from agora.sources.store import check_statuses, once_per_id


def _report(counts: DataFrame, rules: list[tuple[str, str, str]]) -> DataFrame:
    """One report row per (table, rule, column); `counts` is one row with the violations as columns v0, v1, ..."""
    entries = [
        F.struct(
            F.lit(table).alias("table_name"), F.lit(rule).alias("rule"), F.lit(column).alias("column_name"),
            F.coalesce(F.col(f"v{i}"), F.lit(0)).cast("long").alias("violations"),
        )
        for i, (table, rule, column) in enumerate(rules)
    ]
    return counts.select(F.inline(F.array(*entries)))


def _row_checks(df: DataFrame, table: TableSpec) -> DataFrame:
    """Key, not-null and length checks of one table, in a single scan.

    Rows whose id is null or shared with another row (copies included) violate the key.
    """
    checks = [("not_null", c, F.col(c).isNull()) for c in table.not_null if c != table.key]
    checks += [("max_length", c, F.length(c) > NAME_MAX_LENGTH) for c in table.length_limited]
    per_id = df.groupBy("id").agg(
        F.count(F.lit(1)).alias("__n"), *[F.count_if(cond).alias(f"v{i}") for i, (_, _, cond) in enumerate(checks, 1)]
    )
    bad_key = F.when(F.col("id").isNull() | (F.col("__n") > 1), F.col("__n"))
    counts = per_id.agg(F.sum(bad_key).alias("v0"), *[F.sum(f"v{i}").alias(f"v{i}") for i in range(1, len(checks) + 1)])
    return _report(counts, [(table.name, "primary_key", "id")] + [(table.name, rule, c) for rule, c, _ in checks])


def _foreign_key_checks(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows whose non-null foreign key matches no id of its target, for all tables in one comparison."""
    keys = [(table, fk) for table in STORE_TABLES for fk in table.foreign_keys]
    values = []
    for table in STORE_TABLES:
        own = [
            F.struct(F.lit(i).alias("__rule"), F.lit(fk.target).alias("__to"), F.col(fk.column).alias("__value"))
            for i, (t, fk) in enumerate(keys) if t is table
        ]
        if own:
            values.append(tables[table.name].select(F.inline(F.array(*own))))
    counted = (
        reduce(DataFrame.unionByName, values).where(F.col("__value").isNotNull())
        .groupBy("__rule", "__to", "__value").agg(F.count(F.lit(1)).alias("__n"))
    )
    ids = reduce(DataFrame.unionByName, [
        tables[name].select(F.lit(name).alias("__table"), "id") for name in sorted({fk.target for _, fk in keys})
    ])
    # An outer join, since Spark would move an anti join below the counting and repeat it for every table.
    joined = counted.join(ids, (F.col("__to") == F.col("__table")) & (F.col("__value") == F.col("id")), "left")
    counts = joined.where(F.col("id").isNull()).agg(*[F.sum(F.when(F.col("__rule") == i, F.col("__n"))).alias(f"v{i}") for i in range(len(keys))])
    return _report(counts, [(table.name, "foreign_key", fk.column) for table, fk in keys])


def check_constraints(tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, rule, column_name, violations) for every declared rule of
    the five store tables, zeros included, over raw rows (copies counted)."""
    parts = [_row_checks(tables[table.name], table) for table in STORE_TABLES]
    return reduce(DataFrame.unionByName, [*parts, _foreign_key_checks(tables)])


def dangling_references(tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, id, column_name, missing_value): one row per stored row and
    foreign-key column whose non-null value matches no target id."""
    parts = []
    for table in STORE_TABLES:
        for fk in table.foreign_keys:
            rows = tables[table.name].select("id", F.col(fk.column).alias("__v")).where(F.col("__v").isNotNull())
            if table.may_repeat:
                rows = once_per_id(rows)
            target = tables[fk.target].select(F.col("id").alias("__tid"))
            missing = join_to_one(
                rows, target, "__v", "__tid", "left_anti", salt_by=["id"],
                hot_source=tables[table.name].select(fk.column),
            )
            parts.append(
                missing.select(
                    F.lit(table.name).alias("table_name"), "id", F.lit(fk.column).alias("column_name"),
                    F.col("__v").alias("missing_value"),
                )
            )
    return reduce(DataFrame.unionByName, parts)


def repeated_edges(follows: DataFrame, likes: DataFrame) -> DataFrame:
    """(table_name, user_id, question_id, num_rows, min_id) for pairs stored
    under two or more distinct ids."""
    parts = []
    for name, edges in (("question_follows", follows), ("question_likes", likes)):
        pairs = (
            once_per_id(edges.select("id", "user_id", "question_id"))
            .groupBy("user_id", "question_id")
            .agg(F.count(F.lit(1)).alias("num_rows"), F.min("id").alias("min_id"))
            .where(F.col("num_rows") >= 2)
        )
        parts.append(pairs.select(F.lit(name).alias("table_name"), "user_id", "question_id", "num_rows", "min_id"))
    return parts[0].unionByName(parts[1])


def duplicate_user_names(users: DataFrame) -> DataFrame:
    """(fname, lname, num_users, min_id) for exact names held by 2+ user ids."""
    return (
        users.groupBy("fname", "lname")
        .agg(F.count_distinct("id").alias("num_users"), F.min("id").alias("min_id"))
        .where(F.col("num_users") >= 2)
    )


def similar_user_names(users: DataFrame) -> DataFrame:
    """(id, norm_fname, norm_lname, group_size) for users whose names agree
    once case, surrounding white space and Unicode form are ignored, in
    groups of 2+ users with 2+ different raw spellings."""
    # Normalised once and materialised: the Python step runs a single time.
    normed = cut_lineage(
        users.select(
            "id", "fname", "lname",
            normal_name(F.col("fname")).alias("norm_fname"), normal_name(F.col("lname")).alias("norm_lname"),
        )
    )
    groups = (
        normed.groupBy(F.col("norm_fname").alias("__f"), F.col("norm_lname").alias("__l"))
        .agg(
            F.count(F.lit(1)).alias("group_size"),
            F.count_distinct("fname", "lname").alias("__spellings"),
        )
        .where((F.col("group_size") >= 2) & (F.col("__spellings") >= 2))
        .select(F.struct("__f", "__l").alias("__gk"), "group_size")
    )
    keyed = normed.withColumn("__key", F.struct(F.col("norm_fname").alias("__f"), F.col("norm_lname").alias("__l")))
    return join_to_one(keyed, groups, "__key", "__gk", "inner", salt_by=["id"]).select(
        "id", "norm_fname", "norm_lname", "group_size"
    )


def idle_users(users: DataFrame, questions: DataFrame, replies: DataFrame, follows: DataFrame, likes: DataFrame) -> DataFrame:
    """Users who never asked, replied, followed or liked anything."""
    active = (
        questions.select("user_id")
        .unionByName(replies.select("user_id"))
        .unionByName(follows.select("user_id"))
        .unionByName(likes.select("user_id"))
        .where(F.col("user_id").isNotNull())
        .distinct()
    )
    return users.join(active, users["id"] == active["user_id"], "left_anti").select("id", "fname", "lname")


def unanswered_questions(questions: DataFrame, replies: DataFrame) -> DataFrame:
    """Questions with no reply at all."""
    answered = replies.select(F.col("question_id").alias("__qid")).where(F.col("__qid").isNotNull()).distinct()
    return questions.join(answered, questions["id"] == answered["__qid"], "left_anti").select(
        "id", "title", "body", "user_id"
    )


def self_liked_questions(questions: DataFrame, likes: DataFrame) -> DataFrame:
    """Like records users left on their own questions.

    Joined on (question, author) together: the pair spreads a hot question's
    likes over many partitions, and each pair has at most one question row.
    """
    check_statuses(likes)
    l = once_per_id(likes.select(F.col("id").alias("like_id"), "question_id", "user_id", "like_status"))
    q = questions.select(F.col("id").alias("__qid"), F.col("user_id").alias("__author"))
    joined = l.join(q, (l["question_id"] == q["__qid"]) & (l["user_id"] == q["__author"]))
    return joined.select("like_id", "question_id", "user_id", boolean_text(F.col("like_status")).alias("like_status"))
