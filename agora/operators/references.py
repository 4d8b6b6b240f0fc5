"""Which records must go so that every reference of the store holds."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agora.operators.skew import join_to_one
from agora.operators.threads import CYCLE, ROOT, climb
from agora.session import cut_lineage


def _checked(rows: DataFrame, column: str, targets: DataFrame) -> DataFrame:
    """`rows` with `<column>_state`: true if the target stays, false if it goes, null if there is none.

    `targets` has id and stays.
    """
    one = targets.select(F.col("id").alias("__target"), F.col("stays").alias(f"{column}_state"))
    return join_to_one(rows, one, column, "__target", "left", salt_by=["id"], hot_source=rows.select(column)).drop("__target")


def unsupported_records(tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, id, target_missing) for each record that must be left out.

    What stays is the largest set of records whose references all name a
    record of the set. `target_missing` tells records that name an id which
    no record has from those whose targets exist but go themselves. A null
    parent is no reference; a null user or question is a missing one. Replies
    in a cycle stay unless one of them must go.
    """
    users = tables["users"].select("id", F.lit(True).alias("stays"))

    def judged(name: str) -> DataFrame:
        """Rows that name a user and a question, with what is known of both."""
        rows = tables[name].select("id", "user_id", "question_id", *(["parent_id"] if name == "replies" else []))
        return _checked(_checked(rows, "user_id", users), "question_id", questions)

    questions = _checked(tables["questions"].select("id", "user_id"), "user_id", users)
    questions = cut_lineage(questions.select("id", F.col("user_id_state").isNotNull().alias("stays")))
    gone = [questions.where("NOT stays").select(F.lit("questions").alias("table_name"), "id", F.lit(True).alias("target_missing"))]
    missing = F.col("user_id_state").isNull() | F.col("question_id_state").isNull()
    for name in ("question_follows", "question_likes"):
        edges = judged(name).where(missing | ~F.col("question_id_state"))
        gone.append(edges.select(F.lit(name).alias("table_name"), "id", missing.alias("target_missing")))

    known = tables["replies"].select("id", F.lit(True).alias("stays"))
    no_parent = F.col("parent_id").isNotNull() & F.col("parent_id_state").isNull()
    replies = cut_lineage(
        _checked(judged("replies"), "parent_id", known).select(
            "id", "parent_id", (missing | no_parent).alias("target_missing"), (missing | no_parent | ~F.col("question_id_state")).alias("goes")
        )
    )
    # A reply goes if following its parents leads to one that does.
    end = F.when(F.col("goes"), F.lit("goes")).when(F.col("parent_id").isNull(), F.lit(ROOT))
    none = F.lit(None).cast("long")
    ends = climb(replies.select(
        "id", end.alias("status"), none.alias("root_id"), F.lit(0).cast("long").alias("depth"), none.alias("missing_parent_id"),
        F.when(end.isNull(), F.col("parent_id")).alias("nxt"), F.when(end.isNull(), F.lit(1)).cast("long").alias("dist"),
    ))
    lost = ends.where(~F.col("status").isin(ROOT, CYCLE)).select("id")
    gone.append(replies.join(lost, "id").select(F.lit("replies").alias("table_name"), "id", "target_missing"))
    return reduce(DataFrame.unionByName, gone)
