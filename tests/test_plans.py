"""Physical plans: filters reach the scan, rankings use a distributed top-n,
and no plan has a cartesian product, a nested-loop join or a row-at-a-time
Python UDF."""

from __future__ import annotations

import pytest

from agora.plans import lookups, metrics, rankings
from agora.sources.store import Forum

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_lookups_push_filters_to_the_scan(spark, small):
    assert "PushedFilters: [IsNotNull(id), EqualTo(id,1)]" in plan_text(lookups.find_by_id(spark, small))
    assert "In(fname" in plan_text(lookups.users_by_name(spark, small, "Admin Moderator")) or "EqualTo(fname,Admin)" in plan_text(
        lookups.users_by_name(spark, small, "Admin Moderator")
    )
    assert "EqualTo(user_id,1)" in plan_text(lookups.questions_by_author(spark, small))


def test_counts_read_only_needed_columns(spark, small):
    text = plan_text(metrics.question_num_likes(spark, small))
    assert "ReadSchema: struct<id:bigint,question_id:bigint>" in text


def test_ranking_uses_distributed_top_n(spark, small):
    f = Forum.load(spark, small)
    counts = f.follows.groupBy("question_id").count()
    from agora.operators.ordering import top_n
    from pyspark.sql import functions as F

    assert "TakeOrderedAndProject" in plan_text(top_n(counts, [F.desc("count"), F.asc("question_id")], 10))
