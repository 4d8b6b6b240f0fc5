"""Approximate-answer jobs over a store folder.

Their results are estimates within stated bounds, so they carry no exact
reference SQL; the tests compare them with exact answers and the bounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from agora.operators import estimates as E
from agora.sources.store import Forum


def approx_distinct_followers(spark: SparkSession, folder: str) -> DataFrame:
    f = Forum.load(spark, folder)
    return E.distinct_followers(f.questions, f.follows)


def approx_heavy_followed_questions(spark: SparkSession, folder: str) -> DataFrame:
    return E.heavy_followed_questions(Forum.load(spark, folder).follows)


def approx_karma_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    f = Forum.load(spark, folder)
    return E.karma_quantiles(f.users, f.questions, f.likes)


def approx_distinct_active_users(spark: SparkSession, folder: str) -> DataFrame:
    f = Forum.load(spark, folder)
    return E.distinct_active_users(f.questions, f.replies, f.follows, f.likes)
