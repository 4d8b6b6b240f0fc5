"""Approximate answers with bounded error, from mergeable sketches.

Every estimate is a built-in aggregate whose partial states merge across
tasks (HyperLogLog sketches, quantile summaries), so only small sketches are
shuffled, never rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agora.operators.metrics import author_karma_parts
from agora.sources.store import once_per_id

# DataSketches HLL with 2^14 buckets: about 0.8% relative standard error, and
# exact (coupon list) below several hundred distinct values.
HLL_LG_K = 14
# One sketch for the whole forum can be larger: 2**20 registers, 0.1% error.
WHOLE_LG_K = 20


def distinct_followers(questions: DataFrame, follows: DataFrame) -> DataFrame:
    """(question_id, est_followers): distinct follower ids per followed,
    existing question, from one HLL sketch per question."""
    per_question = follows.groupBy("question_id").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("user_id", HLL_LG_K)).alias("est_followers")
    )
    return per_question.join(
        questions.select(F.col("id").alias("__qid")), F.col("question_id") == F.col("__qid"), "left_semi"
    )


def heavy_followed_questions(follows: DataFrame, share: float = 0.01, slack: float = 0.0005) -> DataFrame:
    """(question_id, est_follows) for every question holding at least `share`
    of all distinct follow ids.

    The total comes from an HLL estimate. Raw row counts per question (copies
    included, so never below the true count) pick the candidates cheaply with
    map-side partial counts; only the candidates' rows are deduplicated by id
    and counted exactly. Candidates are those at or above (share - slack) of
    the estimate, which keeps every true heavy question for any estimate
    within 5% of the total, and admits no question below share - 2*slack.
    """
    total = follows.select(F.approx_count_distinct("id", 0.01)).scalar()
    threshold = total * F.lit(share - slack)
    raw = follows.groupBy("question_id").agg(F.count(F.lit(1)).alias("__raw"))
    candidates = raw.where(F.col("__raw") >= threshold).select(F.col("question_id").alias("__q"))
    # Each candidate holds nearly 1/100 of the rows, so there are few: safe to broadcast.
    rows = follows.select("id", "question_id").join(F.broadcast(candidates), F.col("question_id") == F.col("__q"), "left_semi")
    exact = once_per_id(rows).groupBy("question_id").agg(F.count(F.lit(1)).alias("est_follows"))
    return exact.where(F.col("est_follows") >= threshold)


def karma_quantiles(users: DataFrame, questions: DataFrame, likes: DataFrame, quantiles=(0.5, 0.9, 0.99)) -> DataFrame:
    """(quantile, value): quantiles of average karma over authors, each value
    an actual author's avg_karma within 1/10000 of the rank."""
    parts = author_karma_parts(questions, likes)
    authors = parts.join(users.select(F.col("id").alias("user_id")), "user_id", "left_semi")
    karma = (F.col("status_likes").cast("double") / F.col("num_questions")).alias("k")
    q = F.array(*[F.lit(float(x)) for x in quantiles])
    return (
        authors.select(karma)
        .agg(F.percentile_approx("k", q, 10000).alias("__v"))
        .select(F.explode(F.arrays_zip(q.alias("quantile"), F.col("__v").alias("value"))).alias("z"))
        .select(F.col("z.quantile").alias("quantile"), F.col("z.value").alias("value"))
    )


def distinct_active_users(questions: DataFrame, replies: DataFrame, follows: DataFrame, likes: DataFrame) -> DataFrame:
    """One row, est_active_users: distinct user ids over all four activity
    tables, from one HLL sketch (about 0.1% standard error)."""
    ids = (
        questions.select("user_id")
        .unionByName(replies.select("user_id"))
        .unionByName(follows.select("user_id"))
        .unionByName(likes.select("user_id"))
    )
    return ids.agg(F.hll_sketch_estimate(F.hll_sketch_agg("user_id", WHOLE_LG_K)).alias("est_active_users"))
