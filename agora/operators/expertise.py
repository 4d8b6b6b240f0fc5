"""Scoring users by whose posts they answer."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agora.operators.metrics import reply_interactions
from agora.operators.skew import join_to_one
from agora.session import cut_lineage

# The share of a score that is passed on; the rest is spread evenly.
PASSED = 0.85
# Largest relative error of a score, proven before the rounds end.
MOST_ERROR = 2e-4


def _answers(users: DataFrame, questions: DataFrame, replies: DataFrame) -> DataFrame:
    """(asker, expert, share): the part of an asker's answers that each expert wrote."""
    known = users.select(F.col("id").alias("__u"))
    pairs = reply_interactions(replies, questions).where("from_user_id != to_user_id")
    for column in ("from_user_id", "to_user_id"):
        pairs = pairs.join(known, F.col(column) == F.col("__u"), "left_semi")
    pairs = cut_lineage(pairs)
    totals = pairs.groupBy(F.col("to_user_id").alias("asker")).agg(F.sum("num_replies").alias("__all"))
    joined = join_to_one(pairs, totals, "to_user_id", "asker", salt_by=["from_user_id"])
    return joined.select("asker", F.col("from_user_id").alias("expert"), (F.col("num_replies") / F.col("__all")).alias("share"))


def expertise_scores(users: DataFrame, questions: DataFrame, replies: DataFrame) -> DataFrame:
    """(user_id, score) for every user; the scores are positive and add up to 1.

    Each user passes PASSED of their score to those who answered them, by
    number of answers, or to everybody if nobody did. A score is the sum of
    what arrives over any number of passes, and each round adds one pass.

    What arrives shrinks from pass to pass by a factor that soon is nearly the
    same for all users. If it lies between `low` and `high` for every user in
    one round, it does in all later ones, as passing on keeps such bounds. So
    all passes still to come add between low / (1 - low) and high / (1 - high)
    times the last one. The rounds end when that range is narrower than
    MOST_ERROR of every score, and the middle of it is added.
    """
    edges = cut_lineage(_answers(users, questions, replies))
    askers = edges.select(F.col("asker").alias("__asker")).distinct()
    number = users.count()
    if not number:
        return users.select(F.col("id").alias("user_id"), F.lit(0.0).alias("score"))
    first = F.lit((1 - PASSED) / number)
    state = cut_lineage(
        users.select("id").join(askers, F.col("id") == F.col("__asker"), "left")
        .select("id", F.col("__asker").isNull().alias("unanswered"), first.alias("arrived"), first.alias("score"))
    )
    n_edges = edges.count()
    spread = state.where("unanswered").agg(F.coalesce(F.sum("arrived"), F.lit(0.0))).first()[0]
    while True:
        passed = (
            join_to_one(edges, state.select("id", "arrived"), "asker", "id", salt_by=["expert"], rows_hint=n_edges)
            .groupBy("expert").agg(F.sum(F.col("arrived") * F.col("share")).alias("__passed"))
        )
        now = PASSED * (F.coalesce("__passed", F.lit(0.0)) + F.lit(spread / number))
        state = cut_lineage(
            state.join(passed, F.col("id") == F.col("expert"), "left")
            .select("id", "unanswered", now.alias("arrived"), (F.col("score") + now).alias("score"), F.try_divide(now, "arrived").alias("factor"))
        )
        low, high, most, total, spread = state.agg(
            F.min("factor"), F.max("factor"), F.max(F.col("arrived") / F.col("score")), F.sum("arrived"),
            F.coalesce(F.sum(F.when(F.col("unanswered"), F.col("arrived"))), F.lit(0.0)),
        ).first()
        if high < 1:
            least, largest = low / (1 - low), high / (1 - high)
            if most * (largest - least) / 2 <= MOST_ERROR:
                break
    rest = (least + largest) / 2
    whole = state.agg(F.sum("score")).first()[0] + rest * total
    return state.select(F.col("id").alias("user_id"), ((F.col("score") + F.col("arrived") * rest) / whole).alias("score"))
