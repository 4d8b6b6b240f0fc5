"""Saving new and changed follows and likes, and reports on them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agora.operators.batches import append_with_ids
from agora.operators.prefix import prefix_max
from agora.operators.skew import join_to_one
from agora.session import cut_lineage


def new_follows(follows: DataFrame, changes: DataFrame) -> DataFrame:
    """The follows that `changes` add, numbered on from the largest id in the order of their change_id."""
    rows = changes.where("kind = 'follow'").select("change_id", "user_id", "question_id")
    return append_with_ids(follows, rows, ["change_id"])


def new_likes(likes: DataFrame, changes: DataFrame) -> DataFrame:
    """The like records that `changes` add, numbered like new follows."""
    rows = changes.where("kind = 'like' AND like_id IS NULL").select("change_id", "user_id", "like_status", "question_id")
    return append_with_ids(likes, rows, ["change_id"])


def replaced_likes(likes: DataFrame, changes: DataFrame) -> DataFrame:
    """The new version of every stored like that `changes` replace; the last change of an id counts."""
    last = (
        changes.where("kind = 'like' AND like_id IS NOT NULL").groupBy("like_id")
        .agg(F.max_by(F.struct("user_id", "like_status", "question_id"), "change_id").alias("__new"))
        .select(F.col("like_id").alias("id"), "__new.*")
    )
    return last.join(likes.select(F.col("id").alias("__stored")), F.col("id") == F.col("__stored"), "left_semi")


def likes_after(likes: DataFrame, replaced: DataFrame, new: DataFrame) -> DataFrame:
    """`likes` with the `replaced` rows in place of theirs, and the `new` ones."""
    gone = replaced.select(F.col("id").alias("__gone"))
    kept = likes.join(gone, F.col("id") == F.col("__gone"), "left_anti")
    return kept.unionByName(replaced).unionByName(new)


def follow_growth(changes: DataFrame) -> DataFrame:
    """(question_id, batch_id, num_follows, growth) for each question and batch with new follows.

    `growth` compares with the batch that arrived before, of whatever kind;
    a question without new follows there had none.
    """
    batches = prefix_max(changes.select("batch_id").distinct(), [F.asc("batch_id")], "batch_id", "__before")
    batches = batches.select(F.col("batch_id").alias("__batch"), "__before")
    counts = cut_lineage(
        changes.where("kind = 'follow'").groupBy("question_id", "batch_id").agg(F.count(F.lit(1)).alias("num_follows"))
    )
    dated = join_to_one(counts, batches, "batch_id", "__batch", "left", salt_by=["question_id"])
    past = counts.select(F.col("question_id").alias("__q"), F.col("batch_id").alias("__b"), F.col("num_follows").alias("__past"))
    return dated.join(past, (F.col("question_id") == F.col("__q")) & (F.col("__before") == F.col("__b")), "left").select(
        "question_id", "batch_id", "num_follows", (F.col("num_follows") - F.coalesce("__past", F.lit(0))).alias("growth")
    )


def reciprocal_likers(questions: DataFrame, likes: DataFrame) -> DataFrame:
    """(user_a, user_b, likes_a_to_b, likes_b_to_a) for users who like each other's questions.

    `likes` has each record once. Both directions are counted under the
    ordered pair of users, so no likes are joined with likes.
    """
    authors = questions.select(F.col("id").alias("__question"), F.col("user_id").alias("__author"))
    liked = join_to_one(
        likes.select("id", "user_id", "question_id"), authors, "question_id", "__question", salt_by=["id"],
    ).where("user_id != __author")
    forth = F.col("user_id") < F.col("__author")
    return (
        liked.groupBy(F.least("user_id", "__author").alias("user_a"), F.greatest("user_id", "__author").alias("user_b"))
        .agg(F.count_if(forth).alias("likes_a_to_b"), F.count_if(~forth).alias("likes_b_to_a"))
        .where("likes_a_to_b > 0 AND likes_b_to_a > 0")
    )
