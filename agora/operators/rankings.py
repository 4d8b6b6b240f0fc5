"""Top-n rankings.

Each ranking counts on the narrow key column first, keeps keys that exist
with a semi-join on the id column only, ranks the small (key, count) table,
and only then joins the n winners to their wide rows. For n within
`ordering.TOP_N_MERGE_LIMIT` the winners are a bounded table and are
broadcast, so question bodies are read by a map-side join and never
shuffled. Ties are broken by ascending id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from agora.operators.metrics import author_karma_parts, edge_counts
from agora.operators.ordering import TOP_N_MERGE_LIMIT, top_n
from agora.operators.skew import join_to_one


def _attach(ranked: DataFrame, rows: DataFrame, key: str, n: int) -> DataFrame:
    """Join ranked keys to their rows.

    A bounded ranking (at most n rows) is taken to the driver, its ids go into
    the scan as an IN filter so Parquet skips row groups holding none of
    them, and it is broadcast, so wide rows are read selectively and never
    shuffled. An unbounded ranking uses an ordinary shuffle join.
    """
    if not 0 <= n <= TOP_N_MERGE_LIMIT:
        return rows.join(ranked, rows["id"] == ranked[key])
    winners = ranked.collect()
    small = rows.sparkSession.createDataFrame(winners, ranked.schema)
    wanted = rows.where(F.col("id").isin([w[key] for w in winners]))
    return wanted.join(F.broadcast(small), wanted["id"] == small[key])


def _rank_rows(counts: DataFrame, key: str, count: str, rows: DataFrame, n: int, cols: list[str]) -> DataFrame:
    existing = counts.join(rows.select(F.col("id").alias("__id")), F.col(key) == F.col("__id"), "left_semi")
    ranked = top_n(existing, [F.desc(count), F.asc(key)], n)
    return _attach(ranked, rows, key, n).select("rank", *cols, count).orderBy("rank")


def most_followed_questions(questions: DataFrame, follows: DataFrame, n: int = 10) -> DataFrame:
    counts = edge_counts(follows, "question_id", "num_follows")
    return _rank_rows(counts, "question_id", "num_follows", questions, n, ["id", "title", "body", "user_id"])


def most_liked_questions(questions: DataFrame, likes: DataFrame, n: int = 10) -> DataFrame:
    counts = edge_counts(likes, "question_id", "num_likes")
    return _rank_rows(counts, "question_id", "num_likes", questions, n, ["id", "title", "body", "user_id"])


def most_replied_questions(questions: DataFrame, replies: DataFrame, n: int = 10) -> DataFrame:
    counts = replies.groupBy("question_id").agg(F.count(F.lit(1)).alias("num_replies"))
    return _rank_rows(counts, "question_id", "num_replies", questions, n, ["id", "title", "user_id"])


def most_active_repliers(users: DataFrame, replies: DataFrame, n: int = 10) -> DataFrame:
    counts = replies.groupBy("user_id").agg(F.count(F.lit(1)).alias("num_replies"))
    return _rank_rows(counts, "user_id", "num_replies", users, n, ["id", "fname", "lname"])


def most_active_likers(questions: DataFrame, likes: DataFrame, n: int = 10) -> DataFrame:
    """Likers ranked by like records on existing questions, each shown with the
    smallest question id they have a record on."""
    per_pair = (
        edge_counts(likes.select("id", F.struct("user_id", "question_id").alias("__pair")), "__pair", "__n")
        .select("__pair.user_id", "__pair.question_id", "__n")
    )
    # A popular question has a pair for nearly every one of its likes, so its pairs are split.
    existing = join_to_one(
        per_pair, questions.select(F.col("id").alias("__qid")), "question_id", "__qid", "left_semi",
        salt_by=["user_id"], hot_source=likes.select("question_id"),
    )
    per_liker = existing.groupBy(F.col("user_id").alias("liker_id")).agg(
        F.sum("__n").cast("long").alias("num_likes"), F.min("question_id").alias("__first")
    )
    ranked = top_n(per_liker, [F.desc("num_likes"), F.asc("liker_id")], n)
    return _attach(ranked, questions, "__first", n).select(
        "rank", "liker_id", "num_likes", "id", "title", "body", "user_id"
    ).orderBy("rank")


def author_karma_leaderboard(users: DataFrame, questions: DataFrame, likes: DataFrame, n: int = 10) -> DataFrame:
    """Authors ranked by average karma, ties by ascending user id."""
    parts = author_karma_parts(questions, likes)
    authors = users.select(F.col("id").alias("user_id"), "fname", "lname").join(parts, "user_id")
    avg: Column = F.col("status_likes").cast("double") / F.col("num_questions")
    # A quotient to 19 places tells any two fractions of counts below three billion apart.
    exact = F.col("status_likes").cast("decimal(18,0)") / F.col("num_questions").cast("decimal(18,0)")
    ranked = top_n(authors.withColumn("avg_karma", avg).withColumn("__exact", exact), [F.desc("__exact"), F.asc("user_id")], n)
    return ranked.select("rank", "user_id", "fname", "lname", "num_questions", "avg_karma").orderBy("rank")
