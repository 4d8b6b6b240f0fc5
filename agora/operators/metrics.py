"""Counts and ratios over the forum: likes, karma, engagement and summaries.

Counts are always aggregated on the narrow edge columns first (partial
aggregation per task, then one shuffle of per-key partial counts), and only
the per-key results are joined to users or questions. A hot question or user
therefore never concentrates raw rows in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agora.functions.booleans import boolean_text
from agora.operators.skew import join_to_one
from agora.sources.store import once_per_id


def _count_if(cond) -> F.Column:
    return F.sum(F.when(cond, 1).otherwise(0)).cast("long")


def num_likes_for_question(likes: DataFrame, question_id: int) -> DataFrame:
    """One row, num_likes: like records of the question, any status; 0 if none."""
    ids = once_per_id(likes.where(F.col("question_id") == F.lit(question_id)).select("id"))
    return ids.agg(F.count(F.lit(1)).alias("num_likes"))


def edge_counts(edges: DataFrame, key: str, name: str) -> DataFrame:
    """(key, name): distinct edge ids per key value."""
    return once_per_id(edges.select("id", key)).groupBy(key).agg(F.count(F.lit(1)).alias(name))


def question_num_likes(questions: DataFrame, likes: DataFrame) -> DataFrame:
    """(question_id, num_likes) for every question, zeros included."""
    counts = edge_counts(likes, "question_id", "num_likes")
    return (
        questions.select(F.col("id").alias("question_id"))
        .join(counts, "question_id", "left")
        .select("question_id", F.coalesce("num_likes", F.lit(0)).alias("num_likes"))
    )


def like_status_counts(questions: DataFrame, likes: DataFrame) -> DataFrame:
    """(question_id, num_true, num_false, num_null) for every question."""
    status = boolean_text(F.col("like_status"))
    counts = (
        once_per_id(likes.select("id", "question_id", "like_status"))
        .groupBy("question_id")
        .agg(
            _count_if(status).alias("num_true"),
            _count_if(~status).alias("num_false"),
            _count_if(status.isNull()).alias("num_null"),
        )
    )
    return questions.select(F.col("id").alias("question_id")).join(counts, "question_id", "left").select(
        "question_id",
        *[F.coalesce(c, F.lit(0)).alias(c) for c in ("num_true", "num_false", "num_null")],
    )


def author_karma_parts(questions: DataFrame, likes: DataFrame) -> DataFrame:
    """(user_id, num_questions, status_likes) per author id found in questions.

    status_likes counts like records with a non-null status on the author's
    questions. Likes are counted per question first, then joined one-to-one
    to questions, then summed per author.
    """
    per_question = (
        once_per_id(likes.select("id", "question_id", "like_status"))
        .where(F.col("like_status").isNotNull())
        .groupBy("question_id")
        .agg(F.count(F.lit(1)).alias("__l"))
    )
    return (
        questions.select("id", "user_id")
        .join(per_question, F.col("id") == F.col("question_id"), "left")
        .groupBy("user_id")
        .agg(
            F.count(F.lit(1)).alias("num_questions"),
            F.coalesce(F.sum("__l"), F.lit(0)).cast("long").alias("status_likes"),
        )
    )


def user_average_karma(users: DataFrame, questions: DataFrame, likes: DataFrame) -> DataFrame:
    """(user_id, avg_karma): status-bearing likes per authored question; null
    for users without questions."""
    parts = author_karma_parts(questions, likes)
    return (
        users.select(F.col("id").alias("user_id"))
        .join(parts, "user_id", "left")
        .select(
            "user_id",
            (F.col("status_likes").cast("double") / F.col("num_questions")).alias("avg_karma"),
        )
    )


def user_karma_groups(users: DataFrame, questions: DataFrame, likes: DataFrame) -> DataFrame:
    """The karma statement's own grouping: per author and liked question the
    share of like records with a status; one (author, null, 0.0) row stands
    for all of an author's unliked questions."""
    per_question = (
        once_per_id(likes.select("id", "question_id", "like_status"))
        .groupBy("question_id")
        .agg(F.count(F.lit(1)).alias("__n"), F.count("like_status").alias("__s"))
    )
    authored = join_to_one(
        questions.select(F.col("id").alias("__qid"), "user_id"),
        users.select(F.col("id").alias("__uid")),
        "user_id",
        "__uid",
        "left_semi",
        salt_by=["__qid"],
    )
    joined = authored.join(per_question, F.col("__qid") == F.col("question_id"), "left")
    liked = joined.where(F.col("__n").isNotNull()).select(
        "user_id", "question_id", (F.col("__s").cast("double") / F.col("__n")).alias("ratio")
    )
    unliked = (
        joined.where(F.col("__n").isNull())
        .select("user_id")
        .distinct()
        .select("user_id", F.lit(None).cast("long").alias("question_id"), F.lit(0.0).alias("ratio"))
    )
    return liked.unionByName(unliked)


def user_question_engagement(follows: DataFrame, likes: DataFrame, replies: DataFrame) -> DataFrame:
    """(user_id, question_id, num_follows, num_likes, num_replies) for every
    pair touched at least once. One union of indicator rows, one aggregation."""
    pair = ["user_id", "question_id"]

    def marks(df: DataFrame, f: int, l: int, r: int) -> DataFrame:
        return df.select(*pair, F.lit(f).alias("f"), F.lit(l).alias("l"), F.lit(r).alias("r"))

    rows = (
        marks(once_per_id(follows.select("id", *pair)), 1, 0, 0)
        .unionByName(marks(once_per_id(likes.select("id", *pair)), 0, 1, 0))
        .unionByName(marks(replies, 0, 0, 1))
    )
    return rows.groupBy(*pair).agg(
        F.sum("f").cast("long").alias("num_follows"),
        F.sum("l").cast("long").alias("num_likes"),
        F.sum("r").cast("long").alias("num_replies"),
    )


def user_activity_summary(
    users: DataFrame, questions: DataFrame, replies: DataFrame, follows: DataFrame, likes: DataFrame
) -> DataFrame:
    """One profile row per user: questions, replies, follows, likes given, avg karma."""
    acts = (
        questions.select("user_id", F.lit(1).alias("q"), F.lit(0).alias("r"), F.lit(0).alias("f"), F.lit(0).alias("l"))
        .unionByName(replies.select("user_id", F.lit(0).alias("q"), F.lit(1).alias("r"), F.lit(0).alias("f"), F.lit(0).alias("l")))
        .unionByName(
            once_per_id(follows.select("id", "user_id")).select(
                "user_id", F.lit(0).alias("q"), F.lit(0).alias("r"), F.lit(1).alias("f"), F.lit(0).alias("l")
            )
        )
        .unionByName(
            once_per_id(likes.select("id", "user_id")).select(
                "user_id", F.lit(0).alias("q"), F.lit(0).alias("r"), F.lit(0).alias("f"), F.lit(1).alias("l")
            )
        )
    )
    counts = acts.groupBy("user_id").agg(
        *[F.sum(c).cast("long").alias(n) for c, n in (("q", "num_questions"), ("r", "num_replies"), ("f", "num_follows"), ("l", "num_likes_given"))]
    )
    karma = author_karma_parts(questions, likes).select("user_id", "status_likes")
    return (
        users.select(F.col("id").alias("user_id"))
        .join(counts, "user_id", "left")
        .join(karma, "user_id", "left")
        .select(
            "user_id",
            *[F.coalesce(c, F.lit(0)).alias(c) for c in ("num_questions", "num_replies", "num_follows", "num_likes_given")],
            F.when(F.coalesce("num_questions", F.lit(0)) > 0, F.col("status_likes").cast("double") / F.col("num_questions")).alias(
                "avg_karma"
            ),
        )
    )


def question_activity_summary(
    questions: DataFrame, users: DataFrame, follows: DataFrame, likes: DataFrame, replies: DataFrame
) -> DataFrame:
    """One row per question: author names and follow, like, true-like and reply counts."""
    status = boolean_text(F.col("like_status"))
    z = F.lit(0)
    acts = (
        once_per_id(follows.select("id", "question_id")).select(
            "question_id", F.lit(1).alias("f"), z.alias("l"), z.alias("t"), z.alias("r"), z.alias("top")
        )
        .unionByName(
            once_per_id(likes.select("id", "question_id", "like_status")).select(
                "question_id", z.alias("f"), F.lit(1).alias("l"), F.when(status, 1).otherwise(0).alias("t"), z.alias("r"), z.alias("top")
            )
        )
        .unionByName(
            replies.select(
                "question_id", z.alias("f"), z.alias("l"), z.alias("t"), F.lit(1).alias("r"),
                F.when(F.col("parent_id").isNull(), 1).otherwise(0).alias("top"),
            )
        )
    )
    names = {"f": "num_follows", "l": "num_likes", "t": "num_true_likes", "r": "num_replies", "top": "num_top_level_replies"}
    counts = acts.groupBy("question_id").agg(*[F.sum(c).cast("long").alias(n) for c, n in names.items()])
    authored = join_to_one(
        questions.select(F.col("id").alias("question_id"), "user_id"),
        users.select(F.col("id").alias("__uid"), F.col("fname").alias("author_fname"), F.col("lname").alias("author_lname")),
        "user_id",
        "__uid",
        "left",
        salt_by=["question_id"],
    )
    return authored.join(counts, "question_id", "left").select(
        "question_id", "author_fname", "author_lname", *[F.coalesce(n, F.lit(0)).alias(n) for n in names.values()]
    )


def reply_interactions(replies: DataFrame, questions: DataFrame) -> DataFrame:
    """(from_user_id, to_user_id, num_replies): who answers whom. A nested reply
    answers its parent's author, a top-level reply the question's author."""
    nested = join_to_one(
        replies.where(F.col("parent_id").isNotNull()).select(F.col("id").alias("__rid"), F.col("user_id").alias("from_user_id"), "parent_id"),
        replies.select(F.col("id").alias("__pid"), F.col("user_id").alias("to_user_id")),
        "parent_id",
        "__pid",
        "inner",
        salt_by=["__rid"],
    ).select("from_user_id", "to_user_id")
    top = join_to_one(
        replies.where(F.col("parent_id").isNull()).select(F.col("id").alias("__rid"), F.col("user_id").alias("from_user_id"), "question_id"),
        questions.select(F.col("id").alias("__qid"), F.col("user_id").alias("to_user_id")),
        "question_id",
        "__qid",
        "inner",
        salt_by=["__rid"],
    ).select("from_user_id", "to_user_id")
    return nested.unionByName(top).groupBy("from_user_id", "to_user_id").agg(F.count(F.lit(1)).alias("num_replies"))
