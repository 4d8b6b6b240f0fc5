"""Whole question pages: a question with its author, counts and discussion in one row."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agora.operators.skew import join_to_one
from agora.operators.threads import forum_order


def _with_author(df: DataFrame, users: DataFrame) -> DataFrame:
    """`df` with the full name of the user in user_id as `author`; null if there is none."""
    names = users.select(F.col("id").alias("__author"), F.concat("fname", F.lit(" "), "lname").alias("author"))
    return join_to_one(df, names, "user_id", "__author", "left", salt_by=["id"]).drop("__author", "user_id")


def _edge_counts(edges: DataFrame, name: str) -> DataFrame:
    """(__<name>, <name>): distinct edge ids of each question."""
    once = edges.select("id", "question_id").distinct()
    return once.groupBy(F.col("question_id").alias(f"__{name}")).agg(F.count("id").alias(name))


def discussions(users: DataFrame, questions: DataFrame, replies: DataFrame) -> DataFrame:
    """(__thread, replies): all replies of each existing question in reading order.

    A page holds its whole discussion, so the largest discussion must fit in
    a task; everything before the last step is spread however large it is.
    Texts join last, so that they are moved once to their place in the
    discussion and once to their page.
    """
    known = questions.select(F.col("id").alias("__q"))
    there = join_to_one(replies.select("id", "question_id", "user_id"), known, "question_id", "__q", "left_semi", salt_by=["id"])
    placed = forum_order(replies).withColumnRenamed("id", "__id")
    texts = replies.select(F.col("id").alias("__text"), "body")
    entries = _with_author(there, users).join(placed, F.col("id") == F.col("__id")).join(texts, F.col("id") == F.col("__text"))
    ordered = F.sort_array(F.collect_list(F.struct("position", "id", "depth", "author", "body")))
    plain = F.transform(ordered, lambda r: F.struct(*(r[c].alias(c) for c in ("id", "depth", "author", "body"))))
    return entries.groupBy(F.col("question_id").alias("__thread")).agg(plain.alias("replies"))


def question_pages(users: DataFrame, questions: DataFrame, follows: DataFrame, likes: DataFrame, replies: DataFrame) -> DataFrame:
    """(question_id, title, body, author, num_follows, num_likes, replies) for every question.

    `replies` lists (id, depth, author, body), each reply followed by the
    answers to it, and is empty where nobody replied. A reply whose parent is
    not on the page stands at the top. Replies that answer each other in a
    circle come last, without a depth.
    """
    authors = _with_author(questions.select("id", "user_id"), users).withColumnRenamed("id", "__written")
    pages = questions.select("id", "title", "body")
    for part, key in (
        (authors, "__written"),
        (_edge_counts(follows, "num_follows"), "__num_follows"),
        (_edge_counts(likes, "num_likes"), "__num_likes"),
        (discussions(users, questions, replies), "__thread"),
    ):
        pages = pages.join(part, F.col("id") == F.col(key), "left").drop(key)
    nothing = F.array().cast("array<struct<id:bigint,depth:bigint,author:string,body:string>>")
    return pages.select(
        F.col("id").alias("question_id"), "title", "body", "author",
        F.coalesce("num_follows", F.lit(0)).cast("long").alias("num_follows"),
        F.coalesce("num_likes", F.lit(0)).cast("long").alias("num_likes"),
        F.coalesce("replies", nothing).alias("replies"),
    )
