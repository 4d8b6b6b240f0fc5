"""Full-text search of questions through a stored word index.

The index holds one row per question and distinct word, sorted by word, so a
search reads only the parts of the files that hold its words. Questions are
ranked by Okapi BM25.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from agora.functions.names import normal_form, normal_name
from agora.operators.ordering import top_k_per_group

WORD = r"[\p{L}\p{M}\p{Nd}]+"
# BM25 parameters: how soon further uses of a word stop counting, and how much long texts are held back.
K1, B = 1.2, 0.75


def words(text: Column) -> Column:
    """The words of a text in normal form: runs of letters, marks and digits."""
    return F.regexp_extract_all(text, F.lit(WORD), 0)


def question_words(questions: DataFrame) -> DataFrame:
    """(question_id, words) of title and body, repeated words included."""
    text = F.concat_ws(" ", "title", "body")
    return questions.select(F.col("id").alias("question_id"), words(normal_name(text)).alias("words"))


def word_index(texts: DataFrame) -> DataFrame:
    """(word, question_id, uses, num_words) from (question_id, words), in the order of `word`.

    Ranges end within a word too, so a word that all questions use is spread over tasks.
    """
    order = ["word", "question_id"]
    uses = texts.select("question_id", F.size("words").alias("num_words"), F.explode("words").alias("word"))
    counted = uses.groupBy("word", "question_id", "num_words").agg(F.count(F.lit(1)).alias("uses"))
    return counted.select(*order, "uses", "num_words").repartitionByRange(*order).sortWithinPartitions(*order)


def index_totals(texts: DataFrame) -> DataFrame:
    """One row: the number of questions and their mean number of words."""
    return texts.agg(F.count(F.lit(1)).alias("num_questions"), F.avg(F.size("words")).alias("mean_words"))


def search(index: DataFrame, totals: DataFrame, questions: DataFrame, phrases: list[str], n: int = 10) -> DataFrame:
    """(phrase, rank, question_id, title, score): the `n` best questions for each phrase.

    A question must hold at least one word of the phrase. Equal scores, to
    six decimals, go by the smaller id. `phrases` is a short list typed by
    users; a repeated phrase is answered once.
    """
    spark = index.sparkSession
    asked = spark.createDataFrame([(p, normal_form(p)) for p in dict.fromkeys(phrases)], "phrase string, __text string")
    asked = asked.select("phrase", F.explode(F.array_distinct(words(F.col("__text")))).alias("__word"))
    wanted = [r["__word"] for r in asked.select("__word").distinct().collect()]  # the words of the phrases only
    hits = index.where(F.col("word").isin(wanted))
    known = hits.groupBy(F.col("word").alias("__word")).agg(F.count(F.lit(1)).alias("__n"))
    total = totals.select("num_questions").scalar()
    weights = asked.join(known, "__word").select(
        "phrase", "__word", F.log(1 + (total - F.col("__n") + 0.5) / (F.col("__n") + 0.5)).alias("__weight")
    )
    length = K1 * (1 - B) + K1 * B * F.col("num_words") / totals.select("mean_words").scalar()
    part = F.col("__weight") * (K1 + 1) * F.col("uses") / (F.col("uses") + length)
    scored = (
        hits.join(F.broadcast(weights), F.col("word") == F.col("__word"))
        .groupBy("phrase", "question_id").agg(F.round(F.sum(part), 6).alias("score"))
    )
    best = top_k_per_group(scored, "phrase", [F.desc("score"), F.asc("question_id")], n)
    # At most n rows for each phrase.
    return F.broadcast(best).join(questions.select(F.col("id").alias("question_id"), "title"), "question_id").select(
        "phrase", "rank", "question_id", "title", "score"
    )
