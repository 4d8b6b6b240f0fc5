"""Text quality rules, applied as a cascade that stops at the first failure.

Each rule's cost and share of rejected texts are measured on a sample, and
the rules run in the order of rejections per cost, so most bad texts are
rejected by cheap rules. The order changes how long a run takes, never which
texts are kept. Only functions of Spark SQL are used.
"""

from __future__ import annotations

import time
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from agora.llm.text import WORD

SPACES = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
REPEATS = 20


def _without(text: Column, characters: str) -> Column:
    return F.translate(text, characters, "")


def repeated_words(words: Column) -> Column:
    """How many entries of the array lie in three neighbours that occur twice.

    The triples are sorted by their 64-bit hash, so equal ones are side by
    side; their places then count three words each, less what overlaps.
    """
    def triple(i: Column) -> Column:
        return F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2))

    hashes = F.transform(F.sequence(F.lit(0), F.size(words) - 3), lambda i: F.struct(triple(i).alias("h"), i.alias("i")))

    def places(s: Column) -> Column:
        same = lambda x, k: F.coalesce(F.get(s, k)["h"] == x["h"], F.lit(False))
        return F.transform(F.filter(s, lambda x, k: same(x, k - 1) | same(x, k + 1)), lambda x: x["i"])

    zero = F.struct(F.lit(0).alias("n"), F.lit(-3).alias("last"))
    add = lambda acc, i: F.struct((acc["n"] + F.least(F.lit(3), i - acc["last"])).alias("n"), i.alias("last"))
    # transform over a one-entry array names a value once, so it is computed once.
    found = F.transform(F.array(F.array_sort(hashes)), lambda s: F.aggregate(F.array_sort(places(s)), zero, add, lambda a: a["n"]))
    return F.when(F.size(words) < 4, F.lit(0)).otherwise(F.get(found, F.lit(0)))


def measure(docs: DataFrame) -> DataFrame:
    """(doc_id, text, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words).

    A null text counts as empty. `n_dup_lines` counts lines with a word that
    equal an earlier line of the text.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    solid = _without(text, SPACES)
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(WORD))
    return (
        docs.select("doc_id", text.alias("text"))
        .withColumn("words", F.regexp_extract_all("text", F.lit(WORD), F.lit(0)))
        .select(
            "doc_id", "text",
            F.size("words").cast("long").alias("n_words"),
            F.char_length(solid).cast("long").alias("word_chars"),
            (F.char_length("text") - F.char_length(_without(text, SYMBOLS))).cast("long").alias("n_symbols"),
            F.get(F.transform(F.array(lines), lambda x: F.size(x) - F.size(F.array_distinct(x))), F.lit(0)).cast("long").alias("n_dup_lines"),
            repeated_words(F.col("words")).cast("long").alias("n_repeat_words"),
        )
    )


def default_rules() -> dict[str, Column]:
    """What makes a measured text bad, by name. Shares are of its words or characters."""
    text, words = F.col("text"), F.greatest(F.col("n_words"), F.lit(1))
    return {
        "symbols": F.col("n_symbols") > 0.1 * words,
        "repeated_lines": F.col("n_dup_lines") * 3 > F.size(F.split(text, "\n")),
        "word_length": (F.col("word_chars") < 2 * words) | (F.col("word_chars") > 15 * words),
        "shouting": F.regexp_count(text, F.lit(r"\p{Lu}")) * 10 > 4 * F.col("word_chars"),
        "marks": F.regexp_count(text, F.lit(r"[!?]{2,}")) * 10 > words,
    }


def rank_rules(docs: DataFrame, rules: dict[str, Column], sample_rows: int = 1000) -> list[str]:
    """The names of `rules`, the most rejections per second first.

    Each rule runs alone over the same sample of about `sample_rows` rows,
    picked by a hash of their id from all over `docs`. Its cost is what it
    takes beyond a job that only reads the sample, `REPEATS` times over so
    that the difference can be measured, and after a first run that compiles it.
    """
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / F.lit(float(1 << 30))
    sample = measure(docs.where(draw < sample_rows / max(docs.count(), 1))).persist()

    def run(bad: Column) -> tuple[float, int]:
        job = repeated.agg(F.count_if(bad))
        job.first()
        began = time.perf_counter()
        rejected = job.first()[0]
        return time.perf_counter() - began, rejected

    try:
        total = max(sample.count(), 1)
        repeated = sample.withColumn("__again", F.explode(F.sequence(F.lit(1), F.lit(REPEATS))))
        idle, _ = run(F.length("text") < 0)
        gain = {}
        for name, bad in rules.items():
            seconds, rejected = run(bad)
            gain[name] = (rejected / REPEATS + 0.5) / total / max(seconds - idle, 0.001)
    finally:
        sample.unpersist()
    return sorted(rules, key=gain.get, reverse=True)


def judge(docs: DataFrame, rules: dict[str, Column] | None = None, least_words: int = 50) -> DataFrame:
    """Measure every row of `docs` and say whether it is kept.

    (doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    base_failed, kept). A text fails at once if it has under `least_words`
    words or more than half of them in repeated triples; otherwise it is kept
    if no rule finds it bad. Null and empty texts therefore fail. Repeated
    rows each give a row; other columns of `docs` are ignored.
    """
    rules = rules or default_rules()
    measured = measure(docs)
    base = (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    # CASE stops at the first condition that holds, so later rules are not computed.
    order = rank_rules(docs, rules)
    kept = reduce(lambda case, name: case.when(rules[name], F.lit(False)), order, F.when(base, F.lit(False))).otherwise(F.lit(True))
    return measured.withColumn("base_failed", base).withColumn("kept", kept).drop("text")
