"""Grouping spelling variants: words that differ by one letter.

The words are the leaves of two tries, one over their letters from the front
and one from the back. A word with one letter skipped is a pair of nodes: the
one before the letter in the first trie and the one after it in the second.
Two words that share such a pair differ by that letter alone; a word that has
the pair without skipping anything lacks the letter. So a join on pairs of
integers finds all neighbours and nothing else, and costs two rows a letter.
"""

from __future__ import annotations

from collections.abc import Iterator
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agora.llm.word_counts import count_words
from agora.operators.prefix import prefix_sum
from agora.operators.skew import join_to_one
from agora.session import cut_lineage

# Words that share this many letters are numbered by one task; a node nearer
# to the root is known by its letters, which fit into an integer.
SHARED_LETTERS = 4
_CODE_POINTS = 0x110000

# How a word comes to a pair of nodes: by skipping nothing, a letter unlike the
# one before it, or a letter equal to the one before it.
WHOLE, SKIPPED, REPEATED = 0, 1, 2


def _shallow_node(letters: str) -> int:
    code = 0
    for letter in letters:
        code = code * _CODE_POINTS + ord(letter) + 1
    return -code


def _nodes(words: DataFrame, backwards: bool) -> DataFrame:
    """(place, nodes, skips): the trie nodes on the way from the root to each
    word's end, and for each letter whether it is SKIPPED or REPEATED.

    `words` has (place, word); from `place` on, as many numbers as the word
    has letters belong to it alone. A node is numbered by the first word, in
    order, that passes it. Words come sorted, so a task keeps one path only.
    """

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, last = [0], ""
        for batch in batches:
            paths, skips = [], []
            for place, word in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                shared = len(commonprefix((last, word)))
                near = range(shared + 1, min(len(word) + 1, SHARED_LETTERS))
                path = path[: shared + 1] + [_shallow_node(word[:depth]) for depth in near]
                path += range(place + len(path), place + len(word) + 1)
                paths.append(path)
                skips.append([REPEATED if a == b else SKIPPED for a, b in zip(word, " " + word)])
                last = word
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(paths, pa.list_(pa.int64())), pa.array(skips, pa.list_(pa.int32()))],
                ["place", "nodes", "skips"],
            )

    spelt = F.reverse("word") if backwards else F.col("word")
    spread = words.select("place", spelt.alias("word")).repartition(F.substring("word", 1, SHARED_LETTERS))
    return spread.sortWithinPartitions("word").mapInArrow(walk, "place long, nodes array<long>, skips array<int>")


def _neighbours(words: DataFrame) -> DataFrame:
    """(place, n_near, best): each word's number of neighbours and the most frequent one.

    `best` is (-n, place) of that neighbour. Words without neighbours are left out.
    """
    ahead = _nodes(words, backwards=False)
    behind = _nodes(words, backwards=True).select(F.col("place").alias("__place"), F.reverse("nodes").alias("behind"))
    length = F.size("nodes") - 1

    def pairs(before, after, how):
        return F.arrays_zip(before.alias("before"), after.alias("after"), how.alias("how"))

    ways = F.concat(
        pairs(F.col("nodes"), F.col("behind"), F.array_repeat(F.lit(WHOLE), length + 1)),
        pairs(F.slice("nodes", F.lit(1), length), F.slice("behind", F.lit(2), length), F.col("skips")),
    )
    spelt = words.join(ahead, "place").join(behind, F.col("place") == F.col("__place"))
    # A pair of nodes fixes all letters of a word but one, so a group has no
    # more members than there are letters, and one.
    groups = (
        spelt.select("place", "n", F.inline(ways))
        .groupBy("before", "after")
        .agg(F.sort_array(F.collect_list(F.struct((-F.col("n")).alias("less"), "place", "how"))).alias("members"))
        .where(F.size("members") > 1)
    )

    # Skipping any of several equal letters in a row gives the same word, so only the first one counts.
    def near(word, other):
        return (word["place"] != other["place"]) & ((word["how"] + other["how"] != REPEATED) | (word["how"] == other["how"]))

    found = F.transform(
        "members",
        lambda word: F.struct(
            word["place"].alias("place"), F.filter("members", lambda other: near(word, other)).alias("others")
        ),
    )
    return (
        groups.select(F.inline(found))
        .where(F.size("others") > 0)
        .groupBy("place")
        .agg(
            F.sum(F.size("others")).alias("n_near"),
            F.min(F.struct(F.col("others")[0]["less"].alias("less"), F.col("others")[0]["place"].alias("place"))).alias("best"),
        )
    )


def _roots(forms: DataFrame) -> DataFrame:
    """(place, root): where following `form` from each `place` ends.

    Each round doubles the steps taken. A form is at least twice as frequent
    as its word, so no way is longer than the logarithm of the largest count.
    """
    steps = cut_lineage(forms.select("place", F.col("form").alias("root")))
    rows = steps.count()
    while True:
        ahead = steps.select(F.col("place").alias("__from"), F.col("root").alias("__to"))
        joined = join_to_one(steps, ahead, "root", "__from", "left", salt_by=["place"], rows_hint=rows)
        steps = cut_lineage(joined.select("place", F.coalesce("__to", "root").alias("root"), F.col("__to").isNotNull().alias("moved")))
        if steps.where("moved").isEmpty():
            return steps.select("place", "root")
        steps = steps.select("place", "root")


def spelling_variants(docs: DataFrame, least_letters: int = 5, least_count: int = 3) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for every word of the texts of `docs`.

    A word is a run of letters, A-Z in lower case, of at least `least_letters`
    letters, found at least `least_count` times. Its neighbours differ from
    it by one letter inserted, deleted or replaced; `n_near` is their number.
    `form` is the most frequent of them (of equals the first by code point)
    if it occurs at least twice as often as the word, else null; `root` is
    where following forms ends, the word itself without a form.

    Null texts have no words; repeated rows each count; other columns of
    `docs` are ignored; an empty table gives no rows.
    """
    counted = count_words(docs).where((F.col("n") >= least_count) & (F.length("word") >= least_letters))
    placed = prefix_sum(counted.withColumn("__length", F.length("word") + 1), [F.asc("word")], "__length", "place")
    words = cut_lineage(placed.select("place", "word", "n"))
    near = cut_lineage(
        words.join(_neighbours(words).withColumnRenamed("place", "__near"), F.col("place") == F.col("__near"), "left")
        .withColumn("form", F.when(-F.col("best.less") >= 2 * F.col("n"), F.col("best.place")))
        .select("place", "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), "form")
    )
    roots = _roots(near.where(F.col("form").isNotNull()))
    forms = words.select(F.col("place").alias("__f"), F.col("word").alias("__form"), F.col("n").alias("form_n"))
    ends = words.select(F.col("place").alias("__e"), F.col("word").alias("__end"))
    changed = (
        near.join(roots.withColumnRenamed("place", "__r"), F.col("place") == F.col("__r"))
        .join(forms, F.col("form") == F.col("__f"))
        .join(ends, F.col("root") == F.col("__e"))
        .select("word", F.col("__form").alias("form"), F.col("__end").alias("root"), "n", "n_near", "form_n")
    )
    alone = near.where(F.col("form").isNull())
    nothing = F.lit(None)
    return changed.unionByName(
        alone.select("word", nothing.cast("string").alias("form"), F.col("word").alias("root"), "n", "n_near", nothing.cast("long").alias("form_n"))
    )
