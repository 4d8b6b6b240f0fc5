"""How the wording of sources differs within each language.

Tasks fold whole documents into stripes: for each term of a language, its
documents and occurrences by source. Stripes are merged by term. A source's
divergence from another depends only on how often both use each term, so the
merged stripes give tallies of such pairs of counts, which are few, and only
those are weighed. All numbers are whole: any order of addition gives the
same result.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from agora.llm.word_counts import TEXT_AT_ONCE, lower
from agora.operators.ordering import top_k_per_group
from agora.session import cut_lineage

# ASCII letters and everything beyond ASCII.
TERM = r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+"

# Probabilities are counted in parts of this.
WHOLE = 10**9

GROUP = ["lang", "source"]


def _partial_stripes(docs: DataFrame) -> DataFrame:
    """(lang, source, term, n_docs, n), folded by each task.

    Every source also has the term '' with no occurrences, so that sources
    without any term are kept.
    """

    def rows(stripes: dict[tuple[str, str], tuple[Counter, Counter]]) -> Iterator[pa.RecordBatch]:
        for (lang, source), (n_docs, n) in stripes.items():
            texts = [[lang] * len(n_docs), [source] * len(n_docs), list(n_docs)]
            counts = [list(n_docs.values()), [n[term] for term in n_docs]]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, pa.string()) for c in texts] + [pa.array(c, pa.int64()) for c in counts],
                [*GROUP, "term", "n_docs", "n"],
            )

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find, stripes, size = re.compile(TERM).findall, {}, 0
        for batch in batches:
            for text, lang, source in zip(*batch.columns):
                text = text.as_py()
                n_docs, n = stripes.setdefault((lang.as_py(), source.as_py()), (Counter({"": 0}), Counter()))
                terms = Counter(find(lower(text)))
                n_docs.update(terms.keys())
                n.update(terms)
                size += len(text)
                if size > TEXT_AT_ONCE:
                    yield from rows(stripes)
                    stripes, size = {}, 0
        yield from rows(stripes)

    given = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ["text", *GROUP]]
    return docs.select(given).mapInArrow(fold, "lang string, source string, term string, n_docs long, n long")


def _stripes(docs: DataFrame, least_docs: int) -> DataFrame:
    """(lang, term, total, stripe): merged, terms of too few documents left out.

    `stripe` lists (source, n). The term '' has the sources of a language.
    """
    return (
        _partial_stripes(docs)
        .repartition("lang", "term")  # serves both groupings
        .groupBy("lang", "term", "source")
        .agg(F.sum("n_docs").alias("n_docs"), F.sum("n").alias("n"))
        .groupBy("lang", "term")
        .agg(F.sum("n_docs").alias("n_docs"), F.sum("n").alias("total"), F.collect_list(F.struct("source", "n")).alias("stripe"))
        .where((F.col("n_docs") >= least_docs) | (F.col("term") == ""))
        .drop("n_docs")
    )


def _divide(a: Column, b: Column) -> Column:
    return F.call_function("div", a, b)


def _part(n: Column, size: Column) -> Column:
    """The smoothed probability of a term with `n` occurrences; the product can exceed an integer."""
    return _divide((n + 1).cast("decimal(20,0)") * WHOLE, size.cast("decimal(20,0)")) + 1


def _distance(p: Column, q: Column) -> Column:
    return _divide((p - q) * (p - q), q)


def _pairs(stripes: DataFrame, sizes: DataFrame) -> DataFrame:
    """(lang, source, item, value): the divergence of each source from each other one of its language.

    Terms that only one or neither of two sources has are counted as all
    terms of one source, or all terms, less those that both have. So work and
    rows grow with the terms that sources share, not with all terms.
    """
    other = sizes.select("lang", F.col("source").alias("item"), F.col("size").alias("item_size"))
    both = sizes.join(other, "lang").where("source != item")
    used = (
        stripes.where("term != ''").select("lang", F.inline("stripe"))
        .groupBy(*GROUP, "n").agg(F.count("*").alias("terms"))
        .join(other.select("lang", "item"), "lang").where("source != item")
    )
    shared = (
        stripes.where("term != ''").select("lang", "stripe", F.inline("stripe"))
        .select("lang", "source", "n", F.inline("stripe").alias("item", "m")).where("source != item")
        .groupBy(*GROUP, "item", "n", "m").agg(F.count("*").alias("terms"))
    )

    def tallies(rows: DataFrame, *kinds: tuple) -> DataFrame:
        """One row for each of `kinds`: occurrences in the source, in the item, number of terms."""
        each = [
            F.struct(*(F.expr(str(v)).cast("long").alias(c) for c, v in zip(("i", "j", "times"), kind))) for kind in kinds
        ]
        return rows.select(*GROUP, "item", F.inline(F.array(*each)))

    all_tallies = [
        tallies(both, (0, 0, "terms")),
        tallies(used, ("n", 0, "terms"), (0, 0, "-terms")),
        tallies(used.select("lang", F.col("item").alias("source"), F.col("source").alias("item"), "n", "terms"), (0, "n", "terms"), (0, 0, "-terms")),
        tallies(shared, ("n", "m", "terms"), ("n", 0, "-terms"), (0, "m", "-terms"), (0, 0, "terms")),
    ]
    value = F.col("times") * _distance(_part(F.col("i"), F.col("size")), _part(F.col("j"), F.col("item_size")))
    return (
        reduce(DataFrame.unionByName, all_tallies)
        .groupBy(*GROUP, "item", "i", "j").agg(F.sum("times").alias("times")).where("times != 0")
        .join(sizes.drop("terms"), GROUP).join(other, ["lang", "item"])
        .groupBy(*GROUP, "item").agg(F.sum(value.cast("decimal(38,0)")).cast("long").alias("value"))
        .join(both.select(*GROUP, "item"), [*GROUP, "item"], "right")
        .select(*GROUP, "item", F.coalesce("value", F.lit(0)).alias("value"))
    )


def source_divergence(docs: DataFrame, least_docs: int = 3, most_terms: int = 200) -> DataFrame:
    """How each source of a language differs from its others, and by which terms.

    Returns (lang, source, part, item, value, rank). The part 'pair' has a row
    for every other source of the language, by divergence. The part 'term' has
    the `most_terms` terms that are most typical of the source: more frequent
    there than in the language. Terms, A-Z in lower case, count if at least
    `least_docs` documents of the language have them.

    With p and q the smoothed probabilities of a term in billionths, a term
    adds (p - q)**2 / q, rounded down. Null texts, languages and sources count
    as ''; repeated rows each count; an empty table gives no rows; other
    columns of `docs` are ignored.
    """
    stripes = cut_lineage(_stripes(docs, least_docs))
    entries = stripes.select("lang", "term", "total", F.inline("stripe"))
    langs = stripes.groupBy("lang").agg(
        F.count_if(F.col("term") != "").alias("terms"), F.sum("total").alias("words")
    )
    # A language without terms has nothing to weigh, so its size may be anything but 0.
    sizes = cut_lineage(
        entries.groupBy(*GROUP).agg(F.sum("n").alias("n")).join(langs, "lang")
        .select(*GROUP, "terms", F.greatest(F.col("n") + F.col("terms"), F.lit(1)).alias("size"), (F.col("words") + F.col("terms")).alias("lang_size"))
    )
    p, q = _part(F.col("n"), F.col("size")), _part(F.col("total"), F.col("lang_size"))
    typical = (
        entries.where("n > 0").join(sizes, GROUP)
        .select(F.struct(*GROUP).alias("group"), F.col("term").alias("item"), p.alias("p"), q.alias("q")).where("p > q")
        .select("group", "item", _distance(F.col("p"), F.col("q")).alias("value"))
    )
    order = [F.desc("value"), F.asc("item")]
    terms = top_k_per_group(typical, "group", order, most_terms).select("group.*", "item", "value", "rank")
    pairs = _pairs(stripes, sizes.drop("lang_size")).withColumn("rank", F.row_number().over(Window.partitionBy(*GROUP).orderBy(*order)))
    parts = [rows.withColumn("part", F.lit(part)) for part, rows in (("pair", pairs), ("term", terms))]
    return parts[0].unionByName(parts[1]).select(*GROUP, "part", "item", "value", "rank")
