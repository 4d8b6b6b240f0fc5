"""Source divergence against plain sums over all terms."""

import re
from collections import Counter, defaultdict

from odd_rows import SCHEMA, odd_documents

from agora.llm.divergence import source_divergence


def _summed(rows: list[tuple], most_terms: int) -> list[tuple]:
    docs, counts, totals = defaultdict(Counter), defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        terms = re.findall(r"(?:[A-Za-z]|[^\x00-\x7f])+", text or "")
        terms = [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in terms]
        docs[lang or ""].update(set(terms))
        counts[lang or "", source or ""].update(terms)
        totals[lang or ""].update(terms)
    kept = {lang: [t for t, n in found.items() if n >= 3] for lang, found in docs.items()}

    def parts(lang, counted):
        size = sum(counted[t] for t in kept[lang]) + len(kept[lang])
        return {t: 1 + 10**9 * (counted[t] + 1) // size for t in kept[lang]}

    sources = {group: parts(group[0], counted) for group, counted in counts.items()}
    langs = {lang: parts(lang, counted) for lang, counted in totals.items()}
    result = []
    for (lang, source), p in sources.items():
        pairs = [
            (-sum((p[t] - q[t]) ** 2 // q[t] for t in p), s) for (l, s), q in sources.items() if l == lang and s != source
        ]
        q = langs[lang]
        typical = [(-((p[t] - q[t]) ** 2 // q[t]), t) for t in p if counts[lang, source][t] and p[t] > q[t]]
        for name, found in (("pair", sorted(pairs)), ("term", sorted(typical)[:most_terms])):
            result += [(lang, source, name, item, -value, rank) for rank, (value, item) in enumerate(found, 1)]
    return sorted(result)


def test_equals_sums_over_all_terms(spark, medium):
    docs = spark.read.parquet(f"{medium}/documents.parquet").select("text", "lang", "source")
    docs = docs.unionByName(odd_documents(spark).select("text", "lang", "source"))
    got = sorted(tuple(r) for r in source_divergence(docs, most_terms=20).collect())
    assert got == _summed([tuple(r) for r in docs.collect()], 20)


def test_sources_without_terms(spark):
    rows = [(i, text, "en", source, 0, 0, "", 0, 0) for i, (text, source) in enumerate([("one two", "a"), ("", "b"), ("12", None)])]
    docs = spark.createDataFrame(rows, SCHEMA)
    got = sorted(tuple(r) for r in source_divergence(docs).collect())
    assert got == [
        ("en", source, "pair", item, 0, rank)
        for source, others in (("", "ab"), ("a", ["", "b"]), ("b", ["", "a"]))
        for rank, item in enumerate(others, 1)
    ]
    assert source_divergence(docs.limit(0)).count() == 0
