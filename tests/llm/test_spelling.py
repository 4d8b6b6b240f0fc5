"""Spelling variants against comparing every word with every other."""

import re
from collections import Counter

from odd_rows import documents, odd_documents

from agora.llm.spelling import spelling_variants

# Made up, with letters inserted, deleted, replaced and repeated.
WORDS = {
    "harbour": 40, "harbor": 9, "harbours": 20, "arbour": 3, "harbur": 4, "hharbour": 3, "harboor": 5,
    "letter": 12, "leter": 6, "lettter": 6, "latter": 12, "lettre": 24, "été": 9, "étage": 8, "étages": 3,
    "aaaaa": 3, "aaaaaa": 6, "aaaaaaa": 12, "aaaaaaaa": 24, "aaaab": 6, "alone": 5, "rare": 7, "seldom": 2,
}


def _one_apart(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) - len(short) == 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def _compared(texts: list) -> list[tuple]:
    found = Counter(w for t in texts for w in re.findall("[a-zÀ-ÿ]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")))
    words = {w: n for w, n in found.items() if len(w) >= 5 and n >= 3}
    near = {w: sorted((v for v in words if _one_apart(w, v)), key=lambda v: (-words[v], v)) for w in words}
    forms = {w: v[0] if v and words[v[0]] >= 2 * words[w] else None for w, v in near.items()}

    def root(w):
        return root(forms[w]) if forms[w] else w

    return sorted((w, forms[w], root(w), n, len(near[w]), words.get(forms[w])) for w, n in words.items())


def _found(docs) -> list[tuple]:
    return sorted(tuple(r) for r in spelling_variants(docs).collect())


def test_equals_comparing_all_words(spark):
    texts = [" ".join([w.upper() if i % 2 else w] * n) for i, (w, n) in enumerate(WORDS.items())]
    got = _found(documents(spark, texts))
    assert got == _compared(texts)
    assert ("aaaaa", "aaaaaa", "aaaaaaaa", 3, 2, 6) in got


def test_odd_rows(spark):
    docs = odd_documents(spark)
    docs = docs.unionByName(docs).unionByName(docs)  # so that the longest word counts
    assert _found(docs) == _compared([r.text for r in docs.select("text").collect()])
    assert _found(docs.limit(0)) == []
