"""Near duplicates against a comparison of all pairs."""

import random
import re

from odd_rows import documents, odd_documents

from agora.llm import near_duplicates
from agora.llm.components import connected_components
from agora.llm.near_duplicates import drop_near_duplicates, find_near_duplicates


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if len(words) < 5:
        return {tuple(words)} if words else set()
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)}


def groups(rows):
    """{id: smallest id linked to it} and {id: set size}, from all pairs."""
    sets = [(i, shingles(t)) for i, t in rows if i is not None]
    root = {i: i for i, _ in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for k, (i, a) in enumerate(sets):
        for j, b in sets[:k]:
            if a and b and 100 * len(a & b) >= 75 * len(a | b):
                low, high = sorted((find(i), find(j)))
                root[high] = low
    return {i: find(i) for i, _ in sets}


def check(docs):
    rows = [(r["doc_id"], r["text"]) for r in docs.select("doc_id", "text").collect()]
    want = groups(rows)
    got = find_near_duplicates(docs).collect()
    assert len(got) == len(rows)
    assert sorted((r["doc_id"] or -1, r["n_shingles"]) for r in got) == sorted((i or -1, len(shingles(t))) for i, t in rows)
    assert {r["doc_id"]: r["component_id"] for r in got if r["doc_id"] is not None} == want
    assert all(r["kept"] == (r["doc_id"] is None or r["doc_id"] == r["component_id"]) for r in got)
    return got


def test_equals_all_pairs_on_edited_copies(spark):
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(4))
    texts = []
    for _ in range(12):
        base = [word() for _ in range(rng.choice([3, 6, 40, 120]))]
        for edits in range(12):  # a chain of copies, each further from the first
            texts.append(" ".join(base))
            base = [word() if rng.random() < 0.008 * edits else w for w in base]
    rng.shuffle(texts)
    check(documents(spark, texts, first_id=100))


def test_equals_all_pairs_in_a_large_group_of_unlike_copies(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "PIECE", 20)  # several blocks for a bucket
    rng = random.Random(8)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(4))
    base = [word() for _ in range(150)]
    texts = [" ".join(word() if rng.random() < rng.choice([0.01, 0.03, 0.04]) else w for w in base) for _ in range(150)]
    found = {r["component_id"] for r in check(documents(spark, texts, first_id=1))}
    assert 1 < len(found) < 150


def test_odd_rows_and_empty_table(spark):
    docs = odd_documents(spark)
    check(docs)
    assert find_near_duplicates(docs.limit(0)).count() == 0
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] or -1 for r in kept.collect()) == [-1, 1, 2, 3, 4, 5, 6, 7, 8, 9]


def test_test_table_equals_all_pairs(spark, small):
    check(spark.read.parquet(f"{small}/documents.parquet"))


def test_components_of_long_paths(spark):
    edges = [(i + 1, i) for i in range(60)] + [(100 + i, 100) for i in range(1, 50)] + [(200, 100)]
    found = connected_components(spark.createDataFrame(edges, "high long, low long")).collect()
    assert {r["node"]: r["component"] for r in found} == {i: 0 for i in range(1, 61)} | {i: 100 for i in [*range(101, 150), 200]}
