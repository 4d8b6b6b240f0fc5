"""Nearest vectors against a full search."""

import numpy as np
from pyspark.sql import functions as F

from agora.llm.vector_search import BEAM, SHARD_ROWS, build_graph, nearest


def full_search(ids, vectors, k=10):
    out = {}
    for q in ids[ids % 100 == 0]:
        gap = np.sqrt(((vectors - vectors[ids == q][0]) ** 2).sum(1))
        order = np.lexsort((ids, gap))
        out[int(q)] = [(int(ids[i]), gap[i]) for i in order if ids[i] != q][:k]
    return out


def test_recall_and_ties(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(3000, 24)).astype(np.float32)
    vectors[500:900] = vectors[500]  # many copies of one vector
    ids = np.arange(3000)
    table = spark.createDataFrame([(int(i), v.tolist(), "x") for i, v in zip(ids, vectors)], "vec_id long, embedding array<float>, rank string")
    got = {}
    for r in nearest(table, F.col("vec_id") % 100 == 0).orderBy("query_id", "rank").collect():
        got.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    want = full_search(ids, vectors.astype(float))
    assert got.keys() == want.keys()
    assert sum(len(set(got[q]) & {(i, s) for i, s in want[q]}) for q in want) > 0.9 * 10 * len(want)
    assert [i for i, _ in got[600]] == list(range(500, 510))


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [1.0, 0.0]), (1, [1.0, 0.1]), (2, None), (3, [0.0, 0.0]), (4, [nan, 1.0]), (5, [inf, 1.0]), (6, [None, 1.0]),
            (7, []), (8, [1.0, 2.0, 3.0]), (None, [1.0, 0.0]), (100, [5.0, 5.0]), (1, [1.0, 0.1])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = nearest(table, F.col("vec_id") % 100 == 0).orderBy("query_id", "rank").collect()
    assert [(r["query_id"], r["rank"], r["vec_id"]) for r in got] == [(0, 1, 1), (0, 2, 100), (100, 1, 1), (100, 2, 0)]
    assert nearest(table.limit(0), F.col("vec_id") % 100 == 0).count() == 0


def test_recall_of_a_full_shard():
    """Random vectors of 64 numbers, a hard case, and queries from outside the shard."""
    rng = np.random.default_rng(2)
    vectors, queries = rng.normal(size=(SHARD_ROWS, 64)), rng.normal(size=(200, 64))
    found, _ = build_graph(vectors).search(queries, BEAM)
    gap = (vectors**2).sum(1) - 2 * queries @ vectors.T
    want = np.argsort(gap, 1)[:, :10]
    assert sum(len(set(f[:10]) & set(w)) for f, w in zip(found, want)) >= 0.95 * want.size
