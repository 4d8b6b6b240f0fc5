"""Packing: every word once, no conflicts, little room lost."""

from odd_rows import documents, odd_documents
from pyspark.sql import functions as F

from agora.llm.packing import pack_documents
from agora.llm.queries import document_packing


def test_every_word_is_packed_once_without_overlap(spark):
    docs = documents(spark, ["w " * (1 + (i * 97) % 450) + str(i) for i in range(1500)])
    rows = pack_documents(docs, capacity=200, group_size=400).collect()
    words = {}
    used = {}
    for r in rows:
        words[r["doc_id"]] = words.get(r["doc_id"], 0) + r["length"]
        used.setdefault(r["sequence_id"], []).append((r["position"], r["position"] + r["length"]))
    assert words == {i: 2 + (i * 97) % 450 for i in range(1500)}
    for spans in used.values():
        spans.sort()
        assert spans[0][0] == 0 and spans[-1][1] <= 200
        assert all(a[1] == b[0] for a, b in zip(spans, spans[1:]))
    assert sum(words.values()) > 0.97 * 200 * len(used)


def test_copies_never_share_a_sequence(spark):
    docs = documents(spark, ["same text here"] * 50 + [f"other {i}" for i in range(50)])
    rows = pack_documents(docs, capacity=100).where("doc_id < 50").collect()
    assert len({r["sequence_id"] for r in rows}) == 50


def test_near_copies_never_share_a_sequence(spark, scratch):
    words = [f"word{i}" for i in range(80)]
    near = [" ".join([*words[:i], "edited", *words[i + 1 :]]) for i in range(30)] + ["  ".join(words).upper()]
    docs = documents(spark, near + [f"other {i}" for i in range(50)])
    without_id = docs.where("doc_id < 5").withColumn("doc_id", F.lit(None).cast("long"))
    docs.unionByName(without_id).write.parquet(f"{scratch}/documents.parquet")
    rows = document_packing(spark, scratch).where("doc_id is null or doc_id < 31").collect()
    assert len(rows) == len({r["sequence_id"] for r in rows}) == 36


def test_rows_without_an_id_are_spread_over_groups(spark):
    docs = documents(spark, [f"text number {i}" for i in range(400)]).withColumn("doc_id", F.lit(None).cast("long"))
    groups = {r["sequence_id"] >> 32 for r in pack_documents(docs, group_size=50).collect()}
    assert groups == set(range(8))


def test_odd_rows(spark):
    docs = odd_documents(spark)
    rows = pack_documents(docs).collect()
    assert {r["doc_id"] for r in rows} == {None, 1, 5, 6, 7, 8, 9}
    assert {r["copy"] for r in rows if r["doc_id"] == 1} == {0, 1}
    assert pack_documents(docs.limit(0)).count() == 0
    assert pack_documents(docs, near_copies=True).count() == len(rows)
    assert pack_documents(docs.limit(0), near_copies=True).count() == 0
