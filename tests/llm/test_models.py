"""Held-out accuracy of the language and quality models."""

import numpy as np
from odd_rows import PROSE, documents, odd_documents
from pyspark.sql import functions as F

from agora.llm import language, quality_model
from agora.llm.queries import document_languages, document_quality


def test_languages_of_held_out_documents(spark, medium):
    known = spark.read.parquet(f"{medium}/documents.parquet").select("doc_id", "lang")
    rows = document_languages(spark, medium).where("held_out").join(known, "doc_id").where("lang is not null").collect()
    assert sum(r["lang"] == r["lang_pred"] for r in rows) > 0.95 * len(rows)


def test_quality_of_held_out_documents(spark, medium):
    marks = spark.read.parquet(f"{medium}/labels.parquet").select("doc_id", "quality")
    rows = document_quality(spark, medium).where("held_out").join(marks, "doc_id").collect()
    assert sum(r["quality"] == r["predicted"] for r in rows) > 0.95 * len(rows)


def test_code_lengths_are_those_of_a_probability(spark):
    """Over all next bytes, the probabilities after a context sum to at most one."""
    model = language.learn(documents(spark, PROSE), F.lit(True))
    for context in (b"the", b"zzz", b" qu"):
        data = b"".join(context + bytes([b]) for b in range(256))
        import numpy as np

        grams = model.code_lengths(np.frombuffer(data, np.uint8), np.arange(0, 1025, 4))[:, 0]
        start = model.code_lengths(np.frombuffer(context, np.uint8), np.array([0, 3]))[0, 0]
        assert 0.5 < np.exp2(start - grams).sum() <= 1.0001


def test_odd_rows(spark):
    docs = odd_documents(spark)
    model = language.learn(docs, F.lit(True))
    found = {r["doc_id"]: r for r in language.identify(docs, model).collect()}
    assert [found[i]["lang_pred"] for i in (2, 3, 4, 7)] == ["und"] * 4
    assert all(0 <= r["score"] <= 1 for r in found.values())
    assert language.identify(docs.limit(0), model).count() == 0
    assert language.keep_known_languages(docs, model).columns == docs.columns
    labels = spark.createDataFrame([(1, 1), (1, 1), (5, 1), (8, 0), (None, 1), (9, None)], "doc_id long, quality int")
    quality = quality_model.learn(docs, labels, F.lit(True))
    rows = quality_model.score_quality(docs, quality).collect()
    assert len(rows) == docs.count() and all(0 <= r["score"] <= 1 for r in rows)
    assert quality_model.score_quality(docs.limit(0), quality).count() == 0


def test_code_lengths_equal_a_plain_count():
    """Against prediction by partial matching written with dictionaries, also for bytes and contexts never seen."""
    texts = {"aa": b"the cat sat on the mat", "bb": b"der hut hat drei ecken", "cc": b"a"}
    grams = {}
    for lang, text in texts.items():
        padded = [0, 0, 0, *(b + 1 for b in text)]
        for i in range(len(text)):
            key = lang, sum(v * 257**k for k, v in zip((3, 2, 1, 0), padded[i : i + 4]))
            grams[key] = grams.get(key, 0) + 1
    model = language._build(*(np.array(c) for c in zip(*((lang, gram, n) for (lang, gram), n in grams.items()))))

    def bits(text: bytes, before: tuple, byte: int) -> float:
        follows = [text[i] + 1 for i in range(len(text)) if tuple(([0] * 3 + [b + 1 for b in text])[i + 3 - len(before) : i + 3]) == before]
        shorter = (lambda: bits(text, before[1:], byte)) if before else (lambda: 8.0)
        if not follows:
            return shorter()
        whole = len(follows) + len(set(follows))
        return np.log2(whole / follows.count(byte)) if byte in follows else np.log2(whole / len(set(follows))) + shorter()

    for text in (b"the hat", b"zq\xff", b"a", b"drei katzen"):
        padded = [0, 0, 0, *(b + 1 for b in text)]
        want = [sum(bits(t, tuple(padded[i : i + 3]), padded[i + 3]) for i in range(len(text))) for t in texts.values()]
        assert np.allclose(model.code_lengths(np.frombuffer(text, np.uint8), np.array([0, len(text)]))[0], want, atol=1e-3)


def test_the_model_of_many_languages_stays_small():
    """Made-up counts: 50 languages of 20,000 sequences each, over 200 byte values."""
    rng = np.random.default_rng(0)
    gram = (rng.integers(1, 201, (4, 1_000_000)) * 257 ** np.arange(4)[:, None]).sum(0)
    model = language._build(np.repeat([f"l{i:02}" for i in range(50)], 20_000), gram, np.ones(len(gram)))
    assert sum(a.nbytes for a in (*model.bits, *model.escape, model.seen, model.first, model.context)) < 1e9
