"""What each stage of the corpus pipeline keeps, changes and drops."""

import random

from pyspark.sql import functions as F

import corpus_pipeline
from agora.session import cut_lineage
from odd_rows import odd_documents

LETTERS = {"en": "etaoinshrdlu", "de": "enisratdhul\u00e4\u00f6\u00fc"}
KEY = "a4c123b1612dd272d1371c17149d4395"  # made up for this test
CODE = "getAbsoluteFilePathFromResource"


def made_up_text(lang, seed):
    draw = random.Random(f"{lang} {seed}")
    return " ".join("".join(draw.choices(LETTERS[lang], k=draw.randint(2, 9))) for _ in range(60))


def test_stages(spark, scratch):
    texts = [(i, made_up_text(lang, i), lang) for i, lang in enumerate(["en", "de"] * 60)]
    near = [(200 + i, f"{texts[0][1]} edited{i}", "en") for i in range(5)]
    special = [
        (300, "12345 67890 " * 10, "en"),
        (301, f"{made_up_text('en', 301)} password: {KEY} {made_up_text('en', 302)}", "en"),
        (302, f"{made_up_text('en', 303)} {CODE} {made_up_text('en', 304)}", "en"),
    ]
    rows = [(i, t, lang, f"s{i % 3}", len(t)) for i, t, lang in texts + near + special]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{scratch}/documents.parquet")

    after = {}
    for name, stage in corpus_pipeline.STAGES:
        docs = cut_lineage(stage(spark, docs, scratch))
        after[name] = docs
    ids = {name: {r["doc_id"] for r in df.select("doc_id").collect()} for name, df in after.items()}
    every = {r[0] for r in rows}
    assert ids["language"] == every - {300}
    assert ids["near duplicates"] == ids["personal data"] == every - {300, *range(200, 205)}

    masked = {r["doc_id"]: r["text"] for r in after["personal data"].collect()}
    assert KEY not in masked[301] and CODE in masked[302]
    assert all(masked[i] == t for i, t, _ in texts)

    words = F.sum(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+"))).alias("n")
    before, mixed = (after[s].agg(words).first()["n"] for s in ("personal data", "source mix"))
    assert 1.2 * before < mixed < 1.8 * before
    placed = after["packing"].groupBy("doc_id").agg(F.sum("length").alias("n")).collect()
    taken = after["source mix"].groupBy("doc_id").agg(words).collect()
    assert {tuple(r) for r in placed} == {tuple(r) for r in taken}


def test_run_accepts_odd_and_missing_rows(spark, scratch):
    for name, docs in (("odd", odd_documents(spark)), ("none", odd_documents(spark).limit(0))):
        docs.write.parquet(f"{scratch}/{name}/documents.parquet")
        packed = corpus_pipeline.run(spark, f"{scratch}/{name}")
        assert (packed.count() > 0) == (name == "odd")
