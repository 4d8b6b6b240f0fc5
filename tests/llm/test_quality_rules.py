"""Text measures against plain Python, and the cascade's verdicts."""

import re

from odd_rows import PROSE, documents, odd_documents
from pyspark.sql import functions as F

from agora.llm.quality_rules import default_rules, judge, rank_rules


def by_hand(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    count = {}
    for w in windows:
        count[w] = count.get(w, 0) + 1
    repeated = {i + k for i, w in enumerate(windows) if count[w] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    symbols = sum(c in "#*$%&|<>" for c in text)
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated)


def test_measures_equal_plain_python(spark, medium):
    columns = ["doc_id", "text"]
    docs = spark.read.parquet(f"{medium}/documents.parquet").select(columns).unionByName(odd_documents(spark).select(columns))
    edge = documents(spark, ["a b c a b c", "a a a a", "a a a", "x\nx\n\n \n x\nx", "a b a b a", "\n", "q w e r t"]).select(columns)
    docs = docs.unionByName(edge)
    got = judge(docs).collect()
    assert sorted((r[0] or -1, *r[1:6]) for r in got) == sorted((i or -1, *by_hand(t)) for i, t in docs.collect())
    for r in got:
        assert r["base_failed"] == (r["n_words"] < 50 or 100 * r["n_repeat_words"] > 50 * r["n_words"])
        assert not (r["base_failed"] and r["kept"])


def test_rules_reject_junk_and_keep_prose(spark):
    prose = " ".join(PROSE)
    texts = [prose, prose.upper(), prose.replace(" ", "*** "), prose.replace(" ", " | "), prose.replace(" ", "!! ")]
    got = {r["doc_id"]: r["kept"] for r in judge(documents(spark, texts)).collect()}
    assert got == {0: True, 1: False, 2: False, 3: False, 4: False}
    assert judge(documents(spark, texts).limit(0)).count() == 0


def test_every_rule_is_ranked(spark):
    rules = default_rules()
    assert sorted(rank_rules(documents(spark, PROSE), rules)) == sorted(rules)


def test_cheap_rules_come_first_when_they_reject_alike(spark):
    text = F.col("text")
    slow = F.length(F.regexp_replace(F.repeat(text, 50), r"(\w+) (\w+)", "$2 $1")) > 0
    order = rank_rules(documents(spark, PROSE * 50), {"slow": slow, "fast": F.length(text) > 0})
    assert order == ["fast", "slow"]
