"""Personal data against the patterns as they stand, and planted spans.

All addresses, keys and numbers here are made up.
"""

import hashlib
import random
import re
import string

import numpy as np
from odd_rows import PROSE, documents, odd_documents

from agora.llm.personal_data import _chains, _passes_luhn, find_personal_data, learn, mask_personal_data, pattern_spans, viterbi


def plainly(text):
    found = [(*m.span(), "email") for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text):
        if all(int(p) <= 255 for p in m[0].split(".")):
            found.append((*m.span(), "ip"))
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        digits = re.sub("[^0-9]", "", m[0])
        if 12 <= len(digits) <= 19 and _passes_luhn(digits):
            found.append((*m.span(), "card"))
    for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text):
        if 9 <= len(re.sub("[^0-9]", "", m[0])) <= 15:
            found.append((*m.span(), "phone"))
    return sorted(found, key=lambda s: (s[0], ["email", "ip", "card", "phone"].index(s[2])))


def test_patterns_on_random_text():
    rng = random.Random(3)
    for _ in range(20_000):
        text = "".join(rng.choice("ab@@..12+-( )%_é0") for _ in range(rng.randint(0, 30)))
        assert pattern_spans(text) == plainly(text)
    assert _passes_luhn("4111111111111111") and not _passes_luhn("4111111111111112")


def test_test_table(spark, medium):
    docs = spark.read.parquet(f"{medium}/documents.parquet")
    texts = {r["doc_id"]: r["text"] or "" for r in docs.collect()}
    for r in find_personal_data(docs, learn()).collect():
        base = plainly(texts[r["doc_id"]])
        written = [f"{k}:{a}:{b}" for a, b, k in base]
        assert r["base_sha256"] == hashlib.sha256(",".join(written).encode()).hexdigest()
        assert set(written) <= set(r["spans"].split(",")) | ({""} if not written else set())
        assert [r["n_email"], r["n_ip"], r["n_card"], r["n_phone"]] == [sum(s[2] == k for s in base) for k in ("email", "ip", "card", "phone")]


def test_model_finds_keys_it_never_saw_and_leaves_numbers():
    rng, model = random.Random(11), learn()
    hits = 0
    for _ in range(200):
        key = "".join(rng.choice("0123456789abcdef") for _ in range(40))
        text = f'was set token = "{key}" in 2019'
        hits += model.spans([text])[0] == [(text.index(key), text.index(key) + 40, "secret")]
    assert hits >= 195
    plain = ["version 3 of 12 files", "in 1997 there were 1,250 ships", "see page 77.", "CC BY 4.0"]
    assert model.spans(plain) == [[], [], [], []]


def test_odd_rows_and_masking(spark):
    model, docs = learn(), odd_documents(spark)
    assert find_personal_data(docs, model).count() == docs.count()
    assert find_personal_data(docs.limit(0), model).count() == 0
    masked = mask_personal_data(documents(spark, ["write to a.b@c.example.org now", None, "call +1 (555) 555-0100."]), model)
    assert masked.columns == docs.columns
    assert [r["text"] for r in masked.orderBy("doc_id").collect()] == ["write to <email> now", None, "call <phone>."]


def test_keys_of_letters_alone():
    rng, model = random.Random(7), learn()
    hits = 0
    for _ in range(200):
        key = "".join(rng.choice(string.ascii_letters) for _ in range(20))
        text = f"and the password: {key} was sent"
        hits += model.spans([text])[0] == [(text.index(key), text.index(key) + 20, "secret")]
    assert hits >= 195
    assert model.spans(PROSE + ["the password is wrong", "a key element of the secret garden"]) == [[]] * 6


def test_chains_cut_at_sure_words_have_the_best_labels():
    rng, model = random.Random(9), learn()
    pool = ["the", "password:", "QwZxRtKpLmVb", "(060)", "555-0222", "call", "1998", "key", "hVnQzKtXwLpRbMcJ", "21", "YouTube"]
    for _ in range(300):
        texts = [" ".join(rng.choice(pool) for _ in range(rng.randint(1, 12))) for _ in range(3)]
        words, number, before, starts = _chains(texts)
        own, after = np.split(model._weights(words), 2, 1)
        scores = own[number] + after[before]
        assert (model._labels(scores, starts) == viterbi(scores, starts[:-1], model.step)).all()


def test_code_and_ids_are_no_secrets():
    """Names, hashes and keys are made up for this test."""
    model = learn()
    for text in (
        "see getAbsoluteFilePathFromResource for it",
        "the AbstractSingletonProxyFactoryBean class",
        "reverted in commit 5d41402abc4b2a76b9719d911017c5925d414020 today",
        "session 6fa459ea-ee8a-3ca4-894e-db77e160355e ended",
    ):
        assert model.spans([text]) == [[]], text
    for key in ("gTqXvBnKzLwPrMhYcJdF", "5d41402abc4b2a76b9719d911017c592", "aZ3kQ9xW7pL2mN8vB4tR"):
        for text in (f"password: {key} and", f'token = "{key}"', f"a line that ends with {key}"):
            start = text.index(key)
            assert model.spans([text]) == [[(start, start + len(key), "secret")]], text
