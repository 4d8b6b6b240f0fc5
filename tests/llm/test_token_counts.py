"""Token counts against the tokenizer run over whole texts."""

import os

from odd_rows import odd_documents
from tokenizers import Tokenizer

from agora.llm.token_counts import count_tokens

FILE = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")


def test_equals_whole_text_encoding(spark, medium):
    tokenizer = Tokenizer.from_file(FILE)
    columns = ["doc_id", "text"]
    docs = spark.read.parquet(f"{medium}/documents.parquet").select(columns).unionByName(odd_documents(spark).select(columns))
    want = [
        (i or -1, len((t or "").encode()), n := len(tokenizer.encode(t or "", add_special_tokens=False)), n > 2048)
        for i, t in docs.collect()
    ]
    got = [(r[0] or -1, *r[1:]) for r in count_tokens(docs, FILE).collect()]
    assert sorted(got) == sorted(want)
    assert count_tokens(docs.limit(0), FILE).count() == 0
