"""Exact token counts without keeping token ids.

A tokenizer cuts a text into pre-tokens and each pre-token into pieces. Each
task cuts a distinct word once, counts the pieces of a distinct pre-token
once, joins those counts to the word frequencies of each text, and sums.
Nothing is shuffled: the word frequencies of a whole corpus take more room
than its text.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from agora.llm.text import blocks

# Distinct words whose counts a task remembers, and their bytes, as a word may
# be a whole passage where blanks are rare; beyond either, it starts anew.
KNOWN_WORDS, KNOWN_BYTES = 400_000, 32_000_000


class _PieceCounts(dict[str, int]):
    """Pieces of each pre-token, counted when first asked for."""

    def __init__(self, tokenizer: Tokenizer):
        super().__init__()
        self._normalize = tokenizer.normalizer.normalize_str
        self._cut = tokenizer.pre_tokenizer.pre_tokenize_str
        self._split = tokenizer.model.tokenize

    def __missing__(self, pre_token: str) -> int:
        self[pre_token] = n = len(self._split(pre_token))
        return n

    def of_word(self, word: str) -> int:
        return sum(self[p] for p, _ in self._cut(self._normalize(word)))


def count_tokens(docs: DataFrame, tokenizer_file: str, limit: int = 2048) -> DataFrame:
    """(doc_id, n_bytes, n_tokens, over_limit) for every row of `docs`.

    `tokenizer_file` is a `tokenizers` JSON file, read here and sent to the
    tasks (a few MB). It must have a normalizer and a pre-tokenizer, and drop
    white space, so that no token reaches from one word into the next.
    Special strings inside a text count as the library counts them by
    default; none are added. A null or empty text has 0 bytes and 0 tokens.
    Repeated rows each give a row; other columns of `docs` are ignored.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = f.read()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = Tokenizer.from_str(definition)
        special = [t.content.encode() for t in tokenizer.get_added_tokens_decoder().values()]
        pieces = _PieceCounts(tokenizer)
        known: dict[bytes, int] = {}
        held = 0
        for batch in batches:
            tokens = np.zeros(len(batch), np.int64)
            sizes = np.zeros(len(batch), np.int64)
            for first, end, data, offsets in blocks(batch.column(1)):
                raw = data.tobytes()
                if len(known) > KNOWN_WORDS or held > KNOWN_BYTES:
                    known.clear()
                    pieces.clear()
                    held = 0
                texts = [Counter(raw[a:b].split()) for a, b in zip(offsets[:-1], offsets[1:])]
                has_special = any(s in raw for s in special)
                for word in set().union(*texts) - known.keys():
                    held += len(word)
                    if has_special and any(s in word for s in special):
                        known[word] = len(tokenizer.encode(word.decode(), add_special_tokens=False))
                    else:
                        known[word] = pieces.of_word(word.decode())
                tokens[first:end] = [sum(known[w] * n for w, n in text.items()) for text in texts]
                sizes[first:end] = np.diff(offsets)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes), pa.array(tokens)], ["doc_id", "n_bytes", "n_tokens"]
            )

    counted = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        count, "doc_id long, n_bytes long, n_tokens long"
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
