"""How often every word of a corpus occurs."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Letters of western European languages, once A-Z are lower case.
LETTERS = "[a-zÀ-ÿ]+"

# A task counts this much text before it passes its counts on, so that the
# words it holds take no more room than that text, whatever their length.
TEXT_AT_ONCE = 64_000_000


def lower(text: str) -> str:
    """`text` with A-Z in lower case and all else as it is."""
    return text.encode().lower().decode()


def count_words(docs: DataFrame, pattern: str = LETTERS) -> DataFrame:
    """(word, n): every match of `pattern` in the lower-cased texts of `docs` and its occurrences.

    Tasks count their own texts, so only distinct words are shuffled. A null
    text has no words; repeated rows each count; an empty table gives no rows.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find, counts, size = re.compile(pattern).findall, Counter(), 0
        for batch in batches:
            for text in batch.column(0):
                text = text.as_py() or ""
                counts.update(find(lower(text)))
                size += len(text)
                if size > TEXT_AT_ONCE:
                    yield _table(counts)
                    counts, size = Counter(), 0
        yield _table(counts)

    parts = docs.select(F.col("text").cast("string")).mapInArrow(count, "word string, n long")
    return parts.groupBy("word").agg(F.sum("n").alias("n"))


def _table(counts: Counter) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"]
    )
