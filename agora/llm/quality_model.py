"""A text-quality classifier learned from good texts and unlabelled ones.

Negative examples are never used as such. A linear model over the shape of a
text (which kinds of character follow each other, and how much repeats) is
fitted by minimising the non-negative unbiased risk: the loss on trusted good
texts, weighted by the share of good texts in the corpus, plus the loss of
calling unlabelled texts bad, less the part of it that the good texts among
them explain. That difference cannot be negative, so where it would be, the
step undoes the overfitting that caused it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from agora.llm.text import blocks, find_words, hash_runs

# Kinds of character: letters by case, digits, blanks, line ends, bytes of
# non-ASCII characters, and the more frequent marks each on its own.
_KINDS = 16
_KIND = np.full(256, 15, np.int64)
_KIND[97:123], _KIND[65:91], _KIND[48:58], _KIND[128:] = 0, 1, 2, 3
_KIND[[32, 9]], _KIND[[10, 13]] = 4, 5
for _i, _marks in enumerate((b".", b",;:", b"!?", b"|", b"#*$%&", b"<>{}[]", b"\"'`", b"-_/\\", b"()"), 6):
    _KIND[list(_marks)] = _i

WIDTH = _KINDS * _KINDS + 4


def describe(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """WIDTH numbers for each text, none of them growing with its length."""
    n, length = len(offsets) - 1, np.diff(offsets)
    owner = np.repeat(np.arange(n), length)
    kind = _KIND[data]
    pair = owner[1:] * _KINDS**2 + kind[:-1] * _KINDS + kind[1:]
    pair = pair[owner[1:] == owner[:-1]]
    out = np.zeros((n, WIDTH))
    out[:, : _KINDS**2] = np.sqrt(np.bincount(pair, minlength=n * _KINDS**2).reshape(n, -1) / np.maximum(length, 1)[:, None])

    begin, end, words = find_words(data, offsets)
    text_of = np.repeat(np.arange(n), np.diff(words))
    value = hash_runs(data, begin, end)
    count = np.maximum(np.diff(words), 1)
    for column, gap in ((-4, 1), (-3, 2)):
        same = (value[gap:] == value[:-gap]) & (text_of[gap:] == text_of[:-gap])
        out[:, column] = np.bincount(text_of[gap:][same], minlength=n) / count
    out[:, -2] = np.minimum(np.bincount(text_of, end - begin, n) / count, 30) / 10
    out[:, -1] = _repeated_lines(data, offsets)
    return out


def _repeated_lines(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The share of each text's lines that equal another line of it."""
    n = len(offsets) - 1
    cut = np.flatnonzero(data == 10)
    begin = np.unique(np.concatenate([offsets[:-1], cut + 1]))
    begin = begin[begin < len(data)]
    if not len(begin):
        return np.zeros(n)
    end = np.append(begin[1:], len(data))
    text_of = np.searchsorted(offsets, begin, "right") - 1
    filled = end - begin > 1
    begin, end, text_of = begin[filled], end[filled], text_of[filled]
    value = hash_runs(data, begin, np.where(data[end - 1] == 10, end - 1, end))
    order = np.lexsort((value, text_of))
    again = (value[order][1:] == value[order][:-1]) & (text_of[order][1:] == text_of[order][:-1])
    return np.bincount(text_of[order][1:][again], minlength=n) / np.maximum(np.bincount(text_of, minlength=n), 1)


@dataclass(frozen=True)
class QualityModel:
    centre: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    bias: float

    def scores(self, described: np.ndarray) -> np.ndarray:
        """How likely each text is good, from 0 to 1."""
        z = np.clip((described - self.centre) / self.spread, -8, 8) @ self.weights + self.bias
        return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def fit(good: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = 400, rate: float = 0.02) -> QualityModel:
    """Minimise the non-negative unbiased risk with a sigmoid loss.

    `prior` is the share of good texts among the unlabelled.
    """
    centre, spread = unlabelled.mean(0), unlabelled.std(0) + 1e-2
    p, u = (np.clip((x - centre) / spread, -8, 8) for x in (good, unlabelled))
    w = np.zeros(p.shape[1] + 1)  # the last weight is the bias
    p, u = (np.hstack([x, np.ones((len(x), 1))]) for x in (p, u))
    first, second = np.zeros_like(w), np.zeros_like(w)
    for step in range(1, steps + 1):
        yes_p, yes_u = (1 / (1 + np.exp(-np.clip(x @ w, -30, 30))) for x in (p, u))
        # The loss of calling a text bad is its score; of calling it good, one less the score.
        slope_p, slope_u = (x.T @ (y * (1 - y)) / len(x) for x, y in ((p, yes_p), (u, yes_u)))
        bad_part = yes_u.mean() - prior * yes_p.mean()
        slope = slope_u - 2 * prior * slope_p if bad_part >= 0 else prior * slope_p - slope_u
        slope = slope + 1e-4 * w
        first = 0.9 * first + 0.1 * slope
        second = 0.999 * second + 0.001 * slope**2
        w = w - rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    return QualityModel(centre, spread, w[:-1], float(w[-1]))


def learn(docs: DataFrame, labels: DataFrame, usable: Column, max_texts: int = 6000) -> QualityModel:
    """Learn from `docs` and the ids that `labels` marks with quality 1.

    Only rows for which `usable` holds count, in both tables. About
    `max_texts` good texts and as many unlabelled ones are described and
    brought to the driver, picked by a hash of their id. The share of good
    texts is estimated from the usable labels. An id labelled both ways is
    not trusted. If no trusted text is found, the model gives every text 0.5.
    """
    knows_nothing = QualityModel(np.zeros(WIDTH), np.ones(WIDTH), np.zeros(WIDTH), 0.0)
    marks = (
        labels.where(usable & F.col("quality").isNotNull() & F.col("doc_id").isNotNull())
        .groupBy("doc_id")
        .agg(F.min("quality").alias("quality"))
    )
    good, total = marks.agg(F.count_if(F.col("quality") == 1), F.count("*")).first()
    if not good:
        return knows_nothing
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / F.lit(float(1 << 30))
    texts = docs.where(usable & F.col("text").isNotNull())
    trusted = marks.where((F.col("quality") == 1) & (draw < max_texts / good)).select("doc_id")
    some = texts.select("doc_id").where(draw < max_texts / max(texts.select("doc_id").count(), 1))
    picked = trusted.withColumn("good", F.lit(True)).unionByName(some.distinct().withColumn("good", F.lit(False)))
    # About 2 * max_texts ids, so the broadcast is bounded.
    rows = texts.select("doc_id", "text").join(F.broadcast(picked), "doc_id").select("good", "text")

    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [describe(data, offsets) for _, _, data, offsets in blocks(batch.column(1))]
            if found:
                values = np.concatenate(found).astype(np.float32)
                flat = pa.array([v.tobytes() for v in values], pa.binary())
                yield pa.RecordBatch.from_arrays([batch.column(0), flat], ["good", "shape"])

    found = rows.mapInArrow(described, "good boolean, shape binary").toPandas()
    shape = np.frombuffer(b"".join(found["shape"]), np.float32).reshape(-1, WIDTH).astype(float)
    is_good = found["good"].to_numpy(bool)
    if is_good.all() or not is_good.any():
        return knows_nothing
    return fit(shape[is_good], shape[~is_good], good / total)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """(doc_id, score) for every row of `docs`, from its whole text.

    A null text scores as an empty one. Repeated rows each give a row; other
    columns of `docs` are ignored.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [model.scores(describe(data, offsets)) for _, _, data, offsets in blocks(batch.column(1))]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.concatenate([np.zeros(0), *found]))], ["doc_id", "score"]
            )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(score, "doc_id long, score double")
