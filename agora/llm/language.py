"""Language identification by prediction by partial matching.

For every language a tree of byte contexts, up to three bytes long, predicts
the next byte. A byte that a context has not seen costs an escape to the next
shorter context (escape method C), down to a uniform choice of 256. The
statistics are frozen after learning, so the cost of a byte depends only on
the four bytes ending in it. That makes a text's exact code length in each
language a sum of lookups. Only byte sequences that occurred are stored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from agora.llm.text import blocks

ORDER = 3
UNKNOWN = "und"


@dataclass
class LanguageModel:
    """`symbol` maps a byte to its number: 0 stands before a text, the last
    number for all bytes never seen. `context` maps three symbols to the
    longest known context, and `shorter` a context to the next shorter one.

    `seen` has a bit for each context and next symbol, and `first` the number
    of bits set before each of its words, so a sequence that occurred finds
    its place in `bits`. Another costs its context's `escape`, and then what
    it costs after the shorter context. Both have one array per language.
    """

    languages: list[str]
    symbol: np.ndarray
    context: np.ndarray
    shorter: np.ndarray
    seen: np.ndarray
    first: np.ndarray
    bits: list[np.ndarray]
    escape: list[np.ndarray]

    def places(self, context: np.ndarray, symbol: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where each symbol stands in `bits`, and whether it occurred after the context."""
        word = context * self.seen.shape[1] + (symbol >> 6)
        bits = self.seen.ravel()[word]
        bit = np.uint64(1) << (symbol & 63).astype(np.uint64)
        return self.first.ravel()[word] + np.bitwise_count(bits & (bit - np.uint64(1))), (bits & bit) > 0

    def code_lengths(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Bits that each text (rows) takes in each language (columns)."""
        starts = offsets[:-1] + ORDER * np.arange(len(offsets) - 1)
        s = _padded(self.symbol[data], offsets)
        n = int(self.symbol.max()) + 1
        context, s = self.context[(s[:-3] * n + s[1:-2]) * n + s[2:-1]], s[3:]
        place, found = self.places(context, s)
        place[s == 0] = 0  # what stands before a text costs nothing
        at = np.flatnonzero(~found & (s > 0))
        escapes = []
        while len(at):
            escapes.append((at, context[at]))
            context[at] = self.shorter[context[at]]
            place[at], found = self.places(context[at], s[at])
            at = at[~found]
        out = np.empty((len(starts), len(self.languages)))
        for k, (bits, escape) in enumerate(zip(self.bits, self.escape)):
            cost = bits[place]
            for at, left in escapes:
                cost[at] += escape[left]
            out[:, k] = np.add.reduceat(cost, starts, dtype=np.float64)
        return out


def _padded(symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The symbols with three zeros before each text and after the last."""
    out = np.zeros(len(symbols) + ORDER * len(offsets), np.int32)
    out[np.arange(len(symbols)) + np.repeat(ORDER * np.arange(1, len(offsets)), np.diff(offsets))] = symbols
    return out


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(lang, gram, n): how often four symbols follow each other, byte + 1 each."""
    for batch in batches:
        langs = np.array(batch.column(0).to_pylist(), object)
        for first, end, data, offsets in blocks(batch.column(1)):
            s = _padded(data.astype(np.int32) + 1, offsets).astype(np.int64)
            grams = ((s[:-3] * 257 + s[1:-2]) * 257 + s[2:-1]) * 257 + s[3:]
            owner = np.repeat(langs[first:end], np.diff(offsets) + ORDER)
            real = s[3:] > 0
            for lang in set(langs[first:end]):
                gram, n = np.unique(grams[real & (owner == lang)], return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(gram), pa.string()), pa.array(gram), pa.array(n)], ["lang", "gram", "n"]
                )


def learn(docs: DataFrame, usable: Column, docs_per_language: int = 800) -> LanguageModel:
    """Learn from the rows of `docs` for which `usable` holds.

    Rows without text or `lang` teach nothing. Of each language about
    `docs_per_language` whole texts are used, picked by a hash of their id;
    that bounds the statistics brought to the driver. Without any labelled
    text the model knows no language.
    """
    none = np.empty(0, np.int64)
    knows_nothing = LanguageModel([], none, none, none, none, none, [], [])
    known = docs.where(usable & F.col("lang").isNotNull() & F.col("text").isNotNull())
    sizes = known.groupBy("lang").count().collect()  # one row per language
    if not sizes:
        return knows_nothing
    keep = F.lit(False)
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / F.lit(float(1 << 30))
    for row in sizes:
        keep = keep | ((F.col("lang") == row["lang"]) & (draw < docs_per_language / row["count"]))
    counted = (
        known.where(keep)
        .select("lang", "text")
        .mapInArrow(_count_grams, "lang string, gram long, n long")
        .groupBy("lang", "gram")
        .agg(F.sum("n").alias("n"))
        .toPandas()
    )
    if counted.empty:
        return knows_nothing
    return _build(counted["lang"].to_numpy(), counted["gram"].to_numpy(), counted["n"].to_numpy())


def _build(lang: np.ndarray, gram: np.ndarray, count: np.ndarray) -> LanguageModel:
    languages, lang = np.unique(lang.astype(str), return_inverse=True)
    parts = [gram // 257**k % 257 for k in (3, 2, 1, 0)]
    known = np.unique(np.concatenate(parts + [np.array([0])]))
    n, size = len(known) + 1, len(languages)
    symbol = np.full(256, n - 1, np.int32)
    symbol[known[1:] - 1] = np.arange(1, len(known))
    c3, c2, c1, s = (np.searchsorted(known, p) for p in parts)

    # Context 0 is the uniform choice of a byte, under no context at all.
    words = -(-n // 64)
    every = np.zeros((1, words), np.uint64)
    np.bitwise_or.at(every, (0, np.arange(n) >> 6), np.uint64(1) << (np.arange(n) & 63).astype(np.uint64))
    uniform = np.full((n, size), 8.0, np.float32)
    uniform[0] = 0.0
    model = LanguageModel(
        languages.tolist(), symbol, np.zeros(1, np.int32), np.zeros(1, np.int32), every, np.arange(words)[None] * 64,
        [uniform], [np.zeros((1, size), np.float32)],
    )
    for order, key in enumerate((c1 * 0, c1, c2 * n + c1, (c3 * n + c2) * n + c1)):
        pairs, at = np.unique(key * n + s, return_inverse=True)
        keys, start = np.unique(pairs // n, return_index=True)
        owner, after = np.repeat(np.arange(len(keys)), np.diff(np.append(start, len(pairs)))), pairs % n
        found = np.bincount(at * size + lang, count, len(pairs) * size).astype(np.float32).reshape(-1, size)
        total, kinds = np.add.reduceat(found, start), np.add.reduceat(found > 0, start, dtype=np.float32)
        # What follows a context has also followed its shorter one, so it has a place there.
        shorter = model.context[keys % len(model.context)]
        place, _ = model.places(shorter[owner], after)
        below = np.concatenate(model.bits)[place]
        with np.errstate(divide="ignore", invalid="ignore"):
            whole = np.log2(total + kinds)
            escape = np.where(total > 0, whole - np.log2(kinds), 0)
            bits = np.where(found > 0, whole[owner] - np.log2(found), below + escape[owner])
        seen = np.zeros((len(keys), words), np.uint64)
        np.bitwise_or.at(seen, (owner, after >> 6), np.uint64(1) << (after & 63).astype(np.uint64))
        set_bits = np.bitwise_count(seen).ravel().astype(np.int64)
        first = sum(map(len, model.bits)) + np.cumsum(set_bits) - set_bits
        context = np.tile(model.context, n) if order else model.context  # until known, a longer context acts as its shorter one
        context[keys] = len(model.seen) + np.arange(len(keys))
        model.context = context
        model.shorter = np.concatenate([model.shorter, shorter])
        model.seen = np.concatenate([model.seen, seen])
        model.first = np.concatenate([model.first, first.reshape(-1, words)])
        model.bits.append(bits)
        model.escape.append(escape.astype(np.float32))
    model.bits, model.escape = ([np.ascontiguousarray(c) for c in np.concatenate(p).T] for p in (model.bits, model.escape))
    return model


def language_column(docs: DataFrame, model: LanguageModel) -> Column:
    """(lang_pred, score) of the column `text` of `docs`, as one struct column.

    `score` is the language's share of the probability that all languages
    give the text. A text that is null, empty or without a letter is `und`
    with score 0, as is every text if the model knows no language. Ties go to
    the first language in alphabetical order.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # bounded by docs_per_language and the languages

    @F.arrow_udf("lang_pred string, score double")
    def score(texts: pa.Array) -> pa.Array:
        model = shared.value
        names = np.array([*model.languages, UNKNOWN], object)
        best, share = np.zeros(len(texts), np.int64), np.zeros(len(texts))
        for first, end, data, offsets in blocks(texts) if model.languages else ():
            bits = model.code_lengths(data, offsets)
            best[first:end] = bits.argmin(1)
            share[first:end] = 1 / np.exp2(bits.min(1, keepdims=True) - bits).sum(1)
        letters = pc.fill_null(pc.match_substring_regex(texts, r"\p{L}"), False).to_numpy(False)
        best[~letters], share[~letters] = len(model.languages), 0.0
        return pa.StructArray.from_arrays([pa.array(names[best], pa.string()), pa.array(share)], ["lang_pred", "score"])

    # Called so, Spark scores a text once even where a filter uses the result too.
    return score.asNondeterministic()(docs["text"])


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """(doc_id, lang_pred, score) for every row of `docs`, from its whole text.

    See `language_column`. Repeated rows each give a row; other columns of
    `docs` are ignored.
    """
    return docs.select("doc_id", language_column(docs, model).alias("found")).select("doc_id", "found.lang_pred", "found.score")


def keep_known_languages(docs: DataFrame, model: LanguageModel, least_score: float = 0.5) -> DataFrame:
    """The rows of `docs` whose language is clear, with `lang` set to it.

    Rows without a letter go, and rows that no language explains better than
    all others together. Columns stay as they are.
    """
    found = docs.select("*", language_column(docs, model).alias("__found"))
    kept = found.where(F.col("__found.score") >= least_score)
    return kept.select(*[F.col("__found.lang_pred").alias(c) if c == "lang" else F.col(c) for c in docs.columns])
