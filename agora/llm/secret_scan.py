"""Finding passwords and keys in texts: fixed patterns and the cost of guessing.

Keys in an assignment and keys of a known form have patterns. Any other value
that follows a word such as "password" or "bearer" is weighed by how many
guesses it would take: the cheapest way to put it together from frequent
words, dates, repeats, keyboard walks and single characters. Ordinary words
cost little there; what costs much is a secret.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from math import log2

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agora.llm.word_counts import count_words, lower
from agora.session import cut_lineage

PATTERN_KINDS = ["assign", "access", "hex"]
GUESSED = "guessed"

# The patterns for values and contexts are applied to text with A-Z in lower case.
_ASSIGN = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([a-z0-9+/_.=-]+)""")
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{24,}")
_CONTEXT = re.compile(
    r"""(?:password|passwd|passphrase|passcode|pwd|secret|token|key|credentials?|bearer|login)\b"""
    r"""["'`*]*\s*(?:(?:is|was)\b)?[\s:=|"'`*]*([^\s"'`<>|]+)"""
)
_CONTEXT_HINTS = ("pass", "pwd", "secret", "token", "key", "credential", "bearer", "login")

# Bits of guessing from which a value counts as a secret: 12 random letters are below, 13 above.
LEAST_BITS = 60
# The dictionary of guesses has the words that are at least one in so many of a
# corpus, so it never has more. Rarer words are guessed letter by letter.
ONE_WORD_IN, LONGEST_WORD = 200_000, 40

_DATE = re.compile(r"(?:19|20)\d\d(?:([-/.]?)(?:0[1-9]|1[0-2])\1(?:0[1-9]|[12]\d|3[01]))?|(?:0[1-9]|[12]\d|3[01])([-/.]?)(?:0[1-9]|1[0-2])\2(?:19|20)\d\d")
_YEARS, _DAYS = 200, 366
_KEY_ROWS = ["1234567890", "qwertyuiop", "asdfghjkl", "zxcvbnm"]
_KEYS = {key: (column + row / 3, row) for row, keys in enumerate(_KEY_ROWS) for column, key in enumerate(keys)}
# What it costs to say which kind of part comes next.
_PART = 2.0

Span = tuple[int, int, str]


def pattern_spans(text: str) -> list[Span]:
    """(start, end, kind) of everything with a fixed pattern, in order."""
    folded = lower(text)
    found = []
    if any(word in folded for word in ("passw", "secret", "token", "key")):
        found += [(*m.span(), "assign") for m in _ASSIGN.finditer(folded) if len(m[1]) >= 6]
    if "AKIA" in text:
        found += [(*m.span(), "access") for m in _ACCESS.finditer(text) if len(m[0]) >= 20]
    found += [(*m.span(), "hex") for m in _HEX.finditer(text)]
    return sorted(found, key=lambda s: (s[0], PATTERN_KINDS.index(s[2])))


def _single(char: str) -> float:
    """Bits of one character guessed alone."""
    return log2(10 if char.isdigit() else 26 if char.isalpha() else 33)


def _steps(a: str, b: str) -> bool:
    """Whether b is next to a on the keyboard, or in the alphabet or the digits."""
    if a in _KEYS and b in _KEYS:
        (x, row), (y, other) = _KEYS[a], _KEYS[b]
        if a != b and abs(row - other) <= 1 and abs(x - y) <= 1:
            return True
    return a.isalnum() and b.isalnum() and abs(ord(a) - ord(b)) == 1


def _runs(value: str, period: int) -> Iterator[tuple[int, int]]:
    """Maximal spans in which each character equals the one `period` before it."""
    start = 0
    for at in range(period, len(value) + 1):
        if at == len(value) or value[at] != value[at - period]:
            if at - start >= max(3, 2 * period):
                yield start, at
            start = at - period + 1


def guess_bits(value: str, ranks: dict[str, int]) -> float:
    """The logarithm of the guesses that `value` takes, by its cheapest division into parts.

    `ranks` numbers known words from 1, the most frequent first.
    """
    folded = lower(value)
    costs = [_single(c) + (c != f) for c, f in zip(value, folded)]
    parts: dict[int, list[tuple[int, float]]] = {}  # by end: start and bits
    for m in _DATE.finditer(value):
        days = 1 if len(m[0]) == 4 else _DAYS
        parts.setdefault(m.end(), []).append((m.start(), log2(_YEARS * days)))
    for period in range(1, 9):
        for start, end in _runs(folded, period):
            bits = sum(costs[start : start + period]) + log2(end - start)
            parts.setdefault(end, []).append((start, bits))
    start = 0
    for at in range(1, len(folded) + 1):
        if at == len(folded) or not _steps(folded[at - 1], folded[at]):
            if at - start >= 4:
                # A walk is a first key, a length and a turn or two for every few keys.
                parts.setdefault(at, []).append((start, log2(36) + log2(at - start) + (at - start) / 2))
            start = at
    best = [0.0]
    for end in range(1, len(value) + 1):
        least = best[end - 1] + costs[end - 1]
        for start in range(max(0, end - LONGEST_WORD), end - 2):
            rank = ranks.get(folded[start:end])
            if rank:
                capitals = sum(a != b for a, b in zip(value[start:end], folded[start:end]))
                case = 0 if not capitals else 1 if capitals == end - start or value[start] != folded[start] and capitals == 1 else capitals + 1
                least = min(least, best[start] + _PART + log2(rank + 1) + case)
        for start, bits in parts.get(end, ()):
            least = min(least, best[start] + _PART + bits)
        best.append(least)
    return best[-1]


def guessed_spans(text: str, ranks: dict[str, int], taken: list[Span]) -> list[Span]:
    """Values in the context of credentials that are hard to guess, but for those in `taken`."""
    folded = lower(text)
    if not any(hint in folded for hint in _CONTEXT_HINTS):
        return []
    found, at = [], 0
    while m := _CONTEXT.search(folded, at):
        # The value may itself announce the next one, as in "secret key abc".
        at = m.start(1)
        start, end = m.span(1)
        while end > start and not (folded[end - 1].isalnum() or folded[end - 1] in "=+/$#@!"):
            end -= 1
        value = text[start:end]
        if "://" in value or any(start < b and a < end for a, b, _ in taken):
            continue
        if guess_bits(value, ranks) >= LEAST_BITS:
            found.append((start, end, GUESSED))
            at = end
    return found


def learn_words(docs: DataFrame) -> dict[str, int]:
    """The frequent words of all texts, numbered from 1, the most frequent first.

    There are at most ONE_WORD_IN of them, a few MB, whatever the corpus.
    """
    words = cut_lineage(count_words(docs).where(F.length("word").between(3, LONGEST_WORD)))
    total = words.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    frequent = words.where(F.col("n") >= total / ONE_WORD_IN).collect()
    return {row.word: rank for rank, row in enumerate(sorted(frequent, key=lambda r: (-r.n, r.word)), 1)}


def _written(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for start, end, kind in spans)


def find_secrets(docs: DataFrame, ranks: dict[str, int]) -> DataFrame:
    """Counts and places of secrets in every row of `docs`.

    (doc_id, n_assign, n_access, n_hex, base_sha256, spans). `spans` lists
    kind:start:end in code points, end exclusive, by start; `base_sha256` is
    the SHA-256 of that list for the patterns alone. `ranks` comes from
    `learn_words`. A null text counts as empty. Repeated rows each give a
    row; other columns of `docs` are ignored.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts: list[list[int]] = [[] for _ in PATTERN_KINDS]
            digests, spans = [], []
            for text in batch.column(1):
                text = text.as_py() or ""
                base = pattern_spans(text)
                for kind, column in zip(PATTERN_KINDS, counts):
                    column.append(sum(s[2] == kind for s in base))
                digests.append(hashlib.sha256(_written(base).encode()).hexdigest())
                order = [*PATTERN_KINDS, GUESSED]
                every = sorted(base + guessed_spans(text, ranks, base), key=lambda s: (s[0], order.index(s[2])))
                spans.append(_written(every))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, pa.int64()) for c in counts), pa.array(digests, pa.string()), pa.array(spans, pa.string())],
                ["doc_id", *(f"n_{k}" for k in PATTERN_KINDS), "base_sha256", "spans"],
            )

    columns = "".join(f"n_{k} long, " for k in PATTERN_KINDS)
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        find, f"doc_id long, {columns}base_sha256 string, spans string"
    )
