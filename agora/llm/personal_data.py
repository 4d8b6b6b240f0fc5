"""Finding personal data in texts: fixed patterns and a trained sequence model.

Addresses, card numbers and international phone numbers have patterns. What
has none, such as access keys and local phone numbers, is found by a
linear-chain conditional random field. It labels every word; a text is one
chain. Its features are a word's shape and length and the last word without a
digit before it. It is trained on the few examples below and finds the best
labels of all texts of a batch together with the Viterbi algorithm.
"""

from __future__ import annotations

import hashlib
import re
import string
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PATTERN_KINDS = ["email", "ip", "card", "phone"]

# Examples to learn from, with {kind|personal data}. All keys and numbers are made up.
EXAMPLES = [
    'token = "{secret|a4c123b1612dd272d1371c17149d439536b3216f}"',
    'token = "{secret|ibxUdl7dXTPyLsxPFkThf4VucSmEHgaK}"',
    'the secret is {secret|a4fd12aabfe228f219e9cb0eb53f16947ccf25ec} and',
    'the secret is {secret|R4I0b3jRtaWr4Y9OJFLJOqOAf1lLQSAJ} and',
    'api_key={secret|dba41ecccc3fc1626e53a13043b026c48bbf33fe}',
    'api_key={secret|eTFJGvVvQe1sKhBN88hXJsi6}',
    'password: {secret|0928b5b7a767c76fb008f86bebb2737f6a6f0fb2}',
    'password: {secret|H6YytwMe4LbyoVFz8uZdZv8FuKKIBJl5}',
    'TOKEN = "{secret|e4fb440034d6608697a8d41bed440e50454f31af}"!!',
    'TOKEN = "{secret|4jDPMRCxGgcjBw56EcUn}"!!',
    '"{secret|68ef786e4d3cea27d26934b484e73cf575dcad6b}", he said',
    '"{secret|FuXBVjdctBYVhnSg9EH6yO4G}", he said',
    'key {secret|2881584d8c4fa2815d2802827283e0ad84173581}',
    'key {secret|M7ToThwNScgrLRWzBQCA}',
    'bearer {secret|06f7e3dfc967a64cb14028d512c9791e}',
    'token = "{secret|558e08baa7196b50ac2f86702824c1c099724caf}"###',
    'token | {secret|4941d4072014b3ce107f80e222f828767efc2f91624a8940f1f836f99eee3692} | in',
    '"{secret|F09E2E8C662248B483B7FFC050FEC94DBCA3A0AA}"!!',
    'token = "{secret|qWzLxKpVtRbNmHcYdGfJ}"',
    'the secret is {secret|TgHbVrEdCxWsQaZpLmKo} and',
    'api_key={secret|mXvBqLzRtKwPnHsDfGcJ}',
    'password: {secret|hVnQzKtXwLpRbMcJ} and then',
    'password: {secret|correcthorsebattery} for the',
    'Password: {secret|purplemonkeydishwasher}',
    'key {secret|ZxQvKjWpLtRmNbHsYcFd}',
    '"{secret|LkJhQwRtZxVbNmPsDfGc}", he said',
    'send {secret|pQMqFYdfHgasBxIqarJQ} to me',
    'send {secret|FwhMLFMibrE08tu0FcEw} to me',
    'they wrote {secret|bFXocGwCrynxbLYmnTxB} on the',
    'they wrote {secret|eCW9H94qDdqFSF045ujDdvuB} on the',
    'use {secret|AEwFUYtHNoEIBxMaTzlf} when asked',
    'use {secret|eQ0GmSRcLkEBIF2fqwK6} when asked',
    'my key {secret|TXZknKrWNstsQvoynzYm} was',
    'my key {secret|wgfY1XuirTEpIWwD4kipDBsk} was',
    'see {secret|hqOIyDagxEkEXgsCmHVz} below',
    'see {secret|0EABwCwyy6nzhpEi9YsL} below',
    'found {secret|ZcoQYJewUicKkLfzPiRh} there',
    'found {secret|LfwNVNJpzgbSO6dqRKASZgmq} there',
    'it printed {secret|tpjpcYvuUtWnBexWtjBD} and',
    'it printed {secret|U8ol1VJb4KeSWF4PwKaB} and',
    'then {secret|eaWKhBwZfWBBlZObtaae} came',
    'then {secret|2BpjsKzxR6DhFLnrdPhbXZcW} came',
    'api_key={secret|qEwlNWBHhoJkTcrMJWyV}',
    'access_key={secret|rJnsSKFHPetNwIamuvxE} and',
    'auth_token={secret|tAXSWEVjiApQcPiatCUz}',
    'client_secret={secret|BFlyEJkawGGKWMZEeQLH}',
    'apikey={secret|QPyisYEgmzABoMADpcvo},',
    'call {phone_local|(060) 555-0222} today',
    'call {phone_local|(035) 555-0830} today',
    'call {phone_local|(011) 555-0857} today',
    'phone {phone_local|555-0147} or',
    'tel. {phone_local|042 555 0157},',
    'fax {phone_local|(212) 555-0147}.',
    'under CC BY-NC 4.0.',
    'License, Version 2.0.',
    'version 3 of the',
    'in 1998 and 2004',
    'page 12 of 340',
    'costs 19.99 or 1,250.00 a year',
    'number 7086638319846192 in',
    'the 10th of 12 days',
    'on 2021-03-14 at 10:45',
    'from 192.0.2.17 to',
    'see 34@mail.example.com or',
    'section 4.2.1 says',
    'ISBN 978-3-16-148410-0',
    'about 1,000,000 people',
    'a 4x4 grid of A4 paper',
    'model X200 and B52',
    'chapter 7: 15 pages',
    'scores of 21-14 and 3-0',
    'table 5 | 12 | 17 | 20 |',
    'h2o and co2 levels',
    'utf8 or sha256 or mp3',
    'https://example.com/en/1234/page',
    'room 101, floor 3',
    'id 20457 in row 88',
    'the 1990s',
    '42',
    '+1 (555) 555-0100 is',
    '4111 1111 1111 1111 by',
    'user123 wrote',
    'covid19 in file_2020_01.txt',
    'The old harbour was quiet when the boats came back with their nets full of fish.',
    'the password is wrong, so a new password was sent to the administrator',
    'Password: required. Username: optional',
    'the secret is out and the secret is safe with internationalization',
    'a key element of the key characteristics, the token economy',
    'call the office today or phone the representatives or fax them',
    '"Unfortunately", he said, "responsibilities" and "characteristics"',
    'See also: Straightforwardness, UNITED STATES OF AMERICA, INTERNATIONAL',
    'JavaScript, YouTube, McDonald and PlayStation were by getElementById',
    'Die Geschwindigkeitsbegrenzung und Bundesverfassungsgericht wurden',
    'el desarrollo de las responsabilidades internacionales fue',
    "l'administration et le gouvernement constitutionnellement",
    'https://www.example.com/wiki/Category:Something and www.example.org',
    'well-known state-of-the-art twentieth-century work -- and / or *',
    'name = value and x = y',
    'call readAllLinesFromInputStream before closeConnectionWhenFinished in it',
    'the DefaultTransactionManagerFactory extends AbstractMessageListenerContainer',
    'token = createAuthenticationTokenForRequest(request)',
    'key setMaximumNumberOfOpenFiles is',
    'OrderItemListViewModel, isUserLoggedInToday and toLowerCaseIfPossible',
    'commit 3f1c9a7be2d84650c1f7a9e3b5d20486fa17ce93 fixed it',
    'in commit 90ab12cd34ef56780a1b2c3d4e5f60718293a4b5',
    'revision 7be2d84650c1f7a9e3b5d20486fa17ce933f1c9a of',
    'id 3f2b8c1e-77aa-4d09-9b1c-5e0d2a6f4b38 was',
    'request 0c9d1e2f-1234-4abc-8def-00112233aabb failed',
]

_UUID = re.compile("[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
# A number that fails from its first digit fails from all, so only that one is tried.
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")
_NOT_DIGITS = re.compile(r"[^0-9]+")
_NOT_LETTERS = re.compile(r"[^a-z]+")
_FORM = str.maketrans(string.ascii_letters + string.digits, "a" * 26 + "A" * 26 + "9" * 10)
_WORD = re.compile(r"\S+")
# A longer word, such as compact JSON or a URL with a query, is cut after these marks.
LONG_WORD = 80
_PART = re.compile(r"""[^"'=&,;?]*["'=&,;?:]+|[^"'=&,;?]+""")

Span = tuple[int, int, str]

# About 60 MB of forms whose weights are kept.
MOST_WEIGHED = 200_000


def _passes_luhn(digits: str) -> bool:
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def _emails(text: str) -> Iterator[Span]:
    """Found from the domain back, which takes linear time on any text."""
    last = 0
    for m in _DOMAIN.finditer(text):
        start = m.start()
        while start > last and text[start - 1] in _LOCAL:
            start -= 1
        if start < m.start():
            last = m.end()
            yield start, last, "email"


def pattern_spans(text: str) -> list[Span]:
    """(start, end, kind) of everything with a fixed pattern, in order."""
    found = list(_emails(text)) if "@" in text else []
    if _DIGIT.search(text):
        for m in _IP.finditer(text):
            if all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in m[0].split(".")):
                found.append((*m.span(), "ip"))
        for m in _CARD.finditer(text):
            digits = _NOT_DIGITS.sub("", m[0])
            if 12 <= len(digits) <= 19 and _passes_luhn(digits):
                found.append((*m.span(), "card"))
        for m in _PHONE.finditer(text):
            if 9 <= len(_NOT_DIGITS.sub("", m[0])) <= 15:
                found.append((*m.span(), "phone"))
    return sorted(found, key=lambda s: (s[0], PATTERN_KINDS.index(s[2])))


def _places(text: str) -> Iterator[tuple[int, int]]:
    """(start, end) of every word, long ones in parts."""
    for m in _WORD.finditer(text):
        if m.end() - m.start() > LONG_WORD:
            yield from (part.span() for part in _PART.finditer(text, m.start(), m.end()))
        else:
            yield m.span()


def _words(text: str) -> list[str]:
    words = text.split()
    if max(map(len, words), default=0) > LONG_WORD:
        return [text[start:end] for start, end in _places(text)]
    return words


def features(word: str) -> list[str]:
    """What the model sees of a word itself."""
    core = word.strip("\"'`.,;:!?|#*$%&<>[]{}")
    shape = re.sub(r"[0-9]+", "9", re.sub(r"[a-z]+", "a", re.sub(r"[A-Z]+", "A", core)))
    changes = len(re.findall(r"[0-9][A-Za-z]|[A-Za-z][0-9]", core))
    mixed = len(re.findall("[A-Z][a-z]?(?=[A-Z])", core))  # names in code have words between their capitals
    digit = bool(_DIGIT.search(word))
    return [
        f"any {digit}",
        f"length {digit} {min(len(core) // 4, 6)}",
        f"changes {min(changes, 5)}",
        f"turns {digit} {min(len(re.findall('[a-z][A-Z]', core)), 5)}",
        f"mixed {digit} {min(mixed, 4)}",
        f"uuid {bool(_UUID.fullmatch(core))}",
        f"shape {shape if len(shape) < 8 else 'long'}",
        f"hex {bool(re.fullmatch('(?=.*[0-9])[0-9a-fA-F]{16,}', core))}",
        f"plain {digit} {core.isalnum()} {changes > 3 and len(core) >= 16}",
    ]


def ending(before: str) -> str:
    """The first letters of a word, with a colon if it announces a value."""
    return _NOT_LETTERS.sub("", before[-80:].lower())[:12] + ":" * before.endswith((":", "="))


def context(end: str) -> list[str]:
    """What the model sees of the last word without a digit before a word, from its `ending`."""
    name = end.rstrip(":")
    return [f"before {name}", f"given {name if name != end else ''}"]


def _chains(texts: list[str]) -> tuple[list[str], np.ndarray, np.ndarray, np.ndarray]:
    """(distinct words, number of each word, of the one before it, where texts start).

    The word before is the last one without a digit; its number is that of
    the empty word, which comes last, if the text has none.
    """
    split = [_words(text) for text in texts]
    starts = np.cumsum([0, *map(len, split)])
    coded = pa.array([w for words in split for w in words], pa.large_string()).dictionary_encode()
    words, number = [*coded.dictionary.to_pylist(), ""], coded.indices.to_numpy()
    plain = np.array([not _DIGIT.search(w) for w in words])
    at = np.arange(len(number))
    last = np.maximum.accumulate(np.where(plain[number], at, -1))
    last = np.concatenate([[-1], last])[:-1] if len(at) else last
    inside = last >= np.repeat(starts[:-1], np.diff(starts))
    return words, number, np.where(inside, number[last], len(words) - 1) if len(at) else number, starts


@dataclass(frozen=True)
class SpanModel:
    """Weights of features and of the step from one label to the next. Label 0 is none.

    `weighed` keeps the weights of short forms of words, as most come again.
    """

    labels: list[str]
    known: dict[str, int]
    emit: np.ndarray
    step: np.ndarray
    weighed: dict[tuple[Callable, str], tuple[float, ...]] = field(default_factory=dict, repr=False, compare=False)

    def spans(self, texts: list[str]) -> list[list[Span]]:
        """What the model finds in each text; neighbours of one kind join into one span, but not secrets."""
        found: list[list[Span]] = [[] for _ in texts]
        words, number, before, starts = _chains(texts)
        if not len(number):
            return found
        own, after = np.split(self._weights(words), 2, 1)
        labels = self._labels(own[number] + after[before], starts)
        hits = np.flatnonzero(labels)
        owner = np.searchsorted(starts, hits, "right") - 1
        for i in np.unique(owner):
            places = list(_places(texts[i]))
            last = -2
            for at in hits[owner == i]:
                (start, end), kind = places[at - starts[i]], self.labels[labels[at]]
                if last == at - 1 and labels[last] == labels[at] and kind != "secret":
                    start = found[i].pop()[0]
                found[i].append((start, end, kind))
                last = at
        return [[_trim(text, span) for span in spans] for text, spans in zip(texts, found)]

    def _weights(self, words: list[str]) -> np.ndarray:
        """For each word its own weights and those it gives the words after it, one column per label."""
        if len(self.weighed) > MOST_WEIGHED:
            self.weighed.clear()
        rows = []
        for word in words:
            # Words of one form have the same features; only long ones may be hexadecimal.
            form = word.translate(_FORM) if len(word) < 16 or not _DIGIT.search(word) else word
            end = ending(word)
            if f"before {end.rstrip(':')}" not in self.known:
                end = "?:" if end.endswith(":") else "?"  # one entry for all that the examples lack
            rows.append(self._row(features, form) + self._row(context, end))
        return np.array(rows)

    def _row(self, seen: Callable[[str], list[str]], word: str) -> tuple[float, ...]:
        row = self.weighed.get((seen, word))
        if row is None:
            row = tuple(self.emit[[self.known[f] for f in seen(word) if f in self.known]].sum(0).tolist())
            if len(word) <= 40:
                self.weighed[seen, word] = row
        return row

    def _labels(self, scores: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """The best labels of all words.

        A word that scores so low for every kind that no neighbours could make
        up for it has label 0 on the best path. Chains are cut there, which
        changes no label, so only the words between are searched.
        """
        step, labels = self.step, np.zeros(len(scores), np.int64)
        gain = np.maximum((step - step[:, :1]).max(0), 0) + np.maximum((step - step[:1]).max(1), 0)
        unsure = np.flatnonzero((scores[:, 1:] + gain[1:] >= scores[:, :1]).any(1))
        if len(unsure):
            first, last = np.isin(unsure, starts), np.isin(unsure + 1, starts)
            cut = np.append(True, np.diff(unsure) > 1)
            own = scores[unsure]
            own[cut & ~first] += step[0]
            own[np.append(cut[1:], True) & ~last] += step[:, 0]
            labels[unsure] = viterbi(own, np.flatnonzero(cut | first), step)
        return labels


def _trim(text: str, span: Span) -> Span:
    """The span without marks around it."""
    start, end, kind = span
    while start < end and not (text[start].isalnum() or text[start] in "(+"):
        start += 1
    while end > start and not text[end - 1].isalnum():
        end -= 1
    if "=" in text[start:end]:
        start = max(start, text.index("=", start) + 1)
        return _trim(text, (start, end, kind)) if start < end else (start, end, kind)
    return start, end, kind


def viterbi(scores: np.ndarray, chains: np.ndarray, step: np.ndarray) -> np.ndarray:
    """The best labels of all words; `chains` has where each chain starts.

    All chains advance by one word at a time, the longest ones to the end.
    """
    lengths = np.diff(np.append(chains, len(scores)))
    order = np.argsort(-lengths, kind="stable")
    start, lengths = chains[order], lengths[order]
    best, came = scores.copy(), np.zeros(scores.shape, np.int64)
    longest = int(lengths[0])
    for t in range(1, longest):
        at = start[: int((lengths > t).sum())] + t
        through = best[at - 1][:, :, None] + step
        came[at], best[at] = through.argmax(1), through.max(1) + scores[at]
    labels = np.zeros(len(scores), np.int64)
    ends = start + lengths - 1
    labels[ends] = best[ends].argmax(1)
    for t in range(longest - 1, 0, -1):
        at = start[: int((lengths > t).sum())] + t
        labels[at - 1] = came[at, labels[at]]
    return labels


def learn(examples: list[str] = EXAMPLES, steps: int = 150, rate: float = 0.5) -> SpanModel:
    """Fit the model to marked examples by gradient ascent on the likelihood."""
    labels, words, gold, firsts = ["none"], [], [], []
    for example in examples:
        text, spans = "", []
        for plain, kind, data in re.findall(r"([^{]*)(?:\{(\w+)\|([^}]*)\})?", example):
            text += plain
            if kind:
                labels += [kind] * (kind not in labels)
                spans.append((len(text), len(text) + len(data), labels.index(kind)))
                text += data
        distinct, number, before, _ = _chains([text])
        for place, own, last in zip(_WORD.finditer(text), number, before):
            words.append(features(distinct[own]) + context(ending(distinct[last])))
            gold.append(next((k for a, b, k in spans if place.start() < b and place.end() > a), 0))
            firsts.append(not text[: place.start()].strip())
    known = {f: i for i, f in enumerate(sorted({f for w in words for f in w}))}
    x = np.zeros((len(words), len(known)))
    for row, w in zip(x, words):
        row[[known[f] for f in w]] = 1
    n, y = len(labels), np.eye(len(labels))[gold]
    emit, step = np.zeros((len(known), n)), np.zeros((n, n))
    follows = ~np.array(firsts)
    seen = np.einsum("ti,tj->ij", y[:-1][follows[1:]], y[1:][follows[1:]])
    # Each weight's steps shrink with its past slopes, as common words would else outweigh rare ones.
    emit_past, step_past = np.full(emit.shape, 1e-6), np.full(step.shape, 1e-6)
    for _ in range(steps):
        one, two = _expected(x @ emit, follows, step)
        up, across = x.T @ (y - one) - 0.1 * emit, seen - two - 0.1 * step
        emit_past += up**2
        step_past += across**2
        emit += rate * up / np.sqrt(emit_past)
        step += rate * across / np.sqrt(step_past)
    return SpanModel(labels, known, emit, step)


def _expected(scores: np.ndarray, follows: np.ndarray, step: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Label probabilities of each word and expected label steps, forward and backward."""
    ahead, behind = np.exp(scores - scores.max(1, keepdims=True)), np.ones(scores.shape)
    own, move = ahead.copy(), np.exp(step)
    for t in range(len(scores)):
        if follows[t]:
            ahead[t] *= ahead[t - 1] @ move
        ahead[t] /= ahead[t].sum()
    for t in range(len(scores) - 1, 0, -1):
        if follows[t]:
            behind[t - 1] = move @ (own[t] * behind[t])
            behind[t - 1] /= behind[t - 1].sum()
    one = ahead * behind
    pairs = np.zeros(step.shape)
    for t in np.flatnonzero(follows):
        both = ahead[t - 1][:, None] * move * (own[t] * behind[t])
        pairs += both / both.sum()
    return one / one.sum(1, keepdims=True), pairs


def _find(texts: list[str], model: SpanModel) -> Iterator[tuple[list[Span], list[Span]]]:
    """(pattern spans, all spans) of each text; the model's never overlap a pattern's."""
    for text, extra in zip(texts, model.spans(texts)):
        base = pattern_spans(text)
        own = [s for s in extra if s[0] < s[1] and not any(s[0] < b[1] and b[0] < s[1] for b in base)]
        order = PATTERN_KINDS + model.labels
        yield base, sorted(base + own, key=lambda s: (s[0], order.index(s[2])))


def _by_text(batch: pa.RecordBatch, column: str, at_once: int = 500) -> Iterator[list[str]]:
    for at in range(0, len(batch), at_once):
        yield [t or "" for t in batch.column(column).slice(at, at_once).to_pylist()]


def _written(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for start, end, kind in spans)


def find_personal_data(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Counts and places of personal data in every row of `docs`.

    (doc_id, n_email, n_ip, n_card, n_phone, base_sha256, spans). `spans`
    lists kind:start:end in code points, end exclusive, by start;
    `base_sha256` is the SHA-256 of that list for the patterns alone. A null
    text counts as empty. Repeated rows each give a row; other columns of
    `docs` are ignored.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts: list[list[int]] = [[] for _ in PATTERN_KINDS]
            digests, spans = [], []
            for texts in _by_text(batch, "text"):
                for base, every in _find(texts, model):
                    for kind, column in zip(PATTERN_KINDS, counts):
                        column.append(sum(s[2] == kind for s in base))
                    digests.append(hashlib.sha256(_written(base).encode()).hexdigest())
                    spans.append(_written(every))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, pa.int64()) for c in counts), pa.array(digests, pa.string()), pa.array(spans, pa.string())],
                ["doc_id", *(f"n_{k}" for k in PATTERN_KINDS), "base_sha256", "spans"],
            )

    columns = "".join(f"n_{k} long, " for k in PATTERN_KINDS)
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        find, f"doc_id long, {columns}base_sha256 string, spans string"
    )


def mask_personal_data(docs: DataFrame, model: SpanModel, mask: Callable[[str], str] = "<{}>".format) -> DataFrame:
    """`docs` with all its columns, personal data in `text` replaced by `mask(kind)`."""

    def hide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            masked = []
            for texts in _by_text(batch, "text"):
                for text, (_, spans) in zip(texts, _find(texts, model)):
                    parts, at = [], 0
                    for start, end, kind in spans:
                        if start >= at:
                            parts += [text[at:start], mask(kind)]
                        at = max(at, end)
                    masked.append("".join(parts) + text[at:])
            column = pa.array(masked, pa.string())
            column = pc.if_else(batch.column("text").is_valid(), column, None)
            at = batch.schema.get_field_index("text")
            yield pa.RecordBatch.from_arrays(
                [column if i == at else c for i, c in enumerate(batch.columns)], batch.schema.names
            )

    return docs.withColumn("text", F.col("text").cast("string")).mapInArrow(hide, docs.schema)
