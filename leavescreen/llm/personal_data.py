"""Finding and masking personal data: patterns, and a tagger that learns from them.

Patterns find e-mail addresses, IP addresses, card and phone numbers. A
character-level LSTM with CRF transitions is trained on windows around such
spans and finds others that look alike but miss a pattern, such as a card
number with a mistyped digit. Every kind holds a digit or an @, so the tagger
reads the surroundings of those. Its windows overlap; their scores are averaged
for each character, and the tags are then chosen for the whole stretch at once.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leavescreen.llm.lstm_crf import SpanTagger, character_kinds

KINDS = ("email", "ip", "card", "phone")
Span = tuple[str, int, int]

# The tagger is fitted on at most so many windows, drawn over the whole corpus.
TRAINING_WINDOWS = 2000
WINDOW = 64
# Characters read on both sides of a digit or an @.
MARGIN = 16
SHORTEST_FOUND = 7
# Stretches of a text are tagged in pieces of at most so many characters.
LONGEST_PIECE = 4096
# Windows that are scored together.
WINDOWS_AT_ONCE = 2048

_SIGN = re.compile(r"[0-9@]")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_MAILBOX_END = re.compile(r"[^A-Za-z0-9._%+-]")
# A digit before a match would have begun an earlier one, so looking behind
# changes nothing but saves trying every digit of a long number.
_ADDRESS = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_DIGITS = re.compile(r"(?<![0-9])[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


def luhn_valid(digits: str) -> bool:
    """Whether a number's last digit is its right check digit."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def _emails(text: str) -> Iterator[Span]:
    done = 0
    at = text.find("@")
    while at >= 0:
        begin = at
        while begin > done and not _MAILBOX_END.match(text, begin - 1):
            begin -= 1
        domain = _DOMAIN.match(text, at + 1) if begin < at else None
        if domain:
            done = domain.end()
            yield "email", begin, done
        at = text.find("@", max(at + 1, done))


def _numbers(text: str, checked: bool = True) -> Iterator[Span]:
    for m in _ADDRESS.finditer(text):
        parts = [p.lstrip("0") for p in m[0].split(".")]
        if all(len(p) <= 3 and int(p or 0) <= 255 for p in parts):
            yield "ip", *m.span()
    for m in _DIGITS.finditer(text):
        digits = re.sub("[^0-9]", "", m[0])
        if 14 <= len(digits) <= 19 and (not checked or luhn_valid(digits)):
            yield "card", *m.span()
    for m in _PHONE.finditer(text):
        if 10 <= len(re.sub("[^0-9]", "", m[0])) <= 15:
            yield "phone", *m.span()


def _in_order(spans: list[Span]) -> list[Span]:
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


def pattern_spans(text: str) -> list[Span]:
    """Spans (kind, start, end) that the patterns find, by start."""
    if not _SIGN.search(text):
        return []
    return _in_order([*_emails(text), *_numbers(text)])


def _stretches(text: str) -> list[tuple[int, int]]:
    """Surroundings of digits and @, merged where they meet."""
    out: list[list[int]] = []
    for m in _SIGN.finditer(text):
        begin, end = max(m.start() - MARGIN, 0), min(m.end() + MARGIN, len(text))
        if out and begin <= out[-1][1]:
            out[-1][1] = end
        else:
            out.append([begin, end])
    return [(b, e) for b, e in out]


def _training_windows(text: str) -> Iterator[tuple[int, str]]:
    """Start and characters of the windows around signs."""
    for begin, end in _stretches(text):
        for at in range(begin, end, WINDOW):
            at = max(min(at, len(text) - WINDOW), 0)
            yield at, text[at : at + WINDOW].ljust(WINDOW)


def _marks(text: str) -> np.ndarray:
    """The tag of each character. A long number counts as a card's whatever its
    check digit, which no tagger can see."""
    marked = np.zeros(len(text), np.uint8)
    for kind, begin, end in [*_numbers(text, checked=False), *_emails(text)]:
        marked[begin:end] = KINDS.index(kind) + 1
    return marked


def _place(window: str) -> int:
    """A hash that puts windows in an order of no meaning."""
    return int.from_bytes(xxhash.xxh64_digest(window.encode(), 42), "big", signed=True)


def _least_windows(most: int):
    """The ``most`` distinct windows of a task that come first in order, with
    their tags, so that copies take no other window's place and few rows leave
    the task.

    Cutting and drawing are one step, since each step in Python takes a worker
    process of its own for every running task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        least: dict[tuple[int, str], bytes] = {}
        last = 2**63 - 1
        for batch in batches:
            for text in batch.column("text"):
                text = text.as_py() or ""
                drawn = [(place, at, w) for at, w in _training_windows(text) if (place := _place(w)) <= last]
                marked = _marks(text) if drawn else None
                for place, at, window in drawn:
                    tags = marked[at : at + WINDOW].tobytes().ljust(WINDOW, b"\0")
                    least[place, window] = min(tags, least.get((place, window), tags))
                if len(least) > 2 * most:
                    least = dict(sorted(least.items())[:most])
                    last = max(least)[0]
        keys = sorted(least)[:most]
        columns = [pa.array([k[0] for k in keys], pa.int64()), pa.array([k[1] for k in keys], pa.string())]
        yield pa.RecordBatch.from_arrays([*columns, pa.array([least[k] for k in keys], pa.binary())], names=["order", "text", "tags"])

    return run


def train_tagger(documents: DataFrame, windows: int = TRAINING_WINDOWS) -> SpanTagger | None:
    """Fit a tagger on up to ``windows`` distinct windows of the corpus, or
    return None when it has no digit and no @."""
    least = documents.select("text").mapInArrow(_least_windows(windows), "order long, text string, tags binary")
    distinct = least.groupBy("order", "text").agg(F.min("tags").alias("tags"))
    sample = distinct.orderBy("order", "text").limit(windows).orderBy("text").collect()
    if not sample:
        return None
    tagger = SpanTagger(len(KINDS) + 1)
    tagger.fit(
        np.stack([character_kinds(r.text) for r in sample]),
        np.stack([np.frombuffer(r.tags, np.uint8) for r in sample]).astype(np.int64),
    )
    return tagger


def _pieces(texts: list[str]) -> Iterator[tuple[int, int, int, np.ndarray, list[int]]]:
    """Number of the text, begin, end, characters and starts of the windows of each piece to tag."""
    for number, text in enumerate(texts):
        for first, last in _stretches(text):
            for begin in range(first, last, LONGEST_PIECE):
                end = min(begin + LONGEST_PIECE, last)
                kinds = character_kinds(text[begin:end].ljust(WINDOW))
                yield number, begin, end, kinds, [*range(0, len(kinds) - WINDOW, WINDOW // 2), len(kinds) - WINDOW]


def _piece_tags(pieces: list, tagger: SpanTagger) -> np.ndarray:
    """Tags of each piece, from the scores of its windows."""
    scores = tagger.scores(np.stack([kinds[s : s + WINDOW] for *_, kinds, starts in pieces for s in starts]))
    # A window knows most about its middle.
    trust = np.minimum(np.arange(1, WINDOW + 1), np.arange(WINDOW, 0, -1))[:, None].astype(np.float32)
    total = np.zeros((len(pieces), max(len(p[3]) for p in pieces), scores.shape[2]), np.float32)
    weight = np.zeros((*total.shape[:2], 1), np.float32)
    at = 0
    for row, (*_, starts) in enumerate(pieces):
        for s in starts:
            total[row, s : s + WINDOW] += scores[at] * trust
            weight[row, s : s + WINDOW] += trust
            at += 1
    return tagger.best_tags(total / np.maximum(weight, 1), np.array([end - begin for _, begin, end, *_ in pieces]))


def tagged_spans(texts: list[str], tagger: SpanTagger) -> list[list[Span]]:
    """What the tagger finds in each text, by start."""
    found: list[list[Span]] = [[] for _ in texts]

    def tag(pieces: list) -> None:
        for (number, begin, end, *_), tags in zip(pieces, _piece_tags(pieces, tagger), strict=True):
            tags = tags[: end - begin]
            borders = [0, *(np.flatnonzero(tags[1:] != tags[:-1]) + 1).tolist(), len(tags)]
            for b, e in zip(borders[:-1], borders[1:], strict=True):
                if tags[b]:
                    kind, own = KINDS[tags[b] - 1], found[number]
                    # A span that a cut between pieces went through is one again.
                    whole = own and own[-1][0] == kind and own[-1][2] == begin + b
                    start = own.pop()[1] if whole else begin + b
                    own.append((kind, start, begin + e))

    waiting, windows = [], 0
    for piece in _pieces(texts):
        waiting.append(piece)
        windows += len(piece[4])
        if windows >= WINDOWS_AT_ONCE:
            tag(waiting)
            waiting, windows = [], 0
    if waiting:
        tag(waiting)
    return found


class _Taken:
    """Which characters are in a span, for spans that are given in order."""

    def __init__(self, spans: list[Span]):
        self._starts = [s[1] for s in spans]
        self._ends = list(accumulate((s[2] for s in spans), max))

    def meets(self, begin: int, end: int) -> bool:
        before = bisect_left(self._starts, end)
        return before > 0 and self._ends[before - 1] > begin


def all_spans(texts: list[str], tagger: SpanTagger | None) -> list[tuple[list[Span], list[Span]]]:
    """For each text the patterns' spans, and those with the tagger's added.

    A span of the tagger is widened to whole words and numbers. It counts where
    no other span lies, from SHORTEST_FOUND characters on."""
    by_pattern = [pattern_spans(t) for t in texts]
    by_tagger = tagged_spans(texts, tagger) if tagger else [[] for _ in texts]
    out = []
    for text, base, more in zip(texts, by_pattern, by_tagger, strict=True):
        every, taken, done = list(base), _Taken(base), 0
        for kind, begin, end in more:
            # Up to `done`, all words are in a span already or were turned down.
            if begin < done:
                continue
            while begin > done and text[begin - 1].isalnum() and text[begin].isalnum():
                begin -= 1
            while end < len(text) and text[end - 1].isalnum() and text[end].isalnum():
                end += 1
            done = end
            if end - begin >= SHORTEST_FOUND and not taken.meets(begin, end):
                every.append((kind, begin, end))
        out.append((base, _in_order(every)))
    return out


def _listed(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{begin}:{end}" for kind, begin, end in spans)


def personal_spans(documents: DataFrame, tagger: SpanTagger | None = None) -> DataFrame:
    """For each document the number of spans of each kind that patterns find, a
    digest of those spans, and all spans as ``kind:start:end``, comma-joined.

    Positions count characters, ends are exclusive. A NULL text is empty; a very
    long one is read whole, in bounded memory. An empty table gives an empty result. Without ``tagger`` one is trained on the
    documents.
    """
    tagger = tagger or train_tagger(documents)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = all_spans([t or "" for t in batch.column("text").to_pylist()], tagger)
            counts = [pa.array([sum(s[0] == k for s in base) for base, _ in spans], pa.int64()) for k in KINDS]
            digests = pa.array([hashlib.sha256(_listed(base).encode()).hexdigest() for base, _ in spans], pa.string())
            listed = pa.array([_listed(every) for _, every in spans], pa.string())
            names = ["doc_id", *[f"n_{k}" for k in KINDS], "base_sha256", "spans"]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *counts, digests, listed], names=names)

    kind = documents.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, " + ", ".join(f"n_{k} long" for k in KINDS) + ", base_sha256 string, spans string"
    return documents.select("doc_id", "text").mapInArrow(run, schema)


def masked(text: str, spans: list[Span]) -> str:
    """The text with each span replaced by its kind in brackets; spans that
    overlap become one, named after the first."""
    out, done = [], 0
    for kind, begin, end in spans:
        if begin >= done:
            out += [text[done:begin], f"[{kind.upper()}]"]
        done = max(done, end)
    return "".join([*out, text[done:]])


def without_personal_data(documents: DataFrame, tagger: SpanTagger | None = None) -> DataFrame:
    """The documents with masked texts, and ``n_chars`` (if there) to match."""
    tagger = tagger or train_tagger(documents)

    def mask(texts: pa.Array) -> pa.Array:
        values = texts.to_pylist()
        spans = all_spans([t or "" for t in values], tagger)
        return pa.array([t and masked(t, every) for t, (_, every) in zip(values, spans, strict=True)], pa.string())

    text = F.arrow_udf(mask, "string").asNondeterministic()("text")
    cleaned = documents.withColumn("text", text)
    if "n_chars" in documents.columns:
        cleaned = cleaned.withColumn("n_chars", F.length("text").cast(documents.schema["n_chars"].dataType))
    return cleaned
