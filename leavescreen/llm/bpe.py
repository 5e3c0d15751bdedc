"""Byte-level BPE encoding and decoding of whole texts, reusing shared chunks.

A rolling hash of the last bytes cuts texts into chunks, so passages that
documents share fall into equal chunks wherever they stand. Each task encodes a
chunk once and looks it up after that. A cut can split a token, so the tokens
around each join are encoded again, outwards to the nearest places where both
chunks' tokens agree with those of the whole text.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Iterator
from functools import cache, cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from leavescreen.llm.words import text_slices

VOCABULARY = "byte_bpe_50k.json"
# How byte-level BPE splits a text into pieces before merging: contractions,
# letters, digits, other marks (each with one space before it), white space.
PIECES = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# The regular expression fails on a run of white space with many hundred
# thousand characters. From this length on, another encoder takes the text.
LONG_RUN = 100_000
# Chunks have about 2 ** CHUNK_BITS bytes. A worker keeps CACHE_TOKENS tokens of
# them, 16 MB, and then forgets them all; only the reuse suffers from that.
CHUNK_BITS = 11
CACHE_TOKENS = 1 << 22


@cache
def _char_bytes() -> dict[str, int]:
    """The character that stands for each byte in a vocabulary file: printable
    ones for themselves, the others, in order, for those from U+0100 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class ByteBPE:
    """A byte-level BPE vocabulary, loaded from the JSON file of a tokenizer."""

    def __init__(self, stored: str):
        """``stored`` is the text of the tokenizer's JSON file."""
        self._stored = stored
        fields = json.loads(stored)
        special = {t["content"]: t["id"] for t in fields["added_tokens"]}
        of_char = _char_bytes()
        words = fields["model"]["vocab"].items()
        vocabulary = {bytes(of_char[c] for c in w): i for w, i in words if w not in special}
        self._coding = tiktoken.Encoding("byte-bpe", pat_str=PIECES, mergeable_ranks=vocabulary, special_tokens=special)
        size = max([*vocabulary.values(), *special.values()]) + 1
        lengths = np.zeros(size, np.int64)
        lengths[list(vocabulary.values())] = [len(t) for t in vocabulary]
        lengths[list(special.values())] = [len(t.encode()) for t in special]
        self._lengths = lengths
        self._digits = np.array([f"{i}," for i in range(size)], "S")
        self._allowed = set(special)
        # Where the tokens of a chunk, known by its digest, lie in the row of kept tokens.
        self._chunks: dict[bytes, tuple[int, int]] = {}
        self._kept = np.zeros(0, np.int32)
        self._held = 0

    @classmethod
    def from_file(cls, path: str | Path) -> ByteBPE:
        return cls(Path(path).read_text(encoding="utf-8"))

    def __reduce__(self):
        return ByteBPE, (self._stored,)

    @cached_property
    def _patient(self) -> Tokenizer:
        """An encoder that is slower but takes any text."""
        coding = Tokenizer.from_str(self._stored)
        coding.no_truncation()
        coding.no_padding()
        return coding

    def encode(self, text: str) -> np.ndarray:
        """Token ids of a text, encoded in one go."""
        if len(text) > LONG_RUN and max(map(len, re.findall(r"\s+", text)), default=0) > LONG_RUN:
            return np.array(self._patient.encode(text, add_special_tokens=False).ids, np.int32)
        return np.array(self._coding.encode(text, allowed_special=self._allowed, disallowed_special=()), np.int32)

    def decode(self, ids: np.ndarray) -> str:
        return self._coding.decode(ids.tolist(), errors="replace")

    def id_list(self, ids: np.ndarray) -> bytes:
        """The ids in decimal, joined by commas."""
        return self._digits[ids].tobytes().replace(b"\0", b"")[:-1]

    def _encoded(self, part: bytes) -> tuple[np.ndarray, np.ndarray]:
        """A chunk's token ids and the byte at which each token begins (and the last ends)."""
        name = hashlib.blake2b(part, digest_size=16).digest()
        place = self._chunks.get(name)
        if place is not None:
            ids = self._kept[place[0] : place[1]]
        else:
            ids = self.encode(part.decode())
            if self._held + len(ids) > CACHE_TOKENS or not len(self._kept):
                self._kept = np.empty(CACHE_TOKENS, np.int32)
                self._chunks.clear()
                self._held = 0
            if len(ids) <= CACHE_TOKENS:
                end = self._held + len(ids)
                self._kept[self._held : end] = ids
                self._chunks[name] = self._held, end
                self._held = end
        begins = np.zeros(len(ids) + 1, np.int64)
        np.cumsum(self._lengths[ids], out=begins[1:])
        return ids, begins

    def encode_all(self, data: np.ndarray, offsets: np.ndarray) -> Iterator[np.ndarray]:
        """Token ids of each text, put together from chunks."""
        firm = _firm_places(data, offsets)
        cuts = _chunk_cuts(data)
        borders = np.union1d(cuts, offsets)
        after = np.searchsorted(firm, borders).tolist()
        text_at = np.searchsorted(borders, offsets).tolist()
        borders, firm = borders.tolist(), firm.tolist()
        raw = data.tobytes()
        for text, (begin, end) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True)):
            parts, done = [], begin
            for k in range(text_at[text], text_at[text + 1]):
                left, right = borders[k], borders[k + 1]
                ids, begins = self._encoded(raw[left:right])
                first = last = None
                if left == begin:
                    first = 0
                else:
                    first = next((t for p in firm[after[k] : after[k + 1]] if (t := _token_at(begins, p - left)) >= 0), None)
                if right == end:
                    last = len(ids)
                elif first is not None:
                    places = range(after[k + 1] - 1, after[k] - 1, -1)
                    last = next((t for i in places if (t := _token_at(begins, firm[i] - left)) >= 0), None)
                if first is None or last is None or first >= last:
                    continue
                start = left + int(begins[first])
                if done < start:
                    parts.append(self.encode(raw[done:start].decode()))
                parts.append(ids[first:last])
                done = left + int(begins[last])
            if done < end:
                parts.append(self.encode(raw[done:end].decode()))
            yield np.concatenate(parts) if parts else np.zeros(0, np.int32)


def _token_at(begins: np.ndarray, place: int) -> int:
    """The token that begins at a byte, or -1 when the byte is inside one."""
    token = int(begins.searchsorted(place))
    return token if begins[token] == place else -1


def _firm_places(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where a token begins whatever stands further away: at a single space
    between a visible ASCII character and an ASCII letter or digit."""
    if len(data) < 3:
        return np.zeros(0, np.int64)
    before, at, after = data[:-2], data[1:-1], data[2:] | 32
    firm = (at == 32) & (before > 32) & (before < 127)
    firm &= ((after >= 97) & (after <= 122)) | ((data[2:] >= 48) & (data[2:] <= 57))
    places = np.flatnonzero(firm) + 1
    return places[~np.isin(places, np.concatenate([offsets, offsets - 1]))]


_GEAR = np.random.default_rng(3).integers(0, 2**32, 256, dtype=np.uint32)


def _chunk_cuts(data: np.ndarray) -> np.ndarray:
    """Cuts chosen by a rolling hash of the 32 bytes before them, never inside a character."""
    rolled = _GEAR[data]
    for span in (1, 2, 4, 8, 16):
        if len(rolled) > span:
            rolled[span:] += rolled[:-span] << np.uint32(span)
    cuts = np.flatnonzero(rolled >> np.uint32(32 - CHUNK_BITS) == 0) + 1
    cuts = cuts[cuts < len(data)]
    return cuts[data[cuts] & 0xC0 != 0x80]


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def encoded_documents(documents: DataFrame, vocabulary: str | None = None, keep: tuple[str, ...] = ()) -> DataFrame:
    """``doc_id``, ``n_tokens`` and ``tokens`` (array of ids) of each document,
    then the columns named in ``keep``.

    ``vocabulary`` is the path of a byte-level BPE tokenizer's JSON file, by
    default the one in the folder TOKENIZER_DIR. A NULL or empty text has no
    tokens. A very long text is encoded like any other; a very long run of white
    space in it only takes more time. An empty table gives an empty result.
    """
    bpe = ByteBPE.from_file(vocabulary or default_vocabulary())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in text_slices(batch.column("text")):
                tokens = list(bpe.encode_all(data, offsets))
                counts = pa.array([len(t) for t in tokens], pa.int64())
                lists = pa.array(tokens, pa.list_(pa.int32()))
                ids, *kept = (batch.column(c).slice(first, len(tokens)) for c in ("doc_id", *keep))
                yield pa.RecordBatch.from_arrays([ids, counts, lists, *kept], names=["doc_id", "n_tokens", "tokens", *keep])

    kinds = {c: documents.schema[c].dataType.simpleString() for c in ("doc_id", *keep)}
    schema = ", ".join([f"doc_id {kinds['doc_id']}, n_tokens long, tokens array<int>", *[f"{c} {kinds[c]}" for c in keep]])
    return documents.select("doc_id", "text", *keep).mapInArrow(run, schema)


def coding_digests(documents: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """For each document the number of its tokens, and SHA-256 digests of their
    ids (decimal, joined by commas) and of the text decoded from them, to compare
    the coding of two runs or tokenizers. Odd texts and tables are treated as by
    :func:`encoded_documents`."""
    bpe = ByteBPE.from_file(vocabulary or default_vocabulary())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in text_slices(batch.column("text")):
                counts, of_ids, of_texts = [], [], []
                for ids in bpe.encode_all(data, offsets):
                    counts.append(len(ids))
                    of_ids.append(hashlib.sha256(bpe.id_list(ids)).hexdigest())
                    of_texts.append(hashlib.sha256(bpe.decode(ids).encode()).hexdigest())
                columns = [batch.column("doc_id").slice(first, len(counts)), pa.array(counts, pa.int64())]
                columns += [pa.array(of_ids, pa.string()), pa.array(of_texts, pa.string())]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string"
    return documents.select("doc_id", "text").mapInArrow(run, schema)
