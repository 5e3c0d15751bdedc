"""Removing passages that appeared earlier in the corpus.

A passage of WINDOW words or more that occurs twice is an internal node, at
least that deep, of the corpus's suffix tree. The tree is built in parts:

1. Each suffix belongs to the part named by a prefix of PREFIX words. Of the
   prefixes that start within a window, the one with the smallest fingerprint
   names the part. Equal windows therefore meet in the same part, and
   neighbouring windows mostly go there together, as one row.
2. A part keeps the suffixes whose prefix occurs more than once, and sorts them
   by their path of WINDOW words. Suffixes with equal paths hang below the same
   deep node; the earliest keeps its words and the others mark theirs.
3. Marked windows return to their documents as stretches of words to remove.

A phrase that many documents hold in different surroundings would make a part
too large for a task. So windows are counted first, and large parts are split by
the path of the whole window, which is equal for equal windows.

Only windows that are new within a batch of many documents are sent on. So
however many copies a passage has, each part gets it once a batch at most.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leavescreen.llm.words import SpanHasher, mixed, split_words, text_slices, window_hashes

WINDOW = 20
PREFIX = 6
# Bytes of a path's fingerprint. Two of all 2 ** 64 paths are only taken for each
# other when they differ, meet in a part and agree in all bits.
PATH_BYTES = 8
# Parts are searched together while their rows have fewer bytes than this.
TOGETHER_BYTES = 16_000_000
# Windows are compared within so many at once before they are sent on.
WINDOWS_AT_ONCE = 1_500_000
# Parts are counted in so many groups. A group with more windows than a task
# should hold of one part has its parts split.
PART_GROUPS = 1 << 17
PART_WINDOWS = 2_000_000


def _runs(*breaks: np.ndarray) -> np.ndarray:
    """Where runs begin, given for each break whether a row differs from the one before."""
    begins = np.ones(len(breaks[0]) + 1, bool)
    begins[1:] = np.logical_or.reduce(breaks)
    return np.flatnonzero(begins)


def _stretches(ids: np.ndarray, starts: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge windows that start word after word: ``id``, first word, end."""
    if not len(ids):
        return ids, starts, starts
    order = np.lexsort((starts, ids))
    ids, starts = ids[order], starts[order]
    begins = _runs(ids[1:] != ids[:-1], starts[1:] > starts[:-1] + 1)
    lasts = np.append(begins[1:], len(ids)) - 1
    return ids[begins], starts[begins], starts[lasts] + window


def _later(paths: np.ndarray, ids: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which windows are the earliest of their path, and which repeat an earlier one.

    A window listed twice (a repeated row) doesn't repeat itself."""
    order = np.lexsort((starts, ids, paths))
    heads = np.zeros(len(order), np.int64)
    begins = _runs(paths[order[1:]] != paths[order[:-1]])
    heads[begins] = begins
    first = order[np.maximum.accumulate(heads)]
    repeats = (ids[first] != ids[order]) | (starts[first] != starts[order])
    return order[begins], order[repeats]


def _least_prefix(hashes: np.ndarray, window: int) -> np.ndarray:
    """For each window start, the smallest fingerprint of the prefixes inside it."""
    at = np.arange(max(len(hashes) - PREFIX + 1, 0))
    least = SpanHasher(hashes)(at, at + PREFIX)
    span, wide = 1, window - PREFIX + 1
    while span < wide:
        step = min(span, wide - span)
        least = np.minimum(least[:-step], least[step:])
        span += step
    return least


_PART_ROW = "part long, id long, start int, stop int, paths binary"


def _part_group(parts: np.ndarray) -> np.ndarray:
    return (mixed(parts) % np.uint64(PART_GROUPS)).astype(np.int64)


def _suffixes(window: int, large: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.take(pc.sort_indices(batch.column("doc_id")))
            doc_ids = batch.column("doc_id").to_numpy()
            found, held = [], 0
            for first, data, offsets in text_slices(batch.column("text")):
                if held > WINDOWS_AT_ONCE:
                    yield _part_rows(*(np.concatenate(x) for x in zip(*found, strict=True)), window, large)
                    found, held = [], 0
                words = split_words(data, offsets)
                paths, starts = window_hashes(words, window)
                if len(paths):
                    owner = np.searchsorted(words.bounds, starts, side="right") - 1
                    parts = _least_prefix(words.hashes, window)[starts]
                    found.append((paths, parts, doc_ids[first + owner], starts - words.bounds[owner]))
                    held += len(paths)
            if found:
                yield _part_rows(*(np.concatenate(x) for x in zip(*found, strict=True)), window, large)

    return run


def _part_sizes(window: int):
    """How many windows a task sends to each group of parts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sizes = np.zeros(PART_GROUPS, np.int64)
        for rows in _suffixes(window, np.zeros(0, np.int64))(batches):
            sent = pc.binary_length(rows.column("paths")).to_numpy() // PATH_BYTES
            groups = _part_group(rows.column("part").to_numpy().view(np.uint64))
            sizes += np.bincount(groups, sent, PART_GROUPS).astype(np.int64)
        groups = np.flatnonzero(sizes)
        yield pa.RecordBatch.from_arrays([pa.array(groups), pa.array(sizes[groups])], names=["group", "size"])

    return run


def _part_rows(
    paths: np.ndarray, parts: np.ndarray, ids: np.ndarray, starts: np.ndarray, window: int, large: np.ndarray
) -> pa.RecordBatch:
    """Rows with the windows to compare, and with stretches that repeat within the batch (no paths)."""
    fresh, repeated = _later(paths, ids, starts)
    gone, gone_from, gone_to = _stretches(ids[repeated], starts[repeated], window)
    fresh.sort()
    paths, parts, ids, starts = paths[fresh], parts[fresh], ids[fresh], starts[fresh]
    if len(large):
        parts = np.where(np.isin(_part_group(parts), large), mixed(parts ^ mixed(paths)), parts)
    begins = _runs(parts[1:] != parts[:-1], ids[1:] != ids[:-1], starts[1:] != starts[:-1] + 1)
    offsets = np.concatenate([begins, [len(paths)], np.full(len(gone), len(paths))]).astype(np.int32) * PATH_BYTES
    blobs = pa.Array.from_buffers(
        pa.binary(), len(begins) + len(gone), [None, pa.py_buffer(offsets), pa.py_buffer(paths.astype("<u8"))]
    )
    return pa.RecordBatch.from_arrays(
        [
            pa.array(np.concatenate([parts[begins], mixed(gone.astype(np.uint64))]).view(np.int64)),
            pa.array(np.concatenate([ids[begins], gone])),
            pa.array(np.concatenate([starts[begins], gone_from]).astype(np.int32)),
            # Where a row has paths, their number tells the end.
            pa.array(np.concatenate([np.zeros(len(begins)), gone_to]).astype(np.int32)),
            blobs,
        ],
        names=["part", "id", "start", "stop", "paths"],
    )


def _whole_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rows, which come sorted by part, put together to tables of whole parts."""
    held: list[pa.RecordBatch] = []
    size = 0
    for batch in batches:
        held.append(batch)
        size += batch.nbytes
        if size < TOGETHER_BYTES:
            continue
        rows = pa.Table.from_batches(held)
        parts = rows.column("part").to_numpy()
        open_from = int((parts != parts[-1]).nonzero()[0].max(initial=-1)) + 1
        if open_from:
            yield rows.slice(0, open_from)
            held = rows.slice(open_from).to_batches()
            size = sum(b.nbytes for b in held)
    if held:
        yield pa.Table.from_batches(held)


def _repeats(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _whole_parts(batches):
            ids, starts, stops = _repeated_in(rows, window)
            columns = [pa.array(ids), pa.array(starts.astype(np.int32)), pa.array(stops.astype(np.int32))]
            yield pa.RecordBatch.from_arrays(columns, names=["id", "start", "stop"])

    return run


def _repeated_in(rows: pa.Table, window: int) -> tuple[np.ndarray, ...]:
    """Stretches (id, start, stop) that repeat earlier text, from whole parts."""
    parts, ids, starts, stops = (rows.column(c).to_numpy() for c in ("part", "id", "start", "stop"))
    sizes = pc.binary_length(rows.column("paths")).to_numpy() // PATH_BYTES
    gone = sizes == 0
    out = [(ids[gone], starts[gone], stops[gone])]

    # Suffixes whose prefix occurs once have no deep node above them.
    order = np.flatnonzero(~gone)
    if len(order):
        same = parts[order[1:]] == parts[order[:-1]]
        order = order[np.append(same, False) | np.append(False, same)]
    if len(order):
        blob = b"".join(rows.column("paths").take(pa.array(order)).to_pylist())
        paths, sizes = np.frombuffer(blob, "<u8"), sizes[order]
        within = np.arange(len(paths)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        all_ids, all_starts = np.repeat(ids[order], sizes), np.repeat(starts[order], sizes) + within
        _, repeated = _later(paths, all_ids, all_starts)
        out.append(_stretches(all_ids[repeated], all_starts[repeated], window))
    return tuple(np.concatenate(x) for x in zip(*out, strict=True))


def suffixes_in_parts(texts: DataFrame, window: int = WINDOW, part_windows: int = PART_WINDOWS) -> DataFrame:
    """Rows of _PART_ROW; no part has more than ``part_windows`` different windows."""
    sizes = texts.mapInArrow(_part_sizes(window), "group long, size long").groupBy("group").agg(F.sum("size").alias("size"))
    large = np.array([r["group"] for r in sizes.where(F.col("size") > part_windows).collect()], np.int64)
    return texts.mapInArrow(_suffixes(window, large), _PART_ROW)


def repeated_stretches(documents: DataFrame, window: int = WINDOW, part_windows: int = PART_WINDOWS) -> DataFrame:
    """``id``, ``start``, ``stop``: stretches of words (end exclusive, may
    overlap) covered by windows that also start earlier in the corpus."""
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id is not null")
    suffixes = suffixes_in_parts(texts, window, part_windows)
    by_part = suffixes.repartition("part").sortWithinPartitions("part")
    return by_part.mapInArrow(_repeats(window), "id long, start int, stop int")


def _kept_words(text: str | None, gone: list | None) -> tuple[int, int, bytes]:
    """Words of a text, how many are removed, and the others joined by spaces."""
    # On bytes, split() cuts at the separators of a word and at nothing else.
    words = (text or "").encode().split()
    if not gone:
        return len(words), 0, b" ".join(words)
    keep = np.ones(len(words), bool)
    for stretch in gone:
        keep[stretch["start"] : stretch["stop"]] = False
    return len(words), int(len(words) - keep.sum()), b" ".join(compress(words, keep.tolist()))


def _cleaned(with_text: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(batch.column("text"), batch.column("gone"), strict=True)
            done = [_kept_words(text.as_py(), gone.as_py()) for text, gone in rows]
            columns = [batch.column("doc_id"), pa.array([d[0] for d in done], pa.int64()), pa.array([d[1] for d in done], pa.int64())]
            if with_text:
                columns.append(pa.array([d[2] for d in done], pa.binary()).cast(pa.string()))
            else:
                columns.append(pa.array([hashlib.sha256(d[2]).hexdigest() for d in done], pa.string()))
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_words", "n_removed", "kept"])

    return run


def without_repeats(documents: DataFrame, window: int = WINDOW, with_text: bool = True) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_removed`` and ``kept``: the remaining words joined by
    spaces, or their SHA-256 without ``with_text``.

    The earliest occurrence (smallest doc_id, then position) of a passage stays.
    Windows are judged on the input. A NULL text has no words. Rows that repeat a
    document whole count once and get equal results; rows without a doc_id keep
    all their words and cover none. An empty table gives an empty result.
    """
    gone = repeated_stretches(documents, window).groupBy("id").agg(F.collect_list(F.struct("start", "stop")).alias("gone"))
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    joined = texts.join(gone, F.col("doc_id") == F.col("id"), "left").select("doc_id", "text", "gone")
    return joined.mapInArrow(_cleaned(with_text), "doc_id long, n_words long, n_removed long, kept string")


def repeated_passages(documents: DataFrame) -> DataFrame:
    """How much of each document repeats earlier text, and a digest of the rest."""
    return without_repeats(documents, with_text=False).withColumnRenamed("kept", "kept_sha256")
