"""Near-duplicate documents by MinHash, checked on full shingle sets.

1. A document is the set of its distinct word shingles. Documents with equal
   sets count as one from here on.
2. Each of many universal hash functions keeps its smallest value over the set.
   Two sets agree in a minimum with the probability of their similarity.
3. The minima are cut into bands. Sets that agree in a whole band share a
   bucket and are compared with the bucket's centre, the set with the most company.
4. A comparison first estimates the similarity from all minima, then counts
   the shingles that both full sets have.
5. Links form groups by connected components. Sets around the same centre that
   still lie in different groups are then compared with each other, in blocks,
   so that no link is lost because neither side is the centre. Those outside the
   largest group meet all others; the members of the largest need not meet each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leavescreen.llm.storage import checkpointed, restored_id, row_id
from leavescreen.llm.words import SpanHasher, byte_hasher, mixed, split_words, text_slices, window_hashes
from leavescreen.operators.components import components

BANDS = 30
BAND_ROWS = 5
# Two sets of the least similarity that counts pass the estimate unless it is off
# by this much, six standard deviations of an estimate from 150 minima.
ESTIMATE_SLACK = 0.2
# Blocks of sets that are compared with each other hold about so many shingles.
BLOCK_SHINGLES = 400_000
# Arrays of about this many bytes stay in a core's cache while they are hashed.
HASHED_BYTES = 400_000

_draw = np.random.default_rng(5)
_MULTIPLIERS = _draw.integers(0, 2**63, BANDS * BAND_ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SHIFTS = _draw.integers(0, 2**63, BANDS * BAND_ROWS, dtype=np.uint64)


def shingle_sets(data: np.ndarray, offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle fingerprints of each text, and each text's bounds in them."""
    words = split_words(data, offsets, byte_hasher(data, lower=True))
    hashes, starts = window_hashes(words, width)
    short = np.flatnonzero((words.counts > 0) & (words.counts < width))
    if len(short):
        begins = words.bounds[short]
        hashes = np.concatenate([hashes, SpanHasher(words.hashes)(begins, words.bounds[short + 1])])
        starts = np.concatenate([starts, begins])
        order = np.argsort(starts, kind="stable")
        hashes, starts = hashes[order], starts[order]
    bounds = np.searchsorted(starts, words.bounds)
    for begin, end in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
        hashes[begin:end].sort()
    fresh = np.ones(len(hashes), bool)
    fresh[1:] = hashes[1:] != hashes[:-1]
    fresh[bounds[:-1][bounds[:-1] < bounds[1:]]] = True
    return hashes[fresh], np.concatenate([[0], np.cumsum(fresh)])[bounds]


def _set_ids(shingles: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """A fingerprint of each whole set."""
    return SpanHasher(shingles)(bounds[:-1], bounds[1:])


def minima(shingles: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """A row for each hash function, a column for each (non-empty) set."""
    out = np.empty((len(_MULTIPLIERS), len(begins)), np.uint64)
    values = np.empty_like(shingles)
    for i, (times, plus) in enumerate(zip(_MULTIPLIERS, _SHIFTS, strict=True)):
        np.multiply(shingles, times, out=values)
        np.add(values, plus, out=values)
        np.minimum.reduceat(values, begins, out=out[i])
    return out


def _signatures(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in text_slices(batch.column("text"), HASHED_BYTES):
                shingles, bounds = shingle_sets(data, offsets, width)
                sizes = np.diff(bounds)
                full = np.flatnonzero(sizes)
                n = len(sizes)
                sets = _set_ids(shingles, bounds)
                bands: list = [None] * n
                signed = np.zeros((0, len(_MULTIPLIERS)), np.int16)
                if len(full):
                    least = minima(shingles, bounds[full])
                    keys = np.stack(
                        [
                            mixed((least[b : b + BAND_ROWS] * _MULTIPLIERS[:BAND_ROWS, None]).sum(axis=0) + np.uint64(b))
                            for b in range(0, len(least), BAND_ROWS)
                        ],
                        axis=1,
                    ).view(np.int64)
                    signed = np.ascontiguousarray((least >> np.uint64(48)).astype(np.uint16).T).view(np.int16)
                    for i, at in enumerate(full.tolist()):
                        bands[at] = keys[i]
                ends = np.concatenate([[0], np.cumsum(sizes > 0)]).astype(np.int32) * len(_MULTIPLIERS)
                signatures = pa.ListArray.from_arrays(pa.array(ends), pa.array(signed.ravel()))
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("id").slice(first, n),
                        pa.array(sizes, pa.int64()),
                        pa.array(sets.view(np.int64)),
                        pa.array(bands, pa.list_(pa.int64())),
                        signatures,
                    ],
                    names=["id", "n_shingles", "set_id", "bands", "signature"],
                )

    return run


def _full_sets(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in text_slices(batch.column("text")):
                shingles, bounds = shingle_sets(data, offsets, width)
                sets = pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(shingles.view(np.int64)))
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("set_id").slice(first, len(sets)),
                        pa.array(_set_ids(shingles, bounds).view(np.int64)),
                        sets,
                    ],
                    names=["owner", "set_id", "shingles"],
                )

    return run


def _links_in_block(percent: int):
    """Compare the sets that ask with all sets of a chunk, where they lie in different components."""

    def run(block: pa.Table) -> pa.Table:
        sets = block.column("set_id").to_numpy()
        of = block.column("component").to_numpy()
        asks = np.asarray(block.column("asks"))
        rows = [np.sort(x.values.to_numpy()) for x in block.column("shingles").combine_chunks()]
        found: list[tuple[int, int]] = []
        met = np.flatnonzero(~asks)
        if len(met) and asks.any():
            sizes = np.array([len(rows[j]) for j in met])
            bounds = np.concatenate([[0], np.cumsum(sizes)])[:-1]
            shingles = np.concatenate([rows[j] for j in met])
            for i in np.flatnonzero(asks).tolist():
                own = rows[i]
                held = own[np.minimum(np.searchsorted(own, shingles), len(own) - 1)] == shingles
                common = np.add.reduceat(held.astype(np.int32), bounds)
                near = (100 * common >= percent * (sizes + len(own) - common)) & (of[met] != of[i])
                found += [(int(sets[i]), int(sets[j])) for j in met[near]]
        a, b = zip(*found, strict=True) if found else ((), ())
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return run


def _candidates(signed: DataFrame) -> DataFrame:
    """Pairs of a set ``a`` and the centre ``b`` of a bucket that both are in."""
    members = signed.select("set_id", F.explode("bands").alias("bucket"))
    shared = (
        members.groupBy("bucket")
        .agg(F.min("set_id").alias("least"), F.max("set_id").alias("most"), F.count("*").alias("n"))
        .where("least != most")
    )
    members = checkpointed(members.join(shared.select("bucket", "n"), "bucket").distinct())
    company = members.groupBy("set_id").agg(F.sum("n").alias("company"))
    members = members.select("bucket", "set_id").join(company, "set_id")
    centres = members.groupBy("bucket").agg(F.max(F.struct("company", "set_id")).alias("top"))
    paired = members.join(centres, "bucket").select(F.col("set_id").alias("a"), F.col("top.set_id").alias("b"))
    return paired.where("a != b").distinct()


class _Comparison:
    """Finds which sets are similar enough, on signatures and full sets."""

    def __init__(self, texts: DataFrame, signed: DataFrame, width: int, percent: int):
        self._texts = texts
        self._width = width
        self._percent = percent
        self._signed = signed.where("n_shingles > 0")
        self._owners = self._signed.groupBy("set_id").agg(F.min("id").alias("id"))

    def _full_sets(self, named: DataFrame) -> DataFrame:
        """``set_id`` and ``shingles`` of the sets named, from their texts.

        A set comes twice where a document does. No aggregate follows, so a join
        with a set that has very many partners can be split between tasks."""
        owners = self._owners.join(named.distinct(), "set_id", "left_semi")
        texts = self._texts.join(owners, "id").select("set_id", "text")
        sets = texts.mapInArrow(_full_sets(self._width), "owner long, set_id long, shingles array<long>")
        return sets.where("owner = set_id").drop("owner")

    def with_centres(self, pairs: DataFrame) -> DataFrame:
        """The pairs (``a``, ``b``) whose similarity reaches the percentage."""
        likely = checkpointed(self._likely(pairs))
        sets = self._full_sets(likely.select(F.col("a").alias("set_id")).union(likely.select("b")))
        common = F.size(F.array_intersect("of_a", "of_b"))
        compared = (
            likely.join(sets.toDF("a", "of_a"), "a")
            .join(sets.toDF("b", "of_b"), "b")
            .select("a", "b", "size_a", "size_b", common.alias("common"))
        )
        union = F.col("size_a") + F.col("size_b") - F.col("common")
        return compared.where(100 * F.col("common") >= self._percent * union).select("a", "b")

    def _likely(self, pairs: DataFrame) -> DataFrame:
        named = pairs.select(F.col("a").alias("set_id")).union(pairs.select("b")).distinct()
        known = self._signed.select("set_id", "n_shingles", "signature").join(named, "set_id", "left_semi")
        # Stored for the same reason: signatures are small.
        known = checkpointed(known.dropDuplicates(["set_id"]))
        smaller, larger = F.least("size_a", "size_b"), F.greatest("size_a", "size_b")
        agreed = F.expr("size(filter(zip_with(sign_a, sign_b, (x, y) -> x = y), same -> same))")
        return (
            pairs.join(known.toDF("a", "size_a", "sign_a"), "a")
            .join(known.toDF("b", "size_b", "sign_b"), "b")
            .where(100 * smaller >= self._percent * larger)
            .where(agreed >= int((self._percent / 100 - ESTIMATE_SLACK) * BANDS * BAND_ROWS))
            .select("a", "b", "size_a", "size_b")
        )

    def around_centres(self, pairs: DataFrame, groups: DataFrame) -> DataFrame:
        """Links between sets that share a centre but no component yet."""
        sizes = self._signed.select("set_id", "n_shingles").distinct()
        members = (
            pairs.select(F.col("a").alias("set_id"), F.col("b").alias("centre"))
            .join(groups.withColumnRenamed("node", "set_id"), "set_id", "left")
            .withColumn("component", F.coalesce("component", "set_id"))
            .join(sizes, "set_id")
        )
        parts = members.groupBy("centre", "component").agg(F.count("*").alias("n"), F.sum("n_shingles").alias("size"))
        all_size = F.sum("size").alias("all")
        split = (
            parts.groupBy("centre")
            .agg(F.count("*").alias("parts"), all_size, F.max(F.struct("n", "size", "component")).alias("largest"))
            .where("parts > 1")
            .select(
                "centre",
                F.col("largest.component").alias("largest"),
                F.ceil(F.col("all") / BLOCK_SHINGLES).cast("int").alias("chunks"),
                F.ceil((F.col("all") - F.col("largest.size")) / BLOCK_SHINGLES).cast("int").alias("asking_chunks"),
            )
        )
        members = checkpointed(members.join(checkpointed(split), "centre"))

        def dealt(rows: DataFrame, asks: bool) -> DataFrame:
            own, other = ("asking_chunks", "chunks") if asks else ("chunks", "asking_chunks")
            chunk = F.expr(f"cast(pmod(xxhash64(set_id), {own}) as int)").alias("own")
            every = F.explode(F.expr(f"sequence(0, {other} - 1)")).alias("other")
            rows = rows.select("centre", "set_id", "component", F.lit(asks).alias("asks"), chunk, every)
            return rows.withColumnsRenamed({"own": "i", "other": "j"} if asks else {"own": "j", "other": "i"})

        blocks = dealt(members.where("component != largest"), True).unionByName(dealt(members, False))
        blocks = blocks.join(self._full_sets(members.select("set_id")), "set_id")
        return blocks.groupBy("centre", "i", "j").applyInArrow(_links_in_block(self._percent), "a long, b long")


def near_groups(documents: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``id``, ``n_shingles`` and ``component_id`` of each document.

    Documents are linked when their sets of ``width``-word shingles (A-Z count
    as a-z) share at least ``percent`` of their union; ``component_id`` is the
    smallest id that links lead to. A text with fewer words is one shingle. One
    without words, or NULL, is linked with nothing. An empty table gives an
    empty result. NULL ids count as one id below all others.
    """
    texts = documents.select(row_id("doc_id").alias("id"), "text")
    schema = "id long, n_shingles long, set_id long, bands array<long>, signature array<short>"
    signed = checkpointed(texts.mapInArrow(_signatures(width), schema))
    compare = _Comparison(texts, signed, width, percent)
    pairs = checkpointed(_candidates(signed))
    links = checkpointed(compare.with_centres(pairs))
    more = checkpointed(compare.around_centres(pairs, components(links)))
    groups = components(links.union(more))

    labelled = (
        signed.select("id", "n_shingles", "set_id")
        .join(groups.withColumnRenamed("node", "set_id"), "set_id", "left")
        .withColumn("component", F.coalesce("component", "set_id"))
    )
    # A group is named after its smallest document.
    names = labelled.where("n_shingles > 0").groupBy("component").agg(F.min("id").alias("component_id"))
    named = labelled.join(names, "component", "left")
    own = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("id"))
    return named.select("id", "n_shingles", own.alias("component_id"))


def document_groups(documents: DataFrame, width: int = 3, percent: int = 85) -> DataFrame:
    """Each document's near-duplicate group, and whether it is the one to keep."""
    return near_groups(documents, width, percent).select(
        restored_id("id").alias("doc_id"),
        "n_shingles",
        restored_id("component_id").alias("component_id"),
        (F.col("id") == F.col("component_id")).alias("kept"),
    )


def without_near_copies(documents: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """The documents without those that have a near copy with a smaller id.

    Rows that share an id are one document: they stay or go together."""
    dropped = near_groups(documents, width, percent).where("id != component_id").select("id")
    return documents.join(dropped, row_id("doc_id") == dropped["id"], "left_anti")
