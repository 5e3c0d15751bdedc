"""Exact nearest neighbours of binary codes by multi-index hashing.

A code is cut into segments, each with an index of its own over all codes. A code
at distance ``d`` differs by at most ``d / segments`` bits in some segment. So a
search looks up the query's segments, then all values one bit away, then two, and
so on. A query is done when it has found as many codes as it needs within the
distance up to which everything must have been seen.

An index is divided by the first bits of the segment, and a query goes only to
those parts that its radius reaches. More codes make more parts, not larger ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leavescreen.llm.storage import checkpointed

SEGMENT_BITS = 16
# Codes in one part of an index.
PART_CODES = 8192
# Lookups or codes that a task compares at once.
PROBES_AT_ONCE = 500_000
MOST_TASKS = 20_000


def sign_codes(vectors: DataFrame, key: str, vector: str) -> DataFrame:
    """``id`` and ``code``: a bit for each component, set where it is above zero.

    Vectors that are NULL have no code and are left out."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("vector")
            codes = [np.packbits(np.asarray(v.values.fill_null(0)) > 0).tobytes() for v in lists]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(codes, pa.binary())], names=["id", "code"])

    rows = vectors.select(F.col(key).cast("long").alias("id"), F.col(vector).alias("vector"))
    return rows.where("id is not null and vector is not null").mapInArrow(run, "id long, code binary")


@cache
def _flips(bits: int, flipped: int) -> np.ndarray:
    """All values of so many bits with so many of them set."""
    return np.array([sum(1 << b for b in c) for c in combinations(range(bits), flipped)], np.uint16)


def _segments(codes: pa.Array) -> np.ndarray:
    """Codes of one length as rows of segment values."""
    return np.frombuffer(b"".join(codes.to_pylist()), ">u2").astype(np.uint16).reshape(len(codes), -1)


class SegmentPart:
    """Codes whose values in one segment share the first bits, found by the other ``bits``."""

    def __init__(self, rows: pa.Table, segment: int, bits: int):
        self.rows, self.segment, self.bits = rows, segment, bits
        self._codes = _segments(rows.column("code").combine_chunks())
        self._first_ids = rows.column("first_id").to_numpy()
        last = self._codes[:, segment] & (2**bits - 1)
        self._order = np.argsort(last, kind="stable")
        self._begins = np.searchsorted(last[self._order], np.arange(2**bits + 1))
        self._longest = int(np.diff(self._begins).max())

    def _probe(self, queries: np.ndarray, flipped: int, radius: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(query, code, distance) of codes that differ from a query by ``radius``
        bits in this segment, ``flipped`` of them among the last ones, and that no
        smaller radius and no earlier segment has found."""
        last = queries[:, self.segment] & (2**self.bits - 1)
        values = (last[:, None] ^ _flips(self.bits, flipped)[None, :]).astype(np.int64)
        first = self._begins[values].ravel()
        count = self._begins[values + 1].ravel() - first
        at = np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum())
        found, of = self._order[at], np.repeat(np.repeat(np.arange(len(queries)), values.shape[1]), count)
        apart = np.bitwise_count(self._codes[found] ^ queries[of])
        new = (apart[:, : self.segment] > radius).all(1) & (apart[:, self.segment :] >= radius).all(1)
        return of[new], found[new], apart[new].sum(1, dtype=np.int64)

    def search(self, asked: pa.RecordBatch, radius: int, k: int) -> Iterator[pa.RecordBatch]:
        """The ``k`` nearest codes of this part that the radius adds for each query."""
        queries, flipped, limits = (
            _segments(asked.column("code")), asked.column("flipped").to_numpy(), asked.column("farthest").to_numpy()
        )
        for few in np.unique(flipped):
            rows, lookups = np.flatnonzero(flipped == few), len(_flips(self.bits, int(few)))
            step = max(PROBES_AT_ONCE // max(lookups, min(lookups * self._longest, len(self._codes))), 1)
            for i in range(0, len(rows), step):
                own = rows[i : i + step]
                of, found, apart = self._probe(queries[own], int(few), radius)
                near = apart <= limits[own][of]
                of, found, apart = of[near], found[near], apart[near]
                order = np.lexsort((self._first_ids[found], apart, of))
                of = of[order]
                best = order[np.arange(len(of)) - np.searchsorted(of, of) < k]
                of = of[np.arange(len(of)) - np.searchsorted(of, of) < k]
                codes = self.rows.take(pa.array(found[best]))
                columns = [asked.column("code").take(pa.array(own[of])), *(codes.column(c).combine_chunks() for c in ("code", "first_id", "ids"))]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(apart[best], pa.int32())], names=["query", "code", "first_id", "ids", "distance"])


_FOUND = "query binary, code binary, first_id long, ids int, distance int"


def _search_parts(radius: int, bits: int, k: int):
    """Search sorted rows, in which the codes of each part come before its queries.
    A task holds one part and one batch of queries."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, held, part = None, [], None
        for batch in batches:
            keys = np.stack([batch.column(c).to_numpy(zero_copy_only=False).astype(np.int64) for c in ("segment", "bucket", "part", "asks")], 1)
            cuts = np.flatnonzero((keys[1:] != keys[:-1]).any(1)) + 1
            for begin, end in zip([0, *cuts], [*cuts, len(keys)], strict=True):
                if begin == end:
                    continue
                piece, key = batch.slice(begin, end - begin), tuple(keys[begin, :3])
                if key != current:
                    current, held, part = key, [], None
                if not keys[begin, 3]:
                    held.append(piece)
                    continue
                if part is None:
                    part, held = SegmentPart(pa.Table.from_batches(held), int(key[0]), bits), []
                yield from part.search(piece, radius, k)

    return run


def _in_segments(codes: DataFrame, segments: int, first_bits: int) -> DataFrame:
    """A row for each segment of a code, with the first bits of its value as ``bucket``."""
    rows = codes.withColumn("segment", F.explode(F.sequence(F.lit(0), F.lit(segments - 1))))
    value = F.conv(F.hex(F.expr("substring(code, 2 * segment + 1, 2)")), 16, 10).cast("int")
    return rows.withColumn("bucket", F.shiftright(value, SEGMENT_BITS - first_bits))


def _nearest(found: DataFrame, k: int) -> DataFrame:
    best = Window.partitionBy("query").orderBy("distance", "first_id")
    return found.withColumn("_place", F.row_number().over(best)).where(F.col("_place") <= k).drop("_place")


def _search(codes: DataFrame, queries: DataFrame, segments: int, k: int) -> DataFrame:
    """The ``k`` nearest of the distinct ``codes`` (``code``, ``first_id``, ``ids``)
    for each of the distinct ``queries`` (``code``), one radius after another."""
    totals = codes.agg(F.count("*"), F.sum("ids")).first()
    first_bits = min(max(totals[0] // PART_CODES, 0).bit_length(), SEGMENT_BITS)
    last_bits, needed = SEGMENT_BITS - first_bits, min(k, totals[1])
    index = _in_segments(codes, segments, first_bits)
    sizes = checkpointed(
        index.groupBy("segment", "bucket").agg(F.ceil(F.count("*") / PART_CODES).cast("int").alias("parts"))
    )
    tasks = min(sizes.agg(F.sum("parts")).first()[0], MOST_TASKS)
    # Most buckets have one part. Where a bucket has more, its codes are dealt out, and queries go to each part.
    index = checkpointed(
        index.join(sizes, ["segment", "bucket"]).withColumn("part", F.expr("cast(pmod(xxhash64(code), parts) as int)"))
        .select("segment", "bucket", "part", F.lit(False).alias("asks"), "code", "first_id", "ids", F.lit(0).alias("flipped"), F.lit(0).alias("farthest"))
    )
    waiting = queries.withColumn("farthest", F.lit(segments * SEGMENT_BITS))
    best = None
    for radius in range(SEGMENT_BITS + 1):
        reached = [v for v in range(2**first_bits) if 0 <= radius - v.bit_count() <= last_bits]
        if not reached:
            continue
        asked = _in_segments(waiting, segments, first_bits).withColumn("_flip", F.explode(F.lit(np.array(reached, np.int32))))
        asked = asked.withColumn("bucket", F.col("bucket").bitwiseXOR(F.col("_flip"))).join(sizes, ["segment", "bucket"])
        asked = asked.withColumn("part", F.explode(F.expr("sequence(0, parts - 1)"))).select(
            "segment", "bucket", "part", F.lit(True).alias("asks"), "code", F.lit(0).cast("long").alias("first_id"),
            F.lit(0).alias("ids"), (F.lit(radius) - F.bit_count("_flip")).alias("flipped"), "farthest",
        )
        place = ["segment", "bucket", "part"]
        rows = index.unionByName(asked).repartition(tasks, *place).sortWithinPartitions(*place, "asks")
        found = rows.mapInArrow(_search_parts(radius, last_bits, k), _FOUND)
        best = checkpointed(_nearest(found if best is None else best.unionByName(found), k))
        # All codes up to this distance have been seen: the others differ by more than the radius in every segment.
        covered = F.col("distance") < segments * (radius + 1)
        state = best.groupBy(F.col("query").alias("code")).agg(
            F.sum(F.when(covered, F.col("ids")).otherwise(0)).alias("within"), F.count("*").alias("n"), F.max("distance").alias("last")
        )
        waiting = waiting.select("code").join(state, "code", "left").where(F.coalesce("within", F.lit(0)) < needed)
        farthest = F.when(F.col("n") >= k, F.col("last")).otherwise(segments * SEGMENT_BITS)
        waiting = checkpointed(waiting.select("code", farthest.alias("farthest")))
        if waiting.isEmpty():
            break
    return best


def nearest_codes(codes: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` codes with the smallest Hamming distance to each query.

    Both tables have ``id`` and ``code`` (binary). Returns ``query_id``,
    ``rank`` (from 1), ``neighbour_id`` and ``distance``; ties go to the smaller
    id. A query is not its own neighbour. With fewer than ``k`` others, all are
    returned. Repeated rows count once; of several codes with one id, the smallest
    counts. Shorter codes are filled up with zero bits. Empty tables give an empty
    result.

    Equal codes are searched once, however many rows share them.
    """
    width = max(codes.select("code").union(queries.select("code")).agg(F.max(F.length("code"))).first()[0] or 0, 2)
    width += width % 2
    filled = F.expr(f"rpad(code, {width}, x'00')").alias("code")
    codes, queries = (checkpointed(t.groupBy("id").agg(F.min("code").alias("code")).select("id", filled)) for t in (codes, queries))
    # A query may find itself, so one more is needed. No code needs more of its ids than that.
    most = k + 1
    first = Window.partitionBy("code").orderBy("id")
    ids = checkpointed(codes.withColumn("_place", F.row_number().over(first)).where(F.col("_place") <= most).drop("_place"))
    distinct = checkpointed(ids.groupBy("code").agg(F.min("id").alias("first_id"), F.count("*").cast("int").alias("ids")))
    if distinct.isEmpty() or queries.isEmpty():
        return queries.sparkSession.createDataFrame([], "query_id long, rank int, neighbour_id long, distance int")
    best = _search(distinct, queries.select("code").distinct(), width * 8 // SEGMENT_BITS, most)
    near = best.select("query", "code", "distance").join(ids, "code")
    nearer = Window.partitionBy("query").orderBy("distance", "id")
    near = near.withColumn("_place", F.row_number().over(nearer)).where(F.col("_place") <= most)
    found = F.sort_array(F.collect_list(F.struct("distance", "id"))).alias("found")
    # Stored, so that the queries that share one code can be split between tasks.
    answers = checkpointed(near.groupBy("query").agg(found))
    others = F.slice(F.filter("found", lambda x: x["id"] != F.col("query_id")), 1, k)
    rows = queries.withColumnRenamed("id", "query_id").join(answers, F.col("code") == F.col("query"))
    rows = rows.select("query_id", F.posexplode(others).alias("_at", "_of"))
    return rows.select(
        "query_id", (F.col("_at") + 1).alias("rank"), F.col("_of.id").alias("neighbour_id"), F.col("_of.distance").alias("distance")
    )


def similar_embeddings(embeddings: DataFrame, k: int = 10) -> DataFrame:
    """Neighbours of every vector whose id is divisible by 20, among all vectors."""
    codes = checkpointed(sign_codes(embeddings, "vec_id", "embedding"))
    return nearest_codes(codes, codes.where("id % 20 = 0"), k)
