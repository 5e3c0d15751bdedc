"""Dropping lines that many documents share, such as menus and license notes.

A :class:`LineIndex` is extended and reduced document by document:

* The exact table counts references. It has a row for each load, line and
  document, +1 when the document came and -1 when it left. Their sums say how many
  documents hold a line now, and which is the last. So a removal undoes an
  addition completely.
* Lines that enough documents hold are *common*. Sharded cuckoo filters keep
  them in two bytes each, and forget a line when it is no longer common.
* To clean documents, their lines meet the filters first. Most lines are not
  common and go no further. The few others are looked up in the exact table.

A line that a large share of all documents hold is counted before it is sent,
and its shard is dealt out over many tasks, each with a copy of the filter.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leavescreen.llm.cuckoo import CuckooFilter
from leavescreen.llm.storage import checkpointed, restored_id, row_id

# The white space that doesn't count at a line's ends.
BLANKS = b" \t\n\v\f\r"
# A shard's filter has room for twice as many lines; beyond that, shards are split.
SHARD_LINES = 100_000
FILTER_BUCKETS = 1 << 16
# References that meet one copy of a filter.
PIECE_ROWS = 1_000_000

_REFERENCE = "id long, key binary"


def line_key(line: bytes, least_chars: int) -> bytes | None:
    """16 bytes that stand for a line whatever its case (A-Z) and outer blanks,
    or None for a line that is too short to count."""
    line = line.strip(BLANKS)
    if len(line) < least_chars or len(line) < 4 * least_chars and len(line.decode()) < least_chars:
        return None
    return hashlib.blake2b(line.lower(), digest_size=16).digest()


def _lines_of(text: str | None) -> list[bytes]:
    return (text or "").encode().split(b"\n")


def _references(least_chars: int):
    """Each document's distinct line keys."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, keys = [], []
            for doc, text in zip(batch.column("id").to_pylist(), batch.column("text"), strict=True):
                own = {line_key(line, least_chars) for line in _lines_of(text.as_py())} - {None}
                ids += [doc] * len(own)
                keys += own
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(keys, pa.binary())], names=["id", "key"])

    return run


def _numbers(keys: pa.Array) -> np.ndarray:
    """Keys as rows of two 64-bit numbers."""
    return np.frombuffer(b"".join(keys.to_pylist()), np.uint64).reshape(-1, 2)


def _shard(shards: int):
    """A key's shard, by bytes that its place in the filter doesn't depend on."""
    return F.pmod(F.xxhash64("key"), F.lit(shards)).cast("int")


def _updated(key: tuple, changes: pa.Table, stored: pa.Table) -> pa.Table:
    """A shard's filter after lines became common or ceased to be."""
    kept = CuckooFilter(FILTER_BUCKETS, stored.column("filter")[0].as_py() if stored.num_rows else None)
    became = changes.column("common").to_numpy()
    keys = _numbers(changes.column("key"))
    kept.discard(keys[~became])
    kept.add(keys[became])
    return pa.table({"shard": pa.array([key[0].as_py()], pa.int32()), "filter": pa.array([kept.to_bytes()], pa.binary())})


def _perhaps_common(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """References that pass the filter of their shard, whose row comes before them."""
    current: CuckooFilter | None = None
    for batch in batches:
        heads = np.flatnonzero(np.asarray(batch.column("filter").is_valid())).tolist()
        passed = np.zeros(len(batch), bool)
        for begin, end in zip([0, *heads], [*heads, len(batch)], strict=True):
            if begin in heads:
                current = CuckooFilter(FILTER_BUCKETS, batch.column("filter")[begin].as_py())
                begin += 1
            if current and begin < end:
                passed[begin:end] = current.holds(_numbers(batch.column("key").slice(begin, end - begin)))
        yield batch.select(["id", "key"]).filter(pa.array(passed))


class LineIndex:
    """Knows which lines at least ``least_docs`` documents hold.

    Lines count from ``least_chars`` characters on, without outer blanks and
    with A-Z as a-z. Rows that share an id are one document.
    """

    def __init__(self, spark: SparkSession, least_docs: int = 3, least_chars: int = 20):
        self.least_docs = least_docs
        self.least_chars = least_chars
        self._loads = spark.createDataFrame([], f"{_REFERENCE}, change int")
        self.common = spark.createDataFrame([], "key binary, n_docs long, last long")
        self._filters = spark.createDataFrame([], "shard int, filter binary")
        self._shards = 0

    def _lines(self, documents: DataFrame) -> DataFrame:
        rows = documents.select(row_id("doc_id").alias("id"), "text")
        return rows.mapInArrow(_references(self.least_chars), _REFERENCE)

    def add(self, documents: DataFrame) -> None:
        """Count the lines of new documents."""
        self._count(checkpointed(self._lines(documents).withColumn("change", F.lit(1))))

    def remove(self, doc_ids: DataFrame) -> None:
        """Forget documents, given by their ``doc_id``. Ids that are unknown change nothing."""
        gone = doc_ids.select(row_id("doc_id").alias("id")).distinct()
        held = self._loads.join(gone, "id", "left_semi").groupBy("id", "key").agg(F.sum("change").alias("n"))
        self._count(checkpointed(held.where("n > 0").select("id", "key", (-F.col("n")).cast("int").alias("change"))))

    def _count(self, load: DataFrame) -> None:
        """Bring the exact table and the filters up to date with a load."""
        touched = load.select("key").distinct()
        first = self._shards == 0
        rows = load if first else self._loads.union(load).join(touched, "key", "left_semi")
        self._loads = load if first else self._loads.union(load)
        held = rows.groupBy("key", "id").agg(F.sum("change").alias("n")).where("n > 0")
        counts = held.groupBy("key").agg(F.count("*").alias("n_docs"), F.max("id").alias("last"))
        now = checkpointed(counts.where(F.col("n_docs") >= self.least_docs))
        before, same = self.common, self.common.join(touched, "key", "left_anti")
        self.common = now if first else checkpointed(same.union(now))

        total = self.common.count()
        if total > 2 * SHARD_LINES * self._shards or first:
            # More shards than before: the exact table fills new filters.
            self._shards = total // SHARD_LINES + 1
            self._filters = self._filters.limit(0)
            changes = self.common.select("key", F.lit(True).alias("common"))
        else:
            became = now.join(before, "key", "left_anti").select("key", F.lit(True).alias("common"))
            ceased = before.join(touched, "key", "left_semi").join(now, "key", "left_anti")
            changes = became.union(ceased.select("key", F.lit(False)))
        changes = changes.withColumn("shard", _shard(self._shards))
        both = changes.groupBy("shard").cogroup(self._filters.groupBy("shard"))
        self._filters = checkpointed(both.applyInArrow(_updated, "shard int, filter binary"))

    def shared_lines(self, documents: DataFrame) -> DataFrame:
        """``id``, ``key`` and ``last`` (the last document that holds the line)
        for each common line of the documents."""
        lines = checkpointed(self._lines(documents).withColumn("shard", _shard(self._shards or 1)))
        # As many rows as there are shards.
        sizes = F.broadcast(
            lines.groupBy("shard").agg(F.ceil(F.count("*") / PIECE_ROWS).cast("int").alias("pieces"))
        )
        dealt = lines.join(sizes, "shard").withColumn("piece", F.expr("cast(pmod(xxhash64(id), pieces) as int)"))
        copies = self._filters.join(sizes, "shard").select(
            "shard", F.explode(F.expr("sequence(0, pieces - 1)")).alias("piece"), "filter"
        )
        met = dealt.select("shard", "piece", "id", "key").unionByName(copies, allowMissingColumns=True)
        # NULL sorts first, so each filter stands before the lines it is asked about.
        met = met.repartition("shard", "piece").sortWithinPartitions("shard", "piece", F.col("key").isNotNull())
        perhaps = met.select("id", "key", "filter").mapInArrow(_perhaps_common, _REFERENCE)
        return perhaps.join(self.common, "key").select("id", "key", "last")


def _cleaned(least_chars: int, with_text: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, dropped, kept = [], [], []
            for text, gone in zip(batch.column("text"), batch.column("gone"), strict=True):
                lines = _lines_of(text.as_py())
                counts.append(len(lines))
                if gone.is_valid:
                    keys = set(gone.as_py())
                    lines = [line for line in lines if line_key(line, least_chars) not in keys]
                dropped.append(counts[-1] - len(lines))
                rest = b"\n".join(lines)
                kept.append(rest.decode() if with_text else hashlib.sha256(rest).hexdigest())
            columns = [batch.column("id"), pa.array(counts, pa.int64()), pa.array(dropped, pa.int64()), pa.array(kept, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, names=["id", "n_lines", "n_dropped", "kept"])

    return run


def without_common_lines(documents: DataFrame, index: LineIndex, with_text: bool = True) -> DataFrame:
    """``doc_id``, ``n_lines``, ``n_dropped`` and ``kept``: the lines that remain, or
    their SHA-256 without ``with_text``.

    A common line stays only in the last document (largest id) that holds it. A
    NULL or empty text is one empty line. A NULL id counts as the smallest. An
    empty table gives an empty result.
    """
    shared = index.shared_lines(documents).where("id != last")
    gone = shared.groupBy(F.col("id").alias("of")).agg(F.collect_set("key").alias("gone"))
    rows = documents.select(row_id("doc_id").alias("id"), "text")
    joined = rows.join(gone, F.col("id") == F.col("of"), "left").select("id", "text", "gone")
    cleaned = joined.mapInArrow(_cleaned(index.least_chars, with_text), "id long, n_lines long, n_dropped long, kept string")
    return cleaned.select(restored_id("id").alias("doc_id"), "n_lines", "n_dropped", "kept")


def common_lines_dropped(documents: DataFrame) -> DataFrame:
    """How many lines each document loses, and a digest of the others."""
    index = LineIndex(documents.sparkSession)
    index.add(documents)
    return without_common_lines(documents, index, with_text=False).withColumnRenamed("kept", "kept_sha256")
