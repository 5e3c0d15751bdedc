"""Ranked search for documents that share rare terms with a query.

Documents are searched in blocks. A block has a posting list for each term of
the queries: the documents that hold it, and what the term adds to the score of
each, its impact. A sparse table gives the highest impact within any range of a
list in two look-ups. For an interval of documents, those maxima add up to a
bound on every score in it. So the search takes the interval with the highest
bound first, scores the document with the highest impact there, and goes on with
the intervals on both sides. It ends when no bound reaches the k-th best score.

What a term adds depends on the whole collection, so terms are counted first.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leavescreen.llm.storage import restored_id, row_id
from leavescreen.llm.words import byte_hasher, split_words, text_slices

# Terms consist of ASCII letters and digits and of all other characters beyond ASCII.
TERM_BYTES = np.array([chr(b).isalnum() if b < 128 else True for b in range(256)])
# Queries are searched for in groups with about so many characters.
QUERY_CHARS = 1_000_000
# Documents are indexed together until they have so many terms.
BLOCK_TERMS = 1_500_000
# An interval with so few postings is scored as a whole.
FEW_POSTINGS = 4096


def _postings(texts: pa.Array, terms: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """For slices of texts: the first row, each text's number of terms, and the
    documents (from 0), terms (places in ``terms``) and frequencies of its postings."""
    for first, data, offsets in text_slices(texts):
        words = split_words(data, offsets, byte_hasher(data, lower=True), TERM_BYTES)
        at = np.searchsorted(terms, words.hashes)
        known = np.flatnonzero(terms[np.minimum(at, len(terms) - 1)] == words.hashes)
        of = np.searchsorted(words.bounds, known, side="right") - 1
        keys, counts = np.unique(of * len(terms) + at[known], return_counts=True)
        yield first, words.counts, keys // len(terms), keys % len(terms), counts


def term_hashes(texts: list[str]) -> list[np.ndarray]:
    """The sorted distinct fingerprints of each text's terms."""
    found = []
    for _, data, offsets in text_slices(pa.array(texts, pa.string())):
        words = split_words(data, offsets, byte_hasher(data, lower=True), TERM_BYTES)
        found += [np.unique(words.hashes[b:e]) for b, e in zip(words.bounds[:-1], words.bounds[1:], strict=True)]
    return found


@dataclass
class Collection:
    """What scores depend on: documents with a term, all terms with repeats, and
    the weight of each term."""

    documents: int
    terms: int
    weights: np.ndarray

    @classmethod
    def counted(cls, documents: int, terms: int, holders: np.ndarray) -> Collection:
        weights = np.floor(1000 * np.log((2 * documents + 2) / (2 * holders + 1))).astype(np.int64)
        return cls(documents, terms, weights)

    def impacts(self, terms: np.ndarray, counts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """What each posting adds to its document's score. Terms that repeat add
        less and less; those of long documents count for less."""
        return self.weights[terms] * (1_000_000_000 * counts // (1000 * counts + 8 * lengths))

    def relative_lengths(self, counts: np.ndarray) -> np.ndarray:
        """Document lengths in hundredths of the average, drawn towards it by a tenth."""
        return np.array([10 + 90 * n * self.documents // self.terms for n in counts.tolist()], np.int64)


class PostingIndex:
    """Posting lists of a block with a range-maximum table over their impacts."""

    def __init__(self, documents: np.ndarray, terms: np.ndarray, impacts: np.ndarray, n_documents: int, n_terms: int):
        order = np.lexsort((documents, terms))
        self._n = n_documents
        self.documents, self.impacts = documents[order], impacts[order]
        self._keys = terms[order] * n_documents + self.documents
        self._begins = np.searchsorted(terms[order], np.arange(n_terms + 1))
        # Level j holds the place of the highest of 2**j impacts. Lists stand one
        # after the other, and a range never leaves its list.
        self._levels = [np.arange(len(order), dtype=np.int32)]
        longest = int(np.diff(self._begins).max(initial=0))
        while 2 ** len(self._levels) <= longest:
            half, below = 2 ** (len(self._levels) - 1), self._levels[-1]
            self._levels.append(self._higher(below[:-half], below[half:]))

    def _higher(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return np.where(self.impacts[a] >= self.impacts[b], a, b)

    def _highest(self, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The place of the highest impact in each (non-empty) range."""
        levels = np.frexp(ends - begins)[1] - 1
        out = np.empty(len(begins), np.int64)
        for level in np.unique(levels).tolist():
            at = np.flatnonzero(levels == level)
            table = self._levels[level]
            out[at] = self._higher(table[begins[at]], table[ends[at] - 2**level])
        return out

    def search(self, terms: np.ndarray, names: np.ndarray, k: int, best: list[tuple[int, int]]) -> None:
        """Bring ``best``, a heap of (score, -document), up to date with this block."""
        turn = 0
        frontier: list = []

        def push(begins: np.ndarray, ends: np.ndarray, of: np.ndarray) -> None:
            nonlocal turn
            some = begins < ends
            if some.any():
                begins, ends, of = begins[some], ends[some], of[some]
                tops = self._highest(begins, ends)
                turn += 1
                heapq.heappush(frontier, (-int(self.impacts[tops].sum()), turn, begins, ends, of, tops))

        def offer(document: int, score: int) -> None:
            if score > 0:
                entry = (score, -int(names[document]))
                if len(best) < k:
                    heapq.heappush(best, entry)
                elif entry > best[0]:
                    heapq.heapreplace(best, entry)

        push(self._begins[terms], self._begins[terms + 1], terms)
        while frontier:
            bound, _, begins, ends, of, tops = heapq.heappop(frontier)
            if len(best) == k and -bound < best[0][0]:
                return
            sizes = ends - begins
            if sizes.sum() <= FEW_POSTINGS:
                at = np.repeat(begins - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
                documents, places = np.unique(self.documents[at], return_inverse=True)
                scores = np.zeros(len(documents), np.int64)
                np.add.at(scores, places, self.impacts[at])
                least = best[0][0] if len(best) == k else 1
                for i in np.flatnonzero(scores >= least).tolist():
                    offer(documents[i], int(scores[i]))
                continue
            document = self.documents[tops[self.impacts[tops].argmax()]]
            at = np.searchsorted(self._keys, of * self._n + document)
            holds = (at < ends) & (self.documents[np.minimum(at, len(self.documents) - 1)] == document)
            offer(document, int(self.impacts[at[holds]].sum()))
            push(begins, at, of)
            push(at + holds, ends, of)


def _counts(terms: np.ndarray):
    """How many documents hold each term; in the row without a term, how many
    documents have one and how many terms there are in all."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        holders, documents, total = np.zeros(len(terms), np.int64), 0, 0
        for batch in batches:
            for _, lengths, _, of, _ in _postings(batch.column("text"), terms):
                holders += np.bincount(of, minlength=len(terms))
                documents += int((lengths > 0).sum())
                total += int(lengths.sum())
        seen = np.flatnonzero(holders)
        yield pa.RecordBatch.from_arrays(
            [pa.array([None, *seen.tolist()], pa.int64()), pa.array([documents, *holders[seen].tolist()]), pa.array([total] + [0] * len(seen))],
            names=["term", "holders", "total"],
        )

    return run


def _searched(terms: np.ndarray, queries: list[np.ndarray], collection: Collection, k: int):
    """The best documents of a task for each query (its number)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: list[list[tuple[int, int]]] = [[] for _ in queries]
        held: list[tuple[np.ndarray, ...]] = []
        names: list[np.ndarray] = []
        size = 0

        def search_block() -> None:
            columns = [np.concatenate(c) for c in zip(*held, strict=True)]
            ids = np.concatenate(names)
            index = PostingIndex(*columns, len(ids), len(terms))
            for query, found in zip(queries, best, strict=True):
                index.search(query, ids, k, found)

        for batch in batches:
            ids = batch.column("id").to_numpy()
            for first, lengths, documents, of, counts in _postings(batch.column("text"), terms):
                before = sum(map(len, names))
                relative = collection.relative_lengths(lengths)[documents]
                held.append((documents + before, of, collection.impacts(of, counts, relative)))
                names.append(ids[first : first + len(lengths)])
                size += int(lengths.sum())
                if size > BLOCK_TERMS:
                    search_block()
                    held, names, size = [], [], 0
        if held:
            search_block()
        rows = [(query, -name, score) for query, found in enumerate(best) for score, name in found]
        columns = list(zip(*rows, strict=True)) or [(), (), ()]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["query", "id", "score"])

    return run


def ranked_documents(documents: DataFrame, queries: DataFrame, key: str = "item_id", k: int = 10) -> DataFrame:
    """The ``k`` documents with the highest score for each query.

    ``queries`` has ``text`` and the column ``key``; texts with the same key are one
    query. Returns ``key``, ``rank`` (from 1), ``doc_id`` and ``score``. Equal
    scores go by ascending ``doc_id``, NULL first. Documents that score 0 are left out, so a
    query without terms, or whose terms occur nowhere, has no rows. Each row
    of ``documents`` is a document of its own; a NULL text has no terms. Empty
    tables give an empty result.
    """
    texts = documents.select(row_id("doc_id").alias("id"), "text")
    asked = queries.groupBy(F.col(key).alias("key")).agg(F.array_join(F.array_sort(F.collect_set("text")), "\n").alias("text"))
    size = asked.agg(F.sum(F.length("text"))).first()[0] or 0
    groups = size // QUERY_CHARS + 1
    kind = queries.schema[key].dataType.simpleString()
    spark = documents.sparkSession
    out = spark.createDataFrame([], f"{key} {kind}, rank int, doc_id long, score long")
    for group in range(groups):
        # A group is small by construction, whatever the number of queries.
        rows = asked.where(F.pmod(F.xxhash64("key"), F.lit(groups)) == group).collect()
        hashes = term_hashes([r["text"] for r in rows])
        terms = np.unique(np.concatenate(hashes)) if hashes else np.zeros(0, np.uint64)
        if not len(terms):
            continue
        counted = texts.mapInArrow(_counts(terms), "term long, holders long, total long")
        counts = {r["term"]: r for r in counted.groupBy("term").agg(F.sum("holders").alias("holders"), F.sum("total").alias("total")).collect()}
        if None not in counts or not counts[None]["total"]:
            continue
        holders = np.array([counts[t]["holders"] if t in counts else 0 for t in range(len(terms))])
        collection = Collection.counted(counts[None]["holders"], counts[None]["total"], holders)
        places = [np.searchsorted(terms, h) for h in hashes]
        found = texts.mapInArrow(_searched(terms, places, collection, k), "query long, id long, score long")
        best = Window.partitionBy("query").orderBy(F.desc("score"), "id")
        top = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
        names = spark.createDataFrame([(i, r["key"]) for i, r in enumerate(rows)], f"query long, {key} {kind}")
        out = out.union(top.join(F.broadcast(names), "query").select(key, "rank", restored_id("id").alias("doc_id"), "score"))
    return out
