"""Filtering documents by quality measures with thresholds that adapt to each group.

Languages and sources differ in what is normal: how long words are, how often
lines repeat, how many symbols a text has. So each measure's limits come from
the documents of the same language and source. One pass gathers a mergeable
quantile sketch of each measure for each group; limits are read off the
sketches and joined back. The fewer documents a group has, the less certain
its quantiles are, and the wider its limits.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leavescreen.llm.storage import checkpointed
from leavescreen.llm.words import byte_hasher, covered, mixed, split_words, text_slices, window_hashes

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
STYLE_COUNTS = ["n_lines", "n_marks", "n_capitals", "n_echoes"]
SYMBOLS = b"#*$%&|<>"
REPEAT_WIDTH = 8

# Laws that hold for every group.
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30

# The measures with adaptive limits. A document is rejected when a measure lies
# further from the group's median than SPREADS times the group's spread (median
# to the 75th or 25th percentile) and than the slack given here, so that groups
# of very uniform texts don't reject small differences.
MEASURES = {
    "symbol_share": ("n_symbols / word_chars", 0.03),
    "mark_share": ("n_marks / word_chars", 0.08),
    "capital_share": ("n_capitals / word_chars", 0.10),
    "word_length": ("word_chars / n_words", 1.5),
    "repeated_line_share": ("n_dup_lines / n_lines", 0.5),
    "echo_share": ("n_echoes / n_words", 0.15),
}
SPREADS = 6
RANKS = (0.25, 0.5, 0.75)
# Limits of a group of n documents are wider by this part over the root of n:
# about two standard errors of a limit read from n normally distributed values.
WIDENING = 3.4


def text_counts(texts: pa.Array) -> pa.Array:
    """Counts of each whole text, in the order of COUNTS and STYLE_COUNTS."""
    parts = [_slice_counts(data, offsets) for _, data, offsets in text_slices(texts)]
    names = COUNTS + STYLE_COUNTS
    columns = [np.concatenate([p[i] for p in parts]) if parts else np.zeros(0, np.int64) for i in range(len(names))]
    return pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], names=names)


def _slice_counts(data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    n = len(offsets) - 1
    hasher = byte_hasher(data)
    words = split_words(data, offsets, hasher)

    def per_text(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        total = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
        return total[bounds[1:]] - total[bounds[:-1]]

    kind = _BYTE_KINDS[data]
    word_chars = per_text(kind & _CHARACTER != 0, offsets)
    symbols = per_text(kind & _SYMBOL != 0, offsets)
    marks = per_text(kind & _MARK != 0, offsets)
    capitals = per_text(kind & _CAPITAL != 0, offsets)

    # Lines that hold a word, and how many of them differ.
    begins = np.unique(np.concatenate([offsets[:-1], np.flatnonzero(data == 10) + 1]))
    begins = begins[begins < len(data)]
    ends = np.append(begins[1:], len(data))
    ends = np.where((ends > begins) & (data[ends - 1] == 10), ends - 1, ends) if len(data) else ends
    full = np.searchsorted(words.starts, ends) > np.searchsorted(words.starts, begins)
    begins, ends = begins[full], ends[full]
    owner = np.searchsorted(offsets, begins, side="right") - 1
    _, firsts = np.unique(_of_text(hasher(begins, ends), owner), return_index=True)
    lines = np.bincount(owner, minlength=n)
    repeated_lines = lines - np.bincount(owner[firsts], minlength=n)

    hashes, starts = window_hashes(words, REPEAT_WIDTH)
    keys = _of_text(hashes, np.searchsorted(words.bounds, starts, side="right") - 1)
    order = np.argsort(keys)
    equal = keys[order[1:]] == keys[order[:-1]]
    twice = np.zeros(len(keys), bool)
    twice[order[1:][equal]] = True
    twice[order[:-1][equal]] = True
    repeated_words = per_text(covered(len(words.hashes), starts[twice], REPEAT_WIDTH), words.bounds)

    echoes = np.zeros(len(words.hashes), bool)
    echoes[1:] = words.hashes[1:] == words.hashes[:-1]
    first_words = words.bounds[:-1][words.counts > 0]
    echoes[first_words] = False
    style = [lines, marks, capitals, per_text(echoes, words.bounds)]
    return [words.counts, word_chars, symbols, repeated_lines, repeated_words, *style]


def _of_text(hashes: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """Fingerprints that are equal only within the same text."""
    return hashes ^ mixed(owner.astype(np.uint64) + np.uint64(1))


# What each byte counts as. A character counts at its first byte in UTF-8;
# punctuation and capitals are those of ASCII.
_CHARACTER, _SYMBOL, _MARK, _CAPITAL = 1, 2, 4, 8
_BYTE_KINDS = np.array(
    [
        _CHARACTER * (b != 32 and not 9 <= b <= 13 and b & 0xC0 != 0x80)
        + _SYMBOL * (b in SYMBOLS)
        + _MARK * (33 <= b < 127 and not chr(b).isalnum())
        + _CAPITAL * (65 <= b <= 90)
        for b in range(256)
    ],
    np.uint8,
)

def _counts(text: str):
    """Counts of the texts in a column, as a struct."""
    schema = ", ".join(f"{c} long" for c in COUNTS + STYLE_COUNTS)
    # Marked as nondeterministic so that the optimizer evaluates it once for
    # each row instead of once for each use of its counts.
    return F.arrow_udf(text_counts, schema).asNondeterministic()(text)


def base_failed(counts: str = "counts"):
    return (F.col(f"{counts}.n_words") < MIN_WORDS) | (
        100 * F.col(f"{counts}.n_repeat_words") > MAX_REPEAT_PERCENT * F.col(f"{counts}.n_words")
    )


def _measure(name: str):
    above, below = MEASURES[name][0].split(" / ")
    return F.when(F.col("counts.n_words") > 0, F.col(f"counts.{above}") / F.col(f"counts.{below}"))


def group_limits(documents: DataFrame) -> DataFrame:
    """``lang``, ``source`` and for each measure its lower and upper limit.

    Reads all documents once. NULL languages and sources are groups as well.
    """
    judged = documents.select("lang", "source", _counts("text").alias("counts")).where(~base_failed())
    ranks = F.array(*[F.lit(r) for r in RANKS])
    groups = judged.groupBy("lang", "source").agg(
        F.count("*").alias("n"), *[F.kll_sketch_agg_double(_measure(m)).alias(m) for m in MEASURES]
    )
    read = groups.select(
        "lang",
        "source",
        (1 + WIDENING / F.sqrt("n")).alias("wide"),
        *[F.kll_sketch_get_quantile_double(m, ranks).alias(m) for m in MEASURES],
    )
    return read.select(
        F.col("lang").alias("_lang"),
        F.col("source").alias("_source"),
        *[
            F.struct(
                (F.col(m)[1] - F.col("wide") * F.greatest(SPREADS * (F.col(m)[1] - F.col(m)[0]), F.lit(slack))).alias("low"),
                (F.col(m)[1] + F.col("wide") * F.greatest(SPREADS * (F.col(m)[2] - F.col(m)[1]), F.lit(slack))).alias("high"),
            ).alias(f"_{m}")
            for m, (_, slack) in MEASURES.items()
        ],
    )


# A limits table of up to so many groups is sent to all executors (about 100
# bytes each); a larger one is joined by shuffling.
BROADCAST_GROUPS = 100_000


def judged(documents: DataFrame) -> DataFrame:
    """Add ``counts`` (struct), ``base_failed`` and ``kept`` to the documents.

    A null or empty text has no words and fails. An empty table gives an empty
    result. Repeated rows are judged alike.
    """
    limits = checkpointed(group_limits(documents))
    if limits.count() <= BROADCAST_GROUPS:
        limits = F.broadcast(limits)
    normal = [
        _measure(m).between(F.col(f"_{m}.low"), F.col(f"_{m}.high")) for m in MEASURES
    ]
    same_group = F.col("lang").eqNullSafe(F.col("_lang")) & F.col("source").eqNullSafe(F.col("_source"))
    return (
        documents.withColumn("counts", _counts("text"))
        .join(limits, same_group, "left")
        .withColumn("base_failed", base_failed())
        .withColumn("kept", ~F.col("base_failed") & F.coalesce(reduce(lambda a, b: a & b, normal), F.lit(True)))
        .drop("_lang", "_source", *[f"_{m}" for m in MEASURES])
    )


def document_quality(documents: DataFrame) -> DataFrame:
    """Each document's counts and whether it is kept."""
    rows = judged(documents.select("doc_id", "text", "lang", "source"))
    return rows.select("doc_id", *[f"counts.{c}" for c in COUNTS], "base_failed", "kept", "lang", "source")


def good_documents(documents: DataFrame) -> DataFrame:
    """The documents that are kept, with their own columns."""
    rows = documents.select("text", "lang", "source", F.struct("*").alias("_row"))
    return judged(rows).where("kept").select("_row.*")
