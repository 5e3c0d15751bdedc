"""Shared lines against counting them plainly. All texts are made up for the tests."""

import hashlib
import random

import numpy as np
import pytest

from leavescreen.llm import line_dedup
from leavescreen.llm.cuckoo import CuckooFilter
from leavescreen.llm.line_dedup import LineIndex, common_lines_dropped, without_common_lines

BLANKS = " \t\n\v\f\r"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plainly(texts):
    """doc_id -> (lines, dropped, rest) by the definition."""

    def key(line):
        return line.strip(BLANKS).translate(LOWER)

    holders = {}
    for doc, text in texts.items():
        for line in (text or "").split("\n"):
            holders.setdefault(key(line), set()).add(doc)
    common = {k: max(d) for k, d in holders.items() if len(k) >= 20 and len(d) >= 3}
    out = {}
    for doc, text in texts.items():
        lines = (text or "").split("\n")
        kept = [line for line in lines if common.get(key(line), doc) == doc]
        out[doc] = (len(lines), len(lines) - len(kept), "\n".join(kept))
    return out


def invented(count, seed=1):
    draw = random.Random(seed)
    shared = [f"{'Ä' * (n % 5)}Shared line number {n}" + "é" * (n % 4) for n in range(12)] + ["x" * 19, "é" * 19, "é" * 20, "", " " * 20]
    texts = {}
    for doc in range(count):
        lines = [draw.choice(shared) if draw.random() < 0.6 else f"own line {doc} {i} of this text" for i in range(draw.randrange(9))]
        texts[doc] = "\n".join(draw.choice(["", " ", "\t\r"]) + draw.choice([line, line.upper().replace("É", "é")]) for line in lines)
    return texts | {count: None, count + 1: "\n\n", count + 2: "\x1c" + shared[0], count + 3: shared[1] * 30_000 + "\n" + shared[1]}


def rows_of(frame):
    return {r["doc_id"]: (r["n_lines"], r["n_dropped"], r["kept"]) for r in frame.collect()}


def test_same_lines_go_as_by_plain_counting(spark):
    texts = invented(80)
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(5)
    expected = plainly(texts)
    assert sum(n for _, n, _ in expected.values()) > 50
    found = {r["doc_id"]: tuple(r)[1:] for r in common_lines_dropped(docs).collect()}
    assert found == {d: (a, b, hashlib.sha256(rest.encode()).hexdigest()) for d, (a, b, rest) in expected.items()}


@pytest.mark.parametrize("shard_lines", [line_dedup.SHARD_LINES, 2])
def test_removing_documents_undoes_adding_them(spark, monkeypatch, shard_lines):
    monkeypatch.setattr(line_dedup, "SHARD_LINES", shard_lines)
    monkeypatch.setattr(line_dedup, "PIECE_ROWS", 40)
    texts = invented(60, seed=2)

    def frame(some):
        return spark.createDataFrame([(d, texts[d]) for d in some], "doc_id long, text string")

    index = LineIndex(spark)
    early, late = [d for d in texts if d % 3], [d for d in texts if d % 3 == 0]
    index.add(frame(early))
    assert rows_of(without_common_lines(frame(early), index)) == plainly({d: texts[d] for d in early})
    index.add(frame(late))
    assert rows_of(without_common_lines(frame(texts), index)) == plainly(texts)
    index.remove(spark.createDataFrame([(d,) for d in [*late, 10**6]], "doc_id long"))
    assert rows_of(without_common_lines(frame(early), index)) == plainly({d: texts[d] for d in early})
    index.remove(frame(early))
    assert index.common.count() == 0


def test_nulls_repeats_and_empty_tables(spark):
    line = "A line that all of them hold"
    rows = [(1, line, "x"), (1, line, "x"), (2, line, "x"), (None, line, "x"), (None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, key string")
    found = sorted((r["doc_id"] or 0, r["n_dropped"]) for r in common_lines_dropped(docs).collect())
    assert found == [(0, 0), (0, 1), (1, 1), (1, 1), (2, 0)]
    assert common_lines_dropped(docs.where("doc_id = 1")).where("n_dropped > 0").count() == 0
    assert common_lines_dropped(docs.limit(0)).count() == 0


def test_filter_never_misses_a_key_and_forgets_others():
    keys = np.random.default_rng(1).integers(0, 2**64, (3000, 2), dtype=np.uint64)
    kept = CuckooFilter(1024)
    kept.add(keys)
    assert not kept.full and kept.holds(keys).all()
    kept = CuckooFilter(1024, kept.to_bytes())
    kept.discard(keys[:2000])
    assert kept.holds(keys[2000:]).all() and kept.holds(keys[:2000]).mean() < 0.01
    kept.add(np.vstack([keys, keys]))
    assert kept.full and kept.holds(keys).all() and CuckooFilter(1024, kept.to_bytes()).full
