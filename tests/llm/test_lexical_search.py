"""Ranked search against scoring every document. All texts are made up for the tests."""

import math
import random
import re
from collections import Counter

import pytest

from leavescreen.llm import lexical_search
from leavescreen.llm.lexical_search import ranked_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plainly(documents, queries, k=10):
    """Every document scored for every query."""
    terms = [(doc, Counter(TERM.findall((text or "").translate(LOWER)))) for doc, text in documents]
    n_docs, total = sum(bool(t) for _, t in terms), sum(t.total() for _, t in terms)
    holders = Counter(term for _, t in terms for term in t)
    out = []
    for item, text in queries:
        scores = []
        for doc, own in terms:
            length = 10 + 90 * own.total() * n_docs // max(total, 1)
            score = sum(
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holders[t] + 1))) * (10**9 * own[t] // (1000 * own[t] + 8 * length))
                for t in set(TERM.findall((text or "").translate(LOWER))) if own[t]
            )
            scores.append((-score, doc))
        out += [(item, i + 1, doc, -s) for i, (s, doc) in enumerate(sorted(scores)[:k]) if s < 0]
    return out


@pytest.mark.parametrize("few", [lexical_search.FEW_POSTINGS, 3])
def test_same_documents_as_by_scoring_all(spark, monkeypatch, few):
    monkeypatch.setattr(lexical_search, "FEW_POSTINGS", few)
    monkeypatch.setattr(lexical_search, "BLOCK_TERMS", 2000)
    draw = random.Random(6)
    words = [f"w{i}" for i in range(60)] + ["Élan", "élan", "日本", "ABC", "abc", "a b"]

    def text(n):
        return draw.choice([" ", "-", ", "]).join(words[int(draw.paretovariate(0.7)) % len(words)] for _ in range(n))

    documents = [(i, text(draw.randrange(40))) for i in range(400)] + [(400, None), (401, "..."), (402, "w1 " * 50_000)]
    documents += [(500 + i, "rare words that tie") for i in range(15)]
    queries = [(i, text(draw.randrange(12))) for i in range(25)] + [(30, "rare tie"), (31, None), (32, "unheard of"), (33, "RARE w1 w1")]
    docs = spark.createDataFrame(documents, "doc_id long, text string").repartition(3)
    asked = spark.createDataFrame(queries, "item_id long, text string")
    found = [tuple(r) for r in ranked_documents(docs, asked).collect()]
    assert sorted(found) == plainly(documents, queries)


def test_nulls_repeated_queries_and_empty_tables(spark):
    docs = spark.createDataFrame([(None, "red fox", 1), (2, "red fox", 1), (3, "blue", 1)], "doc_id long, text string, score int")
    asked = spark.createDataFrame([(1, "Fox", 0), (1, "Fox", 0), (None, "blue", 0)], "item_id long, text string, rank int")
    found = {(r["item_id"], r["rank"]): r["doc_id"] for r in ranked_documents(docs, asked).collect()}
    assert found == {(1, 1): None, (1, 2): 2, (None, 1): 3}
    assert ranked_documents(docs.limit(0), asked).count() == 0
    assert ranked_documents(docs, asked.limit(0)).count() == 0
