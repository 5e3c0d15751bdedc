"""The corpus pipeline from documents to token ids. All texts are made up for the test."""

import random

import corpus_pipeline
from leavescreen.llm import mixing


def test_result_has_the_order_of_the_mixture(spark, tmp_path, monkeypatch):
    draw = random.Random(3)
    rows = [(i, " ".join(f"w{draw.randrange(10**6)}" for _ in range(30)), "en", "a" if i % 5 else "b", 0) for i in range(900)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    # Small files, so that each stage writes several.
    monkeypatch.setattr(corpus_pipeline, "stored", lambda rows, name, kept=corpus_pipeline.stored: kept(rows, name).repartition(5))
    out = corpus_pipeline.run(spark, str(tmp_path)).collect()
    kept = docs.join(spark.createDataFrame([(r["doc_id"],) for r in out], "doc_id long"), "doc_id")
    expected = [r["doc_id"] for r in mixing.in_mixed_order(kept).collect()]
    assert len(out) > 800
    assert [r["doc_id"] for r in sorted(out, key=lambda r: (r["slot"], r["place"]))] == expected
