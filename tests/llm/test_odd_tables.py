"""Every corpus operator over NULL rows, repeated rows and columns whose names
clash with its own. All texts are made up for the tests."""

import pytest
from pyspark.sql import functions as F

from leavescreen.llm import bpe, hamming_search, html_text, mixing, near_dedup, personal_data, quality
from leavescreen.llm import secret_scan, sharding, substring_dedup

TEXT = " ".join(f"Word{i} and some more" for i in range(20))
ROWS = [
    (1, TEXT, "en", "a", 5), (1, TEXT, "en", "a", 5), (2, TEXT, None, None, None), (None, None, None, None, None),
    (None, TEXT + " mail me@example.com", "en", "a", 5), (None, None, None, None, None), (3, "", "", "", 0),
]
CLASHES = (
    "counts kept base_failed size slot shard law spans place kind component component_id n ids tokens turns weight order"
    " rank start word hash part n_tokens text_crc32 grown_shard on_target doc seed a b id low high group label window"
).split()

PER_ROW = {
    "secrets": secret_scan.secret_spans,
    "codes": bpe.coding_digests,
    "personal data": personal_data.personal_spans,
    "quality": quality.document_quality,
    "shards": sharding.sharded_documents,
    "mixture": mixing.mixed_documents,
    "masked": personal_data.without_personal_data,
    "mixed": mixing.in_mixed_order,
    "encoded": bpe.encoded_documents,
}


@pytest.fixture(scope="module")
def odd(spark):
    docs = spark.createDataFrame(ROWS, "doc_id long, text string, lang string, source string, n_chars long")
    return docs.select("*", *[F.lit("clash").alias(c) for c in CLASHES])


@pytest.mark.parametrize("name", PER_ROW)
def test_one_result_for_each_row(odd, name):
    assert len(PER_ROW[name](odd).collect()) == len(ROWS)


def test_other_columns_stay_as_they_are(odd):
    for step in (
        quality.good_documents, near_dedup.without_near_copies, personal_data.without_personal_data, mixing.in_mixed_order,
    ):
        out = step(odd)
        assert out.columns == odd.columns
        rows = out.collect()
        assert rows and all(r[c] == "clash" for r in rows for c in CLASHES)
        assert step(odd.limit(0)).count() == 0


def test_operators_on_whole_documents(odd):
    groups = near_dedup.document_groups(odd).collect()
    assert {r["doc_id"] for r in groups} == {1, 2, 3, None}
    passages = substring_dedup.repeated_passages(odd).collect()
    assert {r["doc_id"] for r in passages} == {1, 2, 3, None}
    # The first row that holds the text keeps it.
    assert sum(r["n_removed"] > 0 for r in passages) >= 1


def test_pages_and_vectors_with_nulls(spark):
    pages = spark.createDataFrame([(None, None, None, "x"), (1, "u", "<p>" + TEXT, "x"), (1, "u", "<p>" + TEXT, "x")],
                                  "page_id long, url string, html string, text string")
    assert sorted(r["n_chars"] for r in html_text.page_texts(pages).collect()) == [0, len(TEXT), len(TEXT)]
    vectors = spark.createDataFrame([(20, [1.0, -1.0], 1), (21, [1.0, -1.0], 1), (None, [1.0, 1.0], 1), (40, None, 1)],
                                    "vec_id long, embedding array<double>, distance int")
    found = hamming_search.similar_embeddings(vectors, 1).collect()
    assert [(r["query_id"], r["neighbour_id"], r["distance"]) for r in found] == [(20, 21, 0)]
    assert hamming_search.similar_embeddings(vectors.limit(0), 1).count() == 0
