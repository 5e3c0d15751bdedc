"""From raw documents to token ids: the steps that prepare a training corpus.

Each stage takes the documents its predecessor kept. All but the last return
the columns of ``documents``; the last returns each document's tokens. Readers of
Parquet files may change the rows' order, so the mixture's order is also kept as
data: its stage adds a column with each document's place, which the last returns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from leavescreen.llm.bpe import encoded_documents
from leavescreen.llm.mixing import in_mixed_order
from leavescreen.llm.near_dedup import without_near_copies
from leavescreen.llm.personal_data import without_personal_data
from leavescreen.llm.quality import good_documents
from leavescreen.llm.storage import read_corpus, stored

# The column with a document's slot and place in the mixture.
PLACE = "place_in_mixture"


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules."""
    return good_documents(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return without_near_copies(docs)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind."""
    return without_personal_data(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sort the documents so that every prefix has the target mixture, and add
    each one's place in that order."""
    return in_mixed_order(docs, place_as=PLACE)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Turn the texts into token ids. Sorted by ``slot`` (NULL last) and
    ``place``, every prefix has the target mixture."""
    return encoded_documents(docs.select("doc_id", "text", f"{PLACE}.*"), keep=("slot", "place"))


STAGES = [
    ("quality rules", keep_good_documents),
    ("near copies", drop_near_copies),
    ("personal data", mask_personal_data),
    ("source mixture", mix_sources),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``; each result is stored as
    Parquet in the shared folder and read again by the next stage."""
    docs = read_corpus(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
