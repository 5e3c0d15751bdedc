"""Corpus jobs: one function per operator, taking (spark, tables_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from leavescreen.llm.bpe import coding_digests
from leavescreen.llm.hamming_search import similar_embeddings
from leavescreen.llm.html_text import page_texts
from leavescreen.llm.lexical_search import ranked_documents
from leavescreen.llm.line_dedup import common_lines_dropped
from leavescreen.llm.mixing import mixed_documents
from leavescreen.llm.near_dedup import document_groups
from leavescreen.llm.personal_data import personal_spans
from leavescreen.llm.quality import document_quality
from leavescreen.llm.secret_scan import secret_spans
from leavescreen.llm.sharding import sharded_documents
from leavescreen.llm.storage import read_corpus
from leavescreen.llm.substring_dedup import repeated_passages


def mix_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mixed_documents(read_corpus(spark, tables_dir, "documents"))


def group_near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return document_groups(read_corpus(spark, tables_dir, "documents"))


def scan_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return secret_spans(read_corpus(spark, tables_dir, "documents"))


def code_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return coding_digests(read_corpus(spark, tables_dir, "documents"))


def find_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    return personal_spans(read_corpus(spark, tables_dir, "documents"))


def judge_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    return document_quality(read_corpus(spark, tables_dir, "documents"))


def remove_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return repeated_passages(read_corpus(spark, tables_dir, "documents"))


def search_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return similar_embeddings(read_corpus(spark, tables_dir, "embeddings"))


def shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sharded_documents(read_corpus(spark, tables_dir, "documents"))


def extract_page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return page_texts(read_corpus(spark, tables_dir, "pages"))


def drop_common_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return common_lines_dropped(read_corpus(spark, tables_dir, "documents"))


def search_benchmark_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents most like each benchmark item, which may contain it."""
    return ranked_documents(read_corpus(spark, tables_dir, "documents"), read_corpus(spark, tables_dir, "benchmark"))
