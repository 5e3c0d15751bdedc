"""Cutting a corpus into shards that all have the mixture of the whole.

Rows are shuffled by a seed and ranked within their source. A row's fractional
rank, (2 * rank + 1) / (2 * rows of the source), spreads every source evenly
over 0 to 1. Sorted by it, any contiguous run holds each source in proportion,
so equal cuts give shards that match the mixture to within a row or so for each
source, and whose row counts differ by one at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leavescreen.llm.ranking import PARTS, piece, ranked, shuffle_key
from leavescreen.llm.storage import checkpointed

# A row's weight beyond its text, for ids and lengths in the shard file.
ROW_OVERHEAD_BYTES = 16


def proportional_shards(
    rows: DataFrame, source: str, keys: list[str], shards: int, seed: int = 17
) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) and ``slot`` (gapless from 0 in each shard).

    ``keys`` name a row; rows with equal keys are interchangeable. A NULL
    source is a source of its own. An empty table gives an empty result. With
    fewer rows than shards, some shards stay empty.
    """
    shuffled = rows.withColumn("_key", shuffle_key(seed, *keys)).withColumn("_piece", piece("_key"))
    # The next step counts these rows and then ranks them: it reads them twice.
    placed = checkpointed(
        ranked(shuffled, source, "_piece", ["_key", *keys]).withColumn(
            "_share", (2 * F.col("place") + 1) / (2 * F.col("group_rows"))
        ).drop("_piece", "place", "group_rows")
    ).withColumn("_stretch", F.floor(F.col("_share") * PARTS).cast("int"))
    # One row for each of PARTS stretches, whatever the table's size.
    sizes = placed.groupBy("_stretch").agg(F.count("*").alias("_size"))
    everything = Window.partitionBy(F.lit(0))
    earlier = everything.orderBy("_stretch").rowsBetween(Window.unboundedPreceding, -1)
    begins = sizes.select(
        "_stretch",
        F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_begin"),
        F.sum("_size").over(everything).alias("_all"),
    )
    within = Window.partitionBy("_stretch").orderBy("_share", source, "_key", *keys)
    place = F.col("_begin") + F.row_number().over(within) - 1
    return (
        placed.join(F.broadcast(begins), "_stretch")
        .withColumn("_place", place)
        .withColumn("shard", F.expr(f"_place * {shards} div _all").cast("int"))
        .withColumn("slot", F.col("_place") - F.expr(f"(shard * _all + {shards} - 1) div {shards}"))
        .drop("_stretch", "_begin", "_all", "_place", "_share", "_key")
    )


def sharded_documents(documents: DataFrame, shards: int = 40, seed: int = 17) -> DataFrame:
    """Each document's shard and slot, with its size and checksum.

    A null text counts as empty. The texts themselves are read once and not
    shuffled.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = documents.select(
        "doc_id",
        "source",
        (F.octet_length(text) + ROW_OVERHEAD_BYTES).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
    )
    return proportional_shards(rows, "source", ["doc_id", "text_crc32"], shards, seed).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "source",
    )
