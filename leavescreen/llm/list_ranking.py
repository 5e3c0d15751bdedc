"""Prefix sums along linked lists that are spread over a cluster."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leavescreen.llm.storage import checkpointed

# Lists are shortened until so many nodes are left, which one task follows step by step.
NODES_AT_ONCE = 1 << 17


def _followed(weights: list[str]):
    """The sums before each node, from the heads of the lists on."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        links = {}
        for batch in batches:
            columns = [batch.column(c).to_pylist() for c in ("node", "next", *weights)]
            links |= {node: (after, own) for node, after, *own in zip(*columns, strict=True)}
        later = {after for after, _ in links.values()}
        nodes, sums = [], []
        for node in links.keys() - later:
            total = [0] * len(weights)
            while node is not None:
                nodes.append(node)
                sums.append(total)
                node, own = links[node]
                total = [a + b for a, b in zip(total, own, strict=True)]
        columns = list(zip(*sums, strict=True)) or [[] for _ in weights]
        arrays = [pa.array(nodes, pa.int64()), *(pa.array(list(c), pa.int64()) for c in columns)]
        yield pa.RecordBatch.from_arrays(arrays, names=["node", *weights])

    return run


def sums_along_lists(links: DataFrame, weights: list[str], at_once: int = NODES_AT_ONCE) -> DataFrame:
    """``node`` and, for each column in ``weights``, its sum over the nodes before it.

    ``links`` has a row for each ``node`` (long) with the ``next`` one, NULL at
    a list's end. In each round a node is taken out when a random order puts it
    before both its neighbours; its predecessor takes over its weights. That
    shortens the lists by a third, so all rounds together handle three times the
    nodes. The nodes taken out get their sums from those predecessors, in reverse.
    """
    current = checkpointed(links.select("node", "next", F.struct(*[F.col(w).cast("long").alias(w) for w in weights]).alias("w")))
    rounds = []
    while current.count() > at_once:
        own, after = (F.xxhash64(F.lit(len(rounds)), c) for c in ("node", "next"))
        takes = F.col("next").isNotNull() & (own > after)
        before = current.where(takes).select(F.col("next").alias("at"), F.col("node").alias("taker"), F.col("w").alias("before"))
        given = current.where(~takes).select(F.col("node").alias("at"), F.struct("next", "w").alias("own"))
        # A node is in one of the two tables, so each is kept or taken exactly once.
        met = checkpointed(before.join(given, "at", "full"))
        rounds.append(met.where("taker is not null and own is not null").select("at", "taker", "before"))
        total = F.struct(*[(F.col(f"before.{w}") + F.col(f"own.w.{w}")).alias(w) for w in weights])
        current = met.select(
            F.coalesce("taker", "at").alias("node"),
            F.when(F.col("own").isNull(), F.col("at")).otherwise(F.col("own.next")).alias("next"),
            F.when(F.col("own").isNull(), F.col("before")).when(F.col("taker").isNull(), F.col("own.w")).otherwise(total).alias("w"),
        )
    left = current.select("node", "next", "w.*").repartition(1)
    sums = left.mapInArrow(_followed(weights), ", ".join(["node long", *[f"{w} long" for w in weights]]))
    for taken in reversed(rounds):
        sums = checkpointed(sums)
        found = taken.join(sums, F.col("taker") == F.col("node"))
        sums = sums.union(found.select("at", *[(F.col(w) + F.col(f"before.{w}")).alias(w) for w in weights]))
    return checkpointed(sums)
