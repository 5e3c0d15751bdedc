"""The trie of conversations: which beginnings they share, and what that saves.

Every distinct sequence of first turns is a node. A training run that reads
conversations along the trie reads each shared beginning once.

Sums over subtrees come from an Euler tour. It enters and leaves each node once,
so it is a linked list with two arcs for each node. Prefix sums along that list
give a subtree's sum as the difference between its node's two arcs, however deep
or wide the tree is.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leavescreen.llm.list_ranking import NODES_AT_ONCE, sums_along_lists
from leavescreen.llm.ranking import ranked
from leavescreen.llm.storage import checkpointed

# Turns of a conversation that are put in order in one go.
TURNS_AT_ONCE = 1024
# Children of a node are chained in so many pieces.
PIECES = 1024
# A sequence of turns is known by four sums over its turns' hashes.
_SUMS = ["s1", "s2", "s3", "s4"]
_KEY = ["depth", *_SUMS]


def numbered_turns(conversations: DataFrame) -> DataFrame:
    """Add ``place``, the turn's place in its conversation from 0, and ``group_rows``,
    their number. NULL turns come first; equal ones are ordered by role and text."""
    piece = F.coalesce(F.expr(f"turn div {TURNS_AT_ONCE}"), F.lit(-(2**62)))
    rows = conversations.withColumn("_piece", piece)
    return ranked(rows, "conv_id", "_piece", ["turn", "role", "text"]).drop("_piece")


def _prefixes(turns: DataFrame) -> DataFrame:
    """For each turn, the key of the sequence that ends with it and of the one before."""
    halves = []
    for name in ("_x", "_y"):
        halves += [F.expr(f"shiftrightunsigned({name}, 32)"), F.expr(f"{name} & 4294967295")]
    hashed = turns.select(
        "conv_id", "place", "chars", "last", F.expr(f"place div {TURNS_AT_ONCE}").alias("piece"),
        F.xxhash64("place", "role", "text").alias("_x"), F.xxhash64("text", "role", "place").alias("_y"),
    ).select("*", *[h.alias(s) for h, s in zip(halves, _SUMS, strict=True)])
    earlier = Window.partitionBy("conv_id").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    pieces = hashed.groupBy("conv_id", "piece").agg(*[F.sum(s).alias(s) for s in _SUMS])
    pieces = pieces.select("conv_id", "piece", *[F.coalesce(F.sum(s).over(earlier), F.lit(0)).alias(f"from_{s}") for s in _SUMS])
    up_to = Window.partitionBy("conv_id", "piece").orderBy("place")
    summed = hashed.join(pieces, ["conv_id", "piece"]).select(
        "conv_id", "place", "chars", "last", *_SUMS, *[(F.col(f"from_{s}") + F.sum(s).over(up_to)).alias(f"to_{s}") for s in _SUMS]
    )
    return summed.select(
        "conv_id", (F.col("place") + 1).alias("depth"), "chars", "last",
        *[F.col(f"to_{s}").alias(s) for s in _SUMS], *[(F.col(f"to_{s}") - F.col(s)).alias(f"up_{s}") for s in _SUMS],
    )


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of the ids of each node, which come in order, joined by commas."""
    node, digest = None, hashlib.sha256()
    for batch in batches:
        of, ids = batch.column("node").to_numpy(), batch.column("conv_id").to_pylist()
        begins = [0, *(np.flatnonzero(of[1:] != of[:-1]) + 1).tolist()] if len(of) else []
        nodes, done = [], []
        for begin, end in zip(begins, [*begins[1:], len(of)], strict=False):
            listed = ",".join(map(str, ids[begin:end])).encode()
            if of[begin] == node:
                digest.update(b"," + listed)
                continue
            if node is not None:
                nodes.append(node)
                done.append(digest.hexdigest())
            node, digest = int(of[begin]), hashlib.sha256(listed)
        yield pa.RecordBatch.from_arrays([pa.array(nodes, pa.int64()), pa.array(done, pa.string())], names=["node", "ends_sha256"])
    if node is not None:
        yield pa.RecordBatch.from_arrays([pa.array([node]), pa.array([digest.hexdigest()])], names=["node", "ends_sha256"])


def _next_siblings(nodes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Chain the children of each node: ``node`` and ``sibling`` (NULL for the
    last), and ``parent`` and ``child`` (the first).

    They are chained within pieces and then from piece to piece, so the many
    children of one node need not come together in one task."""
    children = nodes.where("parent is not null").select(
        "node", "parent", F.pmod(F.xxhash64("node"), F.lit(PIECES)).alias("piece")
    )
    inside = Window.partitionBy("parent", "piece").orderBy("node")
    pieces = children.groupBy("parent", "piece").agg(F.min("node").alias("first"), F.max("node").alias("last"))
    across = Window.partitionBy("parent").orderBy("piece")
    joints = pieces.select(F.col("last").alias("node"), F.lead("first").over(across).alias("after"))
    chained = children.withColumn("sibling", F.lead("node").over(inside)).join(joints, "node", "left")
    heads = pieces.groupBy("parent").agg(F.min(F.struct("piece", "first")).alias("head"))
    return (
        chained.select("node", F.coalesce("sibling", "after").alias("sibling")),
        heads.select("parent", F.col("head.first").alias("child")),
    )


def _tour(nodes: DataFrame) -> DataFrame:
    """The Euler tour as links. Node n is entered by arc 2n and left by arc
    2n + 1. Entering a node counts its leaf (itself) and its own savings."""
    siblings, heads = _next_siblings(nodes)
    rows = nodes.join(siblings, "node", "left").join(heads.withColumnRenamed("parent", "node"), "node", "left")
    enter, leave = 2 * F.col("node"), 2 * F.col("node") + 1
    arcs = F.array(
        F.struct(
            enter.alias("node"),
            F.coalesce(2 * F.col("child"), leave).alias("next"),
            F.col("child").isNull().cast("long").alias("leaves"),
            F.col("saved").alias("saved"),
        ),
        F.struct(
            leave.alias("node"),
            F.coalesce(2 * F.col("sibling"), 2 * F.col("parent") + 1).alias("next"),
            F.lit(0).cast("long").alias("leaves"),
            F.lit(0).cast("long").alias("saved"),
        ),
    )
    return rows.select(F.inline(arcs))


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None, at_once: int = NODES_AT_ONCE) -> DataFrame:
    """A row for each node of the trie over ``turns`` (conv_id, turn, role, text).

    ``conv_id`` is the smallest conversation that begins like this and names the
    node together with ``depth``, its number of turns. The root has no turns.
    ``parent_conv_id`` names the parent, NULL for the root; ``n_convs`` counts the
    conversations that begin like this, ``n_children`` and ``n_leaves`` nodes.
    ``saved_tokens`` is what the subtree's conversations share: for each node the
    characters of its last turn, once for every conversation but one.
    ``ends_sha256`` is a digest of the ids of those that end here, in order.

    ``conversations`` may list further ``conv_id`` that have no turns. A NULL role
    or text counts as empty, and a NULL turn comes first. Repeated rows are turns
    of their own. Rows without a conv_id belong to no conversation. Without any
    conversation the result is empty.
    """
    rows = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long"), "turn", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")]
    )
    placed = numbered_turns(rows).select(
        "conv_id", "place", "role", "text", F.length("text").cast("long").alias("chars"),
        (F.col("place") + 1 == F.col("group_rows")).alias("last"),
    )
    with_turns = rows.select("conv_id").distinct().withColumn("talks", F.lit(True))
    ids = with_turns
    if conversations is not None:
        every = conversations.where("conv_id is not null").select(F.col("conv_id").cast("long")).distinct()
        ids = every.join(with_turns, "conv_id", "full")
    nothing = F.lit(0).cast("long")
    roots = ids.select(
        "conv_id", nothing.alias("depth"), nothing.alias("chars"), F.col("talks").isNull().alias("last"),
        *[nothing.alias(s) for s in _SUMS], *[F.lit(None).cast("long").alias(f"up_{s}") for s in _SUMS],
    )
    prefixes = checkpointed(_prefixes(placed).unionByName(roots))

    found = prefixes.groupBy(*_KEY).agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.max("chars").alias("chars"),
        *[F.max(f"up_{s}").alias(f"up_{s}") for s in _SUMS],
    )
    # Both sides are stored, so that a node with very many children can be split between tasks.
    named = checkpointed(found.withColumn("node", F.monotonically_increasing_id()))
    parents = named.select(
        F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"), (F.col("depth") + 1).alias("depth"),
        *[F.col(s).alias(f"up_{s}") for s in _SUMS],
    )
    nodes = named.join(parents, ["depth", *[f"up_{s}" for s in _SUMS]], "left")
    nodes = checkpointed(
        nodes.select("node", "parent", "conv_id", "depth", "parent_conv_id", "n_convs", ((F.col("n_convs") - 1) * F.col("chars")).alias("saved"))
    )

    sums = sums_along_lists(_tour(nodes), ["leaves", "saved"], at_once)
    leaving = F.col("node") % 2 == 1
    within = sums.groupBy(F.shiftright("node", 1).alias("node")).agg(
        *[F.sum(F.when(leaving, F.col(c)).otherwise(-F.col(c))).alias(c) for c in ("leaves", "saved")]
    )
    children = nodes.groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    ends = prefixes.where("last").select("conv_id", *_KEY).join(named.select("node", *_KEY), _KEY).select("node", "conv_id")
    ends = ends.repartition("node").sortWithinPartitions("node", "conv_id").mapInArrow(_digests, "node long, ends_sha256 string")
    return (
        nodes.drop("saved")
        .join(within, "node")
        .join(children, "node", "left")
        .join(ends, "node", "left")
        .select(
            "conv_id", "depth", "parent_conv_id", "n_convs", F.coalesce("n_children", nothing).alias("n_children"),
            F.col("leaves").alias("n_leaves"), F.col("saved").alias("saved_tokens"),
            F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
        )
    )
