"""Interleaving sources so that every prefix of the corpus has the target mixture.

Each source's rows are dealt into blocks. With weight ``w``, the source's block
``k`` (from 0) may be used from slot ``floor(k / w)`` on and must be used before
slot ``ceil((k + 1) / w)``. Giving each slot to the released block with the
earliest deadline meets all those deadlines, because the weights add up to one.
So after any number of slots each source has had its share to within one block.

The schedule is worked out in segments side by side. How many blocks each source
has had when a segment begins is first estimated from the deadlines. Where the
segment before ends otherwise, the segment is scheduled again from there, until
all fit together. Then the schedule is the one that a single pass would give.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leavescreen.llm.ranking import piece, ranked, shuffle_key
from leavescreen.llm.storage import checkpointed

BLOCK_ROWS = 32
SEGMENT_SLOTS = 256
# The schedule covers at most so many slots for each block there is. Blocks of a source
# with so small a weight that it lasts longer are used at their deadlines.
HORIZON = 8

# Release and deadline of a source's next block; `r` is one over its weight.
_RELEASE = "floor({done} * r + 1e-9)"
_DEADLINE = "cast(ceil(({done} + 1) * r - 1e-9) as bigint)"

# Blocks that each source has had before slot `first`: the whole ones due by then
# and, of those under way, the ones with the earliest deadlines.
_ESTIMATE = f"""
transform(array(transform(periods, r -> cast(floor(first / r + 1e-9) as bigint))), due ->
  transform(array(array_sort(filter(
    transform(periods, (r, i) -> if(first / r - due[i] > 1e-9, struct({_DEADLINE.format(done="due[i]")} as deadline, i as i), null)),
    x -> x is not null))), underway ->
      transform(array(cast(first - aggregate(due, 0L, (a, x) -> a + x) as int)), n ->
        transform(due, (d, i) -> if(
          n > 0 and first / periods[i] - d > 1e-9
          and struct({_DEADLINE.format(done="d").replace("* r", "* periods[i]")} as deadline, i as i) <= get(underway, n - 1),
          d + 1, d)))[0])[0])[0]
"""

# A segment's slots one after the other. `done` holds the blocks each source has
# had, `picks` the source and the number of the block chosen for each slot so far.
_SCHEDULE = f"""
aggregate(
  sequence(first, first + {{slots}} - 1),
  named_struct('done', done, 'picks', cast(array() as array<struct<i:int,block:bigint>>)),
  (state, t) -> transform(
    array(coalesce(
      array_min(transform(periods, (r, i) -> if({_RELEASE.format(done="state.done[i]")} <= t,
        struct({_DEADLINE.format(done="state.done[i]")} as deadline, i as i), null))),
      array_min(transform(periods, (r, i) -> struct({_DEADLINE.format(done="state.done[i]")} as deadline, i as i))))),
    next -> named_struct(
      'done', transform(state.done, (d, i) -> if(i = next.i, d + 1, d)),
      'picks', array_append(state.picks, named_struct('i', next.i, 'block', state.done[next.i]))))[0])
"""


def tempered_weights(rows: DataFrame, source: str, exponent: float = 0.5) -> DataFrame:
    """Target weights that grow with a power of a source's rows, so that small
    sources count for more than their size."""
    return rows.groupBy(F.col(source).alias("source")).agg(F.pow(F.count("*"), F.lit(exponent)).alias("weight"))


def schedule(weights: DataFrame, slots: int) -> DataFrame:
    """``source``, ``block`` and ``slot``: which source's block has each of the first slots.

    ``weights`` has the columns ``source`` and ``weight`` (positive, of any sum),
    for up to some thousand sources.
    """
    listed = weights.agg(F.sort_array(F.collect_list(F.struct("source", "weight"))).alias("all"), F.sum("weight").alias("sum"))
    numbers = F.sequence(F.lit(0), F.lit(-(-slots // SEGMENT_SLOTS) - 1))
    segments = listed.where("size(all) > 0").select(
        "all", F.expr("transform(all, x -> sum / x.weight)").alias("periods"), F.explode(numbers).alias("segment")
    ).repartition("segment")
    segments = segments.withColumn("first", F.col("segment").cast("long") * SEGMENT_SLOTS)
    segments = checkpointed(segments.withColumn("done", F.expr(_ESTIMATE)))
    while True:
        run = checkpointed(segments.withColumn("run", F.expr(_SCHEDULE.format(slots=SEGMENT_SLOTS))))
        ends = run.select((F.col("segment") + 1).alias("segment"), F.col("run.done").alias("end"))
        met = run.join(ends, "segment", "left").withColumn("end", F.coalesce("end", "done"))
        if met.where("end != done").isEmpty():
            break
        segments = checkpointed(met.withColumn("done", F.col("end")).drop("run", "end"))
    picks = run.select("all", "first", F.posexplode("run.picks").alias("at", "pick"))
    return picks.select(
        F.expr("all[pick.i].source").alias("source"), F.col("pick.block").alias("block"), (F.col("first") + F.col("at")).alias("slot")
    )


def mixed_sources(
    rows: DataFrame,
    source: str,
    keys: list[str],
    weights: DataFrame | None = None,
    block_rows: int = BLOCK_ROWS,
    seed: int = 11,
) -> DataFrame:
    """Add ``slot`` and ``place``: sorted by them, the rows have the target mixture.

    ``weights`` has the columns ``source`` and ``weight`` (positive) with a row
    for each source; without it, :func:`tempered_weights` are used. Rows of a
    source that has no weight follow after all others, in slot NULL. ``keys``
    name a row and decide, with the seed, its order within the source.

    Every row is used once. When a source runs out, its later slots stay empty
    and the others keep their proportions to each other. ``on_target`` is true
    up to there: cut at the first false for a corpus with the exact mixture. A
    NULL source is a source of its own; an empty table gives an empty result.
    """
    shares = weights if weights is not None else tempered_weights(rows, source)
    shares = checkpointed(shares.select("source", F.col("weight").cast("double").alias("weight")))
    sizes = rows.groupBy(F.col(source).alias("_source")).agg(F.expr(f"(count(*) + {block_rows - 1}) div {block_rows}").alias("_blocks"))
    period = F.sum("weight").over(Window.partitionBy(F.lit(0))) / F.col("weight")
    known = checkpointed(shares.withColumn("_period", period).join(sizes, F.col("source").eqNullSafe(F.col("_source"))))
    lasts = known.agg(
        F.max(F.ceil(F.col("_blocks") * F.col("_period"))).alias("longest"),
        F.min(F.ceil((F.col("_blocks") + 1) * F.col("_period"))).alias("shortest"),
        F.sum("_blocks").alias("blocks"),
    ).first()
    slots = min(max(lasts["longest"] or 1, lasts["shortest"] or 1), HORIZON * (lasts["blocks"] or 1))
    plan = checkpointed(schedule(shares, slots).select(F.col("source").alias("_in"), F.col("block").alias("_nth"), F.col("slot")))
    # The first slot for which a source has no block left.
    end = known.join(plan, F.col("_source").eqNullSafe(F.col("_in")) & (F.col("_blocks") == F.col("_nth"))).agg(F.min("slot")).first()[0]

    shuffled = rows.drop("slot", "place", "on_target").withColumn("_key", shuffle_key(seed, *keys)).withColumn("_piece", piece("_key"))
    placed = ranked(shuffled, source, "_piece", ["_key", *keys]).withColumn("_block", F.expr(f"place div {block_rows}"))
    # As many rows as there are sources with a weight.
    dealt = placed.join(F.broadcast(known.select("_source", "_period")), F.col(source).eqNullSafe(F.col("_source")), "left")
    dealt = dealt.join(plan, F.col("_source").eqNullSafe(F.col("_in")) & (F.col("_block") == F.col("_nth")) & F.col("_period").isNotNull(), "left")
    deadline = F.ceil((F.col("_block") + 1) * F.col("_period")) - 1
    return (
        dealt.withColumn("slot", F.coalesce("slot", deadline))
        .withColumn("place", F.expr(f"cast(place % {block_rows} as int)"))
        .withColumn("on_target", F.coalesce(F.col("slot") < (slots if end is None else end), F.lit(False)))
        .drop("_key", "_piece", "_source", "_block", "_period", "_in", "_nth", "group_rows")
    )


def mixed_documents(documents: DataFrame, weights: DataFrame | None = None) -> DataFrame:
    """Each document's place in the mixed corpus; texts are not read."""
    rows = documents.select("doc_id", "source")
    return mixed_sources(rows, "source", ["doc_id"], weights)


def in_mixed_order(documents: DataFrame, weights: DataFrame | None = None, place_as: str | None = None) -> DataFrame:
    """The documents themselves, sorted over all partitions by their place in the mixture.

    ``place_as`` names a column to add, a struct of ``slot`` and ``place``, from
    which the order can be restored."""
    rows = documents.select("doc_id", "source", F.struct("*").alias("_row"))
    mixed = mixed_sources(rows, "source", ["doc_id"], weights)
    added = [F.struct("slot", "place").alias(place_as)] if place_as else []
    return mixed.orderBy(F.col("slot").asc_nulls_last(), "place").select("_row.*", *added)
