"""Finding credentials, also those that only show in combination.

Some strings are secrets by their form: long hexadecimal numbers, known key
prefixes, values assigned to names like ``password``. Other parts are harmless
alone: an account name, a short or oddly named key, an endpoint. They count as
a credential when complementary parts stand close together. All steps are SQL
functions and joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leavescreen.llm.storage import checkpointed

_ASSIGN = r"""["']?\x20*[:=]\x20*["']?"""
_SECRET_NAMES = "password|passwd|secret|token|api_?key"
_VALUE = "[A-Za-z0-9+/_.=-]"

# Name, pattern, the group whose length counts, its least length.
STRONG = {
    "assign": (rf"(?i:({_SECRET_NAMES})){_ASSIGN}({_VALUE}+)", 2, 8),
    "access": (r"AKIA[A-Z0-9]{12,}", 0, 16),
    "hex": (r"[0-9a-f]{32,}", 0, 32),
}
# A weak name begins a word, or a part of one as in dbHost.
_BEGINS = "(?:(?<![A-Za-z])|(?<=[a-z])(?=[A-Z]))"
WEAK = {
    "account": (rf"{_BEGINS}(?i:(user_?name|user_?id|client_?id|account_?id|access_?key_?id|login)){_ASSIGN}([A-Za-z0-9@._-]+)", 2, 3),
    # The strong names count here when their value is too short to be strong.
    "key": (
        rf"{_BEGINS}(?i:(pwd|pass|pin|private_?key|client_?key|credentials?|passphrase|secret_?key|secret_?access_?key"
        rf"|(?:{_SECRET_NAMES})(?={_ASSIGN}{_VALUE}{{1,7}}(?!{_VALUE})))){_ASSIGN}({_VALUE}+)", 2, 4,
    ),
    "endpoint": (rf"{_BEGINS}(?i:(endpoint|host_?name|host|server|base_?url)){_ASSIGN}([A-Za-z0-9:/._-]+)", 2, 4),
    # Some services call the account's name so, others its secret.
    "access_key": (rf"{_BEGINS}(?i:(?<!secret)(?<!secret_)(access_?key)){_ASSIGN}(?!AKIA[A-Z0-9]{{12}})({_VALUE}+)", 2, 4),
}
KINDS = [*STRONG, *WEAK]
# Which part of a credential each kind can be.
PARTS = {
    "assign": "secret",
    "access": "identifier",
    "hex": "secret",
    "account": "identifier",
    "key": "secret",
    "endpoint": "endpoint",
    "access_key": "identifier or secret",
}
# Parts belong together when they begin within so many characters.
SCOPE = 300


def _found(text: str, kind: str) -> Column:
    """Spans of a kind as an array of (start, place of the kind, end).

    The pieces between the matches tell where each match stands."""
    pattern, group, least = (STRONG | WEAK)[kind]
    quoted = F.lit(pattern)
    matches = F.regexp_extract_all(text, quoted, F.lit(0))
    counted = F.regexp_extract_all(text, quoted, F.lit(group))
    steps = F.zip_with(
        F.slice(F.split(text, pattern, -1), F.lit(1), F.size(matches)),
        F.arrays_zip(matches.alias("all"), counted.alias("part")),
        lambda gap, m: F.struct(F.length(gap).alias("gap"), F.length(m["all"]).alias("size"), F.length(m["part"]).alias("part")),
    )
    start = F.struct(F.lit(0).alias("at"), F.expr("cast(array() as array<struct<start:int,kind:int,end:int,part:int>>)").alias("spans"))
    placed = F.aggregate(
        steps,
        start,
        lambda state, m: F.struct(
            (state["at"] + m["gap"] + m["size"]).alias("at"),
            F.array_append(
                state["spans"],
                F.struct(
                    (state["at"] + m["gap"]).alias("start"),
                    F.lit(KINDS.index(kind)).alias("kind"),
                    (state["at"] + m["gap"] + m["size"]).alias("end"),
                    m["part"].alias("part"),
                ),
            ).alias("spans"),
        ),
        lambda state: state["spans"],
    )
    kept = F.transform(
        F.filter(placed, lambda s: s["part"] >= least), lambda s: F.struct(s["start"], s["kind"], s["end"])
    )
    none = F.expr("cast(array() as array<struct<start:int,kind:int,end:int>>)")
    return F.when(F.col(text).rlike(pattern), kept).otherwise(none)


def _linked(spans: DataFrame) -> DataFrame:
    """The weak spans that have complementary parts in their scope.

    Positions are dealt into cells as wide as the scope, and each cell is summed
    up by its first and last part of each sort. A span only looks at its own
    cell and the two beside it, however many parts they hold."""
    part = F.element_at(F.create_map(*[F.lit(x) for k, p in PARTS.items() for x in (KINDS.index(k), p)]), F.col("span.kind"))
    parts = spans.select("row", "span", part.alias("part")).where("part is not null")
    # A hexadecimal number that is the value of another part is no second part.
    earlier = Window.partitionBy("row").orderBy("span.start").rowsBetween(Window.unboundedPreceding, -1)
    covered = F.max(F.when(F.col("part") != "secret", F.col("span.end"))).over(earlier)
    parts = parts.withColumn("covered", F.coalesce(covered, F.lit(0)))
    parts = parts.where((F.col("span.kind") != KINDS.index("hex")) | (F.col("covered") <= F.col("span.start"))).drop("covered")
    parts = parts.withColumn("cell", F.expr(f"span.start div {SCOPE}"))
    cells = parts.groupBy("row", "cell", "part").agg(F.min("span.start").alias("first"), F.max("span.start").alias("last"))
    beside = F.explode(F.expr("sequence(cell - 1, cell + 1)"))
    met = (
        parts.where(F.col("span.kind") >= len(STRONG))
        .select("row", "span", "part", beside.alias("cell"))
        .join(cells.withColumnRenamed("part", "other"), ["row", "cell"])
        .where(f"first <= span.start + {SCOPE} and last >= span.start - {SCOPE} and part != other")
        .groupBy("row", "span", "part")
        .agg(F.collect_set("other").alias("others"))
    )
    # An account and a key make a credential. An endpoint only adds to one.
    others = F.size(F.array_remove("others", "endpoint"))
    whole = others >= F.when(F.col("part") == "endpoint", 2).otherwise(1)
    return met.where(whole).groupBy("row").agg(F.collect_set("span").alias("linked"))


def _listed(spans: str) -> Column:
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(
        F.transform(F.array_sort(spans), lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["end"])), ","
    )


def secret_spans(documents: DataFrame) -> DataFrame:
    """For each document the number of spans of each strong kind, a digest of
    those spans, and all spans as ``kind:start:end``, comma-joined by start.

    Positions count characters, ends are exclusive. A NULL text is empty. Rows
    that repeat a document get equal results. An empty table gives an empty
    result.
    """
    rows = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    found = checkpointed(
        rows.select(
            "doc_id",
            F.xxhash64("doc_id", "text").alias("row"),
            *[_found("text", kind).alias(kind) for kind in KINDS],
        )
    )
    spans = found.select("row", F.explode(F.concat(*KINDS)).alias("span"))
    joined = found.join(_linked(spans), "row", "left").withColumn("strong", F.concat(*STRONG))
    none = F.expr("cast(array() as array<struct<start:int,kind:int,end:int>>)")
    return joined.select(
        "doc_id",
        *[F.size(kind).cast("long").alias(f"n_{kind}") for kind in STRONG],
        F.sha2(_listed("strong"), 256).alias("base_sha256"),
        _listed(F.concat("strong", F.coalesce("linked", none))).alias("spans"),
    )
