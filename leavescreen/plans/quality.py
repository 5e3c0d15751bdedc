"""Input checks run before screening: column profiles, exact repeats,
broken references, malformed ids and irregular diagnosis codes."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leavescreen import schemas
from leavescreen.functions.columns import text_key
from leavescreen.functions.ids import id_problem

Tables = dict[str, DataFrame]


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def input_quality_report(t: Tables) -> DataFrame:
    """Per (table, column): rows, NULLs and distinct non-NULL values.

    Each table is unpivoted to (column, value-as-text) once. Counting every
    value, NULL included, per column gives all three numbers, and values are
    combined before the shuffle. The columns of an empty table have zeros.
    """
    frames = []
    for name in schemas.INPUTS:
        cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("v")) for c in t[name].columns])
        values = t[name].select(F.inline(cells)).groupBy("column_name", "v").agg(F.count(F.lit(1)).alias("n"))
        columns = t[name].sparkSession.createDataFrame([(c,) for c in t[name].columns], "column_name string")
        counted = values.groupBy("column_name").agg(
            F.sum("n").alias("row_count"), F.sum(F.when(F.col("v").isNull(), F.col("n"))).alias("null_count"), F.count("v").alias("distinct_values")
        )
        counts = [F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("row_count", "null_count", "distinct_values")]
        frames.append(columns.join(counted, "column_name", "left").select(F.lit(name).alias("table_name"), "column_name", *counts))
    return _union(frames)


def duplicate_rows_report(t: Tables) -> DataFrame:
    """Per table: rows, distinct rows, repeats and the most copies of one row."""
    frames = []
    for name in schemas.INPUTS:
        df = t[name]
        copies = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("n"))
        frames.append(
            copies.agg(
                F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("row_count"),
                F.count(F.lit(1)).cast("bigint").alias("distinct_rows"),
                F.coalesce(F.max("n"), F.lit(1)).cast("bigint").alias("max_copies"),
            ).select(
                F.lit(name).alias("table_name"),
                "row_count",
                "distinct_rows",
                (F.col("row_count") - F.col("distinct_rows")).alias("repeated_rows"),
                "max_copies",
            )
        )
    return _union(frames)


def _orphans(link: str, child: DataFrame, ref, targets: DataFrame) -> DataFrame:
    """Counts for one reference: child rows, NULL references, and non-NULL
    references with no target. Targets are deduplicated first so the join
    never multiplies child rows."""
    c = child.select(ref.alias("_ref"))
    tk = targets.select(F.col(targets.columns[0]).alias("_tk")).distinct()
    joined = c.join(tk, c["_ref"] == tk["_tk"], "left")
    return joined.agg(
        F.count(F.lit(1)).cast("bigint").alias("child_rows"),
        F.count(F.when(F.col("_ref").isNull(), 1)).cast("bigint").alias("null_refs"),
        F.count(F.when(F.col("_ref").isNotNull() & F.col("_tk").isNull(), 1)).cast("bigint").alias("orphans"),
    ).select(F.lit(link).alias("link"), "child_rows", "null_refs", "orphans")


def orphan_references(t: Tables) -> DataFrame:
    """One row per screening link with its child rows, NULL references and
    references that find no target."""
    q_key = t["requests"].select(text_key("request_no", "member_id").alias("k"))
    return _union(
        [
            _orphans("predictions_to_requests", t["predictions"], text_key("request_no", "member_id"), q_key),
            _orphans("requests_to_leaves", t["requests"], F.col("first_leave_id"), t["leaves"].select("leave_id")),
            _orphans("reviews_to_leaves", t["reviews"], F.col("leave_id"), t["leaves"].select("leave_id")),
            _orphans("leaves_to_reasons", t["leaves"], F.col("reason_code"), t["reasons"].select("reason_code")),
            _orphans("reviews_to_reasons", t["reviews"], F.col("reason_code"), t["reasons"].select("reason_code")),
            _orphans("requests_to_contracts", t["requests"], F.col("member_id"), t["contracts"].select("member_id")),
        ]
    )


# (table, column) pairs holding person or company ids.
ID_COLUMNS = (
    ("predictions", "member_id"),
    ("requests", "member_id"),
    ("leaves", "member_id"),
    ("beneficiaries", "member_id"),
    ("contracts", "member_id"),
    ("member_actions", "member_id"),
    ("predictions", "prescriber_id"),
    ("leaves", "employer_id"),
    ("beneficiaries", "beneficiary_id"),
)


def member_id_format_check(t: Tables) -> DataFrame:
    """Distinct malformed ids and ids with a wrong check character, per
    table and column, with their occurrences."""
    frames = []
    for table, column in ID_COLUMNS:
        v = t[table].select(F.col(column).alias("id_value"))
        bad = v.select("id_value", id_problem(F.col("id_value")).alias("problem")).where(F.col("problem").isNotNull())
        frames.append(
            bad.groupBy("id_value", "problem")
            .agg(F.count(F.lit(1)).alias("row_count"))
            .select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "id_value", "problem", "row_count")
        )
    return _union(frames)


def diagnosis_code_anomalies(t: Tables) -> DataFrame:
    """Request diagnosis codes that are NULL or not one upper-case letter and
    two digits, with their frequency."""
    code = F.col("diagnosis_code")
    odd = t["requests"].where(code.isNull() | ~code.rlike(r"^[A-Z][0-9]{2}\z"))
    return odd.groupBy("diagnosis_code").agg(F.count(F.lit(1)).alias("row_count"))
