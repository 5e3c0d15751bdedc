"""Every version of each request with the time it was valid.

The table keeps each distinct state that was loaded, also one that equals the
state before it: a late load may still come between the two. Which states are
versions, and until when each was valid, is worked out when the table is read. So
the order of the loads doesn't matter, and applying one again changes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leavescreen import schemas
from leavescreen.plans.intake import request_part
from leavescreen.sources.loads import read_upserted, upsert

KEY = ("request_no", "member_id")


def _state() -> list[str]:
    """The columns that a load can change, those that settle ties first."""
    first = ["reviewer", "received_at"]
    return first + [c for c in schemas.REQUESTS.names if c not in (*first, *KEY, "loaded_at")]


def _nulls_last(column: str) -> Column:
    return F.struct(F.col(column).isNull().alias("missing"), F.col(column).alias("value")).alias(column)


def loaded_states(requests: DataFrame) -> DataFrame:
    """One row for each request and ``loaded_at``. Where several rows share both,
    the one with the smallest reviewer, reception and so on counts, NULL last."""
    least = F.min(F.struct(*[_nulls_last(c) for c in _state()])).alias("least")
    found = requests.groupBy(*KEY, "loaded_at").agg(least)
    values = {c: F.col(f"least.{c}.value") for c in _state()}
    return found.select(*[values.get(c, F.col(c)).alias(c) for c in requests.columns])


def request_versions(states: DataFrame) -> DataFrame:
    """Number the versions of each request and tell when the next one replaced it."""
    in_time = Window.partitionBy(*KEY).orderBy("loaded_at")
    state = F.struct(*_state())
    changed = states.withColumn("_same", F.lag(state).over(in_time).eqNullSafe(state)).where("NOT _same")
    return changed.select(
        *schemas.REQUESTS.names,
        F.row_number().over(in_time).alias("version_no"),
        F.lead("loaded_at").over(in_time).alias("valid_until"),
    )


def add_request_load(spark: SparkSession, requests: DataFrame, path: str, load: int) -> None:
    """Extend the history at ``path`` by load number ``load``."""
    upsert(spark, requests, path, load, request_part(), loaded_states)


def request_history(spark: SparkSession, path: str) -> DataFrame:
    return request_versions(read_upserted(spark, path, schemas.REQUESTS))
