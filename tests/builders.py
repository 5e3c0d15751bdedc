"""Small hand-built inputs for tests. All values are made up for the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from leavescreen import schemas

D = dt.date
TS = dt.datetime


def frame(spark: SparkSession, name: str, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, schemas.INPUTS[name])


def baseline() -> dict[str, list[tuple]]:
    """One request that passes all sixteen rules on 2024-01-15."""
    return {
        "predictions": [(12, "3", "VERDE", 1, "D1", 3, D(2024, 1, 12), 0.9)],
        "requests": [
            (12, "3", 3, "op", 100, "clerk", TS(2024, 1, 12, 9), "N", 5, "MEDICO", "OTRAS", "Z00", TS(2024, 1, 12, 10))
        ],
        "leaves": [(100, "3", "E1", D(2024, 1, 10), D(2024, 1, 10), D(2024, 1, 10), D(2024, 1, 14), 1, 1, 1, "ok")],
        "contracts": [("3", D(2020, 1, 1), D(2025, 12, 31), "P1")],
        "reviews": [],
        "reasons": [],
        "beneficiaries": [],
        "member_actions": [],
        "day_caps": [("J00", 3), ("F32", 14)],
    }


def tables(spark: SparkSession, data: dict[str, list[tuple]]) -> dict[str, DataFrame]:
    return {name: frame(spark, name, rows) for name, rows in data.items()}


def other_leave(
    frm, to, leave_id=99, issued=D(2024, 1, 1), resolution=1, status=1, start=None, member="3"
) -> tuple:
    return (leave_id, member, "E1", issued, start or frm, frm, to, resolution, status, 1, "ok")
