"""Column functions, declared-schema loading, report writing and sampling.
All rows are made up for the tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from leavescreen.functions import id_problem, lookback_cutoff, month_boundaries, text_key
from leavescreen.sources import SchemaMismatch, check_schema, run_sql
from leavescreen import schemas


def test_lookback_cutoff_every_weekday(spark):
    days = [dt.date(2024, 1, 15) + dt.timedelta(days=i) for i in range(7)]  # Monday..Sunday
    got = spark.createDataFrame([(d,) for d in days], "d date").select(lookback_cutoff(F.col("d")).alias("c")).collect()
    expected = [d - dt.timedelta(days=3 if d.weekday() == 0 else 1) for d in days]
    assert [r["c"] for r in got] == expected


def test_month_boundaries_count_calendar_months(spark):
    df = spark.createDataFrame([(dt.date(2023, 10, 31), dt.date(2024, 1, 15))], "a date, b date")
    assert df.select(month_boundaries(F.col("a"), F.col("b"))).first()[0] == 3


def test_text_key_is_null_when_a_part_is_null(spark):
    df = spark.createDataFrame([(12, "3"), (None, "3"), (1, None)], "n bigint, m string")
    assert [r[0] for r in df.select(text_key("n", "m")).collect()] == ["123", None, None]


@pytest.mark.parametrize(
    "value,problem",
    [
        ("11111111-1", None),
        ("30013985-K", None),
        ("30013985-k", "format"),
        (" 11111111-1", "format"),
        ("1111111-1", "check_digit"),
        ("12-3", "format"),
        (None, None),
    ],
)
def test_id_problem(spark, value, problem):
    df = spark.createDataFrame([(value,)], "v string")
    assert df.select(id_problem(F.col("v"))).first()[0] == problem


def test_schema_mismatch_fails_the_load(spark):
    bad = spark.createDataFrame([(1, "x")], "leave_id string, member_id string")
    with pytest.raises(SchemaMismatch):
        check_schema(bad, schemas.LEAVES, "leaves")


def test_run_sql_binds_parameters(spark):
    df = spark.createDataFrame([(1,), (2,)], "x int")
    assert run_sql(spark, {"t": df}, "SELECT x FROM t WHERE x > :lo", {"lo": 1}).collect()[0][0] == 2
