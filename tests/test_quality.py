"""Input checks against plain Python recomputation on the sf0.01 tables."""

import re

import pandas as pd
import pytest

from leavescreen import jobs, schemas
from leavescreen.functions.ids import id_problem
from leavescreen.plans.quality import ID_COLUMNS, diagnosis_code_anomalies

WEIGHTS = (2, 3, 4, 5, 6, 7, 2, 3)


def expected_problem(v):
    if v is None or (isinstance(v, float) and pd.isna(v)):
        return None
    if not re.fullmatch(r"[0-9]{7,8}-[0-9K]", v):
        return "format"
    body, check = v.split("-")
    total = sum(int(d) * w for d, w in zip(reversed(body), WEIGHTS))
    r = 11 - total % 11
    want = "0" if r == 11 else "K" if r == 10 else str(r)
    return None if check == want else "check_digit"


@pytest.fixture(scope="module")
def frames(data_dir):
    d = data_dir / "sf0.01"
    return {name: pd.read_parquet(d / f"{name}.parquet") for name in schemas.INPUTS}


def test_member_id_format_check(spark, data_dir, frames):
    expected = {}
    for table, column in ID_COLUMNS:
        for v in frames[table][column]:
            p = expected_problem(v)
            if p:
                key = (table, column, v, p)
                expected[key] = expected.get(key, 0) + 1
    got = {
        (r["table_name"], r["column_name"], r["id_value"], r["problem"]): r["row_count"]
        for r in jobs.member_id_format_check(spark, str(data_dir / "sf0.01")).collect()
    }
    assert got == expected
    assert expected  # the tables do carry bad ids


def test_input_quality_report(spark, data_dir, frames):
    got = {
        (r["table_name"], r["column_name"]): (r["row_count"], r["null_count"], r["distinct_values"])
        for r in jobs.input_quality_report(spark, str(data_dir / "sf0.01")).collect()
    }
    expected = {}
    for name, df in frames.items():
        for c in df.columns:
            expected[(name, c)] = (len(df), int(df[c].isna().sum()), int(df[c].dropna().nunique()))
    assert got == expected


def test_a_trailing_newline_is_not_part_of_a_good_value(spark):
    # Made-up ids and codes; the first of each is well formed.
    ids = spark.createDataFrame([("7654321-6",), ("7654321-6\n",)], "v string")
    assert [r[0] for r in ids.select(id_problem(ids["v"])).collect()][1] == "format"
    requests = spark.createDataFrame([("J06",), ("J06\n",)], "diagnosis_code string")
    assert [r[0] for r in diagnosis_code_anomalies({"requests": requests}).collect()] == ["J06\n"]
