"""The policy trial against two separate runs of all rules. Trial limits are made up for the test."""

import datetime as dt
from collections import Counter
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from leavescreen.jobs import REPORT_INPUTS
from leavescreen.plans.policy_review import policy_trial
from leavescreen.plans.screening import passing_rows
from leavescreen.policy import DEFAULT_POLICY
from leavescreen.sources.tables import load_tables
from tests.builders import baseline, tables

AS_OF = dt.date(2024, 1, 15)


def entries(t, policy=DEFAULT_POLICY):
    return {tuple(r) for r in passing_rows(t, AS_OF, policy).select("q_code", "l_leave_id").distinct().collect()}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_trial_equals_two_runs(spark, data_dir, folder):
    t = load_tables(spark, str(data_dir / folder), REPORT_INPUTS)
    # Some caps rise, some fall and some codes lose theirs.
    change = F.pmod(F.xxhash64("diagnosis_code"), F.lit(7)).cast("int") - 3
    caps = t["day_caps"].withColumn("max_days", F.col("max_days") + change).where(change != 0)
    now, then = entries(t), entries({**t, "day_caps": caps}, replace(DEFAULT_POLICY, max_days_exclusive=12))
    ends = dict(t["leaves"].select("leave_id", "resolution_code").collect())
    expected = {k: Counter() for k in ("leaves", "resolved", "bad")}
    for code, leave in now | then:
        key = (code, "lost" if (code, leave) not in then else "kept" if (code, leave) in now else "gained")
        expected["leaves"][key] += 1
        expected["resolved"][key] += ends[leave] is not None
        expected["bad"][key] += ends[leave] in (2, 4)
    found = policy_trial(t, AS_OF, caps, 12).collect()
    assert {tuple(r) for r in found} == {(*k, n, expected["resolved"][k], expected["bad"][k]) for k, n in expected["leaves"].items()}
    assert len(found) == len(expected["leaves"])


def test_rows_of_one_request_on_both_sides_of_a_limit(spark):
    data = baseline()
    data["day_caps"] = [("Z00", 4), ("Z00", 6)]
    t = tables(spark, data)
    assert [tuple(r) for r in policy_trial(t, AS_OF, t["day_caps"], 21).collect()] == [("Z00", "kept", 1, 1, 0)]
    stricter = t["day_caps"].where("max_days = 4")
    assert [tuple(r) for r in policy_trial(t, AS_OF, stricter, 21).collect()] == [("Z00", "lost", 1, 1, 0)]
    assert [tuple(r) for r in policy_trial({**t, "day_caps": stricter}, AS_OF, t["day_caps"], 21).collect()] == [("Z00", "gained", 1, 1, 0)]
