"""Streaming jobs fed in several files, stopped and restarted on the same
state folder. All rows are made up for the tests."""

import datetime as dt
import random

from leavescreen.plans.intake import clinical_rule_flags, current_requests, request_rule_flags, upsert_requests
from leavescreen.plans.leave_history import interval_overlap_pairs
from tests.builders import frame

TS = dt.datetime


def _request(no, member, reviewer, loaded, received=TS(2024, 1, 2, 9), op="op"):
    return (no, member, 3, op, no, reviewer, received, "N", 5, "MEDICO", "OTRAS", "Z00", loaded)


def _write(spark, folder, name, part, rows):
    frame(spark, name, rows).coalesce(1).write.mode("append").parquet(f"{folder}/{name}.parquet")


def test_current_table_has_one_newest_row_per_key(spark, tmp_path):
    path = str(tmp_path / "table")

    def apply(load, *rows):
        upsert_requests(spark, frame(spark, "requests", list(rows)), path, load)
        return sorted((r["request_no"], r["member_id"], r["reviewer"]) for r in current_requests(spark, path).collect())

    far = 5_000_000
    first = apply(0, _request(1, "7", "b", TS(2024, 1, 2)), _request(far, "7", "x", TS(2024, 1, 1)))
    assert first == [(1, "7", "b"), (far, "7", "x")]
    newer = [_request(1, "7", "a", TS(2024, 1, 3)), _request(1, "8", "c", TS(2024, 1, 3))]
    expected = [(1, "7", "a"), (1, "8", "c"), (far, "7", "x")]
    assert apply(1, *newer) == expected
    # The same load again, as after a failure, and an older version.
    assert apply(1, *newer) == expected
    assert apply(2, *newer, _request(1, "7", "z", TS(2023, 1, 1))) == expected
