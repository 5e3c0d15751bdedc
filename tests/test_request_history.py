"""The request history table: loads in any order leave the same versions. All rows are made up for the test."""

import datetime as dt
from itertools import permutations

from leavescreen.plans.request_history import add_request_load, request_history
from tests.builders import TS, frame


def row(number, hour, reviewer, days=5):
    return (number, "3", 3, "op", 100, reviewer, None, "N", days, "MEDICO", None, "Z00", TS(2024, 1, 12, hour))


def test_loads_in_any_order_leave_the_same_history(spark, tmp_path):
    loads = [
        [row(1, 1, "a"), row(1, 1, "a"), row(2, 1, None)],
        [row(1, 3, "a"), row(2, 2, None)],
        # Comes between two equal states, which are two versions from then on.
        [row(1, 2, "b"), row(1, 2, None), row(1, 2, "b", 4)],
    ]
    expected = {
        (1, 1): ("a", 5, TS(2024, 1, 12, 2)), (1, 2): ("b", 4, TS(2024, 1, 12, 3)), (1, 3): ("a", 5, None), (2, 1): (None, 5, None),
    }
    for n, order in enumerate(permutations(range(3))):
        path = str(tmp_path / str(n))
        for load, i in enumerate([*order, order[0]]):
            add_request_load(spark, frame(spark, "requests", loads[i]), path, load)
        found = request_history(spark, path).collect()
        assert {(r["request_no"], r["version_no"]): (r["reviewer"], r["days_requested"], r["valid_until"]) for r in found} == expected
        assert len(found) == 4 and all(isinstance(r["loaded_at"], dt.datetime) for r in found)
