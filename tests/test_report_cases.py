"""Hand-built cases for the sixteen screening rules: each changes one thing
in a one-row baseline and states how many report rows must remain."""

import copy
import datetime as dt

import pytest

from leavescreen.plans import screening
from tests.builders import TS, D, baseline, other_leave, tables

AS_OF = dt.date(2024, 1, 15)


def _req(data, **changes):
    names = ["request_no", "member_id", "folio_prefix", "operator_name", "first_leave_id", "reviewer",
             "received_at", "continuation", "days_requested", "practitioner_type", "diagnosis_group",
             "diagnosis_code", "loaded_at"]
    row = list(data["requests"][0])
    for k, v in changes.items():
        row[names.index(k)] = v
    data["requests"][0] = tuple(row)


def _leave(data, **changes):
    names = ["leave_id", "member_id", "employer_id", "issued_on", "start_on", "approved_from", "approved_to",
             "resolution_code", "status_code", "reason_code", "remarks"]
    row = list(data["leaves"][0])
    for k, v in changes.items():
        row[names.index(k)] = v
    data["leaves"][0] = tuple(row)


def _contract(data, **changes):
    names = ["member_id", "valid_from", "valid_to", "plan_code"]
    row = list(data["contracts"][0])
    for k, v in changes.items():
        row[names.index(k)] = v
    data["contracts"][0] = tuple(row)


def case(change):
    data = copy.deepcopy(baseline())
    as_of = change(data) or AS_OF
    return data, as_of


CASES = {
    "baseline": (lambda d: None, 1),
    "flagged action": (lambda d: d["member_actions"].append(("3", 27, None)), 0),
    "unflagged action": (lambda d: d["member_actions"].append(("3", 28, None)), 1),
    "automatic reviewer": (lambda d: _req(d, reviewer="x_AUTVIS"), 0),
    "autovis is not autvis": (lambda d: _req(d, reviewer="autovis"), 1),
    "null reviewer": (lambda d: _req(d, reviewer=None), 1),
    "reduced predecessor": (lambda d: d["leaves"].append(other_leave(D(2024, 1, 5), D(2024, 1, 9), resolution=4)), 0),
    "predecessor with higher id": (
        lambda d: d["leaves"].append(other_leave(D(2024, 1, 5), D(2024, 1, 9), leave_id=101, resolution=4)), 1),
    "predecessor two days before": (
        lambda d: d["leaves"].append(other_leave(D(2024, 1, 5), D(2024, 1, 8), resolution=4)), 1),
    "received before monday window": (lambda d: _req(d, received_at=TS(2024, 1, 11, 23, 59)), 0),
    "sunday run": (lambda d: dt.date(2024, 1, 14), 0),
    "no upper bound on reception": (lambda d: _req(d, received_at=TS(2024, 2, 1)), 1),
    "continuation": (lambda d: _req(d, continuation="S"), 0),
    "20 days": (lambda d: _req(d, days_requested=20), 1),
    "21 days": (lambda d: _req(d, days_requested=21), 0),
    "null practitioner": (lambda d: _req(d, practitioner_type=None), 0),
    "midwife": (lambda d: _req(d, practitioner_type="MATRONA"), 0),
    "three month boundaries": (lambda d: _contract(d, valid_from=D(2023, 10, 31)), 1),
    "two month boundaries": (lambda d: _contract(d, valid_from=D(2023, 11, 1), valid_to=D(2025, 12, 31)), 0),
    "future contract counts by absolute value": (
        lambda d: d["contracts"].append(("3", D(2024, 6, 1), D(2025, 12, 31), "P2")), 2),
    "fan-out": (
        lambda d: (d["beneficiaries"].extend([("3", "B1", 1), ("3", "B2", None)]),
                   d["contracts"].append(d["contracts"][0])) and None, 4),
    "self-prescribed": (lambda d: d["predictions"].__setitem__(0, (12, "3", "VERDE", 1, "3", 3, D(2024, 1, 12), 0.9)), 0),
    "null group at 15 days": (lambda d: _req(d, diagnosis_group=None, days_requested=15), 1),
    "null group at 16 days": (lambda d: _req(d, diagnosis_group=None, days_requested=16), 0),
    "psychiatric 16 days": (lambda d: _req(d, diagnosis_group="PSIQUIATRICAS", days_requested=16), 0),
    "null remarks": (lambda d: _leave(d, remarks=None), 0),
    "employer rejection any case": (lambda d: _leave(d, remarks="rechazada por el empleador X"), 0),
    "leading space escapes": (lambda d: _leave(d, remarks=" No tramitada por plazo"), 1),
    "open-ended contract": (lambda d: _contract(d, valid_to=None), 0),
    "contract ends on issue day": (lambda d: _contract(d, valid_to=D(2024, 1, 10)), 1),
    "overlap shared endpoint": (lambda d: d["leaves"].append(other_leave(D(2024, 1, 5), D(2024, 1, 10))), 0),
    "rejected leave does not block": (
        lambda d: d["leaves"].append(other_leave(D(2024, 1, 5), D(2024, 1, 10), resolution=2)), 1),
    "null status does not block": (
        lambda d: d["leaves"].append(other_leave(D(2024, 1, 5), D(2024, 1, 10), status=None)), 1),
    "later issue does not block": (
        lambda d: d["leaves"].append(other_leave(D(2024, 1, 5), D(2024, 1, 10), issued=D(2024, 1, 11))), 1),
    "one endpoint is enough": (lambda d: d["leaves"].append(other_leave(D(2024, 1, 12), None)), 0),
    "same-day issue blocks": (
        lambda d: d["leaves"].append(other_leave(D(2024, 1, 12), D(2024, 1, 13), issued=D(2024, 1, 10), leave_id=101)), 0),
    "at the cap": (lambda d: _req(d, diagnosis_code="J00", days_requested=3), 1),
    "over the cap": (lambda d: _req(d, diagnosis_code="J00", days_requested=4), 0),
    "suffixed code has no cap": (lambda d: _req(d, diagnosis_code="J00.1", days_requested=4), 1),
    "null code": (lambda d: _req(d, diagnosis_code=None), 0),
    "collision on the text key": (
        lambda d: d["predictions"].append((1, "23", "VERDE", 1, "D1", 3, D(2024, 1, 12), 0.5)), 2),
    "repeated reason code multiplies": (
        lambda d: d["reasons"].extend([(1, "a", None), (1, "b", None)]), 2),
    "reviews change nothing": (
        lambda d: d["reviews"].extend([(100, "x", 1, TS(2024, 1, 11)), (100, "y", 2, None), (100, "x", 1, TS(2024, 1, 11))]), 1),
    "no leave": (lambda d: _req(d, first_leave_id=555), 0),
}


@pytest.mark.parametrize("name", list(CASES))
def test_report_case(spark, name):
    change, expected = CASES[name]
    data, as_of = case(change)
    t = tables(spark, data)
    assert screening.eligibility_report(t, as_of).count() == expected


FUNNEL_CASES = ["baseline", "fan-out", "no leave", "overlap shared endpoint", "collision on the text key"]


@pytest.mark.parametrize("name", FUNNEL_CASES)
def test_funnel_agrees_with_report(spark, name):
    change, expected = CASES[name]
    data, as_of = case(change)
    t = tables(spark, data)
    funnel = {r["rule_id"]: r["remaining"] for r in screening.rule_funnel(t, as_of).collect()}
    assert funnel["R16"] == expected
