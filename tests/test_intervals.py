"""Interval operators and leave-history checks against brute force on
random small histories, including NULL and inverted periods. All rows are
made up for the tests."""

import datetime as dt
import random

import pytest

from leavescreen.plans import contracts, leaves as leave_plans
from leavescreen.plans.leave_history import (
    adjacent_predecessor_pairs,
    flags_within_members,
    history_day_stats,
    interval_overlap_pairs,
    leave_flags,
    probed_days,
    same_period,
)
from tests.builders import frame, other_leave

BASE = dt.date(2024, 1, 1)


def random_leaves(seed: int, n: int = 60) -> list[tuple]:
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        member = rnd.choice(["m1", "m1", "m1", "m2", "m3"])
        issued = BASE + dt.timedelta(days=rnd.randint(0, 40))
        start = issued + dt.timedelta(days=rnd.randint(-2, 3)) if rnd.random() > 0.05 else None
        frm = start if rnd.random() > 0.1 else None
        to = (frm or issued) + dt.timedelta(days=rnd.randint(-2, 9)) if rnd.random() > 0.08 else None
        res = rnd.choice([1, 1, 2, 3, 4, None])
        status = rnd.choice([1, 2, 8, 12, None, 5])
        rows.append((1000 + i, member, "E", issued, start, frm, to, res, status, 1, "ok"))
    return rows


def _in(p, lo, hi):
    return p is not None and lo is not None and hi is not None and lo <= p <= hi


def brute_pairs(rows):
    out = set()
    for a in rows:
        for b in rows:
            if a[1] != b[1] or a[0] == b[0]:
                continue
            if not (b[3] <= a[3] and b[7] is not None and b[7] != 2 and b[8] is not None and b[8] not in (8, 12, 13, 15)):
                continue
            if _in(a[5], b[5], b[6]) or _in(a[6], b[5], b[6]) or _in(b[5], a[5], a[6]) or _in(b[6], a[5], a[6]):
                out.add((a[0], b[0], a[1]))
    return out


def brute_preds(rows):
    out = set()
    for a in rows:
        for p in rows:
            if (
                a[1] == p[1]
                and p[7] in (2, 4)
                and p[0] < a[0]
                and p[6] is not None
                and a[4] is not None
                and p[6] + dt.timedelta(days=1) == a[4]
            ):
                out.add((a[0], p[0], a[1], p[7]))
    return out


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_overlap_and_predecessor_flags(spark, seed):
    rows = random_leaves(seed)
    df = frame(spark, "leaves", rows)
    pairs = brute_pairs(rows)
    preds = brute_preds(rows)
    assert {tuple(r) for r in interval_overlap_pairs(df).collect()} == pairs
    assert {tuple(r) for r in adjacent_predecessor_pairs(df).collect()} == preds
    flags = {r["leave_id"]: (r["no_bad_predecessor"], r["no_overlap"]) for r in leave_flags(df, df).collect()}
    for r in rows:
        expected = (
            not any(p[0] == r[0] for p in preds),
            not any(p[0] == r[0] for p in pairs),
        )
        assert flags[r[0]] == expected


@pytest.mark.parametrize("seed", [4, 5])
def test_flags_settled_within_members_are_the_same(spark, seed):
    rows = random_leaves(seed)
    # Without a member, a leave has no others to be compared with. The last one has no dates either.
    rows += [(2000 + i, None, *r[2:]) for i, r in enumerate(rows[:9])] + [(3000, "m1", "E", BASE, None, None, None, 1, 1, 1, "ok")]
    df = frame(spark, "leaves", rows)
    flags = sorted(tuple(r) for r in flags_within_members(df).collect())
    assert len(flags) == len(rows) and flags == sorted(tuple(r) for r in leave_flags(df, df).collect())


def test_leaves_with_the_same_period_are_compared_once(spark):
    d = dt.date
    rows = [other_leave(d(2024, 1, 3), d(2024, 1, 20), leave_id=i) for i in range(4)]
    df = frame(spark, "leaves", rows)
    periods = same_period(df, "member_id", "issued_on", "first", "last", "ids").collect()
    assert [sorted(p["ids"]) for p in periods] == [[0, 1, 2, 3]]
    pairs = sorted((r["leave_id"], r["blocker_id"]) for r in interval_overlap_pairs(df).collect())
    assert pairs == [(a, b) for a in range(4) for b in range(4) if a != b]


def test_a_leave_looks_up_each_of_its_days_once(spark):
    d = dt.date
    leave = other_leave(d(2024, 1, 3), d(2024, 1, 7), leave_id=1)
    asked = sorted(r["day"] for r in probed_days(frame(spark, "leaves", [leave])).collect())
    assert asked == sorted({d(2024, 1, n) for n in range(3, 8)} | {leave[4]})


def test_history_is_searched_only_around_the_days_asked_for(spark):
    d = dt.date
    # Two pairs of overlapping leaves, half a year apart.
    periods = [(d(2024, m, first), d(2024, m, 9)) for m in (1, 7) for first in (1, 5)]
    history = frame(spark, "leaves", [other_leave(a, b, leave_id=n) for n, (a, b) in enumerate(periods)])
    near = spark.createDataFrame([("3", d(2024, 7, 8), d(2024, 7, 12))], "member_id string, first_day date, last_day date")
    days = {r["day"].month for r in history_day_stats(history, members=near).collect()}
    assert days == {7}


def test_only_leaves_that_touch_another_list_their_days(spark):
    d = dt.date
    periods = [(d(2024, 1, 1), d(2024, 1, 9)), (d(2024, 2, 1), d(2024, 2, 3)), (d(2024, 2, 3), d(2024, 2, 4))]
    rows = [other_leave(frm, to, leave_id=i) for i, (frm, to) in enumerate(periods)]
    days = {r["day"] for r in history_day_stats(frame(spark, "leaves", rows)).collect()}
    assert days == {d(2024, 2, n) for n in range(1, 5)}


def _days(frm, to):
    return [frm + dt.timedelta(days=k) for k in range((to - frm).days + 1)]


@pytest.mark.parametrize("seed", [4, 5])
def test_episodes_coverage_and_peak(spark, seed):
    rows = random_leaves(seed)
    df = frame(spark, "leaves", rows)
    t = {"leaves": df}
    valid = [r for r in rows if r[5] is not None and r[6] is not None and r[5] <= r[6]]
    # Episodes: union of days per member, split into runs of consecutive days.
    cover = {}
    for r in valid:
        cover.setdefault(r[1], set()).update(_days(r[5], r[6]))
    expected = set()
    for m, days in cover.items():
        ds = sorted(days)
        start = prev = ds[0]
        for d in ds[1:] + [None]:
            if d is None or d != prev + dt.timedelta(days=1):
                n = sum(1 for r in valid if r[1] == m and start <= r[5] and r[6] <= prev)
                expected.add((m, start, prev, n, (prev - start).days + 1))
                start = d
            prev = d if d is not None else prev
    got = {tuple(r) for r in leave_plans.leave_episodes(t).collect()}
    assert got == expected
    # Peak concurrency and its first day.
    peak = {}
    for m in {r[1] for r in valid}:
        counts = {}
        for r in valid:
            if r[1] == m:
                for d in _days(r[5], r[6]):
                    counts[d] = counts.get(d, 0) + 1
        best = max(counts.values())
        peak[m] = (best, min(d for d, c in counts.items() if c == best))
    got_peak = {r["member_id"]: (r["peak"], r["peak_day"]) for r in leave_plans.concurrent_leave_peak(t).collect()}
    assert got_peak == peak


@pytest.mark.parametrize("seed", [6, 7])
def test_chain_depth(spark, seed):
    rows = random_leaves(seed)
    df = frame(spark, "leaves", rows)
    by_id = {r[0]: r for r in rows}

    def preds(r):
        return [
            p for p in rows
            if p[1] == r[1] and p[6] is not None and r[4] is not None and p[4] is not None
            and p[6] + dt.timedelta(days=1) == r[4] and p[4] < r[4]
        ]

    memo = {}

    def depth(i):
        if i not in memo:
            ps = preds(by_id[i])
            memo[i] = 1 + max((depth(p[0]) for p in ps), default=0)
        return memo[i]

    got = {r["leave_id"]: (r["depth"], r["predecessors"]) for r in leave_plans.leave_chain_depth({"leaves": df}).collect()}
    assert got == {r[0]: (depth(r[0]), len(preds(r))) for r in rows}


def test_coverage_gaps_and_overlapping_contracts(spark):
    d = dt.date
    rows = [
        ("a", d(2020, 1, 1), d(2020, 12, 31), "P"),
        ("a", d(2021, 1, 1), d(2021, 6, 30), "P"),  # touches: no gap
        ("a", d(2021, 8, 1), None, "Q"),  # open-ended after a gap
        ("a", d(2022, 1, 1), d(2022, 3, 1), "R"),  # inside the open period
        ("b", d(2020, 1, 1), d(2020, 1, 31), "P"),
        ("b", d(2020, 1, 1), d(2020, 1, 31), "P"),  # exact repeat
        ("b", d(2020, 3, 1), d(2020, 2, 1), "X"),  # inverted: ignored
        ("b", d(2020, 5, 1), d(2020, 5, 10), "P"),
        ("c", None, d(2020, 1, 1), "P"),  # no start: ignored
    ]
    t = {"contracts": frame(spark, "contracts", rows)}
    gaps = {tuple(r) for r in contracts.contract_coverage_gaps(t).collect()}
    assert gaps == {
        ("a", d(2021, 7, 1), d(2021, 7, 31), 31),
        ("b", d(2020, 2, 1), d(2020, 4, 30), 90),
    }
    pairs = sorted(tuple(r) for r in contracts.overlapping_contracts(t).collect())
    assert pairs == [
        ("a", d(2021, 8, 1), None, d(2022, 1, 1), d(2022, 3, 1)),
        ("b", d(2020, 1, 1), d(2020, 1, 31), d(2020, 1, 1), d(2020, 1, 31)),
    ]
