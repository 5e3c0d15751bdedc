"""Comparing a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
from collections import Counter
from pathlib import Path

import duckdb

from leavescreen import schemas


def duck(tables_dir: Path, sql: str) -> list[tuple]:
    con = duckdb.connect()
    for name in schemas.INPUTS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    return con.execute(sql).fetchall()


def _norm(v):
    if isinstance(v, bool) or v is None:
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, (int, decimal.Decimal)) and not isinstance(v, bool):
        return int(v) if v == int(v) else round(float(v), 6)
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def bag(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def assert_same_bag(spark_rows, duck_rows) -> None:
    a, b = bag(spark_rows), bag(duck_rows)
    if a != b:
        only_a = list((a - b).items())[:5]
        only_b = list((b - a).items())[:5]
        raise AssertionError(
            f"rows differ: spark {sum(a.values())}, duckdb {sum(b.values())}; "
            f"only in spark {only_a}; only in duckdb {only_b}"
        )
