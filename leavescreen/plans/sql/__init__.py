"""Declarative SQL statements (DuckDB dialect) that state what some jobs
return; the tests run them against the same tables and compare results."""

from __future__ import annotations

import datetime as dt
from importlib import resources


def statement(name: str, as_of: dt.date | None = None) -> str:
    """The text of ``<name>.sql`` with ``:as_of`` bound as a DATE literal."""
    text = resources.files(__package__).joinpath(f"{name}.sql").read_text()
    if as_of is not None:
        text = text.replace(":as_of", f"DATE '{as_of.isoformat()}'")
    return text
