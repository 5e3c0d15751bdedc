"""Column expressions used by the screening rules and reports."""

from leavescreen.functions.columns import (
    as_date_literal,
    final_signal,
    lacks_prefixes,
    lookback_cutoff,
    month_boundaries,
    period_days,
    text_key,
    valid_period,
)
from leavescreen.functions.ids import id_problem

__all__ = [
    "as_date_literal",
    "final_signal",
    "id_problem",
    "lacks_prefixes",
    "lookback_cutoff",
    "month_boundaries",
    "period_days",
    "text_key",
    "valid_period",
]
