"""Screening policy: the code lists, limits and caps the sixteen rules use.

All values live in one frozen object so a caller can run the same plan under
another policy (for example a stricter day limit) without touching the rules.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Policy:
    """Parameters of the sixteen eligibility rules."""

    # Member actions that bar fast approval.
    flagged_action_codes: tuple[int, ...] = (27, 29, 42, 61, 62, 78)
    # The signal that qualifies, and the automatic-review override.
    green_signal: str = "VERDE"
    auto_review_pattern: str = "%autvis%"
    auto_review_label: str = "autovis"
    # Resolutions of a predecessor that block (2 rejected, 4 reduced),
    # and the gap in days between its end and the next start.
    bad_predecessor_resolutions: tuple[int, ...] = (2, 4)
    predecessor_gap_days: int = 1
    # Look-back in days from the run date; Mondays reach back over the weekend.
    monday_lookback_days: int = 3
    other_lookback_days: int = 1
    # Continuation flag of a first leave.
    first_leave_flag: str = "N"
    # Accepted leave types.
    leave_types: tuple[int, ...] = (1, 7)
    # Requested days must be below this.
    max_days_exclusive: int = 21
    # Electronic issuing channel.
    electronic_channel: int = 3
    # Practitioner type that is excluded (midwife).
    excluded_practitioner: str = "MATRONA"
    # Tenure (credited months plus contract months) must exceed this.
    min_tenure_months: int = 2
    # Psychiatric diagnosis group and its day limit.
    psychiatric_group: str = "PSIQUIATRICAS"
    psychiatric_max_days: int = 15
    # Remark prefixes (upper case) that show an employer rejection.
    employer_rejection_prefixes: tuple[str, ...] = (
        "NO TRAMITADA POR",
        "RECHAZADA POR EL EMPLEADOR",
    )
    # Other leaves with this resolution or these statuses never block.
    overlap_ignored_resolution: int = 2
    overlap_ignored_statuses: tuple[int, ...] = (8, 12, 13, 15)


DEFAULT_POLICY = Policy()
