"""Validation of person and company ids of the form ``digits-check``.

The body has 7 or 8 digits and the check character is a digit or upper-case K.
The check character follows the modulo-11 scheme: body digits, read from the
right, are weighted 2, 3, 4, 5, 6, 7, 2, 3; r = 11 - (sum mod 11); r = 11 gives
'0', r = 10 gives 'K', anything else the digit r.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Weights applied to body digits from the rightmost one leftwards.
CHECK_WEIGHTS = (2, 3, 4, 5, 6, 7, 2, 3)
ID_PATTERN = r"^[0-9]{7,8}-[0-9K]\z"


def expected_check(body: Column) -> Column:
    """Expected check character of a 7- or 8-digit body."""
    rev = F.reverse(body)
    total = None
    for pos, weight in enumerate(CHECK_WEIGHTS):
        digit = F.coalesce(F.substring(rev, pos + 1, 1).try_cast("int"), F.lit(0))
        term = digit * weight
        total = term if total is None else total + term
    r = F.lit(11) - total % 11
    return F.when(r == 11, F.lit("0")).when(r == 10, F.lit("K")).otherwise(r.cast("string"))


def id_problem(value: Column) -> Column:
    """'format' for a malformed id, 'check_digit' for a wrong check character,
    NULL for a good or NULL id."""
    well_formed = value.rlike(ID_PATTERN)
    body = F.substring_index(value, "-", 1)
    check = F.substring_index(value, "-", -1)
    return (
        F.when(value.isNull(), F.lit(None).cast("string"))
        .when(~well_formed, F.lit("format"))
        .when(check != expected_check(body), F.lit("check_digit"))
    )
