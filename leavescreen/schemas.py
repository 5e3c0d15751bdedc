"""Declared schemas of the screening inputs.

Every input is read against one of these StructTypes. A load fails when a
declared column is missing or stored with another type, so a bad upstream
load is caught before any rule runs on it.
"""

from __future__ import annotations

from pyspark.sql import types as T


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


LEAVES = _schema(
    ("leave_id", T.LongType()),
    ("member_id", T.StringType()),
    ("employer_id", T.StringType()),
    ("issued_on", T.DateType()),
    ("start_on", T.DateType()),
    ("approved_from", T.DateType()),
    ("approved_to", T.DateType()),
    ("resolution_code", T.IntegerType()),
    ("status_code", T.IntegerType()),
    ("reason_code", T.IntegerType()),
    ("remarks", T.StringType()),
)

REQUESTS = _schema(
    ("request_no", T.LongType()),
    ("member_id", T.StringType()),
    ("folio_prefix", T.IntegerType()),
    ("operator_name", T.StringType()),
    ("first_leave_id", T.LongType()),
    ("reviewer", T.StringType()),
    ("received_at", T.TimestampNTZType()),
    ("continuation", T.StringType()),
    ("days_requested", T.IntegerType()),
    ("practitioner_type", T.StringType()),
    ("diagnosis_group", T.StringType()),
    ("diagnosis_code", T.StringType()),
    ("loaded_at", T.TimestampNTZType()),
)

PREDICTIONS = _schema(
    ("request_no", T.LongType()),
    ("member_id", T.StringType()),
    ("signal", T.StringType()),
    ("leave_type", T.IntegerType()),
    ("prescriber_id", T.StringType()),
    ("channel_code", T.IntegerType()),
    ("predicted_on", T.DateType()),
    ("score", T.DoubleType()),
)

REVIEWS = _schema(
    ("leave_id", T.LongType()),
    ("justification", T.StringType()),
    ("reason_code", T.IntegerType()),
    ("reviewed_at", T.TimestampNTZType()),
)

REASONS = _schema(
    ("reason_code", T.IntegerType()),
    ("reason_label", T.StringType()),
    ("reason_detail", T.StringType()),
)

BENEFICIARIES = _schema(
    ("member_id", T.StringType()),
    ("beneficiary_id", T.StringType()),
    ("credited_months", T.IntegerType()),
)

CONTRACTS = _schema(
    ("member_id", T.StringType()),
    ("valid_from", T.DateType()),
    ("valid_to", T.DateType()),
    ("plan_code", T.StringType()),
)

MEMBER_ACTIONS = _schema(
    ("member_id", T.StringType()),
    ("action_code", T.IntegerType()),
    ("action_on", T.DateType()),
)

DAY_CAPS = _schema(
    ("diagnosis_code", T.StringType()),
    ("max_days", T.IntegerType()),
)

# Table name -> declared schema, in the order reports list the inputs.
INPUTS: dict[str, T.StructType] = {
    "predictions": PREDICTIONS,
    "requests": REQUESTS,
    "leaves": LEAVES,
    "reviews": REVIEWS,
    "reasons": REASONS,
    "beneficiaries": BENEFICIARIES,
    "contracts": CONTRACTS,
    "member_actions": MEMBER_ACTIONS,
    "day_caps": DAY_CAPS,
}

# The eligibility report's six output columns.
REPORT = _schema(
    ("member_id", T.StringType()),
    ("folio", T.StringType()),
    ("operator_name", T.StringType()),
    ("first_leave_id", T.LongType()),
    ("folio_prefix", T.IntegerType()),
    ("final_signal", T.StringType()),
)
