"""Declared schemas of the input tables and of the feed outputs.

Inputs are read against these declarations: a missing column or a column of
another type is an error for the feed that needs it (see
:func:`tallyfeed.sources.tables.read_table`).
"""

from __future__ import annotations

from pyspark.sql import types as T

INT = T.IntegerType()
LONG = T.LongType()
STR = T.StringType()
DATE = T.DateType()
AMOUNT = T.DecimalType(18, 2)
DAILY_AMOUNT = T.DecimalType(28, 2)
MONTHLY_AMOUNT = T.DecimalType(38, 2)


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


INPUTS: dict[str, T.StructType] = {
    "digital_txn": _struct(
        ("txn_id", LONG),
        ("txn_year", INT),
        ("txn_month", INT),
        ("txn_day", INT),
        ("channel", STR),
        ("txn_code", INT),
        ("device", STR),
        ("response_code", INT),
        ("ingestion_year", INT),
        ("ingestion_month", INT),
        ("ingestion_day", INT),
    ),
    "branch_txn_a": _struct(
        ("movement_id", LONG),
        ("txn_year", INT),
        ("txn_month", INT),
        ("txn_day", INT),
        ("txn_code", INT),
        ("txn_type", INT),
        ("accept_code", INT),
        ("ingestion_year", INT),
        ("year", INT),
    ),
    "agent_txn": _struct(
        ("movement_id", LONG),
        ("txn_year", INT),
        ("txn_month", INT),
        ("txn_day", INT),
        ("txn_code", INT),
        ("status", INT),
        ("ingestion_year", INT),
        ("year", INT),
    ),
    "debit_txn": _struct(
        ("txn_id", LONG),
        ("date_key", INT),
        ("merchant_code", STR),
        ("amount", AMOUNT),
        ("txn_group", STR),
        ("environment", STR),
        ("year", INT),
        ("month", INT),
    ),
    "credit_txn": _struct(
        ("txn_id", LONG),
        ("date_key", STR),
        ("merchant_code", STR),
        ("amount", AMOUNT),
        ("txn_group", STR),
        ("environment", STR),
        ("year", INT),
        ("month", INT),
    ),
    "merchant_snapshot": _struct(
        ("merchant_code", STR),
        ("merchant_name", STR),
        ("ingestion_year", INT),
        ("ingestion_month", INT),
        ("ingestion_day", INT),
        ("year", INT),
    ),
    "feed_bookmarks": _struct(("feed", STR), ("last_date", DATE)),
    "feed_run_history": _struct(
        ("feed", STR), ("run_date", DATE), ("run_time", STR), ("outcome", STR)
    ),
    "run_logs": _struct(("log_path", STR), ("content", STR)),
}
INPUTS["branch_txn_b"] = INPUTS["branch_txn_a"]

# Outputs of the feed queries.
CHANNEL_FEED = _struct(
    ("txn_date", DATE), ("channel", STR), ("txn_key", STR), ("txn_count", LONG)
)
CARD_FEED = _struct(
    ("txn_date", DATE),
    ("merchant_name", STR),
    ("txn_count", LONG),
    ("total_amount", DAILY_AMOUNT),
)
LATE_CORRECTIONS = _struct(("load_date", DATE), *((f.name, f.dataType) for f in CHANNEL_FEED.fields))
PACKED_MONTHS = _struct(("feed", STR), ("month", DATE), ("day_files", LONG), ("row_count", LONG), ("txn_count", LONG))
BOOKMARKS = INPUTS["feed_bookmarks"]
RUN_HISTORY = INPUTS["feed_run_history"]
RUN_EVENTS = _struct(
    ("log_path", STR),
    ("feed", STR),
    ("seq", INT),
    ("ts", T.TimestampNTZType()),
    ("level", STR),
    ("message", STR),
)
RUN_SUMMARY = _struct(
    ("feed", STR),
    ("outcome", STR),
    ("published_days", T.ArrayType(DATE)),
    ("rejected_day", DATE),
    ("last_date", DATE),
)

# What a run found for each pending day of a feed; ``null_counts`` maps result
# columns to their nulls, and ``error`` is what broke the feed off, if anything.
RUN_DAYS = _struct(
    ("run_id", STR),
    ("run_date", DATE),
    ("run_time", STR),
    ("feed", STR),
    ("txn_date", DATE),
    ("status", STR),
    ("row_count", LONG),
    ("null_cells", LONG),
    ("reason", STR),
    ("null_counts", T.MapType(STR, LONG)),
    ("error", STR),
)
RUN_SERIES = _struct(
    ("run_no", INT),
    ("run_date", DATE),
    ("feed", STR),
    ("outcome", STR),
    ("days_published", LONG),
    ("last_date", DATE),
)
