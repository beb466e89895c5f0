"""Column-level building blocks (dates, keys, merchant numbers)."""

from tallyfeed.functions.columns import (
    daily_output_path,
    date_from_int_key,
    date_from_parts,
    day_calendar,
    digital_txn_key,
    elapsed_seconds,
    is_known_channel,
    merchant_number,
    month_label,
    trim_spaces,
    wrapped_txn_key,
)

__all__ = [
    "daily_output_path",
    "date_from_int_key",
    "date_from_parts",
    "day_calendar",
    "digital_txn_key",
    "elapsed_seconds",
    "is_known_channel",
    "merchant_number",
    "month_label",
    "trim_spaces",
    "wrapped_txn_key",
]
