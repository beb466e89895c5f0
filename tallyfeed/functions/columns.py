"""Column expressions shared by the feeds.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation. None of them throws on bad input: impossible dates and
non-numeric codes become NULL, which matches no day and no merchant.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyfeed.config import KNOWN_CHANNELS

# A merchant number is a run of digits, optionally after one leading minus.
# (`$` would also match before a line feed at the end.)
MERCHANT_NUMBER_PATTERN = r"^-?[0-9]+\z"


def col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def date_from_parts(year: Column | str, month: Column | str, day: Column | str) -> Column:
    """The calendar date of three integer parts, NULL when any is NULL or the
    three do not form a real date (month 13, day 0, February 30)."""
    ts = F.try_make_timestamp_ntz(
        years=col(year), months=col(month), days=col(day), hours=F.lit(0), mins=F.lit(0), secs=F.lit(0)
    )
    return ts.cast("date")


def date_from_int_key(key: Column | str) -> Column:
    """Date of a numeric ``yyyyMMdd`` key, NULL unless it names a real day."""
    k = col(key).cast("long")
    return F.when(
        k.between(10000101, 99991231),
        date_from_parts(
            (k / 10000).cast("int"), ((k / 100).cast("long") % 100).cast("int"), (k % 100).cast("int")
        ),
    )


def trim_spaces(c: Column | str) -> Column:
    """Remove the space character (only) from both ends; case is kept."""
    return F.trim(col(c))


def digital_txn_key(channel: Column | str, code: Column | str, device: Column | str) -> Column:
    """Trimmed channel, code as decimal text and the device unchanged, joined
    with no separator and trimmed again. Any NULL part gives NULL, so equal
    texts from different parts ('1' + '2X' and '12' + 'X') are one key."""
    return F.trim(F.concat(trim_spaces(channel), col(code).cast("string"), col(device)))


def wrapped_txn_key(tag: str, code: Column | str) -> Column:
    """A code wrapped in its channel tag, e.g. ``SUC7SUC``; NULL code gives NULL."""
    return F.concat(F.lit(tag), col(code).cast("string"), F.lit(tag))


def merchant_number(code: Column | str) -> Column:
    """A merchant code read as a 64-bit integer ('0012' is 12).

    Text that is not a run of digits (optionally after one minus) or that does
    not fit in 64 bits gives NULL, and NULL matches no merchant."""
    c = col(code)
    return F.when(c.rlike(MERCHANT_NUMBER_PATTERN), c.try_cast("long"))


def is_known_channel(c: Column | str) -> Column:
    """True when the value equals one of the known channel codes exactly."""
    return col(c).isin(*KNOWN_CHANNELS)


def month_label(d: Column | str) -> Column:
    """``yyyy-MM`` of a date."""
    return F.date_format(col(d), "yyyy-MM")


def daily_output_path(feed: str, d: Column | str) -> Column:
    """Logical name of a day's published file: ``feed/yyyy/yyyy-MM-dd.csv``."""
    return F.format_string(
        "%s/%s/%s.csv", F.lit(feed), F.date_format(col(d), "yyyy"), F.date_format(col(d), "yyyy-MM-dd")
    )


def day_calendar(start: Column | str, end: Column | str) -> Column:
    """Array of every day from start to end inclusive; empty when start is
    after end (``sequence`` alone would count backwards)."""
    s, e = col(start), col(end)
    return F.when(s <= e, F.sequence(s, e, F.expr("INTERVAL 1 DAY"))).otherwise(
        F.array().cast("array<date>")
    )


def elapsed_seconds(start: Column | str, end: Column | str) -> Column:
    """Whole seconds from one timestamp to another (wall-clock timestamps
    without zone compare directly, so no time-zone shift enters)."""
    return F.timestamp_diff("SECOND", col(start), col(end)).cast("long")
