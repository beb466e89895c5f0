"""Row filters of the feeds.

Each feed ties its columns together by comparing them with the same day
(business date parts, ingestion or period partitions). Over a range of days
that tie must be kept row by row, so the feeds test equality between
columns. Those tests cannot reach the Parquet reader, so every feed also
adds *literal* bounds on the raw columns from :func:`period_bounds`; Spark
pushes them into the scan (and prunes partitions when the columns are
partition columns), and they never change the result. A range whose end is None is open:
every day from its start on belongs to it.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyfeed.functions.columns import col, date_from_parts


def months_in_range(start: dt.date, end: dt.date) -> list[tuple[int, int, int, int]]:
    """(year, month, first day, last day) of each month touched by the range."""
    out = []
    y, m = start.year, start.month
    while (y, m) <= (end.year, end.month):
        first = start.day if (y, m) == (start.year, start.month) else 1
        nxt = dt.date(y + (m == 12), m % 12 + 1, 1)
        last = end.day if (y, m) == (end.year, end.month) else (nxt - dt.timedelta(days=1)).day
        out.append((y, m, first, last))
        y, m = nxt.year, nxt.month
    return out


def period_bounds(
    start: dt.date,
    end: dt.date | None,
    year: Column | str,
    month: Column | str | None = None,
    day: Column | str | None = None,
) -> Column:
    """A predicate on literal values only, true for every day of the range.

    With only ``year`` it bounds the year; with ``month`` it lists the
    (year, month) pairs of the range; with ``day`` too it also bounds the day
    within the first and last month. An empty range gives ``false``, an open
    one bounds the year alone.
    """
    if end is None:
        return col(year) >= start.year
    if start > end:
        return F.lit(False)
    if month is None:
        return col(year).between(start.year, end.year)
    terms = []
    for y, m, first, last in months_in_range(start, end):
        t = (col(year) == y) & (col(month) == m)
        if day is not None:
            t = t & col(day).between(first, last)
        terms.append(t)
    return reduce(or_, terms)


def day_in_range(year, month, day, start: dt.date, end: dt.date | None) -> Column:
    """True exactly when the three parts form a real date within the range:
    the (year, month) pairs of the range are listed and the day is bounded by
    the month's own length (or the range ends), so month 13, day 0 and
    February 30 fail. Literal comparisons only, so the test is cheap and
    reaches the Parquet reader when the parts are stored columns. In an open
    range, whose months can't be listed, the date is put together instead."""
    if end is None:
        return period_bounds(start, None, year) & (date_from_parts(year, month, day) >= F.lit(start))
    return period_bounds(start, end, year, month, day)


def int_key_bounds(key: Column | str, start: dt.date, end: dt.date | None) -> Column:
    """Literal bounds on a numeric ``yyyyMMdd`` key."""
    last = int(end.strftime("%Y%m%d")) if end else 99991231
    return col(key).between(int(start.strftime("%Y%m%d")), last)


def text_key_bounds(key: Column | str, start: dt.date, end: dt.date | None) -> Column:
    """Literal bounds on a text ``yyyyMMdd`` key (a superset of valid keys)."""
    return col(key).between(start.strftime("%Y%m%d"), end.strftime("%Y%m%d") if end else "99991231")


def in_range(d: Column | str, start: dt.date, end: dt.date) -> Column:
    return col(d).between(F.lit(start), F.lit(end))


def period_after(d: dt.date, year: Column | str, month: Column | str | None = None, day: Column | str | None = None) -> Column:
    """Literal test that a (year[, month[, day]]) period starts after the
    period holding ``d``; pushable to the Parquet reader."""
    y = col(year)
    if month is None:
        return y > d.year
    m = col(month)
    if day is None:
        return (y > d.year) | ((y == d.year) & (m > d.month))
    return (y > d.year) | ((y == d.year) & (m > d.month)) | ((y == d.year) & (m == d.month) & (col(day) > d.day))
