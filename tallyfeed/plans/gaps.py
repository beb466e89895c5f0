"""Publishing past days without a result, and filling them later.

A catch-up run stops at the first day that fails its check. For feeds whose days
don't build on each other that holds up good days for no reason: a card feed has
no rows on a day whose register snapshot is late. Here every day with rows is
published, and the others are remembered in a stored list of open days. The next
run tries the open days and those after the last one tried.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyfeed.config import as_date
from tallyfeed.plans.feeds import feed_query, feed_spec
from tallyfeed.plans.publishing import ResultsTable
from tallyfeed.sources.storage import HadoopFiles, cut_lineage
from tallyfeed.sources.tables import Tables

ONE_DAY = dt.timedelta(days=1)
#: Open days at most so far apart are computed together, days between included.
NEAR = dt.timedelta(days=14)


@dataclass
class OpenDays:
    """The days a feed tried without a result, and the last day it tried."""

    days: list[dt.date] = field(default_factory=list)
    tried_until: dt.date | None = None

    def to_try(self, start: dt.date, end: dt.date) -> list[dt.date]:
        """The open days and those not tried yet, from ``start`` to ``end``."""
        first_new = start if self.tried_until is None else max(start, self.tried_until + ONE_DAY)
        new = [first_new + i * ONE_DAY for i in range((end - first_new).days + 1)]
        return sorted({day for day in self.days if start <= day <= end} | set(new))


class GapStore:
    """Results and open days of feeds under ``root``, one folder per feed."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self.files = HadoopFiles(spark)

    def results(self, feed: str) -> ResultsTable:
        schema = T.StructType([*feed_spec(feed).schema.fields, T.StructField("filled_later", T.BooleanType())])
        return ResultsTable(self.spark, f"{self.root}/{feed}/results", schema)

    def open_days(self, feed: str) -> OpenDays:
        path = f"{self.root}/{feed}/open_days.json"
        if not self.files.exists(path):
            return OpenDays()
        stored = json.loads(self.files.read_text(path))
        return OpenDays([dt.date.fromisoformat(d) for d in stored["days"]], dt.date.fromisoformat(stored["tried_until"]))

    def set_open_days(self, feed: str, open_days: OpenDays) -> None:
        """Replace a feed's list in one step."""
        aside = f"{self.root}/{feed}/open_days-{uuid.uuid4().hex}"
        stored = {"days": [d.isoformat() for d in open_days.days], "tried_until": open_days.tried_until.isoformat()}
        self.files.write_text(aside, json.dumps(stored))
        self.files.replace(aside, f"{self.root}/{feed}/open_days.json")


def spans(days: list[dt.date], near: dt.timedelta = NEAR) -> list[tuple[dt.date, dt.date]]:
    """First and last day of each group of days that lie near one another."""
    found: list[tuple[dt.date, dt.date]] = []
    for day in days:
        if found and day - found[-1][1] <= near:
            found[-1] = (found[-1][0], day)
        else:
            found.append((day, day))
    return found


def publish_with_gaps(spark: SparkSession, tables: Tables, store: GapStore, feed: str, start, end) -> list[dt.date]:
    """Publish the feed's open and new days that have rows; returns them.

    Days published before are neither computed nor written again. The list of
    open days changes last: after a stop in between, the days already in the
    results are taken off it by the next run. Rows of a day that was open are
    marked ``filled_later``."""
    start, end = as_date(start), as_date(end)
    results, known = store.results(feed), store.open_days(feed)
    stored = results.days()
    wanted = [day for day in known.to_try(start, end) if day not in stored]
    published: list[dt.date] = []
    if wanted:
        parts = [feed_query(tables, feed, first, last) for first, last in spans(wanted)]
        rows = reduce(DataFrame.unionByName, parts).where(F.col("txn_date").isin(wanted))
        rows = cut_lineage(rows.withColumn("filled_later", F.col("txn_date").isin(known.days) if known.days else F.lit(False)))
        published = sorted(r.txn_date for r in rows.select("txn_date").distinct().collect())
        if published:
            results.replace(rows, published)
    left = sorted((set(known.days) | set(wanted)) - set(published) - stored)
    now = OpenDays(left, max(end, known.tried_until or end))
    if now != known:
        store.set_open_days(feed, now)
    return published
