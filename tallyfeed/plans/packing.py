"""Published results in daily files, packed by month once a month is over.

A feed's results are a table that changes in one step (see
:mod:`tallyfeed.sources.versions`). It consists of files of single days and of
whole months, and readers see the same rows whichever hold them.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyfeed.config import as_date
from tallyfeed.schemas import PACKED_MONTHS
from tallyfeed.sources.versions import VersionedTable

#: The column that names a row's file: ``yyyy-MM-dd`` or ``yyyy-MM``.
PERIOD = "period"


def month_of(day: dt.date) -> str:
    return day.isoformat()[:7]


def is_finished(month: str, run_date: dt.date) -> bool:
    """Whether the month's last day lies before ``run_date``."""
    return month < month_of(run_date)


class PackedResults:
    """A feed's results at ``path``, in one file for each day or month."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType):
        self.columns = schema.fieldNames()
        self.table = VersionedTable(spark, path, T.StructType([*schema.fields, T.StructField(PERIOD, T.StringType())]), PERIOD)

    def read(self) -> DataFrame:
        return self.table.read().select(*self.columns)

    def files(self) -> dict[str, str]:
        """The file's folder for each day and packed month."""
        return {self.table.value_of(part): part for part in self.table.parts()}

    def _write(self, rows: DataFrame, period: Column) -> list[str]:
        return self.table.write(rows.withColumn(PERIOD, period), ("txn_date",))

    def publish(self, rows: DataFrame, days: Iterable[dt.date]) -> None:
        """Put ``rows``, all of these days, in the place of what is stored for
        them. A day of a packed month changes within the month's file."""
        days, files = set(days), self.files()
        packed = sorted({month_of(day) for day in days} & files.keys())
        month = F.date_format("txn_date", "yyyy-MM")
        period = F.when(month.isin(packed), month).otherwise(F.date_format("txn_date", "yyyy-MM-dd"))
        if packed:
            others = self.table.read([files[m] for m in packed]).select(*self.columns)
            rows = others.where(~F.col("txn_date").isin(days)).unionByName(rows.select(*self.columns))
        gone = {day.isoformat() for day in days} | set(packed)
        self.table.commit([part for name, part in files.items() if name not in gone] + self._write(rows, period))

    def pack(self, run_date) -> dict[str, int]:
        """Put each finished month's daily files into one sorted by date, in one
        step; returns how many files each month replaces."""
        files, run_date = self.files(), as_date(run_date)
        daily = [name for name in files if len(name) > 7 and is_finished(name[:7], run_date)]
        if not daily:
            return {}
        months = {name[:7] for name in daily}
        old = daily + sorted(months & files.keys())
        rows = self.table.read([files[name] for name in old]).select(*self.columns)
        written = self._write(rows, F.date_format("txn_date", "yyyy-MM"))
        self.table.commit([part for name, part in files.items() if name not in old] + written)
        return {month: sum(name[:7] == month for name in daily) for month in sorted(months)}


def pack_finished_months(spark: SparkSession, results: dict[str, PackedResults], run_date) -> DataFrame:
    """Pack the finished months of each feed. One row per feed and month packed
    now, with the rows and transactions read back from its new file."""
    report = spark.createDataFrame([], PACKED_MONTHS)
    for feed, table in results.items():
        replaced = table.pack(run_date)
        if replaced:
            files = table.files()
            counted = (
                table.table.read([files[month] for month in replaced])
                .groupBy(PERIOD)
                .agg(F.count(F.lit(1)).alias("row_count"), F.sum("txn_count").alias("txn_count"))
            )
            day_files = F.create_map(*[F.lit(x) for pair in replaced.items() for x in pair])[F.col(PERIOD)]
            report = report.unionByName(
                counted.select(
                    F.lit(feed).alias("feed"),
                    F.to_date(F.concat(PERIOD, F.lit("-01"))).alias("month"),
                    day_files.cast("long").alias("day_files"),
                    "row_count",
                    "txn_count",
                )
            )
    return report
