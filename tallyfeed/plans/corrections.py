"""What late loads add to business days that were published before.

The digital feed counts a transaction only if it was loaded on its business day.
Each loading day therefore has corrections: successful transactions of earlier
business days that arrived on it for the first time. They are stored by loading
day, so a new one adds its own and leaves the earlier ones as they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfeed.config import as_date
from tallyfeed.functions.columns import date_from_parts, digital_txn_key, trim_spaces
from tallyfeed.operators.filters import day_in_range
from tallyfeed.plans.publishing import ResultsTable
from tallyfeed.schemas import LATE_CORRECTIONS
from tallyfeed.sources.storage import new_work_dir
from tallyfeed.sources.tables import Tables, conform


def _successful(digital_txn: DataFrame) -> DataFrame:
    """Successful rows with real dates: ``txn_date`` and ``load_date``."""
    return (
        conform(digital_txn, "digital_txn")
        .where(F.col("response_code") == 0)
        .withColumn("txn_date", date_from_parts("txn_year", "txn_month", "txn_day"))
        .withColumn("load_date", date_from_parts("ingestion_year", "ingestion_month", "ingestion_day"))
        .where(F.col("txn_date").isNotNull() & F.col("load_date").isNotNull())
    )


def late_corrections(digital_txn: DataFrame) -> DataFrame:
    """Transactions first loaded after their business day, counted by the day of
    that load, business day, channel and key.

    Rows that agree in all but their loading day are one transaction."""
    rows = _successful(digital_txn)
    sent = [c for c in digital_txn.columns if c in rows.columns and not c.startswith("ingestion_")]
    first_loads = rows.groupBy(*sent, "txn_date").agg(F.min("load_date").alias("load_date"))
    return (
        first_loads.where(F.col("load_date") > F.col("txn_date"))
        .groupBy(
            "load_date",
            "txn_date",
            trim_spaces("channel").alias("channel"),
            digital_txn_key("channel", "txn_code", "device").alias("txn_key"),
        )
        .agg(F.count(F.lit(1)).alias("txn_count"))
    )


def corrections_table(spark: SparkSession, path: str) -> ResultsTable:
    return ResultsTable(spark, path, LATE_CORRECTIONS, "load_date")


def store_corrections(table: ResultsTable, digital_txn: DataFrame, first, last) -> None:
    """Put the corrections of the loading days ``first`` to ``last`` in the place
    of those stored for them.

    Whether a transaction had arrived before can only be told from rows of the
    same business day, so only the business days that these loads correct are
    read, with bounds that reach the scan."""
    first, last = as_date(first), as_date(last)
    loaded = digital_txn.where(day_in_range("ingestion_year", "ingestion_month", "ingestion_day", first, last))
    late = _successful(loaded).where(F.col("load_date") > F.col("txn_date"))
    oldest, newest = late.agg(F.min("txn_date"), F.max("txn_date")).first()
    if oldest is None:
        table.replace_days(table.read().limit(0), first, last)
        return
    corrected = digital_txn.where(day_in_range("txn_year", "txn_month", "txn_day", oldest, newest))
    table.replace_days(late_corrections(corrected), first, last)


# ---------------------------------------------------------------- jobs on a folder


def run_digital_late_corrections(spark, tables_dir):
    """The corrections of every loading day, stored and read back."""
    table = corrections_table(spark, new_work_dir(spark, "corrections") + "/digital")
    table.create(late_corrections(Tables(spark, tables_dir).digital_txn))
    return table.read()
