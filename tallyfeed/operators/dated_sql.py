"""Running a dated SQL statement: one business day, given as text parts.

Statements refer to the day as the named parameters ``:year`` ('yyyy'),
``:month`` ('MM') and ``:day`` ('dd'), and to their tables as ``{name}``.
Spark binds the parameters (they are never pasted into the text) and plans
the statement like any DataFrame query, so literal tests on the parameters
fold into constants and reach the scan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession


def day_parts(day: dt.date) -> tuple[str, str, str]:
    """Zero-padded 'yyyy', 'MM' and 'dd' of a date."""
    return f"{day.year:04d}", f"{day.month:02d}", f"{day.day:02d}"


def dated_sql(spark: SparkSession, statement: str, year: str, month: str, day: str, **tables: DataFrame) -> DataFrame:
    """The statement's result for the day named by the three text parts."""
    return spark.sql(statement, args={"year": year, "month": month, "day": day}, **tables)
