"""Reading run log files straight from storage.

Each file under ``<root>/logs/<feed>/`` becomes one row (``log_path``,
``content``), the shape of the ``run_logs`` table: the whole text is read as
one value, so line ends (LF or CRLF) and continuation lines stay as written,
and ``log_path`` is the file's path from ``logs/`` on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_log_files(spark: SparkSession, root: str) -> DataFrame:
    """One row per log file found under ``root`` (searched recursively)."""
    files = (
        spark.read.option("recursiveFileLookup", "true")
        .text(root.rstrip("/"), wholetext=True)
        .select(F.col("_metadata.file_path").alias("file_path"), F.col("value").alias("content"))
    )
    return files.select(
        F.regexp_extract(F.expr("url_decode(file_path)"), r"(logs/[^/]+/[^/]+)$", 1).alias("log_path"),
        "content",
    ).where(F.col("log_path") != "")
