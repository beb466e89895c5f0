"""Intermediate tables of the operators, kept on shared storage."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallyfeed.sources.storage import new_work_dir


def saved(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once as Parquet under the session's checkpoint folder and
    return the table read back. Later steps reuse it instead of recomputing
    the plan behind it, and a lost executor costs no finished work."""
    path = new_work_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
