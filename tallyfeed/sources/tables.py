"""Reading the input tables with declared column types.

A table is read from ``<tables_dir>/<name>.parquet`` (a file or a folder of
Parquet files, possibly partitioned), or, when ``tables_dir`` is
``catalog:<database>`` (or just ``catalog:``), from the session catalog as
``<database>.<name>``. The stored schema is compared with the
declaration in :mod:`tallyfeed.schemas`; a missing column or one of another
type raises :class:`SchemaMismatch`, so the feed that reads it fails before
any work is done. Only declared columns are selected, and Spark prunes the
rest from the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tallyfeed.schemas import INPUTS


class SchemaMismatch(ValueError):
    """An input table lacks a declared column or stores it with another type."""


CATALOG_PREFIX = "catalog:"


def table_path(tables_dir: str, name: str) -> str:
    """Where a table is: its path, or ``catalog:`` with its name there."""
    if tables_dir.startswith(CATALOG_PREFIX):
        database = tables_dir[len(CATALOG_PREFIX):].strip(".")
        return CATALOG_PREFIX + (f"{database}.{name}" if database else name)
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def check_schema(df: DataFrame, declared: T.StructType, name: str) -> None:
    found = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for field in declared.fields:
        if field.name not in found:
            problems.append(f"missing column {field.name}")
        elif found[field.name] != field.dataType:
            problems.append(
                f"column {field.name} is {found[field.name].simpleString()}, "
                f"expected {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))


def conform(df: DataFrame, name: str) -> DataFrame:
    """Check a DataFrame against the declaration of table ``name`` and keep
    only its declared columns, in declared order. Columns whose names start
    with an underscore (bookkeeping such as a stream's event time) are kept
    after them."""
    declared = INPUTS[name]
    check_schema(df, declared, name)
    extra = [c for c in df.columns if c.startswith("_")]
    return df.select(*[f.name for f in declared.fields], *extra)


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one input table, checked against its declared column types when
    it has a declaration (other tables are read as stored)."""
    path = table_path(tables_dir, name)
    if path.startswith(CATALOG_PREFIX):
        df = spark.table(path[len(CATALOG_PREFIX):])
    else:
        df = spark.read.parquet(path)
    return conform(df, name) if name in INPUTS else df


class Tables:
    """Lazy access to the input tables under one folder: ``tables.digital_txn``."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name not in INPUTS:
            raise AttributeError(name)
        return read_table(self.spark, self.tables_dir, name)

    def read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.tables_dir, name)
