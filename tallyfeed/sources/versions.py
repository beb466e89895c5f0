"""Tables whose content changes in one step.

A table's folder holds ``data/version=<id>/<column>=<value>``, one version for
each write, and the file ``current``, which lists the folders that make up the
table now. A change first writes its rows into a new version, then puts a new
list in place of the old one in a single rename. So a stop at any time leaves
the old table or the new one, folders that a change doesn't name keep their
files, and who has begun to read the old table can go on: older versions stay
until the owner of the table clears them away. One job changes a table at a time.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tallyfeed.sources.storage import HadoopFiles


class VersionedTable:
    """A Parquet table at ``path``, with one folder for each value of column
    ``by`` in each version."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, by: str):
        self.spark, self.schema, self.by = spark, schema, by
        self.path = path.rstrip("/")
        self.files = HadoopFiles(spark)

    @property
    def _pointer(self) -> str:
        return f"{self.path}/current"

    def exists(self) -> bool:
        return self.files.exists(self._pointer)

    def parts(self) -> list[str]:
        """The folders that make up the table, below ``data``."""
        return self.files.read_text(self._pointer).split() if self.exists() else []

    def value_of(self, part: str) -> str:
        """The value of ``by`` that a folder holds, as text."""
        return part.rsplit(f"/{self.by}=", 1)[1]

    def write(self, rows: DataFrame, sorted_by: tuple[str, ...] = ()) -> list[str]:
        """Write ``rows`` as a new version, which is no part of the table until
        its folders are committed; returns them. Each folder has one file."""
        version = f"version={uuid.uuid4().hex}"
        dealt = rows.select(*self.schema.fieldNames()).repartition(self.by)
        if sorted_by:
            dealt = dealt.sortWithinPartitions(self.by, *sorted_by)
        dealt.write.partitionBy(self.by).parquet(f"{self.path}/data/{version}")
        names = [folder.rstrip("/").rsplit("/", 1)[1] for folder in self.files.list_dirs(f"{self.path}/data/{version}")]
        return [f"{version}/{name}" for name in sorted(names) if name.startswith(f"{self.by}=")]

    def commit(self, parts: Iterable[str]) -> None:
        """Make the table consist of these folders, in one step."""
        aside = f"{self.path}/current-{uuid.uuid4().hex}"
        self.files.write_text(aside, "\n".join(parts))
        self.files.replace(aside, self._pointer)

    def read(self, parts: list[str] | None = None) -> DataFrame:
        """The table's rows, or those of some of its folders."""
        paths = [f"{self.path}/data/{part}" for part in (self.parts() if parts is None else parts)]
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        stored = T.StructType([*self.schema.fields, T.StructField("version", T.StringType())])
        reader = self.spark.read.schema(stored).option("basePath", f"{self.path}/data")
        return reader.parquet(*paths).select(*self.schema.fieldNames())
