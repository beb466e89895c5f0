"""Where jobs keep their files, and file operations through Hadoop's API.

Jobs that write (published CSVs, state tables, archives) work under a root
folder given by the caller. When a job is run without one, it takes a new
folder under the session's ``spark.checkpoint.dir``, which on a cluster
names shared storage every executor can reach. File moves go through the
Hadoop ``FileSystem`` of the session, so they work on HDFS, object stores
and local disk alike; they touch metadata only, one call per file.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder; an error when it is not set."""
    d = spark.sparkContext.getCheckpointDir()
    if not d:
        raise RuntimeError("set spark.checkpoint.dir to a folder on shared storage")
    return d.rstrip("/")


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder for one job run, under the checkpoint folder."""
    return f"{shared_dir(spark)}/tallyfeed-{label}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise a DataFrame in the checkpoint folder (reliable storage, so
    a lost executor does not force recomputing the plan behind it)."""
    return df.checkpoint(eager=True)


def saved(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once as Parquet under the session's checkpoint folder and
    return the table read back. Later steps reuse it instead of recomputing
    the plan behind it, and a lost executor costs no finished work."""
    path = new_work_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class HadoopFiles:
    """Minimal file operations on the session's Hadoop file systems."""

    def __init__(self, spark: SparkSession):
        self._jvm = spark.sparkContext._jvm
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()
        # Looking a class up by its name takes longer than most calls on it.
        classes = self._jvm.org.apache.hadoop.fs
        self._new_path, self._file_context, rename = classes.Path, classes.FileContext, classes.Options.Rename
        self._overwrite = spark.sparkContext._gateway.new_array(rename, 1)
        self._overwrite[0] = rename.OVERWRITE

    def _path(self, path: str):
        return self._new_path(path)

    def _fs(self, path: str):
        return self._path(path).getFileSystem(self._conf)

    def exists(self, path: str) -> bool:
        return bool(self._fs(path).exists(self._path(path)))

    def is_file(self, path: str) -> bool:
        fs = self._fs(path)
        p = self._path(path)
        return bool(fs.exists(p) and fs.getFileStatus(p).isFile())

    def mkdirs(self, path: str) -> None:
        self._fs(path).mkdirs(self._path(path))

    def write_text(self, path: str, text: str) -> None:
        """Write a small new file."""
        stream = self._fs(path).create(self._path(path), False)
        try:
            stream.write(bytearray(text, "utf-8"))
        finally:
            stream.close()

    def read_text(self, path: str) -> str:
        """The text of a small file."""
        stream = self._fs(path).open(self._path(path))
        try:
            return self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()

    def list_files(self, folder: str, suffix: str = "") -> list[str]:
        """Files (not folders) directly in ``folder`` whose names end with suffix."""
        fs = self._fs(folder)
        p = self._path(folder)
        if not fs.exists(p):
            return []
        return [
            s.getPath().toString()
            for s in fs.listStatus(p)
            if s.isFile() and s.getPath().getName().endswith(suffix) and not s.getPath().getName().startswith(("_", "."))
        ]

    def list_dirs(self, folder: str) -> list[str]:
        fs = self._fs(folder)
        p = self._path(folder)
        if not fs.exists(p):
            return []
        return [s.getPath().toString() for s in fs.listStatus(p) if s.isDirectory()]

    def replace(self, src: str, dst: str) -> None:
        """Move ``src`` to ``dst``, replacing a file already there in one
        rename (the previous version of a published file)."""
        target = self._path(dst)
        self._fs(dst).mkdirs(target.getParent())
        self._file_context.getFileContext(target.toUri(), self._conf).rename(self._path(src), target, self._overwrite)

    def remove_own(self, path: str) -> None:
        """Delete a folder this job created during the same run (a staging area)."""
        self._fs(path).delete(self._path(path), True)

