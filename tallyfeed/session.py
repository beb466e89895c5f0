"""A Spark session set up for the feeds.

The settings only tune how Spark plans and runs the jobs; results do not
depend on them. On a cluster, ``checkpoint_dir`` must name shared storage
(HDFS or an object store) that every executor reaches.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

SETTINGS = {
    # Re-plan at run time: coalesce small shuffle partitions, split skewed
    # join partitions, and switch to a broadcast join only when a side is
    # measured below the broadcast threshold.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    # Broadcast only sides measured below this size (per-day register
    # aggregates, calendars); anything larger goes through a shuffle join.
    "spark.sql.autoBroadcastJoinThreshold": "64m",
    # Scan splits of a size one task holds comfortably.
    "spark.sql.files.maxPartitionBytes": "256m",
    # Day and timestamp arithmetic in UTC, so windows line up with dates.
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    # Remove checkpoint files of materialised results once they are no longer
    # referenced, so a long-lived session does not fill the shared folder.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Keep streaming aggregation state on local disk (RocksDB) rather than in
    # executor memory, so open days of many keys do not crowd the heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(
    app_name: str = "tallyfeed",
    shuffle_partitions: int = 2000,
    checkpoint_dir: str | None = None,
    master: str | None = None,
) -> SparkSession:
    """A session with the settings above. ``shuffle_partitions`` is the
    starting point that adaptive execution coalesces; size it so one
    partition of the largest shuffle fits a task's memory (input bytes
    divided by about 256 MB)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in SETTINGS.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    spark = builder.getOrCreate()
    if checkpoint_dir and spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark
