"""Day verdicts of a feed stream, written as each day closes.

A second stream reads what a :class:`~tallyfeed.streaming.daily.DailyStream`
has emitted. The upstream writes all rows of a closed day in one commit, so
each micro-batch here holds whole days, and the verdict of every day in it is
final: row count, known channel, passed, reason. Each batch is written to its
own folder named by the batch id, so a retried batch replaces its own output
and nothing is counted twice. Days without any rows are never emitted
upstream, so they get no verdict here; the calendar-based check of a
catch-up run still rejects them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfeed.operators.quality import day_stats
from tallyfeed.sources.storage import HadoopFiles
from tallyfeed.streaming.daily import DailyStream


def verdicts_of(rows: DataFrame, check_channels: bool = True) -> DataFrame:
    """Verdicts of the days present in ``rows`` (each day complete)."""
    stats = day_stats(rows, check_channels)
    known = F.col("has_known_channel")
    return stats.select(
        "txn_date",
        F.col("row_count").cast("long").alias("row_count"),
        known.alias("has_known_channel"),
        known.alias("passed"),
        F.when(~known, "no_known_channel").alias("reason"),
    )


class DayVerdictStream:
    """Verdicts of the days a daily stream emits, under ``root``."""

    def __init__(self, spark: SparkSession, upstream: DailyStream, root: str, check_channels: bool = True):
        self.spark = spark
        self.upstream = upstream
        self.root = root.rstrip("/")
        self.check_channels = check_channels

    def run(self) -> None:
        """Judge every day emitted so far (resumable from its checkpoint)."""
        if not HadoopFiles(self.spark).exists(self.upstream.output_path):
            return
        schema = self.spark.read.parquet(self.upstream.output_path).schema
        source = self.spark.readStream.schema(schema).parquet(self.upstream.output_path)

        def write(batch: DataFrame, batch_id: int) -> None:
            verdicts_of(batch, self.check_channels).write.mode("overwrite").parquet(
                f"{self.root}/verdicts/batch={batch_id}"
            )

        (
            source.writeStream.foreachBatch(write)
            .option("checkpointLocation", f"{self.root}/_checkpoint")
            .trigger(availableNow=True)
            .start()
            .awaitTermination()
        )

    def finish(self) -> None:
        """Judge the days the upstream closed at the end of a bounded input."""
        if HadoopFiles(self.spark).exists(self.upstream.closing_path):
            closing = self.spark.read.parquet(self.upstream.closing_path)
            verdicts_of(closing, self.check_channels).write.mode("overwrite").parquet(f"{self.root}/closed_at_end")

    def result(self) -> DataFrame:
        parts = [
            self.spark.read.parquet(p).select("txn_date", "row_count", "has_known_channel", "passed", "reason")
            for p in (f"{self.root}/verdicts", f"{self.root}/closed_at_end")
            if HadoopFiles(self.spark).exists(p)
        ]
        out = parts[0]
        for p in parts[1:]:  # a day closed at the end may have been streamed since
            out = out.unionByName(p.join(out.select("txn_date"), "txn_date", "left_anti"))
        return out
