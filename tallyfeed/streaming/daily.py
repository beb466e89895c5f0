"""The feeds as resumable streams that emit each business day once, when closed.

Rows arrive in load order. Every row carries the start of its load period as
an event time (ingestion day for digital rows, ingestion year for branch and
agent movements, processing month for card rows); the feeds count a row only
for a day inside its own load period, so once a row of a later period has
arrived, earlier periods can no longer change. The aggregation groups by a
one-day window over that event time plus the output keys, with a zero-delay
watermark: a window ends one day after its period starts, and it closes when
a row of a later period moves the watermark past that end.

Output goes to a Parquet file sink with its own checkpoint, in append mode:
each closed group is written exactly once, and a restart resumes from the
checkpoint without repeating or losing a day.

Rows must arrive in load order across micro-batches: a row whose load
period has already closed is dropped by the watermark, as Structured
Streaming does for late data. Re-running the batch feed over those days (for
example with a catch-up rewind) is the correction path.

A stream cannot know that its input has ended, so the last open periods stay
in state. For a bounded input read to the end, :meth:`DailyStream.finish`
computes those periods in batch from the same rows (only rows after the last
closed window are read) and stores them beside the streamed output. A
:class:`MarkedStream` closes them in the stream itself: its end of input is a
stored mark that the stream reads like a row of a much later period.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tallyfeed.sources.storage import HadoopFiles

EVENT_TS = "_event_ts"
WINDOW_START = "_window_start"


def period_start_ts(d: Column) -> Column:
    """UTC midnight of a date as an instant, independent of the session
    time zone, so one-day windows line up with the date."""
    return F.timestamp_seconds(F.unix_date(d).cast("long") * 86400)


@dataclass
class DailyStream:
    """A daily aggregate over one or more streamed tables.

    ``prepare`` turns the raw stream (or, for :meth:`finish`, the same rows
    read in batch) into rows carrying ``EVENT_TS`` and the output columns;
    ``keys`` and ``aggs`` define the aggregate; ``columns`` orders the output.
    ``loaded_after(d)`` is a test on stored columns that keeps rows of load
    periods after the one holding day ``d``; it lets :meth:`finish` read only
    the open tail of the input.
    """

    spark: SparkSession
    read_rows: Callable[[bool], DataFrame]
    prepare: Callable[[DataFrame], DataFrame]
    keys: list[str]
    aggs: list[Column]
    columns: list[str | Column]
    root: str
    max_files_per_trigger: int | None = None
    loaded_after: Callable[[dt.date], Column] | None = None

    @property
    def output_path(self) -> str:
        return f"{self.root.rstrip('/')}/streamed"

    @property
    def closing_path(self) -> str:
        return f"{self.root.rstrip('/')}/closed_at_end"

    @property
    def checkpoint_path(self) -> str:
        return f"{self.root.rstrip('/')}/_checkpoint"

    def _aggregate(self, rows: DataFrame, streaming: bool) -> DataFrame:
        if streaming:
            rows = rows.withWatermark(EVENT_TS, "0 seconds")
        return self._grouped(self.prepare(rows))

    def _grouped(self, prepared: DataFrame) -> DataFrame:
        grouped = prepared.groupBy(F.window(EVENT_TS, "1 day").alias("_w"), *self.keys).agg(*self.aggs)
        return grouped.select(F.col("_w.start").alias(WINDOW_START), *self.columns)

    def run(self) -> None:
        """Process everything available now, then stop (resumable)."""
        self.start().awaitTermination()

    def start(self) -> StreamingQuery:
        """Like :meth:`run`, but without waiting for the end."""
        writer = (
            self._aggregate(self.read_rows(True), streaming=True)
            .writeStream.format("parquet")
            .option("path", self.output_path)
            .option("checkpointLocation", self.checkpoint_path)
            .outputMode("append")
            .trigger(availableNow=True)
        )
        return writer.start()

    def finish(self) -> None:
        """Close the periods still open after a bounded input was read to the
        end: compute them in batch and store them once (rewritten if finish
        runs again)."""
        streamed = self._streamed()
        last_closed = streamed.agg(F.max(WINDOW_START)).first()[0] if streamed is not None else None
        rows = self.read_rows(False)
        if last_closed is not None:
            closed_day = last_closed.date() if isinstance(last_closed, dt.datetime) else last_closed
            if self.loaded_after is not None:
                rows = rows.where(self.loaded_after(closed_day))
            rows = rows.where(F.col(EVENT_TS) > F.lit(last_closed))
        self._aggregate(rows, streaming=False).write.mode("overwrite").parquet(self.closing_path)

    def _streamed(self) -> DataFrame | None:
        if not HadoopFiles(self.spark).exists(self.output_path):
            return None
        return self.spark.read.parquet(self.output_path)

    def result(self, schema: T.StructType) -> DataFrame:
        """Streamed and closed-at-end rows together, in the output schema.

        A period that was closed at the end and later streamed after all, once
        more rows had arrived, counts as streamed."""
        streamed = self._streamed()
        parts = [streamed]
        if HadoopFiles(self.spark).exists(self.closing_path):
            closed = self.spark.read.parquet(self.closing_path)
            last = streamed.agg(F.max(WINDOW_START)).first()[0] if streamed is not None else None
            parts.append(closed if last is None else closed.where(F.col(WINDOW_START) > F.lit(last)))
        out = self.spark.createDataFrame([], schema)
        for p in parts:
            if p is not None:
                out = out.unionByName(p.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields]))
        return out


#: Event time of the end-of-input mark, later than that of any row.
END_OF_INPUT = dt.datetime(9999, 1, 1)


class MarkedStream(DailyStream):
    """A daily aggregate whose last periods are closed by a stored mark.

    Beside the table, the stream reads the folder ``end_of_input``. The mark
    written there moves the watermark past every open period, so these leave
    the state and reach the output table as all others do: once, and also if
    the job stops before, while or after the mark is read. Rows that arrive
    after the end has been declared are dropped."""

    @property
    def mark_path(self) -> str:
        return f"{self.root.rstrip('/')}/end_of_input"

    def _aggregate(self, rows: DataFrame, streaming: bool) -> DataFrame:
        # The mark joins the rows behind their filters, which it would not pass.
        # Its own group never closes.
        HadoopFiles(self.spark).mkdirs(self.mark_path)
        marks = self.spark.readStream.schema(f"{EVENT_TS} timestamp").parquet(self.mark_path)
        marked = self.prepare(rows).unionByName(marks, allowMissingColumns=True)
        return self._grouped(marked.withWatermark(EVENT_TS, "0 seconds"))

    def finish(self) -> None:
        """Declare the end of the input and emit the days still open."""
        if not HadoopFiles(self.spark).list_files(self.mark_path, ".parquet"):
            mark = self.spark.createDataFrame([(END_OF_INPUT,)], f"{EVENT_TS} timestamp").coalesce(1)
            mark.write.mode("overwrite").parquet(self.mark_path)
        self.run()


@dataclass
class StreamGroup:
    """Streams over different tables with one result, each with its own
    progress: none waits for another, and a table that is ahead closes no
    period of the others."""

    streams: list[DailyStream]

    def run(self) -> None:
        """Process everything available now in all tables, then stop."""
        for query in [stream.start() for stream in self.streams]:
            query.awaitTermination()

    def finish(self) -> None:
        """Once all tables have been read, declare the end of their input."""
        for stream in self.streams:
            stream.finish()

    def result(self, schema: T.StructType) -> DataFrame:
        return reduce(DataFrame.unionByName, [stream.result(schema) for stream in self.streams])
