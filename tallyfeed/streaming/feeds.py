"""Stream versions of the feeds and of the late-arrival count.

Each function builds a :class:`~tallyfeed.streaming.daily.DailyStream` over
table paths; ``run()`` processes what has arrived, ``finish()`` closes the
last periods of a bounded input, ``result()`` reads the output table. The
per-row rules are the batch feeds' own (:mod:`tallyfeed.plans.feeds`). A stream
counts the days from ``start`` on, up to ``end`` if it is given one.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyfeed.config import AGENT_TAG, BRANCH_TAG, DEFAULT_END, DEFAULT_START
from tallyfeed.functions.columns import date_from_parts, digital_txn_key, trim_spaces, wrapped_txn_key
from tallyfeed.operators.filters import period_after
from tallyfeed.plans.feeds import agent_rows, branch_rows, card_candidates, digital_rows, name_purchases, register_copies
from tallyfeed.schemas import CARD_FEED, CHANNEL_FEED, INPUTS
from tallyfeed.sources.storage import HadoopFiles, new_work_dir
from tallyfeed.sources.tables import CATALOG_PREFIX, conform, read_table, table_path
from tallyfeed.streaming.daily import EVENT_TS, DailyStream, MarkedStream, StreamGroup, period_start_ts
from tallyfeed.streaming.verdicts import DayVerdictStream

LATE_ARRIVALS = T.StructType(
    [
        T.StructField("ingestion_date", T.DateType(), True),
        T.StructField("late_rows", T.LongType(), True),
        T.StructField("oldest_txn_date", T.DateType(), True),
    ]
)


def _reader(spark: SparkSession, path: str, name: str, max_files: int | None):
    """Read a table as a stream (files in arrival order) or in batch. A
    stream watches a folder, so a single-file table is watched through its
    folder with a filter on the file name."""

    def read_from_catalog(streaming: bool) -> DataFrame:
        reader = spark.readStream if streaming else spark.read
        if streaming and max_files:
            reader = reader.option("maxFilesPerTrigger", max_files)
        return conform(reader.table(path[len(CATALOG_PREFIX):]), name)

    def read(streaming: bool) -> DataFrame:
        if streaming:
            r = spark.readStream.schema(INPUTS[name])
            if max_files:
                r = r.option("maxFilesPerTrigger", max_files)
            folder = path
            if HadoopFiles(spark).is_file(path):
                folder, file_name = path.rstrip("/").rsplit("/", 1)
                r = r.option("pathGlobFilter", file_name)
            return conform(r.parquet(folder), name)
        return conform(spark.read.schema(INPUTS[name]).parquet(path), name)

    return read_from_catalog if path.startswith(CATALOG_PREFIX) else read


def digital_stream(
    spark: SparkSession, digital_path: str, root: str, start=DEFAULT_START, end=None, max_files=None
) -> DailyStream:
    """The digital feed, closing a day when rows of a later ingestion day arrive."""
    read = _reader(spark, digital_path, "digital_txn", max_files)

    def rows(streaming: bool) -> DataFrame:
        d = read(streaming)
        return d.withColumn(
            EVENT_TS, period_start_ts(date_from_parts("ingestion_year", "ingestion_month", "ingestion_day"))
        )

    def prepare(d: DataFrame) -> DataFrame:
        counted = digital_rows(d, start, end).where(F.col("response_code") == 0)
        return counted.select(
            EVENT_TS,
            "txn_date",
            trim_spaces("channel").alias("channel"),
            digital_txn_key("channel", "txn_code", "device").alias("txn_key"),
        )

    return DailyStream(
        spark, rows, prepare, ["txn_date", "channel", "txn_key"],
        [F.count(F.lit(1)).alias("txn_count")],
        ["txn_date", "channel", "txn_key", "txn_count"], root, max_files,
        lambda d: period_after(d, "ingestion_year", "ingestion_month", "ingestion_day"),
    )


def movement_stream(
    spark: SparkSession, name: str, path: str, root: str, start=DEFAULT_START, end=None, max_files=None
) -> MarkedStream:
    """The physical feed's share of one movement table (``branch_txn_a``,
    ``branch_txn_b`` or ``agent_txn``). Rows carry only the year they were
    loaded in, so a year's days close when a row loaded in a later year
    arrives, or when the input is declared ended."""
    read = _reader(spark, path, name, max_files)
    counted, tag = (agent_rows, AGENT_TAG) if name == "agent_txn" else (branch_rows, BRANCH_TAG)

    def rows(streaming: bool) -> DataFrame:
        return read(streaming).withColumn(
            EVENT_TS, period_start_ts(date_from_parts("ingestion_year", F.lit(1), F.lit(1)))
        )

    def prepare(d: DataFrame) -> DataFrame:
        return counted(d, start, end).select(EVENT_TS, "txn_date", "txn_code")

    # Channel and key follow from the table and the code, so they are written
    # once for each group. An aggregate over text would sort all rows.
    return MarkedStream(
        spark, rows, prepare, ["txn_date", "txn_code"],
        [F.count(F.lit(1)).alias("txn_count")],
        ["txn_date", F.lit(tag).alias("channel"), wrapped_txn_key(tag, "txn_code").alias("txn_key"), "txn_count"],
        root, max_files,
    )


def physical_stream(
    spark: SparkSession, branch_a_path: str, branch_b_path: str, agent_path: str, root: str,
    start=DEFAULT_START, end=None, max_files=None,
) -> StreamGroup:
    """The physical feed over its three movement tables, each a stream of its
    own, so the two branch systems are never merged."""
    paths = {"branch_txn_a": branch_a_path, "branch_txn_b": branch_b_path, "agent_txn": agent_path}
    return StreamGroup(
        [movement_stream(spark, name, path, f"{root.rstrip('/')}/{name}", start, end, max_files) for name, path in paths.items()]
    )


@dataclass
class NamedPurchases:
    """A card feed in two steps. ``purchases`` adds up each merchant's day in
    its state and emits it once the processing month has closed. The second
    step joins what was emitted to the register of just those days, which is
    read then, so that late snapshots still count. Each batch has a folder of
    its own, which a repeated batch replaces."""

    purchases: MarkedStream
    read_register: Callable[[], DataFrame]
    root: str

    def _name_closed_days(self) -> None:
        spark = self.purchases.spark
        if not HadoopFiles(spark).exists(self.purchases.output_path):
            return

        def write(batch: DataFrame, batch_id: int) -> None:
            first, last = batch.agg(F.min("txn_date"), F.max("txn_date")).first()
            if first is not None:
                register = register_copies(self.read_register(), first, last)
                name_purchases(batch, register).write.mode("overwrite").parquet(f"{self.root}/named/batch={batch_id}")

        emitted = spark.readStream.schema("txn_date date, merchant_id long, n long, amount_sum decimal(28,2)")
        query = emitted.parquet(self.purchases.output_path).writeStream.foreachBatch(write)
        query = query.option("checkpointLocation", f"{self.root}/_named_checkpoint").trigger(availableNow=True)
        query.start().awaitTermination()

    def run(self) -> None:
        self.purchases.run()
        self._name_closed_days()

    def finish(self) -> None:
        self.purchases.finish()
        self._name_closed_days()

    def result(self, schema: T.StructType) -> DataFrame:
        spark = self.purchases.spark
        if not HadoopFiles(spark).exists(f"{self.root}/named"):
            return spark.createDataFrame([], schema)
        stored = T.StructType([*schema.fields, T.StructField("batch", T.LongType())])
        return spark.read.schema(stored).parquet(f"{self.root}/named").select(*schema.fieldNames())


def card_stream(
    spark: SparkSession, feed: str, card_path: str, read_register: Callable[[], DataFrame], root: str,
    start=DEFAULT_START, end=None, max_files=None,
) -> NamedPurchases:
    """A card-not-present feed over streamed card rows, closing a processing
    month's days when purchases of a later month arrive or the input is declared
    ended. Register duplicates multiply as in the batch feed."""
    name = "debit_txn" if feed == "debit_cnp" else "credit_txn"
    read = _reader(spark, card_path, name, max_files)

    def rows(streaming: bool) -> DataFrame:
        return read(streaming).withColumn(EVENT_TS, period_start_ts(date_from_parts("year", "month", F.lit(1))))

    def prepare(d: DataFrame) -> DataFrame:
        purchases = card_candidates(d, feed, start, end).where(F.col("merchant_id").isNotNull())
        return purchases.select(EVENT_TS, "txn_date", "merchant_id", "amount")

    purchases = MarkedStream(
        spark, rows, prepare, ["txn_date", "merchant_id"],
        [F.count(F.lit(1)).alias("n"), F.sum("amount").alias("amount_sum")],
        ["txn_date", "merchant_id", "n", "amount_sum"], f"{root.rstrip('/')}/purchases", max_files,
    )
    return NamedPurchases(purchases, read_register, root.rstrip("/"))


def late_arrivals_stream(spark: SparkSession, digital_path: str, root: str, max_files=None) -> DailyStream:
    """Per ingestion day, how many rows arrive after their (real) business
    date and the oldest such date; an ingestion day closes when a later one
    starts."""
    read = _reader(spark, digital_path, "digital_txn", max_files)

    def rows(streaming: bool) -> DataFrame:
        d = read(streaming).withColumn(
            "ingestion_date", date_from_parts("ingestion_year", "ingestion_month", "ingestion_day")
        )
        return d.withColumn(EVENT_TS, period_start_ts(F.col("ingestion_date")))

    def prepare(d: DataFrame) -> DataFrame:
        dated = d.withColumn("txn_date", date_from_parts("txn_year", "txn_month", "txn_day"))
        return dated.where(F.col("txn_date") < F.col("ingestion_date")).select(EVENT_TS, "ingestion_date", "txn_date")

    return DailyStream(
        spark, rows, prepare, ["ingestion_date"],
        [F.count(F.lit(1)).alias("late_rows"), F.min("txn_date").alias("oldest_txn_date")],
        ["ingestion_date", "late_rows", "oldest_txn_date"], root, max_files,
        lambda d: period_after(d, "ingestion_year", "ingestion_month", "ingestion_day"),
    )


def _run_to_end(stream: DailyStream | StreamGroup | NamedPurchases, schema: T.StructType) -> DataFrame:
    stream.run()
    stream.finish()
    return stream.result(schema)


# ---------------------------------------------------------------- jobs on a folder


def run_stream_digital_daily(spark, tables_dir):
    root = new_work_dir(spark, "stream-digital")
    return _run_to_end(digital_stream(spark, table_path(tables_dir, "digital_txn"), root, end=DEFAULT_END), CHANNEL_FEED)


def run_stream_physical_daily(spark, tables_dir):
    root = new_work_dir(spark, "stream-physical")
    stream = physical_stream(
        spark,
        table_path(tables_dir, "branch_txn_a"),
        table_path(tables_dir, "branch_txn_b"),
        table_path(tables_dir, "agent_txn"),
        root,
        end=DEFAULT_END,
    )
    return _run_to_end(stream, CHANNEL_FEED)


def run_stream_debit_cnp_daily(spark, tables_dir):
    root = new_work_dir(spark, "stream-debit")
    register = partial(read_table, spark, tables_dir, "merchant_snapshot")
    stream = card_stream(spark, "debit_cnp", table_path(tables_dir, "debit_txn"), register, root, end=DEFAULT_END)
    return _run_to_end(stream, CARD_FEED)


def run_stream_credit_cnp_daily(spark, tables_dir):
    root = new_work_dir(spark, "stream-credit")
    register = partial(read_table, spark, tables_dir, "merchant_snapshot")
    stream = card_stream(spark, "credit_cnp", table_path(tables_dir, "credit_txn"), register, root, end=DEFAULT_END)
    return _run_to_end(stream, CARD_FEED)


def run_stream_late_arrivals(spark, tables_dir):
    root = new_work_dir(spark, "stream-late")
    return _run_to_end(late_arrivals_stream(spark, table_path(tables_dir, "digital_txn"), root), LATE_ARRIVALS)


def run_stream_quality_gate(spark, tables_dir):
    """Verdicts of the digital stream's days, judged as each day closes."""
    root = new_work_dir(spark, "stream-verdicts")
    stream = digital_stream(spark, table_path(tables_dir, "digital_txn"), root + "/feed", end=DEFAULT_END)
    judge = DayVerdictStream(spark, stream, root + "/verdicts")
    stream.run()
    judge.run()
    stream.finish()
    judge.finish()
    return judge.result()
