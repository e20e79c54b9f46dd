"""Structured Streaming jobs over the trade message stream.

One source stream of delivered messages feeds several outputs, each with its
own checkpoint:

* the raw archive (cold path): every message once, Avro files partitioned by
  arrival minute;
* parsed trades and quarantined messages (append-mode file sinks);
* windowed aggregates (hot path): totals, per ticker, per company and
  one-minute price bars.

Redelivered copies of a message are identical, so the stream keeps the first of
each message_id.  A copy may come however late, so that state has no bound; for
large streams set ``spark.sql.streaming.stateStore.providerClass`` to Spark's
RocksDB store, which keeps it on disk.

Windowed outputs are computed from the table of parsed trades that the stream
appends to.  Spark records which files belong to it, so a restart neither loses
nor doubles a trade, and the windows follow the arrival order of the trades, not
the micro-batches they came in.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sluice.operators.hopping import MICROS, counted_windows, end_timestamp, truncate_utc
from sluice.operators.lookup import bounded_broadcast
from sluice.plans.trades import (
    DEFAULT_DELAY_S,
    MESSAGE_SCHEMA,
    WINDOW_HOP_S,
    WINDOW_SIZE_S,
    bad_messages,
    parse_trades,
)
from sluice.sinks.fs import path_exists
from sluice.sources.tables import read_input
from sluice.workspace import Run

# Avro file format of Spark's bundled Avro data source.
AVRO_FORMAT = "org.apache.spark.sql.avro.AvroFileFormat"
ARCHIVE_SCHEMA = MESSAGE_SCHEMA + ", capture_minute timestamp"
TRADE_SCHEMA = "message_id bigint, enqueued_time timestamp, ticker string, quantity bigint, price decimal(18,6), trade_ts timestamp, amount decimal(38,6)"
# Files the archive writes per arrival minute and micro-batch, at most.
ARCHIVE_FILES_PER_MINUTE = 4


def read_message_stream(
    spark: SparkSession,
    folder: str,
    name_glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Messages landed as Parquet files in ``folder``, read as a stream."""
    reader = spark.readStream.schema(MESSAGE_SCHEMA)
    if name_glob:
        reader = reader.option("pathGlobFilter", name_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def read_kafka_stream(
    spark: SparkSession, servers: str, topic: str, starting_offsets: str = "latest", options: dict | None = None
) -> DataFrame:
    """Messages of a Kafka topic in the landed-message shape.

    ``starting_offsets='latest'`` starts from now.  The message identity is
    built from the topic partition and offset, which redeliveries keep.
    Needs Spark's Kafka connector on the classpath.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
    )
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    raw = reader.load()
    return raw.select(
        (F.col("partition").cast("bigint") * F.lit(1 << 40) + F.col("offset")).alias("message_id"),
        F.col("partition").alias("partition_id"),
        F.col("timestamp").alias("enqueued_time"),
        F.col("value").cast("string").alias("body"),
    )


def unique_messages(stream: DataFrame) -> DataFrame:
    """Drop redelivered copies (identical rows, same message_id).

    There is no horizon: a message or copy may arrive however late, so the
    stream's state keeps every message id.
    """
    return stream.dropDuplicates(["message_id"])


def _start(df: DataFrame, fmt: str, path: str, checkpoint: str, available_now: bool, partition_by=()):
    writer = (
        df.writeStream.format(fmt)
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
        .option("path", path)
    )
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="5 seconds")
    return writer.start()


def start_archive(
    stream: DataFrame,
    path: str,
    checkpoint: str,
    available_now: bool = False,
    files_per_minute: int = ARCHIVE_FILES_PER_MINUTE,
) -> StreamingQuery:
    """Cold path: every message once, unparsed, Avro partitioned by arrival minute.

    Rows are grouped by minute (salted by message id into at most
    ``files_per_minute`` tasks) before writing, so a micro-batch writes a few
    files per minute instead of one per task and minute, and a busy minute
    is still split.  Minutes without messages write nothing.
    """
    rows = unique_messages(stream).withColumn("capture_minute", truncate_utc(F.col("enqueued_time"), 60))
    salt = F.pmod(F.xxhash64("message_id"), F.lit(files_per_minute))
    rows = rows.repartition("capture_minute", salt)
    return _start(rows, AVRO_FORMAT, path, checkpoint, available_now, ["capture_minute"])


def read_archive(spark: SparkSession, path: str, start=None, end=None) -> DataFrame:
    """The archive's messages with ``start <= capture_minute < end``.

    The range filter is on the partition column, so only the folders of the
    minutes in range are read.
    """
    df = spark.read.format(AVRO_FORMAT).schema(ARCHIVE_SCHEMA).load(path)
    if start is not None:
        df = df.where(F.col("capture_minute") >= F.lit(start).cast("timestamp"))
    if end is not None:
        df = df.where(F.col("capture_minute") < F.lit(end).cast("timestamp"))
    return df.select("message_id", "partition_id", "enqueued_time", "body", "capture_minute")


def start_parsed(stream: DataFrame, path: str, checkpoint: str, available_now: bool = False) -> StreamingQuery:
    """Typed trades, once per message, appended to a Parquet folder."""
    return _start(parse_trades(unique_messages(stream)), "parquet", path, checkpoint, available_now)


def start_rejects(stream: DataFrame, path: str, checkpoint: str, available_now: bool = False) -> StreamingQuery:
    """Quarantined messages with their reason, appended as they arrive."""
    return _start(bad_messages(unique_messages(stream)), "parquet", path, checkpoint, available_now)


# --------------------------------------------------------------------------
# Windowed outputs with the per-message watermark
# --------------------------------------------------------------------------


@dataclass
class WindowSpec:
    """How one windowed output groups, aggregates and presents its rows.

    ``measures`` aggregates the counted (trade, window) pairs and ``present``
    turns them into output rows.  ``prepare`` may filter or enrich the pairs
    before grouping (a lookup join, say).
    """

    size_s: int
    hop_s: int
    delay_s: int
    closed: str
    keys: list[str]
    measures: list[Column]
    present: list[Column]
    prepare: Callable[[DataFrame], DataFrame] | None = None
    event_time: str = "trade_ts"
    arrival_time: str = "enqueued_time"


def total_windows_spec(delay_s: int = DEFAULT_DELAY_S) -> WindowSpec:
    return WindowSpec(
        WINDOW_SIZE_S,
        WINDOW_HOP_S,
        delay_s,
        "right",
        [],
        [F.sum("amount").alias("s"), F.count(F.lit(1)).alias("c")],
        [
            F.col("s").cast("decimal(38,6)").alias("TotalTradedAmount"),
            F.col("c").cast("bigint").alias("TotalTradeCount"),
            end_timestamp(F.col("_end_us")).alias("WindowDateTime"),
        ],
    )


def ticker_windows_spec(delay_s: int = DEFAULT_DELAY_S) -> WindowSpec:
    return WindowSpec(
        WINDOW_SIZE_S,
        WINDOW_HOP_S,
        delay_s,
        "right",
        ["ticker"],
        [F.sum("amount").alias("s"), F.count(F.lit(1)).alias("c")],
        [
            "ticker",
            F.col("s").cast("decimal(38,6)").alias("TradedAmount"),
            F.col("c").cast("bigint").alias("TradeCount"),
            end_timestamp(F.col("_end_us")).alias("WindowDateTime"),
        ],
    )


def company_windows_spec(snapshot_path: str, delay_s: int = DEFAULT_DELAY_S) -> WindowSpec:
    """Amount per company name: counted trades join every snapshot row of their ticker."""

    def join_companies(pairs: DataFrame) -> DataFrame:
        companies = pairs.sparkSession.read.parquet(snapshot_path).select(
            F.col("StockTicker").alias("ticker"), "CompanyName"
        )
        return pairs.join(bounded_broadcast(companies), "ticker")

    return WindowSpec(
        WINDOW_SIZE_S,
        WINDOW_HOP_S,
        delay_s,
        "right",
        ["CompanyName"],
        [F.sum("amount").alias("s")],
        [
            "CompanyName",
            F.col("s").cast("decimal(38,6)").alias("TradedAmount"),
            end_timestamp(F.col("_end_us")).alias("WindowDateTime"),
        ],
        prepare=join_companies,
    )


def minute_bars_spec(delay_s: int = 60) -> WindowSpec:
    """One-minute OHLC bars per ticker; open and close break ties by message_id."""
    tick = F.struct("trade_ts", "message_id", "price")
    return WindowSpec(
        60,
        60,
        delay_s,
        "left",
        ["ticker"],
        [
            F.min(tick).alias("o"),
            F.max(tick).alias("cl"),
            F.max("price").alias("h"),
            F.min("price").alias("l"),
            F.sum("quantity").alias("v"),
            F.count(F.lit(1)).alias("n"),
        ],
        [
            "ticker",
            end_timestamp(F.col("_end_us") - F.lit(60 * MICROS)).alias("bar_start"),
            F.col("o.price").alias("open"),
            F.col("h").alias("high"),
            F.col("l").alias("low"),
            F.col("cl.price").alias("close"),
            F.col("v").cast("bigint").alias("volume"),
            F.col("n").cast("bigint").alias("trades"),
        ],
        prepare=lambda pairs: pairs.where(F.col("price").isNotNull() & F.col("quantity").isNotNull()),
    )


def batch_windows(trades: DataFrame, spec: WindowSpec) -> DataFrame:
    """The windows of ``trades`` with at least one trade that counts, open ones included."""
    pairs = counted_windows(trades, spec.event_time, spec.arrival_time, spec.size_s, spec.hop_s, spec.delay_s, spec.closed)
    if spec.prepare is not None:
        pairs = spec.prepare(pairs)
    return pairs.groupBy("_end_us", *spec.keys).agg(*spec.measures).select(*spec.present)


def read_trade_table(spark: SparkSession, path: str) -> DataFrame:
    """The trades that ``start_parsed`` appended to ``path``; none if the stream had no message yet."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], TRADE_SCHEMA)
    return spark.read.schema(TRADE_SCHEMA).parquet(path)


def trade_monitor(
    spark: SparkSession,
    source: DataFrame,
    companies: DataFrame,
    root: str,
    available_now: bool = False,
) -> dict[str, StreamingQuery]:
    """Start the hot and cold paths over one message stream, each with its own checkpoint.

    Takes the companies snapshot once, then starts the raw archive and the
    table of trades.  ``monitor_windows`` shows the windows at any time.
    """
    snapshot = f"{root}/snapshot/companies"
    if not path_exists(spark, snapshot):
        companies.select("StockTicker", "CompanyName").write.parquet(snapshot)
    return {
        "archive": start_archive(source, f"{root}/archive", f"{root}/checkpoints/archive", available_now),
        "trades": start_parsed(source, f"{root}/trades", f"{root}/checkpoints/trades", available_now),
    }


def monitor_windows(spark: SparkSession, root: str, delay_s: int = DEFAULT_DELAY_S) -> dict[str, DataFrame]:
    """The monitor's total and per-company windows, from the trades that arrived so far."""
    trades = read_trade_table(spark, f"{root}/trades")
    return {
        "totals": batch_windows(trades, total_windows_spec(delay_s)),
        "by_company": batch_windows(trades, company_windows_spec(f"{root}/snapshot/companies", delay_s)),
    }


# --------------------------------------------------------------------------
# Registered queries: the landed message table replayed as a stream
# --------------------------------------------------------------------------

def read_landed_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landed message table as a stream, whether it is one file or a folder of part files."""
    name = "trade_messages.parquet"
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{tables_dir}/{name}")
    status = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(path)
    return read_message_stream(spark, f"{tables_dir}/{name}") if status.isDirectory() else read_message_stream(spark, tables_dir, name)


def drain(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stream_parse_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed trades from the stream (a restart resumes from the checkpoint)."""
    run = Run(spark, "trade_stream_parse")
    drain(start_parsed(read_landed_messages(spark, tables_dir), run.path("out"), run.path("checkpoint"), True))
    return read_trade_table(spark, run.path("out"))


def bad_messages_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = Run(spark, "trade_bad_messages")
    drain(start_rejects(read_landed_messages(spark, tables_dir), run.path("rejects"), run.path("checkpoint"), True))
    return spark.read.parquet(run.path("rejects")).select("message_id", "enqueued_time", "body", "reason")


def archive_capture_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = Run(spark, "trade_archive_capture")
    drain(start_archive(read_landed_messages(spark, tables_dir), run.path("archive"), run.path("checkpoint"), True))
    return read_archive(spark, run.path("archive"))


def archive_scan(spark: SparkSession, archive: str, start=None, end=None) -> DataFrame:
    """Archived messages of a capture-minute range as parsed trades."""
    return parse_trades(read_archive(spark, archive, start, end))


def archive_scan_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = Run(spark, "trade_archive_scan")
    drain(start_archive(read_landed_messages(spark, tables_dir), run.path("archive"), run.path("checkpoint"), True))
    return archive_scan(spark, run.path("archive"))


def _windowed_query(spark: SparkSession, tables_dir: str, job: str, spec: WindowSpec) -> DataFrame:
    run = Run(spark, job)
    drain(start_parsed(read_landed_messages(spark, tables_dir), run.path("trades"), run.path("checkpoint"), True))
    return batch_windows(read_trade_table(spark, run.path("trades")), spec)


def total_windows_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _windowed_query(spark, tables_dir, "trade_total_windows", total_windows_spec())


def ticker_windows_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _windowed_query(spark, tables_dir, "trade_ticker_windows", ticker_windows_spec())


def minute_bars_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _windowed_query(spark, tables_dir, "trade_minute_bars", minute_bars_spec())


def monitor_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the whole monitor over the landed messages, write its totals and return its company windows."""
    run = Run(spark, "trade_monitor")
    companies = read_input(spark, tables_dir, "companies")
    queries = trade_monitor(spark, read_landed_messages(spark, tables_dir), companies, run.root, available_now=True)
    for q in queries.values():
        drain(q)
    windows = monitor_windows(spark, run.root)
    windows["totals"].write.parquet(run.path("totals"))
    return windows["by_company"]
