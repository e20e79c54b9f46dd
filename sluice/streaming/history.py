"""Past trades from the message archive: by trade time, and as corrected window totals.

The archive lies in folders by arrival minute, but questions ask for the time of
the trade, and a message may arrive half an hour late.  An index keeps the first
and last trade time of every archived file, so that a range of trade times opens
only the folders that can hold it.

The live totals leave out trades that came too late for their window.  The archive
has them all, and tells which windows to restate.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.operators.hopping import MICROS, ceil_multiple, end_timestamp, window_ends
from sluice.plans.trades import TRADE_COLUMNS, WINDOW_HOP_S, WINDOW_SIZE_S, parse_trades
from sluice.sinks.fs import path_exists
from sluice.sinks.warehouse import stage
from sluice.sources.files import unseen_files
from sluice.streaming.trades import (
    ARCHIVE_SCHEMA,
    AVRO_FORMAT,
    archive_scan,
    batch_windows,
    drain,
    read_landed_messages,
    read_trade_table,
    start_archive,
    start_parsed,
    total_windows_spec,
)
from sluice.workspace import Run

INDEX_SCHEMA = "file string, capture_minute timestamp, first_trade timestamp, last_trade timestamp"


def _archived(spark: SparkSession, archive: str) -> DataFrame:
    return spark.read.format(AVRO_FORMAT).schema(ARCHIVE_SCHEMA).load(archive)


def read_index(spark: SparkSession, index: str) -> DataFrame:
    if not path_exists(spark, index):
        return spark.createDataFrame([], INDEX_SCHEMA)
    return spark.read.schema(INDEX_SCHEMA).parquet(index)


def extend_index(spark: SparkSession, archive: str, index: str) -> int:
    """Add the files archived since the last call to ``index``; returns how many.

    A finished file never changes, so each is read once.  A file without a
    readable trade gets no times and is never opened again.
    """
    messages = _archived(spark, archive)
    new = unseen_files(messages, read_index(spark, index))
    if new:
        files = messages.where(F.col("_metadata.file_path").isin(new)).select("*", F.col("_metadata.file_path").alias("file"))
        times = files.select("file", "capture_minute").distinct().join(
            parse_trades(files, "file").groupBy("file").agg(F.min("trade_ts").alias("first_trade"), F.max("trade_ts").alias("last_trade")), "file", "left"
        )
        times.coalesce(1).write.mode("append").parquet(index)
    return len(new)


def trades_between(spark: SparkSession, archive: str, index: str, start: dt.datetime | str, end: dt.datetime | str) -> DataFrame:
    """Archived trades with ``start <= trade_ts < end``, however late they arrived."""
    start, end = (F.lit(at).cast("timestamp") for at in (start, end))
    minutes = read_index(spark, index).where((F.col("first_trade") < end) & (F.col("last_trade") >= start)).select("capture_minute").distinct()
    folders = [row.capture_minute for row in minutes.collect()]
    found = parse_trades(_archived(spark, archive).where(F.col("capture_minute").isin(folders)))
    return found.where((F.col("trade_ts") >= start) & (F.col("trade_ts") < end)).select(*TRADE_COLUMNS)


def history_range_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive and index the landed messages, then read half an hour of trades."""
    run = Run(spark, "trade_history_range")
    drain(start_archive(read_landed_messages(spark, tables_dir), run.path("archive"), run.path("checkpoint"), True))
    extend_index(spark, run.path("archive"), run.path("index"))
    return trades_between(spark, run.path("archive"), run.path("index"), "2026-11-02 15:00:00+00:00", "2026-11-02 15:30:00+00:00")


def complete_windows(trades: DataFrame) -> DataFrame:
    """Totals of the same windows as the live ones, over all trades, however late.

    Trades between two window ends lie in the same windows, so they are added up
    before they are counted in each.
    """
    hop = WINDOW_HOP_S * MICROS
    slots = trades.groupBy(ceil_multiple(F.unix_micros("trade_ts"), hop).alias("slot")).agg(F.sum("amount").cast("decimal(38,6)").alias("amount"), F.count("*").alias("trades"))
    return slots.select("amount", "trades", F.explode(window_ends(F.col("slot"), WINDOW_SIZE_S * MICROS, hop)).alias("end")).groupBy("end").agg(
        F.sum("amount").cast("decimal(38,6)").alias("TradedAmount"), F.sum("trades").alias("TradeCount")
    ).select(end_timestamp(F.col("end")).alias("WindowDateTime"), "TradeCount", "TradedAmount")


def restatements(live: DataFrame, complete: DataFrame) -> DataFrame:
    """The windows that hold more trades than were counted live, with both totals."""
    counted = live.select("WindowDateTime", F.col("TotalTradeCount").alias("LiveTradeCount"), F.col("TotalTradedAmount").alias("LiveTradedAmount"))
    both = complete.join(counted, "WindowDateTime", "left").withColumn("LiveTradeCount", F.coalesce("LiveTradeCount", F.lit(0).cast("long")))
    return both.where("TradeCount > LiveTradeCount").select("WindowDateTime", "LiveTradeCount", "LiveTradedAmount", "TradeCount", "TradedAmount")


def corrected_windows(live: DataFrame, corrections: DataFrame) -> DataFrame:
    """The live totals with the restated windows put in their place."""
    restated = corrections.select(F.col("TradedAmount").alias("TotalTradedAmount"), F.col("TradeCount").alias("TotalTradeCount"), "WindowDateTime")
    return live.join(corrections, "WindowDateTime", "left_anti").select(*restated.columns).unionByName(restated)


def window_restatement_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the live totals and the archive, write the corrected totals and return the corrections."""
    run = Run(spark, "trade_window_restatement")
    messages = read_landed_messages(spark, tables_dir)
    for query in [
        start_archive(messages, run.path("archive"), run.path("checkpoints", "archive"), True),
        start_parsed(messages, run.path("trades"), run.path("checkpoints", "trades"), True),
    ]:
        drain(query)
    live = stage(batch_windows(read_trade_table(spark, run.path("trades")), total_windows_spec()), run.path("live_totals"))
    corrections = stage(restatements(live, complete_windows(archive_scan(spark, run.path("archive")))), run.path("corrections"))
    corrected_windows(live, corrections).write.parquet(run.path("corrected_totals"))
    return corrections
