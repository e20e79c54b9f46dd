"""Stock trades: message parsing, quarantine, windowed totals and reports.

Messages arrive as (message_id, partition_id, enqueued_time, body) with a
JSON body ``{"StockTicker", "Quantity", "Price", "TradeTimestamp"}``.  The
same column expressions serve the batch reports here and the streaming jobs
in ``sluice.streaming.trades``; the windowed aggregates use the exact
arrival-order watermark of ``sluice.operators.hopping``.

Body fields are read through VARIANT with their JSON types checked, so a
price sent as text or a quantity of ``12.0`` is NULL rather than coerced.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.functions import json_value
from sluice.operators.computed import with_computed
from sluice.operators.hopping import counted_windows, end_timestamp, truncate_utc
from sluice.operators.lookup import bounded_broadcast
from sluice.sinks.warehouse import stage
from sluice.sources.tables import read_input
from sluice.workspace import Run

MESSAGE_SCHEMA = "message_id bigint, partition_id int, enqueued_time timestamp, body string"
TRADE_COLUMNS = ["message_id", "enqueued_time", "ticker", "quantity", "price", "trade_ts", "amount"]

# ISO-8601 trade time: date, 'T' or a space, time with an optional fraction,
# then 'Z', an offset, or nothing (UTC).
TRADE_TIME_TEXT = (
    r"^([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]([0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?)"
    r"(Z|[+-][0-9]{2}:[0-9]{2})?$"
)
JSON_INTEGER_TYPES = ["TINYINT", "SMALLINT", "INT", "BIGINT"]
JSON_NUMBER_PATTERN = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL\(.*\))$"

# Window shape of the trade monitor: 30-second windows every 5 seconds.
WINDOW_SIZE_S = 30
WINDOW_HOP_S = 5
DEFAULT_DELAY_S = 5


def parse_trade_time(text: Column) -> Column:
    """Instant of an ISO-8601 trade time; no zone means UTC; invalid gives NULL."""
    date = F.regexp_extract(text, TRADE_TIME_TEXT, 1)
    time = F.regexp_extract(text, TRADE_TIME_TEXT, 2)
    zone = F.regexp_extract(text, TRADE_TIME_TEXT, 4)
    iso = F.concat(date, F.lit("T"), time, F.when(zone == "", F.lit("Z")).otherwise(zone))
    return F.when(text.rlike(TRADE_TIME_TEXT), iso.try_cast("timestamp"))


def _json_type(v: Column, field: str) -> Column:
    return F.schema_of_variant(F.try_variant_get(v, f"$.{field}", "variant"))


def classify_messages(messages: DataFrame) -> DataFrame:
    """Typed trade fields and the quarantine reason of every message.

    ``reason``: 'not_json' (body not a JSON object), 'no_timestamp'
    (TradeTimestamp missing, not a string or not parseable), 'no_amount'
    (Quantity not a JSON integer or Price not a JSON number), else NULL.
    Messages with 'no_amount' are still trades, with a NULL amount.
    """
    v = F.col("_v")
    # A body that parses and starts with '{' is a JSON object.
    is_object = v.isNotNull() & F.col("body").rlike(r"^\s*\{")
    ts_text = F.when(_json_type(v, "TradeTimestamp") == "STRING", F.try_variant_get(v, "$.TradeTimestamp", "string"))
    ticker = F.when(_json_type(v, "StockTicker") == "STRING", F.try_variant_get(v, "$.StockTicker", "string"))
    quantity = F.when(
        _json_type(v, "Quantity").isin(JSON_INTEGER_TYPES), F.try_variant_get(v, "$.Quantity", "bigint")
    )
    price = F.when(
        _json_type(v, "Price").rlike(JSON_NUMBER_PATTERN), F.try_variant_get(v, "$.Price", "decimal(18,6)")
    )
    in_object = F.col("_object")
    typed = with_computed(messages, _v=json_value("body"))
    typed = with_computed(
        typed.withColumn("_object", is_object),
        ticker=F.when(in_object, ticker),
        quantity=F.when(in_object, quantity),
        price=F.when(in_object, price),
        _time=F.when(in_object, ts_text),
    )
    typed = with_computed(typed, trade_ts=parse_trade_time(F.col("_time")))
    reason = (
        F.when(~F.col("_object"), F.lit("not_json"))
        .when(F.col("trade_ts").isNull(), F.lit("no_timestamp"))
        .when(F.col("quantity").isNull() | F.col("price").isNull(), F.lit("no_amount"))
    )
    amount = (F.col("quantity") * F.col("price")).cast("decimal(38,6)")
    return typed.withColumn("amount", amount).withColumn("reason", reason).drop("_v", "_object", "_time")


def parse_trades(messages: DataFrame, *keep: str) -> DataFrame:
    """One typed trade per message holding a parseable trade time, with the message columns to ``keep``."""
    return classify_messages(messages).where(F.col("trade_ts").isNotNull()).select(*keep, *TRADE_COLUMNS)


def bad_messages(messages: DataFrame) -> DataFrame:
    """Messages that cannot feed the aggregates fully, with the reason."""
    return (
        classify_messages(messages)
        .where(F.col("reason").isNotNull())
        .select("message_id", "enqueued_time", "body", "reason")
    )


def unique_messages(messages: DataFrame) -> DataFrame:
    """Each message_id once (redelivered copies are identical)."""
    return messages.dropDuplicates(["message_id"])


def read_trades(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed trades, one per message, from the landed messages."""
    return parse_trades(unique_messages(read_input(spark, tables_dir, "trade_messages")))


def staged_trades(spark: SparkSession, tables_dir: str, run: Run) -> DataFrame:
    """Parsed trades written once to the run's lake folder and read back.

    Window computations read their input several times (slots, pairs, the
    span); staging keeps the JSON parsing to one pass and cuts the lineage.
    """
    return stage(read_trades(spark, tables_dir), run.staging("trades"))


# --------------------------------------------------------------------------
# Windowed aggregates (batch form; the streaming jobs apply the same rules)
# --------------------------------------------------------------------------


def total_windows(trades: DataFrame, delay_s: int = DEFAULT_DELAY_S) -> DataFrame:
    """Total amount and trade count per right-closed 30 s window, every 5 s."""
    pairs = counted_windows(
        trades, "trade_ts", "enqueued_time", WINDOW_SIZE_S, WINDOW_HOP_S, delay_s, "right"
    )
    return pairs.groupBy("_end_us").agg(
        F.sum("amount").cast("decimal(38,6)").alias("TotalTradedAmount"),
        F.count(F.lit(1)).alias("TotalTradeCount"),
    ).select("TotalTradedAmount", "TotalTradeCount", end_timestamp(F.col("_end_us")).alias("WindowDateTime"))


def latest_totals(totals: DataFrame) -> DataFrame:
    """The latest window's amount rounded half up to cents, and its count."""
    latest = totals.agg(F.max("WindowDateTime").alias("WindowDateTime"))
    return totals.join(latest, "WindowDateTime", "left_semi").select(
        "WindowDateTime",
        F.round("TotalTradedAmount", 2).cast("decimal(38,2)").alias("TotalTradedAmount"),
        "TotalTradeCount",
    )


def trailing_history(totals: DataFrame, as_of: dt.datetime | None = None, span_s: int = 300) -> DataFrame:
    """Trade count per window over the ``span_s`` seconds up to ``as_of`` (default latest).

    Times are compared as epoch microseconds, so no time zone conversion is
    involved; a naive ``as_of`` is taken as UTC.
    """
    if as_of is None:
        upper = totals.agg(F.max(F.unix_micros("WindowDateTime"))).first()[0]
        if upper is None:
            return totals.select("WindowDateTime", "TotalTradeCount").limit(0)
    else:
        aware = as_of if as_of.tzinfo is not None else as_of.replace(tzinfo=dt.timezone.utc)
        upper = round(aware.timestamp() * 1_000_000)
    end_us = F.unix_micros("WindowDateTime")
    return totals.where((end_us > F.lit(upper - span_s * 1_000_000)) & (end_us <= F.lit(upper))).select(
        "WindowDateTime", "TotalTradeCount"
    )


def latest_by_key(windows: DataFrame, keys: list[str], measure: str) -> DataFrame:
    """Rows of the latest window only."""
    latest = windows.agg(F.max("WindowDateTime").alias("WindowDateTime"))
    return windows.join(latest, "WindowDateTime", "left_semi").select(*keys, measure, "WindowDateTime")


# --------------------------------------------------------------------------
# Reports over parsed trades
# --------------------------------------------------------------------------


def lateness_profile(trades: DataFrame, tolerance_ms: int = 5000) -> DataFrame:
    """Per trade minute: trades, those later than the tolerance, and the worst delay."""
    delay_ms = F.floor((F.unix_micros("enqueued_time") - F.unix_micros("trade_ts")) / 1000).cast("bigint")
    return (
        trades.select(truncate_utc(F.col("trade_ts"), 60).alias("trade_minute"), delay_ms.alias("d"))
        .groupBy("trade_minute")
        .agg(
            F.count(F.lit(1)).alias("trades"),
            F.count(F.when(F.col("d") > tolerance_ms, 1)).alias("late_trades"),
            F.max("d").alias("max_delay_ms"),
        )
    )


def lateness_profile_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lateness_profile(read_trades(spark, tables_dir))


def unknown_tickers(trades: DataFrame, companies: DataFrame) -> DataFrame:
    """Tickers (NULL included) matching no listed company, with their activity."""
    listed = bounded_broadcast(companies.select(F.col("StockTicker").alias("ticker")).distinct())
    return (
        trades.join(listed, "ticker", "left_anti")
        .groupBy("ticker")
        .agg(
            F.count(F.lit(1)).alias("trades"),
            F.sum("amount").cast("decimal(38,6)").alias("traded_amount"),
            F.min("trade_ts").alias("first_trade_ts"),
            F.max("trade_ts").alias("last_trade_ts"),
        )
    )


def unknown_tickers_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return unknown_tickers(read_trades(spark, tables_dir), read_input(spark, tables_dir, "companies"))


def company_hourly(trades: DataFrame, companies: DataFrame) -> DataFrame:
    """Hourly traded amount, trades, volume and volume-weighted price per company."""
    joined = trades.join(
        bounded_broadcast(companies.select(F.col("StockTicker").alias("ticker"), "CompanyName")), "ticker"
    )
    agg = joined.groupBy("CompanyName", truncate_utc(F.col("trade_ts"), 3600).alias("hour")).agg(
        F.count(F.lit(1)).alias("trades"),
        F.sum("amount").cast("decimal(38,6)").alias("traded_amount"),
        F.sum(F.when(F.col("amount").isNotNull(), F.col("quantity"))).cast("bigint").alias("volume"),
    )
    vwap = F.when(F.col("volume") != 0, F.col("traded_amount").cast("double") / F.col("volume"))
    return agg.withColumn("vwap", vwap)


def company_hourly_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return company_hourly(read_trades(spark, tables_dir), read_input(spark, tables_dir, "companies"))


# Relative accuracy passed to percentile_approx: a rank error of at most
# 1/10000 of the group size.
PERCENTILE_ACCURACY = 10000


def price_quantiles(trades: DataFrame) -> DataFrame:
    """Approximate median and 95th percentile price per ticker."""
    return trades.groupBy("ticker").agg(
        F.count("price").alias("priced_trades"),
        F.percentile_approx("price", 0.5, PERCENTILE_ACCURACY).cast("decimal(18,6)").alias("p50_price"),
        F.percentile_approx("price", 0.95, PERCENTILE_ACCURACY).cast("decimal(18,6)").alias("p95_price"),
    )


def price_quantiles_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return price_quantiles(read_trades(spark, tables_dir))


def reference_snapshot(companies: DataFrame, path: str) -> DataFrame:
    """Store the lookup once and serve the stored copy from then on.

    Reading the stored files (rather than caching the query) keeps the
    snapshot fixed even if the source table changes or a cached block is lost.
    """
    companies.select("StockTicker", "CompanyName").write.mode("errorifexists").parquet(path)
    return companies.sparkSession.read.parquet(path)


def reference_snapshot_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = Run(spark, "trade_reference_snapshot")
    return reference_snapshot(read_input(spark, tables_dir, "companies"), run.path("snapshots", "companies"))


def recent_trades(trades: DataFrame, span_s: int) -> DataFrame:
    """The trades that decide the total windows ending in the last ``span_s`` seconds.

    The newest trade is never late, so it sets the latest window.  A window
    closes only through trades newer than its end, and these stay too.
    """
    newest = trades.agg(F.max(F.unix_micros("trade_ts"))).first()[0]
    if newest is None:
        return trades
    return trades.where(F.col("trade_ts") > F.timestamp_micros(F.lit(newest - (span_s + 2 * WINDOW_SIZE_S) * 1_000_000)))


def _recent_totals(spark: SparkSession, tables_dir: str, job: str, span_s: int) -> DataFrame:
    return total_windows(recent_trades(staged_trades(spark, tables_dir, Run(spark, job)), span_s))


def latest_totals_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return latest_totals(_recent_totals(spark, tables_dir, "trade_latest_totals", 0))


def trailing_history_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trailing_history(_recent_totals(spark, tables_dir, "trade_trailing_history", 300))


def latest_by_company_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest window of the per-company output, computed over the finished stream."""
    from sluice.streaming.trades import batch_windows, company_windows_spec

    run = Run(spark, "trade_latest_by_company")
    snapshot = run.path("snapshot", "companies")
    reference_snapshot(read_input(spark, tables_dir, "companies"), snapshot)
    # The latest window is looked up first, then read.
    windows = stage(batch_windows(staged_trades(spark, tables_dir, run), company_windows_spec(snapshot)), run.staging("windows"))
    return latest_by_key(windows, ["CompanyName"], "TradedAmount")


def resent_trades(messages: DataFrame) -> DataFrame:
    """Trades the producer sent more than once: one body under several message ids.

    Bodies that are no trade (no readable trade time) are left out.

    Redelivered copies (same message id) count once.  Per body: the number
    of distinct message ids, the first and last of them by arrival, and the
    arrival gap.  All aggregates combine map-side.
    """
    unique = classify_messages(unique_messages(messages)).where(F.col("trade_ts").isNotNull())
    first = F.min(F.struct("enqueued_time", "message_id"))
    last = F.max(F.struct("enqueued_time", "message_id"))
    grouped = unique.groupBy("body").agg(
        F.count(F.lit(1)).alias("messages"), first.alias("_first"), last.alias("_last")
    )
    return grouped.where(F.col("messages") > 1).select(
        "body",
        "messages",
        F.col("_first.message_id").alias("first_message_id"),
        F.col("_last.message_id").alias("last_message_id"),
        (F.unix_micros("_last.enqueued_time") - F.unix_micros("_first.enqueued_time")).alias("resend_gap_us"),
    )


def resent_trades_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return resent_trades(read_input(spark, tables_dir, "trade_messages"))
