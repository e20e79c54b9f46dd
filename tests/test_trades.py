"""Trade parsing, exact-watermark windows and the streaming jobs."""

from __future__ import annotations

import datetime as dt
import itertools
import os
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from sluice.functions import json_value
from sluice.plans import trades
from sluice.sources.tables import read_input
from sluice.streaming import trades as streams
from sluice.workspace import Run

UTC = dt.timezone.utc
HOP = 5_000_000


def _us(t: dt.datetime) -> int:
    if t.tzinfo is None:
        t = t.replace(tzinfo=UTC)
    return round(t.timestamp() * 1_000_000)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_root):
    return os.path.join(data_root, request.param)


def test_a_body_is_parsed_once_for_all_fields(spark):
    messages = spark.range(1).selectExpr("id AS message_id", "now() AS enqueued_time", "string(id) AS body")

    def parsers(df):
        return df._jdf.queryExecution().optimizedPlan().toString().count("parseJson")

    assert parsers(trades.parse_trades(messages)) == parsers(messages.select(json_value("body"))) > 0


def test_parse_edge_cases(spark):
    # Made-up message bodies covering the dirty forms the stream carries.
    bodies = {
        1: '{"StockTicker": "ABC", "Quantity": 10, "Price": 1.0000005, "TradeTimestamp": "2026-11-02T14:30:00.123Z"}',
        2: '{"TradeTimestamp": "2026-11-02 14:30:01.5", "Price": "36.91", "Quantity": "12", "StockTicker": " abc"}',
        3: '{"StockTicker": "ABC", "Quantity": 12.0, "Price": 5, "TradeTimestamp": "2026-11-02T15:30:00+01:00"}',
        4: '{"StockTicker": "ABC", "Price": null, "TradeTimestamp": "2026-11-02T14:30:02Z"}',
        5: '{"StockTicker": "ABC", "Quantity": 1, "Price": 2, "Tra',
        6: "ping",
        7: '{"StockTicker": "ABC", "Quantity": 1, "Price": 2, "TradeTimestamp": "2026-02-30T10:00:00Z"}',
        8: '{"StockTicker": 5, "Quantity": 1, "Price": 2, "TradeTimestamp": 1700000000}',
        9: '[1, 2]',
    }
    enq = dt.datetime(2026, 11, 2, 14, 30, 5, tzinfo=UTC)
    df = spark.createDataFrame([(k, 0, enq, v) for k, v in bodies.items()], trades.MESSAGE_SCHEMA)
    rows = {r["message_id"]: r for r in trades.classify_messages(df).collect()}
    assert rows[1]["price"] == Decimal("1.000001") and rows[1]["quantity"] == 10 and rows[1]["ticker"] == "ABC"
    assert rows[1]["amount"] == Decimal("10.000010")
    assert _us(rows[1]["trade_ts"]) == _us(dt.datetime(2026, 11, 2, 14, 30, 0, 123000, tzinfo=UTC))
    assert rows[2]["price"] is None and rows[2]["quantity"] is None and rows[2]["ticker"] == " abc"
    assert _us(rows[2]["trade_ts"]) == _us(dt.datetime(2026, 11, 2, 14, 30, 1, 500000, tzinfo=UTC))
    assert rows[2]["reason"] == "no_amount"
    assert rows[3]["quantity"] is None and rows[3]["price"] == Decimal("5")
    assert _us(rows[3]["trade_ts"]) == _us(dt.datetime(2026, 11, 2, 14, 30, 0, tzinfo=UTC))
    assert rows[4]["reason"] == "no_amount" and rows[4]["amount"] is None
    assert rows[5]["reason"] == "not_json" and rows[6]["reason"] == "not_json" and rows[9]["reason"] == "not_json"
    assert rows[7]["reason"] == "no_timestamp" and rows[8]["reason"] == "no_timestamp"
    assert rows[8]["ticker"] is None
    parsed = {r["message_id"] for r in trades.parse_trades(df).collect()}
    assert parsed == {1, 2, 3, 4}


def _brute_windows(rows, size_us, hop_us, delay_us, closed, key=lambda r: None, keep=lambda r: True):
    """Per-message watermark, applied literally in arrival order."""
    out = defaultdict(list)
    best = None
    for _, group in itertools.groupby(sorted(rows, key=lambda r: r["enqueued_time"]), key=lambda r: r["enqueued_time"]):
        group = list(group)
        wm = None if best is None else best - delay_us
        for r in group:
            t = _us(r["trade_ts"])
            if closed == "right":
                first = t + ((-t) % hop_us)
            else:
                first = t - (t % hop_us) + hop_us
            for k in range(size_us // hop_us):
                end = first + k * hop_us
                if (wm is None or end > wm) and keep(r):
                    out[(key(r), end)].append(r)
        for r in group:
            t = _us(r["trade_ts"])
            best = t if best is None else max(best, t)
    return out


def _sum(values):
    vals = [v for v in values if v is not None]
    return sum(vals) if vals else None


def test_total_and_ticker_windows_match_brute_force(spark, tables):
    parsed = trades.read_trades(spark, tables)
    rows = parsed.collect()
    brute = _brute_windows(rows, 30_000_000, HOP, 5_000_000, "right")
    expected = {end: (_sum(r["amount"] for r in rs), len(rs)) for (_, end), rs in brute.items()}
    got = {_us(r["WindowDateTime"]): (r["TotalTradedAmount"], r["TotalTradeCount"]) for r in trades.total_windows(parsed).collect()}
    assert got == expected
    brute_t = _brute_windows(rows, 30_000_000, HOP, 5_000_000, "right", key=lambda r: r["ticker"])
    expected_t = {(k, end): (_sum(r["amount"] for r in rs), len(rs)) for (k, end), rs in brute_t.items()}
    got_t = {
        (r["ticker"], _us(r["WindowDateTime"])): (r["TradedAmount"], r["TradeCount"])
        for r in streams.batch_windows(parsed, streams.ticker_windows_spec()).collect()
    }
    assert got_t == expected_t


def test_minute_bars_match_brute_force(spark, tables):
    parsed = trades.read_trades(spark, tables)
    rows = parsed.collect()
    brute = _brute_windows(
        rows, 60_000_000, 60_000_000, 60_000_000, "left", key=lambda r: r["ticker"],
        keep=lambda r: r["price"] is not None and r["quantity"] is not None,
    )
    expected = {}
    for (ticker, end), rs in brute.items():
        first = min(rs, key=lambda r: (_us(r["trade_ts"]), r["message_id"]))
        last = max(rs, key=lambda r: (_us(r["trade_ts"]), r["message_id"]))
        expected[(ticker, end - 60_000_000)] = (
            first["price"], max(r["price"] for r in rs), min(r["price"] for r in rs), last["price"],
            sum(r["quantity"] for r in rs), len(rs),
        )
    got = {
        (r["ticker"], _us(r["bar_start"])): (r["open"], r["high"], r["low"], r["close"], r["volume"], r["trades"])
        for r in streams.batch_windows(parsed, streams.minute_bars_spec()).collect()
    }
    assert got == expected


def test_company_windows_match_brute_force(spark, tables):
    run = Run(spark, "company-test")
    snapshot = run.path("companies")
    companies = trades.reference_snapshot(read_input(spark, tables, "companies"), snapshot).collect()
    parsed = trades.read_trades(spark, tables)
    brute = _brute_windows(parsed.collect(), 30_000_000, HOP, 5_000_000, "right", key=lambda r: r["ticker"])
    expected = defaultdict(list)
    for (ticker, end), rs in brute.items():
        for c in companies:
            if c["StockTicker"] == ticker:
                expected[(c["CompanyName"], end)].extend(r["amount"] for r in rs)
    expected = {k: _sum(v) for k, v in expected.items()}
    got = {
        (r["CompanyName"], _us(r["WindowDateTime"])): r["TradedAmount"]
        for r in streams.batch_windows(parsed, streams.company_windows_spec(snapshot)).collect()
    }
    assert got == expected


def _land_in_parts(spark, tables, folder, parts):
    """Write the messages as ``parts`` files in arrival order (for stream replay)."""
    msgs = read_input(spark, tables, "trade_messages").orderBy("enqueued_time", "message_id").collect()
    size = len(msgs) // parts + 1
    files = []
    for i in range(parts):
        chunk = msgs[i * size : (i + 1) * size]
        path = os.path.join(folder, f"batch-{i:03d}")
        spark.createDataFrame(chunk, trades.MESSAGE_SCHEMA).coalesce(1).write.parquet(path)
        files.append(path)
    return files


def test_stream_equals_batch_across_restart(spark, tables, scratch):
    staging = os.path.join(scratch, "staging")
    parts = _land_in_parts(spark, tables, staging, 4)
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    run = Run(spark, "stream-restart")
    spec = streams.total_windows_spec()

    def run_available():
        src = streams.read_message_stream(spark, landing, "*.parquet", max_files_per_trigger=1)
        q = streams.start_parsed(src, run.path("trades"), run.path("cp"), available_now=True)
        q.awaitTermination()

    def land(i):
        for name in os.listdir(parts[i]):
            if name.endswith(".parquet"):
                os.link(os.path.join(parts[i], name), os.path.join(landing, f"part-{i}.parquet"))

    land(0)
    land(1)
    run_available()
    land(2)
    land(3)
    run_available()
    got = streams.batch_windows(streams.read_trade_table(spark, run.path("trades")), spec)
    expected = trades.total_windows(trades.read_trades(spark, tables))
    def key(r):
        return (r["WindowDateTime"], r["TotalTradedAmount"], r["TotalTradeCount"])

    assert sorted(map(key, got.collect())) == sorted(map(key, expected.collect()))


def test_archive_round_trip_and_range_scan(spark, tables):
    run = Run(spark, "archive-test")
    for _ in range(2):
        src = streams.read_message_stream(spark, tables, "trade_messages.parquet")
        q = streams.start_archive(src, run.path("archive"), run.path("cp"), available_now=True)
        q.awaitTermination()
    archived = streams.read_archive(spark, run.path("archive"))
    messages = read_input(spark, tables, "trade_messages").dropDuplicates(["message_id"])
    assert archived.count() == messages.count() == archived.select("message_id").distinct().count()
    assert Counter(map(tuple, archived.drop("capture_minute").collect())) == Counter(map(tuple, messages.collect()))
    wrong_minute = archived.where(F.col("capture_minute") != F.date_trunc("minute", "enqueued_time"))
    assert wrong_minute.count() == 0
    lo = archived.agg(F.min("capture_minute")).first()[0]
    hi = lo + dt.timedelta(minutes=10)
    scanned = streams.archive_scan(spark, run.path("archive"), lo, hi)
    expected = trades.parse_trades(messages).where(
        (F.date_trunc("minute", "enqueued_time") >= F.lit(lo)) & (F.date_trunc("minute", "enqueued_time") < F.lit(hi))
    )
    assert Counter(map(tuple, scanned.collect())) == Counter(map(tuple, expected.collect()))
    plan = streams.read_archive(spark, run.path("archive"), lo, hi)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "capture_minute" in plan


def test_bad_messages_stream_matches_batch(spark, tables):
    got = streams.bad_messages_query(spark, tables)
    expected = trades.bad_messages(trades.unique_messages(read_input(spark, tables, "trade_messages")))
    assert Counter(map(tuple, got.collect())) == Counter(map(tuple, expected.collect()))


def test_reports_match_python(spark, tables):
    parsed = trades.read_trades(spark, tables)
    rows = parsed.collect()
    companies = read_input(spark, tables, "companies").collect()
    listed = {c["StockTicker"] for c in companies}
    # Lateness per trade minute.
    lateness = defaultdict(list)
    for r in rows:
        delay = (_us(r["enqueued_time"]) - _us(r["trade_ts"])) // 1000
        lateness[_us(r["trade_ts"]) // 60_000_000 * 60_000_000].append(delay)
    got = {_us(r[0]): (r[1], r[2], r[3]) for r in trades.lateness_profile(parsed).collect()}
    assert got == {m: (len(d), sum(1 for x in d if x > 5000), max(d)) for m, d in lateness.items()}
    # Unknown tickers.
    unknown = defaultdict(list)
    for r in rows:
        if r["ticker"] not in listed:
            unknown[r["ticker"]].append(r)
    got_u = {r["ticker"]: (r["trades"], r["traded_amount"]) for r in trades.unknown_tickers(parsed, read_input(spark, tables, "companies")).collect()}
    assert got_u == {t: (len(rs), _sum(r["amount"] for r in rs)) for t, rs in unknown.items()}
    # Hourly per company.
    hourly = defaultdict(list)
    for r in rows:
        for c in companies:
            if c["StockTicker"] == r["ticker"]:
                hourly[(c["CompanyName"], _us(r["trade_ts"]) // 3_600_000_000)].append(r)
    got_h = {
        (r["CompanyName"], _us(r["hour"]) // 3_600_000_000): (r["trades"], r["traded_amount"], r["volume"])
        for r in trades.company_hourly(parsed, read_input(spark, tables, "companies")).collect()
    }
    expected_h = {}
    for k, rs in hourly.items():
        vol = [r["quantity"] for r in rs if r["amount"] is not None]
        expected_h[k] = (len(rs), _sum(r["amount"] for r in rs), sum(vol) if vol else None)
    assert got_h == expected_h


def test_price_quantiles_within_rank_tolerance(spark, tables):
    parsed = trades.read_trades(spark, tables)
    prices = defaultdict(list)
    for r in parsed.collect():
        if r["price"] is not None:
            prices[r["ticker"]].append(r["price"])
    got = {r["ticker"]: r for r in trades.price_quantiles(parsed).collect()}
    for ticker, values in prices.items():
        values.sort()
        n = len(values)
        assert got[ticker]["priced_trades"] == n
        for q, col in ((0.5, "p50_price"), (0.95, "p95_price")):
            ranks = [i + 1 for i, v in enumerate(values) if v == got[ticker][col]]
            assert any(abs(r - q * n) <= 0.01 * n + 1 for r in ranks)


def test_latest_and_trailing_reports(spark, sf001):
    totals = trades.total_windows(trades.read_trades(spark, sf001))
    rows = totals.collect()
    latest = max(rows, key=lambda r: r["WindowDateTime"])
    card = trades.latest_totals(totals).collect()
    assert len(card) == 1 and card[0]["TotalTradeCount"] == latest["TotalTradeCount"]
    assert card[0]["TotalTradedAmount"] == latest["TotalTradedAmount"].quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    history = trades.trailing_history(totals).collect()
    lo = latest["WindowDateTime"] - dt.timedelta(seconds=300)
    assert sorted(r[0] for r in history) == sorted(r["WindowDateTime"] for r in rows if lo < r["WindowDateTime"] <= latest["WindowDateTime"])


def test_monitor_outputs_equal_batch(spark, sf001):
    run = Run(spark, "monitor-test")
    source = streams.read_message_stream(spark, sf001, "trade_messages.parquet")
    companies = read_input(spark, sf001, "companies")
    for q in streams.trade_monitor(spark, source, companies, run.root, available_now=True).values():
        q.awaitTermination()
    parsed = trades.read_trades(spark, sf001)
    windows = streams.monitor_windows(spark, run.root)
    expected = streams.batch_windows(parsed, streams.company_windows_spec(run.path("snapshot", "companies")))
    assert Counter(map(tuple, windows["by_company"].collect())) == Counter(map(tuple, expected.collect()))
    assert Counter(map(tuple, windows["totals"].collect())) == Counter(map(tuple, trades.total_windows(parsed).collect()))
    archived = streams.read_archive(spark, run.path("archive"))
    assert archived.count() == read_input(spark, sf001, "trade_messages").select("message_id").distinct().count()


def test_windows_exact_across_many_blocks(spark, odd, monkeypatch):
    from sluice.operators import hopping

    monkeypatch.setattr(hopping, "ENDS_PER_BLOCK", 3)
    parsed = trades.read_trades(spark, odd)
    rows = parsed.collect()
    brute = _brute_windows(rows, 30_000_000, HOP, 5_000_000, "right")
    expected = {end: (_sum(r["amount"] for r in rs), len(rs)) for (_, end), rs in brute.items()}
    got = {_us(r["WindowDateTime"]): (r["TotalTradedAmount"], r["TotalTradeCount"]) for r in trades.total_windows(parsed).collect()}
    assert got == expected


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_dashboard_feeds_equal_those_of_all_windows(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    totals = trades.total_windows(trades.staged_trades(spark, tables, Run(spark, "all-windows")))
    assert trades.latest_totals_query(spark, tables).collect() == trades.latest_totals(totals).collect()
    assert sorted(trades.trailing_history_query(spark, tables).collect()) == sorted(trades.trailing_history(totals).collect())


def test_latest_by_key_keeps_the_last_window(spark):
    # Made-up windows: "a" and "b" in the last one, "a" and "c" in the one before.
    first, last = dt.datetime(2024, 1, 1, 10, 0, 0), dt.datetime(2024, 1, 1, 10, 0, 5)
    rows = [("a", 1, first), ("c", 9, first), ("a", 2, last), ("b", 3, last)]
    windows = spark.createDataFrame(rows, "CompanyName string, TradedAmount int, WindowDateTime timestamp")
    got = trades.latest_by_key(windows, ["CompanyName"], "TradedAmount").collect()
    assert sorted(map(tuple, got)) == [("a", 2, last), ("b", 3, last)]


def test_latest_company_window_is_read_from_stored_windows(spark, sf001):
    latest = trades.latest_by_company_query(spark, sf001)
    assert "enqueued_time" not in latest._jdf.queryExecution().analyzed().toString()
    assert len({row.WindowDateTime for row in latest.collect()}) == 1
