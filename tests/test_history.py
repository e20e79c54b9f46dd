"""Archived trades by trade time, and restated windows."""

from __future__ import annotations

import datetime as dt
import glob
import os
from collections import Counter

from sluice.plans import trades
from sluice.streaming import history
from sluice.streaming import trades as streams
from sluice.workspace import Run


def test_ranges_find_late_trades_and_open_no_other_folder(spark, sf001):
    run = Run(spark, "history-test")
    archive, index = run.path("archive"), run.path("index")
    streams.drain(streams.start_archive(streams.read_landed_messages(spark, sf001), archive, run.path("checkpoint"), True))
    assert history.extend_index(spark, archive, index) > 0
    assert history.extend_index(spark, archive, index) == 0
    every = trades.read_trades(spark, sf001).collect()
    cuts = ["1970-01-01 00:00:00", "2026-11-02 14:40:00", "2026-11-02 14:40:00.001", "2026-11-02 15:35:00", "2100-01-01 00:00:00"]
    found = [tuple(row) for a, b in zip(cuts, cuts[1:]) for row in history.trades_between(spark, archive, index, a, b).collect()]
    assert Counter(found) == Counter(map(tuple, every))
    latest = max(every, key=lambda row: row.enqueued_time - row.trade_ts)
    start = latest.trade_ts.replace(second=0, microsecond=0)
    end = start + dt.timedelta(minutes=1)
    expected = Counter(tuple(row) for row in every if start <= row.trade_ts < end)
    needed = {row.enqueued_time.replace(second=0, microsecond=0) for row in every if start <= row.trade_ts < end}
    # Folders that hold no trade near the range are damaged: reading one would fail.
    damaged = 0
    for file in glob.glob(f"{archive}/capture_minute=*/*.avro"):
        minute = dt.datetime.fromisoformat(os.path.dirname(file).split("=")[-1].replace("%3A", ":"))
        own = [row.trade_ts for row in every if row.enqueued_time.replace(second=0, microsecond=0) == minute]
        if minute not in needed and (not own or max(own) < start or min(own) >= end):
            damaged += 1
            with open(file, "wb") as out:
                out.write(b"damaged for the test")
    assert damaged > 50 and latest.enqueued_time > end + dt.timedelta(minutes=3)
    assert Counter(map(tuple, history.trades_between(spark, archive, index, str(start), str(end)).collect())) == expected


def test_corrected_windows_are_the_totals_of_all_trades(spark, sf001):
    parsed = trades.read_trades(spark, sf001)
    live, complete = trades.total_windows(parsed), history.complete_windows(parsed)
    corrections = history.restatements(live, complete)
    got = {row.WindowDateTime: (row.TotalTradeCount, row.TotalTradedAmount) for row in history.corrected_windows(live, corrections).collect()}
    expected: dict = {}
    for row in parsed.collect():
        at = round(row.trade_ts.replace(tzinfo=dt.timezone.utc).timestamp() * 1_000_000)
        for end in range(at + -at % 5_000_000, at + 30_000_000, 5_000_000):
            count, amount = expected.get(end, (0, None))
            expected[end] = (count + 1, amount if row.amount is None else row.amount + (amount or 0))
    assert {round(at.replace(tzinfo=dt.timezone.utc).timestamp() * 1_000_000): total for at, total in got.items()} == expected
    rows = history.window_restatement_query(spark, sf001).collect()
    assert Counter(map(tuple, rows)) == Counter(map(tuple, corrections.collect())) and rows
    assert all(row.TradeCount > row.LiveTradeCount for row in rows)


def test_trades_are_added_up_before_they_are_counted_per_window(spark):
    parsed = spark.range(6000).selectExpr("timestamp_micros(id * 1000) AS trade_ts", "CAST(1 AS decimal(38,6)) AS amount")
    plan = history.complete_windows(parsed)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Aggregate") == 2 and plan.rindex("Aggregate") > plan.index("Generate")
    assert {row.TradeCount for row in history.complete_windows(parsed).collect()} == {1, 999, 5001, 5999, 6000}
