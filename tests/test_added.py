"""Added reports checked against plain-Python answers on the odd tables."""

from __future__ import annotations

import datetime as dt
import json
from collections import Counter, defaultdict

from sluice.functions import json_value
from sluice.plans import images, taxi, trades
from sluice.sources.tables import read_input


def _int(text):
    if text is None:
        return None
    t = text.strip(" ")
    body = t[1:] if t[:1] in "+-" else t
    if not body.isdigit() or not body.isascii():
        return None
    value = int(t)
    return value if -(2**31) <= value < 2**31 else None


def test_unmatched_zones(spark, odd):
    lines = read_input(spark, odd, "trip_records").select("PULocationID", "DOLocationID").collect()
    known = {r[0] for r in read_input(spark, odd, "taxi_zones").select("LocationID").collect()}
    expected = Counter()
    for pu, do in lines:
        for role, raw in (("pickup", pu), ("dropoff", do)):
            z = _int(raw)
            if z not in known:
                expected[(role, z)] += 1
    got = {(r["role"], r["LocationID"]): r["lines"] for r in taxi.unmatched_zones_query(spark, odd).collect()}
    assert got == dict(expected)


def test_resent_trades(spark, odd):
    rows = read_input(spark, odd, "trade_messages").collect()
    by_id = {r["message_id"]: r for r in rows}
    bodies = defaultdict(list)
    traded = {r["message_id"] for r in trades.read_trades(spark, odd).collect()}
    for r in by_id.values():
        if r["message_id"] in traded:
            bodies[r["body"]].append(r)
    expected = {}
    for body, rs in bodies.items():
        if len(rs) > 1:
            first = min(rs, key=lambda r: (r["enqueued_time"], r["message_id"]))
            last = max(rs, key=lambda r: (r["enqueued_time"], r["message_id"]))
            expected[body] = (len(rs), first["message_id"], last["message_id"])
    got = {
        r["body"]: (r["messages"], r["first_message_id"], r["last_message_id"])
        for r in trades.resent_trades_query(spark, odd).collect()
    }
    assert got == expected
    assert all(json.loads(b) is not None for b in expected if b.startswith("{") and b.endswith("}"))


def test_resent_messages_that_are_no_trades_are_left_out(spark):
    trade = '{"StockTicker": "A", "Quantity": 1, "Price": 2.5, "TradeTimestamp": "2026-11-02T14:30:00.000Z"}'
    rows = [(k, 0, dt.datetime(2026, 11, 2, 15, 0, k), body) for k, body in enumerate(["ping", "ping", trade, trade, trade + " x", trade + " x"])]
    messages = spark.createDataFrame(rows, "message_id long, partition_id int, enqueued_time timestamp, body string")
    assert [(r.body, r.messages, r.first_message_id, r.resend_gap_us) for r in trades.resent_trades(messages).collect()] == [(trade, 2, 2, 1_000_000)]


def test_one_json_value_and_nothing_after_it(spark):
    good = ['{"a": 1}', ' {"a": [1, {"b": "}]"}]}\n', "[1, 2]", "3", '{"a": 1, "a": 2}']
    bad = [None, "", "ping", '{"a": 1', '{"a": 1} x', '{"a": 1}{"a": 2}', '{"a": 1}, {"a": 2}', '{"a": 1}}', '{"a": 1}] [', '{"a": 1}, "b": 2']
    rows = spark.createDataFrame([(text,) for text in good + bad], "text string").select("text", json_value("text").isNotNull().alias("ok"))
    assert {r.text for r in rows.collect() if r.ok} == set(good)
    repeated = rows.where("text like '%, \"a\"%' and ok").select(json_value("text").alias("doc")).first().doc
    # Of a repeated name the last value counts.
    assert repeated.toPython() == {"a": 2}


def test_tag_bands_take_the_highest_confidence(spark):
    tags = [[("a", 0.1), ("a", 0.8), ("b", None), (None, 0.5)], [("a", 1.0), ("b", 0.2), ("b", 0.1)], [("a", 0.6), ("b", 1.5)], [], None]
    store = spark.createDataFrame([(k, x) for k, x in enumerate(tags)], "requestId long, tags array<struct<name:string,confidence:double>>")
    got = {(r.name, r.band): r.images for r in images.tag_confidence_bands(store).collect()}
    assert got == {("a", "0.8-1.0"): 2, ("a", "0.6-0.8"): 1, ("b", None): 2, ("b", "0.2-0.4"): 1}
