"""Pooling, blackspot areas and trip durations against plain versions."""

from __future__ import annotations

import random
import statistics
from collections import defaultdict

from sluice.operators.connected import connected_groups
from sluice.plans import taxi, trip_duration
from sluice.schemas import TRIP_FIELDS
from sluice.workspace import Run


def plain_groups(links: list[tuple]) -> dict:
    group = {node: node for link in links for node in link}

    def end(node):
        while group[node] != node:
            node = group[node]
        return node

    for a, b in links:
        low, high = sorted((end(a), end(b)))
        group[high] = low
    return {node: end(node) for node in group}


def test_groups_match_a_plain_search(spark):
    draw = random.Random(3)
    order = list(range(1000))
    draw.shuffle(order)
    links = [*zip(order, order[1:]), (5000, 5000), *((k, k + 1) for k in range(2000, 3000)), *((4000 - k * k, 4000) for k in range(1, 20)), *((draw.randint(6000, 6400), draw.randint(6000, 6400)) for _ in range(200))]
    found = connected_groups(spark.createDataFrame(links, "a long, b long"), Run(spark, "groups"))
    assert {row.node: row.group for row in found.collect()} == plain_groups(links)
    assert connected_groups(spark.createDataFrame([], "a long, b long"), Run(spark, "groups")).count() == 0


def test_pooling_matches_all_pairs(spark):
    draw = random.Random(4)
    trips = [(draw.randint(0, 40_000) // 20 * 20, draw.choice("123"), draw.choice("12")) for _ in range(500)] + [(100_000, "4", "1"), (100_300, "4", "1"), (200_000, "5", "1"), (200_301, "5", "1"), (300_000, "5", None)]
    rows = [{"tpep_pickup_datetime": f"2019-03-{1 + t // 86400:02d} {t // 3600 % 24:02d}:{t // 60 % 60:02d}:{t % 60:02d}", "PULocationID": a, "DOLocationID": b, "fare_amount": str(k)} for k, (t, a, b) in enumerate(trips)]
    lines = spark.createDataFrame([tuple(row.get(c) for c in TRIP_FIELDS) for row in rows + rows[:50]], ", ".join(f"{c} string" for c in TRIP_FIELDS))
    expected = defaultdict(lambda: [0, 0])
    for k, (t, a, b) in enumerate(trips):
        if b:
            expected[int(a)][0] += 1
            expected[int(a)][1] += any(j != k and (a, b) == (c, d) and abs(t - u) <= 300 for j, (u, c, d) in enumerate(trips))
    assert {row.PULocationID: [row.trips, row.poolable_trips] for row in taxi.pooling_potential(lines).collect()} == expected


def test_estimates_beat_the_median(spark, sf001):
    rows = trip_duration.duration_model_query(spark, sf001).collect()
    trips = trip_duration.usable_trips(spark.read.parquet(f"{sf001}/trip_records.parquet"))
    median = statistics.median(row.seconds for row in trips.where("pickup < '2019-06-01'").collect())
    assert len(rows) == trips.where("pickup >= '2019-06-01' and pickup < '2019-07-01'").count()
    assert all(row.estimated_seconds > 0 for row in rows)
    error = sum(abs(row.actual_seconds - row.estimated_seconds) for row in rows)
    print(error / sum(abs(row.actual_seconds - median) for row in rows))
    assert error <= 0.7 * sum(abs(row.actual_seconds - median) for row in rows)


def test_learning_and_estimates_read_typed_trips(spark, sf001):
    estimates = trip_duration.duration_model_query(spark, sf001)
    assert "tpep_pickup_datetime" not in estimates._jdf.queryExecution().optimizedPlan().toString()
    assert estimates.count() > 0
