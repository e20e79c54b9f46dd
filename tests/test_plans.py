"""Physical plans: lookups broadcast, scans pruned, no Python on the row path."""

from __future__ import annotations

from sluice.plans import taxi, trades
from sluice.sources.tables import read_input


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_daily_summary_plan(spark, sf001):
    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")
    try:
        plan = _plan(taxi.daily_summary(read_input(spark, sf001, "trip_records"), read_input(spark, sf001, "taxi_zones")))
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    assert "BroadcastHashJoin" in plan and "BuildRight" in plan
    assert "SortMergeJoin" not in plan
    assert "partial_sum" in plan
    assert "Python" not in plan and "ArrowEval" not in plan
    # One exchange of partial sums; only the columns the summary needs are read.
    assert plan.count("Exchange hashpartitioning") == 1
    schema = next(part.split(">")[0] for part in plan.split("ReadSchema: struct<")[1:] if "tpep_pickup" in part.split(">")[0])
    for needed in ("tpep_pickup_datetime", "passenger_count", "PULocationID", "payment_type", "total_amount"):
        assert needed in schema
    for unused in ("VendorID", "RatecodeID", "DOLocationID", "mta_tax", "airport_fee"):
        assert unused not in schema


def test_curated_plan_broadcasts_both_lookups(spark, sf001):
    plan = _plan(taxi.curated_for_year(spark, sf001))
    assert plan.count("BroadcastHashJoin") == 2
    assert "Python" not in plan


def test_curated_month_filter_prunes_partitions(spark, sf001, scratch):
    location = f"{scratch}/curated"
    taxi.curated_for_year(spark, sf001).write.partitionBy("PickUpYearMonth").parquet(location)
    df = taxi.read_curated(spark, location).where("PickUpYearMonth = '2019-03'")
    plan = _plan(df)
    assert "PartitionFilters: [isnotnull(PickUpYearMonth" in plan and "2019-03" in plan


def test_trade_parse_is_jvm_side(spark, sf001):
    plan = _plan(trades.read_trades(spark, sf001))
    assert "Python" not in plan and "ArrowEval" not in plan
