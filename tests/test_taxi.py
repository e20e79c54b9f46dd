"""Taxi jobs against their SQL statements, on sf0.01 and on the odd tables."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from sluice.sql_files import compose_sql, read_sql
from sluice.functions import to_money
from sluice.plans import taxi
from sluice.sinks.warehouse import rebuild_table
from sluice.sources.tables import read_input
from sluice.workspace import Run
from tests.compare import assert_same_rows, duckdb_rows, spark_rows

CURATED = {"curated": "curated_trips"}

SQL_CASES = {
    "daily_summary": (taxi.daily_summary_query, lambda: read_sql("sluice.plans", "daily_summary_by_label")),
    "staged_summary": (taxi.staged_summary_query, lambda: read_sql("sluice.plans", "staged_summary_by_code")),
    "payment_code_counts": (taxi.payment_code_counts_query, lambda: read_sql("sluice.plans", "payment_code_counts")),
    "row_count": (taxi.row_count_query, lambda: read_sql("sluice.plans", "trip_row_count")),
    "late_arrivals": (taxi.late_arrivals_query, lambda: read_sql("sluice.plans", "late_arrivals")),
    "curated": (taxi.curated_for_year, lambda: read_sql("sluice.plans", "curated_trips")),
    "vendor_daily_stats": (taxi.vendor_daily_stats_query, lambda: compose_sql("sluice.plans", "vendor_daily_stats", CURATED)),
    "top_zones_monthly": (taxi.top_zones_monthly_query, lambda: compose_sql("sluice.plans", "top_zones_monthly", CURATED)),
    "tip_rate_by_borough": (taxi.tip_rate_by_borough_query, lambda: compose_sql("sluice.plans", "tip_rate_by_borough", CURATED)),
    "borough_rolling_revenue": (
        taxi.borough_rolling_revenue_query,
        lambda: compose_sql("sluice.plans", "borough_rolling_revenue", CURATED),
    ),
    "payment_mix_monthly": (taxi.payment_mix_monthly_query, lambda: compose_sql("sluice.plans", "payment_mix_monthly", CURATED)),
    "hourly_zone_demand": (taxi.hourly_zone_demand_query, lambda: compose_sql("sluice.plans", "hourly_zone_demand", CURATED)),
    "zone_pair_flows": (taxi.zone_pair_flows_query, lambda: compose_sql("sluice.plans", "zone_pair_flows", CURATED)),
    "typed_read": (taxi.typed_read_query, lambda: read_sql("sluice.plans", "typed_trips")),
    "large_parties": (taxi.large_parties_query, lambda: compose_sql("sluice.plans", "large_parties", {"typed": "typed_trips"})),
    "day_large_parties": (
        taxi.day_large_parties_query,
        lambda: compose_sql("sluice.plans", "day_large_parties", {"typed": "typed_trips"}),
    ),
    "duplicate_lines": (lambda spark, d: taxi.duplicate_lines(read_input(spark, d, "trip_records")), lambda: read_sql("sluice.plans", "duplicate_lines")),
    "file_schema_report": (taxi.file_schema_report_query, lambda: read_sql("sluice.plans", "file_schema_report")),
    "summary_report_slice": (
        taxi.summary_report_slice_query,
        lambda: compose_sql("sluice.plans", "summary_report_slice", {"summary": "daily_summary_by_label"}),
    ),
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("case", sorted(SQL_CASES))
def test_matches_read_sql(spark, data_root, case, scale):
    tables = os.path.join(data_root, scale)
    query, sql = SQL_CASES[case]
    assert_same_rows(spark_rows(query(spark, tables)), duckdb_rows(sql(), tables))


def test_payment_code_counts_ordered(spark, sf001):
    counts = [r["TotalRideCount"] for r in taxi.payment_code_counts_query(spark, sf001).collect()]
    assert counts == sorted(counts, reverse=True)


def test_curate_job_creates_once_and_keeps_files(spark, sf001):
    run = Run(spark, "curate-test")
    lookup = taxi.refresh_zone_lookup(spark, read_input(spark, sf001, "taxi_zones"), run)
    source = f"{sf001}/trip_records.parquet"
    name, location = taxi.curate_job(spark, source, lookup, run)
    first = sorted(os.listdir(location.replace("file:", "")))
    # A second run, and a run naming an unregistered table at the same folder, change nothing.
    taxi.curate_job(spark, source, lookup, run, table_name=name)
    taxi.curate_job(spark, source, lookup, run, table_name=run.table("Other"))
    assert sorted(os.listdir(location.replace("file:", ""))) == first
    assert not spark.catalog.tableExists(run.table("Other"))
    assert spark.table(name).count() == taxi.curated_for_year(spark, sf001).count()
    parts = [p for p in first if p.startswith("PickUpYearMonth=")]
    assert parts and all(p[len("PickUpYearMonth="):].startswith("2019-") for p in parts)


def test_preview_rows_come_from_the_table(spark, sf001):
    rows = taxi.preview_query(spark, sf001).collect()
    table = taxi.curated_for_year(spark, sf001)
    assert len(rows) == 100
    assert table.sparkSession.createDataFrame(rows, table.schema).exceptAll(table).count() == 0


def test_zone_lookup_refresh_keeps_rows_once(spark, sf001):
    got = taxi.zone_lookup_refresh_query(spark, sf001)
    zones = read_input(spark, sf001, "taxi_zones").withColumnRenamed("service_zone", "ServiceZone")
    assert got.count() == zones.count()
    assert got.exceptAll(zones.select(*got.columns)).count() == 0


def test_zone_lookup_refresh_rejects_overlong_text(spark):
    # Made-up zone rows: one borough name over the 200-character limit.
    run = Run(spark, "zone-overlong")
    good = spark.createDataFrame([(1, "A", "Z1", "Yellow")], "LocationID int, Borough string, Zone string, service_zone string")
    bad = spark.createDataFrame([(2, "B" * 201, "Z2", None)], good.schema)
    table = taxi.refresh_zone_lookup(spark, good, run)
    with pytest.raises(ValueError, match="Borough longer than 200"):
        taxi.refresh_zone_lookup(spark, bad, run)
    assert [tuple(r) for r in spark.table(table).collect()] == [(1, "A", "Z1", "Yellow")]


def test_daily_summary_counts_add_up(spark, odd):
    lines = read_input(spark, odd, "trip_records")
    zones = read_input(spark, odd, "taxi_zones")
    summary = taxi.daily_summary(lines, zones)
    joined = lines.join(zones, taxi.parse_int("PULocationID", signed=False) == zones.LocationID)
    assert summary.agg(F.sum("TotalTripCount")).first()[0] == joined.count()


def test_summary_merge_equals_full_summary(spark, sf001):
    run = Run(spark, "merge-test")
    lines = read_input(spark, sf001, "trip_records")
    zones = read_input(spark, sf001, "taxi_zones")
    month = F.regexp_extract("source_file", r"trips/2019/([0-9]{2})/", 1)
    earlier, new = lines.where(month != "06"), lines.where(month == "06")
    table = run.table("Summary")
    from sluice.schemas import DAILY_SUMMARY
    from sluice.sinks.warehouse import create_table, truncate_and_load

    create_table(spark, table, DAILY_SUMMARY, run.path("wh", "first"))
    truncate_and_load(spark, taxi.daily_summary(earlier, zones), table, DAILY_SUMMARY, run.staging("s"))
    for _ in range(2):
        taxi.merge_summary_dates(spark, table, lines, new, zones, run.path("wh"))
        assert_same_rows(spark_rows(spark.table(table)), spark_rows(taxi.daily_summary(lines, zones)))


def test_summary_merge_applies_a_changed_lookup_to_affected_dates_only(spark):
    run = Run(spark, "merge-lookup-test")

    def trips(*days):
        row = {name: None for name in taxi.RAW_TRIP_COLUMNS}
        rows = [row | {"tpep_pickup_datetime": f"{day} 10:00:00", "PULocationID": "1", "payment_type": "1"} for day in days]
        return spark.createDataFrame(rows, ", ".join(f"{name} string" for name in taxi.RAW_TRIP_COLUMNS))

    def zones(name):
        return spark.createDataFrame([(1, "B", name, "s")], "LocationID int, Borough string, Zone string, service_zone string")

    table = run.table("summary")
    rebuild_table(spark, taxi.daily_summary(trips("2019-01-01", "2019-01-02"), zones("old")), table, run.path("wh"))
    new = trips("2019-01-02", "2019-01-03")
    every = trips("2019-01-01", "2019-01-02").union(new)
    taxi.merge_summary_dates(spark, table, every, new, zones("new"), run.path("wh"))
    got = {(row.PickUpDate.day, row.PickUpZone, row.TotalTripCount) for row in spark.table(table).collect()}
    assert got == {(1, "old", 1), (2, "new", 2), (3, "new", 1)}


def test_resent_free_summary_counts_repeated_lines_once(spark, odd):
    lines, zones = read_input(spark, odd, "trip_records"), read_input(spark, odd, "taxi_zones")
    expected = spark_rows(taxi.daily_summary(lines, zones))
    twice = lines.union(lines.withColumn("line_no", F.col("line_no") + 1000000))
    once = taxi.resent_free_summary(twice, zones)
    assert_same_rows(spark_rows(once), spark_rows(taxi.daily_summary(taxi.deduplicated_lines(lines), zones)))
    assert once.count() == len(expected)


def test_partition_refresh_touches_only_new_months(spark, sf001):
    run = Run(spark, "refresh-test")
    lines = read_input(spark, sf001, "trip_records")
    zones = read_input(spark, sf001, "taxi_zones")
    month = F.regexp_extract("source_file", r"trips/2019/([0-9]{2})/", 1)
    new = lines.where(month == "06")
    # Start without any line of the touched months, so untouched partitions are easy to spot.
    start = lines.where(month == "01")
    location = run.path("curated")
    taxi.write_if_absent(spark, taxi.curate_trips(start, zones), run.table("C"), location, ["PickUpYearMonth"])
    before = {p: sorted(os.listdir(os.path.join(location, p))) for p in os.listdir(location) if p.startswith("PickUp")}
    months = taxi.refresh_curated_partitions(spark, lines, new, zones, run.table("C"))
    after = {p: sorted(os.listdir(os.path.join(location, p))) for p in os.listdir(location) if p.startswith("PickUp")}
    for part, files in before.items():
        if part.split("=")[1] not in months:
            assert after[part] == files
    assert "2019-06" in months
    # Untouched months keep the rows of the starting files; touched months hold the rows of
    # all lines; a rerun with the same files leaves the same rows.
    untouched = taxi.curate_trips(start, zones).where(~F.col("PickUpYearMonth").isin(months))
    touched = taxi.curate_trips(lines, zones).where(F.col("PickUpYearMonth").isin(months))
    expected = spark_rows(untouched.unionByName(touched).select(*taxi.CURATED_COLUMN_NAMES))
    assert_same_rows(spark_rows(spark.table(run.table("C")).select(*taxi.CURATED_COLUMN_NAMES)), expected)
    taxi.refresh_curated_partitions(spark, lines, new, zones, run.table("C"))
    assert_same_rows(spark_rows(spark.table(run.table("C")).select(*taxi.CURATED_COLUMN_NAMES)), expected)


def test_round_robin_export_sizes_and_round_trip(spark, odd):
    run = Run(spark, "export-test")
    lines = read_input(spark, odd, "trip_records")
    path = run.path("export")
    taxi.round_robin_export(lines, path, 7)
    sizes = sorted(r["file_rows"] for r in taxi.file_row_counts(spark, path).collect())
    n = lines.count()
    assert len(sizes) == 7
    assert sizes == sorted([n // 7 + 1] * (n % 7) + [n // 7] * (7 - n % 7))
    back = spark.read.parquet(path)
    assert back.exceptAll(lines).count() == 0 and lines.exceptAll(back).count() == 0


def test_quarantine_law(spark, odd):
    run = Run(spark, "quarantine-test")
    lines = read_input(spark, odd, "trip_records")
    rejected = taxi.quality_quarantine_job(lines, run.path("clean"), run.path("reject"), run.staging("c"))
    accepted = spark.read.parquet(run.path("clean"))
    assert rejected.count() + accepted.count() == lines.count()
    keys = rejected.select("source_file", "line_no").unionByName(accepted.select("source_file", "line_no"))
    assert keys.distinct().count() == lines.select("source_file", "line_no").distinct().count()


def test_quarantine_names_failing_fields(spark):
    # Made-up raw lines with known bad fields.
    cols = ["source_file", "line_no", *taxi.RAW_TRIP_COLUMNS, "airport_fee"]
    good = ["f", 1, "1", "2019-01-01 10:00:00", "2019-01-01 10:10:00", "1", "1.0", "1", "N", "1", "2", "1",
            "5.00", "0.5", "0.5", "1.00", "0.00", "0.30", "7.30", "2.50", None]
    bad = list(good)
    bad[1] = 2
    bad[cols.index("VendorID")] = "x"
    bad[cols.index("tpep_pickup_datetime")] = "2019-02-30 10:00:00"
    bad[cols.index("fare_amount")] = "1,234.50"
    bad[cols.index("congestion_surcharge")] = "123456789.00"
    df = spark.createDataFrame([tuple(good), tuple(bad)], ", ".join(f"`{c}` {'bigint' if c == 'line_no' else 'string'}" for c in cols))
    got = {r["line_no"]: r["failed_fields"] for r in taxi.field_failures(df).collect()}
    assert got[1] == []
    assert got[2] == ["VendorID", "tpep_pickup_datetime", "fare_amount", "congestion_surcharge"]


def test_duplicate_lines_law(spark, odd):
    lines = read_input(spark, odd, "trip_records")
    report = taxi.duplicate_lines(lines)
    removed = report.agg(F.sum("copies") - F.count(F.lit(1))).first()[0] or 0
    assert lines.count() - taxi.deduplicated_lines(lines).count() == removed


def test_duration_outliers_rules(spark):
    # Made-up lines: a reversed trip, a two-day trip, a 200 mph trip and a normal one.
    rows = [
        ("f", 1, "2019-01-01 10:00:00", "2019-01-01 09:00:00", "1.00"),
        ("f", 2, "2019-01-01 10:00:00", "2019-01-03 10:00:00", "5.00"),
        ("f", 3, "2019-01-01 10:00:00", "2019-01-01 10:03:00", "10.00"),
        ("f", 4, "2019-01-01 10:00:00", "2019-01-01 10:30:00", "5.00"),
        ("f", 5, "junk", "2019-01-01 10:30:00", "5.00"),
    ]
    df = spark.createDataFrame(rows, "source_file string, line_no bigint, tpep_pickup_datetime string, tpep_dropoff_datetime string, trip_distance string")
    got = {r["line_no"]: (r["duration_seconds"], r["reasons"]) for r in taxi.duration_outliers(df).collect()}
    assert got == {1: (-3600, ["not_after_pickup"]), 2: (172800, ["over_a_day"]), 3: (180, ["too_fast"])}


def test_file_schema_report_by_header(spark, sf001):
    report = {r["source_file"]: r for r in taxi.file_schema_report_query(spark, sf001).collect()}
    jan = [r for f, r in report.items() if "/01/" in f]
    jun = [r for f, r in report.items() if "/06/" in f]
    assert jan and all(r["missing_columns"] == ["congestion_surcharge"] for r in jan)
    assert jun and all(r["extra_columns"] == ["airport_fee"] for r in jun)


def test_distinct_dropoffs_are_exact_when_small(spark, sf001):
    lines = read_input(spark, sf001, "trip_records")
    got = {r["PULocationID"]: (r["lines"], r["distinct_dropoffs"]) for r in taxi.distinct_dropoffs(lines).collect()}
    typed = lines.select(taxi.parse_int("PULocationID").alias("pu"), taxi.parse_int("DOLocationID").alias("do"))
    exact = typed.groupBy("pu").agg(F.count(F.lit(1)).alias("n"), F.count_distinct("do").alias("d")).collect()
    for r in exact:
        lines_n, estimate = got[r["pu"]]
        assert lines_n == r["n"]
        assert abs(estimate - r["d"]) <= 0.05 * r["d"] and (r["d"] >= 20 or estimate == r["d"])


def test_fare_quantiles_within_rank_tolerance(spark, sf001):
    curated = taxi.curated_for_year(spark, sf001)
    got = {r[0]: r for r in taxi.fare_quantiles(curated).collect()}
    fares = {}
    for r in curated.select("PickUpLocationBorough", "FareAmount").where(F.col("FareAmount").isNotNull()).collect():
        fares.setdefault(r[0], []).append(float(r[1]))
    for borough, values in fares.items():
        values.sort()
        n = len(values)
        row = got[borough]
        assert row["fare_count"] == n
        for q, key in ((0.5, "p50_fare"), (0.9, "p90_fare")):
            ranks = [i + 1 for i, v in enumerate(values) if v == row[key]]
            assert any(abs(r - q * n) <= 0.01 * n + 1 for r in ranks)


def test_csv_drift_binds_by_header(spark, scratch):
    # Made-up CSV files: one with reordered columns and a quoted comma, one missing a column.
    a = os.path.join(scratch, "a.csv")
    b = os.path.join(scratch, "sub", "b.csv")
    os.makedirs(os.path.dirname(b))
    with open(a, "w") as f:
        f.write('fare_amount,VendorID,store_and_fwd_flag,extra_col\n"1,5",2,N,x\n')
    with open(b, "w") as f:
        f.write("VendorID,fare_amount\n1,3.5\n")
    df = taxi.read_csv_drift(spark, scratch, ["VendorID", "fare_amount", "store_and_fwd_flag"])
    rows = sorted((r["VendorID"], r["fare_amount"], r["store_and_fwd_flag"], r["extra_col"]) for r in df.collect())
    assert rows == [("1", "3.5", None, None), ("2", "1,5", "N", "x")]
    with pytest.raises(ValueError):
        taxi.read_csv_drift(spark, scratch, ["VendorID", "fare_amount", "store_and_fwd_flag"], validate=True)


def test_typed_read_of_csv_files(spark, scratch):
    # Made-up trip files: one with a junk date and padded integers, one with reordered columns.
    with open(os.path.join(scratch, "jan.csv"), "w") as f:
        f.write("VendorID,tpep_pickup_datetime,passenger_count,total_amount\n 2,2019-01-05 10:11:12,1,12.50\n1,junk,x,1e2\n")
    with open(os.path.join(scratch, "feb.csv"), "w") as f:
        f.write("total_amount,VendorID,tpep_pickup_datetime\n7.25,2,2019-02-01T08:00:00\n")
    rows = sorted(
        (r["VendorID"], r["tpep_pickup_datetime"], r["passenger_count"], r["total_amount"])
        for r in taxi.read_trip_files_typed(spark, scratch).collect()
    )
    import datetime as dt

    assert rows == [
        (1, None, None, None),
        (2, dt.datetime(2019, 1, 5, 10, 11, 12), 1, 12.5),
        (2, dt.datetime(2019, 2, 1, 8, 0), None, 7.25),
    ]


def test_repeated_trips_are_grouped_in_even_tasks(spark, sf001):
    groups = taxi.trip_groups(spark.read.parquet(f"{sf001}/trip_records.parquet"))
    assert "Rebalance" in groups._jdf.queryExecution().optimizedPlan().toString()


def test_negative_money_is_zero_and_unreadable_money_null(spark):
    texts = {"-3.5": 0, " -0.001 ": 0, "-0": 0, "- 1": None, "-": None, "-" + "9" * 40: None, "2.345": 2.35, "+7": 7, "1e3": None, "1234567.00": None}
    rows = spark.createDataFrame([(text,) for text in texts], "text string").select("text", to_money("text").cast("double").alias("money"))
    assert {row.text: row.money for row in rows.collect()} == texts
