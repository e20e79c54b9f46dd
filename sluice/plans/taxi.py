"""Taxi trip pipelines: raw lines to daily summaries and a curated table.

Inputs are the landed trip lines (``trip_records``: one row per data line of
a monthly CSV file, every field still text, bound by header name) and the
zone lookup (``taxi_zones``).  The jobs:

* ``daily_summary_job``  -- lands the lines, refreshes the warehouse zone
  lookup, summarises trips per pickup date, payment label, borough and zone,
  and reloads the summary table in full (truncate and load);
* ``staged_summary_job`` -- the same measures from a typed staging table,
  grouped by the integer payment code, rebuilding the summary table;
* ``curate_job``         -- validated, enriched 23-column trips written as
  Snappy Parquet partitioned by pickup year-month, created only if absent;
* report queries over the raw lines, the summary and the curated trips.

Every transform is declarative: parsing is done by JVM expressions, the zone
lookup is a size-checked broadcast, and aggregations run partial then final,
so a pickup zone holding a tenth of all lines costs no more than any other.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sluice.functions import (
    parse_date_prefix,
    parse_datetime,
    parse_decimal,
    parse_double,
    parse_int,
    payment_label,
    payment_label_from_text,
    to_money,
)
from sluice.functions.parse import DATETIME_TEXT_SPACE_ONLY, SIGNED_INT_TEXT
from sluice.operators import bounded_broadcast, lookup, rank_top_k_within, trailing_sum
from sluice.schemas import (
    CURATED_COLUMN_NAMES,
    CURATED_TRIPS,
    DAILY_SUMMARY,
    MONEY_COLUMNS,
    RAW_TRIP_COLUMNS,
    TRIP_FIELDS,
    TYPED_TRIPS,
    ZONE_LOOKUP,
)
from sluice.sinks.warehouse import (
    create_table,
    rebuild_table,
    replace_partitions,
    stage,
    truncate_and_load,
    write_if_absent,
)
from sluice.sinks.balanced import file_row_counts, write_balanced
from sluice.sources.csv import read_csv_drift
from sluice.sources.tables import read_input
from sluice.sources.views import register_views
from sluice.workspace import Run

SUMMARY_KEYS = ["PickUpDate", "PickUpBorough", "PickUpZone", "PaymentType"]


# --------------------------------------------------------------------------
# Daily summary (grouped by payment label) and its job
# --------------------------------------------------------------------------


def _summary_measures(count_col: str = "*") -> list[Column]:
    return [
        F.count(F.lit(1)).cast("int").alias("TotalTripCount"),
        F.sum("passenger_count").cast("int").alias("TotalPassengerCount"),
        F.sum("trip_distance").cast("decimal(38,2)").alias("TotalDistanceTravelled"),
        F.sum("tip_amount").cast("decimal(38,2)").alias("TotalTipAmount"),
        F.sum("fare_amount").cast("decimal(38,2)").alias("TotalFareAmount"),
        F.sum("total_amount").cast("decimal(38,2)").alias("TotalTripAmount"),
    ]


def summary_fields(lines: DataFrame, *keep: str) -> DataFrame:
    """What the daily summary uses of raw trip lines, typed, and the columns to ``keep``.

    PickUpDate is the date in the first ten characters of the pickup text;
    PaymentType decodes the payment code compared as text, so ' 2' or '01'
    give NULL; the location and passenger count are digits-only integers and
    the amounts ``decimal(10,2)``.
    """
    return lines.select(
        *keep,
        parse_date_prefix("tpep_pickup_datetime").alias("PickUpDate"),
        payment_label_from_text("payment_type").alias("PaymentType"),
        parse_int("PULocationID", signed=False).alias("PULocationID"),
        parse_int("passenger_count", signed=False).alias("passenger_count"),
        parse_decimal("trip_distance").alias("trip_distance"),
        parse_decimal("tip_amount").alias("tip_amount"),
        parse_decimal("fare_amount").alias("fare_amount"),
        parse_decimal("total_amount").alias("total_amount"),
    )


def pickup_zones(zones: DataFrame) -> DataFrame:
    return zones.select(
        F.col("LocationID").alias("PULocationID"),
        F.col("Borough").alias("PickUpBorough"),
        F.col("Zone").alias("PickUpZone"),
    )


def daily_summary(lines: DataFrame, zones: DataFrame) -> DataFrame:
    """The ten-column daily summary from raw trip lines.

    Each line joins every zone row with its location id; unmatched lines drop.
    Nothing is filtered or deduplicated.
    """
    joined = lookup(summary_fields(lines), pickup_zones(zones), "PULocationID")
    return joined.groupBy(*SUMMARY_KEYS).agg(*_summary_measures()).select(
        *[c.name for c in DAILY_SUMMARY]
    )


def read_trip_source(spark: SparkSession, location: str, fmt: str = "parquet") -> DataFrame:
    """Raw trip lines from a landed table (``parquet``) or a CSV folder (``csv``)."""
    if fmt == "csv":
        return read_csv_drift(spark, location, RAW_TRIP_COLUMNS)
    return spark.read.parquet(location)


def refresh_zone_lookup(spark: SparkSession, zones: DataFrame, run: Run) -> str:
    """Truncate and load the warehouse zone lookup, keeping its definition.

    ``service_zone`` is loaded into ``ServiceZone`` by name.  Text over the
    declared 200 characters fails the load before the table is touched.
    """
    table = run.table("TaxiZoneLookup")
    create_table(spark, table, ZONE_LOOKUP, run.path("warehouse", "taxi_zone_lookup"))
    truncate_and_load(
        spark,
        zones,
        table,
        ZONE_LOOKUP,
        run.staging("taxi_zone_lookup"),
        mapping={"ServiceZone": "service_zone"},
    )
    return table


def daily_summary_job(
    spark: SparkSession,
    source: str,
    lookup_source: str,
    run: Run,
    source_format: str = "parquet",
    target: str | None = None,
) -> str:
    """Land, refresh the lookup, summarise and reload; returns the target table.

    ``source`` holds the raw trip lines (a landed table, or a folder of CSV
    files read by header), ``lookup_source`` the operational zone table,
    ``target`` the summary table (default: one in the run's namespace), and
    ``run`` owns the lake folders and the warehouse namespace.
    """
    landed_path = run.path("lake", "raw", "trips")
    landed = stage(read_trip_source(spark, source, source_format), landed_path)
    lookup_table = refresh_zone_lookup(spark, spark.read.parquet(lookup_source), run)
    summary = daily_summary(landed, spark.table(lookup_table))
    target = target or run.table("TaxiDailySummary")
    create_table(spark, target, DAILY_SUMMARY, run.path("warehouse", "taxi_daily_summary"))
    truncate_and_load(spark, summary, target, DAILY_SUMMARY, run.staging("taxi_daily_summary"))
    return target


def daily_summary_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flagship: run the daily summary job over the landed tables; return the table."""
    run = Run(spark, "taxi_daily_summary")
    target = daily_summary_job(
        spark,
        f"{tables_dir}/trip_records.parquet",
        f"{tables_dir}/taxi_zones.parquet",
        run,
    )
    return spark.table(target)


def zone_lookup_refresh_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refresh the warehouse zone lookup twice (a rerun never doubles rows); return it."""
    run = Run(spark, "zone_lookup_refresh")
    zones = read_input(spark, tables_dir, "taxi_zones")
    refresh_zone_lookup(spark, zones, run)
    table = refresh_zone_lookup(spark, zones, run)
    return spark.table(table)


# --------------------------------------------------------------------------
# Typed staging and the summary grouped by payment code
# --------------------------------------------------------------------------


def staging_trips(lines: DataFrame) -> DataFrame:
    """Typed staging rows: pickup date-time, integers after trimming ('01' is 1),
    amounts as ``decimal(10,2)``."""
    return lines.select(
        parse_datetime("tpep_pickup_datetime").alias("tpep_pickup_datetime"),
        parse_int("PULocationID").alias("PULocationID"),
        parse_int("passenger_count").alias("passenger_count"),
        parse_int("payment_type").alias("payment_type"),
        parse_decimal("trip_distance").alias("trip_distance"),
        parse_decimal("tip_amount").alias("tip_amount"),
        parse_decimal("fare_amount").alias("fare_amount"),
        parse_decimal("total_amount").alias("total_amount"),
    )


def staged_summary(staged: DataFrame, zones: DataFrame) -> DataFrame:
    """Summary grouped by pickup date, borough, zone and the integer payment code.

    Unmapped codes keep a row each, all labelled NULL, so several rows may
    share the four output keys.
    """
    zone = zones.select(
        F.col("LocationID").alias("PULocationID"),
        F.col("Borough").alias("PickUpBorough"),
        F.col("Zone").alias("PickUpZone"),
    )
    joined = lookup(staged, zone, "PULocationID").withColumn(
        "PickUpDate", F.to_date("tpep_pickup_datetime")
    )
    grouped = joined.groupBy("PickUpDate", "PickUpBorough", "PickUpZone", "payment_type").agg(
        *_summary_measures()
    )
    return grouped.withColumn("PaymentType", payment_label("payment_type")).select(
        *[c.name for c in DAILY_SUMMARY]
    )


def staged_summary_job(spark: SparkSession, source: str, lookup_source: str, run: Run) -> str:
    """Load lines into a typed staging table, then drop and recreate the summary table."""
    staging_table = run.table("typed_trip_staging")
    typed = staging_trips(read_trip_source(spark, source))
    rebuild_table(spark, typed, staging_table, run.path("staging", "nyc_taxi_data"))
    summary = staged_summary(spark.table(staging_table), spark.read.parquet(lookup_source))
    target = run.table("TaxiDailySummaryByCode")
    rebuild_table(spark, summary, target, run.path("warehouse", "taxi_daily_summary_by_code"))
    return target


def staged_summary_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = Run(spark, "taxi_staged_summary")
    target = staged_summary_job(
        spark, f"{tables_dir}/trip_records.parquet", f"{tables_dir}/taxi_zones.parquet", run
    )
    return spark.table(target)


# --------------------------------------------------------------------------
# Typed read of the raw files
# --------------------------------------------------------------------------


def typed_trips(lines: DataFrame, *keep: str) -> DataFrame:
    """The columns to ``keep`` and the 17 declared fields, typed; anything unparseable is NULL, no line drops.

    Date-times keep their time of day.
    """
    out = [F.col(name) for name in keep]
    for c in TYPED_TRIPS:
        if c.dtype == "int":
            out.append(parse_int(c.name).alias(c.name))
        elif c.dtype == "double":
            out.append(parse_double(c.name).alias(c.name))
        elif c.dtype == "timestamp_ntz":
            out.append(parse_datetime(c.name).alias(c.name))
        else:
            out.append(F.col(c.name))
    return lines.select(*out)


def read_trip_files_typed(spark: SparkSession, path: str) -> DataFrame:
    """A folder of raw trip CSV files read with the declared 17-field schema.

    Each file's values are bound by its own header (columns may be missing,
    extra or reordered), then typed with the same rules as ``typed_trips``;
    no line is dropped.
    """
    return typed_trips(read_csv_drift(spark, path, RAW_TRIP_COLUMNS))


def typed_read_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return typed_trips(read_input(spark, tables_dir, "trip_records"))


def row_count_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of data lines in all files; nothing is filtered."""
    return typed_trips(read_input(spark, tables_dir, "trip_records")).agg(
        F.count(F.lit(1)).alias("row_count")
    )


def large_parties(typed: DataFrame, min_passengers: int = 6, min_total: float = 50.0) -> DataFrame:
    return typed.where(
        (F.col("passenger_count") > min_passengers) & (F.col("total_amount") > min_total)
    ).select("tpep_pickup_datetime", "passenger_count", "total_amount")


def large_parties_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return large_parties(typed_trips(read_input(spark, tables_dir, "trip_records")))


def day_large_parties(
    typed: DataFrame, day: dt.date = dt.date(2019, 4, 7), min_passengers: int = 5
) -> DataFrame:
    """Trips picked up on ``day`` with more than ``min_passengers`` passengers."""
    pickup_date = F.to_date("tpep_pickup_datetime")
    return typed.where(
        (pickup_date == F.lit(day)) & (F.col("passenger_count") > min_passengers)
    ).select(
        pickup_date.alias("pickup_date"),
        "tpep_dropoff_datetime",
        "passenger_count",
        "total_amount",
    )


def day_large_parties_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return day_large_parties(typed_trips(read_input(spark, tables_dir, "trip_records")))


def payment_code_counts(lines: DataFrame) -> DataFrame:
    """Lines per integer payment code with its label, largest count first."""
    return (
        lines.select(parse_int("payment_type").alias("payment_type"))
        .groupBy("payment_type")
        .agg(F.count(F.lit(1)).alias("TotalRideCount"))
        .select("payment_type", payment_label("payment_type").alias("PaymentType"), "TotalRideCount")
        .orderBy(F.col("TotalRideCount").desc(), F.col("payment_type").asc_nulls_last())
    )


def payment_code_counts_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return payment_code_counts(read_input(spark, tables_dir, "trip_records"))


# --------------------------------------------------------------------------
# Curated trips
# --------------------------------------------------------------------------


def curate_trips(lines: DataFrame, zones: DataFrame, year: int = 2019) -> DataFrame:
    """Validated, enriched and standardised trips (23 columns).

    Keeps lines with more than zero passengers picked up in ``year`` (NULL
    fails both); joins the zones for pickup and drop-off, both required;
    clamps negative amounts to 0.00 and stores them as ``decimal(8,2)``.
    """
    pickup = parse_datetime("tpep_pickup_datetime")
    dropoff = parse_datetime("tpep_dropoff_datetime")
    typed = lines.select(
        parse_int("VendorID").alias("VendorID"),
        pickup.alias("PickUpDateTime"),
        dropoff.alias("DropOffDateTime"),
        parse_int("passenger_count").alias("PassengerCount"),
        parse_double("trip_distance").alias("TripDistance"),
        parse_int("PULocationID").alias("PickUpLocationID"),
        parse_int("DOLocationID").alias("DropOffLocationID"),
        parse_int("payment_type").alias("PaymentTypeID"),
        to_money("fare_amount").alias("FareAmount"),
        to_money("extra").alias("ExtraAmount"),
        to_money("mta_tax").alias("MTATaxAmount"),
        to_money("tip_amount").alias("TipAmount"),
        to_money("tolls_amount").alias("TollsAmount"),
        to_money("improvement_surcharge").alias("ImprovementSurchargeAmount"),
        to_money("total_amount").alias("TotalRideAmount"),
    ).where((F.col("PassengerCount") > 0) & (F.year("PickUpDateTime") == year))
    zone = bounded_broadcast(zones.select("LocationID", "Zone", "Borough"))
    pu = zone.select(
        F.col("LocationID").alias("PickUpLocationID"),
        F.col("Zone").alias("PickUpLocationZone"),
        F.col("Borough").alias("PickUpLocationBorough"),
    )
    do = zone.select(
        F.col("LocationID").alias("DropOffLocationID"),
        F.col("Zone").alias("DropOffLocationZone"),
        F.col("Borough").alias("DropOffLocationBorough"),
    )
    joined = typed.join(pu, "PickUpLocationID").join(do, "DropOffLocationID")
    return joined.select(
        "VendorID",
        F.to_date("PickUpDateTime").alias("PickUpDate"),
        F.date_format("PickUpDateTime", "yyyy-MM").alias("PickUpYearMonth"),
        "PickUpDateTime",
        F.to_date("DropOffDateTime").alias("DropOffDate"),
        "DropOffDateTime",
        "PassengerCount",
        "TripDistance",
        "PickUpLocationID",
        "PickUpLocationZone",
        "PickUpLocationBorough",
        "DropOffLocationID",
        "DropOffLocationZone",
        "DropOffLocationBorough",
        "PaymentTypeID",
        payment_label("PaymentTypeID").alias("PaymentTypeDescription"),
        "FareAmount",
        "ExtraAmount",
        "MTATaxAmount",
        "TipAmount",
        "TollsAmount",
        "ImprovementSurchargeAmount",
        "TotalRideAmount",
    )


CURATED_SCHEMA = ", ".join(f"`{c.name}` {c.dtype}" for c in CURATED_TRIPS)


def read_curated(spark: SparkSession, location: str) -> DataFrame:
    """The curated table's folder with its declared types and column order."""
    return spark.read.schema(CURATED_SCHEMA).parquet(location).select(*CURATED_COLUMN_NAMES)


def curate_job(
    spark: SparkSession,
    source: str,
    lookup_table: str,
    run: Run,
    year: int = 2019,
    table_name: str | None = None,
) -> tuple[str, str]:
    """Write the curated trips table unless it (or its folder) already exists.

    The zone lookup is read from the warehouse table by query.  Returns the
    table name and its location.
    """
    zones = spark.sql(f"SELECT LocationID, Zone, Borough FROM {lookup_table}")
    curated = curate_trips(read_trip_source(spark, source), zones, year)
    name = table_name or run.table("curated_trips")
    location = run.path("lake", "curated", "nyc_taxi")
    write_if_absent(spark, curated, name, location, ["PickUpYearMonth"])
    return name, location


def curate_trips_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the curation job and read its table by name."""
    run = Run(spark, "taxi_curate_trips")
    lookup_table = refresh_zone_lookup(spark, read_input(spark, tables_dir, "taxi_zones"), run)
    name, _ = curate_job(spark, f"{tables_dir}/trip_records.parquet", lookup_table, run)
    return spark.table(name).select(*CURATED_COLUMN_NAMES)


def refresh_curated_partitions(
    spark: SparkSession, all_lines: DataFrame, new_lines: DataFrame, zones: DataFrame, table: str, year: int = 2019
) -> list[str]:
    """Rewrite only the year-month partitions that newly landed lines touch.

    Each touched partition is recomputed from all lines, so late lines that
    belong to earlier months land in their month; partitions the new lines
    do not touch keep their files.  New months are readable through ``table``
    afterwards.  Returns the rewritten months.
    """
    touched = curate_trips(new_lines, zones, year).select("PickUpYearMonth").distinct()
    months = [r[0] for r in touched.collect()]
    if not months:
        return []
    # A curated row's year-month is the first seven characters of its pickup
    # text, so lines of other months are dropped before the full parse.
    candidates = all_lines.where(F.substring("tpep_pickup_datetime", 1, 7).isin(months))
    rows = curate_trips(candidates, zones, year).where(F.col("PickUpYearMonth").isin(months))
    replace_partitions(spark, rows, table, ["PickUpYearMonth"])
    return months


def load_audit(lines: DataFrame, zones: DataFrame, curated: DataFrame, year: int = 2019) -> DataFrame:
    """What became of every landed line, per pickup month: rejected by which rule, or curated.

    The first rule that applies decides, in the order of the columns.
    ``table_rows`` counts the month's rows in the ``curated`` table itself: more
    than ``curated_lines`` only if a zone is listed twice.
    """
    known = bounded_broadcast(zones.select("LocationID").distinct())
    typed = lines.select(
        parse_datetime("tpep_pickup_datetime").alias("pickup"),
        parse_int("passenger_count").alias("passengers"),
        parse_int("PULocationID").alias("PULocationID"),
        parse_int("DOLocationID").alias("DOLocationID"),
    )
    for role in ("PULocationID", "DOLocationID"):
        typed = typed.join(known.select(F.col("LocationID").alias(f"known_{role}")), F.col(role) == F.col(f"known_{role}"), "left")
    outcome = (
        F.when(F.coalesce(F.col("passengers") <= 0, F.lit(True)), "bad_passengers")
        .when(F.coalesce(F.year("pickup") != year, F.lit(True)), "bad_year")
        .when(F.col("known_PULocationID").isNull() | F.col("known_DOLocationID").isNull(), "bad_zone")
        .otherwise("curated_lines")
    )
    outcomes = ["bad_passengers", "bad_year", "bad_zone", "curated_lines"]
    months = typed.select(F.date_format("pickup", "yyyy-MM").alias("pickup_month"), outcome.alias("outcome")).groupBy("pickup_month").agg(
        F.count("*").alias("landed_lines"), *[F.count_if(F.col("outcome") == name).alias(name) for name in outcomes]
    )
    stored = curated.groupBy(F.col("PickUpYearMonth").alias("pickup_month")).agg(F.count("*").alias("table_rows"))
    return months.join(stored, "pickup_month", "left").fillna(0, ["table_rows"])


# How trips move between kinds of zone.
SERVICE_ZONE_FLOWS = """
SELECT pickup.service_zone AS pickup_service_zone, dropoff.service_zone AS dropoff_service_zone,
       count(*) AS trips, avg(trips.trip_distance) AS avg_distance
FROM trips
JOIN zones AS pickup ON trips.PULocationID = pickup.LocationID
JOIN zones AS dropoff ON trips.DOLocationID = dropoff.LocationID
GROUP BY ALL
"""


def lake_sql_query(spark: SparkSession, tables_dir: str, statement: str = SERVICE_ZONE_FLOWS) -> DataFrame:
    """The result of any SQL query over the typed trip lines, ``trips``, and the zone lookup, ``zones``."""
    register_views({"trips": typed_trips(read_input(spark, tables_dir, "trip_records")), "zones": read_input(spark, tables_dir, "taxi_zones")})
    return spark.sql(statement)


def curated_for_year(spark: SparkSession, tables_dir: str, year: int = 2019) -> DataFrame:
    """The curated rows of ``year`` straight from the landed tables."""
    return curate_trips(
        read_input(spark, tables_dir, "trip_records"),
        read_input(spark, tables_dir, "taxi_zones"),
        year,
    )


def preview(df: DataFrame, n: int = 100) -> DataFrame:
    """At most ``n`` rows of ``df``, in no particular order."""
    return df.limit(n)


def preview_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First 100 rows of the curated table, written by the curation job and read back."""
    run = Run(spark, "trip_preview")
    lookup_table = refresh_zone_lookup(spark, read_input(spark, tables_dir, "taxi_zones"), run)
    _, location = curate_job(spark, f"{tables_dir}/trip_records.parquet", lookup_table, run)
    return preview(read_curated(spark, location), 100)


# --------------------------------------------------------------------------
# Reports over the curated trips
# --------------------------------------------------------------------------


def vendor_daily_stats(curated: DataFrame) -> DataFrame:
    minutes = F.timestamp_diff("SECOND", F.col("PickUpDateTime"), F.col("DropOffDateTime")) / 60.0
    return curated.groupBy("PickUpDate", "VendorID").agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum("PassengerCount").cast("bigint").alias("passengers"),
        F.sum("TripDistance").alias("distance"),
        F.sum("TotalRideAmount").cast("decimal(38,2)").alias("revenue"),
        F.avg(minutes).alias("avg_trip_minutes"),
    )


def vendor_daily_stats_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return vendor_daily_stats(curated_for_year(spark, tables_dir))


def top_zones_monthly(curated: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` pickup zones by revenue per month, ties kept."""
    groups = curated.groupBy("PickUpYearMonth", "PickUpLocationID", "PickUpLocationZone").agg(
        F.sum("TotalRideAmount").cast("decimal(38,2)").alias("revenue"),
        F.count(F.lit(1)).alias("trips"),
    )
    ranked = rank_top_k_within(groups, ["PickUpYearMonth"], "revenue", k)
    return ranked.select(
        "PickUpYearMonth", "rank", "PickUpLocationID", "PickUpLocationZone", "revenue", "trips"
    )


def top_zones_monthly_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_zones_monthly(curated_for_year(spark, tables_dir))


def tip_rate_by_borough(curated: DataFrame) -> DataFrame:
    """Tip over fare of credit-card trips per month and pickup borough."""
    agg = (
        curated.where(F.col("PaymentTypeID") == 1)
        .groupBy("PickUpYearMonth", "PickUpLocationBorough")
        .agg(
            F.count(F.lit(1)).alias("trips"),
            F.sum("TipAmount").alias("_tips"),
            F.sum("FareAmount").alias("_fares"),
        )
    )
    rate = F.when(F.col("_fares") != 0, F.col("_tips").cast("double") / F.col("_fares").cast("double"))
    return agg.select("PickUpYearMonth", "PickUpLocationBorough", "trips", rate.alias("tip_rate"))


def tip_rate_by_borough_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tip_rate_by_borough(curated_for_year(spark, tables_dir))


def borough_rolling_revenue(curated: DataFrame, days: int = 7) -> DataFrame:
    """Daily revenue per pickup borough and its trailing ``days``-day total."""
    daily = curated.groupBy("PickUpLocationBorough", "PickUpDate").agg(
        F.coalesce(F.sum("TotalRideAmount"), F.lit(0)).cast("decimal(38,2)").alias("daily_revenue")
    )
    out = trailing_sum(
        daily,
        ["PickUpLocationBorough"],
        F.datediff("PickUpDate", F.lit("1970-01-01")),
        "daily_revenue",
        days,
        "rolling_7d_revenue",
    )
    return out.select(
        "PickUpLocationBorough",
        "PickUpDate",
        "daily_revenue",
        F.col("rolling_7d_revenue").cast("decimal(38,2)").alias("rolling_7d_revenue"),
    )


def borough_rolling_revenue_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return borough_rolling_revenue(curated_for_year(spark, tables_dir))


# Output column of each payment label in the monthly payment mix.
PAYMENT_MIX_COLUMNS = {
    "Credit card": "credit_card",
    "Cash": "cash",
    "No charge": "no_charge",
    "Dispute": "dispute",
    "Unknown": "unknown",
    "Voided trip": "voided_trip",
}


def payment_mix_monthly(curated: DataFrame) -> DataFrame:
    """One column per payment label (a pivot with fixed values), plus other and total."""
    desc = F.col("PaymentTypeDescription")
    counts = [
        F.count(F.when(desc == label, 1)).alias(name) for label, name in PAYMENT_MIX_COLUMNS.items()
    ]
    return curated.groupBy("PickUpYearMonth").agg(
        *counts,
        F.count(F.when(desc.isNull(), 1)).alias("other"),
        F.count(F.lit(1)).alias("total"),
    )


def payment_mix_monthly_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return payment_mix_monthly(curated_for_year(spark, tables_dir))


# Relative accuracy passed to percentile_approx: a rank error of at most
# 1/10000 of the group size, well inside one percent.
PERCENTILE_ACCURACY = 10000


def fare_quantiles(curated: DataFrame) -> DataFrame:
    """Approximate median and 90th percentile fare per pickup borough."""
    fare = F.col("FareAmount").cast("double")
    return curated.groupBy("PickUpLocationBorough").agg(
        F.count("FareAmount").alias("fare_count"),
        F.percentile_approx(fare, 0.5, PERCENTILE_ACCURACY).alias("p50_fare"),
        F.percentile_approx(fare, 0.9, PERCENTILE_ACCURACY).alias("p90_fare"),
    )


def fare_quantiles_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fare_quantiles(curated_for_year(spark, tables_dir))


def hourly_zone_demand(curated: DataFrame) -> DataFrame:
    return curated.groupBy(
        "PickUpLocationID", "PickUpLocationZone", F.hour("PickUpDateTime").alias("pickup_hour")
    ).agg(
        F.count(F.lit(1)).alias("trips"),
        F.avg(F.col("FareAmount").cast("double")).alias("avg_fare"),
    )


def hourly_zone_demand_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hourly_zone_demand(curated_for_year(spark, tables_dir))


def zone_pair_flows(curated: DataFrame) -> DataFrame:
    """Monthly trips and revenue between pickup and drop-off boroughs."""
    flows = curated.groupBy("PickUpYearMonth", "PickUpLocationBorough", "DropOffLocationBorough").agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum("TotalRideAmount").cast("decimal(38,2)").alias("total_amount"),
    )
    month_total = F.sum("trips").over(Window.partitionBy("PickUpYearMonth"))
    return flows.withColumn("share_of_month", F.col("trips") / month_total)


def zone_pair_flows_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return zone_pair_flows(curated_for_year(spark, tables_dir))


# --------------------------------------------------------------------------
# Reports over the raw lines
# --------------------------------------------------------------------------


def summary_report_slice(
    summary: DataFrame,
    start: dt.date = dt.date(2019, 1, 1),
    end: dt.date = dt.date(2019, 6, 30),
    boroughs: list[str | None] | None = None,
) -> DataFrame:
    """Re-aggregate stored summary rows under a date slicer and a borough filter."""
    rows = summary.where(F.col("PickUpDate").between(F.lit(start), F.lit(end)))
    if boroughs is not None:
        cond = F.col("PickUpBorough").isin([b for b in boroughs if b is not None])
        if None in boroughs:
            cond = cond | F.col("PickUpBorough").isNull()
        rows = rows.where(cond)
    return rows.groupBy("PickUpBorough", "PaymentType").agg(
        F.sum("TotalTripCount").cast("bigint").alias("TotalTripCount"),
        F.sum("TotalTripAmount").cast("decimal(38,2)").alias("TotalTripAmount"),
    )


def summary_report_slice_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    summary = daily_summary(
        read_input(spark, tables_dir, "trip_records"), read_input(spark, tables_dir, "taxi_zones")
    )
    return summary_report_slice(summary)


def in_even_tasks(lines: DataFrame, *keys: str) -> DataFrame:
    """The same lines in tasks of Spark's advisory size, those with equal ``keys`` together as far as that allows.

    Trip files compress to a twentieth, so one part of a file can hold millions
    of lines.  A step that sorts its task's lines would need gigabytes for them.
    """
    # Up to 200 parts are written without holding lines in memory; larger ones are split when they are read.
    return lines.hint("rebalance", 200, *keys)


def trip_groups(lines: DataFrame) -> DataFrame:
    """One row per distinct trip: its line count and its first line, whole.

    Grouping by the 17 trip fields compares NULL equal to NULL.  Both
    aggregates combine map-side, so a trip repeated on a third of all lines
    is still reduced before the shuffle.
    """
    lines = in_even_tasks(lines, "source_file", "line_no")
    others = [c for c in lines.columns if c not in TRIP_FIELDS and c not in ("source_file", "line_no")]
    return lines.groupBy(*TRIP_FIELDS).agg(
        F.count(F.lit(1)).alias("copies"),
        F.min(F.struct("source_file", "line_no", *others)).alias("first"),
    )


def duplicate_report(groups: DataFrame) -> DataFrame:
    """Trips found on more than one line, with the first line (file, then line) kept."""
    return groups.where(F.col("copies") > 1).select(
        F.col("first.source_file").alias("kept_file"),
        F.col("first.line_no").alias("kept_line"),
        "copies",
    )


def first_lines(groups: DataFrame, columns: list[str]) -> DataFrame:
    """One line per trip, the first of its lines, with the columns of the raw lines."""
    return groups.select(*[F.col(c) if c in TRIP_FIELDS else F.col(f"first.{c}").alias(c) for c in columns])


def duplicate_lines(lines: DataFrame) -> DataFrame:
    """Trips found on more than one line, with the first line (file, then line) kept."""
    return duplicate_report(trip_groups(lines))


def resent_free_summary(lines: DataFrame, zones: DataFrame) -> DataFrame:
    """The daily summary with every trip counted once, however many lines repeat it."""
    return daily_summary(lines.select(*TRIP_FIELDS).distinct(), zones)


def resent_free_summary_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return resent_free_summary(read_input(spark, tables_dir, "trip_records"), read_input(spark, tables_dir, "taxi_zones"))


def deduplicated_lines(lines: DataFrame) -> DataFrame:
    """One line per trip: the first of its lines by file then line number."""
    return first_lines(trip_groups(lines), lines.columns)


def duplicate_lines_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report repeated trips and write the deduplicated lines for loading.

    The grouping runs once: it is staged, and both the deduplicated lines and
    the report are read from the stage.
    """
    run = Run(spark, "trip_duplicate_lines")
    lines = read_input(spark, tables_dir, "trip_records")
    groups = stage(trip_groups(lines), run.staging("trip_groups"))
    first_lines(groups, lines.columns).write.mode("errorifexists").parquet(run.path("lake", "deduplicated_trips"))
    return duplicate_report(groups)


def late_arrivals(lines: DataFrame) -> DataFrame:
    """Lines whose pickup month differs from their file's month, with their share."""
    file_month = F.regexp_extract("source_file", r"trips/2019/([0-9]{2})/", 1)
    pickup_month = F.when(
        parse_date_prefix("tpep_pickup_datetime").isNotNull(),
        F.substring("tpep_pickup_datetime", 1, 7),
    )
    counts = (
        lines.select(
            F.when(file_month != "", file_month).alias("file_month"),
            pickup_month.alias("pickup_month"),
        )
        .groupBy("file_month", "pickup_month")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    month_lines = F.sum("n").over(Window.partitionBy("file_month"))
    late = F.col("pickup_month").isNull() | (
        F.col("pickup_month") != F.concat(F.lit("2019-"), F.col("file_month"))
    )
    return (
        counts.withColumn("share", F.col("n") / month_lines)
        .where(late)
        .select("file_month", "pickup_month", F.col("n").alias("late_lines"), "share")
    )


def late_arrivals_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return late_arrivals(read_input(spark, tables_dir, "trip_records"))


def duration_outliers(lines: DataFrame, max_mph: int = 100) -> DataFrame:
    """Lines with impossible timing or speed, with every reason that applies."""
    pickup = parse_datetime("tpep_pickup_datetime", allow_t=False)
    dropoff = parse_datetime("tpep_dropoff_datetime", allow_t=False)
    seconds = F.timestamp_diff("SECOND", pickup, dropoff)
    distance = parse_decimal("trip_distance", 24, 6)
    reasons = F.filter(
        F.array(
            F.when(F.col("duration_seconds") <= 0, F.lit("not_after_pickup")),
            F.when(F.col("duration_seconds") > 86400, F.lit("over_a_day")),
            F.when(
                (F.col("duration_seconds") > 0)
                & (F.col("_distance") * 3600 > F.col("duration_seconds") * max_mph),
                F.lit("too_fast"),
            ),
        ),
        lambda r: r.isNotNull(),
    )
    return (
        lines.select("source_file", "line_no", seconds.alias("duration_seconds"), distance.alias("_distance"))
        .withColumn("reasons", reasons)
        .where(F.size("reasons") > 0)
        .select("source_file", "line_no", "duration_seconds", "reasons")
    )


def duration_outliers_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return duration_outliers(read_input(spark, tables_dir, "trip_records"))


# Precision of the HLL sketches behind approximate distinct counts:
# 2^14 buckets, about 0.8% relative standard error; small counts are exact.
HLL_LG_K = 14


def distinct_dropoffs(lines: DataFrame) -> DataFrame:
    """Lines per pickup zone and an estimate of the distinct drop-off zones reached."""
    return (
        lines.select(
            parse_int("PULocationID").alias("PULocationID"),
            parse_int("DOLocationID").alias("DOLocationID"),
        )
        .groupBy("PULocationID")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.hll_sketch_estimate(F.hll_sketch_agg("DOLocationID", HLL_LG_K)).alias("distinct_dropoffs"),
        )
    )


def distinct_dropoffs_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distinct_dropoffs(read_input(spark, tables_dir, "trip_records"))


UNDECLARED_TRIP_COLUMNS = ["airport_fee"]


def file_schema_report(lines: DataFrame) -> DataFrame:
    """Per file: declared columns it lacks (NULL on every line) and extra ones it has."""
    declared = RAW_TRIP_COLUMNS
    extra = sorted(UNDECLARED_TRIP_COLUMNS)
    agg = lines.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("line_count"),
        *[F.count(c).alias(f"_n_{c}") for c in declared + extra],
    )
    missing = F.filter(
        F.array(*[F.when(F.col(f"_n_{c}") == 0, F.lit(c)) for c in declared]), lambda x: x.isNotNull()
    )
    present = F.filter(
        F.array(*[F.when(F.col(f"_n_{c}") > 0, F.lit(c)) for c in extra]), lambda x: x.isNotNull()
    )
    return agg.select(
        "source_file", "line_count", missing.alias("missing_columns"), present.alias("extra_columns")
    )


def file_schema_report_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return file_schema_report(read_input(spark, tables_dir, "trip_records"))


QUARANTINE_INT_FIELDS = ["VendorID", "passenger_count", "RatecodeID", "PULocationID", "DOLocationID", "payment_type"]
QUARANTINE_DECIMAL_FIELDS = ["trip_distance", *MONEY_COLUMNS, "congestion_surcharge", "airport_fee"]
QUARANTINE_DATETIME_FIELDS = ["tpep_pickup_datetime", "tpep_dropoff_datetime"]
# Decimal text accepted by the load: optional sign, at most eight digits before one optional point.
QUARANTINE_DECIMAL_TEXT = r"^[+-]?([0-9]{1,8}(\.[0-9]*)?|\.[0-9]+)$"


def field_failures(lines: DataFrame) -> DataFrame:
    """Add ``failed_fields``: the non-NULL fields that do not parse, in table order."""
    order = [c for c in lines.columns if c in QUARANTINE_INT_FIELDS + QUARANTINE_DECIMAL_FIELDS + QUARANTINE_DATETIME_FIELDS]
    checks = []
    for c in order:
        text = F.trim(F.col(c))
        if c in QUARANTINE_INT_FIELDS:
            ok = text.rlike(SIGNED_INT_TEXT)
        elif c in QUARANTINE_DECIMAL_FIELDS:
            ok = text.rlike(QUARANTINE_DECIMAL_TEXT)
        else:
            ok = parse_datetime(text, allow_t=False).isNotNull() & text.rlike(DATETIME_TEXT_SPACE_ONLY)
        checks.append(F.when(F.col(c).isNotNull() & ~ok, F.lit(c)))
    return lines.withColumn("failed_fields", F.filter(F.array(*checks), lambda x: x.isNotNull()))


def quality_quarantine_job(
    lines: DataFrame, clean_path: str, reject_path: str, staging_path: str
) -> DataFrame:
    """Write accepted lines to ``clean_path`` and failing ones, with their failing
    fields, to ``reject_path``; return the quarantined rows as written."""
    spark = lines.sparkSession
    # One checked pass feeds both outputs; staging it cuts the lineage so the
    # checks run once and a lost executor re-reads the stage.
    staged = stage(field_failures(lines), staging_path)
    staged.where(F.size("failed_fields") == 0).drop("failed_fields").write.mode(
        "errorifexists"
    ).parquet(clean_path)
    staged.where(F.size("failed_fields") > 0).write.mode("errorifexists").parquet(reject_path)
    return spark.read.parquet(reject_path)


def quality_quarantine_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = Run(spark, "trip_quality_quarantine")
    rejected = quality_quarantine_job(
        read_input(spark, tables_dir, "trip_records"),
        run.path("lake", "clean", "trips"),
        run.path("lake", "reject", "trips"),
        run.staging("checked_trips"),
    )
    return rejected.select("source_file", "line_no", "failed_fields")



def round_robin_export(lines: DataFrame, path: str, n: int = 16) -> None:
    """Export every raw line once, unchanged, as ``n`` evenly sized Parquet files."""
    write_balanced(lines, path, n)


def round_robin_export_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = Run(spark, "trip_round_robin_export")
    path = run.path("lake", "export", "trips")
    round_robin_export(read_input(spark, tables_dir, "trip_records"), path, 16)
    return file_row_counts(spark, path).select("file_rows")


def merge_summary_dates(
    spark: SparkSession,
    table: str,
    all_lines: DataFrame,
    new_lines: DataFrame,
    zones: DataFrame,
    base_location: str,
) -> str:
    """Upsert the daily summary for the pickup dates the new lines touch.

    Every row of a touched date (the NULL date included) is replaced by that
    date's rows computed from all lines; other dates keep their rows.  The
    merged table is written as a new version and the catalog entry switched
    to it in one step, so a failure leaves the old rows.  Rerunning with the
    same files changes nothing.
    """
    touched = new_lines.select(parse_date_prefix("tpep_pickup_datetime").alias("PickUpDate")).distinct()
    touched = bounded_broadcast(touched)
    affected_lines = all_lines.join(
        touched, parse_date_prefix(all_lines["tpep_pickup_datetime"]).eqNullSafe(touched["PickUpDate"]), "left_semi"
    )
    fresh = daily_summary(affected_lines, zones)
    current = spark.table(table)
    kept = current.join(touched, current["PickUpDate"].eqNullSafe(touched["PickUpDate"]), "left_anti")
    merged = kept.unionByName(fresh)
    location = f"{base_location.rstrip('/')}/v-{uuid.uuid4().hex[:12]}"
    merged.write.mode("errorifexists").parquet(location)
    spark.sql(f"ALTER TABLE {table} SET LOCATION '{location}'")
    spark.catalog.refreshTable(table)
    return location


def pooling_potential(lines: DataFrame, seconds: int = 300) -> DataFrame:
    """Trips per pickup zone, and those that could have shared a taxi.

    A trip is poolable when another one between the same two zones began at
    most ``seconds`` earlier or later.  Lines that repeat a trip count once;
    trips without a pickup time or a zone are left out.

    Time is cut into slots of ``seconds``.  Two trips in one slot are poolable;
    a trip alone in its slot can only meet the last one of the slot before or
    the first one of the slot after.  So the number of trips and the first and
    last pickup of each slot decide, and busy zones shrink before they move.
    """
    pickup = F.unix_timestamp(F.col("tpep_pickup_datetime").cast("timestamp"))
    trips = typed_trips(lines.select(*TRIP_FIELDS).distinct()).select("PULocationID", "DOLocationID", pickup.alias("at")).dropna()
    slots = trips.groupBy("PULocationID", "DOLocationID", F.floor(F.col("at") / seconds).alias("slot")).agg(
        F.count("*").alias("trips"), F.min("at").alias("first"), F.max("at").alias("last")
    )
    order = Window.partitionBy("PULocationID", "DOLocationID").orderBy("slot")
    near = (F.col("first") - F.lag("last").over(order) <= seconds) | (F.lead("first").over(order) - F.col("last") <= seconds)
    shared = slots.withColumn("poolable", F.when((F.col("trips") > 1) | near, F.col("trips")).otherwise(0))
    totals = shared.groupBy("PULocationID").agg(F.sum("trips").alias("trips"), F.sum("poolable").alias("poolable_trips"))
    return totals.withColumn("share", F.col("poolable_trips") / F.col("trips"))


def pooling_potential_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pooling_potential(read_input(spark, tables_dir, "trip_records"))


def unmatched_zones(lines: DataFrame, zones: DataFrame) -> DataFrame:
    """Lines per pickup or drop-off zone id that matches no zone row.

    These are the lines the zone joins drop: ids outside the lookup, and
    text that is not an integer (id NULL).  Both roles are read in one pass
    and the lookup side is a broadcast semi-join check.
    """
    ids = lines.select(
        F.explode(
            F.array(
                F.struct(F.lit("pickup").alias("role"), parse_int("PULocationID").alias("LocationID")),
                F.struct(F.lit("dropoff").alias("role"), parse_int("DOLocationID").alias("LocationID")),
            )
        ).alias("z")
    ).select("z.role", "z.LocationID")
    known = bounded_broadcast(zones.select("LocationID").distinct())
    return (
        ids.join(known, "LocationID", "left_anti")
        .groupBy("role", "LocationID")
        .agg(F.count(F.lit(1)).alias("lines"))
    )


def unmatched_zones_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return unmatched_zones(read_input(spark, tables_dir, "trip_records"), read_input(spark, tables_dir, "taxi_zones"))
