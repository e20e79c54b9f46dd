"""Declared schemas of the warehouse tables and raw inputs.

A column is ``(name, spark type, max text length or None, nullable)``.  The
lengths are the ``varchar(n)`` limits of the warehouse DDL; Spark stores the
text as ``string`` and the sinks check the limits before writing.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Column:
    name: str
    dtype: str
    max_length: int | None = None
    nullable: bool = True

    def ddl(self) -> str:
        dtype = f"VARCHAR({self.max_length})" if self.max_length else self.dtype.upper()
        null = "" if self.nullable else " NOT NULL"
        return f"`{self.name}` {dtype}{null}"


def ddl(columns: list[Column]) -> str:
    return ", ".join(c.ddl() for c in columns)


def spark_ddl(columns: list[Column]) -> str:
    """Schema string with plain Spark types (for casts and empty frames)."""
    return ", ".join(f"`{c.name}` {c.dtype}" for c in columns)


def _text(name: str, length: int = 200, nullable: bool = True) -> Column:
    return Column(name, "string", length, nullable)


# The 33-column collisions warehouse table.
COLLISIONS = [
    Column("UniqueKey", "bigint", None, False),
    Column("CollisionDate", "date"),
    _text("CollisionDayOfWeek", 9),
    Column("CollisionTime", "string"),
    _text("CollisionTimeAMPM", 2, nullable=False),
    _text("CollisionTimeBin", 11),
    _text("Borough"),
    _text("ZipCode", 20),
    Column("Latitude", "double"),
    Column("Longitude", "double"),
    _text("Location"),
    _text("OnStreetName"),
    _text("CrossStreetName"),
    _text("OffStreetName"),
    Column("NumberPersonsInjured", "int"),
    Column("NumberPersonsKilled", "int"),
    Column("IsFatalCollision", "int", None, False),
    Column("NumberPedestriansInjured", "int"),
    Column("NumberPedestriansKilled", "int"),
    Column("NumberCyclistInjured", "int"),
    Column("NumberCyclistKilled", "int"),
    Column("NumberMotoristInjured", "int"),
    Column("NumberMotoristKilled", "int"),
    *[_text(f"ContributingFactorVehicle{i}") for i in range(1, 6)],
    *[_text(f"VehicleTypeCode{i}") for i in range(1, 6)],
]

# Columns of a raw trip file, in file order (the 18 declared ones).
RAW_TRIP_COLUMNS = [
    "VendorID",
    "tpep_pickup_datetime",
    "tpep_dropoff_datetime",
    "passenger_count",
    "trip_distance",
    "RatecodeID",
    "store_and_fwd_flag",
    "PULocationID",
    "DOLocationID",
    "payment_type",
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "total_amount",
    "congestion_surcharge",
]
# Trip fields that identify a trip (everything up to the total amount).
TRIP_FIELDS = RAW_TRIP_COLUMNS[:17]
MONEY_COLUMNS = [
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "total_amount",
]

# The 17-field typed schema used to explore a trip file (no congestion surcharge).
TYPED_TRIPS = [
    Column("VendorID", "int"),
    Column("tpep_pickup_datetime", "timestamp_ntz"),
    Column("tpep_dropoff_datetime", "timestamp_ntz"),
    Column("passenger_count", "int"),
    Column("trip_distance", "double"),
    Column("RatecodeID", "int"),
    Column("store_and_fwd_flag", "string"),
    Column("PULocationID", "int"),
    Column("DOLocationID", "int"),
    Column("payment_type", "int"),
    *[Column(name, "double") for name in MONEY_COLUMNS],
]

# The warehouse zone lookup.
ZONE_LOOKUP = [
    Column("LocationID", "int"),
    _text("Borough"),
    _text("Zone"),
    _text("ServiceZone"),
]

# The ten-column daily trip summary.
DAILY_SUMMARY = [
    Column("PickUpDate", "date"),
    _text("PickUpBorough"),
    _text("PickUpZone"),
    _text("PaymentType", 11),
    Column("TotalTripCount", "int"),
    Column("TotalPassengerCount", "int"),
    Column("TotalDistanceTravelled", "decimal(38,2)"),
    Column("TotalTipAmount", "decimal(38,2)"),
    Column("TotalFareAmount", "decimal(38,2)"),
    Column("TotalTripAmount", "decimal(38,2)"),
]

# The 23-column curated trips table, partitioned by PickUpYearMonth.
CURATED_TRIPS = [
    Column("VendorID", "int"),
    Column("PickUpDate", "date"),
    Column("PickUpYearMonth", "string"),
    Column("PickUpDateTime", "timestamp_ntz"),
    Column("DropOffDate", "date"),
    Column("DropOffDateTime", "timestamp_ntz"),
    Column("PassengerCount", "int"),
    Column("TripDistance", "double"),
    Column("PickUpLocationID", "int"),
    Column("PickUpLocationZone", "string"),
    Column("PickUpLocationBorough", "string"),
    Column("DropOffLocationID", "int"),
    Column("DropOffLocationZone", "string"),
    Column("DropOffLocationBorough", "string"),
    Column("PaymentTypeID", "int"),
    Column("PaymentTypeDescription", "string"),
    Column("FareAmount", "decimal(8,2)"),
    Column("ExtraAmount", "decimal(8,2)"),
    Column("MTATaxAmount", "decimal(8,2)"),
    Column("TipAmount", "decimal(8,2)"),
    Column("TollsAmount", "decimal(8,2)"),
    Column("ImprovementSurchargeAmount", "decimal(8,2)"),
    Column("TotalRideAmount", "decimal(8,2)"),
]
CURATED_COLUMN_NAMES = [c.name for c in CURATED_TRIPS]
