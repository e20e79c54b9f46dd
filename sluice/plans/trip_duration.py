"""How long a trip will take, learned from earlier ones.

A linear model of what is known at pickup: the planned distance, the hour and
weekday, the two zones, the passengers and the tariff.  Zones and other codes
each get a weight of their own, and one not seen in training counts as average.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import RFormula
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.plans.taxi import typed_trips
from sluice.sinks.warehouse import stage
from sluice.sources.tables import read_input
from sluice.workspace import Run

MAX_SECONDS = 86_400
MAX_MILES = 100
CODES = ["VendorID", "RatecodeID", "PULocationID", "DOLocationID"]


def usable_trips(lines: DataFrame) -> DataFrame:
    """Lines with a believable duration and distance, and what is known of them at pickup."""
    pickup, dropoff = F.col("tpep_pickup_datetime"), F.col("tpep_dropoff_datetime")
    trips = typed_trips(lines, "source_file", "line_no").select(
        "source_file",
        "line_no",
        pickup.alias("pickup"),
        F.timestamp_diff("SECOND", pickup, dropoff).alias("seconds"),
        "trip_distance",
        F.coalesce(F.col("passenger_count"), F.lit(0)).cast("double").alias("passengers"),
        F.hour(pickup).cast("string").alias("hour"),
        F.weekday(pickup).cast("string").alias("weekday"),
        *[F.coalesce(F.col(code).cast("string"), F.lit("none")).alias(code) for code in CODES],
    )
    return trips.where(F.col("seconds").between(1, MAX_SECONDS) & F.col("trip_distance").between(0, MAX_MILES))


def learn_durations(trips: DataFrame, path: str) -> None:
    """Fit the model on usable trips and save it at ``path``."""
    known = RFormula(formula=f"seconds ~ trip_distance + passengers + hour + weekday + {' + '.join(CODES)}", handleInvalid="keep")
    Pipeline(stages=[known, LinearRegression(regParam=0.1)]).fit(trips).save(path)


def estimated_durations(trips: DataFrame, path: str) -> DataFrame:
    """``source_file, line_no, actual_seconds, estimated_seconds`` of usable trips, by the model saved at ``path``."""
    estimates = PipelineModel.load(path).transform(trips.withColumnRenamed("seconds", "actual_seconds"))
    return estimates.select("source_file", "line_no", "actual_seconds", F.greatest("prediction", F.lit(1.0)).alias("estimated_seconds"))


def duration_model_job(lines: DataFrame, run: Run, month: dt.date) -> DataFrame:
    """Learn from all trips before ``month``, keep the model in ``run``'s folder, and estimate the trips of ``month`` with it.

    Learning goes over the trips many times, so their typed fields are staged.
    """
    trips = stage(usable_trips(lines), run.staging("usable_trips"))
    learn_durations(trips.where(F.col("pickup") < F.lit(month)), run.path("model"))
    return estimated_durations(trips.where(F.trunc("pickup", "month") == F.lit(month)), run.path("model"))


def duration_model_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return duration_model_job(read_input(spark, tables_dir, "trip_records"), Run(spark, "trip_duration_model"), dt.date(2019, 6, 1))
