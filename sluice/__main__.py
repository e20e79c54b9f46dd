"""Command line: run one of the jobs over landed tables.

    python -m sluice daily-summary   --tables /data/landed
    python -m sluice staged-summary  --tables /data/landed
    python -m sluice curate          --tables /data/landed --year 2019
    python -m sluice collisions-load --tables /data/landed
    python -m sluice image-metadata  --tables /data/landed
    python -m sluice trade-monitor   --tables /data/landed [--once]

``--tables`` is the folder holding ``<name>.parquet`` inputs.  Outputs go to
a new run folder under the session's ``spark.checkpoint.dir``; the command
prints the tables or folders it wrote.  Without ``--master`` the session is
taken from ``spark-submit`` (or a local one is built).
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from sluice.session import build_session
from sluice.sources.tables import read_input
from sluice.workspace import Run


def _session(master: str | None) -> SparkSession:
    """A session of its own for a named master; else the submitted one, with its settings as they are."""
    return build_session(master) if master else SparkSession.builder.getOrCreate()


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="sluice", description="Run a sluice job over landed tables.")
    parser.add_argument(
        "job",
        choices=["daily-summary", "staged-summary", "curate", "collisions-load", "image-metadata", "trade-monitor"],
    )
    parser.add_argument("--tables", required=True, help="folder holding <name>.parquet inputs")
    parser.add_argument("--master", default=None, help="Spark master, for runs outside spark-submit")
    parser.add_argument("--year", type=int, default=2019, help="pickup year kept by 'curate'")
    parser.add_argument("--once", action="store_true", help="'trade-monitor': process what is there, then stop")
    args = parser.parse_args(argv)
    spark = _session(args.master)
    run = Run(spark, args.job)
    tables = args.tables.rstrip("/")

    if args.job == "daily-summary":
        from sluice.plans import taxi

        print(taxi.daily_summary_job(spark, f"{tables}/trip_records.parquet", f"{tables}/taxi_zones.parquet", run))
    elif args.job == "staged-summary":
        from sluice.plans import taxi

        print(taxi.staged_summary_job(spark, f"{tables}/trip_records.parquet", f"{tables}/taxi_zones.parquet", run))
    elif args.job == "curate":
        from sluice.plans import taxi

        lookup = taxi.refresh_zone_lookup(spark, read_input(spark, tables, "taxi_zones"), run)
        name, location = taxi.curate_job(spark, f"{tables}/trip_records.parquet", lookup, run, args.year)
        print(name, location)
    elif args.job == "collisions-load":
        from sluice.plans import collisions

        print(collisions.warehouse_load_job(spark, read_input(spark, tables, "collisions"), run))
    elif args.job == "image-metadata":
        from sluice.plans import images

        files = read_input(spark, tables, "image_files")
        documents = read_input(spark, tables, "image_documents")
        print(images.metadata_load_job(spark, files, documents, run))
    else:
        from sluice.streaming import trades as streams

        source = streams.read_landed_messages(spark, tables)
        companies = read_input(spark, tables, "companies")
        queries = streams.trade_monitor(spark, source, companies, run.root, available_now=args.once)
        print(run.root)
        for query in queries.values():
            query.awaitTermination()


if __name__ == "__main__":
    main()
