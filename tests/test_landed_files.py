"""Whole folders, the tag index, document fields and the load audit, on rows made up for the tests."""

from __future__ import annotations

import json
from collections import Counter

from sluice.plans import images, taxi
from sluice.sources.tables import read_input


def document(number: int, tags: list | None) -> tuple:
    return f"m/{number}.json", json.dumps({"requestId": f"r{number}", "id": str(number), "imageUrl": f"u{number}", **({} if tags is None else {"tags": tags})})


def fields_of(value, path: str = ""):
    kinds = {str: "string", bool: "boolean", type(None): "null", dict: "object", list: "array", int: "number", float: "number"}
    if path:
        yield path, kinds[type(value)]
    for key, inner in value.items() if isinstance(value, dict) else [("[]", x) for x in value] if isinstance(value, list) else []:
        yield from fields_of(inner, path + key if key == "[]" else f"{path}.{key}".lstrip("."))


def test_audit_accounts_for_every_line(spark, data_root):
    for folder in ("sf0.01", "odd"):
        tables = f"{data_root}/{folder}"
        lines, zones = (read_input(spark, tables, name) for name in ("trip_records", "taxi_zones"))
        curated = taxi.curate_trips(lines, zones)
        rows = taxi.load_audit(lines, zones, curated).collect()
        assert sum(row.landed_lines for row in rows) == lines.count()
        assert all(row.landed_lines == row.bad_passengers + row.bad_year + row.bad_zone + row.curated_lines for row in rows)
        assert sum(row.table_rows for row in rows) == curated.count()
        once = taxi.curate_trips(lines, zones.dropDuplicates(["LocationID"]))
        assert {row.pickup_month: row.curated_lines for row in rows if row.curated_lines} == {row.PickUpYearMonth: row["count"] for row in once.groupBy("PickUpYearMonth").count().collect()}
        assert any(row.pickup_month is None and row.table_rows == 0 for row in rows)


def test_any_statement_runs_over_both_names(spark, sf001):
    flows = taxi.lake_sql_query(spark, sf001).collect()
    trips = taxi.typed_trips(read_input(spark, sf001, "trip_records"))
    zones = {}
    for row in read_input(spark, sf001, "taxi_zones").collect():
        zones.setdefault(row.LocationID, []).append(row.service_zone)
    expected = Counter((a, b) for row in trips.collect() for a in zones.get(row.PULocationID, []) for b in zones.get(row.DOLocationID, []))
    assert {(row.pickup_service_zone, row.dropoff_service_zone): row.trips for row in flows} == expected
    assert taxi.lake_sql_query(spark, sf001, "SELECT count(*) AS n FROM zones").first().n == 266
