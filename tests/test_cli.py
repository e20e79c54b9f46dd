"""The command line runs a job in the active session and prints what it wrote."""

from __future__ import annotations

import os

from sluice.__main__ import main


def test_daily_summary_command(spark, data_root, capsys):
    main(["daily-summary", "--tables", os.path.join(data_root, "sf0.001")])
    table = capsys.readouterr().out.strip().splitlines()[-1]
    assert table.endswith(".TaxiDailySummary")
    assert spark.table(table).count() > 0


def test_collisions_load_command(spark, data_root, capsys):
    main(["collisions-load", "--tables", os.path.join(data_root, "sf0.001")])
    table = capsys.readouterr().out.strip().splitlines()[-1]
    assert spark.table(table).count() == spark.read.parquet(os.path.join(data_root, "sf0.001", "collisions.parquet")).count()
