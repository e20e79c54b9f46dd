"""CSV files read record by record, with line numbers, on files made up for the tests."""

from __future__ import annotations

import os

import pytest

from sluice.sources.csv_records import read_csv_records

COLUMNS = ["a", "b", "c"]
# Quoted line breaks, commas and quotes, a field that is one quote only, blanks, and stray quotes inside plain fields.
VALUES = ["x", " 2 ", None, "1,234.50", 'say "no"', "one\ntwo", "\n", "\n\n,\n", 'it\'s "\nlate\n"', '"', '"\n"', "é\r\nü", "back\\slash, a", "a\\\n,", 'five" pipe']


def rows(count: int, breaks: bool) -> list[tuple]:
    values = VALUES if breaks else [value for value in VALUES if value is None or "\n" not in value]
    return [tuple(values[(k * step + step) % len(values)] for step in (1, 2, 7)) for k in range(count)]


def field(value: str | None) -> str:
    if value == 'five" pipe':
        return value
    return '"' + value.replace("\\", "\\\\").replace('"', '\\"') + '"' if value and any(mark in value for mark in ',"\n') else value or ""


def write(folder: str, name: str, columns: list[str], data: list[tuple], end: str = "\n") -> None:
    os.makedirs(os.path.dirname(f"{folder}/{name}"), exist_ok=True)
    with open(f"{folder}/{name}", "w", encoding="utf-8", newline="") as file:
        file.write(",".join(columns) + end)
        for row in data:
            file.write(",".join(field(dict(zip(COLUMNS, row)).get(column, "new")) for column in columns) + end)


@pytest.mark.parametrize("split_bytes", ["128MB", "2000B"])
def test_every_record_keeps_its_number_and_columns(spark, scratch, split_bytes):
    folder, expected = f"{scratch}/landing", []
    files = {"2019/01/one file+a%20.csv": (COLUMNS, 300, True), "2019/02/b.csv": (["c", "b", "d", "a"], 200, True), "b.csv": (["b", "a"], 150, False), "z/only header.csv": (COLUMNS, 0, False)}
    for name, (columns, count, breaks) in files.items():
        data = rows(count, breaks)
        write(folder, name, columns, data, "\r\n" if name == "b.csv" else "\n")
        expected += [(name, k + 2, *[value if column in columns else None for column, value in zip(COLUMNS, row)]) for k, row in enumerate(data)]
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)
    try:
        got = [tuple(row) for row in read_csv_records(spark, folder, COLUMNS, f"{scratch}/lines").collect()]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert sorted(got, key=str) == sorted(expected, key=str)


def test_plain_files_are_read_once_after_staging(spark, scratch, capsys):
    write(f"{scratch}/landing", "x.csv", COLUMNS, [])
    with open(f"{scratch}/landing/x.csv", "a", encoding="utf-8") as file:
        file.write('1,"",3\n,,\n4\n\n" a, b",5,6,7\n')
    got = read_csv_records(spark, f"{scratch}/landing", COLUMNS, f"{scratch}/lines")
    assert sorted(tuple(row)[1:] for row in got.collect()) == [(2, "1", None, "3"), (3, None, None, None), (4, "4", None, None), (6, " a, b", "5", "6")]
    capsys.readouterr()
    got.explain()
    assert capsys.readouterr().out.split("== Initial Plan ==")[0].count("place:bigint") == 1
