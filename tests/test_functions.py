"""Parsing and cleansing expressions on small hand-made rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal
from fractions import Fraction
import math

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sluice.functions import (
    normalise_name,
    parse_date_prefix,
    parse_datetime,
    parse_decimal,
    parse_double,
    parse_int,
    payment_label,
    payment_label_from_text,
    to_money,
    weekday_name,
)
from sluice.functions.numeric import floor_scaled


def _one(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_parse_int_trims_and_rejects_junk(spark):
    got = _one(spark, [" 2", "01", "CRD", "1e2", "+5", "-3", None, "", "99999999999"], parse_int)
    assert got == [2, 1, None, None, 5, -3, None, None, None]


def test_parse_int_digits_only(spark):
    got = _one(spark, ["7", "+5", "-3", " 48"], lambda c: parse_int(c, signed=False))
    assert got == [7, None, None, 48]


def test_parse_decimal_rounds_half_up_and_rejects(spark):
    got = _one(
        spark,
        ["1.005", ".5", " 3.10", "n/a", "1,234.50", "12.3.4", "1e2", "-0.005", "99999999.995", None],
        parse_decimal,
    )
    assert got == [
        Decimal("1.01"),
        Decimal("0.50"),
        Decimal("3.10"),
        None,
        None,
        None,
        None,
        Decimal("-0.01"),
        None,
        None,
    ]


def test_parse_double(spark):
    assert _one(spark, ["0.5", "1e2", " 7 ", "abc"], parse_double) == [0.5, None, 7.0, None]


def test_parse_datetime_keeps_time_and_rejects_impossible(spark):
    got = _one(
        spark,
        [
            "2024-02-03 10:11:12",
            "2019-03-04T10:11:12",
            "2019-02-30 10:00:00",
            "03/04/2019 10:11",
            "2019-01-01 24:00:00",
            "junk",
            None,
        ],
        parse_datetime,
    )
    assert got == [
        dt.datetime(2024, 2, 3, 10, 11, 12),
        dt.datetime(2019, 3, 4, 10, 11, 12),
        None,
        None,
        None,
        None,
        None,
    ]
    strict = _one(spark, ["2019-03-04T10:11:12"], lambda c: parse_datetime(c, allow_t=False))
    assert strict == [None]


def test_parse_date_prefix(spark):
    got = _one(spark, ["2024-02-03 10:11:12", "2019-02-30 10:00:00", "junk", "2019-03-04T10:11:12"], parse_date_prefix)
    assert got == [dt.date(2024, 2, 3), None, None, dt.date(2019, 3, 4)]


def test_payment_labels(spark):
    assert _one(spark, ["1", " 2", "01", "6", "7", None], payment_label_from_text) == [
        "Credit card",
        None,
        None,
        "Voided trip",
        None,
        None,
    ]
    assert _one(spark, [1, 2, 3, 4, 5, 6, 7, 0, None], payment_label, "int") == [
        "Credit card",
        "Cash",
        "No charge",
        "Dispute",
        "Unknown",
        "Voided trip",
        None,
        None,
        None,
    ]


def test_to_money_clamps_and_bounds(spark):
    got = _one(spark, ["-0.01", None, "999999.99", "1000000.00", "-1000000.00", "1.005", "abc"], to_money)
    assert got == [Decimal("0.00"), None, Decimal("999999.99"), None, Decimal("0.00"), Decimal("1.01"), None]


def test_to_money_is_idempotent(spark):
    values = ["-5.00", "3.456", "0", "12.00"]
    once = _one(spark, values, to_money)
    twice = _one(spark, [str(v) for v in once], to_money)
    assert once == twice


def test_normalise_name(spark):
    got = _one(spark, ["  Sedan ", "SEDAN", "sedan\t\tcar", "   ", None, "straße"], normalise_name)
    assert got == ["SEDAN", "SEDAN", "SEDAN CAR", None, None, "STRASSE"]


def test_weekday_name(spark):
    got = _one(spark, [dt.date(2019, 12, 30), dt.date(2012, 7, 1)], weekday_name, "date")
    assert got == ["Monday", "Sunday"]


def test_floor_scaled_uses_exact_double(spark):
    values = [0.29, 40.71, -73.99, 0.0, 1e-9, -1e-9, 100.0, 40.7, -0.01]
    got = _one(spark, values, lambda c: floor_scaled(c, 100), "double")
    assert got == [math.floor(Fraction(v) * 100) for v in values]


@settings(max_examples=30, deadline=None)
@given(st.lists(st.floats(min_value=-180, max_value=180, allow_nan=False), min_size=1, max_size=20))
def test_floor_scaled_matches_fractions(spark, values):
    got = _one(spark, values, lambda c: floor_scaled(c, 100), "double")
    assert got == [math.floor(Fraction(v) * 100) for v in values]
