"""Column expressions shared by the jobs; every function returns a ``Column``."""

from sluice.functions.codes import (
    PAYMENT_TYPE_LABELS,
    payment_label,
    payment_label_from_text,
)
from sluice.functions.json import json_value
from sluice.functions.money import clamp_negative, to_money
from sluice.functions.parse import (
    parse_date_prefix,
    parse_datetime,
    parse_decimal,
    parse_double,
    parse_int,
)
from sluice.functions.text import normalise_name, weekday_name

__all__ = [
    "PAYMENT_TYPE_LABELS",
    "clamp_negative",
    "json_value",
    "normalise_name",
    "parse_date_prefix",
    "parse_datetime",
    "parse_decimal",
    "parse_double",
    "parse_int",
    "payment_label",
    "payment_label_from_text",
    "to_money",
    "weekday_name",
]
