"""Decoding of the trip files' payment type codes."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Payment type codes 1 to 6 of the taxi trip files and their labels.
PAYMENT_TYPE_LABELS = {
    1: "Credit card",
    2: "Cash",
    3: "No charge",
    4: "Dispute",
    5: "Unknown",
    6: "Voided trip",
}


def payment_label(code: Column | str) -> Column:
    """Label of an integer payment code; NULL for any other code."""
    c = F.col(code) if isinstance(code, str) else code
    items = list(PAYMENT_TYPE_LABELS.items())
    first_code, first_label = items[0]
    expr = F.when(c == first_code, first_label)
    return reduce(lambda acc, kv: acc.when(c == kv[0], kv[1]), items[1:], expr)


def payment_label_from_text(code_text: Column | str) -> Column:
    """Label of a payment code given as text, compared exactly: ' 2' and '01' are NULL."""
    c = F.col(code_text) if isinstance(code_text, str) else code_text
    items = [(str(k), v) for k, v in PAYMENT_TYPE_LABELS.items()]
    expr = F.when(c == items[0][0], items[0][1])
    return reduce(lambda acc, kv: acc.when(c == kv[0], kv[1]), items[1:], expr)
