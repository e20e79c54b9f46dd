"""Personal data in texts, all of it made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re

from sluice.llm import personal_data

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def counts(kind: str, found: str) -> bool:
    digits = [int(x) for x in re.sub("[^0-9]", "", found)]
    if kind == "ip":
        return all(int(part) <= 255 for part in found.split("."))
    if kind == "card":
        doubled = [x if k % 2 == 0 else 2 * x - 9 * (x > 4) for k, x in enumerate(reversed(digits))]
        return 14 <= len(digits) <= 19 and sum(doubled) % 10 == 0
    return kind == "email" or 10 <= len(digits) <= 15


def plain_spans(text: str) -> list[str]:
    found = [(m.start(), k, m.end(), kind) for k, (kind, pattern) in enumerate(PATTERNS.items()) for m in re.finditer(pattern, text) if counts(kind, m[0])]
    return [f"{kind}:{start}:{end}" for start, _, end, kind in sorted(found)]


def test_patterns_match_a_plain_search(spark):
    draw = random.Random(9)
    parts = ["a.b@c.de", "@", "x@y", "10.0.0.1", "999.1.1.1", ".", "4111 1111 1111 1111", "4111-1111-1111-1112", "+1 (555) 010-9999", "+", "é", "0012.1.2.3", "-", " ", "12345678901234567890", "A1b2C3d4E5f6G7h8"]
    texts = [None, "", *("".join(draw.choices(parts, k=12)) for _ in range(500)), " ".join(parts) * 500]
    docs = spark.createDataFrame([(k, text, "x") for k, text in enumerate(texts)], "doc_id long, text string, spans string").repartition(3)
    for row in personal_data.personal_data(docs.union(docs)).collect():
        expected = plain_spans(texts[row.doc_id] or "")
        assert row.base_sha256 == hashlib.sha256(",".join(expected).encode()).hexdigest()
        assert [row.n_email, row.n_ip, row.n_card, row.n_phone] == [sum(span.startswith(f"{kind}:") for span in expected) for kind in PATTERNS]
        assert set(expected) <= set(row.spans.split(",")) or not expected


def test_names_addresses_keys_and_announced_numbers_are_found(spark):
    texts = {
        "Please contact Emily Carter at 17 Old Mill Road, phone: (509) 555-6973.": {"name": "Emily Carter", "address": "17 Old Mill Road", "number": "(509) 555-6973"},
        "Dear Brondel Okafor, call 030 1234 5678 or write to Musterstraße 12": {"name": "Brondel Okafor", "number": "030 1234 5678", "address": "Musterstraße 12"},
        "token: xoxb-1234567890-abcDEF12345": {"secret": "xoxb-1234567890-abcDEF12345"},
        "On 12 May The Record counted 300 450 1200 birds and 20 Big Dogs in New York": {},
        "state-of-the-art-2020-results of a well-known-and-long-running study": {},
    }
    # Ordinary personal data to learn from.
    known = [f"mail: user{k}@example.org from 10.0.{k % 200}.7 with key AKIA{k * 7919:012d}XyZ" for k in range(300)]
    docs = spark.createDataFrame(list(enumerate([*texts, *known])), "doc_id long, text string")
    rows = {row.doc_id: row.spans for row in personal_data.personal_data(docs).collect()}
    for k, (text, expected) in enumerate(texts.items()):
        found = [span.split(":") for span in rows[k].split(",") if span]
        assert {kind: text[int(start) : int(end)] for kind, start, end in found} == expected
