"""Repeated lines against pairwise comparison, on lines made up for the tests."""

from __future__ import annotations

import random
import time

import pytest

from sluice.llm import line_dedup


def plain_kept(texts: dict) -> dict:
    earlier, kept = [], {}
    for key in sorted(texts):
        for number, line in enumerate((texts[key] or "").split("\n")):
            words = frozenset(line.lower().split())
            if words:
                if not any(10 * len(words & x) >= 8 * len(words | x) for x in earlier):
                    kept.setdefault(key, []).append(number)
                earlier.append(words)
    return kept


@pytest.mark.parametrize("partners", [1, 4])
def test_thousands_of_variants_equal_pairwise_comparison(spark, monkeypatch, partners):
    monkeypatch.setattr(line_dedup, "PARTNERS", partners)
    draw = random.Random(8)
    words = [f"w{k}" for k in range(60)]
    lines = []
    for _ in range(2500):
        line = words[:40]
        for _ in range(draw.choice([0, 2, 4, 5, 6, 7, 9])):
            line[draw.randrange(40)] = draw.choice(words)
        lines.append(" ".join(line[: draw.choice([40, 40, 34])]))
    texts = {k: "\n".join(lines[5 * k : 5 * k + 5]) for k in range(500)}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(5)
    assert {row.doc_id: row["lines"] for row in line_dedup.kept_lines(docs).collect()} == plain_kept(texts)


def test_different_words_never_pass_for_one(spark):
    texts = {1: "item137424", 2: "item235313", 3: "a b c d item137424", 4: "a b c d item235313"}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    assert {row.doc_id: row.text for row in line_dedup.without_repeats(docs).collect()} == texts


def test_a_text_of_very_many_lines_is_rebuilt_quickly(spark):
    text = "\n".join(f"line number {k} of {k * k}" if k % 3 else "again" for k in range(200_000))
    docs = spark.createDataFrame([(7, text, "x"), (8, None, None), (None, "again", "y")], "doc_id long, text string, lines string")
    start = time.monotonic()
    rows = {row.doc_id: row for row in line_dedup.without_repeats(docs).collect()}
    assert time.monotonic() - start < 60
    assert rows[7].text.count("\n") == 200_000 - 200_000 // 3 - 1 and rows[7]["lines"] == "x"
    assert rows[8].text is None and rows[None].text == "again"
