"""Document fingerprints: likeness after edits, on texts made up for the tests."""

from __future__ import annotations

import hashlib
import random

import pytest

from sluice.llm import fingerprints
from sluice.llm.fingerprints import fingerprint, likeness


@pytest.fixture(scope="module")
def write():
    draw = random.Random(2)
    words = ["".join(draw.choices("abcdefghijklmnop", k=draw.randint(2, 9))) for _ in range(3000)]
    return lambda size: " ".join(draw.choices(words, k=size))[:size]


def test_likeness_resumes_behind_each_difference(write):
    text = write(6400)
    assert likeness(fingerprint(text), fingerprint("#".join([text[:100], text[101:6200], text[6201:]]))) > 0.9
    assert likeness(fingerprint(text), fingerprint(write(300) + text + write(300))) > 0.85
    assert likeness(fingerprint(text), fingerprint(text * 3)) == pytest.approx(1 / 3, abs=0.02)
    # Where the texts part, what stands since the last mark is lost.
    assert likeness(fingerprint(text), fingerprint(text[:4800] + write(1600))) == pytest.approx(0.75, abs=0.05)
    assert likeness(fingerprint(text), fingerprint(write(6400))) == 0


def test_uniform_and_short_texts(write):
    assert likeness(fingerprint("a" * 9000), fingerprint("a" * 6750 + write(2250))) > 0.6
    assert likeness(fingerprint(""), fingerprint("")) == 1 and likeness(fingerprint(""), fingerprint("a")) == 0
    for text in ("a" * 50_000, "ab" * 30_000, write(200_000), write(9)):
        assert len(fingerprint(text)) < 10_000
        assert 0 <= likeness(fingerprint(text), fingerprint(text[1:])) <= 1


def test_every_document_meets_the_next(spark, write):
    texts = [None, "", "é😀" * 30, *(write(size) for size in (3, 80, 5000, 5000)), "last"]
    docs = spark.createDataFrame([(3 * k, text, "x") for k, text in enumerate(texts)], "doc_id long, text string, range string").repartition(4)
    rows = {row.doc_id: row for row in fingerprints.compared(docs).collect()}
    for k, text in enumerate(text or "" for text in texts):
        following = texts[(k + 1) % len(texts)] or ""
        quarter = len(text) // 4
        edited = text[: len(text) - quarter] + following[:quarter]
        assert rows[3 * k].n_chars == len(text) and rows[3 * k].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert rows[3 * k].near_edited == likeness(fingerprint(text), fingerprint(edited))
        assert rows[3 * k].near_next == likeness(fingerprint(text), fingerprint(following))
    assert fingerprints.compared(docs.union(docs)).count() == 2 * len(texts)
