"""Corpus operators against brute-force versions, on texts made up for the tests."""

from __future__ import annotations

import math
import os
import re
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from sluice.llm import decontamination, fingerprints, language_model, licenses, line_dedup, personal_data, repeats, simhash, toxicity

SCHEMA = "doc_id long, text string, extra string, lines string"
LONG = " ".join(f"word{k * k % 977}" for k in range(900))
TEXTS = [None, "", "a", LONG, LONG, LONG[:2000] + " changed " + LONG[2010:], "x\n\nx\ny", "Released under the MIT License.\nmail me: a.b@c.de", "é ü " * 40]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(k, text, "e", "l") for k, text in enumerate(TEXTS)], SCHEMA).repartition(3)


def test_repeated_spans_match_every_window(docs):
    seen, expected = set(), {}
    for k, text in enumerate(TEXTS):
        raw = (text or "").encode()
        gone = bytearray(len(raw))
        for at in range(len(raw) - 99):
            if raw[at : at + 100] in seen:
                gone[at : at + 100] = b"\1" * 100
            seen.add(raw[at : at + 100])
        expected[k] = bytes(x for x, out in zip(raw, gone) if not out)
    assert {row.doc_id: bytes(row.kept) for row in repeats.without_repeats(docs).collect()} == expected


def test_lines_match_pairwise_comparison(docs):
    earlier, expected = [], {}
    for k, text in enumerate(TEXTS):
        for number, line in enumerate((text or "").split("\n")):
            words = set(line.lower().split())
            if words and not any(len(words & x) >= 0.8 * len(words | x) - 1e-9 for x in earlier):
                expected.setdefault(k, []).append(number)
            if words:
                earlier.append(words)
    assert {row.doc_id: row["lines"] for row in line_dedup.kept_lines(docs).collect()} == expected
    assert line_dedup.without_repeats(docs).columns == docs.columns


def test_simhash_links_match_all_pairs(docs):
    bits = [simhash.fingerprint(text or "") for text in TEXTS]
    group = list(range(len(bits)))
    for _ in bits:
        group = [min(group[j] for j in range(len(bits)) if (bits[i] ^ bits[j]).bit_count() <= 4) for i in range(len(bits))]
    rows = {row.doc_id: (row.fingerprint, row.component_id) for row in simhash.near_duplicates(docs).collect()}
    assert rows == {k: (f"{bits[k]:016x}", group[k]) for k in range(len(bits))}


def test_simhash_of_a_long_text_counts_every_shingle():
    # So many words leave one bit just over half of the hashes.
    words = [str(k) for k in range(131_222)]
    hashes = [simhash.xxhash.xxh64_intdigest(" ".join(words[k : k + 4]), simhash.SEED) for k in range(len(words) - 3)]
    expected = sum(1 << bit for bit in range(64) if 2 * sum(x >> bit & 1 for x in hashes) > len(hashes))
    assert simhash.fingerprint(" ".join(words)) == expected


def test_crowded_links_equal_grouped_links(spark, monkeypatch):
    rows = spark.createDataFrame([(k, x) for k, x in enumerate((0, 1, 15, 255, 1 << 40))], "doc_id long, bits long")
    plain = simhash.components(simhash.links(rows)).collect()
    monkeypatch.setattr(simhash, "MAX_GROUP", 1)
    assert sorted(simhash.components(simhash.links(rows)).collect()) == sorted(plain)


def test_small_parts():
    text = LONG + "!"
    hashes = fingerprints.PrefixHashes(fingerprints.np.frombuffer(text.encode("utf-32-le"), dtype="<u4"))
    assert hashes.extension(0, hashes, 0) == len(text)
    assert fingerprints.likeness(*[fingerprints.fingerprint(text)] * 2) == 1
    assert licenses.scan("Released under the MIT License.")[:4] == (5, [3], {"mit"}, {"mit", "mit-notice"})
    for sample in ("a@b@c.de x.y@z.com", "@@", "a.b@c", "q@w.e.r@t.y"):
        assert personal_data.emails(sample) == [m.span() for m in re.finditer(personal_data.EMAIL, sample)]


def test_leaked_item_is_found(spark, docs):
    items = spark.createDataFrame([(1, " ".join(LONG.split()[100:130])), (2, "nothing like any of those texts at all"), (3, None)], "item_id int, text string")
    assert {(row.doc_id, row.item_id) for row in decontamination.contaminated(docs, items).collect()} == {(3, 1), (4, 1), (5, 1)}
    assert decontamination.uncontaminated(docs, items).count() == len(TEXTS) - 3


def test_every_text_gets_scores(spark, docs):
    rows = language_model.scores(docs, language_model.F.col("doc_id") != 3).collect()
    assert len(rows) == len(TEXTS) and all(row.score < 0 and row.base_score < 0 for row in rows)
    assert personal_data.personal_data(docs).where("n_email = 1").count() == 1
    labels = spark.createDataFrame([(k, k % 2) for k in range(9)], "doc_id long, toxic int")
    assert toxicity.score(docs, *toxicity.train(docs, labels)).where("score between 0 and 1").count() == len(TEXTS)


def test_scores_match_plain_counts_in_any_number_of_shards(docs, monkeypatch):
    monkeypatch.setattr(language_model, "BUCKET_BYTES", 2000)
    lines = [bytes(5) + b" ".join((text or "").encode().lower().split()) + b"\n" for text in TEXTS]
    after: dict[bytes, Counter] = {}
    for k, line in enumerate(lines):
        for at in range(5, len(line) if k != 5 else 0):
            for size in range(6):
                after.setdefault(line[at - size : at], Counter())[line[at]] += 1

    def chance(context, byte):
        shorter = chance(context[1:], byte) if context else 1 / 257
        seen = after.get(context, Counter())
        return (seen[byte] + len(seen) * shorter) / (seen.total() + len(seen)) if seen else shorter

    rows = {row.doc_id: row.score for row in language_model.scores(docs, language_model.F.col("doc_id") != 5).collect()}
    for k, line in enumerate(lines):
        assert rows[k] == pytest.approx(sum(math.log10(chance(line[at - 5 : at], line[at])) for at in range(5, len(line))), rel=0.02, abs=0.05)


def test_rare_text_is_learned_beside_much_other_text(spark):
    rare = "".join(chr(0x4E00 + k * k * 7 % 9973) for k in range(400))
    rows = [(k, LONG * 3) for k in range(1000)] + [(1000, rare), (1001, rare)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    assert sum(len(text) for _, text in rows) > 2 << 23
    found = language_model.scores(docs, language_model.F.col("doc_id") != 1001).where("doc_id = 1001").first()
    assert found.score > -0.6 * len(rare.encode())


def test_empty_table(docs):
    none = docs.where("false")
    for found in (repeats.without_repeats(none), line_dedup.without_repeats(none), simhash.near_duplicates(none), fingerprints.compared(none.select("doc_id", "text")), personal_data.personal_data(none)):
        assert found.count() == 0


def test_a_slice_of_texts_takes_little_memory():
    column = pa.array([LONG * (toxicity.SLICE_BYTES // len(LONG))])
    tracemalloc.start()
    toxicity.features(column)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 100 << 20


def test_a_rare_insult_decides_the_score(spark):
    # The words are made up for the test: "grumblefex" stands for an insult that few documents hold.
    docs = [(k, f"{LONG[k % 700 : k % 700 + 900]} {'you grumblefex' if k % 100 == 0 else 'see you soon'} {'snorkwit' if k % 10 == 5 else ''} été") for k in range(2000)]
    texts = spark.createDataFrame([*docs, (5000, f"{LONG} what a grumblefex"), (5001, f"{LONG} what a day")], "doc_id long, text string")
    labels = spark.createDataFrame([(k, int(k % 100 == 0 or k % 10 == 5)) for k in range(2000)], "doc_id long, toxic int")
    scores = {row.doc_id: row.score for row in toxicity.score(texts, *toxicity.train(texts, labels)).where("doc_id >= 5000").collect()}
    assert scores[5001] < toxicity.THRESHOLD < scores[5000]


def test_long_runs_of_digits_are_no_address(spark):
    texts = ["0" * 5000 + ".1.1.1", "9" * 5000 + ".1.1.1", "1.2.3." + "0" * 6000]
    rows = personal_data.personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {row.doc_id: row.n_ip for row in rows} == {0: 1, 1: 0, 2: 1}


def test_places_of_ngrams_in_a_long_text():
    keys = np.random.default_rng(3).integers(0, 1 << 48, 5000, dtype=np.uint64)[np.arange(150_000) * 7919 % 5000]
    known = language_model.ordered(keys)
    assert np.array_equal(known, np.unique(keys)) and np.array_equal(known[language_model.places_in(known, keys)], keys)
    assert len(language_model.ordered(keys[:0])) == len(language_model.places_in(known, keys[:0])) == 0
