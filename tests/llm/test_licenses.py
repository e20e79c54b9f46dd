"""License notices: whole texts, changed wording, and plain phrases against a plain search."""

from __future__ import annotations

import random
import re

import pytest

from sluice.llm import licenses


def written_out(template: str, optional: bool) -> str:
    """A text that follows a template, with or without what may be missing."""
    while "<<beginOptional>>" in template:
        template = re.sub(r"<<beginOptional>>((?:(?!<<beginOptional>>).)*?)<<endOptional>>", lambda part: part[1] if optional else " ", template, count=1, flags=re.DOTALL)
    return re.sub(r"<<var;(.+?);(\d+)>>", lambda part: "7" if "a-z" not in part[1] and part[1] != ".+" else "acme tools"[: 4 if optional else None], template)


@pytest.mark.parametrize("label", sorted(licenses.TEMPLATES))
def test_a_notice_counts_only_with_all_its_wording(label):
    for optional in (True, False):
        text = written_out(licenses.TEMPLATES[label], optional)
        assert label in licenses.scan(f"/* Some code.\n{text.upper()} */")[3]
    words = text.encode().translate(licenses.TO_WORDS).split()
    fixed = [k for k, word in enumerate(words) if word not in (b"acme", b"tools", b"7")]
    for k in random.Random(4).sample(fixed, min(12, len(fixed))):
        changed = b" ".join([*words[:k], b"evaluation-only", *words[k + 1 :]]).decode()
        assert label not in licenses.scan(changed)[3], changed


def test_the_usual_gpl_notice():
    text = """This program is free software: you can redistribute it and/or modify it under the terms of the GNU General
    Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option)
    any later version."""
    assert licenses.scan(text)[2:4] == ({"gpl"}, {"gpl", "gpl-3.0"})


def test_phrases_match_a_plain_search(spark):
    draw = random.Random(6)
    parts = ["mit", "MIT", "license", "License.", "apache", "general", "public", "é", "-", "x", "mitlicense", "\x7f", " "]
    texts = [None, "", "mit license" * 2, "General\nPublic  License " * 20_000, *(" ".join(draw.choices(parts, k=40)) for _ in range(300))]
    docs = spark.createDataFrame([(k, text, 0) for k, text in enumerate(texts)], "doc_id long, text string, labels int").repartition(3)
    rows = {row.doc_id: row for row in licenses.licenses(docs).collect()}
    for k, text in enumerate(texts):
        lowered = re.sub("[A-Z]", lambda letter: letter[0].lower(), text or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
        found = [(at, label) for phrase, label in licenses.PHRASES.items() for at in range(len(words)) if words[at : at + len(phrase.split())] == phrase.split()]
        places = [at for at, _ in found]
        assert (rows[k].n_words, rows[k].n_base, rows[k].first_word, rows[k].last_word) == (len(words), len(found), min(places, default=None), max(places, default=None))
        assert rows[k].base_labels == ",".join(sorted({label for _, label in found}))
        assert set(filter(None, rows[k].base_labels.split(","))) <= set(rows[k].labels.split(",")) and 0 <= rows[k].score <= 1
    assert licenses.licenses(docs.where("false")).count() == 0
