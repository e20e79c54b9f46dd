"""License notices found by templates with optional and replaceable regions.

A template is the notice's wording with two kinds of markup: words between
``<<beginOptional>>`` and ``<<endOptional>>`` may be missing, and
``<<var;PATTERN;N>>`` stands for one to N words that each match PATTERN.  All
other words must be there, in order; case and punctuation don't count.  Short
licenses have their whole text as a template, down to the disclaimer, so one with
changed terms is not taken for the original; long ones have the notice that
their authors ask for.  Templates are compiled to automata over words, and the
automata run from every place where a template can begin.
"""

from __future__ import annotations

import re
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from sluice.llm.common import map_batches, read_table, texts

# Every byte that is no part of a word becomes a blank: words are a-z, 0-9 and non-ASCII characters.
TO_WORDS = bytes(byte if byte > 127 or chr(byte).isalnum() else 32 for byte in bytes(range(256)).lower())

# The plain phrases, and the label of each.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
# Parts that several texts share.
MIT_DISCLAIMER = """
The software is provided "as is", without warranty of any kind, express or implied, including but not limited to the
warranties of merchantability, fitness for a particular purpose and noninfringement. In no event shall
<<beginOptional>>the<<endOptional>> <<var;.+;6>> be liable for any claim, damages or other liability, whether in an
action of contract, tort or otherwise, arising from, out of or in connection with the software or the use or other
dealings in the software."""
BSD_CONDITIONS = """
Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met: <<beginOptional>>1<<endOptional>> Redistributions of source code must retain the above
copyright notice, this list of conditions and the following disclaimer. <<beginOptional>>2<<endOptional>>
Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution."""
BSD_NAMES = """
<<beginOptional>>3<<endOptional>> Neither the name of <<var;.+;10>> nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission."""
BSD_DISCLAIMER = """
This software is provided by <<var;.+;10>> "as is" and any express or implied warranties, including, but not limited
to, the implied warranties of merchantability and fitness for a particular purpose are disclaimed. In no event shall
<<var;.+;10>> be liable for any direct, indirect, incidental, special, exemplary, or consequential damages (including,
but not limited to, procurement of substitute goods or services; loss of use, data, or profits; or business
interruption) however caused and on any theory of liability, whether in contract, strict liability, or tort (including
negligence or otherwise) arising in any way out of the use of this software, even if advised of the possibility of such
damage."""


def free_software(license_name: str, version: str) -> str:
    """The notice that the GNU licenses ask for."""
    return f"""
    <<beginOptional>>This <<var;[a-z]+;3>> is<<endOptional>> free software<<beginOptional>>;<<endOptional>> you can
    redistribute it and/or modify it under the terms of the GNU {license_name} as published by the Free Software
    Foundation<<beginOptional>>, either<<endOptional>> version {version} of the License"""


# Notices by SPDX-style label.
TEMPLATES = {
    "mit-notice": "<<beginOptional>>Released<<endOptional>> under the <<beginOptional>>terms of the<<endOptional>> MIT License",
    "mit-text": """
    Permission is hereby granted, free of charge, to any person obtaining a copy of this <<var;[a-z]+;3>> and associated
    documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
    rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
    persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice and
    this permission notice <<beginOptional>>(including the next paragraph)<<endOptional>> shall be included in all copies or
    substantial portions of the Software."""
    + MIT_DISCLAIMER,
    "isc-text": """
    Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted,
    provided that the above copyright notice and this permission notice appear in all copies. The software is provided "as
    is" and <<var;.+;6>> disclaims all warranties with regard to this software including all implied warranties of
    merchantability and fitness. In no event shall <<var;.+;6>> be liable for any special, direct, indirect, or consequential
    damages or any damages whatsoever resulting from loss of use, data or profits, whether in an action of contract,
    negligence or other tortious action, arising out of or in connection with the use or performance of this software.""",
    "bsd-2-clause": BSD_CONDITIONS + BSD_DISCLAIMER,
    "bsd-3-clause": BSD_CONDITIONS + BSD_NAMES + BSD_DISCLAIMER,
    "unlicense": """
    This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, publish, use,
    compile, sell, or distribute this software, either in source code form or as a compiled binary, for any purpose,
    commercial or non-commercial, and by any means.""",
    "apache-2.0": "Licensed under the Apache License <<beginOptional>>, Version<<endOptional>> 2.0",
    "mpl-2.0": "<<beginOptional>>This <<var;[a-z]+;5>> is<<endOptional>> subject to the terms of the Mozilla Public License, v. 2.0",
    "gpl-2.0": free_software("General Public License", "2"),
    "gpl-3.0": free_software("General Public License", "3"),
    "lgpl-2.1": free_software("Lesser General Public License", "2.1"),
    "lgpl-3.0": free_software("Lesser General Public License", "3"),
    "agpl-3.0": free_software("Affero General Public License", "3"),
    "gpl-2.0-notice": "licensed under the <<beginOptional>>GNU<<endOptional>> General Public License <<beginOptional>>version<<endOptional>> 2",
    "gpl-3.0-notice": "licensed under the <<beginOptional>>GNU<<endOptional>> General Public License <<beginOptional>>version<<endOptional>> 3",
    "cc-by": "licensed under <<beginOptional>>a<<endOptional>> <<beginOptional>>Creative Commons<<endOptional>> CC BY <<var;[0-9]+;2>>",
    "cc-by-nc": "licensed under <<beginOptional>>a<<endOptional>> <<beginOptional>>Creative Commons<<endOptional>> CC BY-NC <<var;[0-9]+;2>>",
    "cc-by-sa": "licensed under <<beginOptional>>a<<endOptional>> <<beginOptional>>Creative Commons<<endOptional>> CC BY-SA <<var;[0-9]+;2>>",
    "all-rights-reserved": "<<beginOptional>>Copyright <<var;[a-z0-9]+;6>><<endOptional>> all rights reserved",
}


def compiled(template: str) -> tuple[list[list[tuple[object, int]]], int]:
    """An automaton: for each state its arcs (word, pattern or None for free passage, next state); the last state accepts."""
    arcs: list[list[tuple[object, int]]] = [[]]
    opened: list[int] = []
    words = 0
    parts = re.split(r"(<<[^>]+>>)", template)
    for part in [word for part in parts for word in ([part] if part.startswith("<<") else part.encode().translate(TO_WORDS).split())]:
        if part == "<<beginOptional>>":
            opened.append(len(arcs) - 1)
            continue
        if part == "<<endOptional>>":
            arcs[opened.pop()].append((None, len(arcs) - 1))
            continue
        if isinstance(part, str):
            _, pattern, number = part[2:-2].split(";")
            start, last = len(arcs) - 1, len(arcs) - 1 + int(number)
            for state in range(start, last):
                arcs[state].append((re.compile(pattern.encode()), state + 1))
                if state > start:
                    arcs[state].append((None, last))
                arcs.append([])
        else:
            arcs[-1].append((part, len(arcs)))
            arcs.append([])
        words += 1
    return arcs, words


def closure(arcs: list, states: set[int]) -> set[int]:
    """``states`` and all that are reached from them without reading a word."""
    todo = list(states)
    while todo:
        for arc, after in arcs[todo.pop()]:
            if arc is None and after not in states:
                states.add(after)
                todo.append(after)
    return states


def longest(arcs: list, words: list[bytes], start: int) -> int:
    """Words of the longest match from ``start``; 0 if there is none."""
    states, found = closure(arcs, {0}), 0
    for at in range(start, len(words)):
        states = closure(arcs, {after for state in states for arc, after in arcs[state] if arc is not None and (arc == words[at] if isinstance(arc, bytes) else arc.fullmatch(words[at]))})
        if not states:
            break
        if len(arcs) - 1 in states:
            found = at - start + 1
    return found


@lru_cache(maxsize=1)
def automata() -> dict[bytes, list[tuple[str, bool, list, int]]]:
    """All automata by each word that a match can begin with: label, whether a plain phrase, arcs and words."""
    by_word: dict[bytes, list[tuple[str, bool, list, int]]] = {}
    for template, label, plain in [*((phrase, label, True) for phrase, label in PHRASES.items()), *((template, label, False) for label, template in TEMPLATES.items())]:
        arcs, size = compiled(template)
        for word in {arc for state in closure(arcs, {0}) for arc, _ in arcs[state] if arc is not None}:
            by_word.setdefault(word, []).append((label, plain, arcs, size))
    return by_word


def scan(text: str) -> tuple[int, list[int], set[str], set[str], float]:
    """Number of words, places of plain phrases, their labels, all labels, and the score.

    The score is the largest share of a matched template's words, optional
    ones included, that the text spells out; 0 without a match.
    """
    words, starts = text.encode().translate(TO_WORDS).split(), automata()
    places, base, labels, score = [], set(), set(), 0.0
    for at in [k for k, word in enumerate(words) if word in starts]:
        for label, plain, arcs, size in starts[words[at]]:
            if length := longest(arcs, words, at):
                labels.add(label)
                score = max(score, min(1.0, length / size))
                if plain:
                    places.append(at)
                    base.add(label)
    return len(words), places, base, labels, score


def licenses(docs: DataFrame) -> DataFrame:
    """The notices of every document; places are word numbers from 0, null without a plain phrase.

    A null text counts as empty.  Repeated rows get equal results, and other
    columns are ignored.  Texts of any length are read whole.
    """

    def step(batch: pa.RecordBatch):
        rows = [(n, len(places), min(places, default=None), max(places, default=None), ",".join(sorted(base)), ",".join(sorted(labels)), score) for n, places, base, labels, score in map(scan, batch.column("text").to_pylist())]
        kinds = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64()]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *(pa.array(x, kind) for x, kind in zip(zip(*rows), kinds))], ["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"])

    return map_batches(texts(docs), step, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double")


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License notices of all documents."""
    return licenses(read_table(spark, tables_dir, "documents"))
