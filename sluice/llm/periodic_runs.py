"""Stretches of a document in which one phrase repeats again and again.

A run is a stretch of words that agree with the word ``period`` places on, that
no neighbouring word continues, and that holds at least ``REPEATS`` periods.

Periods below ``SMALLEST`` are found by comparing the text with itself, moved by
each of them.  For longer ones, double the size at each scale, a synchronising
set picks a few positions: those where a hash of the next words is the smallest
nearby.  As the choice depends on these words only, a repeated phrase is picked
at the same places every time, and two picks with equal words behind them
propose their distance as a period.  Within a run of a much smaller period all
hashes look alike, so such regions, known from the smaller scales, pick nothing;
no longer period can hide there.  A proposal counts only after comparing words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.llm.common import BASE, BASE_INVERSE, map_batches, mix, powers, texts

REPEATS = 3
MIN_WORDS = 24
SMALLEST = 8


class Spans:
    """Hashes of any span of a sequence of numbers, from prefix sums of a polynomial."""

    def __init__(self, words: np.ndarray):
        self.sums = np.zeros(len(words) + 1, dtype=np.uint64)
        np.cumsum(mix(words.astype(np.uint64) + np.uint64(1)) * powers(BASE, len(words)), out=self.sums[1:])
        self.shift = powers(BASE_INVERSE, len(words) + 1)

    def hashes(self, starts: np.ndarray, length: int | np.ndarray) -> np.ndarray:
        return mix((self.sums[starts + length] - self.sums[starts]) * self.shift[starts])


def moved_runs(words: np.ndarray, period: int) -> np.ndarray:
    """Start and end of all runs of ``period``, by comparing the whole text with itself."""
    same = np.zeros(max(0, len(words) - period) + 2, dtype=np.int8)
    same[1:-1] = words[period:] == words[: len(words) - period]
    edges = np.flatnonzero(np.diff(same)).reshape(-1, 2)
    return edges[edges[:, 1] - edges[:, 0] >= (REPEATS - 1) * period] + (0, period)


def synchronising(spans: Spans, size: int, scale: int, periodic: np.ndarray) -> np.ndarray:
    """Positions whose next ``scale`` words, or those behind them, have the smallest hash of all places from one to the other."""
    count = size - 2 * scale + 1
    if count <= 0:
        return np.empty(0, dtype=np.int64)
    hashes = spans.hashes(np.arange(size - scale + 1), scale)
    hashes[periodic[: len(hashes)]] = np.iinfo(np.uint64).max
    least, width = hashes, 1
    while 2 * width <= scale + 1:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    rest = scale + 1 - width
    least = np.minimum(least[:count], least[rest : rest + count])
    picked = (least == hashes[:count]) | (least == hashes[scale : scale + count])
    return np.flatnonzero(picked & (least != np.iinfo(np.uint64).max))


def proposed(spans: Spans, picked: np.ndarray, scale: int) -> np.ndarray:
    """Pairs ``period, start`` of two equal phrases in a row, for periods from ``2 * scale`` to below ``4 * scale``."""
    context = spans.hashes(picked, 2 * scale)
    order = np.argsort(context, kind="stable")
    context, place = context[order], picked[order]
    found = []
    # Equal contexts stand over a third of the scale apart, so this ends after a few steps.
    for step in range(1, len(place)):
        apart = place[step:] - place[:-step]
        near = (context[step:] == context[:-step]) & (apart < 4 * scale)
        if not near.any():
            break
        near &= apart >= 2 * scale
        found.append(np.column_stack([apart[near], place[:-step][near]]))
    pairs = np.concatenate(found) if found else np.empty((0, 2), dtype=np.int64)
    period, start = pairs.T
    inside = start + 2 * period < len(spans.sums)
    period, start = period[inside], start[inside]
    twice = spans.hashes(start, period) == spans.hashes(start + period, period)
    period, start = period[twice], start[twice]
    order = np.lexsort((start, period))
    return np.column_stack([period, start])[order]


def agreeing(words: np.ndarray, start: int, period: int) -> tuple[int, int]:
    """Start and end of the longest stretch around ``start`` that has ``period``."""
    end, step = start, 4 * period
    while end + period < len(words):
        ahead = words[end + period : end + period + step]
        differ = words[end : end + len(ahead)] != ahead
        if differ.any():
            end += int(differ.argmax())
            break
        end += len(ahead)
        step *= 2
    step = 4 * period
    while start:
        back = words[max(0, start - step) : start]
        differ = back != words[start + period - len(back) : start + period]
        if differ.any():
            start -= int(differ[::-1].argmax())
            break
        start -= len(back)
        step *= 2
    return start, end + period


def runs(words: np.ndarray, longest: int) -> np.ndarray:
    """``start, length, period`` of all runs of ``words``, by start then period.

    ``longest`` bounds how many words a run may have.
    """
    known: dict[tuple[int, int], int] = {}
    for period in range(1, SMALLEST):
        for start, end in moved_runs(words, period).tolist():
            # A run of period 2 also has periods 4 and 6.
            known.setdefault((start, end), period)
    spans = Spans(words) if longest >= REPEATS * SMALLEST else None
    scale = SMALLEST // 2
    while 2 * scale * REPEATS <= longest:
        edges = np.zeros(len(words) + 1, dtype=np.int32)
        small = np.array([span for span, period in known.items() if 3 * period <= scale <= span[1] - span[0]], dtype=np.int64).reshape(-1, 2)
        np.add.at(edges, small[:, 0], 1)
        np.add.at(edges, small[:, 1] - scale + 1, -1)
        before = (0, 0)
        for period, start in proposed(spans, synchronising(spans, len(words), scale, np.cumsum(edges)[:-1] > 0), scale).tolist():
            if period == before[0] and start + period < before[1]:
                continue
            span = agreeing(words, start, period)
            before = (period, span[1])
            if span[1] - span[0] >= REPEATS * period:
                known.setdefault(span, period)
        scale *= 2
    found = [(start, end - start, period) for (start, end), period in known.items() if end - start >= MIN_WORDS]
    return np.array(sorted(found, key=lambda run: (run[0], run[2])), dtype=np.int64).reshape(-1, 3)


def collapsed(words: list[bytes], found: np.ndarray) -> bytes:
    """The words that no run repeats, joined by blanks: of each run its first period stays."""
    if not len(found):
        return b" ".join(words)
    edges = np.zeros(len(words) + 1, dtype=np.int32)
    np.add.at(edges, found[:, 0] + found[:, 2], 1)
    np.add.at(edges, found[:, 0] + found[:, 1], -1)
    return b" ".join([words[k] for k in np.flatnonzero(np.cumsum(edges)[:-1] == 0).tolist()])


RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def periodic_runs(docs: DataFrame) -> DataFrame:
    """``doc_id, runs, text`` of every document: its runs, and its words without their repeats.

    Words stand between white space and are counted from 0; ``runs`` is sorted
    by start, then period, and empty for a null, empty or short text.  Repeated
    rows get equal results, and other columns are ignored.
    """

    def step(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        words = [text.encode().split() for text in batch.column("text").to_pylist()]
        numbers: dict[bytes, int] = {}
        coded = [np.array([numbers.setdefault(word, len(numbers)) for word in own], dtype=np.int64) for own in words]
        # A number of its own behind each text keeps runs apart.
        ends = np.cumsum([len(own) + 1 for own in words])
        line = np.concatenate([np.append(own, len(numbers) + k) for k, own in enumerate(coded)])
        found = runs(line, max(map(len, words)))
        text = np.searchsorted(ends, found[:, 0], side="right")
        found[:, 0] -= (ends - [len(own) + 1 for own in words])[text]
        cuts = np.searchsorted(text, np.arange(len(words) + 1))
        each = [found[a:b] for a, b in zip(cuts, cuts[1:])]
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("doc_id"),
                pa.array([[dict(zip(("start", "length", "period"), run)) for run in own.tolist()] for own in each], RUNS),
                pa.array([collapsed(own, gone).decode() for own, gone in zip(words, each)], pa.string()),
            ],
            ["doc_id", "runs", "text"],
        )

    rows = texts(docs)
    return map_batches(rows, step, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, runs array<struct<start: long, length: long, period: long>>, text string")


def run_report(docs: DataFrame) -> DataFrame:
    """One row for every document: its number of runs, the one with most repeats, and checksums of the runs and of what is left."""
    more = F.reduce("runs", F.try_element_at("runs", F.lit(1)), lambda best, run: F.when(run["length"] * best["period"] > best["length"] * run["period"], run).otherwise(best))
    lines = F.transform("runs", lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n")))
    return periodic_runs(docs).select("*", more.alias("best")).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "best.start",
        "best.length",
        "best.period",
        F.expr("1000 * best.length DIV best.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("text", 256).alias("collapsed_sha256"),
    )
