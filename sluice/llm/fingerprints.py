"""Document fingerprints from prefix polynomial hashes.

The hash of every prefix of a text, kept in one array for each of two prime
moduli, gives the hash of any span in constant time.  Spans are compared by
their hashes, and the longest common extension of two places is found by
binary search over its length.

A fingerprint keeps the prefix hashes at a limited number of places, so spans
between these places can still be compared without the texts.  Most places are
cuts chosen by the characters behind them: what two texts share is cut alike,
wherever it stands.  A regular grid serves texts too uniform for such cuts.
Coarser cuts and grids are part of the finer ones, so texts of any two lengths
can be compared.

Their likeness is the share of the longer text that both have in common, in
order: from the beginning as far as they agree, then on from the next span
that stands in both, until none is left.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.common import groups_for, mix, read_table, slices, text_bytes, texts
from sluice.workspace import ship_package

PRIMES = ((1 << 31) - 1, (1 << 31) - 19)
BASES = (911_382_323, 972_663_749)
INVERSES = tuple(pow(base, -1, prime) for base, prime in zip(BASES, PRIMES))
# Grid places and, on average, cuts that a fingerprint has at most.
GRID_MARKS = 16
CUTS = 128
# A cut depends on this many characters.
WINDOW = 12
_powers: dict[int, np.ndarray] = {}


def powers(factor: int, prime: int, count: int) -> np.ndarray:
    """Powers of ``factor`` modulo ``prime``, kept and doubled as longer texts come."""
    known = _powers.get(factor, np.ones(1, dtype=np.uint64))
    while len(known) < count:
        known = np.concatenate([known, known * np.uint64(pow(factor, len(known), prime)) % np.uint64(prime)])
    _powers[factor] = known
    return known[:count]


class PrefixHashes:
    """Answers span equality and longest common extensions for one text or between two."""

    def __init__(self, codes: np.ndarray):
        self.size = len(codes)
        self.sums = []
        for base, prime in zip(BASES, PRIMES):
            sums = np.zeros(self.size + 1, dtype=np.uint64)
            np.cumsum((codes.astype(np.uint64) + np.uint64(1)) * powers(base, prime, self.size) % np.uint64(prime), out=sums[1:])
            self.sums.append(sums % np.uint64(prime))

    def span(self, start: int, length: int) -> int:
        """The 62-bit hash of a span, the same wherever the span stands."""
        found = 0
        for which, prime in enumerate(PRIMES):
            change = int(self.sums[which][start + length]) - int(self.sums[which][start])
            found = found << 31 | change * (pow(INVERSES[which], start, prime) if start else 1) % prime
        return found

    def windows(self, length: int) -> np.ndarray:
        """Well-mixed hashes of all spans of one length."""
        return mix(spans(self.sums[0][: max(0, self.size - length + 1)], self.sums[0][length:], np.arange(max(0, self.size - length + 1))))

    def extension(self, start: int, other: PrefixHashes, place: int) -> int:
        """How far the text from ``start`` and ``other`` from ``place`` agree."""
        low, high = 0, min(self.size - start, other.size - place)
        while low < high:
            middle = (low + high + 1) // 2
            if self.span(start, middle) == other.span(place, middle):
                low = middle
            else:
                high = middle - 1
        return low


def spans(before: np.ndarray, after: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """31-bit hashes of spans from the prefix hashes at their two ends."""
    prime = np.uint64(PRIMES[0])
    return (after + prime - before) % prime * powers(INVERSES[0], PRIMES[0], int(starts.max(initial=0)) + 1)[starts] % prime


def level(size: int, most: int) -> int:
    """The smallest power of two that cuts ``size`` into at most ``most`` steps."""
    return max(0, (max(size, 1) - 1) // most).bit_length()


class Marks(NamedTuple):
    """A fingerprint taken apart: prefix hashes at the grid's steps, and place, prefix hash and depth of every cut.

    A cut of depth d is also one of every level up to d.
    """

    size: int
    level: int
    whole: str
    grid: np.ndarray
    places: np.ndarray
    hashes: np.ndarray
    depths: np.ndarray

    @classmethod
    def read(cls, text: str) -> Marks:
        size, own, whole, *parts = text.split("-")
        kinds = (">u4", ">u4", ">u4", "u1")
        return cls(int(size, 16), int(own, 16), whole, *(np.frombuffer(bytes.fromhex(part), dtype=kind).astype(np.int64) for part, kind in zip(parts, kinds)))


def fingerprint(text: str) -> str:
    """Length, level, whole hash, then the marks, in hexadecimal."""
    hashes = PrefixHashes(np.frombuffer(text.encode("utf-32-le"), dtype="<u4"))
    size, own, step = hashes.size, level(hashes.size, CUTS), 1 << level(hashes.size, GRID_MARKS)
    windows = hashes.windows(WINDOW)
    # Of equal windows in a row only the first may cut.
    windows[1:][windows[1:] == windows[:-1]] = 1
    places = np.flatnonzero(windows & np.uint64((1 << own) - 1) == 0)
    while len(places) > 2 * CUTS:
        own += 1
        places = places[windows[places] & np.uint64((1 << own) - 1) == 0]
    lowest = windows[places] & (~windows[places] + np.uint64(1))
    depths = np.bitwise_count(lowest - np.uint64(1))
    parts = [hashes.sums[0][step::step].astype(">u4"), places.astype(">u4"), hashes.sums[0][places].astype(">u4"), depths.astype("u1")]
    return "-".join([f"{size:x}", f"{own:x}", f"{hashes.span(0, size):016x}", *(part.tobytes().hex() for part in parts)])


def agreeing_start(one: Marks, other: Marks) -> tuple[int, int]:
    """The last place on both grids up to which the texts agree, and the prefix hash there."""
    steps = [level(marks.size, GRID_MARKS) for marks in (one, other)]
    grids = [marks.grid[(1 << max(steps) - step) - 1 :: 1 << max(steps) - step] for marks, step in zip((one, other), steps)]
    low, high = 0, min(map(len, grids))
    while low < high:
        middle = (low + high + 1) // 2
        low, high = (middle, high) if grids[0][middle - 1] == grids[1][middle - 1] else (low, middle - 1)
    return low << max(steps), int(grids[0][low - 1]) if low else 0


def likeness(one: str, other: str) -> float:
    """What two texts have in common as a share of the longer: 1 for equal texts, 0 if no span between marks is in both."""
    if one == other:
        return 1.0
    both = Marks.read(one), Marks.read(other)
    start, at_start = agreeing_start(*both)
    coarse, places, sums, shifts, between = max(marks.level for marks in both), [], [], [], []
    for marks in both:
        stay = (marks.depths >= coarse) & (marks.places > start)
        ends = np.concatenate([[start], marks.places[stay], [marks.size]])
        # The whole text's hash begins with its part for the first prime.
        known = np.concatenate([[at_start], marks.hashes[stay], [int(marks.whole, 16) >> 31]]).astype(np.uint64)
        places.append(ends.tolist())
        sums.append(known.tolist())
        shifts.append(powers(INVERSES[0], PRIMES[0], int(ends.max()) + 1)[ends].tolist())
        between.append(list(zip(np.diff(ends).tolist(), spans(known[:-1], known[1:], ends[:-1]).tolist())))
    where: dict[tuple[int, int], list[int]] = {}
    for k, span in enumerate(between[1]):
        where.setdefault(span, []).append(k)

    def same(i: int, j: int, count: int) -> bool:
        """Whether so many spans from these marks on are the same text."""
        one, other = ((places[side][k + count] - places[side][k], (sums[side][k + count] - sums[side][k]) * shifts[side][k] % PRIMES[0]) for side, k in ((0, i), (1, j)))
        return one == other

    common, i, j = start, 0, 0
    while i < len(between[0]):
        known = where.get(between[0][i], ())
        at = bisect_left(known, j)
        if at == len(known):
            i += 1
            continue
        j = known[at]
        low, high = 1, min(len(between[0]) - i, len(between[1]) - j)
        while low < high:
            middle = (low + high + 1) // 2
            low, high = (middle, high) if same(i, j, middle) else (low, middle - 1)
        common += places[0][i + low] - places[0][i]
        i, j = i + low, j + low
    return common / max(marks.size for marks in both)


def edited(text: str, following: str) -> str:
    """``text`` with its last quarter replaced by as much of the beginning of ``following``."""
    quarter = len(text) // 4
    return text[: len(text) - quarter] + following[:quarter]


def with_following(docs: DataFrame, per_range: int = 16 * 1024 * 1024) -> DataFrame:
    """Documents in ranges of ascending ``doc_id``, each range closed by a copy of the document after it.

    ``guest`` marks the copies.  The last range is closed by the first document.
    Rows without an id come first; rows with equal ids are ordered by text.
    """
    count = groups_for(text_bytes(docs), per_range)
    cuts = docs.where("doc_id is not null").agg(F.percentile_approx("doc_id", F.lit([k / count for k in range(1, count)] or [1.0]), 100 * count)).first()[0] or []
    cuts = sorted(set(cuts)) if count > 1 else []
    # The number of cuts at or below the id, by the cuts' places in one sorted array.
    place = F.size(F.filter(F.lit(cuts), lambda cut: cut <= F.col("doc_id"))) if cuts else F.lit(0)
    place = F.when(F.col("doc_id").isNull(), 0).otherwise(place)
    ranged = docs.withColumn("range", place)
    heads = sorted((tuple(row) for row in ranged.groupBy("range").agg(F.min("doc_id"), F.max(F.col("doc_id").isNull())).collect()), key=lambda row: row[0])
    if not heads:
        return ranged.withColumn("guest", F.lit(False))
    guests = [(None if row[2] else row[1], heads[k - 1][0]) for k, row in enumerate(heads)]
    sent = docs.sparkSession.createDataFrame(guests, f"head {docs.schema['doc_id'].dataType.simpleString()}, range int")
    # One row for each range: as few as the partitions.
    first = ranged.drop("range").join(F.broadcast(sent), F.col("doc_id").eqNullSafe(F.col("head")))
    first = first.groupBy("range").agg(F.min("text").alias("text"), F.first("doc_id").alias("doc_id"))
    rows = ranged.withColumn("guest", F.lit(False)).unionByName(first.withColumn("guest", F.lit(True)))
    return rows.repartition(max(count, len(heads)), "range").sortWithinPartitions("range", "guest", "doc_id", "text")


def compared(docs: DataFrame) -> DataFrame:
    """Every document's fingerprint, its edited text's, and their likeness and the next document's."""
    ship_package(docs.sparkSession)

    def step(batches):
        held = None
        for batch in (piece for whole in batches for piece in slices(whole)):
            rows, ids = [], []
            for doc_id, text, guest in zip(batch.column("doc_id"), batch.column("text").to_pylist(), batch.column("guest").to_pylist()):
                own_print = fingerprint(text)
                if held is not None:
                    changed = edited(held[1], text)
                    own = fingerprint(changed)
                    ids.append(held[0])
                    rows.append((len(held[1]), hashlib.sha256(changed.encode()).hexdigest(), held[2], own, likeness(held[2], own), likeness(held[2], own_print)))
                held = None if guest else (doc_id, text, own_print)
            kinds = [pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]
            columns = list(zip(*rows)) or [()] * 6
            yield pa.RecordBatch.from_arrays([pa.array([x.as_py() for x in ids], batch.column("doc_id").type), *(pa.array(x, kind) for x, kind in zip(columns, kinds))], ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"])

    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
    return with_following(texts(docs)).mapInArrow(step, schema)


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of all documents and of their edited texts."""
    return compared(read_table(spark, tables_dir, "documents"))
