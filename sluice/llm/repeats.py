"""Byte spans that repeat earlier text anywhere in the corpus.

Every byte goes that lies in a string of ``LENGTH`` bytes which also starts
earlier (smaller ``doc_id``, or earlier in the same document).

Each such string is assigned to one anchor: the place in it whose next
``GRAM`` bytes have the smallest hash.  Equal strings have their anchors at the
same distance, so only the suffixes that start at anchors need sorting.
Anchors whose first bytes occur once in the corpus are screened out.  Tasks
sort their suffixes and exchange them as front-coded runs: each suffix with the
length it shares with the one before and the rest of its bytes.  A loser tree
that keeps these lengths merges the runs without comparing known prefixes
again.  In the merged order, suffixes that share enough bytes stand together,
and the bytes before their anchors tell which whole strings are equal.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.common import bitmap, flat, groups_for, in_bitmap, map_batches, mix, read_table, saved, span_hashes, text_bytes, texts
from sluice.workspace import ship_package

LENGTH = 100
GRAM = 32
PLACES = LENGTH - GRAM + 1
GROUP_BYTES = 32 * 1024 * 1024


def anchors(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of strings with one anchor: first and last start, the anchor and the hash of its first bytes."""
    count = len(data) - LENGTH + 1
    if count <= 0:
        return (np.empty(0, dtype=np.int64),) * 3 + (np.empty(0, dtype=np.uint64),)
    grams = np.arange(len(data) - GRAM + 1)
    hashes = span_hashes(data, grams, grams + GRAM)
    least, width = (hashes & np.uint64(0xFFFFFFFF00000000)) | grams.astype(np.uint64), 1
    while 2 * width <= PLACES:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    least = np.minimum(least[:count], least[PLACES - width : PLACES - width + count])
    anchor = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
    # A string must end within its text.
    inside = np.zeros(len(data) + 1, dtype=np.int32)
    long = np.diff(offsets) >= LENGTH
    np.add.at(inside, offsets[:-1][long], 1)
    np.add.at(inside, offsets[1:][long] - LENGTH + 1, -1)
    anchor[np.cumsum(inside)[:count] == 0] = -1
    first = np.flatnonzero(np.diff(anchor, prepend=-2))
    last = np.append(first[1:], count) - 1
    real = anchor[first] >= 0
    first, last = first[real], last[real]
    return first, last, anchor[first], hashes[anchor[first]]


def screen(docs: DataFrame) -> np.ndarray:
    """A bitmap of fixed size with the slots of all anchor hashes that occur more than once."""

    def step(batch: pa.RecordBatch):
        found, counts = np.unique(anchors(*flat(batch.column("text")))[3], return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(np.minimum(counts, 2).astype(np.int32))], ["hash", "n"])

    repeated = map_batches(docs, step, "hash long, n int").groupBy("hash").agg(F.sum("n").alias("n")).where("n > 1")
    return bitmap(repeated)


RUN = "bucket int, shared binary, sizes binary, rest binary, left_sizes binary, left binary, doc_id array<long>, start array<long>"


def runs(docs: DataFrame, buckets: int) -> DataFrame:
    """Sorted, front-coded runs of suffixes, and rows without ``shared`` for strings that repeat within a task's slice."""
    seen = docs.sparkSession.sparkContext.broadcast(screen(docs))

    def step(batch: pa.RecordBatch):
        data, offsets = flat(batch.column("text"))
        first, last, anchor, hashes = anchors(data, offsets)
        open_ = in_bitmap(seen.value, hashes)
        first, last, anchor, hashes = (x[open_] for x in (first, last, anchor, hashes))
        text = np.searchsorted(offsets, first, side="right") - 1
        ids, start, raw = np.asarray(batch.column("doc_id"))[text], first - offsets[text], data.tobytes()
        rows = sorted(zip((mix(hashes) % np.uint64(buckets)).tolist(), [raw[a:b] for a, b in zip(anchor.tolist(), (last + LENGTH).tolist())], [raw[a:b] for a, b in zip(first.tolist(), anchor.tolist())], ids.tolist(), start.tolist()))
        kept, copies, before = [], [], None
        for row in rows:
            (copies if row[:3] == before else kept).append(row)
            before = row[:3]
        edges = np.flatnonzero(np.diff([row[0] for row in kept], prepend=-1, append=buckets)) if kept else []
        out = [front_coded(kept[a:b]) for a, b in zip(edges, edges[1:])]
        if copies:
            # Nothing to merge here; any bucket can pass them on.
            out.append((copies[0][0], None, np.array([len(x[1]) + len(x[2]) for x in copies], dtype=np.uint8).tobytes(), None, None, None, [x[3] for x in copies], [x[4] for x in copies]))
        kinds = [pa.int32(), *[pa.binary()] * 5, *[pa.list_(pa.int64())] * 2]
        yield pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(list(zip(*out)) or [()] * 8, kinds)], [x.split()[0] for x in RUN.split(", ")])

    return map_batches(docs, step, RUN)


def common(one: bytes, other: bytes, known: int) -> int:
    """Length of the common prefix, of which ``known`` bytes are known to agree."""
    size = min(len(one), len(other))
    change = int.from_bytes(one[known:size]) ^ int.from_bytes(other[known:size])
    return size - (change.bit_length() + 7) // 8


def front_coded(rows: list[tuple]) -> tuple:
    suffixes = [row[1] for row in rows]
    shared = [0, *(common(a, b, 0) for a, b in zip(suffixes, suffixes[1:]))]
    sizes, left_sizes = (bytes(len(row[k]) for row in rows) for k in (1, 2))
    return rows[0][0], bytes(shared), sizes, zstandard.compress(b"".join(x[n:] for x, n in zip(suffixes, shared))), left_sizes, zstandard.compress(b"".join(row[2] for row in rows)), [row[3] for row in rows], [row[4] for row in rows]


def decoded(shared: bytes, sizes: bytes, rest: bytes):
    """A run's suffixes in order, each with the length it shares with the one before."""
    suffix, at = b"", 0
    for same, size in zip(shared, sizes):
        suffix = suffix[:same] + rest[at : at + size - same]
        at += size - same
        yield suffix, same


def merged(sources: list) -> tuple[list[int], list[int]]:
    """Merge sorted runs: the run of each suffix in the merged order, and the length it shares with the one before.

    A loser tree whose entries keep how much they share with the last suffix
    that left it.  Of two entries the one that shares more is the smaller; only
    equal lengths need a comparison, and that begins behind them.
    """
    width = 1 << max(0, len(sources) - 1).bit_length()
    heads = [next(source, None) for source in sources] + [None] * (width - len(sources))
    suffixes, shares = [x and x[0] for x in heads], [0] * width
    losers = [0] * width

    def play(one: int, other: int) -> tuple[int, int]:
        """Winner and loser; the loser's share becomes that with the winner."""
        a, b = suffixes[one], suffixes[other]
        if a is None or b is None:
            return (other, one) if a is None else (one, other)
        if shares[one] != shares[other]:
            return (one, other) if shares[one] > shares[other] else (other, one)
        same = common(a, b, shares[one])
        if a[same : same + 1] <= b[same : same + 1]:
            shares[other] = same
            return one, other
        shares[one] = same
        return other, one

    winners = list(range(-width, width))
    winners[width:] = range(width)
    for node in range(width - 1, 0, -1):
        winners[node], losers[node] = play(winners[2 * node], winners[2 * node + 1])
    best, order, lengths = winners[1] if width > 1 else 0, [], []
    while suffixes[best] is not None:
        order.append(best)
        lengths.append(shares[best])
        suffixes[best], shares[best] = next(sources[best], (None, 0))
        node = (best + width) // 2
        while node:
            best, losers[node] = play(best, losers[node])
            node //= 2
    return order, lengths


def repeated_strings(table: pa.Table) -> pa.Table:
    """From one bucket's runs, the covered stretches ``doc_id, start, end`` of strings that start earlier elsewhere."""
    known = table.filter(pc.is_null(table["shared"]))
    sizes = np.frombuffer(b"".join(known["sizes"].to_pylist()), dtype=np.uint8).astype(np.int64)
    doc_id, start = (np.asarray(known[name].combine_chunks().flatten()) for name in ("doc_id", "start"))
    copies = pa.table({"doc_id": doc_id, "start": start, "end": start + sizes})
    table = table.filter(pc.is_valid(table["shared"]))
    if not len(table):
        return copies
    rows = table.select(["shared", "sizes", "rest", "left_sizes", "left"]).to_pylist()
    order, shared = merged([decoded(row["shared"], row["sizes"], zstandard.decompress(row["rest"])) for row in rows])
    run = np.array(order)
    # The k-th suffix taken from a run is its k-th row.
    row = np.empty(len(run), dtype=np.int64)
    row[np.argsort(run, kind="stable")] = np.arange(len(run))
    shared = np.array(shared)
    grouped = np.maximum(shared, np.append(shared[1:], 0)) >= GRAM
    size, left_size = (np.frombuffer(b"".join(x[name] for x in rows), dtype=np.uint8).astype(np.int64)[row] for name in ("sizes", "left_sizes"))
    left = np.frombuffer(b"".join(zstandard.decompress(x["left"]) for x in rows), dtype=np.uint8)
    left_end = np.cumsum(np.frombuffer(b"".join(x["left_sizes"] for x in rows), dtype=np.uint8), dtype=np.int64)[row]
    doc_id, start = (np.asarray(table[name].combine_chunks().flatten())[row] for name in ("doc_id", "start"))
    by_place = np.lexsort((start, doc_id))
    by_place = by_place[grouped[by_place]]
    size, left_size, left_end, doc_id, start = (x[by_place] for x in (size, left_size, left_end, doc_id, start))
    again, before = np.zeros((len(by_place), PLACES + 2), dtype=np.int8), np.zeros(len(by_place), dtype=np.uint64)
    for distance in range(PLACES):
        if distance:
            reach = left_size >= distance
            before[reach] = mix(before[reach] + left[left_end[reach] - distance] + np.uint64(1))
        own = np.flatnonzero((LENGTH - size <= distance) & (distance <= left_size))
        alike = np.cumsum(shared < LENGTH - distance)[by_place[own]].astype(np.uint64)
        _, earliest = np.unique(mix(before[own] ^ mix(alike)), return_index=True)
        again[own, distance + 1] = 1
        again[own[earliest], distance + 1] = 0
    # Neighbouring strings of one anchor that repeat make one stretch.
    change = np.diff(again, axis=1)
    (at, nearest), (_, farthest) = np.nonzero(change == 1), np.nonzero(change == -1)
    return pa.concat_tables([copies, pa.table({"doc_id": doc_id[at], "start": start[at] + left_size[at] - farthest + 1, "end": start[at] + left_size[at] - nearest + LENGTH})])


def repeated_spans(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``spans`` (start and end in bytes, overlapping or not) of all text that starts earlier elsewhere."""
    ship_package(docs.sparkSession)
    found = runs(docs, groups_for(text_bytes(docs), GROUP_BYTES)).groupBy("bucket").applyInArrow(repeated_strings, "doc_id long, start long, end long")
    return saved(found, "repeated-spans").groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("spans"))


def without_repeats(docs: DataFrame) -> DataFrame:
    """``doc_id, kept`` (the remaining bytes), ``n_bytes, n_removed, n_spans`` of every document.

    Ids are whole numbers; a document without one is kept whole and removes nothing elsewhere.
    """
    rows = texts(docs)
    marked = rows.join(repeated_spans(rows.where("doc_id is not null")), "doc_id", "left")

    def step(batch: pa.RecordBatch):
        out = []
        for text, spans in zip(batch.column("text").to_pylist(), batch.column("spans").to_pylist()):
            raw = text.encode()
            kept, end, removed, number = [], 0, 0, 0
            for span in sorted((x["start"], x["end"]) for x in spans or ()):
                if span[0] > end or not number:
                    kept.append(raw[end : span[0]])
                    number += 1
                    end = span[0]
                removed += max(0, span[1] - end)
                end = max(end, span[1])
            out.append((b"".join([*kept, raw[end:]]), len(raw), removed, number))
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *(pa.array(x, kind) for x, kind in zip(zip(*out), [pa.binary(), *[pa.int64()] * 3]))], ["doc_id", "kept", "n_bytes", "n_removed", "n_spans"])

    return map_batches(marked, step, "doc_id long, kept binary, n_bytes long, n_removed long, n_spans long")


def repeated_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document repeats earlier text, and the checksum of what remains."""
    rows = without_repeats(read_table(spark, tables_dir, "documents"))
    return rows.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
