"""Lines that repeat or nearly repeat an earlier line of the corpus.

A line is the set of its lower-case words.  Two lines match if their sets'
Jaccard similarity is ``SIMILARITY`` or more, and a line goes if it matches any
line before it (smaller ``doc_id``, or earlier in the same document), judged on
the corpus as it came.

The join is exact.  Each set is ordered by the words' rarity over all lines;
matching sets must share a word among their first few (the prefix), have
similar sizes, and leave room behind the shared word for enough others.  Only
pairs that pass all three are compared in full.  Equal sets are merged first.
A line looks back only until ``PARTNERS`` earlier lines pass the filters, and is
compared with the likeliest first.  The few lines for which all of these turn
out too different, though there may be more, look back ``FURTHER`` times as far,
through finer filters, and so on until none is left.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sluice.llm.common import LOWER, SPACES, bitmap, flat, in_bitmap, map_batches, mix, read_table, saved, span_hashes, texts, word_spans
from sluice.operators import bounded_broadcast
from sluice.workspace import ship_package

SIMILARITY = 0.8
RARITY_BITS = 18
SKETCH = ["sketch0", "sketch1", "sketch2", "sketch3"]
PARTNERS = 4
FURTHER = 16
# Lines of more words than this use the whole sketch from the start.
SHORT = 64
# Rows of the word index that a task works on at a time.
INDEX_ROWS = 100_000


def words_of(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Every word's hash and where it begins, where each text begins, and all line breaks."""
    data, offsets = flat(column)
    data = LOWER[data]
    starts, ends, _ = word_spans(data, offsets)
    return span_hashes(data, starts, ends), starts, offsets, np.flatnonzero(data == 10)


def slots(words: np.ndarray) -> np.ndarray:
    return (words >> np.uint64(64 - RARITY_BITS)).astype(np.int64)


def rarity(docs: DataFrame) -> np.ndarray:
    """The rank of each hash slot by how often its words occur in all documents: a table of fixed size."""

    def step(batch: pa.RecordBatch):
        counts = np.bincount(slots(words_of(batch.column("text"))[0]), minlength=1 << RARITY_BITS)
        at = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(counts[at])], ["slot", "n"])

    rows = map_batches(docs, step, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
    counts, ranks = np.zeros(1 << RARITY_BITS, dtype=np.int64), np.empty(1 << RARITY_BITS, dtype=np.uint64)
    counts[np.asarray(rows["slot"])] = np.asarray(rows["n"])
    ranks[np.argsort(counts, kind="stable")] = np.arange(1 << RARITY_BITS)
    return ranks


class LineSets(NamedTuple):
    """The distinct words of every line of a batch, rarest first.

    ``words`` holds the lines' words end to end and ``edges`` where each line
    begins.  A word is 64 bits: its slot's rank and the rest of its hash, so words
    in order are words by rarity.  ``ids`` tells sets apart, ``text`` and
    ``number`` name a line's text and its number in it.
    """

    ids: np.ndarray
    words: np.ndarray
    edges: np.ndarray
    text: np.ndarray
    number: np.ndarray

    @classmethod
    def of(cls, column: pa.Array, ranks: np.ndarray) -> LineSets:
        words, starts, offsets, breaks = words_of(column)
        first = np.union1d(offsets[:-1], breaks + 1)
        line = np.searchsorted(first, starts, side="right") - 1
        # Numbers in the words' order fit beside the line's.
        known, code = np.unique((ranks[slots(words)] << np.uint64(64 - RARITY_BITS)) | (words & np.uint64((1 << 64 - RARITY_BITS) - 1)), return_inverse=True)
        keys = np.sort((line << 32) | code)
        keys = keys[np.diff(keys, prepend=-1) != 0]
        line, words = keys >> 32, known[keys & 0xFFFFFFFF]
        edges = np.flatnonzero(np.diff(line, prepend=-1))
        mixed, own = mix(words + np.uint64(1)), line[edges]
        text = np.searchsorted(offsets, first[own], side="right") - 1
        number = np.searchsorted(breaks, first[own]) - np.searchsorted(breaks, offsets[text])
        return cls(np.add.reduceat(mixed, edges) if len(edges) else mixed, words, np.append(edges, len(line)), text, number)

    def lists(self, rows: np.ndarray, size: np.ndarray) -> pa.ListArray:
        """The first ``size`` words of some lines."""
        return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(size)), pa.int32()), pa.array(self.words[spread(self.edges[rows], size)].view(np.int64)))


def line_sets(docs: DataFrame, ranks: Broadcast, similarity: float) -> DataFrame:
    """Every distinct set of words with its first place: ``id, place, n, prefix, sketch``.

    ``n`` counts its words and ``prefix`` holds the rarest, of which two matching
    sets share one.  The sketch flips a bit for each word: sets differ in at
    least as many words as their sketches in bits.  That also holds for the
    exclusive or of its four parts.
    """

    def step(batch: pa.RecordBatch):
        sets = LineSets.of(batch.column("text"), ranks.value)
        size, mixed = np.diff(sets.edges), mix(mix(sets.words))
        bit, part = np.uint64(1) << (mixed & np.uint64(63)), (mixed >> np.uint64(6)) & np.uint64(3)
        sketch = [(np.bitwise_xor.reduceat(np.where(part == k, bit, np.uint64(0)), sets.edges[:-1]) if len(size) else mixed).view(np.int64) for k in range(4)]
        # Of equal sets the one with the first place goes on, so a common line leaves a task once.
        rank = np.empty(batch.num_rows, dtype=np.int64)
        rank[np.asarray(pc.sort_indices(batch.column("doc_id")))] = np.arange(batch.num_rows)
        order = np.lexsort((sets.number, rank[sets.text], sets.ids))
        order = order[np.append(True, np.diff(sets.ids[order]) != 0)[: len(order)]]
        place = pa.StructArray.from_arrays([batch.column("doc_id").take(pa.array(sets.text[order])), pa.array(sets.number[order], pa.int32())], ["doc_id", "line"])
        size = size[order]
        prefix = sets.lists(order, size - np.ceil(size * similarity - 1e-9).astype(np.int64) + 1)
        parts = pa.StructArray.from_arrays([pa.array(x[order]) for x in sketch], SKETCH)
        yield pa.RecordBatch.from_arrays([pa.array(sets.ids[order].view(np.int64)), place, pa.array(size, pa.int32()), prefix, parts], ["id", "place", "n", "prefix", "sketch"])

    schema = f"id long, place struct<doc_id:{docs.schema['doc_id'].dataType.simpleString()},line:int>, n int, prefix array<bigint>, sketch struct<{','.join(f'{name}:bigint' for name in SKETCH)}>"
    return saved(map_batches(docs, step, schema).groupBy("id").agg(F.min("place").alias("place"), *[F.first(name).alias(name) for name in ("n", "prefix", "sketch")]), "line-sets")


def words_of_sets(docs: DataFrame, ranks: Broadcast, sets: DataFrame) -> DataFrame:
    """``id, words``: all words of these ``sets`` (``id, place``), and of a few others.

    Only documents in which one of the sets has its first place are taken apart.
    """
    send, where = docs.sparkSession.sparkContext.broadcast, F.xxhash64(F.col("doc_id"))
    wanted, holders = send(bitmap(sets.select(F.col("id").alias("hash")))), send(bitmap(sets.select("place.doc_id").select(where.alias("hash"))))

    def step(batch: pa.RecordBatch):
        batch = batch.filter(pa.array(in_bitmap(holders.value, np.asarray(batch.column("at")))))
        sets = LineSets.of(batch.column("text"), ranks.value)
        ids, rows = np.unique(sets.ids, return_index=True)
        rows = rows[in_bitmap(wanted.value, ids)]
        yield pa.RecordBatch.from_arrays([pa.array(sets.ids[rows].view(np.int64)), sets.lists(rows, np.diff(sets.edges)[rows])], ["id", "words"])

    return saved(map_batches(docs.withColumn("at", where), step, "id long, words array<bigint>").groupBy("id").agg(F.first("words").alias("words")), "line-words")


def whole_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of an index in larger parts, cut only between words."""
    held, rows = [], 0
    for batch in batches:
        if batch.num_rows:
            held.append(batch)
            rows += batch.num_rows
            word = np.asarray(batch.column("word"))
            stop = int(np.searchsorted(word, word[-1]))
            if rows >= INDEX_ROWS and stop:
                yield pa.Table.from_batches([*held[:-1], batch.slice(0, stop)])
                held, rows = [batch.slice(stop)], batch.num_rows - stop
    if held:
        yield pa.Table.from_batches(held)


class Filters:
    """Tells which pairs of an index's rows pass the length, positional and sketch filters."""

    def __init__(self, rows: pa.Table, similarity: float, short: int):
        self.short = short
        packed = np.asarray(rows["size"])
        self.size, self.at, self.similarity = packed >> 16, packed & 0xFFFF, similarity
        self.parts = np.stack([np.asarray(rows[name]) for name in SKETCH], axis=1).view(np.uint64)
        self.whole = np.bitwise_xor.reduce(self.parts, axis=1)

    def apart(self, one: np.ndarray, other: np.ndarray) -> np.ndarray:
        """In how many words two lines differ at least."""
        apart = np.bitwise_count(self.whole[one] ^ self.whole[other]).astype(np.int32)
        long = np.flatnonzero(np.minimum(self.size[one], self.size[other]) > self.short)
        apart[long] = np.bitwise_count(self.parts[one[long]] ^ self.parts[other[long]]).sum(axis=1, dtype=np.int32)
        return apart

    def passed(self, one: np.ndarray, other: np.ndarray) -> np.ndarray:
        size, at = self.size, self.at
        both = size[one] + size[other]
        shared = np.ceil(self.similarity / (1 + self.similarity) * both - 1e-9).astype(np.int64)
        # Places are capped at 65,535; past that the positional filter lets everything through.
        room = np.minimum(at[one], at[other]) + np.minimum(size[one] - at[one], size[other] - at[other])
        room = np.where(np.maximum(at[one], at[other]) < 0xFFFF, room, shared)
        ok = (np.minimum(size[one], size[other]) >= shared) & (room >= shared)
        rows = np.flatnonzero(ok)
        ok[rows] = self.apart(one[rows], other[rows]) <= (both - 2 * shared)[rows]
        return ok


def nearest(index: DataFrame, similarity: float, most: int, short: int) -> DataFrame:
    """For each open line ``later`` the nearest ``earlier`` ones that pass the filters, at most ``most`` for each prefix word.

    ``apart`` tells in how many words they differ at least, and ``more`` whether
    the search stopped before the first line.

    ``index`` has a row for each prefix word of each line, a word's rows
    together and in order of place; ``size`` holds a line's words and the
    prefix word's place among them.  Lines of up to ``short`` words have one
    part of the sketch only.
    """

    def step(batches):
        for part in whole_words(batches):
            word, ids = np.asarray(part["word"]), np.asarray(part["id"])
            pairs, found, rows, back = Filters(part, similarity, short), [], np.flatnonzero(part["open"]), 0
            partners = np.zeros(len(word), dtype=np.int64)
            while len(rows):
                back += 1
                rows = rows[rows >= back]
                rows = rows[word[rows] == word[rows - back]]
                ok = rows[pairs.passed(rows, rows - back)]
                found.append((ok, ok - back))
                partners[ok] += 1
                rows = rows[partners[rows] < most]
            later, earlier = (np.concatenate([pair[k] for pair in found] or [rows]) for k in (0, 1))
            yield pa.RecordBatch.from_arrays([pa.array(ids[later]), pa.array(ids[earlier]), pa.array(pairs.apart(later, earlier)), pa.array(partners[later] == most)], ["later", "earlier", "apart", "more"])

    return saved(index.mapInArrow(step, "later long, earlier long, apart int, more boolean"), "line-partners")


def spread(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The numbers from each start on, as many as its count, end to end."""
    return np.arange(counts.sum()) + np.repeat(starts - (np.cumsum(counts) - counts), counts)


def matched(docs: DataFrame, sets: DataFrame, ranks: Broadcast, similarity: float = SIMILARITY) -> DataFrame:
    """The ``id`` of every one of the ``sets`` of ``docs`` that matches an earlier one."""
    ship_package(sets.sparkSession)
    # Below this size only equal sets can match.
    least = int(similarity / (1 - similarity) + 1e-9)

    def index(rows: DataFrame, short: int) -> DataFrame:
        """A row for each prefix word of each line."""
        parts = [F.col(f"sketch.{name}") for name in SKETCH]
        whole = parts[0].bitwiseXOR(parts[1]).bitwiseXOR(parts[2]).bitwiseXOR(parts[3])
        sketch = [F.when(F.col("n") > short, part).otherwise(whole if part is parts[0] else F.lit(0).cast("long")).alias(name) for name, part in zip(SKETCH, parts)]
        rows = rows.select("place.*", "id", *sketch, "n", "open", F.posexplode("prefix").alias("at", "word"))
        packed = F.shiftleft(F.col("n").cast("long"), 16) + F.least("at", F.lit(0xFFFF))
        return rows.select("word", "doc_id", "line", "id", packed.alias("size"), *SKETCH, "open")

    def dealt(rows: DataFrame) -> DataFrame:
        return rows.repartition("word").sortWithinPartitions("word", "doc_id", "line").drop("doc_id", "line")

    def verified(pairs: DataFrame, words: DataFrame) -> DataFrame:
        """Every later line's ``id`` and whether one of its pairs is a match."""
        a, b = (words.select(F.col("id").alias(side), F.col("words").alias(name)) for side, name in (("later", "a"), ("earlier", "b")))
        both = pairs.join(a, "later").join(b, "earlier").withColumn("shared", F.size(F.array_intersect("a", "b")))
        match = F.col("shared") >= similarity * (F.size("a") + F.size("b") - F.col("shared")) - 1e-9
        return saved(both.groupBy(F.col("later").alias("id")).agg(F.max(match).alias("found")), "line-matches")

    sets = sets.where(F.col("n") >= least)
    rows, most, short, found = index(sets.withColumn("open", F.lit(True)), SHORT), PARTNERS, SHORT, []
    while True:
        partners = nearest(dealt(rows), similarity, most, short)
        named = partners.select(F.explode(F.array("later", "earlier")).alias("id")).distinct()
        words = words_of_sets(docs, ranks, saved(sets.select("id", "place").join(named, "id"), "lines-compared"))
        likeliest = partners.groupBy("later").agg(F.min_by("earlier", "apart").alias("earlier"), F.max("more").alias("more"))
        first = verified(likeliest.select("later", "earlier"), words)
        undecided = first.where("not found").select(F.col("id").alias("later"))
        second = verified(partners.join(undecided, "later", "left_semi").select("later", "earlier").distinct(), words)
        found += [each.where("found").select("id") for each in (first, second)]
        # Lines whose partners were all too different, though there may be more.
        left = saved(second.where("not found").join(likeliest.where("more").select(F.col("later").alias("id")), "id", "left_semi").select("id", F.lit(True).alias("open")), "lines-left")
        if left.isEmpty():
            return reduce(DataFrame.union, found)
        most, short = most * FURTHER, 0
        marked = sets.join(bounded_broadcast(left), "id", "left").withColumn("open", F.coalesce("open", F.lit(False)))
        asked = bounded_broadcast(sets.join(bounded_broadcast(left), "id", "left_semi").select(F.explode("prefix").alias("word")).distinct())
        rows = index(marked, short).join(asked, "word", "left_semi")


def kept_lines(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``doc_id`` and ``lines``: the numbers (from 0) of each document's lines that stay, lines without words left out."""
    docs = texts(docs).where("doc_id is not null")
    ranks = docs.sparkSession.sparkContext.broadcast(rarity(docs))
    sets = line_sets(docs, ranks, similarity)
    kept = sets.join(matched(docs, sets, ranks, similarity), "id", "left_anti")
    return kept.groupBy("place.doc_id").agg(F.sort_array(F.collect_list("place.line")).alias("lines"))


def without_repeats(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``docs`` with repeated lines taken out of ``text``; other columns stay as they are.

    Lines without words stay.  A document without an id is left alone.  If rows
    share an id, a line number that stays in one stays in all.  A document may
    end up empty.
    """
    others = F.struct(*[F.col(f"`{name}`") for name in docs.columns if name != "text"]).alias("others")
    rows = docs.select("doc_id", "text", others).join(kept_lines(docs, similarity), "doc_id", "left")

    def step(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        out = []
        for known, text, lines in zip(batch.column("doc_id").is_valid().to_pylist(), batch.column("text").to_pylist(), batch.column("lines").to_pylist()):
            if known and text is not None:
                stay = set(lines or ())
                text = "\n".join([line for number, line in enumerate(text.split("\n")) if number in stay or not line.strip(SPACES.decode())])
            out.append(text)
        yield pa.RecordBatch.from_arrays([pa.array(out, pa.string()), batch.column("others")], ["text", "others"])

    edited = map_batches(rows, step, StructType([rows.schema["text"], rows.schema["others"]]))
    return edited.select(*[F.col("text") if name == "text" else F.col(f"others.`{name}`") for name in docs.columns])


def repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document its number of lines with words, and which lines stay."""
    docs = read_table(spark, tables_dir, "documents")
    words = F.size(F.filter(F.split(F.coalesce("text", F.lit("")), "\n", -1), lambda line: line.rlike("[^ \\t\\r\\x0B\\f]")))
    kept = kept_lines(docs)
    return docs.select("doc_id", words.alias("n_lines")).join(kept, "doc_id", "left").select("doc_id", "n_lines", (F.col("n_lines") - F.coalesce(F.size("lines"), F.lit(0))).alias("n_removed"), F.coalesce("lines", F.array().cast("array<int>")).alias("kept_lines"))
