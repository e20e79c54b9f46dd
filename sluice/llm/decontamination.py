"""Benchmark decontamination: training passages that give away a test item.

The test items form a BM25 index, and every passage of every document is a
query to it.  Impacts are divided by the item's own score, so a match's score
is the share of the item's informative words that the passage holds, and one
threshold suits all items.  Whole passages are passed over when the largest
impacts of their words can't reach the threshold; the others go through
block-max WAND, which returns every item above it.  A retrieved item counts
only if the word sequences of both its question and its answer (its last
quarter) are in the passage.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DoubleType, StructField, StructType

from sluice.llm.common import LOWER, flat, groups_for, map_batches, read_table, span_hashes, text_bytes, texts, word_spans

THRESHOLD = 0.6
OVERLAP = 0.8
SHINGLE = 5
BLOCK = 64
# Terms in over this share of the items are common: together they add no more than the most that any one item draws from them.
COMMON = 0.04
INDEX_BYTES = 8 * 1024 * 1024
# Words are runs of ASCII letters and digits and of any non-ASCII characters.
IS_GAP = np.array([byte < 128 and not chr(byte).isalnum() for byte in range(256)])


def words_of(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word, and where each text's words begin (one more at the end)."""
    data, offsets = flat(column)
    data = LOWER[data]
    starts, ends, text = word_spans(data, offsets, IS_GAP)
    return span_hashes(data, starts, ends), np.searchsorted(text, np.arange(len(column) + 1))


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` words."""
    total = np.zeros(max(0, len(words) - size + 1), dtype=np.uint64)
    for k in range(size):
        total = total * np.uint64(0x9E3779B97F4A7C15) + words[k : k + len(total)]
    return total


def overlap(part: np.ndarray, passage: np.ndarray) -> float:
    """The share of ``part``'s word runs that the passage holds."""
    size = min(SHINGLE, len(part))
    return float(np.isin(shingles(part, size), shingles(passage, size)).mean())


@dataclass
class Index:
    """Postings of a block of test items: for each term the items holding it, their impacts and the blocks' maxima."""

    ids: list
    words: list[np.ndarray]
    terms: np.ndarray
    postings: list[tuple[list[int], list[float], list[float]]]
    limits: np.ndarray
    common_limit: float
    # The rarer terms' postings end to end: where each term's begin, the items, their impacts.
    rare_edges: np.ndarray
    rare_items: np.ndarray
    rare_impacts: np.ndarray

    @classmethod
    def build(cls, ids: list, items: list[str], k1: float = 1.2, b: float = 0.75) -> Index:
        hashes, edges = words_of(pa.array(items, pa.string()))
        words = [hashes[start:end] for start, end in zip(edges, edges[1:])]
        counts = [Counter(own.tolist()) for own in words]
        held = Counter(term for own in counts for term in own)
        mean = max(1.0, len(hashes) / max(1, len(items)))
        found: dict[int, list[tuple[int, float]]] = {term: [] for term in sorted(held)}
        for item, own in enumerate(counts):
            impacts = {term: math.log(1 + (len(items) - held[term] + 0.5) / (held[term] + 0.5)) * n * (k1 + 1) / (n + k1 * (1 - b + b * len(words[item]) / mean)) for term, n in own.items()}
            for term, impact in impacts.items():
                found[term].append((item, impact / sum(impacts.values())))
        postings = [([x for x, _ in rows], [x for _, x in rows], [max(x for _, x in rows[k : k + BLOCK]) for k in range(0, len(rows), BLOCK)]) for rows in found.values()]
        rare = [rows if len(rows) <= COMMON * len(items) else [] for rows in found.values()]
        edges = np.cumsum([0, *map(len, rare)])
        rare_items, rare_impacts = (np.array([row[k] for rows in rare for row in rows], dtype=kind) for k, kind in enumerate((np.int64, float)))
        drawn = 1 - np.bincount(rare_items, weights=rare_impacts, minlength=len(items))
        return cls(ids, words, np.array(list(found), dtype=np.uint64), postings, np.array([max(x[2]) for x in postings]), float(drawn.max()), edges, rare_items, rare_impacts)

    def search(self, terms: list[int], threshold: float) -> list[tuple[int, float]]:
        """All items whose score for the distinct ``terms`` reaches ``threshold``."""
        cursors, found = [[self.postings[term][0][0], 0, term] for term in terms], []
        while cursors:
            cursors.sort()
            bound, pivot = 0.0, None
            for k, (_, _, term) in enumerate(cursors):
                bound += self.limits[term]
                if bound >= threshold:
                    pivot = k
                    break
            if pivot is None:
                break
            item = cursors[pivot][0]
            while pivot + 1 < len(cursors) and cursors[pivot + 1][0] == item:
                pivot += 1
            block, until = 0.0, cursors[pivot + 1][0] if pivot + 1 < len(cursors) else len(self.ids)
            for cursor in cursors[: pivot + 1]:
                self.advance(cursor, item)
                if cursor[1] < len(self.postings[cursor[2]][0]):
                    items, _, maxima = self.postings[cursor[2]]
                    own = cursor[1] // BLOCK
                    block += maxima[own]
                    until = min(until, items[min(len(items), (own + 1) * BLOCK) - 1] + 1)
            if block >= threshold:
                score = sum(self.postings[term][1][at] for own, at, term in cursors[: pivot + 1] if own == item)
                if score >= threshold:
                    found.append((item, score))
                until = item + 1
            for cursor in cursors[: pivot + 1]:
                self.advance(cursor, max(until, item + 1))
            cursors = [x for x in cursors if x[1] < len(self.postings[x[2]][0])]
        return found

    def advance(self, cursor: list[int], item: int) -> None:
        """Move to the first posting at or after ``item``, block by block and then one by one."""
        items = self.postings[cursor[2]][0]
        at = cursor[1]
        while at < len(items) and items[min(len(items), (at // BLOCK + 1) * BLOCK) - 1] < item:
            at = (at // BLOCK + 1) * BLOCK
        while at < len(items) and items[at] < item:
            at += 1
        cursor[0], cursor[1] = (items[at] if at < len(items) else len(self.ids)), at


def matches_in(column: pa.Array, index: Index, threshold: float = THRESHOLD) -> list[tuple[int, int, float, float, float]]:
    """Text number, item number, score and both overlaps of every item given away."""
    words, edges = words_of(column)
    screen = np.zeros(1 << 16, dtype=bool)
    screen[index.terms & np.uint64(0xFFFF)] = True
    at = np.flatnonzero(screen[words & np.uint64(0xFFFF)])
    term = np.minimum(np.searchsorted(index.terms, words[at]), len(index.terms) - 1)
    same = index.terms[term] == words[at]
    at, term = at[same], term[same]
    # Passages overlap by half, and half of one holds the longest item.
    step = max(len(own) for own in index.words)
    first = np.concatenate([[0], np.cumsum(np.diff(edges) // step + 2)])
    count = np.diff(index.rare_edges)[term]
    asked = np.flatnonzero(count) if index.common_limit < threshold else np.arange(len(at))
    text = np.searchsorted(edges, at[asked], side="right") - 1
    passage = first[text] + (at[asked] - edges[text]) // step + 1
    if index.common_limit < threshold:
        keys = np.sort(np.concatenate([passage, passage - 1]) * len(index.terms) + np.concatenate([term[asked], term[asked]]))
        keys = keys[np.diff(keys, prepend=-1) > 0]
        passage, rare = keys // len(index.terms), keys % len(index.terms)
        count = np.diff(index.rare_edges)[rare]
        posting = np.arange(count.sum()) + np.repeat(index.rare_edges[rare] - np.cumsum(count) + count, count)
        pairs, own = np.unique(np.repeat(passage, count) * len(index.ids) + index.rare_items[posting], return_inverse=True)
        bound = np.bincount(own, weights=index.rare_impacts[posting], minlength=len(pairs)) + index.common_limit + 1e-9
        passage = pairs[bound >= threshold] // len(index.ids)
    else:
        passage = np.concatenate([passage, passage - 1])
    best: dict[tuple[int, int], tuple[float, float, float]] = {}
    for own in np.unique(passage).tolist():
        text = int(np.searchsorted(first, own, side="right") - 1)
        start = edges[text] + (own - first[text] - 1) * step
        start, end = max(start, edges[text]), min(start + 2 * step, edges[text + 1])
        held, terms = words[start:end], np.unique(term[slice(*np.searchsorted(at, (start, end)))]).tolist()
        for item, score in index.search(terms, threshold):
            answer = max(1, len(index.words[item]) // 4)
            shares = overlap(index.words[item][:-answer], held) if len(index.words[item]) > 1 else 1.0, overlap(index.words[item][-answer:], held)
            if min(shares) >= OVERLAP:
                best[text, item] = max(best.get((text, item), (0.0, 0.0, 0.0)), (score, *shares))
    return [(*key, *value) for key, value in sorted(best.items())]


def indexes(benchmark: DataFrame) -> Iterator[Broadcast[Index]]:
    """An index for each block of about ``INDEX_BYTES`` of items, so each stays small however many items there are.

    Items without words match nothing and are left out.
    """
    items = benchmark.where(F.coalesce("text", F.lit("")).rlike("[^\\x00-\\x2F\\x3A-\\x40\\x5B-\\x60\\x7B-\\x7F]")).select("item_id", "text").distinct()
    blocks = groups_for(text_bytes(items), INDEX_BYTES)
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).orderBy("item_id", "text").collect()
        if rows:
            yield benchmark.sparkSession.sparkContext.broadcast(Index.build([row["item_id"] for row in rows], [row["text"] for row in rows]))


def contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id, item_id, score, question_overlap, answer_overlap`` of every match."""
    names = ["doc_id", "item_id", "score", "question_overlap", "answer_overlap"]
    schema = StructType([StructField("doc_id", docs.schema["doc_id"].dataType), StructField("item_id", benchmark.schema["item_id"].dataType), *(StructField(name, DoubleType()) for name in names[2:])])
    item_type = to_arrow_type(schema["item_id"].dataType)
    found = docs.sparkSession.createDataFrame([], schema)
    for index in indexes(benchmark):

        def step(batch: pa.RecordBatch, index=index):
            rows = matches_in(batch.column("text"), index.value)
            text, item, *rest = zip(*rows) if rows else ([],) * 5
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(pa.array(text, pa.int64())), pa.array([index.value.ids[k] for k in item], item_type), *(pa.array(x, pa.float64()) for x in rest)], names)

        found = found.union(map_batches(texts(docs), step, schema))
    return found


def uncontaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs``, whole, that give no test item away."""
    for index in indexes(benchmark):

        def step(batch: pa.RecordBatch, index=index):
            found = {row[0] for row in matches_in(batch.column("text"), index.value)}
            yield batch.filter(pa.array([k not in found for k in range(batch.num_rows)]))

        docs = map_batches(docs, step, docs.schema)
    return docs


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents holding a test item, with the item and how much of it they hold."""
    return contaminated(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
