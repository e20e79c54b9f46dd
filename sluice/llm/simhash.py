"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has 64 bits, one for each bit that is set in over half of the
hashes of the text's word shingles.  Documents link when few bits differ.  The
fingerprint is split into blocks, two more than the bits that may differ; of
two linked fingerprints at least two whole blocks agree, so fingerprints are
grouped by every pair of blocks and the distance is checked inside each group.

Equal fingerprints are merged first.  A group yields one link for each
fingerprint, to the smallest id it reaches there, never all its pairs.  Groups
over ``MAX_GROUP`` fingerprints are linked through points midway between them.
"""

from __future__ import annotations

from functools import reduce
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.common import map_batches, read_table, saved, texts
from sluice.llm.components import components
from sluice.workspace import ship_package

WORDS = 4
DISTANCE = 4
SEED = 42
MAX_GROUP = 200_000


def fingerprint(text: str, words: int = WORDS) -> int:
    """The SimHash of a text; 0 without words.  Shorter texts are one shingle."""
    parts = text.encode().lower().split()
    if not parts:
        return 0
    joined, size = b" ".join(parts), min(words, len(parts))
    ends = list(accumulate(len(part) + 1 for part in parts))
    starts = [0, *ends]
    spans = zip(starts, ends[size - 1 :])
    total, counts = len(parts) - size + 1, np.zeros(64, dtype=np.int64)
    while hashes := [xxhash.xxh64_intdigest(joined[start : end - 1], SEED) for _, (start, end) in zip(range(1 << 16), spans)]:
        bits = np.unpackbits(np.array(hashes, dtype="<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.int64)
        if len(hashes) < 1 << 16:
            break
    return sum(1 << bit for bit in np.flatnonzero(2 * counts > total).tolist())


def fingerprints(docs: DataFrame, words: int = WORDS) -> DataFrame:
    """``doc_id`` and ``bits``, the fingerprint as a signed long."""

    def step(batch: pa.RecordBatch):
        found = np.array([fingerprint(text, words) for text in batch.column("text").to_pylist()], dtype=np.uint64)
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found.view(np.int64))], ["doc_id", "bits"])

    return map_batches(texts(docs), step, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, bits long")


def reached(bits: np.ndarray, distance: int) -> np.ndarray:
    """For fingerprints in order of preference, the first one each is connected to."""
    root, rest = np.arange(len(bits)), np.arange(len(bits))
    while len(rest):
        first, queue, rest = rest[0], [rest[0]], rest[1:]
        while queue and len(rest):
            near = np.bitwise_count(bits[rest] ^ bits[queue.pop()]) <= distance
            root[rest[near]] = first
            queue.extend(rest[near].tolist())
            rest = rest[~near]
    return root


def block_masks(distance: int) -> list[int]:
    edges = [64 * k // (distance + 2) for k in range(distance + 3)]
    blocks = [(1 << high) - (1 << low) for low, high in zip(edges, edges[1:])]
    return [(mask ^ (1 << 63)) - (1 << 63) for mask in (a | b for a, b in combinations(blocks, 2))]


def links(distinct: DataFrame, distance: int = DISTANCE) -> DataFrame:
    """Links ``a, b`` between the ids of near fingerprints (``doc_id, bits``, no two rows with equal bits)."""
    ship_package(distinct.sparkSession)
    keys = F.array(*(F.struct(F.lit(k).alias("k"), F.col("bits").bitwiseAND(F.lit(mask)).alias("block")) for k, mask in enumerate(block_masks(distance))))
    blocks = distinct.select("doc_id", "bits", F.explode(keys).alias("key"))
    crowded = saved(blocks.groupBy("key").count().where(F.col("count") > MAX_GROUP), "simhash-crowded")
    kind = distinct.schema["doc_id"].dataType.simpleString()

    def join(batches):
        for batch in batches:
            a, b = [], []
            for group in batch.column("members").to_pylist():
                root = reached(np.array([x["bits"] for x in group], dtype=np.int64).view(np.uint64), distance).tolist()
                for own, first in enumerate(root):
                    if own != first:
                        a.append(group[own]["doc_id"])
                        b.append(group[first]["doc_id"])
            yield pa.RecordBatch.from_arrays([pa.array(x, batch.column("members").type.value_type.field("doc_id").type) for x in (a, b)], ["a", "b"])

    if crowded.isEmpty():
        return members(blocks).mapInArrow(join, f"a {kind}, b {kind}").distinct()
    hot = blocks.join(crowded, "key", "left_semi").select("doc_id", "bits").distinct()
    return members(blocks.join(crowded, "key", "left_anti")).mapInArrow(join, f"a {kind}, b {kind}").union(midway_links(hot, distance)).distinct()


def members(blocks: DataFrame) -> DataFrame:
    return blocks.groupBy("key").agg(F.sort_array(F.collect_list(F.struct("doc_id", "bits"))).alias("members")).where(F.size("members") > 1).select("members")


def midway_links(distinct: DataFrame, distance: int) -> DataFrame:
    """The same links for one crowd, in work that grows with its size and not with its pairs.

    Two fingerprints are near exactly when some point lies within half the
    distance of one and the rest of it of the other.
    """
    half = distance // 2
    flips = [reduce(lambda x, bit: x ^ (1 << bit), chosen, 0) for n in range(distance - half + 1) for chosen in combinations(range(64), n)]
    near = distinct.select("doc_id", "bits", F.explode(F.lit([(x ^ (1 << 63)) - (1 << 63) for x in flips])).alias("flip"))
    near = near.select("doc_id", F.col("bits").bitwiseXOR(F.col("flip")).alias("point"), (F.bit_count("flip") <= half).alias("inner"))
    centres = near.where("inner").groupBy("point").agg(F.min("doc_id").alias("b"))
    return near.join(centres, "point").where("doc_id <> b").select(F.col("doc_id").alias("a"), "b")


def near_duplicates(docs: DataFrame, words: int = WORDS, distance: int = DISTANCE) -> DataFrame:
    """``doc_id, fingerprint, component_id`` of every document.

    The component is the smallest id reachable over links.  A document without
    an id gets its fingerprint's component but never names one.
    """
    rows = saved(fingerprints(docs, words), "simhash")
    distinct = saved(rows.where("doc_id is not null").groupBy("bits").agg(F.min("doc_id").alias("doc_id")), "simhash-distinct")
    found = components(links(distinct, distance))
    groups = distinct.join(found, distinct["doc_id"] == found["node"], "left").select("bits", F.coalesce("component", "doc_id").alias("component_id"))
    return rows.join(groups, "bits", "left").select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def one_of_each(docs: DataFrame, words: int = WORDS, distance: int = DISTANCE) -> DataFrame:
    """The rows of ``docs``, whole, that name their group, and those without an id."""
    others = near_duplicates(docs, words, distance).where("doc_id <> component_id").select("doc_id")
    return docs.join(others, "doc_id", "left_anti").select(*docs.columns)


def simhash_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its fingerprint and near-duplicate group."""
    return near_duplicates(read_table(spark, tables_dir, "documents"))
