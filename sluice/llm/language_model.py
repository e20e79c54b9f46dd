"""Language-model scores of documents.

The model predicts a text byte by byte from a few bytes before, over the
text's words joined by blanks and closed by an end mark, so every text has a
probability and unseen words do too.  It keeps every n-gram of all training
documents, so it grows with the corpus and is never gathered: n-grams are dealt
into shards by the last two bytes of their contexts, and each shard has a trie
of its own.  Only the counts of two-byte n-grams, 65,536 at most, are shared.

Beside it stands a plain word model with additive smoothing.  Documents are
dealt into chunks; each chunk sends its distinct words and n-grams once, and
gets the words' corpus counts and the n-grams' probabilities back.
"""

from __future__ import annotations

import json

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.common import LOWER, flat, groups_for, read_table, saved, slices, span_hashes, text_bytes, texts, word_spans
from sluice.llm.trie import ORDER, Trie, build, packed
from sluice.workspace import ship_package

CHUNK_BYTES = 6 * 1024 * 1024
BUCKET_BYTES = 64 * 1024 * 1024
# A task passes its n-gram counts on when it holds more than this.
HELD_GRAMS = 1 << 23
# Chunks whose n-grams are looked up together, and n-grams looked up at once.
BLOCK_CHUNKS = 256
LOOKUP_GRAMS = 1 << 18
END_WORD = np.uint64(1)
SMOOTHING = 0.1


def grams(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The last ``ORDER`` bytes up to each predicted byte, and the number of its text."""
    lines = [b" ".join(text.encode().lower().split()) + b"\n" for text in column.to_pylist()]
    data = np.frombuffer(b"".join(bytes(ORDER - 1) + line for line in lines), dtype=np.uint8)
    keys = np.zeros(max(0, len(data) - ORDER + 1), dtype=np.uint64)
    for k in range(ORDER):
        keys = (keys << np.uint64(8)) | data[k : k + len(keys)]
    sizes = np.array([len(line) for line in lines], dtype=np.int64)
    text = np.repeat(np.arange(len(lines)), sizes)
    return keys[np.arange(len(text)) + text * (ORDER - 1)], text


def summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    own, place = np.unique(keys, return_inverse=True)
    return own, np.bincount(place, weights=counts, minlength=len(own)).astype(np.int64)


def ordered(keys: np.ndarray) -> np.ndarray:
    """The distinct ``keys`` in order: sorting numbers is several times faster than ``np.unique``, which hashes them."""
    keys = np.sort(keys)
    return keys[np.append(True, keys[1:] != keys[:-1])[: len(keys)]]


def shard_of(keys: np.ndarray, shards: int) -> np.ndarray:
    """The shard of each n-gram, from the last two bytes of its context."""
    mixed = ((keys >> np.uint64(8)) * np.uint64(40503)) & np.uint64(0xFFFF)
    return ((mixed * np.uint64(shards)) >> np.uint64(16)).astype(np.int32)


def model(training: DataFrame, shards: int) -> DataFrame:
    """The trie of every shard: ``shard, layout, trie``."""

    def sums(keys: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(shard_of(keys, shards)), pa.array(keys.view(np.int64)), pa.array(counts)], ["shard", "gram", "n"])

    def count(batches):
        held = np.empty(0, dtype=np.uint64), np.empty(0, dtype=np.int64)
        for batch in (part for whole in batches for part in slices(whole)):
            own, counts = np.unique(grams(batch.column("text"))[0], return_counts=True)
            held = summed(np.concatenate([held[0], own]), np.concatenate([held[1], counts]))
            if len(held[0]) > HELD_GRAMS:
                yield sums(*held)
                held = held[0][:0], held[1][:0]
        yield sums(*held)

    counts = saved(training.select("text").mapInArrow(count, "shard int, gram long, n long").groupBy("shard", "gram").agg(F.sum("n").alias("n")), "gram-counts")
    short = counts.groupBy(F.col("gram").bitwiseAND(0xFFFF).alias("pair")).agg(F.sum("n").alias("n")).toArrow()
    pairs, pair_counts = np.asarray(short["pair"]).astype(np.uint64), np.asarray(short["n"])

    def plant(table: pa.Table) -> pa.Table:
        raw, places = packed(build(np.asarray(table["gram"]).astype(np.uint64), np.asarray(table["n"]), pairs, pair_counts))
        return pa.table({"shard": table["shard"][:1], "layout": [json.dumps(places)], "trie": pa.array([raw], pa.binary())})

    # A gram that was never seen gives a trie to shards without training text too.
    unseen = training.sparkSession.range(shards).selectExpr("int(id) shard", "0L gram", "0L n")
    return saved(counts.union(unseen).groupBy("shard").applyInArrow(plant, "shard int, layout string, trie binary"), "tries")


def chunk_grams(column: pa.Array, shards: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A chunk's distinct n-grams in order, their places when sorted by shard, and the shard of each of these."""
    parts = slices(pa.RecordBatch.from_arrays([column], ["text"]))
    distinct = ordered(np.concatenate([ordered(grams(part.column("text"))[0]) for part in parts]))
    shard = shard_of(distinct, shards)
    order = np.argsort(shard, kind="stable")
    return distinct, order, shard[order]


def places_in(known: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Where each n-gram of a text lies among the sorted ``known`` ones.

    An n-gram leaves 16 bits for its place in a stretch of text, so both are sorted as one number.
    """
    found = np.empty(len(keys), dtype=np.int64)
    for start in range(0, len(keys), 1 << 16):
        part = keys[start : start + (1 << 16)]
        part = np.sort((part << np.uint64(16)) | np.arange(len(part), dtype=np.uint64))
        own = part >> np.uint64(16)
        new = np.append(True, own[1:] != own[:-1])
        found[start + (part & np.uint64(0xFFFF)).astype(np.int64)] = np.searchsorted(known, own[new])[np.cumsum(new) - 1]
    return found


def gram_chances(chunks: DataFrame, tries: DataFrame, shards: int, blocks: int) -> DataFrame:
    """For each chunk and shard log10 of the probabilities of the chunk's n-grams, in their order."""

    def ask(table: pa.Table) -> pa.Table:
        distinct, order, shard = chunk_grams(table["text"].combine_chunks(), shards)
        own, starts = np.unique(shard, return_index=True)
        chunk, sent = table["chunk"][0].as_py(), distinct[order]
        return pa.table({"chunk": pa.array([chunk] * len(own), pa.int32()), "shard": own, "block": pa.array([chunk // BLOCK_CHUNKS] * len(own), pa.int32()), "grams": pa.array([x.tobytes() for x in np.split(sent, starts[1:])], pa.binary())})

    def answer(asked: pa.Table, planted: pa.Table) -> pa.Table:
        trie = Trie.opened(planted["trie"][0].as_buffer(), json.loads(planted["layout"][0].as_py()))
        keys = [np.frombuffer(x, dtype=np.uint64) for x in asked["grams"].to_pylist()]
        distinct, place = np.unique(np.concatenate([np.empty(0, dtype=np.uint64), *keys]), return_inverse=True)
        found = np.concatenate([np.empty(0), *(trie.chances(distinct[k : k + LOOKUP_GRAMS]) for k in range(0, len(distinct), LOOKUP_GRAMS))]).astype(np.float32)
        edges = np.cumsum([0, *map(len, keys)])
        return pa.table({"chunk": asked["chunk"], "shard": asked["shard"], "chances": pa.array([found[place[a:b]].tobytes() for a, b in zip(edges, edges[1:])], pa.binary())})

    asked = chunks.groupBy("chunk").applyInArrow(ask, "chunk int, shard int, block int, grams binary")
    planted = tries.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    return asked.groupBy("shard", "block").cogroup(planted.groupBy("shard", "block")).applyInArrow(answer, "chunk int, shard int, chances binary")


def chunk_words(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct word hashes in order, then for every token its place among them and its text; each text ends with an end token."""
    hashes, text, before = [np.full(len(column), END_WORD)], [np.arange(len(column))], 0
    for part in slices(pa.RecordBatch.from_arrays([column], ["text"])):
        data, offsets = flat(part.column("text"))
        data = LOWER[data]
        starts, ends, own = word_spans(data, offsets)
        hashes.append(span_hashes(data, starts, ends))
        text.append(own + before)
        before += part.num_rows
    distinct, place = np.unique(np.concatenate(hashes), return_inverse=True)
    return distinct, place, np.concatenate(text)


def buckets_of(distinct: np.ndarray, buckets: int) -> np.ndarray:
    """Where each bucket's words begin; buckets are ranges of the hash."""
    return np.searchsorted(((distinct >> np.uint64(32)) * np.uint64(buckets)) >> np.uint64(32), np.arange(buckets + 1))


def corpus_counts(chunks: DataFrame, buckets: int) -> DataFrame:
    """For each chunk and bucket the training counts of the chunk's words, in their order.

    One row without a chunk for each bucket holds its distinct training words and its tokens.
    """

    def send(table: pa.Table) -> pa.Table:
        distinct, place, text = chunk_words(table["text"].combine_chunks())
        counts = np.bincount(place, weights=np.asarray(table["training"])[text], minlength=len(distinct)).astype(np.uint32)
        edges = buckets_of(distinct, buckets)
        rows = [(table["chunk"][0].as_py(), k, distinct[a:b].tobytes(), counts[a:b].tobytes()) for k, (a, b) in enumerate(zip(edges, edges[1:])) if b > a]
        return pa.table(dict(zip(("chunk", "bucket", "words", "counts"), (pa.array(x, kind) for x, kind in zip(zip(*rows), (pa.int32(), pa.int32(), pa.binary(), pa.binary()))))))

    def answer(table: pa.Table) -> pa.Table:
        words, counts = (table[name].to_pylist() for name in ("words", "counts"))
        distinct, place = np.unique(np.frombuffer(b"".join(words), dtype=np.uint64), return_inverse=True)
        total = np.bincount(place, weights=np.frombuffer(b"".join(counts), dtype=np.uint32), minlength=len(distinct)).astype(np.int64)
        edges = np.cumsum([0, *(len(x) // 8 for x in words)])
        back = [total[place[a:b]].tobytes() for a, b in zip(edges, edges[1:])]
        bucket = table["bucket"][0].as_py()
        return pa.table({"chunk": pa.array([*table["chunk"].to_pylist(), None], pa.int32()), "bucket": pa.array([bucket] * (len(back) + 1), pa.int32()), "counts": pa.array([*back, None], pa.binary()), "distinct": pa.array([0] * len(back) + [int((total > 0).sum())]), "tokens": pa.array([0] * len(back) + [int(total.sum())])})

    sent = chunks.groupBy("chunk").applyInArrow(send, "chunk int, bucket int, words binary, counts binary")
    return sent.groupBy("bucket").applyInArrow(answer, "chunk int, bucket int, counts binary, distinct long, tokens long")


def scores(docs: DataFrame, training: Column) -> DataFrame:
    """Every document's word-model and n-gram scores; ``training`` marks the rows to learn from."""
    spark = docs.sparkSession
    ship_package(spark)
    rows = texts(docs).withColumn("training", F.coalesce(training, F.lit(False)))
    size = text_bytes(rows)
    shards, number_of_chunks = groups_for(size, BUCKET_BYTES), groups_for(size, CHUNK_BYTES)
    tries = model(rows.where("training"), shards)
    # Documents without an id are dealt out by their text.
    key = F.xxhash64("doc_id", F.when(F.col("doc_id").isNull(), F.col("text")))
    chunks = rows.withColumn("chunk", F.pmod(key, F.lit(number_of_chunks)).cast("int"))
    counts = saved(corpus_counts(chunks, shards), "word-counts")
    distinct, tokens = (int(x or 0) for x in counts.agg(F.sum("distinct"), F.sum("tokens")).first())
    scale = np.log10(tokens + SMOOTHING * (distinct + 1))
    chances = gram_chances(chunks, tries, shards, groups_for(number_of_chunks, BLOCK_CHUNKS))
    answers = counts.where("chunk is not null").select("chunk", F.lit("words").alias("of"), "bucket", F.col("counts").alias("values")).union(chances.select("chunk", F.lit("grams"), "shard", "chances"))

    def rate(table: pa.Table, answers: pa.Table) -> pa.Table:
        column = table["text"].combine_chunks()
        words, chances = (b"".join(answers.filter(pc.equal(answers["of"], of)).sort_by("bucket")["values"].to_pylist()) for of in ("words", "grams"))
        _, place, text = chunk_words(column)
        found = np.frombuffer(words, dtype=np.int64)[place]
        number = np.bincount(text, minlength=len(table))
        known, order, _ = chunk_grams(column, shards)
        chance, total = np.empty(len(known)), []
        chance[order] = np.frombuffer(chances, dtype=np.float32)
        for part in slices(pa.RecordBatch.from_arrays([column], ["text"])):
            keys, own = grams(part.column("text"))
            total.append(np.bincount(own, weights=chance[places_in(known, keys)], minlength=part.num_rows))
        return pa.table({"doc_id": table["doc_id"], "held_out": pa.array(~np.asarray(table["training"])), "n_tokens": number, "n_known": np.bincount(text, weights=found > 0, minlength=len(table)).astype(np.int64), "train_tokens": np.full(len(table), tokens), "base_score": np.bincount(text, weights=np.log10(found + SMOOTHING), minlength=len(table)) - number * scale, "score": np.concatenate(total)})

    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    return chunks.groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInArrow(rate, schema)


def language_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of all documents by models of nine tenths of them; ``held_out`` marks the rest."""
    return scores(read_table(spark, tables_dir, "documents"), F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 != 0)
