"""Toxicity scores from a character n-gram classifier.

A text's features are the distinct character n-grams it holds, hashed to a
fixed table.  Every feature is scaled by its naive Bayes log-count ratio (how
much likelier it is in toxic than in clean documents), and a logistic
regression is fitted on the scaled features.  Presence, not frequency, counts:
one insult weighs the same in a short and in a very long text.

The ratios come from all labelled training documents, and every n-gram that
these hold has a weight.  The regression is fitted on about ``MAX_FIT_ROWS`` of
them at most, chosen by a hash of their ids; its weights are then drawn towards
their mean, so that an n-gram too rare for that sample still counts by its ratio.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.common import IS_SPACE, LOWER, flat, map_batches, mix, read_table, saved, slices, texts
from sluice.workspace import ship_package

SIZES = (3, 4, 5)
TABLE_BITS = 20
MAX_FIT_ROWS = 3_000
# How much of a weight is its own, the rest being the mean of all weights.
OWN_SHARE = 0.9
# A feature's counts are smoothed with this many documents that hold it as often as all do.
PRIOR_DOCUMENTS = 20
# From this many standard errors between the classes on, a ratio counts in full.
SURE = 5
THRESHOLD = 0.3
# Finding n-grams takes some 200 bytes of memory for each byte of text, so few texts are taken at once.
SLICE_BYTES = 256 * 1024
# Lower case, and any white space as a blank: line breaks carry no meaning here.
LETTERS = np.where(IS_SPACE, np.uint8(32), LOWER)


def features(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (text number, feature) pairs of the n-grams within each text, sorted."""
    data, offsets = flat(column)
    # Bytes other than these begin a character.
    begins = np.append(0, np.cumsum((data & 0xC0) != 0x80))
    codes, offsets = np.frombuffer(LETTERS[data].tobytes().decode().encode("utf-32-le"), dtype="<u4").astype(np.uint64), begins[offsets]
    found = []
    rolling = codes.copy()
    for size in range(2, max(SIZES) + 1):
        rolling = rolling[:-1] * np.uint64(0x9E3779B97F4A7C15) + codes[size - 1 :] if len(rolling) > 1 else rolling[:0]
        if size not in SIZES:
            continue
        keys = mix(rolling + np.uint64(size)) >> np.uint64(64 - TABLE_BITS)
        at = np.arange(len(keys))
        text = np.searchsorted(offsets, at, side="right") - 1
        whole = at + size <= offsets[text + 1]
        found.append((text[whole].astype(np.uint64) << np.uint64(TABLE_BITS)) | keys[at[whole]])
    pairs = np.sort(np.concatenate(found))
    pairs = pairs[np.diff(pairs, prepend=np.uint64(1 << 63)) != 0]
    return (pairs >> np.uint64(TABLE_BITS)).astype(np.int64), (pairs & np.uint64((1 << TABLE_BITS) - 1)).astype(np.int64)


def class_counts(labelled: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """For each feature, the toxic and the clean documents that hold it."""

    def count(batches):
        both = np.zeros(2 << TABLE_BITS, dtype=np.int64)
        for batch in (part for whole in batches for part in slices(whole, SLICE_BYTES)):
            text, feature = features(batch.column("text"))
            toxic = np.asarray(batch.column("toxic")).astype(bool)[text]
            np.add.at(both, feature + (toxic.astype(np.int64) << TABLE_BITS), 1)
        clean, toxic = both.reshape(2, -1)
        at = np.flatnonzero(clean + toxic)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(toxic[at]), pa.array(clean[at])], ["feature", "toxic", "clean"])

    ship_package(labelled.sparkSession)
    rows = labelled.mapInArrow(count, "feature long, toxic long, clean long")
    # One row for each slot of the table at most, whatever the corpus.
    sums = rows.groupBy("feature").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")).toArrow()
    toxic, clean = np.zeros(1 << TABLE_BITS), np.zeros(1 << TABLE_BITS)
    at = np.asarray(sums["feature"])
    toxic[at], clean[at] = np.asarray(sums["toxic"]), np.asarray(sums["clean"])
    return toxic, clean


def log_ratios(toxic: np.ndarray, clean: np.ndarray, n_toxic: int, n_clean: int) -> np.ndarray:
    """How much likelier each feature is in toxic documents, as a logarithm; small where chance may explain it."""
    share = (toxic + clean) / (n_toxic + n_clean)
    toxic_share, clean_share = ((own + PRIOR_DOCUMENTS * share + 1e-9) / (n + PRIOR_DOCUMENTS) for own, n in ((toxic, n_toxic), (clean, n_clean)))
    error = np.sqrt(np.maximum(share * (1 - share), 1e-9) * (1 / n_toxic + 1 / n_clean))
    sure = np.abs(toxic / n_toxic - clean / n_clean) / error
    return np.log(toxic_share / clean_share) * np.minimum(1, sure / SURE) ** 4


def fit(labelled: DataFrame) -> tuple[np.ndarray, float]:
    """A weight for each feature and the intercept, from rows with ``doc_id, text, toxic`` (0 or 1).

    Without rows of both classes the weights are zero and every score is the
    smoothed share of toxic rows.
    """
    totals = {bool(r[0]): r[1] for r in labelled.groupBy("toxic").count().collect()}
    n_toxic, n_clean = totals.get(True, 0), totals.get(False, 0)
    weights = np.zeros(1 << TABLE_BITS, dtype=np.float32)
    if not n_toxic or not n_clean:
        return weights, float(np.log((n_toxic + 0.5) / (n_clean + 0.5)))
    toxic, clean = class_counts(labelled)
    ratio = log_ratios(toxic, clean, n_toxic, n_clean)

    def select(batch: pa.RecordBatch):
        text, feature = features(batch.column("text"))
        ends = np.searchsorted(text, np.arange(batch.num_rows + 1)).astype(np.int32)
        yield pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(ends, pa.array(feature, pa.int32())), batch.column("toxic").cast(pa.int32())], ["features", "toxic"])

    rows = map_batches(labelled.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < (MAX_FIT_ROWS << 20) // (n_toxic + n_clean)), select, "features array<int>, toxic int", SLICE_BYTES).toArrow()
    found, intercept = logistic([np.asarray(own.values) for own in rows["features"]], np.asarray(rows["toxic"]).astype(float), ratio)
    seen = toxic + clean > 0
    mean = np.abs(found[found != 0]).mean() if found.any() else 0
    weights[seen] = ((1 - OWN_SHARE) * mean + OWN_SHARE * found[seen]) * ratio[seen]
    return weights, intercept


def logistic(rows: list[np.ndarray], label: np.ndarray, scale: np.ndarray, passes: int = 20, at_once: int = 200, decay: float = 1e-2) -> tuple[np.ndarray, float]:
    """Logistic regression on the features of ``rows``, each as large as its ``scale``, by gradient steps with adapted rates."""
    weights, square = np.zeros(len(scale) + 1), np.full(len(scale) + 1, 1e-6)
    weights[-1] = np.log((label.sum() + 0.5) / (len(label) - label.sum() + 0.5))
    order = np.random.default_rng(0).permutation(len(rows))
    for start in [*range(0, len(rows), at_once)] * passes:
        some = order[start : start + at_once]
        feature = np.concatenate([rows[k] for k in some])
        row = np.repeat(np.arange(len(some)), [len(rows[k]) for k in some])
        margin = np.bincount(row, weights=(weights[:-1] * scale)[feature], minlength=len(some)) + weights[-1]
        error = (sigmoid(margin) - label[some]) / len(some)
        slope = np.append(np.bincount(feature, weights=error[row], minlength=len(scale)) * scale + decay * weights[:-1], error.sum())
        square += slope**2
        weights -= 0.02 * slope / np.sqrt(square)
    return weights[:-1], float(weights[-1])


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def score(docs: DataFrame, weights: np.ndarray, intercept: float) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) of every document; an empty text gets the intercept's score."""
    def rate(batch: pa.RecordBatch):
        text, feature = features(batch.column("text"))
        total = np.bincount(text, weights=weights[feature], minlength=batch.num_rows) + intercept
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sigmoid(total))], ["doc_id", "score"])

    return map_batches(texts(docs), rate, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, score double", SLICE_BYTES)


def accepted(docs: DataFrame, weights: np.ndarray, intercept: float, threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``docs``, whole, that score below ``threshold``."""
    def keep(batch: pa.RecordBatch):
        text, feature = features(batch.column("text"))
        total = np.bincount(text, weights=weights[feature], minlength=batch.num_rows) + intercept
        yield batch.filter(pa.array(sigmoid(total) < threshold))

    return map_batches(docs, keep, docs.schema, SLICE_BYTES)


def in_training(doc_id: Column) -> Column:
    """Three quarters of the ids, by checksum; the rest is held out to measure the classifier."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 != 2, F.lit(False))


def train(docs: DataFrame, labels: DataFrame) -> tuple[np.ndarray, float]:
    """Fit on the labelled documents of the training part; null labels teach nothing."""
    marks = labels.where("toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    return fit(saved(texts(docs).where(in_training(F.col("doc_id"))).join(marks.hint("merge"), "doc_id"), "labelled"))


def toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's toxicity: ``doc_id, held_out, score, predicted``."""
    docs = read_table(spark, tables_dir, "documents")
    rated = score(docs, *train(docs, read_table(spark, tables_dir, "labels")))
    return rated.select("doc_id", (~in_training(F.col("doc_id"))).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
