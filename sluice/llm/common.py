"""Reading documents and handing their text to numpy code on the executors.

Operators take a DataFrame with at least ``doc_id`` and ``text``; any other
column is ignored or passed through untouched.  A null text counts as empty.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sluice.workspace import new_run_root, ship_package, table_path

SPACES = b" \t\n\r\x0b\x0c"
# ASCII upper case to lower case; every other byte, and so all non-ASCII text, stays.
LOWER = np.frombuffer(bytes(range(256)).lower(), dtype=np.uint8)
IS_SPACE = np.isin(np.arange(256), np.frombuffer(SPACES, dtype=np.uint8))


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def texts(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` only, a null text as the empty text."""
    return docs.select("doc_id", F.coalesce(docs["text"], F.lit("")).alias("text"))


def text_bytes(docs: DataFrame) -> int:
    """UTF-8 bytes of all texts, for sizing groups and partitions."""
    return int(docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0)


def groups_for(size: int, per_group: int) -> int:
    """How many groups of about ``per_group`` bytes hold ``size`` bytes."""
    return max(1, math.ceil(size / per_group))


@contextmanager
def shuffles_freed(spark: SparkSession):
    """Writes in this block delete their shuffle files once done; Spark else keeps them until the JVM collects garbage."""
    key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, "true")
    try:
        yield
    finally:
        spark.conf.set(key, before)


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared folder and read back: its lineage ends there."""
    path = f"{new_run_root(df.sparkSession, name)}/rows"
    with shuffles_freed(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


SLICE_BYTES = 2 * 1024 * 1024


def map_batches(df: DataFrame, step: Callable[[pa.RecordBatch], Iterable[pa.RecordBatch]], schema: str | StructType, limit: int = SLICE_BYTES) -> DataFrame:
    """Run ``step`` on batches of at most ``limit`` bytes of text (or one longer text)."""
    ship_package(df.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, limit):
                yield from step(part)

    return df.mapInArrow(run, schema)


def slices(batch: pa.RecordBatch, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    if not batch.num_rows:
        return
    _, offsets = flat(batch.column("text"))
    start = 0
    while start < batch.num_rows:
        stop = int(np.searchsorted(offsets, offsets[start] + limit, side="right")) - 1
        stop = min(max(stop, start + 1), batch.num_rows)
        yield batch.slice(start, stop - start)
        start = stop


def flat(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all strings of a column end to end, and where each begins (one more at the end)."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary()).fill_null(b"")
    buffers = column.buffers()
    offsets = np.frombuffer(buffers[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(buffers[2], dtype=np.uint8) if buffers[2] else np.empty(0, dtype=np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def mix(x: np.ndarray) -> np.ndarray:
    """A 64-bit finaliser: every input bit reaches every output bit."""
    x = x.astype(np.uint64, copy=True)
    for shift, factor in ((33, 0xFF51AFD7ED558CCD), (33, 0xC4CEB9FE1A85EC53)):
        x ^= x >> np.uint64(shift)
        x *= np.uint64(factor)
    return x ^ (x >> np.uint64(33))


FILTER_BITS = 27


def bitmap(hashes: DataFrame) -> np.ndarray:
    """One bit for each possible beginning of a 64-bit ``hash``, set if ``hashes`` holds one: 16 MB, however many there are."""
    slot = F.shiftrightunsigned("hash", 64 - FILTER_BITS)
    rows = hashes.select(F.shiftright(slot, 12).alias("page"), slot.bitwiseAND(F.lit(4095)).cast("short").alias("slot")).groupBy("page").agg(F.collect_set("slot").alias("slots")).toArrow()
    bits = np.zeros(1 << (FILTER_BITS - 3), dtype=np.uint8)
    for page, slots in zip(rows["page"].to_pylist(), rows["slots"]):
        at = (page << 12) + np.asarray(slots.values).astype(np.int64)
        np.bitwise_or.at(bits, at >> 3, np.uint8(1) << (at & 7).astype(np.uint8))
    return bits


def in_bitmap(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    slot = (hashes.view(np.uint64) >> np.uint64(64 - FILTER_BITS)).astype(np.int64)
    return (bits[slot >> 3] >> (slot & 7).astype(np.uint8)) & 1 > 0


BASE = 0x9E3779B97F4A7C15
BASE_INVERSE = pow(BASE, -1, 1 << 64)
BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64))


def powers(factor: int, count: int) -> np.ndarray:
    """1, factor, factor^2 ... modulo 2^64."""
    out = np.full(count, factor, dtype=np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of every span of ``data``, from prefix sums of a polynomial."""
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(BYTE_CODES[data] * powers(BASE, len(data)), out=sums[1:])
    return mix((sums[ends] - sums[starts]) * powers(BASE_INVERSE, len(data) + 1)[starts])


def word_spans(data: np.ndarray, offsets: np.ndarray, separator: np.ndarray = IS_SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and text number of every word; no word crosses from one text to the next."""
    inside = ~separator[data]
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    edges = offsets[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]
    opens[edges] = inside[edges]
    closes[edges - 1] = inside[edges - 1]
    starts = np.flatnonzero(opens)
    return starts, np.flatnonzero(closes) + 1, np.searchsorted(offsets, starts, side="right") - 1
