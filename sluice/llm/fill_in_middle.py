"""Documents rearranged so that a model learns to fill in a missing middle.

A document is cut at two random line breaks into prefix, middle and suffix, and
the middle moves to the end, behind marks.  The number of lines is known from
one count, so a pattern made for each row ("this many lines, then that many,
then the rest") finds all three parts in a single match.  Its quantifiers are
possessive: the match never goes back over a line, however long the text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.common import read_table, texts

# A line with its line break, or the last line without one.
LINE = r"[^\n]*+\n|[^\n]++"
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"


def draws(seed: int) -> list[Column]:
    """Four numbers below 2^32 that depend on the seed and ``doc_id`` only."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 8 * k + 1, 8), 16, 10).cast("long") for k in range(4)]


def rearranged(docs: DataFrame, unit: str = LINE, rate: int = 100, suffix_first: int = 50, seed: int = 7) -> DataFrame:
    """``doc_id, n, form, text``: every document with its number of units, its form and the new text.

    ``unit`` is a pattern whose matches, one after another, make up the text.
    Of 100 documents about ``rate`` are rearranged; of these, ``suffix_first`` in
    100 as ``spm`` (suffix, prefix, middle), the others as ``psm``.  The rest
    stay ``plain``, as do empty texts and texts that hold one of the marks.  A null
    text counts as empty, a null id as an empty one; repeated rows are cut alike, and other
    columns are ignored.
    """
    one, other, chance, order = (F.col(f"h{k}") for k in range(4))
    counted = texts(docs).select("*", F.regexp_count("text", F.lit(unit)).cast("long").alias("n"), *[draw.alias(f"h{k}") for k, draw in enumerate(draws(seed))])
    marked = F.contains(F.col("text"), F.lit(PREFIX)) | F.contains(F.col("text"), F.lit(SUFFIX)) | F.contains(F.col("text"), F.lit(MIDDLE))
    plain = (F.col("text") == "") | marked | (chance % 100 >= rate)
    cuts = [cut % (F.col("n") + 1) for cut in (one, other)]
    placed = counted.select("doc_id", "text", "n", F.when(plain, "plain").when(order % 100 < suffix_first, "spm").otherwise("psm").alias("form"), F.least(*cuts).alias("a"), F.greatest(*cuts).alias("b"))
    parts = F.concat(F.lit(rf"\A((?:{unit}){{"), F.col("a"), F.lit(rf"}}+)((?:{unit}){{"), F.col("b") - F.col("a"), F.lit(r"}+)([\x{0}-\x{10FFFF}]*+)"))
    moved = F.when(F.col("form") == "psm", f"{PREFIX}$1{SUFFIX}$3{MIDDLE}$2").otherwise(f"{SUFFIX}$3{PREFIX}$1{MIDDLE}$2")
    return placed.select("doc_id", "n", "form", F.when(F.col("form") == "plain", F.col("text")).otherwise(F.regexp_replace("text", parts, moved)).alias("text"))


def three_parts(text: str = "text", form: str = "form") -> tuple[Column, Column, Column]:
    """Prefix, middle and suffix of a rearranged text; nulls for a plain one."""
    first = F.when(F.col(form) != "plain", F.substring(F.substring_index(text, MIDDLE, 1), len(PREFIX) + 1, 2**31 - 1))
    between = F.when(F.col(form) == "psm", SUFFIX).otherwise(PREFIX)
    one, other = (F.call_function("substring_index", first, between, F.lit(side)) for side in (1, -1))
    psm = F.col(form) == "psm"
    return F.when(psm, one).otherwise(other), F.when(F.col(form) != "plain", F.substring_index(text, MIDDLE, -1)), F.when(psm, other).otherwise(one)


def original(text: str = "text", form: str = "form") -> Column:
    """The document as it was before it was rearranged."""
    return F.coalesce(F.concat(*three_parts(text, form)), F.col(text))


def fill_in_middle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How every document is cut, with checksums of the new text and of the old one rebuilt from it."""
    rows = rearranged(read_table(spark, tables_dir, "documents"))
    prefix, middle, _ = three_parts()
    return rows.select(
        "doc_id",
        "n",
        "form",
        F.length(prefix).cast("long").alias("prefix_chars"),
        F.length(middle).cast("long").alias("middle_chars"),
        F.sha2("text", 256).alias("output_sha256"),
        F.sha2(original(), 256).alias("restored_sha256"),
    )
