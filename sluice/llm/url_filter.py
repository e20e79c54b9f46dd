"""Which pages a list of site rules allows or blocks.

A rule names a host and the beginning of a path; it fits the host and all its
subdomains.  Host and path end to end are the rule's canonical URL, such as
``example.com/en/``.  A page asks for every canonical URL that would fit it.

Most pages match nothing in a blocklist of millions, so a blocked Bloom filter
answers first: each listed URL sets one bit in each of the eight words of one
block, and a page's URL passes only if all eight are set.  What passes meets
the list itself in a hash join, which removes the filter's errors.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.common import read_table, saved
from sluice.operators import bounded_broadcast

WORDS = 8
RULES_PER_BLOCK = 32
# At 64 bytes a block the filter stays below 10 MB; a longer list only makes it pass more.
MAX_BLOCKS = 1 << 17
MAX_BROADCAST_RULES = 1_000_000
SALTS = 32

SITE_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def url_host(url: str) -> Column:
    """What stands between the first ``://`` and the path, in lower case; empty without a ``://``."""
    host = F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1)
    return F.translate(F.coalesce(host, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: str) -> Column:
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def fitting_urls(labels: int, depth: int) -> Column:
    """Canonical URLs of all rules that would fit ``host`` and ``path``, if none has more host labels or slashes."""

    def counted(text: str, mark: str) -> Column:
        return F.length(text) - F.length(F.replace(F.col(text), F.lit(mark), F.lit("")))

    hosts = F.transform(F.sequence(F.lit(1), F.least(counted("host", ".") + 1, F.lit(labels))), lambda k: F.call_function("substring_index", F.col("host"), F.lit("."), -k))
    slashes = F.least(counted("path", "/"), F.lit(depth))
    folders = F.transform(F.sequence(F.lit(1), F.greatest(slashes, F.lit(1))), lambda k: F.concat(F.call_function("substring_index", F.col("path"), F.lit("/"), k), F.lit("/")))
    paths = F.array_distinct(F.concat(F.array(F.lit(""), F.col("path")), F.when(slashes > 0, folders).otherwise(F.array().cast("array<string>"))))
    return F.when(F.col("host") != "", F.flatten(F.transform(hosts, lambda host: F.transform(paths, lambda path: F.concat(host, path))))).otherwise(F.array().cast("array<string>"))


def bits(url: Column | str) -> list[Column]:
    """The bit that ``url`` owns in each word of its block."""
    spread = F.xxhash64(url, F.lit("bits"))
    return [F.call_function("shiftleft", F.lit(1).cast("long"), F.shiftright(spread, 6 * k).bitwiseAND(F.lit(63)).cast("int")) for k in range(WORDS)]


def bloom_filter(rules: DataFrame, blocks: int) -> DataFrame:
    """``block, w0 .. w7``: at most ``blocks`` rows that tell which URLs ``rules`` may hold."""
    marked = rules.select(F.pmod(F.xxhash64("url"), F.lit(blocks)).alias("block"), *[bit.alias(f"w{k}") for k, bit in enumerate(bits("url"))])
    return marked.groupBy("block").agg(*[F.bit_or(f"w{k}").alias(f"w{k}") for k in range(WORDS)])


def judged(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """``page_id, host, path, rule, verdict`` for every row of ``pages`` (``page_id, url``).

    ``rules`` has ``host``, ``path`` and ``verdict``.  A path ends in a slash
    and fits everything below it, or is empty and fits the whole host, or fits
    one page only.  The longest rule that fits decides; of equal rules, one that
    blocks.  A page that none fits, such as one with a null or malformed url, gets
    no rule and the ``default``.  Repeated pages get a row each, and other
    columns are ignored.
    """
    rules = rules.select(F.concat("host", "path").alias("url"), "verdict").where("url is not null").groupBy("url").agg(F.max("verdict").alias("verdict"))
    size = rules.agg(F.count("*").alias("rules"), F.max(F.size(F.split("url", r"\."))).alias("labels"), F.max(F.size(F.split("url", "/"))).alias("depth")).first()
    blocks = min(MAX_BLOCKS, size.rules // RULES_PER_BLOCK + 1)

    rows = pages.select(F.monotonically_increasing_id().alias("row"), "page_id", url_host("url").alias("host"), url_path("url").alias("path"))
    # The null keeps pages that ask for nothing on the list.
    asked = rows.select("*", F.explode(F.concat(fitting_urls(size.labels or 1, size.depth or 1), F.array(F.lit(None).cast("string")))).alias("url"))
    passes = F.pmod(F.xxhash64("url"), F.lit(blocks)) == F.col("block")
    for k, bit in enumerate(bits("url")):
        passes &= F.col(f"w{k}").bitwiseAND(bit) != 0
    possible = asked.join(F.broadcast(bloom_filter(rules, blocks)), F.col("url").isNotNull() & passes, "left").where("url is null or block is not null").select(*asked.columns)

    if size.rules <= MAX_BROADCAST_RULES:
        found = possible.join(F.broadcast(rules), "url", "left")
    else:
        found = found_in_long_list(saved(possible, "possible-hits"), rules)
    longest = F.max(F.when(F.col("verdict").isNotNull(), F.struct(F.length("url").alias("length"), "url", "verdict")))
    best = found.groupBy("row", "page_id", "host", "path").agg(longest.alias("best"))
    return best.select("page_id", "host", "path", F.col("best.url").alias("rule"), F.coalesce("best.verdict", F.lit(default)).alias("verdict"))


def found_in_long_list(possible: DataFrame, rules: DataFrame) -> DataFrame:
    """``possible`` with the verdicts of a list too long to broadcast.

    Each URL is looked up once.  A rule that fits a large part of all pages is
    then handed out from ``SALTS`` places.
    """
    hit = possible.where("url is not null")
    listed = bounded_broadcast(saved(hit.select("url").distinct().join(rules, "url"), "rules-hit"), MAX_BROADCAST_RULES)
    salted = listed.withColumn("salt", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(SALTS - 1).cast("long"))))
    found = hit.withColumn("salt", F.pmod("row", F.lit(SALTS))).join(salted, ["url", "salt"]).drop("salt")
    return found.unionByName(possible.where("url is null"), allowMissingColumns=True)


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page under the standing site rules."""
    rules = F.array(*[F.struct(F.lit(host).alias("host"), F.lit(path).alias("path"), F.lit(verdict).alias("verdict")) for host, path, verdict in SITE_RULES])
    return judged(read_table(spark, tables_dir, "pages"), spark.range(1).select(F.inline(rules)))
