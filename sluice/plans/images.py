"""Image metadata: land image files, analyse them, serve the documents.

Inputs are the landed files (``image_files``: path, name, length,
modification time, bytes) and the analyser's JSON metadata documents
(``image_documents``: path, body).  The job copies the files into the lake,
builds each image's URL, writes one document per image, rejects bodies that
are not JSON objects with a string ``requestId``, reports repeated
``requestId`` values and loads a store unique on ``requestId``.  The report
queries read that store: projection, tag search, tag counts, tag pairs and
per-image details.

Documents are parsed once into Spark's VARIANT type; field types are checked
with ``schema_of_variant`` so a number is never mistaken for a string.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import Any

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.functions import json_value
from sluice.sinks.documents import load_unique, read_store, write_documents
from sluice.sinks.files import copy_files
from sluice.sinks.warehouse import stage
from sluice.sources.tables import read_input
from sluice.workspace import Run

LANDING_ROOT = "landing/images/"
DEFAULT_BASE_URL = "https://imagestore.example.net/"
TAG_SCHEMA = "array<struct<name:string,confidence:double>>"
STORE_COLUMNS = ["requestId", "id", "imageUrl", "tags"]


# --------------------------------------------------------------------------
# Landed files
# --------------------------------------------------------------------------


def files_copy(files: DataFrame, target: str, root: str = LANDING_ROOT) -> DataFrame:
    """Copy the landed files under ``target`` keeping relative paths; the manifest."""
    return copy_files(files, root, target)


def files_copy_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Copy twice (the second copy leaves the same files); return the last manifest."""
    run = Run(spark, "image_files_copy")
    target = run.path("lake", "images")
    files = read_input(spark, tables_dir, "image_files")
    files_copy(files, target).write.parquet(run.path("manifests", "first"))
    files_copy(files, target).write.parquet(run.path("manifests", "second"))
    return spark.read.parquet(run.path("manifests", "second"))


def files_listing(files: DataFrame, root: str = LANDING_ROOT) -> DataFrame:
    """Direct children (files and folders) of every folder of the landed tree.

    Each path is split into its folder levels with array functions; a folder
    appears once under its parent however many files it holds.
    """
    rel = F.substring(F.col("path"), len(root) + 1, 1 << 30)
    parts = files.select(F.split(rel, "/").alias("parts"), "length")
    exploded = parts.select("parts", "length", F.posexplode("parts").alias("pos", "name"))
    last = F.col("pos") == F.size("parts") - 1
    folder = F.concat(
        F.lit(root),
        F.when(
            F.col("pos") > 0,
            F.concat(F.array_join(F.slice("parts", 1, F.col("pos")), "/"), F.lit("/")),
        ).otherwise(F.lit("")),
    )
    children = exploded.select(
        folder.alias("folder"),
        "name",
        F.when(last, F.lit("File")).otherwise(F.lit("Folder")).alias("kind"),
        F.when(last, F.col("length")).alias("length"),
    )
    return children.groupBy("folder", "name", "kind").agg(F.max("length").alias("length"))


def files_listing_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    files = read_input(spark, tables_dir, "image_files").where(
        F.col("path").startswith(LANDING_ROOT)
    )
    return files_listing(files.select("path", "length"))


def landing_inventory(files: DataFrame) -> DataFrame:
    """Files, empty files and bytes per folder and lower-cased extension."""
    folder = F.regexp_extract("path", r"^(.*/)", 1)
    extension = F.when(
        F.col("name").contains("."), F.lower(F.substring_index("name", ".", -1))
    ).otherwise(F.lit(""))
    return files.groupBy(folder.alias("folder"), extension.alias("extension")).agg(
        F.count(F.lit(1)).alias("files"),
        F.count(F.when(F.col("length") == 0, 1)).alias("empty_files"),
        F.sum("length").cast("bigint").alias("bytes"),
    )


def landing_inventory_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return landing_inventory(read_input(spark, tables_dir, "image_files").select("path", "name", "length"))


# --------------------------------------------------------------------------
# Documents
# --------------------------------------------------------------------------


def _is_object(v: Column, body: str = "body") -> Column:
    """A body that parses and starts with '{' is a JSON object."""
    return v.isNotNull() & F.col(body).rlike(r"^\s*\{")


def _is_string(v: Column, field: str) -> Column:
    return F.coalesce(
        F.schema_of_variant(F.try_variant_get(v, f"$.{field}", "variant")) == "STRING", F.lit(False)
    )


def parse_documents(docs: DataFrame) -> DataFrame:
    """Add the parsed fields and the reject reason of each document body.

    ``reason`` is 'not_json' when the body is not a single JSON object (cut
    off bodies included), 'no_request_id' when it lacks a string
    ``requestId``, else NULL.
    """
    v = json_value("body")
    parsed = docs.withColumn("_v", v)
    vv = F.col("_v")
    reason = (
        F.when(~_is_object(vv), F.lit("not_json"))
        .when(~_is_string(vv, "requestId"), F.lit("no_request_id"))
    )
    return parsed.select(
        *docs.columns,
        reason.alias("reason"),
        F.when(_is_string(vv, "requestId"), F.try_variant_get(vv, "$.requestId", "string")).alias("requestId"),
        F.when(_is_string(vv, "id"), F.try_variant_get(vv, "$.id", "string")).alias("id"),
        F.when(_is_string(vv, "imageUrl"), F.try_variant_get(vv, "$.imageUrl", "string")).alias("imageUrl"),
        F.try_variant_get(vv, "$.tags", TAG_SCHEMA).alias("tags"),
    )


def document_rejects(docs: DataFrame) -> DataFrame:
    return parse_documents(docs).where(F.col("reason").isNotNull()).select("path", "reason")


def quarantine(parsed: DataFrame, run: Run) -> DataFrame:
    """Write the rejected documents to the run's quarantine folder under their own names; their manifest."""
    return write_documents(parsed.where(F.col("reason").isNotNull()), run.path("lake", "metadata-quarantine"))


def document_rejects_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Put unloadable documents into a quarantine folder; return the list with reasons."""
    run = Run(spark, "image_document_rejects")
    parsed = parse_documents(read_input(spark, tables_dir, "image_documents")).where(F.col("reason").isNotNull())
    rejected = stage(parsed, run.staging("rejects"))
    quarantine(rejected, run).write.parquet(run.path("reports", "rejects"))
    return rejected.select("path", "reason")


def request_conflicts(docs: DataFrame) -> DataFrame:
    """requestIds found in two or more documents, with their ids and sorted paths."""
    valid = parse_documents(docs).where(F.col("reason").isNull())
    counts = valid.groupBy("requestId").agg(F.count(F.lit(1)).alias("documents")).where(
        F.col("documents") > 1
    )
    repeated = valid.join(counts, "requestId", "left_semi")
    return repeated.groupBy("requestId").agg(
        F.count(F.lit(1)).alias("documents"),
        F.count_distinct("id").alias("distinct_ids"),
        F.sort_array(F.collect_list("path")).alias("paths"),
    )


def request_conflicts_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return request_conflicts(read_input(spark, tables_dir, "image_documents"))


def store_rows(docs: DataFrame) -> DataFrame:
    """The rows a unique-keyed load under the 'ignore' rule keeps.

    One document per requestId (the one with the smallest path); combinable
    ``min_by``, so hot keys reduce map-side.
    """
    valid = parse_documents(docs).where(F.col("reason").isNull())
    return (
        valid.groupBy("requestId")
        .agg(F.min_by(F.struct("id", "imageUrl", "tags"), F.col("path")).alias("d"))
        .select("requestId", "d.id", "d.imageUrl", "d.tags")
    )


def image_urls(files: DataFrame, base: str = DEFAULT_BASE_URL) -> DataFrame:
    """Each landed file with its image URL: the base followed by the file path."""
    return files.select("path", "name", "length", F.concat(F.lit(base), F.col("path")).alias("imageUrl"))


def load_documents(documents: DataFrame, run: Run, store: str | None = None) -> str:
    """Write each document (``path``, ``body``) as a file and load the valid ones into the unique store.

    Rejected documents go to a quarantine folder as files of the same name.
    Returns the store folder: ``store``, or one of this run.  Documents whose
    ``requestId`` is already there change nothing.
    """
    spark = documents.sparkSession
    write_documents(documents, run.path("lake", "metadata")).write.parquet(run.path("reports", "documents"))
    parsed = stage(parse_documents(documents), run.staging("documents"))
    quarantine(parsed, run).write.parquet(run.path("reports", "rejects"))
    valid = parsed.where(F.col("reason").isNull()).select(
        *STORE_COLUMNS, F.col("path").alias("sourcePath")
    )
    store = store or run.path("store", "image_metadata")
    conflicts = load_unique(spark, valid, store, "requestId", on_conflict="ignore", prefer="sourcePath")
    conflicts.select("requestId", "id", "sourcePath").write.parquet(run.path("reports", "conflicts"))
    return store


def metadata_load_job(
    spark: SparkSession,
    files: DataFrame,
    documents: DataFrame,
    run: Run,
    base: str = DEFAULT_BASE_URL,
) -> str:
    """Land images and load documents that an analyser has already made; the store folder."""
    files_copy(files, run.path("lake", "images")).write.parquet(run.path("lake", "images-manifest"))
    image_urls(files, base).write.parquet(run.path("lake", "images-listing"))
    return load_documents(documents, run)


def analysis_load_job(
    files: DataFrame,
    analyzer_factory: Callable[[], Callable[[str, bytes], Any]],
    run: Run,
    base: str = DEFAULT_BASE_URL,
    store: str | None = None,
) -> str:
    """From landed images to the searchable store in one run; the store folder.

    Each file is copied into the lake and analysed once (see ``enrich``).  Its
    document is written as one ``.json`` file, named by a hash of the image's
    path; a failure is listed under ``reports/failures`` and stops nothing.
    """
    files_copy(files, run.path("lake", "images")).write.parquet(run.path("lake", "images-manifest"))
    analysed = stage(enrich(files, analyzer_factory, base), run.staging("analysis"))
    analysed.where("error is not null").select("path", "error").write.parquet(run.path("reports", "failures"))
    name = F.concat(F.sha2("path", 256), F.lit(".json"))
    documents = analysed.where("error is null").select(name.alias("path"), F.col("document").alias("body"))
    return load_documents(documents, run, store)


def metadata_load_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = Run(spark, "image_metadata_load")
    store = metadata_load_job(
        spark,
        read_input(spark, tables_dir, "image_files"),
        read_input(spark, tables_dir, "image_documents"),
        run,
    )
    return read_store(spark, store).select(*STORE_COLUMNS)


def stored_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The store's rows computed from the landed documents, without writing."""
    return store_rows(read_input(spark, tables_dir, "image_documents"))


def document_projection(store: DataFrame) -> DataFrame:
    return store.select("requestId", "id", "imageUrl")


def document_projection_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return document_projection(stored_documents(spark, tables_dir))


def tag_search(store: DataFrame, tag: str = "wedding") -> DataFrame:
    """One row per tag element equal to ``tag`` (case counts; repeats give rows)."""
    return (
        store.select("requestId", "imageUrl", F.explode("tags").alias("t"))
        .where(F.col("t.name") == tag)
        .select("requestId", "imageUrl", F.col("t.name").alias("name"))
    )


def tag_search_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tag_search(stored_documents(spark, tables_dir))


def tag_counts(store: DataFrame) -> DataFrame:
    """Images per tag name and the mean confidence over all its elements.

    Each document is reduced to its distinct names with per-name confidence
    sums before the shuffle, so a tag on 40% of images is aggregated map-side.
    """
    named = F.filter("tags", lambda t: t["name"].isNotNull())
    per_name = F.transform(
        F.array_distinct(F.transform(named, lambda t: t["name"])),
        lambda n: F.struct(
            n.alias("name"),
            F.aggregate(
                F.filter(named, lambda t: t["name"] == n),
                F.struct(F.lit(0.0).alias("s"), F.lit(0).cast("bigint").alias("c")),
                lambda acc, t: F.struct(
                    (acc["s"] + F.coalesce(t["confidence"], F.lit(0.0))).alias("s"),
                    (acc["c"] + F.when(t["confidence"].isNotNull(), 1).otherwise(0)).alias("c"),
                ),
            ).alias("conf"),
        ),
    )
    return (
        store.select(F.explode(per_name).alias("e"))
        .groupBy(F.col("e.name").alias("name"))
        .agg(
            F.count(F.lit(1)).alias("images"),
            F.sum("e.conf.s").alias("_s"),
            F.sum("e.conf.c").alias("_c"),
        )
        .select("name", "images", F.when(F.col("_c") > 0, F.col("_s") / F.col("_c")).alias("mean_confidence"))
    )


def tag_counts_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tag_counts(stored_documents(spark, tables_dir))


def tag_confidence_bands(store: DataFrame) -> DataFrame:
    """Images per tag name and band of the name's highest confidence on each image.

    A band holds its lower bound and not its upper one, but the last holds
    1.0; without a confidence from 0 to 1 the band is NULL.
    """
    named = F.filter("tags", lambda t: t["name"].isNotNull())
    highest = F.transform(
        F.array_distinct(F.transform(named, lambda t: t["name"])),
        lambda n: F.struct(
            n.alias("name"),
            F.array_max(F.transform(F.filter(named, lambda t: t["name"] == n), lambda t: t["confidence"])).alias("top"),
        ),
    )
    top = F.col("e.top")
    band = (
        F.when((top < 0) | (top > 1), None)
        .when(top >= 0.8, "0.8-1.0")
        .when(top >= 0.6, "0.6-0.8")
        .when(top >= 0.4, "0.4-0.6")
        .when(top >= 0.2, "0.2-0.4")
        .when(top >= 0, "0.0-0.2")
    )
    return (
        store.select(F.explode(highest).alias("e"))
        .groupBy(F.col("e.name").alias("name"), band.alias("band"))
        .agg(F.count(F.lit(1)).alias("images"))
    )


def tag_confidence_bands_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tag_confidence_bands(stored_documents(spark, tables_dir))


def tag_pairs(store: DataFrame) -> DataFrame:
    """Documents per unordered pair of distinct tag names (tag_a < tag_b).

    Pairs are formed inside each document from its own sorted name set, so
    the work per document is bounded by its tag count; counts combine
    map-side before the shuffle.
    """
    names = F.array_sort(
        F.array_distinct(F.transform(F.filter("tags", lambda t: t["name"].isNotNull()), lambda t: t["name"]))
    )
    docs = store.select(names.alias("n")).where(F.size("n") > 1)
    idx = F.sequence(F.lit(0), F.size("n") - 1)
    pairs = F.flatten(
        F.transform(
            idx,
            lambda i: F.transform(
                F.slice("n", i + 2, F.size("n")),
                lambda b: F.struct(F.element_at("n", i + 1).alias("tag_a"), b.alias("tag_b")),
            ),
        )
    )
    return (
        docs.select(F.explode(pairs).alias("p"))
        .groupBy(F.col("p.tag_a").alias("tag_a"), F.col("p.tag_b").alias("tag_b"))
        .agg(F.count(F.lit(1)).alias("images"))
    )


def tag_pairs_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tag_pairs(stored_documents(spark, tables_dir))


def metadata_details(store: DataFrame, selected: list[str] | None = None) -> DataFrame:
    """One row per tag of the selected documents; NULL tag for none."""
    docs = store if selected is None else store.where(F.col("requestId").isin(selected))
    return docs.select("requestId", "imageUrl", F.explode_outer("tags").alias("t")).select(
        "requestId",
        "imageUrl",
        F.col("t.name").alias("tag_name"),
        F.col("t.confidence").alias("confidence"),
    )


def metadata_details_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metadata_details(stored_documents(spark, tables_dir))


def document_reconcile(files: DataFrame, docs: DataFrame, base: str = DEFAULT_BASE_URL) -> DataFrame:
    """Images still to analyse ('no_document') and documents whose image is gone ('no_file')."""
    name = F.lower(F.col("name"))
    images = image_urls(
        files.where((F.col("length") > 0) & (name.endswith(".jpg") | name.endswith(".png"))), base
    )
    parsed = docs.withColumn("_v", json_value("body"))
    vv = F.col("_v")
    urls = (
        parsed.where(_is_object(vv) & _is_string(vv, "imageUrl"))
        .select(F.try_variant_get(vv, "$.imageUrl", "string").alias("imageUrl"))
        .distinct()
    )
    no_document = images.join(urls, "imageUrl", "left_anti").select(
        "path", F.lit("no_document").alias("status")
    )
    stripped = F.when(
        F.col("imageUrl").startswith(base), F.substring("imageUrl", len(base) + 1, 1 << 30)
    ).otherwise(F.col("imageUrl"))
    no_file = urls.join(images.select("imageUrl"), "imageUrl", "left_anti").select(
        stripped.alias("path"), F.lit("no_file").alias("status")
    )
    return no_document.unionByName(no_file)


def document_reconcile_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return document_reconcile(
        read_input(spark, tables_dir, "image_files").select("path", "name", "length"),
        read_input(spark, tables_dir, "image_documents"),
    )


# --------------------------------------------------------------------------
# Enrichment with a caller-supplied analyser
# --------------------------------------------------------------------------

ENRICHED_SCHEMA = "path string, imageUrl string, document string, error string"


def enrich(
    files: DataFrame,
    analyzer_factory: Callable[[], Callable[[str, bytes], Any]],
    base: str = DEFAULT_BASE_URL,
    partitions: int | None = None,
) -> DataFrame:
    """Apply an analyser to every landed file: one metadata document per file.

    ``analyzer_factory`` is called once per task to build the analyser (a
    client, a model); the analyser takes ``(image_url, content)`` and returns
    a JSON-serialisable document.  A failure on one file is carried in its
    ``error`` column and the others go on.  Retried tasks call the analyser
    again, so write the result once and read it back.
    """
    import json

    from sluice.workspace import limit_arrow_batch_bytes, ship_package

    ship_package(files.sparkSession)
    limit_arrow_batch_bytes(files.sparkSession)
    rows = files.select("path", F.concat(F.lit(base), F.col("path")).alias("imageUrl"), "content")
    if partitions:
        rows = rows.repartition(partitions)

    def analyse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        analyzer = analyzer_factory()
        for batch in batches:
            out = []
            for path, url, content in zip(batch["path"], batch["imageUrl"], batch["content"]):
                try:
                    doc = analyzer(url, bytes(content) if content is not None else b"")
                    out.append((path, url, json.dumps(doc, sort_keys=True), None))
                except Exception as exc:
                    out.append((path, url, None, f"{type(exc).__name__}: {exc}"))
            yield pd.DataFrame(out, columns=["path", "imageUrl", "document", "error"])

    return rows.mapInPandas(analyse, ENRICHED_SCHEMA)
