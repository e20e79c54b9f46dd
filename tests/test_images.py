"""Image jobs checked against plain-Python answers and round trips."""

from __future__ import annotations

import hashlib
import json
import os

import pytest

from sluice.plans import images
from sluice.sources.tables import read_input
from sluice.workspace import Run

ROOT = images.LANDING_ROOT


def _docs_py(rows):
    """Plain-Python parse of documents: (path, reason, requestId, id, imageUrl, tags)."""
    out = []
    for path, body in rows:
        try:
            doc = json.loads(body)
        except (ValueError, TypeError):
            out.append((path, "not_json", None))
            continue
        if not isinstance(doc, dict):
            out.append((path, "not_json", None))
        elif not isinstance(doc.get("requestId"), str):
            out.append((path, "no_request_id", None))
        else:
            out.append((path, None, doc))
    return out


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_root):
    return os.path.join(data_root, request.param)


def test_rejects_match_python(spark, tables):
    rows = read_input(spark, tables, "image_documents").select("path", "body").collect()
    expected = sorted((p, r) for p, r, _ in _docs_py(rows) if r)
    assert sorted(map(tuple, images.document_rejects_query(spark, tables).collect())) == expected


def test_conflicts_match_python(spark, tables):
    rows = read_input(spark, tables, "image_documents").select("path", "body").collect()
    groups: dict = {}
    for path, reason, doc in _docs_py(rows):
        if reason is None:
            groups.setdefault(doc["requestId"], []).append((path, doc.get("id")))
    expected = sorted(
        (rid, len(v), len({i for _, i in v if isinstance(i, str)}), sorted(p for p, _ in v))
        for rid, v in groups.items()
        if len(v) > 1
    )
    got = sorted(
        (r["requestId"], r["documents"], r["distinct_ids"], list(r["paths"]))
        for r in images.request_conflicts_query(spark, tables).collect()
    )
    assert got == expected


def test_store_queries_match_python(spark, tables):
    rows = read_input(spark, tables, "image_documents").select("path", "body").collect()
    store: dict = {}
    for path, reason, doc in sorted(_docs_py(rows)):
        if reason is None and doc["requestId"] not in store:
            store[doc["requestId"]] = doc
    got = {r["requestId"]: r for r in images.stored_documents(spark, tables).collect()}
    assert set(got) == set(store)
    for rid, doc in store.items():
        tags = doc.get("tags")
        expected_tags = None if tags is None else [(t.get("name"), t.get("confidence")) for t in tags]
        row_tags = None if got[rid]["tags"] is None else [(t["name"], t["confidence"]) for t in got[rid]["tags"]]
        assert row_tags == expected_tags
        assert got[rid]["imageUrl"] == doc.get("imageUrl")
    # Tag search: one row per matching element, case counting.
    expected_search = sorted(
        (rid, d.get("imageUrl"), t["name"]) for rid, d in store.items() for t in (d.get("tags") or []) if t.get("name") == "wedding"
    )
    got_search = sorted(map(tuple, images.tag_search(images.stored_documents(spark, tables)).collect()))
    assert got_search == expected_search
    # Tag counts and pairs.
    counts: dict = {}
    pairs: dict = {}
    for d in store.values():
        elems = [t for t in (d.get("tags") or []) if t.get("name") is not None]
        names = sorted({t["name"] for t in elems})
        for n in names:
            confs = [t.get("confidence") for t in elems if t["name"] == n and t.get("confidence") is not None]
            c = counts.setdefault(n, [0, 0.0, 0])
            c[0] += 1
            c[1] += sum(confs)
            c[2] += len(confs)
        for i, a in enumerate(names):
            for b in names[i + 1 :]:
                pairs[(a, b)] = pairs.get((a, b), 0) + 1
    got_counts = {r["name"]: (r["images"], r["mean_confidence"]) for r in images.tag_counts(images.stored_documents(spark, tables)).collect()}
    assert set(got_counts) == set(counts)
    for n, (imgs, s, k) in counts.items():
        assert got_counts[n][0] == imgs
        assert (got_counts[n][1] is None and k == 0) or abs(got_counts[n][1] - s / k) < 1e-9
    got_pairs = {(r["tag_a"], r["tag_b"]): r["images"] for r in images.tag_pairs(images.stored_documents(spark, tables)).collect()}
    assert got_pairs == pairs


def test_listing_and_inventory_match_python(spark, tables):
    files = read_input(spark, tables, "image_files").select("path", "name", "length").collect()
    listing = set()
    inventory: dict = {}
    for path, name, length in files:
        parts = path[len(ROOT):].split("/")
        for i, part in enumerate(parts):
            folder = ROOT + "".join(p + "/" for p in parts[:i])
            last = i == len(parts) - 1
            listing.add((folder, part, "File" if last else "Folder", length if last else None))
        folder = path[: path.rfind("/") + 1]
        ext = name.rsplit(".", 1)[1].lower() if "." in name else ""
        inv = inventory.setdefault((folder, ext), [0, 0, 0])
        inv[0] += 1
        inv[1] += 1 if length == 0 else 0
        inv[2] += length
    assert set(map(tuple, images.files_listing_query(spark, tables).collect())) == listing
    got = {(r[0], r[1]): [r[2], r[3], r[4]] for r in images.landing_inventory_query(spark, tables).collect()}
    assert got == inventory


def test_landing_inventory_matches_sql(spark, tables):
    from sluice.sql_files import read_sql
    from tests.compare import assert_same_rows, duckdb_rows, spark_rows

    assert_same_rows(
        spark_rows(images.landing_inventory_query(spark, tables)),
        duckdb_rows(read_sql("sluice.plans", "landing_inventory"), tables),
    )


@pytest.mark.parametrize(
    "query,sql",
    [(images.document_rejects_query, "document_rejects"), (images.request_conflicts_query, "request_conflicts")],
)
def test_document_checks_match_sql(spark, tables, query, sql):
    from sluice.sql_files import read_sql
    from tests.compare import assert_same_rows, duckdb_rows, spark_rows

    assert_same_rows(spark_rows(query(spark, tables)), duckdb_rows(read_sql("sluice.plans", sql), tables))


def test_reconcile_matches_python(spark, tables):
    base = images.DEFAULT_BASE_URL
    files = read_input(spark, tables, "image_files").select("path", "name", "length").collect()
    docs = read_input(spark, tables, "image_documents").select("path", "body").collect()
    image_urls = {base + p: p for p, n, l in files if l > 0 and n.lower().endswith((".jpg", ".png"))}
    doc_urls = set()
    for _, body in docs:
        try:
            d = json.loads(body)
        except ValueError:
            continue
        if isinstance(d, dict) and isinstance(d.get("imageUrl"), str):
            doc_urls.add(d["imageUrl"])
    expected = {(p, "no_document") for u, p in image_urls.items() if u not in doc_urls}
    expected |= {(u[len(base):] if u.startswith(base) else u, "no_file") for u in doc_urls if u not in image_urls}
    assert set(map(tuple, images.document_reconcile_query(spark, tables).collect())) == expected


def test_copy_files_round_trip(spark, tables, scratch):
    files = read_input(spark, tables, "image_files")
    source = {r["path"][len(ROOT):]: bytes(r["content"]) for r in files.select("path", "content").collect()}
    target = os.path.join(scratch, "copy")
    manifests = [images.files_copy(files, target).collect() for _ in range(2)]
    for manifest in manifests:
        assert {r["relative_path"]: (r["length"], r["sha256"]) for r in manifest} == {
            p: (len(b), hashlib.sha256(b).hexdigest()) for p, b in source.items()
        }
    for rel, data in source.items():
        with open(os.path.join(target, rel), "rb") as f:
            assert f.read() == data


def test_enrich_carries_failures(spark):
    # Made-up files: one recognised by the toy analyser below, one that makes it fail.
    files = spark.createDataFrame([("landing/images/a.jpg", bytearray(b"ok")), ("landing/images/b.jpg", bytearray(b""))], "path string, content binary")

    def factory():
        def analyse(url, content):
            if not content:
                raise ValueError("empty")
            return {"imageUrl": url, "bytes": len(content)}

        return analyse

    got = {r["path"]: r for r in images.enrich(files, factory).collect()}
    assert json.loads(got["landing/images/a.jpg"]["document"])["bytes"] == 2
    assert got["landing/images/a.jpg"]["error"] is None
    assert got["landing/images/b.jpg"]["document"] is None and "empty" in got["landing/images/b.jpg"]["error"]


def test_rejected_documents_keep_name_and_bytes(spark):
    # Made-up documents: one valid, one cut off, one without a requestId.
    bodies = {"m/ok.json": '{"requestId": "r"}', "m/cut.json": '{"requestId": "r', "m/none.json": "{}"}
    run = Run(spark, "reject-test")
    images.load_documents(spark.createDataFrame(list(bodies.items()), "path string, body string"), run)
    folder = run.path("lake", "metadata-quarantine", "m")
    assert sorted(os.listdir(folder)) == ["cut.json", "none.json"]
    with open(os.path.join(folder, "cut.json")) as file:
        assert file.read() == bodies["m/cut.json"]
