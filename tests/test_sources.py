"""Readers of binary files, JSON documents and CSV, and view registration."""

from __future__ import annotations

import json
import os
from sluice.sources.files import list_children, read_binary_files
from sluice.sources.views import register_views


def test_binary_files_and_children(spark, scratch):
    # Made-up files in nested folders, one empty.
    os.makedirs(os.path.join(scratch, "a", "b"))
    with open(os.path.join(scratch, "a", "x.jpg"), "wb") as f:
        f.write(b"\xff\xd8\xffdata")
    with open(os.path.join(scratch, "a", "b", "empty.png"), "wb") as f:
        f.write(b"")
    rows = {r["name"]: r for r in read_binary_files(spark, scratch).collect()}
    assert bytes(rows["x.jpg"]["content"]) == b"\xff\xd8\xffdata"
    # The binary-file source leaves out empty files.
    assert "empty.png" not in rows
    children = sorted(map(tuple, list_children(spark, os.path.join(scratch, "a")).collect()))
    assert children == [("b", "Folder", None), ("x.jpg", "File", 7)]
    assert sorted(map(tuple, list_children(spark, os.path.join(scratch, "a", "b")).collect())) == [("empty.png", "File", 0)]


def test_register_views(spark):
    register_views({"small_numbers": spark.range(5)}, cache=("small_numbers",))
    assert spark.sql("SELECT sum(id) FROM small_numbers").first()[0] == 10
