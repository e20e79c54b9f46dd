"""CSV folders read as text, binding each file's values by its own header.

Monthly trip files drift: a column appears in later months, another only in
one month, and files may reorder columns.  A plain multi-file CSV read binds
by position, using one header for all files, and silently shifts values.
``read_csv_drift`` groups the files by header line, reads each group with
that header, and unions the groups by column name.  The number of scans is
the number of distinct headers, not the number of files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

CSV_OPTIONS = {"header": "true", "sep": ",", "quote": '"', "escape": "\\", "mode": "PERMISSIVE"}


def _csv_files(spark: SparkSession, path: str, glob: str = "*.csv") -> list[str]:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    root = jvm.org.apache.hadoop.fs.Path(path)
    fs = root.getFileSystem(conf)
    it = fs.listFiles(root, True)
    suffix = glob.lstrip("*")
    out = []
    while it.hasNext():
        status = it.next()
        name = status.getPath().getName()
        if name.endswith(suffix) and not name.startswith((".", "_")):
            out.append(status.getPath().toString())
    return sorted(out)


def _header(spark: SparkSession, file_path: str) -> str:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    hpath = jvm.org.apache.hadoop.fs.Path(file_path)
    stream = hpath.getFileSystem(conf).open(hpath)
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        line = reader.readLine()
    finally:
        stream.close()
    return (line or "").lstrip("﻿")


def read_csv_strings(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Headed CSV read with every column as text, positions as declared."""
    schema = StructType([StructField(c, StringType()) for c in columns])
    return spark.read.options(**CSV_OPTIONS).schema(schema).csv(path)


def read_csv_drift(
    spark: SparkSession,
    path: str,
    columns: list[str],
    validate: bool = False,
    glob: str = "*.csv",
) -> DataFrame:
    """All CSV files under ``path`` as text columns, matched by header name.

    Declared ``columns`` missing from a file are NULL; undeclared columns are
    kept after the declared ones.  With ``validate`` a file lacking a declared
    column raises instead.  A ``source_file`` column names each row's file.
    """
    groups: dict[str, list[str]] = {}
    for f in _csv_files(spark, path, glob):
        groups.setdefault(_header(spark, f), []).append(f)
    frames = []
    extra: list[str] = []
    for header, files in groups.items():
        names = [h.strip().strip('"') for h in header.split(",")]
        missing = [c for c in columns if c not in names]
        if validate and missing:
            raise ValueError(f"files {files[:3]} lack declared columns {missing}")
        extra += [n for n in names if n not in columns and n not in extra]
        schema = StructType([StructField(n, StringType()) for n in names])
        frames.append(
            spark.read.options(**CSV_OPTIONS)
            .schema(schema)
            .csv(files)
            .withColumn("source_file", F.input_file_name())
        )
    if not frames:
        schema = StructType([StructField(c, StringType()) for c in [*columns, "source_file"]])
        return spark.createDataFrame([], schema)
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame, allowMissingColumns=True)
    for c in columns:
        if c not in out.columns:
            out = out.withColumn(c, F.lit(None).cast("string"))
    return out.select(*columns, *extra, "source_file")
