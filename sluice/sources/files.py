"""Folders of opaque files (images and anything else landed beside them)."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.sinks.files import open_filesystem
from sluice.sinks.warehouse import stage
from sluice.workspace import ARROW_BATCH_BYTES, Run, ship_package

BYTES_PER_TASK = 128 * 1024 * 1024


def read_binary_files(spark: SparkSession, path: str, glob: str | None = None) -> DataFrame:
    """Every file under ``path`` as (path, name, length, modification_time, content).

    Spark's binary-file source skips empty files and names starting with
    '_' or '.'; ``read_folder`` leaves none out.  Select only the metadata columns to list without
    reading bytes.
    """
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    df = reader.load(path)
    return df.select(
        "path",
        F.element_at(F.split("path", "/"), -1).alias("name"),
        "length",
        F.col("modificationTime").alias("modification_time"),
        "content",
    )


def list_tree(spark: SparkSession, folder: str, run: Run) -> DataFrame:
    """``path, length`` of every file below ``folder``, whatever its name, listed by the executors level by level."""

    def children(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import pyarrow.fs as pafs

        fs, root = open_filesystem(folder)
        for batch in batches:
            for path in batch.column("path").to_pylist():
                found = fs.get_file_info(pafs.FileSelector(f"{root}/{path}".rstrip("/")))
                yield pa.RecordBatch.from_pydict(
                    {
                        "path": pa.array([f"{path}/{info.base_name}".lstrip("/") for info in found], pa.string()),
                        "length": pa.array([info.size if info.is_file else None for info in found], pa.int64()),
                    }
                )

    ship_package(spark)
    level, files = spark.createDataFrame([("",)], "path string"), None
    while files is None or not level.isEmpty():
        # One task for each few folders, however little their names take.
        spread = level.repartition(spark.sparkContext.defaultParallelism)
        listed = stage(spread.mapInArrow(children, "path string, length bigint"), run.staging("listing"))
        found = listed.where("length is not null")
        files = found if files is None else files.unionByName(found)
        level = listed.where("length is null").select("path")
    return files


def read_folder(spark: SparkSession, folder: str, run: Run) -> DataFrame:
    """Every file below ``folder`` as ``path, name, length, content``.

    Nothing is left out: empty files, names that begin with '_' or '.', and
    nested folders.  ``path`` is the path below ``folder`` as it is, not
    percent-encoded.  A file must fit in memory.
    """
    files = list_tree(spark, folder, run)
    size = files.agg(F.sum("length")).first()[0] or 0

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = open_filesystem(folder)

        def rows(paths: list[str], contents: list[bytes]) -> pa.RecordBatch:
            names = [path.rsplit("/", 1)[-1] for path in paths]
            return pa.RecordBatch.from_pydict({"path": pa.array(paths, pa.string()), "name": pa.array(names, pa.string()), "length": pa.array(map(len, contents), pa.int64()), "content": pa.array(contents, pa.binary())})

        paths, contents = [], []
        for batch in batches:
            for path in batch.column("path").to_pylist():
                with fs.open_input_stream(f"{root}/{path}") as stream:
                    content = stream.read()
                if paths and sum(map(len, contents)) + len(content) > ARROW_BATCH_BYTES:
                    yield rows(paths, contents)
                    paths, contents = [], []
                paths.append(path)
                contents.append(content)
        yield rows(paths, contents)

    tasks = max(spark.sparkContext.defaultParallelism, size // BYTES_PER_TASK + 1)
    return files.select("path").repartition(tasks).mapInArrow(read, "path string, name string, length bigint, content binary")


def unseen_files(df: DataFrame, seen: DataFrame) -> list[str]:
    """Files that ``df`` reads and the ``file`` column of ``seen`` does not name, spelt as in ``_metadata.file_path``."""
    known = {row.file for row in seen.select("file").collect()}
    # Rows name a local file as file:/path, the file list as file:///path.
    return [file for file in (name.replace(":///", ":/") for name in df.inputFiles()) if file not in known]


def list_children(spark: SparkSession, path: str) -> DataFrame:
    """Direct children of a folder as (name, kind, length), listed on the driver.

    Listing is metadata only and one call per folder; for a whole tree of
    landed files use ``plans.images.files_listing`` over their paths.
    """
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    root = jvm.org.apache.hadoop.fs.Path(path)
    rows = [
        (
            st.getPath().getName(),
            "Folder" if st.isDirectory() else "File",
            None if st.isDirectory() else int(st.getLen()),
        )
        for st in root.getFileSystem(conf).listStatus(root)
    ]
    return spark.createDataFrame(rows, "name string, kind string, length bigint")
