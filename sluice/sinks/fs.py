"""Small file-system checks through Hadoop's FileSystem API.

These run on the Spark driver and work for any scheme Spark is configured for
(local, HDFS, object stores), because they use the session's Hadoop settings.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return hpath.getFileSystem(conf), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath))


def path_occupied(spark: SparkSession, path: str) -> bool:
    """True when ``path`` is a file, or a folder holding at least one entry."""
    fs, hpath = _fs_and_path(spark, path)
    if not fs.exists(hpath):
        return False
    if fs.isFile(hpath):
        return True
    return len(fs.listStatus(hpath)) > 0


def list_files(spark: SparkSession, path: str, suffix: str = "") -> list[str]:
    """Names of the files directly inside ``path`` ending with ``suffix``."""
    fs, hpath = _fs_and_path(spark, path)
    if not fs.exists(hpath):
        return []
    return [
        st.getPath().getName()
        for st in fs.listStatus(hpath)
        if st.isFile() and st.getPath().getName().endswith(suffix)
    ]
