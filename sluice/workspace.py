"""Where jobs keep their intermediate and output tables.

Jobs that write (staging areas, warehouse tables, stream checkpoints) need a
folder every executor can reach.  The folder is read from the session's
``spark.checkpoint.dir`` setting, the same shared location Spark uses for
``DataFrame.checkpoint()``.  On a local session without that setting (tests,
a laptop) a scratch folder is created and registered once for the session;
on a cluster the setting is required.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

_LOCAL_ROOTS: dict[int, str] = {}


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared folder named by ``spark.checkpoint.dir``.

    Only a local-mode session without the setting gets a folder of its own.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        root = jdir.get() if jdir.isDefined() else None
    if root:
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by "
            "all executors (for example an object-store or HDFS path)"
        )
    key = id(spark.sparkContext)
    if key not in _LOCAL_ROOTS:
        _LOCAL_ROOTS[key] = tempfile.mkdtemp(prefix="sluice-")
        spark.sparkContext.setCheckpointDir(_LOCAL_ROOTS[key])
    return _LOCAL_ROOTS[key]


def new_run_root(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared root."""
    return f"{checkpoint_root(spark)}/runs/{job}-{uuid.uuid4().hex[:12]}"


def table_path(tables_dir: str, name: str) -> str:
    """Path of a landed input table ``name`` inside ``tables_dir``."""
    return os.path.join(tables_dir, f"{name}.parquet")


class Run:
    """Folders and a catalog namespace owned by one run of a job.

    Registered queries use a fresh run each time, so repeated calls in one
    session never see each other's tables.
    """

    def __init__(self, spark: SparkSession, job: str, root: str | None = None):
        self.spark = spark
        self.job = job
        self.root = root or new_run_root(spark, job)
        self.db = "run_" + self.root.rstrip("/").rsplit("-", 1)[-1]

    def path(self, *parts: str) -> str:
        return "/".join([self.root, *parts])

    def staging(self, name: str) -> str:
        """A staging folder no other load of this run uses."""
        return self.path("staging", f"{name}-{uuid.uuid4().hex[:8]}")

    def table(self, name: str) -> str:
        """Qualified name of table ``name`` in this run's namespace (created on first use)."""
        if not getattr(self, "_db_ready", False):
            self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.db}` LOCATION '{self.path('catalog')}'")
            self._db_ready = True
        return f"{self.db}.{name}"


_SHIPPED: set[int] = set()


def ship_package(spark: SparkSession) -> None:
    """Make the ``sluice`` package importable by Python workers.

    Jobs with Python steps on the executors (file copies, enrichment) need the
    package there.  Clusters usually install it; otherwise this zips the
    package (in memory) into the shared folder once per session and adds it
    with ``addPyFile``, the same as ``spark-submit --py-files``.
    """
    key = id(spark.sparkContext)
    if key in _SHIPPED:
        return
    import io
    import zipfile

    package_dir = os.path.dirname(os.path.abspath(__file__))
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as zf:
        for folder, _, names in os.walk(package_dir):
            for name in names:
                if name.endswith((".py", ".sql")):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    archive = f"{checkpoint_root(spark)}/pyfiles/sluice-{uuid.uuid4().hex[:8]}.zip"
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    hpath = jvm.org.apache.hadoop.fs.Path(archive)
    stream = hpath.getFileSystem(conf).create(hpath, False)
    try:
        stream.write(bytearray(buffer.getvalue()))
    finally:
        stream.close()
    spark.sparkContext.addPyFile(archive)
    _SHIPPED.add(key)


# Arrow batches to Python workers are capped at this many bytes when the
# session sets no smaller cap: rows carrying whole files must not be batched
# ten thousand at a time.
ARROW_BATCH_BYTES = 64 * 1024 * 1024


def limit_arrow_batch_bytes(spark: SparkSession) -> None:
    """Bound Arrow batches by size for steps whose rows carry file contents."""
    key = "spark.sql.execution.arrow.maxBytesPerBatch"
    current = spark.conf.get(key, None)
    if current is None or int(str(current).rstrip("b")) > ARROW_BATCH_BYTES:
        spark.conf.set(key, str(ARROW_BATCH_BYTES))
