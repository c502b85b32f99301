"""Session construction and shared scratch space.

Jobs that cut lineage (iterative PageRank, SVD passes) or write intermediate tables
use the folder named by ``spark.checkpoint.dir``. On a cluster that folder must be
shared storage, so it is read from the session and never invented there; only a
local session without the setting gets a fresh temporary folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile
from collections.abc import Iterator
from contextlib import contextmanager
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "quarry", master: str | None = None, conf: dict | None = None) -> SparkSession:
    """Create or reuse a session with the settings the jobs expect (UTC, AQE)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Reads ``spark.checkpoint.dir`` from the session. When it is unset and the session
    is local, a new temporary folder is created and registered; on a cluster an unset
    value is an error, because a machine-local folder would not survive executor loss.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None)
    if root:
        current = sc.getCheckpointDir()
        if current is None:
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running this job")
    root = tempfile.mkdtemp(prefix="quarry-checkpoints-")
    sc.setCheckpointDir(root)
    return root


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the checkpoint root for one run's outputs."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def staged(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to a new folder under the checkpoint root and read back.

    For results that several later steps read: they are computed once, take no executor
    memory and survive a lost executor.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


# Has Spark remove what a job shuffled as soon as the job ends, not when its memory is next tidied up.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def _shuffles_removed(spark: SparkSession) -> Iterator[None]:
    before = spark.conf.get(SHUFFLE_CLEANUP, None)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(SHUFFLE_CLEANUP)
        else:
            spark.conf.set(SHUFFLE_CLEANUP, before)


class Interim:
    """Staged tables of a job in many rounds, each of which can be removed before the job ends."""

    def __init__(self) -> None:
        self._tables: dict[int, tuple[DataFrame, str]] = {}

    def stage(self, df: DataFrame, name: str) -> DataFrame:
        """``df`` written to a new folder under the checkpoint root and read back."""
        spark, path = df.sparkSession, scratch_path(df.sparkSession, name)
        with _shuffles_removed(spark):
            df.write.parquet(path)
        table = spark.read.schema(df.schema).parquet(path)
        self._tables[id(table)] = table, path
        return table

    def remove(self, *tables: DataFrame) -> None:
        """Remove tables that this object wrote and that nothing will read again."""
        for table in tables:
            spark, path = table.sparkSession, self._tables.pop(id(table))[1]
            folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


_SHIPPED: set[tuple[int, str]] = set()


def ship_package(spark: SparkSession, package: ModuleType | None = None) -> None:
    """Make a Python package importable by executor Python workers (once per context).

    Operators that run pandas functions in tasks (``mapInPandas``, ``applyInPandas``)
    need their package on the executors. The package folder is zipped on the driver and
    added with ``addPyFile``, as ``--py-files`` would do at submit time.
    """
    if package is None:
        import quarry as package
    root = os.path.dirname(os.path.abspath(package.__file__))
    key = (id(spark.sparkContext._jsc), root)
    if key in _SHIPPED:
        return
    parent = os.path.dirname(root)
    target = os.path.join(tempfile.mkdtemp(prefix="quarry-pyfiles-"), f"{package.__name__}-{uuid.uuid4().hex[:8]}.zip")
    with zipfile.ZipFile(target, "w") as archive:
        for folder, _, files in os.walk(root):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    path = os.path.join(folder, name)
                    archive.write(path, os.path.relpath(path, parent))
    spark.sparkContext.addPyFile(target)
    _SHIPPED.add(key)
