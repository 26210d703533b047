"""Session helpers: where jobs keep their output, checkpoints and scratch tables."""

from __future__ import annotations

import sys
import tempfile
import uuid
import zipfile
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

from pyspark import cloudpickle

from pyspark.sql import DataFrame, SparkSession

PACKAGE_FILE = "eventlens-package.zip"

#: Rows that one task groups or sorts, about.
ROWS_PER_TASK = 1_000_000


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and job output.

    It is read from ``spark.checkpoint.dir`` (or the context's checkpoint folder). On a local
    master with nothing configured a private folder is made and registered, so that
    ``DataFrame.checkpoint`` and streaming checkpoints work in tests and notebooks. On a cluster
    an unset folder is an error: a machine-local folder would not survive a lost executor.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if base:
        return base.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    base = tempfile.mkdtemp(prefix="eventlens-")
    spark.sparkContext.setCheckpointDir(base)
    return base


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/eventlens/{job}/{uuid.uuid4().hex}"


def remove_run_dir(spark: SparkSession, path: str) -> None:
    """Remove a folder that this run has made below its ``run_dir`` and no longer reads."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Give a setting of the session another value within this block."""
    before = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, before)


@contextmanager
def shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Remove the shuffle files of every query in this block as soon as it ends.

    For jobs that store each step's result and don't run a step's query again.
    """
    with setting(spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"):
        yield


def task_count(rows: DataFrame) -> int:
    """Tasks for a step that groups or sorts all ``rows``: ``ROWS_PER_TASK`` for each, and at least the configured number.

    With a fixed number of tasks, the memory of each would grow with the table.
    """
    return max(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-rows.count() // ROWS_PER_TASK))


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``DataFrame.checkpoint`` has a folder to write to, and return it."""
    base = shared_dir(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(base)
    return base


def ship_by_value(module_name: str) -> None:
    """Pickle the functions of ``module_name`` by value when Spark sends them to Python workers.

    Python workers then need only pandas and pyarrow, not this package, on their path.
    """
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def ship_package(spark: SparkSession) -> None:
    """Send this package to the Python workers, once for each Spark context.

    For functions that keep something between tasks, which needs a module that workers can import.
    """
    package = Path(__file__).parent
    context = spark.sparkContext
    if any(Path(file).name == PACKAGE_FILE for file in context.listFiles):
        return
    archive = Path(tempfile.mkdtemp(prefix="eventlens-")) / PACKAGE_FILE
    with zipfile.ZipFile(archive, "w") as file:
        for source in package.rglob("*.py"):
            file.write(source, source.relative_to(package.parent))
    context.addPyFile(str(archive))
