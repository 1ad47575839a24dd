"""Session helpers: where jobs write the tables they leave behind."""

from __future__ import annotations

import hashlib
import os
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs write their output tables and cut lineage there, so the folder must be visible to
    every executor (HDFS, object store or a shared mount on a cluster).
    """
    sc = spark.sparkContext
    path = sc.getCheckpointDir()
    if not path:
        path = spark.conf.get("spark.checkpoint.dir", None)
        if path:
            sc.setCheckpointDir(path)
    if not path:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
    return path.rstrip("/")


def output_root(spark: SparkSession) -> str:
    """Folder for written tables: ``loanlens.output.dir`` if set, else under the checkpoint folder."""
    configured = spark.conf.get("loanlens.output.dir", None)
    return (configured or f"{checkpoint_root(spark)}/loanlens").rstrip("/")


def table_path(spark: SparkSession, name: str) -> str:
    """Location of the written table ``name``."""
    return f"{output_root(spark)}/{name}"


def write_table(df: DataFrame, path: str, *, mode: str = "overwrite", partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as parquet at ``path`` and return the table read back (lineage cut)."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def new_table(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder below the table ``name`` and return it read back.

    Tables of earlier runs stay as they are, so DataFrames that read them stay valid.
    """
    return write_table(df, f"{table_path(df.sparkSession, name)}/{unique_name('run')}", mode="errorifexists")


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder is there, on any file system that Spark reads."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(place)


def remove(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller wrote in this run."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(place, True)


def kept_table(spark: SparkSession, name: str, source: str, build: Callable[[], DataFrame]) -> DataFrame:
    """The table ``name`` made from the parquet table ``source``: built and written once for each state of that table.

    The state is the source's files with their total size and the newest change of its path, so new
    or rewritten data get a result of their own. A result counts once it is complete, and none is deleted.
    """
    jvm = spark.sparkContext._jvm
    place = jvm.org.apache.hadoop.fs.Path(source)
    fs = place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    state = [source, fs.getContentSummary(place).getLength(), fs.getFileStatus(place).getModificationTime(), *sorted(spark.read.parquet(source).inputFiles())]
    folder = f"{table_path(spark, name)}/{hashlib.md5(repr(state).encode()).hexdigest()}"
    if exists(spark, folder):
        folder_fs = jvm.org.apache.hadoop.fs.Path(folder).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        for run in sorted(s.getPath().toString() for s in folder_fs.listStatus(jvm.org.apache.hadoop.fs.Path(folder))):
            if exists(spark, f"{run}/_SUCCESS"):
                return spark.read.parquet(run)
    return write_table(build(), f"{folder}/{unique_name('run')}", mode="errorifexists")


def unique_name(prefix: str) -> str:
    """A fresh name for scratch output of one run."""
    return f"{prefix}-{os.getpid()}-{uuid.uuid4().hex[:12]}"


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make ``loanlens`` importable in Python workers (once per application).

    Operators that run Python inside tasks (``mapInPandas``, ``applyInPandas``) call this.
    When the package is already installed on the executors it is harmless.
    """
    import tempfile
    import zipfile

    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    fd, zpath = tempfile.mkstemp(prefix="loanlens-", suffix=".zip")
    os.close(fd)
    with zipfile.ZipFile(zpath, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _dirs, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(root, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    sc.addPyFile(zpath)
    _SHIPPED.add(app)


def sql_over_frames(query: str, **frames: DataFrame) -> DataFrame:
    """Run Spark SQL (CTEs, subqueries, windows) with each keyword frame visible under its name.

    The frames are registered as session temporary views, and the query is analysed right
    away, so replacing a view later does not change the returned DataFrame. Catalyst sees
    the whole plan, so filters and column selection still reach the underlying scans.
    """
    if not frames:
        raise ValueError("give at least one named frame")
    spark = next(iter(frames.values())).sparkSession
    for name, df in frames.items():
        df.createOrReplaceTempView(name)
    return spark.sql(query)
