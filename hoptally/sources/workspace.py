"""Shared working folders for materialised intermediates and job outputs.

Intermediate tables and checkpoints must live on storage every executor can
reach. The cluster names that place in ``spark.checkpoint.dir``; this module
reads it from the session and only falls back to a fresh local folder when
Spark runs in local mode and nothing is configured.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The shared folder the session checkpoints to, set up in local mode when missing."""
    sc = spark.sparkContext
    configured = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set: point it at a folder on shared storage "
            "that every executor can read and write"
        )
    local = tempfile.mkdtemp(prefix="hoptally-")
    sc.setCheckpointDir(local)
    return local


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder path under the shared folder, unique per call."""
    return f"{shared_dir(spark)}/{purpose}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once as a table in the shared folder and return a scan of that table.

    This cuts lineage: readers after it depend on files every executor can
    reach, so a lost executor recomputes nothing before this point. The scan
    also knows its size, which lets Spark choose join strategies by it.
    """
    path = fresh_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class Intermediates:
    """Tables that a job of several rounds stores for itself; they are removed when it ends.

    Use it as a context manager. A table stored under the purpose of an
    earlier one replaces it as soon as it is written. Only folders that this
    object made are removed.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._paths: dict[str, str] = {}

    def __enter__(self) -> Intermediates:
        return self

    def __exit__(self, *_: object) -> None:
        for purpose in list(self._paths):
            self._remove(self._paths.pop(purpose))

    def _remove(self, path: str) -> None:
        folder = self._spark._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(folder, True)

    def store(self, df: DataFrame, purpose: str) -> DataFrame:
        """Write ``df`` once and return a scan of the table, which lasts until the purpose is used again."""
        path = fresh_dir(self._spark, purpose)
        df.write.parquet(path)
        earlier = self._paths.get(purpose)
        self._paths[purpose] = path
        if earlier:
            self._remove(earlier)
        return self._spark.read.schema(df.schema).parquet(path)
