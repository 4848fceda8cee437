"""Folder listing on the cluster's shared storage.

Tables that jobs add to must live on storage every executor and
the Spark driver see (HDFS, S3, ABFS, a shared mount). These helpers go
through the Hadoop ``FileSystem`` of the session, so the same code works for
``file:``, ``hdfs:`` and object-store paths; the local Python file API would
only ever see the driver's own disk.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def join(*parts: str) -> str:
    """Join path parts with ``/`` (URIs and local paths alike)."""
    head, *rest = parts
    out = head.rstrip("/")
    for part in rest:
        out = f"{out}/{part.strip('/')}"
    return out


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_path(spark, path)
    return bool(fs.exists(hpath))


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty if it is missing)."""
    fs, hpath = _fs_path(spark, path)
    if not fs.exists(hpath):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hpath)]
