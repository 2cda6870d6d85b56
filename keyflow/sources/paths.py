"""Files that tasks write or read themselves, on any storage that Spark or Arrow can name."""

from __future__ import annotations

from pyarrow import fs
from pyspark.sql import SparkSession


def qualified(spark: SparkSession, path: str) -> str:
    """``path`` as a full URI, resolved against Spark's default filesystem as its own readers do.

    Call it where the job starts and hand the result to the tasks: a path
    without a scheme would mean each executor's own disk there.
    """
    p = spark._jvm.org.apache.hadoop.fs.Path(path)
    system = p.getFileSystem(spark._jsc.hadoopConfiguration())
    return system.makeQualified(p).toString()


def open_path(uri: str) -> tuple[fs.FileSystem, str]:
    """The Arrow filesystem of a URI, and the path within it."""
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), "/" + uri[len("file:"):].lstrip("/")
    if "://" not in uri:
        raise ValueError(f"not a full URI: {uri}")
    return fs.FileSystem.from_uri(uri)


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """The names of the folders in a folder, listed by Spark's own filesystems."""
    p = spark._jvm.org.apache.hadoop.fs.Path(path)
    found = p.getFileSystem(spark._jsc.hadoopConfiguration()).listStatus(p)
    return [status.getPath().getName() for status in found if status.isDirectory()]
