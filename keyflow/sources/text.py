"""Text files in and out.

Reading keeps every line as one row, repeated lines included. Writing puts
one row per line, newline-terminated, in UTF-8, into ``part-*`` files in a
folder; a shard count and gzip compression are optional.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read_text(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """One row per line of the matching files (a glob reads them as one bag).

    Lines end at ``\\n`` only, so a carriage return inside a line is kept.
    Columns: ``path`` (the file) and ``value`` (the line).
    """
    return (spark.read.option("lineSep", "\n").text(paths)
                 .select(F.col("_metadata.file_path").alias("path"), "value"))


def write_text(df: DataFrame, line: Column | str, path: str, num_shards: int | None = None,
               compression: str | None = None) -> None:
    """Write one line per row to text shards under ``path``.

    ``num_shards`` bounds the file count through a round-robin repartition,
    which keeps the upstream stages fully parallel.
    """
    out = df.select((F.col(line) if isinstance(line, str) else line).alias("value"))
    if num_shards:
        out = out.repartition(num_shards)
    writer = out.write.mode("error").option("lineSep", "\n")
    if compression:
        writer = writer.option("compression", compression)
    writer.text(path)


def write_text_gzip(df: DataFrame, line: Column | str, path: str, num_shards: int | None = None) -> None:
    """:func:`write_text` with each file gzip-compressed."""
    write_text(df, line, path, num_shards=num_shards, compression="gzip")


def read_written_text(spark: SparkSession, path: str) -> DataFrame:
    """Lines written by :func:`write_text` (plain or gzip), as ``value``."""
    return spark.read.option("lineSep", "\n").text(path)


def preview(df: DataFrame, n: int = 20) -> None:
    """Print up to ``n`` rows on the driver's console."""
    df.show(n, truncate=False)
