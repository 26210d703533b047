"""Readers for the raw event tables and line files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# By how much a new file may be older than the newest one that a stream has seen.
OLDEST_FILE = "36500d"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_lines(spark: SparkSession, path: str, fmt: str = "text", stream: bool = False,
               files_per_batch: int | None = None) -> DataFrame:
    """Read one record per line into a single string column ``value``.

    ``fmt="text"`` reads plain text files (each line a row, no header handling or quoting; a line
    ends at a line feed, and one carriage return just before it is dropped);
    ``fmt="parquet"`` reads a table that already holds the lines in a ``value`` column.

    With ``stream`` the text files of a folder are followed: those there and those that appear later,
    each once and however old it is, at most ``files_per_batch`` in a micro-batch. Files must appear
    whole and not change afterwards.
    """
    if fmt == "text":
        reader = spark.readStream.option("maxFileAge", OLDEST_FILE) if stream else spark.read
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        return reader.text(path, lineSep="\n").select(F.regexp_replace("value", r"\r\z", "").alias("value"))
    if fmt == "parquet" and not stream:
        return spark.read.parquet(path).select("value")
    raise ValueError(f"can't read lines from {'a stream of ' * stream}{fmt!r}")
