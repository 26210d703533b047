"""Writers for results: folders of parquet or text, and routed outcome streams."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_results(df: DataFrame, path: str, fmt: str = "parquet", mode: str = "overwrite", partition_by: list[str] | None = None) -> str:
    """Write ``df`` to ``path`` and return the path. ``fmt="text"`` needs a single string column."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.format(fmt).save(path)
    return path


def route(df: DataFrame, column: str, path: str, fmt: str = "parquet", mode: str = "overwrite") -> DataFrame:
    """Write the rows of each value of ``column`` to an output of its own, all in one pass.

    The outputs are the folders ``<path>/<column>=<value>``, which a reader can take alone. Returns what was
    written, so that ``df`` isn't worked out again.
    """
    write_results(df, path, fmt, mode, partition_by=[column])
    return df.sparkSession.read.schema(df.schema).format(fmt).load(path).select(*df.columns)
