"""Run streaming queries against a replayed table, with checkpoints and restarts.

Sinks are either Spark's file sink (exactly once through its own log) or ``foreachBatch``
functions that append to growing tables, which know the batches that they hold, so a batch
replayed after a failure or a restart adds nothing. Their small files are merged on the way.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from eventlens.sources.growing import GrowingTable
from eventlens.sources.replay import TableReplay


def batch_writer(outputs: Callable[[DataFrame], dict[str, DataFrame]], replace: bool = False):
    """A ``foreachBatch`` function that appends each named output of a micro-batch to the growing table at its path.

    ``outputs`` maps the micro-batch DataFrame to ``{path: frame}``. A batch that runs again changes nothing. With
    ``replace`` a batch takes the place of those before it, for queries that write their whole result each time.
    """
    tables: dict[str, GrowingTable] = {}

    def write(batch: DataFrame, batch_id: int) -> None:
        frames = outputs(batch)
        if len(frames) > 1:
            batch.persist()
        try:
            for path, frame in frames.items():
                table = tables.setdefault(path, GrowingTable(frame.sparkSession, path, frame.schema))
                (table.replace if replace else table.append)(frame, batch_id)
        finally:
            batch.unpersist()
    return write


def read_batches(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """What :func:`batch_writer` has written to ``path`` so far."""
    return GrowingTable(spark, path, schema).read()


def run_replay(replay: TableReplay, starters: list[Callable[[], StreamingQuery]], restart_after: int | None = None) -> None:
    """Replay every slice through the queries, flush with the end marker, then stop them.

    ``starters`` start the queries (each with its own checkpoint). The slices are pushed first
    and replayed one per micro-batch. With ``restart_after`` the queries are stopped after that
    many slices and started again from their checkpoints, which must neither lose nor repeat
    output.
    """
    def drain(queries):
        try:
            for q in queries:
                q.processAllAvailable()
                # A query that was just looking for files may have missed the last ones of the query before it.
                q.processAllAvailable()
        finally:
            for q in queries:
                q.stop()

    if restart_after is not None:
        while replay.pushed < restart_after and replay.push():
            pass
        drain([start() for start in starters])
    while replay.push():
        pass
    replay.finish()
    drain([start() for start in starters])


def file_sink(df: DataFrame, path: str, checkpoint: str, partition_by: list[str] | None = None) -> Callable[[], StreamingQuery]:
    """A starter for an append-mode parquet file sink."""
    def start() -> StreamingQuery:
        w = df.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
        if partition_by:
            w = w.partitionBy(*partition_by)
        return w.start(path)
    return start


def batch_sink(df: DataFrame, checkpoint: str, fn, output_mode: str = "append") -> Callable[[], StreamingQuery]:
    """A starter for a ``foreachBatch`` sink."""
    def start() -> StreamingQuery:
        return df.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint).foreachBatch(fn).start()
    return start

