"""Replay a bounded table through a streaming job, in arrival order, one slice per micro-batch.

Backfills and verification runs feed history through the same streaming code that serves the
live topic. The table is cut into ``slices`` of consecutive rows in arrival order: its own row
order, or that of a column such as broker time. Each :meth:`TableReplay.push` writes one slice
straight to a folder that a file stream reads, so every micro-batch sees a contiguous stretch of
arrivals and the watermark advances between them as it would on the live feed.

Every slice is written as the same number of files, and the stream takes that many files per
micro-batch, so the slices already pushed are replayed back to back, one per micro-batch, in
push order (the file source takes files by modification time).

Spark has no end-of-stream signal for event time, so :meth:`TableReplay.finish` appends *end
markers*: records whose event time lies well after the table's latest and whose key is used by no
real record. They move the watermark past every real window and timer, which flushes all pending
state. A marker is a record in the table's own shape, or only carries its time in the column
``END_TIME``, which is null in all real records.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Event time from a table's latest row to its end marker: longer than any window, period and delay together.
END_AFTER_SECONDS = 7 * 86_400

# Rows of one slice, from which the number of slices follows.
SLICE_ROWS = 5_000_000
MIN_SLICES = 4

# Quantiles of an ordering column at which slices can begin.
MARKS = 1000

# Event time of an end marker, in epoch seconds.
END_TIME = "replay_end"


class TableReplay:
    """``time`` gives a row's event time in epoch seconds, ``end`` the end markers for a time after the latest one."""

    def __init__(self, spark: SparkSession, table: DataFrame, folder: str, slices: int | None = None, order_by: str | None = None,
                 time: Column | None = None, end: Callable[[int], list[dict]] | None = None):
        self.spark = spark
        self.feed = f"{folder.rstrip('/')}/feed"
        self.schema = T.StructType([*table.schema.fields, T.StructField(END_TIME, T.LongType())])
        latest = F.max(F.lit(0) if time is None else time).alias("latest")
        self.bounds, last = self._by_column(table, slices, order_by, latest) if order_by else self._by_row(table, slices, latest)
        self.table = table
        self.slices = len(self.bounds) + 1
        self.end_markers = end(last + END_AFTER_SECONDS) if end else []
        self.pushed = 0
        self.files_per_slice = spark.sparkContext.defaultParallelism
        # The first slice creates the feed folder, so the stream can be defined right away.
        self.push()

    @staticmethod
    def _number(slices: int | None, rows: int) -> int:
        return max(1, slices or max(MIN_SLICES, -(-rows // SLICE_ROWS)))

    # Both find where slices begin, and the latest time. A beginning is a pair of conditions: which rows come from there on, and which before.
    # Spark can tell by them which files, or which parts of files, a slice doesn't need.

    def _by_row(self, table: DataFrame, slices: int | None, latest: Column) -> tuple[list[tuple[Column, Column]], int]:
        """Row order is that of the files by path, and of the rows within each. Slices begin at a row of a file."""
        path, row = F.col("_metadata.file_path"), F.col("_metadata.row_index")
        files = sorted(table.groupBy(path.alias("path")).agg(F.count("*").alias("rows"), latest).collect(), key=lambda f: f.path)
        total = sum(f.rows for f in files)
        slices = min(self._number(slices, total), max(total, 1))
        starts, before = [total * i // slices for i in range(1, slices)], 0
        bounds = []
        for file in files:
            for start in (s - before for s in starts if before <= s < before + file.rows):
                here = F.struct(F.lit(file.path), F.lit(start).cast("long"))
                bounds.append(((path >= file.path) & (F.struct(path, row) >= here), (path <= file.path) & (F.struct(path, row) < here)))
            before += file.rows
        return bounds, max((f.latest for f in files if f.latest is not None), default=0)

    def _by_column(self, table: DataFrame, slices: int | None, column: str, latest: Column) -> tuple[list[tuple[Column, Column]], int]:
        """Slices begin at quantiles of the column; rows that are equal in it stay together, and those without a value come first."""
        marks = F.percentile_approx(column, [i / MARKS for i in range(1, MARKS)], 10 * MARKS)
        total, last, found = table.agg(F.count("*"), latest, marks).first()
        slices = min(self._number(slices, total), MARKS)
        starts = sorted({found[MARKS * i // slices - 1] for i in range(1, slices)}) if found else []
        return [(F.col(column) >= F.lit(s), F.col(column).isNull() | (F.col(column) < F.lit(s))) for s in starts], last or 0

    def stream(self) -> DataFrame:
        """The streaming DataFrame over the replayed rows (the table's columns and ``END_TIME``), one slice per micro-batch."""
        return (self.spark.readStream.schema(self.schema).option("maxFilesPerTrigger", self.files_per_slice)
                .parquet(self.feed))

    def slice_rows(self, number: int) -> DataFrame:
        """The table's rows in one slice, counted from 0."""
        rows = self.table
        if number:
            rows = rows.where(self.bounds[number - 1][0])
        if number < len(self.bounds):
            rows = rows.where(self.bounds[number][1])
        return rows

    def push(self) -> bool:
        """Append the next slice to the feed; False once every slice was pushed."""
        if self.pushed >= self.slices:
            return False
        rows = self.slice_rows(self.pushed)
        # Several files per slice, like a topic with several partitions, so micro-batches run in parallel.
        # Slices have at least as many rows as files unless the table is tiny; then slices may merge.
        self._append(rows.select("*", F.lit(None).cast("long").alias(END_TIME)).repartition(self.files_per_slice))
        self.pushed += 1
        return True

    def _append(self, rows: DataFrame) -> None:
        rows.write.mode("append").parquet(self.feed)

    def finish(self) -> None:
        """Append the end markers, which move event time past every real record."""
        if self.end_markers:
            self._append(self.spark.createDataFrame(self.end_markers, self.schema).coalesce(1))
