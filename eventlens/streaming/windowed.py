"""Sliding-window counts and rankings over streams.

Windows overlap many times: 12 times for an hour sliding by 5 minutes, 120 times for 10 minutes sliding by 5
seconds. Streams therefore only count *panes*, which don't overlap. Each micro-batch adds up its panes, and those of
the last window length before them, to the windows that are complete by then, and writes each window once.

There are two ways to count panes. :func:`stream_window_counts` counts the rows of each micro-batch, so that a late row
still counts in the windows that were open when it came. :func:`stream_pane_counts` is Spark's stateful aggregation in append mode,
for sources with some disorder: a row that comes after its pane has closed is left out of all windows.

Rankings are computed per micro-batch: every key of a window is written in the same micro-batch, so ranking
the batch with the ordinary batch top-N (a partial, then final, per-window limit) is exact, and
no state has to hold every key of a window.
"""

from __future__ import annotations

from collections.abc import Callable
from math import gcd

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventlens.functions.times import duration_micros, floor_micros, micros
from eventlens.operators.topn import top_n
from eventlens.operators.windows import sliding_window_counts
from eventlens.session import remove_run_dir, setting
from eventlens.streaming.runner import batch_sink

# Watermark delay of an ascending-time source: the largest event time seen, minus 1 ms.
ASCENDING_DELAY = "1 millisecond"

# Epoch microseconds before all events.
NEVER = -2**63


def with_event_time_watermark(stream: DataFrame, time_col: str = "event_time", delay: str = ASCENDING_DELAY) -> DataFrame:
    """Track event time: rows at or before (largest time seen in earlier batches - ``delay``) are late."""
    return stream.withWatermark(time_col, delay)


def keep_after_watermark(condition: Column, time_col: str = "event_time") -> Column:
    """``condition`` as a filter that stays above the watermark, so that rows it removes still advance event time.

    The optimizer moves a filter below the watermark unless it refers to the event time. A mere null check isn't enough: it is
    dropped for a time that can't be null.
    """
    return F.when(condition, F.unix_micros(time_col)) >= F.lit(-2**63)


def stream_window_counts(stream: DataFrame, out: str, keys: list[str], size: str, slide: str,
                         write: Callable[[DataFrame, int], None], time_col: str = "event_time",
                         where: Column | None = None) -> Callable[[], StreamingQuery]:
    """A starter for a query that writes ``window_end, *keys, cnt`` of each sliding window once, when event time has passed its end.

    Event time is the largest time of any row of earlier batches, less ``ASCENDING_DELAY``; rows that ``where`` leaves out count for it, too. A late
    row is left out of the windows that were written before. ``write`` is that of :func:`window_writer`.
    """
    pane = gcd(duration_micros(size), duration_micros(slide))
    counted = F.lit(True) if where is None else F.coalesce(where, F.lit(False))
    rows = stream.select(time_col, *keys, counted.alias("_counted"))
    timed = with_event_time_watermark(rows, time_col)
    # With an aggregation, Spark runs a batch without rows when event time has moved and no more rows come. This one is
    # given no rows, so that the stream is read once.
    days = with_event_time_watermark(rows.limit(0), time_col).groupBy(F.window(time_col, "1 day")).count().select(F.lit(None).cast("timestamp").alias(time_col))

    def panes(batch: DataFrame) -> DataFrame:
        clock = F.max(micros(time_col)) - F.lit(duration_micros(ASCENDING_DELAY))
        return batch.where(F.col(time_col).isNotNull()).groupBy(
            floor_micros(micros(time_col), pane).alias("_pane"), *keys,
        ).agg(F.count_if("_counted").alias("cnt"), clock.alias("clock")).select(F.timestamp_micros("_pane").alias("pane_start"), *keys, "cnt", "clock")

    writer = window_writer(f"{out}/panes", keys, size, slide, write, panes, by_earlier=True)
    query = batch_sink(timed.unionByName(days, allowMissingColumns=True), f"{out}/checkpoints/panes", writer)

    def start() -> StreamingQuery:
        # Event time is that of the side with rows, not the smaller one of both.
        with setting(stream.sparkSession, "spark.sql.streaming.multipleWatermarkPolicy", "max"):
            return query()
    return start


def rank_closed_windows(closed: DataFrame, key: str, n: int) -> DataFrame:
    """Top ``n`` of the closed window counts of one micro-batch: ``window_end, rank, key, cnt``."""
    return top_n(closed, ["window_end"], [key], n).select("window_end", "rank", key, "cnt")


def stream_pane_counts(stream: DataFrame, keys: list[str], size: str, slide: str, time_col: str = "event_time") -> DataFrame:
    """``pane_start, pane_end, *keys, cnt`` per closed pane of a watermarked stream: the longest intervals that all windows consist of."""
    pane = f"{gcd(duration_micros(size), duration_micros(slide))} microseconds"
    counts = stream.groupBy(F.window(time_col, pane), *keys).agg(F.count(F.lit(1)).alias("cnt"))
    return counts.select(F.col("window.start").alias("pane_start"), F.col("window.end").alias("pane_end"), *keys, "cnt")


def closed_panes(closed: DataFrame) -> DataFrame:
    """The panes that :func:`stream_pane_counts` gives. Windows are complete up to the end of the last one."""
    return closed.withColumn("clock", F.unix_micros("pane_end")).drop("pane_end")


def window_writer(folder: str, keys: list[str], size: str, slide: str, write: Callable[[DataFrame, int], None],
                  panes_of: Callable[[DataFrame], DataFrame] = closed_panes, by_earlier: bool = False):
    """A ``foreachBatch`` function that writes each window's counts once, when they are complete.

    ``panes_of`` maps a micro-batch to ``pane_start, *keys, cnt, clock``, where the largest ``clock`` is the time, in epoch microseconds, up to
    which windows are complete; with ``by_earlier`` only the clock of earlier batches counts. ``write`` gets ``window_end, *keys, cnt`` and the batch's number, like a function of :func:`batch_writer`.
    The panes that later windows still need are kept in ``folder``, one folder per batch, each written from the one
    before: a batch that runs again finds the same panes.
    """
    written = set()
    pane = gcd(duration_micros(size), duration_micros(slide))

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        spark, kept = batch.sparkSession, f"{folder}/batch={batch_id}"
        # Kept panes have the time up to which windows are written.
        panes = panes_of(batch).withColumn("written", F.lit(None).cast("long"))
        if batch_id:
            panes = panes.unionByName(spark.read.schema(panes.schema).parquet(f"{folder}/batch={batch_id - 1}"))
        panes = panes.persist()
        try:
            before, earlier, latest = panes.agg(F.max("written"), F.max(F.when(F.col("written").isNotNull(), F.col("clock"))), F.max("clock")).first()
            now = earlier if by_earlier else latest
            now = NEVER if now is None else now
            needed = F.unix_micros("pane_start") > F.lit(max(now - duration_micros(size) - pane, NEVER))
            panes.where(needed).withColumn("written", F.lit(now).cast("long")).write.mode("overwrite").parquet(kept)
            counts = sliding_window_counts(panes.where("cnt > 0"), keys, "pane_start", size, slide, weight=F.col("cnt"))
            end = F.unix_micros("window_end")
            complete = (end <= F.lit(now)) & (F.lit(True) if before is None else end > F.lit(before))
            write(counts.where(complete), batch_id)
        finally:
            panes.unpersist()
        written.add(batch_id)
        if batch_id - 2 in written:
            remove_run_dir(spark, f"{folder}/batch={batch_id - 2}")
            written.remove(batch_id - 2)

    return on_batch
