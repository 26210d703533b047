"""Sliding and tumbling event-time window counts.

Windows are ``[end - size, end)`` with ``end`` a multiple of ``slide`` since the epoch, as
Spark's ``window()`` and most stream processors define them; a window without rows emits
nothing and its label is the exclusive end.

A row belongs to ``size / slide`` windows (12 for an hour sliding by 5 minutes, 120 for 10
minutes sliding by 5 seconds). Instead of copying every raw row into each of its windows, the
counter first counts rows per *pane* -- the largest interval that never straddles a window
boundary, ``gcd(size, slide)``. A key's count only changes where a pane enters or leaves the
windows, so its counts are kept as *runs*: stretches of successive windows with the same count.
A pane gives two changes, however many windows hold it. Totals over all keys and rankings are
worked out from runs; only results that name every key of every window write the runs out.
"""

from __future__ import annotations

from math import gcd

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlens.functions.times import col_of, duration_micros, floor_micros, micros
from eventlens.operators.topn import top_n

# Windows are handled in blocks of this length, so that a key with rows at all times is dealt to several tasks.
BLOCK_US = 86_400_000_000


def _window_ends(pane_us: Column, pane: int, size: int, slide: int) -> tuple[Column, Column]:
    """First and last end (epoch microseconds) of the windows that contain the pane starting at ``pane_us``.

    Where windows leave gaps between them, a pane in a gap has its first end after its last.
    """
    return floor_micros(pane_us + F.lit(pane + slide - 1), slide), floor_micros(pane_us + F.lit(size), slide)


def fanout_partitions(spark) -> int:
    """Tasks for a fan-out step: the configured shuffle parallelism, and at least the cluster's cores."""
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)


def _pane_counts(df: DataFrame, keys: list[str], time_col: str, pane: int, where: Column | None, weight: Column | None) -> DataFrame:
    rows = df if where is None else df.where(where)
    # The start is also kept as an aggregate: a filter on a grouping key would move below the
    # aggregation, where it parses every raw line's time once more.
    return (
        rows.where(col_of(time_col).isNotNull())
        .select(*keys, floor_micros(micros(time_col), pane).alias("_pane"), (F.lit(1) if weight is None else weight).alias("_w"))
        .groupBy(*keys, "_pane")
        .agg(F.sum("_w").alias("_n"), F.min("_pane").alias("_start"))
    )


def _runs(changes: DataFrame, groups: list[str], values: list[str], slide: int) -> DataFrame:
    """Running sums of ``values``, which change at the window end ``_at``: one row for each stretch ``_first`` to ``_last``."""
    in_order = Window.partitionBy(*groups).orderBy("_at")
    # Changes at the same end share their sum; all but the last of them give an empty stretch.
    return changes.select(
        *groups, F.col("_at").alias("_first"), (F.lead("_at").over(in_order) - F.lit(slide)).alias("_last"),
        *[F.sum(v).over(in_order).cast("long").alias(v) for v in values],
    ).where(F.col("_first") <= F.col("_last"))


def _changes(first: Column, last: Column, values: list[Column], names: list[str], slide: int) -> Column:
    """``values`` are added to the windows that end from ``first`` to ``last``."""
    enter = F.struct(first.alias("_at"), *[v.alias(n) for v, n in zip(values, names)])
    leave = F.struct((last + F.lit(slide)).alias("_at"), *[(-v).alias(n) for v, n in zip(values, names)])
    return F.inline(F.array(enter, leave))


def sliding_window_runs(df: DataFrame, keys: list[str], time_col: str, size: str | int, slide: str | int,
                        where: Column | None = None, weight: Column | None = None, count_col: str = "cnt") -> DataFrame:
    """Stretches of windows in which a key's count stays the same: ``*keys, _block, _first, _last, count``.

    ``_first`` and ``_last`` are the ends of the first and last window, in epoch microseconds. No stretch
    crosses the bounds of its block.
    """
    size_us, slide_us = duration_micros(size), duration_micros(slide)
    pane, block_us = gcd(size_us, slide_us), _block_length(slide_us)
    panes = _pane_counts(df, keys, time_col, pane, where, weight)
    first, last = _window_ends(F.col("_start"), pane, size_us, slide_us)
    ends = panes.select(*keys, first.alias("_from"), last.alias("_to"), F.col("_n").cast("long").alias("_n")).where(F.col("_from") <= F.col("_to"))
    # A pane goes to the block of every window it belongs to, so it is copied only near a block's end. Pane counts
    # are few bytes, which adaptive execution would pack into very few tasks; a fixed number of tasks keeps the work parallel.
    blocks = F.sequence(floor_micros(F.col("_from"), block_us), floor_micros(F.col("_to"), block_us), F.lit(block_us).cast("long"))
    spread = ends.withColumn("_block", F.explode(blocks)).repartition(fanout_partitions(df.sparkSession), *keys, "_block")
    changes = _changes(F.greatest("_from", "_block"), F.least("_to", F.col("_block") + F.lit(block_us - slide_us)), [F.col("_n")], [count_col], slide_us)
    runs = _runs(spread.select(*keys, "_block", changes), [*keys, "_block"], [count_col], slide_us)
    return runs.where(F.col(count_col) > 0)


def _block_length(slide_us: int) -> int:
    return -(-BLOCK_US // slide_us) * slide_us


def _each_window(runs: DataFrame, columns: list[str], slide_us: int) -> DataFrame:
    ends = F.explode(F.sequence("_first", "_last", F.lit(slide_us).cast("long")))
    return runs.select(*columns, ends.alias("_end")).withColumn("window_end", F.timestamp_micros("_end")).select("window_end", *columns)


def sliding_window_counts(
    df: DataFrame,
    keys: list[str],
    time_col: str = "event_time",
    size: str | int = "60 minutes",
    slide: str | int = "5 minutes",
    where: Column | None = None,
    weight: Column | None = None,
    count_col: str = "cnt",
) -> DataFrame:
    """Rows per key and sliding window: ``window_end, *keys, cnt``.

    ``where`` keeps rows before counting; ``weight`` counts a row as that many (default 1),
    which lets callers pre-aggregate. Rows with a null time are ignored; null keys form their
    own group, so callers drop them first when a null key is not wanted.
    """
    size_us, slide_us = duration_micros(size), duration_micros(slide)
    if size_us == slide_us:
        # Tumbling windows: each pane is one window.
        return _pane_counts(df, keys, time_col, size_us, where, weight).select(
            F.timestamp_micros(F.col("_pane") + F.lit(size_us)).alias("window_end"), *keys, F.col("_n").cast("long").alias(count_col))
    return _each_window(sliding_window_runs(df, keys, time_col, size, slide, where, weight, count_col), [*keys, count_col], slide_us)


def sliding_window_totals(df: DataFrame, key: str, time_col: str, size: str | int, slide: str | int) -> DataFrame:
    """Rows and distinct values of ``key`` in every sliding window that has rows: ``window_end, rows, keys``.

    Every run of a key changes both totals where it begins and where it ends. Changes are added up by window end, so what
    remains to be put in order grows with the time covered, not with the rows.
    """
    slide_us = duration_micros(slide)
    runs = sliding_window_runs(df, [key], time_col, size, slide, count_col="rows")
    changes = runs.select("_block", _changes(F.col("_first"), F.col("_last"), [F.col("rows"), F.lit(1)], ["rows", "keys"], slide_us))
    summed = changes.groupBy("_block", "_at").agg(F.sum("rows").alias("rows"), F.sum("keys").alias("keys"))
    totals = _runs(summed, ["_block"], ["rows", "keys"], slide_us).where(F.col("keys") > 0)
    return _each_window(totals, ["rows", "keys"], slide_us)


def top_in_windows(df: DataFrame, key: str, n: int, time_col: str = "event_time", size: str | int = "60 minutes",
                   slide: str | int = "5 minutes", where: Column | None = None, within: tuple[str, ...] = ()) -> DataFrame:
    """The ``n`` keys with most rows in every sliding window: ``window_end, *within, rank, key, cnt``.

    Ties go to the smaller key. With ``within`` there is a ranking for each of those columns' values. Each run of a key is cut into pieces
    whose length is a power of two and whose place is a multiple of it. A piece's count holds in all its windows, so
    only the ``n`` best of those with the same place and length can be in a ranking; the others are never
    copied to their windows.
    """
    slide_us = duration_micros(slide)
    runs = sliding_window_runs(df, [*within, key], time_col, size, slide, where)
    first, last = (((F.col(c) - F.col("_block")) / F.lit(slide_us)).cast("int") for c in ("_first", "_last"))
    placed = runs.select(*within, key, "cnt", "_block", first.alias("_from"), last.alias("_to"))
    pieces = []
    for level in range((_block_length(slide_us) // slide_us).bit_length()):
        # The run holds whole pieces of this length from ``low`` to ``high``; all but an odd first and an even last one are part of longer pieces.
        low = F.shiftright(F.col("_from") + F.lit(2**level - 1), level)
        high = F.shiftright(F.col("_to") + F.lit(1), level) - F.lit(1)
        for place, alone in ((low, low % 2 == 1), (high, high % 2 == 0)):
            pieces.append(F.when((low <= high) & alone, F.struct(F.shiftleft(place, level).alias("_place"), F.lit(2**level).alias("_length"))))
    cut = placed.select(*within, key, "cnt", "_block", F.inline(F.array_compact(F.array(*pieces))))
    best = top_n(cut, [*within, "_block", "_place", "_length"], [key], n)
    start = F.col("_block") + F.col("_place") * F.lit(slide_us).cast("long")
    spans = best.select(*within, key, "cnt", start.alias("_first"), (start + (F.col("_length") - F.lit(1)) * F.lit(slide_us).cast("long")).alias("_last"))
    counts = _each_window(spans, [*within, key, "cnt"], slide_us)
    return top_n(counts, ["window_end", *within], [key], n).select("window_end", *within, "rank", key, "cnt")


def tumbling_window_counts(
    df: DataFrame,
    keys: list[str],
    time_col: str = "event_time",
    size: str | int = "60 minutes",
    where: Column | None = None,
    count_col: str = "cnt",
) -> DataFrame:
    """Rows per key and non-overlapping window ``[end - size, end)``: ``window_end, *keys, cnt``."""
    return sliding_window_counts(df, keys, time_col, size, size, where=where, count_col=count_col)
