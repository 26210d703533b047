"""Jobs over user behaviour events: hot items, categories, users, conversion and abandonment.

Each ``(spark, folder)`` function reads the raw tables from ``folder`` and returns a
DataFrame; the ``*_from`` functions take already conformed behaviour rows
(``user_id, item_id, category_id, behavior, event_time``) so that any source -- a table, a
CSV file, a topic or a stream -- can feed them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlens.functions.parsing import BEHAVIOR_COLUMNS, behavior_fields, parse_lines, rejected_rows, valid_rows
from eventlens.functions.reports import item_report as render_item_report
from eventlens.functions.times import duration_micros, hour_start, utc_day
from eventlens.operators.conform import conform_behavior
from eventlens.operators.windows import sliding_window_counts, top_in_windows, tumbling_window_counts
from eventlens.operators.topn import top_n
from eventlens.session import run_dir, task_count
from eventlens.sources.sinks import write_results
from eventlens.sources.tables import read_lines, read_table

PAGE_VIEW = "pv"


def is_view(value: str = PAGE_VIEW):
    """Exact behaviour match: case and spaces count."""
    return F.col("behavior") == F.lit(value)


# ---------------------------------------------------------------- hot items

def hot_items_from(behavior: DataFrame, n: int = 3, size="60 minutes", slide="5 minutes") -> DataFrame:
    """Top ``n`` items by page views per sliding window: ``window_end, rank, item_id, cnt``."""
    return top_in_windows(behavior.where(F.col("item_id").isNotNull()), "item_id", n, "event_time", size, slide, where=is_view())


def parsed_behavior_lines(spark: SparkSession, folder: str, text_files: str | None = None) -> DataFrame:
    """Behaviour lines with typed columns and a ``reason`` for bad lines, from the table or from ``text_files``."""
    lines = read_lines(spark, text_files) if text_files else read_table(spark, folder, "behavior_lines")
    return parse_lines(lines, behavior_fields(), keep=["value"])


def parse_behavior(spark: SparkSession, folder: str) -> DataFrame:
    """Typed behaviour events from CSV lines; bad lines give no row."""
    return valid_rows(parsed_behavior_lines(spark, folder), BEHAVIOR_COLUMNS)


def behavior_line_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """CSV lines that cannot be parsed, with the first failed check."""
    return rejected_rows(parsed_behavior_lines(spark, folder))


def ingest_behavior_lines(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Parse behaviour lines into a typed table and a quarantine of bad lines, both written under ``out``."""
    out = out or run_dir(spark, "parse_behavior")
    parsed = parsed_behavior_lines(spark, folder)
    write_results(rejected_rows(parsed), f"{out}/rejects")
    write_results(valid_rows(parsed, BEHAVIOR_COLUMNS), f"{out}/events")
    return spark.read.parquet(f"{out}/events")


def hot_items_from_lines(spark: SparkSession, folder: str, n: int = 3) -> DataFrame:
    """Hot items computed from behaviour CSV lines, without writing anything."""
    return hot_items_from(parse_behavior(spark, folder), n)


def job_hot_items(spark: SparkSession, folder: str, out: str | None = None, n: int = 3, text_files: str | None = None) -> DataFrame:
    """Hot items from behaviour CSV lines: those of the table in ``folder``, or the text files at a path.

    Bad lines go to ``out/rejects`` with their reason, the ranking to ``out/ranking`` and one
    text leaderboard per window to ``out/reports``. Returns the written ranking.
    """
    out = out or run_dir(spark, "job_hot_items")
    parsed = parsed_behavior_lines(spark, folder, text_files)
    write_results(rejected_rows(parsed), f"{out}/rejects")
    write_results(hot_items_from(valid_rows(parsed, BEHAVIOR_COLUMNS), n), f"{out}/ranking")
    ranking = spark.read.parquet(f"{out}/ranking")
    write_results(render_item_report(ranking), f"{out}/reports")
    return ranking


def item_report(spark: SparkSession, folder: str) -> DataFrame:
    """Text leaderboard of the hot items of each window, from behaviour CSV lines."""
    return render_item_report(hot_items_from_lines(spark, folder))


def behavior_table(spark: SparkSession, folder: str, required=("item_id",)) -> DataFrame:
    return conform_behavior(read_table(spark, folder, "user_behavior"), required)


def job_hot_items_typed(spark: SparkSession, folder: str, out: str | None = None, n: int = 3) -> DataFrame:
    """Hot items from the typed behaviour table; the ranking is written to ``out/ranking``."""
    out = out or run_dir(spark, "job_hot_items_typed")
    write_results(hot_items_from(behavior_table(spark, folder), n), f"{out}/ranking")
    return spark.read.parquet(f"{out}/ranking")


def item_window_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Page views per item in every 60-minute window sliding by 5 minutes."""
    return sliding_window_counts(behavior_table(spark, folder), ["item_id"], where=is_view())


def hot_items_by_category(spark: SparkSession, folder: str, n: int = 3) -> DataFrame:
    """Top items within each category per sliding window; an item counts under each category it is seen with."""
    rows = behavior_table(spark, folder, ("item_id", "category_id"))
    return top_in_windows(rows, "item_id", n, where=is_view(), within=("category_id",))


def hot_categories(spark: SparkSession, folder: str, n: int = 3) -> DataFrame:
    """Top categories by page views per sliding window."""
    rows = behavior_table(spark, folder, ("category_id",))
    return top_in_windows(rows, "category_id", n, where=is_view())


def heavy_viewers(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    """Users with the most page views per sliding window, to spot crawlers."""
    rows = behavior_table(spark, folder, ())
    return top_in_windows(rows, "user_id", n, where=is_view())


def hourly_top_items(spark: SparkSession, folder: str, n: int = 3) -> DataFrame:
    """Top items per whole UTC hour (tumbling windows)."""
    counts = tumbling_window_counts(behavior_table(spark, folder), ["item_id"], size="60 minutes", where=is_view())
    return top_n(counts, ["window_end"], ["item_id"], n).select("window_end", "rank", "item_id", "cnt")


def daily_top_items(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """Top items per UTC day."""
    counts = (behavior_table(spark, folder).where(is_view())
              .groupBy(utc_day("event_time").alias("day"), "item_id").agg(F.count(F.lit(1)).alias("cnt")))
    return top_n(counts, ["day"], ["item_id"], n).select("day", "rank", "item_id", "cnt")


# ---------------------------------------------------------------- mixes and funnels

def behavior_type_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per UTC hour and exact behaviour value (malformed values and null kept as their own values)."""
    rows = behavior_table(spark, folder, ())
    return rows.groupBy(hour_start("event_time").alias("hour_start"), "behavior").agg(F.count(F.lit(1)).alias("cnt"))


def user_daily_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Per user and UTC day, rows of each behaviour kind and in total."""
    rows = behavior_table(spark, folder, ())
    kinds = [F.count_if(F.col("behavior") == F.lit(k)).alias(k) for k in ("pv", "cart", "fav", "buy")]
    return rows.groupBy("user_id", utc_day("event_time").alias("day")).agg(*kinds, F.count(F.lit(1)).alias("total"))


def item_conversion(spark: SparkSession, folder: str) -> DataFrame:
    """Per item and UTC day, distinct viewing users and distinct buying users.

    Users are first reduced to one row per (day, item, user), so the second aggregation is a
    plain partial sum and a hot item never gathers its users in one task. The first step has as many tasks as
    the rows ask for.
    """
    rows = behavior_table(spark, folder).where(F.col("behavior").isin(PAGE_VIEW, "buy"))
    rows = rows.repartition(task_count(rows), "item_id", "user_id")
    per_user = rows.groupBy(utc_day("event_time").alias("day"), "item_id", "user_id").agg(
        F.max((F.col("behavior") == PAGE_VIEW).cast("int")).alias("v"),
        F.max((F.col("behavior") == "buy").cast("int")).alias("b"),
    )
    return per_user.groupBy("day", "item_id").agg(
        F.sum("v").cast("long").alias("pv_users"), F.sum("b").cast("long").alias("buy_users"))


def cart_abandonment(spark: SparkSession, folder: str, period="24 hours") -> DataFrame:
    """Distinct cart additions with no purchase of the same item by the same user in ``[cart_time, cart_time + period)``."""
    from eventlens.operators.sequences import BUCKET, OWNED, TIME_US, time_buckets

    period_us = duration_micros(period)
    rows = behavior_table(spark, folder).where(F.col("behavior").isin("cart", "buy"))
    placed = time_buckets(rows.withColumn("_buy", F.col("behavior") == "buy"), "event_time", lookahead_us=period_us)
    keys = ["user_id", "item_id", BUCKET]
    # Descending time, purchases first among equal times: the running minimum over rows up to
    # the current one is the earliest purchase at or after it.
    w = Window.partitionBy(*keys).orderBy(F.col(TIME_US).desc(), F.col("_buy").desc())
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    marked = (placed.withColumn("_next_buy", F.min(F.when(F.col("_buy"), F.col(TIME_US))).over(upto))
              .withColumn("_prev_t", F.lag(TIME_US).over(w))
              .withColumn("_prev_buy", F.lag("_buy").over(w)))
    first_of_time = F.col("_prev_t").isNull() | (F.col("_prev_t") != F.col(TIME_US)) | F.col("_prev_buy")
    kept = marked.where(
        F.col(OWNED) & ~F.col("_buy") & first_of_time
        & (F.col("_next_buy").isNull() | (F.col("_next_buy") - F.col(TIME_US) >= F.lit(period_us)))
    )
    return kept.select("user_id", "item_id", F.col("event_time").alias("cart_time"))


# ---------------------------------------------------------------- estimates

def approx_item_unique_visitors(spark: SparkSession, folder: str, lg_k: int = 14) -> DataFrame:
    """Estimated distinct viewers per item and UTC hour, from HyperLogLog sketches.

    The sketch (``hll_sketch_agg``) keeps a short list of hashed users while a group is small,
    so small groups are counted exactly, and switches to ``2**lg_k`` registers once it grows
    (relative standard error about ``1.04 / 2**(lg_k/2)``, 0.8% for ``lg_k`` 14). Memory per
    group is bounded by the register array whatever the number of viewers.
    """
    rows = behavior_table(spark, folder).where(is_view())
    return rows.groupBy("item_id", hour_start("event_time").alias("hour_start")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("user_id", lg_k)).cast("double").alias("uv_est"))


def approx_hot_items(spark: SparkSession, folder: str, share: float = 0.001, error: float = 0.0001) -> DataFrame:
    """Heavy hitters per UTC day: items with at least ``share`` of the day's page views, with estimates.

    See :func:`eventlens.operators.sketches.heavy_hitters`.
    """
    from eventlens.operators.sketches import heavy_hitters

    rows = behavior_table(spark, folder).where(is_view()).select(utc_day("event_time").alias("day"), "item_id")
    return heavy_hitters(rows, "day", "item_id", share, error)
