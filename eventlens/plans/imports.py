"""Load behaviour and access log text files into typed tables split by day, with a report of what they held."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions.parsing import ACCESS_COLUMNS, BEHAVIOR_COLUMNS, parsed_once
from eventlens.functions.times import FIRST_SECOND, LAST_SECOND, micros, utc_day
from eventlens.plans.access import hot_urls_from, parsed_access_lines
from eventlens.plans.behavior import hot_items_from, parsed_behavior_lines
from eventlens.sources.sinks import write_results


def reject_unusual_years(parsed: DataFrame) -> DataFrame:
    """Parsed lines whose ``reason`` also rejects times outside the years 1 to 9999."""
    seconds = F.floor(micros("event_time") / 1_000_000)
    return parsed_once(parsed).withColumn("reason", F.when(
        F.col("reason").isNull() & ~seconds.between(FIRST_SECOND, LAST_SECOND), "time outside the years 1 to 9999",
    ).otherwise(F.col("reason")))


def _load(parsed: DataFrame, source: str, columns: list[str], out: str) -> tuple[DataFrame, DataFrame]:
    """Write the valid and the rejected lines of one source; return the typed table and the source's report."""
    spark = parsed.sparkSession
    dated = reject_unusual_years(parsed)
    write_results(dated.where(F.col("reason").isNotNull()).select("value", "reason"), f"{out}/{source}_rejects")
    typed = dated.where(F.col("reason").isNull()).select(*columns, utc_day("event_time").alias("day"))
    # Rebalancing gathers a day's rows in few files and still splits a day that is much larger than others.
    write_results(typed.hint("rebalance", "day"), f"{out}/{source}", partition_by=["day"])
    table = spark.read.schema(typed.schema).parquet(f"{out}/{source}")
    rejects = spark.read.parquet(f"{out}/{source}_rejects")
    lines = F.count(F.lit(1)).alias("lines")
    days = table.groupBy("day").agg(lines, F.min("event_time").alias("first_time"), F.max("event_time").alias("last_time"))
    report = days.unionByName(rejects.agg(lines).where("lines > 0"), allowMissingColumns=True)
    return table, report.select(F.lit(source).alias("source"), "day", "lines", "first_time", "last_time")


def import_text_files(spark: SparkSession, behavior_files: str, access_files: str, out: str) -> DataFrame:
    """Load the text files at two paths into tables under ``out`` and rank their hot items and URLs.

    Writes ``behavior`` and ``access`` split by UTC day, ``behavior_rejects`` and
    ``access_rejects`` with each bad line's text and reason, and the rankings ``hot_items`` and
    ``hot_urls``. Returns the report: lines and first and last time per source and day, and
    one row without a day for a source's rejected lines.
    """
    events, of_events = _load(parsed_behavior_lines(spark, "", behavior_files), "behavior", BEHAVIOR_COLUMNS, out)
    requests, of_requests = _load(parsed_access_lines(spark, "", access_files), "access", ACCESS_COLUMNS, out)
    write_results(hot_items_from(events), f"{out}/hot_items")
    write_results(hot_urls_from(requests), f"{out}/hot_urls")
    return reduce(DataFrame.unionByName, [of_events, of_requests])
