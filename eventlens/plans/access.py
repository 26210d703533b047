"""Jobs over the web access log: busiest URLs, client addresses and site traffic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions.parsing import ACCESS_COLUMNS, access_log_fields, parse_lines, rejected_rows, valid_rows
from eventlens.functions.reports import url_report as render_url_report
from eventlens.functions.times import duration_micros, floor_micros, micros, utc_day
from eventlens.operators.topn import top_n
from eventlens.operators.windows import sliding_window_counts, sliding_window_totals, top_in_windows
from eventlens.session import run_dir
from eventlens.sources.sinks import write_results
from eventlens.sources.tables import read_lines, read_table

URL_WINDOW = {"size": "10 minutes", "slide": "5 seconds"}


def parsed_access_lines(spark: SparkSession, folder: str, text_files: str | None = None) -> DataFrame:
    """Access log lines with typed columns and a ``reason`` for bad lines, from the table or from ``text_files``."""
    lines = read_lines(spark, text_files) if text_files else read_table(spark, folder, "access_lines")
    return parse_lines(lines, access_log_fields(), keep=["value"])


def parse_access_log(spark: SparkSession, folder: str) -> DataFrame:
    """Typed requests ``ip, user_id, event_time, method, url``; bad lines give no row."""
    return valid_rows(parsed_access_lines(spark, folder), ACCESS_COLUMNS)


def access_line_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Access log lines that cannot be parsed, with the failed check."""
    return rejected_rows(parsed_access_lines(spark, folder))


def ingest_access_log(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Parse the access log into a typed table and a quarantine of bad lines, both written under ``out``."""
    out = out or run_dir(spark, "parse_access_log")
    parsed = parsed_access_lines(spark, folder)
    write_results(rejected_rows(parsed), f"{out}/rejects")
    write_results(valid_rows(parsed, ACCESS_COLUMNS), f"{out}/requests")
    return spark.read.parquet(f"{out}/requests")


def hot_urls_from(requests: DataFrame, n: int = 5, size=URL_WINDOW["size"], slide=URL_WINDOW["slide"]) -> DataFrame:
    """Top ``n`` URLs by requests per sliding window: ``window_end, rank, url, cnt``.

    Any method counts and a URL is its exact text, query string included.
    """
    return top_in_windows(requests, "url", n, "event_time", size, slide)


def hot_urls_from_log(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    return hot_urls_from(parse_access_log(spark, folder), n)


def job_hot_urls(spark: SparkSession, folder: str, out: str | None = None, n: int = 5, text_files: str | None = None) -> DataFrame:
    """Busiest URLs from an access log, the table's or that of the text files at a path; rejects, ranking and text reports are written under ``out``."""
    out = out or run_dir(spark, "job_hot_urls")
    parsed = parsed_access_lines(spark, folder, text_files)
    write_results(rejected_rows(parsed), f"{out}/rejects")
    write_results(hot_urls_from(valid_rows(parsed, ACCESS_COLUMNS), n), f"{out}/ranking")
    ranking = spark.read.parquet(f"{out}/ranking")
    write_results(render_url_report(ranking), f"{out}/reports")
    return ranking


def url_report(spark: SparkSession, folder: str) -> DataFrame:
    """Text leaderboard of the busiest URLs of each window."""
    return render_url_report(hot_urls_from_log(spark, folder))


def url_window_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Requests per URL in every 10-minute window sliding by 5 seconds."""
    return sliding_window_counts(parse_access_log(spark, folder), ["url"], "event_time", **URL_WINDOW)


def top_client_ips(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    """The busiest client addresses per sliding window, to spot crawlers."""
    return top_in_windows(parse_access_log(spark, folder), "ip", n, "event_time", **URL_WINDOW)


def site_traffic_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Requests and distinct client addresses in every sliding window."""
    totals = sliding_window_totals(parse_access_log(spark, folder), "ip", "event_time", **URL_WINDOW)
    return totals.select("window_end", F.col("rows").alias("hits"), F.col("keys").alias("ips"))


def hot_urls_daily(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """The most requested URLs per UTC day."""
    counts = (parse_access_log(spark, folder)
              .groupBy(utc_day("event_time").alias("day"), "url").agg(F.count(F.lit(1)).alias("cnt")))
    return top_n(counts, ["day"], ["url"], n).select("day", "rank", "url", "cnt")


def approx_site_unique_ips(spark: SparkSession, folder: str, period="10 minutes", lg_k: int = 14) -> DataFrame:
    """Estimated distinct client addresses per non-overlapping period, from HyperLogLog sketches.

    Each task keeps one bounded sketch per period and ships it; no address list is built.
    Small periods are counted exactly by the sketch's list mode (see ``approx_item_unique_visitors``).
    """
    period_us = duration_micros(period)
    end = F.timestamp_micros(floor_micros(micros("event_time"), period_us) + F.lit(period_us))
    return parse_access_log(spark, folder).groupBy(end.alias("window_end")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("ip", lg_k)).cast("double").alias("ips_est"))
