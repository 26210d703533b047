"""Jobs over login attempts: failed-login bursts, consecutive failures, rolling thresholds and health.

A failure is the exact result code ``'400'``; codes with stray spaces are not failures.
Repeated deliveries of one event share its ``event_id`` and count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions.reports import login_alert_text as render_alert_text
from eventlens.functions.times import FIRST_SECOND, LAST_SECOND, duration_micros, hour_start
from eventlens.operators.components import connected_components
from eventlens.operators.conform import LOGIN_COLUMNS, conform_with_rejects, login_events
from eventlens.operators.sequences import drain_bursts, next_within, rolling_counts, runs
from eventlens.session import run_dir
from eventlens.sources.sinks import write_results
from eventlens.sources.tables import read_table

FAILURE = "400"
SUCCESS = "200"
BURST_PERIOD = 2  # seconds


def is_failure(flag: str = "login_flag"):
    return F.col(flag) == F.lit(FAILURE)


def logins(spark: SparkSession, folder: str, required=("user_id",)) -> DataFrame:
    return login_events(read_table(spark, folder, "login_events"), required)


# ---------------------------------------------------------------- rules over typed rows

def burst_alerts_from(events: DataFrame, period=BURST_PERIOD, min_count: int = 2, key: str = "user_id") -> DataFrame:
    """Buffered failed-login bursts: ``user_id, alert_time, cnt`` (see :func:`drain_bursts`)."""
    return drain_bursts(events.where(is_failure()), [key], period, min_count)


def consecutive_failures_from(events: DataFrame, period=BURST_PERIOD, carry=("ip", "login_flag")) -> DataFrame:
    """Failures whose very next attempt by the same user also fails, strictly less than ``period`` later."""
    pairs = next_within(events, ["user_id"], is_failure(), is_failure(), period, list(carry))
    return pairs.select("user_id", *carry, "first_time", "second_time", "first_event_id", "second_event_id")


def rolling_failures_from(events: DataFrame, period=BURST_PERIOD, min_count: int = 2, key: str = "user_id",
                          distinct_of: dict[str, str] | None = None) -> DataFrame:
    """Failures with at least ``min_count`` failures of their key within ``[t - period, t]``."""
    return rolling_counts(events.where(is_failure()), [key], period, distinct_of=distinct_of, min_count=min_count)


# ---------------------------------------------------------------- jobs

def job_login_alarm(spark: SparkSession, folder: str, out: str | None = None, period=BURST_PERIOD) -> DataFrame:
    """Failed-login burst alarm; alerts and their sentences are written under ``out``."""
    out = out or run_dir(spark, "job_login_alarm")
    write_results(burst_alerts_from(logins(spark, folder), period), f"{out}/alerts")
    alerts = spark.read.parquet(f"{out}/alerts")
    seconds = duration_micros(period) // 1_000_000
    write_results(render_alert_text(alerts, seconds), f"{out}/messages")
    return alerts


def login_alert_text(spark: SparkSession, folder: str, period=BURST_PERIOD) -> DataFrame:
    """Alert sentence for each failed-login burst."""
    seconds = duration_micros(period) // 1_000_000
    return render_alert_text(burst_alerts_from(logins(spark, folder), period), seconds)


def job_login_consecutive(spark: SparkSession, folder: str, out: str | None = None, period=BURST_PERIOD) -> DataFrame:
    """Consecutive-failure alarm; matches are written to ``out/matches``."""
    out = out or run_dir(spark, "job_login_consecutive")
    write_results(consecutive_failures_from(logins(spark, folder), period), f"{out}/matches")
    return spark.read.parquet(f"{out}/matches")


def login_failure_rolling(spark: SparkSession, folder: str, period=BURST_PERIOD, min_count: int = 2) -> DataFrame:
    """Every failure with at least ``min_count`` failures of the same user in the ``period`` up to it."""
    return rolling_failures_from(logins(spark, folder), period, min_count).select(
        "user_id", "event_id", "event_time", "cnt")


def login_failures_by_ip(spark: SparkSession, folder: str, period=BURST_PERIOD, min_count: int = 2) -> DataFrame:
    """The rolling failure rule keyed by client address, with the distinct users behind each flag."""
    events = logins(spark, folder, required=("ip",))
    flagged = rolling_failures_from(events, period, min_count, key="ip", distinct_of={"users": "user_id"})
    return flagged.select("ip", "event_id", "event_time", "cnt", "users")


def conform_login_events(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Clean typed login table, one row per event; rows without user or time are written aside.

    Output folders are overwritten, so rerunning on the same input leaves them the same.
    """
    out = out or run_dir(spark, "conform_login_events")
    clean, rejected = conform_with_rejects(read_table(spark, folder, "login_events"), LOGIN_COLUMNS, ("user_id",))
    write_results(rejected, f"{out}/set_aside")
    write_results(clean, f"{out}/events")
    return spark.read.parquet(f"{out}/events")


def login_attack_campaigns(spark: SparkSession, folder: str, gap="10 minutes") -> DataFrame:
    """Campaigns of failed logins that share accounts or addresses within minutes, which alarms per user miss."""
    raw = read_table(spark, folder, "login_events").where(F.col("ts").between(FIRST_SECOND, LAST_SECOND))
    return campaigns_from(login_events(raw, required=()).where(is_failure()), gap)


def campaigns_from(failures: DataFrame, gap="10 minutes") -> DataFrame:
    """Campaigns of two or more failures: ``campaign_id, start_time, end_time, failures, users, ips``.

    Two failures belong together if they have the same user or the same address and lie less than ``gap`` apart, or
    if others connect them so. The smallest event id names the campaign.
    """
    links = [runs(failures.where(F.col(key).isNotNull()), [key], gap) for key in ("user_id", "ip")]
    members = connected_components(links[0].unionByName(links[1]))
    # Each campaign's smallest event is its root, which the components leave out.
    campaigns = members.select("node", "root").union(members.select("root", "root").distinct())
    # Repeated deliveries equal the event, so they change nothing but the number of rows.
    return failures.join(campaigns, F.col("event_id") == F.col("node")).groupBy(F.col("root").alias("campaign_id")).agg(
        F.min("event_time").alias("start_time"), F.max("event_time").alias("end_time"), F.count_distinct("event_id").alias("failures"),
        F.count_distinct("user_id").alias("users"), F.count_distinct("ip").alias("ips"))


# ---------------------------------------------------------------- health

def login_failure_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC hour: attempts, failures, successes and distinct failing users."""
    events = logins(spark, folder).dropDuplicates(["event_id"])
    return events.groupBy(hour_start("event_time").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(is_failure()).alias("failures"),
        F.count_if(F.col("login_flag") == F.lit(SUCCESS)).alias("successes"),
        F.count_distinct(F.when(is_failure(), F.col("user_id"))).alias("failing_users"),
    )


def ip_failure_fanout(spark: SparkSession, folder: str) -> DataFrame:
    """Per client address and UTC hour: failures and the distinct users failing from it."""
    events = logins(spark, folder, required=("user_id", "ip")).where(is_failure()).dropDuplicates(["event_id"])
    return events.groupBy("ip", hour_start("event_time").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("failures"), F.count_distinct("user_id").alias("users"))
