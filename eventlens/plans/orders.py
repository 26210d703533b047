"""Jobs over order lifecycle events: paid versus timed-out orders and what follows from them.

There is no order id: a ``create`` is paid by the first later ``pay`` of the same user, if
that pay comes strictly less than the timeout after it. Other event types are skipped, one
pay can complete several pending creates, and a pay with no create before it completes
nothing. Every create gets exactly one outcome.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions.times import duration_micros, micros, utc_day
from eventlens.operators.conform import ORDER_COLUMNS, conform_with_rejects, order_events
from eventlens.operators.sequences import followed_by, rolling_counts, unmatched_ends
from eventlens.plans.logins import burst_alerts_from, logins
from eventlens.session import run_dir
from eventlens.sources.sinks import route, write_results
from eventlens.sources.tables import read_table

TIMEOUT = 900  # seconds
PAID = "buy success"
TIMED_OUT = "timeout"


def is_type(value: str):
    return F.col("event_type") == F.lit(value)


def orders(spark: SparkSession, folder: str) -> DataFrame:
    return order_events(read_table(spark, folder, "order_events"))


def outcomes_from(events: DataFrame, timeout=TIMEOUT, key: str = "user_id") -> DataFrame:
    """One outcome per create: ``user_id, create_event_id, create_time, result, result_time``.

    ``result_time`` is the pay time of a paid order and create time plus ``timeout`` otherwise.
    """
    timeout_us = duration_micros(timeout)
    m = followed_by(events, [key], is_type("create"), is_type("pay"), timeout)
    paid = F.col("end_event_id").isNotNull()
    return m.select(
        key,
        F.col("event_id").alias("create_event_id"),
        F.col("event_time").alias("create_time"),
        F.when(paid, F.lit(PAID)).otherwise(F.lit(TIMED_OUT)).alias("result"),
        F.timestamp_micros(F.when(paid, F.col("end_us")).otherwise(F.col("start_us") + F.lit(timeout_us))).alias("result_time"),
    )


def order_outcomes(spark: SparkSession, folder: str, timeout=TIMEOUT) -> DataFrame:
    return outcomes_from(orders(spark, folder), timeout)


def job_order_timeout(spark: SparkSession, folder: str, out: str | None = None, timeout=TIMEOUT) -> DataFrame:
    """Paid and timed-out orders, written in one pass to two outputs: ``out/result=buy success`` and ``out/result=timeout``."""
    return route(order_outcomes(spark, folder, timeout), "result", out or run_dir(spark, "job_order_timeout"))


def order_pay_matches(spark: SparkSession, folder: str, timeout=TIMEOUT) -> DataFrame:
    """Each create paid in time, with its pay event and the delay in seconds."""
    m = followed_by(orders(spark, folder), ["user_id"], is_type("create"), is_type("pay"), timeout)
    return m.where(F.col("end_event_id").isNotNull()).select(
        "user_id",
        F.col("event_id").alias("create_event_id"),
        F.col("end_event_id").alias("pay_event_id"),
        F.col("event_time").alias("create_time"),
        F.timestamp_micros("end_us").alias("pay_time"),
        (F.floor(F.col("end_us") / 1_000_000) - F.floor(F.col("start_us") / 1_000_000)).cast("long").alias("delay_s"),
    )


def orphan_payments(spark: SparkSession, folder: str, timeout=TIMEOUT) -> DataFrame:
    """Pays that complete no create: no create of the user awaits them within the timeout."""
    pays = unmatched_ends(orders(spark, folder), ["user_id"], is_type("create"), is_type("pay"), timeout)
    return pays.select("event_id", "user_id", F.col("event_time").alias("pay_time"))


def orders_after_login_alarm(spark: SparkSession, folder: str, period="24 hours") -> DataFrame:
    """Orders created within ``period`` after a failed-login alarm on the account, with their outcome."""
    return orders_after_alarms(order_outcomes(spark, folder), burst_alerts_from(logins(spark, folder)), period)


def orders_after_alarms(outcomes: DataFrame, alerts: DataFrame, period="24 hours") -> DataFrame:
    """One row per create that an alarm of its user precedes by at most ``period``, with their number and the latest.

    Orders name users by text, alarms by number; texts that are not a number's plain decimal
    digits match nobody. Alarms are counted over both kinds of event in time order, not joined,
    so a user with many of both costs no more than their sum.
    """
    number = F.col("user_id").try_cast("bigint")
    creates = outcomes.where(number.cast("string") == F.col("user_id")).select(
        number.alias("user_id"), F.col("create_time").alias("event_time"), F.col("create_event_id").alias("event_id"),
        "result", F.lit(0).alias("alarm"))
    alarms = alerts.select("user_id", F.col("alert_time").alias("event_time"), F.lit(1).alias("alarm"))
    counted = rolling_counts(creates.unionByName(alarms, allowMissingColumns=True), ["user_id"], period,
                             weight=F.col("alarm"), last_time="last_alert_time")
    return counted.where((F.col("alarm") == 0) & (F.col("cnt") > 0)).select(
        F.col("event_id").alias("create_event_id"), "user_id", F.col("event_time").alias("create_time"), "result",
        F.col("cnt").alias("alarms"), "last_alert_time")


def conform_order_events(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Clean typed order table, one row per event; rows without user or time are written aside."""
    out = out or run_dir(spark, "conform_order_events")
    clean, rejected = conform_with_rejects(read_table(spark, folder, "order_events"), ORDER_COLUMNS, ("user_id",))
    write_results(rejected, f"{out}/set_aside")
    write_results(clean, f"{out}/events")
    return spark.read.parquet(f"{out}/events")


# ---------------------------------------------------------------- summaries of outcomes

def _delay_seconds():
    return ((micros("result_time") - micros("create_time")) / 1_000_000)


def order_outcome_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC day of creation: creates, paid and timed-out orders."""
    o = order_outcomes(spark, folder)
    return o.groupBy(utc_day("create_time").alias("day")).agg(
        F.count(F.lit(1)).alias("creates"),
        F.count_if(F.col("result") == PAID).alias("paid"),
        F.count_if(F.col("result") == TIMED_OUT).alias("timed_out"),
    )


def pay_delay_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Paid orders per whole minute of payment delay."""
    paid = order_outcomes(spark, folder).where(F.col("result") == PAID)
    return paid.groupBy(F.floor(_delay_seconds() / 60).cast("int").alias("minute")).agg(
        F.count(F.lit(1)).alias("orders"))


def order_timeout_rate_by_user(spark: SparkSession, folder: str) -> DataFrame:
    """Per user: creates, timed-out orders and their share."""
    o = order_outcomes(spark, folder)
    return o.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("creates"), F.count_if(F.col("result") == TIMED_OUT).alias("timed_out"),
    ).withColumn("timeout_rate", F.col("timed_out") / F.col("creates"))


def approx_pay_delay_quantiles(spark: SparkSession, folder: str, qs=(0.5, 0.9, 0.99), accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of payment delay (seconds) for paid orders.

    ``percentile_approx`` returns one of the input values, with rank error at most
    ``1 / accuracy`` of the row count; its summaries merge across tasks.
    """
    paid = order_outcomes(spark, folder).where(F.col("result") == PAID)
    est = paid.agg(F.percentile_approx(_delay_seconds(), list(qs), accuracy).alias("v"))
    pairs = F.arrays_zip(F.array(*[F.lit(float(q)) for q in qs]).alias("q"), F.col("v").alias("d"))
    return est.select(F.inline(pairs)).select(F.col("q").cast("double").alias("q"), F.col("d").cast("double").alias("delay_s"))
