"""Jobs over users' visits: conversion by session, items viewed one after another, and retention by cohort."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlens.functions.times import FIRST_SECOND, LAST_SECOND, duration_micros, utc_day
from eventlens.operators.conform import conform_behavior
from eventlens.operators.sequences import BUCKET, OWNED, TIME_US, time_buckets
from eventlens.operators.topn import top_n
from eventlens.plans.behavior import is_view
from eventlens.session import task_count
from eventlens.sources.tables import read_table

INACTIVITY = "30 minutes"


def activity(spark: SparkSession, folder: str) -> DataFrame:
    """Behaviour rows of any kind whose time lies in the years 1 to 9999."""
    rows = read_table(spark, folder, "user_behavior").where(F.col("ts").between(FIRST_SECOND, LAST_SECOND))
    return conform_behavior(rows, required=())


def user_session_funnel(spark: SparkSession, folder: str, inactivity=INACTIVITY) -> DataFrame:
    """Per user session, whether a view led to a cart addition and that to a purchase."""
    return session_funnel_from(activity(spark, folder), inactivity)


def session_funnel_from(events: DataFrame, inactivity=INACTIVITY) -> DataFrame:
    """Sessions ``user_id, session_start, session_end, viewed, carted, purchased``.

    A gap of ``inactivity`` or more ends a session, which may last any number of days. Each user's
    day is first cut into pieces of sessions on its own, so a user with a large share of all rows
    is spread over days; only the pieces, at most one per ``inactivity`` and day, are then
    put together per user. A step counts if it comes at or after the first of the step before it.
    Both steps have as many tasks as the rows ask for.
    """
    tasks = task_count(events)
    gap = F.make_dt_interval(secs=F.lit(duration_micros(inactivity) / 1_000_000))

    def kind(value):
        return F.coalesce(F.max(F.col("behavior") == value), F.lit(False))

    dated = events.withColumn("day", utc_day("event_time")).repartition(tasks, "user_id", "day")
    moments = dated.groupBy("user_id", "day", "event_time").agg(
        kind("pv").alias("pv"), kind("cart").alias("cart"), kind("buy").alias("buy"))

    def starts(previous_end, time):
        return F.coalesce(F.col(time) >= previous_end + gap, F.lit(True)).cast("int")

    in_day = Window.partitionBy("user_id", "day").orderBy("event_time")
    in_piece = Window.partitionBy("user_id", "day", "piece").orderBy("event_time")
    marked = (
        moments.withColumn("starts", starts(F.lag("event_time").over(in_day), "event_time"))
        .withColumn("piece", F.sum("starts").over(in_day))
        .withColumn("pv_seen", F.max("pv").over(in_piece))
    )
    pieces = marked.groupBy("user_id", "day", "piece").agg(
        F.min("event_time").alias("start"), F.max("event_time").alias("end"),
        F.min(F.when(F.col("pv"), F.col("event_time"))).alias("first_pv"),
        F.min(F.when(F.col("cart"), F.col("event_time"))).alias("first_cart"),
        F.min(F.when(F.col("cart") & F.col("pv_seen"), F.col("event_time"))).alias("cart_after_pv"),
        F.max(F.when(F.col("buy"), F.col("event_time"))).alias("last_buy"),
    )
    of_user = Window.partitionBy("user_id").orderBy("start")
    in_session = Window.partitionBy("user_id", "session")
    sessions = (
        pieces.repartition(tasks, "user_id").withColumn("starts", starts(F.lag("end").over(of_user), "start"))
        .withColumn("session", F.sum("starts").over(of_user))
        .withColumn("viewed_at", F.min("first_pv").over(in_session))
    )
    # The piece with the session's first view knows its own first cart after it; in later pieces any cart is after it.
    carted_at = F.when(F.col("first_pv") == F.col("viewed_at"), F.col("cart_after_pv")).when(
        F.col("start") > F.col("viewed_at"), F.col("first_cart"))
    return sessions.groupBy("user_id", "session").agg(
        F.min("start").alias("session_start"), F.max("end").alias("session_end"),
        F.min("viewed_at").isNotNull().alias("viewed"), F.min(carted_at).isNotNull().alias("carted"),
        F.coalesce(F.max("last_buy") >= F.min(carted_at), F.lit(False)).alias("purchased"),
    ).drop("session")


def next_viewed_items(spark: SparkSession, folder: str, n: int = 5, within=INACTIVITY) -> DataFrame:
    """For each item, the ``n`` other items most often viewed directly after it by the same user."""
    views = conform_behavior(read_table(spark, folder, "user_behavior")).where(is_view())
    return next_items_from(views, n, within)


def next_items_from(views: DataFrame, n: int = 5, within=INACTIVITY) -> DataFrame:
    """Most frequent next items: ``item_id, rank, next_item_id, cnt``.

    Views follow each other by time, then item. A step leads to a different item less than
    ``within`` later, so users' histories are cut into time buckets. A repeated view stands next
    to its copy and adds no step.
    """
    limit = duration_micros(within)
    placed = time_buckets(views.select("user_id", "item_id", "event_time"), "event_time", lookback_us=limit)
    order = Window.partitionBy("user_id", BUCKET).orderBy(TIME_US, "item_id")
    steps = placed.select(
        OWNED, F.lag("item_id").over(order).alias("from_item"), F.col("item_id").alias("next_item_id"),
        (F.col(TIME_US) - F.lag(TIME_US).over(order)).alias("after"),
    ).where(F.col(OWNED) & (F.col("from_item") != F.col("next_item_id")) & (F.col("after") < limit))
    counts = steps.groupBy(F.col("from_item").alias("item_id"), "next_item_id").agg(F.count(F.lit(1)).alias("cnt"))
    return top_n(counts, ["item_id"], ["next_item_id"], n).select("item_id", "rank", "next_item_id", "cnt")


def user_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Of the users first seen on a day, how many are active on each later day."""
    return retention_from(activity(spark, folder))


def retention_from(events: DataFrame) -> DataFrame:
    """Retention by cohort: ``cohort_day, days_later, cohort_users, users, retention``.

    Rows are reduced to one per user and day before anything is compared across days.
    """
    days = events.select("user_id", utc_day("event_time").alias("day")).distinct()
    first = F.min("day").over(Window.partitionBy("user_id"))
    active = days.withColumn("cohort_day", first).groupBy(
        "cohort_day", F.date_diff("day", "cohort_day").alias("days_later")).agg(F.count(F.lit(1)).alias("users"))
    # Every user of a cohort is active on its first day.
    size = F.max(F.when(F.col("days_later") == 0, F.col("users"))).over(Window.partitionBy("cohort_day"))
    return active.withColumn("cohort_users", size).select(
        "cohort_day", "days_later", "cohort_users", "users", (F.col("users") / F.col("cohort_users")).alias("retention"))
