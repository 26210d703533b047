"""Jobs about demand: trending items, items bought together and a forecast of page views."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlens.functions.times import FIRST_SECOND, LAST_SECOND
from eventlens.plans.behavior import is_view
from eventlens.sources.tables import read_table

HOUR = 3600
DAY_HOURS = 24
# Days that a forecast looks back.
FORECAST_DAYS = 28


def _hourly_views(spark: SparkSession, folder: str, key: str) -> DataFrame:
    """Page views per ``key`` and hour since the epoch: ``key, hour, views``."""
    views = read_table(spark, folder, "user_behavior").where(is_view() & F.col(key).isNotNull() & F.col("ts").between(FIRST_SECOND, LAST_SECOND))
    return views.groupBy(key, ((F.col("ts") - F.pmod("ts", F.lit(HOUR))) / HOUR).cast("long").alias("hour")).agg(F.count("*").alias("views"))


def trending_items(spark: SparkSession, folder: str) -> DataFrame:
    """Items that draw at least three times their usual share of an hour's page views."""
    return trending_from(_hourly_views(spark, folder, "item_id"))


def trending_from(hourly: DataFrame, factor: int = 3, least: int = 5) -> DataFrame:
    """Trending items ``hour_start, item_id, views, expected`` of hourly view counts.

    An item's usual share is its share of all views in the 24 hours before. It trends from ``factor`` times the views that
    this share would give it, and ``least`` views. Counts are compared without division, so nothing is rounded.
    """
    day_before = Window.partitionBy("item_id").orderBy("hour").rangeBetween(-DAY_HOURS, -1)
    items = hourly.withColumn("before", F.coalesce(F.sum("views").over(day_before), F.lit(0))).where(F.col("views") >= least)
    # One row per hour, added up for each of the hours that follow it.
    totals = hourly.groupBy("hour").agg(F.sum("views").alias("all_views"))
    following = totals.select(F.explode(F.sequence(F.col("hour") + 1, F.col("hour") + DAY_HOURS)).alias("hour"), "all_views")
    known = totals.join(following.groupBy("hour").agg(F.sum("all_views").alias("all_before")), "hour")

    def product(a: str, b: str):
        return F.col(a).cast("decimal(19,0)") * F.col(b).cast("decimal(18,0)")

    trending = items.join(known, "hour").where(product("views", "all_before") >= factor * product("before", "all_views"))
    return trending.select(
        F.timestamp_seconds(F.col("hour") * HOUR).alias("hour_start"), "item_id", "views",
        (product("before", "all_views").cast("double") / F.col("all_before")).alias("expected"))


def items_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    """Sets of two or more items that many buyers have in common."""
    bought = read_table(spark, folder, "user_behavior").where((F.col("behavior") == "buy") & F.col("item_id").isNotNull())
    return bundles_from(bought.select("user_id", "item_id"))


def bundles_from(purchases: DataFrame, least_buyers: int = 3, per_mille: int = 1) -> DataFrame:
    """Sets of items ``items, buyers, share`` that at least ``least_buyers`` and ``per_mille`` of all buyers have in common."""
    baskets = purchases.groupBy("user_id").agg(F.collect_set("item_id").alias("basket"))
    buyers = baskets.count()
    needed = max(least_buyers, -(-buyers * per_mille // 1000))
    # Halfway between two numbers of buyers, so that the bound isn't a matter of rounding.
    growth = FPGrowth(itemsCol="basket", minSupport=min(1.0, (needed - 0.5) / max(buyers, 1)), numPartitions=int(purchases.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    found = growth.fit(baskets).freqItemsets.where((F.size("items") > 1) & (F.col("freq") >= needed))
    return found.select(F.sort_array("items").alias("items"), F.col("freq").alias("buyers"), (F.col("freq") / buyers).alias("share"))


def category_view_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Expected page views of each category in each of the 24 hours after the latest view."""
    return forecast_from(_hourly_views(spark, folder, "category_id"))


def forecast_from(hourly: DataFrame, days: int = FORECAST_DAYS) -> DataFrame:
    """Forecast ``category_id, hour_start, views`` from hourly view counts.

    An hour's forecast is the mean of the same hour of the day over the last ``days``, as far as the table reaches back;
    hours without views count. Where it reaches back less than a day, it is the category's mean over all hours.
    """
    first, last = hourly.agg(F.min("hour"), F.max("hour")).first()
    if last is None:
        first = last = 0
    ahead = F.explode(F.sequence(F.lit(1), F.lit(DAY_HOURS))).alias("ahead")
    past = hourly.where(F.col("hour") > last - days * DAY_HOURS)
    same_hour = past.groupBy("category_id", (F.pmod(F.col("hour") - last - 1, F.lit(DAY_HOURS)) + 1).alias("ahead")).agg(F.sum("views").alias("seen"))
    overall = hourly.groupBy("category_id").agg((F.sum("views") / (last - first + 1)).alias("mean"))
    seen_days = F.least(F.floor((last - first + F.col("ahead")) / DAY_HOURS), F.lit(days))
    rows = overall.select("category_id", "mean", ahead).join(same_hour, ["category_id", "ahead"], "left")
    expected = F.when(seen_days > 0, F.coalesce("seen", F.lit(0)) / seen_days).otherwise(F.col("mean"))
    return rows.select("category_id", F.timestamp_seconds((F.lit(last) + F.col("ahead")) * HOUR).alias("hour_start"), expected.cast("double").alias("views"))
