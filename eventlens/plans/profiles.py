"""One profile per user across browsing, logins and orders."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions.times import FIRST_SECOND, LAST_SECOND
from eventlens.operators.conform import conform_behavior, login_events, order_events
from eventlens.plans.logins import SUCCESS, is_failure
from eventlens.plans.orders import TIMED_OUT, outcomes_from
from eventlens.sources.tables import read_table

COUNTS = ["views", "carts", "purchases", "logins", "failed_logins", "orders", "unpaid_orders"]


def user_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Profiles of all users that browse, log in or order."""
    def usual(name: str) -> DataFrame:
        return read_table(spark, folder, name).where(F.col("user_id").isNotNull() & F.col("ts").between(FIRST_SECOND, LAST_SECOND))

    return profiles_from(conform_behavior(usual("user_behavior"), required=()), login_events(usual("login_events")), order_events(usual("order_events")))


def profiles_from(behavior: DataFrame, logins: DataFrame, orders: DataFrame) -> DataFrame:
    """``user_id, first_seen, last_seen`` and the user's numbers of ``COUNTS``, 0 where there are none.

    Orders name users by text; texts that are not a 64-bit integer's plain decimal digits give no profile. Each table is
    first added up per user on its own, so only one row per user and table meets the others.
    """
    seen = [F.min("event_time").alias("first_seen"), F.max("event_time").alias("last_seen")]

    def numbered(rows: DataFrame) -> DataFrame:
        number = F.col("user_id").try_cast("bigint")
        return rows.where(number.cast("string") == F.col("user_id")).withColumn("user_id", number)

    def counted(**conditions) -> list:
        return [F.count_if(condition).alias(name) for name, condition in conditions.items()]

    parts = [
        behavior.groupBy("user_id").agg(*seen, *counted(**{name: F.col("behavior") == kind for name, kind in (("views", "pv"), ("carts", "cart"), ("purchases", "buy"))})),
        logins.dropDuplicates(["event_id"]).groupBy("user_id").agg(*seen, *counted(logins=F.col("login_flag") == SUCCESS, failed_logins=is_failure())),
        numbered(orders).groupBy("user_id").agg(*seen),
        numbered(outcomes_from(orders)).groupBy("user_id").agg(F.count("*").alias("orders"), *counted(unpaid_orders=F.col("result") == TIMED_OUT)),
    ]
    both = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    return both.groupBy("user_id").agg(
        F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen"), *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in COUNTS])
