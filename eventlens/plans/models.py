"""Model jobs: login takeover risk and order timeout prediction."""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions.times import micros, utc_hour_of_day
from eventlens.operators.models import auc, fit_timeout_model, login_profiles, score_logins, time_cut
from eventlens.operators.sequences import rolling_counts
from eventlens.plans.logins import is_failure, logins
from eventlens.plans.orders import TIMED_OUT, is_type, orders, outcomes_from


def login_risk_model(spark: SparkSession, folder: str, history_fraction: float = 0.75,
                     burst_period: str = "10 minutes") -> DataFrame:
    """Score every attempt after the history period for account-takeover risk.

    The first ``history_fraction`` of the time range teaches each user's usual addresses,
    hours and failure rate; every later attempt is scored against it, together with the
    user's failures in the ``burst_period`` up to it (a success right after a burst of failures
    is the classic sign of a guessed password).
    """
    events = logins(spark, folder).dropDuplicates(["event_id"])
    cut = time_cut(events, "event_time", history_fraction)
    history = events.where(micros("event_time") < F.lit(cut))
    new = events.where(micros("event_time") >= F.lit(cut))
    profiles = login_profiles(history, is_failure())
    rate = history.agg(F.avg(is_failure().cast("double"))).first()[0] or 0.0
    failed = F.coalesce(is_failure(), F.lit(False)).cast("int")
    bursts = rolling_counts(events.withColumn("_failed", failed), ["user_id"], burst_period, weight=F.col("_failed"))
    # failures of the user in the period up to each attempt, the attempt itself not counted
    recent = bursts.select("event_id", (F.col("cnt") - F.col("_failed")).alias("recent_failures"))
    return score_logins(new, profiles, recent, rate)


FEATURES = ["hour_sin", "hour_cos", "past_creates", "past_timeout_rate", "creates_last_hour", "new_user"]


def order_timeout_features(spark: SparkSession, folder: str, profile_fraction: float = 0.5) -> tuple[DataFrame, int]:
    """One row per create with features known at creation time and the ``label`` (1 = timed out).

    Past behaviour comes from the profile period only (creates before the cut), so no create
    sees its own outcome or any later one. Returns the rows and the cut (epoch microseconds).
    """
    events = orders(spark, folder)
    outcomes = outcomes_from(events)
    cut = time_cut(outcomes, "create_time", profile_fraction)
    past = outcomes.where(micros("create_time") < F.lit(cut)).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("_n"), F.count_if(F.col("result") == TIMED_OUT).alias("_t"))
    base = outcomes.where(micros("create_time") < F.lit(cut)).agg(F.avg((F.col("result") == TIMED_OUT).cast("double"))).first()[0] or 0.0
    recent = rolling_counts(events.where(is_type("create")), ["user_id"], "1 hour").select(
        F.col("event_id").alias("create_event_id"), F.col("cnt").alias("_recent"))
    hour = utc_hour_of_day("create_time") * F.lit(2 * 3.141592653589793 / 24)
    rows = (outcomes.join(past, "user_id", "left").join(recent, "create_event_id", "left")
            .select("user_id", "create_event_id", "create_time",
                    F.sin(hour).alias("hour_sin"), F.cos(hour).alias("hour_cos"),
                    F.log1p(F.coalesce(F.col("_n"), F.lit(0))).alias("past_creates"),
                    ((F.coalesce(F.col("_t"), F.lit(0)) + F.lit(base * 2)) / (F.coalesce(F.col("_n"), F.lit(0)) + F.lit(2.0))).alias("past_timeout_rate"),
                    F.log1p(F.coalesce(F.col("_recent"), F.lit(1)) - 1).alias("creates_last_hour"),
                    F.col("_n").isNull().cast("double").alias("new_user"),
                    (F.col("result") == TIMED_OUT).cast("double").alias("label")))
    return rows, cut


def _fit_and_score(spark: SparkSession, folder: str, train_fraction: float):
    rows, cut = order_timeout_features(spark, folder)
    split = time_cut(rows, "create_time", train_fraction)
    t = micros("create_time")
    # Creates before the cut are part of the profiles, their own outcomes included.
    train = rows.where((t >= F.lit(cut)) & (t < F.lit(split)))
    test = rows.where(t >= F.lit(split))
    model = fit_timeout_model(train, FEATURES)
    return model.transform(test)


def order_timeout_model(spark: SparkSession, folder: str, train_fraction: float = 0.75) -> DataFrame:
    """Timeout probability of each create in the held-out final part of the time range.

    Trained on outcomes of earlier creates (after the profile period); the held-out creates
    are scored at creation time and carry their actual outcome for evaluation.
    """
    scored = _fit_and_score(spark, folder, train_fraction)
    p = vector_to_array("probability").getItem(1)
    return scored.select("user_id", "create_event_id", "create_time", p.alias("p_timeout"),
                         (p >= 0.5).alias("predicted_timeout"), (F.col("label") == 1.0).alias("timed_out"))


def order_timeout_model_quality(spark: SparkSession, folder: str, train_fraction: float = 0.75) -> DataFrame:
    """Held-out quality of the timeout model: area under ROC, accuracy and the majority-class accuracy."""
    scored = _fit_and_score(spark, folder, train_fraction).cache()
    area = auc(scored)
    stats = scored.agg(F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("accuracy"),
                       F.avg("label").alias("timeout_share"), F.count(F.lit(1)).alias("held_out"))
    return stats.select(F.lit(area).alias("auc"), "accuracy",
                        F.greatest(F.col("timeout_share"), F.lit(1.0) - F.col("timeout_share")).alias("majority_accuracy"),
                        "held_out")
