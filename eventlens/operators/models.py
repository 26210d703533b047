"""Learned views of users: a login risk profile and an order timeout predictor.

Both are built from distributed aggregates and joins keyed by user (and address or hour), so
a user with a very large history is one aggregated row, not a group gathered in one task;
skew in the joins is left to adaptive execution's skew-join splitting. Training of the
timeout predictor is Spark ML's distributed logistic regression.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.functions.times import micros, utc_hour_of_day


def time_cut(df: DataFrame, time_col: str, fraction: float) -> int:
    """Epoch microseconds at ``fraction`` of the way from the first to the last event (one aggregate row)."""
    lo, hi = df.agg(F.min(micros(time_col)), F.max(micros(time_col))).first()
    if lo is None:
        return 0
    return int(lo + fraction * (hi - lo))


def login_profiles(history: DataFrame, failure: F.Column) -> dict[str, DataFrame]:
    """Per-user login habits from past attempts: totals, addresses and hours of day."""
    h = history.withColumn("_fail", failure.cast("int")).withColumn("_hour", utc_hour_of_day("event_time"))
    users = h.groupBy("user_id").agg(F.count(F.lit(1)).alias("attempts"), F.sum("_fail").alias("failures"))
    ips = h.groupBy("user_id", "ip").agg(F.count(F.lit(1)).alias("ip_attempts"))
    hours = h.groupBy("user_id", "_hour").agg(F.count(F.lit(1)).alias("hour_attempts"))
    return {"users": users, "ips": ips, "hours": hours}


def score_logins(attempts: DataFrame, profiles: dict[str, DataFrame], recent_failures: DataFrame,
                 global_failure_rate: float) -> DataFrame:
    """Account-takeover risk of each attempt against its user's profile.

    Components, each in [0, 1]: an address the user never used (smoothed share), an unusual
    hour of day, the user's smoothed failure rate, and a burst of failures in the minutes
    before. ``risk`` combines them as independent warning signs: ``1 - prod(1 - w_i * s_i)``.
    """
    a = attempts.withColumn("_hour", utc_hour_of_day("event_time"))
    ips = profiles["ips"].withColumnsRenamed({"user_id": "_user", "ip": "_ip"})
    # An attempt without an address is held against the user's earlier attempts without one.
    same_ip = (F.col("user_id") == F.col("_user")) & F.col("ip").eqNullSafe(F.col("_ip"))
    joined = (a.join(profiles["users"], "user_id", "left")
              .join(ips, same_ip, "left")
              .join(profiles["hours"], ["user_id", "_hour"], "left")
              .join(recent_failures, "event_id", "left"))
    n = F.coalesce(F.col("attempts"), F.lit(0))
    ip_share = (F.coalesce(F.col("ip_attempts"), F.lit(0)) + F.lit(0.5)) / (n + F.lit(1.0))
    hour_share = (F.coalesce(F.col("hour_attempts"), F.lit(0)) + F.lit(1.0)) / (n + F.lit(24.0))
    prior = F.lit(global_failure_rate)
    fail_rate = (F.coalesce(F.col("failures"), F.lit(0)) + prior * 4) / (n + F.lit(4.0))
    burst = F.least(F.lit(1.0), F.coalesce(F.col("recent_failures"), F.lit(0)) / F.lit(5.0))
    new_ip = F.col("ip_attempts").isNull()
    signs = [(0.5, F.lit(1.0) - ip_share), (0.2, F.lit(1.0) - hour_share * 24),
             (0.2, fail_rate), (0.4, burst)]
    keep = F.lit(1.0)
    for w, s in signs:
        keep = keep * (F.lit(1.0) - F.lit(w) * F.greatest(F.lit(0.0), F.least(F.lit(1.0), s)))
    risk = F.lit(1.0) - keep
    return joined.select(
        "event_id", "user_id", "ip", "login_flag", "event_time",
        new_ip.alias("new_ip"), ip_share.alias("ip_share"), hour_share.alias("hour_share"),
        fail_rate.alias("user_failure_rate"), F.coalesce(F.col("recent_failures"), F.lit(0)).cast("long").alias("recent_failures"),
        risk.alias("risk"),
        F.when(risk >= 0.6, "high").when(risk >= 0.3, "medium").otherwise("low").alias("risk_level"),
    )


def fit_timeout_model(train: DataFrame, features: list[str], label: str = "label", max_iter: int = 50):
    """Distributed logistic regression of ``label`` on ``features`` (Spark ML)."""
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import StandardScaler, VectorAssembler

    stages = [
        VectorAssembler(inputCols=features, outputCol="_raw", handleInvalid="keep"),
        StandardScaler(inputCol="_raw", outputCol="features", withMean=True, withStd=True),
        LogisticRegression(featuresCol="features", labelCol=label, maxIter=max_iter, regParam=0.01),
    ]
    return Pipeline(stages=stages).fit(train)


def auc(scored: DataFrame, label: str = "label") -> float:
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    return BinaryClassificationEvaluator(rawPredictionCol="rawPrediction", labelCol=label).evaluate(scored)
