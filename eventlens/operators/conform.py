"""Conform raw event tables to the typed schemas the operators use.

Raw tables carry event time as epoch seconds in ``ts``; conformed tables carry an
``event_time`` timestamp. Text columns are never trimmed or case-folded: a behaviour of
``' pv'`` or a flag of ``' 400'`` is kept as sent and simply fails exact comparisons.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.functions.times import MAX_EPOCH_SECONDS, epoch_event_time


def _usable_time(ts: str = "ts"):
    return F.coalesce(F.col(ts).between(-MAX_EPOCH_SECONDS, MAX_EPOCH_SECONDS), F.lit(False))


def conform_behavior(raw: DataFrame, required: tuple[str, ...] = ("item_id",)) -> DataFrame:
    """``user_id, item_id, category_id, behavior, event_time`` from the typed behaviour table.

    Rows without a time, or with a null in any ``required`` column, are dropped.
    """
    keep = _usable_time()
    for c in required:
        keep = keep & F.col(c).isNotNull()
    return raw.where(keep).select(
        "user_id", "item_id", "category_id", "behavior", epoch_event_time("ts").alias("event_time")
    )


LOGIN_COLUMNS = ["event_id", "user_id", "ip", "login_flag", "event_time"]
ORDER_COLUMNS = ["event_id", "user_id", "event_type", "event_time"]


def _split(raw: DataFrame, required: tuple[str, ...]) -> tuple[DataFrame, DataFrame]:
    ok = _usable_time()
    for c in required:
        ok = ok & F.col(c).isNotNull()
    return raw.where(ok), raw.where(~ok)


def login_events(raw: DataFrame, required: tuple[str, ...] = ("user_id",)) -> DataFrame:
    """Typed login events: ``event_id, user_id, ip, login_flag, event_time``.

    Rows without a time or a ``required`` column are dropped. Sequence operators remove repeated
    deliveries themselves in their sorted pass; other consumers keep one row per ``event_id``.
    """
    clean, _ = _split(raw, required)
    return clean.select("event_id", "user_id", "ip", "login_flag", epoch_event_time("ts").alias("event_time"))


def order_events(raw: DataFrame, required: tuple[str, ...] = ("user_id",)) -> DataFrame:
    """Typed order events: ``event_id, user_id, event_type, event_time`` (see :func:`login_events`)."""
    clean, _ = _split(raw, required)
    return clean.select("event_id", "user_id", "event_type", epoch_event_time("ts").alias("event_time"))


def conform_with_rejects(raw: DataFrame, columns: list[str], required: tuple[str, ...]) -> tuple[DataFrame, DataFrame]:
    """One typed row per distinct ``event_id`` with a time and ``required`` columns, plus the raw rows set aside."""
    clean, rejected = _split(raw, required)
    typed = clean.withColumn("event_time", epoch_event_time("ts")).select(*columns).dropDuplicates(["event_id"])
    return typed, rejected
