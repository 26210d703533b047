"""Per-key event-time sequence rules: bursts, rolling thresholds, strict next-event pairs and
relaxed followed-by matches.

Every rule here only looks a bounded time ``period`` back or ahead of an event. That lets the
operators split a key's timeline into *time buckets* and process ``(key, bucket)`` groups
independently: each event is processed in its own bucket, and is copied as read-only context
into the neighbouring bucket when it lies within ``period`` of the shared boundary. A user who
sends a third of all events is therefore spread over many tasks instead of being sorted in
one, at the price of copying a ``period / bucket`` share of rows. All rules are window
functions over ``partitionBy(key, bucket).orderBy(time, seq)``; repeated deliveries of one event
(equal ``seq``) sit next to each other in that order and are dropped in the same sorted pass,
so no separate de-duplication shuffle is needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlens.functions.times import duration_micros, floor_micros, micros

# Default bucket length as a multiple of the rule's period (and at least one minute).
BUCKET_PERIODS = 16
MIN_BUCKET_US = 60 * 1_000_000

# Columns added by time_buckets: epoch microseconds, bucket number, and whether the row is owned.
TIME_US = _T = "_t"
BUCKET = _B = "_bucket"
OWNED = _OWN = "_own"


def default_bucket_us(period_us: int) -> int:
    return max(BUCKET_PERIODS * period_us, MIN_BUCKET_US)


def time_buckets(
    df: DataFrame,
    time_col: str,
    lookback_us: int = 0,
    lookahead_us: int = 0,
    bucket_us: int | None = None,
) -> DataFrame:
    """Add ``_t`` (epoch microseconds), ``_bucket`` and ``_own`` to each row, copying boundary rows.

    A row is ``_own`` in its bucket. It is also emitted, with ``_own`` false, into the next
    bucket when it lies within ``lookback_us`` before that bucket's start, and into the previous
    bucket when it lies within ``lookahead_us`` after its own bucket's start. Rules then see every
    event within the period of each owned event inside one ``(key, _bucket)`` group.
    """
    bucket_us = bucket_us or default_bucket_us(max(lookback_us, lookahead_us, 1))
    if lookback_us > bucket_us or lookahead_us > bucket_us:
        raise ValueError("the bucket must be at least as long as the rule's period")
    t = micros(time_col)
    start = floor_micros(t, bucket_us)
    own_b = F.floor(start / F.lit(bucket_us)).cast("long")
    copies = [F.struct(own_b.alias("b"), F.lit(True).alias("own"))]
    if lookback_us:
        copies.append(F.when(start + F.lit(bucket_us) - t <= F.lit(lookback_us),
                             F.struct((own_b + 1).alias("b"), F.lit(False).alias("own"))))
    if lookahead_us:
        copies.append(F.when(t - start < F.lit(lookahead_us),
                             F.struct((own_b - 1).alias("b"), F.lit(False).alias("own"))))
    placed = F.filter(F.array(*copies), lambda c: c.isNotNull())
    return (
        df.where(F.col(time_col).isNotNull())
        .withColumn(_T, t)
        .withColumn("_copy", F.explode(placed))
        .withColumn(_B, F.col("_copy.b"))
        .withColumn(_OWN, F.col("_copy.own"))
        .drop("_copy")
    )


def _ordered(keys: list[str], seq: str, descending: bool = False) -> Window:
    part = Window.partitionBy(*keys, _B)
    if descending:
        return part.orderBy(F.col(_T).desc(), F.col(seq).desc())
    return part.orderBy(F.col(_T).asc(), F.col(seq).asc())


def _drop_repeats(df: DataFrame, keys: list[str], seq: str, descending: bool = False) -> DataFrame:
    """Drop repeated deliveries: rows whose ``seq`` equals the previous row's in the sorted group."""
    w = _ordered(keys, seq, descending)
    marked = df.withColumn("_repeat", F.coalesce(F.lag(seq).over(w) == F.col(seq), F.lit(False)))
    return marked.where(~F.col("_repeat")).drop("_repeat")


def _drop_isolated(placed: DataFrame, keys: list[str], seq: str, period_us: int, bucket_us: int) -> DataFrame:
    """Drop events with no other event of their key within the period, which most are, in the same sorted pass.

    Dropping them changes nothing for the others: they lie in no other event's period. An event near its bucket's end may have a neighbour
    in the next bucket, and stays.
    """
    w = _ordered(keys, seq)
    near = [F.col(_T) - F.lag(_T).over(w) <= F.lit(period_us), F.lead(_T).over(w) - F.col(_T) <= F.lit(period_us),
            (F.col(_B) + 1) * F.lit(bucket_us) - F.col(_T) <= F.lit(period_us)]
    return placed.withColumn("_near", F.coalesce(*(F.when(n, True) for n in near), F.lit(False))).where("_near").drop("_near")


def _with_expiries(placed: DataFrame, keys: list[str], period_us: int) -> tuple[DataFrame, Window]:
    """Add, for every event, a row just after its period ends, and the frame of all rows up to a time.

    Sums and extremes over that frame only ever take rows in, so they are linear in a key's events,
    which a frame that slides along is not. ``_arrives`` tells events from expiries; ``_at`` orders them.
    """
    moments = F.array(
        F.struct(F.col(_T).alias("at"), F.lit(True).alias("arrives")),
        F.struct((F.col(_T) + F.lit(period_us + 1)).alias("at"), F.lit(False).alias("arrives")),
    )
    both = placed.withColumn("_moment", F.explode(moments)).withColumns({"_at": F.col("_moment.at"), "_arrives": F.col("_moment.arrives")})
    up_to_now = Window.partitionBy(*keys, _B).orderBy("_at").rangeBetween(Window.unboundedPreceding, 0)
    return both.drop("_moment"), up_to_now


def runs(df: DataFrame, keys: list[str], gap: str | int, time_col: str = "event_time", seq: str = "event_id") -> DataFrame:
    """Link events of a key that follow each other by less than ``gap``: pairs of an event's ``seq`` and an ``earlier`` one's.

    The pairs connect all events of an unbroken run, however long: each event is linked to the first of its run
    within its time bucket, which takes the end of the bucket before it in.
    """
    gap_us = duration_micros(gap)
    placed = _drop_repeats(time_buckets(df.select(*keys, time_col, seq), time_col, lookback_us=gap_us), keys, seq)
    w = _ordered(keys, seq)
    begins = F.coalesce(F.col(_T) - F.lag(_T).over(w) >= F.lit(gap_us), F.lit(True))
    first = F.last(F.when(F.col("_begins"), F.col(seq)), ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, 0))
    return placed.withColumn("_begins", begins).select(seq, first.alias("earlier")).where(F.col(seq) != F.col("earlier"))


def rolling_counts(
    df: DataFrame,
    keys: list[str],
    period: str | int,
    time_col: str = "event_time",
    seq: str = "event_id",
    distinct_of: dict[str, str] | None = None,
    bucket_us: int | None = None,
    weight: Column | None = None,
    last_time: str | None = None,
    min_count: int = 1,
) -> DataFrame:
    """For every event with at least ``min_count``, ``cnt``: events of its key with time in ``[t - period, t]``, itself and equal times included.

    With ``weight``, ``cnt`` sums that column over the same events instead (for example 1 for a
    failure and 0 otherwise). ``distinct_of`` maps output names to columns whose distinct
    non-null values over the same events are counted as well. ``last_time`` names a column for the
    time of the latest event counted, null if there is none. Repeated deliveries (equal ``seq``)
    count once.
    """
    period_us = duration_micros(period)
    source = df if weight is None else df.withColumn("_weight", weight)
    bucket_us = bucket_us or default_bucket_us(period_us)
    placed = _drop_repeats(time_buckets(source, time_col, lookback_us=period_us, bucket_us=bucket_us), keys, seq)
    if min_count > 1 and weight is None:
        placed = _drop_isolated(placed, keys, seq, period_us, bucket_us)
    # A value is present from an event with none of its own in the period before, to the end of the
    # period of one with none after: counting those entries and exits counts the distinct values.
    helpers = []
    for name, c in (distinct_of or {}).items():
        same = Window.partitionBy(*keys, _B, c).orderBy(_T, seq)
        apart = {f"_enters_{name}": F.col(_T) - F.lag(_T).over(same), f"_leaves_{name}": F.lead(_T).over(same) - F.col(_T)}
        placed = placed.withColumns({
            flag: F.col(c).isNotNull() & F.coalesce(gap > F.lit(period_us), F.lit(True)) for flag, gap in apart.items()})
        helpers += apart
    both, up_to_now = _with_expiries(placed, keys, period_us)
    one = F.lit(1) if weight is None else F.coalesce("_weight", F.lit(0))
    sums = {"cnt": F.when(F.col("_arrives"), one).otherwise(-one)}
    for name in distinct_of or {}:
        sums[name] = (F.when(F.col("_arrives") & F.col(f"_enters_{name}"), 1)
                      .when(~F.col("_arrives") & F.col(f"_leaves_{name}"), -1).otherwise(0))
    out = both.withColumns({name: F.sum(change).over(up_to_now).cast("long") for name, change in sums.items()})
    if last_time:
        latest = F.max(F.when(F.col("_arrives") & (one > 0), F.col(_T))).over(up_to_now)
        out = out.withColumn(last_time, F.timestamp_micros(F.when(F.col("cnt") > 0, latest)))
    enough = F.col("cnt") >= min_count if min_count > 1 else F.lit(True)
    return out.where(F.col("_arrives") & F.col(_OWN) & enough).drop("_at", "_arrives", _T, _B, _OWN, "_weight", *helpers)


def drain_bursts(
    df: DataFrame,
    keys: list[str],
    period: str | int,
    min_count: int = 2,
    time_col: str = "event_time",
    seq: str = "event_id",
    alert_col: str = "alert_time",
) -> DataFrame:
    """Buffered-burst alarm: ``*keys, alert_time, cnt`` per drain holding ``min_count`` or more events.

    Each event arms a timer ``period`` after it, and any firing timer drains the key's whole
    buffer; no timer is cancelled. An event at ``t`` is therefore drained at the earliest
    event time in ``[t - period, t]`` plus ``period``. Grouping events on that drain time gives
    the alerts directly, with no recursion over timers.
    """
    period_us = duration_micros(period)
    bucket_us = default_bucket_us(period_us)
    placed = _drop_repeats(time_buckets(df, time_col, lookback_us=period_us, bucket_us=bucket_us), keys, seq)
    if min_count > 1:
        placed = _drop_isolated(placed, keys, seq, period_us, bucket_us)
    # The earliest event still in its period is the one after the last that has left it.
    following = placed.withColumn("_following", F.lead(_T).over(_ordered(keys, seq)))
    both, up_to_now = _with_expiries(following, keys, period_us)
    after_expired = F.max(F.when(~F.col("_arrives"), F.col("_following"))).over(up_to_now)
    drains = (
        both.withColumn("_drain", F.coalesce(after_expired, F.min(_T).over(up_to_now)) + F.lit(period_us))
        .where(F.col(_OWN) & F.col("_arrives"))
        .groupBy(*keys, "_drain")
        .agg(F.count(F.lit(1)).alias("cnt"))
        .where(F.col("cnt") >= min_count)
    )
    return drains.select(*keys, F.timestamp_micros("_drain").alias(alert_col), "cnt")


def next_within(
    df: DataFrame,
    keys: list[str],
    first: Column,
    second: Column,
    period: str | int,
    carry: list[str],
    time_col: str = "event_time",
    seq: str = "event_id",
) -> DataFrame:
    """Strict two-step pattern: an event matching ``first`` whose very next event of the key matches ``second``
    strictly less than ``period`` later.

    Events are not filtered first: any event in between breaks the match. Matches overlap.
    Returns ``*keys``, the ``carry`` columns of the first event, ``first_time``, ``second_time``,
    ``first_<seq>`` and ``second_<seq>``.
    """
    period_us = duration_micros(period)
    flagged = df.withColumn("_a", F.coalesce(first, F.lit(False))).withColumn("_b", F.coalesce(second, F.lit(False)))
    placed = _drop_repeats(time_buckets(flagged, time_col, lookback_us=period_us), keys, seq)
    w = _ordered(keys, seq)
    prev = {c: F.lag(c).over(w) for c in [_T, seq, "_a", time_col, *carry]}
    matched = (
        placed.select(
            *keys, _OWN, "_b", F.col(_T), F.col(seq).alias("_second_seq"), F.col(time_col).alias("_second_time"),
            *[prev[c].alias(f"_prev_{c}") for c in [_T, seq, "_a", time_col, *carry]],
        )
        .where(F.col(_OWN) & F.col("_b") & F.col("_prev__a") & (F.col(_T) - F.col(f"_prev_{_T}") < F.lit(period_us)))
    )
    return matched.select(
        *keys,
        *[F.col(f"_prev_{c}").alias(c) for c in carry],
        F.col(f"_prev_{time_col}").alias("first_time"),
        F.col("_second_time").alias("second_time"),
        F.col(f"_prev_{seq}").alias(f"first_{seq}"),
        F.col("_second_seq").alias(f"second_{seq}"),
    )


def followed_by(
    df: DataFrame,
    keys: list[str],
    start: Column,
    end: Column,
    period: str | int,
    time_col: str = "event_time",
    seq: str = "event_id",
) -> DataFrame:
    """Relaxed two-step pattern: each ``start`` event with the first later ``end`` event of its key.

    Events matching neither are skipped, one ``end`` can complete several starts, and an
    ``end`` with no start before it completes nothing. Returns every start event's columns plus
    ``end_<seq>`` and ``end_us`` (epoch microseconds) of the first later end event when it comes
    strictly less than ``period`` after the start, else nulls.
    """
    period_us = duration_micros(period)
    # Filtering on the plain conditions first lets the scan skip other event types.
    steps = (
        df.where(start | end)
        .withColumn("_start", F.coalesce(start, F.lit(False)))
        .withColumn("_end", F.coalesce(end, F.lit(False)))
    )
    placed = _drop_repeats(time_buckets(steps, time_col, lookahead_us=period_us), keys, seq, descending=True)
    # Rows before the current one in descending order are the later events; a running minimum
    # over them is the first later end event.
    later = _ordered(keys, seq, descending=True).rowsBetween(Window.unboundedPreceding, -1)
    nxt = F.min(F.when(F.col("_end"), F.struct(F.col(_T).alias("t"), F.col(seq).alias("s")))).over(later)
    found = placed.withColumn("_next", nxt).where(F.col(_OWN) & F.col("_start"))
    in_time = F.col("_next.t") - F.col(_T) < F.lit(period_us)
    return found.select(
        *[c for c in df.columns],
        F.col(_T).alias("start_us"),
        F.when(in_time, F.col("_next.s")).alias(f"end_{seq}"),
        F.when(in_time, F.col("_next.t")).alias("end_us"),
    )


def unmatched_ends(
    df: DataFrame,
    keys: list[str],
    start: Column,
    end: Column,
    period: str | int,
    time_col: str = "event_time",
    seq: str = "event_id",
) -> DataFrame:
    """``end`` events of :func:`followed_by` that complete no start event.

    An end event completes a start when it is that start's first later end and comes strictly
    less than ``period`` after it. Equivalently, the latest start before it comes after the
    latest earlier end event and less than ``period`` before it.
    """
    period_us = duration_micros(period)
    # Filtering on the plain conditions first lets the scan skip other event types.
    steps = (
        df.where(start | end)
        .withColumn("_start", F.coalesce(start, F.lit(False)))
        .withColumn("_end", F.coalesce(end, F.lit(False)))
    )
    placed = _drop_repeats(time_buckets(steps, time_col, lookback_us=period_us), keys, seq)
    before = _ordered(keys, seq).rowsBetween(Window.unboundedPreceding, -1)
    pos = F.struct(F.col(_T).alias("t"), F.col(seq).alias("s"))
    last_start = F.max(F.when(F.col("_start"), pos)).over(before)
    last_end = F.max(F.when(F.col("_end"), pos)).over(before)
    marked = placed.withColumn("_ls", last_start).withColumn("_le", last_end).where(F.col(_OWN) & F.col("_end"))
    completes = (
        F.col("_ls").isNotNull()
        & (F.col("_le").isNull() | (F.col("_ls") > F.col("_le")))
        & (F.col(_T) - F.col("_ls.t") < F.lit(period_us))
    )
    return marked.where(~completes).select(*df.columns)
