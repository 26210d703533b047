"""Per-key stateful rules over streams: burst alarms, consecutive failures, rolling thresholds and
order timeouts, with ``applyInPandasWithState`` and event-time timeouts.

Rows of one micro-batch arrive unordered, and a later batch may still bring rows that precede
some of them in ``(event time, seq)`` order. Rows are therefore buffered until the
watermark passes them: rows at or before the watermark can no longer be preceded by a row
that is not late, so they are released in order and fed to their key's rule together with the rule's
own deadlines that fall due.

Keys are dealt to ``GROUPS`` groups by their hash, and a group's keys share one entry of state: calling Python
costs far more than a row, and most keys have only a few rows in a batch. The group's event-time timeout
is set to its earliest buffered row or pending deadline, so it is woken exactly when something becomes due.
Buffered rows are kept as Arrow columns, what the rules remember of each key as a small
JSON document, and both are removed once a group has nothing pending.

Rules that only look at some events (failures; creates and pays) receive only those, so keys
with nothing relevant cost nothing; the watermark follows all events, so a quiet rule's results
don't wait for its next relevant event.

All times inside the functions are epoch milliseconds, the unit of Spark's watermark.
"""

from __future__ import annotations

import json
from collections import deque
from collections.abc import Callable, Generator, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from eventlens.functions.times import duration_micros
from eventlens.session import ship_by_value
from eventlens.streaming.windowed import ASCENDING_DELAY, keep_after_watermark, with_event_time_watermark

ship_by_value(__name__)

STATE_SCHEMA = "pending binary, rule string"

# Groups of keys that share an entry of state.
GROUPS = 512

# Rows that a rule takes from the buffer, or gives out, at a time.
CHUNK_ROWS = 10_000

# Python workers take timestamps of the years 1678 to 2261. The clock stops at these bounds, so events of
# later years wait for a watermark that doesn't come, and end no job.
CLOCK_SECONDS = 9_200_000_000


def _packed(rows: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, rows.schema) as writer:
        writer.write_table(rows)
    return sink.getvalue().to_pybytes()


def _in_order(parts: list[pa.Table]) -> pa.Table:
    """All rows in ``(key, time, seq)`` order, repeated deliveries of an event once."""
    rows = pa.concat_tables(parts, promote_options="permissive")
    order = rows.column_names[:3]
    rows = rows.sort_by([(name, "ascending") for name in order]).combine_chunks()
    if len(rows) < 2:
        return rows
    differs = [pc.not_equal(rows[name].slice(1), rows[name].slice(0, len(rows) - 1)).to_numpy() for name in order]
    return rows.filter(pa.array(np.r_[True, np.logical_or.reduce(differs)]))


def _apply(pdfs: Iterator[pd.DataFrame], state, rule: Callable[[Iterator[tuple], object, int], Generator],
           out_columns: list[str]) -> Iterator[pd.DataFrame]:
    """Common loop of every rule: buffer rows, release those at or before the watermark, run the rule for each key, persist.

    A busy key's rows are kept as compact columns, and only ``CHUNK_ROWS`` of them are Python objects at a time.
    """
    parts, memories = [], {}
    if state.exists:
        pending, text = state.get
        parts = [pa.ipc.open_stream(pending).read_all()] if pending else []
        memories = {key: (memory, due) for key, memory, due in json.loads(text)}
    parts += [pa.Table.from_pandas(pdf, preserve_index=False).replace_schema_metadata() for pdf in pdfs if len(pdf)]
    wm = state.getCurrentWatermarkMs()
    ready = waiting = None
    if parts:
        rows = _in_order(parts)
        passed = pc.less_equal(rows.column(1), wm)
        ready, waiting = rows.filter(passed), rows.filter(pc.invert(passed))

    def released() -> Iterator[tuple]:
        for start in range(0, len(ready) if ready else 0, CHUNK_ROWS):
            key, *others = (column.to_pylist() for column in ready.slice(start, CHUNK_ROWS).columns)
            yield from zip(key, zip(*others))

    def results() -> Iterator[tuple]:
        def run(key, events):
            memory, due = yield from rule(events, memories.pop(key, (None, None))[0], wm)
            if due is not None:
                kept.append((key, memory, due))

        for key, own in groupby(released(), key=itemgetter(0)):
            for result in run(key, map(itemgetter(1), own)):
                yield key, *result
        for key in [key for key, (_, due) in memories.items() if due <= wm]:
            for result in run(key, iter(())):
                yield key, *result

    kept, outputs = [], []
    for result in results():
        outputs.append(result)
        if len(outputs) == CHUNK_ROWS:
            yield pd.DataFrame(outputs, columns=out_columns)
            outputs = []
    kept += [(key, memory, due) for key, (memory, due) in memories.items()]
    wake = [due for _, _, due in kept] + ([pc.min(waiting.column(1)).as_py()] if waiting else [])
    if wake:
        state.update((_packed(waiting) if waiting else None, json.dumps(kept)))
        state.setTimeoutTimestamp(max(min(wake), wm + 1))
    elif state.exists:
        state.remove()
    if outputs:
        yield pd.DataFrame(outputs, columns=out_columns)


# ---------------------------------------------------------------- rules
# A rule is a generator. It takes rows (time_ms, seq, flag...) as selected by the Spark-side wrappers below, what it
# remembers and the watermark, yields its results, and returns what to remember and when something falls due.

def burst_rule(period_ms: int, min_count: int):
    """Buffered burst alarm: every event arms a timer ``period`` later; any firing timer drains the buffer."""
    def rule(ready, memory, wm):
        count, timers = memory or (0, [])
        timers = deque(timers)  # in order, as the events are; equal ones fire together

        def fired(limit):
            nonlocal count
            while timers and timers[0] <= limit:
                due = timers.popleft()
                if count >= min_count:
                    yield due, count
                count = 0

        for t, *_ in ready:
            yield from fired(t - 1)  # an event at a timer's instant joins the buffer first
            count += 1
            if not timers or timers[-1] < t + period_ms:
                timers.append(t + period_ms)
        yield from fired(wm)
        return ([count, list(timers)] if timers or count else None), (timers[0] if timers else None)
    return rule


def consecutive_rule(period_ms: int):
    """Strict pairs: an event matching ``a`` whose very next event matches ``b`` less than ``period`` later.

    Rows are ``(t, seq, a, b, *carry)``; the output carries the first event's ``carry`` values.
    """
    def rule(ready, memory, wm):
        prev = memory
        for r in ready:
            if prev is not None and prev[2] and r[3] and r[0] - prev[0] < period_ms:
                yield *prev[4:], prev[0], r[0], prev[1], r[1]
            prev = r
        if prev is not None and (not prev[2] or prev[0] + period_ms <= wm):
            prev = None
        return prev, (prev[0] + period_ms if prev is not None else None)
    return rule


def rolling_rule(period_ms: int, min_count: int):
    """Flag each event with at least ``min_count`` events of its key in ``[t - period, t]`` (equal times included)."""
    def rule(ready, memory, wm):
        recent = deque(memory or [])  # times with their numbers of events
        count = sum(n for _, n in recent)
        for t, group in groupby(ready, key=lambda r: r[0]):
            seqs = [r[1] for r in group]
            while recent and recent[0][0] < t - period_ms:
                count -= recent.popleft()[1]
            count += len(seqs)
            recent.append([t, len(seqs)])
            if count >= min_count:
                yield from ((seq, t, count) for seq in seqs)
        while recent and recent[0][0] < wm - period_ms:
            recent.popleft()
        return (list(recent) or None), (recent[0][0] + period_ms if recent else None)
    return rule


def followed_by_rule(period_ms: int, success: str, timeout: str):
    """Relaxed ``start`` then ``end``: each pending start is completed by the next end event less than
    ``period`` later, or times out at start + ``period`` (an end at exactly that instant is too late).

    Rows are ``(t, seq, is_start, is_end)``.
    """
    def rule(ready, memory, wm):
        starts = deque(memory or [])

        def expired(limit):
            while starts and starts[0][0] + period_ms <= limit:
                t, seq = starts.popleft()
                yield seq, t, timeout, t + period_ms

        for t, seq, is_start, is_end in ready:
            yield from expired(t)
            if is_end:
                yield from ((s, at, success, t) for at, s in starts)
                starts.clear()
            elif is_start:
                starts.append([t, seq])
        yield from expired(wm)
        return (list(starts) or None), (starts[0][0] + period_ms if starts else None)
    return rule


# ---------------------------------------------------------------- Spark-side wrappers

def _run(stream: DataFrame, key: str, columns: list, rule, out_columns: list[str], out_schema: str,
         time_col: str = "event_time", delay: str = ASCENDING_DELAY, where: F.Column | None = None) -> DataFrame:
    """Rows without a key take no part, but move the watermark."""
    clock = F.least(F.greatest(time_col, F.timestamp_seconds(F.lit(-CLOCK_SECONDS))), F.timestamp_seconds(F.lit(CLOCK_SECONDS)))
    timed = with_event_time_watermark(stream.withColumn("_clock", clock), "_clock", delay)
    has_key = F.col(key).isNotNull()
    relevant = timed.where(keep_after_watermark(has_key if where is None else has_key & where, "_clock"))
    group = F.pmod(F.hash(key), F.lit(GROUPS)).alias("_group")
    prepared = relevant.select(group, key, F.unix_millis(time_col).alias("_ms"), *columns, "_clock")

    def fn(_, pdfs, state):
        yield from _apply((pdf.drop(columns=["_group", "_clock"]) for pdf in pdfs), state, rule, [key, *out_columns])

    return prepared.groupBy("_group").applyInPandasWithState(
        fn, out_schema, STATE_SCHEMA, "append", GroupStateTimeout.EventTimeTimeout)


def _ms(period) -> int:
    return duration_micros(period) // 1000


def stream_bursts(stream: DataFrame, key: str, is_hit: F.Column, period, min_count: int = 2, seq: str = "event_id") -> DataFrame:
    """Streaming burst alarm: ``key, alert_time, cnt`` once the watermark passes each alert's drain time."""
    key_type = stream.schema[key].dataType.simpleString()
    raw = _run(stream, key, [F.col(seq), F.lit(True).alias("_hit")],
               burst_rule(_ms(period), min_count),
               ["_alert_ms", "cnt"], f"{key} {key_type}, _alert_ms long, cnt long", where=is_hit)
    return raw.select(key, F.timestamp_millis("_alert_ms").alias("alert_time"), "cnt")


def stream_rolling(stream: DataFrame, key: str, is_hit: F.Column, period, min_count: int = 2, seq: str = "event_id") -> DataFrame:
    """Streaming rolling threshold: ``key, <seq>, event_time, cnt`` for each flagged event."""
    key_type = stream.schema[key].dataType.simpleString()
    raw = _run(stream, key, [F.col(seq), F.lit(True).alias("_hit")],
               rolling_rule(_ms(period), min_count),
               [seq, "_t_ms", "cnt"], f"{key} {key_type}, {seq} long, _t_ms long, cnt long", where=is_hit)
    return raw.select(key, seq, F.timestamp_millis("_t_ms").alias("event_time"), "cnt")


def stream_next_within(stream: DataFrame, key: str, first: F.Column, second: F.Column, period, carry: list[str],
                       seq: str = "event_id") -> DataFrame:
    """Streaming strict pairs: ``key, *carry, first_time, second_time, first_<seq>, second_<seq>``."""
    key_type = stream.schema[key].dataType.simpleString()
    carry_types = ", ".join(f"{c} {stream.schema[c].dataType.simpleString()}" for c in carry)
    cols = [F.col(seq), F.coalesce(first, F.lit(False)).alias("_a"), F.coalesce(second, F.lit(False)).alias("_b"),
            *[F.col(c) for c in carry]]
    out_cols = [*carry, "_first_ms", "_second_ms", f"first_{seq}", f"second_{seq}"]
    schema = f"{key} {key_type}, {carry_types}, _first_ms long, _second_ms long, first_{seq} long, second_{seq} long"
    raw = _run(stream, key, cols, consecutive_rule(_ms(period)), out_cols, schema)
    return raw.select(key, *carry, F.timestamp_millis("_first_ms").alias("first_time"),
                      F.timestamp_millis("_second_ms").alias("second_time"), f"first_{seq}", f"second_{seq}")


def stream_followed_by(stream: DataFrame, key: str, start: F.Column, end: F.Column, period,
                       success: str = "buy success", timeout: str = "timeout", seq: str = "event_id") -> DataFrame:
    """Streaming outcomes of start events: ``key, start_<seq>, start_time, result, result_time``."""
    key_type = stream.schema[key].dataType.simpleString()
    cols = [F.col(seq), F.coalesce(start, F.lit(False)).alias("_s"), F.coalesce(end, F.lit(False)).alias("_e")]
    raw = _run(stream, key, cols, followed_by_rule(_ms(period), success, timeout),
               ["_start_seq", "_start_ms", "result", "_result_ms"],
               f"{key} {key_type}, _start_seq long, _start_ms long, result string, _result_ms long", where=start | end)
    return raw.select(key, F.col("_start_seq").alias(f"start_{seq}"), F.timestamp_millis("_start_ms").alias("start_time"),
                      "result", F.timestamp_millis("_result_ms").alias("result_time"))
