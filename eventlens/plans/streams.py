"""Streaming jobs: the hot-item, hot-URL, login and order jobs over event streams.

Each job takes a streaming DataFrame from a live source (a topic via
:func:`eventlens.sources.kafka.read_topic`, or new files) or, as here, from a replay of the
archived table in arrival order (:class:`eventlens.sources.replay.TableReplay`). State and
progress live in checkpoints under the job's output folder, and every sink is exactly once:
Spark's file sink, or ``foreachBatch`` writes to tables that know the batches they hold.
Windowed results are emitted once, when the watermark closes the window; a replay ends with
an end marker that flushes every open window and pending state.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventlens.functions.parsing import access_log_fields, behavior_fields, parsed_once
from eventlens.functions.reports import item_report as render_item_report
from eventlens.functions.reports import login_alert_text as render_alert_text
from eventlens.functions.reports import url_report as render_url_report
from eventlens.functions.times import MAX_EPOCH_SECONDS, MICROS_PER_SECOND, micros, utc_day
from eventlens.operators.conform import conform_behavior, login_events, order_events
from eventlens.operators.windows import sliding_window_counts
from eventlens.plans.access import URL_WINDOW
from eventlens.plans.behavior import is_view
from eventlens.plans.feed import feed_views
from eventlens.plans.logins import is_failure
from eventlens.plans.orders import PAID, TIMED_OUT, TIMEOUT, is_type
from eventlens.session import run_dir
from eventlens.sources.replay import END_AFTER_SECONDS, END_TIME, TableReplay
from eventlens.sources.tables import read_lines, read_table
from eventlens.streaming.runner import (
    batch_sink, batch_writer, file_sink, read_batches, run_replay,
)
from eventlens.streaming.stateful import stream_bursts, stream_followed_by, stream_next_within, stream_rolling
from eventlens.streaming.windowed import (
    rank_closed_windows, stream_pane_counts, stream_window_counts, window_writer, with_event_time_watermark,
)

ITEM_WINDOW = {"size": "60 minutes", "slide": "5 minutes"}
SLICES = None  # as many as the table's size asks for

# Columns of tables that streams write.
ITEM_RANKING = "window_end timestamp, rank int, item_id bigint, cnt bigint"
URL_RANKING = "window_end timestamp, rank int, url string, cnt bigint"
ITEM_COUNTS = "window_end timestamp, item_id bigint, cnt bigint"
URL_COUNTS = "window_end timestamp, url string, cnt bigint"
ALERTS = "user_id bigint, alert_time timestamp, cnt bigint"
OUTCOMES = "user_id string, create_event_id bigint, create_time timestamp, result string, result_time timestamp"
DAILY_OUTCOMES = "day date, creates bigint, paid bigint, timed_out bigint"


def _seconds(event_time: Column) -> Column:
    return F.floor(micros(event_time) / MICROS_PER_SECOND)


def table_time() -> Column:
    return F.when(F.col("ts").between(-MAX_EPOCH_SECONDS, MAX_EPOCH_SECONDS), F.col("ts"))


def line_time() -> Column:
    return _seconds(behavior_fields("value")[4])


def log_time() -> Column:
    return _seconds(access_log_fields("value")[2])


# End markers: records of each source's shape at the given second, under a key no real record uses.


def behavior_end(at: int) -> list[dict]:
    return [{"user_id": -1, "item_id": -1, "category_id": -1, "behavior": "pv", "ts": at}]


def feed_end(at: int) -> list[dict]:
    return [{"topic": "HotItem", "partition": -1, "offset": -1, "value": f"-1,-1,-1,pv,{at}"}]


def access_end(at: int) -> list[dict]:
    """Log times end with the year 9999, so these markers carry theirs apart. The second closes the first one's pane."""
    return [{END_TIME: at}, {END_TIME: at + END_AFTER_SECONDS}]


def login_end(at: int) -> list[dict]:
    return [{"event_id": -1, "user_id": -1, "login_flag": "400", "ts": at}]


def order_end(at: int) -> list[dict]:
    return [{"event_id": -1, "user_id": "", "event_type": "create", "ts": at}]


def _replay(spark, folder, table, out, slices, time: Column, end: Callable[[int], list[dict]], order_by=None) -> TableReplay:
    return TableReplay(spark, read_table(spark, folder, table), f"{out}/replay", slices, order_by, time, end)


def stream_sliding_counts(spark: SparkSession, folder: str, out: str | None = None, slices: int | None = SLICES,
                          restart_after: int | None = None) -> DataFrame:
    """Page views per item and 60-minute window sliding by 5 minutes, each closed window appended once."""
    out = out or run_dir(spark, "stream_sliding_counts")
    replay = _replay(spark, folder, "user_behavior", out, slices, table_time(), behavior_end)
    run_replay(replay, [_item_windows(conform_behavior(replay.stream()), out, _counts_writer(out))], restart_after)
    return read_batches(spark, f"{out}/counts", ITEM_COUNTS)


def _item_windows(behavior: DataFrame, out: str, write: Callable[[DataFrame, int], None]) -> Callable[[], StreamingQuery]:
    return stream_window_counts(behavior, out, ["item_id"], **ITEM_WINDOW, write=write, where=is_view())


def _counts_writer(out: str) -> Callable[[DataFrame, int], None]:
    return batch_writer(lambda counts: {f"{out}/counts": counts})


def _ranking_writer(out: str, key: str, n: int, render) -> Callable[[DataFrame, int], None]:
    # The writer caches what both tables are made of: the ranking, not the counts of all keys.
    write = batch_writer(lambda ranked: {f"{out}/ranking": ranked, f"{out}/reports": render(ranked)})
    return lambda counts, batch_id: write(rank_closed_windows(counts, key, n), batch_id)


def job_hot_items_stream(spark: SparkSession, folder: str, out: str | None = None, slices: int | None = SLICES,
                         restart_after: int | None = None, n: int = 3) -> DataFrame:
    """Hot items from the HotItem feed as a stream, in broker arrival order; each window ranked once.

    Bad records go to ``out/rejects`` with partition and offset; rankings and their text reports
    are appended per micro-batch to ``out/ranking`` and ``out/reports``.
    """
    out = out or run_dir(spark, "job_hot_items_stream")
    replay = _replay(spark, folder, "behavior_feed", out, slices, line_time(), feed_end, "kafka_time")
    parsed = replay.stream().select("partition", "offset", "value", *behavior_fields("value"))
    rejects = parsed.where(F.col("reason").isNotNull()).select("partition", "offset", "value", "reason")
    valid = parsed.where(F.col("reason").isNull())
    run_replay(replay, [
        file_sink(rejects, f"{out}/rejects", f"{out}/checkpoints/rejects"),
        _item_windows(valid, out, _ranking_writer(out, "item_id", n, render_item_report)),
    ], restart_after)
    return read_batches(spark, f"{out}/ranking", ITEM_RANKING)


def stream_late_data(spark: SparkSession, folder: str, out: str | None = None, slices: int | None = SLICES,
                     restart_after: int | None = None) -> DataFrame:
    """Which late page views of the HotItem feed a sliding-window stream still counts, and which it drops.

    The feed runs through the hourly counts of :func:`stream_sliding_counts`, with no lateness allowed. What the
    closed windows lack against a count of the whole feed was dropped. One row per window and
    item with a view that arrived behind a later one: ``window_end, item_id, views, late_views, late_counted,
    late_dropped``.
    """
    out = out or run_dir(spark, "stream_late_data")
    replay = _replay(spark, folder, "behavior_feed", out, slices, line_time(), feed_end, "kafka_time")
    valid = replay.stream().select(*behavior_fields("value")).where(F.col("reason").isNull())
    run_replay(replay, [_item_windows(valid, out, _counts_writer(out))], restart_after)
    cnt = F.col("cnt")
    arrived = sliding_window_counts(feed_views(spark, folder), ["item_id", "behind"]).groupBy("window_end", "item_id").agg(
        F.sum(cnt).alias("views"), F.sum(F.when(F.col("behind"), cnt).otherwise(0)).alias("late_views"))
    counted = read_batches(spark, f"{out}/counts", ITEM_COUNTS).withColumnRenamed("cnt", "counted")
    dropped = F.col("views") - F.coalesce("counted", F.lit(0))
    return (arrived.where(F.col("late_views") > 0)
            .join(counted, ["window_end", "item_id"], "left")
            .select("window_end", "item_id", "views", "late_views", (F.col("late_views") - dropped).alias("late_counted"),
                    dropped.alias("late_dropped")))


def _requests(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """A stream's valid requests, tolerating 1 second of disorder, and its other lines. End markers are requests without a URL."""
    end = F.timestamp_seconds(END_TIME)
    parsed = parsed_once(lines.select("value", END_TIME, *access_log_fields("value")))
    rejects = parsed.where(F.col("reason").isNotNull() & end.isNull()).select("value", "reason")
    valid = parsed.where(F.col("reason").isNull() | end.isNotNull()).withColumn("event_time", F.coalesce(end, "event_time"))
    return with_event_time_watermark(valid, delay="1 second"), rejects


def _url_windows(requests: DataFrame, out: str, write: Callable[[DataFrame, int], None]) -> Callable[[], StreamingQuery]:
    panes = stream_pane_counts(requests, ["url"], **URL_WINDOW)
    writer = window_writer(f"{out}/panes", ["url"], **URL_WINDOW, write=lambda counts, batch_id: write(counts.where(F.col("url").isNotNull()), batch_id))
    return batch_sink(panes, f"{out}/checkpoints/panes", writer)


def _hot_url_queries(lines: DataFrame, out: str, n: int) -> list[Callable[[], StreamingQuery]]:
    requests, rejects = _requests(lines)
    return [file_sink(rejects, f"{out}/rejects", f"{out}/checkpoints/rejects"), _url_windows(requests, out, _ranking_writer(out, "url", n, render_url_report))]


def job_hot_urls_stream(spark: SparkSession, folder: str, out: str | None = None, slices: int | None = SLICES,
                        restart_after: int | None = None, n: int = 5) -> DataFrame:
    """Busiest URLs from the access log as a stream, tolerating 1 second of disorder; each window ranked once."""
    out = out or run_dir(spark, "job_hot_urls_stream")
    replay = _replay(spark, folder, "access_lines", out, slices, log_time(), access_end)
    run_replay(replay, _hot_url_queries(replay.stream(), out, n), restart_after)
    return read_batches(spark, f"{out}/ranking", URL_RANKING)


def follow_hot_urls(spark: SparkSession, log_folder: str, out: str, n: int = 5) -> list[StreamingQuery]:
    """Rank the busiest URLs of access log files as they appear in ``log_folder``, until the returned queries are stopped.

    Started again with the same ``out``, it goes on where it stopped: each file is read once and each
    window ranked once. ``read_batches(spark, f"{out}/ranking", URL_RANKING)`` gives the rankings so far.
    """
    lines = read_lines(spark, log_folder, stream=True).withColumn(END_TIME, F.lit(None).cast("long"))
    return [start() for start in _hot_url_queries(lines, out, n)]


def url_window_counts_stream(spark: SparkSession, folder: str, out: str | None = None, slices: int | None = SLICES,
                             restart_after: int | None = None) -> DataFrame:
    """Requests per URL and 10-minute window sliding by 5 seconds over the access log as a stream.

    Event time tolerates 1 second of disorder; each complete (window, URL) count is written once.
    """
    out = out or run_dir(spark, "url_window_counts_stream")
    replay = _replay(spark, folder, "access_lines", out, slices, log_time(), access_end)
    run_replay(replay, [_url_windows(_requests(replay.stream())[0], out, _counts_writer(out))], restart_after)
    return read_batches(spark, f"{out}/counts", URL_COUNTS)


def _login_stream(spark, folder, out, slices):
    replay = _replay(spark, folder, "login_events", out, slices, table_time(), login_end)
    return replay, login_events(replay.stream())


def job_login_alarm_stream(spark: SparkSession, folder: str, out: str | None = None, slices: int | None = SLICES,
                           restart_after: int | None = None, period: int = 2) -> DataFrame:
    """Failed-login burst alarm over a stream; alerts and their sentences are appended per micro-batch."""
    out = out or run_dir(spark, "job_login_alarm_stream")
    replay, events = _login_stream(spark, folder, out, slices)
    alerts = stream_bursts(events, "user_id", is_failure(), period)
    writer = batch_writer(lambda b: {f"{out}/alerts": b, f"{out}/messages": render_alert_text(b, period)})
    run_replay(replay, [batch_sink(alerts, f"{out}/checkpoints/alerts", writer)], restart_after)
    return read_batches(spark, f"{out}/alerts", ALERTS)


def job_login_consecutive_stream(spark: SparkSession, folder: str, out: str | None = None, slices: int | None = SLICES,
                                 restart_after: int | None = None, period: int = 2) -> DataFrame:
    """Consecutive-failure alarm over a stream; each user's last event is kept in checkpointed state."""
    out = out or run_dir(spark, "job_login_consecutive_stream")
    replay, events = _login_stream(spark, folder, out, slices)
    pairs = stream_next_within(events, "user_id", is_failure(), is_failure(), period, ["ip", "login_flag"])
    run_replay(replay, [file_sink(pairs, f"{out}/matches", f"{out}/checkpoints/matches")], restart_after)
    return spark.read.parquet(f"{out}/matches")


def stream_login_rolling(spark: SparkSession, folder: str, out: str | None = None, slices: int | None = SLICES,
                         restart_after: int | None = None, period: int = 2, min_count: int = 2) -> DataFrame:
    """Streaming rolling failure rule: each failure with ``min_count`` failures of its user in the period up to it."""
    out = out or run_dir(spark, "stream_login_rolling")
    replay, events = _login_stream(spark, folder, out, slices)
    flags = stream_rolling(events, "user_id", is_failure(), period, min_count)
    run_replay(replay, [file_sink(flags, f"{out}/flags", f"{out}/checkpoints/flags")], restart_after)
    return spark.read.parquet(f"{out}/flags")


def _order_outcomes(spark, folder, out, slices, timeout):
    replay = _replay(spark, folder, "order_events", out, slices, table_time(), order_end)
    events = order_events(replay.stream())
    return replay, stream_followed_by(events, "user_id", is_type("create"), is_type("pay"), timeout).select(
        "user_id", F.col("start_event_id").alias("create_event_id"), F.col("start_time").alias("create_time"),
        "result", "result_time")


def stream_order_outcome_summary(spark: SparkSession, folder: str, out: str | None = None, slices: int | None = SLICES,
                                 restart_after: int | None = None, timeout: int = TIMEOUT) -> DataFrame:
    """Creates, paid and timed-out orders per day of creation, kept up to date while outcomes arrive.

    One stream appends outcomes to ``out/outcomes``, a second counts them; both keep their state in
    checkpoints. After each of its batches the second writes all days' counts to ``out/daily``,
    where they take the place of the counts before.
    """
    out = out or run_dir(spark, "stream_order_outcome_summary")
    replay, outcomes = _order_outcomes(spark, folder, out, slices, timeout)
    dated = outcomes.withColumn("day", utc_day("create_time"))
    # An empty write split by day leaves a folder without files, which the second stream can already follow.
    spark.createDataFrame([], dated.schema).write.partitionBy("day").parquet(f"{out}/outcomes")
    counts = spark.readStream.schema(dated.schema).parquet(f"{out}/outcomes").groupBy("day").agg(
        F.count(F.lit(1)).alias("creates"), F.count_if(F.col("result") == PAID).alias("paid"),
        F.count_if(F.col("result") == TIMED_OUT).alias("timed_out"))
    run_replay(replay, [
        file_sink(dated, f"{out}/outcomes", f"{out}/checkpoints/outcomes", partition_by=["day"]),
        batch_sink(counts, f"{out}/checkpoints/daily", batch_writer(lambda b: {f"{out}/daily": b}, replace=True), "complete"),
    ], restart_after)
    return read_batches(spark, f"{out}/daily", DAILY_OUTCOMES)


def job_order_timeout_stream(spark: SparkSession, folder: str, out: str | None = None, slices: int | None = SLICES,
                             restart_after: int | None = None, timeout: int = TIMEOUT) -> DataFrame:
    """Order outcomes over a stream: paid orders as they complete, timeouts once the watermark passes the deadline.

    Successes and timeouts are appended to two separate sinks, ``out/paid`` and ``out/timed_out``.
    """
    out = out or run_dir(spark, "job_order_timeout_stream")
    replay, outcomes = _order_outcomes(spark, folder, out, slices, timeout)
    writer = batch_writer(lambda b: {f"{out}/paid": b.where(F.col("result") == PAID),
                                     f"{out}/timed_out": b.where(F.col("result") == TIMED_OUT)})
    run_replay(replay, [batch_sink(outcomes, f"{out}/checkpoints/outcomes", writer)], restart_after)
    return read_batches(spark, f"{out}/paid", OUTCOMES).unionByName(read_batches(spark, f"{out}/timed_out", OUTCOMES))
