"""Values at the edge: extreme numbers, line ends, clock changes, busy users, far dates and several files."""

import datetime as dt
import time

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from eventlens.functions.parsing import behavior_fields
from eventlens.functions.times import MAX_EPOCH_SECONDS, ntz_as_utc, utc_text
from eventlens.operators.conform import login_events
from eventlens.operators.sequences import drain_bursts, rolling_counts
from eventlens.plans import access, behavior, logins, orders, streams
from eventlens.sources.replay import TableReplay

from .compare import spark_rows

LOWEST = -(2**63)


def test_extreme_times_and_line_ends_are_rejected(spark):
    # Made-up lines with a carriage return, a line break and the lowest number there is.
    lines = spark.createDataFrame([("1,2,3,pv,1511658000\r",), ("1,2,3,pv,1511658000\n",), (f"1,2,3,pv,{LOWEST}",), ("1,2,3,pv,1511658000",)], "value string")
    assert [r.reason is None for r in lines.select(*behavior_fields()).collect()] == [False, False, False, True]
    raw = spark.createDataFrame([(1, 1, "a", "400", LOWEST), (2, 1, "a", "400", 0)], "event_id long, user_id long, ip string, login_flag string, ts long")
    assert [r.event_id for r in login_events(raw).collect()] == [2]


def test_utc_text_through_a_clock_change(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        seconds = [1762061400, 1762065000, -1]
        times = spark.createDataFrame([(s,) for s in seconds], "s long").select("s", F.timestamp_seconds("s").alias("t"))
        rows = times.select(utc_text("t").alias("text"), "s").collect()
        assert [r.text for r in rows] == ["2025-11-02 05:30:00", "2025-11-02 06:30:00", "1969-12-31 23:59:59"]
        back = spark.createDataFrame([(r.text,) for r in rows], "text string").select(F.unix_seconds(ntz_as_utc(F.col("text").cast("timestamp_ntz"))).alias("s"))
        assert [r.s for r in back.collect()] == seconds
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_a_busy_users_events_take_linear_time(spark):
    def seconds(n):
        events = spark.range(n).select(F.lit(1).alias("user_id"), F.col("id").alias("event_id"), F.timestamp_micros(F.col("id") * (3_600_000_000 // n)).alias("event_time"))
        start = time.perf_counter()
        assert rolling_counts(events, ["user_id"], "6 hours").agg(F.max("cnt")).first()[0] == n
        assert drain_bursts(events, ["user_id"], "6 hours").first().cnt == n
        return time.perf_counter() - start

    seconds(1000)
    assert seconds(160_000) < 30


def test_text_files_as_input(spark, tmp_path):
    # Made-up lines in real text files.
    (tmp_path / "views.csv").write_text("1,10,7,pv,1511658000\n2,10,7,pv,1511658001\nbroken\n")
    (tmp_path / "access.log").write_text("10.0.0.1 - - 24/11/2025:10:00:00 +0000 GET /a\n10.0.0.2 - - 24/11/2025:10:00:01 +0000 GET /a\n")
    items = behavior.job_hot_items(spark, "", out=str(tmp_path / "items"), text_files=str(tmp_path / "views.csv"))
    assert {(r.item_id, r.cnt) for r in items.collect()} == {(10, 2)} and items.count() == 12
    urls = access.job_hot_urls(spark, "", out=str(tmp_path / "urls"), text_files=str(tmp_path / "access.log"))
    assert urls.agg(F.max("cnt")).first()[0] == 2


def ordered_copy(spark, data_dir, name, folder, then="event_id"):
    rows = spark.read.parquet(str(data_dir / "odd" / f"{name}.parquet")).where("ts IS NOT NULL")
    rows.coalesce(1).sortWithinPartitions("ts", then).write.parquet(f"{folder}/{name}.parquet")


@pytest.mark.parametrize("restart", [None, 2])
def test_streams_equal_their_batch_jobs_on_ordered_events(spark, data_dir, tmp_path, restart):
    folder = str(tmp_path)
    ordered_copy(spark, data_dir, "login_events", folder)
    ordered_copy(spark, data_dir, "order_events", folder)
    pairs = [
        (streams.job_login_alarm_stream, logins.job_login_alarm), (streams.job_login_consecutive_stream, logins.job_login_consecutive), (streams.job_order_timeout_stream, orders.job_order_timeout),
    ]
    for number, (stream, batch) in enumerate(pairs):
        got = spark_rows(stream(spark, folder, out=f"{folder}/s{number}", restart_after=restart))
        want = spark_rows(batch(spark, folder, out=f"{folder}/b{number}"))
        assert got == want and len(want) > 100


def test_streamed_counts_equal_batch_counts_on_ordered_events(spark, data_dir, tmp_path):
    folder = str(tmp_path)
    ordered_copy(spark, data_dir, "login_events", folder)
    ordered_copy(spark, data_dir, "user_behavior", folder, then="user_id")
    pairs = [(streams.stream_login_rolling, logins.login_failure_rolling), (streams.stream_sliding_counts, behavior.item_window_counts)]
    for number, (stream, batch) in enumerate(pairs):
        want = spark_rows(batch(spark, folder))
        assert spark_rows(stream(spark, folder, out=f"{folder}/s{number}", restart_after=2)) == want and len(want) > 100


def test_a_burst_after_2100_is_reported(spark, tmp_path):
    late = int(dt.datetime(2150, 1, 1, tzinfo=dt.timezone.utc).timestamp())
    # Made-up failures of one user.
    rows = [(1, 5, "a", "400", 1764000000), (2, 5, "a", "400", late), (3, 5, "a", "400", late + 1)]
    spark.createDataFrame(rows, "event_id long, user_id long, ip string, login_flag string, ts long").coalesce(1).write.parquet(f"{tmp_path}/login_events.parquet")
    assert streams.job_login_alarm_stream(spark, str(tmp_path), out=f"{tmp_path}/out").count() == 1


def test_several_files_are_replayed_in_row_order(spark, tmp_path):
    for name, low, high in (("a", 0, 10), ("b", 10, 5000), ("c", 5000, 5100)):
        spark.range(low, high).coalesce(1).write.parquet(f"{tmp_path}/table/part={name}")
    replay = TableReplay(spark, spark.read.parquet(f"{tmp_path}/table").drop("part"), f"{tmp_path}/replay", slices=5)
    pushed = []
    while not pushed or replay.push():
        pushed.append(spark.read.parquet(replay.feed).agg(F.count("*"), F.max("id")).first())
    # after each slice the feed holds the table's first rows, each once
    assert [n for n, _ in pushed] == [1020, 2040, 3060, 4080, 5100] and all(highest == n - 1 for n, highest in pushed)


def test_a_slice_reads_only_its_own_files(spark, tmp_path):
    for name in range(8):
        spark.range(100 * name, 100 * name + 100).coalesce(1).write.parquet(f"{tmp_path}/table/part={name}")
    replay = TableReplay(spark, spark.read.parquet(f"{tmp_path}/table").drop("part"), f"{tmp_path}/replay", slices=4)
    for number in range(4):
        read = replay.slice_rows(number)
        assert sorted(r.id for r in read.collect()) == list(range(200 * number, 200 * number + 200))
        scan = read._jdf.queryExecution().executedPlan().collectLeaves().head()
        # A slice that ends with a file also looks at the next one.
        assert scan.metrics().apply("numFiles").value() <= 3


def test_a_table_is_replayed_in_a_columns_order(spark, tmp_path):
    spark.range(1000).select(F.when(F.col("id") != 7, F.lit(1000) - F.col("id")).alias("at")).write.parquet(f"{tmp_path}/table")
    replay = TableReplay(spark, spark.read.parquet(f"{tmp_path}/table"), f"{tmp_path}/replay", slices=4, order_by="at")
    pushed = []
    while not pushed or replay.push():
        pushed.append(spark.read.parquet(replay.feed).agg(F.count("*"), F.max("at")).first())
    assert [n for n, _ in pushed][-1] == 1000 and len(pushed) == 4 and all(highest == n - 1 + (n > 993) for n, highest in pushed)


def test_extreme_times_end_no_job(spark, tmp_path):
    # Made-up events around one at each end of the time range, and a log line from the last day that a log can name.
    far = [9223372036854, -9223372036854, MAX_EPOCH_SECONDS, -MAX_EPOCH_SECONDS]
    folder, times = str(tmp_path), [1764000000, 1764000001, *far]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(times)], "n long, ts long").coalesce(1)
    known = F.lit(5).alias("user_id")
    rows.select(F.col("n").alias("event_id"), known, F.lit("a").alias("ip"), F.lit("400").alias("login_flag"), "ts").write.parquet(f"{folder}/login_events.parquet")
    rows.select(F.col("n").alias("event_id"), known.cast("string"), F.lit("create").alias("event_type"), "ts").write.parquet(f"{folder}/order_events.parquet")
    rows.select(known, F.lit(1).cast("long").alias("item_id"), F.lit(2).alias("category_id"), F.lit("pv").alias("behavior"), "ts").write.parquet(f"{folder}/user_behavior.parquet")
    rows.select(F.concat(F.lit("5,1,2,pv,"), "ts").alias("value")).write.parquet(f"{folder}/behavior_lines.parquet")
    log = [("10.0.0.1 - - 24/11/2025:10:00:00 +0000 GET /a",), ("10.0.0.1 - - 30/12/9999:10:00:00 +0000 GET /a",)]
    spark.createDataFrame(log, "value string").coalesce(1).write.parquet(f"{folder}/access_lines.parquet")
    assert behavior.job_hot_items(spark, folder).count() == behavior.job_hot_items_typed(spark, folder).count() == 36
    assert behavior.item_report(spark, folder).count() == 36 and access.job_hot_urls(spark, folder).count() == 240
    assert logins.job_login_alarm(spark, folder).count() == 1 and logins.login_failure_rolling(spark, folder).count() == 1
    assert logins.job_login_consecutive(spark, folder).count() == 1 and orders.job_order_timeout(spark, folder).count() == 4
    assert streams.job_hot_urls_stream(spark, folder, slices=1).count() == 240
    assert streams.url_window_counts_stream(spark, folder, slices=1).count() == 240
    assert streams.job_login_alarm_stream(spark, folder, slices=1).count() == 1


def test_a_busy_users_stream_runs_in_bounded_memory(spark, tmp_path):
    # Made-up failures of one user, a million within 1,000 seconds, all in one micro-batch.
    n = 1_000_000
    spark.range(n).select(F.col("id").alias("event_id"), F.lit(5).cast("long").alias("user_id"), F.lit("a").alias("ip"), F.lit("400").alias("login_flag"),
                          F.lit(1764000000) + F.floor(F.col("id") / 1000).alias("ts")).toDF("event_id", "user_id", "ip", "login_flag", "ts").write.parquet(f"{tmp_path}/login_events.parquet")
    folder = str(tmp_path)
    assert streams.stream_login_rolling(spark, folder, slices=1).agg(F.count("*"), F.max("cnt")).first() == (n, 3000)
    assert spark_rows(streams.job_login_alarm_stream(spark, folder, slices=1)) == spark_rows(logins.job_login_alarm(spark, folder))
    # Workers' buffers and chunks, far below what a million rows take as Python objects.
    assert max(peak_memory_mb(spark)) < 700


def peak_memory_mb(spark):
    """The most memory that each running Python worker has had."""
    def of_worker(batches):
        list(batches)
        import resource
        yield pa.RecordBatch.from_pydict({"mb": [resource.getrusage(resource.RUSAGE_SELF).ru_maxrss / 1024]})
    return [r.mb for r in spark.range(0, 64, 1, 64).mapInArrow(of_worker, "mb double").collect()]
