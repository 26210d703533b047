"""Late views that a stream counts or drops, and URL streams on an ordered log."""

import datetime as dt

from pyspark.sql import functions as F

from eventlens.functions.parsing import access_log_fields
from eventlens.plans import access, streams
from eventlens.sources.replay import END_TIME
from eventlens.streaming.windowed import stream_window_counts

START = 1_764_000_000  # on a window's edge
SCHEMA = "topic string, partition int, offset long, kafka_time timestamp, value string"


def test_late_views_are_counted_until_their_windows_close(spark, tmp_path):
    # Made-up views, one each 30 seconds; item 98 is a minute behind at the start, item 99 five hours at the end.
    views = [(7, START + 30 * i) for i in range(800)]
    views.insert(5, (98, START + 60))
    views.insert(len(views) - 2, (99, START + 6000))
    arrival = dt.datetime(2025, 12, 1)
    rows = [("HotItem", 0, i, arrival + dt.timedelta(seconds=i), f"1,{item},5,pv,{t}") for i, (item, t) in enumerate(views)]
    rows.append(("HotItem", 0, len(rows), arrival, "broken"))
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(f"{tmp_path}/behavior_feed.parquet")
    got = streams.stream_late_data(spark, str(tmp_path), out=f"{tmp_path}/out", restart_after=2).collect()
    assert len(got) == 24
    assert {(r.item_id, r.views, r.late_views, r.late_counted, r.late_dropped) for r in got} == {(98, 1, 1, 1, 0), (99, 1, 1, 0, 1)}


def test_a_late_view_counts_only_in_windows_that_are_open(spark, tmp_path):
    # Made-up views, one each 30 seconds. Soon after the second slice begins, item 98 is half an hour behind and item 99 two hours.
    clock = START + 30 * 400
    views = [(7, START + 30 * i) for i in range(800)]
    views[410:410] = [(98, clock - 1800), (99, clock - 7200)]
    rows = [(1, item, 5, "pv", t) for item, t in views]
    schema = "user_id long, item_id long, category_id int, behavior string, ts long"
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{tmp_path}/user_behavior.parquet")
    got = streams.stream_sliding_counts(spark, str(tmp_path), out=f"{tmp_path}/out", slices=2, restart_after=1)
    counts = {(r.item_id, r.end): r.cnt for r in got.selectExpr("item_id", "unix_seconds(window_end) AS end", "cnt").collect()}
    assert {end for item, end in counts if item == 98} == set(range(clock, clock + 1801, 300))
    assert not [item for item, _ in counts if item == 99]
    assert sum(n for (item, _), n in counts.items() if item == 7) == 12 * 800
    # A view waits for its windows in one row, not in one for each window.
    assert 0 < spark.read.parquet(f"{tmp_path}/out/panes").where("item_id = 7").groupBy("batch").count().agg(F.max("count")).first()[0] <= 80


def test_each_view_is_read_once(spark, tmp_path):
    # Made-up views, one each minute, and two that have no time or no item.
    views = spark.range(200).select((F.col("id") % 5).alias("item_id"), F.timestamp_seconds(START + 60 * F.col("id")).alias("event_time"))
    odd = spark.createDataFrame([(1, None), (None, dt.datetime(2025, 11, 24, 16, 0))], "item_id long, event_time timestamp")
    views.union(odd).coalesce(1).write.parquet(f"{tmp_path}/feed")
    windows = []
    start = stream_window_counts(spark.readStream.schema(views.schema).parquet(f"{tmp_path}/feed"), f"{tmp_path}/out", ["item_id"], "60 minutes", "5 minutes",
                                 lambda counts, batch_id: windows.append((batch_id, counts.count())))
    query = start()
    try:
        query.processAllAvailable()
        # The batch without rows comes after the first, and writes the windows that have ended.
        query.processAllAvailable()
        read = [p["numInputRows"] for p in query.recentProgress]
    finally:
        query.stop()
    assert sum(read) == 202
    assert [batch for batch, _ in windows] == [0, 1] and windows[0][1] == 0 < windows[1][1]


def test_only_late_views_are_dropped(spark, data_dir, tmp_path):
    got = streams.stream_late_data(spark, str(data_dir / "odd"), out=f"{tmp_path}/out").collect()
    assert got and all(r.late_counted >= 0 and r.late_dropped >= 0 for r in got)
    assert all(r.late_counted + r.late_dropped == r.late_views <= r.views for r in got)


def test_url_streams_equal_their_batch_jobs_on_an_ordered_log(spark, data_dir, tmp_path):
    lines = spark.read.parquet(str(data_dir / "odd" / "access_lines.parquet"))
    placed = lines.select("value", *access_log_fields("value")).where("reason IS NULL")
    placed.coalesce(1).sortWithinPartitions("event_time").select("value").write.parquet(f"{tmp_path}/access_lines.parquet")
    folder = str(tmp_path)
    want = access.url_window_counts(spark, folder)
    got = streams.url_window_counts_stream(spark, folder, out=f"{folder}/counts", restart_after=2)
    assert want.count() > 1000 and got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()
    want = access.hot_urls_from_log(spark, folder)
    got = streams.job_hot_urls_stream(spark, folder, out=f"{folder}/ranking")
    assert want.count() > 1000 and got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()


def test_streamed_requests_are_parsed_once(spark):
    lines = spark.createDataFrame([("broken", None)], f"value string, {END_TIME} long")
    for rows in streams._requests(lines):
        plan = rows._jdf.queryExecution().optimizedPlan().toString()
        assert not [step for step in plan.splitlines() if "Filter" in step and "split(" in step]
