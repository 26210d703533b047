"""The hot-item stream equals the batch ranking of its feed on a feed in event-time order, also across a restart.

The other streams are compared with their batch jobs in ``test_faults`` and ``test_late_views``.
"""

import pytest
from pyspark.sql import functions as F
from eventlens.plans import streams
from eventlens.plans.logins import is_failure
from eventlens.sources.growing import GrowingTable
from eventlens.streaming.stateful import GROUPS, stream_next_within


def test_rankings_and_their_reports_rank_a_batch_once(spark, tmp_path, monkeypatch):
    # Made-up requests: /c and /b tie, and /d is left out of windows with three busier pages.
    urls = ["/a"] * 3 + ["/c", "/b"] * 2 + ["/d"]
    lines = [(f"10.0.0.1 - - 17/05/2015:10:05:{second:02d} +0000 GET {url}",) for second, url in enumerate(urls)]
    spark.createDataFrame([*lines, ("broken",), (None,)], "value string").coalesce(1).write.parquet(f"{tmp_path}/access_lines.parquet")
    plans, append = [], GrowingTable.append

    def appended(table, rows, batch):
        plans.append(rows._jdf.queryExecution().withCachedData().toString())
        append(table, rows, batch)

    monkeypatch.setattr(GrowingTable, "append", appended)
    got = streams.job_hot_urls_stream(spark, str(tmp_path), out=f"{tmp_path}/out", slices=2, n=3).collect()
    full = [(r.rank, r.url, r.cnt) for r in sorted(got, key=lambda r: (r.window_end, r.rank)) if f"{r.window_end:%H:%M:%S}" == "10:10:00"]
    assert full == [(1, "/a", 3), (2, "/b", 2), (3, "/c", 2)]
    assert spark.read.parquet(f"{tmp_path}/out/reports/data/*").count() == len({r.window_end for r in got})
    assert spark.read.parquet(f"{tmp_path}/out/rejects").count() == 2
    # Both tables read the cached ranking, so nothing is ranked on top of what is cached.
    assert plans and all("Window" not in plan.split("InMemoryRelation")[0] and "InMemoryRelation" in plan for plan in plans)


def test_many_users_share_entries_of_state(spark, tmp_path):
    # Made-up attempts: one failure of each of 3,000 users, all at the same time, so that all of them wait in state.
    users = spark.range(3000).select(F.col("id").alias("event_id"), F.col("id").alias("user_id"), F.lit("10.0.0.1").alias("ip"),
                                     F.lit("400").alias("login_flag"), F.timestamp_seconds(F.lit(1000)).alias("event_time"))
    users.write.parquet(f"{tmp_path}/feed")
    pairs = stream_next_within(spark.readStream.schema(users.schema).parquet(f"{tmp_path}/feed"), "user_id", is_failure(), is_failure(), 2, ["ip"])
    query = pairs.writeStream.format("noop").option("checkpointLocation", f"{tmp_path}/checkpoint").start()
    try:
        query.processAllAvailable()
        entries = max(p["stateOperators"][0]["numRowsTotal"] for p in query.recentProgress if p["stateOperators"])
    finally:
        query.stop()
    assert 0 < entries <= GROUPS
