"""Sessions, next items, retention, orders after alarms, text import and the streamed order summary."""

import datetime as dt
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from eventlens.functions.parsing import behavior_fields, parse_lines
from eventlens.plans import orders, streams
from eventlens.plans.imports import import_text_files, reject_unusual_years
from eventlens.plans.visits import next_items_from, retention_from, session_funnel_from

from .compare import spark_rows

HALF_HOUR = 1800
DAY = 86_400


@pytest.fixture(scope="module")
def rows():
    """Made-up behaviour: steps of many lengths, ties, repeated rows, nulls and sessions over midnight."""
    rng = random.Random(5)
    out = []
    for user in range(12):
        t = rng.randrange(DAY)
        for _ in range(150):
            t += rng.choice([0, 1, 600, HALF_HOUR - 1, HALF_HOUR - 1, HALF_HOUR, 20_000])
            out.append((user, rng.choice([1, 2, 3, 4, None]), rng.choice(["pv", "pv", "cart", "buy", " pv", None]), t))
    return out + out[::7]


@pytest.fixture(scope="module")
def events(spark, rows):
    raw = spark.createDataFrame(rows, "user_id long, item_id long, behavior string, ts long")
    return raw.withColumn("event_time", F.timestamp_seconds("ts"))


def test_session_funnel(events, rows):
    by_user = defaultdict(list)
    for user, _, behavior, t in rows:
        by_user[user].append((t, behavior))
    want = set()
    for user, moments in by_user.items():
        moments.sort(key=lambda m: m[0])
        sessions = [[moments[0]]]
        for before, now in zip(moments, moments[1:]):
            if now[0] - before[0] >= HALF_HOUR:
                sessions.append([])
            sessions[-1].append(now)
        for session in sessions:
            since, reached = session[0][0], []
            for step in ("pv", "cart", "buy"):
                since = min((t for t, b in session if b == step and t >= since), default=float("inf"))
                reached.append(since < float("inf"))
            want.add((user, session[0][0], session[-1][0], *reached))
    got = session_funnel_from(events).select(
        "user_id", F.unix_seconds("session_start"), F.unix_seconds("session_end"), "viewed", "carted", "purchased").collect()
    assert {tuple(r) for r in got} == want and len(got) == len(want)
    assert any(s[2] // DAY > s[1] // DAY and s[5] for s in want)


def test_next_viewed_items(events, rows):
    by_user = defaultdict(set)
    for user, item, behavior, t in rows:
        if behavior == "pv" and item is not None:
            by_user[user].add((t, item))
    steps = Counter()
    for views in by_user.values():
        views = sorted(views)
        steps.update((a, b) for (s, a), (t, b) in zip(views, views[1:]) if a != b and t - s < HALF_HOUR)
    want = set()
    for item in {a for a, _ in steps}:
        ranked = sorted((-n, b) for (a, b), n in steps.items() if a == item)[:2]
        want |= {(item, rank, b, -n) for rank, (n, b) in enumerate(ranked, 1)}
    views = events.where("behavior = 'pv' AND item_id IS NOT NULL")
    assert {tuple(r) for r in next_items_from(views, n=2).collect()} == want and len(want) == 8


def test_retention(events, rows):
    days = defaultdict(set)
    for user, _, _, t in rows:
        days[user].add(t // DAY)
    sizes = Counter(min(d) for d in days.values())
    active = Counter((min(d), day - min(d)) for d in days.values() for day in d)
    want = {(dt.date(1970, 1, 1) + dt.timedelta(first), later, sizes[first], n, n / sizes[first])
            for (first, later), n in active.items()}
    assert {tuple(r) for r in retention_from(events).collect()} == want


def test_orders_after_alarms(spark):
    # Made-up alarms and orders at the bounds of the period, and user texts that are no plain number.
    alerts = spark.createDataFrame([(5, 0), (5, 100), (7, 50)], "user_id long, t long").select(
        "user_id", F.timestamp_seconds("t").alias("alert_time"), F.lit(2).alias("cnt"))
    creates = [("5", 1, 0), ("5", 2, DAY), ("5", 3, DAY + 1), ("5", 4, DAY + 101), ("5", 5, -1), ("05", 6, 100), (" 7", 7, 60), ("x", 8, 60)]
    outcomes = spark.createDataFrame(creates, "user_id string, create_event_id long, t long").select(
        "user_id", "create_event_id", F.timestamp_seconds("t").alias("create_time"), F.lit("timeout").alias("result"))
    got = orders.orders_after_alarms(outcomes, alerts).select("create_event_id", "alarms", F.unix_seconds("last_alert_time"))
    assert {tuple(r) for r in got.collect()} == {(1, 1, 0), (2, 2, 100), (3, 1, 100)}


def test_import_text_files(spark, tmp_path):
    # Made-up lines: carriage returns, an empty line, a year beyond 9999 and two days.
    (tmp_path / "views.csv").write_bytes(b"1,10,7,pv,86399\r\n1,10,7,pv,86400\n\nbroken\r\n1,10,7,pv,253402300800\n1,11,7,buy,86401")
    (tmp_path / "access.log").write_bytes(b"10.0.0.1 - - 24/11/2025:10:00:00 +0000 GET /a\r\n")
    report = import_text_files(spark, str(tmp_path / "views.csv"), str(tmp_path / "access.log"), str(tmp_path / "out"))
    got = {(r.source, str(r.day), r.lines) for r in report.collect()}
    assert got == {("behavior", "1970-01-01", 1), ("behavior", "1970-01-02", 2), ("behavior", "None", 3), ("access", "2025-11-24", 1)}
    assert {r.value for r in spark.read.parquet(f"{tmp_path}/out/behavior_rejects").collect()} == {"", "broken", "1,10,7,pv,253402300800"}
    assert spark.read.parquet(f"{tmp_path}/out/hot_urls").select("url").distinct().collect()[0].url == "/a"


def test_imported_lines_are_parsed_once(spark):
    lines = spark.createDataFrame([("1,10,7,pv,86399",)], "value string")
    for column in ("value", "event_time"):
        rejects = reject_unusual_years(parse_lines(lines, behavior_fields(), keep=["value"])).where("reason IS NOT NULL").select(column, "reason")
        plan = rejects._jdf.queryExecution().optimizedPlan().toString()
        assert not [step for step in plan.splitlines() if "Filter" in step and "split(" in step]


@pytest.mark.parametrize("restart", [None, 2])
def test_streamed_order_summary(spark, data_dir, tmp_path, restart):
    rows = spark.read.parquet(str(data_dir / "odd" / "order_events.parquet")).where("ts IS NOT NULL")
    rows.coalesce(1).sortWithinPartitions("ts", "event_id").write.parquet(f"{tmp_path}/order_events.parquet")
    got = streams.stream_order_outcome_summary(spark, str(tmp_path), out=f"{tmp_path}/out", restart_after=restart)
    want = orders.order_outcome_summary(spark, str(tmp_path))
    assert spark_rows(got) == spark_rows(want) and want.count() > 1


def test_a_login_alarm_needs_no_later_failure(spark, tmp_path):
    # Made-up attempts: two failures, then only successes of somebody else; no end marker follows.
    from eventlens.plans.logins import is_failure
    from eventlens.streaming.stateful import stream_bursts

    schema = "event_id long, user_id long, login_flag string, event_time timestamp"
    feed = str(tmp_path / "feed")

    def send(*attempts):
        rows = [(i, user, flag, dt.datetime.fromtimestamp(t, dt.timezone.utc)) for i, user, flag, t in attempts]
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(feed)

    send((1, 5, "400", 1000), (2, 5, "400", 1001))
    alerts = stream_bursts(spark.readStream.schema(schema).parquet(feed), "user_id", is_failure(), 2)
    query = alerts.writeStream.format("memory").queryName("alerts_after_successes").outputMode("append").start()
    try:
        query.processAllAvailable()
        send((3, 6, "200", 2000))
        query.processAllAvailable()
        assert spark.table("alerts_after_successes").count() == 1
    finally:
        query.stop()


def test_sessions_and_conversion_get_tasks_by_their_rows(spark, tmp_path, monkeypatch):
    from eventlens import session
    from eventlens.plans.behavior import item_conversion
    from eventlens.plans.visits import user_session_funnel

    kinds = F.element_at(F.array(*map(F.lit, ("pv", "cart", "buy"))), (F.col("id") % 3 + 1).cast("int"))
    rows = spark.range(600).select((F.col("id") % 7).alias("user_id"), (F.col("id") % 5).alias("item_id"), F.lit(1).alias("category_id"),
                                   kinds.alias("behavior"), (F.col("id") * 997).alias("ts"))
    rows.write.parquet(f"{tmp_path}/user_behavior.parquet")
    for query, steps in ((item_conversion, 1), (user_session_funnel, 2)):
        monkeypatch.setattr(session, "ROWS_PER_TASK", 1_000_000)
        few = sorted(query(spark, str(tmp_path)).collect())
        monkeypatch.setattr(session, "ROWS_PER_TASK", 10)
        many = query(spark, str(tmp_path))
        asked = 40 if query is item_conversion else 60
        assert many._jdf.queryExecution().executedPlan().toString().count(f", {asked}), REPARTITION_BY_NUM") == steps
        assert sorted(many.collect()) == few
