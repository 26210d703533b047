"""Small hand-built inputs with known answers: window boundaries, ties, bad lines and the pattern edge cases."""

import datetime as dt

import pytest

from eventlens.functions.parsing import (ACCESS_COLUMNS, BEHAVIOR_COLUMNS, access_log_fields, behavior_fields,
                                         parse_lines, rejected_rows, valid_rows)
from eventlens.plans.access import hot_urls_from
from eventlens.plans.behavior import hot_items_from
from eventlens.plans.logins import burst_alerts_from, consecutive_failures_from, rolling_failures_from
from eventlens.plans.orders import outcomes_from

UTC = dt.timezone.utc


def ts(seconds):
    return dt.datetime.fromtimestamp(seconds, UTC).replace(tzinfo=None)


def lines(spark, values):
    return spark.createDataFrame([(v,) for v in values], "value string")


# Made-up behaviour lines for the test.
BEHAVIOR_LINES = [
    "1,10,7,pv,1511658000",
    "2,10,7,pv,1511658010",
    "3,20,7,pv,1511658020",
    "4,30,8,pv,1511658030",
    "5,40,8,pv,1511658040",
    "6,40,8,buy,1511658050",
    "7,40,8,pv,1511658300",
]


def test_hot_items_windows_ties_and_boundary(spark):
    parsed = parse_lines(lines(spark, BEHAVIOR_LINES), behavior_fields(), keep=["value"])
    ranked = hot_items_from(valid_rows(parsed, BEHAVIOR_COLUMNS), 3)
    rows = ranked.orderBy("window_end", "rank").collect()
    assert len(rows) == 37
    by_end = {}
    for r in rows:
        by_end.setdefault(r.window_end, []).append((r.item_id, r.cnt))
    assert len(by_end) == 13
    assert by_end[dt.datetime(2017, 11, 26, 1, 5)] == [(10, 2), (20, 1), (30, 1)]
    for minute in range(10, 61, 5):
        end = dt.datetime(2017, 11, 26, 1, 0) + dt.timedelta(minutes=minute)
        assert by_end[end] == [(10, 2), (40, 2), (20, 1)]
    assert by_end[dt.datetime(2017, 11, 26, 2, 5)] == [(40, 1)]
    assert [r.rank for r in rows[:3]] == [1, 2, 3]


def test_behavior_bad_lines_are_set_aside(spark):
    # Deliberately broken lines, made up for the test.
    bad = ["", "user_id,item_id,category_id,behavior,timestamp", "1,10,7,pv", "x,10,7,pv,1511658000",
           " 1,10,7,pv,1511658000", "1;10;7;pv;1511658000", "1,10,7,pv,99999999999999999999",
           "1,10,2147483648,pv,1511658000"]
    good = ["1,10,7,pv,1511658000,extra", "+1,10,7,PV,1511658000", "1,10,7,,1511658000"]
    parsed = parse_lines(lines(spark, bad + good), behavior_fields(), keep=["value"])
    rejected = {r.value: r.reason for r in rejected_rows(parsed).collect()}
    assert set(rejected) == set(bad)
    assert rejected["1,10,7,pv"] == "fewer than 5 fields"
    assert rejected["x,10,7,pv,1511658000"].startswith("user_id")
    assert rejected["1,10,2147483648,pv,1511658000"].startswith("category_id")
    typed = valid_rows(parsed, BEHAVIOR_COLUMNS).collect()
    assert sorted(r.behavior for r in typed) == ["", "PV", "pv"]
    assert all(r.event_time == ts(1511658000) for r in typed)


# Made-up access log lines for the test (documentation address range).
ACCESS_LINES = [
    "192.0.2.1 - - 17/05/2015:10:05:03 +0000 GET /a",
    "192.0.2.2 - u2 17/05/2015:10:05:04 +0800 POST /a",
    "192.0.2.3 - - 17/05/2015:10:05:05 +0000 GET /a?x=1",
]


def test_hot_urls_zone_method_and_query_string(spark):
    parsed = parse_lines(lines(spark, ACCESS_LINES), access_log_fields(), keep=["value"])
    ranked = hot_urls_from(valid_rows(parsed, ACCESS_COLUMNS), 5).collect()
    assert len(ranked) == 240
    by_end = {}
    for r in sorted(ranked, key=lambda r: (r.window_end, r.rank)):
        by_end.setdefault(r.window_end, []).append((r.url, r.cnt))
    assert len(by_end) == 121
    assert by_end[dt.datetime(2015, 5, 17, 10, 5, 5)] == [("/a", 2)]
    assert by_end[dt.datetime(2015, 5, 17, 10, 10, 0)] == [("/a", 2), ("/a?x=1", 1)]
    assert by_end[dt.datetime(2015, 5, 17, 10, 15, 5)] == [("/a?x=1", 1)]


def test_access_bad_lines(spark):
    # Deliberately broken lines, made up for the test.
    bad = ["192.0.2.1 - - 17/05/2015:10:05:03 +0000 GET", "192.0.2.1 - - 17/May/2015:10:05:03 +0000 GET /a",
           "192.0.2.1 - - 32/05/2015:10:05:03 +0000 GET /a", "192.0.2.1  - - 17/05/2015:10:05:03 +0000 GET /a",
           "192.0.2.1 - - [17/05/2015:10:05:03 +0000] GET /a", ""]
    good = ["192.0.2.1 - - 7/5/2015:9:5:3 +0000 GET /b HTTP/1.1 200 12"]
    parsed = parse_lines(lines(spark, bad + good), access_log_fields(), keep=["value"])
    assert {r.value for r in rejected_rows(parsed).collect()} == set(bad)
    (row,) = valid_rows(parsed, ACCESS_COLUMNS).collect()
    assert (row.ip, row.user_id, row.method, row.url) == ("192.0.2.1", "-", "GET", "/b")
    assert row.event_time == dt.datetime(2015, 5, 7, 9, 5, 3)


def login_rows(spark, events):
    """events: (event_id, user_id, ip, flag, seconds)."""
    return spark.createDataFrame(
        [(e, u, ip, f, ts(t)) for e, u, ip, f, t in events],
        "event_id bigint, user_id bigint, ip string, login_flag string, event_time timestamp")


def test_login_rules_side_by_side(spark):
    # Made-up attempts: user 58 fails alone, then twice within a second, then gets in; user 73 fails once.
    rows = login_rows(spark, [(11, 58, "10.4.0.1", "400", BASE), (12, 58, "10.4.0.2", "400", BASE + 5), (13, 58, "10.4.0.1", "400", BASE + 6),
                              (14, 58, "10.4.0.1", "200", BASE + 6), (15, 73, "10.4.0.9", "400", BASE + 6), (16, 73, "10.4.0.9", "401", BASE + 7)])
    assert [tuple(r) for r in burst_alerts_from(rows).collect()] == [(58, ts(BASE + 7), 2)]
    assert [(r.user_id, r.ip, r.first_event_id) for r in consecutive_failures_from(rows).collect()] == [(58, "10.4.0.2", 12)]


BASE = 1764000000
# Events for one user as (kind, seconds after BASE); F failure, S success; expected C1 pairs (seconds),
# burst alerts and rolling flags as (seconds, count).
EDGE_CASES = [
    ([("F", 0)], [], [], []),
    ([("F", 0), ("S", 1), ("F", 1)], [], [(2, 2)], [(1, 2)]),
    ([("F", 0), ("F", 2)], [], [(2, 2)], [(2, 2)]),
    ([("F", 0), ("F", 3)], [], [], []),
    ([("F", 0), ("F", 0)], [(0, 0)], [(2, 2)], [(0, 2), (0, 2)]),
    ([("F", 0), ("F", 2), ("F", 4), ("F", 5)], [(4, 5)], [(2, 2)], [(2, 2), (4, 2), (5, 2)]),
]


@pytest.mark.parametrize("events,pairs,alerts,flags", EDGE_CASES)
def test_login_rules_edge_cases(spark, events, pairs, alerts, flags):
    rows = login_rows(spark, [(i + 1, 7, "10.0.0.1", "400" if k == "F" else "200", BASE + s)
                              for i, (k, s) in enumerate(events)])
    got_pairs = sorted((int(r.first_time.timestamp()) - BASE, int(r.second_time.timestamp()) - BASE)
                       for r in consecutive_failures_from(rows).collect())
    got_alerts = sorted((int(r.alert_time.timestamp()) - BASE, r.cnt) for r in burst_alerts_from(rows).collect())
    got_flags = sorted((int(r.event_time.timestamp()) - BASE, r.cnt) for r in rolling_failures_from(rows).collect())
    assert (got_pairs, got_alerts, got_flags) == (pairs, alerts, flags)


def test_repeated_deliveries_count_once(spark):
    # The same failure delivered twice is one event: no pair, no burst, no flag.
    rows = login_rows(spark, [(1, 7, "10.0.0.1", "400", BASE), (1, 7, "10.0.0.1", "400", BASE)])
    assert consecutive_failures_from(rows).count() == 0
    assert burst_alerts_from(rows).count() == 0
    assert rolling_failures_from(rows).count() == 0


def test_rules_across_time_buckets(spark):
    # A burst that straddles the boundary of the operators' internal time buckets (one minute for a 2 s period).
    edge = 1558430040  # a multiple of 60
    rows = login_rows(spark, [(1, 7, "a", "400", edge - 1), (2, 7, "b", "400", edge)])
    assert [(r.first_event_id, r.second_event_id) for r in consecutive_failures_from(rows).collect()] == [(1, 2)]
    assert [(r.alert_time, r.cnt) for r in burst_alerts_from(rows).collect()] == [(ts(edge + 1), 2)]
    assert sorted(r.cnt for r in rolling_failures_from(rows).collect()) == [2]


def order_rows(spark, events):
    """events: (event_id, user_id, type, seconds)."""
    return spark.createDataFrame([(e, u, k, ts(t)) for e, u, k, t in events],
                                 "event_id bigint, user_id string, event_type string, event_time timestamp")


def test_order_outcomes_of_two_users(spark):
    # Made-up orders: user 88 pays after a look around, user 91 a second too late.
    rows = order_rows(spark, [(21, "88", "create", BASE), (22, "88", "view", BASE + 30), (23, "91", "create", BASE + 40),
                              (24, "88", "pay", BASE + 61), (25, "91", "pay", BASE + 941)])
    got = {r.create_event_id: (r.result, r.result_time) for r in outcomes_from(rows).collect()}
    assert got == {21: ("buy success", ts(BASE + 61)), 23: ("timeout", ts(BASE + 940))}


# (events as (kind, seconds)), expected outcomes as (result, seconds) sorted.
ORDER_CASES = [
    ([("C", 0), ("P", 899)], [("buy success", 899)]),
    ([("C", 0), ("P", 900)], [("timeout", 900)]),
    ([("C", 0), ("C", 10), ("P", 20)], [("buy success", 20), ("buy success", 20)]),
    ([("C", 0), ("P", 5), ("P", 6)], [("buy success", 5)]),
    ([("P", 0)], []),
    ([("C", 0), ("P", 0)], [("buy success", 0)]),
    ([("P", 0), ("C", 0)], [("timeout", 900)]),
    ([("C", 0), ("X", 3), ("P", 5)], [("buy success", 5)]),
    ([("C", 0), ("C", 600), ("P", 1000)], [("buy success", 1000), ("timeout", 900)]),
]


@pytest.mark.parametrize("events,expected", ORDER_CASES)
def test_order_edge_cases(spark, events, expected):
    kinds = {"C": "create", "P": "pay", "X": "view"}
    rows = order_rows(spark, [(i + 1, "9", kinds[k], BASE + s) for i, (k, s) in enumerate(events)])
    got = sorted((r.result, int(r.result_time.timestamp()) - BASE) for r in outcomes_from(rows).collect())
    assert got == sorted(expected)


def test_timeout_model_learns_planted_signal(spark, scratch):
    # Made-up orders: users "p*" always pay within a minute, users "t*" never pay.
    from eventlens.plans import models

    rows = []
    eid = 0
    for day in range(8):
        for u in range(20):
            for kind, user in (("pay", f"p{u}"), (None, f"t{u}")):
                t = BASE + day * 86_400 + u * 600
                eid += 1
                rows.append((eid, user, "create", t))
                if kind:
                    eid += 1
                    rows.append((eid, user, "pay", t + 30))
    raw = spark.createDataFrame(rows, "event_id bigint, user_id string, event_type string, ts bigint")
    raw.write.parquet(f"{scratch}/order_events.parquet")
    quality = models.order_timeout_model_quality(spark, scratch).first()
    assert quality.held_out > 0
    assert quality.auc > 0.9
    assert quality.accuracy > quality.majority_accuracy


def test_login_risk_ranks_takeover_above_habit(spark, scratch):
    # Made-up login history: user 1 logs in daily at 09:00 from one address; in the last days an
    # attempt arrives at 03:00 from a new address after a burst of failures.
    from eventlens.plans import models

    rows, eid = [], 0
    day = 86_400
    start = 1_763_942_400  # a midnight UTC
    for d in range(12):
        eid += 1
        rows.append((eid, 1, "10.0.0.1", "200", start + d * day + 9 * 3600))
    takeover = start + 11 * day + 3 * 3600
    for k in range(4):
        eid += 1
        rows.append((eid, 1, "203.0.113.9", "400", takeover - 60 + k * 10))
    eid += 1
    rows.append((eid, 1, "203.0.113.9", "200", takeover))
    raw = spark.createDataFrame(rows, "event_id bigint, user_id bigint, ip string, login_flag string, ts bigint")
    raw.write.parquet(f"{scratch}/login_events.parquet")
    scored = {r.event_id: r for r in models.login_risk_model(spark, scratch).collect()}
    habit = [r for r in scored.values() if r.ip == "10.0.0.1"]
    attack = scored[eid]
    assert attack.new_ip and attack.recent_failures >= 3
    assert habit and all(attack.risk > h.risk for h in habit)
    assert attack.risk_level == "high"


def test_ingest_writes_typed_rows_and_rejects(spark, data_dir, scratch):
    from eventlens.plans import access, behavior

    folder = str(data_dir / "odd")
    typed = behavior.ingest_behavior_lines(spark, folder, out=f"{scratch}/b")
    rejects = spark.read.parquet(f"{scratch}/b/rejects")
    assert typed.count() + rejects.count() == spark.read.parquet(f"{folder}/behavior_lines.parquet").count()
    requests = access.ingest_access_log(spark, folder, out=f"{scratch}/a")
    bad = spark.read.parquet(f"{scratch}/a/rejects")
    assert requests.count() + bad.count() == spark.read.parquet(f"{folder}/access_lines.parquet").count()
    assert bad.where("reason IS NULL").count() == 0
