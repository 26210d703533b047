"""Batch jobs on small made-up tables, with results worked out by hand."""

import datetime as dt

import pytest

from eventlens.plans import access, behavior, logins, orders

H = 1_764_000_000  # 24 November 2025, 16:00 UTC
DAY = 86_400
MONDAY, TUESDAY = dt.date(2025, 11, 24), dt.date(2025, 11, 25)


def at(seconds: float) -> dt.datetime:
    return dt.datetime(2025, 11, 24, 16) + dt.timedelta(seconds=seconds)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    folder = str(tmp_path_factory.mktemp("small"))

    def table(name, rows, schema):
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")

    table("user_behavior", [
        (1, 10, 1, "pv", H), (2, 10, 1, "pv", H + 10), (1, 11, 1, "pv", H + 20), (3, 10, 2, "pv", H + 3599),
        (1, 12, 2, "pv", H + 3600), (1, 12, 2, "PV", H + 3600), (1, 12, 2, "pv", H + 8 * 3600),
        (4, None, None, "pv", H), (1, 13, 1, "pv", None),
        # bought within a day, a second too late, before the cart, and in the same second
        (1, 10, 1, "cart", H + 100), (1, 10, 1, "buy", H + 100 + DAY - 1),
        (2, 10, 1, "cart", H + 100), (2, 10, 1, "cart", H + 100), (2, 10, 1, "buy", H + 100 + DAY),
        (3, 10, 1, "buy", H + 50), (3, 10, 1, "cart", H + 51),
        (4, 11, 1, "cart", H + 5), (4, 11, 1, "buy", H + 5),
    ], "user_id long, item_id long, category_id int, behavior string, ts long")
    line = "{} - - 24/11/2025:16:{} +0000 GET {}"
    table("access_lines", [(line.format("10.0.0.1", "00:00", "/x"),)] * 2 + [(line.format("10.0.0.2", "09:59", "/y"),), ("broken",)], "value string")
    table("order_events", [
        (1, "u", "create", H), (2, "u", "pay", H + 899), (3, "u", "pay", H + 900), (4, "v", "pay", H), (4, "v", "pay", H),
        (5, "w", "create", H), (6, "w", "pay", H + 900),
    ], "event_id long, user_id string, event_type string, ts long")
    table("login_events", [
        (1, 7, "a", "400", H), (1, 7, "a", "400", H), (2, 8, "a", "400", H + 5), (3, 8, "a", "400", H + 6),
        (4, 9, "a", "200", H + 7), (5, 9, None, "400", H + 8),
    ], "event_id long, user_id long, ip string, login_flag string, ts long")
    arrivals = [(0, 0, 1, 0), (0, 1, 12.5, 10), (0, 3, 13, 3), (0, 4, 14, 10), (1, 0, 3601, 0)]
    records = [("HotItem", p, o, at(arrived), f"1,2,3,pv,{H + t}") for p, o, arrived, t in arrivals]
    table("behavior_feed", records + [("HotItem", 0, 2, at(13), "broken")],
          "topic string, partition int, offset long, kafka_time timestamp, value string")
    return folder


def rows(table, columns=None):
    return sorted(tuple(row) for row in (table.select(columns) if columns else table).collect())


def test_item_rankings(spark, folder):
    assert rows(behavior.hourly_top_items(spark, folder)) == [
        (at(3600), 1, 10, 3), (at(3600), 2, 11, 1), (at(7200), 1, 12, 1), (at(9 * 3600), 1, 12, 1)]
    assert rows(behavior.daily_top_items(spark, folder)) == [
        (MONDAY, 1, 10, 3), (MONDAY, 2, 11, 1), (MONDAY, 3, 12, 1), (TUESDAY, 1, 12, 1)]


def test_category_rankings(spark, folder):
    by_category = rows(behavior.hot_items_by_category(spark, folder))
    assert [r[1:] for r in by_category if r[0] == at(3600)] == [(1, 1, 10, 2), (1, 2, 11, 1), (2, 1, 10, 1)]
    assert [r[1:] for r in by_category if r[0] == at(3900)] == [(2, 1, 10, 1), (2, 2, 12, 1)]
    assert [r[1:] for r in rows(behavior.hot_categories(spark, folder)) if r[0] == at(3600)] == [(1, 1, 3), (2, 2, 1)]


def test_conversion_and_abandoned_carts(spark, folder):
    assert rows(behavior.item_conversion(spark, folder), ["day", "item_id", "pv_users", "buy_users"]) == [
        (MONDAY, 10, 3, 1), (MONDAY, 11, 1, 1), (MONDAY, 12, 1, 0), (TUESDAY, 10, 0, 2), (TUESDAY, 12, 1, 0)]
    assert rows(behavior.cart_abandonment(spark, folder)) == [(2, 10, at(100)), (3, 10, at(51))]


def test_site_traffic(spark, folder):
    traffic = rows(access.site_traffic_counts(spark, folder))
    alone = [(at(s), 2, 1) for s in range(5, 600, 5)], [(at(s), 1, 1) for s in range(605, 1200, 5)]
    assert traffic == [*alone[0], (at(600), 3, 2), *alone[1]]
    assert [r[1:] for r in rows(access.top_client_ips(spark, folder)) if r[0] == at(600)] == [(1, "10.0.0.1", 2), (2, "10.0.0.2", 1)]


def test_payments_without_an_order_and_failing_addresses(spark, folder):
    assert rows(orders.orphan_payments(spark, folder)) == [(3, "u", at(900)), (4, "v", at(0)), (6, "w", at(900))]
    assert rows(logins.ip_failure_fanout(spark, folder)) == [("a", at(0), 3, 2)]
