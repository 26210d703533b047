"""Approximate queries stay within their stated error of the exact answer, computed by brute force."""

import math

import pytest

from eventlens.plans import access, behavior
from eventlens.plans.sql import statement

from .compare import duck, spark_rows


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request, data_dir):
    return data_dir / request.param


def test_item_unique_visitors_within_five_percent(spark, folder):
    got = {(r[0], r[1]): r[2] for r in spark_rows(behavior.approx_item_unique_visitors(spark, str(folder)))}
    exact = duck(folder).execute("""
        SELECT item_id, epoch_us(make_timestamp((ts // 3600) * 3600 * 1000000)) AS h, count(DISTINCT user_id)
        FROM user_behavior WHERE item_id IS NOT NULL AND ts IS NOT NULL AND behavior = 'pv' GROUP BY ALL""").fetchall()
    assert set(got) == {(i, h) for i, h, _ in exact}
    for i, h, n in exact:
        assert abs(got[(i, h)] - n) <= 0.05 * n


def test_site_unique_ips_within_five_percent(spark, folder):
    got = {r[0]: r[1] for r in spark_rows(access.approx_site_unique_ips(spark, str(folder)))}
    sql = statement("access_log_parsed")
    exact = duck(folder).execute(f"""
        SELECT epoch_us(event_time) // 600000000 * 600000000 + 600000000 AS e, count(DISTINCT ip)
        FROM ({sql}) GROUP BY ALL""").fetchall()
    assert set(got) == {e for e, _ in exact}
    for e, n in exact:
        assert abs(got[e] - n) <= 0.05 * n


def test_heavy_hitters_bounds(spark, folder):
    got = {(r[0], r[1]): r[2] for r in spark_rows(behavior.approx_hot_items(spark, str(folder)))}
    con = duck(folder)
    counts = con.execute("""
        SELECT CAST(make_timestamp(ts * 1000000) AS DATE)::VARCHAR AS day, item_id, count(*) AS c
        FROM user_behavior WHERE item_id IS NOT NULL AND ts IS NOT NULL AND behavior = 'pv' GROUP BY ALL""").fetchall()
    totals = {}
    for d, _, c in counts:
        totals[d] = totals.get(d, 0) + c
    exact = {(d, i): c for d, i, c in counts}
    for (d, i), c in exact.items():
        if c >= 0.001 * totals[d]:
            assert (d, i) in got
    for (d, i), est in got.items():
        c = exact[(d, i)]
        assert c >= 0.0009 * totals[d]
        assert abs(est - c) <= 0.0001 * totals[d]
