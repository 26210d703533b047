"""Bundles, forecasts and attack campaigns against plain versions on made-up events."""

from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from eventlens.plans.demand import bundles_from, forecast_from
from eventlens.plans.logins import campaigns_from


def test_bundles_equal_a_plain_count(spark):
    rng = np.random.default_rng(7)
    rows = [(int(u), int(i)) for u in range(60) for i in rng.zipf(1.6, 6) % 12]
    baskets = {u: {i for v, i in rows if v == u} for u in range(60)}
    purchases = spark.createDataFrame(rows, "user_id long, item_id long")
    for per_mille in (1, 100, 250):
        needed = max(3, -(-60 * per_mille // 1000))
        sets = {s for b in baskets.values() for n in range(2, len(b) + 1) for s in combinations(sorted(b), n)}
        want = {s: n for s in sets if (n := sum(set(s) <= b for b in baskets.values())) >= needed}
        got = bundles_from(purchases, per_mille=per_mille).collect()
        assert {tuple(r["items"]): r.buyers for r in got} == want and len(got) == len(want) > 0
        assert all(r.share == r.buyers / 60 for r in got)
    assert bundles_from(purchases.limit(0)).count() == 0


def test_forecast_finds_the_daily_pattern(spark):
    rng = np.random.default_rng(1)
    means = rng.uniform(20, 200, (20, 24))
    counts = rng.poisson(means, (14, 20, 24))
    rows = [(c, 490_000 + 24 * d + h, int(counts[d, c, h])) for d in range(14) for c in range(20) for h in range(24)]
    got = forecast_from(spark.createDataFrame(rows, "category_id int, hour long, views long")).withColumn("hour", F.unix_seconds("hour_start") / 3600).collect()
    assert len(got) == 480 and {r.hour for r in got} == set(range(490_336, 490_360))
    errors = [abs(r.views - means[r.category_id, int(r.hour - 490_336)]) for r in got]
    assert np.mean(errors) <= 0.6 * np.abs(counts[-1] - means).mean()


def test_forecast_of_little(spark):
    def rows(*hours):
        return spark.createDataFrame([(1, h, 6) for h in hours], "category_id int, hour long, views long")

    assert [r.views for r in forecast_from(rows(100, 101)).collect()] == [6.0] * 24
    assert sorted(r.views for r in forecast_from(rows(100, 123)).collect()) == [0.0] * 22 + [6.0] * 2
    assert forecast_from(rows(1).limit(0)).count() == 0


@pytest.mark.parametrize("gap", [600, 60])
def test_campaigns_equal_a_plain_search(spark, gap):
    rng = np.random.default_rng(3)
    rows = [(i, int(rng.integers(12)) if i % 9 else None, f"10.0.0.{rng.integers(9)}" if i % 7 else None, int(rng.integers(40_000))) for i in range(250)]
    parent = {i: i for i, *_ in rows}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for a, b in combinations(rows, 2):
        if abs(a[3] - b[3]) < gap and (a[1] is not None and a[1] == b[1] or a[2] is not None and a[2] == b[2]):
            low, high = sorted((root(a[0]), root(b[0])))
            parent[high] = low
    groups = {}
    for row in rows:
        groups.setdefault(root(row[0]), []).append(row)
    want = {(r, min(g[3] for g in own), max(g[3] for g in own), len(own), len({g[1] for g in own} - {None}), len({g[2] for g in own} - {None})) for r, own in groups.items() if len(own) > 1}
    failures = spark.createDataFrame(rows + rows[:9], "event_id long, user_id long, ip string, s long").withColumn("event_time", F.timestamp_seconds("s"))
    got = campaigns_from(failures, gap).withColumns({c: F.unix_seconds(c) for c in ("start_time", "end_time")})
    assert {tuple(r) for r in got.collect()} == want and want
