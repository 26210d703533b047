"""Sliding windows from runs of equal counts: totals and rankings against a plain version."""

import random
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from eventlens.operators.windows import sliding_window_counts, sliding_window_runs, sliding_window_totals, top_in_windows

DAY = 86_400
WINDOW = {"time_col": "event_time", "size": "10 minutes", "slide": "5 seconds"}


def test_totals_and_rankings_equal_a_plain_version(spark):
    # Made-up requests around midnight and before 1970, with ties, repeats and long pauses.
    rng = random.Random(11)
    hits = [(f"10.0.0.{rng.randrange(9)}", rng.choice([0, DAY, -3 * DAY]) + rng.randrange(-900, 900)) for _ in range(400)]
    windows = defaultdict(Counter)
    for ip, t in hits:
        for end in range(t // 5 * 5 + 5, t // 5 * 5 + 601, 5):
            windows[end][ip] += 1
    rows = spark.createDataFrame(hits, "ip string, t long").select("ip", F.timestamp_seconds("t").alias("event_time"))

    def found(df, *columns):
        return sorted(tuple(r) for r in df.select(F.unix_seconds("window_end"), *columns).collect())

    assert found(sliding_window_totals(rows, "ip", **WINDOW), "rows", "keys") == sorted((e, sum(c.values()), len(c)) for e, c in windows.items())
    assert found(sliding_window_counts(rows, ["ip"], **WINDOW), "ip", "cnt") == sorted((e, ip, n) for e, c in windows.items() for ip, n in c.items())
    want = [(e, rank, ip, n) for e, c in windows.items() for rank, (ip, n) in enumerate(sorted(c.items(), key=lambda x: (-x[1], x[0]))[:3], 1)]
    assert found(top_in_windows(rows, "ip", 3, **WINDOW), "rank", "ip", "cnt") == sorted(want)
    # A request is in 120 windows, but never gives more than two runs and one more at a block's end.
    assert sliding_window_runs(rows, ["ip"], **WINDOW).count() <= 3 * len(hits)
