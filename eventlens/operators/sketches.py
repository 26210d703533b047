"""Bounded-memory summaries: heavy hitters with a guaranteed error.

Distinct counts use Spark's built-in HyperLogLog++ (``approx_count_distinct``) and quantiles
its built-in ``percentile_approx``; only heavy hitters need a summary Spark does not ship.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventlens.session import ship_by_value

ship_by_value(__name__)


def _misra_gries(batches: Iterator[pd.DataFrame], group: str, item: str, k: int) -> Iterator[pd.DataFrame]:
    """Per-partition Misra-Gries summaries with ``k`` counters per group, fed a batch at a time.

    A batch is first counted exactly and added to the running summary; when a group holds more
    than ``k`` counters, the (k+1)-th largest value is subtracted from all of them and the
    non-positive ones are dropped. This is the mergeable form of the summary: every estimate
    is at most the true count and at least the true count minus ``n / (k + 1)``, where ``n``
    is the number of rows summarised.
    """
    summaries: dict[object, pd.Series] = {}
    for batch in batches:
        if batch.empty:
            continue
        counts = batch.groupby([group, item], sort=False).size()
        for g, part in counts.groupby(level=0, sort=False):
            part = part.droplevel(0)
            merged = summaries[g].add(part, fill_value=0) if g in summaries else part.astype("int64")
            if len(merged) > k:
                cut = merged.nlargest(k + 1).iloc[-1]
                merged = merged - cut
                merged = merged[merged > 0]
            summaries[g] = merged.astype("int64")
    for g, s in summaries.items():
        yield pd.DataFrame({group: [g] * len(s), item: s.index.astype("int64"), "est": s.values.astype("int64")})


def heavy_hitters(rows: DataFrame, group: str, item: str, share: float = 0.001, error: float = 0.0001) -> DataFrame:
    """Items holding at least ``share`` of their group's rows, with estimated counts: ``group, item, cnt_est``.

    Guarantees, with ``N`` a group's rows and ``c`` an item's: every item with
    ``c >= share * N`` is reported, no item with ``c < (share - error) * N`` is, and
    ``c - error * N <= cnt_est <= c``. Each task keeps at most ``ceil(1/error)`` counters per
    group (Misra-Gries); the per-task summaries are merged by a distributed sum, whose error is
    the sum of the task errors, i.e. at most ``N / (k + 1)``. ``item`` must be a ``bigint``.
    """
    if not 0 < error < share:
        raise ValueError("need 0 < error < share")
    k = math.ceil(1 / error)
    group_type = rows.schema[group].dataType
    schema = T.StructType([
        T.StructField(group, group_type), T.StructField(item, T.LongType()), T.StructField("est", T.LongType()),
    ])
    summaries = rows.select(group, item).mapInPandas(lambda it: _misra_gries(it, group, item, k), schema)
    totals = rows.groupBy(group).agg(F.count(F.lit(1)).alias("_n"))
    estimates = summaries.groupBy(group, item).agg(F.sum("est").alias("cnt_est"))
    return (
        estimates.join(totals, group)
        .where(F.col("cnt_est") >= F.lit(share - error) * F.col("_n"))
        .select(group, item, F.col("cnt_est").cast("long").alias("cnt_est"))
    )
