"""Top-N per group.

``row_number`` over the group with a ``rank <= n`` filter is planned by Spark as a partial
``WindowGroupLimit`` before the shuffle and a final one after it, so each task ships at most
``n`` rows per group: a window with millions of keys costs ``n`` rows per task, not millions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n(
    df: DataFrame,
    group: list[str],
    key: list[str],
    n: int,
    score: str = "cnt",
    rank_col: str = "rank",
) -> DataFrame:
    """The ``n`` rows with the highest ``score`` per ``group``, ranked 1..n without gaps.

    Ties go to the smaller ``key`` (binary order for strings), so the result is deterministic.
    """
    order: list[Column] = [F.col(score).desc()] + [F.col(k).asc() for k in key]
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= n)
