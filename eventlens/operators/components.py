"""Connected components of a graph whose edges are rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.session import ensure_checkpoint_dir


def _hook_larger(edges: DataFrame) -> DataFrame:
    """Link every node's larger neighbours to the smallest node among itself and its neighbours."""
    both = edges.union(edges.select("low", "high")).toDF("node", "other")
    least = both.groupBy("node").agg(F.min("other").alias("least"))
    return both.where("other > node").join(least, "node").select(F.col("other").alias("high"), F.least("least", "node").alias("low"))


def _hook_smaller(edges: DataFrame) -> DataFrame:
    """Link every node's smaller neighbours, and the node itself, to the smallest of them."""
    least = edges.groupBy("high").agg(F.min("low").alias("least"))
    moved = edges.join(least, "high").where("low > least").select(F.col("low").alias("high"), F.col("least").alias("low"))
    return moved.union(least)


def connected_components(edges: DataFrame) -> DataFrame:
    """Label the nodes of ``edges`` (two columns of numbers) with the smallest node they are connected to.

    Returns ``node`` and ``root`` for every node that is not its own root. Edges are hooked onto ever smaller
    nodes until each component is a star, in a number of steps that grows with the logarithm of the graph.
    Each step is a pair of aggregations and joins; the step's edges are written to the checkpoint folder.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    a, b = edges.columns
    stars = edges.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct().checkpoint()
    mark = None
    while True:
        digest = F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))
        now = stars.agg(F.count("*"), digest).first()
        if now == mark or now[0] == 0:
            return stars.select(F.col("high").alias("node"), F.col("low").alias("root"))
        mark = now
        stars = _hook_smaller(_hook_larger(stars).distinct()).distinct().checkpoint()
