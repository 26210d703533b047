"""What the corpus operators share: the definition of a word, and running totals that no single task computes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: A word is a run of characters other than the six ASCII white-space characters.
WORD = r"[^\x20\x09-\x0D]+"


def text_of(column: str | Column) -> Column:
    """The text, with null read as the empty text."""
    return F.coalesce(F.col(column) if isinstance(column, str) else column, F.lit(""))


def running_total(rows: DataFrame, group: str, chunk: str, order: list[str], value: str, name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the rows of the same group that come before each row.

    Rows are ordered by ``chunk``, then by ``order``. Only the chunks' totals are summed over a whole
    group; within a chunk the sum is local, so a group holding most of the rows is spread over many tasks.
    """
    totals = rows.groupBy(group, chunk).agg(F.sum(value).alias("_chunk_total"))
    before = Window.partitionBy(group).orderBy(chunk).rowsBetween(Window.unboundedPreceding, -1)
    bases = totals.select(group, chunk, F.coalesce(F.sum("_chunk_total").over(before), F.lit(0)).alias("_base"))
    within = Window.partitionBy(group, chunk).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    local = rows.withColumn("_within", F.coalesce(F.sum(value).over(within), F.lit(0)))
    return local.join(bases, [group, chunk]).withColumn(name, F.col("_base") + F.col("_within")).drop("_base", "_within")
