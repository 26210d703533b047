"""Vectors of whole numbers, which sum and multiply exactly in any order."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def whole_vectors(rows: DataFrame, scale: int, offset: int = 0, vector_col: str = "embedding") -> DataFrame:
    """Replace each component ``c`` of the vectors with ``floor(scale * c) + offset``.

    Rows whose vector is null or holds a null, NaN or infinite component are dropped.
    """
    finite = F.forall(vector_col, lambda c: c.isNotNull() & (F.abs(c) < float("inf")))
    whole = F.transform(vector_col, lambda c: F.floor(c.cast("double") * scale) + F.lit(offset).cast("long"))
    return rows.where(F.col(vector_col).isNotNull() & finite).withColumn(vector_col, whole)


def longest(lists: pa.Array | pa.ChunkedArray) -> int:
    """The length of the longest list."""
    lengths = lists.combine_chunks().value_lengths() if isinstance(lists, pa.ChunkedArray) else lists.value_lengths()
    return int(lengths.to_numpy(zero_copy_only=False).max(initial=0))


def matrix(lists: pa.Array | pa.ChunkedArray, dims: int) -> np.ndarray:
    """One row of ``dims`` columns for each list; shorter lists are filled up with zeros."""
    if isinstance(lists, pa.ChunkedArray):
        lists = lists.combine_chunks()
    filled = np.arange(dims) < lists.value_lengths().to_numpy(zero_copy_only=False)[:, None]
    out = np.zeros(filled.shape, np.int64)
    out[filled] = lists.flatten().to_numpy(zero_copy_only=False)
    return out
