"""Helpers of the operators on tables of embedding vectors."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def all_finite(column: str) -> Column:
    """True for a vector without null, NaN or infinite components; false for a null vector."""
    return F.coalesce(F.forall(column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))),
                      F.lit(False))


def one_row_per_id(rows: DataFrame, key: str) -> DataFrame:
    """Rows that have an id, one for each: of repeated ids, the row that sorts first."""
    others = [name for name in rows.columns if name != key]
    least = rows.where(F.col(key).isNotNull()).groupBy(key).agg(F.min(F.struct(*others)).alias("row"))
    return least.select(key, "row.*")


def matrix(column: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Vectors as the rows of a matrix of doubles; short ones are filled up with zeros."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    lengths = pc.list_value_length(column).to_numpy(zero_copy_only=False).astype(np.int64)
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    if (lengths == width).all():
        return values.reshape(len(lengths), width)
    out = np.zeros((len(lengths), width))
    out[np.arange(width) < lengths[:, None]] = values
    return out
