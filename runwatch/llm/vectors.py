"""Vectors on an integer grid, where sums and distances are exact."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Larger components count as this; squared distances of long vectors then still fit into 64 bits.
LARGEST = 1 << 27


def is_complete(vector: Column) -> Column:
    """Whether a vector is there and holds finite numbers only."""
    finite = F.forall(vector.cast("array<double>"), lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return F.coalesce(finite, F.lit(False))


def grid_vectors(df: DataFrame, steps: int, id_col: str, vector_col: str) -> DataFrame:
    """(id, x): complete vectors in whole steps of 1/``steps``, rounded down."""
    x = F.transform(
        F.col(vector_col).cast("array<double>"),
        lambda c: F.floor(F.greatest(F.lit(float(-LARGEST)), F.least(F.lit(float(LARGEST)), c * steps))).cast("int"),
    )
    return df.filter(is_complete(F.col(vector_col))).select(F.col(id_col).cast("long").alias("id"), x.alias("x"))


def matrices(batch: pa.RecordBatch, column: str) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each length of vectors in a batch: the numbers of its rows, and the vectors as a 64-bit matrix."""
    lengths = pc.list_value_length(batch[column]).to_numpy(zero_copy_only=False)
    for length in np.unique(lengths):
        rows = np.flatnonzero(lengths == length)
        values = batch[column].take(pa.array(rows)).flatten().to_numpy(zero_copy_only=False)
        yield rows, values.astype(np.int64).reshape(len(rows), int(length))


def lists(matrix: np.ndarray, kind: pa.DataType) -> pa.ListArray:
    """The rows of a matrix as a column of lists."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(matrix.ravel(), kind))
