"""Helpers for processing batches of numeric rows with NumPy on executors."""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, expr

from tiercast.functions.values import name_sql

# Elements per chunk, small enough for an array to stay in the CPU cache between operations.
CHUNK_SIZE = 20_000


def chunk_slices(n: int) -> list[slice]:
    """Split ``range(n)`` into consecutive slices of at most ``CHUNK_SIZE`` elements."""
    return [
        slice(start, min(start + CHUNK_SIZE, n)) for start in range(0, n, CHUNK_SIZE)
    ]


def to_matrix(columns: Sequence[pa.Array | pa.ChunkedArray]) -> np.ndarray:
    """Convert Arrow columns to a float64 matrix of shape ``(n_rows, n_columns)``. Nulls become NaN."""
    return np.array(
        [values.to_numpy(zero_copy_only=False) for values in columns], dtype=np.float64
    ).T


def compute_row_indices(
    index_fn: Callable[[np.ndarray], np.ndarray], column_names: Sequence[str]
) -> Column:
    """Compute an integer column by applying ``index_fn`` to each batch of the given columns as a matrix.

    Null and non-finite values are passed to ``index_fn`` as 0, so callers must mask the results for those rows.
    """

    @arrow_udf("int")
    def class_index(*columns: pa.Array) -> pa.Array:
        matrix = to_matrix(columns)
        return pa.array(
            index_fn(np.where(np.isfinite(matrix), matrix, 0.0)), pa.int32()
        )

    return class_index(*(expr(f"double({name_sql(name)})") for name in column_names))
