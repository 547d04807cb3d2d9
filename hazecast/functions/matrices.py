"""Helpers for passing many numeric columns to NumPy on executors."""

import sys
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def double_array(columns: Iterable[Column | str]) -> Column:
    """Pack columns into one double array, which Spark converts to Arrow several times faster."""
    values = (
        F.col(column) if isinstance(column, str) else column for column in columns
    )
    return F.array(*(value.cast("double") for value in values))


def to_matrix(arrays: pa.Array) -> np.ndarray:
    """Convert a non-empty ``double_array`` batch to a (columns, rows) matrix; nulls become NaN."""
    values = arrays.flatten().to_numpy(zero_copy_only=False)
    return np.ascontiguousarray(values.reshape(len(arrays), -1).T)


def from_matrix(matrix: np.ndarray) -> pa.Array:
    """Convert a (columns, rows) matrix to an Arrow list array. Inverse of ``to_matrix``."""
    n_cols, n_rows = matrix.shape
    return pa.ListArray.from_arrays(np.arange(n_rows + 1) * n_cols, matrix.T.ravel())
