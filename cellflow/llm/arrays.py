"""Numpy matrices as Arrow columns of equally long binary values, and back."""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def to_binary(rows: np.ndarray) -> pa.Array:
    """One binary value for each entry of the first axis."""
    rows = np.ascontiguousarray(rows)
    size = rows.nbytes // max(len(rows), 1)
    ends = np.arange(len(rows) + 1, dtype=np.int64) * size
    return pa.Array.from_buffers(pa.binary(), len(rows), [
        None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(rows.tobytes())])


def from_binary(column: pa.Array, dtype: np.dtype | str) -> np.ndarray:
    """The values that ``to_binary`` wrote, with a row of ``dtype`` for each binary value."""
    if not len(column):
        return np.empty(0, dtype)
    ends = np.frombuffer(column.buffers()[1], np.int32)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2][int(ends[0]):int(ends[-1])]
    values = np.frombuffer(data, dtype)
    return values.reshape(len(column), -1) if values.dtype.fields is None else values


def from_lists(column: pa.Array) -> np.ndarray:
    """Lists of equal length, without nulls, as the rows of a matrix of doubles."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


VALID = ("{0} is not null and forall({0}, x -> x is not null and not isnan(x) "
         "and abs(x) < double('infinity'))")
