"""Conversions between Arrow list columns and NumPy arrays."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def to_numpy(column, fill=None) -> np.ndarray:
    """Convert a flat column to a NumPy array, replacing nulls with ``fill`` if given."""
    return (column if fill is None else column.fill_null(fill)).to_numpy(
        zero_copy_only=False
    )


def flatten_lists(column) -> tuple[np.ndarray, pa.Array]:
    """Flatten a list column into row offsets and values. Null lists are treated as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    lengths = to_numpy(pc.list_value_length(column), fill=0)
    return lengths_to_offsets(lengths), column.flatten()


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to start offsets, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each flattened value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def gather_row_positions(
    offsets: np.ndarray, rows: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index into ``rows`` and the flat position of every value in the given rows."""
    starts = offsets[rows]
    gathered_offsets = lengths_to_offsets(offsets[rows + 1] - starts)
    row_idx = offsets_to_row_indices(gathered_offsets)
    return (
        row_idx,
        np.arange(gathered_offsets[-1]) + (starts - gathered_offsets[:-1])[row_idx],
    )


def lists_to_matrix(column, width: int) -> np.ndarray:
    """Convert a column of equal-length lists to a float64 matrix. Null lists become rows of zeros."""
    offsets, values = flatten_lists(column)
    non_empty = np.diff(offsets) > 0
    matrix = np.zeros((len(column), width))
    if width:
        matrix[non_empty] = to_numpy(values).reshape(-1, width)
    return matrix


def to_list_array(offsets: np.ndarray, values) -> pa.ListArray:
    """Build a list column from row offsets and flat values."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def matrix_to_lists(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to a list column with one list per row."""
    return to_list_array(
        np.arange(len(matrix) + 1) * matrix.shape[1], pa.array(matrix.ravel())
    )


def matrix_to_binary(matrix: np.ndarray) -> pa.Array:
    """Serialize each row of a float64 matrix to bytes, which Spark transfers much faster than lists."""
    offsets = np.arange(len(matrix) + 1) * 8 * matrix.shape[1]
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(matrix.tobytes())]
    return pa.Array.from_buffers(pa.large_binary(), len(matrix), buffers).cast(
        pa.binary()
    )


def binary_to_matrix(column, width: int) -> np.ndarray:
    """Deserialize a column produced by :func:`matrix_to_binary`."""
    return np.frombuffer(b"".join(to_numpy(column))).reshape(-1, width)
