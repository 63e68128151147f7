"""Products of a sparse rating matrix with dense item-side vectors, which are passed as the rows of a matrix."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from matinee.kernels.arrays import (
    binary_to_matrix,
    matrix_to_binary,
    matrix_to_lists,
    lengths_to_offsets,
    flatten_lists,
    to_numpy,
)


class RatingRows:
    """Non-empty rows of a sparse matrix, built from a list column of ids and a ``cells`` list column of values.

    By default these are rows of the user-item rating matrix R.
    """

    def __init__(
        self, batch: pa.RecordBatch, sorted_ids: np.ndarray, id_column: str = "item_ids"
    ):
        offsets, ids = flatten_lists(batch[id_column])
        self.starts = offsets[:-1]
        self.lengths = np.diff(offsets)
        self.columns = np.searchsorted(sorted_ids, to_numpy(ids))
        self.n_columns = len(sorted_ids)
        self.cells = to_numpy(flatten_lists(batch["cells"])[1])

    def times(self, vector: np.ndarray) -> np.ndarray:
        """Compute ``R v``, which has one value per row."""
        return np.add.reduceat(vector.take(self.columns) * self.cells, self.starts)

    def transposed_times(self, vector: np.ndarray) -> np.ndarray:
        """Compute ``R' u``, which has one value per column."""
        return np.bincount(
            self.columns, np.repeat(vector, self.lengths) * self.cells, self.n_columns
        )


def gram_products(
    batches: Iterable[pa.RecordBatch], item_ids: np.ndarray, vectors: np.ndarray
) -> np.ndarray:
    """Compute ``R' R v`` for every vector, summed over the given batches of user rows."""
    products = np.zeros_like(vectors)
    for batch in batches:
        rows = RatingRows(batch, item_ids)
        for product, vector in zip(products, vectors):
            product += rows.transposed_times(rows.times(vector))
    return products


def user_factors(
    batches: Iterable[pa.RecordBatch], item_ids: np.ndarray, vectors: np.ndarray
) -> Iterator:
    """Compute ``R v`` for every vector and yield batches of ``user_id, factors``."""
    for batch in batches:
        rows = RatingRows(batch, item_ids)
        factors = np.column_stack([rows.times(vector) for vector in vectors])
        yield pa.record_batch(
            {"user_id": batch["user_id"], "factors": matrix_to_lists(factors)}
        )


def by_item(item_ids: np.ndarray, matrix: np.ndarray) -> pa.RecordBatch:
    """Convert a matrix with one row per item to a batch of ``item_id, vector``."""
    return pa.record_batch({"item_id": item_ids, "vector": matrix_to_binary(matrix)})


def sort_item_vectors(table: pa.Table) -> tuple[pa.Table, np.ndarray, np.ndarray]:
    """Sort by ``item_id`` and return the table without ``vector``, the ids, and a matrix with one column per item."""
    table = table.sort_by("item_id")
    vectors = binary_to_matrix(table["vector"], len(table["vector"][0].as_py()) // 8)
    return (
        table.drop("vector"),
        to_numpy(table["item_id"]),
        np.ascontiguousarray(vectors.T),
    )


def sum_grouped_vectors(
    batches: Iterable[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    """Sum the vectors of ``item_id, vector, node, start`` rows by item and node.

    Rows with the same key must be contiguous. A row may hold a slice of the full vector, beginning at index ``start``.
    """

    def to_batch(keys: np.ndarray, sums: np.ndarray) -> pa.RecordBatch:
        result = by_item(keys[:, 0], sums).append_column("node", pa.array(keys[:, 1]))
        return result.append_column("start", pa.array(np.zeros(len(keys), np.int32)))

    keys, sums = np.empty((0, 2), np.int64), np.empty((0, width))
    for batch in batches:
        carry = sums[-1:]
        keys = np.vstack(
            [
                keys[-1:],
                np.column_stack([to_numpy(batch["item_id"]), to_numpy(batch["node"])]),
            ]
        )
        is_first = np.append(True, (keys[1:] != keys[:-1]).any(axis=1))
        keys, group_indices = keys[is_first], np.cumsum(is_first)[len(carry) :] - 1
        values = binary_to_matrix(batch["vector"], 1).ravel()
        lengths = to_numpy(pc.binary_length(batch["vector"])) // 8
        shifts = np.repeat(
            group_indices * width
            + to_numpy(batch["start"])
            - lengths_to_offsets(lengths)[:-1],
            lengths,
        )
        sums = np.bincount(
            np.arange(len(values)) + shifts, values, len(keys) * width
        ).reshape(-1, width)
        sums[: len(carry)] += carry
        yield to_batch(keys[:-1], sums[:-1])
    yield to_batch(keys[-1:], sums[-1:])
