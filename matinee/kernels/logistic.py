"""Aggregates for the Newton steps of logistic regression, computed from rows packed once and reused by every step."""

from collections.abc import Iterable, Iterator, Mapping
from itertools import batched

import numpy as np
import pyarrow as pa

from matinee.kernels.arrays import (
    matrix_to_lists,
    lengths_to_offsets,
    to_list_array,
    to_numpy,
)

BATCHES_PER_PACK = 6
# Format both schemas with the data type of the group column.
PACKS_SCHEMA = "cells array<int>, groups array<{}>, sizes array<bigint>, points binary, sources binary, weights binary"
SUMS_SCHEMA = "cell int, group {}, sums array<double>"


def pack_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Combine rows of ``cell, group, weight``, label and features into packs with one segment per cell and group.

    Consecutive rows with the same label and features, such as a session's rows in several cells, are deduplicated
    in ``points``. ``sources`` holds each row's index into ``points``, and ``weights`` is empty if all weights are 1.
    """
    for pack_batches in batched(filter(len, batches), BATCHES_PER_PACK):
        cells, groups, weights, *columns = (
            column.combine_chunks()
            for column in pa.Table.from_batches(pack_batches).columns
        )
        points = np.array([to_numpy(column) for column in columns])
        is_new_point = np.append(True, (points[:, 1:] != points[:, :-1]).any(axis=0))
        keys = to_numpy(cells).astype(np.int64) << 32 | to_numpy(
            groups.dictionary_encode("encode").indices
        )
        order = np.argsort(keys, kind="stable")
        weights = to_numpy(weights)
        starts = np.flatnonzero(np.append(True, np.diff(keys[order])))
        segments = {
            "cells": cells.take(order[starts]),
            "groups": groups.take(order[starts]),
        }
        segments["sizes"] = pa.array(np.diff(starts, append=len(order)))
        arrays = {
            "points": points[:, is_new_point],
            "sources": (np.cumsum(is_new_point) - 1)[order].astype(
                np.min_scalar_type(len(order))
            ),
            "weights": weights[order] if (weights != 1).any() else weights[:0],
        }
        list_columns = {
            name: to_list_array([0, len(starts)], values)
            for name, values in segments.items()
        }
        yield pa.record_batch(
            list_columns | {name: [array.tobytes()] for name, array in arrays.items()}
        )


def _compute_segment_sums(
    points: np.ndarray,
    weights: np.ndarray,
    starts: np.ndarray,
    model: np.ndarray,
    max_loss: float,
) -> np.ndarray:
    n_params, y = len(points), points[0]
    x = points - np.append(0, model[n_params:])[:, None]
    x[0] = 1
    logit = np.einsum("i,ij->j", model[:n_params], x)
    with np.errstate(over="ignore"):
        p = 1 / (1 + np.exp(-logit))
    loss = np.maximum(logit, 0) - y * logit - np.log(np.maximum(p, 1 - p))
    weighted_x = x * (weights * p * (1 - p))

    def sum_segments(terms: np.ndarray) -> np.ndarray:
        return np.add.reduceat(terms, starts, axis=-1)

    first_order_terms = (
        weights,
        weights * loss,
        weights * np.minimum(loss, max_loss),
        x * (weights * (p - y)),
    )
    return np.vstack(
        [
            *map(sum_segments, first_order_terms),
            *(sum_segments(weighted_x[i] * x[i:]) for i in range(n_params)),
        ]
    ).T


def compute_newton_sums(
    packs: Iterable[pa.RecordBatch], models: Mapping[int, np.ndarray], max_loss: float
) -> Iterator:
    """Sum the weight, loss, loss capped at ``max_loss``, gradient and upper-triangular Hessian of each segment.

    Cells without a model are skipped. Each model holds its parameters for centred features, followed by the
    feature means used for centring.
    """
    for batch in packs:
        results = []
        for row in range(len(batch)):
            cells, groups, sizes = (
                batch[name][row].values for name in ("cells", "groups", "sizes")
            )
            points, weights = (
                np.frombuffer(batch[name][row].as_py())
                for name in ("points", "weights")
            )
            cell_ids = to_numpy(cells)
            offsets = lengths_to_offsets(to_numpy(sizes))
            point_indices = np.frombuffer(
                batch["sources"][row].as_py(), np.min_scalar_type(offsets[-1])
            )
            weights = weights if len(weights) else np.ones(len(point_indices))
            for cell in sorted(models.keys() & np.unique(cell_ids).tolist()):
                (start, end), model = (
                    np.searchsorted(cell_ids, [cell, cell + 1]),
                    models[cell],
                )
                cell_rows = slice(offsets[start], offsets[end])
                cell_points = points.reshape((len(model) + 1) // 2, -1).take(
                    point_indices[cell_rows], axis=1
                )
                sums = _compute_segment_sums(
                    cell_points,
                    weights[cell_rows],
                    offsets[start:end] - cell_rows.start,
                    model,
                    max_loss,
                )
                results.append(
                    (cells[start:end], groups[start:end], matrix_to_lists(sums))
                )
        if results:
            yield pa.record_batch(
                list(map(pa.concat_arrays, zip(*results))), ["cell", "group", "sums"]
            )
