"""Nearest-neighbour search that matches each recommended item to the most similar item its user has watched."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from matinee.kernels.arrays import (
    gather_row_positions,
    lengths_to_offsets,
    offsets_to_row_indices,
    flatten_lists,
    to_numpy,
)
from matinee.kernels.blocks import unpack_vectors
from matinee.kernels.chunks import quantize_scores

# Limit on the number of pairwise similarities a task holds in memory at once.
MAX_PAIRS_PER_CHUNK = 2**17
NEAREST_ITEM_SCHEMA = (
    "user_id bigint, item_id bigint, because_item_id bigint, similarity double"
)


class _Postings:
    """Inverted index of item vectors, keyed by (list, term). An *entry* is an index into the flattened lists."""

    def __init__(self, list_offsets: np.ndarray, vectors: pa.Array):
        offsets, terms, weights = unpack_vectors(vectors)
        encoded = terms.dictionary_encode()
        entries = offsets_to_row_indices(offsets)
        list_idx = offsets_to_row_indices(list_offsets)[entries]
        self.terms = encoded.dictionary
        self.list_offsets = list_offsets
        self.width = int(np.diff(list_offsets).max())
        keys = list_idx * len(self.terms) + to_numpy(encoded.indices)
        order = np.argsort(keys)
        self.keys, counts = np.unique(keys, return_counts=True)
        self.offsets = lengths_to_offsets(counts)
        self.weights = weights[order]
        self.places = (entries - list_offsets[list_idx])[order]

    def products(
        self, list_idx: np.ndarray, vectors: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return (vector index, entry, product) for each positive dot product of a vector with its list's entries."""
        offsets, terms, weights = unpack_vectors(vectors)
        rows, columns = offsets_to_row_indices(offsets), to_numpy(
            pc.index_in(terms, self.terms), fill=-1
        )
        rows, weights, columns = (
            values[columns >= 0] for values in (rows, weights, columns)
        )
        keys = list_idx[rows] * len(self.terms) + columns
        key_idx = np.searchsorted(self.keys, keys).clip(max=len(self.keys) - 1)
        matched = self.keys[key_idx] == keys
        match_idx, positions = gather_row_positions(self.offsets, key_idx[matched])
        flat_idx = (rows[matched] * self.width)[match_idx] + self.places[positions]
        dot_products = np.bincount(
            flat_idx, weights[matched][match_idx] * self.weights[positions]
        )
        positive_idx = np.flatnonzero(dot_products > 0)
        rows, list_positions = np.divmod(positive_idx, self.width)
        return (
            rows,
            self.list_offsets[list_idx[rows]] + list_positions,
            dot_products[positive_idx],
        )


def find_nearest_items(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Map ``user_id, offered, watched`` rows to ``NEAREST_ITEM_SCHEMA`` rows, breaking ties by lowest item id.

    Both list columns hold ``item_id, vector`` structs with packed vectors. Lists and vectors must be non-empty.
    """
    (list_offsets, recs), (history_offsets, watched) = flatten_lists(
        batch["offered"]
    ), flatten_lists(batch["watched"])
    postings = _Postings(list_offsets, recs.field("vector"))
    list_idx = offsets_to_row_indices(history_offsets)
    watched = watched.take(np.lexsort((to_numpy(watched.field("item_id")), list_idx)))
    best_scores = np.full(len(recs), -1.0)
    similarities = np.zeros(len(recs))
    nearest_idx = np.zeros(len(recs), np.int64)
    chunk_size = max(1, MAX_PAIRS_PER_CHUNK // postings.width)
    for start in range(0, len(watched), chunk_size):
        chunk = slice(start, start + chunk_size)
        rows, entries, products = postings.products(
            list_idx[chunk], watched.field("vector")[chunk]
        )
        quantized = quantize_scores(products)
        improved = quantized > best_scores[entries]
        np.maximum.at(best_scores, entries, quantized)
        best_idx = np.flatnonzero(improved & (quantized == best_scores[entries]))
        updated_entries, first_idx = np.unique(entries[best_idx], return_index=True)
        nearest_idx[updated_entries], similarities[updated_entries] = (
            start + rows[best_idx[first_idx]],
            products[best_idx[first_idx]],
        )
    matched_entries = np.flatnonzero(best_scores >= 0)
    return pa.record_batch(
        {
            "user_id": batch["user_id"].take(
                offsets_to_row_indices(list_offsets)[matched_entries]
            ),
            "item_id": recs.field("item_id").take(matched_entries),
            "because_item_id": watched.field("item_id").take(
                nearest_idx[matched_entries]
            ),
            "similarity": similarities[matched_entries],
        }
    )
