"""In-memory layout of a block of items, for scoring many recommendation lists against it at once."""

from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from matinee.kernels.arrays import (
    gather_row_positions,
    lengths_to_offsets,
    offsets_to_row_indices,
    flatten_lists,
    lists_to_matrix,
    to_numpy,
)
from matinee.kernels.pages import ItemPages

# A term is common if it occurs in more than this fraction of items, up to a limit of MAX_COMMON_TERMS terms.
COMMON_TERM_FRACTION = 1 / 64
MAX_COMMON_TERMS = 128
_PACKED_ENTRY_DTYPE = np.dtype([("term", "<i8"), ("weight", "<f8")])


def pack_vectors(vectors: pa.Array) -> pa.Array:
    """Serialize sparse term-id vectors to bytes, which Spark transfers much faster than lists of structs."""
    if not pa.types.is_list(vectors.type):
        return vectors
    offsets, entries = flatten_lists(vectors)
    packed = np.rec.fromarrays(
        [to_numpy(entries.field(name)) for name in _PACKED_ENTRY_DTYPE.names],
        _PACKED_ENTRY_DTYPE,
    )
    buffers = [
        None,
        pa.py_buffer(offsets * packed.itemsize),
        pa.py_buffer(packed.tobytes()),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(vectors), buffers).cast(
        pa.binary()
    )


def unpack_vectors(vectors: pa.Array) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """Return the row offsets, terms and weights of list-typed or packed vectors."""
    if pa.types.is_list(vectors.type):
        offsets, entries = flatten_lists(vectors)
        return offsets, entries.field("term"), to_numpy(entries.field("weight"))
    packed = np.frombuffer(b"".join(to_numpy(vectors)), _PACKED_ENTRY_DTYPE)
    offsets = lengths_to_offsets(to_numpy(pc.binary_length(vectors))) // packed.itemsize
    return offsets, pa.array(packed["term"]), packed["weight"]


class BufferPool:
    """Named buffers reused across chunks, since allocating new ones would cost as much as the arithmetic."""

    def __init__(self):
        self._memory = {}

    def matrix(self, name: str, n_rows: int, n_columns: int) -> np.ndarray:
        """Return an uninitialized matrix, valid until the same name is requested again."""
        size = n_rows * n_columns
        if name not in self._memory or len(self._memory[name]) < size:
            self._memory[name] = np.empty(size)
        return self._memory[name][:size].reshape(n_rows, n_columns)


class TermIndex:
    """Inverted index of item text vectors for computing dot products.

    Common terms, such as genres, occur in a large fraction of items and use dense matrix
    multiplication. All other terms are looked up in posting lists.
    """

    def __init__(self, vectors, buffer_pool: BufferPool):
        self.n_items = len(vectors)
        self.workspace = buffer_pool
        self.offsets, entries = flatten_lists(vectors)
        encoded = entries.field("term").dictionary_encode()
        self.terms = encoded.dictionary
        self.columns = to_numpy(encoded.indices).astype(np.int64)
        self.weights = to_numpy(entries.field("weight"))

        doc_freq = np.bincount(self.columns, minlength=len(self.terms))
        term_order = np.argsort(self.columns, kind="stable")
        self.posting_offsets = lengths_to_offsets(doc_freq)
        self.posting_items = offsets_to_row_indices(self.offsets)[term_order]
        self.posting_weights = self.weights[term_order]

        top_terms = np.argsort(-doc_freq, kind="stable")[:MAX_COMMON_TERMS]
        self.common = top_terms[
            doc_freq[top_terms] > COMMON_TERM_FRACTION * self.n_items
        ]
        term_idx, positions = gather_row_positions(self.posting_offsets, self.common)
        self.common_weights = np.zeros((len(self.common), self.n_items))
        self.common_weights[term_idx, self.posting_items[positions]] = (
            self.posting_weights[positions]
        )

    def mean_vectors(self, n_rows, rows, items, views) -> np.ndarray:
        """Return the view-weighted mean of each row's item vectors."""
        view_weights = views / np.bincount(rows, views, n_rows)[rows]
        item_idx, positions = gather_row_positions(self.offsets, items)
        return self._dense(
            n_rows,
            rows[item_idx],
            self.columns[positions],
            self.weights[positions] * view_weights[item_idx],
        )

    def align(self, vectors) -> np.ndarray:
        """Convert sparse vectors to a dense matrix over this index's vocabulary, dropping unknown terms."""
        offsets, terms, weights = unpack_vectors(vectors)
        columns = to_numpy(pc.index_in(terms, self.terms), fill=-1)
        in_vocab = columns >= 0
        return self._dense(
            len(vectors),
            offsets_to_row_indices(offsets)[in_vocab],
            columns[in_vocab],
            weights[in_vocab],
        )

    def _dense(self, n_rows, rows, columns, weights) -> np.ndarray:
        profiles = self.workspace.matrix("profiles", n_rows, len(self.terms))
        profiles.fill(0)
        np.add.at(profiles.ravel(), rows * len(self.terms) + columns, weights)
        return profiles

    def dot(self, profiles: np.ndarray) -> np.ndarray:
        """Compute the dot product of every profile with every item."""
        scores = self.workspace.matrix("text", len(profiles), self.n_items)
        np.matmul(profiles[:, self.common], self.common_weights, out=scores)
        rare_mask = profiles != 0
        rare_mask[:, self.common] = False
        rows, terms = np.divmod(np.flatnonzero(rare_mask), max(1, len(self.terms)))
        term_idx, positions = gather_row_positions(self.posting_offsets, terms)
        products = profiles[rows, terms][term_idx] * self.posting_weights[positions]
        np.add.at(
            scores.ravel(),
            (rows * self.n_items)[term_idx] + self.posting_items[positions],
            products,
        )
        return scores


class ItemBlock:
    """Array representation of ``item_id, vector, factors, pop_rank`` rows, with one column per item.

    Columns are grouped in this order: text only, text and factors, factors only, neither. Each
    model's scores therefore occupy a contiguous slice.
    """

    def __init__(self, items: pa.Table, rank: int):
        has_text, has_factors = (
            to_numpy(items[name].is_valid()) for name in ("vector", "factors")
        )
        group = np.where(has_text, has_factors, 3 - has_factors)
        items = items.take(np.lexsort((to_numpy(items["item_id"]), group)))
        self.with_text = slice(0, int(has_text.sum()))
        self.with_factors = slice(int((group == 0).sum()), int((group < 3).sum()))

        self.ids = to_numpy(items["item_id"])
        self.by_id = np.argsort(self.ids)
        self.workspace = BufferPool()
        self.text = TermIndex(items["vector"][self.with_text], self.workspace)
        self.factors = lists_to_matrix(items["factors"][self.with_factors], rank)
        self._by_length = {}
        self.pop_ranks = to_numpy(items["pop_rank"], fill=0)
        self.by_popularity = np.argsort(self.pop_ranks)[
            np.count_nonzero(self.pop_ranks == 0) :
        ]

    def longest_first(
        self, n_components: int | None
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the columns, leading factors and L2 norms of items with factors, sorted by descending norm."""
        if n_components not in self._by_length:
            vectors = self.factors[:, :n_components]
            norms = np.linalg.norm(vectors, axis=1)
            order = np.argsort(-norms, kind="stable")
            self._by_length[n_components] = (
                order + self.with_factors.start,
                vectors[order],
                norms[order],
            )
        return self._by_length[n_components]

    @cached_property
    def pages(self) -> ItemPages:
        """The items with factors, clustered for approximate search."""
        return ItemPages(self.factors)

    def locate(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return a mask of the ids present in the block, and the column indices of those ids."""
        positions = np.searchsorted(self.ids, ids, sorter=self.by_id)
        found = positions < len(self.ids)
        found[found] = self.ids[self.by_id[positions[found]]] == ids[found]
        return found, self.by_id[positions[found]]
