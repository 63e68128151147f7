"""Scoring and top-k selection for a chunk of recommendation lists against a block of items."""

import numpy as np
import pyarrow as pa

from matinee.kernels.arrays import (
    lengths_to_offsets,
    offsets_to_row_indices,
    flatten_lists,
    lists_to_matrix,
    to_numpy,
)
from matinee.kernels.blocks import ItemBlock

# Scores equal to this many decimals are tied; ties are broken by lowest item id.
TIE_DECIMALS = 9
TIE_MARGIN = 2 * 10.0**-TIE_DECIMALS
# Scores whose range is narrower than this all scale to 0.
MIN_SCORE_RANGE = 1e-8

# List row indices, item column indices and scores, ordered by row and then by rank.
Entries = tuple[np.ndarray, np.ndarray, np.ndarray]


def quantize_scores(scores: np.ndarray) -> np.ndarray:
    """Quantize scores to the whole numbers used for ranking."""
    return np.floor(scores * 10.0**TIE_DECIMALS + 0.5)


class ScoringChunk:
    """A chunk of lists to score against an item block. Raw scores are cached and shared by all rules."""

    def __init__(self, lists: pa.RecordBatch, block: ItemBlock):
        self.lists, self.block = lists, block
        self.k = np.clip(to_numpy(lists["k"]), 0, len(block.ids))
        self.cold = to_numpy(lists["cold"])
        self.modelled = to_numpy(lists["factors"].is_valid())
        self.factors = lists_to_matrix(lists["factors"], block.factors.shape[1])
        offsets, seen_ids = flatten_lists(lists["seen"])
        found, self.seen_columns = block.locate(to_numpy(seen_ids))
        self.seen_rows = offsets_to_row_indices(offsets)[found]
        self._raw, self._bounds = {}, {}

    def matrix(self, name: str, n_columns: int) -> np.ndarray:
        """Return an uninitialized matrix from the buffer pool, with one row per list."""
        return self.block.workspace.matrix(name, len(self.k), n_columns)

    def _profiles(self) -> np.ndarray:
        if "profile" in self.lists.schema.names:
            return self.block.text.align(self.lists["profile"])
        offsets, history = flatten_lists(self.lists["history"])
        found, columns = self.block.locate(to_numpy(history.field("item_id")))
        rows = offsets_to_row_indices(offsets)[found]
        views = to_numpy(history.field("views"))[found]
        has_text = columns < self.block.with_text.stop
        return self.block.text.mean_vectors(
            len(self.k), rows[has_text], columns[has_text], views[has_text]
        )

    def raw(self, score_type: str) -> np.ndarray:
        """Return the dot products with the block's ``text`` or ``factor`` vectors."""
        if score_type not in self._raw:
            if score_type == "text":
                self._raw[score_type] = self.block.text.dot(self._profiles())
            else:
                scores = self.matrix(score_type, len(self.block.factors))
                self._raw[score_type] = np.matmul(
                    self.factors, self.block.factors.T, out=scores
                )
        return self._raw[score_type]

    def raw_at(
        self, score_type: str, rows: np.ndarray, columns: np.ndarray
    ) -> pa.Array:
        """Return the raw scores at the given rows and columns, with nulls for items lacking that vector type."""
        span = self.block.with_text if score_type == "text" else self.block.with_factors
        in_span = (span.start <= columns) & (columns < span.stop)
        scores = np.zeros(len(rows))
        scores[in_span] = self.raw(score_type)[
            rows[in_span], columns[in_span] - span.start
        ]
        return pa.array(scores, mask=~in_span)

    def bounds(self, score_type: str) -> tuple[np.ndarray, np.ndarray]:
        """Return each list's min and max raw score across this block and its ``ranges`` column, if present."""
        if score_type not in self._bounds:
            raw_scores = self.raw(score_type)
            low = raw_scores.min(1, initial=np.inf)
            high = raw_scores.max(1, initial=-np.inf)
            if "ranges" in self.lists.schema.names:
                prior_low, prior_high = (
                    to_numpy(self.lists["ranges"].field(f"{score_type}_{suffix}"))
                    for suffix in ("low", "high")
                )
                low = np.minimum(low, prior_low)
                high = np.maximum(high, prior_high)
            self._bounds[score_type] = low, high
        return self._bounds[score_type]

    def scale(self, score_type: str, weights, out: np.ndarray) -> np.ndarray:
        """Min-max scale each list's raw scores to the range from 0 to its weight."""
        low, high = self.bounds(score_type)
        np.subtract(self.raw(score_type), low[:, None], out=out)
        out *= (weights / np.where(high - low < MIN_SCORE_RANGE, np.inf, high - low))[
            :, None
        ]
        return out

    def best(
        self, scores: np.ndarray, columns, rows=slice(None), above=-np.inf
    ) -> Entries:
        """Return the top-k unseen entries of a score matrix over the given list rows and item columns.

        Only scores greater than ``above`` qualify, so a score of -inf excludes an item.
        """
        rows = np.arange(len(self.k))[rows]
        columns = np.arange(len(self.block.ids))[columns]
        seen_rows = _build_inverse_index(rows, len(self.k))[self.seen_rows]
        seen_columns = _build_inverse_index(columns, len(self.block.ids))[
            self.seen_columns
        ]
        in_matrix = (seen_rows >= 0) & (seen_columns >= 0)
        seen_idx = seen_rows[in_matrix], seen_columns[in_matrix]
        saved_scores, scores[seen_idx] = scores[seen_idx], -np.inf
        candidates = _contenders(
            scores, self.block.ids[columns], int(self.k.max(initial=1)), above
        )
        scores[seen_idx] = saved_scores

        row_idx, column_idx = np.divmod(candidates, max(1, len(columns)))
        return self.top(rows[row_idx], columns[column_idx], scores.ravel()[candidates])

    def top(self, rows: np.ndarray, columns: np.ndarray, scores: np.ndarray) -> Entries:
        """Return the top ``k`` candidates of each list."""
        order = np.lexsort((self.block.ids[columns], -quantize_scores(scores), rows))
        starts = lengths_to_offsets(np.bincount(rows, minlength=len(self.k)))
        top_idx = order[
            np.arange(len(rows)) - starts[rows[order]] < self.k[rows[order]]
        ]
        return rows[top_idx], columns[top_idx], scores[top_idx]


def _build_inverse_index(indices: np.ndarray, size: int) -> np.ndarray:
    inverse = np.full(size, -1)
    inverse[indices] = np.arange(len(indices))
    return inverse


def _contenders(
    scores: np.ndarray, ids: np.ndarray, k: int, above: float
) -> np.ndarray:
    """Return the flat indices of a small candidate set guaranteed to contain each row's top ``k`` scores."""
    if len(ids) <= k:
        return np.flatnonzero(scores > above)
    # The k-th largest of the maxima of disjoint segments is a cheap lower bound on the k-th best score.
    maxima = np.maximum.reduceat(
        scores, np.arange(0, len(ids), max(1, len(ids) // (4 * k))), axis=1
    )
    thresholds = np.partition(maxima, -k, axis=1)[:, [-k]]
    candidate_mask = scores > np.maximum(
        np.nextafter(thresholds - TIE_MARGIN, -np.inf), above
    )
    # When many items tie at the threshold (e.g. for a user with no history), only the k lowest ids are needed.
    for row in np.flatnonzero((maxima == thresholds).sum(1) > k):
        tied = np.flatnonzero(scores[row] == thresholds[row])
        candidate_mask[row, tied[np.argpartition(ids[tied], k)[k:]]] = False
    return np.flatnonzero(candidate_mask)
