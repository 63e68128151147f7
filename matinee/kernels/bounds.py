"""Upper and lower bounds on the scores of a page's items, computed from per-page summary statistics."""

from functools import cached_property

import numpy as np
import pyarrow as pa

from matinee.kernels.arrays import (
    gather_row_positions,
    offsets_to_row_indices,
    flatten_lists,
    to_list_array,
    lists_to_matrix,
    to_numpy,
)
from matinee.kernels.blocks import TermIndex, BufferPool
from matinee.kernels.chunks import ScoringChunk

# Number of top-weighted profile terms that a text bound evaluates individually; the tighter bound is used.
TERM_DEPTHS = (64, 12)
# Relative tolerance added to bounds, well above the floating-point rounding error of a score.
BOUND_TOLERANCE = 1e-12
# Approximate number of page terms processed per batch when tightening bounds.
TERM_BATCH_SIZE = 2**16


class PageDirectory:
    """Summary statistics for all pages. Page ``i`` spans blocks ``first_blocks[i]`` to ``last_blocks[i]``.

    For text, it stores an inverted index of each page's terms with their maximum (``weight``) and minimum (``low``)
    weights among the items containing them. ``shared`` terms occur in all items of a page, ``scattered`` terms in only
    some. It also stores the maximum L1 norm (``mass``) and squared L2 norm (``square``) of the items' weights.
    For factors, it stores the maximum L2 norm (``length``) and the bounding box of the vectors.
    """

    def __init__(self, pages: pa.Table, rank: int):
        self.first_blocks = to_numpy(pages["first_block"])
        self.last_blocks = to_numpy(pages["last_block"])
        self.lowest_ids = to_numpy(pages["lowest_id"])
        self.best_ranks = to_numpy(pages["best_rank"], fill=0)
        self.has_text, self.has_factors = (
            to_numpy(pages[name].is_valid()) for name in ("mass", "length")
        )
        self.masses, self.squares, self.lengths = (
            to_numpy(pages[name], 0.0) for name in ("mass", "square", "length")
        )
        (shared_offsets, shared), (scattered_offsets, scattered) = flatten_lists(
            pages["shared"]
        ), flatten_lists(pages["scattered"])
        page_order = np.argsort(
            np.append(
                offsets_to_row_indices(shared_offsets),
                offsets_to_row_indices(scattered_offsets),
            ),
            kind="stable",
        )
        terms = pa.concat_arrays([shared, scattered.cast(shared.type)]).take(page_order)
        self.term_lows = to_numpy(terms.field("low"))
        self.everywhere = page_order < len(shared)
        self.highest = TermIndex(
            to_list_array(shared_offsets + scattered_offsets, terms), BufferPool()
        )
        min_weights = pa.StructArray.from_arrays(
            [shared.field("term"), shared.field("low")], ["term", "weight"]
        )
        self.lowest = TermIndex(
            to_list_array(shared_offsets, min_weights), BufferPool()
        )
        lows = lists_to_matrix(pages["lows"], rank)
        highs = lists_to_matrix(pages["highs"], rank)
        self.centres = (highs + lows) / 2
        self.radii = (highs - lows) / 2

    def __len__(self) -> int:
        return len(self.lowest_ids)


class ScoreBounds:
    """Raw score bounds for a chunk, as matrices of shape (lists, pages). Text weights must be non-negative.

    A page with no vectors of a score type (text or factor) has a lower bound of +inf and an upper bound of -inf.
    """

    def __init__(self, chunk: ScoringChunk, pages: PageDirectory):
        self.chunk, self.pages = chunk, pages

    @cached_property
    def _profiles(self) -> np.ndarray:
        return self.pages.highest.align(self.chunk.lists["profile"])

    @cached_property
    def text_high(self) -> np.ndarray:
        """The block-max upper bound (Ding and Suel 2011), tightened for profiles with many low-weight terms.

        No single item contains all the terms of its page. For any threshold, profile weights up to it contribute at
        most the threshold times the item's L1 norm, so only the excess is multiplied by the page's maximum weights.
        """
        index = self.pages.highest
        profiles = self._profiles
        high = np.inf
        sorted_weights = np.pad(profiles, ((0, 0), (0, TERM_DEPTHS[0] + 1)))
        sorted_weights.sort(axis=1)
        for depth in TERM_DEPTHS:
            threshold = sorted_weights[:, [-depth - 1]]
            high = np.minimum(
                high,
                index.dot(np.maximum(profiles - threshold, 0))
                + threshold * self.pages.masses,
            )
        return np.where(self.pages.has_text, high * (1 + BOUND_TOLERANCE), -np.inf)

    def tighten_text(self, candidate_mask: np.ndarray) -> None:
        """Tighten ``text_high`` in place for the masked (list, page) pairs, using a costlier Lagrangian bound.

        For any multiplier m, a score is at most m times the item's squared L2 norm, plus ``x * (p - m * x)`` for
        each term with weight x in the item and p in the profile. Each such gain is maximized independently over the
        term's weight range in the page. A term with high item weights and a low profile weight then adds nothing,
        and lowers the bound if all items in the page contain it. Half the score to beat is a near-optimal multiplier.
        """
        pages = self.pages
        index = self.pages.highest
        high = self.text_high
        pairs = np.argwhere(candidate_mask & (high > 0))
        if not len(pairs):
            return
        max_scores = self.chunk.bounds("text")[1]
        n_terms = np.diff(index.offsets)[pairs[:, 1]].sum()
        for batch in np.array_split(pairs, 1 + n_terms // TERM_BATCH_SIZE):
            row, page = batch.T
            multipliers = np.maximum(max_scores[row], high[row, page] / 4) / 2
            pair_idx, positions = gather_row_positions(index.offsets, page)
            profile_weight = self._profiles[row[pair_idx], index.columns[positions]]
            multiplier = multipliers[pair_idx]
            item_weight = np.clip(
                profile_weight / (2 * multiplier),
                pages.term_lows[positions],
                index.weights[positions],
            )
            term_gain = item_weight * (profile_weight - multiplier * item_weight)
            total_gain = np.bincount(
                pair_idx,
                term_gain * (pages.everywhere[positions] | (term_gain > 0)),
                len(batch),
            )
            bound = (
                multipliers * pages.squares[page] * (1 + BOUND_TOLERANCE)
                + total_gain
                + BOUND_TOLERANCE * np.abs(total_gain)
            )
            high[row, page] = np.minimum(high[row, page], bound)

    @cached_property
    def text_low(self) -> np.ndarray:
        """The lower bound on text scores, from the terms shared by all items of a page."""
        low = self.pages.lowest.dot(
            self.pages.lowest.align(self.chunk.lists["profile"])
        )
        return np.where(self.pages.has_text, low * (1 - BOUND_TOLERANCE), np.inf)

    def leading_factors(
        self, n_components: int | None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return lower and upper bounds on leading-factor dot products: the tighter of the norm and box bounds."""
        pages = self.pages
        user_factors = self.chunk.factors[:, :n_components]
        norm_bound = np.linalg.norm(user_factors, axis=1, keepdims=True) * pages.lengths
        midpoint = user_factors @ pages.centres[:, :n_components].T
        radius = np.abs(user_factors) @ pages.radii[:, :n_components].T
        low = np.maximum(midpoint - radius, -norm_bound)
        high = np.minimum(midpoint + radius, norm_bound)
        tolerance = np.where(pages.has_factors, BOUND_TOLERANCE * norm_bound, -np.inf)
        return low - tolerance, high + tolerance

    @cached_property
    def factors(self) -> tuple[np.ndarray, np.ndarray]:
        """The lower and upper bounds on dot products over all factors."""
        return self.leading_factors(None)

    def beyond_ranges(self, include_cold_factors: bool) -> np.ndarray:
        """Flag pages that may score outside a list's current ranges. Blends ignore a cold-start list's factors."""

        def exceeds_range(
            score_type: str, low: np.ndarray, high: np.ndarray
        ) -> np.ndarray:
            min_scores, max_scores = self.chunk.bounds(score_type)
            return (low < min_scores[:, None]) | (high > max_scores[:, None])

        uses_factors = (include_cold_factors | ~self.chunk.cold)[:, None]
        return exceeds_range(
            "text", self.text_low, self.text_high
        ) | uses_factors & exceeds_range("factor", *self.factors)
