"""Ranking rules that turn raw scores into recommendation list entries.

A rule's ``entries`` method returns each list's top items in a block. Its ``ceilings`` method returns an upper bound
on the item scores for each list and index page, or negative infinity if the page has no candidates.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from matinee.kernels.bounds import BOUND_TOLERANCE, ScoreBounds
from matinee.kernels.chunks import MIN_SCORE_RANGE, TIE_MARGIN, ScoringChunk, Entries

# Upper bound for a page that can only supply padding items, which rank below every scored item.
MAX_PADDING_SCORE = -1e100


def _concatenate_entries(parts: Sequence[Entries]) -> Entries:
    rows, columns, scores = (np.concatenate(arrays) for arrays in zip(*parts))
    order = np.argsort(rows, kind="stable")
    return rows[order], columns[order], scores[order]


@dataclass(frozen=True)
class TextRule:
    """Rank catalogue items by their dot product with the list's text profile."""

    positive_only: bool = False

    def entries(self, chunk: ScoringChunk) -> Entries:
        threshold = 0.0 if self.positive_only else -np.inf
        return chunk.best(chunk.raw("text"), chunk.block.with_text, above=threshold)

    def ceilings(self, bounds: ScoreBounds) -> np.ndarray:
        return (
            np.where(bounds.text_high > 0, bounds.text_high, -np.inf)
            if self.positive_only
            else bounds.text_high
        )


@dataclass(frozen=True)
class FactorRule:
    """Rank by predicted rating from the leading factors. A user without factors scores 0.

    A dot product cannot exceed the product of the item and user norms, so items are scanned by descending
    norm. A list stops early once a ``recall`` fraction of its entries beat that bound for all remaining
    items, which guarantees they are in the exact top k. With a recall of 1 the whole list is exact.
    """

    mean: float
    n_components: int | None = None
    recall: float = 1.0

    def entries(self, chunk: ScoringChunk) -> Entries:
        columns, item_factors, item_norms = chunk.block.longest_first(self.n_components)
        user_factors = chunk.factors[:, : self.n_components]
        user_norms = np.linalg.norm(user_factors, axis=1)
        means = np.where(chunk.modelled, self.mean, 0.0)
        top_entries = (np.empty(0, int), np.empty(0, int), np.empty(0))
        is_active = np.ones(len(user_factors), bool)
        start = 0
        end = max(64, len(item_factors) // 16 + 1)
        while is_active.any() and start < len(item_factors):
            scores = chunk.block.workspace.matrix(
                "rule", is_active.sum(), len(item_factors[start:end])
            )
            np.matmul(user_factors[is_active], item_factors[start:end].T, out=scores)
            scores += means[is_active, None]
            top_entries = chunk.top(
                *map(
                    np.append,
                    top_entries,
                    chunk.best(scores, columns[start:end], is_active),
                )
            )
            if end < len(item_factors):
                row, _, score = top_entries
                is_confirmed = (
                    score > (means + user_norms * item_norms[end] + TIE_MARGIN)[row]
                )
                n_entries, n_confirmed = (
                    np.bincount(row, weights, len(user_factors))
                    for weights in (None, is_confirmed)
                )
                is_active &= (n_entries < chunk.k) | (
                    n_confirmed < self.recall * chunk.k
                )
            start, end = end, 4 * end
        return top_entries

    def ceilings(self, bounds: ScoreBounds) -> np.ndarray:
        return (
            bounds.leading_factors(self.n_components)[1]
            + np.where(bounds.chunk.modelled, self.mean, 0.0)[:, None]
        )


@dataclass(frozen=True, eq=False)
class ProbeRule:
    """Rank by predicted rating, scoring only the pages with the highest estimated scores for each user.

    The number of probes is calibrated to reach ``recall`` on the top 2k items of the user factors in ``sample``.
    It uses 2k rather than k because users have often already seen the very top items. A list falls back to the
    exact rule if the probed pages do not fill it or if its user's factors are all zero.
    """

    mean: float
    sample: np.ndarray
    recall: float = 0.97

    def entries(self, chunk: ScoringChunk) -> Entries:
        can_probe = chunk.factors.any(axis=1) & (len(chunk.block.factors) > 0)
        k_values = np.unique(chunk.k[can_probe & (chunk.k > 0)])
        probed_entries = [
            self._probe(chunk, np.flatnonzero(can_probe & (chunk.k == k)), k)
            for k in k_values
        ]
        row, column, score = _concatenate_entries(
            [(np.empty(0, int), np.empty(0, int), np.empty(0)), *probed_entries]
        )
        needs_fallback = np.bincount(row, minlength=len(chunk.k)) < chunk.k
        fallback_row, *fallback = FactorRule(self.mean).entries(
            ScoringChunk(chunk.lists.filter(needs_fallback), chunk.block)
        )
        keep = ~needs_fallback[row]
        return _concatenate_entries(
            [
                (row[keep], column[keep], score[keep]),
                (np.flatnonzero(needs_fallback)[fallback_row], *fallback),
            ]
        )

    def ceilings(self, bounds: ScoreBounds) -> np.ndarray:
        return FactorRule(self.mean).ceilings(bounds)

    def _probe(self, chunk: ScoringChunk, rows: np.ndarray, k: int) -> Entries:
        pages = chunk.block.pages
        column_offset = chunk.block.with_factors.start
        user_factors = chunk.factors[rows]
        n_probes = pages.probes_needed(self.sample, 2 * k, self.recall)
        probed_pages = np.argpartition(
            -pages.promise(user_factors), n_probes - 1, axis=1
        )[:, :n_probes]
        items = pages.members[probed_pages]
        scores = np.where(
            items < 0, -np.inf, pages.scores(user_factors, probed_pages) + self.mean
        )

        seen_items = chunk.seen_columns - column_offset
        in_scope = (
            np.isin(chunk.seen_rows, rows)
            & (seen_items >= 0)
            & (seen_items < len(pages.page_of))
        )
        seen_users = np.searchsorted(rows, chunk.seen_rows[in_scope])
        seen_items = seen_items[in_scope]
        seen_idx, probe_idx = np.nonzero(
            probed_pages[seen_users] == pages.page_of[seen_items, None]
        )
        scores[
            seen_users[seen_idx], probe_idx, pages.place_of[seen_items[seen_idx]]
        ] = -np.inf

        scores = scores.reshape(len(rows), -1)
        items = items.reshape(len(rows), -1)
        kth = -min(k, scores.shape[1])
        row, position = np.nonzero(
            scores > np.partition(scores, kth, axis=1)[:, [kth]] - TIE_MARGIN
        )
        return chunk.top(
            rows[row], column_offset + items[row, position], scores[row, position]
        )


@dataclass(frozen=True)
class BlendRule:
    """Rank by a weighted sum of normalised text and factor scores, and pad short lists with popular items.

    A cold-start list has only catalogue items as candidates, and uses a popularity prior in place of the
    factor score. Padding items have no score.
    """

    content_weight: float = 0.35
    factor_weight: float = 0.65
    prior_weight: float = 0.10
    prior_depth: int = 5000

    def entries(self, chunk: ScoringChunk) -> Entries:
        block = chunk.block
        scores = chunk.matrix("rule", block.with_factors.stop)
        chunk.scale("text", self.content_weight, out=scores[:, block.with_text])
        scores[:, block.with_text.stop :] = np.where(chunk.cold, -np.inf, 0.0)[:, None]
        factor_weights = np.where(chunk.cold, 0.0, self.factor_weight)
        factor_buffer = chunk.matrix("part", len(block.factors))
        scores[:, block.with_factors] += chunk.scale(
            "factor", factor_weights, out=factor_buffer
        )
        ranks = block.pop_ranks[block.with_text]
        prior = self.prior_weight / np.where(
            (ranks > 0) & (ranks <= self.prior_depth), ranks, np.inf
        )
        for row in np.flatnonzero(chunk.cold):
            scores[row, block.with_text] += prior
        return self._padded(chunk, chunk.best(scores, slice(scores.shape[1])))

    def ceilings(self, bounds: ScoreBounds) -> np.ndarray:
        pages = bounds.pages
        is_cold = bounds.chunk.cold[:, None]

        def scale_bound(
            score_type: str, upper_bound: np.ndarray, weight: float
        ) -> np.ndarray:
            low, high = (bound[:, None] for bound in bounds.chunk.bounds(score_type))
            has_range = high - low >= MIN_SCORE_RANGE
            scaled = (upper_bound - np.where(has_range, low, 0)) / np.where(
                has_range, high - low, 1
            )
            return scaled.clip(0, 1) * (has_range * max(weight, 0))

        ranks = np.where(
            (pages.best_ranks > 0) & (pages.best_ranks <= self.prior_depth),
            pages.best_ranks,
            np.inf,
        )
        non_text_bound = np.where(
            is_cold,
            max(self.prior_weight, 0) / ranks,
            scale_bound("factor", bounds.factors[1], self.factor_weight),
        )
        blend_bound = (
            scale_bound("text", bounds.text_high, self.content_weight) + non_text_bound
        ) * (1 + BOUND_TOLERANCE)
        padding_bound = np.where(pages.best_ranks > 0, MAX_PADDING_SCORE, -np.inf)
        return np.where(
            pages.has_text | pages.has_factors & ~is_cold, blend_bound, padding_bound
        )

    @staticmethod
    def _padded(chunk: ScoringChunk, entries: Entries) -> Entries:
        rows, columns, _ = entries
        parts = [entries]
        popular = chunk.block.by_popularity
        n_missing = chunk.k - np.bincount(rows, minlength=len(chunk.k))
        for row in np.flatnonzero(n_missing):
            excluded = np.concatenate(
                [columns[rows == row], chunk.seen_columns[chunk.seen_rows == row]]
            )
            padding = popular[~np.isin(popular, excluded)][: n_missing[row]]
            parts.append(
                (np.full(len(padding), row), padding, np.full(len(padding), np.nan))
            )
        return _concatenate_entries(parts)


RankingRule = TextRule | FactorRule | ProbeRule | BlendRule
