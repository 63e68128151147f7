"""Rank lists against the head block of an index and route each list to the blocks it still needs to search."""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from matinee.kernels.arrays import (
    lengths_to_offsets,
    offsets_to_row_indices,
    flatten_lists,
    to_list_array,
    to_numpy,
)
from matinee.kernels.blocks import ItemBlock, pack_vectors
from matinee.kernels.bounds import ScoreBounds, PageDirectory
from matinee.kernels.chunks import ScoringChunk, Entries, quantize_scores
from matinee.kernels.ranking import to_list_columns, iter_chunks
from matinee.kernels.rules import BlendRule, RankingRule


class SearchPass(NamedTuple):
    """The ranking rules and probe limit for one pass over the index.

    ``n_probes`` is how many of its highest-priority blocks a list may search for each rule; None means all.
    ``explained`` requests raw scores and exact score ranges even if no blend needs them.
    """

    rules: Sequence[RankingRule]
    explained: bool
    n_probes: int | None

    @property
    def detailed(self) -> bool:
        """Whether the output includes each entry's raw scores and each list's score ranges."""
        return self.explained or any(isinstance(rule, BlendRule) for rule in self.rules)


def _get_kth_entries(
    chunk: ScoringChunk, entries: Entries
) -> tuple[np.ndarray, np.ndarray]:
    """Return the score and id of each list's k-th entry. The score is NaN if that entry is missing or is padding."""
    rows, columns, scores = entries
    is_kth = (
        np.arange(len(rows)) - np.searchsorted(rows, rows)
        == to_numpy(chunk.lists["k"])[rows] - 1
    )
    kth_scores = np.full(len(chunk.k), np.nan)
    kth_ids = np.zeros(len(chunk.k), np.int64)
    kth_scores[rows[is_kth]], kth_ids[rows[is_kth]] = (
        scores[is_kth],
        chunk.block.ids[columns[is_kth]],
    )
    return kth_scores, kth_ids


def _can_enter_top_k(
    upper_bounds: np.ndarray,
    pages: PageDirectory,
    kth_scores: np.ndarray,
    kth_ids: np.ndarray,
) -> np.ndarray:
    """Check whether each page may hold an item that outscores a list's k-th entry, or ties it with a lower id."""
    kth_scores = np.where(np.isnan(kth_scores), -np.inf, quantize_scores(kth_scores))[
        :, None
    ]
    return (upper_bounds > kth_scores) | (upper_bounds == kth_scores) & (
        kth_scores > -np.inf
    ) & (pages.lowest_ids < kth_ids[:, None])


def _prioritize_blocks(
    pages: PageDirectory, is_candidate: np.ndarray, priorities: np.ndarray
) -> np.ndarray:
    """Return the distinct ``list << 32 | block`` pairs of the candidate pages, by list and descending priority."""
    row, page = np.nonzero(is_candidate)
    order = np.lexsort((-priorities[row, page], row))
    row, page = row[order], page[order]
    offsets = lengths_to_offsets(pages.last_blocks[page] - pages.first_blocks[page] + 1)
    candidate_idx = offsets_to_row_indices(offsets)
    pairs = (
        row[candidate_idx] << 32
        | np.arange(offsets[-1])
        + (pages.first_blocks[page] - offsets[:-1])[candidate_idx]
    )
    return pairs[np.sort(np.unique(pairs, return_index=True)[1])]


def _find_candidate_pages(
    bounds: ScoreBounds, head_entries: Sequence[Entries], search_pass: SearchPass
) -> Iterator[tuple]:
    """Yield a candidate page mask, page priorities and a probe limit for each rule and, if needed, the score ranges."""
    chunk = bounds.chunk
    pages = bounds.pages
    lists = bounds.chunk.lists
    is_active = (to_numpy(lists["k"]) > 0)[:, None]
    is_later_pass = "floors" in lists.schema.names
    for rule_idx, (rule, entries) in enumerate(zip(search_pass.rules, head_entries)):
        upper_bounds = quantize_scores(rule.ceilings(bounds))
        is_candidate = is_active & _can_enter_top_k(
            upper_bounds, pages, *_get_kth_entries(chunk, entries)
        )
        if is_later_pass:
            prev_kth = pc.list_element(lists["floors"], rule_idx)
            kth_scores = to_numpy(prev_kth.field("score"), np.nan)
            kth_ids = to_numpy(prev_kth.field("item_id"), 0)
            is_candidate &= _can_enter_top_k(upper_bounds, pages, kth_scores, kth_ids)
        yield is_candidate, upper_bounds, search_pass.n_probes or np.inf
    if search_pass.detailed and not is_later_pass:
        may_widen_ranges = is_active & bounds.beyond_ranges(search_pass.explained)
        yield may_widen_ranges, np.zeros(may_widen_ranges.shape), np.inf


def select_blocks(
    chunk: ScoringChunk,
    pages: PageDirectory,
    head_entries: Sequence[Entries],
    search_pass: SearchPass,
) -> tuple[pa.Array, np.ndarray]:
    """Return the blocks that each list searches in this pass, and whether any of its candidate blocks were deferred.

    ``head_entries`` holds each rule's entries from the head block. Lists from an earlier pass also carry their exact
    score ranges, that pass's k-th entries in ``floors``, and the blocks already searched in ``done``. Cheap text
    bounds prune most pages, so tighter bounds are computed only for the rest.
    """
    bounds = ScoreBounds(chunk, pages)
    lists = chunk.lists
    if pages.has_text.any():
        bounds.tighten_text(
            np.any(
                [
                    is_candidate
                    for is_candidate, _, _ in _find_candidate_pages(
                        bounds, head_entries, search_pass
                    )
                ],
                axis=0,
            )
        )
    selected = [np.empty(0, np.int64)]
    deferred = [np.empty(0, np.int64)]
    for is_candidate, priorities, n_probes in _find_candidate_pages(
        bounds, head_entries, search_pass
    ):
        pairs = _prioritize_blocks(pages, is_candidate, priorities)
        within_limit = (
            np.arange(len(pairs)) - np.searchsorted(pairs >> 32, pairs >> 32) < n_probes
        )
        selected.append(pairs[within_limit])
        deferred.append(pairs[~within_limit])
    to_search = np.unique(np.concatenate(selected))
    if "done" in lists.schema.names:
        offsets, searched_blocks = flatten_lists(lists["done"])
        to_search = np.setdiff1d(
            to_search, offsets_to_row_indices(offsets) << 32 | to_numpy(searched_blocks)
        )
    remaining = np.setdiff1d(np.concatenate(deferred), to_search)
    n_to_search, n_remaining = (
        np.bincount(pairs >> 32, minlength=len(lists))
        for pairs in (to_search, remaining)
    )
    return (
        to_list_array(
            lengths_to_offsets(n_to_search), pa.array(to_search.astype(np.int32))
        ),
        n_remaining > 0,
    )


def route_batch(
    lists: pa.RecordBatch,
    head: ItemBlock,
    pages: PageDirectory,
    search_pass: SearchPass,
) -> Iterator[pa.Table]:
    """Yield each list's entries from the head block, one row per rule.

    The first rule's row also carries the ``blocks`` to search and the columns needed to search them. ``put_off``
    flags lists with deferred blocks, and ``finished`` is set on all rows of a list that has no blocks to search.
    """
    for chunk in iter_chunks(lists, head, max(len(pages), len(pages.highest.terms))):
        head_entries = [rule.entries(chunk) for rule in search_pass.rules]
        blocks, has_deferred = select_blocks(chunk, pages, head_entries, search_pass)
        finished = to_numpy(blocks.value_lengths()) == 0
        payload = {"blocks": blocks, "profile": pack_vectors(chunk.lists["profile"])}
        payload |= {name: chunk.lists[name] for name in ("factors", "seen")}
        for rule_idx, entries in enumerate(head_entries):
            payload_indices = pa.array(
                np.arange(len(finished)), mask=finished | (rule_idx > 0)
            )
            masked_payload = {
                name: column.take(payload_indices) for name, column in payload.items()
            }
            flags = {"finished": finished, "put_off": has_deferred}
            yield pa.table(
                to_list_columns(chunk, rule_idx, entries, search_pass.detailed)
                | flags
                | masked_payload
            )
