"""Best-fit decreasing bin packing, refined by local search with swaps between underfull bins."""

import heapq
from collections import Counter, defaultdict
from itertools import chain, combinations_with_replacement

import numpy as np

from matinee.kernels.arrays import lengths_to_offsets, offsets_to_row_indices


def best_fit_decreasing(lengths: list[int], capacity: int) -> list[list[int]]:
    """Place each length, in descending order, into the fullest bin that has room for it."""
    bins = []
    bins_by_gap = defaultdict(list)
    gap_bitset = 0
    for length in sorted(lengths, reverse=True):
        if fitting_gaps := gap_bitset >> length:
            gap = length + (fitting_gaps & -fitting_gaps).bit_length() - 1
            target_bin = bins_by_gap[gap].pop()
            if not bins_by_gap[gap]:
                gap_bitset ^= 1 << gap
        else:
            gap, target_bin = capacity, []
            bins.append(target_bin)
        target_bin.append(length)
        bins_by_gap[gap - length].append(target_bin)
        gap_bitset |= 1 << (gap - length)
    return bins


def _bundles(bin_items: list[int]) -> dict[int, tuple[int, ...]]:
    """Map each sum of zero, one or two of a bin's items to one subset with that sum."""
    counts = Counter(bin_items)
    pairs = (
        pair
        for pair in combinations_with_replacement(counts, 2)
        if counts[pair[0]] >= pair.count(pair[0])
    )
    return {sum(subset): subset for subset in chain(pairs, zip(counts), [()])}


class _SwapCandidateIndex:
    """Index of the item subsets that underfull bins can swap out, keyed by total length with the emptiest bin first."""

    def __init__(self, bins: list[list[int]], capacity: int):
        self.bins, self.capacity = bins, capacity
        self.bundles, self.versions = {}, [0] * len(bins)
        self.offers = defaultdict(list)
        self.lowest_fill = np.full(capacity + 1, capacity)
        for bin_idx in range(len(bins)):
            self._enter(bin_idx)

    def _enter(self, bin_idx: int) -> None:
        if 0 < (fill := sum(self.bins[bin_idx])) < self.capacity:
            self.bundles[bin_idx] = _bundles(self.bins[bin_idx])
            for total in self.bundles[bin_idx]:
                heapq.heappush(
                    self.offers[total], (fill, bin_idx, self.versions[bin_idx])
                )
                self.lowest_fill[total] = self.offers[total][0][0]

    def _leave(self, bin_idx: int) -> dict[int, tuple[int, ...]]:
        self.versions[bin_idx] += 1
        for total in self.bundles[bin_idx]:
            heap = self.offers[total]
            while heap and heap[0][2] != self.versions[heap[0][1]]:
                heapq.heappop(heap)
            self.lowest_fill[total] = heap[0][0] if heap else self.capacity
        return self.bundles.pop(bin_idx)

    def trade(self, receiver_idx: int) -> bool:
        """Apply the swap into this bin that most increases the sum of squared fills. Return whether one was found."""
        subsets = self._leave(receiver_idx)
        fill = sum(self.bins[receiver_idx])
        deltas = np.arange(self.capacity - fill + 1)
        best_gain = 0
        outgoing_total = 0
        incoming_total = 0
        for total in subsets:
            # Moving d tokens from a bin with fill g to one with fill f increases the objective by 2 * d * (d + f - g).
            gains = deltas * (
                deltas + fill - self.lowest_fill[total : total + len(deltas)]
            )
            if gains[delta := int(gains.argmax())] > best_gain:
                best_gain = gains[delta]
                outgoing_total = total
                incoming_total = total + delta
        if best_gain:
            donor_idx = self.offers[incoming_total][0][1]
            for source, target, subset in (
                (receiver_idx, donor_idx, subsets[outgoing_total]),
                (donor_idx, receiver_idx, self._leave(donor_idx)[incoming_total]),
            ):
                for length in subset:
                    self.bins[source].remove(length)
                    self.bins[target].append(length)
            self._enter(donor_idx)
        self._enter(receiver_idx)
        return best_gain > 0


def refine_packing(bins: list[list[int]], capacity: int) -> list[list[int]]:
    """Move or swap up to two items per bin at a time until the sum of squared fills stops increasing.

    This objective favours making full bins fuller, which concentrates free space in a few bins until they are empty.
    """
    bins = [list(bin_items) for bin_items in bins]
    swap_index = _SwapCandidateIndex(bins, capacity)
    improved = True
    while improved:
        fullest_first = sorted(
            swap_index.bundles, key=lambda bin_idx: (-sum(bins[bin_idx]), bin_idx)
        )
        improved = sum(
            swap_index.trade(bin_idx)
            for bin_idx in fullest_first
            if bin_idx in swap_index.bundles
        )
    return [bin_items for bin_items in bins if bin_items]


def pack(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each item's bin index and offset within that bin. Items of equal length are assigned in input order."""
    bins = refine_packing(best_fit_decreasing(lengths.tolist(), capacity), capacity)
    packed_lengths = np.fromiter(chain.from_iterable(bins), np.int64)
    bin_starts = lengths_to_offsets([len(bin_items) for bin_items in bins])
    bin_indices = offsets_to_row_indices(bin_starts)
    token_offsets = lengths_to_offsets(packed_lengths)
    positions = np.empty(len(lengths), np.int64)
    positions[np.argsort(lengths, kind="stable")] = np.argsort(
        packed_lengths, kind="stable"
    )
    return (
        bin_indices[positions],
        (token_offsets[:-1] - token_offsets[bin_starts[bin_indices]])[positions],
    )
