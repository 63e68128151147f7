"""Blocked Bloom filter for 64-bit hashes, stored as an array of 64-bit slots.

Each hash sets a few bits in each of two slots (Putze, Sanders and Singler 2007). A lookup therefore takes two memory
accesses, and a filter can be built in parallel by combining each slot's bitmasks with a bitwise OR.
"""

import math
from collections.abc import Iterator

import numpy as np

from matinee.llm.kernels.texts import generate_odd_multipliers

# Gives a false positive rate of about 0.1%.
BYTES_PER_HASH = 2
_BITS_PER_PROBE = 5
_MULTIPLIERS = generate_odd_multipliers(5, 2, 2)


def compute_slot_count(n_hashes: int, max_bytes: int) -> int:
    """Return the slot count for ``n_hashes`` hashes. Hitting the ``max_bytes`` cap raises the false positive rate."""
    return max(1, min(math.ceil(n_hashes * BYTES_PER_HASH / 8), max_bytes // 8))


def iter_slot_masks(
    hashes: np.ndarray, n_slots: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the slot indices and bitmasks of the hashes for each of the two probes."""
    folded = hashes ^ hashes >> 32
    for slot_multiplier, mask_multiplier in _MULTIPLIERS:
        mask_hashes = folded * mask_multiplier
        masks = np.zeros_like(hashes)
        for i in range(_BITS_PER_PROBE):
            masks |= np.uint64(1) << (mask_hashes << 6 * i >> 58)
        yield ((folded * slot_multiplier >> 32) * np.uint64(n_slots) >> 32).astype(
            np.int32
        ), masks


def contains(slots: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Test each hash for membership. False positives are possible, but false negatives are not."""
    return np.logical_and(
        *(
            slots.take(slot_indices) & masks == masks
            for slot_indices, masks in iter_slot_masks(hashes, len(slots))
        )
    )
