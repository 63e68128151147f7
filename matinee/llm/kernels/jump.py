"""Jump consistent hashing (Lamping and Veach 2014)."""

import numpy as np

# The paper's linear congruential generator multiplier, required for compatibility with other implementations.
_MULTIPLIER = np.uint64(2862933555777941757)


def jump_hash(keys: np.ndarray, n_buckets: int) -> np.ndarray:
    """Return the bucket index for each 64-bit key.

    Each key seeds an increasing pseudorandom sequence of bucket indices and is assigned to the
    last one below ``n_buckets``. This takes about ``ln(n_buckets)`` iterations.
    """
    buckets = np.zeros(len(keys), np.int32)
    active_idx = np.arange(len(keys))
    state = keys.astype(np.uint64)
    while len(active_idx):
        state = state * _MULTIPLIER + 1
        next_bucket = (buckets[active_idx] + 1.0) * (2.0**31 / ((state >> 33) + 1))
        in_range = next_bucket < n_buckets
        active_idx = active_idx[in_range]
        state = state[in_range]
        buckets[active_idx] = next_bucket[in_range]
    return buckets
