"""Isotonic regression of the positive rate using the pool adjacent violators algorithm (Ayer et al. 1955)."""

import numpy as np
import pyarrow as pa


def find_pool_starts(positives: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Merge neighbours until ``positives / counts`` is strictly increasing, and return each pool's start index.

    The merge order does not affect the result, so vectorised passes merge whole non-increasing runs while that
    shrinks the input enough. A stack-based pass then merges the rest using integer arithmetic.
    """
    starts = np.arange(len(counts))
    while True:
        rates = positives / counts
        run_starts = np.flatnonzero(np.append(True, rates[1:] > rates[:-1]))
        starts = starts[run_starts]
        positives = np.add.reduceat(positives, run_starts)
        counts = np.add.reduceat(counts, run_starts)
        if len(run_starts) > 0.9 * len(rates):
            break
    pools = []
    for start, n_positives, count in zip(
        starts.tolist(), positives.tolist(), counts.tolist()
    ):
        while pools and pools[-1][1] * count >= n_positives * pools[-1][2]:
            start, prev_positives, prev_count = pools.pop()
            n_positives = n_positives + prev_positives
            count = count + prev_count
        pools.append((start, n_positives, count))
    return np.array([start for start, _, _ in pools])


def pool_adjacent_violators(steps: pa.Table) -> pa.Table:
    """Pool disjoint steps ``low, high, n, positives``. Any other column keeps the value of a pool's first step."""
    steps = steps.sort_by("low")
    sums = {name: steps[name].to_numpy() for name in ("positives", "n")}
    starts = find_pool_starts(*sums.values())
    pooled = {name: np.add.reduceat(values, starts) for name, values in sums.items()}
    pooled["high"] = steps["high"].take(np.append(starts[1:], len(steps)) - 1)
    return pa.table(
        {name: steps[name].take(starts) for name in steps.column_names} | pooled
    )
