"""Ranking metrics for a single list, computed from the ascending ranks of its relevant items."""

import math
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql import functions as F


def dcg(hit_ranks: Column) -> Column:
    """Compute discounted cumulative gain (DCG) with binary relevance."""
    return F.aggregate(
        hit_ranks, F.lit(0.0), lambda acc, rank: acc + 1 / F.log2(rank + 1)
    )


def ideal_dcg(n_hits: Column, max_hits: int) -> Column:
    """Return the DCG of a list with all hits ranked first. ``n_hits`` must be between 1 and ``max_hits``."""
    cumulative_gains = accumulate(
        1 / math.log2(rank + 1) for rank in range(1, max_hits + 1)
    )
    idcg_lookup = F.expr(
        "array({})".format(", ".join(f"{gain!r}D" for gain in cumulative_gains))
    )
    return F.element_at(idcg_lookup, n_hits.cast("int"))


def precision_sum(hit_ranks: Column) -> Column:
    """Sum the precision at each hit rank."""
    precisions = F.transform(hit_ranks, lambda rank, hit_index: (hit_index + 1) / rank)
    return F.aggregate(precisions, F.lit(0.0), lambda acc, precision: acc + precision)
