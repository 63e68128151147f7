"""Test jump consistent hashing and slot numbering within shards."""

from collections import Counter

import numpy as np
import pytest

from matinee.llm import sharding
from matinee.llm.kernels.jump import jump_hash
from tests.compare import rows
from tests.llm import corpus


def reference_bucket(key: int, n_buckets: int) -> int:
    bucket, next_bucket = -1, 0
    while next_bucket < n_buckets:
        bucket = next_bucket
        key = (key * 2862933555777941757 + 1) % 2**64
        next_bucket = int((bucket + 1) * (2**31 / ((key >> 33) + 1)))
    return bucket


@pytest.mark.parametrize("n_buckets", [1, 2, 8, 1000, 2**31 - 1])
def test_vectorized_jump_hash_matches_scalar_reference(n_buckets):
    keys = [0, 1, -1, 2**63 - 1, -(2**63), *range(1000, 10**15, 10**13)]
    assert jump_hash(np.array(keys), n_buckets).tolist() == [
        reference_bucket(key, n_buckets) for key in keys
    ]


def test_adding_shard_moves_rows_evenly_and_only_to_new_shard(spark):
    move_counts = Counter(
        rows(
            sharding.find_rows_to_move(spark.range(18_000), 8, 9, key="id"),
            "shard",
            "new_shard",
        )
    )
    assert move_counts == {(shard, 8): pytest.approx(250, abs=60) for shard in range(8)}


def test_slots_are_contiguous_and_independent_of_row_order(
    odd_docs, no_docs, either_plan
):
    assignments = rows(
        sharding.assign_shards(odd_docs, 3), "shard", "slot", "doc_id", "text", "_row"
    )
    shard_sizes = Counter(shard for shard, *_ in assignments)
    assert [row[:2] for row in assignments] == [
        (shard, slot) for shard in range(3) for slot in range(shard_sizes[shard])
    ]
    assert Counter(row[2:] for row in assignments) == Counter(
        (*row[:2], "extra") for row in corpus.edge_case_rows()
    )
    assert len({(row[0], row[2]) for row in assignments}) == len(
        {row[2] for row in assignments}
    )
    assert (
        rows(
            sharding.assign_shards(odd_docs.repartition(4), 3),
            "shard",
            "slot",
            "doc_id",
            "text",
            "_row",
        )
        == assignments
    )
    assert rows(sharding.assign_shards(no_docs, 3)) == []


def test_rejects_zero_shards(no_docs):
    with pytest.raises(ValueError, match="n_shards"):
        sharding.assign_shards(no_docs, 0)
