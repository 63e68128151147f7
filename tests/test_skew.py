"""Tests that skew handling changes the query plan without changing the result."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from matinee import limits
from matinee.operators import reduction, skew
from tests.compare import rows

SCHEMA = "key bigint, value bigint"
# A hot key with many duplicate rows, a hot null key, and low-frequency keys.
ROWS = (
    [(7, 5)] * 40
    + [(7, v) for v in range(20)]
    + [(None, v % 4) for v in range(15)]
    + [(1, 3), (1, 2), (2, 9)]
)


def test_row_numbers_group_sizes_and_running_sums(table, either_plan):
    sums = {"total": F.col("value")}
    numbered = skew.with_row_number(
        table(ROWS, SCHEMA), ["key"], [F.desc("value")], "pos", "n", sums
    )
    expected = []
    for key in (None, 1, 2, 7):
        values = sorted((value for k, value in ROWS if k == key), reverse=True)
        expected += [
            (key, i + 1, value, len(values), sum(values[: i + 1]))
            for i, value in enumerate(values)
        ]
    assert rows(numbered, "key", "pos", "value", "n", "total") == expected


def test_global_row_number_with_computed_sort_key(spark, either_plan):
    numbered = skew.with_row_number(
        spark.range(50), [], ["_reversed"], "pos", sort_keys={"_reversed": -F.col("id")}
    )
    assert rows(numbered) == [(i, 50 - i) for i in range(50)]


def test_duplicate_rows_of_hot_key_are_spread_across_partitions(spark, set_limits):
    set_limits(group_rows=1000)
    duplicates = spark.range(0, 6000, numPartitions=6).selectExpr(
        "1L AS key", "0L AS value"
    )
    numbered = skew.with_row_number(duplicates, ["key"], ["value"], "pos").withColumn(
        "task", F.spark_partition_id()
    )
    row_numbers, partition_ids = zip(*rows(numbered, "pos", "task"))
    assert row_numbers == tuple(range(1, 6001))
    assert max(Counter(partition_ids).values()) <= 2000


def test_group_statistics(table, either_plan):
    stats = skew.with_group_stats(table(ROWS, SCHEMA), ["key"], {"top": F.max("value")})
    max_by_key = {7: 19, None: 3, 1: 3, 2: 9}
    assert Counter(rows(stats)) == Counter(
        (key, value, max_by_key[key]) for key, value in ROWS
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_above_broadcast_limit_matches_plain_join(table, set_limits, how):
    set_limits(broadcast_bytes=10)
    facts = table(ROWS, SCHEMA)
    lookup = table([(7, "hot"), (1, "light"), (3, "unused")], "key int, name string")
    assert rows(skew.join_lookup(facts, lookup, "key", how)) == rows(
        facts.join(lookup, "key", how)
    )


def test_hot_struct_key_joins_regardless_of_field_nullability(spark, table, set_limits):
    set_limits(broadcast_bytes=10)
    facts = spark.range(20).select(
        F.struct(F.least("id", F.lit(2)).alias("part")).alias("key")
    )
    lookup = table(
        [({"part": 2}, "hot"), ({"part": None}, "unused")],
        "key struct<part: bigint>, name string",
    )
    assert rows(skew.join_lookup(facts, lookup, "key"), "name") == [("hot",)] * 18


def test_top_k_limits_groups_before_shuffle(table, capsys):
    top_df = skew.top_k(table(ROWS, SCHEMA), ["key"], [F.desc("value")], 1)
    top_df.explain()
    assert "Partial" in capsys.readouterr().out.split("Exchange")[1]
    assert rows(top_df) == [(None, 3, 1), (1, 3, 1), (2, 9, 1), (7, 19, 1)]


def test_top_k_with_very_large_k(spark, set_limits):
    set_limits(group_rows=500)
    top_df = skew.top_k(
        spark.range(3000).selectExpr("0 AS key", "id"), ["key"], ["id"], 2000
    )
    assert rows(top_df, "rank", "id") == [(i + 1, i) for i in range(2000)]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("name_bytes, broadcast", [(10, True), (5000, False)])
def test_hot_lookup_rows_are_broadcast_only_if_they_fit(
    table, set_limits, capsys, how, name_bytes, broadcast
):
    set_limits(broadcast_bytes=1000)
    facts = table(ROWS, SCHEMA)
    lookup = table([(7, "x" * name_bytes), (2, "y" * 5000)], "key bigint, name string")
    joined = skew.join_lookup(facts, lookup, "key", how, row_bytes=F.length("name"))
    joined.explain()
    assert ("BroadcastExchange" in capsys.readouterr().out) == broadcast
    assert rows(joined) == rows(facts.join(lookup, "key", how))


def test_tree_reduction_sums_arrays_across_partitions(spark, monkeypatch):
    def count_and_sum(batches):
        ids = [value for batch in batches for value in batch["id"].to_pylist()]
        return np.array([len(ids), sum(ids)])

    monkeypatch.setattr(reduction, "MAX_FAN_IN", 4)
    total = reduction.sum_over_partitions(
        spark.range(0, 20, numPartitions=33), 33, 2, count_and_sum
    )
    assert total.tolist() == [20, 190]


def test_finds_hot_composite_keys_by_prefix(table, set_limits):
    set_limits(group_rows=10)
    assert (
        skew.find_hot_keys_by_prefix(
            table(ROWS, SCHEMA), ["key", "value"], "key"
        ).n_rows
        == 41
    )
    assert not skew.find_hot_keys_by_prefix(
        table(ROWS[-3:], SCHEMA), ["key", "value"], "key"
    )


def test_task_count_scales_with_workload_beyond_default_parallelism(spark):
    assert limits.task_count(spark, 0, 100) == spark.sparkContext.defaultParallelism
    assert limits.task_count(spark, 10**6, 100) == 10_000
