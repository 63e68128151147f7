"""Test Bloom-filtered joins against regular joins."""

import pytest
from pyspark.sql import functions as F

from matinee.llm import lookups
from matinee.llm.frames import row_key, unnest_doc_columns, nest_doc_columns
from matinee.sources.scratch import materialize
from tests.compare import rows


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    numbers = spark.range(100_000)
    keys = spark.range(0, 100_000, 10).select(F.col("id").cast("int"))
    candidates, unmatched = lookups.split_by_bloom_filter(
        numbers, keys, "id", n_blocks=3, n_probes=7
    )
    assert unmatched.filter("id % 10 = 0").isEmpty()
    assert candidates.count() == 100_000 - unmatched.count() < 11_500


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("broadcast_bytes", [100, 5000], ids=["unscreened", "screened"])
def test_large_lookup_join_handles_edge_case_and_duplicate_rows(
    odd_docs, set_limits, how, broadcast_bytes
):
    docs = nest_doc_columns(odd_docs.union(odd_docs), row=row_key())
    keys = (
        docs.select("row").distinct().filter("row.doc_id IS NULL OR row.doc_id % 2 = 0")
    )
    lookup = materialize(keys.withColumn("verdict", F.lit("seen")))
    set_limits(group_rows=1, broadcast_bytes=broadcast_bytes)
    actual = lookups.join_sparse(docs, lookup, "row", how, row_bytes=10_000)
    expected = docs.join(lookup, "row", how)
    assert (
        actual.dtypes == expected.dtypes
        and unnest_doc_columns(actual).dtypes == odd_docs.dtypes
    )
    assert sorted(actual.toJSON().collect()) == sorted(expected.toJSON().collect())


def test_null_join_keys_never_match(table, set_limits):
    set_limits(broadcast_bytes=5000)
    keys = table([(None,), (1,), (2,)], "id bigint")
    lookup = table([(None,), (1,)], "id bigint")
    assert rows(
        lookups.join_sparse(keys, lookup, "id", "left_anti", row_bytes=10_000)
    ) == [(None,), (2,)]
