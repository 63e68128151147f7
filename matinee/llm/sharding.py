"""Stable sharding with jump consistent hashing: a row's shard depends only on its key and the shard count."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matinee.llm.frames import unnest_doc_columns, nest_doc_columns
from matinee.llm.kernels.jump import jump_hash
from matinee.operators.skew import with_row_number


def compute_shard_id(key: str, n_shards: int) -> Column:
    """Return the zero-based shard id for a key of any type, hashed as a string. Null keys map to the same shard.

    Adding one shard moves a fraction ``1 / (n_shards + 1)`` of the keys, all of them to the new shard.
    """
    if not 1 <= n_shards < 2**31:
        raise ValueError(f"n_shards must be a positive 32-bit number, got {n_shards}")

    @F.arrow_udf("int")
    def jump(hashes: pa.Array) -> pa.Array:
        return pa.array(jump_hash(hashes.to_numpy(), n_shards))

    return jump(F.xxhash64(F.col(key).cast("string")))


def assign_shards(docs: DataFrame, n_shards: int, key: str = "doc_id") -> DataFrame:
    """Add each row's ``shard`` and ``slot``, its contiguous zero-based position within the shard in key order.

    Rows with duplicate or null keys share a shard and get adjacent slots, ordered by a hash of their content.
    Duplicate texts with different keys are distributed like any other rows. A shard too large for one task
    is range-partitioned for numbering. Empty input gives empty output. Texts of any length are passed
    through, and existing ``shard`` and ``slot`` columns are overwritten.
    """
    nested_df = nest_doc_columns(
        docs,
        key=F.col(key),
        shard=compute_shard_id(key, n_shards),
        content=F.xxhash64(F.to_json(F.struct("*"))),
    )
    numbered_df = with_row_number(nested_df, ["shard"], ["key", "content"], "position")
    return unnest_doc_columns(
        numbered_df, {"shard": "shard", "slot": F.col("position") - 1}
    )


def find_rows_to_move(
    docs: DataFrame, n_shards: int, new_n_shards: int, key: str = "doc_id"
) -> DataFrame:
    """Return the rows that must be copied when resharding, with their ``shard`` and ``new_shard``."""
    sharded_df = docs.withColumns(
        {
            "shard": compute_shard_id(key, n_shards),
            "new_shard": compute_shard_id(key, new_n_shards),
        }
    )
    return sharded_df.filter("shard != new_shard")
