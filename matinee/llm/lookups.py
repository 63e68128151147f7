"""Join narrow lookup tables to full documents without shuffling the unmatched documents."""

import math
import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matinee import limits
from matinee.operators.skew import join_large_lookup

# The size of the bitmaps that Spark's ``bitmap_construct_agg`` builds, and of a broadcast row that holds one.
_BLOCK_BITS = 32_768
_BLOCK_ROW_BYTES = _BLOCK_BITS // 8 + 32
# Bloom filter bits per key, giving false positive rates of about 1% and 40% respectively.
_AMPLE_BITS, _FEWEST_BITS = 10, 2


def _is_bit_set(bitmap_col: str, bit: Column) -> Column:
    byte = F.conv(
        F.hex(F.substr(bitmap_col, F.shiftright(bit, 3) + 1, F.lit(1))), 16, 10
    ).cast("int")
    return F.getbit(byte, bit % 8) == 1


def split_by_bloom_filter(
    df: DataFrame, lookup: DataFrame, key: str, n_blocks: int, n_probes: int
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose join key may be in the lookup and rows whose key is definitely absent.

    The Bloom filter is a broadcast table of ``n_blocks`` bitmaps. Each key sets ``n_probes`` bits in one bitmap.
    """
    key_hash = F.xxhash64(F.col(key).cast(dict(df.dtypes)[key]))
    block = F.pmod(key_hash, F.lit(n_blocks))
    bits = [
        F.pmod(F.xxhash64(key_hash, F.lit(probe)), F.lit(_BLOCK_BITS)).cast("int")
        for probe in range(n_probes)
    ]
    lookup_bits = lookup.select(
        block.alias("_block"), F.explode(F.array(*bits)).alias("bit")
    )
    bitmaps = lookup_bits.groupBy("_block").agg(
        F.bitmap_construct_agg("bit").alias("_bitmap")
    )
    probed = df.withColumn("_block", block).join(F.broadcast(bitmaps), "_block", "left")
    might_match = reduce(
        operator.and_, (_is_bit_set("_bitmap", bit) for bit in bits)
    ).eqNullSafe(True)
    return tuple(
        probed.filter(condition).drop("_block", "_bitmap")
        for condition in (might_match, ~might_match)
    )


def join_sparse(
    df: DataFrame, lookup: DataFrame, key: str, how: str, row_bytes: Column | int
) -> DataFrame:
    """Join a materialized lookup with unique keys to a wide DataFrame in which most rows have no match.

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``. The lookup is broadcast if its size, the sum of
    ``row_bytes``, fits the broadcast limit. Otherwise a Bloom filter of its keys, sized within the same limit,
    selects the rows to shuffle. If the filter would be too saturated to help, all rows are shuffled. Every
    strategy returns the same result.
    """
    max_bytes = limits.max_broadcast_bytes(df.sparkSession)
    n_keys, lookup_bytes = lookup.agg(F.count("*"), F.sum(F.lit(row_bytes))).first()
    if (lookup_bytes or 0) <= max_bytes:
        return df.join(F.broadcast(lookup), key, how)
    n_blocks = min(
        math.ceil(n_keys * _AMPLE_BITS / _BLOCK_BITS), max_bytes // _BLOCK_ROW_BYTES
    )
    bits_per_key = min(n_blocks * _BLOCK_BITS / n_keys, _AMPLE_BITS)
    if bits_per_key < _FEWEST_BITS:
        return join_large_lookup(
            df, lookup, [key], how, hint="merge", row_bytes=row_bytes
        )
    candidates, unmatched = split_by_bloom_filter(
        df, lookup, key, n_blocks, round(bits_per_key * math.log(2))
    )
    joined = join_large_lookup(
        candidates, lookup, [key], how, hint="merge", row_bytes=row_bytes
    )
    return (
        joined.unionByName(unmatched, allowMissingColumns=True)
        if how in ("left", "left_anti")
        else joined
    )
