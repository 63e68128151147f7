"""Skew-aware window functions and joins.

Each function detects hot keys with a count that uses map-side aggregation. If there are none, it
runs a regular window or join. Otherwise, only the hot-key rows take a separate path that distributes
them across many tasks. Both paths produce exact results.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from matinee import limits
from matinee.sources.scratch import checkpoint, measured

# A key outside the top MAX_HOT_KEYS holds under 0.01% of the rows, so it is not treated as hot.
MAX_HOT_KEYS = 10_000
MIN_SLICE_ROWS = 100


@dataclass(frozen=True)
class HotKeys:
    """Keys with too many rows for a single task, identified by their hashes.

    ``n_rows`` is the total row count of the hot keys; ``n_other_rows`` covers all other keys, if counted.
    """

    keys: tuple[str, ...]
    hashes: tuple[int, ...]
    n_rows: int
    n_other_rows: int = 0

    def __bool__(self) -> bool:
        return bool(self.hashes)

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into hot-key rows and all other rows."""
        is_hot = F.expr(
            f"{_hash_sql(self.keys)} IN ({', '.join(map(str, self.hashes))})"
        )
        return df.filter(is_hot), df.filter(~is_hot)


def _hash_sql(keys: Sequence[str]) -> str:
    return "xxhash64({})".format(", ".join(f"`{key}`" for key in keys) or "0")


def find_hot_keys(
    df: DataFrame,
    keys: Sequence[str],
    bounded_by: DataFrame | None = None,
    weight: str | None = None,
) -> HotKeys:
    """Count rows per key and return the hot keys. If ``keys`` is empty, the whole table is one group.

    ``bounded_by`` is a table whose row count is an upper bound on group size, as the catalogue is for
    a user's distinct items. If that table is small, no key can be hot and the per-key count is skipped.
    ``weight`` names a count column to sum when the rows are pre-aggregated.
    """
    if bounded_by is not None and bounded_by.count() <= limits.max_group_rows(
        df.sparkSession
    ):
        return empty_hot_keys(*keys)
    # Every key also counts towards a null hash, which sorts first and holds the total row count.
    hashes_sql = f"if(n > {limits.max_group_rows(df.sparkSession)}, array(NULL, hash), array(NULL))"
    counts_df = (
        df.groupBy(F.expr(_hash_sql(keys)).alias("hash"))
        .agg((F.sum(weight) if weight else F.count("*")).alias("n"))
        .selectExpr(f"explode({hashes_sql}) AS hash", "coalesce(n, 0) AS n")
        .groupBy("hash")
        .agg(F.sum("n").alias("n"))
        .orderBy(F.isnotnull("hash"), F.desc("n"))
        .limit(MAX_HOT_KEYS + 1)
    )
    counts_by_hash = dict(counts_df.collect())
    n_rows = counts_by_hash.pop(None, 0)
    n_hot_rows = sum(counts_by_hash.values())
    return HotKeys(tuple(keys), tuple(counts_by_hash), n_hot_rows, n_rows - n_hot_rows)


def empty_hot_keys(*keys: str) -> HotKeys:
    """Return an empty ``HotKeys``, to skip detection for keys that are known not to be skewed."""
    return HotKeys(keys, (), 0)


def find_hot_keys_by_prefix(
    df: DataFrame, keys: Sequence[str], prefix_key: str
) -> HotKeys:
    """Find hot values of a nearly unique composite key, where a direct count would shuffle every row.

    A key can only be hot if its ``prefix_key`` is, so only rows with a hot prefix are counted by the full key.
    """
    hot_prefixes = find_hot_keys(df, [prefix_key])
    return (
        find_hot_keys(hot_prefixes.split(df)[0], keys)
        if hot_prefixes
        else empty_hot_keys(*keys)
    )


def _join_bounded_lookup(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Run a null-safe broadcast join with a lookup of at most ``MAX_HOT_KEYS + limits.MAX_TASKS`` rows."""
    join_key = F.struct(*keys)
    lookup_df = lookup_df.withColumn("_group", join_key).drop(*keys)
    return (
        df.withColumn("_group", join_key)
        .join(F.broadcast(lookup_df), "_group")
        .drop("_group")
    )


def with_group_stats(
    df: DataFrame,
    keys: Sequence[str],
    stats: Mapping[str, Column],
    hot: HotKeys | None = None,
    then: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Add aggregates of each row's group as columns.

    ``hot`` can be precomputed on a superset of the rows that is cheaper to count. ``then`` is a follow-up
    per-group transformation, applied to each path separately so that it reuses the window's shuffle.
    """
    hot = find_hot_keys(df, keys) if hot is None else hot
    window_cols = {
        name: stat.over(Window.partitionBy(*keys)) for name, stat in stats.items()
    }
    if not hot:
        return then(df.withColumns(window_cols))
    hot_df, other_df = hot.split(df)
    hot_stats_df = hot_df.groupBy(*keys).agg(
        *(stat.alias(name) for name, stat in stats.items())
    )
    return then(other_df.withColumns(window_cols)).unionByName(
        then(_join_bounded_lookup(hot_df, hot_stats_df, keys))
    )


def with_row_number(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    output_col: str,
    size: str | None = None,
    sums: Mapping[str, Column] | None = None,
    sort_keys: Mapping[str, Column] | None = None,
    hot: HotKeys | None = None,
    then: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Add a 1-based, 64-bit row number within each group as ``output_col``.

    ``size`` names an output column for the group's row count, and ``sums`` adds inclusive running sums
    of non-null values. ``sort_keys`` are derived columns for ``order_by``, such as hashes, that are kept
    out of the shuffle and the result. See :func:`with_group_stats` for ``hot`` and ``then``.
    """
    sums = dict(sums or {})
    sort_keys = dict(sort_keys or {})
    hot = find_hot_keys(df, keys) if hot is None else hot
    hot_df, other_df = hot.split(df) if hot else (None, df)
    partitioned_df = _repartition_by_keys(other_df, keys, hot.n_other_rows)
    window = Window.partitionBy(*keys).orderBy(*order_by)
    window_cols = _running_sums(window, {output_col: F.lit(1), **sums})
    if size:
        window_cols[size] = F.count("*").over(
            window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        )
    numbered_df = (
        partitioned_df.withColumns(sort_keys).withColumns(window_cols).drop(*sort_keys)
    )
    if not hot:
        return then(numbered_df)
    rows_per_slice = max(limits.max_group_rows(df.sparkSession), MIN_SLICE_ROWS)
    n_slices = limits.task_count(df.sparkSession, hot.n_rows, rows_per_slice)
    sliced_df = _range_partition_hot_groups(
        hot_df.withColumns(sort_keys), hot, order_by, n_slices
    ).drop(*sort_keys)
    hot_numbered_df = _number_rows_across_slices(
        sliced_df, hot, output_col, size or "_size", sums, n_slices
    )
    return then(numbered_df).union(then(hot_numbered_df.select(*numbered_df.columns)))


def _repartition_by_keys(df: DataFrame, keys: Sequence[str], n_rows: int) -> DataFrame:
    """Repartition by ``keys``. Large inputs get an explicit partition count, which AQE does not coalesce."""
    spark = df.sparkSession
    n_tasks = limits.task_count(spark, n_rows, limits.ROWS_PER_TASK)
    if not keys:
        return df
    if n_tasks <= spark.sparkContext.defaultParallelism:
        return df.repartition(*keys)
    return df.repartition(
        max(n_tasks, int(spark.conf.get("spark.sql.shuffle.partitions"))), *keys
    )


def _running_sums(window: WindowSpec, sums: Mapping[str, Column]) -> dict[str, Column]:
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return {name: F.sum(value).over(running_window) for name, value in sums.items()}


def _range_partition_hot_groups(
    df: DataFrame, hot: HotKeys, order_by: Sequence[Column | str], n_slices: int
) -> DataFrame:
    """Range-partition hot groups, adding the partition id ``_slice`` and a consecutive ``_row`` id within it."""
    # The input partition id is the last range key so that even identical rows are spread across slices.
    return (
        df.withColumn("_slice", F.spark_partition_id())
        .repartitionByRange(n_slices, *hot.keys, *order_by, "_slice")
        .sortWithinPartitions(*hot.keys, *order_by)
        .withColumns(
            {"_slice": F.spark_partition_id(), "_row": F.monotonically_increasing_id()}
        )
    )


def _number_rows_across_slices(
    sliced_df: DataFrame,
    hot: HotKeys,
    output_col: str,
    size: str,
    sums: Mapping[str, Column],
    n_slices: int,
) -> DataFrame:
    """Compute row numbers and running sums per slice, then offset them by the totals of preceding slices."""
    # Range boundaries are sampled, so checkpoint to give both reads below the same partitioning.
    sliced_df = checkpoint(sliced_df)
    slice_keys = [*hot.keys, "_slice"]
    window = Window.partitionBy(*hot.keys).orderBy("_slice")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    totals = {
        output_col: F.count("*"),
        **{name: F.sum(value) for name, value in sums.items()},
    }
    offsets_df = sliced_df.groupBy(*slice_keys).agg(
        F.min("_row").alias("_first_row"),
        F.sum(F.count("*")).over(full_window).alias(size),
        *(
            F.sum(value).over(preceding_window).alias(f"_before_{name}")
            for name, value in totals.items()
        ),
    )
    if sums:
        slice_sums = _running_sums(
            Window.partitionBy(*slice_keys).orderBy("_row"), sums
        )
        sliced_df = sliced_df.repartitionById(n_slices, "_slice").withColumns(
            slice_sums
        )
    return (
        _join_bounded_lookup(sliced_df, offsets_df, slice_keys)
        .withColumn(output_col, F.expr("_row - _first_row + 1"))
        .withColumns(
            {
                name: F.expr(f"`{name}` + coalesce(`_before_{name}`, 0)")
                for name in totals
            }
        )
    )


def validate_k(k: int) -> None:
    """Raise ``ValueError`` if ``k`` is less than 1."""
    if k < 1:
        raise ValueError(f"k must be at least 1, got {k}")


def top_k(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the top ``k`` rows per group, with their position in ``rank``.

    Spark limits each group to ``k`` rows per task before the shuffle, so skew is not a problem. That
    optimisation does not apply to a very large ``k``, which falls back to :func:`with_row_number`.
    """
    validate_k(k)
    if k <= int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
        return df.withColumn("rank", rank).filter(F.col("rank") <= k)
    ranked_df = with_row_number(df, keys, order_by, "rank").filter(F.col("rank") <= k)
    return ranked_df.withColumn("rank", F.col("rank").cast("int"))


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    how: str = "inner",
    row_bytes: Column | int = 32,
    few_rows: bool = False,
) -> DataFrame:
    """Join a possibly skewed DataFrame to a lookup table with at most one row per key.

    The lookup is broadcast if its size, estimated by summing ``row_bytes``, is within the broadcast limit.
    Otherwise this falls back to :func:`join_large_lookup`. The lookup is read more than once, so it should
    be a stored or checkpointed table.

    Set ``few_rows`` when ``df`` matches only a small part of a large lookup, as in a streaming micro-batch.
    The lookup is then first filtered to the keys in ``df``, which scans it but does not shuffle it.
    """
    (lookup_bytes,) = lookup_df.agg(F.sum(F.lit(row_bytes))).first()
    if (lookup_bytes or 0) <= limits.max_broadcast_bytes(df.sparkSession):
        return df.join(F.broadcast(lookup_df), key, how)
    if few_rows:
        filtered_lookup_df = checkpoint(
            join_lookup(lookup_df, df.select(key).distinct(), key, "left_semi")
        )
        return join_lookup(df, filtered_lookup_df, key, how, row_bytes)
    # Force a sort-merge join: the optimiser badly underestimates array sizes and might otherwise broadcast.
    return join_large_lookup(
        df, lookup_df, [key], how, hint="merge", row_bytes=row_bytes
    )


def join_large_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str,
    hint: str | None = None,
    hot: HotKeys | None = None,
    row_bytes: Column | int = 32,
) -> DataFrame:
    """Join a large lookup table with at most one row per key, handling hot keys separately.

    The lookup rows for hot keys are broadcast if their size, estimated by summing ``row_bytes``, is within
    the broadcast limit. Otherwise a salted join spreads each hot key across several tasks. Pass ``hot`` to skip
    detection if the hot keys are already known. If ``row_bytes`` is a column, a key may have several lookup rows.
    """
    keys, hinted_df = list(keys), lookup_df.hint(hint) if hint else lookup_df
    hot = find_hot_keys(df, keys) if hot is None else hot
    if not hot:
        return df.join(hinted_df, keys, how)
    hot_df, other_df = hot.split(df)
    hot_lookup_df, _ = hot.split(
        lookup_df.withColumns(
            {key: F.col(key).cast(dict(df.dtypes)[key]) for key in keys}
        )
    )
    if isinstance(row_bytes, int) and list(hot.keys) == keys:
        hot_lookup_bytes = row_bytes * len(hot.hashes)
    else:
        hot_lookup_df, hot_lookup_bytes = measured(
            hot_lookup_df, F.sum(F.lit(row_bytes))
        )
    if (hot_lookup_bytes or 0) <= limits.max_broadcast_bytes(df.sparkSession):
        hot_joined_df = hot_df.join(F.broadcast(hot_lookup_df), keys, how)
    else:
        hot_joined_df = _join_salted(hot_df, hot_lookup_df, keys, how, hot.n_rows)
    return other_df.join(hinted_df, keys, how).unionByName(hot_joined_df)


def _join_salted(
    df: DataFrame, lookup_df: DataFrame, keys: list[str], how: str, n_rows: int
) -> DataFrame:
    """Run a join salted by partition id, replicating each lookup row only for the salts that its key uses."""
    n_salts = limits.task_count(
        df.sparkSession, n_rows, limits.max_group_rows(df.sparkSession)
    )
    # Checkpoint so that each row's salt stays the same across reads and task retries.
    salted_df = checkpoint(df.withColumn("_salt", F.spark_partition_id() % n_salts))
    salted_lookup_df = (
        salted_df.select(*keys, "_salt").distinct().join(lookup_df.hint("merge"), keys)
    )
    return salted_df.join(salted_lookup_df.hint("merge"), [*keys, "_salt"], how).drop(
        "_salt"
    )
