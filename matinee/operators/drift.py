"""Per-feature drift under a distribution shift. Requires no labels or model."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matinee import limits
from matinee.functions.scores import round_for_ranking
from matinee.operators import skew
from matinee.sources.scratch import measured
from matinee.sources.tables import SESSION_FEATURES, create_local_table


def _count_by_feature_value(
    df: DataFrame, predicates: Sequence[str], features: Sequence[str]
) -> DataFrame:
    """Count rows per ``feature`` and ``value``: overall (``n``) and in each shift's target (``t0``, ``t1``, ...).

    Adds a zero-count row per feature, so that features with only null values are still reported.
    """
    target_flags = {
        f"t{i}": F.expr(predicate) for i, predicate in enumerate(predicates)
    }
    feature_structs = (
        F.struct(
            F.lit(name).alias("feature"), F.col(name).cast("double").alias("value")
        )
        for name in features
    )
    unpivoted = df.select(
        *(flag.alias(name) for name, flag in target_flags.items()),
        F.inline(F.array(*feature_structs)),
    )
    counts = (
        unpivoted.filter("value IS NOT NULL")
        .groupBy("feature", "value")
        .agg(
            F.count("*").alias("n"),
            *(F.count_if(name).alias(name) for name in target_flags),
        )
    )
    feature_names = create_local_table(
        df.sparkSession, list(zip(features)), "feature string"
    )
    return counts.union(
        feature_names.selectExpr(
            "feature", "double(NULL)", *["0L"] * (1 + len(target_flags))
        )
    )


def feature_drift(
    df: DataFrame,
    targets: Mapping[str, str],
    features: Sequence[str] = SESSION_FEATURES,
) -> DataFrame:
    """Return the source and target counts, means and KS distance for each ``shift_type`` and ``feature``.

    ``targets`` maps each shift to the SQL predicate selecting its target rows; rows where it is false or null are the
    source. Null values are excluded per feature. ``ks_distance`` is the exact Kolmogorov-Smirnov distance, or null
    if either side is empty, and ``rank`` orders each shift's features by descending distance.

    Rows are pre-aggregated by value, and each feature's distinct values are sorted once for all shifts.
    """
    counts, n_values = measured(
        _count_by_feature_value(df, list(targets.values()), features), "count(*)"
    )
    count_columns = counts.columns[2:]
    hot_keys = skew.empty_hot_keys("feature")
    if n_values > limits.max_group_rows(df.sparkSession):
        hot_keys = skew.find_hot_keys(counts, ["feature"])
    running_sums = {f"{name}_so_far": F.col(name) for name in count_columns}
    cumulative = skew.with_row_number(
        counts, ["feature"], ["value"], "place", sums=running_sums, hot=hot_keys
    )
    totals = counts.groupBy("feature").agg(
        *(F.sum(name).alias(f"{name}_total") for name in count_columns)
    )

    def build_shift_stats(shift_type: str, target_col: str):
        cdf_diff = f"try_divide({target_col}_so_far, {target_col}_total) - try_divide(n_so_far - {target_col}_so_far, n_total - {target_col}_total)"
        return F.struct(
            F.lit(shift_type).alias("shift_type"),
            "feature",
            F.expr(f"sum(n - {target_col}) AS n_source"),
            F.expr(f"sum({target_col}) AS n_target"),
            F.expr(
                f"try_divide(sum(value * (n - {target_col})), sum(n - {target_col})) AS mean_source"
            ),
            F.expr(
                f"try_divide(sum(value * {target_col}), sum({target_col})) AS mean_target"
            ),
            F.expr(f"max(abs({cdf_diff})) AS ks_distance"),
        )

    # The totals are safe to broadcast: they have only one row per feature.
    per_feature = cumulative.join(F.broadcast(totals), "feature").groupBy("feature")
    report = per_feature.agg(
        F.array(*map(build_shift_stats, targets, count_columns[1:])).alias("shifts")
    ).select(F.inline("shifts"))
    rank_window = Window.partitionBy("shift_type").orderBy(
        round_for_ranking("ks_distance").desc_nulls_last(), "feature"
    )
    return report.withColumn("rank", F.row_number().over(rank_window))
