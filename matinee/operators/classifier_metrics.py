"""Evaluation metrics for binary predictions (``y_true, y_prob``), grouped by the ``by`` columns.

All metrics ignore rows without a binary label or without a probability in [0, 1].
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matinee.functions.classification import (
    CALIBRATION_BINS,
    DECISION_THRESHOLD,
    MIN_PROBABILITY,
    is_valid_prediction,
    probability_bin,
)
from matinee.functions.scores import round_for_ranking
from matinee.operators import skew
from matinee.sources.scratch import checkpoint

# SQL aggregates over rows that hold the label counts, ``positives`` and ``negatives``, for one ``y_prob``.
_ROW_COUNT_SQL = "sum(positives + negatives)"
_ACCURACY_SQL = (
    f"sum(if(y_prob >= {DECISION_THRESHOLD}, positives, negatives)) / {_ROW_COUNT_SQL}"
)
_LOG_LOSS_SQL = (
    f"sum(0 - positives * ln(greatest(y_prob, {MIN_PROBABILITY}))"
    f" - negatives * ln(greatest(1 - y_prob, {MIN_PROBABILITY}))) / {_ROW_COUNT_SQL}"
)
_ECE_SQL = "({}) / {}".format(
    " + ".join(
        f"abs(sum(if(bin = {bin_index}, positives - y_prob * (positives + negatives), 0)))"
        for bin_index in range(CALIBRATION_BINS)
    ),
    _ROW_COUNT_SQL,
)
_POINTWISE_AGGREGATES = {
    "n": _ROW_COUNT_SQL,
    "accuracy": _ACCURACY_SQL,
    "log_loss": _LOG_LOSS_SQL,
    "ece": _ECE_SQL,
}
_AUC_SQL = (
    "try_divide(sum(positives * (negatives_so_far - negatives / 2)),"
    " double(sum(positives)) * sum(negatives))"
)


def _with_label_counts(predictions: DataFrame) -> DataFrame:
    counts = {
        "positives": F.col("y_true"),
        "negatives": 1 - F.col("y_true"),
        "bin": probability_bin(),
    }
    return predictions.filter(is_valid_prediction()).withColumns(counts)


def _aggregate(rows: DataFrame, by: Sequence[str], **aggregates: str) -> DataFrame:
    return rows.groupBy(*by).agg(
        *(F.expr(f"{sql} AS {name}") for name, sql in aggregates.items())
    )


def pointwise_metrics(predictions: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute ``n, accuracy, log_loss, ece`` in a single aggregation, with no sort."""
    return _aggregate(_with_label_counts(predictions), by, **_POINTWISE_AGGREGATES)


def classification_metrics(predictions: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute ``n, accuracy, log_loss, ece`` and the exact ``auc``, which is null if a class is missing.

    The AUC uses a running sum instead of pairwise comparisons: each positive is credited with all
    negatives that have a lower score and half of those with the same score.
    """
    label_counts = _with_label_counts(predictions)
    counts_per_score = _aggregate(
        label_counts,
        [*by, "y_prob"],
        positives="sum(positives)",
        negatives="sum(negatives)",
    )
    running_sums = {"negatives_so_far": F.col("negatives")}
    hot_keys = skew.find_hot_keys(label_counts, by)
    ranked = skew.with_row_number(
        counts_per_score, by, ["y_prob"], "place", sums=running_sums, hot=hot_keys
    )
    return _aggregate(
        ranked.withColumn("bin", probability_bin()),
        by,
        **_POINTWISE_AGGREGATES,
        auc=_AUC_SQL,
    )


def approximate_auc(
    predictions: DataFrame,
    by: Sequence[str],
    tolerance: float = 0.004,
    n_buckets: int = 2048,
) -> DataFrame:
    """Compute ``n_positive, n_negative, auc`` from a fixed-size histogram, with AUC error within ``tolerance``.

    Only pairs with different scores in the same bucket can be miscounted, by half a pair each. Groups whose
    scores are so clustered that this error bound exceeds the tolerance fall back to the exact AUC.
    """
    label_counts = _with_label_counts(predictions)
    histogram = _aggregate(
        label_counts.withColumn("bucket", probability_bin(n_buckets)),
        [*by, "bucket"],
        positives="sum(positives)",
        negatives="sum(negatives)",
        mixed="min(y_prob) < max(y_prob)",
    ).withColumn(
        "negatives_so_far",
        F.sum("negatives").over(Window.partitionBy(*by).orderBy("bucket")),
    )
    error_bound_sql = "try_divide(sum(if(mixed, positives / 2 * negatives, 0)), double(sum(positives)) * sum(negatives))"
    estimates = checkpoint(
        _aggregate(
            histogram,
            by,
            n_positive="sum(positives)",
            n_negative="sum(negatives)",
            auc=_AUC_SQL,
            doubtful=f"coalesce({error_bound_sql} > {tolerance}, false)",
        )
    )
    fallback_groups = estimates.filter("doubtful").select(
        F.struct(*by).alias("_group"), "n_positive", "n_negative"
    )
    within_tolerance = estimates.filter("NOT doubtful").drop("doubtful")
    if fallback_groups.isEmpty():
        return within_tolerance
    fallback_predictions = skew.join_lookup(
        predictions.withColumn("_group", F.struct(*by)),
        fallback_groups,
        "_group",
        row_bytes=256,
    )
    exact_metrics = classification_metrics(
        fallback_predictions, [*by, "n_positive", "n_negative"]
    )
    return within_tolerance.unionByName(exact_metrics.select(*within_tolerance.columns))


def is_worst(metric: str, by: Sequence[str], highest: bool = False) -> Column:
    """Flag the single ``group_id`` per ``by`` with the lowest non-null metric, or the highest if ``highest`` is set."""
    rounded_metric = round_for_ranking(metric)
    window = Window.partitionBy(*by).orderBy(
        (
            rounded_metric.desc_nulls_last()
            if highest
            else rounded_metric.asc_nulls_last()
        ),
        "group_id",
    )
    return (F.row_number().over(window) == 1) & F.col(metric).isNotNull()


def worst_group_metrics(predictions: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute metrics per ``group_id`` and flag the worst group by accuracy, log loss and AUC."""
    return classification_metrics(predictions, [*by, "group_id"]).select(
        *by,
        "group_id",
        "n",
        "accuracy",
        "log_loss",
        "auc",
        is_worst("accuracy", by).alias("worst_accuracy"),
        is_worst("log_loss", by, highest=True).alias("worst_log_loss"),
        is_worst("auc", by).alias("worst_auc"),
    )


def summarize_runs(predictions: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute :func:`classification_metrics` plus the worst accuracy and log loss of any ``group_id``."""
    overall_metrics = classification_metrics(predictions, by)
    group_metrics = _aggregate(
        _with_label_counts(predictions),
        [*by, "group_id"],
        group_accuracy=_ACCURACY_SQL,
        group_loss=_LOG_LOSS_SQL,
    )
    return _aggregate(
        overall_metrics.unionByName(group_metrics, allowMissingColumns=True),
        by,
        **{name: f"max({name})" for name in (*_POINTWISE_AGGREGATES, "auc")},
        worst_group_accuracy="min(group_accuracy)",
        worst_group_log_loss="max(group_loss)",
    )


def reliability_bins(predictions: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute the mean predicted probability and observed positive rate per bin, for a reliability diagram."""
    return _aggregate(
        _with_label_counts(predictions),
        [*by, "bin"],
        n=_ROW_COUNT_SQL,
        mean_prob="avg(y_prob)",
        positive_rate="avg(y_true)",
    )


def confusion_matrix_by_threshold(
    predictions: DataFrame,
    by: Sequence[str],
    thresholds_pct: Sequence[int] = range(10, 100, 10),
) -> DataFrame:
    """Compute ``tp, fp, fn, tn`` at each threshold in a single pass, without exploding the input per threshold."""
    threshold_counts_sql = ", ".join(
        f"struct({pct} AS threshold_pct, count_if(y_prob >= {pct}D / 100 AND y_true = 1) AS tp, "
        f"count_if(y_prob >= {pct}D / 100 AND y_true = 0) AS fp)"
        for pct in thresholds_pct
    )
    totals = _aggregate(
        _with_label_counts(predictions),
        by,
        ones="sum(positives)",
        zeros="sum(negatives)",
        flagged=f"array({threshold_counts_sql})",
    )
    return totals.selectExpr("*", "inline(flagged)").selectExpr(
        *by, "threshold_pct", "tp", "fp", "ones - tp AS fn", "zeros - fp AS tn"
    )


def shift_degradation(predictions: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute metrics per ``split_name`` and ``env``, and their change from the source validation baseline."""
    metric_names = ("accuracy", "log_loss", "auc")
    is_baseline = F.expr("split_name = 'val' AND env = 'source'")
    run_window = Window.partitionBy(*by)
    changes = (
        (F.col(name) - F.max(F.when(is_baseline, F.col(name))).over(run_window)).alias(
            f"{name}_change"
        )
        for name in metric_names
    )
    keys = [*by, "split_name", "env"]
    return classification_metrics(predictions, keys).select(
        *keys, "n", *metric_names, *changes
    )


def slice_degradation(predictions: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Compute metrics per value of each dimension, and each slice's gap to the overall accuracy."""
    stack_args_sql = ", ".join(
        f"'{name}', coalesce(string({name}), 'unknown')" for name in dimensions
    )
    unpivoted = predictions.filter(is_valid_prediction()).selectExpr(
        "y_true",
        "y_prob",
        f"stack({len(dimensions)}, {stack_args_sql}) AS (dimension, slice_value)",
    )
    metrics = checkpoint(pointwise_metrics(unpivoted, ["dimension", "slice_value"]))
    overall_accuracy = metrics.selectExpr("sum(rint(n * accuracy)) / sum(n)").scalar()
    return metrics.withColumn("accuracy_gap", F.col("accuracy") - overall_accuracy)


def group_dro_weights(
    predictions: DataFrame, by: Sequence[str], eta: float = 0.05
) -> DataFrame:
    """Compute each group's ``mean_loss`` and its ``weight`` after one Group DRO update from uniform weights."""
    losses = _aggregate(
        _with_label_counts(predictions),
        [*by, "group_id"],
        n=_ROW_COUNT_SQL,
        mean_loss=_LOG_LOSS_SQL,
    )
    unnormalized_weight = F.exp(F.col("mean_loss") * eta)
    return losses.withColumn(
        "weight",
        unnormalized_weight / F.sum(unnormalized_weight).over(Window.partitionBy(*by)),
    )


def compare_methods(
    predictions: DataFrame, by: Sequence[str], baseline: str = "erm"
) -> DataFrame:
    """Rank each experiment's ``train_method`` values by worst-group accuracy and report the gain over the baseline."""
    run_keys = [*by, "train_method"]
    grouped = _with_label_counts(predictions).groupingSets(
        [run_keys, [*run_keys, "group_id"]], *run_keys, "group_id"
    )
    metrics = grouped.agg(
        F.expr("grouping(group_id) = 1 AS overall"),
        F.expr(f"{_ACCURACY_SQL} AS accuracy"),
        F.expr(f"{_ECE_SQL} AS ece"),
    )
    run_metrics = _aggregate(
        metrics,
        run_keys,
        accuracy="max(accuracy) FILTER (WHERE overall)",
        ece="max(ece) FILTER (WHERE overall)",
        worst_group_accuracy="min(accuracy) FILTER (WHERE NOT overall)",
    )
    experiment_window = Window.partitionBy(*by)
    worst_accuracy = F.col("worst_group_accuracy")
    gain = worst_accuracy - F.max(
        F.when(F.col("train_method") == baseline, worst_accuracy)
    ).over(experiment_window)
    rank = F.row_number().over(
        experiment_window.orderBy(
            round_for_ranking(worst_accuracy).desc(), "train_method"
        )
    )
    return run_metrics.withColumns({f"gain_over_{baseline}": gain, "rank": rank})
