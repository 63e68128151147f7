"""Recalibrate logged predictions using calibration curves fitted on each run's validation labels."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matinee.operators.calibration import (
    apply_calibration_curves,
    fit_calibration_curves,
)
from matinee.operators.classifier_metrics import pointwise_metrics
from matinee.sources import files
from matinee.sources.outputs import RUN_COLUMNS, write_report, write_table

RUN_KEY_COLUMNS = list(RUN_COLUMNS)


def compare_calibration_error(calibrated_df: DataFrame) -> DataFrame:
    """Return each calibrated run's labelled row count ``n`` and expected calibration error before and after."""
    unpivot_expr = (
        "stack(2, 'before', y_prob, 'after', calibrated_prob) AS (stage, y_prob)"
    )
    unpivoted_df = calibrated_df.filter("calibrated_prob IS NOT NULL").selectExpr(
        *RUN_KEY_COLUMNS, "y_true", unpivot_expr
    )
    ece_aggs = (
        F.expr(f"max(ece) FILTER (WHERE stage = '{stage}') AS ece_{stage}")
        for stage in ("before", "after")
    )
    return (
        pointwise_metrics(unpivoted_df, [*RUN_KEY_COLUMNS, "stage"])
        .groupBy(RUN_KEY_COLUMNS)
        .agg(F.max("n").alias("n"), *ece_aggs)
    )


def apply_saved_calibration(predictions: DataFrame, output_dir: str) -> DataFrame:
    """Add ``calibrated_prob`` and ``y_pred`` using the per-run curves saved by :func:`recalibrate`."""
    return apply_calibration_curves(
        predictions,
        predictions.sparkSession.read.parquet(files.join(output_dir, "curves")),
        RUN_KEY_COLUMNS,
    )


def recalibrate(predictions: DataFrame, output_dir: str) -> DataFrame:
    """Fit a calibration curve on each run's ``val`` rows and return its calibrated ``test`` rows.

    Overwrites the ``curves`` and ``predictions`` tables and the ``calibration`` JSON report. Test labels
    are used only for the report, which may show that a run's calibration got worse.
    """
    write_table(
        fit_calibration_curves(
            predictions.filter("split_name = 'val'"), RUN_KEY_COLUMNS
        ),
        output_dir,
        "curves",
    )
    calibrated_df = apply_saved_calibration(
        predictions.filter("split_name = 'test'"), output_dir
    )
    written_df = write_table(calibrated_df, output_dir, "predictions")
    write_report(compare_calibration_error(written_df), output_dir, "calibration")
    return written_df
