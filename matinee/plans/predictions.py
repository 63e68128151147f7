"""Report on and export the predictions logged by earlier experiments."""

from pyspark.sql import DataFrame, SparkSession

from matinee.jobs.recalibration import recalibrate
from matinee.operators import classifier_metrics as metrics
from matinee.sources import outputs
from matinee.sources.scratch import new_folder
from matinee.sources.tables import read_table

RUN_KEYS = ["run_id", "train_method"]
RUN_SPLIT_KEYS = [*RUN_KEYS, "split_name"]


def _read_predictions(
    spark: SparkSession, data_dir: str, split_name: str | None = None
) -> DataFrame:
    predictions = read_table(spark, data_dir, "qoe_predictions")
    return (
        predictions.filter(predictions.split_name == split_name)
        if split_name
        else predictions
    )


def average_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy, log loss and exact ROC AUC per run and split."""
    return metrics.classification_metrics(
        _read_predictions(spark, data_dir), RUN_SPLIT_KEYS
    ).drop("ece")


def auc_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate ROC AUC per run and environment to within 0.004, without sorting."""
    return metrics.approximate_auc(
        _read_predictions(spark, data_dir), [*RUN_KEYS, "env"]
    )


def worst_group_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute test metrics per run and audience group, and flag the worst group for each metric."""
    return metrics.worst_group_metrics(
        _read_predictions(spark, data_dir, "test"), RUN_KEYS
    )


def reliability_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted and observed positive rates in ten probability bins per run and split."""
    return metrics.reliability_bins(_read_predictions(spark, data_dir), RUN_SPLIT_KEYS)


def calibration_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the expected calibration error (ECE) per run and split."""
    return metrics.pointwise_metrics(
        _read_predictions(spark, data_dir), RUN_SPLIT_KEYS
    ).drop("accuracy", "log_loss")


def recalibrate_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibrate each run on its validation split and return calibrated test probabilities and predicted labels."""
    calibrated = recalibrate(
        _read_predictions(spark, data_dir), new_folder(spark, "recalibration")
    )
    return calibrated.select(
        "prediction_id", *RUN_KEYS, "y_prob", "calibrated_prob", "y_pred"
    )


def threshold_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's test confusion matrix at nine decision thresholds."""
    return metrics.confusion_matrix_by_threshold(
        _read_predictions(spark, data_dir, "test"), RUN_KEYS
    )


def shift_degradation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each run's metrics per split and environment with its source validation baseline."""
    return metrics.shift_degradation(_read_predictions(spark, data_dir), RUN_KEYS)


def group_dro_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute group weights after one Group DRO update on each run's validation losses."""
    return metrics.group_dro_weights(
        _read_predictions(spark, data_dir, "val"), RUN_KEYS
    )


def compare_methods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each experiment's training methods by worst-group test accuracy."""
    return metrics.compare_methods(
        _read_predictions(spark, data_dir, "test"), ["run_id"]
    )


def write_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the metrics per run, split and group as a JSON report, then read it back."""
    report = metrics.classification_metrics(
        _read_predictions(spark, data_dir), [*RUN_SPLIT_KEYS, "group_id"]
    )
    return outputs.write_report(
        report.drop("ece"), new_folder(spark, "report"), "metrics"
    )


def write_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each run's test probabilities and predicted labels as CSV, then read the files back."""
    return outputs.write_predictions(
        _read_predictions(spark, data_dir, "test"), new_folder(spark, "export")
    )
