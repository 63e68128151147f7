"""Robustness experiment job: split the data under distribution shift, train a network, predict and report."""

from dataclasses import asdict, dataclass
from datetime import datetime, timezone
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from matinee.concurrency import run_in_parallel
from matinee.config import ExperimentConfig
from matinee.operators import group_weights, robust
from matinee.operators.classifier_metrics import (
    reliability_bins,
    summarize_runs,
    worst_group_metrics,
)
from matinee.operators.network import fit_network
from matinee.operators.study import prepare_study
from matinee.sources import files
from matinee.sources.models import save_classifier
from matinee.sources.outputs import write_predictions, write_report
from matinee.sources.scratch import checkpoint


@dataclass(frozen=True)
class ExperimentRun:
    """A run's output folder, test predictions and ``metrics.json`` contents."""

    folder: str
    predictions: DataFrame
    metrics: dict


def run_experiment(
    sessions: DataFrame,
    method: str,
    output_dir: str,
    config: ExperimentConfig = ExperimentConfig(),
) -> ExperimentRun:
    """Train a network with the given method and evaluate it on the shifted test sessions.

    The run folder is named after the start time and method. It contains ``config.json``, ``metrics.json``,
    the ``groups`` and ``reliability`` reports, the ``predictions`` CSV and the ``model``.
    """
    robust.validate_method(method)
    spark = sessions.sparkSession
    run_dir = _new_run_folder(spark, output_dir, method)
    files.write_json(
        spark, files.join(run_dir, "config.json"), {"method": method, **asdict(config)}
    )

    study = prepare_study(sessions, config)
    fit_result = fit_network(study, method, config)
    scored_df = robust.predict(study.split("test"), fit_result.model)
    predictions = checkpoint(
        scored_df.selectExpr(
            "session_id", "y AS y_true", "y_prob", "y_pred", "group_id", "env"
        )
    )
    summary, group_metrics, *_ = run_in_parallel(
        spark,
        lambda: summarize_runs(predictions, []).first(),
        lambda: write_report(worst_group_metrics(predictions, []), run_dir, "groups"),
        lambda: write_report(reliability_bins(predictions, []), run_dir, "reliability"),
        lambda: write_predictions(predictions, run_dir, runs={}),
        lambda: save_classifier(spark, fit_result.model, files.join(run_dir, "model")),
    )
    worst_auc = group_metrics.selectExpr("min(auc) AS worst_group_auc").first()
    metrics = {
        **summary.asDict(),
        **worst_auc.asDict(),
        "best_epoch": fit_result.best_epoch,
    }
    if method == "groupdro":
        metrics |= _report_group_weights(fit_result.group_weights(), run_dir)
    files.write_json(spark, files.join(run_dir, "metrics.json"), metrics)
    return ExperimentRun(run_dir, predictions, metrics)


def _report_group_weights(weights_df: DataFrame, run_dir: str) -> dict:
    """Return the weights as a metrics entry, or write the ``group_weights`` report if there are too many groups."""
    rows = weights_df.limit(group_weights.MAX_GROUPS + 1).collect()
    if len(rows) <= group_weights.MAX_GROUPS:
        return {"group_weights": {str(group): weight for group, weight in sorted(rows)}}
    write_report(weights_df, run_dir, "group_weights")
    return {}


def _new_run_folder(spark: SparkSession, output_dir: str, method: str) -> str:
    run_name = f"{datetime.now(timezone.utc):%Y%m%d-%H%M%S}_{method}"
    candidates = (
        files.join(output_dir, f"{run_name}_{attempt}" if attempt else run_name)
        for attempt in count()
    )
    return next(path for path in candidates if not files.exists(spark, path))
