"""Run every training method against every distribution shift in a grid.

Shifts that are identical at training time share one fit. With the linear classifier, all cells of
a method are also trained in the same passes over the sessions, so the number of passes does not
grow with the grid. Networks are trained, and their runs written, one cell at a time.
"""

import json
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import asdict
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from matinee.concurrency import run_in_parallel, submit_concurrently
from matinee.config import ExperimentConfig
from matinee.functions.classification import sigmoid
from matinee.operators import robust
from matinee.operators.classifier_metrics import summarize_runs
from matinee.operators.logistic import LinearModel, with_cell_logits
from matinee.operators.network import Classifier, fit_network
from matinee.operators.shift import (
    Shift,
    apply_shifts,
    assign_session_splits,
    with_shift_columns,
    build_shift_grid,
)
from matinee.operators.study import Moments, Study, compute_study_moments
from matinee.sources import files
from matinee.sources.outputs import (
    read_report,
    write_predictions,
    write_report,
    write_table,
)
from matinee.sources.scratch import materialize
from matinee.sources.tables import to_ddl, create_local_table

MAX_CONCURRENT_BATCHES = 4
RUN_KEY_FIELDS = {
    "train_method": "string",
    "shift_type": "string",
    "severity_pct": "int",
}
_SIZE_FIELDS = {**RUN_KEY_FIELDS, "n_train": "bigint", "n_test": "bigint"}
_METRIC_FIELDS = dict.fromkeys(
    ("accuracy", "log_loss", "auc", "worst_group_accuracy", "ece"), "double"
)


def run_sweep(
    sessions: DataFrame,
    output: str,
    config: ExperimentConfig = ExperimentConfig(),
    methods: Sequence[str] = tuple(robust.LINEAR_METHODS),
    shifts: Sequence[Shift] = tuple(build_shift_grid()),
    use_network: bool = False,
) -> DataFrame:
    """Execute the runs missing from ``output`` and write this grid's metrics to the ``results`` table.

    Each run has its own partition under ``predictions`` and under ``metrics``; the latter is written
    last and marks the run as complete. A failure stops the sweep but preserves completed runs. A
    cell that cannot be trained or tested has null metrics; ``coral`` needs two test rows. Runs from
    different sessions or settings, or from a different shift with the same name, are never reused.
    """
    for method in methods:
        robust.validate_method(method)
    if len(set(map(_format_shift_name, shifts))) < len(shifts):
        raise ValueError("every shift needs its own type and whole-percent severity")
    spark = sessions.sparkSession
    settings = {
        **asdict(config),
        "use_network": use_network,
        "sessions": _compute_fingerprint(sessions),
    }
    del settings["out_dir"]
    _register_sweep_settings(spark, output, settings, shifts)
    pending = {
        method: [
            shift
            for shift in shifts
            if not _is_run_complete(spark, output, method, shift)
        ]
        for method in methods
    }
    if any(pending.values()):
        _execute_pending_runs(sessions, pending, output, config, use_network)
    results = read_report(
        spark,
        output,
        "metrics",
        StructType.fromDDL(to_ddl(_SIZE_FIELDS | _METRIC_FIELDS)),
    )
    shift_name = F.concat_ws(" ", "shift_type", "severity_pct")
    is_requested = F.col("train_method").isin(*methods) & shift_name.isin(
        *map(_format_shift_name, shifts)
    )
    return write_table(results.filter(is_requested), output, "results")


def _execute_pending_runs(
    sessions: DataFrame,
    pending: Mapping[str, list[Shift]],
    output: str,
    config: ExperimentConfig,
    use_network: bool,
) -> None:
    """Train batches of runs concurrently and write them in order, stopping at the first failure."""
    shifts = [shift for method_shifts in pending.values() for shift in method_shifts]
    train_shifts = list(dict.fromkeys(shift.as_seen_in_training() for shift in shifts))
    cells = {shift: train_shifts.index(shift.as_seen_in_training()) for shift in shifts}
    split_sessions = materialize(
        assign_session_splits(
            sessions, config.features, config.seed, config.split_ratio
        )
    )
    study = compute_study_moments(
        apply_shifts(split_sessions, train_shifts), config.features, len(train_shifts)
    )

    batches = defaultdict(list)
    for method, method_shifts in pending.items():
        for shift in method_shifts:
            batches[method, cells[shift] if use_network else None].append(shift)
    actions = (
        partial(
            _train_cell_models,
            study.restricted_to(map(cells.get, batch)),
            method,
            config,
            use_network,
        )
        for (method, _), batch in batches.items()
    )
    with submit_concurrently(
        sessions.sparkSession, actions, MAX_CONCURRENT_BATCHES
    ) as batch_results:
        for cell_models, ((method, _), batch) in zip(batch_results, batches.items()):
            models = {
                shift: cell_models[cells[shift]]
                for shift in batch
                if cells[shift] in cell_models
            }
            _write_runs(
                split_sessions,
                method,
                models,
                {shift: study.cells[cells[shift]] for shift in batch},
                output,
            )


def _train_cell_models(
    study: Study, method: str, config: ExperimentConfig, use_network: bool
) -> dict[int, Classifier]:
    """Train a model for each cell that has enough data for training and testing."""
    min_test_rows = 2 if method == "coral" else 1
    usable_cells = [
        cell
        for cell, m in study.cells.items()
        if m.has_both_classes and m.n_test >= min_test_rows
    ]
    if use_network:
        cells_with_val = (cell for cell in usable_cells if study.cells[cell].n_val)
        return {
            cell: fit_network(study.restricted_to([cell]), method, config).model
            for cell in cells_with_val
        }
    fits = (
        robust.LINEAR_METHODS[method](study.restricted_to(usable_cells), config)
        if usable_cells
        else {}
    )
    return {cell: fit.model for cell, fit in fits.items()}


def _format_shift_name(shift: Shift) -> str:
    return f"{shift.shift_type} {shift.severity_pct}"


def _compute_fingerprint(sessions: DataFrame) -> str:
    """Return the row count and a checksum, both independent of row order and partitioning."""
    columns = [sessions[name] for name in sorted(sessions.columns)]
    row_hash = F.xxhash64(*columns, *map(F.isnull, columns)).cast("decimal(20)")
    return "{} rows, checksum {}".format(
        *sessions.agg(F.count("*"), F.sum(row_hash)).first()
    )


def _register_sweep_settings(
    spark: SparkSession, output: str, settings: Mapping, shifts: Sequence[Shift]
) -> None:
    """Save the sweep configuration, raising ``ValueError`` if it conflicts with that of existing runs."""
    path = files.join(output, "config.json")
    current = json.loads(
        json.dumps(
            {
                **settings,
                **{_format_shift_name(s): [s.predicate, s.severity] for s in shifts},
            }
        )
    )
    stored = (
        files.read_json(spark, path)
        if files.exists(spark, files.join(output, "metrics"))
        else current
    )
    if changed := [
        key
        for key in current
        if (key in stored or key in settings) and stored.get(key) != current[key]
    ]:
        raise ValueError(
            f"{output} holds runs with a different configuration: {', '.join(changed)}"
        )
    files.write_json(spark, path, stored | current)


def _is_run_complete(
    spark: SparkSession, output: str, method: str, shift: Shift
) -> bool:
    partition_values = (method, shift.shift_type, shift.severity_pct)
    return files.exists(
        spark,
        files.join(
            output, "metrics", *map("{}={}".format, RUN_KEY_FIELDS, partition_values)
        ),
    )


def _predict(
    split_sessions: DataFrame, models: Mapping[Shift, Classifier]
) -> DataFrame:
    """Score each shift's test rows with that shift's model."""
    test_df = apply_shifts(split_sessions.filter("split_name = 'test'"), list(models))
    cell_models = dict(enumerate(models.values()))
    if isinstance(cell_models[0], LinearModel):
        predictions = with_cell_logits(test_df, cell_models).withColumn(
            "y_prob", sigmoid(F.col("logit"))
        )
    else:
        cell_dfs = (
            robust.predict(test_df.filter(F.col("cell") == cell), model)
            for cell, model in cell_models.items()
        )
        predictions = reduce(DataFrame.union, cell_dfs)
    return predictions.selectExpr("cell", "y AS y_true", "y_prob", "group_id", "env")


def _write_runs(
    split_sessions: DataFrame,
    method: str,
    models: Mapping[Shift, Classifier],
    moments: Mapping[Shift, Moments],
    output: str,
) -> None:
    spark = split_sessions.sparkSession
    metrics_by_shift = {}
    if models:
        predictions = materialize(_predict(split_sessions, models)).withColumn(
            "train_method", F.lit(method)
        )
        # Unshifted runs share a model and labelled test rows, so evaluate only the first and reuse its metrics.
        unshifted = [
            cell
            for cell, shift in enumerate(models)
            if shift.shift_type == "none" or shift.severity == 0
        ]
        deduplicated = predictions.filter(~F.col("cell").isin(unshifted[1:]))
        summaries, _ = run_in_parallel(
            spark,
            lambda: summarize_runs(deduplicated, ["cell"])
            .select("cell", *_METRIC_FIELDS)
            .collect(),
            lambda: write_predictions(
                with_shift_columns(predictions, list(models)), output, RUN_KEY_FIELDS
            ),
        )
        metrics_by_cell = {cell: metrics for cell, *metrics in summaries}
        metrics_by_cell |= {
            cell: metrics_by_cell.get(unshifted[0], ()) for cell in unshifted
        }
        metrics_by_shift = {
            list(models)[cell]: metrics for cell, metrics in metrics_by_cell.items()
        }
    rows = [
        (
            method,
            shift.shift_type,
            shift.severity_pct,
            stats.n_train,
            stats.n_test,
            *metrics_by_shift.get(shift, ()),
        )
        for shift, stats in moments.items()
    ]
    write_report(
        create_local_table(spark, rows, to_ddl(_SIZE_FIELDS | _METRIC_FIELDS)),
        output,
        "metrics",
        runs=list(RUN_KEY_FIELDS),
    )
