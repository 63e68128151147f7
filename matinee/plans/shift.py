"""Classify playback quality under distribution shift."""

from pyspark.sql import DataFrame, SparkSession

from matinee.jobs.experiment import run_experiment
from matinee.jobs.sweep import run_sweep
from matinee.operators import classifier_metrics, drift, network, robust, shift
from matinee.operators.logistic import FitResult
from matinee.operators.study import Study, get_single_value, prepare_study
from matinee.plans import deployed
from matinee.sources.models import open_model, save_classifier
from matinee.sources.scratch import new_folder
from matinee.sources.tables import SESSION_DIMENSIONS, read_table, create_local_table

_COEFFICIENTS = "term string, coefficient double"


def _read_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "qoe_sessions")


def _load_study(spark: SparkSession, data_dir: str) -> Study:
    return prepare_study(_read_sessions(spark, data_dir))


def _fit_and_save(spark: SparkSession, data_dir: str, method: str) -> FitResult:
    fit_result = get_single_value(
        robust.LINEAR_METHODS[method](_load_study(spark, data_dir))
    )
    save_classifier(spark, fit_result.model, new_folder(spark, "classifier"))
    return fit_result


def _run_experiment_predictions(
    spark: SparkSession, data_dir: str, method: str
) -> DataFrame:
    return run_experiment(
        _read_sessions(spark, data_dir), method, new_folder(spark, "runs")
    ).predictions


def _scored_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return robust.predict(
        _read_sessions(spark, data_dir), deployed.CLASSIFIER
    ).dropDuplicates(["session_id"])


def shift_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split sessions into train, validation and test sets under a strong region and device shift."""
    split_df = shift.shift_split(_read_sessions(spark, data_dir))
    return split_df.select("session_id", "split_name", "env", "group_id", "y")


def shift_grid_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute split sizes and class balance for five shift types at four severities."""
    return shift.split_sizes(
        shift.assign_session_splits(_read_sessions(spark, data_dir)),
        shift.build_shift_grid(),
    )


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure which playback features drift most under region, device, network and bitrate policy shifts."""
    target_predicates = {
        name: shift.TARGET_PREDICATES[name]
        for name in ("region", "device", "network", "policy")
    }
    return drift.feature_drift(
        _read_sessions(spark, data_dir).dropDuplicates(["session_id"]),
        target_predicates,
    )


def importance_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weights that match training sessions to the test distribution of region, device and network."""
    return robust.compute_stratum_weights(
        shift.shift_split(_read_sessions(spark, data_dir))
    ).select("session_id", "weight")


def importance_weights_learned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate importance weights for training sessions with a train-vs-test domain classifier."""
    return robust.compute_importance_weights(_load_study(spark, data_dir)).select(
        "session_id", "p_target", "weight"
    )


def coral_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the CORAL distance between the train and test feature covariances."""
    study = _load_study(spark, data_dir)
    row = (study.moments.n_train, study.moments.n_test, robust.coral_distance(study))
    return create_local_table(
        spark, [row], "n_train bigint, n_test bigint, distance double"
    )


def coral_align(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align the training features to the test covariance with CORAL."""
    study = _load_study(spark, data_dir)
    return robust.coral_align(study).select("session_id", *study.features)


def predict_proba(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each session's probability of poor playback with the deployed classifier."""
    return _scored_sessions(spark, data_dir).select("session_id", "y_prob", "y_pred")


def slice_degradation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the deployed classifier per region, device, network and bitrate policy."""
    predictions = _scored_sessions(spark, data_dir).withColumnRenamed("y", "y_true")
    return classifier_metrics.slice_degradation(predictions, SESSION_DIMENSIONS)


def fit_erm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the empirical risk minimisation (ERM) linear classifier, and return its coefficients."""
    return create_local_table(
        spark, _fit_and_save(spark, data_dir, "erm").model.terms(), _COEFFICIENTS
    )


def fit_iw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the importance-weighted linear classifier, and return its coefficients."""
    return create_local_table(
        spark, _fit_and_save(spark, data_dir, "iw").model.terms(), _COEFFICIENTS
    )


def fit_coral(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the linear classifier on CORAL-aligned features, and return its coefficients."""
    return create_local_table(
        spark, _fit_and_save(spark, data_dir, "coral").model.terms(), _COEFFICIENTS
    )


def fit_group_dro(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the Group DRO linear classifier, and return its coefficients and group weights."""
    fit_result = _fit_and_save(spark, data_dir, "groupdro")
    rows = [("coefficient", *term) for term in fit_result.model.terms()]
    weights = fit_result.group_weights().selectExpr(
        "'group_weight'", "string(group_id)", "weight"
    )
    return create_local_table(
        spark, rows, "kind string, term string, estimate double"
    ).union(weights)


def fit_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the neural network classifier, and return its learning curve."""
    fit_result = network.fit_network(_load_study(spark, data_dir))
    save_classifier(spark, fit_result.model, new_folder(spark, "classifier"))
    rows = [
        (epoch, *losses, epoch == fit_result.best_epoch)
        for epoch, losses in enumerate(fit_result.losses, 1)
    ]
    return create_local_table(
        spark, rows, "epoch int, train_loss double, val_loss double, is_best boolean"
    )


def predict_saved_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a neural network, then score every session with the reloaded model."""
    model_dir = new_folder(spark, "classifier")
    save_classifier(
        spark, network.fit_network(_load_study(spark, data_dir)).model, model_dir
    )
    sessions = _read_sessions(spark, data_dir).dropDuplicates(["session_id"])
    return robust.predict(sessions, open_model(spark, model_dir).classifier()).select(
        "session_id", "y_prob", "y_pred"
    )


def shift_experiment_erm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the end-to-end experiment with ERM and return its test predictions."""
    return _run_experiment_predictions(spark, data_dir, "erm")


def shift_experiment_iw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the end-to-end experiment with importance weighting and return its test predictions."""
    return _run_experiment_predictions(spark, data_dir, "iw")


def shift_experiment_coral(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the end-to-end experiment with CORAL alignment and return its test predictions."""
    return _run_experiment_predictions(spark, data_dir, "coral")


def shift_experiment_groupdro(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the end-to-end experiment with Group DRO and return its test predictions."""
    return _run_experiment_predictions(spark, data_dir, "groupdro")


def shift_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute test metrics for four training methods under five shift types at four severities."""
    return run_sweep(_read_sessions(spark, data_dir), new_folder(spark, "sweep"))


def shift_sweep_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute test metrics for four training methods under access network and bitrate policy shifts."""
    shifts = shift.build_shift_grid(("network", "policy"))
    return run_sweep(
        _read_sessions(spark, data_dir), new_folder(spark, "sweep"), shifts=shifts
    )
