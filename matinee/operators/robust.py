"""Four methods for training a linear session classifier under distribution shift.

Each ``fit_*`` function takes a study and returns one result per cell. None of them reads test labels.
"""

import math
from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matinee.config import ExperimentConfig
from matinee.functions.classification import predicted_label, sigmoid
from matinee.operators import skew
from matinee.operators.logistic import (
    FitResult,
    LogisticProblem,
    fit_logistic,
    with_cell_logits,
)
from matinee.operators.study import (
    Moments,
    Study,
    covariances,
    get_single_value,
    lookup_by_cell,
    to_sql_double,
)
from matinee.sources.scratch import checkpoint


def predict(df: DataFrame, model) -> DataFrame:
    """Add ``y_prob`` and ``y_pred`` from a linear model or a neural network."""
    return df.withColumn("y_prob", model.probability()).withColumn(
        "y_pred", predicted_label()
    )


def _build_problem(
    moments: Moments,
    n_positive: int,
    n_negative: int,
    transform: np.ndarray | None = None,
) -> LogisticProblem:
    initial_params = np.zeros(len(moments.scaler.features) + 1)
    initial_params[0] = math.log(n_positive / n_negative)
    return LogisticProblem(moments.scaler, initial_params, transform)


def _build_label_problems(
    study: Study, transforms: Mapping[int, np.ndarray] | None = None
) -> dict[int, LogisticProblem]:
    if not all(moments.has_both_classes for moments in study.cells.values()):
        raise ValueError("the train rows must hold both classes")
    return {
        cell: _build_problem(
            m,
            m.n_train_positive,
            m.n_train - m.n_train_positive,
            (transforms or {}).get(cell),
        )
        for cell, m in study.cells.items()
    }


def fit_erm(
    study: Study, config: ExperimentConfig = ExperimentConfig()
) -> dict[int, FitResult]:
    """Fit by empirical risk minimisation (ERM), weighting all train rows equally."""
    return fit_logistic(
        study.split("train"), _build_label_problems(study), config.weight_decay
    )


def fit_iw(
    study: Study, config: ExperimentConfig = ExperimentConfig()
) -> dict[int, FitResult]:
    """Fit with importance weighting, upweighting train rows that resemble test rows (Shimodaira 2000)."""
    problems = _build_label_problems(study)
    return fit_logistic(
        compute_importance_weights(study, config),
        problems,
        config.weight_decay,
        weight="weight",
    )


def fit_coral(
    study: Study, config: ExperimentConfig = ExperimentConfig()
) -> dict[int, FitResult]:
    """Fit on CORAL-aligned features. Test rows need no alignment at prediction time."""
    transforms = {
        cell: coral_transform(*pair) for cell, pair in covariances(study).items()
    }
    return fit_logistic(
        study.split("train"),
        _build_label_problems(study, transforms),
        config.weight_decay,
    )


def fit_group_dro(
    study: Study, config: ExperimentConfig = ExperimentConfig()
) -> dict[int, FitResult]:
    """Minimise worst-group loss (group DRO) over ``epochs`` fits, updating the group weights after each."""
    return fit_logistic(
        study.split("train"),
        _build_label_problems(study),
        config.weight_decay,
        group="group_id",
        n_fits=config.epochs,
        eta=config.dro_eta,
    )


LINEAR_METHODS = {
    "erm": fit_erm,
    "iw": fit_iw,
    "coral": fit_coral,
    "groupdro": fit_group_dro,
}


def validate_method(method: str) -> None:
    """Raise ``ValueError`` if the training method is unknown."""
    if method not in LINEAR_METHODS:
        raise ValueError(
            f"unknown method {method!r}; choose from {list(LINEAR_METHODS)}"
        )


def fit_domain_classifier(
    study: Study, config: ExperimentConfig = ExperimentConfig()
) -> dict[int, FitResult]:
    """Fit a model of the probability that a row comes from the test set rather than the train set."""
    if not all(moments.n_train and moments.n_test for moments in study.cells.values()):
        raise ValueError("importance weights need both train rows and test rows")
    problems = {
        cell: _build_problem(m, m.n_test, m.n_train) for cell, m in study.cells.items()
    }
    train_and_test = study.split("train", "test")
    return fit_logistic(
        train_and_test, problems, config.weight_decay, label="split_name = 'test'"
    )


def with_density_ratio(
    df: DataFrame, study: Study, domain_fits: Mapping[int, FitResult], clip: float
) -> DataFrame:
    """Add the domain classifier's ``p_target`` and the clipped density ratio ``weight`` derived from its odds."""
    scored = with_cell_logits(
        df, {cell: fit.model for cell, fit in domain_fits.items()}
    )
    size_ratio = lookup_by_cell(
        {cell: [m.n_train / m.n_test] for cell, m in study.cells.items()}
    )[0]
    weight = F.least(F.exp("logit") * size_ratio, F.lit(float(clip)))
    return scored.withColumns(
        {"p_target": sigmoid(F.col("logit")), "weight": weight}
    ).drop("logit")


def compute_importance_weights(
    study: Study, config: ExperimentConfig = ExperimentConfig()
) -> DataFrame:
    """Return the train rows with importance weights from a domain classifier (Bickel et al. 2009)."""
    domain_fits = fit_domain_classifier(study, config)
    return with_density_ratio(
        study.split("train"), study, domain_fits, config.weight_clip
    )


def compute_stratum_weights(
    split: DataFrame,
    strata: Sequence[str] = ("region_name", "device", "network"),
    clip: float = 10.0,
) -> DataFrame:
    """Return the train rows with ``weight``: their stratum's test share divided by its train share, clipped."""
    stratified = split.withColumn("_stratum", F.struct(*strata))
    counts = checkpoint(
        stratified.groupBy("_stratum").agg(
            F.expr("count_if(split_name = 'train') AS n_train"),
            F.expr("count_if(split_name = 'test') AS n_test"),
        )
    )
    size_ratio = counts.selectExpr(
        "coalesce(try_divide(sum(n_train), sum(n_test)), 0D)"
    ).scalar()
    weight = F.least(
        F.col("n_test") / F.col("n_train") * size_ratio, F.lit(float(clip))
    )
    weights = counts.filter("n_train > 0").select("_stratum", weight.alias("weight"))
    row_bytes = F.expr("32 + octet_length(string(_stratum))")
    train = stratified.filter("split_name = 'train'")
    return skew.join_lookup(train, weights, "_stratum", row_bytes=row_bytes).drop(
        "_stratum"
    )


def coral_distance(study: Study) -> float | None:
    """Return the CORAL distance between a single-cell study's train and test covariances (Sun and Saenko 2016).

    Returns ``None`` if either split has fewer than two rows.
    """
    if min(study.moments.n_train, study.moments.n_test) < 2:
        return None
    train_covariance, test_covariance = get_single_value(covariances(study))
    return float(
        np.sum((train_covariance - test_covariance) ** 2) / (4 * train_covariance.size)
    )


def coral_transform(
    train_covariance: np.ndarray, test_covariance: np.ndarray
) -> np.ndarray:
    """Return the matrix that whitens train features and recolours them with the test covariance (Sun et al. 2016)."""

    def regularised_power(covariance, exponent):
        eigenvalues, eigenvectors = np.linalg.eigh(covariance)
        return eigenvectors * (eigenvalues + 1) ** exponent @ eigenvectors.T

    return regularised_power(train_covariance, -0.5) @ regularised_power(
        test_covariance, 0.5
    )


def coral_align(study: Study) -> DataFrame:
    """Return the train rows of a single-cell study with standardised, CORAL-aligned features."""
    standardised = study.moments.scaler.sql()
    aligned = {
        name: F.expr(
            " + ".join(
                f"{x} * {to_sql_double(c)}" for x, c in zip(standardised, column)
            )
        )
        for name, column in zip(
            study.features, coral_transform(*get_single_value(covariances(study))).T
        )
    }
    return study.split("train").withColumns(aligned)
