"""Test distribution-shift splits and the four linear methods against NumPy reference solutions."""

from dataclasses import replace

import numpy as np
import pytest

from matinee.config import ExperimentConfig
from matinee.operators import group_weights, robust, shift
from matinee.operators.study import (
    compute_study_moments,
    get_single_value,
    prepare_study,
)
from matinee.plans import shift as queries
from matinee.plans.shift_sql import SHIFTED_SESSIONS
from matinee.sources.tables import SESSION_FEATURES
from tests import brute_force, samples
from tests.compare import connect, rows

POINT_SCHEMA = "cell int, split_name string, y int, a double, b double"


@pytest.fixture(scope="module")
def sessions(table):
    return table(samples.sessions(), samples.SESSIONS)


@pytest.fixture(scope="module")
def study(sessions):
    return prepare_study(sessions)


@pytest.fixture(scope="module")
def direct(study):
    return brute_force.LinearStudy(study.rows.toArrow().to_pandas(), SESSION_FEATURES)


def test_full_severity_separates_environments(sessions):
    split_df = shift.shift_split(
        sessions, shift.Shift("tablets", 1.0, target="device = 'tablet'")
    )
    actual_df = split_df.selectExpr("split_name", "env", "device = 'tablet'").distinct()
    assert rows(actual_df) == [
        ("test", "target", True),
        ("train", "source", False),
        ("val", "source", False),
    ]


def test_concept_shift_flips_only_target_test_labels(sessions):
    original_labels = dict(
        rows(shift.shift_split(sessions, shift.NO_SHIFT), "session_id", "y")
    )
    shifted_rows = rows(
        shift.shift_split(sessions, shift.Shift("concept", 1.0)),
        "session_id",
        "y",
        "split_name",
        "env",
    )
    assert len(shifted_rows) == len(original_labels)
    assert all(
        (y != original_labels[session_id]) == (split_env == ["test", "target"])
        for session_id, y, *split_env in shifted_rows
    )


@pytest.mark.parametrize("arguments", [("weather", 0.5), ("region", 1.5)])
def test_invalid_shift_raises_value_error(arguments):
    with pytest.raises(ValueError):
        shift.Shift(*arguments)


@pytest.mark.parametrize("method", list(robust.LINEAR_METHODS))
def test_methods_converge_to_reference_on_edge_case_sessions(study, direct, method):
    fit = get_single_value(robust.LINEAR_METHODS[method](study))
    np.testing.assert_allclose(
        fit.model.parameters, direct.parameters(method), atol=1e-7
    )
    if method == "groupdro":
        assert dict(rows(fit.group_weights())) == pytest.approx(
            direct.worst_group_fit()[1], abs=1e-8
        )
    predicted = [
        p
        for _, p in rows(
            robust.predict(study.split("test"), fit.model), "session_id", "y_prob"
        )
    ]
    np.testing.assert_allclose(
        predicted,
        brute_force.predict_proba(direct.x_test, fit.model.parameters),
        atol=1e-8,
    )


def test_group_dro_above_in_memory_group_limit(spark):
    n_groups = group_weights.MAX_GROUPS + 500
    config = ExperimentConfig(epochs=2, dro_eta=2.0)
    points_df = spark.range(2 * n_groups).selectExpr(
        "0 AS cell",
        "'train' AS split_name",
        "id div 2 AS group_id",
        "sin(id) AS a",
        "int(sin(id) > cos(7 * id)) AS y",
    )
    fit = get_single_value(
        robust.fit_group_dro(compute_study_moments(points_df, ["a"], 1), config)
    )
    points_pdf = points_df.toArrow().to_pandas()
    x = ((points_pdf[["a"]] - points_pdf.a.mean()) / points_pdf.a.std()).to_numpy()
    y = points_pdf.y.to_numpy()
    weights = np.ones(n_groups)
    for _ in range(config.epochs):
        parameters = brute_force.logistic(x, y, weights[points_pdf.group_id])
        losses = (
            np.bincount(
                points_pdf.group_id,
                brute_force.losses(y, brute_force.predict_proba(x, parameters)),
            )
            / 2
        )
        weights *= np.exp(config.dro_eta * losses)
    np.testing.assert_allclose(fit.model.parameters, parameters, atol=1e-7)
    np.testing.assert_allclose(
        fit.group_weights().toArrow().sort_by("group_id")["weight"],
        weights / weights.sum(),
        1e-5,
    )


def test_table_group_weights_do_not_overflow_on_large_losses(table):
    losses = [
        (0, 1, [1000.0]),
        (0, None, [999.0]),
        (0, 3, [0.0]),
        (1, 1, [5.0]),
        (1, 2, [7.0]),
    ]
    means_df = table(losses, "cell int, group bigint, means array<double>")
    weights = group_weights.TableGroupWeights(
        lambda points: means_df, eta=1.0, n_means=1
    )
    point = np.zeros(1)
    averages = weights.answer(
        {
            0: group_weights.WeightUpdate(
                group_weights.WeightedAverages(point, point), np.ones(1)
            ),
            1: point,
        }
    )
    max_weight = 1 / (1 + np.exp(-1))
    assert dict(rows(weights.table(0))) == pytest.approx(
        {1: max_weight, None: 1 - max_weight, 3: 0}
    )
    assert [averages[0].values[0], averages[1].values[0]] == pytest.approx(
        [999 + max_weight, 6]
    )


def test_separable_classes_have_a_finite_minimum(table):
    x = np.array([[-2, 1], [-1, 0], [1, 1], [2, 0.0]])
    y = np.array([0, 0, 1, 1])
    points_df = table(
        [(0, "train", int(label), *row) for label, row in zip(y, x.tolist())],
        POINT_SCHEMA,
    )
    fit = get_single_value(
        robust.fit_erm(compute_study_moments(points_df, ["a", "b"], 1))
    )
    expected = brute_force.logistic((x - x.mean(0)) / x.std(0, ddof=1), y)
    np.testing.assert_allclose(fit.model.parameters, expected, atol=1e-6)


def test_insufficient_data(table):
    study = compute_study_moments(
        table([(0, "train", 1, 0.0, 1.0), (0, "train", 1, 1.0, 0.0)], POINT_SCHEMA),
        ["a", "b"],
        1,
    )
    assert robust.coral_distance(study) is None
    for func, message in (
        (robust.fit_erm, "both classes"),
        (robust.compute_importance_weights, "both train rows and test rows"),
        (robust.coral_align, "two test rows"),
    ):
        with pytest.raises(ValueError, match=message):
            func(study)


def test_coral_distance_matches_known_value(table):
    train = [(0.0, 0.0), (1.0, 1.0), (2.0, 2.0)]
    test = [(0.0, 2.0), (2.0, 1.0), (4.0, 0.0)]
    points_df = table(
        [(0, "train", 0, *p) for p in train] + [(0, "test", 0, *p) for p in test],
        POINT_SCHEMA,
    )
    assert robust.coral_distance(
        compute_study_moments(points_df, ["a", "b"], 1)
    ) == pytest.approx(1.6875)


@pytest.fixture(scope="module")
def direct_on_tables(tiny_tables):
    return brute_force.LinearStudy(
        connect(tiny_tables).sql(SHIFTED_SESSIONS).df(), SESSION_FEATURES
    )


def test_learned_importance_weights_match_reference(
    spark, tiny_tables, direct_on_tables
):
    session_ids, target_probs, weights = zip(
        *rows(queries.importance_weights_learned(spark, tiny_tables))
    )
    assert list(session_ids) == list(direct_on_tables.train.session_id)
    np.testing.assert_allclose(
        target_probs, direct_on_tables.target_chance(), atol=1e-8
    )
    np.testing.assert_allclose(weights, direct_on_tables.importance(), atol=1e-7)


def test_coral_aligned_features_match_reference(spark, tiny_tables, direct_on_tables):
    aligned = np.array(rows(queries.coral_align(spark, tiny_tables)))
    np.testing.assert_allclose(aligned[:, 1:], direct_on_tables.aligned(), atol=1e-10)


@pytest.mark.parametrize(
    "method, query",
    [("erm", queries.fit_erm), ("iw", queries.fit_iw), ("coral", queries.fit_coral)],
)
def test_coefficient_tables_match_reference(
    spark, tiny_tables, direct_on_tables, method, query
):
    expected = dict(
        zip(["intercept", *SESSION_FEATURES], direct_on_tables.parameters(method))
    )
    assert dict(rows(query(spark, tiny_tables))) == pytest.approx(expected, abs=1e-7)


def test_group_dro_table_matches_reference(spark, tiny_tables, direct_on_tables):
    parameters, weights = direct_on_tables.worst_group_fit()
    expected = {
        ("coefficient", term): value
        for term, value in zip(["intercept", *SESSION_FEATURES], parameters)
    }
    expected |= {
        ("group_weight", str(group)): weight for group, weight in weights.items()
    }
    actual = {
        (kind, term): value
        for kind, term, value in queries.fit_group_dro(spark, tiny_tables).collect()
    }
    assert actual == pytest.approx(expected, abs=1e-7)


def test_fit_evaluates_input_once_across_all_passes(spark, study):
    n_rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            n_rows_read.add(len(batch))
            yield batch

    fit = get_single_value(
        robust.fit_group_dro(
            replace(study, rows=study.rows.mapInArrow(count_rows, study.rows.schema))
        )
    )
    assert n_rows_read.value == study.rows.count()
    np.testing.assert_allclose(
        fit.model.parameters,
        get_single_value(robust.fit_group_dro(study)).model.parameters,
        atol=1e-9,
    )
