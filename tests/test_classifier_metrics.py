"""Test classifier metrics against hand-checked values, and AUC against a brute-force pairwise count."""

import numpy as np
import pytest

from matinee.operators import classifier_metrics as metrics
from matinee.plans.predictions import auc_approx
from tests import brute_force
from tests.compare import connect, rows

SCHEMA = "group_id bigint, y_true int, y_prob double"
VALID_ROWS = [
    (0, 1, 0.95),
    (0, 0, 0.15),
    (0, 1, 0.5),
    (0, 1, 1.0),
    (1, 0, 0.85),
    (1, 1, 0.35),
    (1, 0, 0.12),
    (1, 1, 0.82),
]
INVALID_ROWS = [(0, None, 0.5), (0, 1, None), (1, 1, -1.0), (2, 2, 0.5)]


@pytest.fixture(scope="module")
def predictions(table):
    return table(VALID_ROWS + INVALID_ROWS, SCHEMA)


def test_summarize_runs(predictions, either_plan):
    assert metrics.summarize_runs(predictions, []).first().asDict() == pytest.approx(
        {
            "n": 8,
            "accuracy": 0.75,
            "log_loss": 0.522523,
            "ece": 0.2675,
            "auc": 0.8,
            "worst_group_accuracy": 0.5,
            "worst_group_log_loss": 0.818307,
        },
        abs=1e-6,
    )


def test_worst_group_metrics(table):
    single_class_rows = [(2, 1, 0.0), (2, 1, 0.9)]
    assert rows(
        metrics.worst_group_metrics(table(VALID_ROWS + single_class_rows, SCHEMA), [])
    ) == [
        pytest.approx((0, 4, 1.0, 0.226740, 1.0, False, False, False), abs=1e-6),
        pytest.approx((1, 4, 0.5, 0.818307, 0.5, True, False, True), abs=1e-6),
        pytest.approx((2, 2, 0.5, 17.322068, None, False, True, False), abs=1e-6),
    ]


def test_probability_of_one_falls_in_last_bin(predictions):
    assert rows(metrics.reliability_bins(predictions, []), "bin", "n") == [
        (1, 2),
        (3, 1),
        (5, 1),
        (8, 2),
        (9, 2),
    ]


def test_confusion_matrix_threshold_is_inclusive(predictions):
    assert rows(metrics.confusion_matrix_by_threshold(predictions, [], [50, 90])) == [
        (50, 4, 1, 1, 2),
        (90, 2, 0, 3, 3),
    ]


def test_group_dro_weights_after_one_update(predictions):
    weights = dict(
        rows(metrics.group_dro_weights(predictions, []), "group_id", "weight")
    )
    assert weights == pytest.approx({0: 0.492606, 1: 0.507394}, abs=1e-6)


def test_auc_with_tied_and_tightly_clustered_scores(table, either_plan):
    rng = np.random.default_rng(0)
    y = rng.integers(2, size=600)
    base_scores = (rng.random(600) + 0.3 * y) / 1.3
    scores = {0: base_scores, 1: base_scores.round(1), 2: 0.3 + base_scores * 1e-7}
    scored_rows = [
        (group, *pair)
        for group, p in scores.items()
        for pair in zip(y.tolist(), p.tolist())
    ]
    scored_df = table(scored_rows + [(3, 1, 0.2)] + INVALID_ROWS, SCHEMA)
    exact_auc = {
        3: None,
        **{group: brute_force.auc(y, p) for group, p in scores.items()},
    }
    assert dict(
        rows(metrics.classification_metrics(scored_df, ["group_id"]), "group_id", "auc")
    ) == pytest.approx(exact_auc)
    approx_auc = dict(
        rows(metrics.approximate_auc(scored_df, ["group_id"]), "group_id", "auc")
    )
    assert approx_auc == pytest.approx(exact_auc, abs=0.004)


def test_ungrouped_approximate_auc_with_tightly_clustered_scores(table):
    clustered_df = table(
        [(0, 0, 0.3), (0, 1, 0.3 + 1e-9), (0, 0, 0.3 + 2e-9), (0, 1, 0.3 + 3e-9)],
        SCHEMA,
    )
    assert rows(metrics.approximate_auc(clustered_df, [])) == [(2, 2, 0.75)]


def test_approximate_auc_of_logged_runs_matches_brute_force(spark, small_tables):
    valid_pdf = (
        connect(small_tables)
        .sql("FROM qoe_predictions WHERE y_true IN (0, 1) AND y_prob BETWEEN 0 AND 1")
        .df()
    )
    expected = []
    for run_key, run_pdf in valid_pdf.groupby(["run_id", "train_method", "env"]):
        y = run_pdf.y_true.to_numpy()
        p = run_pdf.y_prob.to_numpy()
        auc = (
            pytest.approx(brute_force.auc(y, p), abs=0.004)
            if 0 < y.sum() < len(y)
            else None
        )
        expected.append((*run_key, y.sum(), len(y) - y.sum(), auc))
    assert rows(auc_approx(spark, small_tables)) == expected
