"""Test feature drift and recalibration against NumPy reference implementations."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from matinee import cli
from matinee.jobs import recalibration
from matinee.kernels.isotonic import find_pool_starts
from matinee.operators.calibration import (
    apply_calibration_curves,
    fit_calibration_curves,
)
from matinee.operators.drift import feature_drift
from tests.compare import rows

PREDICTION_SCHEMA = (
    "run_id string, train_method string, split_name string, y_true int, y_prob double"
)


def reference_isotonic_fit(positives: np.ndarray, counts: np.ndarray) -> list[float]:
    """Compute the isotonic fit at each point as the max over interval starts of the min mean over interval ends."""
    cum_pos, cum_counts = (
        np.append(0, np.cumsum(values)) for values in (positives, counts)
    )
    return [
        ((cum_pos[i:] - cum_pos[:i, None]) / (cum_counts[i:] - cum_counts[:i, None]))
        .min(axis=1)
        .max()
        for i in range(1, len(cum_counts))
    ]


def test_ks_distance_is_exact_with_ties_nulls_and_empty_samples(table, either_plan):
    rng = np.random.default_rng(0)
    is_mobile = rng.random(400) < 0.3
    features = {
        "tied": rng.integers(5, size=400) + 1.0 * is_mobile,
        "spread": rng.normal(size=400) * (1 + is_mobile),
    }
    sessions = [
        (bool(m) or None, *x, None) for m, *x in zip(is_mobile, *features.values())
    ] + [(True, None, None, None)]
    sessions = table(
        sessions, "mobile boolean, tied double, spread double, absent double"
    )
    drift_df = feature_drift(
        sessions, {"device": "mobile", "none": "false"}, [*features, "absent"]
    )
    actual = {tuple(row[:2]): row[2:] for row in rows(drift_df)}
    for rank, (name, x) in enumerate(features.items(), 1):
        ks_distance = max(
            abs((x[is_mobile] <= v).mean() - (x[~is_mobile] <= v).mean()) for v in x
        )
        expected = (
            (~is_mobile).sum(),
            is_mobile.sum(),
            x[~is_mobile].mean(),
            x[is_mobile].mean(),
            ks_distance,
            rank,
        )
        assert actual["device", name] == pytest.approx(expected)
    assert len(actual) == 6 and actual["device", "absent"] == (
        0,
        0,
        None,
        None,
        None,
        3,
    )
    assert actual["none", "tied"] == pytest.approx(
        (400, 0, features["tied"].mean(), None, None, 3)
    )
    assert (
        feature_drift(sessions.limit(0), {"device": "mobile"}, list(features)).count()
        == 2
    )


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.tuples(st.integers(0, 6), st.integers(0, 6)).filter(any),
        min_size=1,
        max_size=40,
    )
)
def test_pooling_matches_reference_isotonic_fit(outcomes):
    positives = np.array(outcomes)[:, 0]
    counts = np.sum(outcomes, axis=1)
    starts = find_pool_starts(positives, counts)
    positive_rates = np.add.reduceat(positives, starts) / np.add.reduceat(
        counts, starts
    )
    assert np.repeat(positive_rates, np.diff([*starts, len(counts)])) == pytest.approx(
        reference_isotonic_fit(positives, counts)
    )


def test_calibration_curves_are_independent_of_partitioning(table, either_plan):
    rng = np.random.default_rng(1)
    probs = np.append(rng.random(500) ** 6 * 0.9, [0.5] * 100)
    labels = (rng.random(600) < np.sqrt(probs)).astype(int)
    invalid_rows = [
        (1, 2, 0.3),
        (1, None, 0.3),
        (1, 1, -1.0),
        (1, 1, None),
        (2, None, 0.4),
    ]
    validation_rows = [(1, int(y), p) for y, p in zip(labels, probs)] + [
        (None, 1, 0.2),
        *invalid_rows,
    ]
    curves = fit_calibration_curves(
        table(validation_rows, "run int, y_true int, y_prob double"), ["run"]
    )
    unique_probs, inverse = np.unique(probs, return_inverse=True)
    test_probs = sorted([0.0, 1.0, *unique_probs[::7], *rng.random(200) ** 8])
    expected = np.interp(
        test_probs,
        unique_probs,
        reference_isotonic_fit(np.bincount(inverse, labels), np.bincount(inverse)),
    )
    test_df = table(
        [(1, p) for p in (None, -1.0, *test_probs, 1.5)] + [(2, 0.4), (None, 0.0)],
        "run int, y_prob double",
    )
    assert rows(apply_calibration_curves(test_df, curves, ["run"])) == [
        (None, 0.0, 1.0, 1),
        *((1, p, None, None) for p in (None, -1.0)),
        *(
            pytest.approx((1, p, value, int(value >= 0.5)))
            for p, value in zip(test_probs, expected)
        ),
        (1, 1.5, None, None),
        (2, 0.4, None, None),
    ]


def test_recalibration_job_saves_curves_and_reports_ece_before_and_after(
    spark, table, tmp_path
):
    predictions = [
        ("a", "erm", "val", y, p) for y, p in [(0, 0.6), (1, 0.7), (0, 0.8), (1, 0.9)]
    ]
    predictions += [
        ("a", "erm", "test", 0, 0.6),
        ("a", "erm", "test", None, 0.85),
        ("b", "erm", "test", 1, 0.3),
    ]
    input_path = str(tmp_path / "logged")
    output_dir = str(tmp_path / "out")
    table(predictions, PREDICTION_SCHEMA).write.parquet(input_path)
    cli.main(["recalibrate", "--predictions", input_path, "--output", output_dir])
    calibrated_df = recalibration.recalibrate(
        table(predictions, PREDICTION_SCHEMA), output_dir
    )
    assert rows(calibrated_df, "calibrated_prob", "y_pred") == [
        (None, None),
        (0.0, 0),
        pytest.approx((0.75, 1)),
    ]
    assert rows(
        spark.read.json(f"{output_dir}/calibration"),
        "run_id",
        "ece_before",
        "ece_after",
    ) == [("a", 0.6, 0.0)]
    live_df = recalibration.apply_saved_calibration(
        table([("a", "erm", "live", None, 0.75)], PREDICTION_SCHEMA), output_dir
    )
    assert rows(live_df, "calibrated_prob", "y_pred") == [(0.5, 1)]
