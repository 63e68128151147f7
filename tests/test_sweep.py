"""Tests for the sweep over training methods and distribution shifts."""

import hashlib

import numpy as np
import pandas as pd
import pytest

from matinee.config import ExperimentConfig
from matinee.jobs.experiment import run_experiment
from matinee.jobs.sweep import run_sweep
from matinee.operators import robust, shift
from matinee.operators.network import fit_network
from matinee.plans.shift import shift_sweep, shift_sweep_delivery
from matinee.sources.tables import SESSION_FEATURES, read_table
from tests import brute_force, samples
from tests.compare import rows


def reference_result(study: brute_force.LinearStudy, method: str) -> tuple:
    y = study.y_test
    p = brute_force.predict_proba(study.x_test, study.parameters(method))
    correct = pd.Series((p >= 0.5) == y)
    worst_acc = correct.groupby(study.test.group_id.to_numpy()).mean().min()
    ece = np.abs(np.bincount(np.minimum(10 * p, 9).astype(int), y - p)).sum() / len(y)
    return (
        len(study.y),
        len(y),
        correct.mean(),
        brute_force.losses(y, p).mean(),
        brute_force.auc(y, p),
        worst_acc,
        ece,
    )


@pytest.mark.parametrize(
    "query, shift_types, n_runs",
    [
        (shift_sweep, shift.GRID_SHIFT_TYPES, 80),
        (shift_sweep_delivery, ("network", "policy"), 32),
    ],
    ids=["standard", "delivery"],
)
def test_all_runs_match_independent_fits(
    spark, tiny_tables, query, shift_types, n_runs
):
    grid = shift.build_shift_grid(shift_types)
    shifted_df = shift.apply_shifts(
        shift.assign_session_splits(read_table(spark, tiny_tables, "qoe_sessions")),
        grid,
    )
    results = {row[:3]: row[3:] for row in rows(query(spark, tiny_tables))}
    assert len(results) == n_runs
    for cell, sessions in shifted_df.toArrow().to_pandas().groupby("cell"):
        study = brute_force.LinearStudy(sessions, SESSION_FEATURES)
        for method in robust.LINEAR_METHODS:
            run_key = method, grid[cell].shift_type, grid[cell].severity_pct
            assert results[run_key] == pytest.approx(
                reference_result(study, method), abs=1e-6
            ), run_key


def test_network_and_policy_shifts_on_synthetic_rows(table):
    """At full severity, the training set has only source sessions and the test set only target sessions."""
    networks = ("fibre", "cable", "dsl", "cellular", "satellite", None)
    policies = ("steady", "eager", None)
    sessions = [
        (
            i,
            None,
            "north",
            "tv",
            networks[i % 6],
            policies[i // 6 % 3],
            0,
            *[1.0] * 6,
            1,
        )
        for i in range(180)
    ]
    test_ids = {
        i
        for i, *_ in sessions
        if int(hashlib.md5(b"42:%d" % i).hexdigest()[:8], 16) % 9 >= 7
    }
    for shift_type, is_target in {
        "network": lambda i: i % 6 in (3, 4),
        "policy": lambda i: i // 6 % 3 == 1,
    }.items():
        split = shift.shift_split(
            table(sessions, samples.SESSIONS), shift.Shift(shift_type, 1.0)
        )
        assert rows(
            split.selectExpr("session_id", "env", "split_name = 'test'", "y")
        ) == [
            (i, "target" if is_target(i) else "source", i in test_ids, 1)
            for i in range(180)
            if is_target(i) == (i in test_ids)
        ]


def test_only_coral_requires_two_test_rows(table, tmp_path):
    split_df = shift.assign_session_splits(table(samples.sessions(), samples.SESSIONS))
    one_test_row = split_df.where("split_name = 'test'").orderBy("session_id").limit(1)
    sessions = (
        split_df.where("split_name != 'test'")
        .union(one_test_row)
        .drop("split_name", "draw")
    )
    results = run_sweep(
        sessions, str(tmp_path), methods=["erm", "coral"], shifts=[shift.NO_SHIFT]
    ).where("n_test = 1")
    assert rows(results.selectExpr("train_method", "accuracy IS NULL")) == [
        ("coral", True),
        ("erm", False),
    ]


def test_rerun_never_returns_stale_results(table, tmp_path):
    sessions = table(samples.sessions(), samples.SESSIONS)
    output = str(tmp_path)
    grid = [shift.Shift("device", 0.5), shift.Shift("region", 0.5)]
    initial_results = rows(run_sweep(sessions, output, methods=["erm"], shifts=grid))
    assert (
        rows(
            run_sweep(sessions.repartition(3), output, methods=["erm"], shifts=grid[1:])
        )
        == initial_results[1:]
    )
    with pytest.raises(ValueError, match="different configuration: sessions"):
        run_sweep(
            sessions.where("session_id % 2 = 0"), output, methods=["erm"], shifts=grid
        )
    with pytest.raises(ValueError, match="different configuration: device 50"):
        run_sweep(
            sessions,
            output,
            methods=["erm"],
            shifts=[shift.Shift("device", 0.5, "device = 'tv'")],
        )


def test_table_and_array_backed_group_weights_give_same_results(
    table, tmp_path, monkeypatch
):
    sessions = table(samples.sessions(), samples.SESSIONS)
    config = ExperimentConfig(epochs=2, dro_eta=3.0)
    grid = {
        "methods": ["groupdro"],
        "shifts": [shift.Shift("device", 0.5), shift.Shift("region", 0.5)],
    }
    array_results = run_sweep(sessions, str(tmp_path / "arrays"), config, **grid)
    assert array_results.where("auc > 0.5").count() == 2
    monkeypatch.setattr("matinee.operators.group_weights.MAX_GROUPS", 5)
    table_results = run_sweep(sessions, str(tmp_path / "table"), config, **grid)
    assert rows(table_results) == [
        pytest.approx(row, abs=1e-10) for row in rows(array_results)
    ]


def test_network_sweep_cell_matches_standalone_experiment(table, tmp_path):
    sessions = table(samples.sessions(), samples.SESSIONS)
    config = ExperimentConfig(hidden_sizes=(8,), epochs=2)
    results = run_sweep(
        sessions,
        str(tmp_path),
        config,
        ["erm"],
        [shift.NO_SHIFT, shift.Shift()],
        use_network=True,
    )
    actual = (
        results.where("shift_type = 'region_device'")
        .select("accuracy", "log_loss", "auc", "ece")
        .first()
        .asDict()
    )
    expected = run_experiment(sessions, "erm", str(tmp_path), config).metrics
    assert actual == pytest.approx({name: expected[name] for name in actual})


def test_network_sweep_keeps_completed_cells_after_failure(
    table, tmp_path, monkeypatch
):
    def fail_on_second_cell(study, method, config):
        if 1 in study.cells:
            raise RuntimeError("lost the cluster")
        return fit_network(study, method, config)

    monkeypatch.setattr("matinee.jobs.sweep.fit_network", fail_on_second_cell)
    sessions = table(samples.sessions(), samples.SESSIONS)
    config = ExperimentConfig(hidden_sizes=(8,), epochs=1)
    with pytest.raises(RuntimeError, match="lost the cluster"):
        run_sweep(
            sessions,
            str(tmp_path),
            config,
            ["erm"],
            [shift.NO_SHIFT, shift.Shift()],
            use_network=True,
        )
    assert [path.name for path in tmp_path.glob("metrics/*/shift_type=*")] == [
        "shift_type=none"
    ]


def test_restart_completes_only_missing_runs(table, tmp_path, monkeypatch):
    def fail_training(study, config):
        raise RuntimeError("lost the cluster")

    sessions = table(samples.sessions(), samples.SESSIONS)
    output = str(tmp_path)
    grid = {
        "methods": ["erm", "coral"],
        "shifts": [shift.Shift("device", 0.5), shift.Shift("nobody", 1.0, "false")],
    }
    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="lost the cluster"
    ):
        patch.setitem(robust.LINEAR_METHODS, "coral", fail_training)
        run_sweep(sessions, output, **grid)
    assert [path.name for path in tmp_path.glob("predictions/train_method=*")] == [
        "train_method=erm"
    ]

    monkeypatch.setitem(robust.LINEAR_METHODS, "erm", fail_training)
    results = run_sweep(sessions, output, **grid)
    assert rows(
        results.selectExpr(
            "train_method", "shift_type", "n_test > 0", "auc IS NOT NULL"
        )
    ) == [
        ("coral", "device", True, True),
        ("coral", "nobody", False, False),
        ("erm", "device", True, True),
        ("erm", "nobody", False, False),
    ]
    with pytest.raises(ValueError, match="different configuration"):
        run_sweep(sessions, output, ExperimentConfig(seed=1), **grid)
