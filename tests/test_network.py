"""Tests for the multilayer perceptron classifier and the experiments built on it."""

import json
from dataclasses import replace
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from matinee.cli import main
from matinee.config import ExperimentConfig, load_experiment_config
from matinee.jobs.experiment import run_experiment
from matinee.kernels import perceptron
from matinee.kernels.epochs import UNLABELLED
from matinee.operators import group_weights, network, robust
from matinee.operators.study import compute_study_moments, prepare_study
from matinee.plans import shift as queries
from matinee.plans.shift_sql import SHIFTED_SESSIONS
from matinee.sources.models import open_model
from matinee.sources.tables import SESSION_FEATURES
from tests import brute_force, samples
from tests.compare import connect, rows

FAST_CONFIG = ExperimentConfig(hidden_sizes=(8,), epochs=3)
# Settings that split the synthetic sessions into several shards and two averaging rounds.
SHARDED_SETTINGS = {"batch_size": 16, "steps_per_average": 6, "shards_per_average": 3}


@pytest.fixture(scope="module")
def direct(small_tables):
    return brute_force.LinearStudy(
        connect(small_tables).sql(SHIFTED_SESSIONS).df(), SESSION_FEATURES
    )


@pytest.fixture(scope="module")
def odd_sessions(table):
    return table(samples.sessions(), samples.SESSIONS)


@pytest.fixture(scope="module")
def odd_study(odd_sessions):
    return prepare_study(odd_sessions)


@pytest.mark.parametrize("dropout", [0.0, 0.3])
def test_gradient_matches_finite_differences(dropout):
    rng = np.random.default_rng(0)
    sizes = (3, 5, 4, 1)
    x = 3 * rng.normal(size=(16, 3))
    y = rng.integers(2, size=9)
    weights = rng.random(9)

    def objective(parameters):
        dropout_rng, hidden = np.random.default_rng(1), x
        *hidden_layers, (output_weights, output_bias) = perceptron.unpack_layers(
            parameters, sizes
        )
        for layer_weights, layer_bias in hidden_layers:
            hidden = np.maximum(hidden @ layer_weights + layer_bias, 0)
            hidden = (
                hidden
                * (dropout_rng.random(hidden.shape, np.float32) < 1 - dropout)
                / (1 - dropout)
            )
        p = 1 / (1 + np.exp(-(hidden[:9] @ output_weights + output_bias)[:, 0]))
        coral_loss = ((np.cov(hidden[:9].T) - np.cov(hidden[9:].T)) ** 2).sum() / (
            4 * 4**2
        )
        return np.mean(weights * brute_force.losses(y, p)) + 50 * coral_loss

    initial = perceptron.init_parameters(sizes, seed=2)
    gradient, _ = perceptron.compute_gradient(
        initial, sizes, x, y, weights, 50, dropout, np.random.default_rng(1)
    )
    expected = [
        (objective(initial + step) - objective(initial - step)) / 2e-6
        for step in 1e-6 * np.eye(len(initial))
    ]
    np.testing.assert_allclose(gradient, expected, atol=1e-7)


def test_best_validation_loss_is_close_to_linear_baseline(spark, small_tables, direct):
    epochs, _, val_losses, is_best = zip(
        *rows(queries.fit_network(spark, small_tables))
    )
    best_epoch = int(np.argmin(val_losses)) + 1
    assert epochs == tuple(range(1, min(15, best_epoch + 3) + 1))
    assert is_best == tuple(epoch == best_epoch for epoch in epochs)
    linear_probs = brute_force.predict_proba(direct.x_val, direct.parameters("erm"))
    assert (
        min(val_losses) <= brute_force.losses(direct.y_val, linear_probs).mean() + 0.02
    )


def test_saved_network_scores_every_session(spark, small_tables, direct):
    not_null_sql = " AND ".join(f"{name} IS NOT NULL" for name in SESSION_FEATURES)
    is_complete = dict(
        connect(small_tables)
        .sql(f"SELECT session_id, {not_null_sql} FROM qoe_sessions")
        .fetchall()
    )
    predictions = rows(
        queries.predict_saved_network(spark, small_tables), "session_id", "y_prob"
    )
    assert [(session_id, p is not None) for session_id, p in predictions] == sorted(
        is_complete.items()
    )
    test_probs = direct.test.session_id.map(dict(predictions)).to_numpy()
    linear_probs = brute_force.predict_proba(direct.x_test, direct.parameters("erm"))
    assert (
        brute_force.auc(direct.y_test, test_probs)
        >= brute_force.auc(direct.y_test, linear_probs) - 0.015
    )


def test_sharded_training_stops_early_and_keeps_best_weights(odd_study):
    config = ExperimentConfig(
        learning_rate=0.05, epochs=40, patience=2, **SHARDED_SETTINGS
    )
    result = network.fit_network(odd_study, "erm", config)
    assert len(result.losses) == result.best_epoch + 2
    for split, reported_loss in zip(
        ("train", "val"), result.losses[result.best_epoch - 1]
    ):
        y, p = np.array(
            robust.predict(odd_study.split(split), result.model)
            .select("y", "y_prob")
            .collect()
        ).T
        assert brute_force.losses(y, p).mean() == pytest.approx(reported_loss)
        assert reported_loss < np.log(2)


@pytest.mark.parametrize("method", ["iw", "coral"])
def test_domain_adaptation_uses_test_features_without_label_leakage(odd_study, method):
    flipped = replace(
        odd_study,
        rows=odd_study.rows.withColumn(
            "y", F.expr("if(split_name = 'test', 1 - y, y)")
        ),
    )
    model = network.fit_network(odd_study, method, FAST_CONFIG).model
    assert network.fit_network(
        flipped, method, FAST_CONFIG
    ).model.parameters == pytest.approx(model.parameters, abs=1e-6)
    assert network.fit_network(
        odd_study, "erm", FAST_CONFIG
    ).model.parameters != pytest.approx(model.parameters, abs=1e-4)


@pytest.mark.parametrize("method", ["coral", "groupdro"])
def test_model_is_independent_of_task_count_and_arrow_batch_size(
    spark, odd_study, method, monkeypatch
):
    def fit_and_predict(n_tasks: int, batch_rows: int) -> list:
        monkeypatch.setattr("matinee.limits.task_count", lambda *_: n_tasks)
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch_rows)
        try:
            study = replace(odd_study, rows=odd_study.rows.repartition(n_tasks))
            model = network.fit_network(
                study,
                method,
                replace(FAST_CONFIG, epochs=2, learning_rate=0.02, **SHARDED_SETTINGS),
            ).model
        finally:
            spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
        return [
            p
            for _, p in rows(
                robust.predict(odd_study.split("test"), model), "session_id", "y_prob"
            )
        ]

    assert fit_and_predict(1, 10_000) == pytest.approx(fit_and_predict(5, 7), abs=1e-9)


def test_high_coral_weight_reduces_hidden_covariance_distance(odd_study):
    scaled_dfs = (
        odd_study.split(name).selectExpr(*odd_study.moments.scaler.sql())
        for name in ("train", "test")
    )
    inputs = [
        x[np.abs(x).max(axis=1) < 10]
        for x in (np.array(df.collect()) for df in scaled_dfs)
    ]

    def compute_covariance_distance(weight: float) -> float:
        config = replace(
            FAST_CONFIG,
            batch_size=64,
            learning_rate=0.02,
            epochs=5,
            patience=5,
            coral_weight=weight,
        )
        model = network.fit_network(odd_study, "coral", config).model
        layer_weights, layer_bias = perceptron.unpack_layers(
            np.array(model.parameters), model.sizes
        )[0]
        train_cov, test_cov = (
            np.cov(np.maximum(x @ layer_weights + layer_bias, 0).T) for x in inputs
        )
        return ((train_cov - test_cov) ** 2).sum()

    assert compute_covariance_distance(10_000) < compute_covariance_distance(0) / 4


def test_table_and_array_group_weights_train_same_network(odd_study, monkeypatch):
    # One group has half of the rows, and most of the others are missing from any given shard and round.
    skewed_group_id = F.expr("if(session_id % 2 = 0, -1, session_id % 199)")
    study = replace(
        odd_study, rows=odd_study.rows.withColumn("group_id", skewed_group_id)
    )
    config = replace(
        FAST_CONFIG, epochs=2, learning_rate=0.02, dro_eta=1.0, **SHARDED_SETTINGS
    )
    array_fit = network.fit_network(study, "groupdro", config)
    monkeypatch.setattr(group_weights, "MAX_GROUPS", 5)
    table_fit = network.fit_network(study, "groupdro", config)
    np.testing.assert_allclose(table_fit.losses, array_fit.losses, atol=1e-6)
    np.testing.assert_allclose(
        table_fit.model.parameters, array_fit.model.parameters, atol=1e-6
    )
    assert dict(rows(table_fit.group_weights())) == pytest.approx(
        dict(rows(array_fit.group_weights())), rel=1e-5
    )


def test_groupdro_handles_group_count_above_in_memory_limit(spark):
    n_groups = group_weights.MAX_GROUPS + 500
    # The label matches the sign of the feature, except in every hundredth group.
    sessions_df = spark.range(n_groups + 100).selectExpr(
        *(
            "0 AS cell",
            f"if(id < {n_groups}, 'train', 'val') AS split_name",
            "id AS session_id",
            "id AS group_id",
        ),
        *("sin(id) AS a", "int((sin(id) > 0) != (id % 100 = 0)) AS y"),
    )
    config = replace(FAST_CONFIG, epochs=1, learning_rate=0.05, dro_eta=1.0)
    weights = network.fit_network(
        compute_study_moments(sessions_df, ["a"], 1), "groupdro", config
    ).group_weights()
    weights = weights.toArrow().sort_by("group_id")["weight"].to_numpy()
    assert (
        len(weights) == n_groups
        and weights.sum() == pytest.approx(1)
        and weights[::100].sum() > 0.03
    )


def test_high_dro_eta_reduces_worst_group_loss(table):
    rng = np.random.default_rng(0)
    # The label matches the sign of the feature in three groups and is flipped in the fourth.
    points = [
        (i, i % 4, x, int((x > 0) != (i % 4 == 0)))
        for i, x in enumerate(rng.normal(size=600).tolist())
    ]
    balanced_points = [point for point in points if point[1] < 2]
    sessions = [(0, "train", *point) for point in points] + [
        (0, "val", *point) for point in balanced_points
    ]
    schema = "cell int, split_name string, session_id bigint, group_id bigint, a double, y int"
    study = compute_study_moments(table(sessions, schema), ["a"], n_cells=1)

    def compute_worst_group_loss(eta: float) -> float:
        config = replace(
            FAST_CONFIG,
            batch_size=50,
            learning_rate=0.03,
            epochs=4,
            patience=4,
            dro_eta=eta,
        )
        predictions_df = robust.predict(
            study.split("train"), network.fit_network(study, "groupdro", config).model
        )
        group_ids, y, p = np.array(
            predictions_df.select("group_id", "y", "y_prob").collect()
        ).T
        return pd.Series(brute_force.losses(y, p)).groupby(group_ids).mean().max()

    assert compute_worst_group_loss(1.0) < compute_worst_group_loss(0) - 0.05


def test_small_test_split_is_replicated_to_every_shard(odd_study):
    sessions_df = odd_study.split("train", "val").union(
        odd_study.split("test").orderBy("session_id").limit(2)
    )
    study = compute_study_moments(sessions_df, odd_study.features, n_cells=1)
    config = replace(FAST_CONFIG, **SHARDED_SETTINGS)
    spec = network._build_training_spec(config, 6, (0,))
    weighted_df = network._prepare_weighted_rows(study, "coral", config)
    rounds, n_shards = network._build_round_shards(
        weighted_df, study, "coral", config, spec
    )
    roles = [
        np.frombuffer(shard.matrix).reshape(-1, 10)[:, 0]
        for round_df in rounds
        for shard in round_df.collect()
    ]
    assert (
        n_shards > 3
        and [(role == UNLABELLED).sum() for role in roles] == [2] * n_shards
    )


@pytest.mark.parametrize("method", list(robust.LINEAR_METHODS))
def test_experiments_perform_comparably_to_linear_baselines(
    spark, small_tables, direct, method
):
    query = getattr(queries, f"shift_experiment_{method}")
    actual = query(spark, small_tables).toArrow().to_pandas().sort_values("session_id")
    for column, ref_column in {
        "session_id": "session_id",
        "y_true": "y",
        "group_id": "group_id",
        "env": "env",
    }.items():
        assert list(actual[column]) == list(direct.test[ref_column])
    assert list(actual.y_pred) == list(actual.y_prob >= 0.5)

    y, p = direct.y_test, actual.y_prob.to_numpy()
    linear_probs = brute_force.predict_proba(direct.x_test, direct.parameters(method))
    groups = actual.group_id.to_numpy() * (method == "groupdro")
    worst, linear_worst = (
        pd.Series(brute_force.losses(y, q)).groupby(groups).mean().max()
        for q in (p, linear_probs)
    )
    assert brute_force.auc(y, p) >= brute_force.auc(y, linear_probs) - 0.015
    assert worst <= linear_worst + 0.04


def test_unknown_method_raises_before_writing(odd_sessions, tmp_path):
    with pytest.raises(ValueError, match="unknown method 'magic'"):
        run_experiment(odd_sessions, "magic", str(tmp_path))
    assert not list(tmp_path.iterdir())


def test_run_artifacts_are_consistent(spark, odd_sessions, tmp_path):
    odd_sessions.write.parquet(str(tmp_path / "sessions"))
    settings = {"train": {"epochs": 2}, "data": {"shift": {"type": "device"}}}
    (tmp_path / "quick.json").write_text(
        json.dumps(settings | {"outputs": {"out_dir": str(tmp_path / "runs")}})
    )
    paths = {"--sessions": "sessions", "--config": "quick.json"}
    main(
        [
            "experiment",
            "--method",
            "groupdro",
            *(f"{flag}={tmp_path / name}" for flag, name in paths.items()),
        ]
    )

    (run_dir,) = (tmp_path / "runs").glob("*-*_groupdro")
    metrics = json.loads((run_dir / "metrics.json").read_text())
    assert (
        json.loads((run_dir / "config.json").read_text()).keys()
        >= SHARDED_SETTINGS.keys()
    )
    exported = pd.concat(map(pd.read_csv, run_dir.glob("predictions/part-*")))
    y = exported.y_true.to_numpy()
    p = exported.y_prob.to_numpy()
    assert list(exported) == ["y_true", "y_prob", "y_pred", "group", "env"]
    assert metrics["auc"] == pytest.approx(brute_force.auc(y, p))
    assert metrics["worst_group_accuracy"] == pytest.approx(
        (exported.y_pred == y).groupby(exported.group).mean().min()
    )
    assert sum(metrics["group_weights"].values()) == pytest.approx(1)
    assert len(set(metrics["group_weights"].values())) == 3
    assert (
        spark.read.json(str(run_dir / "reliability")).agg(F.sum("n")).first()[0]
        == metrics["n"]
        == len(y)
    )

    rescored = (
        robust.predict(
            odd_sessions, open_model(spark, str(run_dir / "model")).classifier()
        )
        .toArrow()
        .to_pandas()
    )
    assert list(rescored.y_prob.isna()) == list(
        rescored[list(SESSION_FEATURES)].isna().any(axis=1)
    )
    assert np.isin(p.round(10), rescored.y_prob.round(10)).all()


def test_example_config_matches_defaults():
    assert load_experiment_config(
        Path(__file__).parents[1] / "configs" / "experiment.json"
    ) == (ExperimentConfig(), [])


def test_split_sizes_set_ratio_without_limiting_rows(odd_sessions, odd_study, tmp_path):
    def build_study(**data_config):
        (tmp_path / "sizes.json").write_text(json.dumps({"data": data_config}))
        config, unused_keys = load_experiment_config(tmp_path / "sizes.json")
        assert not unused_keys
        return prepare_study(odd_sessions, config)

    assert rows(build_study(n_train=30, n_val=5, n_test=10).rows) == rows(
        odd_study.rows
    )
    moments = build_study(split_ratio=[1, 1, 2], shift={"type": "none"}).moments
    assert [moments.n_train, moments.n_val, moments.n_test] == pytest.approx(
        [210, 210, 420], abs=40
    )


def test_loads_yaml_config_and_reports_unused_keys(tmp_path):
    pytest.importorskip("yaml")
    (tmp_path / "study.yaml").write_text("train:\n  lr: 1e-2\n  typo: 1\n")
    assert load_experiment_config(tmp_path / "study.yaml") == (
        ExperimentConfig(learning_rate=0.01),
        ["train.typo"],
    )
