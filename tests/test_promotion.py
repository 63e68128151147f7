"""Tests for model retraining and promotion."""

import json

import numpy as np
import pytest

from matinee import cli
from matinee.config import RecommenderConfig
from matinee.jobs import promotion
from matinee.operators.audience import Users
from matinee.operators.factors import FactorModel
from matinee.operators.ratings import filter_valid_interactions
from matinee.operators.recommend import fit_hybrid_from_factors
from matinee.plans import deployed, evaluation_sql, recommendations
from matinee.sources import models
from matinee.sources.tables import read_table, table_path
from tests import brute_force
from tests.compare import connect, rows
from tests.samples import MOVIES, RATINGS

CONFIG = RecommenderConfig(n_components=1, k=1)
# Two user groups with opposite preferences. Each user has one liked and one disliked movie held out from training.
ALL_RATINGS = [
    (user, item, 5.0 if user % 2 == item % 2 else 1.0, 0)
    for user in range(8)
    for item in range(8)
]
TRAIN_RATINGS = [row for row in ALL_RATINGS if row[0] // 2 != row[1] // 2]
LIKED_RATINGS = [row for row in ALL_RATINGS if row[0] == row[1]]


@pytest.fixture
def inputs(table, tmp_path):
    """Deploy a model without latent factors and return the promotion job's leading arguments."""
    train_df = table(TRAIN_RATINGS, RATINGS)
    movies_df = table([(item, "Film", None) for item in range(8)], MOVIES)
    models.save_hybrid(
        fit_hybrid_from_factors(None, train_df, movies_df, []), str(tmp_path / "model")
    )
    holdout_df = table(
        [*LIKED_RATINGS, (99, 5, None, None), (98, None, 1.0, 0), (None, 1, 1.0, 0)],
        RATINGS,
    )
    return train_df, holdout_df, movies_df, [], str(tmp_path / "model")


def test_promotes_only_strictly_better_model(spark, inputs, tmp_path):
    model_dir = inputs[-1]
    improved = promotion.retrain_and_promote(*inputs, CONFIG, keep=1)
    assert improved.deployed == pytest.approx((9, 9, *[4 / 9] * 4))
    assert improved.retrained == pytest.approx((9, 1, *[8 / 9] * 4))
    assert improved.promoted and improved.retirement.removed == [f"{model_dir}/v000001"]

    tied = promotion.retrain_and_promote(*inputs, CONFIG, keep=1)
    assert not tied.promoted and tied.retirement == ([], [], [])
    assert (
        models.open_model(spark, model_dir).version == 2
        and models.open_model(spark, model_dir, 3).hybrid().factors
    )
    decision = json.loads((tmp_path / "model" / "decisions" / "3.json").read_text())
    assert (decision["in_service"], decision["retrained"]) == (
        2,
        {"version": 3, **tied.retrained._asdict()},
    )


def test_empty_holdout_keeps_deployed_model(inputs):
    train_df, holdout_df, *rest = inputs
    assert promotion.retrain_and_promote(train_df, holdout_df.limit(0), *rest, CONFIG)[
        :3
    ] == ((0,) * 6, (0,) * 6, False)


def test_failed_run_keeps_deployed_model(spark, inputs, monkeypatch):
    def fail(*args):
        raise RuntimeError("stopped")

    monkeypatch.setattr(promotion, "measure_quality", fail)
    with pytest.raises(RuntimeError, match="stopped"):
        promotion.retrain_and_promote(*inputs, CONFIG, keep=1)
    assert models.retire_versions(spark, inputs[-1], keep=1) == ([], [], [])
    assert models.open_model(spark, inputs[-1]).hybrid().factors is None


def test_cli_retrains_and_retires_models(inputs, tmp_path, capsys):
    train_df, holdout_df, movies_df, _, model_dir = inputs
    feed_df = holdout_df.selectExpr(
        "user_id AS event_id", "*", "localtimestamp() AS arrived_at"
    )
    for name, df in {
        "ratings": train_df,
        "rating_feed": feed_df,
        "movies": movies_df,
    }.items():
        df.write.parquet(table_path(str(tmp_path), name))
    cli.main(
        [
            "retrain",
            "--data",
            str(tmp_path),
            "--model",
            model_dir,
            "--n-components",
            "1",
            "--k",
            "1",
        ]
    )
    assert json.loads(capsys.readouterr().out)["promoted"]
    cli.main(["retire", "--model", model_dir, "--keep", "1"])
    assert json.loads(capsys.readouterr().out)["removed"] == [f"{model_dir}/v000001"]


def test_promotion_query_matches_exact_svd(spark, table, tiny_tables):
    conn, (old, new) = connect(tiny_tables), rows(
        recommendations.retrain_and_promote(spark, tiny_tables)
    )
    [expected] = conn.sql(
        f"FROM ({evaluation_sql.COMPARE_RECOMMENDERS}) WHERE model = 'hybrid'"
    ).fetchall()
    assert (old[1], *old[3:7]) == pytest.approx(expected[1:]) and old[7] != new[7] == (
        new[5] > old[5]
    )

    users, items, matrix, mean = brute_force.rating_matrix(
        conn.sql("FROM ratings").fetchall()
    )
    components = np.linalg.svd(matrix, full_matrices=False)[2][:50].T
    user_factors_df = table(
        list(zip(users, (matrix @ components).tolist())),
        "user_id bigint, factors array<double>",
    )
    item_factors_df = table(
        list(zip(items, components.tolist())), "item_id bigint, factors array<double>"
    )
    train_df, feed_df, movies_df = (
        read_table(spark, tiny_tables, name)
        for name in ("ratings", "rating_feed", "movies")
    )
    factors = FactorModel(user_factors_df, item_factors_df, mean, 50)
    model = fit_hybrid_from_factors(
        factors, train_df, movies_df, deployed.stop_words(spark, tiny_tables)
    )
    quality = promotion.measure_quality(
        model.scorer(),
        model.blend,
        Users.among(filter_valid_interactions(feed_df), train_df),
        feed_df,
    )
    assert new[1:3] == quality[:2] and new[3:7] == pytest.approx(quality[2:], rel=0.05)
