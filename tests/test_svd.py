"""Tests for the distributed SVD, using NumPy as the reference."""

import numpy as np
import pytest

from matinee.jobs.training import fold_in_new_users
from matinee.operators import rating_grid, svd
from matinee.operators.audience import Users
from matinee.operators.factors import FactorModel
from matinee.operators.popularity import item_stats
from matinee.operators.recommend import recommend_factors
from matinee.operators.svd import WarmStart, fit_svd
from matinee.plans import recommendations
from matinee.sources.models import open_model
from matinee.sources.tables import read_table
from tests import brute_force, samples
from tests.compare import connect, rows
from tests.samples import RATINGS


def factor_matrix(df) -> np.ndarray:
    return np.array([factors for _, factors in rows(df)])


def test_factors_reconstruct_best_low_rank_approximation(table, either_plan):
    ratings = samples.generate_ratings()
    users, items, matrix, mean = brute_force.rating_matrix(ratings)
    u, sigma, vt = np.linalg.svd(matrix)
    fitted = fit_svd(table(ratings, RATINGS), n_components=4, tolerance=1e-6)
    user_factors = factor_matrix(fitted.model.users)
    item_factors = factor_matrix(fitted.model.items)

    assert (fitted.n_users, fitted.n_items, fitted.model.mean) == (
        len(users),
        len(items),
        pytest.approx(mean),
    )
    np.testing.assert_allclose(fitted.singular_values, sigma[:4], rtol=1e-8)
    np.testing.assert_allclose(item_factors.T @ item_factors, np.eye(4), atol=1e-8)
    np.testing.assert_allclose(user_factors, matrix @ item_factors, atol=1e-9)
    np.testing.assert_allclose(
        user_factors @ item_factors.T, u[:, :4] * sigma[:4] @ vt[:4], atol=1e-5
    )


def test_outlier_ratings_do_not_degrade_smaller_components(table, either_plan):
    ratings = samples.generate_ratings() + [(2, 3, 1e6, 99), (3, 4, -1e6, 99)]
    fitted = fit_svd(table(ratings, RATINGS), n_components=5)
    exact = np.linalg.svd(brute_force.rating_matrix(ratings)[2], compute_uv=False)
    np.testing.assert_allclose(fitted.singular_values, exact[:5], rtol=0.002)


def test_both_plans_give_same_recommendations_at_default_tolerance(
    spark, small_tables, set_limits
):
    ratings = read_table(spark, small_tables, "ratings")
    baseline = fit_svd(ratings).model
    set_limits(group_rows=1000, broadcast_bytes=2**26, local_bytes=2**24)
    recs = [
        rows(recommend_factors(model, Users(ratings)).drop("score"))
        for model in (baseline, fit_svd(ratings).model)
    ]
    assert len(recs[0]) > 10_000 and recs[0] == recs[1]


def test_array_sizes_stay_bounded_for_hot_items_and_users(
    table, set_limits, monkeypatch
):
    ratings = samples.generate_ratings(n_rows=900, n_users=150, n_items=200)
    ratings += [(2**40 + user, 777, 1.0 + user % 5, 0) for user in range(150)] + [
        (1, item, 5.0, 99) for item in range(200)
    ]
    expected = fit_svd(table(ratings, RATINGS), 2, tolerance=0.5)
    max_sizes = {}

    class RatingGridSpy(rating_grid.RatingGrid):
        def __init__(self, *args):
            super().__init__(*args)
            max_sizes["targets"] = [
                df.selectExpr("max(size(targets))").first()[0]
                for df in (self.routes, *self.relays)
            ]
            max_sizes["cells"] = self.rows.selectExpr("max(size(cells))").first()[0]

    monkeypatch.setattr(svd, "RatingGrid", RatingGridSpy)
    monkeypatch.setattr(svd, "MAX_CELLS_PER_TASK", 100)
    monkeypatch.setattr(rating_grid, "FAN", 3)
    set_limits(group_rows=100, broadcast_bytes=10_000)
    fitted = fit_svd(table(ratings, RATINGS), 2, tolerance=0.5)
    assert max_sizes["targets"] == [3, 3, 3] and max_sizes["cells"] < 20
    assert (fitted.n_users, fitted.n_passes) == (expected.n_users, expected.n_passes)
    scores = (
        factor_matrix(fit.model.users) @ factor_matrix(fit.model.items).T
        for fit in (fitted, expected)
    )
    np.testing.assert_allclose(*scores, atol=1e-9)


@pytest.fixture(scope="module")
def earlier_fit(spark, small_tables):
    ratings = read_table(spark, small_tables, "ratings")
    return ratings, fit_svd(ratings)


@pytest.mark.parametrize("change", ["a day of ratings", "a separate community"])
def test_warm_start_converges_in_fewer_passes(table, small_tables, earlier_fit, change):
    (ratings, previous_fit), conn = earlier_fit, connect(small_tables)
    feed = conn.sql(
        "SELECT user_id, item_id, rating, ts FROM rating_feed ORDER BY arrived_at, event_id"
    )
    batch = feed.limit(100).fetchall()
    if change == "a separate community":
        batch = [
            (-user, -item, 1.0 + 4 * (item % 2), 0)
            for user in range(1, 12)
            for item in range(1, 12)
        ]
    refit = fit_svd(
        ratings.union(table(batch, RATINGS)),
        warm=WarmStart(previous_fit.model, item_stats(ratings)),
    )
    matrix = brute_force.rating_matrix(conn.sql("FROM ratings").fetchall() + batch)[2]
    np.testing.assert_allclose(
        refit.singular_values,
        np.linalg.eigvalsh(matrix @ matrix.T)[:-51:-1] ** 0.5,
        rtol=0.002,
    )
    assert refit.n_passes < previous_fit.n_passes


@pytest.mark.parametrize(
    "item_id, rank", [("id", 2), ("id + 1000", 9)], ids=["wrong factors", "other items"]
)
def test_converges_from_uninformative_warm_start(spark, table, item_id, rank):
    items = spark.range(30).selectExpr(
        f"{item_id} AS item_id", f"array_repeat(float(1), {rank}) AS factors"
    )
    fitted = fit_svd(
        table(samples.generate_ratings(), RATINGS),
        4,
        warm=WarmStart(FactorModel(None, items, 3.0, rank)),
    )
    exact = np.linalg.svd(
        brute_force.rating_matrix(samples.generate_ratings())[2], compute_uv=False
    )
    np.testing.assert_allclose(fitted.singular_values, exact[:4], rtol=0.002)


def test_converges_when_basis_is_truncated_at_size_limit(
    table, either_plan, monkeypatch
):
    monkeypatch.setattr(svd, "MAX_BLOCKS", 2)
    ratings = samples.generate_ratings(n_rows=2000, n_users=80, n_items=120)
    exact = np.linalg.svd(brute_force.rating_matrix(ratings)[2], compute_uv=False)
    np.testing.assert_allclose(
        fit_svd(table(ratings, RATINGS), n_components=2).singular_values,
        exact[:2],
        rtol=0.002,
    )


def test_raises_when_not_converged(table):
    with pytest.raises(RuntimeError, match="did not converge in 2 passes"):
        fit_svd(
            table(
                samples.generate_ratings(n_rows=2000, n_users=80, n_items=120), RATINGS
            ),
            4,
            max_passes=2,
        )


def test_top_50_singular_values_match_numpy(spark, small_tables):
    users, items, matrix, _ = brute_force.rating_matrix(
        connect(small_tables).sql("FROM ratings").fetchall()
    )
    components, values, n_users, n_items = zip(
        *rows(recommendations.fit_svd(spark, small_tables))
    )
    assert (components, set(n_users), set(n_items)) == (
        tuple(range(1, 51)),
        {len(users)},
        {len(items)},
    )
    np.testing.assert_allclose(
        values, np.sqrt(np.linalg.eigvalsh(matrix @ matrix.T)[:-51:-1]), rtol=0.002
    )


@pytest.mark.parametrize(
    "rating_of",
    [lambda item: 3.0, lambda item: float(item % 5)],
    ids=["zero", "rank one"],
)
def test_handles_rank_deficient_matrix(table, rating_of):
    ratings = [
        (user, item, rating_of(item), 0) for user in range(6) for item in range(30)
    ]
    fitted = fit_svd(table(ratings, RATINGS), n_components=3)
    item_factors = factor_matrix(fitted.model.items)
    exact = np.linalg.svd(brute_force.rating_matrix(ratings)[2], compute_uv=False)
    np.testing.assert_allclose(fitted.singular_values, exact[:3], atol=1e-5)
    np.testing.assert_allclose(item_factors.T @ item_factors, np.eye(3), atol=1e-8)


@pytest.mark.parametrize(
    "log",
    [[], [(1, 1, 3.0, 0), (1, 2, 4.0, 0), (2, 2, None, 0)]],
    ids=["empty", "one user"],
)
def test_raises_on_insufficient_data(table, log):
    with pytest.raises(ValueError, match="two users and two rated items"):
        fit_svd(table(log, RATINGS))


def test_fold_in_adds_each_new_user_once(spark, table, tmp_path):
    users = table([(1, [9.0, 9.0])], "user_id bigint, factors array<float>")
    items = table(
        [(1, [1.0, 0.0]), (2, [0.5, 2.0])], "item_id bigint, factors array<float>"
    )
    feed = table(
        [
            (1, 1, 5.0, 1),
            (2, 1, 1.0, 1),
            (2, 1, 5.0, 2),
            (2, 2, 4.0, None),
            (3, 7, 5.0, 1),
        ],
        RATINGS,
    )
    assert rows(
        fold_in_new_users(FactorModel(users, items, 3.0, 2), feed, str(tmp_path))
    ) == [(2, [2.5, 2.0], 2)]
    assert (
        rows(
            fold_in_new_users(
                open_model(spark, str(tmp_path)).factors(), feed, str(tmp_path)
            )
        )
        == []
    )
    assert rows(open_model(spark, str(tmp_path)).factors().users) == [
        (1, [9.0, 9.0]),
        (2, [2.5, 2.0]),
    ]


def test_low_memory_limit_slices_vectors_instead_of_replicating_them(
    table, set_limits, monkeypatch
):
    ratings = table(
        samples.generate_ratings(n_rows=900, n_users=150, n_items=200), RATINGS
    )
    expected = fit_svd(ratings, 2, tolerance=0.5)
    replica_counts = []

    class RatingGridSpy(rating_grid.RatingGrid):
        def __init__(self, *args):
            super().__init__(*args)
            replica_counts.append(self.n_deliveries)

    monkeypatch.setattr(svd, "RatingGrid", RatingGridSpy)
    set_limits(group_rows=100, local_bytes=30_000)
    fitted = fit_svd(ratings, 2, tolerance=0.5)
    set_limits(group_rows=1000, local_bytes=15_000)
    for actual in (fitted, fit_svd(ratings, 2, tolerance=0.5)):
        scores = (
            factor_matrix(fit.model.users) @ factor_matrix(fit.model.items).T
            for fit in (actual, expected)
        )
        np.testing.assert_allclose(*scores, atol=1e-9)
    assert (
        replica_counts[0] <= expected.n_items
        and replica_counts[1] <= 2 * expected.n_items
    )
