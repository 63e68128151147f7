"""Tests for the training and serving jobs, using an exact SVD as the reference."""

import json
from collections import defaultdict

import numpy as np
import pytest

from matinee.cli import main
from matinee.config import RecommenderConfig
from matinee.jobs import training, tuning
from matinee.plans import (
    datasets_sql,
    evaluation,
    ratings_sql,
    recommendations,
    text_sql,
)
from matinee.sources.models import latest_version, open_model
from tests import brute_force, samples
from tests.compare import connect, rows
from tests.samples import MOVIES, RATINGS


class ReferenceRecommender:
    """Dense reference models built from the ``ratings`` and ``movies`` views.

    Fits on the training split, or on all ratings when ``split`` is False.
    """

    def __init__(self, database, split: bool = True):
        split_sql = (
            ratings_sql.HOLDOUT_SPLIT
            if split
            else "SELECT *, 'train' AS split_name FROM ratings"
        )
        train_sql = f"(SELECT user_id, item_id, rating, ts FROM ({split_sql}) WHERE split_name = 'train')"
        self.train = database.sql(f"FROM {train_sql}").fetchall()
        self.test = database.sql(
            f"SELECT user_id, item_id FROM ({split_sql}) WHERE split_name = 'test'"
        ).fetchall()
        self.history = defaultdict(list)
        self.relevant = defaultdict(set)
        for user, item, *_ in self.train:
            self.history[user] += [] if item is None else [item]
        for user, item in self.test:
            self.relevant[user].add(item)
        self.popular = [
            row[0]
            for row in database.sql(
                ratings_sql.popularity_sql(train_sql) + "ORDER BY pop_rank"
            ).fetchall()
        ]

        self.films = [
            item
            for (item,) in database.sql(
                "SELECT item_id FROM movies ORDER BY 1"
            ).fetchall()
        ]
        tfidf = database.sql(text_sql.TFIDF_VECTORS).fetchnumpy()
        self.film_of = np.searchsorted(self.films, tfidf["item_id"])
        self.weights = tfidf["weight"]
        self.term_of = np.unique(tfidf["term"], return_inverse=True)[1]
        self.users, self.items, self.matrix, _ = brute_force.rating_matrix(self.train)
        self.right = np.linalg.svd(self.matrix, full_matrices=False)[2][:-1]

    def predictions(self, user, rank: int = 50) -> dict:
        if user not in self.users:
            return dict.fromkeys(self.items, 0.0)
        user_factors = self.matrix[self.users.index(user)] @ self.right[:rank].T
        return dict(zip(self.items, (user_factors @ self.right[:rank]).tolist()))

    def blended(self, user) -> dict:
        item_counts = np.equal.outer(self.films, self.history[user]).sum(1)
        profile = np.bincount(
            self.term_of, self.weights * item_counts[self.film_of]
        ) / max(1, item_counts.sum())
        similarity = np.bincount(
            self.film_of, self.weights * profile[self.term_of], len(self.films)
        )
        content_scores = brute_force.scaled(dict(zip(self.films, similarity.tolist())))
        if user in self.users:
            boosts = {
                item: 0.65 * score
                for item, score in brute_force.scaled(self.predictions(user)).items()
            }
        else:
            boosts = {
                item: 0.1 / rank
                for rank, item in enumerate(self.popular[:5000], 1)
                if item in content_scores
            }
        return {
            item: 0.35 * content_scores.get(item, 0) + boosts.get(item, 0)
            for item in content_scores | boosts
        }

    def list_for(self, user, scores: dict) -> list[tuple]:
        return brute_force.top(scores, set(self.history[user]), 10)

    def hybrid_list(self, user) -> list[tuple]:
        scores = self.blended(user)
        fallback = [
            (item, None)
            for item in self.popular
            if item not in scores and item not in self.history[user]
        ]
        return (self.list_for(user, scores) + fallback)[:10]

    def quality(self, recommend_fn) -> list[float]:
        recs_by_user = {
            user: [item for item, _ in recommend_fn(user)] for user in self.relevant
        }
        return brute_force.mean_ranking_metrics(recs_by_user, self.relevant)


@pytest.fixture(scope="module")
def exact(data_dir):
    return ReferenceRecommender(connect(data_dir))


def test_training_on_ratings_table_matches_reference(spark, data_dir, exact):
    (report,) = rows(recommendations.train_evaluate_hybrid(spark, data_dir))
    assert report[:4] == (10, len(exact.train), len(exact.test), len(exact.relevant))
    assert report[4:] == pytest.approx(exact.quality(exact.hybrid_list), rel=0.01)


def test_training_on_raw_files_matches_reference(spark, data_dir):
    database = connect(data_dir)
    ratings_query, items_query = (
        f"SELECT * EXCLUDE folder FROM ({query}) WHERE folder = 'main'"
        for query in (datasets_sql.READ_RATINGS_COLON, datasets_sql.READ_ITEMS_COLON)
    )
    row_number_expr = "row_number() OVER (PARTITION BY item_id ORDER BY title NULLS FIRST, genres NULLS FIRST)"
    database.execute(f"CREATE OR REPLACE VIEW ratings AS {ratings_query}")
    database.execute(
        f"CREATE OR REPLACE VIEW movies AS {items_query} QUALIFY {row_number_expr} = 1"
    )
    exact = ReferenceRecommender(database)
    n_ratings = len(database.sql("FROM ratings"))
    (report,) = rows(recommendations.train_evaluate_from_files(spark, data_dir))
    assert report[:6] == (
        10,
        n_ratings,
        len(exact.films),
        len(exact.train),
        len(exact.test),
        len(exact.relevant),
    )
    assert report[6:] == pytest.approx(exact.quality(exact.hybrid_list), rel=0.01)


def test_svd_rank_sweep_matches_reference_at_each_rank(spark, data_dir, exact):
    results = rows(evaluation.svd_rank_sweep(spark, data_dir))
    assert [row[:2] for row in results] == [
        (rank, len(exact.relevant)) for rank in (10, 25, 50)
    ]
    for rank, _, *metrics in results:
        expected = exact.quality(
            lambda user: exact.list_for(user, exact.predictions(user, rank))
        )
        assert metrics == pytest.approx(expected, rel=0.01)


def test_reloaded_model_recommendations_match_reference(spark, data_dir):
    exact = ReferenceRecommender(connect(data_dir), split=False)
    expected = [
        (user, rank, item, pytest.approx(score, abs=1e-6))
        for user in sorted(exact.history.keys() - {None})
        for rank, (item, score) in enumerate(exact.hybrid_list(user), 1)
    ]
    assert rows(recommendations.save_load_model(spark, data_dir)) == expected


def test_approximate_svd_recommendations_have_high_recall(spark, data_dir):
    database = connect(data_dir)
    items, item_factors = map(
        np.array, zip(*database.sql("FROM item_factors").fetchall())
    )
    seen = dict(
        database.sql(
            "SELECT user_id, list(item_id) FROM ratings WHERE item_id NOT NULL GROUP BY 1"
        ).fetchall()
    )
    recs_by_user, hits = defaultdict(dict), []
    for user, _, item, score in rows(
        recommendations.recommend_svd_approx(spark, data_dir)
    ):
        recs_by_user[user][item] = score
    for user, user_factors in database.sql("FROM user_factors").fetchall():
        unseen_mask = ~np.isin(items, seen.get(user, []))
        scores = dict(
            zip(
                items[unseen_mask].tolist(),
                item_factors[unseen_mask] @ user_factors + 3.4,
            )
        )
        assert recs_by_user[user] == pytest.approx(
            {item: scores[item] for item in recs_by_user[user]}, abs=1e-8
        )
        assert len(recs_by_user[user]) == min(10, len(scores))
        assert list(recs_by_user[user].values()) == sorted(
            recs_by_user[user].values(), reverse=True
        )
        top_k_threshold = min(sorted(scores.values())[-10:], default=0)
        hits += [
            score >= top_k_threshold - 1e-8 for score in recs_by_user[user].values()
        ]
    assert np.mean(hits) >= 0.93


def test_training_without_active_users_reports_zeros_and_publishes_no_model(
    spark, table, tmp_path
):
    ratings_df = table(samples.SAMPLE_RATINGS, RATINGS)
    movies_df = table(samples.SAMPLE_MOVIES, MOVIES)
    report = training.train_and_evaluate(
        ratings_df, movies_df, [], str(tmp_path / "model"), str(tmp_path)
    )
    assert report == (10, 0, 0, 0, 0.0, 0.0, 0.0, 0.0)
    assert latest_version(spark, str(tmp_path / "model")) is None
    assert rows(tuning.sweep_ranks(ratings_df, [2])) == [(2, 0, 0.0, 0.0, 0.0, 0.0)]


def test_retraining_publishes_new_model_version_and_overwrites_report(
    spark, table, tmp_path
):
    ratings_df = table(samples.generate_ratings(), RATINGS)
    movies_df = table(samples.generate_catalogue(), MOVIES)
    for size in (3, 2):
        config = RecommenderConfig(n_components=size, k=size)
        report = training.train_and_evaluate(
            ratings_df,
            movies_df,
            ["the"],
            str(tmp_path / "model"),
            str(tmp_path),
            config,
        )
    assert json.loads((tmp_path / "metrics.json").read_text()) == report.metrics()
    assert open_model(spark, str(tmp_path / "model")).hybrid().factors.rank == 2
    assert json.loads((tmp_path / "report.json").read_text())["model"]["version"] == 2

    training.train_and_evaluate(
        ratings_df.limit(0), movies_df, ["the"], str(tmp_path / "model"), str(tmp_path)
    )
    assert json.loads((tmp_path / "report.json").read_text())["model"] is None
    assert latest_version(spark, str(tmp_path / "model")) == 2


def test_serve_command_reproduces_train_command_metrics(spark, table, tmp_path):
    ratings = samples.generate_ratings()
    raw_dir = tmp_path / "raw"
    raw_dir.mkdir()
    movies = [
        (item, f"Café {item % 7}{item % 7} ({1990 + item % 5})", "Drama")
        for item in range(45)
    ]
    for filename, records in (
        ("ratings.dat", ratings),
        ("movies.dat", movies + movies[:2]),
    ):
        lines = (
            "::".join("" if value is None else str(value) for value in record)
            for record in records
        )
        (raw_dir / filename).write_text("\n".join([*lines, "not a record"]), "latin-1")
    common_args = ["--data", str(raw_dir), "--model", str(tmp_path / "model")]
    main(
        [
            "train",
            *common_args,
            "--report",
            str(tmp_path),
            "--k",
            "5",
            "--n-components",
            "4",
            "--seed",
            "7",
        ]
    )
    main(["serve", *common_args, "--output", str(tmp_path)])
    main(["serve", *common_args, "--output", str(tmp_path), "--user", "1", "-7", "1"])
    all_users_df, selected_users_df = (
        spark.read.parquet(str(tmp_path / name)) for name in ("lists", "chosen_lists")
    )
    assert rows(selected_users_df.filter("user_id != -7")) == rows(
        all_users_df.filter("user_id = 1")
    )
    assert rows(selected_users_df.filter("user_id = -7"), "section", "rank") == [
        ("recommended", rank) for rank in range(1, 6)
    ]

    ranked_items = defaultdict(dict)
    relevant = defaultdict(set)
    for user, section, rank, item, _ in rows(
        spark.read.parquet(str(tmp_path / "lists"))
    ):
        ranked_items[user, section][rank] = item
    train_df, test_df = training.split_ratings(
        table(ratings, RATINGS), RecommenderConfig(seed=7)
    )
    for user, item in rows(test_df, "user_id", "item_id"):
        relevant[user].add(item)
    assert not {
        (user, item)
        for user in relevant
        for item in ranked_items[user, "recommended"].values()
    } & set(rows(train_df, "user_id", "item_id"))
    report = json.loads((tmp_path / "metrics.json").read_text())
    assert list(report) == [
        "Precision@5",
        "Recall@5",
        "NDCG@5",
        "MAP@5",
        "UsersEvaluated",
    ]
    served_recs = {
        user: [ranked_items[user, "recommended"].get(rank) for rank in range(1, 6)]
        for user in relevant
    }
    served_metrics = brute_force.mean_ranking_metrics(served_recs, relevant, k=5)
    assert list(report.values()) == pytest.approx([*served_metrics, len(relevant)])
    assert spark.read.parquet(str(tmp_path / "rejected")).count() == 2
