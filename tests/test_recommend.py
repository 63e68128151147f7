"""Test the recommenders against manually verified values, and the hybrid against a brute-force implementation."""

from collections import defaultdict

import numpy as np
import pytest

from matinee import limits
from matinee.config import RecommenderConfig
from matinee.functions.scores import dot
from matinee.kernels.rules import BlendRule, FactorRule, TextRule
from matinee.operators import candidates, content, explain, neighbors, recommend
from matinee.operators.audience import RequestAudience, Users
from matinee.operators.popularity import recommend_popular
from matinee.sources import models
from tests import brute_force, samples
from tests.compare import rows, shuffled_columns
from tests.samples import MOVIES, RATINGS, REQUEST_SCHEMA


def collect_ranked_lists(df, key_col="user_id") -> dict:
    lists = defaultdict(list)
    for key, rank, item, score in rows(df, key_col, "rank", "item_id", "score"):
        lists[key].append((item, score))
        assert rank == len(lists[key])
    return lists


def approx_entries(entries, tolerance=1e-6) -> list:
    return [pytest.approx(entry, abs=tolerance) for entry in entries]


@pytest.fixture(scope="module")
def ten_ratings(table):
    return table(samples.SAMPLE_RATINGS, RATINGS)


@pytest.fixture(scope="module")
def five_film_model(table, ten_ratings):
    config = RecommenderConfig(n_components=2)
    return recommend.fit_hybrid(
        ten_ratings, table(samples.SAMPLE_MOVIES, MOVIES), ["the"], config
    )


def test_popularity_ranking_and_recommendations(five_film_model, ten_ratings):
    assert rows(five_film_model.popularity, "pop_rank", "item_id") == [
        (1, 1),
        (2, 3),
        (3, 2),
        (4, 4),
        (5, 9),
    ]
    recommendations_df = recommend_popular(five_film_model.popularity, ten_ratings, k=3)
    assert rows(recommendations_df.filter("user_id = 1"), "rank", "item_id") == [
        (1, 3),
        (2, 4),
        (3, 9),
    ]


def test_content_recommendations(five_film_model, ten_ratings):
    lists = collect_ranked_lists(
        recommend.recommend_content(five_film_model.content, Users(ten_ratings, 3))
    )
    assert lists[1] == approx_entries([(5, 0.064315), (3, 0.042283), (4, 0.0)])


def test_factor_recommendations(five_film_model, ten_ratings):
    lists = collect_ranked_lists(
        recommend.recommend_factors(five_film_model.factors, Users(ten_ratings, 3))
    )
    assert lists[1] == approx_entries([(9, 3.316696), (4, 3.150478), (3, 3.132819)])


def test_hybrid_recommendations_for_known_and_cold_start_users(five_film_model, table):
    requests_df = table(
        [(1, 1, 3, [1, 2], [1, 2]), (2, 50, 3, [1, 2], [1, 2]), (3, 50, 7, [], [])],
        REQUEST_SCHEMA,
    )
    lists = collect_ranked_lists(
        recommend.recommend_hybrid(five_film_model, RequestAudience(requests_df)),
        "request_id",
    )
    assert lists[1] == approx_entries([(9, 0.064598), (5, 0.038507), (3, 0.025316)])
    assert [item for item, _ in lists[2]] == [3, 5, 4]
    assert lists[3] == approx_entries(
        [(1, 0.1), (3, 0.05), (2, 0.1 / 3), (4, 0.025), (5, 0.0), (9, None)]
    )


def test_supports_32_bit_ids(table, set_limits):
    ratings_df = table(
        samples.SAMPLE_RATINGS, "user_id int, item_id int, rating float, ts int"
    )
    movies_df = table(samples.SAMPLE_MOVIES, "item_id int, title string, genres string")
    model = recommend.fit_hybrid(
        ratings_df, movies_df, ["the"], RecommenderConfig(n_components=2)
    )
    for broadcast_bytes in (10**6, 1500):
        set_limits(group_rows=2, broadcast_bytes=broadcast_bytes)
        lists = collect_ranked_lists(
            recommend.recommend_hybrid(model, Users(ratings_df, 3))
        )
        assert lists[1] == approx_entries([(9, 0.064598), (5, 0.038507), (3, 0.025316)])


def test_rejects_k_below_one(ten_ratings):
    with pytest.raises(ValueError, match="at least 1"):
        Users(ten_ratings, k=0)


def test_reloaded_model_returns_same_recommendations(
    spark, five_film_model, ten_ratings, tmp_path
):
    models.save_hybrid(five_film_model, str(tmp_path))
    loaded = models.open_model(spark, str(tmp_path)).hybrid()
    before, after = (
        rows(recommend.recommend_hybrid(model, Users(ten_ratings)))
        for model in (five_film_model, loaded)
    )
    assert before == after


def test_excludes_seen_items_even_when_they_fill_most_slots(
    ten_ratings, table, either_plan
):
    entries = (
        [(1, 1, slot) for slot in range(9)]
        + [(1, 5, slot) for slot in range(9, 15)]
        + [(2, 1, 1), (7, 1, 1)]
    )
    unseen_df = candidates.exclude_seen(
        table(entries, "user_id bigint, item_id bigint, slot int"), ten_ratings
    )
    assert rows(unseen_df) == entries[9:15] + [(7, 1, 1)]


def test_reranking_blends_filters_and_pads(
    five_film_model, ten_ratings, table, either_plan
):
    candidates_df = table(
        [
            (1, "collab", 1, 1, 9.0),
            (1, "collab", 2, 4, 5.0),
            (1, "collab", 2, 4, 5.0),
            (1, "collab", 3, 5, 1.0),
            (1, "content", 1, 5, 0.2),
            (1, "content", 4, 3, None),
            (7, "content", 1, 3, 0.5),
            (7, "content", 2, 1, 0.5),
            (8, "editorial", 1, 5, 1.0),
        ],
        "user_id bigint, ranker string, slot int, item_id bigint, score double",
    )
    user_factors_df = five_film_model.factors.users
    popularity_df = five_film_model.popularity
    lists = collect_ranked_lists(
        candidates.rerank(
            candidates_df, ten_ratings, user_factors_df, popularity_df, k=4
        )
    )
    assert lists[1] == approx_entries([(4, 0.325), (5, 0.0), (3, None), (9, None)])
    assert lists[7] == approx_entries([(1, 0.1), (3, 0.05), (2, None), (4, None)])
    assert lists[8] == [(1, None), (3, None), (2, None), (4, None)]


@pytest.fixture(scope="module")
def odd_model(table, tmp_path_factory):
    config = RecommenderConfig(n_components=5, max_terms=40)
    ratings_df = table(samples.generate_ratings(), RATINGS)
    movies_df = table(samples.generate_catalogue(), MOVIES)
    model = recommend.fit_hybrid(ratings_df, movies_df, ["the"], config)
    return models.save_hybrid(
        model, str(tmp_path_factory.mktemp("model")), config
    ).hybrid()


@pytest.fixture(scope="module")
def expected_list(odd_model):
    vectors = {
        item: dict(vector) for item, vector in odd_model.content.vectors.collect()
    }
    user_factors = dict(odd_model.factors.users.collect())
    item_factors = dict(odd_model.factors.items.collect())
    popular_ids = [
        item for _, item in rows(odd_model.popularity, "pop_rank", "item_id")
    ]

    def compute_expected(user, k, history, seen):
        watched = [item for item in history or [] if item is not None]
        entries = brute_force.hybrid_list(
            vectors,
            item_factors,
            popular_ids,
            user_factors.get(user),
            watched,
            seen or [],
            k,
        )
        return approx_entries(entries, 1e-12)

    return compute_expected


@pytest.fixture(params=["one block", "many blocks"])
def any_blocks(request, set_limits):
    if request.param == "many blocks":
        set_limits(group_rows=100, broadcast_bytes=6000)


def test_hybrid_handles_edge_case_requests(odd_model, expected_list, table, any_blocks):
    requests = [
        (1, 1, None, [3, 3, None, 999], None),
        (2, None, 5, [4, 100], [4, 4, None]),
        (3, 2**40, 5, None, [0]),
        (4, 2**40, 5, [None], []),
        (5, 2**40, 5, [999], []),
        (6, 1, 0, [3], []),
        (7, 1, -4, [3], []),
        (8, 1, 1000, [101], []),
        (9, 77, 10, [5], list(range(3, 38))),
        (10, 1, 10, [5], list(range(200))),
    ]
    lists = collect_ranked_lists(
        recommend.recommend_hybrid(
            odd_model, RequestAudience(table(requests, REQUEST_SCHEMA))
        ),
        "request_id",
    )
    for request_id, user, k, history, seen in requests:
        assert lists[request_id] == expected_list(
            user, 10 if k is None else k, history, seen
        ), request_id


def test_neighbors_for_catalogue_and_external_items(odd_model, table, any_blocks):
    vectors = {
        item: dict(vector) for item, vector in odd_model.content.vectors.collect()
    }
    similar_df = neighbors.similar_items(odd_model.content, k=4).toDF(
        "user_id", "rank", "item_id", "score"
    )
    assert collect_ranked_lists(similar_df) == {
        item: approx_entries(
            brute_force.top(brute_force.text_scores(vectors, [item]), [item], 4)
        )
        for item in vectors
    }

    movies_df = table(
        [(2, "Red Night", "Drama"), (3, "Unheard Of", None), (4, None, "Comedy")],
        MOVIES,
    )
    external_df = content.vectorize(movies_df, ["the"], odd_model.content.vocabulary)
    matches = collect_ranked_lists(
        neighbors.match_items(external_df, odd_model.content, k=30).toDF(
            *similar_df.columns
        )
    )
    for item, vector in external_df.collect():
        cosines = {
            movie: brute_force.cosine(dict(vector), movie_vector)
            for movie, movie_vector in vectors.items()
        }
        assert matches[item] == approx_entries(
            entry for entry in brute_force.top(cosines, [], 30) if entry[1] > 0
        )


def test_factor_recommendations_for_requests(odd_model, table, any_blocks):
    user_factors = dict(odd_model.factors.users.collect())
    item_factors = dict(odd_model.factors.items.collect())
    requests = [
        (1, 1, 6, None, [0, 1, None]),
        (2, 77, 3, [4], [1]),
        (3, None, 2, [], None),
    ]
    scorer = odd_model.scorer()
    rule = FactorRule(odd_model.factors.mean)
    lists = collect_ranked_lists(
        scorer.entries(RequestAudience(table(requests, REQUEST_SCHEMA)), [rule]),
        "request_id",
    )
    for request_id, user, k, _, seen in requests:
        is_known = user in user_factors
        ratings = {
            item: np.dot(user_factors[user], f) + rule.mean if is_known else 0
            for item, f in item_factors.items()
        }
        assert lists[request_id] == approx_entries(
            brute_force.top(ratings, seen or [], k)
        )


def test_hybrid_matches_brute_force_for_all_users_with_edge_case_ratings(
    odd_model, expected_list, table, any_blocks
):
    rating_rows = samples.generate_ratings(seed=3) + [
        (5, None, 1.0, 1),
        (6, 999, None, None),
    ]
    lists = collect_ranked_lists(
        recommend.recommend_hybrid(odd_model, Users(table(rating_rows, RATINGS)))
    )
    for user in {row[0] for row in rating_rows} - {None}:
        history = [row[1] for row in rating_rows if row[0] == user]
        assert lists[user] == expected_list(user, 10, history, history), user


def test_multi_rule_index_scoring_matches_single_block_scoring(
    odd_model, table, set_limits
):
    users = Users(
        table(samples.generate_ratings(n_rows=200, n_users=40, seed=4), RATINGS), k=2
    )
    rules = [
        BlendRule(),
        BlendRule(1.0, 0.0),
        BlendRule(0.1, 0.9, 0.5),
        BlendRule(-0.2, 1.0, -0.1),
        TextRule(),
    ]
    expected = rows(odd_model.scorer().entries(users, rules))
    set_limits(group_rows=100, broadcast_bytes=6000)
    assert rows(odd_model.scorer().entries(users, rules)) == approx_entries(
        expected, 1e-12
    )


def test_explanations_decompose_scores_and_report_most_similar_watched(
    odd_model, table, any_blocks
):
    rating_rows = samples.generate_ratings(n_rows=150, n_users=30, seed=5) + [
        (5, 101, 1.0, 1)
    ]
    users = Users(table(rating_rows, RATINGS), k=60)
    vectors = {
        item: dict(vector) for item, vector in odd_model.content.vectors.collect()
    }
    recommendations = rows(
        recommend.recommend_hybrid(odd_model, users),
        "user_id",
        "rank",
        "item_id",
        "score",
    )
    for (*entry, score), actual in zip(
        recommendations, rows(explain.explain_lists(odd_model, users)), strict=True
    ):
        watched = {
            item
            for user, item, *_ in rating_rows
            if user == entry[0] and item in vectors
        }
        cosines = {
            item: brute_force.cosine(vectors[item], vectors.get(entry[2], {}))
            for item in watched
        }
        most_similar = brute_force.top(
            {item: cosine for item, cosine in cosines.items() if cosine > 0}, [], 1
        )
        assert list(actual[:3]) == entry and [actual[6:]] == (
            approx_entries(most_similar) or [(None, None)]
        )
        assert (
            actual[3:6] == (None,) * 3
            if score is None
            else sum(actual[3:6]) == pytest.approx(score, abs=1e-12)
        )


def test_most_similar_watched_does_not_shuffle_terms_or_vectors(spark):
    """Movies with equal IDs modulo 7 have the same text vector, and the history spans several chunks."""
    vector_sql = "array(struct(string(id % 7) AS term, 0.8D AS weight), struct('drama' AS term, 0.6D AS weight))"
    vectors_df = spark.range(5000).selectExpr(
        "id AS item_id", f"{vector_sql} AS vector"
    )
    pairs_df = spark.range(70).selectExpr("1L AS user_id", "id AS item_id")
    history_df = (
        spark.range(4999, 699, -1)
        .filter("id % 7 < 6")
        .selectExpr("1L AS user_id", "id AS item_id")
    )
    most_similar_df = explain.find_most_similar_watched(
        pairs_df, history_df, vectors_df
    )
    assert not {"term", "vector", "weight"} & set().union(
        *shuffled_columns(most_similar_df)
    )
    expected = [
        (1, item, 700 + item % 7, 1.0) if item % 7 < 6 else (1, item, 700, 0.36)
        for item in range(70)
    ]
    assert rows(most_similar_df) == approx_entries(expected)


def test_most_similar_watched_is_empty_without_shared_terms(table, either_plan):
    vector_rows = [
        (1, [{"term": "red", "weight": 1.0}]),
        (2, [{"term": "blue", "weight": 1.0}]),
        (3, []),
    ]
    vectors_df = table(
        vector_rows,
        "item_id bigint, vector array<struct<term: string, weight: double>>",
    )
    pairs_df, history_df = (
        table([(1, item, 3.0, 0) for item in items], RATINGS)
        for items in ([1, 3, 9], [2, 2, 3, 8])
    )
    assert (
        rows(explain.find_most_similar_watched(pairs_df, history_df, vectors_df)) == []
    )
    assert (
        rows(
            explain.find_most_similar_watched(pairs_df, history_df, vectors_df.limit(0))
        )
        == []
    )


def test_long_dot_product_is_excluded_from_whole_stage_codegen(spark, capsys):
    vectors_df = (
        spark.range(3).selectExpr("array_repeat(double(id), 50) AS v").repartition(2)
    )
    products_df = vectors_df.select(dot("v", "v", 50).alias("product"))
    assert rows(products_df) == [(0.0,), (50.0,), (200.0,)]
    products_df.explain()
    plan = capsys.readouterr().out
    assert "*(" in plan and not any(
        "*(" in line for line in plan.splitlines() if "AS product" in line
    )


def test_history_packing_bounds_partition_size(spark, monkeypatch):
    monkeypatch.setattr(limits, "ROWS_PER_TASK", 200)
    ratings_df = spark.range(2400).selectExpr(
        "id div 4 AS user_id", "element_at(array(1L, 1L, 7L, NULL), int(id % 4 + 1))"
    )
    packed_df = Users(ratings_df.toDF("user_id", "item_id")).packed(
        None, spark.range(3).toDF("item_id"), n_tasks=1
    )
    assert len(shuffled_columns(packed_df)) == 1
    actual = rows(
        packed_df.selectExpr(
            "user_id", "has_history", "history", "spark_partition_id()"
        )
    )
    assert [row[:3] for row in actual] == [
        (user, True, [(1, 2)]) for user in range(600)
    ]
    assert np.bincount([row[3] for row in actual]).max() < 100
