"""Test tokenization, TF-IDF vectors, user profiles and nearest neighbours."""

from collections import defaultdict

import numpy as np
import pytest

from matinee.operators import content, neighbors
from matinee.plans import text, text_sql
from tests import brute_force, samples
from tests.compare import connect, rows, shuffled_columns
from tests.samples import MOVIES, RATINGS


def test_tokenizes_unicode_text(table):
    movies = [
        (1, "The Sci-Fi  of 2001: sci_fi, SCI!", "A|B"),
        (2, "Cafés ÉTÉ / Йихоулт カゼ 🎬", None),
        (3, None, None),
        (4, "word " * 5000, "end"),
    ]
    assert rows(
        content.tokenize_items(table(movies, MOVIES), ["the", "of"]),
        "item_id",
        "tokens",
    ) == [
        (1, ["sci", "fi", "2001", "sci_fi", "sci"]),
        (2, ["cafe", "été", "йихоулт", "カゼ"]),
        (3, []),
        (4, ["word"] * 5000 + ["end"]),
    ]


def test_tokens_are_independent_of_stop_word_list_size(spark, table, set_limits):
    set_limits(group_rows=5, broadcast_bytes=10**6)
    edge_cases = [
        (None, "The red Red the planet, the RED", "Drama"),
        (7, "filler5 night filler150000", None),
    ] * 7
    movies_df = table(samples.generate_catalogue() + edge_cases, MOVIES)
    short_stop_list = ["the", "ζήτα", "drama", "filler5"]
    stop_words_df = spark.range(150_000).selectExpr("concat('filler', id) AS word")
    stop_words_df = stop_words_df.union(
        table([*zip(short_stop_list * 2), (None,), ("it's",), ("Red",)], "word string")
    )
    expected = rows(content.tokenize_items(movies_df, short_stop_list))
    assert expected[0][2] == ["red", "red", "planet", "red"]
    for stop_words in (
        stop_words_df,
        [*short_stop_list, *(f"other{n}" for n in range(20_000))],
    ):
        assert rows(content.tokenize_items(movies_df, stop_words)) == expected
    catalogue_df = table(samples.generate_catalogue(), MOVIES)
    assert rows(content.fit_content(catalogue_df, stop_words_df).vocabulary) == rows(
        content.build_vocabulary(catalogue_df, short_stop_list)
    )


def test_bigrams_span_stop_words_and_title_genre_boundary(table):
    movies_df = table(
        [(1, "Red the Red", "Drama"), (2, "Solo", None), (3, "the", None)], MOVIES
    )
    assert rows(content.term_counts(movies_df, ["the"])) == [
        (1, "drama", 1),
        (1, "red", 2),
        (1, "red drama", 1),
        (1, "red red", 1),
        (2, "solo", 1),
    ]


def test_vocabulary_is_truncated_by_frequency_then_code_point(table):
    movies_df = table(
        [(1, "zz", "zz"), (2, "éa", None), (3, "yy", None), (4, None, None)], MOVIES
    )
    idf = pytest.approx(np.log(5 / 2) + 1)
    assert rows(content.build_vocabulary(movies_df, [], max_terms=2)) == [
        ("yy", 1, 1, idf),
        ("zz", 2, 1, idf),
    ]


def test_tfidf_weights_of_sample_movies(table):
    model = content.fit_content(table(samples.SAMPLE_MOVIES, MOVIES), ["the"])
    weights = dict(
        rows(
            content.explode_term_weights(model.vectors).filter("item_id = 1"),
            "term",
            "weight",
        )
    )
    assert model.vocabulary.count() == 31
    assert [weights["red"], weights["1990 action"]] == pytest.approx(
        [0.255735, 0.316978], abs=1e-6
    )


def test_content_score_is_mean_cosine_similarity_to_history(table, either_plan):
    model = content.fit_content(
        table(samples.generate_catalogue(), MOVIES), ["the"], max_terms=30
    )
    vectors = {item: dict(vector) for item, vector in model.vectors.collect()}
    ratings = samples.generate_ratings()
    pairs = [(user, item) for user in (1, 5, 2**40) for item in (0, 2, 2, 7, 100, 101)]
    scores_df = content.content_scores(
        table(pairs, "user_id bigint, item_id bigint"),
        table(ratings, RATINGS),
        model.vectors,
    )
    assert {
        (user, item): score for user, item, score in scores_df.collect()
    } == pytest.approx(
        {
            (user, item): brute_force.text_scores(
                vectors, [row[1] for row in ratings if row[0] == user]
            )[item]
            for user, item in pairs
            if item in vectors
        }
    )


def assert_near_optimal_neighbors(neighbors_df, weights):
    vectors = defaultdict(dict)
    neighbors_by_item = defaultdict(list)
    for item, term, weight in weights:
        vectors[item][term] = weight
    for item, rank, neighbor, score in rows(neighbors_df):
        neighbors_by_item[item].append((neighbor, score))
        assert rank == len(neighbors_by_item[item]) and neighbor != item and score > 0
        assert abs(score - brute_force.cosine(vectors[item], vectors[neighbor])) < 1e-9
    assert all(
        entries == brute_force.top(dict(entries), (), 10)
        for entries in neighbors_by_item.values()
    )

    terms = sorted({term for vector in vectors.values() for term in vector})
    matrix = np.array(
        [[vector.get(term, 0.0) for term in terms] for vector in vectors.values()]
    )
    similarities = matrix @ matrix.T - np.eye(len(matrix))
    assert (
        sum(score for entries in neighbors_by_item.values() for _, score in entries)
        >= 0.9 * np.sort(similarities)[:, -10:].sum()
    )


def test_approximate_neighbors_on_wide_catalogue(spark, small_tables):
    weights = connect(small_tables).sql(
        f"SELECT item_id, term, weight FROM ({text_sql.FIT_CONTENT_WIDE})"
    )
    assert_near_optimal_neighbors(
        text.similar_items_approx(spark, small_tables), weights.fetchall()
    )


def test_approximate_neighbors_with_many_duplicate_movies(table, set_limits):
    movies = samples.generate_catalogue(100) + [
        (1000 + n, "Red River", "Drama") for n in range(50)
    ]
    model = content.fit_content(table(movies, MOVIES), ["the"])
    weights = content.explode_term_weights(model.vectors).collect()
    set_limits(group_rows=40)
    assert_near_optimal_neighbors(
        neighbors.similar_items_approx(model, block_size=32), weights
    )


@pytest.mark.parametrize(
    "broadcast_bytes", [2**20, 100], ids=["broadcast vectors", "shuffled vectors"]
)
def test_profile_aggregation_keeps_partition_size_bounded(
    spark, set_limits, monkeypatch, broadcast_bytes
):
    set_limits(group_rows=1000, broadcast_bytes=broadcast_bytes)
    monkeypatch.setattr(content, "WEIGHTS_PER_TASK", 200)
    vector_expr = "array(struct(string(id) AS term, 0.8D AS weight), struct('drama' AS term, 0.6D AS weight))"
    vectors_df = spark.range(2).selectExpr("id AS item_id", f"{vector_expr} AS vector")
    profiles_df = content.build_user_profiles(
        spark.range(1200).selectExpr("id div 2 AS user_id", "id % 2 AS item_id"),
        vectors_df,
    )
    assert not any("term" in columns for columns in shuffled_columns(profiles_df))
    assert rows(profiles_df) == [
        (user, *entry)
        for user in range(600)
        for entry in (("0", 0.4), ("1", 0.4), ("drama", 0.6))
    ]
    assert (
        np.bincount(
            [
                partition_id
                for (partition_id,) in profiles_df.selectExpr(
                    "spark_partition_id()"
                ).collect()
            ]
        ).max()
        < 250
    )
