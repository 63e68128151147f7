"""Tests for filtering, splitting, validating and upserting ratings."""

from collections import Counter

import pytest

from matinee import limits
from matinee.jobs import ingest
from matinee.operators import popularity, ratings
from matinee.plans.ratings import item_reach_approx, user_seen_relevant
from tests import samples
from tests.compare import connect, rows
from tests.samples import MOVIES, RATINGS


@pytest.mark.parametrize(
    "ratio, sizes",
    [(0.2, {1: 1, 2: 1, 9: 1, 10: 2}), (0.0, {5: 1}), (1.0, {5: 1}), (0.29, {100: 28})],
)
def test_holdout_row_count_per_user(table, ratio, sizes):
    ratings_df = table(
        [(n, item, 3.0, item) for n in sizes for item in range(n)], RATINGS
    )
    split_rows = rows(
        ratings.holdout_split(ratings_df, ratio, min_interactions=1),
        "user_id",
        "split_name",
    )
    assert (
        Counter(user for user, split_name in split_rows if split_name == "test")
        == sizes
    )
    assert len(split_rows) == sum(sizes)


def test_split_depends_on_seed_but_not_row_order_or_plan(table, set_limits):
    rating_rows = samples.generate_ratings()
    expected = rows(ratings.holdout_split(table(rating_rows, RATINGS)))
    assert rows(ratings.holdout_split(table(rating_rows, RATINGS), seed=1)) != expected
    set_limits(group_rows=30)
    assert (
        rows(ratings.holdout_split(table(rating_rows[::-1], RATINGS).repartition(5)))
        == expected
    )


def test_active_user_filter_counts_only_non_null_items(table, either_plan):
    active_rows = [(1, 4, None, 0)] * 3 + [(1, None, 2.0, 0)]
    ratings_df = table(
        active_rows
        + [(2, None, 1.0, 0)] * 9
        + [(2, 4, 1.0, 0)]
        + [(None, 4, 1.0, 0)] * 5,
        RATINGS,
    )
    assert Counter(rows(ratings.filter_active_users(ratings_df, 3))) == Counter(
        active_rows
    )


def test_centering_keeps_latest_rating_but_uses_all_ratings_for_mean(table):
    ratings_df = table(
        [
            (1, 1, 5.0, None),
            (1, 1, 1.0, 7),
            (1, 1, 2.0, 7),
            (1, 1, None, 9),
            (2, 1, 4.0, None),
        ],
        RATINGS,
    )
    assert rows(ratings.center_ratings(ratings_df)) == [
        (1, 1, -1.0, 3.0),
        (2, 1, 1.0, 3.0),
    ]


def test_validation_reports_first_failed_check_per_row(
    spark, table, tmp_path, either_plan
):
    rating_rows = [
        (None, None, None, 1),
        (1, None, None, 1),
        (1, 1, None, 9),
        (1, 9, 3.0, 1),
    ] + [(1, 1, 4.0, 2)] * 5
    counts_df = ingest.validate_ratings(
        table(rating_rows, RATINGS), table(samples.SAMPLE_MOVIES, MOVIES), str(tmp_path)
    )
    assert rows(counts_df) == [
        ("null_item", 1, 1, 0),
        ("null_rating", 1, 1, 1),
        ("null_user", 1, 0, 0),
        ("ok", 1, 1, 1),
        ("superseded", 4, 1, 1),
        ("uncatalogued", 1, 1, 1),
    ]
    assert spark.read.parquet(str(tmp_path / "quarantine")).count() == 3


def test_validation_rejects_invalid_schema_before_writing(table, tmp_path):
    ratings_df = table([], "user_id string, item_id bigint, rating double")
    with pytest.raises(
        ValueError,
        match="user_id should be bigint but is string; ts should be bigint but is missing",
    ):
        ingest.validate_ratings(ratings_df, table([], MOVIES), str(tmp_path))
    assert not list(tmp_path.iterdir())


def test_upserts_are_idempotent_and_ignore_older_events(spark, table, tmp_path):
    target = ingest.current_ratings_table(spark, str(tmp_path))
    baseline = ingest.upsert_ratings(
        target, table([(1, 1, 3.0, 10), (1, 2, 3.0, None), (1, 3, 3.0, None)], RATINGS)
    )
    feed_df = table(
        [
            (1, 1, 5.0, 9),
            (1, 2, 3.0, 0),
            (1, 3, 3.0, None),
            (2, 1, 1.0, 1),
            (2, None, 1.0, 1),
        ],
        RATINGS,
    )
    expected = [
        (1, 1, 3.0, 10, "kept"),
        (1, 2, 3.0, 0, "updated"),
        (1, 3, 3.0, None, "kept"),
        (2, 1, 1.0, 1, "inserted"),
    ]
    for _ in range(2):
        ingest.upsert_ratings(target, feed_df)
        assert rows(ingest.get_changes_since(target, baseline)) == expected


def test_popular_recommendations_exclude_all_seen_items(table, either_plan):
    rating_rows = samples.generate_ratings(n_items=14) + [(77, None, 1.0, 1)]
    popularity_df = popularity.fit_popularity(table(rating_rows, RATINGS))
    popular_ids = [item for _, item in rows(popularity_df, "pop_rank", "item_id")]
    expected = []
    for user in sorted({row[0] for row in rating_rows} - {None}):
        unseen = [
            item
            for item in popular_ids
            if (user, item) not in {row[:2] for row in rating_rows}
        ]
        expected += [
            (user, rank, item, popular_ids.index(item) + 1)
            for rank, item in enumerate(unseen[:4], 1)
        ]
    assert (
        rows(
            popularity.recommend_popular(
                popularity_df, table(rating_rows, RATINGS), k=4
            )
        )
        == expected
    )


def test_reach_approximates_distinct_user_count(spark, small_tables):
    pairs_sql = "SELECT user_id, item_id FROM ratings UNION SELECT user_id, item_id FROM rating_feed"
    counts_sql = f"SELECT item_id, count(*) FROM ({pairs_sql}) WHERE user_id + item_id IS NOT NULL GROUP BY item_id"
    exact_counts = dict(connect(small_tables).sql(counts_sql).fetchall())
    assert dict(rows(item_reach_approx(spark, small_tables))) == pytest.approx(
        exact_counts, rel=0.05
    )


def test_reach_ignores_duplicates_and_nulls_at_low_and_high_cardinality(spark):
    ratings_df = spark.range(200_000).selectExpr(
        "nullif(id % 50000, 0) AS user_id", "if(id < 4, 1L, 2L) AS item_id"
    )
    assert dict(rows(popularity.approx_distinct_users(ratings_df))) == pytest.approx(
        {1: 3, 2: 49_999}, rel=0.05
    )


def test_user_seen_relevant_bounds_partition_size(
    spark, tmp_path, set_limits, monkeypatch
):
    """User 0 is a skewed key, with three ratings for every item."""
    ratings_df = spark.range(6300).selectExpr(
        "if(id < 300, 0, id div 10)", "id % 100", "3D", "id"
    )
    ratings_df.toDF("user_id", "item_id", "rating", "ts").write.parquet(
        str(tmp_path / "ratings.parquet")
    )
    split_df = ratings.holdout_split(
        spark.read.parquet(str(tmp_path / "ratings.parquet"))
    )
    expected = rows(ratings.flag_seen_and_relevant(split_df))
    set_limits(group_rows=200)
    monkeypatch.setattr(limits, "ROWS_PER_TASK", 500)
    actual = rows(
        user_seen_relevant(spark, str(tmp_path)).selectExpr("*", "spark_partition_id()")
    )
    assert [row[:-1] for row in actual] == expected and len(expected) == 6100
    assert max(Counter(row[-1] for row in actual).values()) < 1000
