"""Test ranking metrics against manually verified values."""

import pytest

from matinee.operators import ranking_metrics
from tests.compare import rows

LISTS = {1: [1, 2, 3], 2: [4, 5, 6], 3: [1], 4: [], 5: [1, 2, 3, 9], 6: [1]}
RELEVANT = {
    1: [1, 3, 3],
    2: [5, 7, 8, 9],
    3: [1, 2, None],
    4: [1],
    5: [9],
    6: [None],
    None: [1],
}


@pytest.fixture(scope="module")
def lists(table):
    entries = [
        (user, rank, item, "a")
        for user, items in LISTS.items()
        for rank, item in enumerate(items, 1)
    ]
    return table(entries, "user_id bigint, rank int, item_id bigint, ranker string")


@pytest.fixture(scope="module")
def truth(table):
    return table(
        [(user, item) for user, items in RELEVANT.items() for item in items],
        "user_id bigint, item_id bigint",
    )


def test_metrics_per_user(lists, truth):
    assert rows(ranking_metrics.user_metrics(lists, truth, k=3)) == [
        pytest.approx(row, abs=1e-6)
        for row in [
            (1, 2, 2, 0.666667, 1.0, 1.5, 0.919721, 0.833333),
            (2, 4, 1, 0.333333, 0.25, 0.630930, 0.296082, 0.166667),
            (3, 2, 1, 0.333333, 0.5, 1.0, 0.613147, 0.5),
            (4, 1, 0, 0, 0, 0, 0, 0),
            (5, 1, 0, 0, 0, 0, 0, 0),
        ]
    ]


def test_mean_metrics_include_users_and_rankers_without_recommendations(lists, truth):
    assert rows(
        ranking_metrics.evaluate_lists(lists, truth, [3], "ranker", ["a", "silent"])
    ) == [
        pytest.approx(("a", 3, 5, 0.266667, 0.35, 0.365790, 0.3), abs=1e-6),
        ("silent", 3, 5, 0.0, 0.0, 0.0, 0.0),
    ]


def test_empty_ground_truth_returns_zero_metrics(lists, truth):
    assert rows(ranking_metrics.evaluate_lists(lists, truth.limit(0))) == [
        (10, 0, 0.0, 0.0, 0.0, 0.0)
    ]


def test_mark_hits_counts_cumulative_hits_by_rank(lists, truth, either_plan):
    hits_df = ranking_metrics.mark_hits(lists.filter("user_id IN (1, 5)"), truth)
    assert rows(hits_df, "user_id", "rank", "hit", "hits_so_far") == [
        (1, 1, True, 1),
        (1, 2, False, 1),
        (1, 3, True, 2),
        (5, 1, False, 0),
        (5, 2, False, 0),
        (5, 3, False, 0),
        (5, 4, True, 1),
    ]
