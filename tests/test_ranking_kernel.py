"""Test the block scorer against brute-force implementations on generated items and requests."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from matinee.kernels.blocks import ItemBlock
from matinee.kernels.pages import ITEMS_PER_PAGE
from matinee.kernels.ranking import rank_batch
from matinee.kernels.rules import BlendRule, FactorRule, ProbeRule, TextRule
from tests import brute_force

IDS = st.integers(-2, 14)
FACTORS = st.lists(st.sampled_from([-1.0, 0.0, 0.3, 2.0]), min_size=2, max_size=2)
VECTORS = st.dictionaries(
    st.sampled_from("abcde"), st.sampled_from([0.3, 0.7]), max_size=3
)
LISTS = st.tuples(
    st.none() | FACTORS,
    st.lists(IDS, max_size=4),
    st.lists(IDS, max_size=12),
    st.integers(-1, 20),
)


def make_item_block(
    vectors: dict, item_factors: dict, popular_ids: list, rank: int = 2
) -> ItemBlock:
    ids = list({*vectors, *item_factors, *popular_ids})
    vector_type = pa.list_(pa.struct({"term": pa.string(), "weight": pa.float64()}))
    items = {
        "item_id": pa.array(ids, pa.int64()),
        "vector": pa.array(
            [list(vectors[i].items()) if i in vectors else None for i in ids],
            vector_type,
        ),
        "factors": pa.array([item_factors.get(i) for i in ids], pa.list_(pa.float64())),
        "pop_rank": pa.array(
            [popular_ids.index(i) + 1 if i in popular_ids else None for i in ids],
            pa.int64(),
        ),
    }
    return ItemBlock(pa.table(items), rank)


def run_ranking(block: ItemBlock, requests: list[tuple], rules: list) -> dict:
    user_factors, histories, seen, ks = zip(*requests)
    history_type = pa.list_(pa.struct({"item_id": pa.int64(), "views": pa.int64()}))
    batch = {
        "list_id": range(len(requests)),
        "user_id": range(len(requests)),
        "k": ks,
        "cold": [
            user_vector is None or not history
            for user_vector, history in zip(user_factors, histories)
        ],
        "factors": pa.array(user_factors, pa.list_(pa.float64())),
        "history": pa.array(
            [[(item, 1) for item in history] for history in histories], history_type
        ),
        "seen": pa.array(seen, pa.list_(pa.int64())),
    }
    return {
        (row["list_id"], row["rule"]): [
            (entry["item_id"], entry["score"]) for entry in row["entries"]
        ]
        for row in rank_batch(pa.record_batch(batch), block, rules).to_pylist()
    }


def approx_entries(entries: list[tuple]) -> list:
    return [pytest.approx(entry, abs=1e-12) for entry in entries]


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(
    st.dictionaries(IDS, VECTORS),
    st.dictionaries(IDS, FACTORS),
    st.lists(IDS, unique=True),
    st.lists(LISTS, min_size=1, max_size=4),
)
def test_rules_match_brute_force(vectors, item_factors, popular_ids, requests):
    actual = run_ranking(
        make_item_block(vectors, item_factors, popular_ids),
        requests,
        [TextRule(), FactorRule(3.0), BlendRule()],
    )
    for i, (user_vector, history, seen, k) in enumerate(requests):
        ratings = {
            item: 0 if user_vector is None else np.dot(user_vector, f) + 3
            for item, f in item_factors.items()
        }
        expected_blend = brute_force.hybrid_list(
            vectors, item_factors, popular_ids, user_vector, history, seen, k
        )
        assert actual[i, 0] == approx_entries(
            brute_force.top(brute_force.text_scores(vectors, history), seen, k)
        )
        assert actual[i, 1] == approx_entries(brute_force.top(ratings, seen, k))
        assert actual[i, 2] == approx_entries(expected_blend)


def test_text_scores_include_rare_and_common_terms():
    rng = np.random.default_rng(0)
    vectors = {
        item: {f"t{int(400 * u**4)}": rng.random() for u in rng.random(5)}
        for item in range(700)
    }
    block = make_item_block(vectors, {}, [])
    assert 0 < len(block.text.common) < len(block.text.terms)
    histories = rng.integers(700, size=(5, 6)).tolist()
    actual = run_ranking(
        block, [(None, history, history, 10) for history in histories], [TextRule()]
    )
    for i, history in enumerate(histories):
        assert actual[i, 0] == approx_entries(
            brute_force.top(brute_force.text_scores(vectors, history), history, 10)
        )


@pytest.mark.parametrize("length_spread", [0.0, 0.3, 1.0])
def test_pruning_is_exact_or_meets_recall_target(length_spread):
    rng = np.random.default_rng(1)
    directions = rng.normal(size=(2000, 8))
    norms = rng.lognormal(0, length_spread, (2000, 1))
    factors = directions / np.linalg.norm(directions, axis=1, keepdims=True) * norms
    requests = [
        (rng.normal(size=8).tolist(), [0], rng.integers(2000, size=n).tolist(), 10)
        for n in range(60)
    ]
    requests += [
        (requests[0][0], [0], list(range(1996)), 10),
        ([0.0] * 8, [0], [0], 10),
    ]
    block = make_item_block({}, dict(enumerate(factors.tolist())), [], rank=8)
    actual = run_ranking(
        block,
        requests,
        [FactorRule(3.0), FactorRule(3.0, n_components=3), FactorRule(3.0, recall=0.9)],
    )
    for i, (user_vector, _, seen, _) in enumerate(requests):
        ratings = dict(enumerate(factors @ user_vector + 3))
        exact, approximate = brute_force.top(ratings, set(seen), 10), actual[i, 2]
        truncated = brute_force.top(
            dict(enumerate(factors[:, :3] @ user_vector[:3] + 3)), set(seen), 10
        )
        assert actual[i, 0] == approx_entries(exact) and actual[i, 1] == approx_entries(
            truncated
        )
        assert len(approximate) == len(exact) and approximate[:9] == approx_entries(
            exact[:9]
        )
        assert approximate == approx_entries(
            brute_force.top({item: ratings[item] for item, _ in approximate}, seen, 10)
        )


@pytest.mark.parametrize("length_spread", [0.0, 1.0])
def test_probing_scores_few_items_regardless_of_factor_norms(length_spread):
    rng = np.random.default_rng(2)
    directions = rng.normal(size=(6000, 8))
    norms = rng.lognormal(0, length_spread, (6000, 1))
    factors = directions / np.linalg.norm(directions, axis=1, keepdims=True) * norms
    block = make_item_block(
        {-1: {"text only": 1.0}}, dict(enumerate(factors.tolist())), [], rank=8
    )
    user_factors = rng.normal(size=(100, 8))
    rule = ProbeRule(3.0, rng.normal(size=(200, 8)))
    requests = [
        (u.tolist(), [0], [-1, *np.argsort(factors @ -u)[:9:3].tolist()], 10)
        for u in user_factors
    ]
    edge_cases = [
        (requests[0][0], [0], list(range(5996)), 10),
        ([0.0] * 8, [0], [0], 10),
        (None, [], [], 3),
    ]
    edge_cases += [(requests[0][0], [], [], 0)]
    actual = run_ranking(block, requests + edge_cases, [FactorRule(3.0), rule])
    for i, (user_vector, _, seen, _) in enumerate(requests):
        true_scores = {
            item: factors[item] @ user_vector + 3 for item, _ in actual[i, 1]
        }
        assert len(true_scores) == 10 and actual[i, 1] == approx_entries(
            brute_force.top(true_scores, seen, 10)
        )
    assert (
        sum(len(dict(actual[i, 0]).keys() & dict(actual[i, 1])) for i in range(100))
        >= 950
    )
    assert all(actual[i, 1] == approx_entries(actual[i, 0]) for i in range(100, 104))
    assert block.pages.probes_needed(
        rule.sample, 20, rule.recall
    ) * ITEMS_PER_PAGE < 0.2 * len(factors)
