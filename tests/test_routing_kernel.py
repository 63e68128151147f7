"""A request is routed to every block that contributes to its result, for any split of items into head and blocks."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from matinee.kernels.bounds import ScoreBounds, PageDirectory
from matinee.kernels.chunks import ScoringChunk
from matinee.kernels.routing import SearchPass, select_blocks
from matinee.kernels.rules import BlendRule, FactorRule, TextRule
from tests.test_ranking_kernel import FACTORS, IDS, VECTORS, make_item_block

HEAD, N_BLOCKS = -1, 4
RULES = [
    TextRule(),
    TextRule(True),
    FactorRule(3.0),
    FactorRule(3.0, 1),
    BlendRule(),
    BlendRule(-0.5, 0.2, 0.9, 3),
]
TERMS_TYPE = pa.list_(pa.struct({"term": pa.string(), "weight": pa.float64()}))
WEIGHTS_TYPE = pa.list_(
    pa.struct({"term": pa.string(), "weight": pa.float64(), "low": pa.float64()})
)
DOUBLE_LIST_TYPE = pa.list_(pa.float64())
PAGE_SCHEMA = pa.schema(
    dict.fromkeys(["first_block", "last_block", "lowest_id", "best_rank"], pa.int64())
    | dict.fromkeys(["mass", "square", "length"], pa.float64())
    | {
        "shared": WEIGHTS_TYPE,
        "scattered": WEIGHTS_TYPE,
        "lows": DOUBLE_LIST_TYPE,
        "highs": DOUBLE_LIST_TYPE,
    }
)
ITEMS = st.tuples(
    st.integers(HEAD - 2, N_BLOCKS - 1), st.none() | VECTORS, st.none() | FACTORS
)


def page_of(block_id: int, items: dict, popular: list) -> dict:
    vectors, factors = (
        [item[field] for item in items.values() if item[field] is not None]
        for field in (1, 2)
    )
    weights = {
        term: [vector[term] for vector in vectors if term in vector]
        for term in set().union(*vectors)
    }
    return {
        "first_block": block_id,
        "last_block": block_id,
        "lowest_id": min(items, default=0),
        "best_rank": min(
            (popular.index(item) + 1 for item in items if item in popular), default=None
        ),
        "mass": max((sum(vector.values()) for vector in vectors), default=None),
        "length": max(map(np.linalg.norm, factors), default=None),
        "square": max(
            (sum(weight**2 for weight in vector.values()) for vector in vectors),
            default=None,
        ),
        "shared": [
            (term, max(vals), min(vals))
            for term, vals in weights.items()
            if len(vals) == len(vectors)
        ],
        "scattered": [
            (term, max(vals), min(vals))
            for term, vals in weights.items()
            if len(vals) < len(vectors)
        ],
        "lows": list(map(min, zip(*factors))),
        "highs": list(map(max, zip(*factors))),
    }


def make_chunk(requests: dict, items: dict, popular: list) -> ScoringChunk:
    vectors, factors = (
        {i: item[field] for i, item in items.items() if item[field] is not None}
        for field in (1, 2)
    )
    block = make_item_block(
        vectors, factors, [item for item in popular if item in items]
    )
    block.pop_ranks = np.array(
        [popular.index(item) + 1 if item in popular else 0 for item in block.ids], int
    )
    return ScoringChunk(pa.record_batch(requests), block)


@settings(max_examples=500, deadline=None, derandomize=True, database=None)
@given(
    st.dictionaries(IDS, ITEMS, min_size=5),
    st.lists(IDS, unique=True),
    st.tuples(
        st.none() | FACTORS, VECTORS, st.lists(IDS, max_size=5), st.integers(1, 4)
    ),
    st.sampled_from(RULES),
)
def test_pruning_keeps_blocks_with_results_or_min_max_scores(
    items, popular, rec_request, rule
):
    def get_block_items(*blocks: int) -> dict:
        return {
            item_id: item
            for item_id, item in items.items()
            if max(item[0], HEAD) in blocks
        }

    def get_routed_items(requests: dict, n_probes: int | None) -> dict:
        head = make_chunk(requests, get_block_items(HEAD), popular)
        blocks, _ = select_blocks(
            head, pages, [rule.entries(head)], SearchPass([rule], True, n_probes)
        )
        return get_block_items(HEAD, *blocks[0].as_py())

    user_factors, profile, seen, k = rec_request
    batch = {
        "k": [k],
        "cold": [user_factors is None],
        "factors": pa.array([user_factors], DOUBLE_LIST_TYPE),
    }
    batch |= {
        "profile": pa.array([list(profile.items())], TERMS_TYPE),
        "seen": pa.array([seen], pa.list_(pa.int64())),
    }
    pages = PageDirectory(
        pa.Table.from_pylist(
            [page_of(n, get_block_items(n), popular) for n in range(N_BLOCKS)],
            PAGE_SCHEMA,
        ),
        rank=2,
    )
    full_scan = make_chunk(batch, items, popular)
    first_pass = make_chunk(batch, get_routed_items(batch, 1), popular)
    ranges = {}
    for side in ("text", "factor"):
        np.testing.assert_allclose(
            first_pass.bounds(side), full_scan.bounds(side), atol=1e-15
        )
        ranges |= {
            f"{side}_{bound}": value[0]
            for bound, value in zip(("low", "high"), full_scan.bounds(side))
        }
    no_threshold = [[{"score": np.nan, "item_id": 0}]]
    second_pass = get_routed_items(
        batch | {"ranges": [ranges], "floors": no_threshold, "done": [[N_BLOCKS]]}, None
    )
    assert set(full_scan.block.ids[rule.entries(full_scan)[1]]) <= second_pass.keys()


def text_bounds(
    vectors: list[dict], head: list[dict], profile: dict
) -> tuple[float, float, float]:
    """Return a page's maximum text score, its tightened upper bound and its initial, cheaper upper bound."""
    requests = {
        "k": [1],
        "cold": [True],
        "factors": pa.array([None], DOUBLE_LIST_TYPE),
        "seen": [[-1]],
    }
    requests["profile"] = pa.array([list(profile.items())], TERMS_TYPE)
    items, head = (
        {item_id: (0, vector, None) for item_id, vector in enumerate(group)}
        for group in (vectors, head)
    )
    bounds = ScoreBounds(
        make_chunk(requests, head, []),
        PageDirectory(
            pa.Table.from_pylist([page_of(0, items, [])], PAGE_SCHEMA), rank=2
        ),
    )
    loose_bound = bounds.text_high.item()
    bounds.tighten_text(np.ones((1, 1), bool))
    return (
        make_chunk(requests, items, []).raw("text").max(),
        bounds.text_high.item(),
        loose_bound,
    )


WEIGHTED_VECTORS = st.dictionaries(st.sampled_from("abcdefg"), st.floats(1e-6, 1e3))


@settings(max_examples=500, deadline=None, derandomize=True, database=None)
@given(
    st.lists(WEIGHTED_VECTORS, min_size=1, max_size=5),
    st.lists(WEIGHTED_VECTORS, max_size=2),
    WEIGHTED_VECTORS,
)
def test_tightened_bound_holds_for_unnormalized_vectors(vectors, head, profile):
    max_score, tight_bound, loose_bound = text_bounds(vectors, head, profile)
    assert max_score <= tight_bound <= loose_bound


def test_tightened_bound_does_not_sum_title_terms_across_items():
    page = [{"western": 0.28, f"word{n}": 0.96} for n in range(10)]
    profile = {"drama": 0.3} | {f"word{n}": 0.1 for n in range(10)}
    max_score, tight_bound, loose_bound = text_bounds(page, [{"drama": 1.0}], profile)
    assert max_score < tight_bound < 0.15 and loose_bound > 0.9
