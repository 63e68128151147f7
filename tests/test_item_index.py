"""Test that indexed search over a large catalogue matches exhaustive scoring while scanning few blocks."""

import numpy as np
import pyarrow as pa
import pytest

from matinee.kernels.blocks import ItemBlock
from matinee.kernels.bounds import ScoreBounds, PageDirectory
from matinee.kernels.chunks import ScoringChunk
from matinee.kernels.rules import BlendRule, FactorRule, TextRule
from matinee.operators import indexed_search, item_index
from matinee.operators.audience import RequestAudience
from matinee.operators.factors import FactorModel
from matinee.operators.indexed_search import IndexedSearch
from matinee.operators.recommend import recommend_hybrid
from matinee.operators.scoring import Scorer
from matinee.plans import deployed, recommendations, recommendations_sql
from matinee.sources.models import open_model, save_hybrid
from matinee.sources.tables import read_table
from tests.compare import assert_same_table, connect, rows, shuffled_columns
from tests.samples import REQUEST_SCHEMA

N_ITEMS, N_USERS, RANK = 12_000, 120, 6
LIMIT = 1_000_000
VECTOR_TYPE = "array<struct<term: string, weight: double>>"
# Each entry is (user_id, k, number of seen items).
EDGE_CASE_REQUESTS = [
    (1, 0, 0),
    (2, 300, 0),
    (3, 5, N_ITEMS // 2),
    (None, 200, N_ITEMS - 150),
    (4, 5, N_ITEMS),
]


def generate_text_vector(rng: np.random.Generator) -> list[tuple]:
    """Generate a unit-norm term vector from a genre and three title words with skewed frequencies."""
    terms = {f"genre{rng.integers(25)}": 2.0} | {
        f"word{int(4000 * u**2)}": 0.5 + u for u in rng.random(3)
    }
    return [
        (term, weight / np.linalg.norm(list(terms.values())))
        for term, weight in terms.items()
    ]


@pytest.fixture(scope="module")
def models(table):
    """Build models with duplicate and empty texts, widely varying factor norms, and items missing text or factors."""
    rng = np.random.default_rng(0)
    item_ids = rng.permutation(N_ITEMS).tolist()
    text_vectors = [generate_text_vector(rng) for _ in range(N_ITEMS - 400)]
    text_vectors += text_vectors[:20] * 10 + [[]] * 50
    item_factors = (
        rng.normal(size=(N_ITEMS, RANK)) * rng.lognormal(0, 1.5, (N_ITEMS, 1))
    ).tolist()
    user_factors = [*rng.normal(size=(N_USERS - 20, RANK)).tolist(), [0.0] * RANK]
    users_df = table(
        list(enumerate(user_factors)), "user_id bigint, factors array<double>"
    )
    items_df = table(
        list(zip(item_ids, item_factors))[300:-30],
        "item_id bigint, factors array<double>",
    )
    popular_ids = rng.permutation(item_ids[300:]).tolist()
    return {
        "vectors": table(
            list(zip(item_ids, text_vectors)), f"item_id bigint, vector {VECTOR_TYPE}"
        ),
        "factors": FactorModel(users_df, items_df, 3.0, RANK),
        "popularity": table(
            list(enumerate(popular_ids, 1)), "pop_rank bigint, item_id bigint"
        ),
    }


@pytest.fixture(scope="module")
def requests(table):
    """Build requests for known and unknown users with varying history lengths; a few have seen most or all items."""
    rng = np.random.default_rng(1)
    histories = (
        rng.integers(N_ITEMS, size=(0, 1, 3, 8, 8, 30)[user % 6]).tolist()
        for user in range(N_USERS)
    )
    request_rows = [
        (user, user, 5, history, history) for user, history in enumerate(histories)
    ]
    request_rows += [
        (200 + n, user, k, [1, 2], list(range(n_seen)))
        for n, (user, k, n_seen) in enumerate(EDGE_CASE_REQUESTS)
    ]
    return RequestAudience(table(request_rows, REQUEST_SCHEMA))


@pytest.fixture
def visits(monkeypatch):
    """Record the total number of block visits across all requests in each search round."""
    counts, original_visit = [], IndexedSearch._visit

    def visit_spy(search, routed_df, seen):
        counts.append(routed_df.selectExpr("sum(array_size(blocks))").first()[0])
        return original_visit(search, routed_df, seen)

    monkeypatch.setattr(IndexedSearch, "_visit", visit_spy)
    return counts


@pytest.mark.parametrize(
    "parts, rules, limit, max_share",
    [
        (["vectors", "factors", "popularity"], [BlendRule()], LIMIT, 0.3),
        (["vectors"], [TextRule(), TextRule(positive_only=True)], LIMIT, 0.3),
        (
            ["factors"],
            [FactorRule(3.0), FactorRule(3.0, n_components=2)],
            LIMIT // 8,
            0.1,
        ),
    ],
    ids=["hybrid", "content", "factors"],
)
def test_index_matches_full_scan_and_prunes_most_blocks(
    models, requests, set_limits, visits, parts, rules, limit, max_share
):
    components = {name: models[name] for name in parts}
    expected = rows(Scorer(**components).entries(requests, rules))
    set_limits(group_rows=10**5, broadcast_bytes=limit)
    scorer = Scorer(**components)
    assert rows(scorer.entries(requests, rules)) == [
        pytest.approx(row, abs=1e-11) for row in expected
    ]
    assert (
        scorer.index.n_blocks > 40
        and 0 < sum(visits) < max_share * requests.size() * scorer.index.n_blocks
    )
    assert (
        sum(
            broadcast_table.nbytes
            for broadcast_table in scorer.index.head_and_directory()
        )
        <= limit
    )


@pytest.mark.parametrize(
    "name", ["recommend_hybrid", "recommend_content", "recommend_svd"]
)
def test_indexed_queries_match_reference_sql(
    spark, tiny_tables, set_limits, visits, name
):
    set_limits(group_rows=10**5, broadcast_bytes=LIMIT)
    expected = (
        connect(tiny_tables)
        .sql(getattr(recommendations_sql, name.upper()))
        .to_arrow_table()
    )
    assert_same_table(
        getattr(recommendations, name)(spark, tiny_tables).toArrow(), expected
    )
    assert visits


def test_saved_model_reuses_persisted_index(
    spark, tiny_tables, tmp_path, set_limits, visits, monkeypatch
):
    saved_model = save_hybrid(deployed.hybrid(spark, tiny_tables), str(tmp_path))
    audience = RequestAudience(read_table(spark, tiny_tables, "rec_requests"))
    expected = rows(recommend_hybrid(saved_model.hybrid(), audience).drop("score"))
    set_limits(group_rows=10**5, broadcast_bytes=LIMIT)
    saved_model.prepare_serving()
    monkeypatch.delattr("matinee.operators.scoring.build_index")
    assert (
        rows(
            recommend_hybrid(open_model(spark, str(tmp_path)).hybrid(), audience).drop(
                "score"
            )
        )
        == expected
        and visits
    )


def test_requests_with_all_scores_tied_scan_no_blocks(
    models, table, set_limits, visits
):
    set_limits(group_rows=10**5, broadcast_bytes=LIMIT)
    requests = RequestAudience(
        table([(1, None, 3, [], [1]), (2, None, 3, [N_ITEMS], None)], REQUEST_SCHEMA)
    )
    lowest_ids = [item for (item,) in rows(models["vectors"], "item_id")[:4]]
    scorer = Scorer(models["vectors"])
    actual = rows(
        scorer.entries(requests, [TextRule()]), "request_id", "item_id", "score"
    )
    assert actual == [(1, item, 0.0) for item in lowest_ids if item != 1][:3] + [
        (2, item, 0.0) for item in lowest_ids[:3]
    ]
    assert (
        rows(scorer.entries(RequestAudience(table([], REQUEST_SCHEMA)), [TextRule()]))
        == visits
        == []
    )


@pytest.mark.parametrize(
    "limit", [LIMIT, LIMIT // 4], ids=["pages within blocks", "blocks within pages"]
)
def test_item_scores_stay_within_page_bounds(models, set_limits, limit):
    set_limits(group_rows=5000, broadcast_bytes=limit)
    index = Scorer(**models).index
    rng = np.random.default_rng(2)
    items = index.items.filter(index.items.block != item_index.HEAD_BLOCK_ID).toArrow()
    pages = PageDirectory(index.head_and_directory()[1], RANK)
    terms = ItemBlock(items, RANK).text.terms.to_numpy()
    profiles = [
        list(zip(rng.choice(terms, n, False).tolist(), rng.random(n) ** 3))
        for n in (0, 5, 60, 3000)
    ]
    request_batch = {
        "k": [1] * 4,
        "cold": [False] * 4,
        "factors": rng.normal(size=(4, RANK)).tolist(),
        "seen": [[-1]] * 4,
    }
    request_batch = pa.record_batch(
        request_batch | {"profile": pa.array(profiles, items["vector"].type)}
    )
    for block in range(index.n_blocks):
        chunk = ScoringChunk(
            request_batch,
            ItemBlock(items.filter(items["block"].to_numpy() == block), RANK),
        )
        bounds = ScoreBounds(chunk, pages)
        page_mask = (pages.first_blocks <= block) & (block <= pages.last_blocks)
        bounds.tighten_text(page_mask)
        for component, (low, high) in {
            "text": (bounds.text_low, bounds.text_high),
            "factor": bounds.factors,
        }.items():
            min_scores, max_scores = chunk.bounds(component)
            assert (low[:, page_mask].min(axis=1) <= min_scores).all() and (
                max_scores <= high[:, page_mask].max(axis=1)
            ).all()
    assert (len(pages) < index.n_blocks) == (limit < LIMIT)


def test_block_scans_avoid_shuffling_vectors_and_return_few_rows(
    models, requests, set_limits, monkeypatch
):
    rules = [BlendRule(), TextRule()]
    round_results = []
    original_visit = IndexedSearch._visit
    expected = rows(Scorer(**models).entries(requests, rules))

    def visit_spy(search, routed_df, seen):
        round_results.append(original_visit(search, routed_df, seen))
        return round_results[-1]

    monkeypatch.setattr(IndexedSearch, "_visit", visit_spy)
    monkeypatch.setattr(indexed_search, "BLOCKS_PER_ROW", 50, raising=False)
    set_limits(group_rows=10**5, broadcast_bytes=LIMIT, local_bytes=LIMIT)
    assert rows(Scorer(**models).entries(requests, rules)) == [
        pytest.approx(row, abs=1e-11) for row in expected
    ]
    assert not {"profile", "vector"} & set().union(*shuffled_columns(round_results[0]))
    assert (
        max(
            n_rows
            for *_, n_rows in round_results[0]
            .groupBy("list_id", "rule")
            .count()
            .collect()
        )
        <= 4
    )
