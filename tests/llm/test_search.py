"""Test BM25 search against a brute-force reference that scores every query-document pair with Python integers."""

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from matinee.llm import search
from matinee.llm.kernels import impacts
from matinee.llm.tables import SCHEMAS
from tests.compare import rows
from tests.llm import corpus

QUERY_SCHEMA = SCHEMAS["benchmark"]


def tokenize(text: str | None) -> list[bytes]:
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def reference_search(
    docs: list[tuple], queries: list[tuple], k: int = 10, k1: int = 8, b: int = 90
) -> list[tuple]:
    doc_term_counts = [
        (doc_id, Counter(tokenize(text))) for doc_id, text, *_ in docs if tokenize(text)
    ]
    n_docs = len(doc_term_counts)
    total_tokens = sum(counts.total() for _, counts in doc_term_counts)
    doc_freqs = Counter(term for _, counts in doc_term_counts for term in counts)
    query_terms = defaultdict(set)
    results = []
    idf = {
        term: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * doc_freq + 1)))
        for term, doc_freq in doc_freqs.items()
    }
    for query_id, text in queries:
        query_terms[query_id] |= set(tokenize(text))

    def score(counts: Counter, terms: set) -> int:
        length_norm = 100 - b + b * counts.total() * n_docs // total_tokens
        return sum(
            idf[t] * (10**9 * counts[t] // (1000 * counts[t] + k1 * length_norm))
            for t in terms & counts.keys()
        )

    for query_id in sorted(
        query_terms, key=lambda query_id: (query_id is not None, query_id)
    ):
        ranked = sorted(
            (-score(counts, query_terms[query_id]), doc_id is None, doc_id or 0)
            for doc_id, counts in doc_term_counts
        )
        results += [
            (query_id, rank, None if is_null_id else id_, -s)
            for rank, (s, is_null_id, id_) in enumerate(ranked[:k], 1)
            if s
        ]
    return results


@pytest.fixture(scope="module")
def library():
    """Return small-vocabulary documents (a third of them identical) and queries, including one very long query."""
    rng = random.Random(0)
    texts = [
        corpus.generate_text(
            seed if seed % 3 else 0, 5 + seed % 40 if seed % 3 else 20, "abcd"
        )
        for seed in range(900)
    ]
    docs = list(zip(rng.sample(range(-500, 5000), len(texts)), texts))
    return docs, [
        *((n, corpus.generate_text(n, 1 + n % 9, "abcd")) for n in range(110)),
        (2**50, " ".join(texts)),
    ]


@pytest.mark.parametrize(
    "k, weighting", [(10, (8, 90)), (1, (12, 75)), (400, (0, 100))]
)
def test_rankings_match_brute_force_search(table, library, k, weighting):
    docs, queries = library
    result_df = search.search(
        table(docs, corpus.TEXT_SCHEMA),
        table(queries, QUERY_SCHEMA),
        k,
        impacts.BM25Params(*weighting),
    )
    assert rows(result_df) == reference_search(docs, queries, k, *weighting)


def test_splits_queries_into_blocks_within_broadcast_limit(
    table, library, set_limits, monkeypatch
):
    (docs, queries), block_sizes, original_best_of_block = (
        library,
        [],
        search._best_of_block,
    )
    set_limits(group_rows=100, broadcast_bytes=2500)

    def spy(normalized_docs, block, *args):
        block_sizes.append(block.selectExpr("sum(octet_length(term) + 64)").first()[0])
        return original_best_of_block(normalized_docs, block, *args)

    monkeypatch.setattr(search, "_best_of_block", spy)
    result_df = search.search(
        table(docs, corpus.TEXT_SCHEMA).repartition(5),
        table(queries[:30], QUERY_SCHEMA),
    )
    assert (
        rows(result_df) == reference_search(docs, queries[:30])
        and len(block_sizes) > 1
        and max(block_sizes) <= 2500
    )


def test_handles_edge_case_rows_and_empty_tables(table, odd_docs, no_docs):
    queries = [
        *enumerate(corpus.EDGE_CASE_TEXTS),
        (3, "A"),
        (3, "A"),
        (None, "ab"),
        (None, corpus.generate_text("anonymous")),
    ]
    assert rows(
        search.search(odd_docs, table(queries, QUERY_SCHEMA))
    ) == reference_search(corpus.edge_case_rows(), queries)
    assert rows(search.search(no_docs, table(queries, QUERY_SCHEMA))) == []
    assert rows(search.search(odd_docs, table([], QUERY_SCHEMA))) == []


def test_counts_terms_across_all_chunks_of_long_text():
    texts = ["Ab é", "Ünï-code ab,AB 7 " * 200_000 + "x" * 1_200_000 + " end", "", "ab"]
    term_counts = pa.table(impacts.count_terms(pa.array(texts))).to_pylist()
    for text, row in zip(texts, term_counts, strict=True):
        assert row["length"] == len(tokenize(text))
        assert dict(zip(map(str.encode, row["terms"]), row["counts"])) == Counter(
            tokenize(text)
        )


def test_scores_stay_exact_beyond_float64_precision():
    weights = 2**27 + np.arange(1, 2000, 2)
    terms = np.arange(len(weights))
    impact = impacts.MAX_IMPACT - 1
    tile = impacts.QueryTile(np.zeros_like(terms), terms, weights)
    score = int(
        tile.scores(1, np.zeros_like(terms), terms, np.full(len(terms), impact))[0, 0]
    )
    assert score == impact * int(weights.sum()) > 2**56


def test_selects_at_most_k_cells_per_query_when_scores_tie():
    scores = np.array([[5, 0], [9, 0], [5, 2], [5, 0], [5, 1]])
    assert list(zip(*impacts.select_top_k_cells(scores, np.array([1, 2]), 3))) == [
        (0, 0),
        (1, 0),
        (2, 0),
        (2, 1),
    ]
