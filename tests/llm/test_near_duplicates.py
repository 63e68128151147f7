"""Test near-duplicate grouping against a brute-force pairwise comparison."""

import itertools
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from matinee.llm import near_duplicates
from matinee.llm.components import connected_components
from matinee.llm.kernels import minhash
from matinee.llm.near_duplicates import SimilarityConfig
from tests.compare import rows
from tests.llm import corpus


def shingles(text: str | None, size: int) -> set:
    words = (text or "").encode().lower().split()
    return {
        tuple(words[start : start + size])
        for start in range(max(1, len(words) - size + 1))
    } - {()}


def components(nodes, edges) -> dict:
    members = {node: {node} for node in nodes}
    for a, b in edges:
        if members[a] is not members[b]:
            members[a] |= members[b]
            members.update(dict.fromkeys(members[b], members[a]))
    return {node: min(component) for node, component in members.items()}


def expected_groups(texts: list, shingle_size: int) -> list[tuple]:
    sets = [shingles(text, shingle_size) for text in texts]
    pairs = itertools.combinations(enumerate(sets), 2)
    roots = components(
        range(len(sets)),
        ((i, j) for (i, a), (j, b) in pairs if a and 5 * len(a & b) >= 4 * len(a | b)),
    )
    return [
        (i, len(shingle_set), roots[i], roots[i] == i)
        for i, shingle_set in enumerate(sets)
    ]


def generate_duplicate_clusters() -> list:
    """Generate shuffled texts for near-duplicate detection.

    Includes a large cluster with outliers, a transitive chain, pairs at and just below the similarity
    threshold, texts that share a passage, and edge cases.
    """
    original = corpus.generate_text("family", 100)
    passage = corpus.generate_text("passage", 60)
    words = [f"w{n}" for n in range(400)]
    texts = [
        corpus.apply_random_edits(original, seed % 11, seed) for seed in range(150)
    ]
    texts += [" ".join(words[start : start + 60]) for start in range(0, 120, 5)]
    texts += [
        " ".join(words[start:end])
        for start, end in [(200, 251), (200, 241), (300, 351), (300, 340)]
    ]
    texts += [
        f"{passage} {corpus.generate_text(seed, 4 + seed % 20)}" for seed in range(60)
    ]
    texts += [corpus.generate_text(seed) for seed in range(20)] + [
        corpus.generate_text(0).upper().replace(" ", "\n\t"),
        "É",
        "é",
    ]
    texts += corpus.EDGE_CASE_TEXTS * 2 + [
        corpus.apply_random_edits(corpus.EDGE_CASE_TEXTS[-1], 300, 0)
    ]
    return random.Random(0).sample(texts, len(texts))


def test_groups_match_pairwise_reference(numbered):
    texts = generate_duplicate_clusters()
    assert rows(
        near_duplicates.near_duplicate_groups(numbered(texts))
    ) == expected_groups(texts, 5)


def test_small_tiles_and_hot_key_splitting_preserve_groups(numbered, set_limits):
    set_limits(group_rows=40, broadcast_bytes=2000)
    texts = generate_duplicate_clusters()
    config = SimilarityConfig(
        shingle_words=2, segment_nodes=16, block_bytes=20_000, crowd_groups=8
    )
    assert rows(
        near_duplicates.near_duplicate_groups(numbered(texts), config)
    ) == expected_groups(texts, 2)


def test_prunes_shared_template_candidates_without_missing_near_duplicates(
    numbered, monkeypatch
):
    template = corpus.generate_text("template", 200)
    confirm = near_duplicates._confirm
    comparison_counts = []
    texts = [f"{template} {corpus.generate_text(seed, 36)}" for seed in range(300)]
    texts += [corpus.apply_random_edits(texts[7], 2, 0)]

    def confirm_spy(candidates, rule):
        comparison_counts.append(candidates.selectExpr("sum(size(hosts))").first()[0])
        return confirm(candidates, rule)

    monkeypatch.setattr(near_duplicates, "_confirm", confirm_spy)
    groups = near_duplicates.near_duplicate_groups(
        numbered(texts), SimilarityConfig(block_bytes=8000, crowd_groups=4)
    )
    assert rows(groups) == expected_groups(texts, 5) and comparison_counts[0] < 4 * len(
        texts
    )


def test_collision_counts_at_threshold_are_binomial():
    rule = SimilarityConfig(shingle_words=1).rule()
    texts = [
        " ".join(f"{pair}-{word}" for word in range(n))
        for pair in range(2000)
        for n in (40, 50)
    ]
    postings = np.array(minhash.sketch(pa.array(texts), rule)["postings"].to_pylist())
    collisions = (postings[::2] == postings[1::2]).sum(axis=1)
    assert collisions.mean() == pytest.approx(0.8 * rule.n_hashes, rel=0.01)
    assert collisions.var() == pytest.approx(0.8 * 0.2 * rule.n_hashes, rel=0.15)
    assert collisions.min() >= rule.min_collisions > rule.n_hashes / 2


def test_deduplication_keeps_one_row_per_group(table, odd_docs):
    duplicates = [
        (77, corpus.apply_random_edits(corpus.generate_text("one"), 1, 0)),
        (None, corpus.generate_text("other")),
        (3, "WORD"),
    ]
    docs = odd_docs.unionByName(
        table(duplicates, corpus.TEXT_SCHEMA), allowMissingColumns=True
    )
    deduped = near_duplicates.drop_near_duplicates(docs)
    assert deduped.dtypes == docs.dtypes
    assert Counter(
        (doc_id, (text or "").lower())
        for doc_id, text in rows(deduped, "doc_id", "text")
    ) == Counter(
        (doc_id, (text or "").lower())
        for doc_id, text, *_ in corpus.edge_case_rows()[:-1]
    )


def test_handles_null_and_duplicate_ids(odd_docs):
    actual = rows(near_duplicates.near_duplicate_groups(odd_docs))
    assert Counter(actual) == Counter(
        (i, len(shingles(text, 5)), i, True) for i, text, *_ in corpus.edge_case_rows()
    )


def test_handles_empty_input(no_docs):
    assert rows(near_duplicates.drop_near_duplicates(no_docs)) == []


def test_connected_components_of_chain_star_and_loops(table):
    edges = (
        [(n, n + 1) for n in range(40)]
        + [(100, n) for n in range(101, 160)]
        + [(200, 200), (101, 100)]
    )
    labels = dict(rows(connected_components(table(edges, "a bigint, b bigint"))))
    roots = components(labels, edges)
    assert len(labels) == 102 and len(set(labels.values())) == 3
    assert all(roots[node] == roots[label] for node, label in labels.items())


@pytest.mark.parametrize(
    "settings",
    [{"threshold": 0}, {"shingle_words": 0}, {"threshold": 0.1, "n_hashes": 8}],
)
def test_rejects_invalid_config(settings):
    with pytest.raises(ValueError):
        SimilarityConfig(**settings).rule()
