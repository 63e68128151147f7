"""Test the toxicity classifier on held-out texts. The toxic words are synthetic."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from matinee.llm import toxicity
from matinee.llm.kernels import ftrl
from matinee.llm.kernels.texts import tokenize_alphanumeric, hash_stems
from tests.compare import rows
from tests.llm import corpus

LABEL_SCHEMA = "doc_id bigint, toxic int"


def generate_labelled_text(seed: int) -> tuple[str, int]:
    """Return a text and its toxicity label.

    Toxic texts contain a trigger unigram, bigram or skip-gram. Non-toxic texts contain the
    bigram and skip-gram words too far apart to match.
    """
    rng = random.Random(seed)
    parts = [corpus.generate_text(f"{seed} {part}", 12) for part in range(5)]
    if seed % 3:
        return (
            " ".join(
                f"{part} {word}"
                for part, word in zip(parts, ["away", "go", "fool", "you", ""])
            ),
            0,
        )
    return (
        f"{parts[0]} {rng.choice(['ZORK!', 'go away', f'you w{seed} fool'])} {' '.join(parts[1:])}",
        1,
    )


@pytest.fixture(scope="module")
def examples(table):
    return table(
        [generate_labelled_text(seed) for seed in range(900)], "text string, toxic int"
    )


@pytest.fixture(scope="module")
def model(examples):
    return toxicity.fit_toxicity(examples)


def test_learns_unigrams_bigrams_and_skip_grams_with_sparse_weights(model, numbered):
    texts, labels = zip(*map(generate_labelled_text, range(1000, 1300)))
    assert rows(
        toxicity.score_toxicity(numbered(texts), model), "doc_id", "predicted"
    ) == list(enumerate(labels))
    assert len(model.features) < 100


def test_detects_unseen_variants_of_toxic_word(table, numbered):
    texts = [
        f"{corpus.generate_text(seed, 40)} {'зорный' if seed % 3 else 'зоркий'}{seed}"
        for seed in range(180)
    ]
    examples = table(
        [(text, int(seed % 3 == 0)) for seed, text in enumerate(texts[:150])],
        "text string, toxic int",
    )
    scored_df = toxicity.score_toxicity(
        numbered(texts[150:]), toxicity.fit_toxicity(examples)
    )
    assert rows(scored_df, "doc_id", "predicted") == [
        (seed, int(seed % 3 == 0)) for seed in range(30)
    ]


def test_stems_are_truncated_at_code_point_boundaries():
    (stems,) = hash_stems(
        tokenize_alphanumeric(pa.array(["Ärgerlich né", "", "日本語の文章 x"])), [4]
    )
    assert np.array_equal(
        stems, tokenize_alphanumeric(pa.array(["ärge né 日本語の x"])).hashes
    )


def test_toxic_word_at_end_of_long_text_increases_score(model, numbered):
    text = corpus.generate_text("long", 20_000)
    clean_row, toxic_row = rows(
        toxicity.score_toxicity(numbered([text, f"{text} zork"]), model),
        "doc_id",
        "score",
    )
    assert toxic_row[1] > 2 * clean_row[1]


def test_model_is_independent_of_partitioning_and_duplicates(model, examples):
    refitted_model = toxicity.fit_toxicity(examples.union(examples).repartition(7))
    assert np.array_equal(refitted_model.features, model.features)
    np.testing.assert_allclose(refitted_model.weights, model.weights)


def reference_fit(
    examples: list[tuple[str, int]], config: ftrl.FtrlConfig
) -> tuple[dict, float]:
    """Fit FTRL-Proximal following Algorithm 1 of the paper, with one dictionary entry per feature."""
    texts, labels = zip(*sorted(examples))
    doc_features = [
        (row.tolist(), value) for row, value in ftrl.features(pa.array(texts))
    ]
    counts = [
        Counter(
            f for (row, _), y in zip(doc_features, labels) if y == label for f in row
        )
        for label in (0, 1)
    ]
    vocabulary = {f for f, n in (counts[0] + counts[1]).items() if n > 1}
    class_totals = [
        sum(class_counts[f] for f in vocabulary) + 1 for class_counts in counts
    ]
    smoothed_counts = {
        f: [
            class_counts[f] * sum(class_totals) / total + 2
            for class_counts, total in zip(counts, class_totals)
        ]
        for f in vocabulary
    }
    scale = {
        f: abs(math.log(positive / negative)) / 3
        for f, (negative, positive) in smoothed_counts.items()
    }
    z = defaultdict(float)
    n = defaultdict(float)
    rng = np.random.default_rng(config.seed)
    intercept = math.log((sum(labels) + 0.5) / (len(labels) - sum(labels) + 0.5))

    def compute_weight(f: int, epoch: int) -> float:
        soft_thresholded = math.copysign(max(abs(z[f]) - config.l1 * epoch, 0), -z[f])
        return soft_thresholded / (
            (config.beta + math.sqrt(n[f])) / config.alpha + config.l2 * epoch
        )

    for epoch in range(1, config.epochs + 1):
        for index in rng.permutation(len(texts)):
            x = {
                f: scale[f] * doc_features[index][1]
                for f in doc_features[index][0]
                if f in vocabulary
            }
            w = {f: compute_weight(f, epoch) for f in x}
            error = (
                1 / (1 + math.exp(-intercept - sum(w[f] * x[f] for f in x)))
                - labels[index]
            )
            for f in x:
                z[f] += (
                    error * x[f]
                    - (math.sqrt(n[f] + (error * x[f]) ** 2) - math.sqrt(n[f]))
                    / config.alpha
                    * w[f]
                )
                n[f] += (error * x[f]) ** 2
            n["intercept"] += error**2
            intercept -= (
                config.alpha / (config.beta + math.sqrt(n["intercept"])) * error
            )
    return {
        f: compute_weight(f, config.epochs) * scale[f]
        for f in vocabulary
        if compute_weight(f, config.epochs)
    }, intercept


@pytest.mark.parametrize("max_bytes", [100_000, 2**25])
def test_weights_and_scores_match_reference_fit_on_training_sample(
    examples, numbered, max_bytes
):
    sample = rows(toxicity.sample_training_data(examples, max_bytes))
    fitted_model = toxicity.fit_toxicity(examples, max_bytes=max_bytes)
    assert (
        len(sample) == 900
        or 0.98 * max_bytes < sum(len(text) + 100 for text, _ in sample) <= max_bytes
    )
    weights, intercept = reference_fit(sample, ftrl.FtrlConfig())
    assert dict(
        zip(fitted_model.features.tolist(), fitted_model.weights)
    ) == pytest.approx(weights, abs=1e-7)
    texts = [generate_labelled_text(seed)[0] for seed in range(1000, 1020)]
    margins = [
        intercept + value * sum(weights.get(f, 0) for f in row)
        for row, value in ftrl.features(pa.array(texts))
    ]
    scores = [
        score
        for _, score in rows(
            toxicity.score_toxicity(numbered(texts), fitted_model), "doc_id", "score"
        )
    ]
    assert scores == pytest.approx(
        [1 / (1 + math.exp(-margin)) for margin in margins], abs=1e-7
    )


def test_weights_minimize_proximal_objective():
    config = ftrl.FtrlConfig(alpha=0.5, l1=0.3, l2=0.2)
    grid = np.linspace(-3, 3, 60_001)
    for z, norm in [(0.2, 1.0), (-2.0, 0.5), (4.0, 3.0)]:
        curvature = (config.beta + norm) / config.alpha + 2 * config.l2
        optimal_weight = grid[
            np.argmin(z * grid + 2 * config.l1 * np.abs(grid) + curvature / 2 * grid**2)
        ]
        assert ftrl.proximal_weights(
            np.array(z), np.array(norm), config, epoch=2
        ) == pytest.approx(optimal_weight, abs=1e-4)


def test_features_do_not_cross_document_boundaries():
    doc_features = [
        row.tolist()
        for row, _ in ftrl.features(pa.array(["a b c", "", "d", "A, b; c!"]))
    ]
    assert (
        list(map(len, doc_features)) == [6, 0, 1, 6]
        and doc_features[0] == doc_features[3]
    )


def test_edge_case_rows_are_scored_and_pass_through_unchanged(model, odd_docs):
    scored_rows = rows(
        toxicity.score_toxicity(odd_docs, model), "text", "score", "predicted"
    )
    assert len(scored_rows) == len(corpus.edge_case_rows()) and all(
        0 < score < 0.3 and not is_toxic for _, score, is_toxic in scored_rows
    )
    assert scored_rows[0][1] == pytest.approx(ftrl.stable_sigmoid(model.intercept))
    assert toxicity.drop_toxic(odd_docs, model).collect() == odd_docs.collect()


def test_handles_edge_case_labels_and_respects_max_labels(table, numbered):
    docs = numbered(["a", "b", None, "d", "e"])
    labels = table(
        [(0, 0), (0, 1), (1, None), (None, 1), (2, 0), (3, 7), (4, 1), (9, 1)],
        LABEL_SCHEMA,
    )
    assert rows(toxicity.get_labelled_examples(docs, labels)) == [
        (None, 0),
        ("a", 1),
        ("e", 1),
    ]
    assert (
        toxicity.get_labelled_examples(
            docs, labels.filter("doc_id < 9"), max_labels=2
        ).count()
        == 2
    )


@pytest.mark.parametrize(
    "labels, flagged", [([], 0), ([(1, 0), (3, 0)], 0), ([(0, 1), (3, 1)], 1)]
)
def test_empty_or_single_class_labels_give_constant_prediction(
    table, odd_docs, no_docs, labels, flagged
):
    model = toxicity.fit_toxicity(
        toxicity.get_labelled_examples(odd_docs, table(labels, LABEL_SCHEMA))
    )
    assert set(rows(toxicity.score_toxicity(odd_docs, model), "predicted")) == {
        (flagged,)
    }
    assert rows(toxicity.score_toxicity(no_docs, model)) == []
