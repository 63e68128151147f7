"""Test language identification against a reference PPM coder with escapes and exclusion."""

import math
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from matinee.llm import language
from matinee.llm.kernels import ppm
from tests.compare import rows
from tests.llm import corpus

# Synthetic languages: two share an alphabet but have different stopwords, and the third has its own alphabet.
LETTERS = {"aa": "abcdefghijklmnop", "bb": "ponmlkjihgfedcba", "cc": "äöüßéñαβγδ東京"}
TRAINING_ROWS = [
    (corpus.generate_text(seed, 300, letters), lang)
    for lang, letters in LETTERS.items()
    for seed in range(20)
]
SCHEMA = "text string, lang string"


def byte_contexts(text: str, order: int):
    data = b"\n" * order + text.lower().encode()
    return (
        ([data[pos - n : pos] for n in range(order, -1, -1)], data[pos])
        for pos in range(order, len(data))
    )


def build_reference_coder(texts: list[str], order: int):
    context_counts = defaultdict(Counter)
    for contexts, byte in (
        step for text in texts for step in byte_contexts(text, order)
    ):
        for context in contexts:
            context_counts[context][byte] += 1

    def compute_probability(contexts: list[bytes], byte: int) -> float:
        escape_prob, excluded = 1.0, set()
        for counts in (
            context_counts[context] for context in contexts if context in context_counts
        ):
            total = sum(
                n for symbol, n in counts.items() if symbol not in excluded
            ) + len(counts)
            if byte in counts:
                return escape_prob * counts[byte] / total
            escape_prob, excluded = escape_prob * len(counts) / total, set(counts)
        return escape_prob / (256 - len(excluded))

    return lambda text: -sum(
        math.log2(compute_probability(*step)) for step in byte_contexts(text, order)
    )


@pytest.fixture(scope="module")
def training(table):
    return table(
        [*TRAINING_ROWS, (None, "aa"), ("", "mute"), ("unlabelled", None)], SCHEMA
    )


@pytest.mark.parametrize("order", [0, 4])
def test_code_lengths_and_scores_match_reference(training, numbered, order):
    coders = {
        lang: build_reference_coder(
            [text for text, label in TRAINING_ROWS if label == lang], order
        )
        for lang in LETTERS
    }
    texts = [
        corpus.generate_text("new", n, letters)
        for letters in LETTERS.values()
        for n in (1, 40)
    ] + ["Z?\n\n😀 ab"]
    predictions = language.identify_language(
        numbered(texts), language.fit_language_model(training, order)
    )
    for text, predicted, score, bits in rows(
        predictions, "text", "lang_pred", "score", "bits"
    ):
        lengths = {lang: coder(text) for lang, coder in coders.items()}
        assert bits == pytest.approx(lengths[predicted]) == min(lengths.values())
        assert score == pytest.approx(
            1 / sum(2 ** (bits - length) for length in lengths.values())
        )


def test_model_fit_on_capped_sample_is_exact_normalized_and_accurate(
    training, numbered, monkeypatch
):
    duplicated = training.union(training)
    model = language.fit_language_model(duplicated, max_texts=5)
    sample = rows(language.sample_training_texts(duplicated, 5))
    assert Counter(lang for lang, _ in sample) == {"aa": 5, "bb": 5, "cc": 5, "mute": 1}
    coder = build_reference_coder([text for lang, text in sample if lang == "aa"], 4)
    texts = ["", corpus.generate_text(77), "é", "ab"]
    for window_bytes in (3, 50, 10**6):
        monkeypatch.setattr(ppm, "WINDOW_BYTES", window_bytes)
        assert ppm.compute_code_lengths([model.trees["aa"]], pa.array(texts), 4)[
            :, 0
        ] == pytest.approx(list(map(coder, texts)))
    for context in (b" ab ", b"zzzz", b"\n\n\n\n"):
        nodes = int.from_bytes(b"\x01" + context + b"\x00") + np.arange(256)
        assert np.exp2(
            -ppm.compute_node_bits(model.trees["aa"], nodes)
        ).sum() == pytest.approx(1)
    held_out = {
        corpus.generate_text(seed, 60, letters): lang
        for lang, letters in LETTERS.items()
        for seed in range(100, 130)
    }
    assert (
        dict(
            rows(
                language.identify_language(numbered(held_out), model),
                "text",
                "lang_pred",
            )
        )
        == held_out
    )


def test_oversized_model_raises_instead_of_truncating(training, set_limits):
    set_limits(group_rows=1000, broadcast_bytes=10**6, local_bytes=10_000)
    with pytest.raises(ValueError, match="lower max_texts"):
        language.fit_language_model(training)


def test_handles_edge_case_rows(odd_docs, no_docs):
    model = language.fit_language_model(odd_docs)
    predictions = rows(
        language.identify_language(odd_docs, model), "text", "lang_pred", "score"
    )
    assert (
        len(predictions) == len(corpus.edge_case_rows())
        and rows(language.identify_language(no_docs, model)) == []
    )
    for text, predicted, score in predictions:
        has_letter = any(map(str.isalpha, text or ""))
        assert (
            predicted in ("aa", "bb") and 0.5 <= score <= 1
            if has_letter
            else (predicted, score) == ("und", 0)
        )


def test_tie_breaking_and_empty_model(table, numbered, no_docs):
    tied_model = language.fit_language_model(
        table([("same text", "zz"), ("same text", "yy")], SCHEMA)
    )
    assert rows(
        language.identify_language(numbered(["text"]), tied_model), "lang_pred", "score"
    ) == [("yy", 0.5)]
    empty_model = language.fit_language_model(no_docs)
    assert rows(
        language.identify_language(numbered(["text"]), empty_model),
        "lang_pred",
        "score",
    ) == [("und", 0)]
