"""Test quality metrics against reference implementations, and quality filtering on synthetic low-quality text."""

import random
import re
import unicodedata
from collections import Counter

import numpy as np
import pytest

from matinee.llm import quality
from matinee.sources.scratch import materialize
from tests.compare import rows
from tests.llm import corpus

LETTERS = {"aa": "abcdefghijklmnop", "bb": "zyxwvutsrqäöüßéñ"}
SCHEMA = "doc_id bigint, text string, lang string"
BASE_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def split_words(text: str) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text)


def reference_base_metrics(text: str) -> tuple:
    words = split_words(text)
    lines = [line for line in text.split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeated = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols, failed = sum(map(text.count, "#*$%&|<>")), len(
        words
    ) < 50 or 100 * n_repeated > 50 * len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )


def jensen_shannon_distance(counts: list[int], reference: list[float]) -> float:
    p = np.array(counts) / sum(counts)
    q = np.array(reference)
    entropies = [
        -(probs[probs > 0] * np.log2(probs[probs > 0])).sum()
        for probs in ((p + q) / 2, p, q)
    ]
    return np.sqrt(entropies[0] - (entropies[1] + entropies[2]) / 2)


def character_bin(character: str) -> str:
    explicit_bins = {"space": " \t\n\x0b\x0c\r", "symbol": "#*$%&|<>", "outcry": "!?"}
    category_bins = {
        "Lu": "capital",
        "Lt": "capital",
        "L": "small",
        "M": "small",
        "P": "punctuation",
        "N": "digit",
    }
    category = unicodedata.category(character)
    fallback_bin = category_bins.get(category, category_bins.get(category[0], "other"))
    return next(
        (name for name, members in explicit_bins.items() if character in members),
        fallback_bin,
    )


@pytest.fixture(scope="module")
def references(table):
    clean_rows = [
        (seed, corpus.generate_text(seed, 200, letters), lang)
        for lang, letters in LETTERS.items()
        for seed in range(12)
    ]
    noisy_rows = [
        (99, "### $$$ " * 40, "aa"),
        (98, None, "aa"),
        (97, "123", "digits"),
        (96, None, None),
    ]
    return materialize(
        quality.build_language_references(
            table(clean_rows + noisy_rows, SCHEMA), n_common_words=8
        )
    )


def test_references_contain_common_words_and_ignore_outliers(references):
    by_lang = {row.lang: row for row in references.collect()}
    assert {lang: set(row.common) for lang, row in by_lang.items()} == {
        lang: {letters[i : i + 2] for i in range(8)}
        for lang, letters in LETTERS.items()
    }
    assert (
        by_lang["aa"].n_words == 12 * 200 + 80
        and by_lang["aa"].character_shares[quality.CHARACTER_BINS.index("symbol")]
        < 1e-5
    )
    assert (
        sum(by_lang["aa"].word_shares)
        == pytest.approx(1)
        == sum(by_lang["aa"].character_shares)
    )


def test_base_metrics_match_reference_implementation(
    table, odd_docs, references, either_plan
):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(["a ", "b ", "A ", "ab", "\n", "\r", "#", "😀 "], k=n))
        for n in range(0, 400, 3)
    ]
    texts += [
        f"{corpus.generate_text(1, 25)} {corpus.generate_text(2, n)} {corpus.generate_text(1, 25)}"
        for n in (49, 50, 51)
    ]
    docs = odd_docs.unionByName(
        table([(0, text, "aa") for text in texts], SCHEMA), allowMissingColumns=True
    )
    results = rows(
        quality.evaluate_quality(docs, references), "text", "kept", *BASE_COLUMNS
    )
    assert len(results) == len(texts) + len(corpus.edge_case_rows())
    for text, is_kept, *metrics in results:
        assert tuple(metrics) == reference_base_metrics(text or "") and is_kept in (
            False,
            not metrics[-1],
        )


def test_distances_match_reference_implementation(table, references):
    reference = references.where("lang = 'aa'").first()
    quality_df = quality.evaluate_quality(
        table([(0, text, "aa") for text in corpus.EDGE_CASE_TEXTS], SCHEMA), references
    )
    for text, *distances in rows(
        quality_df, "text", "character_distance", "word_distance"
    ):
        bin_counts, word_counts = Counter(map(character_bin, text or "")), Counter(
            split_words(text or "")
        )
        common_counts = [word_counts[word] for word in reference.common]
        assert distances == pytest.approx(
            [
                (
                    jensen_shannon_distance(
                        [bin_counts[name] for name in quality.CHARACTER_BINS],
                        reference.character_shares,
                    )
                    if text
                    else None
                ),
                (
                    jensen_shannon_distance(
                        [*common_counts, word_counts.total() - sum(common_counts)],
                        reference.word_shares,
                    )
                    if word_counts
                    else None
                ),
            ]
        )


def test_keeps_only_documents_close_to_language_reference(table, references):
    text = corpus.generate_text("new", 150)
    foreign_text = corpus.generate_text("new", 150, LETTERS["bb"])
    cases = [
        (text, "aa", True),
        (corpus.generate_text("brief", 50), "aa", True),
        (foreign_text, "bb", True),
        (foreign_text, None, True),
        (foreign_text, "unheard of", True),
        (foreign_text, "aa", False),
        (text.upper(), "aa", False),
        (text.replace(" ", " | "), "aa", False),
        (text.replace(" ", "### "), None, False),
        (" ".join(word for word in text.split() if len(word) > 2), "aa", False),
    ]
    docs = table([(doc_id, *case[:2]) for doc_id, case in enumerate(cases)], SCHEMA)
    assert rows(quality.evaluate_quality(docs, references), "doc_id", "kept") == [
        (n, c[2]) for n, c in enumerate(cases)
    ]
    high_min_count_rules = quality.QualityRules(min_counted=10_000)
    assert quality.evaluate_quality(docs, references, high_min_count_rules).where(
        "kept"
    ).count() == len(cases)


def test_unlabelled_text_uses_own_language_reference_even_for_rare_languages(table):
    alphabets = [
        "".join(map(chr, range(0x4E00 + 16 * n, 0x4E10 + 16 * n))) for n in range(10)
    ]
    labelled_rows = [
        (n, corpus.generate_text(n, 3000 - 100 * n, letters), str(n))
        for n, letters in enumerate(alphabets)
    ]
    unlabelled_df = table(
        [
            (n, corpus.generate_text("new", 150, letters), None)
            for n, letters in enumerate(alphabets)
        ],
        SCHEMA,
    )
    references = quality.build_language_references(table(labelled_rows, SCHEMA))
    assert (
        rows(quality.evaluate_quality(unlabelled_df, references), "kept")
        == [(True,)] * 10
    )


def test_falls_back_to_base_rules_without_references(odd_docs, no_docs):
    empty_references = quality.build_language_references(no_docs)
    assert set(
        rows(
            quality.evaluate_quality(odd_docs, empty_references), "base_failed", "kept"
        )
    ) == {(True, False), (False, True)}
    assert (
        rows(
            quality.evaluate_quality(
                no_docs, quality.build_language_references(odd_docs)
            )
        )
        == []
    )


def test_filtered_plan_avoids_python_udfs_shuffles_and_recomputation(
    odd_docs, references, capsys
):
    quality.evaluate_quality(materialize(odd_docs), references).where("kept").explain()
    plan = capsys.readouterr().out
    assert (
        not re.search("Python|Arrow|Pandas|Exchange hash", plan)
        and plan.count("sort_array") == 1
    )
