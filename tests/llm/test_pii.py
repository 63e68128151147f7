"""Test PII detection and masking. All addresses, numbers, names and credentials are synthetic."""

import itertools
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from matinee.llm import pii
from matinee.llm.kernels import crf, patterns
from matinee.llm.pii_examples import generate_synthetic_examples
from tests.compare import rows
from tests.llm import corpus

FRAGMENTS = [
    *"a@.-+ ()_é",
    "0",
    "25",
    "256",
    "1.2.3",
    "b.c",
    "4111 1111 1111 1111",
    "+1 555",
    "0100123",
    "٣",
]


def passes_luhn(digits: str) -> bool:
    return (
        sum(
            int(c)
            for pos, digit in enumerate(digits[::-1])
            for c in str(int(digit) * (1 + pos % 2))
        )
        % 10
        == 0
    )


def reference_spans(text: str) -> list[tuple]:
    rules = {
        "email": (
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda match, digits: True,
        ),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda match, digits: max(map(int, match.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda match, digits: 14 <= len(digits) <= 19 and passes_luhn(digits),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda match, digits: 10 <= len(digits) <= 15,
        ),
    }
    matches = (
        (kind, match, check)
        for kind, (pattern, check) in rules.items()
        for match in re.finditer(pattern, text)
    )
    return [
        (kind, *match.span())
        for kind, match, check in matches
        if check(match[0], re.sub("[^0-9]", "", match[0]))
    ]


@pytest.fixture(scope="module")
def tagger(spark):
    return pii.fit_tagger(pii.create_synthetic_examples_df(spark))


@settings(max_examples=1000, deadline=None, derandomize=True, database=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=16).map("".join))
def test_linear_time_patterns_match_reference_regexes(text):
    assert list(patterns.find_pattern_spans(text)) == reference_spans(text)


def test_long_character_runs_match_in_linear_time():
    text = f"{'a' * 10**6} @ {'1' * 10**6} . {'0' * 10**5}1.2.3.4"
    assert [kind for kind, _, _ in patterns.find_pattern_spans(text)] == ["ip"]


@pytest.mark.parametrize("lead", [0.0, 4.0])
def test_crf_decoding_and_marginals_match_brute_force(lead):
    rng = np.random.default_rng(0)
    lengths = np.array([3, 1, 6, 2, 6])
    scores = 3 * rng.normal(size=(lengths.sum(), 3)) + [lead, 0, 0]
    transitions = rng.normal(size=(3, 3))
    best_path = []
    marginals = np.zeros_like(scores)
    transition_counts = np.zeros((3, 3))
    for tokens in np.split(np.arange(len(scores)), np.cumsum(lengths)[:-1]):
        paths = list(itertools.product(range(3), repeat=len(tokens)))
        weights = np.exp(
            [
                scores[tokens, path].sum() + transitions[(0, *path), (*path, 0)].sum()
                for path in paths
            ]
        )
        best_path += [*paths[weights.argmax()], 0]
        for path, prob in zip(paths, weights / weights.sum()):
            marginals[tokens, path] += prob
            np.add.at(transition_counts, ((0, *path), (*path, 0)), prob)
    for actual, expected in zip(
        crf.marginals(scores, transitions, lengths), (marginals, transition_counts)
    ):
        np.testing.assert_allclose(actual, expected)
    is_break = np.insert(np.zeros(len(scores), bool), np.cumsum(lengths), True)
    assert (
        crf.decode(
            np.insert(scores, np.cumsum(lengths), [0, 9, 9], axis=0),
            transitions,
            is_break,
        ).tolist()
        == best_path
    )


def test_precision_and_recall_on_held_out_examples(tagger):
    texts, spans = zip(*generate_synthetic_examples(1000, seed=7))
    actual = set(crf.tag(tagger, pa.array(texts)))
    expected = {
        (line, *span) for line, line_spans in enumerate(spans) for span in line_spans
    }
    assert len(actual & expected) >= 0.95 * max(len(actual), len(expected))


# Handwritten sentences with fictional people and numbers. Each PII span is annotated as [kind|text].
ANNOTATED_TEXT = """
Please send the report to [name|John Smith] before Friday.
Dear [name|Alice Johnson], thank you for your order.
Dr. [name|Watson] examined the patient twice.
We spoke with Mrs. [name|Okafor] about the lease.
The talk by Prof. [name|Ingrid Halvorsen] starts at noon.
[name|Maria Fernandez] and [name|Pierre Dubois] wrote the appendix.
Hello, my name is [name|Tobias Lindqvist] and I need help.
The contract was signed by [name|Emily Carter-Reed] in spring.
Yesterday [name|David Miller] moved to a new office.
Ask Mr. [name|Brandt] whether the parcel arrived.
You can call [phone|555-010-0142] after six.
Our fax: [phone|(555) 010-0177] is rarely checked.
The form lists [national_id|000-12-3456] as the number on file.
Log in with password: [secret|hunter422] and change it.
Mail [email|kim.lee@example.org] for a quote.
The United Nations met in New York on 2021-03-04.
Dear Customer, version 2.4 of Acme Studio costs $25.99.
The Pacific Ocean covers about 165,250,000 square kilometres.
Chapter Seven explains how Linear Algebra is used.
"""


def test_precision_and_recall_per_pii_type_on_handwritten_sentences(tagger):
    lines = ANNOTATED_TEXT.strip().splitlines()
    span_pattern = r"\[(\w+)\|(.*?)]"
    texts = [re.sub(span_pattern, r"\2", line) for line in lines]
    expected = {
        (row, *span)
        for row, line in enumerate(lines)
        for span in re.findall(span_pattern, line)
    }
    actual = {
        (row, kind, texts[row][start:end])
        for row, kind, start, end in crf.tag(tagger, pa.array(texts))
    }
    assert actual <= expected
    for kind, n_expected in Counter(kind for _, kind, _ in expected).items():
        assert sum(span[1] == kind for span in actual) >= 0.9 * n_expected, kind


def test_windowed_tagging_of_long_text_gives_same_spans(tagger, monkeypatch):
    text = pa.array(
        [" ".join(line for line, _ in generate_synthetic_examples(1500, seed=8))]
    )
    expected = crf.tag(tagger, text)
    monkeypatch.setattr(crf, "SLICE_BYTES", 2**13)
    assert len(expected) > 1000 and crf.tag(tagger, text) == expected


def test_detection_combines_tagger_and_pattern_spans(tagger, numbered):
    text = "😀 Ask Dr. Zoë Quill, ann@example.org or (555) 010-0199.\n"
    text += 'token = "0a1b2c3d4e5f6a7b8c" +4111111111111111, 1.2.3.4'
    ((spans,),) = rows(pii.detect_pii(numbered([text]), tagger), "spans")
    assert [
        (kind, text[start:end], certain) for kind, start, end, certain in spans
    ] == [
        ("name", "Zoë Quill", False),
        ("email", "ann@example.org", True),
        ("phone", "(555) 010-0199", False),
        ("secret", "0a1b2c3d4e5f6a7b8c", False),
        ("card", "4111111111111111", True),
        ("ip", "1.2.3.4", True),
    ]


def test_masking(tagger, numbered):
    long_line = corpus.generate_text("line", 20_000)
    non_pii_text = "Version 2.0 of New Plan came out on 2021-03-04 for $25.99."
    masked = {
        "Call +1 (555) 010-0199, or 555-010-0123.": "Call [PHONE], or [PHONE].",
        "né 10.0.0.1@example.org é": "né [EMAIL] é",
        f"{long_line} SSN: 000-12-3456": f"{long_line} SSN: [NATIONAL_ID]",
        non_pii_text: non_pii_text,
    }
    assert rows(pii.mask_personal_data(numbered(masked), tagger)) == list(
        enumerate(masked.values())
    )


def test_edge_case_rows_are_unchanged(tagger, odd_docs, no_docs):
    assert rows(pii.detect_pii(odd_docs, tagger), "spans") == [([],)] * len(
        corpus.edge_case_rows()
    )
    assert pii.mask_personal_data(odd_docs, tagger).collect() == odd_docs.collect()
    assert rows(pii.mask_personal_data(no_docs, tagger)) == []


@pytest.mark.parametrize(
    "n_lines, expected", [(0, "a B-1234 [EMAIL]"), (200, "a [BADGE] [EMAIL]")]
)
def test_training_on_custom_examples(table, numbered, n_lines, expected):
    lines = [
        (f"{'é ' * (n % 4)}B-{1000 + n} {corpus.generate_text(n, n % 5)}", 2 * (n % 4))
        for n in range(n_lines)
    ]
    lines = [(text, [("badge", start, start + 6)]) for text, start in lines]
    lines += [
        (None, None),
        ("", []),
        ("odd", [None, (None, 0, 1), ("badge", None, 2), ("badge", 50, 60)]),
    ][:n_lines]
    tagger = pii.fit_tagger(table(lines, pii.EXAMPLE_SCHEMA))
    assert rows(
        pii.mask_personal_data(numbered(["a B-1234 x@example.org"]), tagger)
    ) == [(0, expected)]
