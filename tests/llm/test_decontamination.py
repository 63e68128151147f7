"""Test benchmark contamination search against edit distances from the full dynamic programming table."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from matinee.llm import benchmark_index, decontamination
from matinee.llm.kernels import bloom, cgk
from matinee.llm.tables import SCHEMAS
from tests.compare import rows
from tests.llm import corpus

BENCHMARK_ITEMS = [
    corpus.generate_text(f"item {n}", n) for n in (*range(5, 66, 3), 90, 200, 700)
]


def edit_distances_by_end(item, passage) -> list[int]:
    row = [0] * (len(passage) + 1)
    for i, item_word in enumerate(item, 1):
        prev_row, row = row, [i]
        for j, word in enumerate(passage):
            row.append(
                min(prev_row[j] + (word != item_word), prev_row[j + 1] + 1, row[-1] + 1)
            )
    return row


def normalize_words(text: str) -> list[str]:
    return text.lower().replace(".", "").split()


@pytest.fixture(scope="module")
def benchmark(table):
    edge_cases = [
        (100, None),
        (101, ""),
        (102, "?!"),
        (3, BENCHMARK_ITEMS[3]),
        (None, corpus.generate_text("unnamed", 20)),
    ]
    return table([*enumerate(BENCHMARK_ITEMS), *edge_cases], SCHEMAS["benchmark"])


@settings(max_examples=500, deadline=None, derandomize=True, database=None)
@given(st.text("abc", min_size=1, max_size=80), st.text("abcd", max_size=100))
def test_bit_parallel_edit_distance_matches_reference(item, passage):
    distances = edit_distances_by_end(item, passage)
    assert cgk.find_best_match_end(item, passage) == (
        min(distances),
        distances.index(min(distances)),
    )


@pytest.mark.parametrize(
    "edit_rate, recall", [(0, 1), (0.1, 0.99), (0.2, 0.95), (0.3, 0.9)]
)
def test_recall_and_exact_distances(edit_rate, recall):
    injected = [
        item
        for item in range(len(BENCHMARK_ITEMS))
        for _ in range(20 if item < 22 else 2)
    ]
    texts = [
        f"{corpus.generate_text(n, n % 9)} {corpus.apply_random_edits(BENCHMARK_ITEMS[item], int(edit_rate * len(normalize_words(BENCHMARK_ITEMS[item]))), n)} "
        + corpus.generate_text(f"after {n}", n % 7)
        for n, item in enumerate(injected)
    ]
    actual = cgk.find_items(
        cgk.build_index(pa.array(BENCHMARK_ITEMS), 0.2, 0.95, 5), pa.array(texts)
    )
    actual = {
        (text_idx, item, edits)
        for text_idx, matches in enumerate(actual)
        for item, edits, _, _ in matches
    }
    best_matches = (
        (
            n,
            item,
            min(
                edit_distances_by_end(
                    normalize_words(BENCHMARK_ITEMS[item]), normalize_words(texts[n])
                )
            ),
        )
        for n, item in enumerate(injected)
    )
    expected = {
        match
        for match in best_matches
        if match[2] <= len(normalize_words(BENCHMARK_ITEMS[match[1]])) // 5
    }
    assert actual <= expected and len(actual) >= recall * len(expected)


@pytest.mark.parametrize(
    "removed, added", [(1, 0), (1, 1), (0, 1)], ids=["deleted", "replaced", "inserted"]
)
def test_recall_at_max_edits_for_each_edit_type(removed, added):
    rng, texts = random.Random(0), []
    for item in BENCHMARK_ITEMS[:21] * 25:
        words = item.split()
        for _ in range(len(words) // 5):
            pos = rng.randrange(len(words))
            words[pos : pos + removed] = [f"x{rng.randrange(10**9)}"] * added
        texts.append(
            " ".join(
                [
                    corpus.generate_text(len(texts), 9),
                    *words,
                    corpus.generate_text(-len(texts) - 1000, 20),
                ]
            )
        )
    matches = cgk.find_items(
        cgk.build_index(pa.array(BENCHMARK_ITEMS), 0.2, 0.95, 1), pa.array(texts)
    )
    assert sum(map(bool, matches)) >= 0.94 * len(texts)


def test_matches_short_items_and_scripts_without_spaces(table, numbered):
    question = "一个水池有两个进水管，单独打开甲管需要六小时注满，问乙管需要几小时？"
    items = table(
        [(1, "Who wrote Moby Dick?"), (2, question), (3, "Zeugma"), (4, "ภาษาไทย𠮷")],
        SCHEMAS["benchmark"],
    )
    texts = [
        "So who wrote Moby-Dick, then?",
        f"例如{question}答",
        question.replace("六", "八").replace("，", ", "),
    ]
    texts += ["a zeugma", "xภาษาไทย𠮷x", "who wrote Moby", question[:20], "zeugmas"]
    assert rows(decontamination.find_contamination(numbered(texts), items)) == [
        (0, 1, 0, 3, 22),
        (1, 2, 0, 2, 1 + len(question)),
        (2, 2, 1, 0, len(texts[2]) - 1),
        (3, 3, 0, 2, 8),
        (4, 4, 0, 1, 9),
    ]


def test_matches_ignore_case_and_punctuation_and_use_code_point_offsets(
    numbered, benchmark
):
    reformatted = BENCHMARK_ITEMS[5].upper().replace(" ", ",\n— ").rstrip(".")
    long_text = corpus.EDGE_CASE_TEXTS[-1]
    shuffled = " ".join(random.Random(0).sample(BENCHMARK_ITEMS[9].split(), 32))
    half = BENCHMARK_ITEMS[9][: len(BENCHMARK_ITEMS[9]) // 2]
    texts = [
        f"İé😀 “{reformatted}” end",
        f"{BENCHMARK_ITEMS[3]} {long_text} {BENCHMARK_ITEMS[3]}",
        shuffled,
        half,
        BENCHMARK_ITEMS[9][len(half) :],
    ]
    assert rows(decontamination.find_contamination(numbered(texts), benchmark)) == [
        (0, 5, 0, 5, 5 + len(reformatted)),
        (1, 3, 0, 0, len(BENCHMARK_ITEMS[3]) - 1),
        (1, 3, 0, len(texts[1]) - len(BENCHMARK_ITEMS[3]), len(texts[1]) - 1),
    ]


def test_bloom_filter_has_no_false_negatives_and_few_false_positives():
    inserted, absent = np.random.default_rng(0).integers(
        2**64, size=(2, 100_000), dtype=np.uint64
    )
    slots = np.zeros(bloom.compute_slot_count(len(inserted), 2**30), np.uint64)
    for slot, mask in bloom.iter_slot_masks(inserted, len(slots)):
        np.bitwise_or.at(slots, slot, mask)
    assert (
        bloom.contains(slots, inserted).all()
        and bloom.contains(slots, absent).mean() < 0.002
    )


@pytest.mark.parametrize(
    "limit, group_rows, n_shares",
    [(270_000, 10**5, 1), (15_000, 20, 2)],
    ids=["roomy", "tight"],
)
def test_benchmark_over_broadcast_limit_gives_same_matches_in_one_scan(
    spark, table, benchmark, set_limits, monkeypatch, limit, group_rows, n_shares
):
    edited = [
        f"{corpus.generate_text(n, 9)} {corpus.apply_random_edits(item, len(normalize_words(item)) // 6, n)}"
        for n, item in enumerate(BENCHMARK_ITEMS)
    ]
    texts = [
        *BENCHMARK_ITEMS,
        *edited,
        " é😀 ".join(BENCHMARK_ITEMS),
        *corpus.EDGE_CASE_TEXTS,
        *[BENCHMARK_ITEMS[9]] * 30,
    ]
    docs = table(
        [*enumerate(texts), *[(None, corpus.generate_text("unnamed", 20))] * 2],
        corpus.TEXT_SCHEMA,
    )
    expected = rows(decontamination.find_contamination(docs, benchmark))
    rows_read = spark.sparkContext.accumulator(0)
    filter_sizes = []
    broadcast_filter = benchmark_index._broadcast_filter

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    def broadcast_filter_spy(*args):
        broadcast = broadcast_filter(*args)
        filter_sizes.append(broadcast.value.nbytes)
        return broadcast

    monkeypatch.setattr(benchmark_index, "_broadcast_filter", broadcast_filter_spy)
    monkeypatch.setattr(benchmark_index, "BATCH_BYTES", limit // 4)
    set_limits(group_rows, limit)
    actual = rows(
        decontamination.find_contamination(
            docs.mapInArrow(count_rows, docs.schema), benchmark
        )
    )
    assert actual == expected and {
        (item, item, 0) for item in range(len(BENCHMARK_ITEMS))
    } <= {match[:3] for match in actual}
    assert (
        rows_read.value == docs.count()
        and len(filter_sizes) > n_shares
        and max(filter_sizes) <= limit
    )


def test_join_based_search_handles_empty_docs_and_items_without_words(
    table, odd_docs, no_docs, benchmark, set_limits
):
    set_limits(broadcast_bytes=100_000)
    assert rows(decontamination.find_contamination(no_docs, benchmark)) == []
    assert (
        rows(
            decontamination.find_contamination(
                odd_docs, table([(1, "?!"), (2, None)], SCHEMAS["benchmark"])
            )
        )
        == []
    )


def test_flags_contamination_per_row_not_per_doc_id(table, odd_docs, benchmark):
    leaks = [
        (-5, BENCHMARK_ITEMS[7]),
        (None, corpus.generate_text("unnamed", 20)),
        (50, f"{BENCHMARK_ITEMS[9]} {BENCHMARK_ITEMS[8]}"),
        (50, BENCHMARK_ITEMS[1]),
    ] * 2
    docs = odd_docs.unionByName(
        table(leaks, corpus.TEXT_SCHEMA), allowMissingColumns=True
    )
    flagged = decontamination.flag_contaminated(docs, benchmark)
    assert flagged.count() == docs.count()
    assert rows(flagged.filter("contaminated"), "doc_id", "closest_item", "edits")[
        ::2
    ] == [
        (None, None, 0),
        (-5, 7, 0),
        (50, 1, 0),
        (50, 8, 0),
    ]
    assert (
        decontamination.drop_contaminated(docs, benchmark).collect()
        == odd_docs.collect()
    )


def test_empty_tables(table, odd_docs, no_docs, benchmark):
    assert rows(decontamination.flag_contaminated(no_docs, benchmark)) == []
    assert (
        decontamination.drop_contaminated(
            odd_docs, table([], SCHEMAS["benchmark"])
        ).count()
        == odd_docs.count()
    )
