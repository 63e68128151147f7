"""Test token counting and sequence packing against the ``tokenizers`` library and reference implementations."""

import itertools
import random
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from matinee.llm import packing, token_counts
from matinee.llm.kernels import bins, tokens
from matinee.llm.kernels.tokens import TokenEncoder
from tests.compare import rows
from tests.llm import corpus

FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85 　'.,!1²éß東😀",
    "  ",
    "'s",
    "'ll",
    "the",
    "A",
    "<|endoftext|>",
    "é",
]
HYPOTHESIS_SETTINGS = settings(
    max_examples=300, deadline=None, derandomize=True, database=None
)


def vocabulary_path(name: str = token_counts.DEFAULT_VOCABULARY) -> Path:
    return Path(token_counts.get_vocabulary_path(name))


def build_reference_encoder(path: Path):
    tokenizer = Tokenizer.from_file(str(path))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def ids_of():
    return build_reference_encoder(vocabulary_path())


@pytest.fixture(scope="module")
def encoder():
    return TokenEncoder(vocabulary_path().read_text(encoding="utf-8"))


def encode_texts(encoder: TokenEncoder, texts: list[str]) -> list[list[int]]:
    batches = encoder.encode(pa.array(texts, pa.string()))
    return [
        ids[start:end].tolist()
        for offsets, ids in batches
        for start, end in itertools.pairwise(offsets)
    ]


@HYPOTHESIS_SETTINGS
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_cached_word_encoding_matches_full_text_encoding(encoder, ids_of, texts):
    assert encode_texts(encoder, texts) == list(map(ids_of, texts))
    assert encoder.count(pa.array(texts)).tolist() == [
        len(ids_of(text)) for text in texts
    ]


def test_encoder_matches_reference_on_all_tokens_and_fast_path_characters(
    encoder, ids_of
):
    tokenizer = Tokenizer.from_file(str(vocabulary_path()))
    texts = tokenizer.decode_batch(
        [[token] for token in range(tokenizer.get_vocab_size())]
    )
    texts += [f"a{c}b 1{c}2 {c}{c} .{c}  {c}" for c in map(chr, range(0x800))]
    assert encode_texts(encoder, texts) == list(map(ids_of, texts))


@pytest.fixture(scope="module")
def word_coders():
    path = vocabulary_path("word_bpe_49k.json")
    return TokenEncoder(path.read_text(encoding="utf-8")), build_reference_encoder(path)


@HYPOTHESIS_SETTINGS
@given(
    st.lists(
        st.lists(st.sampled_from([*FRAGMENTS, *"ΣİK<\u0338S"]), max_size=12).map(
            "".join
        ),
        max_size=4,
    )
)
def test_encoder_matches_reference_when_vocabulary_drops_whitespace(word_coders, texts):
    encoder, reference_encode = word_coders
    assert encode_texts(encoder, texts) == list(map(reference_encode, texts))


def test_special_token_in_text_encodes_to_reserved_id(encoder, ids_of):
    eos = "<|endoftext|>"
    texts = [
        f"{eos}a",
        f"Hello {eos} world",
        f"a\n\n {eos}",
        eos * 2,
        eos[:5],
        eos[5:],
        f"!{eos}?",
    ]
    assert (
        encode_texts(encoder, texts) == list(map(ids_of, texts))
        and ids_of(texts[1])[2] == 50256
    )


def test_cache_eviction_does_not_change_token_ids(encoder, ids_of, monkeypatch):
    monkeypatch.setattr(tokens, "MEMORY_BYTES", 3000)
    for seed in range(6):
        assert encode_texts(encoder, [corpus.generate_text(seed)]) == [
            ids_of(corpus.generate_text(seed))
        ]


def test_unknown_word_boundaries_fall_back_to_full_text_encoding():
    tokenizer = Tokenizer.from_file(str(vocabulary_path()))
    tokenizer.pre_tokenizer.add_prefix_space = True
    texts = [text or "" for text in corpus.EDGE_CASE_TEXTS[:-1]]
    assert encode_texts(TokenEncoder(tokenizer.to_str()), texts) == [
        tokenizer.encode(text).ids for text in texts
    ]


def test_counts_tokens_with_word_bpe_vocabulary(numbered):
    path = vocabulary_path("word_bpe_49k.json")
    texts = corpus.EDGE_CASE_TEXTS[:-1]
    counts_df = token_counts.count_tokens(numbered(texts), str(path))
    assert rows(counts_df, "doc_id", "n_tokens") == list(
        enumerate(map(len, map(build_reference_encoder(path), texts)))
    )


def test_histogram_truncation_stats_and_quantiles_match_numpy(
    odd_docs, ids_of, either_plan
):
    lengths = np.array([len(ids_of(text)) for _, text, *_ in corpus.edge_case_rows()])
    histogram = token_counts.length_histogram(odd_docs)
    assert rows(histogram) == [
        (
            n,
            count,
            (lengths >= n).sum(),
            lengths[lengths >= n].sum(),
            (lengths <= n).mean(),
        )
        + (np.minimum(lengths, n).sum(), len(lengths), lengths.sum())
        for n, count in sorted(Counter(lengths.tolist()).items())
    ]
    limits = [0, 1, 100, int(lengths.max()), 10**10]
    probabilities = [0.0, 0.3, 0.5, 0.99, 1.0]
    assert rows(token_counts.compute_truncation_stats(histogram, limits)) == [
        (
            n,
            (lengths > n).sum(),
            np.minimum(lengths, n).sum(),
            np.maximum(lengths - n, 0).sum(),
        )
        for n in limits
    ]
    quantiles = np.quantile(lengths, probabilities, method="inverted_cdf")
    assert rows(token_counts.length_quantiles(histogram, probabilities)) == list(
        zip(probabilities, quantiles)
    )


def test_empty_input_returns_empty_histogram_and_no_chunks(no_docs):
    assert (
        rows(token_counts.length_histogram(no_docs))
        == rows(packing.pack_chunks(packing.chunk_documents(no_docs)))
        == []
    )


@HYPOTHESIS_SETTINGS
@given(st.lists(st.integers(1, 20), max_size=14))
def test_local_search_converges_to_local_optimum(lengths):
    initial_bins = bins.best_fit_decreasing(lengths, 20)
    refined_bins = bins.refine_packing(initial_bins, 20)
    assert sorted(itertools.chain(*refined_bins)) == sorted(lengths) and len(
        refined_bins
    ) <= len(initial_bins)
    for target, source in itertools.permutations(refined_bins, 2):
        target_sums, source_sums = (
            {sum(c) for n in range(3) for c in itertools.combinations(items, n)}
            for items in (target, source)
        )
        deltas = [
            added - removed
            for removed in target_sums
            for added in source_sums
            if 0 < added - removed <= 20 - sum(target)
        ]
        assert sum(target) <= 20 and not any(
            sum(target) + delta > sum(source) for delta in deltas
        )


def test_local_search_uses_fewer_bins_than_best_fit():
    rng = random.Random(0)
    pairs = [(rng.randint(300, 450), rng.randint(260, 310)) for _ in range(300)]
    exact_fit_lengths = [length for a, b in pairs for length in (a, b, 1024 - a - b)]
    initial_bins = bins.best_fit_decreasing(exact_fit_lengths, 1024)
    assert (
        len(bins.refine_packing(initial_bins, 1024)) - len(pairs)
        < (len(initial_bins) - len(pairs)) / 4
    )


def assert_gapless(packed_df, capacity: int) -> int:
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in rows(
        packed_df, "sequence_id", "offset", "length"
    ):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


def test_packing_plan_contains_every_chunk(odd_docs, ids_of):
    expected = Counter()
    for doc_id, text, *_ in corpus.edge_case_rows():
        ids = np.array(ids_of(text) + [2], "<u4")
        for chunk, (start, end) in enumerate(
            itertools.pairwise([0, *range(len(ids), 0, -1024)[::-1]])
        ):
            expected[doc_id, chunk, start, end - start, zlib.crc32(ids[start:end])] += 1
    plan = packing.pack_chunks(packing.chunk_documents(odd_docs).drop("ids"))
    assert (
        Counter(rows(plan, "doc_id", "piece", "start", "length", "ids_crc32"))
        == expected
    )
    assert (
        assert_gapless(plan, 1024)
        <= sum(chunk[3] for chunk in expected.elements()) // 1024 + 2
    )


def test_documents_round_trip_through_assembled_sequences(numbered, ids_of):
    texts = [corpus.generate_text(seed, 1 + seed % 30) for seed in range(200)]
    packed_df = packing.pack_chunks(
        packing.chunk_documents(numbered(texts), 64, end_id=7), 64, pool_size=100
    )
    sequences = dict(rows(packing.assemble_sequences(packed_df), "sequence_id", "ids"))
    restored = defaultdict(list)
    for doc_id, _, sequence_id, offset, length in rows(
        packed_df, "doc_id", "piece", "sequence_id", "offset", "length"
    ):
        restored[doc_id] += np.frombuffer(sequences[sequence_id], "<u4")[
            offset : offset + length
        ].tolist()
    assert restored == {doc_id: ids_of(text) + [7] for doc_id, text in enumerate(texts)}
    repartitioned_df = packing.chunk_documents(
        numbered(texts).repartition(5), 64, end_id=7
    )
    assert rows(packing.pack_chunks(repartitioned_df, 64, pool_size=100)) == rows(
        packed_df
    )


def test_heavily_duplicated_row_is_distributed_across_pools(table, set_limits):
    set_limits(group_rows=100)
    packed_df = packing.pack_chunks(
        packing.chunk_documents(table([(1, "same")] * 600, corpus.TEXT_SCHEMA)),
        8,
        pool_size=50,
    )
    pool_sizes = Counter(
        sequence_id >> 32 for (sequence_id,) in rows(packed_df, "sequence_id")
    )
    assert pool_sizes.total() == 600 and max(pool_sizes.values()) < 100
    assert_gapless(packed_df, 8)


def test_rejects_chunk_exceeding_sequence_capacity(table):
    with pytest.raises(Exception, match="1 to 8 tokens"):
        packing.pack_chunks(
            table([(1, 0, 9)], "doc_id bigint, piece int, length bigint"), 8
        ).collect()


def min_bin_count(
    lengths: list[int], capacity: int, loads: tuple[int, ...] = ()
) -> int:
    """Return the minimum bin count by brute force, trying every bin for every chunk."""
    if not lengths:
        return len(loads)
    candidates = {
        tuple(sorted((*loads[:i], load + lengths[0], *loads[i + 1 :])))
        for i, load in enumerate((*loads, 0))
    }
    return min(
        min_bin_count(lengths[1:], capacity, candidate)
        for candidate in candidates
        if candidate[-1] <= capacity
    )


def test_small_packings_are_within_one_bin_of_optimal():
    cases = np.random.default_rng(0).integers(3, 14, (150, 8))
    excess_bins = [
        len(set(bins.pack(lengths, 20)[0])) - min_bin_count(lengths.tolist(), 20)
        for lengths in cases
    ]
    assert set(excess_bins) <= {0, 1} and sum(excess_bins) <= 3
