"""Size-bounded batching, word tokenization and 64-bit hashing for Arrow string columns."""

import re
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from matinee.kernels.arrays import lengths_to_offsets

SLICE_BYTES = 2**20
GOLDEN = np.uint64(0x9E3779B97F4A7C15)
_FIRST_BYTES = np.array([256**n - 1 for n in range(9)], np.uint64)


def build_byte_table(rule: Callable[[bytes], int]) -> bytes:
    """Build a lookup table for :func:`classify_bytes` by applying ``rule`` to every byte value."""
    return bytes(rule(bytes([value])) for value in range(256))


def classify_bytes(data: bytes, table: bytes) -> np.ndarray:
    """Map each byte of ``data`` to its entry in the lookup table."""
    return np.frombuffer(data.translate(table), np.uint8)


_NOT_SPACE = build_byte_table(lambda byte: not byte.isspace())
_WORD_BYTE = build_byte_table(lambda byte: byte.isalnum() or not byte.isascii())
# Half-open code point ranges: Thai to Myanmar, Khmer, kana to CJK ideographs, and two more CJK ideograph ranges.
_UNSPACED_SCRIPTS = (
    (0x0E00, 0x10A0),
    (0x1780, 0x1800),
    (0x3040, 0xA000),
    (0xF900, 0xFB00),
    (0x20000, 0x40000),
)
_WIDE_PUNCTUATION = re.compile("|".join("！（），．：；？").encode())
_WHITE_SPACE = re.compile(rb"\s")


class Words(NamedTuple):
    """A tokenized batch of texts. Text ``i`` starts at byte ``bounds[i]`` of ``data`` and at word ``offsets[i]``."""

    data: bytes
    bounds: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray


def batch_ranges_by_size(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Yield consecutive index ranges whose sizes sum to at most ``limit``. An oversized entry gets its own range."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield start, end
        start = end


def iter_text_slices(
    texts: pa.Array, max_bytes: int = SLICE_BYTES
) -> Iterator[pa.Array]:
    """Yield slices of about ``max_bytes`` without splitting any text. Nulls become empty strings."""
    texts = texts.fill_null("")
    for start, end in batch_ranges_by_size(
        pc.binary_length(texts).to_numpy() + 1, max_bytes
    ):
        yield texts[start:end]


def split_long_texts(
    texts: pa.Array, boundary: re.Pattern, max_bytes: int = SLICE_BYTES
) -> tuple[pa.Array, np.ndarray]:
    """Split texts into parts that end at the first ``boundary`` match after ``max_bytes``.

    Returns the parts and the source row index of each.
    """
    texts = texts.fill_null("").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    split_points, rows = [], []
    for row in np.flatnonzero(np.diff(bounds) > max_bytes):
        position = bounds[row]
        while match := boundary.search(
            memoryview(data), position + max_bytes, bounds[row + 1]
        ):
            split_points.append(position := match.start())
            rows.append(row)
    if not split_points:
        return texts, np.arange(len(texts))
    rows, split_points = (
        np.sort(np.append(*pair))
        for pair in ((np.arange(len(texts)), rows), (bounds, split_points))
    )
    return (
        pa.LargeStringArray.from_buffers(len(rows), pa.py_buffer(split_points), data),
        rows,
    )


def release_memory() -> None:
    """Release unused memory to the OS. Workers outlive their tasks and would otherwise stay at peak memory usage."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def flat(
    texts: pa.Array, before: str = "", after: str = ""
) -> tuple[bytes, np.ndarray]:
    """Concatenate the texts, each wrapped in ``before`` and ``after``. Return the UTF-8 bytes and the text offsets."""
    before, after, separator = (
        pa.scalar(part, texts.type) for part in (before, after, "")
    )
    wrapped = pc.binary_join_element_wise(before, texts, after, separator)
    bounds = lengths_to_offsets(pc.binary_length(wrapped).to_numpy())
    return (
        wrapped.buffers()[2][: bounds[-1]].to_pybytes() if bounds[-1] else b""
    ), bounds


def runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end index of each run of true values."""
    edges = np.flatnonzero(np.diff(mask.view(bool), prepend=False, append=False))
    return edges[::2].copy(), edges[1::2].copy()


def changes(values: np.ndarray) -> np.ndarray:
    """Return a mask of the values that differ from their predecessor. The first entry is always true."""
    changed = np.ones(len(values), bool)
    changed[1:] = values[1:] != values[:-1]
    return changed


def spread(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Repeat each index ``counts[index]`` times. Return the indices and each repeat's zero-based position."""
    indices = np.repeat(np.arange(len(counts)), counts)
    return indices, np.arange(len(indices)) - lengths_to_offsets(counts)[indices]


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, which makes every input bit affect all output bits."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def generate_odd_multipliers(seed: int, *shape: int) -> np.ndarray:
    """Generate pseudo-random odd 64-bit multipliers. Requesting more rows does not change the earlier ones."""
    initial_state = mix64(np.array([seed], np.uint64) + GOLDEN)
    return (
        mix64(initial_state + np.arange(np.prod(shape), dtype=np.uint64) * GOLDEN) | 1
    ).reshape(shape)


def hash_spans(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash the full contents of each byte span, reading 8-byte blocks."""
    blocks = np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=1)
    sizes = ends - starts
    hashes = (
        mix64(blocks[starts] & _FIRST_BYTES[np.minimum(sizes, 8)])
        + sizes.astype(np.uint64) * GOLDEN
    )
    long_spans = np.flatnonzero(sizes > 8)
    span_idx, block_idx = spread((sizes[long_spans] - 1) >> 3)
    span_idx = long_spans[span_idx]
    byte_offsets = 8 * block_idx + 8
    tail_blocks = (
        blocks[starts[span_idx] + byte_offsets]
        & _FIRST_BYTES[np.minimum(sizes[span_idx] - byte_offsets, 8)]
    )
    np.add.at(
        hashes, span_idx, mix64(mix64(tail_blocks) + byte_offsets.astype(np.uint64))
    )
    return hashes


def hash_ngrams(hashes: np.ndarray, size: int, stride: int = 1) -> np.ndarray:
    """Hash every complete n-gram of ``size`` values spaced ``stride`` apart."""
    count = max(0, len(hashes) - (size - 1) * stride)
    ngrams = hashes[:count] + np.uint64(size << 32 | stride)
    for start in range(stride, size * stride, stride):
        ngrams *= GOLDEN
        ngrams += hashes[start : start + count]
    return mix64(ngrams)


def _words(
    data: bytes, bounds: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> Words:
    return Words(
        data,
        bounds,
        np.searchsorted(starts, bounds),
        starts,
        ends,
        hash_spans(data, starts, ends),
    )


def tokenize_whitespace(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace, lower-casing ASCII letters only."""
    data, bounds = flat(texts, after="\n")
    return _words(data.lower(), bounds, *runs(classify_bytes(data, _NOT_SPACE)))


def _find_unspaced_characters(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end UTF-8 byte offsets of the characters in ``_UNSPACED_SCRIPTS``."""
    starts = np.flatnonzero(values >= 0xE0)
    lead, second, third = (
        values[starts + offset].astype(np.int64) for offset in range(3)
    )
    is_four_byte = lead >= 0xF0
    bits = (lead & 0x0F) << 12 | (second & 0x3F) << 6 | third & 0x3F
    is_unspaced = (
        np.searchsorted(np.ravel(_UNSPACED_SCRIPTS), bits << 6 * is_four_byte, "right")
        % 2
        == 1
    )
    return starts[is_unspaced], (starts + 3 + is_four_byte)[is_unspaced]


def tokenize_alphanumeric(texts: pa.Array, split_unspaced: bool = False) -> Words:
    """Split texts into lower-case alphanumeric words, dropping punctuation.

    With ``split_unspaced``, each character of a script written without spaces becomes a separate word.
    """
    data, bounds = flat(pc.utf8_lower(texts), after="\n")
    in_word = classify_bytes(data, _WORD_BYTE).copy()
    values = np.frombuffer(data, np.uint8)
    # In UTF-8, Latin-1 symbols start with byte C2, general punctuation with E2 80, and CJK punctuation with E3 80.
    symbol_starts = np.flatnonzero(values == 0xC2)
    punctuation_candidates = np.flatnonzero(values | 1 == 0xE3)
    in_word[symbol_starts[:, None] + np.arange(2)] = False
    in_word[
        punctuation_candidates[values[punctuation_candidates + 1] == 0x80, None]
        + np.arange(3)
    ] = False
    if not split_unspaced:
        return _words(data, bounds, *runs(in_word))
    for match in _WIDE_PUNCTUATION.finditer(data):
        in_word[match.start() : match.end()] = False
    starts, ends = _find_unspaced_characters(values)
    in_word[starts] = in_word[starts + 1] = in_word[starts + 2] = in_word[ends - 1] = (
        False
    )
    merged = (
        np.sort(np.append(*pair), kind="stable")
        for pair in zip(runs(in_word), (starts, ends))
    )
    return _words(data, bounds, *merged)


def is_oversized_slice(batch: pa.Array) -> bool:
    """Return whether a slice from :func:`iter_text_slices` is a single text larger than ``SLICE_BYTES``."""
    return len(batch) == 1 and pc.binary_length(batch)[0].as_py() > SLICE_BYTES


def iter_words_by_part(
    text: pa.Array, split: Callable, n_overlap: int
) -> Iterator[tuple[Words, np.ndarray]]:
    """Tokenize a long text in parts, yielding each part's words and hashes.

    The hashes are prefixed with those of the preceding ``n_overlap`` words.
    """
    parts = split_long_texts(text, _WHITE_SPACE, SLICE_BYTES)[0]
    hashes = np.empty(0, np.uint64)
    for i in range(len(parts)):
        words = split(parts[i : i + 1])
        hashes = np.append(hashes[max(0, len(hashes) - n_overlap) :], words.hashes)
        yield words, hashes


def distinct(arrays: Sequence[np.ndarray]) -> np.ndarray:
    """Return the sorted distinct values across all arrays."""
    values = np.concatenate(arrays)
    values.sort()
    return values[changes(values)]


def hash_stems(words: Words, lengths: Sequence[int]) -> Iterator[np.ndarray]:
    """For each length, yield the hashes of the words truncated to that many code points."""
    code_point_starts = np.flatnonzero(
        np.frombuffer(words.data, np.uint8) & 0xC0 != 0x80
    )
    word_offsets = to_code_point_offsets(words.data, words.starts)
    for length in lengths:
        yield hash_spans(
            words.data,
            words.starts,
            np.minimum(
                words.ends, code_point_starts.take(word_offsets + length, mode="clip")
            ),
        )


def to_code_point_offsets(data: bytes, byte_offsets: np.ndarray) -> np.ndarray:
    """Convert UTF-8 byte offsets to code point offsets."""
    continuations = np.flatnonzero(np.frombuffer(data, np.uint8) & 0xC0 == 0x80)
    return byte_offsets - np.searchsorted(continuations, byte_offsets)


def build_presence_table(hashes: np.ndarray) -> np.ndarray:
    """Build a single-hash Bloom filter: a boolean table of power-of-two size, indexed by the low bits of each hash."""
    table = np.zeros(2 ** int(np.clip(len(hashes).bit_length() + 5, 16, 26)), bool)
    table[hashes & (len(table) - 1)] = True
    return table


def might_contain(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Test hashes against a table from :func:`build_presence_table`. Allows false positives but no false negatives."""
    return table.take((hashes & (len(table) - 1)).astype(np.int64))


def lookup_sorted(
    sorted_values: np.ndarray, queries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the queries found in ``sorted_values``, and the positions of those matches."""
    positions = np.searchsorted(sorted_values, queries)
    found = positions < len(sorted_values)
    found[found] = sorted_values[positions[found]] == queries[found]
    return found, positions[found]
