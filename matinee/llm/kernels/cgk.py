"""Approximate matching of known items by word-level edit distance, using CGK embedding and bit sampling.

The embedding (Chakraborty, Goldenberg and Koucky 2016) is a random walk over a sequence: each step emits
the current word and advances by a random bit determined by the step and the word. Two walks misaligned by
an edit quickly resynchronise, so a small edit distance maps to a small Hamming distance. Hash tables keyed
on a few sampled steps then retrieve the candidate pairs (Zhang and Zhang 2017).
"""

import math
from collections import defaultdict
from collections.abc import Callable, Collection, Iterable, Iterator, Mapping, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from matinee.kernels.arrays import lengths_to_offsets
from matinee.llm.kernels import texts as text_kernel
from matinee.llm.kernels.texts import (
    Words,
    hash_ngrams,
    might_contain,
    generate_odd_multipliers,
    build_presence_table,
    spread,
)

MAX_WINDOW = 64
TABLES_PER_WALK = 8
SAMPLES_PER_TABLE = 4
_PREFILTER_QGRAM_SIZES = (1, 2, 3)
_SIMULATION_TRIALS = 1000
_ALL_WALKS = slice(None)


class ItemParts(NamedTuple):
    """Parallel arrays of item parts: ``item`` index, word offset in the item (``skipped``) and ``length`` in words."""

    item: np.ndarray
    skipped: np.ndarray
    length: np.ndarray


def tokenize_words(texts: pa.Array) -> Words:
    """Tokenize texts into the words used to compare items and documents."""
    return text_kernel.tokenize_alphanumeric(texts, split_unspaced=True)


def max_allowed_edits(n_words: int, edit_rate: float) -> int:
    """Return the maximum word edit distance allowed between a passage and an item of ``n_words`` words."""
    return math.floor(n_words * edit_rate + 1e-9)


def embed(windows: np.ndarray, n_walks: int, walks: slice = _ALL_WALKS) -> np.ndarray:
    """Return the CGK embeddings for the selected walks, with shape (step, walk, window), zero-padded past a window's end.

    Walks are truncated shortly before most reach the end, since padding does not help distinguish windows.
    """
    n_windows, width = windows.shape
    n_steps = math.ceil(1.75 * width)
    multipliers = generate_odd_multipliers(2, n_walks, n_steps)[walks].astype(np.uint32)
    padded = np.pad(windows, ((0, 0), (0, n_steps - width))).ravel()
    position = np.tile(np.arange(n_windows) * n_steps, (len(multipliers), 1))
    embedded = np.empty((n_steps, len(multipliers), n_windows), np.uint32)
    for step, current in enumerate(embedded):
        padded.take(position, out=current, mode="clip")
        position += (current * multipliers[:, step, None]) >> 31
    return embedded


def iter_bucket_keys(
    windows: np.ndarray, n_walks: int, walks: slice = _ALL_WALKS
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each window batch's start index and its bucket keys for the selected walks, with shape (table, window).

    Keys are salted by table and window width, so they can all share one key space.
    """
    shape = (n_walks, TABLES_PER_WALK, SAMPLES_PER_TABLE)
    draws = generate_odd_multipliers(3, *shape)[walks] >> 1
    weights = generate_odd_multipliers(4, *shape)[walks]
    if not len(draws):
        return
    walk_idx = np.arange(len(draws))[:, None]
    batch_size = max(1, 2**14 // len(draws))
    for batch_start in range(0, len(windows), batch_size):
        embedded = embed(
            windows[batch_start : batch_start + batch_size], n_walks, walks
        )
        steps = (draws % len(embedded)).astype(np.int64)
        keys = sum(
            embedded[steps[..., i], walk_idx] * weights[..., i, None]
            for i in range(SAMPLES_PER_TABLE)
        )
        yield batch_start, (keys + (draws[..., :1] + windows.shape[1])).reshape(
            len(draws) * TABLES_PER_WALK, -1
        )


def estimate_num_walks(width: int, n_words: int, n_edits: int, recall: float) -> int:
    """Estimate the number of walks needed to reach ``recall``, taking the worst case over the simulated edit types."""
    return max(
        _simulate_num_walks(shifts, width, n_words, n_edits, recall)
        for shifts in ([-1, 0, 1], [-1], [0], [1])
    )


def _simulate_num_walks(
    shifts: list[int], width: int, n_words: int, n_edits: int, recall: float
) -> int:
    rng = np.random.default_rng(0)
    originals = rng.integers(
        1, 2**32, (_SIMULATION_TRIALS, n_words + n_edits), np.uint32
    )
    edited, column = originals, np.arange(n_words + n_edits)
    for edit_idx in range(n_edits):
        # A shift of 1 is a deletion at edit_pos, 0 is a substitution, and -1 is an insertion.
        edit_pos = rng.integers(
            n_words - edit_idx * sum(shifts), size=(_SIMULATION_TRIALS, 1)
        )
        shift = rng.choice(shifts, (_SIMULATION_TRIALS, 1))
        edited = np.take_along_axis(
            edited,
            np.clip(column + shift * (column >= edit_pos), 0, column[-1]),
            axis=1,
        )
        edited = np.where(
            (column == edit_pos) & (shift < 1),
            rng.integers(1, 2**32, (_SIMULATION_TRIALS, 1), np.uint32),
            edited,
        )
    n_walks = 1
    while True:
        original_keys, edited_keys = (
            np.hstack([keys for _, keys in iter_bucket_keys(rows[:, :width], n_walks)])
            for rows in (originals, edited)
        )
        missed = (original_keys != edited_keys).all(axis=0)
        if missed.sum() <= (1 - recall) * _SIMULATION_TRIALS:
            return n_walks
        originals, edited, n_walks = (
            originals[missed],
            edited[missed],
            math.ceil(1.2 * n_walks),
        )


def _width(n_words: int) -> int:
    """Round the length down to three significant bits, so that items of similar length share a window width."""
    dropped_bits = max(0, n_words.bit_length() - 3)
    return n_words >> dropped_bits << dropped_bits


def _extract_windows(
    words: Words, starts: np.ndarray, limits: np.ndarray, width: int
) -> np.ndarray:
    positions = starts[:, None] + np.arange(width)
    return words.hashes.take(positions, mode="clip").astype(np.uint32) * (
        positions < limits[:, None]
    )


def _get_word_bytes(words: Words, start_idx: int, end_idx: int) -> list[bytes]:
    spans = zip(
        words.starts[start_idx:end_idx].tolist(), words.ends[start_idx:end_idx].tolist()
    )
    return [words.data[start:end] for start, end in spans]


def spell(words: Words) -> list[bytes]:
    """Join each text's words with single spaces."""
    return [
        b" ".join(_get_word_bytes(words, start, end))
        for start, end in zip(words.offsets, words.offsets[1:])
    ]


def hash_prefilter_qgrams(words: Words) -> dict[int, np.ndarray]:
    """Return the q-gram hashes used to prefilter windows, keyed by q."""
    return {size: hash_ngrams(words.hashes, size) for size in _PREFILTER_QGRAM_SIZES}


def split_item(n_words: int, min_words: int) -> list[tuple[int, int, int]]:
    """Split an item into parts for indexing and return each part's (window width, word offset, length).

    Items longer than ``MAX_WINDOW`` are split evenly: at least one part always has an edit rate no higher than the item's.
    """
    parts = (
        np.array_split(np.arange(n_words), math.ceil(n_words / MAX_WINDOW))
        if n_words >= min_words
        else []
    )
    return [(_width(len(part)), int(part[0]), len(part)) for part in parts]


def group_parts_by_width(words: Words, min_words: int) -> dict[int, ItemParts]:
    """Group item parts by window width, in ascending order."""
    parts = defaultdict(list)
    for item, n_words in enumerate(np.diff(words.offsets).tolist()):
        for width, offset, length in split_item(n_words, min_words):
            parts[width].append((item, offset, length))
    return {
        width: ItemParts(*np.array(entries).T)
        for width, entries in sorted(parts.items())
    }


def compute_table_params(
    width: int, max_length: int, edit_rate: float, recall: float
) -> dict:
    """Return the hash table parameters ``width``, ``n_edits`` and ``n_walks`` for parts of up to ``max_length`` words."""
    n_edits = max_allowed_edits(max_length, edit_rate)
    return {
        "width": width,
        "n_edits": n_edits,
        "n_walks": estimate_num_walks(width, max_length, n_edits, recall),
    }


def compute_part_keys(
    words: Words, parts: ItemParts, width: int, n_walks: int
) -> np.ndarray:
    """Return the bucket keys of the parts, with shape (table, part)."""
    starts = words.offsets[parts.item] + parts.skipped
    return np.hstack(
        [
            keys
            for _, keys in iter_bucket_keys(
                _extract_windows(words, starts, starts + parts.length, width), n_walks
            )
        ]
    )


def build_index(
    items: pa.Array, edit_rate: float, recall: float, min_words: int
) -> dict:
    """Build an index of the items, with one set of hash tables per window width."""
    words, tables = tokenize_words(items), []
    for width, parts in group_parts_by_width(words, min_words).items():
        params = compute_table_params(width, int(parts.length.max()), edit_rate, recall)
        keys = compute_part_keys(words, parts, width, params["n_walks"])
        order = np.argsort(keys, axis=None)
        buckets = {
            "keys": keys.ravel()[order],
            "part": (order % len(parts.item)).astype(np.int32),
        }
        tables.append(params | buckets | {"item": parts.item, "skipped": parts.skipped})
    return {
        "tables": tables,
        "has_key": build_presence_table(
            np.concatenate(
                [np.empty(0, np.uint64), *(table["keys"] for table in tables)]
            )
        ),
        "has_gram": {
            size: build_presence_table(grams)
            for size, grams in hash_prefilter_qgrams(words).items()
        },
        "items": spell(words),
        "edit_rate": edit_rate,
    }


def estimate_index_bytes(index: dict) -> int:
    """Estimate the memory footprint of an index in bytes."""
    arrays = [index["has_key"], *index["has_gram"].values()]
    arrays += [
        table[name]
        for table in index["tables"]
        for name in ("item", "skipped", "keys", "part")
    ]
    return sum(array.nbytes for array in arrays) + sum(
        len(item) + 40 for item in index["items"]
    )


def _find_candidate_starts(
    words: Words, prefix_counts: dict, width: int, n_edits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start position and text index of every window that passes the q-gram count filter.

    An edit changes at most q of a window's q-grams, so a window with too few q-grams that occur in any item
    can be pruned before embedding. ``prefix_counts`` holds the number of such q-grams before each position.
    """
    min_hits = {
        size: width - size + 1 - size * n_edits
        for size in _PREFILTER_QGRAM_SIZES
        if size <= width
    }
    n_words, size = len(words.hashes), min(2, width)
    starts = np.flatnonzero(
        prefix_counts[size][width - size + 1 :][:n_words]
        - prefix_counts[size][:n_words]
        >= min_hits[size]
    )
    text_ids = np.searchsorted(words.offsets, starts, "right") - 1
    for size, threshold in min_hits.items():
        ends = np.maximum(
            starts, np.minimum(starts + width, words.offsets[text_ids + 1]) - size + 1
        )
        is_candidate = (
            prefix_counts[size][ends] - prefix_counts[size][starts] >= threshold
        )
        starts = starts[is_candidate]
        text_ids = text_ids[is_candidate]
    return starts, text_ids


def iter_candidate_windows(
    tables: Sequence[dict], words: Words, has_gram: Callable
) -> Iterator[tuple]:
    """For each window width, yield its table and the start positions and text indices of the windows to embed.

    ``has_gram(q, hashes)`` must have no false negatives: it may be false only for q-grams that occur in no item.
    """
    prefix_counts = {
        size: lengths_to_offsets(
            np.pad(
                has_gram(size, hash_ngrams(words.hashes, size)), (0, MAX_WINDOW + size)
            )
        )
        for size in _PREFILTER_QGRAM_SIZES
    }
    for table in tables:
        yield table, *_find_candidate_starts(
            words, prefix_counts, table["width"], table["n_edits"]
        )


def iter_probe_keys(
    windows: Iterable[tuple], words: Words, has_key: Callable, walks: slice = _ALL_WALKS
) -> Iterator[tuple]:
    """Yield (table, text, start, key) batches for the :func:`iter_candidate_windows` keys that pass ``has_key``."""
    for table, starts, text_ids in windows:
        for offset in range(0, len(starts), 2**14):
            batch_starts = starts[offset : offset + 2**14]
            batch_text_ids = text_ids[offset : offset + 2**14]
            batch = _extract_windows(
                words, batch_starts, words.offsets[batch_text_ids + 1], table["width"]
            )
            for first, keys in iter_bucket_keys(batch, table["n_walks"], walks):
                row, window = np.nonzero(has_key(keys))
                yield table, batch_text_ids[first + window], batch_starts[
                    first + window
                ], keys[row, window]


def _find_candidates(index: dict, words: Words) -> dict[tuple[int, int], set[int]]:
    """Map each (text, item) pair that shares a bucket to the item's candidate start positions, in words."""
    windows = iter_candidate_windows(
        index["tables"],
        words,
        lambda size, grams: might_contain(index["has_gram"][size], grams),
    )
    candidates = defaultdict(set)
    for table, text_ids, starts, keys in iter_probe_keys(
        windows, words, partial(might_contain, index["has_key"])
    ):
        low, high = (
            np.searchsorted(table["keys"], keys, side) for side in ("left", "right")
        )
        hits, bucket_offsets = spread(high - low)
        part_ids = table["part"][low[hits] + bucket_offsets]
        _, unique_idx = np.unique(
            starts[hits] * len(table["item"]) + part_ids, return_index=True
        )
        hits = hits[unique_idx]
        part_ids = part_ids[unique_idx]
        pairs = zip(text_ids[hits].tolist(), table["item"][part_ids].tolist())
        for pair, position in zip(
            pairs,
            (
                starts[hits]
                - words.offsets[text_ids[hits]]
                - table["skipped"][part_ids]
            ).tolist(),
        ):
            candidates[pair].add(position)
    return candidates


def find_best_match_end(item: Sequence, passage: Sequence) -> tuple[int, int]:
    """Return the minimum edit distance from the item to any span of the passage, and the earliest end of such a span.

    Each column of the distance matrix is encoded as two bit vectors of positive and negative deltas (Myers 1999).
    """
    match_masks = defaultdict(int)
    for position, word in enumerate(item):
        match_masks[word] |= 1 << position
    full_mask = (1 << len(item)) - 1
    high_bit = 1 << (len(item) - 1)
    v_pos = full_mask
    v_neg = 0
    distance = len(item)
    best = (len(item), 0)
    for end, word in enumerate(passage, 1):
        equal = match_masks.get(word, 0) | v_neg
        diagonal = (((equal & v_pos) + v_pos) ^ v_pos) | equal
        h_pos = v_neg | ~(diagonal | v_pos)
        h_neg = v_pos & diagonal
        distance += bool(h_pos & high_bit) - bool(h_neg & high_bit)
        v_pos = ((h_neg << 1) | ~(diagonal | (h_pos << 1))) & full_mask
        v_neg = (h_pos << 1) & diagonal & full_mask
        if distance < best[0]:
            best = (distance, end)
    return best


def _merge_candidate_ranges(
    positions: Collection[int], n_words: int, margin: int
) -> list[list[int]]:
    """Return disjoint word ranges covering an item at each position, padded by ``margin`` on both sides."""
    ranges = []
    for position in sorted(positions):
        if not ranges or position - margin > ranges[-1][1]:
            ranges.append([position - margin, 0])
        ranges[-1][1] = position + n_words + margin
    return ranges


def verify_matches(
    words: Words, candidates: Mapping, items: Sequence[bytes], edit_rate: float
) -> np.ndarray:
    """Verify candidates by edit distance and return (text, item, edits, start, end) rows with code point offsets.

    ``candidates`` maps (text, item) index pairs to word positions in that text. ``items`` holds space-joined words.
    """
    matches = []
    for (text_id, item_id), positions in sorted(candidates.items()):
        pattern = items[item_id].split(b" ")
        max_edits, (text_start, text_end) = (
            max_allowed_edits(len(pattern), edit_rate),
            words.offsets[text_id : text_id + 2],
        )
        for range_start, range_end in _merge_candidate_ranges(
            positions, len(pattern), 2 * max_edits
        ):
            range_start = text_start + max(range_start, 0)
            range_end = min(text_start + range_end, text_end)
            passage = _get_word_bytes(words, range_start, range_end)
            edits, end = find_best_match_end(pattern, passage)
            if edits <= max_edits:
                start = end - find_best_match_end(pattern[::-1], passage[:end][::-1])[1]
                span = (
                    words.bounds[text_id],
                    words.starts[range_start + start],
                    words.ends[range_start + end - 1],
                )
                matches.append((text_id, item_id, edits, *span))
    matches = np.array(matches, np.int64).reshape(-1, 6)
    char_offsets = text_kernel.to_code_point_offsets(words.data, matches[:, 3:])
    return np.hstack([matches[:, :3], char_offsets[:, 1:] - char_offsets[:, :1]])


def find_items(index: dict, texts: pa.Array) -> list[list[tuple[int, int, int, int]]]:
    """Return each text's verified matches as (item, edits, start, end), with code point offsets."""
    words = tokenize_words(texts)
    matches = [[] for _ in range(len(texts))]
    for text_id, *match in verify_matches(
        words, _find_candidates(index, words), index["items"], index["edit_rate"]
    ).tolist():
        matches[text_id].append(tuple(match))
    return matches
