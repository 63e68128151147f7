"""Shingling, MinHash signatures, and pairwise comparison within size-bounded tiles of documents."""

import hashlib
from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from matinee.kernels.arrays import (
    gather_row_positions,
    matrix_to_lists,
    lengths_to_offsets,
    offsets_to_row_indices,
    flatten_lists,
    to_numpy,
)
from matinee.llm.kernels import texts as text_kernel
from matinee.llm.kernels.texts import (
    changes,
    hash_ngrams,
    mix64,
    generate_odd_multipliers,
    batch_ranges_by_size,
    iter_text_slices,
    tokenize_whitespace,
    spread,
)

_PAIR_BATCH_SIZE = 2**16


class MatchCriteria(NamedTuple):
    """Jaccard similarity threshold: two sets match if ``denominator * intersection >= numerator * union``.

    Only pairs whose signatures collide in at least ``min_collisions`` positions are compared.
    """

    shingle_words: int
    n_hashes: int
    min_collisions: int
    numerator: int
    denominator: int

    def links(
        self, intersection: np.ndarray, sizes: np.ndarray, other_sizes: np.ndarray
    ) -> np.ndarray:
        """Return whether each pair meets the Jaccard threshold, given its intersection size and set sizes."""
        return self.denominator * intersection >= self.numerator * (
            sizes + other_sizes - intersection
        )


def shingle_sets(texts: pa.Array, shingle_words: int) -> Iterator[np.ndarray]:
    """Yield the sorted distinct shingle hashes of each text.

    A text with fewer than ``shingle_words`` words has a single shingle, and a text with no words has none.
    """
    for batch in iter_text_slices(texts):
        if text_kernel.is_oversized_slice(batch):
            hashes = np.concatenate(
                [
                    part
                    for _, part in text_kernel.iter_words_by_part(
                        batch, tokenize_whitespace, 0
                    )
                ]
            )
            offsets = [0, len(hashes)]
        else:
            words = tokenize_whitespace(batch)
            hashes = words.hashes
            offsets = words.offsets.tolist()
        shingles = hash_ngrams(hashes, shingle_words)
        for start, end in pairwise(offsets):
            if end - start < shingle_words:
                yield hash_ngrams(hashes[start:end], end - start)
            else:
                yield text_kernel.distinct([shingles[start : end - shingle_words + 1]])


def shingle_lists(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Return the output of :func:`shingle_sets` as signed 64-bit integers."""
    return [shingles.view(np.int64) for shingles in shingle_sets(texts, shingle_words)]


def sketch(texts: pa.Array, criteria: MatchCriteria) -> dict:
    """Compute each text's shingle count, a 128-bit digest of its shingle set, and its MinHash signature in two forms.

    ``postings`` holds a hash of every (position, value) pair in the signature. ``tags`` holds the low byte of each
    hash, which is enough to count collisions: a false match can only overestimate the count.
    """
    salts = generate_odd_multipliers(1, criteria.n_hashes)
    multipliers = salts.astype(np.uint32)[:, None]
    signatures = np.zeros((len(texts), criteria.n_hashes), np.uint64)
    sizes = []
    keys = []
    for signature, shingles in zip(
        signatures, shingle_sets(texts, criteria.shingle_words)
    ):
        sizes.append(len(shingles))
        keys.append(hashlib.blake2b(shingles, digest_size=16).digest())
        if len(shingles):
            low_bits = shingles.astype(np.uint32)
            step = max(1, 2**17 // len(shingles))
            for start in range(0, criteria.n_hashes, step):
                signature[start : start + step] = shingles[
                    (multipliers[start : start + step] * low_bits).argmin(axis=1)
                ]
    postings = mix64(signatures + salts)
    return {
        "size": pa.array(sizes, pa.int64()),
        "set_key": pa.array(keys, pa.binary()),
        "postings": matrix_to_lists(postings.view(np.int64)),
        "tags": pa.array(map(bytes, postings.astype(np.uint8)), pa.binary()),
    }


def tags_to_matrix(tags: pa.Array, n_hashes: int) -> np.ndarray:
    """Convert a column of tags to a byte matrix with one row per document."""
    return np.frombuffer(b"".join(to_numpy(tags)), np.uint8).reshape(-1, n_hashes)


def count_collisions(tags: np.ndarray, other_tags: np.ndarray) -> np.ndarray:
    """Count the matching positions in each pair of corresponding rows."""
    return np.bitwise_count(np.packbits(tags == other_tags, axis=1)).sum(
        axis=1, dtype=np.int32
    )


def verify_pairs(
    texts: pa.Array, other_texts: pa.Array, criteria: MatchCriteria
) -> list[bool]:
    """Return whether each pair of texts meets the Jaccard threshold, using the full shingle sets."""
    pairs = zip(
        shingle_sets(texts, criteria.shingle_words),
        shingle_sets(other_texts, criteria.shingle_words),
    )
    return [
        criteria.links(len(np.intersect1d(a, b, assume_unique=True)), len(a), len(b))
        for a, b in pairs
    ]


def _iter_candidate_pairs(
    members: pa.RecordBatch, tile_ids: np.ndarray, criteria: MatchCriteria
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of row pairs that share a tile, differ in side and group, and have enough signature collisions.

    Rows are sorted by tile and side, so same-side pairs are skipped without being enumerated.
    """
    side, group, size = (to_numpy(members[name]) for name in ("side", "group", "size"))
    tags = tags_to_matrix(members["tags"], criteria.n_hashes)
    order = np.lexsort((side, tile_ids))
    run_ids = np.cumsum(changes(tile_ids[order]) | changes(side[order]))
    run_ends = np.searchsorted(run_ids, run_ids, "right")
    n_candidates = np.searchsorted(tile_ids[order], tile_ids[order], "right") - run_ends
    for start, end in batch_ranges_by_size(n_candidates, _PAIR_BATCH_SIZE):
        row, offset = spread(n_candidates[start:end])
        a = order[start + row]
        b = order[run_ends[start + row] + offset]
        can_match = (group[a] != group[b]) & criteria.links(
            np.minimum(size[a], size[b]), size[a], size[b]
        )
        a, b = a[can_match], b[can_match]
        is_candidate = (
            count_collisions(tags.take(a, axis=0), tags.take(b, axis=0))
            >= criteria.min_collisions
        )
        yield a[is_candidate], b[is_candidate]


def _deduplicate_rows(table: pa.Table) -> pa.Table:
    return table.group_by(table.column_names, use_threads=False).aggregate([])


def merge_posting_lists(tiles: pa.Array, criteria: MatchCriteria) -> pa.Table:
    """Find candidate pairs within tiles of posting lists.

    Returns one row per (``block``, ``host``), listing the block's ``nodes`` that have a candidate in the host block.
    """
    offsets, members = flatten_lists(tiles)
    members = pa.RecordBatch.from_struct_array(members)
    node = to_numpy(members["node"])
    block = to_numpy(members["block"])
    candidate_tables = (
        _deduplicate_rows(
            pa.table(
                {
                    "block": block[np.r_[a, b]],
                    "host": block[np.r_[b, a]],
                    "node": node[np.r_[a, b]],
                }
            )
        )
        for a, b in _iter_candidate_pairs(
            members, offsets_to_row_indices(offsets), criteria
        )
    )
    grouped = (
        pa.concat_tables(candidate_tables)
        .group_by(["block", "host"], use_threads=False)
        .aggregate([("node", "distinct")])
    )
    return grouped.rename_columns({"node_distinct": "nodes"})


def build_spanning_forest(
    members: pa.RecordBatch, criteria: MatchCriteria
) -> list[tuple[int, int]]:
    """Return the edges of a spanning forest over one tile's matching groups, verified on the full shingle sets."""
    groups, component = np.unique(to_numpy(members["group"]), return_inverse=True)
    size = to_numpy(members["size"])
    shingles = pa.array(
        np.concatenate(list(shingle_sets(members["text"], criteria.shingle_words)))
    ).dictionary_encode()
    offsets = lengths_to_offsets(size)
    shingle_ids = to_numpy(shingles.indices)
    in_row = np.zeros(len(shingles.dictionary), bool)
    edges = []
    for a, b in _iter_candidate_pairs(
        members, np.zeros(len(members), np.int64), criteria
    ):
        run_starts = np.flatnonzero(changes(a))
        for row, candidates in zip(a[run_starts], np.split(b, run_starts[1:])):
            candidates = candidates[component[candidates] != component[row]]
            row_shingles = shingle_ids[offsets[row] : offsets[row + 1]]
            candidate_idx, positions = gather_row_positions(offsets, candidates)
            in_row[row_shingles] = True
            intersection = np.bincount(
                candidate_idx[in_row[shingle_ids[positions]]], minlength=len(candidates)
            )
            in_row[row_shingles] = False
            matched_components = np.unique(
                component[
                    candidates[
                        criteria.links(intersection, size[row], size[candidates])
                    ]
                ]
            )
            edges += [
                (int(groups[component[row]]), int(group))
                for group in groups[matched_components]
            ]
            component[np.isin(component, matched_components)] = component[row]
    return edges
