"""Byte-level prediction by partial matching (PPM), with escape method C and exclusion (Moffat 1990).

A context tree node is encoded as an integer: a leading 1 followed by its bytes, oldest first. Shifting
out the last byte gives the context in which that byte occurred.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from matinee.llm.kernels.texts import changes, flat, lookup_sorted, iter_text_slices

SLICE_BYTES = 2 * 2**20
WINDOW_BYTES = 3 * 2**20


def _node_suffix(nodes: np.ndarray, n_bytes: int) -> np.ndarray:
    return nodes & (256**n_bytes - 1) | 256**n_bytes


def iter_leaf_nodes(
    texts: pa.Array, order: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the leaf nodes of the lower-cased texts and each text's offset into them, one window at a time.

    A leaf node encodes a byte and the ``order`` bytes before it. Each text is left-padded with newlines, and
    contexts carry across window boundaries.
    """
    data, bounds = flat(pc.utf8_lower(texts), before="\n" * order)
    trailing_bytes = np.ndarray(len(data), ">i8", bytes(7) + data + bytes(1), strides=1)
    padding_positions = (bounds[:-1, None] + np.arange(order)).ravel()
    in_text = np.ones(len(data), bool)
    in_text[padding_positions] = False
    for start in range(0, len(data) + 1, WINDOW_BYTES):
        window = slice(start, start + WINDOW_BYTES)
        window_bounds = bounds.clip(start, start + WINDOW_BYTES)
        offsets = window_bounds - np.searchsorted(padding_positions, window_bounds)
        yield _node_suffix(
            trailing_bytes[window].astype(np.int64)[in_text[window]], order + 1
        ), offsets - offsets[0]


def count_leaves(texts: pa.Array, order: int) -> pa.Table:
    """Count the occurrences of each leaf node, returning a table with columns ``node`` and ``n``."""
    windows = (
        nodes
        for batch in iter_text_slices(texts, SLICE_BYTES)
        for nodes, _ in iter_leaf_nodes(batch, order)
    )
    counts = pa.chunked_array(map(pc.value_counts, windows))
    totals = (
        pa.table(counts.flatten(), ["node", "n"])
        .group_by("node", use_threads=False)
        .aggregate([("n", "sum")])
    )
    return totals.select(["node", "n_sum"]).rename_columns(["node", "n"])


def build_context_tree(
    nodes: np.ndarray, counts: np.ndarray, order: int
) -> list[tuple[np.ndarray, ...]]:
    """Build one (sorted nodes, bits per node, contexts, escape bits per context) tuple for each context length.

    The model is static, so the bytes that an escape excludes from the next shorter context are known
    in advance. The bits saved by excluding them are subtracted from the escape cost.
    """
    levels, lower_order = [], None
    for length in range(order + 1):
        indices = np.flatnonzero(nodes >> (8 * length + 8) == 1)
        indices = indices[np.argsort(nodes[indices])]
        level_nodes = nodes[indices]
        level_counts = counts[indices].astype(float)
        is_new_context = changes(level_nodes >> 8)
        context_ids = np.cumsum(is_new_context) - 1
        n_distinct = np.bincount(context_ids)
        totals = np.bincount(context_ids, level_counts) + n_distinct
        if lower_order is None:
            excluded_prob = n_distinct / 256
        else:
            excluded_prob = np.bincount(
                context_ids,
                lower_order[1][
                    np.searchsorted(lower_order[0], _node_suffix(level_nodes, length))
                ],
            )
        lower_order = level_nodes, level_counts / totals[context_ids]
        levels.append(
            (
                level_nodes,
                -np.log2(lower_order[1]),
                level_nodes[is_new_context] >> 8,
                np.log2(totals / n_distinct * (1 - excluded_prob)),
            )
        )
    return levels


def compute_node_bits(
    tree: list[tuple[np.ndarray, ...]], nodes: np.ndarray
) -> np.ndarray:
    """Return the number of bits needed to encode the last byte of each leaf node, including escapes."""
    bits = np.zeros(len(nodes))
    pending = np.arange(len(nodes))
    for length, (level_nodes, hit_bits, contexts, escape_bits) in reversed(
        list(enumerate(tree))
    ):
        suffixes = _node_suffix(nodes[pending], length + 1)
        hit, positions = lookup_sorted(level_nodes, suffixes)
        bits[pending[hit]] += hit_bits[positions]
        pending = pending[~hit]
        escaped, positions = lookup_sorted(contexts, suffixes[~hit] >> 8)
        bits[pending[escaped]] += escape_bits[positions]
    bits[pending] += 8
    return bits


def compute_code_lengths(trees: list, texts: pa.Array, order: int) -> np.ndarray:
    """Return the code length in bits of each text (row) under each context tree (column)."""
    lengths = np.zeros((len(texts), len(trees)))
    for nodes, offsets in iter_leaf_nodes(texts, order):
        encoded = pa.array(nodes).dictionary_encode()
        distinct_nodes = encoded.dictionary.to_numpy()
        indices = encoded.indices.to_numpy().astype(np.int64)
        sort_order = np.argsort(distinct_nodes)
        nonempty_rows = np.flatnonzero(np.diff(offsets))
        bits = np.empty(len(distinct_nodes))
        for column, tree in enumerate(trees):
            bits[sort_order] = compute_node_bits(tree, distinct_nodes[sort_order])
            lengths[nonempty_rows, column] += np.add.reduceat(
                bits.take(indices), offsets[nonempty_rows]
            )
    return lengths
