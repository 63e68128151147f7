"""Top-k ranking of a block of items for an Arrow batch of recommendation lists."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa

from matinee.kernels.arrays import lengths_to_offsets, to_list_array
from matinee.kernels.blocks import ItemBlock
from matinee.kernels.chunks import ScoringChunk, Entries
from matinee.kernels.rules import RankingRule

# Limits the size of each score matrix that a task holds in memory.
MAX_SCORES_PER_CHUNK = 2**20

LISTS_SCHEMA = (
    "list_id bigint, user_id bigint, k int, cold boolean, rule int, "
    "entries array<struct<item_id: bigint, score: double, pop_rank: bigint>>"
)
DETAILED_SCHEMA = (
    LISTS_SCHEMA.removesuffix(">>") + ", text: double, factor: double>>, "
    "ranges struct<text_low: double, text_high: double, factor_low: double, factor_high: double>"
)


def iter_chunks(
    lists: pa.RecordBatch, block: ItemBlock, min_width: int = 1
) -> Iterator[ScoringChunk]:
    """Split the lists into chunks that keep a matrix over the block, or over ``min_width`` columns, small."""
    width = max(
        1,
        min_width,
        block.with_factors.stop,
        len(block.text.terms),
        len(block.text.weights) // 16,
    )
    chunk_size = max(8, MAX_SCORES_PER_CHUNK // width)
    return (
        ScoringChunk(lists.slice(start, chunk_size), block)
        for start in range(0, len(lists), chunk_size)
    )


def _to_struct_array(fields: dict) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def to_list_columns(
    chunk: ScoringChunk, rule_idx: int, entries: Entries, detailed: bool
) -> dict:
    """Convert one rule's entries to the columns of ``LISTS_SCHEMA`` or ``DETAILED_SCHEMA``."""
    (rows, columns, scores), score_types = entries, (
        ("text", "factor") if detailed else ()
    )
    entry_fields = {
        "item_id": chunk.block.ids[columns],
        "score": pa.array(scores, mask=np.isnan(scores)),
        "pop_rank": chunk.block.pop_ranks[columns],
        **{
            score_type: chunk.raw_at(score_type, rows, columns)
            for score_type in score_types
        },
    }
    ranges = {
        f"{score_type}_{suffix}": bound
        for score_type in score_types
        for suffix, bound in zip(("low", "high"), chunk.bounds(score_type))
    }
    return {
        **{name: chunk.lists[name] for name in ("list_id", "user_id", "k", "cold")},
        "rule": np.full(len(chunk.k), rule_idx, np.int32),
        "entries": to_list_array(
            lengths_to_offsets(np.bincount(rows, minlength=len(chunk.k))),
            _to_struct_array(entry_fields),
        ),
        **({"ranges": _to_struct_array(ranges)} if detailed else {}),
    }


def rank_batch(
    lists: pa.RecordBatch,
    block: ItemBlock,
    rules: Sequence[RankingRule],
    detailed: bool = False,
) -> pa.Table:
    """Return one row per list and rule, holding the list's ``entries`` from this block in rank order.

    ``detailed`` adds each entry's raw scores, and the ``ranges`` that a blend uses to normalise them.
    """
    tables = (
        pa.table(to_list_columns(chunk, rule_idx, rule.entries(chunk), detailed))
        for chunk in iter_chunks(lists, block)
        for rule_idx, rule in enumerate(rules)
    )
    return pa.concat_tables(tables).combine_chunks()
