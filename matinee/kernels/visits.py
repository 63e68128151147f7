"""Serialise list batches and shards of item blocks, and search the shards that each batch is routed to."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from matinee.kernels.arrays import (
    lengths_to_offsets,
    offsets_to_row_indices,
    flatten_lists,
    to_list_array,
    to_numpy,
)
from matinee.kernels.blocks import ItemBlock
from matinee.kernels.chunks import quantize_scores
from matinee.kernels.ranking import rank_batch
from matinee.kernels.routing import SearchPass

ITEM_SHARD_SCHEMA = "shelf bigint, items binary"
LIST_BATCH_SCHEMA = "shelves array<bigint>, lists binary"


def _serialize_rows(rows: pa.Table | pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, rows.schema) as writer:
        writer.write(rows)
    return sink.getvalue().to_pybytes()


def pack_item_shard(items: pa.Table) -> pa.Table:
    """Serialise the items of one shard into a single row, keyed by the shard id in ``shelf``."""
    return pa.table(
        {"shelf": items["shelf"][:1], "items": [_serialize_rows(items.drop("shelf"))]}
    )


def pack_list_batch(lists: pa.RecordBatch, blocks_per_shard: int) -> pa.RecordBatch:
    """Serialise a batch of lists into a single row, with the ids of the shards that hold their ``blocks``."""
    shard_ids = np.unique(
        to_numpy(lists["blocks"].flatten()).astype(np.int64) // blocks_per_shard
    )
    return pa.record_batch({"shelves": [shard_ids], "lists": [_serialize_rows(lists)]})


def _merge_top_k(results: pa.Table, n_rules: int) -> pa.Table:
    """Merge partial results into one row per ``visitor`` and rule, keeping the top ``k`` entries and widest ranges.

    Blended scores from blocks with different ranges are not exactly comparable, but any such list is ranked again
    from scratch in the next pass.
    """
    keys = to_numpy(results["visitor"]) * n_rules + to_numpy(results["rule"])
    _, first_rows, groups = np.unique(keys, return_index=True, return_inverse=True)
    merged, (offsets, entries) = dict(
        zip(results.column_names, results.take(first_rows).columns)
    ), flatten_lists(results["entries"])
    rows = groups[offsets_to_row_indices(offsets)]
    scores = to_numpy(entries.field("score"), np.nan)
    sort_keys = np.where(
        np.isnan(scores), to_numpy(entries.field("pop_rank")), -quantize_scores(scores)
    )
    order = np.lexsort(
        (to_numpy(entries.field("item_id")), sort_keys, np.isnan(scores), rows)
    )
    rows = rows[order]
    in_top_k = (
        np.arange(len(rows)) - np.searchsorted(rows, rows) < to_numpy(merged["k"])[rows]
    )
    merged["entries"] = to_list_array(
        lengths_to_offsets(np.bincount(rows[in_top_k], minlength=len(first_rows))),
        entries.take(order[in_top_k]),
    )
    if "ranges" in merged:
        ranges = results["ranges"].combine_chunks()
        bounds = {
            field.name: to_numpy(ranges.field(field.name))[first_rows]
            for field in ranges.type
        }
        for name, bound in bounds.items():
            (np.minimum if name.endswith("low") else np.maximum).at(
                bound, groups, to_numpy(ranges.field(name))
            )
        merged["ranges"] = pa.StructArray.from_arrays(
            list(bounds.values()), list(bounds)
        )
    return pa.table(merged)


def _search_item_shard(
    lists: pa.Table, items: pa.Table, search_pass: SearchPass, rank: int
) -> Iterator[pa.Table]:
    offsets, requested_blocks = flatten_lists(lists["blocks"])
    list_indices = offsets_to_row_indices(offsets)
    requested_blocks = to_numpy(requested_blocks)
    indexed_lists = lists.drop("list_id").append_column(
        "list_id", pa.array(np.arange(len(lists)))
    )
    for block_id in np.intersect1d(requested_blocks, to_numpy(items["block"])):
        block = ItemBlock(items.filter(pc.equal(items["block"], block_id)), rank)
        for batch in indexed_lists.take(
            list_indices[requested_blocks == block_id]
        ).to_batches():
            ranked = rank_batch(batch, block, search_pass.rules, search_pass.detailed)
            list_ids, merge_keys = (
                lists[name].take(ranked["list_id"]) for name in ("list_id", "visitor")
            )
            yield ranked.set_column(0, "list_id", list_ids).append_column(
                "visitor", merge_keys
            )


def search_item_shards(
    joined_batches: Iterable[pa.RecordBatch], search_pass: SearchPass, rank: int
) -> Iterator[pa.RecordBatch]:
    """Yield each list's top entries across all shards joined to its batch, given rows of ``items, lists``."""
    results = []
    for batch in joined_batches:
        for serialized_pair in zip(batch["lists"], batch["items"]):
            lists, items = (
                pa.ipc.open_stream(blob.as_py()).read_all() for blob in serialized_pair
            )
            for entries in _search_item_shard(lists, items, search_pass, rank):
                results.append(entries)
                if sum(map(len, results)) > 4 * len(results[0]):
                    results = [
                        _merge_top_k(pa.concat_tables(results), len(search_pass.rules))
                    ]
    if results:
        yield from _merge_top_k(pa.concat_tables(results), len(search_pass.rules)).drop(
            "visitor"
        ).to_batches()
