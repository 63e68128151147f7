"""Join-based benchmark search for hash tables that are too large to broadcast. Scans the corpus once.

The executors write the tables as ``key, item, skipped`` rows, and only Bloom filters built from them are broadcast.

1. Scan for *candidate documents*: those with a window in which enough q-grams also occur in the benchmark.
2. Embed those windows, prefilter their bucket keys with a Bloom filter of the item keys, and join them to the index.
   If a single filter would exceed the broadcast limit, the walks are split into *shards* (the ``share`` column) with
   one filter each. The candidates are then read once per shard, but no walk is computed twice.
3. Join each candidate to the text of the items it collided with, and verify the matches by edit distance.
"""

import math
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matinee import limits
from matinee.kernels.arrays import offsets_to_row_indices, flatten_lists, to_numpy
from matinee.llm.frames import BATCH_BYTES, row_key, text_udf, sanitize_text
from matinee.llm.kernels import bloom, cgk
from matinee.llm.kernels.texts import SLICE_BYTES, Words, iter_text_slices
from matinee.operators import skew
from matinee.sources.scratch import checkpoint, materialize

# Each item expands to a few hundred keys, so a small amount of text is enough to fill a task.
ITEM_BYTES_PER_TASK = 2**20
_ITEM_SLICE_BYTES = 2**16
# Reserved ID of the index shard that holds the q-grams.
_GRAMS = -1


def _plan_hash_tables(
    items: DataFrame, edit_rate: float, recall: float, min_words: int
) -> tuple[list[dict], int]:
    """Return the hash table parameters for each of the few window widths, and the total key count."""

    def split_items(texts: pa.Array) -> list:
        return [
            cgk.split_item(n_words, min_words)
            for n_words in np.diff(cgk.tokenize_words(texts).offsets).tolist()
        ]

    item_parts = items.select(
        F.inline(
            text_udf(
                "array<struct<width: int, skipped: bigint, length: int>>",
                lambda: split_items,
            )
        )
    )
    width_stats = sorted(
        item_parts.groupBy("width").agg(F.max("length"), F.count("*")).collect()
    )
    table_params = [
        cgk.compute_table_params(width, max_length, edit_rate, recall)
        for width, max_length, _ in width_stats
    ]
    return table_params, cgk.TABLES_PER_WALK * sum(
        params["n_walks"] * count
        for params, (*_, count) in zip(table_params, width_stats)
    )


def _map_word_batches(
    rows: DataFrame, func: Callable, schema: str, slice_bytes: int = SLICE_BYTES
) -> DataFrame:
    """Apply ``func`` to size-bounded slices of the rows and their tokenized ``text``; return the columns it yields."""

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            offset = 0
            for texts in iter_text_slices(batch["text"], slice_bytes):
                yield from map(
                    pa.record_batch,
                    func(batch.slice(offset, len(texts)), cgk.tokenize_words(texts)),
                )
                offset += len(texts)

    return rows.mapInArrow(process_batches, schema)


def _write_index(
    items: DataFrame, table_params: list[dict], n_shards: int, min_words: int
) -> DataFrame:
    """Materialize the index as ``key, item, skipped, share`` rows. ``skipped`` is the item part's word offset."""

    def build_entries(rows: pa.RecordBatch, words: Words) -> Iterator[dict]:
        def to_columns(keys: np.ndarray, item, word_offset, share) -> dict:
            values = np.broadcast_arrays(keys.view(np.int64), item, word_offset, share)
            return dict(zip(("key", "item", "skipped", "share"), map(np.ravel, values)))

        for qgram_hashes in cgk.hash_prefilter_qgrams(words).values():
            yield to_columns(np.unique(qgram_hashes), 0, 0, _GRAMS)
        n_walks = {params["width"]: params["n_walks"] for params in table_params}
        for width, parts in cgk.group_parts_by_width(words, min_words).items():
            keys = cgk.compute_part_keys(words, parts, width, n_walks[width])
            walk_idx = np.arange(len(keys))[:, None] // cgk.TABLES_PER_WALK
            yield to_columns(
                keys,
                to_numpy(rows["item"])[parts.item],
                parts.skipped,
                walk_idx % n_shards,
            )

    schema = "key bigint, item bigint, skipped bigint, share bigint"
    return materialize(
        _map_word_batches(
            items.select("item", "text"), build_entries, schema, _ITEM_SLICE_BYTES
        ),
        "share",
    )


def _broadcast_filter(index: DataFrame, share: int) -> Broadcast:
    """Build and broadcast a Bloom filter of one shard's keys, capped at the broadcast limit."""
    spark = index.sparkSession
    keys = index.filter(F.col("share") == share).select("key")
    n_slots = bloom.compute_slot_count(keys.count(), limits.max_broadcast_bytes(spark))

    def compute_masks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for slot, bits in bloom.iter_slot_masks(
                to_numpy(batch["key"]).view(np.uint64), n_slots
            ):
                yield pa.record_batch({"slot": slot, "bits": bits.view(np.int64)})

    masks = (
        keys.mapInArrow(compute_masks, "slot int, bits bigint")
        .groupBy("slot")
        .agg(F.bit_or("bits").alias("bits"))
    )
    masks = masks.toArrow()
    slots = np.zeros(n_slots, np.uint64)
    slots[to_numpy(masks["slot"])] = to_numpy(masks["bits"]).view(np.uint64)
    return spark.sparkContext.broadcast(slots)


def _find_candidate_docs(
    docs: DataFrame, table_params: list[dict], qgram_filter: Broadcast
) -> DataFrame:
    """Return ``row``, ``text`` and a unique ``suspect`` ID for each document that passes the q-gram prefilter."""

    def has_candidate_window(texts: pa.Array) -> np.ndarray:
        is_candidate = np.zeros(len(texts), bool)
        words = cgk.tokenize_words(texts)
        for _, _, rows in cgk.iter_candidate_windows(
            table_params,
            words,
            lambda _, hashes: bloom.contains(qgram_filter.value, hashes),
        ):
            is_candidate[rows] = True
        return is_candidate

    candidate_docs = docs.filter(text_udf("boolean", lambda: has_candidate_window))
    candidate_id = F.monotonically_increasing_id().alias("suspect")
    return materialize(
        candidate_docs.select(
            candidate_id, row_key().alias("row"), sanitize_text().alias("text")
        )
    )


def _find_collisions(
    candidate_docs: DataFrame,
    table_params: list[dict],
    qgram_filter: Broadcast,
    index: DataFrame,
    walks: slice,
) -> DataFrame:
    """Probe one shard's tables and return ``suspect, item`` and the word ``position`` where the item would start."""
    key_filter = _broadcast_filter(index, walks.start)

    def build_probes(rows: pa.RecordBatch, words: Words) -> Iterator[dict]:
        windows = cgk.iter_candidate_windows(
            table_params,
            words,
            lambda _, hashes: bloom.contains(qgram_filter.value, hashes),
        )
        for _, text_idx, start, key in cgk.iter_probe_keys(
            windows, words, lambda keys: bloom.contains(key_filter.value, keys), walks
        ):
            relative_start = start - words.offsets[text_idx]
            yield {
                "suspect": rows["suspect"].take(text_idx),
                "start": relative_start,
                "key": key.view(np.int64),
            }

    probes = materialize(
        _map_word_batches(
            candidate_docs.drop("row"),
            build_probes,
            "suspect bigint, start bigint, key bigint",
        )
    )
    key_filter.destroy()
    shard_entries = index.filter(F.col("share") == walks.start)
    hits = skew.join_large_lookup(
        probes, shard_entries, ["key"], "inner", row_bytes=F.lit(40)
    )
    return hits.selectExpr("suspect", "item", "start - skipped AS position")


def _verify_candidates(
    candidate_docs: DataFrame,
    collisions: DataFrame,
    items: DataFrame,
    n_bytes: int,
    edit_rate: float,
) -> DataFrame:
    """Verify matches by edit distance. Items are batched by size, since a document may quote the whole benchmark."""

    def compute_edit_distances(rows: pa.RecordBatch, words: Words) -> Iterator[dict]:
        offsets, candidate_items = flatten_lists(rows["wanted"])
        pairs = zip(
            offsets_to_row_indices(offsets).tolist(), range(len(candidate_items))
        )
        positions_by_pair = dict(
            zip(pairs, candidate_items.field("positions").to_pylist())
        )
        text_idx, item_idx, *match_fields = cgk.verify_matches(
            words,
            positions_by_pair,
            cgk.spell(cgk.tokenize_words(candidate_items.field("text"))),
            edit_rate,
        ).T
        match_keys = {
            "row": rows["row"].take(text_idx),
            "item_id": candidate_items.field("item_id").take(item_idx),
        }
        yield match_keys | dict(zip(("edits", "start", "end"), match_fields))

    candidate_pairs = materialize(
        collisions.groupBy("suspect", "item").agg(
            F.collect_set("position").alias("positions")
        )
    )
    pairs_with_text = skew.join_lookup(
        candidate_pairs, items, "item", "inner", F.octet_length("text") + 32
    )
    item_batches = pairs_with_text.groupBy(
        "suspect", F.pmod(F.xxhash64("item"), F.lit(math.ceil(n_bytes / BATCH_BYTES)))
    )
    item_batches = item_batches.agg(
        F.collect_list(F.struct("item_id", "text", "positions")).alias("wanted")
    )
    joined = candidate_docs.join(
        item_batches.select("suspect", "wanted").hint("merge"), "suspect"
    )
    schema = "row struct<doc_id: bigint, text_hash: bigint>, item_id bigint, edits bigint, start bigint, end bigint"
    return _map_word_batches(joined, compute_edit_distances, schema).withColumn(
        "edits", F.col("edits").cast("int")
    )


def search_by_join(
    docs: DataFrame,
    items: DataFrame,
    n_bytes: int,
    edit_rate: float,
    recall: float,
    min_words: int,
) -> DataFrame:
    """Return matches as ``row, item_id, edits, start, end``. ``items`` has ``item_id, text`` and totals ``n_bytes``."""
    spark = docs.sparkSession
    repartitioned = items.repartition(
        limits.task_count(spark, n_bytes, ITEM_BYTES_PER_TASK), "item_id", "text"
    )
    items = checkpoint(
        repartitioned.withColumn("item", F.monotonically_increasing_id())
    )
    table_params, n_keys = _plan_hash_tables(items, edit_rate, recall, min_words)
    n_shards = math.ceil(
        n_keys * bloom.BYTES_PER_HASH / limits.max_broadcast_bytes(spark)
    )
    n_shards = max(
        (min(n_shards, params["n_walks"]) for params in table_params), default=1
    )
    index = _write_index(items, table_params, n_shards, min_words)

    qgram_filter = _broadcast_filter(index, _GRAMS)
    candidate_docs = _find_candidate_docs(docs, table_params, qgram_filter)
    collisions = [
        _find_collisions(
            candidate_docs,
            table_params,
            qgram_filter,
            index,
            slice(share, None, n_shards),
        )
        for share in range(n_shards)
    ]
    qgram_filter.destroy()
    return materialize(
        _verify_candidates(
            candidate_docs,
            reduce(DataFrame.union, collisions),
            items,
            n_bytes,
            edit_rate,
        )
    )
