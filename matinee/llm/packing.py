"""Bin-pack tokenized documents into as few training sequences as possible, splitting only oversized documents."""

import math

import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from matinee import limits
from matinee.llm.frames import (
    unnest_doc_columns,
    limit_arrow_batch_size,
    sanitize_text,
    nest_doc_columns,
)
from matinee.llm.kernels import bins, tokens
from matinee.llm.kernels.texts import release_memory, iter_text_slices
from matinee.llm.token_counts import broadcast_vocabulary
from matinee.operators.skew import find_hot_keys
from matinee.sources.scratch import materialize

CAPACITY = 1024
END_ID = 2


def chunk_documents(
    docs: DataFrame,
    capacity: int = CAPACITY,
    end_id: int = END_ID,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and split it into chunks of ``capacity``; the first may be shorter.

    Each row has ``doc_id``, the zero-based chunk index ``piece``, ``start`` (token offset in the document),
    ``length``, the token ``ids`` as little-endian uint32 values, and their checksum ``ids_crc32``. A null or empty
    text yields only the end token. Rows are chunked independently, so null and duplicate document ids pass through.
    Very long texts are not truncated. Empty input produces empty output, and other columns are dropped.
    """
    if capacity < 1:
        raise ValueError(f"capacity must be at least 1, got {capacity}")
    limit_arrow_batch_size(docs.sparkSession)
    vocabulary_bc = broadcast_vocabulary(docs.sparkSession, tokenizer_path)

    def tokenize_and_chunk(batches):
        encoder = tokens.TokenEncoder(vocabulary_bc.value)
        for batch in batches:
            row_offset = 0
            for texts in iter_text_slices(batch["text"], tokens.REUSE_BYTES):
                for offsets, ids in encoder.encode(texts):
                    text_indices, columns = tokens.split_into_pieces(
                        offsets, ids, capacity, end_id
                    )
                    yield pa.record_batch(
                        {
                            "doc_id": batch["doc_id"].take(row_offset + text_indices),
                            **columns,
                        }
                    )
                    row_offset += len(offsets) - 1
        del encoder
        release_memory()

    texts = docs.select(F.col("doc_id").cast("bigint"), sanitize_text().alias("text"))
    chunks = texts.mapInArrow(
        tokenize_and_chunk,
        "doc_id bigint, piece int, start bigint, length bigint, ids binary",
    )
    return chunks.withColumn("ids_crc32", F.crc32("ids"))


def _partition_into_pools(chunks: DataFrame, pool_size: int) -> GroupedData:
    """Hash each chunk to a ``pool`` and map pools to tasks. Pools skewed by duplicates are redistributed by row."""
    n_pools = max(1, math.ceil(chunks.count() / pool_size))
    pooled = chunks.withColumn("pool", F.pmod("draw", F.lit(n_pools)))
    if hot_keys := find_hot_keys(pooled, ["pool"]):
        (hot_rows, cold_rows), n_overflow = hot_keys.split(pooled), math.ceil(
            hot_keys.n_rows / pool_size
        )
        overflow_pool = n_pools + F.pmod(F.xxhash64("serial"), F.lit(n_overflow))
        pooled = cold_rows.unionByName(hot_rows.withColumn("pool", overflow_pool))
        n_pools = n_pools + n_overflow
    n_tasks = min(n_pools, limits.MAX_TASKS)
    pooled = pooled.withColumn("task", (F.col("pool") % n_tasks).cast("int"))
    return pooled.repartitionById(n_tasks, "task").groupBy("task", "pool")


def pack_chunks(
    chunks: DataFrame, capacity: int = CAPACITY, pool_size: int = 25_000
) -> DataFrame:
    """Add each chunk's ``sequence_id`` and its ``offset`` in that sequence, leaving no gaps between chunks.

    Chunks are hash-partitioned into pools of about ``pool_size``, each a representative sample of the lengths.
    Each pool is packed by best fit followed by local search, which costs about one extra sequence per pool
    compared with global packing. Only lengths, not token ids, are sent to the packing tasks. Duplicate chunks
    are packed separately, and empty input produces empty output. A length outside 1 to ``capacity`` raises an error.
    """
    chunk_hash = F.xxhash64("doc_id", "piece", "length")
    nested = materialize(
        nest_doc_columns(
            chunks,
            serial=F.monotonically_increasing_id(),
            length=F.col("length"),
            draw=chunk_hash,
        )
    )

    def pack_pool(pool: pa.Table) -> pa.Table:
        pool = pool.sort_by([("draw", "ascending"), ("serial", "ascending")])
        lengths = pool["length"].fill_null(0).to_numpy()
        if lengths.min() < 1 or lengths.max() > capacity:
            raise ValueError(f"pieces must have 1 to {capacity} tokens")
        bin_index, offset = bins.pack(lengths, capacity)
        sequence_id = (pool["pool"][0].as_py() << 32) + bin_index
        return pa.table(
            {"serial": pool["serial"], "sequence_id": sequence_id, "offset": offset}
        )

    pools = _partition_into_pools(nested.drop("doc"), pool_size)
    assignments = pools.applyInArrow(
        pack_pool, "serial bigint, sequence_id bigint, offset bigint"
    )
    packed = nested.join(assignments.hint("merge"), "serial")
    return unnest_doc_columns(
        packed, {"sequence_id": "sequence_id", "offset": "offset"}
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its token ``ids``, plus ``doc_ids`` and ``offsets`` for attention masking."""
    sorted_chunks = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(F.sum("length").alias("length"), sorted_chunks.alias("parts"))
        .select(
            "sequence_id",
            "length",
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.offset").alias("offsets"),
            F.aggregate(
                "parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
        )
    )
