"""Compressed binary storage for a tokenized corpus, with random access to individual documents.

Each document is one Zstandard frame. Short frames compress poorly on their own, so all frames share a dictionary
trained on the token ids of a sample. A store is a directory containing:

- ``shards/part-N.tokens``: a header with the dictionary hash, followed by the frames in ascending ``doc_id`` order;
- ``index``: a Parquet table in the same order, with each frame's ``shard``, ``offset`` and ``n_bytes``;
- ``manifest.json``: the dictionary, the dictionary and vocabulary hashes, and the totals;
- a completion marker, which is written last.

Tasks access the shards through ``pyarrow.fs``, which supports ``hdfs://``, ``s3://``, ``gs://`` and shared mounts.
"""

import base64
import hashlib
from collections.abc import Collection
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from matinee import limits
from matinee.kernels.arrays import lengths_to_offsets
from matinee.llm.frames import limit_arrow_batch_size, sanitize_text
from matinee.llm.kernels import shards
from matinee.llm.kernels.archives import locate
from matinee.llm.kernels.texts import changes, release_memory
from matinee.llm.kernels.tokens import TokenEncoder, ids_to_binary
from matinee.llm.packing import END_ID
from matinee.llm.token_counts import broadcast_vocabulary
from matinee.operators.skew import join_lookup, with_row_number
from matinee.sources import files
from matinee.sources.scratch import materialize

INDEX_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint, shard int, offset bigint, n_bytes bigint"
_SHARD_NAME_TEMPLATE = "part-{:05}.tokens"


@dataclass(frozen=True)
class StoreConfig:
    """Sharding and compression settings. They do not affect the token ids that are read back.

    Each shard holds about ``shard_bytes`` of text. The dictionary is trained on at most ``sample_docs`` distinct
    texts, sampled by hash from those of up to ``sample_text_bytes``; longer texts compress well without one.
    """

    shard_bytes: int = 64 * 2**20
    level: int = 6
    dictionary_bytes: int = 2**16
    sample_docs: int = 2000
    sample_text_bytes: int = 2**13


def _fit_codec(
    texts_df: DataFrame,
    n_short_docs: int,
    vocabulary: Broadcast,
    end_id: int,
    config: StoreConfig,
) -> shards.ShardCodec:
    max_token_id = max(
        end_id, *Tokenizer.from_str(vocabulary.value).get_vocab().values()
    )
    id_bytes = 2 if max_token_id < 2**16 else 4

    def serialize_partition(batches):
        encoder = TokenEncoder(vocabulary.value)
        for batch in batches:
            encoded_docs = shards.serialize(encoder, batch["text"], id_bytes, end_id)
            yield pa.record_batch(
                {"ids": pa.array([ids.tobytes() for ids in encoded_docs], pa.binary())}
            )

    sample_modulus = max(1, n_short_docs // (2 * config.sample_docs))
    candidates_df = texts_df.filter(
        f"octet_length(text) <= {config.sample_text_bytes} AND xxhash64(text) % {sample_modulus} = 0"
    )
    sample_df = (
        candidates_df.select("text")
        .distinct()
        .orderBy(F.xxhash64("text"))
        .limit(config.sample_docs)
    )
    samples = sorted(
        sample_df.mapInArrow(serialize_partition, "ids binary")
        .toArrow()["ids"]
        .to_pylist()
    )
    return shards.ShardCodec(
        id_bytes,
        shards.train_dictionary(samples, config.dictionary_bytes, config.level),
    )


def _write_shards(
    texts_df: DataFrame,
    shards_uri: str,
    vocabulary: Broadcast,
    codec: shards.ShardCodec,
    end_id: int,
    level: int,
) -> DataFrame:
    """Write each partition as a shard and return the index, with ``start`` still relative to its shard."""

    def write_partition(batches):
        if (batch := next(batches, None)) is None:
            return
        (file_system, path), task_context = locate(shards_uri), TaskContext.get()
        encoder = TokenEncoder(vocabulary.value)
        compressor = codec.compressor(level)
        n_tokens_written = 0
        temp_path = f"{path}/.attempt-{task_context.taskAttemptId()}"
        with file_system.open_output_stream(
            temp_path, compression=None, buffer_size=2**20
        ) as stream:
            byte_offset = stream.write(codec.header())
            while batch is not None:
                encoded_docs = shards.serialize(
                    encoder, batch["text"], codec.id_bytes, end_id
                )
                sizes = [
                    (len(ids), stream.write(compressor.compress(ids)))
                    for ids in encoded_docs
                ]
                n_tokens, n_bytes = np.array(sizes).T
                starts, offsets = n_tokens_written + lengths_to_offsets(
                    n_tokens
                ), byte_offset + lengths_to_offsets(n_bytes)
                shard_ids = np.full(len(batch), task_context.partitionId(), np.int32)
                index_cols = {
                    "start": starts[:-1],
                    "n_tokens": n_tokens,
                    "shard": shard_ids,
                    "offset": offsets[:-1],
                }
                yield pa.record_batch(
                    {"doc_id": batch["doc_id"], **index_cols, "n_bytes": n_bytes}
                )
                n_tokens_written, byte_offset, batch = (
                    starts[-1],
                    offsets[-1],
                    next(batches, None),
                )
        file_system.move(
            temp_path,
            f"{path}/{_SHARD_NAME_TEMPLATE.format(task_context.partitionId())}",
        )
        del encoder
        release_memory()

    return materialize(texts_df.mapInArrow(write_partition, INDEX_SCHEMA))


def _with_global_offsets(index_df: DataFrame) -> DataFrame:
    shard_totals_df = materialize(
        index_df.groupBy("shard").agg(F.sum("n_tokens").alias("own"))
    )
    running_totals_df = with_row_number(
        shard_totals_df, [], ["shard"], "position", sums={"so_far": F.col("own")}
    )
    base_offsets_df = materialize(
        running_totals_df.selectExpr("shard", "so_far - own AS base")
    )
    return (
        join_lookup(index_df, base_offsets_df, "shard")
        .withColumn("start", F.expr("base + start"))
        .select(index_df.columns)
    )


def write_tokens(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str | None = None,
    end_id: int = END_ID,
    config: StoreConfig = StoreConfig(),
) -> dict:
    """Tokenize each ``text`` in full, append ``end_id``, write a store to a new folder, and return its manifest.

    - Documents are sorted by ascending ``doc_id``, nulls first, with ties broken by text hash.
    - A null or empty text is stored as just ``end_id``. A long text is still one frame, and duplicate rows are kept.
    - Empty input gives an empty store. Other columns are ignored, regardless of their names.

    The texts are shuffled once. Each task writes its shard to a hidden temporary file and then renames it, so a
    retry replaces the entire shard.
    """
    spark = docs.sparkSession
    if not 0 <= end_id < 2**32:
        raise ValueError(f"the end id must be an unsigned 32-bit number, got {end_id}")
    if files.exists(spark, folder):
        raise FileExistsError(folder)
    limit_arrow_batch_size(spark)
    vocabulary = broadcast_vocabulary(spark, tokenizer_path)
    texts_df = docs.select(
        F.col("doc_id").cast("bigint"), sanitize_text().alias("text")
    )
    text_bytes = F.octet_length("text")
    n_bytes, n_short_docs = texts_df.agg(
        F.sum(text_bytes + 64), F.count_if(text_bytes <= config.sample_text_bytes)
    ).first()
    codec = _fit_codec(texts_df, n_short_docs, vocabulary, end_id, config)

    # Use the input partition id as the last range key so that even identical rows are spread across shards.
    keyed_df = texts_df.withColumns(
        {"tie": F.xxhash64("text"), "origin": F.spark_partition_id()}
    )
    n_shards = limits.task_count(spark, n_bytes or 0, config.shard_bytes)
    partitioned_df = keyed_df.repartitionByRange(n_shards, "doc_id", "tie", "origin")
    sorted_df = partitioned_df.sortWithinPartitions("doc_id", "tie").select(
        "doc_id", "text"
    )
    shards_uri = files.make_folder(spark, files.join(folder, "shards"))
    index_df = _write_shards(
        sorted_df, shards_uri, vocabulary, codec, end_id, config.level
    )
    _with_global_offsets(index_df).write.parquet(files.join(folder, "index"))

    totals_df = index_df.selectExpr(
        "count(*) AS n_docs",
        *(f"zeroifnull(sum({name})) AS {name}" for name in ("n_tokens", "n_bytes")),
    )
    manifest = totals_df.first().asDict() | {
        "end_id": end_id,
        "id_bytes": codec.id_bytes,
        "vocabulary_sha256": hashlib.sha256(vocabulary.value.encode()).hexdigest(),
        "dictionary_sha256": hashlib.sha256(codec.dictionary).hexdigest(),
        "dictionary": base64.b64encode(codec.dictionary).decode(),
    }
    files.write_json(spark, files.join(folder, "manifest.json"), manifest)
    files.mark_complete(spark, folder)
    return manifest


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the index of a fully written store. ``start`` is the total token count of all preceding documents."""
    if not files.is_complete(spark, folder):
        raise FileNotFoundError(f"{folder} holds no completely written token store")
    return spark.read.schema(INDEX_SCHEMA).parquet(
        files.escape_glob(files.join(folder, "index"))
    )


def read_tokens(
    spark: SparkSession, folder: str, doc_ids: Collection[int] | DataFrame | None = None
) -> DataFrame:
    """Return a store's index with each document's token ``ids``, as little-endian unsigned 32-bit integers.

    If ``doc_ids`` is given, as a collection or a DataFrame with a ``doc_id`` column, only those frames are read.
    A corrupt frame, or a shard written with a different dictionary, raises an error.
    """
    index_df = read_index(spark, folder)
    if isinstance(doc_ids, DataFrame):
        index_df = join_lookup(
            index_df,
            materialize(doc_ids.select("doc_id").distinct()),
            "doc_id",
            "left_semi",
        )
    elif doc_ids is not None:
        index_df = index_df.filter(F.col("doc_id").isin(list(doc_ids)))
    manifest = files.read_json(spark, files.join(folder, "manifest.json"))
    codec = shards.ShardCodec(
        manifest["id_bytes"], base64.b64decode(manifest["dictionary"])
    )
    shards_uri = files.qualify_path(spark, files.join(folder, "shards"))

    def read_partition(batches):
        file_system, path = locate(shards_uri)
        for batch in batches:
            shard_ids = batch["shard"].to_numpy()
            for start, end in pairwise(
                [*np.flatnonzero(changes(shard_ids)), len(shard_ids)]
            ):
                entries = batch[start:end]
                with file_system.open_input_file(
                    f"{path}/{_SHARD_NAME_TEMPLATE.format(shard_ids[start])}"
                ) as file:
                    for entry_slice, ids in shards.read_frames(file, codec, entries):
                        binary_ids = ids_to_binary(
                            entries["n_tokens"][entry_slice].to_numpy(), ids
                        ).cast(pa.binary())
                        yield entries[entry_slice].append_column("ids", binary_ids)
        release_memory()

    # The index is much smaller than the frames, so its own file splits would give too few tasks.
    n_tasks = limits.task_count(spark, manifest["n_bytes"], StoreConfig.shard_bytes)
    partitioned_df = (
        index_df.repartitionById(n_tasks, "shard")
        if doc_ids is None
        else index_df.repartition("shard")
    )
    return partitioned_df.sortWithinPartitions("shard", "offset").mapInArrow(
        read_partition, f"{INDEX_SCHEMA}, ids binary"
    )
