"""Predefined queries that apply each corpus operator to a full table in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matinee.llm import (
    decontamination,
    language,
    near_duplicates,
    packing,
    pii,
    quality,
    search,
    sharding,
    token_counts,
    token_store,
    toxicity,
    warc,
)
from matinee.llm.kernels.patterns import PII_TYPES
from matinee.llm.tables import held_out, read_table
from matinee.sources import files
from matinee.sources.scratch import get_shared_folder, materialize

N_SHARDS = 8
STORE_VOCABULARY = "word_bpe_49k.json"


def token_length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count documents by token length, with the quantile and the token total after truncation at each length."""
    return token_counts.length_histogram(read_table(spark, data_dir, "documents"))


def toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Train a toxicity classifier on the labelled documents, excluding the 25% held-out split."""
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels")
    return toxicity.fit_toxicity(
        toxicity.get_labelled_examples(docs, labels.filter(~held_out()))
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and whether its label was held out from training."""
    scored_df = toxicity.score_toxicity(
        read_table(spark, data_dir, "documents"), toxicity_model(spark, data_dir)
    )
    return scored_df.select(
        "doc_id", held_out().alias("held_out"), "score", "predicted"
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard (out of eight), a slot in that shard, and its shard after scaling to nine.

    ``size`` is the text's byte length plus one separator, and ``text_crc32`` is a checksum for verifying
    copies; a null text is treated as empty. ``law`` names the sharding strategy, which is always by key.
    """
    text_bytes = F.coalesce("text", F.lit("")).cast("binary")
    manifest_df = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (F.length(text_bytes).cast("bigint") + 1).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    sharded_df = sharding.assign_shards(materialize(manifest_df), N_SHARDS)
    return sharded_df.withColumn(
        "grown_shard", sharding.compute_shard_id("doc_id", N_SHARDS + 1)
    )


def archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC and read them back, returning each payload's size, SHA-1 and record type."""
    archive_dir = files.join(
        files.make_temporary_folder(spark, get_shared_folder(spark)), "archives"
    )
    warc.write_warc(read_table(spark, data_dir, "pages"), archive_dir)
    payload_cols = {
        "payload_bytes": F.length("payload").cast("bigint"),
        "payload_digest": F.sha1("payload"),
    }
    records_df = (
        warc.read_warc(spark, archive_dir).withColumns(payload_cols).drop("payload")
    )
    return warc.resolve_revisits(records_df, *payload_cols).select(
        "page_id", *payload_cols, "record_type", "refers_to"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and pass/fail flag, using references built from the same corpus."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    return quality.evaluate_quality(docs, quality.build_language_references(docs)).drop(
        "text", "lang"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's connected component, linking pairs with a word-bigram Jaccard similarity >= 0.8."""
    config = near_duplicates.SimilarityConfig(shingle_words=2)
    return near_duplicates.near_duplicate_groups(
        read_table(spark, data_dir, "documents"), config
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document chunk's position in the packed 1024-token sequences and a checksum of its token ids."""
    return packing.pack_chunks(
        packing.chunk_documents(read_table(spark, data_dir, "documents")).drop("ids")
    )


def _format_spans(spans: Column) -> Column:
    return F.array_join(
        F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        ),
        ",",
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans as ``kind:start:end``, with counts and a digest of those marked ``certain``."""
    pii_df = pii.detect_pii(
        read_table(spark, data_dir, "documents"),
        pii.fit_tagger(pii.create_synthetic_examples_df(spark)),
    )
    certain_spans = F.filter("spans", lambda span: span.certain)

    def count_spans(pii_type: str) -> Column:
        return (
            F.size(F.filter(certain_spans, lambda span: span.kind == pii_type))
            .cast("bigint")
            .alias(f"n_{pii_type}")
        )

    digest = F.sha2(_format_spans(certain_spans), 256).alias("base_sha256")
    return pii_df.select(
        "doc_id",
        *map(count_spans, PII_TYPES),
        digest,
        _format_spans(F.col("spans")).alias("spans"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, with the closest item and its word-level edit distance."""
    docs = read_table(spark, data_dir, "documents")
    benchmark = read_table(spark, data_dir, "benchmark")
    return decontamination.flag_contaminated(docs, benchmark).select(
        "doc_id", "contaminated", "closest_item", "edits"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using models trained without the 25% held-out split."""
    docs = read_table(spark, data_dir, "documents")
    predictions_df = language.identify_language(
        docs, language.fit_language_model(docs.filter(~held_out()))
    )
    return predictions_df.select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score", "bits"
    )


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten documents in the corpus for each benchmark item, ranked by BM25."""
    return search.search(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def token_store_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to a token store and read them back, returning token offsets, counts and checksums."""
    store_dir = files.join(
        files.make_temporary_folder(spark, get_shared_folder(spark)), "tokens"
    )
    docs = read_table(spark, data_dir, "documents")
    token_store.write_tokens(
        docs, store_dir, token_counts.get_vocabulary_path(STORE_VOCABULARY)
    )
    tokens_df = token_store.read_tokens(spark, store_dir)
    return tokens_df.selectExpr(
        "doc_id",
        "start",
        "length(ids) div 4 AS n_tokens",
        "crc32(ids) AS ids_crc32",
        "n_bytes",
    )
