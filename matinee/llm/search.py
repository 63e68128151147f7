"""Exact top-k BM25 search over a full corpus for a batch of queries.

The texts are scanned once, keeping only each document's length and its term frequencies for the query terms.
Each task then multiplies dense document tiles by dense query tiles and emits its top ``k`` documents per
query, so neither the documents nor the full set of query-document pairs is ever shuffled.

Scoring uses integer arithmetic, so scores and ties do not depend on partitioning. With N documents that have
at least one term, L terms in total, and ``div`` as floor division:

- a term with document frequency df has the IDF weight ``floor(1000 * ln((2 N + 2) / (2 df + 1)))``;
- a document of n terms has the length norm ``100 - b + (b n N div L)``;
- a term with frequency tf in that document has the impact ``10**9 tf div (1000 tf + k1 norm)``;
- the document's score is the sum of weight times impact over the query's distinct terms.
"""

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matinee import limits
from matinee.llm.frames import text_udf
from matinee.llm.kernels import impacts
from matinee.llm.kernels.impacts import BM25Params
from matinee.llm.kernels.texts import release_memory
from matinee.operators.skew import validate_k, join_lookup, top_k
from matinee.sources.scratch import materialize

DOCS_AT_ONCE = 4096
_HITS = "query bigint, score bigint, doc_id bigint"
_TERM_FIELDS = {
    "length": "bigint",
    "terms": "array<string>",
    "counts": "array<bigint>",
    "slots": "array<int>",
}


def _make_term_count_udf(*fields: str, screen: Broadcast | None = None) -> Column:
    def count_batch_terms(texts: pa.Array) -> pa.Array:
        return (
            pa.record_batch(impacts.count_terms(texts, screen and screen.value))
            .select(fields)
            .to_struct_array()
        )

    return text_udf(
        ", ".join(f"{name} {_TERM_FIELDS[name]}" for name in fields),
        lambda: count_batch_terms,
    )


def _deduplicate_queries(queries: DataFrame) -> DataFrame:
    """Return one row per ``item_id``, with a numeric ``query`` id, its distinct ``terms`` and their hash slots."""
    tokenized_df = queries.select(
        "item_id", _make_term_count_udf("terms", "slots").alias("found")
    )
    terms_df = tokenized_df.select(
        "item_id",
        F.inline(F.arrays_zip("found.terms", "found.slots")).alias("term", "slot"),
    )
    grouped_df = (
        terms_df.distinct()
        .groupBy("item_id")
        .agg(F.collect_list(F.struct("term", "slot")).alias("terms"))
    )
    return materialize(grouped_df.withColumn("query", F.monotonically_increasing_id()))


def _count_document_terms(docs: DataFrame, query_terms_df: DataFrame) -> DataFrame:
    """Return ``doc_id, length, terms, counts``. A fixed-size hash mask filters out most non-query terms."""
    slot_mask = np.zeros(impacts.TERM_SLOTS, bool)
    slot_mask[query_terms_df.select("slot").distinct().toArrow()["slot"].to_numpy()] = (
        True
    )
    broadcast_mask = docs.sparkSession.sparkContext.broadcast(slot_mask)
    term_counts = _make_term_count_udf(
        "length", "terms", "counts", screen=broadcast_mask
    )
    doc_terms_df = materialize(
        docs.select(F.col("doc_id").cast("bigint"), term_counts.alias("found")).select(
            "doc_id", "found.*"
        )
    )
    broadcast_mask.destroy()
    return doc_terms_df


def _compute_term_weights(
    query_terms_df: DataFrame, doc_terms_df: DataFrame, n_docs: int
) -> DataFrame:
    """Return ``query, term, weight`` for the query terms that occur in the corpus and have a positive IDF weight."""
    doc_freq_df = (
        doc_terms_df.select(F.explode("terms").alias("term")).groupBy("term").count()
    )
    idf = F.floor(1000 * F.log((2.0 * n_docs + 2) / (2.0 * F.col("count") + 1)))
    idf_df = materialize(
        doc_freq_df.select("term", idf.alias("weight")).filter("weight > 0")
    )
    return materialize(
        join_lookup(
            query_terms_df.select("query", "term"),
            idf_df,
            "term",
            row_bytes=F.octet_length("term") + 32,
        )
    )


def _iter_query_blocks(weights_df: DataFrame, depth: int = 0) -> Iterator[DataFrame]:
    """Yield blocks of whole queries, splitting recursively until each fits the broadcast limit or has one query."""
    n_bytes, has_multiple_queries = weights_df.selectExpr(
        "sum(octet_length(term) + 64)", "min(query) < max(query)"
    ).first()
    n_blocks = math.ceil(
        (n_bytes or 0) / limits.max_broadcast_bytes(weights_df.sparkSession)
    )
    if n_blocks > 1 and has_multiple_queries:
        for block in range(n_blocks + 1):
            yield from _iter_query_blocks(
                weights_df.filter(
                    f"pmod(xxhash64(query, {depth}), {n_blocks + 1}) = {block}"
                ),
                depth + 1,
            )
    elif n_blocks:
        yield weights_df


def _best_of_block(
    normed: DataFrame, block: DataFrame, weighting: BM25Params, k: int
) -> DataFrame:
    broadcast_block = normed.sparkSession.sparkContext.broadcast(block.toArrow())

    def rank_partition(batches):
        accumulator = impacts.TopKAccumulator(broadcast_block.value, weighting, k)
        for batch in batches:
            for start in range(0, len(batch), DOCS_AT_ONCE):
                accumulator.add(batch.slice(start, DOCS_AT_ONCE))
        yield from accumulator.result().to_batches()
        release_memory()

    hits_df = materialize(
        top_k(
            normed.mapInArrow(rank_partition, _HITS),
            ["query"],
            [F.desc("score"), F.asc_nulls_last("doc_id")],
            k,
        )
    )
    broadcast_block.destroy()
    return hits_df


def search(
    docs: DataFrame,
    queries: DataFrame,
    k: int = 10,
    weighting: BM25Params = BM25Params(),
) -> DataFrame:
    """Return ``item_id, rank, doc_id, score`` for each query's top ``k`` documents with a positive score.

    ``queries`` must have ``item_id`` and ``text``. A term is a run of ASCII letters, digits and non-ASCII
    characters; only A to Z are lowercased.

    - Ties are broken by ascending ``doc_id``, nulls last, so ranks are unique and start at 1.
    - ``docs`` is not deduplicated: duplicate rows are counted and returned as separate documents.
    - Rows of ``queries`` with the same id, including null, are merged into one query with all their terms.
    - A null or empty text has no terms: such a document is not counted, and such a query returns no rows.
    - Long texts are processed in chunks, without truncation. If either input is empty, so is the result.
    - Other columns are ignored, regardless of their names.
    """
    validate_k(k)
    if weighting.k1_tenths < 0 or not 0 <= weighting.b_percent <= 100:
        raise ValueError(f"need k1 of at least 0 and b from 0 to 100, got {weighting}")
    unique_queries_df = _deduplicate_queries(queries)
    query_terms_df = unique_queries_df.select("query", F.inline("terms"))
    doc_terms_df = _count_document_terms(docs, query_terms_df)
    n_docs, n_terms = doc_terms_df.selectExpr(
        "count_if(length > 0)", "greatest(sum(length), 1)"
    ).first()
    b = weighting.b_percent
    norm = F.expr(
        f"{100 - b} + (CAST(length AS decimal(12)) * {b * n_docs}BD) div {n_terms}BD"
    )
    normed_df = doc_terms_df.filter("size(terms) > 0").select(
        "doc_id", norm.alias("norm"), "terms", "counts"
    )
    block_hits = (
        _best_of_block(normed_df, block, weighting, k)
        for block in _iter_query_blocks(
            _compute_term_weights(query_terms_df, doc_terms_df, n_docs)
        )
    )
    hits_df = reduce(
        DataFrame.unionByName,
        block_hits,
        docs.sparkSession.createDataFrame([], f"{_HITS}, rank int"),
    )
    return hits_df.join(unique_queries_df.select("query", "item_id"), "query").select(
        "item_id", "rank", "doc_id", "score"
    )
