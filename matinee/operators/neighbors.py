"""Nearest-neighbor search by text similarity, returning ``item_id, rank, neighbor_id, score`` rows."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matinee import limits
from matinee.functions.scores import round_for_ranking
from matinee.kernels.arrays import to_list_array
from matinee.kernels.blocks import ItemBlock
from matinee.kernels.ranking import LISTS_SCHEMA, rank_batch
from matinee.kernels.rules import TextRule
from matinee.operators import skew
from matinee.operators.audience import ItemAudience
from matinee.operators.content import ContentModel
from matinee.operators.scoring import Scorer
from matinee.sources.scratch import measured

POSTINGS_PER_TASK = 500_000


def _to_neighbor_schema(entries: DataFrame) -> DataFrame:
    return entries.selectExpr(
        "source_id AS item_id", "rank", "item_id AS neighbor_id", "score"
    )


def similar_items(content: ContentModel, k: int = 10) -> DataFrame:
    """Return the exact ``k`` nearest neighbors of each catalogue item, excluding itself. Zero scores are eligible."""
    scorer = Scorer(vectors=content.vectors)
    return _to_neighbor_schema(
        scorer.entries(ItemAudience(scorer.vectors, k), [TextRule()])
    )


def match_items(vectors: DataFrame, content: ContentModel, k: int = 10) -> DataFrame:
    """For each external item, return the ``k`` most similar catalogue items that share a term with it."""
    external_items = ItemAudience(vectors, k, exclude_self=False)
    scorer = Scorer(vectors=content.vectors)
    return _to_neighbor_schema(
        scorer.entries(external_items, [TextRule(positive_only=True)])
    )


def similar_items_approx(
    content: ContentModel, k: int = 10, block_size: int = 256
) -> DataFrame:
    """Return approximate ``k`` nearest neighbors, at a per-item cost independent of catalogue size.

    Items are placed in an inverted index and scored exactly against one block of each of their
    terms' posting lists. A rare term's posting list stays in a single block, so all of its pairs are
    found. A frequent term's posting list is sorted so that items sharing even more frequent terms
    are adjacent, and is then split into blocks. Each block emits at most ``k`` entries per item.
    """
    postings, n_postings = measured(_build_postings(content), "count(*)")
    order_by = ["later_terms", F.desc("weight"), "item_id"]
    numbered_postings = skew.with_row_number(postings, ["start"], order_by, "pos")
    block_id = F.expr(f"(start + if(df <= {block_size}, 0, pos - 1)) div {block_size}")

    def search_block(block):
        item_ids, first_indices = np.unique(
            block["item_id"].to_numpy(), return_index=True
        )
        vectors = block["vector"].take(first_indices)
        n_items = len(item_ids)
        null_factors = pa.nulls(n_items, pa.list_(pa.float64()))
        null_ids = pa.nulls(n_items, pa.int64())
        items = {
            "item_id": item_ids,
            "vector": vectors,
            "factors": null_factors,
            "pop_rank": null_ids,
        }
        queries = {
            "list_id": item_ids,
            "user_id": null_ids,
            "k": np.full(n_items, k, np.int32),
            "cold": np.ones(n_items, bool),
            "factors": null_factors,
            "profile": vectors.combine_chunks(),
            "seen": to_list_array(np.arange(n_items + 1), pa.array(item_ids)),
        }
        rules = [TextRule(positive_only=True)]
        return rank_batch(
            pa.record_batch(queries), ItemBlock(pa.table(items), 0), rules
        )

    candidates = (
        numbered_postings.select(
            block_id.alias("block"), F.expr("bigint(item_id)"), "vector"
        )
        .repartition(
            limits.task_count(postings.sparkSession, n_postings, POSTINGS_PER_TASK),
            "block",
        )
        .groupBy("block")
        .applyInArrow(search_block, LISTS_SCHEMA)
        .selectExpr("list_id AS source_id", "inline(entries)")
        .groupBy("source_id", "item_id")
        .agg(F.max("score").alias("score"))
    )
    return _to_neighbor_schema(
        skew.top_k(
            candidates, ["source_id"], [round_for_ranking("score").desc(), "item_id"], k
        )
    )


def _build_postings(content: ContentModel) -> DataFrame:
    """Build an inverted index with one row per item and term, including the item's vector.

    ``start`` is the offset of the term's posting list when all lists are concatenated, rarest term
    first, so it also identifies the term. ``later_terms`` holds the item's more frequent terms.
    """
    # The unpartitioned window is safe: it runs over the vocabulary, whose size is a model parameter.
    rarer_terms_window = Window.orderBy("df", "term").rowsBetween(
        Window.unboundedPreceding, -1
    )
    term_offsets = content.vocabulary.select(
        "term",
        "df",
        F.coalesce(F.sum("df").over(rarer_terms_window), F.lit(0)).alias("start"),
    )
    term_weights = content.vectors.select("item_id", F.inline("vector"))
    return (
        skew.join_lookup(
            term_weights, term_offsets, "term", row_bytes=F.octet_length("term") + 48
        )
        .groupBy("item_id")
        .agg(
            F.expr("sort_array(collect_list(struct(start, df, term, weight))) AS terms")
        )
        .selectExpr(
            "item_id",
            "transform(terms, t -> named_struct('term', t.term, 'weight', t.weight)) AS vector",
            "terms.start AS starts",
            "terms",
        )
        .selectExpr(
            "item_id", "vector", "starts", "posexplode(terms) AS (place, filed)"
        )
        .selectExpr(
            "item_id",
            "vector",
            "filed.start",
            "filed.df",
            "filed.weight",
            "slice(starts, place + 2, size(starts)) AS later_terms",
        )
    )
