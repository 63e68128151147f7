"""Explanations for the items in a user's recommendation list."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matinee import limits
from matinee.functions.blending import blend_score_components
from matinee.functions.scores import round_for_ranking
from matinee.kernels.blocks import pack_vectors
from matinee.kernels.closest import NEAREST_ITEM_SCHEMA, find_nearest_items
from matinee.operators import skew
from matinee.operators.audience import Users
from matinee.operators.item_index import with_term_ids
from matinee.operators.ratings import USER_ITEM_KEYS, filter_valid_interactions
from matinee.operators.recommend import HybridModel
from matinee.sources.scratch import measured, materialize

VECTOR_BYTES_PER_TASK = 32 * 2**20


def _pack_vectors(vectors: DataFrame) -> DataFrame:
    def pack_batches(batches):
        return (
            batch.set_column(1, "vector", pack_vectors(batch["vector"]))
            for batch in batches
        )

    non_empty = with_term_ids(
        vectors.filter("size(vector) > 0").selectExpr("bigint(item_id)", "vector"),
        "vector",
    )
    return non_empty.mapInArrow(pack_batches, "item_id bigint, vector binary")


def _salt_hot_users(
    df: DataFrame, hot_keys: skew.HotKeys, n_items: int
) -> tuple[DataFrame, int]:
    """Salt hot users' distinct watched items into ``part`` buckets and replicate their recommendations to each one.

    Also returns an estimate of the resulting row count.
    """
    if not hot_keys:
        return df.selectExpr("*", "0L AS part"), hot_keys.n_other_rows
    hot_rows, other_rows = hot_keys.split(df)
    n_salts = max(
        1,
        math.ceil(
            min(n_items, hot_keys.n_rows) / limits.max_group_rows(df.sparkSession)
        ),
    )
    salts_sql = f"if(offered, sequence(0L, {n_salts - 1}), array(pmod(xxhash64(item_id), {n_salts})))"
    salted = other_rows.selectExpr("*", "0L AS part").union(
        hot_rows.distinct().selectExpr("*", f"explode({salts_sql})")
    )
    return salted, hot_keys.n_other_rows + min(
        hot_keys.n_rows, n_items * len(hot_keys.hashes)
    )


def find_most_similar_watched(
    pairs: DataFrame, history: DataFrame, vectors: DataFrame
) -> DataFrame:
    """For each user-item pair, find the watched item with the most similar text, if any shares a term with it.

    Expects only a few pairs per user. A user's recommended and watched items are co-located in one task, which emits
    only the best matches. Vectors small enough to broadcast are joined after the shuffle, so only ids are shuffled.
    """

    def tag_interactions(df: DataFrame, is_recommended: bool) -> DataFrame:
        return filter_valid_interactions(df).selectExpr(
            "bigint(user_id)", "bigint(item_id)", f"{is_recommended} AS offered"
        )

    row_bytes = F.length("vector") + 32
    combined = tag_interactions(pairs, True).union(tag_interactions(history, False))
    packed, n_items, mean_bytes = measured(
        _pack_vectors(vectors), "count(*)", F.avg(row_bytes)
    )
    salted, n_rows = _salt_hot_users(
        combined, skew.find_hot_keys(combined, ["user_id"]), n_items
    )
    n_tasks = limits.task_count(
        pairs.sparkSession, n_rows * (mean_bytes or 0), VECTOR_BYTES_PER_TASK
    )
    keys = ["user_id", "part"]
    collect_template = "collect_list(struct(item_id, vector)) FILTER (WHERE {}) AS {}"
    best_matches = (
        skew.join_lookup(
            salted.repartition(n_tasks, *keys), packed, "item_id", row_bytes=row_bytes
        )
        # A broadcast join preserves the partitioning, in which case Spark skips this shuffle.
        .repartition(n_tasks, *keys)
        .groupBy(keys)
        .agg(
            F.expr(collect_template.format("offered", "offered")),
            F.expr(collect_template.format("NOT offered", "watched")),
        )
        .filter("size(offered) > 0 AND size(watched) > 0")
        .mapInArrow(
            lambda batches: map(find_nearest_items, batches), NEAREST_ITEM_SCHEMA
        )
    )
    return skew.top_k(
        best_matches,
        USER_ITEM_KEYS,
        [round_for_ranking("similarity").desc(), "because_item_id"],
        1,
    ).drop("rank")


def explain_lists(model: HybridModel, users: Users) -> DataFrame:
    """Return the hybrid model's recommendations with their score components and most similar watched item.

    ``content_part``, ``factor_part`` and ``prior_part`` sum to the score, and are null for padding entries.
    """
    scorer = model.scorer()
    entries = scorer.lists(users, [model.blend], detailed=True).selectExpr(
        "*", "posexplode(entries) AS (place, entry)"
    )
    components = blend_score_components(
        F.col("entry"), F.col("ranges"), F.col("cold"), model.blend
    )
    breakdown = materialize(
        entries.withColumns(components).selectExpr(
            "user_id", "place + 1 AS rank", "entry.item_id", *components
        )
    )
    most_similar = find_most_similar_watched(breakdown, users.log, scorer.vectors)
    return breakdown.join(most_similar, USER_ITEM_KEYS, "left").select(
        *breakdown.columns, "because_item_id", "similarity"
    )
