"""The popularity model: the baseline recommender and the fallback for all other models."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matinee import limits
from matinee.functions.scores import round_for_ranking
from matinee.operators import skew
from matinee.operators.ratings import (
    USER_ITEM_KEYS,
    distinct_pairs,
    distinct_users,
    filter_valid_interactions,
)
from matinee.sources.scratch import measured


def item_stats(ratings: DataFrame) -> DataFrame:
    """Return each item's rating count and mean rating as ``item_id, cnt, avg_rating``."""
    return (
        ratings.filter("item_id IS NOT NULL")
        .groupBy("item_id")
        .agg(F.count("rating").alias("cnt"), F.avg("rating").alias("avg_rating"))
    )


def rank_by_popularity(stats: DataFrame) -> DataFrame:
    """Add ``pop_rank`` to item statistics, ordering by count, then mean rating, then id."""
    order_by = [F.desc("cnt"), F.desc("_level"), "item_id"]
    sort_keys = {"_level": round_for_ranking("avg_rating")}
    stats, n_items = measured(stats, "count(*)")
    hot_keys = (
        skew.empty_hot_keys()
        if n_items <= limits.max_group_rows(stats.sparkSession)
        else None
    )
    return skew.with_row_number(
        stats, [], order_by, "pop_rank", sort_keys=sort_keys, hot=hot_keys
    )


def fit_popularity(ratings: DataFrame) -> DataFrame:
    """Return ``item_id, cnt, avg_rating, pop_rank`` for every item in ``ratings``."""
    return rank_by_popularity(item_stats(ratings))


def recommend_popular(
    popularity: DataFrame, seen: DataFrame, k: int = 10, users: DataFrame | None = None
) -> DataFrame:
    """Return the ``k`` most popular unseen items for each of ``users`` (by default, the users in ``seen``).

    This avoids a cross join of users and items. A seen item matters only if fewer than ``k`` unseen
    items are more popular, in which case it offsets the popularity rank of every later list entry by
    one. Summing these offsets gives each entry's popularity rank directly, at a cost linear in the
    number of seen pairs.
    """
    skew.validate_k(k)
    item_ranks = popularity.select("item_id", "pop_rank")
    seen_ranks = skew.join_lookup(distinct_pairs(seen), item_ranks, "item_id")
    hot_keys = skew.find_hot_keys(
        filter_valid_interactions(seen), ["user_id"], bounded_by=item_ranks
    )
    rank_offsets = (
        skew.with_row_number(
            seen_ranks.drop("item_id"), ["user_id"], ["pop_rank"], "nth", hot=hot_keys
        )
        .selectExpr("user_id", "pop_rank - nth AS unseen_before")
        .filter(F.col("unseen_before") < k)
        .groupBy("user_id", "unseen_before")
        .count()
        .groupBy("user_id")
        .agg(F.expr("collect_list(struct(unseen_before, count)) AS pushes"))
    )
    target_ranks = (
        distinct_users(seen if users is None else users)
        .join(rank_offsets, "user_id", "left")
        .selectExpr("user_id", "pushes", f"explode(sequence(1, {k})) AS rank")
        .selectExpr(
            "user_id",
            "rank",
            "rank + coalesce(aggregate(filter(pushes, push -> push.unseen_before < rank), 0L, "
            "(total, push) -> total + push.count), 0) AS pop_rank",
        )
    )
    recommendations = skew.join_lookup(target_ranks, item_ranks, "pop_rank")
    return recommendations.select("user_id", "rank", "item_id", "pop_rank")


def backfill_popular(
    entries: DataFrame,
    lists: DataFrame,
    popularity: DataFrame,
    seen: DataFrame,
    k: int = 10,
    by: Sequence[str] = (),
) -> DataFrame:
    """Pad ranked lists to ``k`` entries with popular items that are neither seen nor already listed.

    ``lists`` has one row per list (keyed by ``user_id`` and ``by``), including empty lists.
    ``entries`` holds their ``rank`` and ``item_id``; its other columns are null in padding rows.
    The ``origin`` column is either ``ranker`` or ``popular``. A user's top ``k`` unseen popular items
    are always enough, because any that is dropped as a duplicate already occupies a slot.
    """
    keys = ["user_id", *by]
    fallback_items = recommend_popular(popularity, seen, k, users=lists).select(
        *USER_ITEM_KEYS, "rank"
    )
    padding = fallback_items.join(lists, "user_id") if by else fallback_items
    combined_df = (
        entries.withColumn("origin", F.lit("ranker"))
        .unionByName(
            padding.withColumn("origin", F.lit("popular")), allowMissingColumns=True
        )
        .withColumn("_place", F.expr(f"if(origin = 'ranker', rank, rank + {k})"))
        .repartition(*keys)
    )
    # Each list now has at most 2k rows, so these windows need no skew handling.
    is_first = (
        F.row_number().over(Window.partitionBy(*keys, "item_id").orderBy("_place")) == 1
    )
    return (
        combined_df.withColumn("_first", is_first)
        .filter("_first")
        .withColumn(
            "rank", F.row_number().over(Window.partitionBy(*keys).orderBy("_place"))
        )
        .filter(F.col("rank") <= k)
        .drop("_first", "_place")
    )


def approx_distinct_users(ratings: DataFrame, precision_bits: int = 12) -> DataFrame:
    """Estimate distinct users per item as ``item_id, n_users``, using HyperLogLog sketches merged map-side.

    The relative standard error is about ``1.04 / sqrt(2 ** precision_bits)``, 1.6% by default.
    """
    sketch = F.hll_sketch_agg("user_id", precision_bits)
    return (
        filter_valid_interactions(ratings)
        .groupBy("item_id")
        .agg(F.hll_sketch_estimate(sketch).alias("n_users"))
    )
