"""Post-processing for candidate lists from external rankers: ``user_id, ranker, slot, item_id, score``."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matinee.functions.scores import round_for_ranking, min_max_scale
from matinee.kernels.rules import BlendRule
from matinee.operators import skew
from matinee.operators.factors import flag_cold_users
from matinee.operators.popularity import backfill_popular
from matinee.operators.ratings import (
    USER_ITEM_KEYS,
    distinct_pairs,
    distinct_users,
    filter_valid_interactions,
)
from matinee.sources.scratch import checkpoint

LIST_KEYS = ["user_id", "ranker"]
RANKER_WEIGHTS = {
    "collab": BlendRule.factor_weight,
    "content": BlendRule.content_weight,
}


def get_seen_pairs(users: DataFrame, ratings: DataFrame) -> DataFrame:
    """Return the distinct user-item pairs for ``users`` only, who are usually a small subset of those in ``ratings``."""
    user_ids = checkpoint(distinct_users(users))
    return distinct_pairs(
        skew.join_lookup(
            filter_valid_interactions(ratings), user_ids, "user_id", "left_semi"
        )
    )


def exclude_seen(df: DataFrame, seen: DataFrame) -> DataFrame:
    """Drop rows whose user-item pair appears in ``seen``."""
    hot_keys = skew.find_hot_keys_by_prefix(df, USER_ITEM_KEYS, "user_id")
    return skew.join_large_lookup(
        df, get_seen_pairs(df, seen), USER_ITEM_KEYS, "left_anti", hot=hot_keys
    ).select(*df.columns)


def deduplicate_by_max_score(candidates: DataFrame) -> DataFrame:
    """Return one row per list and item with its highest score, dropping rows with a null score."""
    scored = candidates.filter("score IS NOT NULL")
    return scored.groupBy(*LIST_KEYS, "item_id").agg(F.max("score").alias("score"))


def deduplicate_by_first_slot(candidates: DataFrame) -> DataFrame:
    """Return one row per list and item with the first slot in which it was shown."""
    return candidates.groupBy(*LIST_KEYS, "item_id").agg(F.min("slot").alias("slot"))


def get_displayed_lists(candidates: DataFrame, k: int = 10) -> DataFrame:
    """Return each list's first ``k`` distinct items in display order, numbered by ``rank``."""
    return skew.top_k(
        deduplicate_by_first_slot(candidates), LIST_KEYS, ["slot", "item_id"], k
    ).drop("slot")


def top_k_by_score(candidates: DataFrame, k: int = 10) -> DataFrame:
    """Return each list's top ``k`` items by logged score."""
    top_items = skew.top_k(
        deduplicate_by_max_score(candidates), LIST_KEYS, [F.desc("score"), "item_id"], k
    )
    return top_items.select(*LIST_KEYS, "rank", "item_id", "score")


def min_max_scale_scores(candidates: DataFrame) -> DataFrame:
    """Add ``scaled``, the score min-max scaled within its list."""
    bounds = {"low": F.min("score"), "high": F.max("score")}
    hot_keys = skew.find_hot_keys(candidates, LIST_KEYS)
    with_bounds = skew.with_group_stats(
        deduplicate_by_max_score(candidates), LIST_KEYS, bounds, hot_keys
    )
    scaled = min_max_scale(F.col("score"), F.col("low"), F.col("high"))
    return with_bounds.select(*LIST_KEYS, "item_id", "score", scaled.alias("scaled"))


def blend_scores(
    candidates: DataFrame, weights: Mapping[str, float] = RANKER_WEIGHTS
) -> DataFrame:
    """Compute the weighted sum of the given rankers' scaled scores over the union of their items.

    Each ranker also gets a ``<ranker>_scaled`` column, which is null for items it did not score. A missing
    score contributes 0, and the remaining weights are not renormalized.
    """
    scaled = min_max_scale_scores(candidates.filter(F.col("ranker").isin(*weights)))
    ranker_scores = {
        name: F.max(F.when(F.col("ranker") == name, F.col("scaled")))
        for name in weights
    }
    score = sum(
        weight * F.coalesce(ranker_scores[name], F.lit(0.0))
        for name, weight in weights.items()
    )
    return scaled.groupBy(USER_ITEM_KEYS).agg(
        *(
            ranker_score.alias(f"{name}_scaled")
            for name, ranker_score in ranker_scores.items()
        ),
        score.alias("score"),
    )


def add_popularity_prior(
    scores: DataFrame,
    cold_flags: DataFrame,
    popularity: DataFrame,
    blend: BlendRule = BlendRule(),
) -> DataFrame:
    """Boost cold-start users' scores by the prior weight divided by the item's popularity rank.

    ``cold_flags`` must contain ``user_id, cold`` for every user in ``scores``.
    """
    flags = checkpoint(cold_flags.select("user_id", "cold"))
    popular_items = popularity.filter(F.col("pop_rank") <= blend.prior_depth).select(
        "item_id", "pop_rank"
    )
    flagged = skew.join_lookup(scores, flags, "user_id")
    with_pop_rank = skew.join_lookup(flagged, popular_items, "item_id", "left")
    prior = F.coalesce(
        F.when(F.col("cold"), blend.prior_weight / F.col("pop_rank")), F.lit(0.0)
    )
    return with_pop_rank.select(
        *USER_ITEM_KEYS,
        "cold",
        prior.alias("prior"),
        (F.col("score") + prior).alias("score"),
    )


def attach_titles(df: DataFrame, items: DataFrame) -> DataFrame:
    """Add each item's ``title``. Items missing from the catalogue are dropped, and ranks are not renumbered."""
    title_bytes = F.expr("32 + coalesce(octet_length(title), 0)")
    with_titles = skew.join_lookup(
        df, items.select("item_id", "title"), "item_id", row_bytes=title_bytes
    )
    return with_titles.select(*df.columns, "title")


def backfill_displayed_lists(
    candidates: DataFrame, ratings: DataFrame, popularity: DataFrame, k: int = 10
) -> DataFrame:
    """Remove seen items from each logged list, then truncate it or backfill it with popular items to length ``k``."""
    seen = checkpoint(get_seen_pairs(candidates, ratings))
    unseen = deduplicate_by_first_slot(candidates).join(
        seen, USER_ITEM_KEYS, "left_anti"
    )
    top_items = skew.top_k(unseen, LIST_KEYS, ["slot", "item_id"], k).drop("slot")
    lists = candidates.select(LIST_KEYS).distinct()
    backfilled = backfill_popular(top_items, lists, popularity, seen, k, by=["ranker"])
    return backfilled.select(*LIST_KEYS, "rank", "item_id", "origin")


def rerank(
    candidates: DataFrame,
    ratings: DataFrame,
    user_factors: DataFrame,
    popularity: DataFrame,
    k: int = 10,
    blend: BlendRule = BlendRule(),
    rankers: Sequence[str] = ("collab", "content"),
) -> DataFrame:
    """Merge the candidates of a factor ranker and a content ranker into one final list per user.

    Follows the same steps as the hybrid recommender: scale, blend, add the prior for cold-start users,
    drop seen items, take the top ``k`` and backfill with popular items.
    """
    blended = blend_scores(
        candidates, dict(zip(rankers, (blend.factor_weight, blend.content_weight)))
    )
    cold_flags = flag_cold_users(candidates, ratings, user_factors)
    scores = add_popularity_prior(blended, cold_flags, popularity, blend).select(
        *USER_ITEM_KEYS, "score"
    )
    seen = checkpoint(get_seen_pairs(candidates, ratings))
    sort_order = [round_for_ranking("score").desc(), "item_id"]
    top_items = skew.top_k(
        scores.join(seen, USER_ITEM_KEYS, "left_anti"), ["user_id"], sort_order, k
    )
    backfilled = backfill_popular(
        top_items, distinct_users(candidates), popularity, seen, k
    )
    return backfilled.select("user_id", "rank", "item_id", "score")
