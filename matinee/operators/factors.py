"""Collaborative filtering model: user and item factors whose dot product predicts a rating."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matinee.functions.scores import dot, weighted_vector_sum
from matinee.operators import skew
from matinee.operators.ratings import USER_ITEM_KEYS, center_ratings


@dataclass(frozen=True)
class FactorModel:
    """Factor tables ``user_id, factors`` and ``item_id, factors``, with vectors of dimension ``rank``."""

    users: DataFrame
    items: DataFrame
    mean: float
    rank: int

    @property
    def row_bytes(self) -> int:
        """Estimated size in bytes of one row of either table."""
        return 32 + 8 * self.rank


def factor_scores(pairs: DataFrame, model: FactorModel) -> DataFrame:
    """Predict ratings for the distinct user-item pairs whose item has factors.

    Users without factors score 0 rather than the global mean, and have ``known_user`` set to false.
    """
    user_factors = model.users.withColumnRenamed("factors", "taste")
    pairs_with_factors = skew.join_lookup(
        pairs.select(USER_ITEM_KEYS).distinct(),
        user_factors,
        "user_id",
        "left",
        model.row_bytes,
    )
    is_known_user = F.col("taste").isNotNull()
    score = F.when(
        is_known_user, dot("taste", "factors", model.rank) + model.mean
    ).otherwise(0.0)
    return skew.join_lookup(
        pairs_with_factors, model.items, "item_id", row_bytes=model.row_bytes
    ).select(*USER_ITEM_KEYS, score.alias("score"), is_known_user.alias("known_user"))


def fold_in_users(ratings: DataFrame, model: FactorModel) -> DataFrame:
    """Compute ``user_id, factors, n_items`` for users missing from the model, without refitting it.

    Their mean-centred ratings are projected onto the item factors, in the same way as for the training users.
    """
    centered_ratings = center_ratings(ratings, model.mean).drop("global_mean")
    new_user_ratings = skew.join_lookup(
        centered_ratings, model.users.select("user_id"), "user_id", "left_anti"
    )
    projection = weighted_vector_sum("centered", "factors", model.rank)
    return (
        skew.join_lookup(
            new_user_ratings, model.items, "item_id", row_bytes=model.row_bytes
        )
        .groupBy("user_id")
        .agg(projection.alias("factors"), F.count("*").alias("n_items"))
    )


def flag_cold_users(
    users: DataFrame, history: DataFrame, user_factors: DataFrame
) -> DataFrame:
    """Return ``user_id, n_history, in_model, cold`` for every user in any of the three inputs.

    A user is flagged as cold-start if they have no history or no factors.
    """
    user_flags = (
        history.selectExpr(
            "user_id", "item_id IS NOT NULL AS watched", "false AS modelled"
        )
        .union(users.selectExpr("user_id", "false", "false"))
        .union(user_factors.selectExpr("user_id", "false", "true"))
    )
    return (
        user_flags.filter("user_id IS NOT NULL")
        .groupBy("user_id")
        .agg(
            F.expr("count_if(watched) AS n_history"),
            F.expr("bool_or(modelled) AS in_model"),
        )
        .selectExpr("*", "n_history = 0 OR NOT in_model AS cold")
    )
