"""Batch serving job: write recommendations and recently watched items, with titles, for all or selected users."""

from collections.abc import Collection

from pyspark.sql import DataFrame

from matinee.config import RecommenderConfig
from matinee.jobs.training import split_ratings
from matinee.operators.audience import Users
from matinee.operators.candidates import attach_titles
from matinee.operators.content import StopWords
from matinee.operators.factors import FactorModel
from matinee.operators.ratings import get_recent_items
from matinee.operators.recommend import (
    HybridModel,
    fit_hybrid_from_factors,
    recommend_hybrid,
)
from matinee.sources.models import reading
from matinee.sources.outputs import write_table
from matinee.sources.tables import create_local_table

# Users to serve: one id, a collection of ids, a DataFrame with a ``user_id`` column, or None for all users with history.
UserSelection = int | Collection[int] | DataFrame | None


def _select_target_users(history: DataFrame, selection: UserSelection, k: int) -> Users:
    if selection is None:
        return Users(history, k)
    if not isinstance(selection, DataFrame):
        user_ids = [selection] if isinstance(selection, int) else selection
        selection = create_local_table(
            history.sparkSession, list(zip(user_ids)), "user_id bigint"
        )
    return Users.among(selection, history, k)


def publish_recommendations(
    model: HybridModel,
    history: DataFrame,
    items: DataFrame,
    output_dir: str,
    k: int = 10,
    n_recent: int = 5,
    users: UserSelection = None,
) -> DataFrame:
    """Write the ``lists`` table with ``recommended`` and ``recent`` sections for each user.

    If ``users`` is given, only those users are scored, and any without history are treated as cold-start.
    The output then goes to ``chosen_lists``, leaving the full ``lists`` table unchanged.
    """
    target_users = _select_target_users(history, users, k)
    recommendations = recommend_hybrid(model, target_users)
    sections_df = recommendations.selectExpr(
        "user_id", "'recommended' AS section", "rank", "item_id"
    ).union(
        get_recent_items(target_users.log, n_recent).selectExpr(
            "user_id", "'recent'", "rank", "item_id"
        )
    )
    return write_table(
        attach_titles(sections_df, items),
        output_dir,
        "lists" if users is None else "chosen_lists",
    )


def serve_saved_model(
    ratings: DataFrame,
    items: DataFrame,
    model_dir: str,
    output_dir: str,
    users: UserSelection = None,
) -> DataFrame:
    """Serve recommendations from a saved model, using its stored config to reproduce the training split."""
    with reading(ratings.sparkSession, model_dir) as saved_model:
        config = saved_model.training_config()
        train_df, _ = split_ratings(ratings, config)
        return publish_recommendations(
            saved_model.hybrid(), train_df, items, output_dir, config.k, users=users
        )


def serve_stored_factors(
    ratings: DataFrame,
    items: DataFrame,
    stop_words: StopWords,
    factors: FactorModel,
    output_dir: str,
    config: RecommenderConfig = RecommenderConfig(),
    users: UserSelection = None,
) -> DataFrame:
    """Serve recommendations from pretrained factors, recomputing popularity and text vectors from current data."""
    train_df, _ = split_ratings(ratings, config)
    model = fit_hybrid_from_factors(factors, train_df, items, stop_words, config)
    return publish_recommendations(
        model, train_df, items, output_dir, config.k, users=users
    )
