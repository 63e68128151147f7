"""Second-stage serving queries that turn candidates logged by external rankers into final recommendations."""

from pyspark.sql import DataFrame, SparkSession

from matinee.operators import candidates, factors
from matinee.operators.popularity import fit_popularity
from matinee.plans import deployed
from matinee.sources.tables import read_table


def _read_candidate_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "candidate_lists")


def svd_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a rating for every logged candidate using the stored factors."""
    return factors.factor_scores(
        _read_candidate_lists(spark, data_dir), deployed.factors(spark, data_dir)
    )


def exclude_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter out candidates that the user has already rated."""
    return candidates.exclude_seen(
        _read_candidate_lists(spark, data_dir), read_table(spark, data_dir, "ratings")
    ).distinct()


def minmax_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min-max scale scores to [0, 1] per user and ranker."""
    return candidates.min_max_scale_scores(_read_candidate_lists(spark, data_dir))


def blend_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the weighted sum of the scaled collaborative and content scores."""
    return candidates.blend_scores(_read_candidate_lists(spark, data_dir))


def add_popularity_prior(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a popularity prior to the blended scores of cold-start users."""
    candidates_df = _read_candidate_lists(spark, data_dir)
    ratings_df = read_table(spark, data_dir, "ratings")
    flags_df = factors.flag_cold_users(
        candidates_df, ratings_df, read_table(spark, data_dir, "user_factors")
    )
    return candidates.add_popularity_prior(
        candidates.blend_scores(candidates_df), flags_df, fit_popularity(ratings_df)
    )


def top_k_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten highest-scoring candidates per user and ranker."""
    return candidates.top_k_by_score(_read_candidate_lists(spark, data_dir))


def attach_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join titles to the logged candidates, dropping items that are not in the catalogue."""
    return candidates.attach_titles(
        _read_candidate_lists(spark, data_dir).distinct(),
        read_table(spark, data_dir, "movies"),
    )


def backfill_popular(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove seen items from each candidate list and backfill it to ten with popular items."""
    ratings_df = read_table(spark, data_dir, "ratings")
    return candidates.backfill_displayed_lists(
        _read_candidate_lists(spark, data_dir), ratings_df, fit_popularity(ratings_df)
    )


def rerank_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each user's final list: scale, blend, add the prior, exclude seen items, backfill and join titles."""
    ratings_df, user_factors_df = (
        read_table(spark, data_dir, name) for name in ("ratings", "user_factors")
    )
    reranked_df = candidates.rerank(
        _read_candidate_lists(spark, data_dir),
        ratings_df,
        user_factors_df,
        fit_popularity(ratings_df),
    )
    return candidates.attach_titles(reranked_df, read_table(spark, data_dir, "movies"))
