"""Evaluate and compare ranked recommendation lists."""

from pyspark.sql import DataFrame, SparkSession

from matinee.config import RecommenderConfig
from matinee.jobs import training, tuning
from matinee.operators import popularity, ranking_metrics, skew
from matinee.operators.candidates import (
    LIST_KEYS,
    get_displayed_lists,
    deduplicate_by_first_slot,
)
from matinee.plans import deployed
from matinee.sources.tables import read_table


def _read_candidates_and_feed(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "candidate_lists"), read_table(
        spark, data_dir, "rating_feed"
    )


def mark_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the logged candidates and flag those the user later rated as hits."""
    candidates, feed = _read_candidates_and_feed(spark, data_dir)
    hot_keys = skew.find_hot_keys(candidates, LIST_KEYS)
    return ranking_metrics.mark_hits(
        deduplicate_by_first_slot(candidates),
        feed,
        ["slot", "item_id"],
        ["ranker"],
        hot_keys,
    )


def user_ranking_metrics(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Compute precision, recall, DCG, NDCG and average precision at k per ranker and user."""
    candidates, feed = _read_candidates_and_feed(spark, data_dir)
    return ranking_metrics.user_metrics(
        get_displayed_lists(candidates, k), feed, k, "ranker", candidates
    )


def evaluate_ranking(
    spark: SparkSession, data_dir: str, ks: tuple[int, ...] = (5, 10, 20)
) -> DataFrame:
    """Compute each ranker's mean precision, recall, NDCG and average precision at each cutoff in ``ks``."""
    candidates, feed = _read_candidates_and_feed(spark, data_dir)
    return ranking_metrics.evaluate_lists(
        get_displayed_lists(candidates, max(ks)), feed, ks, "ranker", candidates
    )


def ranking_by_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ranker's metrics for new, sparse and active users, and flag its worst segment."""
    history = read_table(spark, data_dir, "ratings")
    return ranking_metrics.metrics_by_activity(
        user_ranking_metrics(spark, data_dir), history, "ranker"
    )


def evaluate_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the popularity baseline (the top 10 unseen items) on held-out ratings."""
    train, test = training.split_ratings(
        read_table(spark, data_dir, "ratings"), RecommenderConfig()
    )
    recommendations = popularity.recommend_popular(
        popularity.fit_popularity(train), train
    )
    return ranking_metrics.evaluate_lists(recommendations, test)


def compare_recommenders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the popularity, content, factor and hybrid recommenders on the rating feed."""
    history, feed = (
        read_table(spark, data_dir, name) for name in ("ratings", "rating_feed")
    )
    return tuning.compare_recommenders(deployed.hybrid(spark, data_dir), history, feed)


def hybrid_weight_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the hybrid model on the rating feed at six content/factor blend weights."""
    history, feed = (
        read_table(spark, data_dir, name) for name in ("ratings", "rating_feed")
    )
    return tuning.sweep_blend_weights(deployed.hybrid(spark, data_dir), history, feed)


def svd_rank_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the factor model at ranks 10, 25 and 50 on held-out ratings."""
    return tuning.sweep_ranks(read_table(spark, data_dir, "ratings"))
