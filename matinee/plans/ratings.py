"""Validate, upsert, split and summarise the rating log."""

from pyspark.sql import DataFrame, SparkSession

from matinee.jobs import ingest
from matinee.operators import factors, popularity, ratings
from matinee.sources.scratch import new_folder
from matinee.sources.tables import read_table, table_path


def validate_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid rows, label the rest, and count rows, users and items per status."""
    raw_ratings = spark.read.parquet(table_path(data_dir, "ratings"))
    movies = read_table(spark, data_dir, "movies")
    return ingest.validate_ratings(raw_ratings, movies, new_folder(spark, "validated"))


def upsert_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the log's latest ratings, upsert the feed, and return the outcome for each user-item pair."""
    table = ingest.current_ratings_table(spark, new_folder(spark, "current-ratings"))
    base_version = ingest.upsert_ratings(table, read_table(spark, data_dir, "ratings"))
    ingest.upsert_ratings(table, read_table(spark, data_dir, "rating_feed"))
    return ingest.get_changes_since(table, base_version)


def keep_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter ratings to users with at least ten interactions."""
    return ratings.filter_active_users(read_table(spark, data_dir, "ratings"))


def shuffle_within_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each user's interactions a deterministic pseudorandom order from which any split can be derived."""
    return ratings.shuffle_within_user(read_table(spark, data_dir, "ratings"))


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each active user's ratings, holding out the first 20% in a deterministic pseudorandom order."""
    return ratings.holdout_split(read_table(spark, data_dir, "ratings"))


def user_seen_relevant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each user-item pair in the holdout split as seen (train), relevant (test) or both."""
    return ratings.holdout_split(
        read_table(spark, data_dir, "ratings"), then=ratings.flag_seen_and_relevant
    )


def center_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the observed entries of the mean-centred user-item matrix."""
    return ratings.center_ratings(read_table(spark, data_dir, "ratings"))


def user_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's full history in chronological order."""
    return ratings.user_history(read_table(spark, data_dir, "ratings"))


def recent_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's five most recently watched items."""
    return ratings.get_recent_items(read_table(spark, data_dir, "ratings"))


def popularity_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank items by rating count, then by mean rating."""
    return popularity.fit_popularity(read_table(spark, data_dir, "ratings"))


def item_reach_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate distinct user count per item across the rating log and feed."""
    history, feed = (
        read_table(spark, data_dir, name).select(ratings.USER_ITEM_KEYS)
        for name in ("ratings", "rating_feed")
    )
    return popularity.approx_distinct_users(history.union(feed))


def flag_cold_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all known users, flagging the cold-start users that the stored factors cannot serve."""
    tables = (
        read_table(spark, data_dir, name)
        for name in ("rating_feed", "ratings", "user_factors")
    )
    return factors.flag_cold_users(*tables)
