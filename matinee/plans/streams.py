"""Streaming jobs that process a table's currently available data and return the persisted result."""

from pyspark.sql import DataFrame, SparkSession

from matinee.plans import deployed
from matinee.sources import files
from matinee.sources.scratch import new_folder
from matinee.sources.tables import read_table, stream_table, table_path
from matinee.streaming import monitoring, ratings, serving


def stream_item_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally compute item counts, mean ratings and popularity ranks from the rating feed."""
    output_dir = new_folder(spark, "popularity")
    ratings.track_popularity(
        stream_table(spark, data_dir, "rating_feed"), output_dir
    ).awaitTermination()
    return ratings.read_popularity(spark, output_dir)


def stream_upsert_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert events from the rating feed and return the latest rating per user and item."""
    output_dir = new_folder(spark, "current-ratings")
    ratings.track_current_ratings(
        stream_table(spark, data_dir, "rating_feed"), output_dir
    ).awaitTermination()
    return ratings.read_current_ratings(spark, output_dir)


def stream_user_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each user's activity and recent items from the rating feed."""
    output_dir = new_folder(spark, "users")
    ratings.track_users(
        stream_table(spark, data_dir, "rating_feed"), output_dir
    ).awaitTermination()
    return ratings.read_users(spark, output_dir)


def stream_serve_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve requests with the deployed hybrid model and return one response per request."""
    requests = stream_table(spark, data_dir, "rec_requests")
    output_dir = new_folder(spark, "serving")
    serving.serve_requests(
        requests, deployed.hybrid(spark, data_dir), output_dir
    ).awaitTermination()
    return serving.read_answers(spark, output_dir)


def stream_refresh_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hot-swap a retrained hybrid model while serving and return each response with its ``model_version``.

    A model trained on the ratings log serves requests from the first half of the time range. New versions
    are then trained from the rating feed, and the same query serves the remaining requests with the latest one.
    """
    work_dir = new_folder(spark, "refresh")
    model_dir, refit_dir, output_dir = (
        files.join(work_dir, name) for name in ("model", "refits", "serving")
    )
    ratings_df, movies, requests = (
        read_table(spark, data_dir, name)
        for name in ("ratings", "movies", "rec_requests")
    )
    train_args = (ratings_df, movies, deployed.stop_words(spark, data_dir), model_dir)
    midpoint = requests.selectExpr(
        "min(requested_at) + (max(requested_at) - min(requested_at)) / 2"
    ).scalar()
    requests_path = table_path(work_dir, "rec_requests")

    serving.publish_initial_model(*train_args)
    requests.filter(requests.requested_at < midpoint).write.parquet(requests_path)
    request_stream = stream_table(spark, work_dir, "rec_requests")
    serving_query = serving.serve_latest_model(
        request_stream, model_dir, output_dir, every="200 milliseconds"
    )
    try:
        serving_query.processAllAvailable()
        serving.refresh_model(
            stream_table(spark, data_dir, "rating_feed"), *train_args, refit_dir
        ).awaitTermination()
        requests.filter(requests.requested_at >= midpoint).write.mode("append").parquet(
            requests_path
        )
        serving_query.processAllAvailable()
    finally:
        serving_query.stop()
    return serving.read_answers(spark, output_dir, with_version=True)


def stream_score_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the session stream and return daily accuracy per group, flagging the worst group."""
    sessions = stream_table(spark, data_dir, "qoe_sessions")
    output_dir = new_folder(spark, "sessions")
    monitoring.score_sessions(
        sessions, deployed.CLASSIFIER, output_dir
    ).awaitTermination()
    return monitoring.read_daily_groups(spark, output_dir)


def stream_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track calibration per run, environment and week from the prediction stream."""
    output_dir = new_folder(spark, "calibration")
    monitoring.track_calibration(
        stream_table(spark, data_dir, "qoe_predictions"), output_dir
    ).awaitTermination()
    return monitoring.read_calibration(spark, output_dir)
