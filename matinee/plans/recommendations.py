"""Train recommenders and serve recommendations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matinee.config import RecommenderConfig
from matinee.functions.scores import round_for_ranking
from matinee.jobs import promotion, serving, training
from matinee.operators import explain, popularity, recommend, svd
from matinee.operators.audience import RequestAudience, Users
from matinee.operators.ratings import get_new_user_events
from matinee.plans import deployed
from matinee.sources import files, models
from matinee.sources.line_archive import unpack_lines
from matinee.sources.scratch import new_folder
from matinee.sources.tables import read_table, create_local_table

_MEANS = "precision_at_k double, recall_at_k double, ndcg_at_k double, map_at_k double"
_REPORT_COLUMNS = f"n_train bigint, n_test bigint, users_evaluated bigint, {_MEANS}"


def train_evaluate_hybrid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the training job on the rating log: split, fit, save, evaluate and report."""
    output_dir = new_folder(spark, "training")
    report = training.train_and_evaluate(
        read_table(spark, data_dir, "ratings"),
        read_table(spark, data_dir, "movies"),
        deployed.stop_words(spark, data_dir),
        files.join(output_dir, "model"),
        files.join(output_dir, "report"),
    )
    return create_local_table(spark, [report], f"k int, {_REPORT_COLUMNS}")


def train_evaluate_from_files(
    spark: SparkSession, data_dir: str, dataset: str = "main"
) -> DataFrame:
    """Unpack an archived dataset and run the training job on its raw files."""
    output_dir = new_folder(spark, "training")
    raw_dir = unpack_lines(
        read_table(spark, data_dir, "dataset_lines").filter(F.col("folder") == dataset),
        output_dir,
    )
    (k, *report), n_ratings, n_items = training.train_from_files(
        spark,
        files.join(raw_dir, dataset),
        deployed.stop_words(spark, data_dir),
        files.join(output_dir, "model"),
        files.join(output_dir, "report"),
    )
    schema = f"k int, n_ratings bigint, n_items bigint, {_REPORT_COLUMNS}"
    return create_local_table(spark, [(k, n_ratings, n_items, *report)], schema)


def retrain_and_promote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the deployed and retrained hybrid models on the feed, and flag the one selected for serving."""
    model_dir = new_folder(spark, "hybrid-model")
    models.save_hybrid(deployed.hybrid(spark, data_dir), model_dir)
    inputs = (
        read_table(spark, data_dir, name)
        for name in ("ratings", "rating_feed", "movies")
    )
    result = promotion.retrain_and_promote(
        *inputs, deployed.stop_words(spark, data_dir), model_dir
    )
    rows = [
        ("deployed", *result.deployed, not result.promoted),
        ("retrained", *result.retrained, result.promoted),
    ]
    return create_local_table(
        spark,
        rows,
        f"model string, users_evaluated bigint, n_cold bigint, {_MEANS}, is_served boolean",
    )


def serve_recommendations(
    spark: SparkSession, data_dir: str, users: serving.UserSelection = None
) -> DataFrame:
    """Run the serving job with the stored factors and return top-10 and recently watched movies with titles."""
    return serving.serve_stored_factors(
        read_table(spark, data_dir, "ratings"),
        read_table(spark, data_dir, "movies"),
        deployed.stop_words(spark, data_dir),
        deployed.factors(spark, data_dir),
        new_folder(spark, "serving"),
        users=users,
    )


def serve_chosen_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve recommendations only to users who sent a request, treating unknown users as cold-start."""
    return serve_recommendations(
        spark, data_dir, users=read_table(spark, data_dir, "rec_requests")
    )


def explain_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each recommendation with its three score components and the most similar movie the user watched."""
    train, _ = training.split_ratings(
        read_table(spark, data_dir, "ratings"), RecommenderConfig()
    )
    movies = read_table(spark, data_dir, "movies")
    stop_words = deployed.stop_words(spark, data_dir)
    model = recommend.fit_hybrid_from_factors(
        deployed.factors(spark, data_dir), train, movies, stop_words
    )
    return explain.explain_lists(model, Users(train))


def save_load_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the hybrid model on all ratings, save it, and serve every user from the reloaded model."""
    ratings, movies = (
        read_table(spark, data_dir, name) for name in ("ratings", "movies")
    )
    model_dir = new_folder(spark, "hybrid-model")
    models.save_hybrid(
        recommend.fit_hybrid(ratings, movies, deployed.stop_words(spark, data_dir)),
        model_dir,
    )
    return recommend.recommend_hybrid(
        models.open_model(spark, model_dir).hybrid(), Users(ratings)
    ).drop("cold")


def fit_svd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a rank-50 SVD of the ratings, and return the singular values and matrix dimensions."""
    svd_result = svd.fit_svd(read_table(spark, data_dir, "ratings"))
    models.save_factors(svd_result.model, new_folder(spark, "factor-model"))
    rows = [
        (i, value, svd_result.n_users, svd_result.n_items)
        for i, value in enumerate(svd_result.singular_values, 1)
    ]
    return create_local_table(
        spark,
        rows,
        "component int, singular_value double, n_users bigint, n_items bigint",
    )


def fold_in_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fold the feed's new users into the stored factor model and return one row per new user and component."""
    feed = read_table(spark, data_dir, "rating_feed")
    model_dir = new_folder(spark, "factor-model")
    return (
        training.fold_in_new_users(deployed.factors(spark, data_dir), feed, model_dir)
        .selectExpr("user_id", "n_items", "posexplode(factors)")
        .selectExpr(
            "user_id", "pos + 1 AS component", "round(col, 9) AS factor", "n_items"
        )
    )


def recommend_popular(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend each user's top 10 unseen items by popularity."""
    ratings = read_table(spark, data_dir, "ratings")
    return popularity.recommend_popular(popularity.fit_popularity(ratings), ratings)


def recommend_content(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend each user's top 10 unseen movies by text similarity to their history."""
    users = Users(read_table(spark, data_dir, "ratings"))
    return recommend.recommend_content(deployed.content(spark, data_dir), users)


def recommend_svd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend each user's top 10 unseen items by predicted rating from the stored factors."""
    users = Users(read_table(spark, data_dir, "ratings"))
    return recommend.recommend_factors(deployed.factors(spark, data_dir), users)


def recommend_svd_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the top 10 items for each user in the model, with over 90% recall against the exact top 10."""
    factors = deployed.factors(spark, data_dir)
    users = Users.among(factors.users, read_table(spark, data_dir, "ratings"))
    return recommend.recommend_factors_approx(factors, users).withColumn(
        "score", round_for_ranking("score")
    )


def recommend_hybrid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hybrid recommendations for each request, one row per recommended item."""
    requests = RequestAudience(read_table(spark, data_dir, "rec_requests"))
    return recommend.recommend_hybrid(deployed.hybrid(spark, data_dir), requests)


def recommend_new_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend 10 movies to each feed user absent from the rating log, based on their initial ratings."""
    feed, ratings, movies = (
        read_table(spark, data_dir, name)
        for name in ("rating_feed", "ratings", "movies")
    )
    model = recommend.fit_hybrid_from_factors(
        None, ratings, movies, deployed.stop_words(spark, data_dir)
    )
    return recommend.recommend_hybrid(
        model, Users(get_new_user_events(feed, ratings))
    ).drop("cold")
