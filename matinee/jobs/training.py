"""Training jobs for the recommender."""

from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matinee.concurrency import run_in_parallel
from matinee.config import RecommenderConfig
from matinee.operators.audience import Users
from matinee.operators.content import StopWords
from matinee.operators.factors import FactorModel, fold_in_users
from matinee.operators.ranking_metrics import evaluate_lists
from matinee.operators.ratings import holdout_split, materialize_train_test
from matinee.operators.recommend import fit_hybrid
from matinee.sources import files, models
from matinee.sources.delimited import read_dataset
from matinee.sources.outputs import write_table
from matinee.sources.scratch import checkpoint, materialize


class TrainingReport(NamedTuple):
    """Train/test split sizes and the hybrid model's mean ranking metrics on the test set."""

    k: int
    n_train: int = 0
    n_test: int = 0
    users_evaluated: int = 0
    precision_at_k: float = 0.0
    recall_at_k: float = 0.0
    ndcg_at_k: float = 0.0
    map_at_k: float = 0.0

    def metrics(self) -> dict[str, float]:
        """Return the metrics written to ``metrics.json``."""
        return {
            f"Precision@{self.k}": self.precision_at_k,
            f"Recall@{self.k}": self.recall_at_k,
            f"NDCG@{self.k}": self.ndcg_at_k,
            f"MAP@{self.k}": self.map_at_k,
            "UsersEvaluated": self.users_evaluated,
        }


def split_ratings(
    ratings: DataFrame, config: RecommenderConfig
) -> tuple[DataFrame, DataFrame]:
    """Split ratings into train and test sets. The split is deterministic for the same ratings and config."""
    return materialize_train_test(
        holdout_split(ratings, config.test_ratio, config.min_interactions, config.seed)
    )


def get_evaluation_users(
    train: DataFrame, test: DataFrame, k: int, n_users: int | None = None
) -> Users:
    """Return all users with their training history, including those who appear only in the test set."""
    return Users(
        train.unionByName(test.select("user_id"), allowMissingColumns=True), k, n_users
    )


def train_and_evaluate(
    ratings: DataFrame,
    items: DataFrame,
    stop_words: StopWords,
    model_folder: str,
    report_folder: str,
    config: RecommenderConfig = RecommenderConfig(),
) -> TrainingReport:
    """Split the ratings, fit and publish the hybrid model, and write its metrics to ``metrics.json``.

    Evaluation uses the saved model, so the report describes exactly what will be served. ``report.json``
    holds the same metrics along with a ``model`` reference. If there are no active users, the metrics
    are zero, ``model`` is null and the previous model stays in service.
    """
    spark = ratings.sparkSession
    train, test = split_ratings(ratings, config)
    count_exprs = (
        "count_if(split_name = 'train')",
        "count_if(split_name = 'test')",
        "approx_count_distinct(user_id)",
    )
    n_train, n_test, n_users = train.union(test).selectExpr(*count_exprs).first()
    report, model_ref = TrainingReport(config.k), None
    if n_test:
        saved_model = models.save_hybrid(
            fit_hybrid(train, items, stop_words, config), model_folder, config
        )
        with models.reading(spark, model_folder, saved_model.version):
            recs = saved_model.prepare_serving().entries(
                get_evaluation_users(train, test, config.k, n_users), [config.blend]
            )
            metrics = evaluate_lists(recs, test, [config.k]).first()
        report = TrainingReport(n_train=n_train, n_test=n_test, **metrics.asDict())
        model_ref = {"path": saved_model.path, "version": saved_model.version}
    files.write_json(
        spark,
        files.join(report_folder, "report.json"),
        {"model": model_ref, **report._asdict()},
    )
    files.write_json(spark, files.join(report_folder, "metrics.json"), report.metrics())
    return report


def train_from_files(
    spark: SparkSession,
    data_folder: str,
    stop_words: StopWords,
    model_folder: str,
    report_folder: str,
    config: RecommenderConfig = RecommenderConfig(),
) -> tuple[TrainingReport, int, int]:
    """Train on a folder of raw files in either supported layout.

    Rejected lines are written to ``report_folder/rejected``. Returns the report, the number of ratings
    read and the number of distinct catalogue items.
    """
    parsed_ratings, parsed_items, rejected = read_dataset(spark, data_folder)
    ratings, items, _ = run_in_parallel(
        spark,
        lambda: materialize(parsed_ratings),
        lambda: materialize(parsed_items),
        lambda: write_table(rejected, report_folder, "rejected"),
    )
    report = train_and_evaluate(
        ratings, items, stop_words, model_folder, report_folder, config
    )
    return report, *run_in_parallel(spark, ratings.count, items.count)


def fold_in_new_users(
    model: FactorModel, ratings: DataFrame, model_folder: str
) -> DataFrame:
    """Compute factors for users missing from the model, publish the updated model and return those users.

    Rerunning on the published model finds no new users.
    """
    new_users = checkpoint(fold_in_users(ratings, model))
    factors_type = model.users.schema["factors"].dataType
    new_factors = new_users.select("user_id", F.col("factors").cast(factors_type))
    models.save_factors(
        replace(model, users=model.users.unionByName(new_factors)), model_folder
    )
    return new_users
