"""Load the deployed models for a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from matinee.operators.content import ContentModel, fit_content
from matinee.operators.factors import FactorModel
from matinee.operators.logistic import LinearModel
from matinee.operators.recommend import HybridModel, fit_hybrid_from_factors
from matinee.operators.study import Scaler
from matinee.sources.tables import SESSION_FEATURES, read_table

# The stored factor tables do not record the mean rating and the rank they were fitted with.
FACTOR_MEAN = 3.4
FACTOR_RANK = 50

# The deployed poor-playback classifier. Its coefficients apply to unscaled features.
CLASSIFIER = LinearModel(
    Scaler.identity(SESSION_FEATURES),
    intercept=-0.987654,
    coefficients=(0.01, -0.055, 0.8, 1.9, -0.125, 0.11),
)


def stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stop words to exclude from text vectors."""
    return read_table(spark, data_dir, "stop_words")


def content(spark: SparkSession, data_dir: str) -> ContentModel:
    """Fit the content model on the current movie catalogue."""
    return fit_content(
        read_table(spark, data_dir, "movies"), stop_words(spark, data_dir)
    )


def factors(spark: SparkSession, data_dir: str) -> FactorModel:
    """Load the factor model from the stored user and item factor tables."""
    user_factors, item_factors = (
        read_table(spark, data_dir, name) for name in ("user_factors", "item_factors")
    )
    return FactorModel(user_factors, item_factors, FACTOR_MEAN, FACTOR_RANK)


def hybrid(spark: SparkSession, data_dir: str) -> HybridModel:
    """Build the hybrid model from the stored factors, popularity over all ratings and catalogue text vectors."""
    ratings, movies = (
        read_table(spark, data_dir, name) for name in ("ratings", "movies")
    )
    return fit_hybrid_from_factors(
        factors(spark, data_dir), ratings, movies, stop_words(spark, data_dir)
    )
