"""Content model plans: tokenization, TF-IDF vectors, user profiles and item similarity."""

from pyspark.sql import DataFrame, SparkSession

from matinee.operators import content, neighbors
from matinee.plans import deployed
from matinee.sources.models import save_content
from matinee.sources.scratch import new_folder
from matinee.sources.tables import read_table


def _read_archive_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return content.collapse_genre_flags(read_table(spark, data_dir, "movies_wide"))


def item_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's text and tokens."""
    return content.tokenize_items(
        read_table(spark, data_dir, "movies"), deployed.stop_words(spark, data_dir)
    )


def item_ngrams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each movie's unigrams and bigrams."""
    return content.term_counts(
        read_table(spark, data_dir, "movies"), deployed.stop_words(spark, data_dir)
    )


def build_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the catalog's 5,000 most frequent terms with their inverse document frequencies."""
    return content.build_vocabulary(
        read_table(spark, data_dir, "movies"), deployed.stop_words(spark, data_dir)
    )


def tfidf_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's L2-normalized TF-IDF vector, one row per term."""
    return content.explode_term_weights(deployed.content(spark, data_dir).vectors)


def user_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each user's profile as the mean vector of the movies they watched, one row per term."""
    return content.build_user_profiles(
        read_table(spark, data_dir, "ratings"),
        deployed.content(spark, data_dir).vectors,
    )


def content_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each logged candidate by its text similarity to the user's history."""
    candidates, ratings = (
        read_table(spark, data_dir, name) for name in ("candidate_lists", "ratings")
    )
    return content.content_scores(
        candidates, ratings, deployed.content(spark, data_dir).vectors
    )


def similar_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten nearest neighbors of each movie."""
    return neighbors.similar_items(deployed.content(spark, data_dir))


def fit_content_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a content model on the archive catalog, and return the saved term weights with their IDF."""
    fitted_model = content.fit_content(
        _read_archive_items(spark, data_dir), deployed.stop_words(spark, data_dir)
    )
    saved_model = save_content(
        fitted_model, new_folder(spark, "content-model")
    ).content()
    weights = content.with_idf(
        content.explode_term_weights(saved_model.vectors), saved_model.vocabulary
    )
    return weights.select("item_id", "term", "idf", "weight")


def match_new_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each unrated archive movie to its ten nearest neighbors in the catalog, without refitting."""
    stop_words = deployed.stop_words(spark, data_dir)
    model = content.fit_content(read_table(spark, data_dir, "movies"), stop_words)
    return neighbors.match_items(
        content.vectorize(
            _read_archive_items(spark, data_dir), stop_words, model.vocabulary
        ),
        model,
    )


def similar_items_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return up to ten approximate nearest neighbors per archive movie, avoiding an all-pairs comparison."""
    model = content.fit_content(
        _read_archive_items(spark, data_dir), deployed.stop_words(spark, data_dir)
    )
    return neighbors.similar_items_approx(model)
