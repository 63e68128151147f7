"""Content-based model: TF-IDF vectors of movie text and the user profiles derived from them."""

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matinee import limits
from matinee.functions import text
from matinee.functions.genres import genres_from_flags
from matinee.operators import skew
from matinee.operators.ratings import (
    USER_ITEM_KEYS,
    distinct_users,
    filter_valid_interactions,
)
from matinee.sources.scratch import checkpoint, measured
from matinee.sources.tables import create_local_table

ITEMS_PER_TASK = 200_000
# Target number of term weights aggregated per task, so that the aggregation fits in memory.
WEIGHTS_PER_TASK = 2_000_000
# Maximum number of stop words inlined as query literals. Larger lists are joined as a table.
MAX_LISTED_STOP_WORDS = 10_000

# Words to exclude from text vectors: a collection, or a DataFrame of any size with a ``word`` column.
StopWords = Collection[str] | DataFrame


@dataclass(frozen=True)
class ContentModel:
    """A fitted vocabulary and the TF-IDF vectors of the catalogue.

    ``vocabulary`` has columns ``term, corpus_tf, df, idf``. ``vectors`` has one row per catalogue item:
    ``item_id`` and ``vector``, an L2-normalized (or empty) array of ``(term, weight)``.
    """

    vocabulary: DataFrame
    vectors: DataFrame


def estimate_vector_bytes(column: str = "vector") -> Column:
    """Return a conservative size estimate, in bytes, for a row containing a text vector."""
    return F.expr(f"32 + 64 * coalesce(array_size({column}), 0)")


def collapse_genre_flags(wide_items: DataFrame) -> DataFrame:
    """Convert a catalogue with genre flag columns to ``item_id, title, genres``."""
    return wide_items.select("item_id", "title", genres_from_flags().alias("genres"))


def tokenize_items(items: DataFrame, stop_words: StopWords) -> DataFrame:
    """Return ``item_id, item_text, tokens`` for every item, preserving token order and duplicates."""
    texts = items.select("item_id", text.item_text().alias("item_text"))
    if isinstance(stop_words, DataFrame):
        stop_words_df = stop_words.select("word").dropna()
        local_words = [
            word for (word,) in stop_words_df.limit(MAX_LISTED_STOP_WORDS + 1).collect()
        ]
    else:
        stop_words_df, local_words = None, stop_words
    if len(local_words) <= MAX_LISTED_STOP_WORDS:
        return texts.withColumn("tokens", text.tokens("item_text", local_words))
    return _remove_stop_words_by_join(
        texts,
        stop_words_df
        or create_local_table(
            items.sparkSession, list(zip(local_words)), "word string"
        ),
    )


def _remove_stop_words_by_join(texts: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Find each text's stop words with a join, then filter them out of its token array.

    Filtering within the row avoids re-sorting tokens. The join key is a hash of the text; collisions are harmless.
    """
    tokenized = texts.withColumns(
        {"tokens": text.tokens("item_text", ()), "text_key": F.xxhash64("item_text")}
    )
    occurrences = tokenized.select(
        "text_key", F.explode(F.array_distinct("tokens")).alias("word")
    )
    distinct_stop_words = checkpoint(stop_words.distinct())
    matches = skew.join_lookup(
        occurrences,
        distinct_stop_words,
        "word",
        "left_semi",
        F.octet_length("word") + 32,
    )
    stop_words_by_text = checkpoint(
        matches.groupBy("text_key").agg(F.collect_set("word").alias("stopped"))
    )
    row_bytes = F.expr("octet_length(string(stopped)) + 16 * size(stopped) + 32")
    joined = skew.join_lookup(
        tokenized, stop_words_by_text, "text_key", "left", row_bytes
    )
    filtered_tokens_sql = (
        "filter(tokens, word -> array_contains(stopped, word) IS NOT TRUE) AS tokens"
    )
    return joined.selectExpr("item_id", "item_text", filtered_tokens_sql)


def _term_counts(items: DataFrame, stop_words: StopWords, n_items: int) -> DataFrame:
    """Return ``item_id, term, tf``, with a single null term for items that have no terms.

    Repartitions by item before exploding the text, so later per-item aggregations need no shuffle.
    """
    n_tasks = limits.task_count(items.sparkSession, n_items, ITEMS_PER_TASK)
    partitioned = items.select("item_id", "title", "genres").repartition(
        n_tasks, "item_id"
    )
    return (
        tokenize_items(partitioned, stop_words)
        .select("item_id", F.explode_outer(text.terms(F.col("tokens"))).alias("term"))
        .groupBy("item_id", "term")
        .agg(F.count("*").alias("tf"))
    )


def term_counts(items: DataFrame, stop_words: StopWords) -> DataFrame:
    """Return ``item_id, term, tf``: the frequency of each unigram and bigram in each item's text."""
    return _term_counts(items, stop_words, items.count()).filter("term IS NOT NULL")


def build_vocabulary(
    items: DataFrame, stop_words: StopWords, max_terms: int = 5000
) -> DataFrame:
    """Return the ``max_terms`` most frequent terms with their smoothed IDF."""
    n_items = items.count()
    return _vocabulary(n_items, _term_counts(items, stop_words, n_items), max_terms)


def _vocabulary(n_items: int, counts: DataFrame, max_terms: int) -> DataFrame:
    return (
        counts.filter("term IS NOT NULL")
        .groupBy("term")
        .agg(F.sum("tf").alias("corpus_tf"), F.count("*").alias("df"))
        .orderBy(F.desc("corpus_tf"), "term")
        .limit(max_terms)
        .withColumn("idf", F.log((n_items + 1) / (F.col("df") + 1)) + 1)
    )


def with_idf(rows: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Add the ``idf`` of each row's ``term``, or null for out-of-vocabulary terms."""
    term_bytes = F.octet_length("term") + 32
    return skew.join_lookup(
        rows, vocabulary.select("term", "idf"), "term", "left", term_bytes
    )


def _build_normalized_vectors(counts: DataFrame, vocabulary: DataFrame) -> DataFrame:
    return (
        with_idf(counts, vocabulary)
        .groupBy("item_id")
        .agg(
            F.expr(
                "sort_array(collect_list(struct(term, tf * idf AS weight)) "
                "FILTER (WHERE idf IS NOT NULL)) AS raw"
            ),
            F.expr("sqrt(sum(pow(tf * idf, 2))) AS length"),
        )
        .selectExpr(
            "item_id",
            "transform(raw, e -> named_struct('term', e.term, 'weight', e.weight / length)) AS vector",
        )
    )


def fit_content(
    items: DataFrame, stop_words: StopWords, max_terms: int = 5000
) -> ContentModel:
    """Fit the vocabulary and TF-IDF vectors on a catalogue with one row per ``item_id``."""
    n_items = items.count()
    counts = _term_counts(items, stop_words, n_items)
    vocabulary = checkpoint(_vocabulary(n_items, counts, max_terms))
    return ContentModel(vocabulary, _build_normalized_vectors(counts, vocabulary))


def vectorize(
    items: DataFrame, stop_words: StopWords, vocabulary: DataFrame
) -> DataFrame:
    """Vectorize new items with a fitted vocabulary, ignoring out-of-vocabulary terms."""
    return _build_normalized_vectors(
        _term_counts(items, stop_words, items.count()), vocabulary
    )


def explode_term_weights(vectors: DataFrame) -> DataFrame:
    """Explode vectors into ``item_id, term, weight`` rows."""
    return vectors.select("item_id", F.inline("vector"))


def build_user_profiles(
    history: DataFrame, vectors: DataFrame, key: str = "user_id"
) -> DataFrame:
    """Return ``key, term, weight``: the mean vector of the catalogue items in each history.

    Repeat views count each time. The partition count scales with the number of term weights, and vectors are exploded
    only after the last shuffle. Hot users' histories stay partitioned by item, and their partial sums are merged.
    """
    interactions = history.filter(f"{key} IS NOT NULL AND item_id IS NOT NULL").select(
        key, "item_id"
    )
    vectors, avg_terms = measured(vectors, "avg(array_size(vector))")
    hot_keys = skew.find_hot_keys(interactions, [key])
    n_tasks = limits.task_count(
        history.sparkSession,
        hot_keys.n_other_rows * max(1, avg_terms or 0),
        WEIGHTS_PER_TASK,
    )

    def with_vectors(rows: DataFrame) -> DataFrame:
        return skew.join_lookup(
            rows, vectors, "item_id", row_bytes=estimate_vector_bytes()
        )

    def sum_term_weights(rows: DataFrame) -> DataFrame:
        weights = rows.selectExpr(key, "share", "inline(vector)")
        return weights.groupBy(key, "term").agg(F.expr("sum(share * weight) AS weight"))

    in_catalogue = skew.join_lookup(
        interactions, vectors.select("item_id"), "item_id", "left_semi"
    )
    hot_rows, other_rows = (
        hot_keys.split(in_catalogue) if hot_keys else (None, in_catalogue)
    )
    shares = other_rows.repartition(n_tasks, key).withColumn(
        "share", 1 / F.count("*").over(Window.partitionBy(key))
    )
    # A broadcast join preserves the partitioning, in which case Spark skips this shuffle.
    profiles = sum_term_weights(with_vectors(shares).repartition(n_tasks, key))
    if not hot_keys:
        return profiles
    views = hot_rows.groupBy(key, "item_id").agg(F.count("*").alias("views"))
    totals = F.broadcast(views.groupBy(key).agg(F.sum("views").alias("n_views")))
    return profiles.union(
        sum_term_weights(
            with_vectors(
                views.join(totals, key).selectExpr("*", "views / n_views AS share")
            )
        )
    )


def content_scores(
    pairs: DataFrame, history: DataFrame, vectors: DataFrame
) -> DataFrame:
    """Score ``user_id, item_id`` pairs by text similarity, dropping items that are not in the catalogue.

    The score is the mean cosine similarity between the item and the user's history, or 0 if there is no history.
    """
    vectors = checkpoint(vectors)
    distinct_pairs = pairs.select(USER_ITEM_KEYS).distinct()
    users = checkpoint(distinct_users(pairs))
    user_history = skew.join_lookup(
        filter_valid_interactions(history), users, "user_id", "left_semi"
    )
    profiles = build_user_profiles(user_history, vectors).withColumnRenamed(
        "weight", "taste"
    )
    return (
        skew.join_lookup(
            distinct_pairs, vectors, "item_id", row_bytes=estimate_vector_bytes()
        )
        .select(*USER_ITEM_KEYS, F.inline_outer("vector"))
        .join(profiles, ["user_id", "term"], "left")
        .groupBy(USER_ITEM_KEYS)
        .agg(F.expr("least(coalesce(sum(weight * taste), 0D), 1D) AS score"))
    )
