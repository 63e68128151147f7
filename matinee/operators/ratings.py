"""Prepare a rating log (``user_id, item_id, rating, ts``) for training and evaluation."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matinee.operators import skew
from matinee.sources.scratch import checkpoint, materialize

USER_ITEM_KEYS = ["user_id", "item_id"]


def filter_valid_interactions(ratings: DataFrame) -> DataFrame:
    """Return the rows with a non-null user and item. The rating may be null."""
    return ratings.filter("user_id IS NOT NULL AND item_id IS NOT NULL")


def filter_complete_ratings(ratings: DataFrame) -> DataFrame:
    """Return the rows with a non-null user, item and rating."""
    return ratings.filter(
        "user_id IS NOT NULL AND item_id IS NOT NULL AND rating IS NOT NULL"
    )


def distinct_pairs(ratings: DataFrame) -> DataFrame:
    """Return distinct user-item pairs: the seen set for train rows, or the relevant set for test rows."""
    return filter_valid_interactions(ratings).select(USER_ITEM_KEYS).distinct()


def distinct_users(df: DataFrame) -> DataFrame:
    """Return one row per non-null ``user_id``."""
    return df.filter("user_id IS NOT NULL").select("user_id").distinct()


def history_sizes(ratings: DataFrame) -> DataFrame:
    """Count each user's rows with a non-null item, as ``user_id, n_history``."""
    user_ratings = ratings.filter("user_id IS NOT NULL")
    return user_ratings.groupBy("user_id").agg(F.count("item_id").alias("n_history"))


def get_new_user_events(events: DataFrame, rating_log: DataFrame) -> DataFrame:
    """Return the ``user_id, item_id`` of each distinct event whose user is not in the rating log."""
    existing_users = checkpoint(distinct_users(rating_log))
    user_events = events.filter("user_id IS NOT NULL").select(
        "event_id", *USER_ITEM_KEYS
    )
    return (
        skew.join_lookup(user_events, existing_users, "user_id", "left_anti")
        .distinct()
        .select(USER_ITEM_KEYS)
    )


def filter_active_users(ratings: DataFrame, min_interactions: int = 10) -> DataFrame:
    """Keep all rows of users who have at least ``min_interactions`` rows with a non-null item."""
    user_ratings = ratings.filter("user_id IS NOT NULL")
    with_counts = skew.with_group_stats(
        user_ratings, ["user_id"], {"_n": F.count("item_id")}
    )
    return with_counts.filter(F.col("_n") >= min_interactions).drop("_n")


def shuffle_within_user(
    ratings: DataFrame,
    seed: int = 42,
    then: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Number each user's interactions in a seeded random order, adding ``pos`` and ``n_rows``.

    The order is derived from a row hash, so it is stable across input orderings and task retries.
    ``then`` is an additional per-user transformation that reuses the shuffle by user.
    """
    row_hash = F.md5(F.concat_ws(":", F.lit(seed), "user_id", "item_id"))
    order = ["_draw", "ts", "rating"]
    return skew.with_row_number(
        filter_valid_interactions(ratings),
        ["user_id"],
        order,
        "pos",
        size="n_rows",
        sort_keys={"_draw": row_hash},
        then=then,
    )


def holdout_split(
    ratings: DataFrame,
    test_ratio: float = 0.2,
    min_interactions: int = 10,
    seed: int = 42,
    then: Callable[[DataFrame], DataFrame] = lambda split: split,
) -> DataFrame:
    """Label the interactions of active users ``train`` or ``test`` in ``split_name``.

    The first ``test_ratio`` of a user's shuffled rows, and at least one, are held out. If that
    would leave no training rows, only the last row is held out. ``then`` is an additional per-user
    transformation of the split, such as :func:`flag_seen_and_relevant`, that reuses the shuffle by user.
    """
    if not 0 <= test_ratio <= 1:
        raise ValueError(f"test_ratio must lie between 0 and 1, got {test_ratio}")
    pos, n_rows = F.col("pos"), F.col("n_rows")
    n_test = F.greatest(F.floor(n_rows * float(test_ratio)), F.lit(1))
    is_test = F.when(n_test < n_rows, pos <= n_test).otherwise(pos == n_rows)
    split_name = F.when(is_test, "test").otherwise("train").alias("split_name")

    def assign_split(shuffled: DataFrame) -> DataFrame:
        active = shuffled.filter(n_rows >= min_interactions)
        return then(
            active.select("user_id", "pos", "item_id", "rating", "ts", split_name)
        )

    return shuffle_within_user(ratings, seed, assign_split)


def materialize_train_test(split: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Materialise the output of :func:`holdout_split` for reuse and return its train and test sets."""
    materialized = materialize(split.drop("pos"))
    return materialized.filter("split_name = 'train'"), materialized.filter(
        "split_name = 'test'"
    )


def flag_seen_and_relevant(split: DataFrame) -> DataFrame:
    """Flag each user-item pair as ``seen`` if it has a train row and ``relevant`` if it has a test row."""
    return split.groupBy(USER_ITEM_KEYS).agg(
        F.expr("bool_or(split_name = 'train') AS seen"),
        F.expr("bool_or(split_name = 'test') AS relevant"),
    )


def get_latest_ratings(ratings: DataFrame) -> DataFrame:
    """Deduplicate to the latest rating per user-item pair, breaking ``ts`` ties by highest rating.

    A null ``ts`` is treated as oldest. If there is an ``event_id`` column, it is retained and the
    lowest id breaks any remaining tie. Applying this to its own output plus new rows is equivalent
    to applying it to all rows at once, so it also serves as the upsert rule for a stored table.
    """
    struct_fields = "ts, rating"
    output_columns = ["latest.rating", "latest.ts"]
    if "event_id" in ratings.columns:
        struct_fields += ", ~event_id AS reversed_id"
        output_columns.append("~latest.reversed_id AS event_id")
    latest = (
        filter_complete_ratings(ratings)
        .groupBy(USER_ITEM_KEYS)
        .agg(F.expr(f"max(struct({struct_fields})) AS latest"))
    )
    return latest.selectExpr(*USER_ITEM_KEYS, *output_columns)


def center_ratings(ratings: DataFrame, mean: float | None = None) -> DataFrame:
    """Build the sparse rating matrix: each pair's latest rating minus the mean of all ratings.

    Pass ``mean`` to use a precomputed value, such as the mean of a previously fitted model.
    """
    if mean is None:
        global_mean = filter_complete_ratings(ratings).select(F.avg("rating")).scalar()
    else:
        global_mean = F.lit(float(mean))
    latest = get_latest_ratings(ratings.drop("event_id")).withColumn(
        "global_mean", global_mean
    )
    return latest.selectExpr(
        *USER_ITEM_KEYS, "rating - global_mean AS centered", "global_mean"
    )


def user_history(ratings: DataFrame) -> DataFrame:
    """Return every interaction with its position in the user's history, oldest first."""
    interactions = filter_valid_interactions(ratings).select(*USER_ITEM_KEYS, "ts")
    numbered = skew.with_row_number(
        interactions, ["user_id"], ["ts", "item_id"], "pos", "history_length"
    )
    return numbered.select("user_id", "pos", "item_id", "ts", "history_length")


def get_recent_items(ratings: DataFrame, n: int = 5) -> DataFrame:
    """Return each user's last ``n`` interactions, ranked newest first."""
    interactions = filter_valid_interactions(ratings).select(*USER_ITEM_KEYS, "ts")
    recent = skew.top_k(
        interactions, ["user_id"], [F.desc_nulls_last("ts"), "item_id"], n
    )
    return recent.select("user_id", "rank", "item_id", "ts")


def missing_field_reason() -> Column:
    """Return a reason code for the first null required field, or null if the rating is complete."""
    return F.expr(
        "CASE WHEN user_id IS NULL THEN 'null_user' WHEN item_id IS NULL THEN 'null_item' "
        "WHEN rating IS NULL THEN 'null_rating' END"
    )


def filter_incomplete_ratings(ratings: DataFrame) -> DataFrame:
    """Return the rows with a null user, item or rating, with ``status`` identifying the first null field."""
    return ratings.withColumn("status", missing_field_reason()).filter(
        "status IS NOT NULL"
    )


def classify_ratings(ratings: DataFrame, items: DataFrame) -> DataFrame:
    """Return the complete ratings with a ``status`` of ``superseded``, ``uncatalogued`` or ``ok``."""
    newest_first = [F.desc_nulls_last("ts"), F.desc("rating")]
    hot_keys = skew.find_hot_keys_by_prefix(
        filter_complete_ratings(ratings), USER_ITEM_KEYS, "user_id"
    )
    numbered = skew.with_row_number(
        filter_complete_ratings(ratings),
        USER_ITEM_KEYS,
        newest_first,
        "_age",
        hot=hot_keys,
    )
    catalogue = items.selectExpr("item_id", "true AS _catalogued")
    status = F.expr(
        "CASE WHEN _age > 1 THEN 'superseded' WHEN _catalogued THEN 'ok' ELSE 'uncatalogued' END"
    )
    joined = skew.join_lookup(numbered, catalogue, "item_id", "left")
    return joined.select(*ratings.columns, status.alias("status"))
