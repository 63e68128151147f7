"""Tables updated incrementally from the rating feed.

An event may be redelivered or arrive years late and must still count exactly once, so there is no
watermark: jobs that count keep every ``event_id`` in the state store. All other state lives in
stored tables, and is aggregated map-side within a batch before it is merged.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from matinee.operators.popularity import rank_by_popularity
from matinee.operators.ratings import (
    filter_incomplete_ratings,
    filter_valid_interactions,
    get_latest_ratings,
    get_recent_items,
)
from matinee.sources import files
from matinee.sources.merged_table import MergedTable
from matinee.sources.published import publish
from matinee.sources.tables import RATING_COLUMNS, to_ddl
from matinee.streaming import runner

N_RECENT = 5


def _sum_by_item(rows: DataFrame) -> DataFrame:
    return rows.groupBy("item_id").agg(
        F.sum("cnt").alias("cnt"), F.sum("rating_sum").alias("rating_sum")
    )


def _open_item_table(spark: SparkSession, output: str) -> MergedTable:
    schema = "item_id bigint, cnt bigint, rating_sum double"
    return MergedTable(spark, files.join(output, "item_stats"), schema, _sum_by_item)


def track_popularity(
    events: DataFrame, output: str, every: str | None = None
) -> StreamingQuery:
    """Maintain each item's rating count and sum, and publish the ``popularity`` table from them."""

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        counts = batch.selectExpr(
            "item_id", "bigint(rating IS NOT NULL) AS cnt", "rating AS rating_sum"
        )
        _open_item_table(batch.sparkSession, output).merge(
            _sum_by_item(counts), batch_id
        )
        publish(
            read_popularity(events.sparkSession, output), output, "popularity", batch_id
        )

    item_events = events.filter("item_id IS NOT NULL").select(
        "event_id", "item_id", "rating"
    )
    return runner.start(
        runner.deduplicate_stream(item_events, "event_id"), process_batch, output, every
    )


def read_popularity(spark: SparkSession, output: str) -> DataFrame:
    """Return the popularity model as of the last completed batch of :func:`track_popularity`."""
    totals = _open_item_table(spark, output).read()
    return rank_by_popularity(
        totals.selectExpr("item_id", "cnt", "try_divide(rating_sum, cnt) AS avg_rating")
    )


def _open_rating_table(spark: SparkSession, output: str) -> MergedTable:
    schema = to_ddl({**RATING_COLUMNS, "event_id": "bigint"})
    return MergedTable(
        spark, files.join(output, "current_ratings"), schema, get_latest_ratings
    )


def track_current_ratings(
    events: DataFrame, output: str, every: str | None = None
) -> StreamingQuery:
    """Upsert the latest rating for each user-item pair; incomplete events go to the ``quarantine`` table.

    The upsert is idempotent under redelivery, so this job needs no state store.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        runner.append_batch(
            filter_incomplete_ratings(batch), output, "quarantine", batch_id
        )
        _open_rating_table(batch.sparkSession, output).merge(
            get_latest_ratings(batch), batch_id
        )

    return runner.start(events, process_batch, output, every)


def read_current_ratings(spark: SparkSession, output: str) -> DataFrame:
    """Read ``user_id, item_id, rating, ts, event_id`` as stored by :func:`track_current_ratings`."""
    return _open_rating_table(spark, output).read()


def _combine_user_states(states: DataFrame) -> DataFrame:
    # A user has one state per stored part, so the collected list is short. Bitwise NOT sorts
    # timestamps in descending order and cannot overflow.
    newest_first = (
        "sort_array(transform(flatten(collect_list(recent)), "
        "e -> struct(e.ts IS NULL, ~e.ts, e.item_id, e AS event)))"
    )
    recent = F.expr(f"slice({newest_first}, 1, {N_RECENT}).event AS recent")
    return states.groupBy("user_id").agg(F.sum("n_events").alias("n_events"), recent)


def _open_user_table(spark: SparkSession, output: str) -> MergedTable:
    schema = "user_id bigint, n_events bigint, recent array<struct<item_id: bigint, ts: bigint>>"
    return MergedTable(
        spark, files.join(output, "user_state"), schema, _combine_user_states
    )


def track_users(
    events: DataFrame, output: str, every: str | None = None
) -> StreamingQuery:
    """Maintain each user's event count and ``N_RECENT`` most recent events."""

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with runner.cached_batch(batch):
            counts = batch.groupBy("user_id").agg(F.count("*").alias("n_events"))
            recent = get_recent_items(batch, N_RECENT).selectExpr(
                "user_id", "array(struct(item_id, ts)) AS recent"
            )
            states = _combine_user_states(
                counts.unionByName(recent, allowMissingColumns=True)
            )
            _open_user_table(batch.sparkSession, output).merge(states, batch_id)

    interactions = filter_valid_interactions(events).select(
        "event_id", "user_id", "item_id", "ts"
    )
    return runner.start(
        runner.deduplicate_stream(interactions, "event_id"),
        process_batch,
        output,
        every,
    )


def read_users(
    spark: SparkSession, output: str, min_interactions: int = 10
) -> DataFrame:
    """Return ``user_id, n_events, active, last_ts, recent_ids`` from the state stored by :func:`track_users`."""
    states = _open_user_table(spark, output).read()
    return states.selectExpr(
        "user_id",
        "n_events",
        f"n_events >= {min_interactions} AS active",
        "recent[0].ts AS last_ts",
        "recent.item_id AS recent_ids",
    )
