"""Streaming jobs that serve recommendation requests and retrain the model."""

from contextlib import nullcontext

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from matinee.config import RecommenderConfig
from matinee.operators.content import StopWords
from matinee.operators.recommend import HybridModel, answer_requests, fit_hybrid
from matinee.sources import models
from matinee.sources.tables import RATING_COLUMNS, to_ddl
from matinee.streaming import runner

ANSWER_SCHEMA = (
    "request_id bigint, user_id bigint, cold boolean, item_ids array<bigint>"
)


def serve_requests(
    requests: DataFrame, model: HybridModel, output: str, every: str | None = None
) -> StreamingQuery:
    """Write one response per request to the ``answers`` table. The scorer is built only once."""
    scorer = model.scorer()

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        runner.append_batch(
            answer_requests(scorer, model.blend, batch), output, "answers", batch_id
        )

    return runner.start(requests, process_batch, output, every)


def serve_latest_model(
    requests: DataFrame, model_folder: str, output: str, every: str | None = None
) -> StreamingQuery:
    """Serve each batch with the latest published model, recording its version in ``model_version``."""
    spark = requests.sparkSession
    version = model = scorer = None

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        nonlocal version, model, scorer
        with models.reading(spark, model_folder) as saved:
            if saved.version != version:
                model, previous_scorer = saved.hybrid(), scorer
                version, scorer = saved.version, model.scorer()
                if previous_scorer:
                    previous_scorer.release()
            answers = answer_requests(scorer, model.blend, batch).withColumn(
                "model_version", F.lit(version)
            )
            runner.append_batch(answers, output, "answers", batch_id)

    return runner.start(requests, process_batch, output, every)


def read_answers(
    spark: SparkSession, output: str, with_version: bool = False
) -> DataFrame:
    """Read the ``answers`` table written by either serving job."""
    schema = ANSWER_SCHEMA + (", model_version int" if with_version else "")
    return runner.read_appended(spark, output, "answers", schema)


def refresh_model(
    events: DataFrame,
    rating_log: DataFrame,
    items: DataFrame,
    stop_words: StopWords,
    model_folder: str,
    output: str,
    config: RecommenderConfig = RecommenderConfig(),
    every: str | None = None,
    keep: int | None = None,
) -> StreamingQuery:
    """After each batch, retrain the hybrid model on the rating log and all events, and publish it.

    Retraining warm-starts from the active model's factors but still scans all data, so ``every`` should be
    hours rather than seconds. A batch is skipped if it has no new events or is replayed after its model
    was published. If ``keep`` is given, versions beyond that retention count are retired.
    """
    spark = events.sparkSession

    def is_published(batch_id: int) -> bool:
        if models.latest_version(spark, model_folder) is None:
            return False
        return models.open_model(spark, model_folder).manifest.get("origin") == {
            "stream": output,
            "batch": batch_id,
        }

    def retrain_model(batch: DataFrame, batch_id: int) -> None:
        new_events = runner.append_batch(batch, output, "events", batch_id)
        if new_events.isEmpty() or is_published(batch_id):
            return
        all_events = runner.read_appended(
            spark, output, "events", to_ddl(RATING_COLUMNS)
        )
        ratings = rating_log.select(*RATING_COLUMNS).unionByName(all_events)
        has_model = models.latest_version(spark, model_folder) is not None
        with (
            models.reading(spark, model_folder) if has_model else nullcontext()
        ) as active_model:
            model = fit_hybrid(
                ratings,
                items,
                stop_words,
                config,
                earlier=active_model and active_model.hybrid(),
            )
            models.save_hybrid(
                model, model_folder, config, stream=output, batch=batch_id
            )
        if keep is not None:
            models.retire_versions(spark, model_folder, keep)

    return runner.start(
        runner.deduplicate_stream(events, "event_id"), retrain_model, output, every
    )


def publish_initial_model(
    rating_log: DataFrame,
    items: DataFrame,
    stop_words: StopWords,
    model_folder: str,
    config: RecommenderConfig = RecommenderConfig(),
) -> None:
    """Publish a model trained on the rating log if none is active, so serving can start before any retraining."""
    if models.latest_version(rating_log.sparkSession, model_folder) is None:
        models.save_hybrid(
            fit_hybrid(rating_log, items, stop_words, config), model_folder, config
        )
