"""Monitor classifier quality as sessions and predictions arrive.

The jobs maintain running sums, so a late-arriving row simply adds to the day or week it belongs to. After
each batch they publish a small, plain Parquet table of metrics derived from those sums, for dashboards.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from matinee.functions.classification import (
    is_correct,
    is_valid_prediction,
    log_loss,
    probability_bin,
)
from matinee.operators.classifier_metrics import is_worst
from matinee.operators.network import Classifier
from matinee.operators.robust import predict
from matinee.sources import files
from matinee.sources.merged_table import MergedTable
from matinee.sources.published import publish
from matinee.sources.tables import to_ddl
from matinee.streaming import runner

_DAY_KEYS = {"utc_date": "date", "group_id": "bigint"}
_DAY_SUMS = {
    "n_sessions": "bigint",
    "n_flagged": "bigint",
    "n_evaluated": "bigint",
    "n_correct": "bigint",
    "loss_sum": "double",
}
_WEEK_KEYS = {
    "run_id": "string",
    "train_method": "string",
    "env": "string",
    "week_start": "date",
}
_BIN_SUMS = {"n": "bigint", "n_positive": "bigint", "prob_sum": "double"}


def _open_aggregate_table(
    spark: SparkSession, folder: str, key_columns: dict, sum_columns: dict
) -> MergedTable:
    def sum_by_key(df: DataFrame) -> DataFrame:
        return df.groupBy(*key_columns).agg(
            *(F.sum(name).alias(name) for name in sum_columns)
        )

    return MergedTable(spark, folder, to_ddl(key_columns | sum_columns), sum_by_key)


def _open_daily_table(spark: SparkSession, output: str) -> MergedTable:
    return _open_aggregate_table(
        spark, files.join(output, "daily_groups"), _DAY_KEYS, _DAY_SUMS
    )


def score_sessions(
    sessions: DataFrame, model: Classifier, output: str, every: str | None = None
) -> StreamingQuery:
    """Write each session's prediction exactly once to ``predictions`` and update ``daily_metrics``."""

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        table = _open_daily_table(batch.sparkSession, output)
        is_valid = F.coalesce(is_valid_prediction(), F.lit(False))
        with runner.cached_batch(batch):
            runner.append_batch(batch, output, "predictions", batch_id)
            increments = batch.select(
                *_DAY_KEYS,
                F.lit(1).alias("n_sessions"),
                F.expr("coalesce(y_pred, 0) AS n_flagged"),
                is_valid.cast("int").alias("n_evaluated"),
                (is_valid & is_correct()).cast("int").alias("n_correct"),
                F.when(is_valid, log_loss()).alias("loss_sum"),
            )
            table.merge(table.combine(increments), batch_id)
        publish(
            read_daily_groups(sessions.sparkSession, output),
            output,
            "daily_metrics",
            batch_id,
        )

    predictions = predict(sessions, model).selectExpr(
        "session_id",
        "date(started_at) AS utc_date",
        "group_id",
        "y AS y_true",
        "y_prob",
        "y_pred",
    )
    return runner.start(
        runner.deduplicate_stream(predictions, "session_id"),
        process_batch,
        output,
        every,
    )


def read_daily_groups(spark: SparkSession, output: str) -> DataFrame:
    """Return accuracy and log loss per day and group, flagging each day's least accurate group."""
    sums = _open_daily_table(spark, output).read()
    return sums.selectExpr(
        *_DAY_KEYS,
        "n_sessions",
        "n_flagged",
        "n_evaluated",
        "try_divide(n_correct, n_evaluated) AS accuracy",
        "try_divide(loss_sum, n_evaluated) AS log_loss",
    ).withColumn("is_worst", is_worst("accuracy", ["utc_date"]))


def _open_weekly_table(spark: SparkSession, output: str) -> MergedTable:
    return _open_aggregate_table(
        spark, files.join(output, "weekly_bins"), _WEEK_KEYS | {"bin": "int"}, _BIN_SUMS
    )


def track_calibration(
    predictions: DataFrame, output: str, every: str | None = None
) -> StreamingQuery:
    """Maintain ``weekly_calibration`` per run, environment and week. Weeks start on Monday."""

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        table = _open_weekly_table(batch.sparkSession, output)
        table.merge(table.combine(batch), batch_id)
        publish(
            read_calibration(predictions.sparkSession, output),
            output,
            "weekly_calibration",
            batch_id,
        )

    increments = predictions.filter(is_valid_prediction()).withColumns(
        {
            "week_start": F.expr("date_sub(date(scored_at), weekday(date(scored_at)))"),
            "bin": probability_bin(),
            "n": F.lit(1),
            "n_positive": F.col("y_true"),
            "prob_sum": F.col("y_prob"),
        }
    )
    return runner.start(
        increments.select(*_WEEK_KEYS, "bin", *_BIN_SUMS), process_batch, output, every
    )


def read_calibration(spark: SparkSession, output: str) -> DataFrame:
    """Return mean probability, positive rate and expected calibration error per run, environment and week."""
    bins = _open_weekly_table(spark, output).read()
    return bins.groupBy(*_WEEK_KEYS).agg(
        F.sum("n").alias("n"),
        F.expr("sum(prob_sum) / sum(n) AS mean_prob"),
        F.expr("sum(n_positive) / sum(n) AS positive_rate"),
        F.expr("sum(abs(n_positive - prob_sum)) / sum(n) AS ece"),
    )
