"""Group DRO weights for network training: distributed to the shards, and updated from their losses once per epoch.

Each row's sample weight is its group's ``emphasis``: the group weight divided by the group's fraction of the training
rows. With few groups, every shard receives the full array. Otherwise the weights are stored in a DataFrame, and a join
gives each shard only those of its own groups. Both implementations train the same model.
"""

import math
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matinee import limits
from matinee.kernels.epochs import TrainingRound, RoundAggregates
from matinee.operators import group_weights, skew
from matinee.operators.reduction import sum_over_partitions
from matinee.sources.scratch import checkpoint, measured
from matinee.sources.tables import create_local_table

SHARDS_PER_TASK = 128


class ArrayDroWeights:
    """Group weights stored in an array. ``sizes`` maps group ids, in ascending order, to training row counts."""

    def __init__(self, spark: SparkSession, sizes: Mapping[int, int], eta: float):
        self.spark = spark
        self.eta = eta
        self.ids = tuple(sizes)
        self.sizes = np.array(list(sizes.values()))
        self.weights = np.full(len(sizes), 1 / len(sizes))
        self.losses = np.zeros(len(sizes))

    @property
    def emphasis(self) -> np.ndarray:
        """The per-group sample weights sent to every shard."""
        return self.weights * self.sizes.sum() / self.sizes

    def run(
        self, training_round: TrainingRound, shards: DataFrame, n_shards: int
    ) -> RoundAggregates:
        """Run a training round and accumulate its contribution to each group's mean loss."""
        aggregates = training_round.unpack(
            sum_over_partitions(
                shards, n_shards, training_round.size, training_round.run
            )
        )
        self.losses += aggregates.group_losses / self.sizes
        return aggregates

    def end_epoch(self) -> None:
        """Upweight the groups with a high loss and reset the accumulated losses."""
        self.weights, self.losses = group_weights.updated(
            self.weights, self.losses, self.eta
        ), np.zeros(len(self.ids))

    def table(self) -> DataFrame:
        """Return the current weights as ``group_id, weight``."""
        return create_local_table(
            self.spark,
            list(zip(self.ids, self.weights.tolist())),
            "group_id bigint, weight double",
        )


class TableDroWeights:
    """Group log weights stored in a DataFrame, initialised from ``group_id, n_rows``.

    No process holds more than one shard's weights.
    """

    ids, emphasis = (), np.empty(0)

    def __init__(self, sizes: DataFrame, n_groups: int, n_rows: int, eta: float):
        self.n_rows = n_rows
        self.eta = eta
        self.peak = -math.log(n_groups)
        # ``raised`` accumulates the next epoch's unnormalised log weights, and ``peak`` is their maximum.
        self.groups = sizes.withColumns(
            dict.fromkeys(("log_weight", "raised"), F.lit(self.peak))
        )

    def run(
        self, training_round: TrainingRound, shards: DataFrame, n_shards: int
    ) -> RoundAggregates:
        """Run a training round and accumulate its contribution to each group's mean loss."""

        def sum_batches(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
            return sum(
                (
                    np.frombuffer(value.as_py())
                    for batch in batches
                    for value in batch["sums"]
                ),
                np.zeros(training_round.size),
            )

        n_tasks = min(
            n_shards, limits.task_count(shards.sparkSession, n_shards, SHARDS_PER_TASK)
        )
        weighted_shards = shards.repartition(n_tasks, "shard").join(
            self._own_emphasis(shards).hint("merge"), "shard", "left"
        )
        schema = "sums binary, groups array<bigint>, losses array<double>"
        results = checkpoint(
            weighted_shards.mapInArrow(
                lambda batches: training_round.run_apart(batches), schema
            )
        )
        losses = results.selectExpr(
            "inline(arrays_zip(groups, losses)) AS (group_id, loss)"
        )
        joined_df = self.groups.join(
            losses.groupBy("group_id").agg(F.sum("loss").alias("loss")),
            "group_id",
            "left",
        )
        next_log_weight = F.col("raised") + self.eta * F.expr(
            "coalesce(loss, 0) / n_rows"
        )
        self.groups, self.peak = measured(
            joined_df.withColumn("raised", next_log_weight).drop("loss"), "max(raised)"
        )
        return training_round.unpack(
            sum_over_partitions(
                results.select("sums"), n_tasks, training_round.size, sum_batches
            )
        )

    def end_epoch(self) -> None:
        """Upweight the groups with a high loss, and normalise the weights to sum to 1 using log-sum-exp."""
        (sum_exp,) = self.groups.agg(F.sum(F.exp(F.col("raised") - self.peak))).first()
        normalised_log_weight = F.col("raised") - (self.peak + math.log(sum_exp))
        self.groups = self.groups.withColumns(
            dict.fromkeys(("log_weight", "raised"), normalised_log_weight)
        )

    def table(self) -> DataFrame:
        """Return the current weights as ``group_id, weight``."""
        return self.groups.selectExpr("group_id", "exp(log_weight) AS weight")

    def _own_emphasis(self, shards: DataFrame) -> DataFrame:
        """Return each shard's ``emphasis`` array, aligned with its ``groups``.

        The join key can be skewed, as a group may appear in every shard.
        """
        shard_groups = shards.select("shard", F.explode("groups").alias("group_id"))
        sample_weights = self.groups.selectExpr(
            "group_id", f"exp(log_weight) * {self.n_rows} / n_rows AS emphasis"
        )
        sorted_weights = F.expr(
            "sort_array(collect_list(struct(group_id, emphasis))).emphasis AS emphasis"
        )
        return (
            skew.join_lookup(shard_groups, sample_weights, "group_id")
            .groupBy("shard")
            .agg(sorted_weights)
        )


def init_group_weights(
    train_df: DataFrame, eta: float
) -> ArrayDroWeights | TableDroWeights:
    """Initialise uniform weights for the training groups, in an array or a DataFrame depending on the group count."""
    counts = train_df.groupBy(F.col("group_id").cast("bigint").alias("group_id")).agg(
        F.count("*").alias("n_rows")
    )
    sizes, n_groups, n_rows = measured(counts, "count(*)", "sum(n_rows)")
    if n_groups > group_weights.MAX_GROUPS:
        return TableDroWeights(sizes, n_groups, n_rows, eta)
    return ArrayDroWeights(train_df.sparkSession, dict(sorted(sizes.collect())), eta)
