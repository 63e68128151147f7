"""Data-parallel training of the multilayer classifier.

One Spark job per mini-batch would be almost all overhead, so the rows are hash-partitioned into
shards of ``steps_per_average`` mini-batches. Each training round (the ``leg`` column) is one job, in
which up to ``shards_per_average`` shards run Adam from the same initial state and their results are
averaged (McDonald et al. 2010). An epoch has as many rounds as it takes to use every shard. It also
computes the losses of the parameters it started from, which saves a separate pass for the learning curve.

The model depends only on the data and the settings. The number of cores only affects which shards
share a task.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matinee import limits
from matinee.config import ExperimentConfig
from matinee.functions.classification import MAX_LOSS
from matinee.kernels.arrays import lists_to_matrix
from matinee.kernels.epochs import (
    TRAIN,
    UNLABELLED,
    VALIDATION,
    TrainingRound,
    TrainingSettings,
)
from matinee.kernels.perceptron import init_parameters, compute_logits, stable_sigmoid
from matinee.operators import robust
from matinee.operators.logistic import LinearModel
from matinee.operators.network_groups import ArrayDroWeights, init_group_weights
from matinee.operators.study import Scaler, Study
from matinee.sources.scratch import materialize

# Test rows are replicated across shards if a shard would otherwise have fewer than this to estimate covariances.
MIN_UNLABELLED_ROWS = 64
ROWS_PER_TASK = 1_000_000


@dataclass(frozen=True)
class NetworkModel:
    """A trained network: the width of each layer, from input to output, and its parameters."""

    scaler: Scaler
    sizes: tuple[int, ...]
    parameters: tuple[float, ...]

    def probability(self) -> Column:
        """Return the probability of class 1 from raw features, or null if any feature is null."""
        parameters = np.array(self.parameters)
        layer_sizes = self.sizes

        @F.arrow_udf("double")
        def score(features: pa.Array) -> pa.Array:
            x = lists_to_matrix(features, layer_sizes[0])
            probabilities = stable_sigmoid(
                compute_logits(parameters, layer_sizes, np.nan_to_num(x))
            )
            return pa.array(probabilities, mask=np.isnan(x).any(1))

        return score(_build_input_array(self.scaler))


Classifier = LinearModel | NetworkModel


@dataclass(frozen=True)
class TrainingResult:
    """The model from the best epoch, and ``(train_loss, val_loss)`` after every epoch.

    ``group_weights`` returns the last epoch's ``group_id, weight``.
    """

    model: NetworkModel
    losses: list[tuple[float, float]]
    best_epoch: int
    group_weights: Callable[[], DataFrame]


def _build_input_array(scaler: Scaler) -> Column:
    return F.expr(f"array({', '.join(scaler.sql())})")


def fit_network(
    study: Study, method: str = "erm", config: ExperimentConfig = ExperimentConfig()
) -> TrainingResult:
    """Train on a single-cell study using ``erm``, ``iw``, ``coral`` or ``groupdro``, with early stopping."""
    robust.validate_method(method)
    moments = study.moments
    if not moments.has_both_classes or not moments.n_val or config.epochs < 1:
        raise ValueError("training needs both classes, a validation row and an epoch")
    if method == "coral" and moments.n_test < 2:
        raise ValueError("covariances need at least two test rows")
    df = _prepare_weighted_rows(study, method, config)
    if method == "groupdro":
        dro_weights = init_group_weights(
            df.filter("split_name = 'train'"), config.dro_eta
        )
    else:
        dro_weights = ArrayDroWeights(
            df.sparkSession, {0: moments.n_train}, config.dro_eta
        )
    settings = _build_training_spec(config, len(study.features), dro_weights.ids)
    shards_by_round, n_shards = _build_round_shards(df, study, method, config, settings)

    parameters = init_parameters(settings.sizes, config.seed)
    state = np.vstack([parameters, np.zeros((2, len(parameters)))])
    n_steps = 0.0
    losses, best_epoch, best_parameters = [], 0, None
    for completed_epochs in range(config.epochs + 1):
        parameters, split_losses = state[0], np.zeros(2)
        for shards in shards_by_round:
            training_round = TrainingRound(
                settings,
                completed_epochs,
                parameters,
                state,
                n_steps,
                dro_weights.emphasis,
                trains=completed_epochs < config.epochs,
            )
            aggregates = dro_weights.run(
                training_round, shards, math.ceil(n_shards / len(shards_by_round))
            )
            split_losses += (
                aggregates.train_loss / moments.n_train,
                aggregates.val_loss / moments.n_val,
            )
            if aggregates.n_rows:
                state = aggregates.state / aggregates.n_rows
                n_steps = aggregates.steps / aggregates.n_rows
        if completed_epochs:
            losses.append(tuple(split_losses.tolist()))
            if best_parameters is None or losses[-1][1] < losses[best_epoch - 1][1]:
                best_epoch = completed_epochs
                best_parameters = parameters
            elif completed_epochs - best_epoch >= config.patience:
                break
        dro_weights.end_epoch()
    model = NetworkModel(
        moments.scaler, settings.sizes, tuple(best_parameters.tolist())
    )
    return TrainingResult(model, losses, best_epoch, dro_weights.table)


def _build_training_spec(
    config: ExperimentConfig, n_features: int, group_ids: tuple[int, ...]
) -> TrainingSettings:
    return TrainingSettings(
        sizes=(n_features, *config.hidden_sizes, 1),
        groups=group_ids,
        batch_size=config.batch_size,
        learning_rate=config.learning_rate,
        weight_decay=config.weight_decay,
        dropout=config.dropout,
        coral_weight=config.coral_weight,
        max_loss=MAX_LOSS,
        seed=config.seed,
    )


def _prepare_weighted_rows(
    study: Study, method: str, config: ExperimentConfig
) -> DataFrame:
    """Return the rows the method needs, with ``weight`` and ``group_id`` (constant except for ``groupdro``)."""
    df = study.rows if method == "coral" else study.split("train", "val")
    df = df.filter(F.col("cell").isin(*study.cells)).withColumn("weight", F.lit(1.0))
    if method == "iw":
        domain_classifier = robust.fit_domain_classifier(study, config)
        df = robust.with_density_ratio(df, study, domain_classifier, config.weight_clip)
    return df if method == "groupdro" else df.withColumn("group_id", F.lit(0))


def _build_round_shards(
    df: DataFrame,
    study: Study,
    method: str,
    config: ExperimentConfig,
    settings: TrainingSettings,
) -> tuple[list[DataFrame], int]:
    """Return a DataFrame of packed shards for each round of an epoch, and the total number of shards.

    Test labels are masked so that they cannot leak into training.
    """
    if min(config.batch_size, config.steps_per_average, config.shards_per_average) < 1:
        raise ValueError(
            "the batch size and the steps and shards per average must be at least 1"
        )
    moments = study.moments
    max_split_rows = max(
        moments.n_train, moments.n_val, moments.n_test * (method == "coral")
    )
    n_shards = math.ceil(
        max_split_rows / (config.batch_size * config.steps_per_average)
    )
    n_rounds = math.ceil(n_shards / config.shards_per_average)
    n_replicas = min(
        n_shards, math.ceil(MIN_UNLABELLED_ROWS * n_shards / max(1, moments.n_test))
    )
    n_tasks = min(
        n_shards,
        n_rounds
        * limits.task_count(df.sparkSession, max_split_rows / n_rounds, ROWS_PER_TASK),
    )
    sharded_df = (
        df.withColumn("draw", F.xxhash64("session_id", F.lit(config.seed)))
        .withColumn(
            "copy",
            F.expr(f"explode(sequence(1, if(split_name = 'test', {n_replicas}, 1)))"),
        )
        .select(
            F.expr(f"(pmod(draw, {n_shards}) + copy) % {n_shards} AS shard"),
            F.expr(
                f"decode(split_name, 'train', {TRAIN}, 'val', {VALIDATION}, {UNLABELLED}) AS role"
            ),
            F.expr("if(split_name = 'test', 0D, double(y)) AS y"),
            _build_input_array(moments.scaler).alias("x"),
            *("draw", "weight", "group_id"),
        )
        .selectExpr(
            "*", f"int(shard % {n_rounds}) AS leg", f"int(shard % {n_tasks}) AS task"
        )
    )
    shards = sharded_df.repartitionById(n_tasks, "task").groupBy("task", "shard")
    schema = "shard bigint, matrix binary, groups array<bigint>, leg int"
    packed_df = materialize(
        shards.applyInArrow(lambda shard: settings.pack(shard), schema), "leg"
    )
    return [
        packed_df.filter(F.col("leg") == round_id) for round_id in range(n_rounds)
    ], n_shards
