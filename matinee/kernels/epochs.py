"""Local neural network training on each shard between two model averaging steps."""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from matinee.kernels.arrays import matrix_to_lists, lists_to_matrix, to_numpy
from matinee.kernels.perceptron import (
    adam_step,
    compute_gradient,
    compute_log_losses,
    compute_logits,
)

TRAIN, VALIDATION, UNLABELLED = range(3)


@dataclass(frozen=True)
class TrainingSettings:
    """Settings shared by all epochs and shards. If ``groups`` is empty, each shard uses its own group ids."""

    sizes: tuple[int, ...]
    groups: tuple[int, ...]
    batch_size: int
    learning_rate: float
    weight_decay: float
    dropout: float
    coral_weight: float
    max_loss: float
    seed: int

    def pack(self, rows: pa.Table) -> pa.Table:
        """Pack a shard's ``role, y, weight, group_id, x`` rows into one matrix, sorted by ``draw``."""
        rows = rows.sort_by("draw")
        role, y, weight, group_id = (
            to_numpy(rows[name]) for name in ("role", "y", "weight", "group_id")
        )
        shard_groups = np.unique(group_id[role == TRAIN]).astype(np.int64)
        group_idx = np.searchsorted(self.groups or shard_groups, group_id)
        matrix = np.column_stack(
            [role, y, weight, group_idx, lists_to_matrix(rows["x"], self.sizes[0])]
        )
        packed = {
            "matrix": [matrix.tobytes()],
            "groups": matrix_to_lists(shard_groups[None]),
        }
        return pa.table({"shard": rows["shard"][:1], **packed, "leg": rows["leg"][:1]})


class RoundAggregates(NamedTuple):
    """The results of a training round, in a form that can be summed across shards.

    The train and validation losses are evaluated on the weights from the start of the epoch; the group
    losses are accumulated during training. ``steps`` and the optimiser ``state`` are multiplied by ``n_rows``.
    """

    train_loss: float
    val_loss: float
    n_rows: float
    steps: float
    group_losses: np.ndarray
    state: np.ndarray


@dataclass(frozen=True)
class TrainingRound:
    """One round of local training within an epoch.

    ``finished`` is the number of completed epochs, and ``start`` is the optimiser state after ``n_steps`` steps.
    Losses are evaluated on the model weights in ``measured``. ``emphasis`` holds a sample weight multiplier for
    each group. If ``trains`` is false, the round only evaluates.
    """

    recipe: TrainingSettings
    finished: int
    measured: np.ndarray
    start: np.ndarray
    n_steps: float
    emphasis: np.ndarray
    trains: bool

    @property
    def size(self) -> int:
        """The length of the array that :meth:`run` returns."""
        return 4 + len(self.emphasis) + self.start.size

    def unpack(self, sums: np.ndarray) -> RoundAggregates:
        """Split the summed results of :meth:`run` into named fields."""
        scalars, group_losses, state = np.split(sums, [4, 4 + len(self.emphasis)])
        return RoundAggregates(
            *scalars.tolist(), group_losses, state.reshape(self.start.shape)
        )

    def run(self, batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        """Sum the results of packed shards. Each runs independently, so their assignment to tasks does not matter."""
        sums = np.zeros(self.size)
        for batch in batches:
            for shard_id, matrix in zip(batch["shard"].to_pylist(), batch["matrix"]):
                sums += self._run_shard(
                    shard_id,
                    np.frombuffer(matrix.as_py()).reshape(-1, 4 + self.recipe.sizes[0]),
                )
        return sums

    def run_apart(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Run shards that carry their own ``groups`` and ``emphasis``, yielding group ``losses`` and other ``sums``."""
        for shard in (
            batch.slice(row, 1) for batch in batches for row in range(len(batch))
        ):
            group_weights = to_numpy(shard["emphasis"].flatten())
            scalars, losses, state = np.split(
                replace(self, emphasis=group_weights).run([shard]),
                [4, 4 + len(group_weights)],
            )
            sums = np.append(scalars, state).tobytes()
            yield pa.record_batch(
                {
                    "sums": [sums],
                    "groups": shard["groups"],
                    "losses": matrix_to_lists(losses[None]),
                }
            )

    def _run_shard(self, shard_id: int, matrix: np.ndarray) -> np.ndarray:
        settings = self.recipe
        state = self.start.copy()
        group_losses = np.zeros(len(self.emphasis))
        (role, y, weight), group_idx, x = (
            matrix[:, :3].T,
            matrix[:, 3].astype(int),
            matrix[:, 4:],
        )
        train_rows, val_rows, unlabelled_rows = (
            np.flatnonzero(role == split) for split in (TRAIN, VALIDATION, UNLABELLED)
        )
        split_losses = [
            np.minimum(
                compute_log_losses(
                    compute_logits(self.measured, settings.sizes, x[rows]), y[rows]
                ),
                settings.max_loss,
            ).sum()
            for rows in (train_rows, val_rows)
        ]
        rng = np.random.default_rng([settings.seed, self.finished, shard_id])
        n_batches = math.ceil(len(train_rows) / settings.batch_size) * self.trains
        for step, rows in enumerate(
            np.array_split(rng.permutation(train_rows), n_batches) if n_batches else (),
            1,
        ):
            unlabelled_sample = rng.choice(
                unlabelled_rows,
                min(max(len(rows), 2), len(unlabelled_rows)),
                replace=False,
            )
            inputs = x[np.append(rows, unlabelled_sample)].astype(np.float32)
            row_weights = weight[rows] * self.emphasis[group_idx[rows]]
            parameters = state[0].astype(np.float32)
            gradient, losses = compute_gradient(
                parameters,
                settings.sizes,
                inputs,
                y[rows],
                row_weights,
                settings.coral_weight,
                settings.dropout,
                rng,
            )
            adam_step(
                state,
                gradient + settings.weight_decay * state[0],
                self.n_steps + step,
                settings.learning_rate,
            )
            np.add.at(group_losses, group_idx[rows], losses)
        counters = [len(train_rows), len(train_rows) * (self.n_steps + n_batches)]
        return np.concatenate(
            [split_losses, counters, group_losses, len(train_rows) * state.ravel()]
        )
