"""Group weights for group DRO (worst-group training), which upweights high-loss groups (Sagawa et al. 2020).

The solver only sees weighted averages of per-group ``means``, such as the loss and its derivatives. The weights can
therefore be stored as arrays for a few groups or as a DataFrame for many, with equivalent results.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from itertools import groupby
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matinee.functions.scores import dot, weighted_vector_sum
from matinee.operators.study import lookup_by_cell
from matinee.sources.scratch import checkpoint
from matinee.sources.tables import create_local_table

# Maximum number of groups, across all cells, held in memory by one process.
MAX_GROUPS = 100_000

# Computes ``cell, group, means`` at each given cell's point in a single pass over the data.
GroupMeansFn = Callable[[Mapping[int, np.ndarray]], DataFrame]


class WeightedAverages(NamedTuple):
    """Weighted average ``values`` at a ``point``, with the per-group means when available."""

    point: np.ndarray
    values: np.ndarray
    per_group: np.ndarray | None = None


class WeightUpdate(NamedTuple):
    """Request to update the weights and recompute the averages in ``here``. A group's loss is ``means @ to_loss``."""

    here: WeightedAverages
    to_loss: np.ndarray


# A plain array requests the averages at that point under the current weights.
SolverRequest = np.ndarray | WeightUpdate


def updated(weights: np.ndarray, losses: np.ndarray, eta: float) -> np.ndarray:
    """Multiply each weight by ``exp(eta * loss)`` and normalize the weights to sum to 1."""
    unnormalized = weights * np.exp(eta * (losses - losses.max()))
    return unnormalized / unnormalized.sum()


class ArrayGroupWeights:
    """In-memory weights for at most ``MAX_GROUPS`` groups. Updates need no pass over the data."""

    def __init__(self, spark: SparkSession, measure: GroupMeansFn, eta: float):
        self.spark = spark
        self.measure = measure
        self.eta = eta
        self.groups, self.weights = {}, {}

    def answer(
        self, requests: Mapping[int, SolverRequest]
    ) -> dict[int, WeightedAverages]:
        """Process only the weight updates if there are any; otherwise evaluate all requests in one pass."""
        results = {}
        for cell, request in requests.items():
            if isinstance(request, WeightUpdate):
                self.weights[cell] = updated(
                    self.weights[cell],
                    request.here.per_group @ request.to_loss,
                    self.eta,
                )
                results[cell] = request.here._replace(
                    values=self.weights[cell] @ request.here.per_group
                )
        if results:
            return results
        group_rows = (
            self.measure(requests).orderBy("cell", "group").limit(MAX_GROUPS).collect()
        )
        for cell, cell_rows in groupby(group_rows, lambda row: row.cell):
            _, self.groups[cell], means = zip(*cell_rows)
            means = np.array(means, float)
            weights = self.weights.setdefault(cell, np.full(len(means), 1 / len(means)))
            results[cell] = WeightedAverages(requests[cell], weights @ means, means)
        return results

    def table(self, cell: int) -> DataFrame:
        """Return ``group_id, weight`` for one cell."""
        rows = list(zip(self.groups[cell], self.weights[cell].tolist()))
        return create_local_table(self.spark, rows, "group_id bigint, weight double")


@dataclass
class TableGroupWeights:
    """Distributed weights for any number of groups, stored in log space to avoid overflow and underflow."""

    measure: GroupMeansFn
    eta: float
    n_means: int
    log_weights: DataFrame | None = None

    def answer(
        self, requests: Mapping[int, SolverRequest]
    ) -> dict[int, WeightedAverages]:
        """Evaluate all requests in one pass over the data, collecting only one row per cell to the driver."""
        updates = {
            cell: request
            for cell, request in requests.items()
            if isinstance(request, WeightUpdate)
        }
        points = dict(requests) | {
            cell: update.here.point for cell, update in updates.items()
        }
        groups = self._with_log_weights(self.measure(points))
        if updates:
            groups = self._raised(
                groups, {cell: update.to_loss for cell, update in updates.items()}
            )
        weighted_sums = weighted_vector_sum("exp(log_weight)", "means", self.n_means)
        totals = (
            groups.groupBy("cell")
            .agg(F.sum(F.exp("log_weight")), weighted_sums)
            .collect()
        )
        if updates:
            self._keep(groups, {cell: [np.log(total)] for cell, total, _ in totals})
        return {
            cell: WeightedAverages(points[cell], np.array(values) / total)
            for cell, total, values in totals
        }

    def table(self, cell: int) -> DataFrame:
        """Return ``group_id, weight`` for one cell."""
        cell_log_weights = self.log_weights.filter(F.col("key.cell") == cell)
        return cell_log_weights.selectExpr(
            "bigint(key.group) AS group_id", "exp(log_weight) AS weight"
        )

    def _with_log_weights(self, groups: DataFrame) -> DataFrame:
        keyed = groups.withColumn("key", F.struct("cell", "group"))
        if self.log_weights is None:
            return keyed.withColumn("log_weight", F.lit(0.0))
        return keyed.join(self.log_weights.hint("merge"), "key")

    def _raised(
        self, groups: DataFrame, loss_coefficients: Mapping[int, np.ndarray]
    ) -> DataFrame:
        """Update the log weights and subtract each cell's maximum (the first step of the log-sum-exp trick)."""
        increment = F.coalesce(
            self.eta * dot("means", "to_loss", self.n_means), F.lit(0.0)
        )
        reweighted = groups.withColumn(
            "to_loss", lookup_by_cell(loss_coefficients)
        ).withColumn("log_weight", F.col("log_weight") + increment)
        reweighted = checkpoint(reweighted.drop("to_loss"))
        max_by_cell = {
            cell: [cell_max]
            for cell, cell_max in reweighted.groupBy("cell")
            .agg(F.max("log_weight"))
            .collect()
        }
        return reweighted.withColumn(
            "log_weight", F.col("log_weight") - lookup_by_cell(max_by_cell)[0]
        )

    def _keep(self, groups: DataFrame, log_totals: Mapping[int, list[float]]) -> None:
        normalized = groups.select(
            "key",
            (F.col("log_weight") - lookup_by_cell(log_totals)[0]).alias("log_weight"),
        )
        if self.log_weights is not None:
            unchanged = self.log_weights.filter(~F.col("key.cell").isin(*log_totals))
            normalized = checkpoint(normalized.union(unchanged).repartition("key"))
        self.log_weights = normalized
