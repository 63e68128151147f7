"""Split sessions together with the feature moments that every training method starts from."""

import json
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matinee.config import ExperimentConfig
from matinee.operators.shift import Shift, apply_shifts, assign_session_splits
from matinee.sources.scratch import materialize


@dataclass(frozen=True)
class Scaler:
    """Standardises features. One with a deviation of 0 was constant and becomes 0."""

    features: tuple[str, ...]
    means: tuple[float, ...]
    deviations: tuple[float, ...]

    @classmethod
    def identity(cls, features: Sequence[str]) -> "Scaler":
        """Leaves features in their own units."""
        return cls(tuple(features), (0.0,) * len(features), (1.0,) * len(features))

    @property
    def factors(self) -> np.ndarray:
        """What each centred feature is multiplied by."""
        return np.array(
            [1 / deviation if deviation else 0.0 for deviation in self.deviations]
        )

    def sql(self) -> list[str]:
        """The standardised features as SQL expressions."""
        return [
            f"((`{name}` - {to_sql_double(mean)}) * {to_sql_double(factor)})"
            for name, mean, factor in zip(self.features, self.means, self.factors)
        ]


def to_sql_double(value: float) -> str:
    """A number as an SQL literal that keeps every bit."""
    return f"({float(value)!r}D)"


def lookup_by_cell(values: Mapping[int, Sequence[float]]) -> Column:
    """The array that belongs to a row's ``cell``; null for a cell that has none.

    Numbers inside an array literal are no part of the generated code, which is therefore compiled
    once and reused by every pass.
    """
    arrays = [
        list(map(float, values[cell])) if cell in values else None
        for cell in range(max(values) + 1)
    ]
    return F.expr(
        f"get(from_json('{json.dumps(arrays)}', 'array<array<double>>'), cell)"
    )


@dataclass(frozen=True)
class Moments:
    """One cell's sizes, and the means and deviations of its train rows."""

    n_train: int
    n_val: int
    n_test: int
    n_train_positive: int
    scaler: Scaler

    @property
    def has_both_classes(self) -> bool:
        """Whether a classifier can be trained."""
        return 0 < self.n_train_positive < self.n_train


@dataclass(frozen=True)
class Study:
    """Sessions under one or more shifts, told apart by ``cell``, and each cell's moments.

    Training functions fit all cells of a study in the same passes over the data.
    """

    rows: DataFrame
    features: tuple[str, ...]
    cells: Mapping[int, Moments]

    @property
    def moments(self) -> Moments:
        """The moments of a study that has a single cell."""
        return get_single_value(self.cells)

    def split(self, *names: str) -> DataFrame:
        """The rows of some of the splits ``train``, ``val`` and ``test``."""
        return self.rows.filter(F.col("split_name").isin(*names))

    def restricted_to(self, cells: Iterable[int]) -> "Study":
        """The same study with fewer cells to fit."""
        return replace(self, cells={cell: self.cells[cell] for cell in cells})


def get_single_value(per_cell: Mapping):
    """The one value of a per-cell result."""
    (value,) = per_cell.values()
    return value


def prepare_study(
    sessions: DataFrame, config: ExperimentConfig = ExperimentConfig()
) -> Study:
    """Split the sessions under the configured shift, store them and measure them."""
    drawn = assign_session_splits(
        sessions, config.features, config.seed, config.split_ratio
    )
    rows = apply_shifts(drawn, [Shift(config.shift_type, config.severity)])
    kept = rows.select(
        "cell", "session_id", "split_name", "env", "group_id", "y", *config.features
    )
    return compute_study_moments(materialize(kept), config.features, n_cells=1)


def compute_study_moments(
    rows: DataFrame, features: Sequence[str], n_cells: int
) -> Study:
    """Take the moments of all cells in one aggregation, which returns three rows per cell."""
    features = tuple(features)
    means = ", ".join(f"avg(`{name}`)" for name in features)
    deviations = ", ".join(
        f"if(min(`{name}`) < max(`{name}`), stddev_samp(`{name}`), 0)"
        for name in features
    )
    measured = rows.groupBy("cell", "split_name").agg(
        F.count("*").alias("n"),
        F.sum("y").alias("n_positive"),
        F.expr(f"array({means}) AS means"),
        F.expr(f"array({deviations}) AS deviations"),
    )
    splits = {(row.cell, row.split_name): row for row in measured.collect()}

    def moments(cell: int) -> Moments:
        train, val, test = (
            splits.get((cell, name)) for name in ("train", "val", "test")
        )
        sizes = (split.n if split else 0 for split in (train, val, test))
        if train is None:
            return Moments(*sizes, 0, Scaler.identity(features))
        return Moments(
            *sizes,
            train.n_positive,
            Scaler(features, tuple(train.means), tuple(train.deviations)),
        )

    return Study(rows, features, {cell: moments(cell) for cell in range(n_cells)})


def covariances(study: Study) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """The sample covariances of each cell's standardised train features and test features."""
    if any(
        min(moments.n_train, moments.n_test) < 2 for moments in study.cells.values()
    ):
        raise ValueError("covariances need at least two train rows and two test rows")
    size = len(study.features)
    scalers = {
        cell: [*m.scaler.means, *m.scaler.factors] for cell, m in study.cells.items()
    }
    standardised = (
        f"(`{name}` - _scaler[{i}]) * _scaler[{size + i}] AS x{i}"
        for i, name in enumerate(study.features)
    )
    sums = ", ".join(f"sum(x{i})" for i in range(size))
    products = ", ".join(f"sum(x{i} * x{j})" for i, j in zip(*np.triu_indices(size)))
    totals = (
        study.split("train", "test")
        .withColumn("_scaler", lookup_by_cell(scalers))
        .filter("_scaler IS NOT NULL")
        .selectExpr("cell", "split_name", *standardised)
        .groupBy("cell", "split_name")
        .agg(
            F.count("*"),
            F.expr(f"array({sums}) AS sums"),
            F.expr(f"array({products}) AS products"),
        )
    )
    found = {
        (cell, split): (
            symmetric_from_upper_triangle(second, size) - np.outer(first, first) / n
        )
        / (n - 1)
        for cell, split, n, first, second in totals.collect()
    }
    return {cell: (found[cell, "train"], found[cell, "test"]) for cell in study.cells}


def symmetric_from_upper_triangle(
    upper_triangle: Sequence[float], size: int
) -> np.ndarray:
    """A symmetric matrix from its upper triangle, given row by row."""
    matrix = np.zeros((size, size))
    matrix[np.triu_indices(size)] = upper_triangle
    return matrix + np.triu(matrix, 1).T
