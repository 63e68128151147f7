"""Regularised logistic regression by Newton's method, for many cells at once.

A pass over the data is one aggregation that returns the loss, gradient and Hessian of every cell's
current model. With a handful of features, Newton's method converges in about six passes, whereas a
first-order solver takes dozens for each model separately. The rows are computed and packed into
arrays once per fit, so each pass only does the arithmetic.
"""

from collections.abc import Callable, Generator, Mapping
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matinee.functions.classification import MAX_LOSS, sigmoid
from matinee.kernels.logistic import (
    PACKS_SCHEMA,
    SUMS_SCHEMA,
    compute_newton_sums,
    pack_rows,
)
from matinee.operators import group_weights
from matinee.operators.group_weights import (
    ArrayGroupWeights,
    WeightedAverages,
    SolverRequest,
    TableGroupWeights,
    WeightUpdate,
)
from matinee.operators.study import (
    Scaler,
    lookup_by_cell,
    to_sql_double,
    symmetric_from_upper_triangle,
)

# Convergence threshold. The final Newton step is still applied, leaving an error of about its square.
STEP_TOLERANCE = 1e-4
MAX_PASSES_PER_FIT = 100


@dataclass(frozen=True)
class LinearModel:
    """A logistic model whose coefficients apply to standardised features."""

    scaler: Scaler
    intercept: float
    coefficients: tuple[float, ...]

    @property
    def parameters(self) -> np.ndarray:
        """The intercept followed by the coefficients."""
        return np.array([self.intercept, *self.coefficients])

    def terms(self) -> list[tuple[str, float]]:
        """Return the intercept and coefficients as ``(name, value)`` pairs."""
        return [
            ("intercept", self.intercept),
            *zip(self.scaler.features, self.coefficients),
        ]

    def probability(self) -> Column:
        """Return the probability of class 1 from raw features, or null if any feature is null."""
        products = (
            f"{to_sql_double(c)} * {x}"
            for c, x in zip(self.coefficients, self.scaler.sql())
        )
        return sigmoid(F.expr(" + ".join([to_sql_double(self.intercept), *products])))


@dataclass(frozen=True)
class LogisticProblem:
    """The optimisation problem for one cell.

    Standardised features are multiplied by ``transform`` for training only.
    """

    scaler: Scaler
    start: np.ndarray
    transform: np.ndarray | None = None

    def to_centred(self) -> np.ndarray:
        """Return the matrix that maps model parameters to parameters for centred raw features."""
        matrix = np.diag([1.0, *self.scaler.factors])
        if self.transform is not None:
            matrix[1:, 1:] = matrix[1:, 1:] @ self.transform
        return matrix


@dataclass(frozen=True)
class FitResult:
    """A fitted model and a callable returning the final ``group_id, weight`` of its training groups."""

    model: LinearModel
    group_weights: Callable[[], DataFrame]


def with_cell_logits(df: DataFrame, models: Mapping[int, LinearModel]) -> DataFrame:
    """Add the log-odds from each cell's model as ``logit``, dropping rows whose cell has no model."""
    features = next(iter(models.values())).scaler.features
    params_by_cell = {
        cell: [
            *model.scaler.means,
            *model.scaler.factors * model.coefficients,
            model.intercept,
        ]
        for cell, model in models.items()
    }
    n_features = len(features)
    products = (
        f"(`{name}` - _numbers[{i}]) * _numbers[{n_features + i}]"
        for i, name in enumerate(features)
    )
    logit = F.expr(" + ".join([f"_numbers[{2 * n_features}]", *products]))
    matched_df = df.withColumn("_numbers", lookup_by_cell(params_by_cell)).filter(
        "_numbers IS NOT NULL"
    )
    return matched_df.withColumn("logit", logit).drop("_numbers")


def fit_logistic(
    df: DataFrame,
    problems: Mapping[int, LogisticProblem],
    l2: float,
    label: str = "y",
    weight: str = "1D",
    group: str | None = None,
    n_fits: int = 1,
    eta: float = 0.0,
) -> dict[int, FitResult]:
    """Minimise, per cell, the weighted mean log loss plus ``l2 / 2`` times the squared coefficients.

    ``label``, ``weight`` and ``group`` are SQL expressions. Groups start with equal weights in the
    loss. The model is fitted ``n_fits`` times, and the group weights are updated with step size
    ``eta`` after each fit. Any number of groups is supported, but if there are too many for one
    process, each update costs an extra pass.
    """
    if not problems:
        return {}
    features = next(iter(problems.values())).scaler.features
    column_exprs = {"weight": weight, "y": label} | {
        f"x{i}": f"`{name}`" for i, name in enumerate(features)
    }
    cast_exprs = (f"double({expr}) AS {name}" for name, expr in column_exprs.items())
    df = df.filter(F.col("cell").isin(*problems)).selectExpr(
        "int(cell)", f"{group or '0L'} AS group", *cast_exprs
    )
    group_type = dict(df.dtypes)["group"]
    n_params = len(features) + 1
    packs = df.mapInArrow(pack_rows, PACKS_SCHEMA.format(group_type)).persist(
        StorageLevel.DISK_ONLY
    )
    try:
        compute_means = partial(_compute_group_means, packs, problems)
        group_keys = packs.select(F.inline(F.arrays_zip("cells", "groups")))
        weights = ArrayGroupWeights(df.sparkSession, compute_means, eta)
        if (
            group_keys.distinct().count() if group else len(problems)
        ) > group_weights.MAX_GROUPS:
            weights = TableGroupWeights(compute_means, eta, _count_statistics(n_params))
        return _solve_problems(problems, weights, l2, n_fits)
    finally:
        packs.unpersist()


def _count_statistics(n_params: int) -> int:
    return 2 + n_params + n_params * (n_params + 1) // 2


def _solve_problems(
    problems: Mapping[int, LogisticProblem],
    weights: ArrayGroupWeights | TableGroupWeights,
    l2: float,
    n_fits: int,
) -> dict[int, FitResult]:
    solvers = {
        cell: _run_newton_solver(problem, l2, n_fits)
        for cell, problem in problems.items()
    }
    requests = {cell: next(solver) for cell, solver in solvers.items()}
    results = {}
    for _ in range((MAX_PASSES_PER_FIT + len(problems)) * n_fits):
        if not requests:
            return results
        for cell, averages in weights.answer(requests).items():
            try:
                requests[cell] = solvers[cell].send(averages)
            except StopIteration as stop:
                results[cell] = FitResult(stop.value, partial(weights.table, cell))
                del requests[cell]
    raise RuntimeError("logistic regression did not converge")


def _run_newton_solver(
    problem: LogisticProblem, l2: float, n_fits: int
) -> Generator[SolverRequest, WeightedAverages, LinearModel]:
    """Run Newton's method with step halving as a coroutine, and return the fitted model.

    Yields points to evaluate and group weight updates, and receives the weighted averages of
    :func:`_compute_group_means` in response.
    """
    n_params = len(problem.start)
    basis = problem.to_centred()
    penalty = np.diag([0.0, *[l2] * (n_params - 1)])
    current = yield problem.start

    def objective(averages: WeightedAverages) -> float:
        return averages.values[0] + averages.point @ penalty @ averages.point / 2

    def compute_newton_step() -> np.ndarray:
        hessian = (
            basis.T
            @ symmetric_from_upper_triangle(current.values[2 + n_params :], n_params)
            @ basis
            + penalty
        )
        return -np.linalg.solve(
            hessian, current.values[2 : 2 + n_params] @ basis + penalty @ current.point
        )

    for _ in range(n_fits):
        step = compute_newton_step()
        while np.abs(step).max() > STEP_TOLERANCE:
            candidate = yield current.point + step
            if objective(candidate) <= objective(current) + 1e-12:
                current = candidate
                step = compute_newton_step()
            else:
                step = step / 2
        # Update the weights from a second-order Taylor estimate of each group's capped loss after the final step.
        centred_step = basis @ step
        second_order = (
            np.outer(centred_step, centred_step) * (1 - np.eye(n_params) / 2)
        )[np.triu_indices(n_params)]
        current = yield WeightUpdate(
            current, np.concatenate([[0, 1], centred_step, second_order])
        )
    intercept, *coefficients = (current.point + step).tolist()
    return LinearModel(problem.scaler, intercept, tuple(coefficients))


def _compute_group_means(
    packs: DataFrame,
    problems: Mapping[int, LogisticProblem],
    points: Mapping[int, np.ndarray],
) -> DataFrame:
    """Compute each group's mean loss, capped loss (as in the reports), gradient and Hessian upper triangle."""
    params_by_cell = {
        cell: np.append(
            problems[cell].to_centred() @ point, problems[cell].scaler.means
        )
        for cell, point in points.items()
    }
    schema = SUMS_SCHEMA.format(
        packs.schema["groups"].dataType.elementType.simpleString()
    )
    sum_exprs = ", ".join(
        f"sum(sums[{i + 1}])"
        for i in range(_count_statistics(len(next(iter(points.values())))))
    )
    return (
        packs.mapInArrow(
            lambda batches: compute_newton_sums(batches, params_by_cell, MAX_LOSS),
            schema,
        )
        .groupBy("cell", "group")
        .agg(F.expr(f"array({sum_exprs}) AS totals"), F.expr("sum(sums[0]) AS weight"))
        .selectExpr(
            "cell",
            "group",
            "transform(totals, total -> try_divide(total, weight)) AS means",
        )
    )
