"""Truncated singular value decomposition of the centred rating matrix R.

Unrated cells are zeros, not missing values, so alternating least squares would fit a different
model. This module uses block Lanczos iteration (Golub and Underwood 1977; Musco and Musco 2015). Each
pass over the ratings multiplies a whole block of item vectors by R'R, so it needs only a few passes
where a single-vector solver such as MLlib's needs hundreds. R'R itself is never materialised.

The ratings are partitioned into user blocks once. After that, only item vectors are shuffled or broadcast.
"""

import math
from contextlib import ExitStack
from dataclasses import dataclass
from functools import reduce
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matinee import limits
from matinee.kernels import products
from matinee.kernels.arrays import (
    binary_to_matrix,
    matrix_to_lists,
    lists_to_matrix,
    to_numpy,
)
from matinee.operators import skew
from matinee.operators.factors import FactorModel
from matinee.operators.rating_grid import (
    USER_FACTORS,
    VECTORS,
    ItemTableCache,
    RatingGrid,
    build_user_rows,
)
from matinee.operators.ratings import filter_complete_ratings, get_latest_ratings
from matinee.operators.reduction import sum_over_partitions
from matinee.sources.scratch import checkpoint, measured

MIN_CELLS_PER_TASK = 25_000
MAX_CELLS_PER_TASK = 10_000_000
# Memory per matrix cell in a task that holds its whole block.
CELL_BYTES = 32
# Each column strip is shuffled with its own keys, so narrower strips are used only when needed to fit in memory.
MIN_STRIP_WIDTH = 16
# At this many blocks the basis restarts from its leading Ritz vectors, so its size stays bounded across passes.
MAX_BLOCKS = 8
# A warm start can appear to converge immediately, before a new and stronger component has been detected.
MIN_WARM_PASSES = 3


@dataclass(frozen=True)
class Decomposition:
    """A fitted factor model with its singular values, the matrix shape and the number of passes."""

    model: FactorModel
    singular_values: tuple[float, ...]
    n_users: int
    n_items: int
    n_passes: int


@dataclass(frozen=True)
class WarmStart:
    """Factors from a previous fit and, optionally, its rating counts per item (``item_id, cnt``)."""

    factors: FactorModel
    counts: DataFrame | None = None


def fit_svd(
    ratings: DataFrame,
    n_components: int = 50,
    seed: int = 42,
    tolerance: float = 0.02,
    max_passes: int = 100,
    warm: WarmStart | None = None,
) -> Decomposition:
    """Fit orthonormal item factors V and user factors R V.

    The rank is ``n_components``, capped at one less than the smaller dimension of R. Iteration stops
    when every component's residual, relative to its eigenvalue, is within ``tolerance``; exceeding
    ``max_passes`` raises an error. Vectors are initialised from hashes of the item ids, so the model is
    the same whether they are held on the driver or in distributed tables.

    A ``warm`` start converges to the same tolerance, in fewer passes if the ratings have changed little.
    Its factors may have any rank and cover any set of items.
    """
    spark = ratings.sparkSession
    valid_df = filter_complete_ratings(ratings).selectExpr(
        "bigint(user_id)", "bigint(item_id)", "rating", "ts"
    )
    item_stats_df = valid_df.groupBy("item_id").agg(
        F.count("*").alias("n"), F.sum("rating").alias("total")
    )
    items_df, n_items, n_ratings, mean = measured(
        item_stats_df, "count(*)", "sum(n)", "sum(total) / sum(n)"
    )
    _resolve_rank(n_components, n_items)
    width = min(n_items, n_components + max(n_components, 10))
    noise_sql = f"transform(sequence(1, {width}), i -> xxhash64(item_id, i, {int(seed)}) / pow(2, 63))"
    start = items_df.selectExpr("item_id", "n", f"{noise_sql} AS vector")
    start = (
        _apply_warm_start(start, warm, min(n_components, warm.factors.rank), n_items)
        if warm
        else start
    ).drop("n")

    block_bytes = 8 * n_items * width
    max_bytes = limits.max_local_bytes(spark)
    n_tasks = limits.shard_count(
        spark, n_ratings, MIN_CELLS_PER_TASK, MAX_CELLS_PER_TASK
    )
    is_small = n_ratings <= limits.max_group_rows(spark)
    hot_users = (
        skew.empty_hot_keys("user_id")
        if is_small
        else skew.find_hot_keys(valid_df, ["user_id"])
    )
    with ExitStack() as cleanup:
        if (
            block_bytes <= limits.max_broadcast_bytes(spark)
            and (MAX_BLOCKS + 1) * block_bytes <= max_bytes
        ):
            basis = _BroadcastBasis(
                build_user_rows(
                    _deduplicate_hot_user_ratings(valid_df, hot_users), mean, n_tasks
                ),
                n_tasks,
                start,
                width,
            )
        else:
            table_cache = ItemTableCache(
                limits.task_count(spark, MAX_BLOCKS * block_bytes, max_bytes), cleanup
            )
            shape = _choose_grid_shape(n_ratings, n_items, width, n_tasks, max_bytes)
            basis = _TableBasis(
                RatingGrid(valid_df, mean, hot_users, *shape, table_cache), start, width
            )
        rank = _resolve_rank(n_components, min(basis.n_users, n_items))
        pass_range = range(MIN_WARM_PASSES if warm else 1, max_passes + 1)
        eigenvalues, rotation, n_passes = _block_lanczos(
            basis, rank, tolerance, pass_range
        )
        model = FactorModel(*basis.factors(rotation), mean=mean, rank=rank)
    return Decomposition(
        model,
        tuple(np.sqrt(eigenvalues.clip(0)).tolist()),
        basis.n_users,
        n_items,
        n_passes,
    )


def _choose_grid_shape(
    n_ratings: int, n_items: int, width: int, n_tasks: int, max_bytes: int
) -> tuple[int, int]:
    """Choose the fewest blocks that fit task memory, and enough strips to also fit and use about ``n_tasks`` tasks."""
    n_blocks = math.ceil(
        n_ratings / min(MAX_CELLS_PER_TASK, max(1, max_bytes // CELL_BYTES))
    )
    # A task holds about four copies of a strip per item that its users rated, and has at most one item per cell.
    min_strips = 4 * 8 * width * min(n_items, n_ratings / n_blocks) / max_bytes
    return n_blocks, min(
        width,
        math.ceil(max(min_strips, min(n_tasks / n_blocks, width // MIN_STRIP_WIDTH))),
    )


def _apply_warm_start(
    start: DataFrame, warm: WarmStart, n_reused: int, n_items: int
) -> DataFrame:
    """Initialise the first columns from the previous factors, and weight the others' noise towards changed items.

    A new component must involve new ratings, so it appears first in the changed items. A small amount of noise
    in every entry keeps the columns linearly independent, even if none of the previous items remain.
    """
    df = start.join(warm.factors.items.hint("merge"), "item_id", "left")
    delta_sql = "n"
    if warm.counts is not None:
        df = df.join(warm.counts.select("item_id", "cnt"), "item_id", "left")
        delta_sql = "n - coalesce(cnt, 0)"
    reused_sql = f"{math.sqrt(n_items)}D * coalesce(get(factors, i), 0) + x / 1000"
    vector_sql = f"transform(vector, (x, i) -> if(i < {n_reused}, {reused_sql}, x * sqrt(abs({delta_sql}) + 0.001D)))"
    return df.selectExpr("item_id", f"{vector_sql} AS vector")


def _resolve_rank(n_components: int, min_dim: int) -> int:
    rank = min(n_components, min_dim - 1)
    if rank < 1:
        raise ValueError(
            "a factor model needs a component, two users and two rated items"
        )
    return rank


def _deduplicate_hot_user_ratings(df: DataFrame, hot_users: skew.HotKeys) -> DataFrame:
    """Deduplicate the ratings of hot users, so that each contributes at most one row per item."""
    if not hot_users:
        return df
    hot_df, other_df = hot_users.split(df)
    return other_df.unionByName(get_latest_ratings(hot_df))


class _Basis(Protocol):
    """A Krylov basis of item vectors: orthonormal columns K, and a pending block W that will extend them."""

    n_users: int

    def orthogonalize(
        self, transform: np.ndarray | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Multiply W by ``transform`` if given, then orthogonalise it against K. Return K'W and the updated W'W."""

    def advance(self, normalizer: np.ndarray) -> None:
        """Append ``Q = W @ normalizer`` to K and set the pending block to R'R Q. Takes one pass over R."""

    def restart(self, rotation: np.ndarray) -> None:
        """Shrink the basis by replacing K with ``K @ rotation``."""

    def factors(self, rotation: np.ndarray) -> tuple[DataFrame, DataFrame]:
        """Return the user factors R V and the item factors ``V = K @ rotation``."""


def _block_lanczos(
    basis: _Basis, rank: int, tolerance: float, pass_range: range
) -> tuple[np.ndarray, np.ndarray, int]:
    """Return the leading eigenvalues of R'R, their eigenvectors in basis coordinates, and the number of passes.

    The loop uses only inner products of the basis, which stay small regardless of the number of items.
    """
    projected = np.zeros((0, 0))
    _, gram = basis.orthogonalize()
    max_columns = MAX_BLOCKS * len(gram)
    normalizer = _compute_orthonormalizer(basis, gram, scale=0)
    for n_passes in range(1, pass_range.stop):
        width = normalizer.shape[1]
        basis.advance(normalizer)
        overlap, gram = basis.orthogonalize()
        projected = np.pad(projected, (0, width))
        projected[:, -width:] = overlap

        eigenvalues, rotation = (
            np.flip(part, -1) for part in np.linalg.eigh(projected, UPLO="U")
        )
        last_block = rotation[-width:, :rank]
        residuals = np.sqrt(np.abs(np.sum(last_block * (gram @ last_block), axis=0)))
        converged = n_passes in pass_range and np.all(
            residuals <= tolerance * eigenvalues[:rank] + 1e-13 * eigenvalues[0]
        )
        if (
            converged
            or not (
                normalizer := _compute_orthonormalizer(
                    basis, gram, scale=np.abs(projected).max()
                )
            ).size
        ):
            return eigenvalues[:rank], rotation[:, :rank], n_passes
        if len(projected) + normalizer.shape[1] > max_columns:
            basis.restart(rotation[:, : max_columns // 2])
            projected = np.diag(eigenvalues[: max_columns // 2])
    raise RuntimeError(
        f"the decomposition did not converge in {pass_range.stop - 1} passes"
    )


def _compute_orthonormalizer(
    basis: _Basis, gram: np.ndarray, scale: float
) -> np.ndarray:
    """Return the matrix that orthonormalises the pending block, dropping directions that are only rounding error."""
    eigenvalues, eigenvectors = np.linalg.eigh(gram)
    gram_scale = max(eigenvalues[-1], scale**2)
    if eigenvalues[0] < 1e-8 * gram_scale:
        # Forming W'W squares the condition number, so rescale and reorthogonalise to resolve the smallest directions.
        _, gram = basis.orthogonalize(
            eigenvectors / np.sqrt(eigenvalues.clip(1e-14 * gram_scale))
        )
        eigenvalues, eigenvectors = np.linalg.eigh(gram)
        eigenvalues, eigenvectors = (
            eigenvalues[eigenvalues > 1e-10],
            eigenvectors[:, eigenvalues > 1e-10],
        )
    return eigenvectors / np.sqrt(eigenvalues)


class _BroadcastBasis:
    """A basis held in NumPy matrices, for item vectors that fit in one process. Passes require no shuffle."""

    def __init__(self, rows: DataFrame, n_tasks: int, start: DataFrame, width: int):
        self.spark = rows.sparkSession
        self.n_tasks = n_tasks
        self.rows, self.n_users = measured(rows, "count(*)")
        start_table = start.toArrow().sort_by("item_id")
        self.item_ids = to_numpy(start_table["item_id"])
        self.pending = lists_to_matrix(start_table["vector"], width)
        self.memory = np.empty((len(start_table), MAX_BLOCKS * width), order="F")
        self.columns = self.memory[:, :0]

    def orthogonalize(
        self, transform: np.ndarray | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        if transform is not None:
            self.pending = self.pending @ transform
        overlap = self.columns.T @ self.pending
        self.pending -= self.columns @ overlap
        self.pending -= self.columns @ (self.columns.T @ self.pending)
        return overlap, self.pending.T @ self.pending

    def advance(self, normalizer: np.ndarray) -> None:
        block = self.pending @ normalizer
        broadcast = self._share(block)
        sums = sum_over_partitions(
            self.rows,
            self.n_tasks,
            block.size,
            lambda batches: products.gram_products(batches, *broadcast.value),
        )
        broadcast.destroy()
        self._end_with(block, self.columns.shape[1])
        self.pending = sums.reshape(block.shape[1], -1).T

    def restart(self, rotation: np.ndarray) -> None:
        self._end_with(self.columns @ rotation, 0)

    def factors(self, rotation: np.ndarray) -> tuple[DataFrame, DataFrame]:
        item_factors = self.columns @ rotation
        broadcast = self._share(item_factors)
        items_table = pa.table(
            {"item_id": self.item_ids, "factors": matrix_to_lists(item_factors)}
        )
        users_df = self.rows.mapInArrow(
            lambda batches: products.user_factors(batches, *broadcast.value),
            USER_FACTORS,
        )
        return users_df, self.spark.createDataFrame(items_table)

    def _end_with(self, block: np.ndarray, offset: int) -> None:
        self.columns = self.memory[:, : offset + block.shape[1]]
        self.columns[:, offset:] = block

    def _share(self, matrix: np.ndarray):
        return self.spark.sparkContext.broadcast(
            (self.item_ids, np.ascontiguousarray(matrix.T))
        )


class _TableBasis:
    """A distributed basis for any number of items: one DataFrame per block of K, followed by one for W.

    The DataFrames are co-partitioned, so joining them requires no shuffle, and each pass writes only the new block.
    """

    def __init__(self, grid: RatingGrid, start: DataFrame, width: int):
        self.grid = grid
        self.n_users = grid.n_users
        self.by_item = grid.by_item

        def pack_vectors(batches):
            return (
                products.by_item(
                    batch["item_id"], lists_to_matrix(batch["vector"], width)
                )
                for batch in batches
            )

        self.tables = [self.by_item.keep(start.mapInArrow(pack_vectors, VECTORS))]
        self.n_columns = 0
        self.n_pending = width
        self.to_pending = np.eye(width)

    def orthogonalize(
        self, transform: np.ndarray | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        # To avoid rewriting the tables, represent W as the linear combination ``to_pending`` of their columns.
        n_cols, width = self.n_columns, self.n_pending
        self.to_pending = (
            np.eye(n_cols + width, width, -n_cols)
            if transform is None
            else self.to_pending @ transform
        )
        overlap = self._inner_products(self.to_pending)[:n_cols]
        self.to_pending[:n_cols] -= overlap
        correction, gram = np.split(self._inner_products(self.to_pending), [n_cols])
        self.to_pending[:n_cols] -= correction
        return overlap, gram - correction.T @ correction

    def advance(self, normalizer: np.ndarray) -> None:
        width = normalizer.shape[1]
        block_df = self._times(self.to_pending @ normalizer)
        pending_df = self.by_item.keep(self.grid.gram_times(block_df, width))
        self.tables.pop().unpersist()
        self.tables += [block_df, pending_df]
        self.n_columns, self.n_pending = self.n_columns + width, width

    def restart(self, rotation: np.ndarray) -> None:
        new_tables = [
            self._times(self._over_columns(rotation)),
            self._times(self.to_pending),
        ]
        for table in self.tables:
            table.unpersist()
        self.tables, self.n_columns, self.n_pending = (
            new_tables,
            rotation.shape[1],
            self.to_pending.shape[1],
        )
        self.to_pending = np.eye(
            self.n_columns + self.n_pending, self.n_pending, -self.n_columns
        )

    def factors(self, rotation: np.ndarray) -> tuple[DataFrame, DataFrame]:
        vectors_df = self._times(self._over_columns(rotation))
        rank = rotation.shape[1]

        def unpack_vectors(batches):
            for batch in batches:
                factors = matrix_to_lists(binary_to_matrix(batch["vector"], rank))
                yield pa.record_batch({"item_id": batch["item_id"], "factors": factors})

        items_df = vectors_df.mapInArrow(
            unpack_vectors, "item_id bigint, factors array<double>"
        )
        return checkpoint(self.grid.times(vectors_df, rank)), checkpoint(items_df)

    def _over_columns(self, rotation: np.ndarray) -> np.ndarray:
        return np.pad(rotation, ((0, self.n_pending), (0, 0)))

    def _side_by_side(self) -> DataFrame:
        """Concatenate each item's entries of K and W into a single ``vector`` column."""
        names = [f"part{i}" for i in range(len(self.tables))]
        parts = (
            table.withColumnRenamed("vector", name)
            for table, name in zip(self.tables, names)
        )
        joined_df = reduce(
            lambda left, right: left.join(right.hint("merge"), "item_id"), parts
        )
        return joined_df.select("item_id", F.concat(*names).alias("vector"))

    def _inner_products(self, coefficients: np.ndarray) -> np.ndarray:
        """Return K'C stacked above C'C, where C is the concatenated vectors multiplied by ``coefficients``."""
        n_cols = self.n_columns

        def sum_inner_products(batches):
            sums = np.zeros(coefficients.shape)
            for batch in batches:
                vectors = binary_to_matrix(batch["vector"], len(coefficients))
                combined = vectors @ coefficients
                sums += np.vstack(
                    [vectors[:, :n_cols].T @ combined, combined.T @ combined]
                )
            return sums

        sums = sum_over_partitions(
            self._side_by_side(),
            self.by_item.n_tasks,
            coefficients.size,
            sum_inner_products,
        )
        return sums.reshape(coefficients.shape)

    def _times(self, matrix: np.ndarray) -> DataFrame:
        def multiply(batches):
            for batch in batches:
                yield products.by_item(
                    batch["item_id"],
                    binary_to_matrix(batch["vector"], len(matrix)) @ matrix,
                )

        return self.by_item.keep(self._side_by_side().mapInArrow(multiply, VECTORS))
