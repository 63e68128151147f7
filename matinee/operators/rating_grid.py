"""The centred rating matrix R, partitioned in two dimensions for multiplication with distributed item vectors.

Regular users are hash-partitioned into row blocks, and an item's vector is shuffled to each block that has rated it.
Fewer blocks mean less shuffled data, so blocks are large. To parallelise the work within a block, the vectors are
sliced into *strips* of a few dimensions, which are multiplied independently. A *tile* is one (block, strip) pair.

Skew from popular items and hot users is handled separately, so that neither overloads a single task:

- An item rated in more than ``FAN`` blocks is distributed through a relay tree over the blocks, and its partial sums
  are aggregated up the same tree. The fan-in and fan-out of each node, and so of any row or group, is at most ``FAN``
  regardless of the size of the rating log.
- A hot user's ratings are partitioned by item instead. Each rating is co-located with its item's vector, so only one
  vector per hot user is transferred.
"""

import math
from collections.abc import Callable
from contextlib import ExitStack
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from matinee import limits
from matinee.kernels import products
from matinee.kernels.arrays import binary_to_matrix, matrix_to_lists, to_numpy
from matinee.operators import skew
from matinee.operators.ratings import get_latest_ratings
from matinee.operators.reduction import sum_over_partitions
from matinee.sources.scratch import checkpoint, measured

FAN = 256
USERS_AT_ONCE = 50_000
VECTORS = "item_id bigint, vector binary"
USER_FACTORS = "user_id bigint, factors array<double>"
_SUMS = f"{VECTORS}, node bigint, start int"


def build_user_rows(ratings: DataFrame, mean: float, n_blocks: int) -> DataFrame:
    """Return the rows of R as ``block, user_id, item_ids, cells``, with one block per partition."""
    return (
        ratings.withColumn("block", F.expr(f"int(pmod(xxhash64(user_id), {n_blocks}))"))
        .repartitionById(n_blocks, "block")
        .groupBy("block", "user_id", "item_id")
        .agg((F.expr("max(struct(ts, rating)).rating") - mean).alias("centered"))
        .groupBy("block", "user_id")
        .agg(F.expr("collect_list(struct(item_id, centered)) AS rated"))
        .selectExpr(
            "block", "user_id", "rated.item_id AS item_ids", "rated.centered AS cells"
        )
    )


@dataclass(frozen=True)
class ItemTableCache:
    """Caches DataFrames co-partitioned by item and unpersists them when ``cleanup`` exits."""

    n_tasks: int
    cleanup: ExitStack

    def cache(self, df: DataFrame) -> int:
        """Persist a DataFrame with its current partitioning and return its row count."""
        self.cleanup.callback(df.unpersist)
        return df.persist().count()

    def keep(self, df: DataFrame) -> DataFrame:
        """Checkpoint a DataFrame, then cache it partitioned and sorted by item.

        A checkpoint alone would lose the partitioning, and a cache alone would not truncate the lineage.
        """
        partitioned = (
            checkpoint(df)
            .repartition(self.n_tasks, "item_id")
            .sortWithinPartitions("item_id")
        )
        self.cache(partitioned)
        return partitioned


class RatingGrid:
    """The matrix R, prepared for multiplication with ``item_id, vector`` DataFrames cached in ``item_cache``."""

    def __init__(
        self,
        ratings: DataFrame,
        mean: float,
        hot_users: skew.HotKeys,
        n_blocks: int,
        n_strips: int,
        item_cache: ItemTableCache,
    ):
        self.by_item = item_cache
        self.busy_ids = np.empty(0, np.int64)
        self.n_blocks, self.n_strips = n_blocks, n_strips
        if hot_users:
            hot_ratings, ratings = hot_users.split(ratings)
            cells = F.collect_list(
                F.struct("user_id", (F.col("rating") - mean).alias("centered"))
            )
            columns = (
                get_latest_ratings(hot_ratings)
                .groupBy("item_id")
                .agg(cells.alias("rated"))
            )
            self.columns = item_cache.keep(
                columns.selectExpr(
                    "item_id", "rated.user_id", "rated.centered AS cells"
                )
            )
            self.busy_ids = np.sort(
                to_numpy(hot_ratings.select("user_id").distinct().toArrow()["user_id"])
            )
        self.rows = build_user_rows(ratings, mean, n_blocks)
        self.n_users = item_cache.cache(self.rows) + len(self.busy_ids)
        self.routes, self.relays, self.n_deliveries = self._plan_routes(n_blocks)
        self.tiles = self._by_tile(self._in_strips(self.rows, n_strips))
        item_cache.cache(self.tiles)

    @staticmethod
    def _in_strips(rows: DataFrame, n_strips: int) -> DataFrame:
        return rows.withColumn("strip", F.expr(f"explode(sequence(0, {n_strips - 1}))"))

    def _by_tile(self, rows: DataFrame) -> DataFrame:
        tiled = rows.withColumn(
            "tile", F.col("block") * self.n_strips + F.col("strip")
        ).drop("block", "strip")
        return tiled.repartitionById(self.n_blocks * self.n_strips, "tile")

    def _plan_routes(self, n_blocks: int) -> tuple[DataFrame, list[DataFrame], int]:
        """Build the routing tables that map item vectors to blocks.

        Returns each item's first-hop ``targets``, the relay tables for ``relayed`` items (top level first), and the
        number of (item, block) pairs.
        """
        item_blocks = self.rows.selectExpr(
            "block", "explode(item_ids) AS item_id"
        ).distinct()
        item_blocks, n_pairs = measured(
            item_blocks.selectExpr("item_id", "bigint(block) AS node"), "count(*)"
        )
        targets = F.collect_list("node").alias("targets")
        first_hops = item_blocks.selectExpr("*", "false")
        relays = []
        if n_blocks > FAN:
            hot_items = checkpoint(
                item_blocks.groupBy("item_id")
                .count()
                .where(F.col("count") > FAN)
                .select("item_id")
            )
            nodes, direct = (
                skew.join_lookup(item_blocks, hot_items, "item_id", how)
                for how in ("left_semi", "left_anti")
            )
            while n_blocks > FAN ** (len(relays) + 1):
                parents = nodes.groupBy(
                    "item_id", F.expr(f"node div {FAN} AS parent")
                ).agg(targets)
                relays.insert(
                    0, checkpoint(parents.withColumnRenamed("parent", "node"))
                )
                nodes = relays[0].drop("targets")
            first_hops = direct.selectExpr("*", "false").union(
                nodes.selectExpr("*", "true")
            )
        routes = (
            first_hops.toDF("item_id", "node", "relayed")
            .groupBy("item_id", "relayed")
            .agg(targets)
        )
        return self.by_item.keep(routes), relays, n_pairs

    def _meet_rows(
        self,
        vectors: DataFrame,
        width: int,
        tile_fn: Callable[..., pa.Table],
        schema: str,
    ) -> DataFrame:
        """Cogroup rating rows with vector strips by tile and apply ``tile_fn`` to each tile.

        ``tile_fn`` receives the tile's row batches and the output of :func:`products.sort_item_vectors` for its strip.
        """
        empty_table = to_arrow_schema(StructType.fromDDL(schema)).empty_table()

        def process_tile(rows, strips):
            return (
                tile_fn(
                    rows.to_batches(USERS_AT_ONCE), *products.sort_item_vectors(strips)
                )
                if len(strips)
                else empty_table
            )

        def explode_targets(rows: DataFrame) -> DataFrame:
            return rows.select(
                "item_id", "relayed", "vector", F.explode("targets").alias("node")
            )

        routed = explode_targets(vectors.hint("merge").join(self.routes, "item_id"))
        if self.relays:
            relayed = routed.where("relayed")
            for relay in self.relays:
                relayed = explode_targets(
                    relayed.hint("merge").join(relay, ["item_id", "node"])
                )
            routed = routed.where("NOT relayed").union(relayed)
        routed = routed.selectExpr(
            "int(node) AS block", "item_id", "vector", "if(relayed, node, 0) AS node"
        )
        step = math.ceil(width / self.n_strips)
        strips = self._in_strips(routed, math.ceil(width / step)).withColumn(
            "start", F.col("strip") * step
        )
        strips = self._by_tile(
            strips.withColumn(
                "vector", F.expr(f"substring(vector, 8 * start + 1, {8 * step})")
            )
        )
        return (
            self.tiles.groupBy("tile")
            .cogroup(strips.groupBy("tile"))
            .applyInArrow(process_tile, schema)
        )

    def _busy_times(self, vectors: DataFrame, width: int) -> np.ndarray:
        """Compute the hot users' rows of R V, transposed so that each result row corresponds to a column of V."""
        user_ids = self.busy_ids

        def multiply(batches):
            sums = np.zeros((width, len(user_ids)))
            for batch in batches:
                columns = products.RatingRows(batch, user_ids, "user_id")
                sums += [
                    columns.transposed_times(vector)
                    for vector in binary_to_matrix(batch["vector"], width).T
                ]
            return sums

        joined = vectors.hint("merge").join(self.columns, "item_id")
        return sum_over_partitions(
            joined, self.by_item.n_tasks, width * len(user_ids), multiply
        ).reshape(width, -1)

    def _busy_gram_times(self, vectors: DataFrame, width: int) -> DataFrame:
        user_ids = self.busy_ids
        projections = self._busy_times(vectors, width)

        def multiply(batches):
            for batch in batches:
                columns = products.RatingRows(batch, user_ids, "user_id")
                yield products.by_item(
                    batch["item_id"],
                    np.column_stack([columns.times(vector) for vector in projections]),
                )

        return self.columns.mapInArrow(multiply, VECTORS).selectExpr(
            "*", "0L AS node", "0 AS start"
        )

    def gram_times(self, vectors: DataFrame, width: int) -> DataFrame:
        """Compute R'R V as ``item_id, vector``."""

        def multiply(rows, labels, item_ids, matrix):
            sums = pa.table(
                products.by_item(
                    item_ids, products.gram_products(rows, item_ids, matrix).T
                )
            )
            return sums.append_column("node", labels["node"]).append_column(
                "start", labels["start"]
            )

        spark, sums = vectors.sparkSession, self._meet_rows(
            vectors, width, multiply, _SUMS
        )
        n_tasks = limits.task_count(
            spark, 8 * width * self.n_deliveries, limits.max_local_bytes(spark)
        )
        for level in range(len(self.relays) + 1):
            sums = sums.withColumn("node", F.expr(f"node div {FAN}"))
            if level == len(self.relays) and len(self.busy_ids):
                sums = sums.union(self._busy_gram_times(vectors, width))
            sums = sums.repartition(
                max(n_tasks, self.by_item.n_tasks), "item_id", "node"
            )
            sums = sums.sortWithinPartitions("item_id", "node").mapInArrow(
                lambda b: products.sum_grouped_vectors(b, width), _SUMS
            )
        return sums.drop("node")

    def times(self, vectors: DataFrame, width: int) -> DataFrame:
        """Compute R V as ``user_id, factors``."""

        def project(rows, labels, item_ids, matrix):
            factors = pa.Table.from_batches(
                products.user_factors(rows, item_ids, matrix)
            )
            return factors.append_column(
                "start", pa.repeat(labels["start"][0], len(factors))
            )

        strips = self._meet_rows(vectors, width, project, f"{USER_FACTORS}, start int")
        merged_factors = F.expr(
            "flatten(sort_array(collect_list(struct(start, factors))).factors) AS factors"
        )
        users = strips.groupBy("user_id").agg(merged_factors)
        if not len(self.busy_ids):
            return users
        hot_users = pa.table(
            {
                "user_id": self.busy_ids,
                "factors": matrix_to_lists(self._busy_times(vectors, width).T),
            }
        )
        return users.union(vectors.sparkSession.createDataFrame(hot_users))
