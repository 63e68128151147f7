"""Exact top-k lists over all items, without materialising the cross join of lists and items.

Scores exist only inside tasks, as small dense matrices; a task emits at most ``k`` entries per
list. If the item data fits within the broadcast limit, it is broadcast and the lists are scored in
batches. Otherwise the items are indexed, and a list is routed only to the blocks that could affect
its top k (:mod:`matinee.operators.indexed_search`). Both strategies produce the same lists.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matinee import limits
from matinee.kernels.blocks import ItemBlock
from matinee.kernels.ranking import DETAILED_SCHEMA, LISTS_SCHEMA, rank_batch
from matinee.kernels.rules import RankingRule
from matinee.operators.audience import Audience, normalize_list_schema
from matinee.operators.content import estimate_vector_bytes
from matinee.operators.factors import FactorModel
from matinee.operators.indexed_search import IndexedSearch
from matinee.operators.item_index import ItemIndex, build_index
from matinee.sources.scratch import measured

# Emit lists in batches to limit task memory usage when the lists are very long.
LISTS_PER_OUTPUT_BATCH = 1000
PAIRS_PER_TASK = 2 * 10**9

_ITEM_COLUMN_TYPES = {
    "item_id": "bigint",
    "vector": "array<struct<term: string, weight: double>>",
    "factors": "array<double>",
    "pop_rank": "bigint",
}


class Scorer:
    """Prepares the item data of one or more models once, to score any number of audiences.

    A prebuilt ``index`` for the same models is reused if it fits within the broadcast limit.
    """

    def __init__(
        self,
        vectors: DataFrame | None = None,
        factors: FactorModel | None = None,
        popularity: DataFrame | None = None,
        index: ItemIndex | None = None,
    ):
        item_dfs = [
            df
            for df in (vectors, factors and factors.items, popularity)
            if df is not None
        ]
        joined = reduce(
            lambda left, right: left.join(right, "item_id", "full"), item_dfs
        )
        columns = [
            f"CAST({name if name in joined.columns else 'NULL'} AS {data_type}) AS {name}"
            for name, data_type in _ITEM_COLUMN_TYPES.items()
        ]
        item_bytes = estimate_vector_bytes() + F.expr(
            "8 * coalesce(array_size(factors), 0)"
        )
        items = joined.selectExpr(*columns).withColumn("n_bytes", item_bytes)
        self._items = items
        self._factors = factors
        self._rank = factors.rank if factors else 0
        self.index = index
        max_bytes = limits.max_broadcast_bytes(items.sparkSession)
        if index is None or index.max_bytes > max_bytes:
            self._items, self._n_items, total_bytes = measured(
                items, "count(*)", "sum(n_bytes)"
            )
            self.index = (
                build_index(self._items, self._n_items, total_bytes)
                if (total_bytes or 0) > max_bytes
                else None
            )
        broadcast_data = (
            self.index.head_and_directory() if self.index else self._items.toArrow()
        )
        self._shared = items.sparkSession.sparkContext.broadcast(broadcast_data)

    @property
    def vectors(self) -> DataFrame:
        """The catalogue's text vectors, read from a materialised copy."""
        return self._items.filter("vector IS NOT NULL").select("item_id", "vector")

    def release(self) -> None:
        """Destroy the broadcast item data. This scorer's lists cannot be computed afterwards."""
        self._shared.destroy()

    def lists(
        self, audience: Audience, rules: Sequence[RankingRule], detailed: bool = False
    ) -> DataFrame:
        """Return one ``LISTS_SCHEMA`` row per list and rule, including empty lists.

        ``rule`` is an index into ``rules``. All rules share one pass and the same raw scores.
        ``detailed`` adds the raw scores to each entry and their ``ranges`` to each list.
        """
        if self.index:
            return IndexedSearch(
                self.index, self._shared, self._factors, rules, detailed
            ).lists(audience)
        broadcast_items, rank, rules = self._shared, self._rank, tuple(rules)

        def rank_partition(batches):
            block = ItemBlock(broadcast_items.value, rank)
            for batch in batches:
                for start in range(0, len(batch), LISTS_PER_OUTPUT_BATCH):
                    yield from rank_batch(
                        batch.slice(start, LISTS_PER_OUTPUT_BATCH),
                        block,
                        rules,
                        detailed,
                    ).to_batches()

        n_tasks = limits.task_count(
            self._items.sparkSession, audience.size() * self._n_items, PAIRS_PER_TASK
        )
        packed = audience.packed(self._factors, self._items.select("item_id"), n_tasks)
        return normalize_list_schema(packed).mapInArrow(
            rank_partition, DETAILED_SCHEMA if detailed else LISTS_SCHEMA
        )

    def entries(self, audience: Audience, rules: Sequence[RankingRule]) -> DataFrame:
        """Explode the lists into one row per entry: the audience key and ``rule, rank, item_id, score, cold``."""
        return (
            self.lists(audience, rules)
            .selectExpr(
                "list_id", "rule", "cold", "posexplode(entries) AS (place, entry)"
            )
            .selectExpr(
                f"list_id AS {audience.key}",
                "rule",
                "place + 1 AS rank",
                "entry.item_id",
                "entry.score",
                "cold",
            )
        )
