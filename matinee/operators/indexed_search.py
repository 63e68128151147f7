"""Exact top-k search over the blocks of an item index, using the threshold algorithm (Fagin, Lotem and Naor 2003).

Each list is first ranked against the broadcast head block, with no shuffle. Its k-th score becomes the threshold,
and the page directory identifies the blocks that could exceed it. Only those are scored, in at most two passes:

1. Probe the list's few most promising blocks. Blend rules min-max scale by the list's scores over all items, so
   this pass also probes every block that could widen those ranges.
2. With the ranges now exact and the threshold nearly so, probe all blocks that could still exceed the threshold.

When the bounds prune poorly, most lists probe most blocks, and replicating either side would grow quadratically
with the data. Instead, lists are stored once in *list batches* (``_bundles``), and the requested blocks once in
*item shards* (``_shelves``). As in a block nested-loop join, each task buffers a few batches and streams a few shards
against them. It scores only the selected blocks and returns at most k entries per list.
"""

import math
from collections.abc import Sequence
from functools import reduce

from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from matinee import limits
from matinee.concurrency import run_in_parallel
from matinee.functions.blending import blend_score_components
from matinee.kernels.blocks import ItemBlock
from matinee.kernels.bounds import PageDirectory
from matinee.kernels.chunks import TIE_DECIMALS
from matinee.kernels.ranking import DETAILED_SCHEMA, LISTS_SCHEMA
from matinee.kernels.routing import SearchPass, route_batch
from matinee.kernels.rules import BlendRule, RankingRule
from matinee.kernels.visits import (
    LIST_BATCH_SCHEMA,
    ITEM_SHARD_SCHEMA,
    pack_list_batch,
    pack_item_shard,
    search_item_shards,
)
from matinee.operators import skew
from matinee.operators.audience import Audience, normalize_list_schema
from matinee.operators.factors import FactorModel
from matinee.operators.item_index import (
    BLOCK_SIZE_FRACTION,
    HEAD_BLOCK_ID,
    ItemIndex,
    with_term_ids,
)
from matinee.sources.scratch import checkpoint, measured

# Number of blocks probed per list and rule in the first pass.
FIRST_PROBES = 3
LISTS_PER_TASK = 100_000
# Approximate fraction of the per-process memory limit used by one item shard, and by one task's list batches.
PACKED_SHARE = 1 / 4
SHELVES_PER_TASK = 16
# Each list is split into one row per range of this many blocks, which bounds the number of seen items per row.
BLOCKS_PER_ROW = 1024

_LIST_COLUMNS = ("list_id", "user_id", "k", "cold")
_ROUTED = "finished boolean, put_off boolean, blocks array<int>, profile binary, factors array<double>, seen array<bigint>"


class IndexedSearch:
    """Top-k search of an index for a set of ranking rules. ``include_details`` keeps raw scores and ranges.

    ``shared`` is the broadcast variable holding the index's head block and page directory.
    """

    def __init__(
        self,
        index: ItemIndex,
        shared: Broadcast,
        factors: FactorModel | None,
        rules: Sequence[RankingRule],
        include_details: bool,
    ):
        self.index = index
        self.shared = shared
        self.factors = factors
        self.rank = factors.rank if factors else 0
        self.spark = index.items.sparkSession
        self.wave = SearchPass(tuple(rules), include_details, FIRST_PROBES)
        self.schema = DETAILED_SCHEMA if self.wave.detailed else LISTS_SCHEMA
        self.columns = StructType.fromDDL(self.schema).names

    def lists(self, audience: Audience) -> DataFrame:
        """Return the top-k entries, with one row per list and rule."""
        lists, seen = self._prepare(audience)
        first_pass, n_probing = self._route(lists, self.wave)
        results = first_pass.filter("finished").select(self.columns)
        if n_probing:
            partial_results = checkpoint(
                self._merge(
                    first_pass.filter("NOT finished"), self._visit(first_pass, seen)
                )
            )
            pending_lists = self._returning(first_pass, partial_results, n_probing)
            second_pass, n_probing = self._route(
                pending_lists, self.wave._replace(n_probes=None)
            )
            probe_results = [self._visit(second_pass, seen)] if n_probing else []
            results = results.union(
                self._merge(partial_results, second_pass, *probe_results)
            )
        if self.wave.explained or not self.wave.detailed:
            return results
        stripped_entries = F.transform(
            "entries", lambda entry: entry.dropFields("text", "factor")
        )
        return results.drop("ranges").withColumn("entries", stripped_entries)

    def _prepare(self, audience: Audience) -> tuple[DataFrame, DataFrame]:
        """Return the lists joined with their profiles and seen head items, and the seen items per list and block."""
        items = self.index.items
        has_text = self.index.has_text

        def group_seen_by_block() -> DataFrame:
            seen_with_block = skew.join_lookup(
                audience.seen(), items.select("item_id", "block"), "item_id"
            )
            return checkpoint(
                seen_with_block.groupBy("list_id", "block").agg(
                    F.expr("collect_list(bigint(item_id)) AS seen")
                )
            )

        def build_profiles() -> DataFrame | None:
            vectors = items.filter("vector IS NOT NULL").select("item_id", "vector")
            return (
                with_term_ids(audience.profiles(vectors), "profile")
                if has_text
                else None
            )

        seen, profiles, n_lists = run_in_parallel(
            self.spark, group_seen_by_block, build_profiles, audience.size
        )
        lists = _repartition_lists(
            normalize_list_schema(audience.lists(self.factors)), n_lists
        )
        if has_text:
            lists = lists.join(profiles.hint("merge"), "list_id", "left")
        else:
            lists = lists.withColumn("profile", F.lit(b""))
        return (
            lists.join(
                seen.filter(F.col("block") == HEAD_BLOCK_ID)
                .drop("block")
                .hint("merge"),
                "list_id",
                "left",
            ),
            seen,
        )

    def _route(
        self, lists: DataFrame, search_pass: SearchPass
    ) -> tuple[DataFrame, int]:
        """Return each list's head entries and blocks to probe, and the number of lists that need probing."""
        shared, rank = self.shared, self.rank

        def route_partition(batches):
            head = ItemBlock(shared.value[0], rank)
            directory = PageDirectory(shared.value[1], rank)
            for batch in batches:
                for routed in route_batch(batch, head, directory, search_pass):
                    yield from routed.to_batches()

        return measured(
            lists.mapInArrow(route_partition, f"{self.schema}, {_ROUTED}"),
            "count(blocks)",
        )

    def _returning(
        self, first: DataFrame, so_far: DataFrame, n_probing: int
    ) -> DataFrame:
        """Select lists for the second pass: those with deferred blocks, and those that restart as their ranges widened."""
        kth_entry_sql = "struct(rule, get(entries, k - 1).score AS score, get(entries, k - 1).item_id AS item_id)"
        state_aggs = [F.expr(f"sort_array(collect_list({kth_entry_sql})) AS floors")]
        ranges_changed = F.lit(False)
        if self.wave.detailed:
            state_aggs = [*state_aggs, F.any_value("ranges").alias("ranges")]
            ranges_changed = F.expr("ranges != head_ranges")
        states = so_far.groupBy("list_id").agg(*state_aggs)
        probing_lists = _repartition_lists(
            first.filter("blocks IS NOT NULL").withColumnRenamed(
                "ranges", "head_ranges"
            ),
            n_probing,
        )
        pending_lists = probing_lists.join(states.hint("merge"), "list_id").filter(
            ranges_changed | F.col("put_off")
        )
        completed_blocks = F.when(~ranges_changed, F.col("blocks")).alias("done")
        return pending_lists.select(
            *_LIST_COLUMNS,
            "factors",
            "profile",
            "seen",
            *states.columns[1:],
            completed_blocks,
        )

    def _shelves(self, probing_lists: DataFrame, blocks_per_shard: int) -> DataFrame:
        """Pack the blocks requested by any list into one row per item shard."""
        requested_blocks, n_blocks = measured(
            probing_lists.select(F.explode("blocks").alias("block")).distinct(),
            "count(*)",
        )
        items = skew.join_lookup(
            self.index.items, requested_blocks, "block", "left_semi"
        )
        by_shard = items.withColumn(
            "shelf", F.expr(f"block div {blocks_per_shard}")
        ).groupBy("shelf")
        shards = checkpoint(by_shard.applyInArrow(pack_item_shard, ITEM_SHARD_SCHEMA))
        return shards.coalesce(
            math.ceil(n_blocks / blocks_per_shard / SHELVES_PER_TASK)
        )

    def _bundles(
        self,
        probing_lists: DataFrame,
        seen: DataFrame,
        blocks_per_shard: int,
        bytes_per_task: float,
    ) -> DataFrame:
        """Pack the lists, with their ``blocks`` and seen items, into one row per Arrow batch."""
        keys = ["list_id", "run"]
        block_range_sql = f"block div {BLOCKS_PER_ROW}"
        rows = probing_lists.withColumn(
            "run",
            F.expr(
                f"explode(array_distinct(transform(blocks, block -> {block_range_sql})))"
            ),
        )
        rows = rows.withColumn(
            "blocks", F.expr(f"filter(blocks, block -> {block_range_sql} = run)")
        )
        seen = seen.filter(F.col("block") != HEAD_BLOCK_ID).withColumn(
            "run", F.expr(block_range_sql)
        )
        row_bytes = F.expr(
            f"length(profile) + 4 * size(blocks) + {8 * self.rank + 64} AS n_bytes"
        )
        (n_bytes,) = (
            rows.select(row_bytes)
            .union(seen.selectExpr("8 * size(seen)"))
            .agg(F.sum("n_bytes"))
            .first()
        )
        seen = seen.groupBy(keys).agg(F.expr("flatten(collect_list(seen)) AS seen"))
        return checkpoint(
            rows.repartition(
                limits.task_count(self.spark, n_bytes or 0, bytes_per_task), *keys
            )
            .join(seen.hint("merge"), keys, "left")
            .withColumn("visitor", F.monotonically_increasing_id())
            .mapInArrow(
                lambda batches: (
                    pack_list_batch(batch, blocks_per_shard) for batch in batches
                ),
                LIST_BATCH_SCHEMA,
            )
        )

    def _visit(self, routed: DataFrame, seen: DataFrame) -> DataFrame:
        """Score each list's ``blocks`` and return its top entries, with one row per list, rule and task."""
        probing_lists = routed.filter("blocks IS NOT NULL").drop(
            "rule", "entries", "finished", "put_off", "seen"
        )
        search_pass = self.wave
        rank = self.rank
        budget_bytes = PACKED_SHARE * limits.max_local_bytes(self.spark)
        blocks_per_shard = max(
            1, int(budget_bytes / (BLOCK_SIZE_FRACTION * max(1, self.index.max_bytes)))
        )
        item_shards, list_batches = run_in_parallel(
            self.spark,
            lambda: self._shelves(probing_lists, blocks_per_shard),
            lambda: self._bundles(probing_lists, seen, blocks_per_shard, budget_bytes),
        )
        # Spark buffers a partition of the right side and streams a partition of the left.
        joined = item_shards.join(
            list_batches.hint("shuffle_replicate_nl"),
            F.expr("array_contains(shelves, shelf)"),
        )
        return joined.select("items", "lists").mapInArrow(
            lambda batches: search_item_shards(batches, search_pass, rank), self.schema
        )

    def _merge(self, *partial_results: DataFrame) -> DataFrame:
        """Merge into one row per list and rule, deduplicating items and rescoring blends with the widest ranges."""
        combined = reduce(
            DataFrame.union, (df.select(self.columns) for df in partial_results)
        )
        aggregations = [F.expr("sort_array(flatten(collect_list(entries))) AS entries")]
        entries = F.expr(
            "filter(entries, (entry, i) -> NOT entry.item_id <=> get(entries, i - 1).item_id)"
        )
        if self.wave.detailed:
            range_fields = combined.schema["ranges"].dataType.names
            widest_bounds = (
                (F.min if field.endswith("low") else F.max)(f"ranges.{field}").alias(
                    field
                )
                for field in range_fields
            )
            aggregations.append(F.struct(*widest_bounds).alias("ranges"))
            entries = F.transform(entries, self._rescored)
        merged = combined.groupBy(*_LIST_COLUMNS, "rule").agg(*aggregations)
        return merged.withColumn("entries", _sort_and_truncate(entries)).select(
            self.columns
        )

    def _rescored(self, entry: Column) -> Column:
        blend_scores = (
            F.when(
                F.col("rule") == rule_index,
                sum(
                    blend_score_components(
                        entry, F.col("ranges"), F.col("cold"), rule
                    ).values()
                ),
            )
            for rule_index, rule in enumerate(self.wave.rules)
            if isinstance(rule, BlendRule)
        )
        return entry.withField("score", F.coalesce(*blend_scores, entry.score))


def _repartition_lists(lists: DataFrame, n_lists: int) -> DataFrame:
    return lists.repartition(
        limits.task_count(lists.sparkSession, n_lists, LISTS_PER_TASK), "list_id"
    )


def _sort_and_truncate(entries: Column) -> Column:
    """Sort scored entries by descending score then id, followed by padding by popularity, and keep the first ``k``."""

    def with_sort_key(entry: Column) -> Column:
        sort_value = F.coalesce(0 - F.round(entry.score, TIE_DECIMALS), entry.pop_rank)
        return F.struct(
            entry.score.isNull(), sort_value, entry.item_id, entry.alias("entry")
        )

    return F.slice(
        F.sort_array(F.transform(entries, with_sort_key)), 1, F.greatest("k", F.lit(0))
    )["entry"]
