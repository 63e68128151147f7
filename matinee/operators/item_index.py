"""Index for catalogues too large to broadcast, used to prune items that cannot reach a list's top k.

The *head* block holds the few items that dominate most lists and is broadcast to every task. The remaining items are
sorted by factor norm, then by text or factor direction, so that adjacent items score similarly for all users. The
sorted items are split into *blocks*, which lists probe, and into finer *pages*. A *page directory* of per-page summary
statistics is also broadcast, and bounds the scores of each page's items. The head and the directory each use at most
half of the broadcast limit; the page size is increased until the directory fits.
"""

import math
from dataclasses import dataclass
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matinee import limits
from matinee.concurrency import run_in_parallel
from matinee.operators import skew
from matinee.sources.scratch import checkpoint, measured

ITEM_COLUMNS = ("item_id", "vector", "factors", "pop_rank")
HEAD_BLOCK_ID = -1
HEAD_ITEMS = 8192
PAGE_ITEMS = 64
MAX_PAGES = 16_384
# Block size as a fraction of the broadcast limit. Scoring such a block costs about as much as sending a list to it.
BLOCK_SIZE_FRACTION = 1 / 16
# Number of the catalogue's highest-weight terms used to build the text sort key.
NUM_SORT_TERMS = 128
# With text present, factor norms this many times smaller than the maximum are negligible and share one sort band.
NEGLIGIBLE_NORM_RATIO = 16

_ENTRY_BYTES = {"shared": 24, "scattered": 16, "lows": 8, "highs": 8}
_FACTOR_NORM_SQL = "sqrt(aggregate(factors, 0D, (total, x) -> total + x * x))"
_TEXT_L1_NORM_SQL = "aggregate(vector.weight, 0D, (total, weight) -> total + weight)"
_TEXT_SQUARED_NORM_SQL = (
    "aggregate(vector.weight, 0D, (total, weight) -> total + weight * weight)"
)


@dataclass(frozen=True)
class ItemIndex:
    """Indexed ``items``, each with its ``block`` id or ``HEAD_BLOCK_ID``, and the summaries of their ``pages``.

    ``max_bytes`` is the broadcast limit it was built for, and ``block_items`` the approximate item count per block.
    """

    items: DataFrame
    pages: DataFrame
    max_bytes: int
    n_blocks: int
    block_items: float
    has_text: bool

    def head_and_directory(self) -> tuple[pa.Table, pa.Table]:
        """Collect the head block and page directory for broadcasting. Together they use at most ``max_bytes``."""
        head = self.items.filter(F.col("block") == HEAD_BLOCK_ID).select(*ITEM_COLUMNS)
        return tuple(
            run_in_parallel(self.items.sparkSession, head.toArrow, self.pages.toArrow)
        )


def with_term_ids(df: DataFrame, vector_col: str) -> DataFrame:
    """Replace a vector's terms with 64-bit hashes, which are cheaper to shuffle and look up. No-op if already hashed."""
    if df.schema[vector_col].dataType.elementType["term"].dataType.typeName() == "long":
        return df
    return df.withColumn(
        vector_col,
        F.expr(
            f"transform({vector_col}, e -> struct(xxhash64(e.term) AS term, e.weight))"
        ),
    )


def _select_head_ids(
    items: DataFrame, n_items: int, n_bytes: int, has_text: bool, has_factors: bool
) -> DataFrame:
    """Select head items by factor norm, popularity, lowest id (for ties), lowest text L1 norm and most generic text.

    The mean of many text vectors is dominated by common terms, so texts with only those score highest for most users.
    """
    max_item_bytes = 4 * n_bytes / n_items
    head_capacity = min(
        HEAD_ITEMS, limits.max_broadcast_bytes(items.sparkSession) / 2 / max_item_bytes
    )
    quotas = [("pop_rank", F.asc("pop_rank"), 1)]
    if has_factors:
        quotas += [("factors", F.desc("length"), 8), ("factors", F.asc("item_id"), 1)]
    if has_text:
        generic_text_order = F.struct(-F.round("plainness", 2), F.xxhash64("item_id"))
        quotas += [
            ("vector", generic_text_order, 4),
            ("vector", F.asc("item_id"), 1),
            ("vector", F.asc("mass"), 2),
        ]
    items_per_share = head_capacity / sum(share for *_, share in quotas)
    eligible_items = items.filter(F.col("n_bytes") <= max_item_bytes)
    selections = (
        eligible_items.filter(F.isnotnull(required_col))
        .orderBy(order, "item_id")
        .select("item_id")
        .limit(int(share * items_per_share))
        for required_col, order, share in quotas
    )
    return checkpoint(reduce(DataFrame.union, selections).distinct())


def _build_text_sort_keys(items: DataFrame) -> dict[str, Column]:
    """Build the sort keys ``widespread`` (an item's common terms) and ``plainness`` (their share of its squared norm).

    Terms are ordered by the product of their item-level and catalogue-level weights, descending.
    """
    term_totals = (
        items.select(F.inline("vector"))
        .groupBy("term")
        .agg(F.sqrt(F.sum("weight")).alias("reach"))
    )
    top_terms = (
        term_totals.orderBy(F.desc("reach"), "term").limit(NUM_SORT_TERMS).collect()
    )
    map_entries_sql = (
        ", ".join(f"{term}L, {corpus_weight!r}D" for term, corpus_weight in top_terms)
        or "0L, 0D"
    )
    scored_terms_sql = f"transform(vector, e -> struct(e.weight * map({map_entries_sql})[e.term] AS pull, e.term, e.weight))"
    common_terms_sql = f"filter({scored_terms_sql}, e -> e.pull IS NOT NULL)"
    squared_norm_sql = (
        f"aggregate({common_terms_sql}, 0D, (total, e) -> total + e.weight * e.weight)"
    )
    return {
        "widespread": F.expr(f"sort_array({common_terms_sql}, false).term"),
        "plainness": F.expr(squared_norm_sql),
    }


def _build_sort_keys(has_text: bool, max_norm: float) -> dict[str, Column]:
    """Build the sort keys: a factor norm band, then the text keys or, without text, the dominant signed factor axes."""
    if not has_text:
        top_axes_sql = "slice(sort_array(transform(factors, (x, i) -> struct(-abs(x), 2 * i + int(x > 0) AS axis))), 1, 3)"
        return {
            "band": F.floor(4 * F.log2("length")),
            "likeness": F.expr(f"{top_axes_sql}.axis"),
        }
    band = F.ceil(
        F.log(
            4.0,
            F.greatest(F.col("length") / max_norm, F.lit(1 / NEGLIGIBLE_NORM_RATIO)),
        )
    )
    return {"band": band, "likeness": F.struct("widespread", "plainness")}


def _summarize_pages(tail: DataFrame, page_bytes: int) -> DataFrame:
    """Build one row per page for :class:`matinee.kernels.bounds.PageDirectory`, never loading a whole page in one task."""
    paged = tail.withColumn("page", F.expr(f"start div {page_bytes}"))
    page_stats = paged.groupBy("page").agg(
        F.min("block").alias("first_block"),
        F.max("block").alias("last_block"),
        F.min("item_id").alias("lowest_id"),
        F.min("pop_rank").alias("best_rank"),
        F.count("vector").alias("n_texts"),
        F.max(F.expr(_TEXT_SQUARED_NORM_SQL)).alias("square"),
        *(F.max(name).alias(name) for name in ("mass", "length")),
    )

    def aggregate_bounds(key_values: Column, name: str) -> DataFrame:
        by_key = paged.select("page", key_values.alias("key", "value")).groupBy(
            "page", "key"
        )
        bounds = by_key.agg(
            F.min("value").alias("low"),
            F.max("value").alias("high"),
            F.count("*").alias("n"),
        )
        return bounds.groupBy("page").agg(
            F.expr(f"sort_array(collect_list(struct(key, low, high, n))) AS {name}")
        )

    term_bounds = aggregate_bounds(F.inline("vector"), "terms")
    factor_bounds = aggregate_bounds(F.posexplode("factors"), "box")
    # Bounds are rounded outwards to floats to save space. Shared terms stay exact so a page of duplicates still ties.
    exact_fields = "t.key AS term, t.high AS weight, t.low"
    rounded_fields = "t.key AS term, float(t.high * 1.000001D) AS weight, float(t.low * 0.999999D) AS low"
    return (
        page_stats.join(term_bounds, "page", "left")
        .join(factor_bounds, "page", "left")
        .selectExpr(
            *page_stats.drop("n_texts").columns,
            f"transform(filter(terms, t -> t.n = n_texts), t -> struct({exact_fields})) AS shared",
            f"transform(filter(terms, t -> t.n < n_texts), t -> struct({rounded_fields})) AS scattered",
            "box.low AS lows",
            "box.high AS highs",
        )
    )


def _build_page_directory(tail: DataFrame, page_bytes: int) -> DataFrame:
    """Build the page summaries, increasing ``page_bytes`` until their measured size fits half the broadcast limit."""
    budget_bytes = limits.max_broadcast_bytes(tail.sparkSession) / 2
    array_bytes_sql = " + ".join(
        f"{entry_bytes} * coalesce(array_size({name}), 0)"
        for name, entry_bytes in _ENTRY_BYTES.items()
    )
    while True:
        pages, n_pages, directory_bytes = measured(
            _summarize_pages(tail, page_bytes),
            "count(*)",
            f"sum(72 + {array_bytes_sql})",
        )
        if n_pages <= 1 or directory_bytes <= budget_bytes:
            return pages
        # Merged pages retain most of their terms, so the page size must grow by more than the overshoot ratio.
        page_bytes *= 2 ** math.ceil(2 * math.log2(directory_bytes / budget_bytes))


def build_index(items: DataFrame, n_items: int, n_bytes: int) -> ItemIndex:
    """Index materialized ``item_id, vector, factors, pop_rank, n_bytes`` rows, given their count and total size."""
    max_bytes = limits.max_broadcast_bytes(items.sparkSession)
    items = with_term_ids(items, "vector").withColumns(
        {"length": F.expr(_FACTOR_NORM_SQL), "mass": F.expr(_TEXT_L1_NORM_SQL)}
    )
    items, max_norm, has_text = measured(items, "max(length)", "count(vector) > 0")
    if has_text:
        items = checkpoint(items.withColumns(_build_text_sort_keys(items)))
    head_ids = F.broadcast(
        _select_head_ids(
            items, n_items, n_bytes, has_text, has_factors=max_norm is not None
        )
    )
    head, tail = (
        items.join(head_ids, "item_id", how) for how in ("left_semi", "left_anti")
    )

    # Round both sizes to powers of two so that page and block boundaries align, whichever is larger.
    target_sizes = BLOCK_SIZE_FRACTION * max_bytes, n_bytes / min(
        n_items / PAGE_ITEMS, MAX_PAGES
    )
    block_bytes, page_bytes = (
        2 ** round(math.log2(max(1, size))) for size in target_sizes
    )
    sort_keys = _build_sort_keys(has_text, max_norm or 1.0)
    running_sums = {"end": F.col("n_bytes")}
    tail = skew.with_row_number(
        tail,
        [],
        [*sort_keys, "item_id"],
        "position",
        sums=running_sums,
        sort_keys=sort_keys,
    )
    tail = tail.selectExpr(
        "*",
        "end - n_bytes AS start",
        f"int((end - n_bytes) div {block_bytes}) AS block",
    )
    indexed_items = tail.drop("position", "end").unionByName(
        head.withColumn("block", F.lit(HEAD_BLOCK_ID)), allowMissingColumns=True
    )
    indexed_items, last_block = measured(indexed_items, "max(block)")

    pages = _build_page_directory(
        indexed_items.filter(F.col("block") != HEAD_BLOCK_ID),
        min(page_bytes, block_bytes),
    )
    items_per_block = n_items * block_bytes / n_bytes
    return ItemIndex(
        indexed_items.select("block", *ITEM_COLUMNS),
        pages,
        max_bytes,
        last_block + 1,
        items_per_block,
        has_text,
    )
