"""Near-duplicate document clustering using an inverted-index join on MinHash signatures.

1. Documents with identical shingle sets are deduplicated into one node, which is indexed under every
   (coordinate, value) of its signature.
2. Prefix filtering: a match needs T collisions, so each node skips its T - 1 longest posting lists. Two
   matching nodes still share one of the remaining, shorter lists, which form their prefixes.
3. Each node is compared with the most central node of its prefix lists (its anchor) and joins that group
   if they match. This resolves a large cluster of duplicates with one comparison per member.
4. The posting lists are merged in tiles, skipping pairs within a group and counting collisions for all others.
   A tile emits only the document blocks in which a node has candidates, never the pairs themselves.
5. Nodes are joined with their texts and sent to those blocks, where candidates are verified on the full
   shingle sets. The resulting edges between groups are resolved into connected components.

Posting lists, tiles and candidate counts are never capped. Pages generated from one template share the same
hot lists without matching; counting each page's unique shingles rules them out without pairwise comparison.
Only the other cluster members that do not match their anchor must be compared with all the rest, and that
work is distributed across tiles.
"""

import math
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matinee import limits
from matinee.llm.components import connected_components, relabel
from matinee.llm.frames import (
    row_key,
    text_udf,
    unnest_doc_columns,
    sanitize_text,
    nest_doc_columns,
)
from matinee.llm.kernels import minhash
from matinee.llm.kernels.texts import release_memory
from matinee.llm.lookups import join_sparse
from matinee.operators.skew import find_hot_keys, join_large_lookup, join_lookup
from matinee.sources.scratch import materialize

# Sentinel group id (never a node id) shared by a posting list's distant nodes, so that pairs of them are skipped.
_DISTANT = -1


@dataclass(frozen=True)
class SimilarityConfig:
    """Near-duplicate settings: documents match if their word shingles have Jaccard similarity >= ``threshold``.

    Words are split on ASCII whitespace, and only A to Z are lowercased. A text with fewer than ``shingle_words``
    words is a single shingle, and a text with no words never matches. ``miss_chance`` bounds the false negative
    probability for a pair exactly at the threshold; more similar pairs are far less likely to be missed.
    ``segment_nodes`` and ``block_bytes`` control tile size, and a posting list is hot once it has at least
    ``crowd_groups`` groups. These three settings do not affect the result.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    n_hashes: int = 96
    miss_chance: float = 1e-6
    segment_nodes: int = 1024
    block_bytes: int = 2**20
    crowd_groups: int = 256

    def rule(self) -> minhash.MatchCriteria:
        """Build the match criteria for these settings, including the minimum number of collisions."""
        if not (0 < self.threshold <= 1 and self.shingle_words >= 1):
            raise ValueError(
                f"need a threshold in (0, 1] and at least one word in a shingle, got {self}"
            )
        n = self.n_hashes
        p = Fraction(self.threshold).limit_denominator(10**6)
        binomial_cdf = accumulate(
            math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n)
        )
        min_collisions = sum(
            probability <= self.miss_chance for probability in binomial_cdf
        )
        if not min_collisions:
            raise ValueError(
                f"{n} hashes are too few for a threshold of {self.threshold}"
            )
        return minhash.MatchCriteria(
            self.shingle_words, n, min_collisions, p.numerator, p.denominator
        )


def _compute_sketches(docs: DataFrame, rule: minhash.MatchCriteria) -> DataFrame:
    """Return each row's key with the ``size``, ``set_key``, ``postings`` and ``tags`` of its shingle set."""
    sketch = text_udf(
        "struct<size: bigint, set_key: binary, postings: array<bigint>, tags: binary>",
        lambda: lambda texts: pa.record_batch(
            minhash.sketch(texts, rule)
        ).to_struct_array(),
    )
    sketches = docs.withColumns(
        {"row": row_key(), "n_bytes": F.octet_length(sanitize_text()), "sketch": sketch}
    )
    return materialize(sketches.select("row", "n_bytes", "sketch.*"))


def _deduplicate_sets(sketches: DataFrame) -> DataFrame:
    """Return one ``node`` per distinct non-empty shingle set, with its row count (``copies``) and ``first`` row."""
    sort_key = F.struct(F.isnull("row.doc_id").alias("anonymous"), "row", "n_bytes")
    sketch_aggs = (
        F.any_value(name).alias(name) for name in ("size", "postings", "tags")
    )
    by_set = sketches.filter("size > 0").groupBy("set_key")
    sets = by_set.agg(
        F.min(sort_key).alias("first"), F.count("*").alias("copies"), *sketch_aggs
    )
    return materialize(sets.withColumn("node", F.monotonically_increasing_id()))


def _prefix_postings(sets: DataFrame, rule: minhash.MatchCriteria) -> DataFrame:
    """Return the postings in each node's prefix, excluding single-node posting lists."""
    postings = sets.select("node", F.explode("postings").alias("key"))
    list_sizes = materialize(postings.groupBy("key").count().filter("count > 1"))
    long_lists = list_sizes.filter(
        F.col("count") > limits.max_group_rows(sets.sparkSession)
    )
    hot_keys = find_hot_keys(long_lists, ["key"], weight="count")
    longest_first = Window.partitionBy("node").orderBy(F.desc("count"), "key")
    full_window = longest_first.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    prefixes = (
        join_large_lookup(
            postings, list_sizes, ["key"], "inner", hint="shuffle_hash", hot=hot_keys
        )
        .withColumns(
            {
                "rank": F.row_number().over(longest_first),
                "typical": F.sum(F.log("count")).over(full_window),
            }
        )
        .filter(F.col("rank") >= rule.min_collisions)
    )
    return materialize(prefixes.select("node", "key", "typical"))


def _find_candidate_leaders(postings: DataFrame) -> DataFrame:
    """Pair each ``node`` with the ``leader`` of every prefix list it shares with another node.

    The leader is the list's most central node, the one with the highest ``typical`` score.
    """
    leaders = postings.groupBy("key").agg(
        F.max(F.struct("typical", "node")).alias("leader"), F.count("*").alias("n")
    )
    with_leaders = join_lookup(
        postings, materialize(leaders.filter("n > 1").drop("n")), "key", row_bytes=64
    )
    return materialize(
        with_leaders.select(
            "node", F.col("leader.node").alias("leader"), "leader.typical"
        ).distinct()
    )


def _select_anchors(
    candidates: DataFrame, nodes: DataFrame, rule: minhash.MatchCriteria
) -> DataFrame:
    """Select each node's best leader as its ``anchor``; ``close`` flags a different node with enough collisions."""

    @F.arrow_udf("int")
    def count_collisions(tags: pa.Array, other_tags: pa.Array) -> pa.Array:
        return pa.array(
            minhash.count_collisions(
                *(minhash.tags_to_matrix(t, rule.n_hashes) for t in (tags, other_tags))
            )
        )

    leaders = nodes.selectExpr("node AS leader", "tags AS leader_tags")
    for lookup, key in ((leaders, "leader"), (nodes, "node")):
        candidates = join_lookup(candidates, lookup, key, row_bytes=rule.n_hashes + 96)
    not_self = F.col("leader") != F.col("node")
    is_close = not_self & (
        count_collisions("tags", "leader_tags") >= rule.min_collisions
    )
    scored = candidates.withColumn(
        "merit",
        F.struct(
            not_self,
            is_close.alias("close"),
            "typical",
            F.col("leader").alias("anchor"),
        ),
    )
    best = scored.groupBy("node", "row", "n_bytes").agg(F.max("merit").alias("best"))
    return materialize(
        best.select("node", "row", "n_bytes", "best.anchor", "best.close")
    )


def _join_texts(
    nodes: DataFrame, docs: DataFrame, row_bytes: Column | int
) -> DataFrame:
    """Add each node's ``text``. Most nodes share a list by chance, so texts are fetched only to verify a match."""
    texts = docs.select(row_key().alias("row"), sanitize_text().alias("text"))
    return (
        join_sparse(texts, materialize(nodes), "row", "inner", row_bytes)
        .dropDuplicates(["row"])
        .drop("row")
    )


def _place(
    nodes: DataFrame, docs: DataFrame, rule: minhash.MatchCriteria, block_bytes: int
) -> DataFrame:
    """Assign each node a ``group`` (its anchor if they match, otherwise itself) and a ``block`` of similar nodes."""

    @F.arrow_udf("boolean")
    def verify_pairs(texts: pa.Array, other_texts: pa.Array) -> pa.Array:
        return pa.array(minhash.verify_pairs(texts, other_texts, rule), pa.bool_())

    nodes_to_verify = (
        nodes.filter("close")
        .selectExpr("explode(array(node, anchor)) AS node")
        .distinct()
    )
    texts = materialize(
        _join_texts(nodes.join(nodes_to_verify, "node"), docs, row_bytes=96)
    )
    anchors = texts.selectExpr("node AS anchor", "text AS anchor_text")
    anchor_bytes = F.octet_length("anchor_text") + 32
    pairs = join_large_lookup(
        texts.filter("close"),
        anchors,
        ["anchor"],
        "inner",
        "merge",
        row_bytes=anchor_bytes,
    )
    columns = ("node", "anchor", "n_bytes")
    match_results = materialize(
        pairs.select(
            *columns, verify_pairs("text", "anchor_text").alias("linked")
        ).unionByName(
            nodes.filter("NOT close").select(
                *columns, F.expr("node = anchor").alias("linked")
            )
        )
    ).withColumn("family", F.xxhash64("anchor", "linked"))
    n_blocks = F.ceil(F.sum(F.col("n_bytes") + 4 * rule.n_hashes) / block_bytes).alias(
        "n_blocks"
    )
    large_clusters = materialize(
        match_results.groupBy("family").agg(n_blocks).filter("n_blocks > 1")
    )
    return join_lookup(match_results, large_clusters, "family", "left").select(
        "node",
        F.expr("if(linked, anchor, node)").alias("group"),
        F.xxhash64("family", F.pmod(F.xxhash64("node"), "n_blocks")).alias("block"),
    )


def _flag_distant_nodes(
    nodes: DataFrame, postings: DataFrame, docs: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Add ``distant_in``: the hot posting lists in which a node can skip comparison with other distant nodes.

    A node's unique shingles (``own``) appear in no other node of any hot list, so they add to a union but never to
    an intersection. A node is distant if it would miss the threshold even against a node that has all its other
    shingles and the same number of unique ones. Two distant nodes therefore never match. Nodes that joined an
    anchor's group are not flagged, since pairs within a group are already skipped.
    """
    rule = similarity.rule()
    group_roots = nodes.filter("group = node").select("node")
    group_counts = (
        join_lookup(postings, group_roots, "node", "left_semi").groupBy("key").count()
    )
    hot_lists = materialize(
        group_counts.filter(F.col("count") >= similarity.crowd_groups)
    )
    if hot_lists.isEmpty():
        return nodes.withColumn("distant_in", F.lit(None).cast("array<bigint>"))
    keys = F.collect_list("key").alias("distant_in")
    hot_nodes = materialize(
        nodes.join(
            join_lookup(postings, hot_lists, "key", "left_semi")
            .groupBy("node")
            .agg(keys),
            "node",
        )
    )
    shingles = text_udf(
        "array<bigint>",
        lambda: lambda texts: minhash.shingle_lists(texts, rule.shingle_words),
    )
    exploded = _join_texts(
        hot_nodes.select("node", "row"), docs, row_bytes=96
    ).withColumn("shingle", F.explode(shingles))
    shingle_counts = exploded.groupBy("shingle").agg(
        F.count("*").alias("n"), F.min("node").alias("node")
    )
    unique_counts = (
        shingle_counts.filter("n = 1").groupBy("node").agg(F.count("*").alias("own"))
    )
    can_match = rule.links(F.col("size") - F.col("own"), F.col("size"), F.col("size"))
    distant_nodes = (
        hot_nodes.filter("group = node").join(unique_counts, "node").filter(~can_match)
    )
    return materialize(
        nodes.join(distant_nodes.select("node", "distant_in"), "node", "left")
    )


def _build_tile_columns(source: Column, target: Column) -> dict[str, Column]:
    """Build the tile key (``low``, ``high``) and ``side`` for comparing two sets of nodes.

    The side is the node's set if the two sets differ, or its group if a set is compared with itself.
    """
    side = F.when(source == target, F.col("group")).otherwise(source)
    return {
        "low": F.least(source, target),
        "high": F.greatest(source, target),
        "side": side,
    }


def _find_candidate_blocks(
    postings: DataFrame, rule: minhash.MatchCriteria, segment_nodes: int
) -> DataFrame:
    """For each ``node``, find the blocks (``hosts``) containing a node of another group with enough collisions.

    A long posting list is split into segments: first the nodes outside its largest group, then that group.
    The former are compared with all segments, while segments of the largest group skip each other. Segments
    consist of whole blocks, so a node's candidates within a tile fall in only a few blocks.
    """
    list_stats = (
        postings.groupBy("key", "group")
        .count()
        .groupBy("key")
        .agg(F.max(F.struct("count", "group")).alias("main"), F.sum("count").alias("n"))
        .filter("main.count < n")
        .selectExpr(
            "key",
            f"if(n > {segment_nodes}, main.group, NULL) AS main",
            f"ceil((n - main.count) / {segment_nodes}) AS n_stray",
            f"if(n > {segment_nodes}, ceil(main.count / {segment_nodes}), 0) AS n_main",
        )
    )
    segment_sql = (
        "if(group <=> main, n_stray + pmod(block, n_main), pmod(block, n_stray))"
    )
    target_segments_sql = (
        "explode(sequence(0, n_stray - 1 + if(group <=> main, 0, n_main)))"
    )
    tiles = (
        join_lookup(postings, materialize(list_stats), "key", row_bytes=48)
        .select(
            "*",
            F.expr(segment_sql).alias("segment"),
            F.expr(target_segments_sql).alias("met"),
        )
        .withColumns(_build_tile_columns(F.col("segment"), F.col("met")))
        .groupBy("key", "low", "high")
        .agg(
            F.collect_list(
                F.struct("node", "side", "group", "block", "size", "tags")
            ).alias("members")
        )
    )

    def merge_postings(batches):
        for batch in batches:
            yield from minhash.merge_posting_lists(batch["members"], rule).to_batches()
        release_memory()

    # A node emits a block at most once per posting list, so the collected arrays stay proportional to block size.
    return (
        tiles.select("members")
        .mapInArrow(merge_postings, "block bigint, host bigint, nodes array<bigint>")
        .groupBy("block", "host")
        .agg(
            F.explode(F.array_distinct(F.flatten(F.collect_list("nodes")))).alias(
                "node"
            )
        )
        .groupBy("node")
        .agg(F.collect_list("host").alias("hosts"))
    )


def _confirm(visitors: DataFrame, rule: minhash.MatchCriteria) -> DataFrame:
    """Verify the candidates in ``visitors`` and return enough edges (``a``, ``b``) to connect all matching groups."""

    def build_edges(members: pa.Table) -> pa.Table:
        edges = minhash.build_spanning_forest(
            members.combine_chunks().to_batches()[0], rule
        )
        return pa.table(
            {
                name: pa.array([edge[i] for edge in edges], pa.int64())
                for i, name in enumerate("ab")
            }
        )

    tiles = visitors.withColumn("host", F.explode("hosts")).withColumns(
        _build_tile_columns(F.col("block"), F.col("host"))
    )
    tiles = tiles.select(
        "low", "high", "side", "group", "size", "tags", "text"
    ).groupBy("low", "high")
    return tiles.applyInArrow(build_edges, "a bigint, b bigint")


def _find_component_representatives(
    docs: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return each ``row`` key, its set ``size`` and its component's representative (``winner``, null for singletons)."""
    rule = similarity.rule()
    sketches = _compute_sketches(docs, rule)
    sets = _deduplicate_sets(sketches)
    postings = _prefix_postings(sets, rule)
    leaders = _find_candidate_leaders(postings)
    node_bytes = rule.n_hashes + 128
    nodes = materialize(
        sets.join(leaders, "node", "left_semi").select(
            "node", "first.row", "first.n_bytes", "size", "tags"
        )
    )
    assigned = materialize(
        _place(
            _select_anchors(leaders, nodes, rule), docs, rule, similarity.block_bytes
        ).join(nodes, "node")
    )
    flagged_bytes = node_bytes + 8 * F.zeroifnull(F.array_size("distant_in"))
    postings = join_lookup(
        postings,
        _flag_distant_nodes(assigned, postings, docs, similarity),
        "node",
        row_bytes=flagged_bytes,
    )
    postings = postings.withColumn(
        "group", F.expr(f"if(array_contains(distant_in, key), {_DISTANT}, group)")
    )
    candidate_blocks = _find_candidate_blocks(postings, rule, similarity.segment_nodes)
    edges = _confirm(
        _join_texts(
            assigned.join(candidate_blocks, "node"),
            docs,
            node_bytes + 8 * F.size("hosts"),
        ),
        rule,
    )
    groups = materialize(
        relabel(assigned.select("node", "group"), connected_components(edges), "group")
    )
    members = join_lookup(
        sets.select("node", "set_key", "first", "copies"), groups, "node", "left"
    )
    members = members.filter("group IS NOT NULL OR copies > 1").withColumn(
        "group", F.coalesce("group", "node")
    )
    representatives = materialize(
        members.groupBy("group").agg(F.min("first")["row"].alias("winner"))
    )
    by_set = materialize(
        join_lookup(members, representatives, "group", row_bytes=64).select(
            "set_key", "winner"
        )
    )
    return join_lookup(
        sketches.select("row", "size", "set_key"),
        by_set,
        "set_key",
        "left",
        row_bytes=80,
    )


def near_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles``, ``component_id`` and whether the two ids are equal (``kept``).

    ``component_id`` is the smallest id in the connected component, and is null only if all its ids are null.
    Rows are matched on text alone, so rows that share an id may be in different components. Null texts have no
    words, very long texts are not truncated, and empty input produces empty output. Other columns are ignored.
    """
    component_id = F.coalesce("winner", "row")["doc_id"]
    return _find_component_representatives(docs, similarity).select(
        "row.doc_id",
        F.col("size").alias("n_shingles"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("row.doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep exactly one unchanged row per component: the one with the smallest id, deduplicated if it repeats.

    Rows with no words never match, so they are all kept.
    """
    duplicates = (
        _find_component_representatives(docs, similarity)
        .filter("winner IS NOT NULL")
        .groupBy("row", F.expr("row = winner AS wins"))
    )
    duplicate_keys = materialize(
        duplicates.count().filter("NOT wins OR count > 1").drop("count")
    )
    rows = nest_doc_columns(docs, row=row_key())
    deduplicated = join_sparse(rows, duplicate_keys, "row", "left_anti", row_bytes=48)
    if not duplicate_keys.filter("wins").isEmpty():
        repeated = join_sparse(
            rows, duplicate_keys.filter("wins"), "row", "left_semi", row_bytes=48
        )
        deduplicated = deduplicated.unionByName(
            repeated.groupBy("row").agg(F.min_by("doc", F.to_json("doc")).alias("doc"))
        )
    return unnest_doc_columns(deduplicated)
