"""Metrics for evaluating ranked lists (``user_id, rank, item_id``) against users' later interactions.

``ground_truth`` is any DataFrame with ``user_id`` and ``item_id``; each distinct pair in it is
relevant, regardless of rating. ``by`` names the columns that distinguish multiple lists for the same
user, such as a ranker or a model setting. ``labels`` are the values of such a column that the results
must cover, given either as a short sequence or as a DataFrame containing them.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matinee.functions import ranking
from matinee.functions.scores import round_for_ranking
from matinee.operators import skew
from matinee.operators.ratings import USER_ITEM_KEYS, distinct_pairs, history_sizes
from matinee.sources.scratch import checkpoint, measured
from matinee.sources.tables import to_ddl, create_local_table

# Maps each per-user metric column to the column name of its mean over users.
MEAN_METRIC_ALIASES = {
    "precision_at_k": "precision_at_k",
    "recall_at_k": "recall_at_k",
    "ndcg_at_k": "ndcg_at_k",
    "ap_at_k": "map_at_k",
}


def mark_hits(
    entries: DataFrame,
    ground_truth: DataFrame,
    order_by: Sequence[str] = ("rank",),
    by: Sequence[str] = (),
    hot_keys: skew.HotKeys | None = None,
) -> DataFrame:
    """Rank each list's entries by ``order_by``, and add a ``hit`` flag and its running total ``hits_so_far``."""
    keys = ["user_id", *by]
    hot_keys = skew.find_hot_keys(entries, keys) if hot_keys is None else hot_keys
    relevant_pairs = distinct_pairs(ground_truth).withColumn("hit", F.lit(True))
    flagged_df = entries.join(relevant_pairs, USER_ITEM_KEYS, "left").fillna(
        False, ["hit"]
    )
    running_sums = {"hits_so_far": F.col("hit").cast("int")}
    ranked_df = skew.with_row_number(
        flagged_df, keys, order_by, "place", sums=running_sums, hot=hot_keys
    )
    return ranked_df.selectExpr(
        *keys, "int(place) AS rank", "item_id", "hit", "hits_so_far"
    )


def _count_relevant_items(ground_truth: DataFrame) -> DataFrame:
    return (
        distinct_pairs(ground_truth)
        .groupBy("user_id")
        .agg(F.count("*").alias("n_relevant"))
    )


def _collect_hit_ranks(
    lists: DataFrame, ground_truth: DataFrame, k: int, by: Sequence[str]
) -> DataFrame:
    """Collect the sorted ranks of each list's hits in the top ``k``, omitting lists with no hits."""
    hits = lists.filter(F.col("rank") <= k).join(
        distinct_pairs(ground_truth), USER_ITEM_KEYS, "left_semi"
    )
    return hits.groupBy("user_id", *by).agg(
        F.expr("sort_array(collect_list(rank)) AS hit_ranks")
    )


def _with_metrics(user_hits: DataFrame, ks: Sequence[int]) -> DataFrame:
    """Explode each row by cut-off ``k`` and compute its metrics from ``hit_ranks`` and ``n_relevant``."""
    skew.validate_k(min(ks))
    hits_at_k = user_hits.withColumn("k", F.explode(F.lit(list(ks)))).withColumn(
        "hit_ranks", F.expr("filter(coalesce(hit_ranks, array()), rank -> rank <= k)")
    )
    hit_ranks = F.col("hit_ranks")
    max_hits = F.expr("least(k, n_relevant)")
    dcg = ranking.dcg(hit_ranks)
    return hits_at_k.withColumns(
        {
            "hits": F.expr("bigint(size(hit_ranks))"),
            "precision_at_k": F.expr("size(hit_ranks) / k"),
            "recall_at_k": F.expr("size(hit_ranks) / n_relevant"),
            "dcg_at_k": dcg,
            "ndcg_at_k": dcg / ranking.ideal_dcg(max_hits, max(ks)),
            "ap_at_k": ranking.precision_sum(hit_ranks) / max_hits,
        }
    ).drop("hit_ranks")


def user_metrics(
    lists: DataFrame,
    ground_truth: DataFrame,
    k: int = 10,
    by: str | None = None,
    labels: Sequence | DataFrame = (),
) -> DataFrame:
    """Compute precision, recall, DCG, NDCG and average precision for every user with relevant items.

    If ``by`` is set, each user gets one row per value in ``labels``. A missing list scores 0.
    """
    keys = [by] if by else []
    users = _count_relevant_items(ground_truth)
    if by:
        numbered_labels, n_labels = measured(
            skew.with_row_number(_create_label_df(lists, by, labels), [], [by], "_nth"),
            "count(*)",
        )
        replicated_users = users.withColumn(
            "_nth", F.expr(f"explode(sequence(1L, {n_labels}L))")
        )
        users = skew.join_lookup(
            replicated_users,
            numbered_labels,
            "_nth",
            row_bytes=F.octet_length(F.col(by).cast("string")) + 32,
        )
    metrics_df = _with_metrics(
        users.join(
            _collect_hit_ranks(lists, ground_truth, k, keys), ["user_id", *keys], "left"
        ),
        [k],
    )
    metric_cols = [
        "hits",
        "precision_at_k",
        "recall_at_k",
        "dcg_at_k",
        "ndcg_at_k",
        "ap_at_k",
    ]
    return metrics_df.select(*keys, "user_id", "n_relevant", *metric_cols)


def _create_label_df(
    lists: DataFrame, by: str, labels: Sequence | DataFrame
) -> DataFrame:
    if isinstance(labels, DataFrame):
        return checkpoint(labels.select(by).dropna().distinct())
    return create_local_table(
        lists.sparkSession, list(zip(labels)), to_ddl({by: dict(lists.dtypes)[by]})
    )


def evaluate_lists(
    lists: DataFrame,
    ground_truth: DataFrame,
    ks: Sequence[int] = (10,),
    by: str | None = None,
    labels: Sequence | DataFrame = (),
) -> DataFrame:
    """Compute mean precision, recall, NDCG and average precision over all users with relevant items.

    Returns one row per cut-off and label, with zeros if there are no users. Only lists with a hit
    contribute to the sums, so all others are filtered out before aggregation.
    """
    keys = [by] if by else []
    relevant_counts = _count_relevant_items(ground_truth)
    metrics_df = _with_metrics(
        _collect_hit_ranks(lists, ground_truth, max(ks), keys).join(
            relevant_counts, "user_id"
        ),
        ks,
    )
    user_counts = relevant_counts.agg(F.count("*").alias("users"))
    if by:
        user_counts = _create_label_df(lists, by, labels).withColumn(
            "users", user_counts.scalar()
        )
    user_counts = user_counts.withColumn("k", F.explode(F.lit(list(ks))))
    mean_exprs = (
        F.expr(f"coalesce(try_divide(sum({metric}), max(users)), 0D) AS {alias}")
        for metric, alias in MEAN_METRIC_ALIASES.items()
    )
    return (
        user_counts.unionByName(
            metrics_df.select(*keys, "k", *MEAN_METRIC_ALIASES),
            allowMissingColumns=True,
        )
        .groupBy(*keys, "k")
        .agg(F.max("users").alias("users_evaluated"), *mean_exprs)
        .filter("users_evaluated IS NOT NULL")
    )


def metrics_by_activity(
    per_user_metrics: DataFrame, history: DataFrame, by: str, min_interactions: int = 10
) -> DataFrame:
    """Average :func:`user_metrics` by segment (new, sparse, active), flagging the one with the lowest NDCG."""
    segment = F.expr(
        f"CASE WHEN n_history >= {min_interactions} THEN 'active' WHEN n_history > 0 THEN 'sparse' "
        "ELSE 'new' END AS segment"
    )
    ndcg_window = Window.partitionBy(by).orderBy(
        round_for_ranking("ndcg_at_k"), "segment"
    )
    return (
        per_user_metrics.join(history_sizes(history), "user_id", "left")
        .groupBy(by, segment)
        .agg(
            F.count("*").alias("users_evaluated"),
            *(
                F.avg(metric).alias(alias)
                for metric, alias in MEAN_METRIC_ALIASES.items()
            ),
        )
        .withColumn("is_worst", F.row_number().over(ndcg_window) == 1)
    )
