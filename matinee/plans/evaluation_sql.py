"""DuckDB SQL reference queries for :mod:`matinee.plans.evaluation`."""

from matinee.plans.ratings_sql import HAS_IDS, HOLDOUT_SPLIT
from matinee.plans.recommendations_sql import (
    TRAIN_ROWS,
    ranked_lists_sql,
    user_tables_sql,
)

_LOGGED_LISTS = """
(SELECT user_id, ranker AS label, item_id,
        (row_number() OVER (PARTITION BY user_id, ranker ORDER BY min(slot)))::INT AS rank
 FROM candidate_lists GROUP BY user_id, ranker, item_id)
"""
_RANKERS = "(SELECT DISTINCT ranker AS label FROM candidate_lists)"
_MEAN_METRICS = """
count(user_id) AS users_evaluated, coalesce(avg(precision_at_k), 0) AS precision_at_k,
coalesce(avg(recall_at_k), 0) AS recall_at_k, coalesce(avg(ndcg_at_k), 0) AS ndcg_at_k,
coalesce(avg(ap_at_k), 0) AS map_at_k
"""


def _mark_hits_sql(lists: str, ground_truth: str) -> str:
    return f"""
SELECT user_id, label, rank, item_id, coalesce(found, false) AS hit,
       count(found) OVER (PARTITION BY user_id, label ORDER BY rank) AS hits_so_far
FROM {lists}
LEFT JOIN (SELECT DISTINCT user_id, item_id, true AS found FROM {ground_truth}) USING (user_id, item_id)
"""


def _user_metrics_sql(lists: str, labels: str, ground_truth: str, k: int = 10) -> str:
    return f"""
SELECT label, user_id, n_relevant, count(rank) AS hits, hits / {k} AS precision_at_k,
       hits / n_relevant AS recall_at_k, coalesce(sum(1 / log2(rank + 1)), 0) AS dcg_at_k,
       dcg_at_k / any_value(ideal) AS ndcg_at_k,
       coalesce(sum(hits_so_far / rank), 0) / least({k}, n_relevant) AS ap_at_k
FROM (
    SELECT *, list_sum([1 / log2(r + 2) FOR r IN range(least({k}, n_relevant))]) AS ideal
    FROM {labels}, (
        SELECT user_id, count(DISTINCT item_id) AS n_relevant FROM {ground_truth}
        WHERE {HAS_IDS} GROUP BY user_id
    )
)
LEFT JOIN (SELECT * FROM ({_mark_hits_sql(lists, ground_truth)}) WHERE hit AND rank <= {k}) USING (label, user_id)
GROUP BY label, user_id, n_relevant
"""


def _mean_metrics_sql(recommendations_query: str, ground_truth: str) -> str:
    lists = f"(SELECT list_id AS user_id, 0 AS label, rank, item_id FROM ({recommendations_query}))"
    return f"{_MEAN_METRICS} FROM ({_user_metrics_sql(lists, '(SELECT 0 AS label)', ground_truth)})"


def _feed_metrics_sql(model: str, content_pct: int = 35) -> str:
    lists = ranked_lists_sql(
        user_tables_sql("rating_feed", "ratings"), model, content_pct=content_pct
    )
    return _mean_metrics_sql(lists, "rating_feed")


MARK_HITS = f"SELECT * RENAME (label AS ranker) FROM ({_mark_hits_sql(_LOGGED_LISTS, 'rating_feed')})"

USER_RANKING_METRICS = f"""
SELECT * RENAME (label AS ranker) FROM ({_user_metrics_sql(_LOGGED_LISTS, _RANKERS, "rating_feed")})
"""

EVALUATE_RANKING = " UNION ALL ".join(f"""
SELECT label AS ranker, {k} AS k, {_MEAN_METRICS}
FROM {_RANKERS} LEFT JOIN ({_user_metrics_sql(_LOGGED_LISTS, _RANKERS, "rating_feed", k)}) USING (label)
GROUP BY label
""" for k in (5, 10, 20))

RANKING_BY_ACTIVITY = f"""
SELECT *, row_number() OVER (PARTITION BY ranker ORDER BY round(ndcg_at_k, 9), segment) = 1
              AS is_worst
FROM (
    SELECT ranker, CASE WHEN n >= 10 THEN 'active' WHEN n >= 1 THEN 'sparse' ELSE 'new' END
               AS segment, {_MEAN_METRICS}
    FROM ({USER_RANKING_METRICS})
    LEFT JOIN (SELECT user_id, count(item_id) AS n FROM ratings GROUP BY user_id) USING (user_id)
    GROUP BY ranker, segment
)
"""

EVALUATE_POPULARITY = f"""
WITH train AS {TRAIN_ROWS}, test AS (SELECT * FROM ({HOLDOUT_SPLIT}) WHERE split_name = 'test')
SELECT 10 AS k, {_mean_metrics_sql(ranked_lists_sql(user_tables_sql("test", "train"), "popular", "train"), "test")}
"""

COMPARE_RECOMMENDERS = " UNION ALL ".join(
    f"SELECT '{model}' AS model, {_feed_metrics_sql(model)}"
    for model in ("popular", "content", "svd", "hybrid")
)

HYBRID_WEIGHT_SWEEP = " UNION ALL ".join(
    f"SELECT {pct} AS content_pct, {_feed_metrics_sql('hybrid', pct)}"
    for pct in (0, 20, 35, 50, 80, 100)
)
