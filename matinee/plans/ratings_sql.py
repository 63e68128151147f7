"""DuckDB SQL reference queries for :mod:`matinee.plans.ratings`."""

HAS_IDS = "user_id IS NOT NULL AND item_id IS NOT NULL"
IS_COMPLETE = f"{HAS_IDS} AND rating IS NOT NULL"
_RECENCY_RANK = "row_number() OVER (PARTITION BY user_id, item_id ORDER BY ts DESC NULLS LAST, rating DESC)"


def popularity_sql(relation: str) -> str:
    """Build a query that ranks the items in a table or parenthesised subquery by popularity."""
    return f"""
SELECT item_id, count(rating) AS cnt, avg(rating) AS avg_rating,
       row_number() OVER (ORDER BY cnt DESC, round(avg_rating, 9) DESC, item_id) AS pop_rank
FROM {relation} WHERE item_id IS NOT NULL GROUP BY item_id
"""


VALIDATE_RATINGS = f"""
WITH labelled AS (
    SELECT user_id, item_id,
           CASE WHEN user_id IS NULL THEN 'null_user' WHEN item_id IS NULL THEN 'null_item'
                ELSE 'null_rating' END AS status
    FROM ratings WHERE NOT ({IS_COMPLETE})
    UNION ALL
    SELECT user_id, item_id,
           CASE WHEN {_RECENCY_RANK} > 1 THEN 'superseded'
                WHEN item_id IN (SELECT item_id FROM movies) THEN 'ok' ELSE 'uncatalogued' END
    FROM ratings WHERE {IS_COMPLETE}
)
SELECT status, count(*) AS n_rows, count(DISTINCT user_id) AS n_users,
       count(DISTINCT item_id) AS n_items
FROM labelled GROUP BY status
"""

UPSERT_RATINGS = f"""
WITH earlier AS (SELECT * FROM ratings WHERE {IS_COMPLETE} QUALIFY {_RECENCY_RANK} = 1),
everything AS (
    SELECT user_id, item_id, rating, ts FROM ratings
    UNION ALL SELECT user_id, item_id, rating, ts FROM rating_feed
),
later AS (SELECT * FROM everything WHERE {IS_COMPLETE} QUALIFY {_RECENCY_RANK} = 1)
SELECT l.*, CASE WHEN e.rating IS NULL THEN 'inserted'
                 WHEN e.rating = l.rating AND e.ts IS NOT DISTINCT FROM l.ts THEN 'kept'
                 ELSE 'updated' END AS outcome
FROM later l LEFT JOIN earlier e USING (user_id, item_id)
"""

KEEP_ACTIVE_USERS = """
SELECT user_id, item_id, rating, ts FROM ratings
WHERE user_id IN (SELECT user_id FROM ratings GROUP BY user_id HAVING count(item_id) >= 10)
"""

SHUFFLE_WITHIN_USER = f"""
SELECT user_id, item_id, rating, ts,
       row_number() OVER (
           PARTITION BY user_id
           ORDER BY md5('42:' || user_id || ':' || item_id), ts NULLS FIRST, rating NULLS FIRST
       ) AS pos,
       count(*) OVER (PARTITION BY user_id) AS n_rows
FROM ratings WHERE {HAS_IDS}
"""

HOLDOUT_SPLIT = f"""
SELECT user_id, pos, item_id, rating, ts,
       if(pos <= greatest(1, floor(0.2::DOUBLE * n_rows)), 'test', 'train') AS split_name
FROM ({SHUFFLE_WITHIN_USER}) WHERE n_rows >= 10
"""

USER_SEEN_RELEVANT = f"""
SELECT user_id, item_id, bool_or(split_name = 'train') AS seen,
       bool_or(split_name = 'test') AS relevant
FROM ({HOLDOUT_SPLIT}) GROUP BY user_id, item_id
"""

CENTER_RATINGS = f"""
SELECT user_id, item_id, rating - avg(rating) OVER () AS centered,
       avg(rating) OVER () AS global_mean
FROM ratings WHERE {IS_COMPLETE} QUALIFY {_RECENCY_RANK} = 1
"""

USER_HISTORY = f"""
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY ts NULLS FIRST, item_id) AS pos,
       item_id, ts, count(*) OVER (PARTITION BY user_id) AS history_length
FROM ratings WHERE {HAS_IDS}
"""


def recent_items_sql(relation: str) -> str:
    """Build a query for each user's five most recent rows in a table or parenthesised subquery."""
    return f"""
SELECT user_id,
       (row_number() OVER (PARTITION BY user_id ORDER BY ts DESC NULLS LAST, item_id))::INT AS rank,
       item_id, ts
FROM {relation} WHERE {HAS_IDS} QUALIFY rank <= 5
"""


RECENT_ITEMS = recent_items_sql("ratings")

POPULARITY_RANK = popularity_sql("ratings")

FLAG_COLD_USERS = """
SELECT user_id, (SELECT count(item_id) FROM ratings r WHERE r.user_id = u.user_id) AS n_history,
       user_id IN (SELECT user_id FROM user_factors) AS in_model,
       user_id NOT IN (
           SELECT user_id FROM user_factors JOIN ratings USING (user_id) WHERE item_id IS NOT NULL
       ) AS cold
FROM (
    SELECT user_id FROM ratings UNION SELECT user_id FROM rating_feed
    UNION SELECT user_id FROM user_factors
) u WHERE user_id IS NOT NULL
"""
