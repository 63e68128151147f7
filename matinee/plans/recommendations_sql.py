"""DuckDB SQL reference queries for :mod:`matinee.plans.recommendations`.

These brute-force queries cross join every list with every item, so they are only suitable for
small tables.
"""

from matinee.plans.ratings_sql import (
    HAS_IDS,
    HOLDOUT_SPLIT,
    popularity_sql,
    recent_items_sql,
)
from matinee.plans.text_sql import TFIDF_VECTORS

TRAIN_ROWS = f"(SELECT * FROM ({HOLDOUT_SPLIT}) WHERE split_name = 'train')"


def user_tables_sql(users: str, ratings: str) -> str:
    """Build the ``lists``, ``history`` and ``seen`` CTEs for the given users from their ratings."""
    return f"""
lists AS (
    SELECT DISTINCT user_id AS list_id, user_id, 10 AS k FROM {users} WHERE user_id IS NOT NULL
),
history AS (
    SELECT user_id AS list_id, item_id FROM {ratings}
    WHERE {HAS_IDS} AND user_id IN (SELECT user_id FROM lists)
),
seen AS (SELECT * FROM history)
"""


_REQUESTS = """
lists AS (SELECT request_id AS list_id, user_id, coalesce(k, 10) AS k FROM rec_requests),
history AS (
    SELECT * FROM (SELECT request_id AS list_id, unnest(history_ids) AS item_id FROM rec_requests)
    WHERE item_id IS NOT NULL
),
seen AS (SELECT request_id AS list_id, unnest(seen_ids) AS item_id FROM rec_requests)
"""

_SCALED = """
CASE WHEN max(score) OVER w - min(score) OVER w < 1e-8 THEN 0
     ELSE (score - min(score) OVER w) / (max(score) OVER w - min(score) OVER w) END
"""


def ranked_lists_sql(
    audience_ctes: str,
    model: str,
    ratings: str = "ratings",
    content_pct: int = 35,
    more: str = "",
) -> str:
    """Build the top-k query for a model: ``popular``, ``content``, ``svd`` or ``hybrid``.

    The query returns ``list_id, rank, item_id, score, pop_rank, cold`` plus any extra columns in ``more``.
    """
    return f"""
WITH {audience_ctes},
vectors AS ({TFIDF_VECTORS}),
popularity AS ({popularity_sql(ratings)}),
flagged AS (
    SELECT *, list_id NOT IN (SELECT list_id FROM history)
              OR coalesce(user_id NOT IN (SELECT user_id FROM user_factors), true) AS cold
    FROM lists
),
profiles AS (
    SELECT list_id, term, sum(weight / n) AS taste
    FROM (
        SELECT list_id, item_id, count(*) OVER (PARTITION BY list_id) AS n
        FROM history JOIN movies USING (item_id)
    ) JOIN vectors USING (item_id) GROUP BY ALL
),
content AS (
    SELECT list_id, item_id, sum(product) AS score, NULL::BIGINT AS pop_rank FROM (
        SELECT list_id, item_id, taste * weight AS product FROM profiles JOIN vectors USING (term)
        UNION ALL SELECT list_id, item_id, 0 FROM lists, movies
    ) GROUP BY list_id, item_id
),
svd AS (
    SELECT list_id, item_id, coalesce(array_inner_product(u.vector, i.vector) + 3.4, 0) AS score,
           NULL::BIGINT AS pop_rank
    FROM (
        SELECT list_id, factors::DOUBLE[50] AS vector
        FROM lists LEFT JOIN user_factors USING (user_id)
    ) u, (SELECT item_id, factors::DOUBLE[50] AS vector FROM item_factors) i
),
popular AS (SELECT list_id, item_id, NULL::DOUBLE AS score, pop_rank FROM lists, popularity),
hybrid AS (
    SELECT list_id, item_id, sum(part) AS score,
           if(sum(part) IS NULL, min(padding), NULL) AS pop_rank,
           sum(part * (side = 'content')::INT) AS content_part,
           sum(part * (side = 'factor')::INT) AS factor_part,
           sum(part * (side = 'prior')::INT) AS prior_part
    FROM (
        SELECT list_id, item_id, {content_pct} / 100 * {_SCALED} AS part, NULL AS padding, 'content' AS side
        FROM content WINDOW w AS (PARTITION BY list_id)
        UNION ALL SELECT * FROM (
            SELECT list_id, item_id, (1 - {content_pct} / 100) * {_SCALED}, NULL, 'factor'
            FROM svd JOIN flagged USING (list_id) WHERE NOT cold WINDOW w AS (PARTITION BY list_id)
        )
        UNION ALL SELECT list_id, item_id, 0.1::DOUBLE / pop_rank, NULL, 'prior'
        FROM popular JOIN flagged USING (list_id) JOIN movies USING (item_id)
        WHERE cold AND pop_rank <= 5000
        UNION ALL SELECT *, 'padding' FROM popular
    ) GROUP BY list_id, item_id
)
SELECT list_id,
       (row_number() OVER (
           PARTITION BY list_id ORDER BY round(score, 9) DESC NULLS LAST, pop_rank, item_id
       ))::INT AS rank,
       item_id, score, pop_rank, cold, {more}
FROM {model} ANTI JOIN seen USING (list_id, item_id) JOIN flagged USING (list_id)
QUALIFY rank <= k
"""


_ALL_USERS = user_tables_sql("ratings", "ratings")
_BY_USER = "SELECT list_id AS user_id, rank, item_id"

RECOMMEND_POPULAR = (
    f"{_BY_USER}, pop_rank FROM ({ranked_lists_sql(_ALL_USERS, 'popular')})"
)

RECOMMEND_CONTENT = (
    f"{_BY_USER}, score FROM ({ranked_lists_sql(_ALL_USERS, 'content')})"
)

RECOMMEND_SVD = f"{_BY_USER}, score FROM ({ranked_lists_sql(_ALL_USERS, 'svd')})"

RECOMMEND_HYBRID = f"""
SELECT list_id AS request_id, rank, item_id, score, cold FROM ({ranked_lists_sql(_REQUESTS, "hybrid")})
"""

_NEWCOMERS = "(SELECT DISTINCT * FROM rating_feed ANTI JOIN ratings USING (user_id))"

# Treat all new users as cold-start, even those who have stored factors.
RECOMMEND_NEW_USERS = f"""
WITH user_factors AS (SELECT 0 AS user_id, []::FLOAT[] AS factors LIMIT 0)
{_BY_USER}, score FROM ({ranked_lists_sql(user_tables_sql(_NEWCOMERS, _NEWCOMERS), "hybrid")})
"""


def _served_recommendations_sql(users: str) -> str:
    return f"""
WITH train AS {TRAIN_ROWS}
SELECT user_id, section, rank, item_id, title FROM (
    {_BY_USER}, 'recommended' AS section
    FROM ({ranked_lists_sql(user_tables_sql(users, "train"), "hybrid", "train")})
    UNION ALL SELECT user_id, rank, item_id, 'recent' FROM ({recent_items_sql("train")})
    WHERE user_id IN (SELECT user_id FROM {users})
) JOIN movies USING (item_id)
"""


SERVE_RECOMMENDATIONS = _served_recommendations_sql("train")

SERVE_CHOSEN_USERS = _served_recommendations_sql("rec_requests")

_PARTS = "content_part, factor_part, prior_part"

EXPLAIN_RECOMMENDATIONS = f"""
WITH train AS {TRAIN_ROWS},
served AS MATERIALIZED (
    {_BY_USER}, {_PARTS} FROM ({ranked_lists_sql(user_tables_sql("train", "train"), "hybrid", "train", more=_PARTS)})
),
weights AS MATERIALIZED ({TFIDF_VECTORS}),
reasons AS (
    SELECT user_id, offered.item_id, watched.item_id AS because_item_id,
           sum(offered.weight * watched.weight) AS similarity
    FROM (FROM served JOIN weights USING (item_id)) offered
    JOIN (SELECT DISTINCT user_id, item_id, term, weight FROM train JOIN weights USING (item_id)) watched
        USING (user_id, term)
    GROUP BY user_id, offered.item_id, watched.item_id
    QUALIFY row_number() OVER (
        PARTITION BY user_id, offered.item_id ORDER BY round(similarity, 9) DESC, because_item_id
    ) = 1
)
FROM served LEFT JOIN reasons USING (user_id, item_id)
"""

FOLD_IN_USERS = """
SELECT user_id, component::INT AS component, round(sum((rating - 3.4) * entry), 9) AS factor,
       count(*) AS n_items
FROM (
    SELECT user_id, rating, generate_subscripts(factors, 1) AS component,
           unnest(factors)::DOUBLE AS entry
    FROM (
        SELECT * FROM rating_feed ANTI JOIN user_factors USING (user_id)
        WHERE user_id IS NOT NULL AND rating IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY user_id, item_id ORDER BY ts DESC NULLS LAST, rating DESC
        ) = 1
    ) JOIN item_factors USING (item_id)
) GROUP BY user_id, component
"""
