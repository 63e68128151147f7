"""DuckDB SQL reference queries for :mod:`matinee.plans.candidates`."""

from matinee.plans.ratings_sql import POPULARITY_RANK

_BEST_SCORES = """
(SELECT user_id, ranker, item_id, max(score) AS score FROM candidate_lists
 WHERE score IS NOT NULL GROUP BY ALL)
"""

SVD_SCORES = """
SELECT user_id, item_id,
       coalesce(list_inner_product(u.factors::DOUBLE[], i.factors::DOUBLE[]) + 3.4, 0) AS score,
       u.factors IS NOT NULL AS known_user
FROM (SELECT DISTINCT user_id, item_id FROM candidate_lists)
JOIN item_factors i USING (item_id) LEFT JOIN user_factors u USING (user_id)
"""

EXCLUDE_SEEN = """
SELECT DISTINCT user_id, ranker, slot, item_id, score
FROM candidate_lists ANTI JOIN ratings USING (user_id, item_id)
"""

MINMAX_PER_USER = f"""
SELECT *, CASE WHEN max(score) OVER w - min(score) OVER w < 1e-8 THEN 0
               ELSE (score - min(score) OVER w) / (max(score) OVER w - min(score) OVER w)
          END AS scaled
FROM {_BEST_SCORES} WINDOW w AS (PARTITION BY user_id, ranker)
"""

BLEND_SCORES = f"""
WITH scaled AS ({MINMAX_PER_USER})
SELECT user_id, item_id, a.scaled AS collab_scaled, b.scaled AS content_scaled,
       0.65 * coalesce(a.scaled, 0) + 0.35 * coalesce(b.scaled, 0) AS score
FROM (SELECT * FROM scaled WHERE ranker = 'collab') a
FULL JOIN (SELECT * FROM scaled WHERE ranker = 'content') b USING (user_id, item_id)
"""

ADD_POPULARITY_PRIOR = f"""
SELECT user_id, item_id, cold, if(cold AND pop_rank <= 5000, 0.1::DOUBLE / pop_rank, 0) AS prior,
       blended + prior AS score
FROM (
    SELECT user_id, item_id, score AS blended,
           user_id NOT IN (
               SELECT user_id FROM user_factors JOIN ratings r USING (user_id)
               WHERE r.item_id IS NOT NULL
           ) AS cold
    FROM ({BLEND_SCORES})
) LEFT JOIN ({POPULARITY_RANK}) USING (item_id)
"""

TOP_K_PER_USER = f"""
SELECT user_id, ranker,
       (row_number() OVER (PARTITION BY user_id, ranker ORDER BY score DESC, item_id))::INT AS rank,
       item_id, score
FROM {_BEST_SCORES} QUALIFY rank <= 10
"""

ATTACH_TITLES = """
SELECT DISTINCT user_id, ranker, slot, item_id, score, title
FROM candidate_lists JOIN movies USING (item_id)
"""

BACKFILL_POPULAR = f"""
SELECT user_id, ranker,
       (row_number() OVER (PARTITION BY user_id, ranker ORDER BY slot NULLS LAST, pop_rank))::INT
           AS rank,
       item_id, if(slot IS NULL, 'popular', 'ranker') AS origin
FROM (
    SELECT * FROM (SELECT user_id, ranker, item_id, min(slot) AS slot FROM candidate_lists GROUP BY ALL)
    FULL JOIN (
        SELECT * FROM (SELECT DISTINCT user_id, ranker FROM candidate_lists), ({POPULARITY_RANK})
    ) USING (user_id, ranker, item_id)
) ANTI JOIN ratings USING (user_id, item_id)
QUALIFY rank <= 10
"""

RERANK_CANDIDATES = f"""
SELECT user_id, rank, item_id, score, title FROM (
    SELECT *, (row_number() OVER (
               PARTITION BY user_id
               ORDER BY round(score, 9) DESC NULLS LAST, if(score IS NULL, pop_rank, 0), item_id
           ))::INT AS rank
    FROM (
        SELECT * FROM ({ADD_POPULARITY_PRIOR})
        FULL JOIN (
            SELECT * FROM (SELECT DISTINCT user_id FROM candidate_lists), ({POPULARITY_RANK})
        ) USING (user_id, item_id)
    ) ANTI JOIN ratings USING (user_id, item_id)
    QUALIFY rank <= 10
) JOIN movies USING (item_id)
"""
