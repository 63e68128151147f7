"""DuckDB SQL equivalents of the :mod:`matinee.plans.text` plans."""

from matinee.plans.datasets_sql import GENRES_FROM_FLAGS

_ARCHIVE = f"({GENRES_FROM_FLAGS})"


def _tokens_sql(items_table: str) -> str:
    return rf"""
SELECT item_id, item_text,
       list_filter(
           regexp_extract_all(lower(item_text), '[\p{{L}}\p{{N}}_]{{2,}}'),
           lambda token: NOT list_contains(stopped, token)
       ) AS tokens
FROM (
    SELECT item_id, coalesce(title, '') || ' ' || coalesce(genres, '') AS item_text,
           (SELECT coalesce(list(word), []) FROM stop_words) AS stopped
    FROM {items_table}
)
"""


def _ngrams_sql(items_table: str) -> str:
    return f"""
SELECT item_id, term, count(*) AS tf FROM (
    SELECT item_id, unnest([tokens[i], tokens[i] || ' ' || tokens[i + 1]]) AS term
    FROM (SELECT item_id, tokens, generate_subscripts(tokens, 1) AS i FROM ({_tokens_sql(items_table)}))
) WHERE term IS NOT NULL GROUP BY item_id, term
"""


def _vocabulary(items_table: str) -> str:
    return f"""
SELECT term, sum(tf)::BIGINT AS corpus_tf, count(*) AS df,
       ln((1 + (SELECT count(*) FROM {items_table})) / (1 + count(*))) + 1 AS idf
FROM ({_ngrams_sql(items_table)}) GROUP BY term ORDER BY corpus_tf DESC, term LIMIT 5000
"""


def _vectors_sql(items_table: str, corpus_table: str) -> str:
    return f"""
SELECT item_id, term, idf,
       tf * idf / sqrt(sum((tf * idf) ^ 2) OVER (PARTITION BY item_id)) AS weight
FROM ({_ngrams_sql(items_table)}) JOIN ({_vocabulary(corpus_table)}) USING (term)
"""


ITEM_TOKENS = _tokens_sql("movies")

ITEM_NGRAMS = _ngrams_sql("movies")

BUILD_VOCABULARY = _vocabulary("movies")

TFIDF_VECTORS = (
    f"SELECT item_id, term, weight FROM ({_vectors_sql('movies', 'movies')})"
)

FIT_CONTENT_WIDE = _vectors_sql(_ARCHIVE, _ARCHIVE)

USER_PROFILES = f"""
SELECT user_id, term, sum(weight / n) AS weight
FROM (
    SELECT user_id, item_id, count(*) OVER (PARTITION BY user_id) AS n
    FROM ratings JOIN movies USING (item_id) WHERE user_id IS NOT NULL
) JOIN ({TFIDF_VECTORS}) USING (item_id) GROUP BY user_id, term
"""

CONTENT_SCORES = f"""
SELECT user_id, item_id, coalesce(sum(v.weight * p.weight), 0) AS score
FROM (SELECT DISTINCT user_id, item_id FROM candidate_lists JOIN movies USING (item_id))
LEFT JOIN ({TFIDF_VECTORS}) v USING (item_id)
LEFT JOIN ({USER_PROFILES}) p USING (user_id, term)
GROUP BY user_id, item_id
"""

_TOP_TEN_NEIGHBORS = """
SELECT item_id,
       (row_number() OVER (PARTITION BY item_id ORDER BY round(score, 9) DESC, neighbor_id))::INT
           AS rank,
       neighbor_id, score
FROM (SELECT item_id, neighbor_id, sum(product) AS score FROM products GROUP BY ALL)
QUALIFY rank <= 10
"""

# Zero-score ties are broken by lowest ID, so the 11 lowest IDs can pad any top ten after excluding the item itself.
SIMILAR_ITEMS = f"""
WITH vectors AS ({TFIDF_VECTORS}), products AS (
    SELECT * FROM (
        SELECT a.item_id, b.item_id AS neighbor_id, a.weight * b.weight AS product
        FROM vectors a JOIN vectors b USING (term)
        UNION ALL SELECT item_id, unnest((SELECT min(item_id, 11) FROM movies)), 0 FROM movies
    ) WHERE item_id <> neighbor_id
) {_TOP_TEN_NEIGHBORS}
"""

MATCH_NEW_ITEMS = f"""
WITH products AS (
    SELECT a.item_id, b.item_id AS neighbor_id, a.weight * b.weight AS product
    FROM ({_vectors_sql(_ARCHIVE, "movies")}) a JOIN ({TFIDF_VECTORS}) b USING (term)
) {_TOP_TEN_NEIGHBORS}
"""
