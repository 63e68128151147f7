"""DuckDB SQL reference queries for :mod:`matinee.plans.datasets`."""

from matinee.functions.genres import GENRE_FLAGS, GENRES


def _genres_sql(flags: list[str]) -> str:
    names_sql = ", ".join(
        f"CASE WHEN {flag} = 1 THEN '{name}' END" for flag, name in zip(flags, GENRES)
    )
    return f"coalesce(nullif(concat_ws('|', {names_sql}), ''), 'unknown')"


def _split_fields_sql(file_name: str, separator: str) -> str:
    fields_sql = f"string_split(raw_line, {separator})"
    return f"(SELECT folder, {fields_sql} AS f FROM dataset_lines WHERE file_name = '{file_name}')"


def _is_integer_sql(field: str) -> str:
    return f"(regexp_full_match({field}, '-?[0-9]+') AND TRY_CAST({field} AS BIGINT) IS NOT NULL)"


def _parse_ratings_sql(file_name: str, separator: str) -> str:
    return f"""
SELECT folder, TRY_CAST(f[1] AS BIGINT) AS user_id, TRY_CAST(f[2] AS BIGINT) AS item_id,
       TRY_CAST(f[3] AS DOUBLE) AS rating, TRY_CAST(f[4] AS BIGINT) AS ts
FROM {_split_fields_sql(file_name, separator)}
WHERE len(f) = 4 AND regexp_full_match(f[3], '(-?[0-9]+([.][0-9]+)?)?')
  AND (f[1] = '' OR {_is_integer_sql("f[1]")})
  AND (f[2] = '' OR {_is_integer_sql("f[2]")})
  AND (f[4] = '' OR {_is_integer_sql("f[4]")})
"""


READ_RATINGS_COLON = _parse_ratings_sql("ratings.dat", "'::'")

READ_RATINGS_TAB = _parse_ratings_sql("u.data", "chr(9)")

READ_ITEMS_COLON = f"""
SELECT folder, TRY_CAST(f[1] AS BIGINT) AS item_id, nullif(f[2], '') AS title,
       nullif(f[3], '') AS genres
FROM {_split_fields_sql("movies.dat", "'::'")}
WHERE len(f) = 3 AND {_is_integer_sql("f[1]")}
"""

_FLAG_FIELDS = [f"f[{position}]" for position in range(6, 25)]
_FLAGS_ARE_VALID = " AND ".join(
    f"({flag} = '' OR {_is_integer_sql(flag)})" for flag in _FLAG_FIELDS
)

READ_ITEMS_WIDE = f"""
SELECT folder, TRY_CAST(f[1] AS BIGINT) AS item_id, nullif(f[2], '') AS title,
       {_genres_sql([f"TRY_CAST({flag} AS BIGINT)" for flag in _FLAG_FIELDS])} AS genres
FROM {_split_fields_sql("u.item", "'|'")}
WHERE len(f) = 24 AND {_is_integer_sql("f[1]")} AND {_FLAGS_ARE_VALID}
"""

LOAD_DATASET = f"""
WITH layouts AS (
    SELECT folder,
           CASE WHEN list_has_all(list(DISTINCT file_name), ['ratings.dat', 'movies.dat'])
                THEN 'colon'
                WHEN list_has_all(list(DISTINCT file_name), ['u.data', 'u.item']) THEN 'tab'
                ELSE 'missing' END AS layout
    FROM dataset_lines GROUP BY folder
), counted AS (
    SELECT folder, 'colon' AS layout, 'rating' AS kind FROM ({READ_RATINGS_COLON})
    UNION ALL SELECT folder, 'colon', 'item' FROM ({READ_ITEMS_COLON})
    UNION ALL SELECT folder, 'tab', 'rating' FROM ({READ_RATINGS_TAB})
    UNION ALL SELECT folder, 'tab', 'item' FROM ({READ_ITEMS_WIDE})
    UNION ALL SELECT folder, if(file_name LIKE 'u.%', 'tab', 'colon'), 'line' FROM dataset_lines
    WHERE raw_line <> '' AND file_name IN ('ratings.dat', 'movies.dat', 'u.data', 'u.item')
)
SELECT folder, layout, count(*) FILTER (kind = 'rating') AS n_ratings,
       count(*) FILTER (kind = 'item') AS n_items,
       count(*) FILTER (kind = 'line') - n_ratings - n_items AS n_rejected
FROM layouts LEFT JOIN counted USING (folder, layout) GROUP BY folder, layout
"""

GENRES_FROM_FLAGS = f"SELECT item_id, title, {_genres_sql(list(GENRE_FLAGS))} AS genres FROM movies_wide"
