"""Genre flags for the 24-column catalogue layout."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Genre names, in the same order as the layout's flag columns.
GENRES = (
    "unknown",
    "Action",
    "Adventure",
    "Animation",
    "Childrens",
    "Comedy",
    "Crime",
    "Documentary",
    "Drama",
    "Fantasy",
    "FilmNoir",
    "Horror",
    "Musical",
    "Mystery",
    "Romance",
    "SciFi",
    "Thriller",
    "War",
    "Western",
)
GENRE_FLAGS = tuple(f"is_{genre.lower()}" for genre in GENRES)


def genres_from_flags() -> Column:
    """Return the ``|``-separated names of genres whose flag is 1, or ``unknown`` if there are none."""
    genre_exprs = ", ".join(
        f"if({flag} = 1, '{name}', null)" for flag, name in zip(GENRE_FLAGS, GENRES)
    )
    return F.expr(f"coalesce(nullif(concat_ws('|', {genre_exprs}), ''), 'unknown')")
