"""Small synthetic datasets with the edge cases found in real data."""

import numpy as np

from matinee.sources.tables import SCHEMAS, to_ddl

RATINGS, MOVIES, SESSIONS = (
    to_ddl(SCHEMAS[name]) for name in ("ratings", "movies", "qoe_sessions")
)
REQUEST_SCHEMA = "request_id bigint, user_id bigint, k int, history_ids array<bigint>, seen_ids array<bigint>"

# Item 5 has no ratings, and item 9 is rated but missing from the catalogue.
SAMPLE_MOVIES = [
    (1, "Red Planet (1990)", "Action|Sci-Fi"),
    (2, "The Red River (1990)", "Western"),
    (3, "Blue Planet (2001)", "Documentary"),
    (4, "Café Noir (2001)", "Drama"),
    (5, "Blue River (1985)", None),
]
SAMPLE_RATINGS = [
    (1, 1, 5.0, 1),
    (1, 2, 3.0, 2),
    (2, 1, 4.0, 3),
    (2, 3, 5.0, 4),
    (2, 4, 1.0, 5),
    (3, 2, 2.0, 6),
    (3, 3, 4.0, 7),
    (3, 9, 3.0, 8),
    (4, 1, 2.0, 9),
    (4, 4, 4.0, 10),
]


def generate_ratings(
    n_rows: int = 600, n_users: int = 25, n_items: int = 40, seed: int = 0
) -> list[tuple]:
    """Generate skewed ratings (user 1 has a third of the rows) with nulls, duplicates and very large IDs."""
    rng = np.random.default_rng(seed)
    rows = []
    for _ in range(n_rows):
        user = 1 if rng.random() < 1 / 3 else 2**40 + int(rng.integers(n_users))
        row = (
            user,
            int(n_items * rng.random() ** 1.5),
            float(rng.integers(1, 6)),
            int(rng.integers(50)),
        )
        rows.append(tuple(None if rng.random() < 0.03 else value for value in row))
    return rows + rows[:20]


def generate_catalogue(n_items: int = 36, seed: int = 0) -> list[tuple]:
    """Generate movies with overlapping terms, including two with identical text and two with no valid tokens."""
    rng = np.random.default_rng(seed)
    words = "red blue river planet night the café Ζήτα 1999 2004".split()
    genres = ["Drama", "Action|Sci-Fi", "Comedy|Drama", None]
    movies = [
        (item, " ".join(rng.choice(words, 3)), genres[item % 4])
        for item in range(2, n_items)
    ]
    return [*movies, (100, *movies[0][1:]), (101, None, None), (102, "a ? the", "")]


def sessions(n_rows: int = 900, seed: int = 0) -> list[tuple]:
    """Generate sessions with a constant feature, an extreme outlier, a large offset, nulls and duplicate rows."""
    rng = np.random.default_rng(seed)
    rows = []
    for session_id in range(n_rows):
        region = ("north", "west", "islands", "Islands ", None)[rng.integers(5)]
        device = ("tv", "tablet", "mobile", "MOBILE")[rng.integers(4)]
        group = int(rng.integers(3))
        x = rng.normal(size=6) * (1.5 if device == "mobile" else 1) + (
            region == "islands"
        )
        y = int(x[0] - x[1] + rng.logistic() * (1 + group) > 0.5)
        x[2], x[3], x[4] = x[2] + 1e6, 0.1, 400 if session_id == 7 else x[4]
        values = [None if rng.random() < 0.01 else value for value in (*x.tolist(), y)]
        rows.append(
            (
                session_id,
                None,
                region,
                device,
                "dsl",
                ("steady", "eager")[session_id % 2],
                group,
                *values,
            )
        )
    return rows + rows[:30]
