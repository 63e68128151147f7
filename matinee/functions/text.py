"""Tokenization and term extraction for film titles and genres."""

import re
from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches two or more consecutive Unicode letters, numbers or underscores.
WORD_PATTERN = r"[\p{L}\p{N}_]{2,}"


def item_text() -> Column:
    """Concatenate ``title`` and ``genres`` with a space, treating nulls as empty strings."""
    return F.expr("concat(coalesce(title, ''), ' ', coalesce(genres, ''))")


def tokens(text_col: str, stop_words: Collection[str]) -> Column:
    """Tokenize a text column into lowercase words and remove stop words, preserving order and duplicates."""
    tokens_expr = f"regexp_extract_all(lower(`{text_col}`), r'{WORD_PATTERN}', 0)"
    # Stop words with non-word characters can never match a token, and the rest need no SQL escaping.
    stop_words_sql = ", ".join(
        f"'{word}'" for word in stop_words if re.fullmatch(r"\w+", word)
    )
    return F.expr(
        f"filter({tokens_expr}, word -> word NOT IN ({stop_words_sql}))"
        if stop_words_sql
        else tokens_expr
    )


def terms(words: Column) -> Column:
    """Return the unigrams followed by the space-separated bigrams."""
    n_bigrams = F.greatest(F.size(words) - 1, F.lit(0))
    bigrams = F.zip_with(
        F.slice(words, 1, n_bigrams),
        F.slice(words, 2, n_bigrams),
        lambda first, second: F.concat_ws(" ", first, second),
    )
    return F.concat(words, bigrams)
