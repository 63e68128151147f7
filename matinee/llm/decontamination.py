"""Find and remove documents that contain an exact or near-exact copy of a benchmark item.

Words are compared in lowercase with punctuation removed. A passage matches an item of n words if their
word-level edit distance (insertions, deletions and substitutions) is at most ``floor(edit_rate * n)``.
In scripts written without spaces, such as Chinese, Japanese and Thai, each character counts as a word.

The corpus is scanned once. Hash tables that fit within the broadcast limit are broadcast, avoiding a shuffle.
Larger ones are built on the executors and joined (:mod:`matinee.llm.benchmark_index`).
"""

from dataclasses import astuple, dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matinee import limits
from matinee.llm.benchmark_index import search_by_join
from matinee.llm.frames import (
    row_key,
    text_udf,
    unnest_doc_columns,
    sanitize_text,
    nest_doc_columns,
)
from matinee.llm.kernels import cgk
from matinee.llm.lookups import join_sparse
from matinee.sources.scratch import measured, materialize

# Approximate lower bound on index size per byte of benchmark text. An index that might fit is built, then measured.
_INDEX_BYTES_PER_BYTE = 32


@dataclass(frozen=True)
class MatchConfig:
    """Match threshold and recall target for the benchmark search.

    Hash tables are added until a fraction ``recall`` of simulated passages at the maximum edit distance is
    found. Closer passages have higher recall, and exact matches are always found, however short. Only items
    with no words never match. Raise ``min_words`` if short items such as "Yes" would match by chance.
    """

    edit_rate: float = 0.2
    recall: float = 0.95
    min_words: int = 1

    def __post_init__(self):
        if not (
            0 <= self.edit_rate <= 0.3 and 0 < self.recall < 1 and self.min_words >= 1
        ):
            raise ValueError(
                f"need an edit rate from 0 to 0.3, a recall below 1 and at least one word, got {self}"
            )


def _search_by_broadcast(docs: DataFrame, item_ids: list, index: dict) -> DataFrame:
    broadcast_index = docs.sparkSession.sparkContext.broadcast((item_ids, index))

    def find_matches(texts: pa.Array) -> list:
        ids, tables = broadcast_index.value
        return [
            [(ids[item_idx], *match_fields) for item_idx, *match_fields in doc_matches]
            for doc_matches in cgk.find_items(tables, texts)
        ]

    matches_col = text_udf(
        "array<struct<item_id: bigint, edits: int, start: bigint, end: bigint>>",
        lambda: find_matches,
    )
    matches_df = materialize(docs.select(row_key().alias("row"), F.inline(matches_col)))
    broadcast_index.destroy()
    return matches_df


def _matches(docs: DataFrame, benchmark: DataFrame, config: MatchConfig) -> DataFrame:
    max_bytes = limits.max_broadcast_bytes(benchmark.sparkSession)
    items = benchmark.select(
        F.col("item_id").cast("bigint"), sanitize_text().alias("text")
    ).distinct()
    items, n_bytes = measured(items, "coalesce(sum(octet_length(text) + 8), 0)")
    if n_bytes * _INDEX_BYTES_PER_BYTE <= max_bytes:
        items_table = items.toArrow()
        index = cgk.build_index(items_table["text"].combine_chunks(), *astuple(config))
        if not n_bytes or cgk.estimate_index_bytes(index) <= max_bytes:
            return _search_by_broadcast(docs, items_table["item_id"].to_pylist(), index)
    return search_by_join(docs, items, n_bytes, *astuple(config))


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return one row per verified match: ``doc_id``, ``item_id``, ``edits``, and ``start``/``end`` in code points.

    ``benchmark`` has ``item_id`` and ``text`` columns and can be any size. Nearly adjacent occurrences of an item
    are reported once, preferring the fewest edits and then the earliest position. Null and empty texts never match,
    and duplicate document rows produce duplicate matches. Very long texts are searched in full. If either input is
    empty, the result is empty. Other columns are ignored.
    """
    return _matches(docs, benchmark, config).select(
        "row.doc_id", "item_id", "edits", "start", "end"
    )


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Add a ``contaminated`` flag and, for flagged rows, the ``closest_item`` (lowest ID on ties) and its ``edits``.

    Keeps all rows and overwrites existing columns with these names. See :func:`find_contamination` for edge cases.
    """
    best_matches = (
        _matches(docs, benchmark, config)
        .groupBy("row")
        .agg(F.min(F.struct("edits", "item_id")).alias("best"))
    )
    joined = join_sparse(
        nest_doc_columns(docs, row=row_key()),
        materialize(best_matches),
        "row",
        "left",
        row_bytes=80,
    )
    return unnest_doc_columns(
        joined,
        {
            "contaminated": F.isnotnull("best"),
            "closest_item": "best.item_id",
            "edits": "best.edits",
        },
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return the rows that match no item, unchanged. Each row is checked on its own text, regardless of its ID."""
    contaminated_keys = materialize(
        _matches(docs, benchmark, config).select("row").distinct()
    )
    return unnest_doc_columns(
        join_sparse(
            nest_doc_columns(docs, row=row_key()),
            contaminated_keys,
            "row",
            "left_anti",
            row_bytes=48,
        )
    )
