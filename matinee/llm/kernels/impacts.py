"""Exact integer BM25 scoring by tiled dense matrix multiplication, with top-k retrieval per query."""

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from matinee.kernels.arrays import (
    lengths_to_offsets,
    offsets_to_row_indices,
    flatten_lists,
    to_list_array,
    to_numpy,
)
from matinee.llm.kernels.texts import (
    build_byte_table,
    classify_bytes,
    split_long_texts,
    flat,
    hash_spans,
    runs,
    iter_text_slices,
)

# Number of hash slots in the filter for terms that may occur in a query.
TERM_SLOTS = 2**22
TILE_QUERIES = 48
TILE_TERMS = 2048
TILE_DOCS = 256
# Impacts are below MAX_IMPACT, and integer sums up to 2**53 are exact in float64 regardless of summation order.
MAX_IMPACT = 10**6
MAX_EXACT_INTEGER = 2**53

_TERM_BYTE_TABLE = build_byte_table(lambda byte: byte.isalnum() or not byte.isascii())
_SEPARATOR = re.compile(rb"[^0-9A-Za-z\x80-\xff]")


class BM25Params(NamedTuple):
    """BM25 parameters: term frequency saturation ``k1`` in tenths and length normalisation ``b`` in percent."""

    k1_tenths: int = 8
    b_percent: int = 90


def _count_occurrences(
    parts: pa.Array, rows: np.ndarray, slot_mask: np.ndarray | None
) -> tuple[np.ndarray, pa.Table]:
    """Return each part's term count and a ``row, slot, term, tf`` table of the terms that pass ``slot_mask``."""
    data, bounds = flat(parts, after=" ")
    data = data.lower()
    starts, ends = runs(classify_bytes(data, _TERM_BYTE_TABLE))
    offsets = np.searchsorted(starts, bounds)
    slots = (hash_spans(data, starts, ends) % TERM_SLOTS).astype(np.int32)
    selected = (
        np.arange(len(slots)) if slot_mask is None else np.flatnonzero(slot_mask[slots])
    )
    string_offsets = np.append(
        np.column_stack([starts[selected], ends[selected]]), len(data)
    )
    terms_and_gaps = pa.LargeStringArray.from_buffers(
        len(string_offsets) - 1, pa.py_buffer(string_offsets), pa.py_buffer(data)
    )
    columns = {
        "row": rows[offsets_to_row_indices(offsets)[selected]],
        "slot": slots[selected],
        "term": terms_and_gaps.take(2 * np.arange(len(selected))),
    }
    return np.diff(offsets), _sum_term_frequencies(
        pa.table(columns | {"tf": np.ones(len(selected), np.int64)})
    )


def _sum_term_frequencies(counts: pa.Table) -> pa.Table:
    totals = counts.group_by(["row", "slot", "term"], use_threads=False).aggregate(
        [("tf", "sum")]
    )
    return totals.rename_columns({"tf_sum": "tf"})


def count_terms(
    texts: pa.Array, slot_mask: np.ndarray | None = None
) -> dict[str, pa.Array]:
    """Return each text's ``length`` in terms, and lists of its distinct ``terms`` with their ``counts`` and ``slots``.

    If ``slot_mask`` is given, only terms whose slot is set are listed. Long texts are counted one part at a time.
    """
    parts, rows = split_long_texts(texts, _SEPARATOR)
    lengths = np.zeros(len(texts), np.int64)
    tables = []
    n_processed = 0
    for batch in iter_text_slices(parts):
        batch_rows = rows[n_processed : n_processed + len(batch)]
        n_processed = n_processed + len(batch)
        n_terms, table = _count_occurrences(batch, batch_rows, slot_mask)
        np.add.at(lengths, batch_rows, n_terms)
        tables.append(table)
    term_freqs = (
        tables[0]
        if len(tables) == 1
        else _sum_term_frequencies(pa.concat_tables(tables))
    ).sort_by("row")
    offsets = lengths_to_offsets(
        np.bincount(to_numpy(term_freqs["row"]), minlength=len(texts))
    )
    columns = {
        "terms": term_freqs["term"].cast(pa.string()),
        "counts": term_freqs["tf"],
        "slots": term_freqs["slot"],
    }
    return {"length": lengths} | {
        name: to_list_array(offsets, values.combine_chunks())
        for name, values in columns.items()
    }


def max_exact_tile_width(max_weight: int) -> int:
    """Return the maximum number of terms per tile for which sums of weighted impacts stay exact in float64."""
    return min(TILE_TERMS, (MAX_EXACT_INTEGER - 1) // (max(1, max_weight) * MAX_IMPACT))


class QueryTile:
    """A batch of queries as dense weights over only the terms they use, multiplied in chunks small enough to stay exact."""

    def __init__(self, queries: np.ndarray, terms: np.ndarray, weights: np.ndarray):
        self.queries, self._column = np.unique(queries, return_inverse=True)
        self.terms, self._row = np.unique(terms, return_inverse=True)
        self._weights = weights
        self._width = max_exact_tile_width(int(weights.max()))

    def scores(
        self, n_docs: int, docs: np.ndarray, rows: np.ndarray, impacts: np.ndarray
    ) -> np.ndarray:
        """Return the (document, query) score matrix. Inputs must be sorted by ``docs``; ``rows`` indexes :attr:`terms`."""
        scores = np.zeros((n_docs, len(self.queries)), np.int64)
        for term_start in range(0, len(self.terms), self._width):
            weight_chunk = np.zeros(
                (min(self._width, len(self.terms) - term_start), len(self.queries))
            )
            query_mask, doc_mask = (
                (term_start <= values) & (values < term_start + len(weight_chunk))
                for values in (self._row, rows)
            )
            weight_chunk[
                self._row[query_mask] - term_start, self._column[query_mask]
            ] = self._weights[query_mask]
            doc_idx = docs[doc_mask]
            term_idx = rows[doc_mask] - term_start
            chunk_impacts = impacts[doc_mask]
            tile = np.zeros((TILE_DOCS, len(weight_chunk)))
            for doc_start in range(0, n_docs, TILE_DOCS):
                span = slice(
                    *np.searchsorted(doc_idx, [doc_start, doc_start + TILE_DOCS])
                )
                cells = doc_idx[span] - doc_start, term_idx[span]
                tile[cells] = chunk_impacts[span]
                scores[doc_start : doc_start + TILE_DOCS] += (
                    tile[: n_docs - doc_start] @ weight_chunk
                ).astype(np.int64)
                tile[cells] = 0
        return scores


def select_top_k_cells(
    scores: np.ndarray, thresholds: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the (row, column) indices of each column's top ``k`` scores at or above its threshold. Earlier rows win ties."""
    if len(scores) > k:
        thresholds = np.maximum(thresholds, np.partition(scores, -k, axis=0)[-k])
    above = scores > thresholds
    tied = scores == thresholds
    return np.nonzero(above | tied & (np.cumsum(tied, axis=0) <= k - above.sum(axis=0)))


class TopKAccumulator:
    """Track the running top ``k`` documents for each query in a block of ``query, term, weight`` rows."""

    _ORDER = (("query", "ascending"), ("score", "descending"), ("doc_id", "ascending"))

    def __init__(self, block: pa.Table, params: BM25Params, k: int):
        block = block.sort_by("query").combine_chunks()
        terms = block["term"].chunk(0).dictionary_encode()
        weights = to_numpy(block["weight"])
        self._names, queries = np.unique(to_numpy(block["query"]), return_inverse=True)
        split_points = np.searchsorted(
            queries, np.arange(TILE_QUERIES, len(self._names), TILE_QUERIES)
        )
        self._tiles = list(
            map(
                QueryTile,
                *(
                    np.split(x, split_points)
                    for x in (queries, to_numpy(terms.indices), weights)
                )
            )
        )
        self._vocabulary = terms.dictionary
        self._saturation = params.k1_tenths
        self._k = k
        self._floors = np.ones(len(self._names), np.int64)
        self._best = pa.table(
            {name: pa.array([], pa.int64()) for name, _ in self._ORDER}
        )

    def _contenders(self, batch: pa.RecordBatch) -> Iterator[pa.Table]:
        offsets, terms = flatten_lists(batch["terms"])
        docs = offsets_to_row_indices(offsets)
        counts = to_numpy(flatten_lists(batch["counts"])[1])
        impacts = (
            1000
            * MAX_IMPACT
            * counts
            // (1000 * counts + self._saturation * to_numpy(batch["norm"])[docs])
        )
        terms = to_numpy(
            pc.index_in(terms, self._vocabulary), fill=len(self._vocabulary)
        )
        term_to_row = np.full(len(self._vocabulary) + 1, -1)
        for tile in self._tiles:
            term_to_row[tile.terms] = np.arange(len(tile.terms))
            rows = term_to_row[terms]
            term_to_row[tile.terms], matched = -1, np.flatnonzero(rows >= 0)
            scores = tile.scores(
                len(batch), docs[matched], rows[matched], impacts[matched]
            )
            doc_idx, query_idx = select_top_k_cells(
                scores, self._floors[tile.queries], self._k
            )
            yield pa.table(
                [
                    tile.queries[query_idx],
                    scores[doc_idx, query_idx],
                    batch["doc_id"].take(doc_idx),
                ],
                self._best.schema,
            )

    def add(self, batch: pa.RecordBatch) -> None:
        """Score a batch of ``doc_id, norm, terms, counts`` rows and merge them into each query's top ``k``."""
        merged = pa.concat_tables(
            [self._best, *self._contenders(batch.sort_by("doc_id"))]
        ).sort_by(self._ORDER)
        query = to_numpy(merged["query"])
        score = to_numpy(merged["score"])
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        self._floors[query[rank == self._k - 1]] = score[rank == self._k - 1]
        self._best = merged.filter(rank < self._k)

    def result(self) -> pa.Table:
        """Return the top ``k`` documents per query as ``query, score, doc_id`` rows."""
        return self._best.set_column(
            0, "query", pa.array(self._names[to_numpy(self._best["query"])])
        )
