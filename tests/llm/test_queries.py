"""Test the predefined corpus queries and the pipeline on sample and edge-case tables."""

import hashlib
import zlib

import duckdb
import pandas as pd
import pytest

import corpus_pipeline
from matinee.llm import queries, queries_sql
from matinee.llm.tables import SCHEMAS
from matinee.sources.scratch import materialize
from matinee.sources.tables import table_path
from tests.compare import assert_same_table, rows
from tests.llm import corpus


@pytest.fixture(scope="module")
def with_documents(spark, small_tables):
    """Return a helper that runs a query, asserts one row per document, and joins the documents and labels."""
    documents, labels = (
        pd.read_parquet(table_path(small_tables, name))
        for name in ("documents", "labels")
    )

    def run_query(query) -> pd.DataFrame:
        result = query(spark, small_tables).toArrow().to_pandas()
        assert sorted(result.doc_id) == sorted(documents.doc_id)
        return result.merge(documents, on="doc_id").merge(labels, "left", on="doc_id")

    return run_query


@pytest.mark.parametrize(
    "name", ["archive_round_trip", "near_duplicate_groups", "benchmark_search"]
)
def test_query_matches_reference_sql(spark, small_tables, name):
    connection = duckdb.connect()
    for view in ("documents", "pages", "benchmark"):
        connection.execute(
            f"CREATE VIEW {view} AS FROM read_parquet('{table_path(small_tables, view)}')"
        )
    expected = connection.sql(getattr(queries_sql, name.upper())).to_arrow_table()
    assert_same_table(getattr(queries, name)(spark, small_tables).toArrow(), expected)


def test_packed_sequences_are_nearly_full(spark, small_tables):
    totals = queries.token_length_histogram(spark, small_tables).first()
    plan = queries.packed_pieces(spark, small_tables).toArrow().to_pandas()
    assert plan.length.sum() == totals.total_tokens + totals.total_docs
    assert plan.length.sum() > 0.995 * 1024 * plan.sequence_id.nunique()


def test_toxicity_accuracy_on_held_out_documents(with_documents):
    result = with_documents(queries.toxicity_scores)
    assert list(result.held_out) == [
        zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in result.doc_id
    ]
    assert list(result.predicted) == list(result.score >= 0.3)
    labelled_holdout = result[result.held_out].dropna(subset="toxic")
    assert (labelled_holdout.predicted == labelled_holdout.toxic).mean() > 0.9


def test_language_detection_accuracy_on_held_out_documents(with_documents):
    result = with_documents(queries.document_languages).query("held_out")
    assert (result.lang_pred == result.lang).mean() > 0.98


def test_document_shards_reports_sizes_checksums_and_assignments(with_documents):
    result = with_documents(queries.document_shards)
    text_bytes = result.text.str.encode("utf-8")
    assert list(result["size"]) == list(text_bytes.map(len) + 1) and list(
        result.text_crc32
    ) == list(text_bytes.map(zlib.crc32))
    assert set(result.shard) == set(range(8)) and set(
        result.grown_shard[result.grown_shard != result.shard]
    ) == {8}


def test_quality_filter_agrees_with_labels(with_documents):
    labelled = (
        with_documents(queries.quality_verdicts)
        .dropna(subset="quality")
        .query("n_words >= 50")
    )
    assert (labelled.kept == labelled.quality).mean() > 0.98


def test_detects_pii_spans(with_documents):
    result = with_documents(queries.personal_data_spans)
    assert list(result.n_email) == list(result.text.str.count("@"))
    assert set(result.spans[~result.text.str.contains("[0-9@]")]) == {""}
    base_pii_only = result[
        result.spans.str.count(":")
        == 2 * result.filter(regex="n_(email|ip|card|phone)").sum(axis=1)
    ]
    assert list(base_pii_only.base_sha256) == [
        hashlib.sha256(spans.encode()).hexdigest() for spans in base_pii_only.spans
    ]


def test_detects_benchmark_contamination(with_documents, small_tables):
    result = with_documents(queries.benchmark_contamination)
    items, texts = (
        pd.read_parquet(table_path(small_tables, "benchmark")).text,
        result.text,
    )
    items, texts = (
        column.str.lower().str.findall(r"\w+").str.join(" ")
        for column in (items, texts)
    )
    assert list(result.edits == 0) == [
        any(item in text for item in items) for text in texts
    ]
    assert 0 < result.contaminated.sum() <= (result.edits == 0).sum() + 2


def write_tables(table, folder, **rows_by_table) -> str:
    for name, schema in SCHEMAS.items():
        table(rows_by_table.get(name, []), schema).write.parquet(
            table_path(str(folder), name)
        )
    return str(folder)


def test_each_pipeline_stage_affects_only_targeted_rows(
    spark, table, odd_docs, tmp_path
):
    """The toxic word, benchmark item and email address are synthetic."""
    benchmark_item = corpus.generate_text("item", 30)
    texts = {
        100 + n: corpus.generate_text(n) + " zork" * (n % 4 == 0) for n in range(120)
    }
    texts |= {
        300: corpus.apply_random_edits(texts[101], 1, 0),
        301: f"{corpus.generate_text('leak')} {benchmark_item}",
        302: "Mail ann@example.org",
    }
    labels = [(100 + n, None, int(n % 4 == 0)) for n in range(100)]
    labelled_rows = [
        (doc_id, texts[doc_id], None, None, None) for doc_id, _, _ in labels
    ]
    folder = write_tables(
        table,
        tmp_path,
        documents=labelled_rows,
        labels=labels,
        benchmark=[(1, benchmark_item)],
    )
    docs = odd_docs.unionByName(
        table(list(texts.items()), corpus.TEXT_SCHEMA), allowMissingColumns=True
    )
    expected = rows(docs, "doc_id", "text")
    for (_, stage), dropped_ids in zip(
        corpus_pipeline.STAGES, [range(100, 220, 4), [300, 2**62], [301], []]
    ):
        docs = materialize(stage(spark, docs, folder))
        for doc_id in dropped_ids:
            expected.remove(next(row for row in expected if row[0] == doc_id))
        if stage is corpus_pipeline.mask_pii:
            expected[expected.index((302, texts[302]))] = (302, "Mail [EMAIL]")
        assert (
            docs.dtypes == odd_docs.dtypes and rows(docs, "doc_id", "text") == expected
        )
    assert rows(docs.where("doc_id = 302"), "n_chars") == [(12,)]
    first_chunks_df = corpus_pipeline.STAGES[-1][1](spark, docs, folder).where(
        "piece = 0"
    )
    assert rows(first_chunks_df, "doc_id") == rows(docs, "doc_id")


def test_pipeline_handles_empty_tables(spark, table, tmp_path):
    assert rows(corpus_pipeline.run(spark, write_tables(table, tmp_path))) == []
