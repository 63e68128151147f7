"""Detect and mask PII using validated patterns, plus a CRF sequence tagger for what the patterns miss."""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matinee.llm.frames import text_udf, sanitize_text
from matinee.llm.kernels import crf, patterns
from matinee.llm.pii_examples import generate_synthetic_examples
from matinee.sources.tables import create_local_table

EXAMPLE_SCHEMA = (
    "text string, spans array<struct<kind: string, start: bigint, end: bigint>>"
)
SPANS_TYPE = "array<struct<kind: string, start: bigint, end: bigint, certain: boolean>>"


def create_synthetic_examples_df(spark: SparkSession) -> DataFrame:
    """Create synthetic labelled examples with contact details, card and identity numbers, credentials and names."""
    return create_local_table(spark, generate_synthetic_examples(), EXAMPLE_SCHEMA)


def fit_tagger(
    examples: DataFrame,
    max_bytes: int = 2 * 2**20,
    epochs: int = 6,
    learning_rate: float = 0.5,
    l2: float = 0.1,
) -> dict:
    """Train the tagger on rows of ``text`` and ``spans`` (``kind``, ``start``, ``end`` in code points).

    Distinct rows are collected in hash order, up to ``max_bytes`` of text. Null texts and null span arrays are
    treated as empty, and spans with a null field are ignored. A tagger trained without any spans detects nothing.
    """
    valid_spans = F.filter(
        "spans", lambda span: span.kind.isNotNull() & (span.start < span.end)
    )
    rows = examples.select(
        sanitize_text().alias("text"), valid_spans.alias("spans")
    ).distinct()
    texts, spans = [], []
    for row in (
        rows.filter(F.octet_length("text") < max_bytes)
        .orderBy(F.xxhash64("text", "spans"))
        .toLocalIterator()
    ):
        if (max_bytes := max_bytes - len(row.text.encode()) - 1) < 0:
            break
        texts.append(row.text)
        spans.append([(span.kind, span.start, span.end) for span in row.spans or ()])
    return crf.fit(texts, spans, epochs, learning_rate, l2)


def _make_span_detector(docs: DataFrame, tagger: dict):
    tagger_bc = docs.sparkSession.sparkContext.broadcast(tagger)

    def detect_spans(texts: pa.Array) -> list[list[tuple]]:
        spans_by_row = [[] for _ in range(len(texts))]
        for row in pc.indices_nonzero(
            pc.match_substring_regex(texts, "[0-9@]")
        ).to_pylist():
            spans_by_row[row] += [
                (*span, True)
                for span in patterns.find_pattern_spans(texts[row].as_py())
            ]
        for row, *span in crf.tag(tagger_bc.value, texts):
            spans_by_row[row].append((*span, False))
        return [patterns.deduplicate_spans(spans) for spans in spans_by_row]

    return detect_spans


def detect_pii(docs: DataFrame, tagger: dict) -> DataFrame:
    """Add PII ``spans``, each with a ``kind``, ``start`` and ``end`` in code points, and a ``certain`` flag.

    ``certain`` marks pattern matches: emails, IPv4 addresses, card numbers that pass the Luhn check, and
    international phone numbers. Different kinds may overlap. Tagger spans are added unless a pattern match
    contains them. Spans are sorted by start, then by kind in the order above. Null and empty texts have no spans,
    and very long texts are tagged in full, one window at a time. All rows are preserved, including duplicates,
    and empty input produces empty output. An existing ``spans`` column is overwritten.
    """
    detect_spans = _make_span_detector(docs, tagger)
    return docs.withColumn(
        "spans", text_udf(SPANS_TYPE, lambda: detect_spans, crf.SLICE_BYTES)
    )


def mask_personal_data(
    docs: DataFrame, tagger: dict, length_column: str | None = None
) -> DataFrame:
    """Replace each :func:`detect_pii` span in ``text`` with a placeholder for its kind, such as ``[EMAIL]``.

    Overlapping spans are merged into one placeholder, named after the first. Texts without PII, including nulls,
    are unchanged. ``length_column`` names a column of code point counts to update wherever the text changes.
    """
    detect_spans = _make_span_detector(docs, tagger)

    def mask_texts(texts: pa.Array) -> list[str | None]:
        return [
            patterns.mask_spans(texts[row].as_py(), spans) if spans else None
            for row, spans in enumerate(detect_spans(texts))
        ]

    masked_text = text_udf("string", lambda: mask_texts, crf.SLICE_BYTES)
    updates = {"text": masked_text} | (
        {length_column: F.length(masked_text)} if length_column else {}
    )
    return docs.withColumns(
        {name: F.coalesce(value, name) for name, value in updates.items()}
    )
