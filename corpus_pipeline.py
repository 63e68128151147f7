"""Pipeline that turns raw documents into packed training sequences.

Toxicity filtering runs first, so deduplication never keeps a representative that is later dropped.
PII masking runs after deduplication and decontamination, which both need the original text.

Every stage processes texts without truncation and returns an empty result for empty input. Rows are
evaluated on their own text, so ids may be null or duplicated. All stages except the last pass extra
columns through, regardless of their names.
"""

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from matinee.llm import decontamination, near_duplicates, packing, pii, toxicity
from matinee.llm.queries import toxicity_model
from matinee.llm.tables import read_table
from matinee.session import build_session
from matinee.sources.scratch import materialize_step


def drop_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents flagged by the classifier trained on the labels in ``sf_dir``. Without labels, keep all.

    Null text is treated as empty, and duplicate rows are kept or dropped together.
    """
    return toxicity.drop_toxic(docs, toxicity_model(spark, sf_dir))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate cluster, using five-word shingles and a similarity threshold of 0.8.

    The row with the smallest id is kept, once if it is duplicated. Rows without words, including
    null texts, are always kept.
    """
    return near_duplicates.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and empty texts are kept."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def mask_pii(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask PII and update ``n_chars``. Rows without PII, including null texts, are unchanged."""
    return pii.mask_personal_data(
        docs, pii.fit_tagger(pii.create_synthetic_examples_df(spark)), "n_chars"
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Chunk each document's token ids and pack the chunks into 1024-token sequences.

    Null text yields only the end-of-text token. Duplicate rows are packed separately, and ``doc_id``
    is the only input column retained.
    """
    return packing.pack_chunks(packing.chunk_documents(docs))


STAGES = [
    ("toxicity", drop_toxic_documents),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("personal_data", mask_pii),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result in the shared folder.

    A stage's intermediate tables are deleted as soon as its result is written.
    """
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_step(spark, partial(stage, spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Clean a corpus and write it as packed training sequences."
    )
    parser.add_argument(
        "data", help="folder with the Parquet tables documents, labels and benchmark"
    )
    parser.add_argument("output", help="new folder for the table of sequences")
    arguments = parser.parse_args()
    packing.assemble_sequences(
        run(build_session("corpus"), arguments.data)
    ).write.parquet(arguments.output)
