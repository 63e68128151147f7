"""Exact corpus token statistics, computed from a histogram of document lengths.

The histogram has one row per distinct length, so its size is at most about the square root of the token
count. Totals, quantiles and truncation statistics for any context limit can be derived from it without
rescanning the corpus.
"""

import os
from collections.abc import Sequence
from pathlib import Path

from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matinee.llm.frames import text_udf
from matinee.llm.kernels.tokens import REUSE_BYTES, TokenEncoder
from matinee.operators.skew import with_row_number
from matinee.sources.scratch import materialize

DEFAULT_VOCABULARY = "byte_bpe_50k.json"


def get_vocabulary_path(name: str = DEFAULT_VOCABULARY) -> str:
    """Return the path of a ``tokenizers`` file in ``$TOKENIZER_DIR``."""
    if "TOKENIZER_DIR" not in os.environ:
        raise ValueError("give the path of a tokenizer file, or set TOKENIZER_DIR")
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def broadcast_vocabulary(spark: SparkSession, path: str | None) -> Broadcast:
    """Broadcast a ``tokenizers`` file to the executors. ``path`` defaults to :func:`get_vocabulary_path`."""
    return spark.sparkContext.broadcast(
        Path(path or get_vocabulary_path()).read_text(encoding="utf-8")
    )


def count_tokens(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Add ``n_tokens``, the token count of the full, untruncated text; 0 if the text is null or empty.

    No special tokens are added. All rows are preserved, including duplicates, and an existing ``n_tokens``
    column is overwritten.
    """
    vocabulary = broadcast_vocabulary(docs.sparkSession, tokenizer_path)
    return docs.withColumn(
        "n_tokens",
        text_udf("bigint", lambda: TokenEncoder(vocabulary.value).count, REUSE_BYTES),
    )


def length_histogram(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Return one row per token length ``n_tokens``, with its document count ``n_docs`` and suffix sums.

    - ``docs_at_least`` and ``tokens_at_least`` count the documents of at least this length, and their tokens.
    - ``quantile`` is the fraction of documents of at most this length.
    - ``truncated_tokens`` is how many of ``total_tokens`` remain after truncating documents to this length.

    All rows are counted, including duplicates. Null texts have length 0, and empty input gives empty output.
    Other columns are ignored, regardless of their names.
    """
    counts_df = materialize(
        count_tokens(docs, tokenizer_path)
        .groupBy("n_tokens")
        .agg(F.count("*").alias("n_docs"))
    )
    sum_cols = {
        "docs_at_least": F.col("n_docs"),
        "tokens_at_least": F.col("n_docs") * F.col("n_tokens"),
    }
    total_docs, total_tokens = (
        F.lit(total).cast("bigint")
        for total in counts_df.agg(*map(F.sum, sum_cols.values())).first()
    )
    return with_row_number(
        counts_df, [], [F.desc("n_tokens")], "position", sums=sum_cols
    ).select(
        "n_tokens",
        "n_docs",
        *sum_cols,
        ((total_docs - F.col("docs_at_least") + F.col("n_docs")) / total_docs).alias(
            "quantile"
        ),
        (total_tokens - F.expr("tokens_at_least - n_tokens * docs_at_least")).alias(
            "truncated_tokens"
        ),
        total_docs.alias("total_docs"),
        total_tokens.alias("total_tokens"),
    )


def compute_truncation_stats(
    histogram: DataFrame, context_limits: Sequence[int]
) -> DataFrame:
    """Count the truncated documents and the tokens kept and lost for each ``context_limit``."""
    length_over_limit = F.when(
        F.col("n_tokens") > F.col("context_limit"), F.col("n_tokens")
    )
    n_long_docs, long_doc_tokens = (
        F.zeroifnull(F.min_by(f"{unit}_at_least", length_over_limit))
        for unit in ("docs", "tokens")
    )
    tokens_lost = long_doc_tokens - n_long_docs * F.col("context_limit")
    return (
        histogram.withColumn(
            "context_limit",
            F.explode(F.lit(sorted(set(context_limits))).cast("array<bigint>")),
        )
        .groupBy("context_limit")
        .agg(
            n_long_docs.alias("docs_cut"),
            (F.max("total_tokens") - tokens_lost).alias("tokens_kept"),
            tokens_lost.alias("tokens_lost"),
        )
    )


def length_quantiles(histogram: DataFrame, probabilities: Sequence[float]) -> DataFrame:
    """For each probability ``share``, return the smallest ``n_tokens`` covering at least that fraction of documents."""
    exploded_df = histogram.withColumn(
        "share", F.explode(F.lit(sorted(set(map(float, probabilities)))))
    )
    return (
        exploded_df.filter("quantile >= share")
        .groupBy("share")
        .agg(F.min("n_tokens").alias("n_tokens"))
    )
