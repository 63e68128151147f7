"""Compression-based language identification: predict the language whose model encodes a text in the fewest bits."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matinee import limits
from matinee.llm.frames import text_udf, limit_arrow_batch_size, sanitize_text
from matinee.llm.kernels import ppm
from matinee.llm.kernels.texts import release_memory
from matinee.operators.skew import join_lookup, top_k
from matinee.sources.scratch import materialize

UNDETERMINED = "und"
_NODE_BYTES = 24


@dataclass(frozen=True)
class LanguageModel:
    """A frozen context tree for each language, with contexts of up to ``order`` bytes."""

    order: int
    trees: dict[str, list]


def count_contexts(docs: DataFrame, order: int) -> DataFrame:
    """Count the occurrences (``n``) of each context tree ``node`` per ``lang``, without truncating any text."""

    def count_leaves_by_language(batches):
        for batch in batches:
            for lang in batch["lang"].unique():
                counts = ppm.count_leaves(
                    batch["text"].filter(pc.equal(batch["lang"], lang)), order
                )
                yield from counts.append_column(
                    "lang", pa.repeat(lang, len(counts))
                ).to_batches()
        release_memory()

    def sum_counts(counts: DataFrame) -> DataFrame:
        return counts.groupBy("lang", "node").agg(F.sum("n").alias("n"))

    limit_arrow_batch_size(docs.sparkSession)
    labelled = docs.select(
        F.col("lang").cast("string"), sanitize_text().alias("text")
    ).filter("lang IS NOT NULL")
    leaf_counts = sum_counts(
        labelled.mapInArrow(
            count_leaves_by_language, "node bigint, n bigint, lang string"
        )
    )
    suffixes = F.array(
        *(
            F.col("node") % 256**n_bytes + 256**n_bytes
            for n_bytes in range(1, order + 2)
        )
    )
    return sum_counts(leaf_counts.withColumn("node", F.explode(suffixes)))


def sample_training_texts(docs: DataFrame, max_texts: int) -> DataFrame:
    """Sample up to ``max_texts`` distinct, untruncated texts per non-null ``lang``, taking the lowest hashes."""
    labelled = docs.select(
        F.col("lang").cast("string"), sanitize_text().alias("text")
    ).filter("lang IS NOT NULL")
    labelled = labelled.withColumn("draw", F.xxhash64("text"))
    lowest_hashes = top_k(
        materialize(labelled.select("lang", "draw").distinct()),
        ["lang"],
        ["draw"],
        max_texts,
    )
    cutoffs = materialize(
        lowest_hashes.groupBy("lang").agg(F.max("draw").alias("cutoff"))
    )
    sampled = join_lookup(
        labelled, cutoffs, "lang", row_bytes=F.octet_length("lang") + 32
    ).filter("draw <= cutoff")
    return sampled.select("lang", "text").distinct()


def fit_language_model(
    docs: DataFrame, order: int = 4, max_texts: int = 5000
) -> LanguageModel:
    """Fit a context tree per language on up to ``max_texts`` labelled texts from :func:`sample_training_texts`.

    Contexts are never pruned, so a model too large for one process raises an error. Duplicate texts count once.
    Languages with only null or empty texts are skipped, and empty input produces a model with no languages.
    """
    if not 0 <= order <= 6:
        raise ValueError(f"order must be from 0 to 6, got {order}")
    counts = materialize(count_contexts(sample_training_texts(docs, max_texts), order))
    if (n_bytes := counts.count() * _NODE_BYTES) > limits.max_local_bytes(
        docs.sparkSession
    ):
        raise ValueError(
            f"the model has {n_bytes} bytes; lower max_texts or order, or raise {limits.MAX_LOCAL_BYTES}"
        )
    counts = counts.toArrow()
    trees = {}
    for lang in sorted(counts["lang"].unique().to_pylist()):
        lang_counts = counts.filter(pc.equal(counts["lang"], lang))
        trees[lang] = ppm.build_context_tree(
            lang_counts["node"].to_numpy(), lang_counts["n"].to_numpy(), order
        )
    return LanguageModel(order, trees)


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, its posterior ``score`` under equal priors, and the text's code length in ``bits``.

    Ties are broken by language name. The prediction is ``und``, with score 0 and null bits, if the text is null or
    has no letters, or if the model has no languages. Very long texts are encoded in full, one window at a time.
    All rows are preserved, including duplicates, and empty input produces empty output. Existing columns with
    the output names are overwritten.
    """
    trees_bc = docs.sparkSession.sparkContext.broadcast(list(model.trees.values()))
    labels = np.array([*model.trees, UNDETERMINED])
    order = model.order

    def predict(texts: pa.Array) -> pa.Array:
        unknown = ~pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        ) | (not trees_bc.value)
        bits = (
            ppm.compute_code_lengths(trees_bc.value, texts, order)
            if trees_bc.value
            else np.zeros((len(texts), 1))
        )
        min_bits = bits.min(axis=1)
        score = np.where(unknown, 0, 1 / np.exp2(min_bits[:, None] - bits).sum(axis=1))
        columns = [
            labels[np.where(unknown, -1, bits.argmin(axis=1))],
            score,
            pa.array(min_bits, mask=unknown),
        ]
        return pa.StructArray.from_arrays(columns, ["lang_pred", "score", "bits"])

    prediction = text_udf(
        "struct<lang_pred: string, score: double, bits: double>",
        lambda: predict,
        ppm.SLICE_BYTES,
    )
    return docs.withColumns(
        {name: prediction[name] for name in ("lang_pred", "score", "bits")}
    )
