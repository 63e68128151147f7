"""A sparse linear toxicity classifier over hashed word n-grams and skip-grams.

Word stems are also used as features, so a small labelled set generalizes across inflected forms.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matinee.llm.frames import text_udf, sanitize_text
from matinee.llm.kernels import ftrl
from matinee.llm.kernels.texts import build_presence_table, release_memory
from matinee.operators.skew import join_lookup, with_row_number
from matinee.sources.scratch import materialize

DEFAULT_THRESHOLD = 0.3
_INTERCEPT_KEY = -1


@dataclass(frozen=True)
class ToxicityModel:
    """Sorted feature hashes and their non-zero weights. A model trained on no examples scores every text as 0."""

    features: np.ndarray
    weights: np.ndarray
    intercept: float


def get_labelled_examples(
    docs: DataFrame, labels: DataFrame, max_labels: int = 50_000
) -> DataFrame:
    """Return ``text`` and ``toxic`` for at most ``max_labels`` labelled document ids, sampled by hash.

    Labels with a null id or a value other than 0 or 1 are ignored. Conflicting labels resolve to 1.
    """
    valid_labels = (
        labels.filter("doc_id IS NOT NULL AND toxic IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
    )
    sampled_labels = materialize(
        valid_labels.orderBy(F.xxhash64("doc_id")).limit(max_labels)
    )
    return join_lookup(docs.select("doc_id", "text"), sampled_labels, "doc_id").select(
        "text", "toxic"
    )


def sample_training_data(examples: DataFrame, max_bytes: int) -> DataFrame:
    """Deduplicate examples by ``text`` and sample them, with their ``toxic`` label, in hash order up to ``max_bytes``.

    Texts that would use over a quarter of the byte budget are skipped so that none dominates the sample.
    """
    deduplicated = examples.filter("toxic IN (0, 1)").groupBy(
        sanitize_text().alias("text")
    )
    deduplicated = deduplicated.agg(F.max("toxic").cast("int").alias("toxic"))
    candidates = deduplicated.withColumns(
        {"draw": F.xxhash64("text"), "n_bytes": F.octet_length("text") + 100}
    )
    candidates = materialize(candidates.filter(F.col("n_bytes") <= max_bytes / 4))
    running_totals = with_row_number(
        candidates.select("draw", "n_bytes"),
        [],
        ["draw"],
        "place",
        sums={"spent": F.col("n_bytes")},
    )
    (hash_cutoff,) = (
        running_totals.filter(F.col("spent") <= max_bytes).agg(F.max("draw")).first()
    )
    return candidates.filter(F.col("draw") <= F.lit(hash_cutoff)).select(
        "text", "toxic"
    )


def fit_toxicity(
    examples: DataFrame,
    config: ftrl.FtrlConfig = ftrl.FtrlConfig(),
    max_bytes: int = 32 * 2**20,
) -> ToxicityModel:
    """Train on at most ``max_bytes`` of ``text`` and ``toxic`` rows, selected by :func:`sample_training_data`.

    FTRL-proximal is sequential, so training runs in a single task and behaves the same at any corpus or
    cluster size. The sample size also bounds the number of weights, so none are pruned. Duplicate texts count
    once, and null text is treated as empty.
    """

    def fit(sample: pa.Table) -> pa.Table:
        sample = sample.sort_by("text")
        feature_hashes, weights, intercept = ftrl.fit(
            sample["text"].combine_chunks(), sample["toxic"].to_numpy(), config
        )
        release_memory()
        features = np.append(feature_hashes.astype(np.int64), _INTERCEPT_KEY)
        return pa.table({"feature": features, "weight": np.append(weights, intercept)})

    coefficients = (
        sample_training_data(examples, max_bytes)
        .groupBy()
        .applyInArrow(fit, "feature bigint, weight double")
    )
    features, weights = (
        column.to_numpy()
        for column in coefficients.toArrow().sort_by("feature").columns
    )
    return ToxicityModel(
        features[1:].astype(np.uint32),
        weights[1:],
        weights[0] if len(weights) else -math.inf,
    )


def _make_toxicity_udf(docs: DataFrame, model: ToxicityModel):
    broadcast_model = docs.sparkSession.sparkContext.broadcast(
        (model.features, model.weights, model.intercept)
    )

    def make_scorer():
        presence_table = build_presence_table(broadcast_model.value[0])
        return lambda texts: ftrl.score(texts, presence_table, *broadcast_model.value)

    return text_udf("double", make_scorer)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Add a toxicity ``score`` in [0, 1] and ``predicted``, which is 1 at or above the threshold and 0 otherwise.

    Null and empty texts are scored by the intercept alone, and long texts are not truncated. The output has one
    row per input row, including duplicates. Existing ``score`` and ``predicted`` columns are overwritten.
    """
    scored = docs.withColumn("score", _make_toxicity_udf(docs, model))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Keep the rows that :func:`score_toxicity` scores below the threshold, leaving all columns unchanged."""
    return docs.filter(_make_toxicity_udf(docs, model) < threshold)
