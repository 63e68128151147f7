"""Row-level binary classification expressions over the ``y_true`` and ``y_prob`` columns."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

DECISION_THRESHOLD = 0.5
CALIBRATION_BINS = 10
# Probabilities are clipped to this lower bound before taking the log, to keep losses finite.
MIN_PROBABILITY = 1e-15
MAX_LOSS = -math.log(MIN_PROBABILITY)


def sigmoid(logit: Column) -> Column:
    """Apply the logistic function. Extreme logits saturate to 0 or 1."""
    return 1.0 / (1.0 + F.exp(-logit))


def is_valid_prediction() -> Column:
    """Check that a prediction has a binary label and a probability between 0 and 1."""
    return F.expr("y_true IN (0, 1) AND y_prob >= 0 AND y_prob <= 1")


def predicted_label(threshold: float = DECISION_THRESHOLD) -> Column:
    """Return 1 if the probability is at or above the threshold, 0 if below, and null if it is null."""
    return (F.col("y_prob") >= threshold).cast("int")


def is_correct() -> Column:
    """Check whether the predicted label equals the true label."""
    return predicted_label() == F.col("y_true")


def log_loss() -> Column:
    """Return the negative log-likelihood of the true label."""
    return F.expr(
        f"0 - ln(greatest(if(y_true = 1, y_prob, 1 - y_prob), {MIN_PROBABILITY}))"
    )


def probability_bin(n_bins: int = CALIBRATION_BINS) -> Column:
    """Return the zero-based index of the probability's equal-width bin. The last bin includes 1."""
    return F.expr(f"int(least(floor(y_prob * {n_bins}), {n_bins - 1}))")
