"""Probability calibration by isotonic regression (Zadrozny and Elkan 2002), grouped by the ``by`` columns.

A *curve* is a table of steps ``low, high, n, positives``, each mapping probabilities in ``[low, high]`` to
``positives / n``. It is linearly interpolated between adjacent steps, and constant before the first and after the last.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matinee import limits
from matinee.functions.classification import DECISION_THRESHOLD, is_valid_prediction
from matinee.functions.scores import round_for_ranking
from matinee.kernels.isotonic import pool_adjacent_violators
from matinee.operators import skew
from matinee.sources.scratch import checkpoint

# Fan-in of the tree merge: the number of adjacent curve segments merged into one per round.
SEGMENTS_PER_MERGE = 64


def fit_calibration_curves(predictions: DataFrame, by: Sequence[str]) -> DataFrame:
    """Fit a non-decreasing least-squares curve from ``y_prob`` to ``y_true`` for each group.

    Rows without a binary label or a probability in [0, 1] are ignored, so a group may have no curve. A group with too
    many distinct probabilities for one task is fitted in segments and tree-merged, which gives the same curve.
    Each step has a distinct positive rate, so n rows produce at most about n^(2/3) steps.
    """
    valid_predictions = predictions.filter(is_valid_prediction())
    hot_keys = skew.find_hot_keys(valid_predictions, by)
    rows_per_segment = limits.max_group_rows(predictions.sparkSession)
    by_probability = valid_predictions.groupBy(*by, F.col("y_prob").alias("low"))
    steps = by_probability.agg(
        F.max("y_prob").alias("high"),
        F.count("*").alias("n"),
        F.sum("y_true").alias("positives"),
    )
    pooled = skew.with_row_number(steps, by, ["low"], "stretch", hot=hot_keys)
    pooled = pooled.withColumn(
        "stretch", F.expr(f"(stretch - 1) div {rows_per_segment}")
    )
    rows_covered = rows_per_segment
    while True:
        pooled = pooled.groupBy(*by, "stretch").applyInArrow(
            pool_adjacent_violators, pooled.schema
        )
        if rows_covered >= hot_keys.n_rows:
            return pooled.drop("stretch")
        pooled = pooled.withColumn(
            "stretch", F.expr(f"stretch div {SEGMENTS_PER_MERGE}")
        )
        rows_covered *= SEGMENTS_PER_MERGE


def _cell(probability_sql: str) -> str:
    """Return SQL that buckets a probability into one of about 1,000 cells, uniform in log-odds as values cluster near 0 and 1."""
    clipped_sql = f"least(greatest({probability_sql}, 1E-7), 1 - 1E-7)"
    return f"int(floor(32 * ln({clipped_sql} / (1 - {clipped_sql}))))"


def _group_segments_by_cell(curves: DataFrame, by: Sequence[str]) -> DataFrame:
    """For each group and cell, collect the linear curve segments that overlap the cell into ``_pieces``."""
    knots = curves.selectExpr(
        *by, "positives / n AS y", "explode(array_distinct(array(low, high))) AS x"
    )
    knot = F.struct("x", "y")
    window = Window.partitionBy(*by).orderBy("x")
    next_knot = F.coalesce(F.lead(knot).over(window), F.expr("struct(2D AS x, y)"))
    leading_segment = F.when(
        F.row_number().over(window) == 1,
        F.expr("struct(struct(-1D AS x, y) AS a, struct(x, y) AS b)"),
    )
    segments = knots.withColumn(
        "pieces",
        F.array(leading_segment, F.struct(knot.alias("a"), next_knot.alias("b"))),
    )
    return (
        segments.selectExpr(*by, "explode(array_compact(pieces)) AS piece")
        .selectExpr(
            "*",
            f"explode(sequence({_cell('piece.a.x')}, {_cell('piece.b.x')})) AS _cell",
        )
        .groupBy(F.struct(*by, "_cell").alias("_place"))
        .agg(F.collect_list("piece").alias("_pieces"))
    )


def apply_calibration_curves(
    predictions: DataFrame, curves: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Add ``calibrated_prob``, the group's curve evaluated at ``y_prob``, and the resulting label ``y_pred``.

    Both are null without a curve or a probability in [0, 1]. The lookup is an equi-join on group and probability
    cell, so the predictions need no sort, and no shuffle if the curves can be broadcast.
    """
    with_join_key = predictions.withColumn(
        "_place", F.struct(*by, F.expr(_cell("y_prob")).alias("_cell"))
    )
    row_bytes = F.expr("octet_length(string(_place)) + 80 * size(_pieces)")
    joined = skew.join_lookup(
        with_join_key,
        checkpoint(_group_segments_by_cell(curves, by)),
        "_place",
        "left",
        row_bytes,
    )
    matching_segments_sql = "filter(_pieces, p -> y_prob BETWEEN 0 AND 1 AND p.a.x <= y_prob AND y_prob < p.b.x)"
    calibrated_prob = F.expr(
        f"get(transform({matching_segments_sql}, p -> p.a.y + (p.b.y - p.a.y) * ((y_prob - p.a.x) / (p.b.x - p.a.x))), 0)"
    )
    predicted_label = (round_for_ranking("calibrated_prob") >= DECISION_THRESHOLD).cast(
        "int"
    )
    return (
        joined.withColumn("calibrated_prob", calibrated_prob)
        .withColumn("y_pred", predicted_label)
        .drop("_place", "_pieces")
    )
