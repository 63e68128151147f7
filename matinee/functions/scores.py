"""Arithmetic on scores and factor vectors."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from matinee.kernels.chunks import MIN_SCORE_RANGE, TIE_DECIMALS


def round_for_ranking(value: Column | str) -> Column:
    """Round a value to ranking precision, so floating-point summation order does not affect tie-breaking."""
    return F.round(value, TIE_DECIMALS)


def min_max_scale(value: Column, low: Column, high: Column) -> Column:
    """Scale a value from [low, high] to [0, 1]. Return 0 if the bounds are nearly equal."""
    return F.when(high - low < MIN_SCORE_RANGE, 0.0).otherwise(
        (value - low) / (high - low)
    )


def dot(left_col: str, right_col: str, length: int) -> Column:
    """Compute the dot product of two array columns in double precision.

    The unrolled expression is compiled and runs three times as fast as ``zip_with``. The sum starts
    with an empty ``aggregate`` to exclude it from whole-stage code generation, which would produce
    a single method too large for the JVM to optimise.
    """
    products = [
        f"double(get({left_col}, {i})) * get({right_col}, {i})" for i in range(length)
    ]
    partial_sums = [
        f"({' + '.join(products[start : start + 16])})"
        for start in range(0, length, 16)
    ]
    return F.expr(
        " + ".join(["aggregate(array(), 0D, (total, _) -> total)", *partial_sums])
    )


def weighted_vector_sum(weight_col: str, vector_col: str, length: int) -> Column:
    """Aggregate an array column into an element-wise sum weighted by a double column, with map-side combine."""
    sums = ", ".join(f"sum({weight_col} * {vector_col}[{i}])" for i in range(length))
    return F.expr(f"array({sums})")
