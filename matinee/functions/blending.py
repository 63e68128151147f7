"""Column expressions for blending the raw hybrid scores returned by the scoring tasks.

``ranges`` is a struct with the minimum and maximum ``text`` and ``factor`` scores for a recommendation
list. ``entry`` is a struct with an item's two raw scores and its ``pop_rank``.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from matinee.kernels.chunks import MIN_SCORE_RANGE
from matinee.kernels.rules import BlendRule


def _width(ranges: Column, component: str) -> Column:
    return ranges[f"{component}_high"] - ranges[f"{component}_low"]


def _scaled(
    raw_score: Column, ranges: Column, component: str, weight: Column
) -> Column:
    width = _width(ranges, component)
    return F.coalesce(
        F.when(
            width >= MIN_SCORE_RANGE,
            (raw_score - ranges[f"{component}_low"]) * (weight / width),
        ),
        F.lit(0.0),
    )


def _weights(is_cold_start: Column, rule: BlendRule) -> dict[str, Column]:
    return {
        "text": F.lit(float(rule.content_weight)),
        "factor": F.when(is_cold_start, 0.0).otherwise(float(rule.factor_weight)),
    }


def blend_score_components(
    entry: Column, ranges: Column, is_cold_start: Column, rule: BlendRule
) -> dict[str, Column]:
    """Return the content, factor and prior components of an entry's score. All are null for padding entries."""
    content, factor = (
        _scaled(entry[component], ranges, component, weight)
        for component, weight in _weights(is_cold_start, rule).items()
    )
    prior = F.when(
        is_cold_start & entry.pop_rank.between(1, rule.prior_depth),
        rule.prior_weight / entry.pop_rank,
    )
    components = {
        "content_part": content,
        "factor_part": factor,
        "prior_part": prior.otherwise(0.0),
    }
    return {
        name: F.when(entry.score.isNotNull(), value)
        for name, value in components.items()
    }
