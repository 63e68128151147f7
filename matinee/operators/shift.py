"""Split labelled sessions with a controlled distribution shift between training and deployment."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matinee.sources.tables import SESSION_FEATURES

# SQL predicates that select the target (deployment) sessions for each shift type.
TARGET_PREDICATES = {
    "none": "false",
    "region": "region_name IN ('highland', 'islands')",
    "device": "device = 'mobile'",
    "region_device": "region_name IN ('highland', 'islands') OR device = 'mobile'",
    "concept": "abr_policy = 'eager'",
    "network": "network IN ('cellular', 'satellite')",
    "policy": "abr_policy = 'eager'",
}
GRID_SHIFT_TYPES = ("none", "region", "device", "region_device", "concept")
GRID_SEVERITIES_PCT = (0, 40, 70, 90)


@dataclass(frozen=True)
class Shift:
    """The type and severity of a distribution shift.

    With probability ``severity``, a target session is dropped from training and validation, and a
    source session from testing. A ``concept`` shift drops nothing and flips the label of target
    test sessions instead. ``target`` is an SQL predicate that overrides the shift type's default.
    """

    shift_type: str = "region_device"
    severity: float = 0.7
    target: str | None = None

    def __post_init__(self):
        if self.target is None and self.shift_type not in TARGET_PREDICATES:
            raise ValueError(
                f"unknown shift type {self.shift_type!r}; choose from {list(TARGET_PREDICATES)}"
            )
        if not 0 <= self.severity <= 1:
            raise ValueError(f"severity must lie between 0 and 1, got {self.severity}")

    @property
    def severity_pct(self) -> int:
        """The severity as an integer percentage, as used in reports."""
        return round(100 * self.severity)

    @property
    def predicate(self) -> str:
        """The SQL predicate that selects the target sessions."""
        return self.target or TARGET_PREDICATES[self.shift_type]

    def as_seen_in_training(self) -> "Shift":
        """Return the simplest shift that produces the same training rows and test features."""
        keeps_all_rows = self.shift_type in ("none", "concept") or self.severity == 0
        return NO_SHIFT if keeps_all_rows else self


NO_SHIFT = Shift("none", 0.0)


def build_shift_grid(
    shift_types: Sequence[str] = GRID_SHIFT_TYPES,
    severities_pct: Sequence[int] = GRID_SEVERITIES_PCT,
) -> list[Shift]:
    """Return every combination of shift type and severity."""
    return [
        Shift(shift_type, pct / 100)
        for shift_type in shift_types
        for pct in severities_pct
    ]


def assign_session_splits(
    sessions: DataFrame,
    features: Sequence[str] = SESSION_FEATURES,
    seed: int = 42,
    ratio: Sequence[int] = (6, 1, 2),
) -> DataFrame:
    """Assign each complete, labelled session a ``split_name`` and a uniform random ``draw``.

    Both are derived from a hash of the session id, so they are independent of other rows. ``ratio``
    is the train:validation:test ratio; any multiple of it produces the same split.
    """
    if len(ratio) != 3 or min(ratio) < 0 or not sum(ratio):
        raise ValueError(
            f"the split ratio needs three whole numbers from 0 up, not all 0, got {ratio}"
        )
    train, val, test = (part // math.gcd(*ratio) for part in ratio)
    bucket = f"bigint(conv(substr(_digest, 1, 8), 16, 10)) % {train + val + test}"
    is_complete = " AND ".join(
        ["y IN (0, 1)", *(f"`{name}` IS NOT NULL" for name in features)]
    )
    return (
        sessions.filter(is_complete)
        .dropDuplicates(["session_id"])
        .selectExpr("*", f"md5(concat('{int(seed)}:', session_id)) AS _digest")
        .selectExpr(
            "*",
            f"CASE WHEN {bucket} < {train} THEN 'train' WHEN {bucket} < {train + val} THEN 'val' "
            "ELSE 'test' END AS split_name",
            "bigint(conv(substr(_digest, 9, 8), 16, 10)) / 4294967296D AS draw",
        )
        .drop("_digest")
    )


def apply_shifts(split_sessions: DataFrame, shifts: Sequence[Shift]) -> DataFrame:
    """Return the sessions retained under each shift, with their ``env``, in one scan and without a shuffle.

    ``cell`` is the shift's index in ``shifts``.
    """
    predicates = [shift.predicate for shift in shifts]
    unique_predicates = list(dict.fromkeys(predicates))
    match_exprs = ", ".join(
        f"coalesce({predicate}, false)" for predicate in unique_predicates
    )
    shift_structs = ", ".join(
        f"struct({cell} AS cell, {unique_predicates.index(predicates[cell])} AS _predicate, "
        f"{float(shift.as_seen_in_training().severity)}D AS _drop_rate, "
        f"{float(shift.severity * (shift.shift_type == 'concept'))}D AS _flip_rate)"
        for cell, shift in enumerate(shifts)
    )
    return (
        split_sessions.selectExpr("*", f"array({match_exprs}) AS _matches")
        .selectExpr("*", f"inline(array({shift_structs}))")
        .selectExpr("*", "_matches[_predicate] AS _target")
        .filter("draw >= _drop_rate OR _target = (split_name = 'test')")
        .withColumns(
            {
                "env": F.expr("if(_target, 'target', 'source')"),
                "y": F.expr(
                    "if(_target AND split_name = 'test' AND draw < _flip_rate, 1 - y, y)"
                ),
            }
        )
        .drop("_matches", "_predicate", "_target", "_drop_rate", "_flip_rate", "draw")
    )


def with_shift_columns(df: DataFrame, shifts: Sequence[Shift]) -> DataFrame:
    """Replace ``cell`` with leading ``shift_type`` and ``severity_pct`` columns."""
    cell = F.col("cell")
    shift_type = F.lit([shift.shift_type for shift in shifts])[cell].alias("shift_type")
    severity = F.lit([shift.severity_pct for shift in shifts])[cell].alias(
        "severity_pct"
    )
    return df.select(shift_type, severity, "*").drop("cell")


def shift_split(
    sessions: DataFrame,
    shift: Shift = Shift(),
    features: Sequence[str] = SESSION_FEATURES,
    seed: int = 42,
    ratio: Sequence[int] = (6, 1, 2),
) -> DataFrame:
    """Return the sessions retained under a single shift, with ``split_name`` and ``env``."""
    return apply_shifts(
        assign_session_splits(sessions, features, seed, ratio), [shift]
    ).drop("cell")


def split_sizes(split_sessions: DataFrame, shifts: Sequence[Shift]) -> DataFrame:
    """Count sessions and positive labels per shift, split and environment."""
    counts = (
        apply_shifts(split_sessions, shifts)
        .groupBy("cell", "split_name", "env")
        .agg(F.count("*").alias("n"), F.sum("y").alias("n_positive"))
    )
    return with_shift_columns(counts, shifts)
