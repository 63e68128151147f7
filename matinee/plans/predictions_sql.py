"""DuckDB SQL reference queries for :mod:`matinee.plans.predictions`."""

IS_USABLE = "y_true IN (0, 1) AND y_prob BETWEEN 0 AND 1"
ACCURACY = "avg((y_true = (y_prob >= 0.5)::INT)::INT)"
LOG_LOSS = "avg(-ln(greatest(if(y_true = 1, y_prob, 1 - y_prob), 1e-15)))"
BIN = "least(9, floor(10 * y_prob))::INT"

_RUN_KEYS = "run_id, train_method"
_USABLE_PREDICTIONS = f"(SELECT * FROM qoe_predictions WHERE {IS_USABLE})"
_TEST_PREDICTIONS = f"(SELECT * FROM {_USABLE_PREDICTIONS} WHERE split_name = 'test')"


def _metrics_sql(relation: str, group_keys: str) -> str:
    """Build the grouped metrics query. AUC is the Mann-Whitney statistic, from the mean rank of the positives."""
    return f"""
SELECT {group_keys}, count(*) AS n, {ACCURACY} AS accuracy, {LOG_LOSS} AS log_loss,
       (avg(middle_rank) FILTER (y_true = 1) - (sum(y_true) + 1) / 2) / nullif(sum(1 - y_true), 0)
           AS auc
FROM (
    SELECT *, (rank() OVER w + count(*) OVER w) / 2 AS middle_rank FROM {relation}
    WINDOW w AS (PARTITION BY {group_keys} ORDER BY y_prob)
) GROUP BY {group_keys}
"""


AVERAGE_METRICS = _metrics_sql(_USABLE_PREDICTIONS, f"{_RUN_KEYS}, split_name")

WRITE_METRICS = _metrics_sql(_USABLE_PREDICTIONS, f"{_RUN_KEYS}, split_name, group_id")

WORST_GROUP_METRICS = f"""
SELECT *,
       row_number() OVER (run ORDER BY round(accuracy, 9), group_id) = 1 AS worst_accuracy,
       row_number() OVER (run ORDER BY round(log_loss, 9) DESC, group_id) = 1 AS worst_log_loss,
       row_number() OVER (run ORDER BY round(auc, 9) NULLS LAST, group_id) = 1
           AND auc IS NOT NULL AS worst_auc
FROM ({_metrics_sql(_TEST_PREDICTIONS, f"{_RUN_KEYS}, group_id")}) WINDOW run AS (PARTITION BY {_RUN_KEYS})
"""

RELIABILITY_BINS = f"""
SELECT {_RUN_KEYS}, split_name, {BIN} AS bin, count(*) AS n, avg(y_prob) AS mean_prob,
       avg(y_true) AS positive_rate
FROM {_USABLE_PREDICTIONS} GROUP BY ALL
"""

CALIBRATION_ERROR = f"""
SELECT {_RUN_KEYS}, split_name, sum(b.n)::BIGINT AS n,
       sum(b.n * abs(positive_rate - mean_prob)) / sum(b.n) AS ece
FROM ({RELIABILITY_BINS}) b GROUP BY {_RUN_KEYS}, split_name
"""

THRESHOLD_CONFUSION = f"""
SELECT {_RUN_KEYS}, threshold_pct,
       count(*) FILTER (y_prob >= threshold_pct / 100 AND y_true = 1) AS tp,
       count(*) FILTER (y_prob >= threshold_pct / 100 AND y_true = 0) AS fp,
       count(*) FILTER (y_prob < threshold_pct / 100 AND y_true = 1) AS fn,
       count(*) FILTER (y_prob < threshold_pct / 100 AND y_true = 0) AS tn
FROM (SELECT *, unnest(range(10, 100, 10))::INT AS threshold_pct FROM {_TEST_PREDICTIONS}) GROUP BY ALL
"""

SHIFT_DEGRADATION = f"""
WITH metrics AS ({_metrics_sql(_USABLE_PREDICTIONS, f"{_RUN_KEYS}, split_name, env")})
SELECT m.*, m.accuracy - b.accuracy AS accuracy_change, m.log_loss - b.log_loss AS log_loss_change,
       m.auc - b.auc AS auc_change
FROM metrics m
LEFT JOIN (SELECT * FROM metrics WHERE split_name = 'val' AND env = 'source') b USING ({_RUN_KEYS})
"""

GROUP_DRO_WEIGHTS = f"""
SELECT *, exp(0.05 * mean_loss) / sum(exp(0.05 * mean_loss)) OVER (PARTITION BY {_RUN_KEYS}) AS weight
FROM (
    SELECT {_RUN_KEYS}, group_id, count(*) AS n, {LOG_LOSS} AS mean_loss FROM {_USABLE_PREDICTIONS}
    WHERE split_name = 'val' GROUP BY ALL
)
"""

COMPARE_METHODS = f"""
WITH worst AS (
    SELECT {_RUN_KEYS}, min(accuracy) AS accuracy FROM ({WORST_GROUP_METRICS}) GROUP BY {_RUN_KEYS}
)
SELECT run_id, w.train_method, a.accuracy, ece, w.accuracy AS worst_group_accuracy,
       w.accuracy - erm.accuracy AS gain_over_erm,
       (row_number() OVER (PARTITION BY run_id ORDER BY round(w.accuracy, 9) DESC, w.train_method))
           ::INT AS rank
FROM worst w
JOIN ({AVERAGE_METRICS}) a USING ({_RUN_KEYS})
JOIN ({CALIBRATION_ERROR}) USING ({_RUN_KEYS}, split_name)
LEFT JOIN (SELECT run_id, accuracy FROM worst WHERE train_method = 'erm') erm USING (run_id)
WHERE split_name = 'test'
"""

WRITE_PREDICTIONS = f"""
SELECT {_RUN_KEYS}, y_true, y_prob, (y_prob >= 0.5)::INT AS y_pred, group_id, env
FROM qoe_predictions WHERE split_name = 'test'
"""

# Isotonic regression by the max-min formula: fit(i) = max over a <= i of min over b >= i of mean(y[a..b]).
RECALIBRATE_PREDICTIONS = f"""
WITH points AS (
    SELECT run_id, train_method, y_prob AS x, count(*) AS n, sum(y_true) AS hits,
           sum(n) OVER rising AS n_so_far, sum(hits) OVER rising AS hits_so_far
    FROM qoe_predictions WHERE split_name = 'val' AND {IS_USABLE}
    GROUP BY run_id, train_method, y_prob WINDOW rising AS (PARTITION BY run_id, train_method ORDER BY y_prob)
), curves AS (
    SELECT run_id, train_method, x, max(least_mean) AS y
    FROM (
        SELECT run_id, train_method, b.x,
               min((b.hits_so_far - a.hits_so_far + a.hits) / (b.n_so_far - a.n_so_far + a.n))
                   OVER (PARTITION BY run_id, train_method, a.x ORDER BY b.x DESC) AS least_mean
        FROM points a JOIN points b USING (run_id, train_method) WHERE a.x <= b.x
    ) GROUP BY ALL
), bracketed AS (
    SELECT prediction_id, run_id, train_method, y_prob,
           max(x) FILTER (x <= y_prob) AS x0, max(y) FILTER (x <= y_prob) AS y0,
           min(x) FILTER (x > y_prob) AS x1, min(y) FILTER (x > y_prob) AS y1
    FROM qoe_predictions LEFT JOIN curves USING (run_id, train_method) WHERE split_name = 'test' GROUP BY ALL
)
SELECT prediction_id, run_id, train_method, y_prob,
       if(y_prob BETWEEN 0 AND 1, coalesce(y0 + (y1 - y0) * (y_prob - x0) / (x1 - x0), y0, y1), NULL)
           AS calibrated_prob,
       (round(calibrated_prob, 9) >= 0.5)::INT AS y_pred
FROM bracketed
"""
