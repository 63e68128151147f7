"""DuckDB SQL equivalents of the :mod:`matinee.plans.shift` plans that can be expressed in SQL."""

from matinee.plans.predictions_sql import ACCURACY, BIN, IS_USABLE, LOG_LOSS

_SESSIONS_WITH_SPLIT = """
(SELECT *, ['train', 'train', 'train', 'train', 'train', 'train', 'val', 'test', 'test']
               [('0x' || md5('42:' || session_id)[1:8])::BIGINT % 9 + 1] AS split_name,
        ('0x' || md5('42:' || session_id)[9:16])::BIGINT / 2 ^ 32 AS u,
        coalesce(region_name IN ('highland', 'islands'), false) AS in_region,
        coalesce(device = 'mobile', false) AS on_device
 FROM (SELECT DISTINCT * FROM qoe_sessions)
 WHERE y IN (0, 1)
   AND rtt_ms + throughput_mbps + loss_pct + cpu_load + buffer_s + bitrate_mbps IS NOT NULL)
"""

SHIFTED_SESSIONS = f"""
SELECT *, if(in_region OR on_device, 'target', 'source') AS env FROM {_SESSIONS_WITH_SPLIT}
WHERE NOT (u < 0.7 AND env = if(split_name = 'test', 'source', 'target'))
"""

SHIFT_SPLIT = (
    f"SELECT session_id, split_name, env, group_id, y FROM ({SHIFTED_SESSIONS})"
)

SHIFT_GRID_SPLITS = f"""
SELECT shift_type, severity_pct, split_name, if(is_target, 'target', 'source') AS env,
       count(*) AS n,
       sum(if(shift_type = 'concept' AND struck AND is_target AND split_name = 'test', 1 - y, y))
           ::BIGINT AS n_positive
FROM (
    SELECT *, u < severity_pct / 100 AS struck,
           CASE shift_type WHEN 'region' THEN in_region WHEN 'device' THEN on_device
                WHEN 'region_device' THEN in_region OR on_device
                WHEN 'concept' THEN coalesce(abr_policy = 'eager', false) ELSE false
           END AS is_target
    FROM {_SESSIONS_WITH_SPLIT}, (SELECT unnest([0, 40, 70, 90]) AS severity_pct),
         (SELECT unnest(['none', 'region', 'device', 'region_device', 'concept']) AS shift_type)
)
WHERE shift_type IN ('none', 'concept') OR NOT struck OR is_target = (split_name = 'test')
GROUP BY ALL
"""

IMPORTANCE_WEIGHTS = f"""
SELECT session_id, if(in_test = 0, 0, least(10, (in_test / n_test) / (in_train / n_train))) AS weight
FROM (
    SELECT *, count(*) FILTER (split_name = 'test') OVER stratum AS in_test,
           count(*) FILTER (split_name = 'train') OVER stratum AS in_train,
           count(*) FILTER (split_name = 'test') OVER () AS n_test,
           count(*) FILTER (split_name = 'train') OVER () AS n_train
    FROM ({SHIFTED_SESSIONS}) WINDOW stratum AS (PARTITION BY region_name, device, network)
) WHERE split_name = 'train'
"""

CORAL_DISTANCE = f"""
WITH sessions AS ({SHIFTED_SESSIONS}), standardised AS (
    SELECT session_id, split_name, feature,
           coalesce(raw / nullif(stddev_samp(raw) FILTER (split_name = 'train')
                                 OVER (PARTITION BY feature), 0), 0) AS x
    FROM (
        UNPIVOT sessions ON rtt_ms, throughput_mbps, loss_pct, cpu_load, buffer_s, bitrate_mbps
        INTO NAME feature VALUE raw
    )
), gaps AS (
    SELECT covar_samp(a.x, b.x) FILTER (split_name = 'train')
           - covar_samp(a.x, b.x) FILTER (split_name = 'test') AS gap
    FROM standardised a JOIN standardised b USING (session_id, split_name)
    GROUP BY a.feature, b.feature
)
SELECT count(*) FILTER (split_name = 'train') AS n_train,
       count(*) FILTER (split_name = 'test') AS n_test,
       (SELECT sum(gap * gap) / 144 FROM gaps) AS distance
FROM sessions
"""

SCORED_SESSIONS = """
SELECT DISTINCT *, y AS y_true,
       1 / (1 + exp(-(-0.987654 + 0.01 * rtt_ms - 0.055 * throughput_mbps + 0.8 * loss_pct
                      + 1.9 * cpu_load - 0.125 * buffer_s + 0.11 * bitrate_mbps))) AS y_prob,
       (y_prob >= 0.5)::INT AS y_pred
FROM qoe_sessions
"""

PREDICT_PROBA = f"SELECT session_id, y_prob, y_pred FROM ({SCORED_SESSIONS})"

SLICE_DEGRADATION = f"""
WITH used AS (SELECT * FROM ({SCORED_SESSIONS}) WHERE {IS_USABLE}), sliced AS (
    SELECT y_true, y_prob, unnest(['region_name', 'device', 'network', 'abr_policy']) AS dimension,
           coalesce(unnest([region_name, device, network, abr_policy]), 'unknown') AS slice_value
    FROM used
)
SELECT dimension, slice_value, count(*) AS n, {ACCURACY} AS accuracy, {LOG_LOSS} AS log_loss,
       avg(abs(bin_gap)) AS ece, accuracy - (SELECT {ACCURACY} FROM used) AS accuracy_gap
FROM (
    SELECT *, avg(y_true - y_prob) OVER (PARTITION BY dimension, slice_value, {BIN}) AS bin_gap
    FROM sliced
) GROUP BY dimension, slice_value
"""

FEATURE_DRIFT = """
WITH sided AS (
    SELECT *, unnest(['region', 'device', 'network', 'policy']) AS shift_type,
           unnest([region_name IN ('highland', 'islands'), device = 'mobile',
                   network IN ('cellular', 'satellite'), abr_policy = 'eager']) IS TRUE AS is_target
    FROM (SELECT DISTINCT * FROM qoe_sessions)
), gaps AS (
    SELECT *, count(x) FILTER (is_target) OVER up_to / nullif(count(x) FILTER (is_target) OVER whole, 0)
              - count(x) FILTER (NOT is_target) OVER up_to / nullif(count(x) FILTER (NOT is_target) OVER whole, 0)
              AS gap
    FROM sided
    UNPIVOT INCLUDE NULLS (x FOR feature IN (rtt_ms, throughput_mbps, loss_pct, cpu_load, buffer_s, bitrate_mbps))
    WINDOW whole AS (PARTITION BY shift_type, feature), up_to AS (PARTITION BY shift_type, feature ORDER BY x)
)
SELECT shift_type, feature, count(x) FILTER (NOT is_target) AS n_source, count(x) FILTER (is_target) AS n_target,
       avg(x) FILTER (NOT is_target) AS mean_source, avg(x) FILTER (is_target) AS mean_target,
       max(abs(gap)) AS ks_distance,
       (row_number() OVER (PARTITION BY shift_type ORDER BY round(ks_distance, 9) DESC NULLS LAST, feature))::INT
           AS rank
FROM gaps GROUP BY shift_type, feature
"""
