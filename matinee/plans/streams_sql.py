"""DuckDB SQL queries that reproduce the final results of :mod:`matinee.plans.streams`."""

from matinee.plans.predictions_sql import ACCURACY, BIN, IS_USABLE, LOG_LOSS
from matinee.plans.ratings_sql import HAS_IDS, IS_COMPLETE, popularity_sql
from matinee.plans.recommendations_sql import RECOMMEND_HYBRID
from matinee.plans.shift_sql import SCORED_SESSIONS

_DISTINCT_EVENTS = "(SELECT DISTINCT * FROM rating_feed)"

STREAM_ITEM_POPULARITY = popularity_sql(_DISTINCT_EVENTS)

STREAM_UPSERT_RATINGS = f"""
SELECT user_id, item_id, rating, ts, event_id FROM rating_feed WHERE {IS_COMPLETE}
QUALIFY row_number() OVER (
    PARTITION BY user_id, item_id ORDER BY ts DESC NULLS LAST, rating DESC, event_id
) = 1
"""

STREAM_USER_STATE = f"""
SELECT user_id, count(*) AS n_events, n_events >= 10 AS active, max(ts) AS last_ts,
       list(item_id ORDER BY ts DESC NULLS LAST, item_id)[1:5] AS recent_ids
FROM {_DISTINCT_EVENTS} WHERE {HAS_IDS} GROUP BY user_id
"""

STREAM_SERVE_REQUESTS = f"""
SELECT request_id, user_id, coalesce(list_count(history_ids), 0) = 0 OR factors IS NULL AS cold,
       coalesce(listed, []) AS item_ids
FROM rec_requests LEFT JOIN user_factors USING (user_id)
LEFT JOIN (
    SELECT request_id, list(item_id ORDER BY rank) AS listed FROM ({RECOMMEND_HYBRID}) GROUP BY ALL
) USING (request_id)
"""

STREAM_SCORE_SESSIONS = f"""
SELECT *, accuracy IS NOT NULL AND row_number() OVER (
              PARTITION BY utc_date ORDER BY round(accuracy, 9) NULLS LAST, group_id
          ) = 1 AS is_worst
FROM (
    SELECT started_at::DATE AS utc_date, group_id, count(*) AS n_sessions,
           count(*) FILTER (y_pred = 1) AS n_flagged, count(*) FILTER ({IS_USABLE}) AS n_evaluated,
           {ACCURACY} FILTER ({IS_USABLE}) AS accuracy, {LOG_LOSS} FILTER ({IS_USABLE}) AS log_loss
    FROM ({SCORED_SESSIONS}) GROUP BY ALL
)
"""

STREAM_CALIBRATION = f"""
SELECT run_id, train_method, env, week_start, count(*) AS n, avg(y_prob) AS mean_prob,
       avg(y_true) AS positive_rate, avg(abs(bin_gap)) AS ece
FROM (
    SELECT *, date_trunc('week', scored_at)::DATE AS week_start,
           avg(y_true - y_prob) OVER (PARTITION BY run_id, train_method, env, week_start, {BIN})
               AS bin_gap
    FROM qoe_predictions WHERE {IS_USABLE}
) GROUP BY ALL
"""
