"""DuckDB SQL equivalents of the streaming queries' final output tables."""

from layerloom.plans.inputs_sql import (
    LINES,
    PREDICTION_LOG,
    SCANS,
    SCORED,
    one_hot,
    squared_error,
    forward_saved_models,
    utc_date,
)

STREAM_SCORE_DIGIT_FILES = f"""
WITH {LINES}, {forward_saved_models("digits_main")}, {SCORED}
SELECT label, predicted_class, count(*) AS n, sum(squared_error) AS total_error FROM scored GROUP BY ALL"""

STREAM_SCORE_SCANS = f"""
WITH {SCANS}, {forward_saved_models("digits_main")} SELECT id AS scan_id, prediction, predicted_class FROM outputs"""

STREAM_HOURLY_CLASS_COUNTS = f"""
WITH {SCANS}, {forward_saved_models("digits_main")}
SELECT to_timestamp(floor(epoch(scanned_at) / 3600) * 3600) AS hour_start, predicted_class, count(*) AS n,
       avg(list_max(prediction)) AS mean_top_score, count(*) FILTER (list_max(prediction) < 0.5) AS unsure
FROM examples JOIN outputs USING (id) WHERE scanned_at IS NOT NULL GROUP BY ALL"""

STREAM_PAIR_SCANS_WITH_LABELS = f"""
WITH {SCANS}, {forward_saved_models("digits_main")},
valid_labels AS (SELECT DISTINCT *, {one_hot("label")} AS target FROM scan_labels WHERE label BETWEEN 0 AND 9)
SELECT scan_id, labelled_at, label, predicted_class, {squared_error("prediction", "target")} AS squared_error
FROM examples JOIN outputs USING (id) JOIN valid_labels ON scan_id = id
WHERE epoch_us(labelled_at) - epoch_us(scanned_at) BETWEEN 0 AND 86400000000"""

STREAM_RUNNING_ERROR = f"""
WITH {PREDICTION_LOG}
SELECT run_name, {utc_date("scored_at")} AS score_day, count(*) AS n, avg(squared_error) AS error_rate,
       avg((predicted_class = label)::INT) AS accuracy
FROM judged_log GROUP BY ALL"""

STREAM_UPSERT_LATEST_PREDICTIONS = f"""
WITH {PREDICTION_LOG}
SELECT image_id, log_id, run_name, scored_at, prediction, predicted_class FROM complete_log
QUALIFY row_number() OVER (PARTITION BY image_id ORDER BY scored_at DESC, log_id DESC) = 1"""
