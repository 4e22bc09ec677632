"""DuckDB SQL equivalents of the evaluation queries that have exact results."""

from layerloom.plans.inputs_sql import (
    DECIMAL,
    LABELLED_IMAGES,
    PREDICTION_LOG,
    MODELS,
    SCORED,
    finite,
    forward,
    one_hot,
    squared_error,
    forward_saved_models,
    top_class,
    utc_date,
)

SCORED_IMAGES = f"{LABELLED_IMAGES}, {forward_saved_models('digits_main')}, {SCORED}"

EMBEDDING_ERROR_SUMMARY = f"""
WITH examples AS (
    SELECT vec_id AS id, embedding::DOUBLE[] AS features, label, {one_hot("label")} AS target
    FROM embeddings WHERE len(embedding) = 64 AND {finite("embedding")} AND label BETWEEN 0 AND 9),
{forward_saved_models("embedding_start")}, {SCORED}
SELECT count(*) AS n, (SELECT count(*) FROM embeddings) - count(*) AS skipped,
       sum(squared_error) AS total_sse, avg(squared_error) AS mean_row_sse
FROM scored"""

RANK_MODELS = f"""
WITH {LABELLED_IMAGES}, {MODELS},
{forward("FROM examples JOIN sound_models ON topology[1] = len(features) AND topology[-1] = len(target)")}, {SCORED}
SELECT model_name, folder, count(*) AS n, avg(squared_error) AS error_rate, avg(is_right::INT) AS accuracy,
       (row_number() OVER (PARTITION BY folder ORDER BY round(error_rate, 9), model_name))::INT AS model_rank
FROM scored GROUP BY model_name, folder"""

CONFUSION_MATRIX = f"""
WITH {SCORED_IMAGES},
grid AS (
    SELECT folder, (cell // 10)::INT AS label, (cell % 10)::INT AS predicted_class
    FROM (SELECT folder, unnest(range(100)) AS cell FROM (SELECT DISTINCT folder FROM scored)))
SELECT folder, label, predicted_class, count(id) AS n,
       n / nullif(sum(n) OVER (PARTITION BY folder, label), 0) AS label_share
FROM grid LEFT JOIN scored USING (folder, label, predicted_class) GROUP BY folder, label, predicted_class"""

REJECT_THRESHOLD_CURVE = f"""
WITH {SCORED_IMAGES}
SELECT level::INT AS threshold_percent, count(id) AS accepted, count(id) FILTER (is_right) AS correct,
       accepted / nullif((SELECT count(*) FROM scored), 0) AS coverage, correct / nullif(accepted, 0) AS accuracy
FROM range(0, 100, 5) levels(level) LEFT JOIN scored ON list_max(prediction) >= level / 100 GROUP BY level"""

ERROR_BY_WRITER = f"""
WITH {SCORED_IMAGES}
SELECT writer_id, count(*) AS n, avg(squared_error) AS error_rate, avg(is_right::INT) AS accuracy,
       sum(squared_error) / sum(sum(squared_error)) OVER () AS error_share
FROM scored WHERE writer_id IS NOT NULL GROUP BY writer_id"""

DAILY_ERROR_TREND = f"""
WITH {SCORED_IMAGES}
SELECT {utc_date("captured_at")} AS capture_day, count(*) AS n, avg(squared_error) AS error_rate,
       avg(is_right::INT) AS accuracy, sum(sum(squared_error)) OVER week / sum(count(*)) OVER week AS week_error_rate
FROM scored WHERE captured_at IS NOT NULL GROUP BY capture_day
WINDOW week AS (ORDER BY capture_day RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW)"""

WORST_EXAMPLES_PER_CLASS = f"""
WITH {SCORED_IMAGES}
SELECT label, (row_number() OVER (PARTITION BY label ORDER BY round(squared_error, 9) DESC, id))::INT AS place,
       id AS image_id, predicted_class, squared_error
FROM scored QUALIFY place <= 20"""

COMPARE_WITH_LOGGED_RUNS = f"""
WITH {SCORED_IMAGES}, {PREDICTION_LOG},
latest AS (
    SELECT run_name, image_id AS id, predicted_class = label AS was_right, squared_error AS old_error FROM judged_log
    QUALIFY row_number() OVER (PARTITION BY run_name, image_id ORDER BY scored_at DESC, log_id DESC) = 1)
SELECT run_name, count(*) AS n,
       count(*) FILTER (is_right AND was_right) AS both_right,
       count(*) FILTER (is_right AND NOT was_right) AS only_new_right,
       count(*) FILTER (NOT is_right AND was_right) AS only_old_right,
       count(*) FILTER (NOT is_right AND NOT was_right) AS both_wrong,
       avg(squared_error) AS new_error_rate, avg(old_error) AS old_error_rate
FROM latest JOIN scored USING (id) GROUP BY run_name"""

DECODE_CLASSES = f"""
WITH outputs AS (
    SELECT DISTINCT ON (log_id) log_id, if({finite("prediction")}, prediction, NULL) AS p FROM prediction_log)
SELECT * EXCLUDE (p), top_score - list_max(list_filter(p, lambda v, i: i != predicted_class + 1)) AS margin
FROM (SELECT log_id, p, {top_class("p")} AS predicted_class, list_max(p) AS top_score FROM outputs)"""

PAIR_PREDICTIONS_WITH_TARGETS = f"""
WITH {PREDICTION_LOG}
SELECT log_id, image_id, run_name, prediction, target, squared_error, squared_error / 2 AS row_loss FROM judged_log"""

PER_CLASS_METRICS = f"""
WITH {PREDICTION_LOG}
SELECT run_name, digit, count(*) FILTER (label = digit) AS labelled,
       count(*) FILTER (predicted_class = digit) AS predicted,
       count(*) FILTER (label = digit AND predicted_class = digit) AS correct,
       correct / nullif(predicted, 0) AS class_precision, correct / nullif(labelled, 0) AS class_recall,
       2 * correct / nullif(labelled + predicted, 0) AS f1
FROM (SELECT *, unnest(range(10))::INT AS digit FROM judged_log) GROUP BY run_name, digit"""

TOP_K_ACCURACY = f"""
WITH {PREDICTION_LOG},
ranked AS (
    SELECT run_name, digit = label AS is_label,
           row_number() OVER (PARTITION BY log_id ORDER BY score DESC, digit) AS place
    FROM (SELECT *, unnest(range(10)) AS digit, unnest(prediction) AS score FROM judged_log))
SELECT run_name, k, count(*) AS n, count(*) FILTER (place <= k) AS hits, hits / n AS accuracy
FROM (SELECT *, unnest(range(1, 11))::INT AS k FROM ranked WHERE is_label) GROUP BY run_name, k"""

PER_CLASS_AUC = f"""
WITH {PREDICTION_LOG},
ranked AS (
    SELECT run_name, digit, digit = label AS is_positive,
           rank() OVER (PARTITION BY run_name, digit ORDER BY score)
           + (count(*) OVER (PARTITION BY run_name, digit, score) - 1) / 2 AS mid_rank
    FROM (SELECT *, unnest(range(10))::INT AS digit, unnest(prediction) AS score FROM judged_log))
SELECT run_name, digit, count(*) FILTER (is_positive) AS positives, count(*) FILTER (NOT is_positive) AS negatives,
       (sum(mid_rank) FILTER (is_positive) - positives * (positives + 1) / 2) / nullif(positives * negatives, 0) AS auc
FROM ranked GROUP BY run_name, digit"""

EVALUATE_SAVED_OUTPUTS = rf"""
WITH parsed AS (
    SELECT run_name,
           regexp_full_match(line, '\(\[{DECIMAL}(,{DECIMAL})*\],\[{DECIMAL}(,{DECIMAL})*\]\)') AS well_formed,
           try_cast(string_split(split_part(line[3:-3], '],[', 1), ',') AS DOUBLE[]) AS scores,
           try_cast(string_split(split_part(line[3:-3], '],[', 2), ',') AS DOUBLE[]) AS target
    FROM output_lines),
judged AS (
    SELECT run_name, well_formed AND len(scores) = len(target) AND {finite("scores")} AND {finite("target")} AS good,
           {squared_error("scores", "target")} AS row_error, {top_class("scores")} = {top_class("target")} AS is_right
    FROM parsed)
SELECT run_name, count(*) FILTER (good) AS n, count(*) - n AS bad_lines, sum(row_error) FILTER (good) AS total_error,
       avg(row_error) FILTER (good) AS error_rate, avg(is_right::INT) FILTER (good) AS accuracy
FROM judged GROUP BY run_name"""
