"""DuckDB SQL equivalents of the digit file queries."""

from layerloom.plans.inputs_sql import LINES, SCORED, forward_saved_models

INGEST_DIGIT_FILES = (
    f"WITH {LINES} SELECT id AS line_id, folder, label, features, target FROM examples"
)

SCORE_DIGIT_FILES = f"""
WITH {LINES}, {forward_saved_models("digits_main")}, {SCORED}
SELECT id AS line_id, folder, target, prediction, predicted_class, squared_error FROM scored"""

EVALUATE_DIGIT_FILES = f"""
WITH {LINES}, {forward_saved_models("digits_main")}, {SCORED}
SELECT folders.folder, count(id) AS n, count(line_id) - count(id) AS bad_lines, sum(squared_error) AS total_error,
       avg(squared_error) AS error_rate, avg(is_right::INT) AS accuracy
FROM (VALUES ('train'), ('test')) folders(folder)
LEFT JOIN judged_lines USING (folder) LEFT JOIN scored ON id = line_id
GROUP BY folders.folder"""

VALIDATE_DIGIT_FILES = f"""
WITH {LINES}
SELECT folder, file_name, verdict, count(*) AS n, min(line_id) AS first_line_id FROM judged_lines GROUP BY ALL"""
