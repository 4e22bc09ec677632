"""DuckDB reference SQL for the scoring queries."""

from layerloom.plans.inputs_sql import (
    PREDICTION_LOG,
    IMAGES,
    SITE_MODELS,
    finite,
    forward,
    forward_saved_models,
    top_class,
)

PREDICT_IMAGES = f"""
WITH {IMAGES}, {forward_saved_models("digits_main")}
SELECT id AS image_id, label, prediction, predicted_class FROM examples JOIN outputs USING (id)"""

HIDDEN_LAYER_FEATURES = f"""
WITH {IMAGES}, {forward_saved_models("digits_deep")} SELECT id AS image_id, a AS hidden_features FROM layer_2"""

ALL_LAYER_ACTIVATIONS = f"""
WITH examples AS (
    SELECT example_id AS id, features FROM vector_examples
    WHERE task = 'tags' AND len(features) = 12 AND {finite("features")}),
{forward_saved_models("tags_start")}
SELECT id AS example_id, layer, a AS activations FROM activations"""

AFFINE_AND_SIGMOID_LAYER = f"""
WITH {IMAGES}, {forward_saved_models("digits_small")}
SELECT id AS image_id, sums AS weighted_sums, a AS activations FROM layer_1"""

ENSEMBLE_PREDICT = f"""
WITH {IMAGES}, {forward_saved_models("digits_main", "digits_small", "digits_deep", "digits_direct")},
means AS (
    SELECT id, k, avg(v) AS v FROM (SELECT id, unnest(prediction) AS v, unnest(range(10)) AS k FROM outputs)
    GROUP BY ALL),
votes AS (SELECT id, list(v ORDER BY k) AS mean, {top_class("mean")} AS winner FROM means GROUP BY id)
SELECT id AS image_id, mean AS prediction, winner AS predicted_class,
       (count(*) FILTER (outputs.predicted_class = winner))::INT AS agreeing
FROM votes JOIN outputs USING (id) GROUP BY id, mean, winner"""

SCORE_WITH_SITE_MODELS = f"""
WITH {SITE_MODELS},
examples AS (SELECT * FROM vector_examples WHERE task = 'gauge' AND len(features) = 4 AND {finite("features")}),
matched AS (
    SELECT example_id AS id, model_id AS model_name, features
    FROM examples JOIN complete_site_models USING (site_id) WHERE topology[1] = 4 AND saved_at <= recorded_at
    QUALIFY row_number() OVER (PARTITION BY example_id ORDER BY saved_at DESC, model_id DESC) = 1),
named_rows AS (
    SELECT model_id AS model_name, * FROM site_rows WHERE model_id IN (SELECT model_id FROM complete_site_models)),
{forward("FROM matched", "named_rows")}
SELECT example_id, model_name AS model_id, prediction FROM examples LEFT JOIN outputs ON id = example_id"""

BACKFILL_PREDICTIONS = f"""
WITH {PREDICTION_LOG}, {IMAGES}, {forward_saved_models("digits_main")}
SELECT image_id, run_name AS scored_by, prediction, predicted_class FROM complete_log
QUALIFY row_number() OVER (PARTITION BY image_id ORDER BY scored_at DESC, log_id DESC) = 1
UNION ALL
SELECT id, model_name, prediction, predicted_class FROM outputs WHERE id NOT IN (SELECT image_id FROM complete_log)"""
