"""Jobs for versioned per-site models stored as weight rows. Incomplete versions are skipped."""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, get, max_by, reverse, size
from pyspark.sql.types import StructType

from layerloom.batches import to_matrix, to_vectors
from layerloom.network import Network
from layerloom.operators.joins import AsOfColumns, latest_per_key, map_as_of
from layerloom.operators.weights import collect_weights
from layerloom.sources.folders import checkpoint_dataframe, require_paths_absent
from layerloom.sources.keyed_table import KeyedTable
from layerloom.sources.tables import write_and_read
from layerloom.training.optimizers import Optimizer, constant_steps, lbfgs
from layerloom.training.sites import SiteExamples

# A candidate must beat the current model by more than floating-point rounding error.
PROMOTION_MARGIN = 1e-9

_SITE_TIMELINE = AsOfColumns(
    "site_id", "example_id", "recorded_at", "model_id", "saved_at"
)
_CURRENT_MODEL_SCHEMA = "site_id bigint, model_id bigint, saved_at timestamp, topology array<int>, weights array<double>"


def current_models(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table of each site's most recently saved model, with ties broken by the larger id."""
    return KeyedTable(
        spark, path, _CURRENT_MODEL_SCHEMA, ["site_id"], ["saved_at", "model_id"]
    )


def publish(versions: DataFrame, weights: DataFrame, path: str) -> None:
    """Upsert the complete model versions into the current models table."""
    current_models(versions.sparkSession, path).upsert(
        collect_weights(versions, weights, ["model_id"])
    )


def score_as_of(
    examples: DataFrame, versions: DataFrame, weights: DataFrame, input_width: int
) -> DataFrame:
    """Add ``model_id`` and ``prediction`` using the site's latest model as of ``recorded_at``.

    Both are null if there is no such model. The models table grows with the number of sites, so it is shuffled
    with the examples rather than broadcast.
    """
    compatible_versions = versions.filter(get("topology", 0) == input_width)
    models = checkpoint_dataframe(
        collect_weights(compatible_versions, weights, ["model_id"])
    )
    added_schema = StructType(
        [models.schema["model_id"], *StructType.fromDDL("prediction array<double>")]
    )
    return map_as_of(
        examples, models, _SITE_TIMELINE, _score_by_model, added_schema, size("weights")
    )


def retrain_and_promote(
    train: DataFrame,
    test: DataFrame,
    versions: DataFrame,
    weights: DataFrame,
    path: str,
    widths: tuple[int, int],
    rule: Optimizer = lbfgs,
) -> DataFrame:
    """Fine-tune each site's current model and promote the candidate only if it lowers the test error.

    The current model is the site's latest complete version with the given input and output ``widths``. For each
    such site, the selected model (candidate or current) is written to the new directory ``path`` as a flat
    model. Returns a report with one row per site, including the ``published_weights`` read back from ``path``.
    """
    require_paths_absent(train.sparkSession, path)
    compatible_versions = versions.filter(
        (get("topology", 0) == widths[0]) & (get(reverse("topology"), 0) == widths[1])
    )
    current = checkpoint_dataframe(
        latest_per_key(
            collect_weights(compatible_versions, weights, ["model_id"]),
            ["site_id"],
            ["saved_at", "model_id"],
        )
    )
    (largest_topology,) = current.agg(max_by("topology", size("weights"))).first()
    template_network = Network.random(largest_topology or widths, seed=0)

    with SiteExamples(train, template_network) as sites:
        trained = sites.fit_each(current, rule).selectExpr(
            "site_id", "n AS train_rows", "weights AS trained"
        )
        candidates = current.join(trained, "site_id", "left").withColumn(
            "candidate", coalesce("trained", "weights")
        )
        candidates = checkpoint_dataframe(candidates.drop("trained"))
    with SiteExamples(test, template_network) as sites:
        evaluate = partial(
            sites.fit_each, rule=partial(constant_steps, steps=0, step_size=0.0)
        )
        current_errors = evaluate(candidates).selectExpr(
            "site_id", "n AS test_rows", "2 * start_loss AS current_error"
        )
        candidate_metrics = evaluate(candidates.withColumn("weights", col("candidate")))
        errors = current_errors.join(
            candidate_metrics.selectExpr(
                "site_id", "2 * start_loss AS candidate_error"
            ),
            "site_id",
        )
        is_improved = col("current_error") - col("candidate_error") > PROMOTION_MARGIN
        report = checkpoint_dataframe(
            candidates.join(errors, "site_id", "left").withColumn(
                "promoted", is_improved.eqNullSafe(True)
            )
        )

    selected_models = report.selectExpr(
        "site_id", "topology", "if(promoted, candidate, weights) AS weights"
    )
    published = write_and_read(selected_models, path).selectExpr(
        "site_id", "weights AS published_weights"
    )
    return (
        report.fillna(0, ["train_rows", "test_rows"])
        .join(published, "site_id")
        .selectExpr(
            *(
                "site_id",
                "model_id",
                "topology",
                "train_rows",
                "test_rows",
                "candidate AS candidate_weights",
            ),
            *("current_error", "candidate_error", "promoted", "published_weights"),
        )
    )


def _score_by_model(
    examples: pa.StructArray, models: pa.StructArray, current: pa.Array
) -> list[pa.Array]:
    """Score each model's examples as one batch. They are contiguous because the input is sorted by site and time."""
    model_indices = current.fill_null(-1).to_numpy()
    features = examples.field("features")
    predictions = []
    topologies = models.field("topology")
    weights = models.field("weights")
    starts = np.flatnonzero(np.diff(model_indices, prepend=-2))
    for start, stop, model_index in zip(
        starts, [*starts[1:], len(model_indices)], model_indices[starts]
    ):
        if model_index < 0:
            predictions.append(pa.nulls(stop - start, pa.list_(pa.float64())))
        else:
            network = Network(
                topologies[model_index].as_py(), weights[model_index].values
            )
            predictions.append(
                to_vectors(
                    network.outputs(
                        to_matrix(features[start:stop], network.topology[0])
                    )
                )
            )
    return [
        pc.struct_field(models, "model_id").take(current),
        pa.concat_arrays(predictions),
    ]
