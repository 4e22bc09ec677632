"""Evaluate a table of models and compare a model with earlier runs."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from layerloom import session
from layerloom.batches import FEATURES, TARGET, VectorColumn, lengths, select_vectors
from layerloom.functions.vectors import one_hot
from layerloom.network import Network, row_errors
from layerloom.operators.examples import DIGIT_CLASSES
from layerloom.operators.joins import latest_per_key
from layerloom.operators.metrics import is_correct
from layerloom.operators.scoring import with_predicted_class, with_squared_error
from layerloom.operators.weights import sound_models
from layerloom.sources.folders import checkpoint_dataframe


def compute_model_errors(
    examples: DataFrame,
    models: DataFrame,
    keys: Sequence[str],
    by: Sequence[str] = (),
    inputs: VectorColumn = FEATURES,
) -> DataFrame:
    """Evaluate each valid flat model on the examples that match its input and output widths.

    Returns ``n``, ``total_error`` and ``correct`` (rows whose output and target have the same argmax) per
    model and ``by`` group. Models are split into chunks that fit in one broadcast, and each chunk takes
    one pass over the examples.
    """
    spark = examples.sparkSession
    key_schema = models.select(*keys).schema
    metrics_schema = StructType.fromDDL("n bigint, total_error double, correct bigint")
    schema = StructType([*key_schema, *examples.select(*by).schema, *metrics_schema])
    vectors_df = examples.select(*by, *select_vectors(examples, inputs, TARGET))

    results = [spark.createDataFrame([], schema).limit(0)]
    for model_keys, networks in _chunk_models_for_broadcast(sound_models(models), keys):
        networks_bc = session.broadcast_networks(spark, networks)
        try:
            map_fn = partial(
                _compute_batch_errors,
                networks_bc,
                pa.Table.from_pylist(model_keys, to_arrow_schema(key_schema)),
                by,
                inputs,
            )
            sum_exprs = (F.sum(name).alias(name) for name in metrics_schema.names)
            results.append(
                checkpoint_dataframe(
                    vectors_df.mapInArrow(map_fn, schema)
                    .groupBy(*keys, *by)
                    .agg(*sum_exprs)
                )
            )
        finally:
            networks_bc.destroy()
    return reduce(DataFrame.unionByName, results)


def compare_with_log(
    scored: DataFrame, log: DataFrame, num_classes: int = DIGIT_CLASSES
) -> DataFrame:
    """Compare each run's latest prediction per image with a new model's result for the same image.

    ``scored`` must have ``image_id``, ``label``, ``predicted_class`` and ``squared_error``. The log is first
    deduplicated by run and image, so a frequently rescored image cannot skew the join.
    """
    new_df = scored.select(
        "image_id",
        "label",
        is_correct().alias("new_right"),
        col("squared_error").alias("new_error"),
    )
    latest_df = latest_per_key(log, ["run_name", "image_id"], ["scored_at", "log_id"])
    joined_df = latest_df.join(new_df, "image_id").withColumn(
        "target", one_hot("label", num_classes)
    )
    new_correct = col("new_right")
    old_correct = is_correct()
    return (
        with_squared_error(with_predicted_class(joined_df))
        .groupBy("run_name")
        .agg(
            count("*").alias("n"),
            count_if(new_correct & old_correct).alias("both_right"),
            count_if(new_correct & ~old_correct).alias("only_new_right"),
            count_if(~new_correct & old_correct).alias("only_old_right"),
            count_if(~new_correct & ~old_correct).alias("both_wrong"),
            avg("new_error").alias("new_error_rate"),
            avg("squared_error").alias("old_error_rate"),
        )
    )


def _chunk_models_for_broadcast(
    models: DataFrame, keys: Sequence[str]
) -> Iterator[tuple[list[dict], list[Network]]]:
    model_keys, networks, num_parameters = [], [], 0
    for model in models.select(*keys, "topology", "weights").toLocalIterator():
        if (
            networks
            and num_parameters + len(model.weights) > session.MAX_SHARED_PARAMETERS
        ):
            yield model_keys, networks
            model_keys, networks, num_parameters = [], [], 0
        model_keys.append({key: model[key] for key in keys})
        networks.append(Network(model.topology, model.weights))
        num_parameters += len(model.weights)
    if networks:
        yield model_keys, networks


def _compute_batch_errors(
    shared: Broadcast,
    names: pa.Table,
    by: Sequence[str],
    inputs: VectorColumn,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    indices_by_widths: dict[tuple[int, int], list[int]] = {}
    for index, network in enumerate(shared.value):
        indices_by_widths.setdefault(
            (network.topology[0], network.topology[-1]), []
        ).append(index)

    for batch in batches:
        for (input_width, output_width), indices in indices_by_widths.items():
            width_mask = (lengths(batch[inputs.name]) == input_width) & (
                lengths(batch[TARGET.name]) == output_width
            )
            if not width_mask.any():
                continue
            rows = batch if width_mask.all() else batch.filter(width_mask)
            features = inputs.matrix(rows[inputs.name], input_width)
            targets = TARGET.matrix(rows[TARGET.name], output_width)
            for index in indices:
                totals = _sum_metrics_by_group(
                    rows.select(by), shared.value[index].outputs(features), targets
                )
                model_keys = names.take(np.full(totals.num_rows, index))
                result = pa.table(
                    model_keys.columns + totals.columns,
                    model_keys.column_names + totals.column_names,
                )
                yield from result.to_batches()


def _sum_metrics_by_group(
    groups: pa.RecordBatch, outputs: np.ndarray, targets: np.ndarray
) -> pa.Table:
    metrics = {
        "n": np.ones(len(outputs), np.int64),
        "total_error": row_errors(outputs, targets),
        "correct": (outputs.argmax(axis=1) == targets.argmax(axis=1)).astype(np.int64),
    }
    by = groups.schema.names
    table = pa.table({**dict(zip(by, groups.columns)), **metrics})
    totals = table.group_by(by, use_threads=False).aggregate(
        [(name, "sum") for name in metrics]
    )
    return totals.select([*by, *(f"{name}_sum" for name in metrics)]).rename_columns(
        [*by, *metrics]
    )
