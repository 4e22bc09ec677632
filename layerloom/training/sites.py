"""Train one model per site, for any number of sites with heavily skewed row counts.

Sites up to a size threshold are aggregated into one row each and trained locally, many per task.
Larger sites are never collected: their rows stay distributed across the cluster and they are trained
in waves of bounded size, with all sites in a wave sharing each Spark pass. Both paths run the same
optimizer on all of a site's rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Mapping
from contextlib import ExitStack
from functools import cached_property, partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_prepend,
    ceil,
    col,
    collect_list,
    concat,
    count,
    count_if,
    flatten,
    isnotnull,
    lit,
    pmod,
    posexplode,
    sort_array,
    xxhash64,
)

from layerloom.batches import lengths, to_matrix, to_vectors
from layerloom.network import Network, count_parameters
from layerloom.operators.examples import is_trainable
from layerloom.operators.joins import broadcast_if_small
from layerloom.session import MAX_SHARED_PARAMETERS, broadcast_networks, ship_package
from layerloom.sources.folders import checkpoint_dataframe, work_folder
from layerloom.sources.tables import report_table
from layerloom.training.blocks import InvalidExamplesError
from layerloom.training.dataset import TrainingSet
from layerloom.training.optimizers import (
    FitResult,
    LossEvaluation,
    Optimizer,
    constant_steps,
    input_sums,
)

# Maximum number of values per site to aggregate into a single row (8 MiB).
MAX_SITE_VALUES = 2**20
SITES_PER_WAVE = 2_000

_TASK_VALUES = 2**22
_STACK_VALUES = 2**18
_FIT_SCHEMA = "site_id bigint, n bigint, start_loss double, final_loss double, weights array<double>"


class SiteExamples:
    """Training examples partitioned by site for repeatedly fitting networks with the topology of ``shape``.

    Use as a context manager. Examples must have ``example_id`` and ``site_id`` columns. Rows with a null
    ``site_id`` are skipped; an invalid row raises ``InvalidExamplesError``.
    """

    def __init__(
        self,
        examples: DataFrame,
        shape: Network,
        max_site_values: int = MAX_SITE_VALUES,
        sites_per_wave: int = SITES_PER_WAVE,
    ):
        self._spark = examples.sparkSession
        widths = shape.topology[0], shape.topology[-1]
        self._max_rows = max(1, max_site_values // sum(widths))
        df = examples.filter(isnotnull("site_id")).select(
            "example_id", "site_id", "features", "target"
        )
        counts_df = df.groupBy("site_id").agg(
            count("*").alias("n"), count_if(~is_trainable(*widths)).alias("broken")
        )
        is_large = col("n") > self._max_rows
        total_rows, invalid_count, large_count = counts_df.agg(
            F.sum("n"), F.sum("broken"), count_if(is_large)
        ).first()
        if invalid_count:
            raise InvalidExamplesError(
                f"{invalid_count} examples do not fit {shape}, are not finite or leave [0, 1]"
            )
        self.rows: int = total_rows or 0

        self._waves: list[DataFrame] = []
        if large_count:
            large_sites_df = broadcast_if_small(
                checkpoint_dataframe(counts_df.filter(is_large).select("site_id", "n")),
                large_count,
            )
            wave_size = max(
                1, min(sites_per_wave, MAX_SHARED_PARAMETERS // shape.weights.size)
            )
            self._waves = self._divide_into_waves(
                df, large_sites_df, large_count, wave_size
            )
            df = df.join(large_sites_df, "site_id", "left_anti")

        num_partitions = max(
            self._spark.sparkContext.defaultParallelism,
            math.ceil(self.rows * sum(widths) / _TASK_VALUES),
        )
        # Sort so that each site's result is independent of input row order.
        values = flatten(sort_array(collect_list(concat("features", "target")))).alias(
            "values"
        )
        self._small = (
            df.repartition(num_partitions, "site_id")
            .groupBy("site_id")
            .agg(values)
            .persist()
        )
        self._caches = ExitStack()
        self._caches.callback(self._small.unpersist)

    def __enter__(self) -> SiteExamples:
        return self

    def __exit__(self, *_) -> None:
        self._caches.close()

    def fit(self, start: Network, rule: Optimizer) -> DataFrame:
        """Train each site with ``rule`` and return its ``n``, ``start_loss``, ``final_loss`` and ``weights``."""
        fit_partition = partial(
            _fit_small_sites, broadcast_networks(self._spark, [start]), rule
        )
        large_results = (
            self._fit_large_sites(wave, dict.fromkeys(wave.group_rows, start), rule)
            for wave in self._large
        )
        return reduce(
            DataFrame.unionByName,
            large_results,
            self._small.mapInArrow(fit_partition, _FIT_SCHEMA),
        )

    def fit_each(self, models: DataFrame, rule: Optimizer) -> DataFrame:
        """Like ``fit``, but train only the sites in ``models``, initializing each from its own flat model.

        The models may differ in their hidden layers, but none may have more weights than ``shape``.
        """
        ship_package(self._spark)
        models = models.select("site_id", "topology", "weights")
        results_df = self._small.join(models, "site_id").mapInArrow(
            partial(_continue_small_sites, rule), _FIT_SCHEMA
        )
        for wave in self._large:
            model_columns = (
                models.filter(col("site_id").isin(*wave.group_rows)).toArrow().columns
            )
            initial_networks = {
                site.as_py(): Network(topology.as_py(), weights.values)
                for site, topology, weights in zip(*model_columns)
            }
            results_df = results_df.unionByName(
                self._fit_large_sites(wave, initial_networks, rule)
            )
        return results_df

    @cached_property
    def _large(self) -> list[TrainingSet]:
        """One training set per wave of large sites, validated and packed once and reused across fits."""
        return [
            self._caches.enter_context(TrainingSet(wave_df, group=col("site_id")))
            for wave_df in self._waves
        ]

    def _divide_into_waves(
        self, df: DataFrame, large_sites_df: DataFrame, num_sites: int, wave_size: int
    ) -> list[DataFrame]:
        """Write the large sites' rows partitioned by wave and return one DataFrame per wave.

        Each site is salted into buckets of about the small-site row limit. Sites are hashed to waves
        that are half full on average, leaving headroom for uneven hash distribution.
        """
        num_waves = math.ceil(2 * num_sites / wave_size)
        salt = pmod(xxhash64("example_id"), ceil(col("n") / self._max_rows))
        partitioned_df = (
            df.join(large_sites_df, "site_id")
            .repartition("site_id", salt)
            .select(
                "site_id",
                "features",
                "target",
                pmod(xxhash64("site_id"), num_waves).alias("wave"),
            )
        )
        path = work_folder(self._spark, "large-sites")
        partitioned_df.sortWithinPartitions("wave", "site_id").write.partitionBy(
            "wave"
        ).parquet(path)
        stored_df = self._spark.read.schema(partitioned_df.schema).parquet(path)
        return [
            stored_df.filter(col("wave") == wave_id) for wave_id in range(num_waves)
        ]

    def _fit_large_sites(
        self,
        wave: TrainingSet,
        initial_networks: Mapping[int, Network],
        rule: Optimizer,
    ) -> DataFrame:
        results = wave.fit_together(
            [rule(start) for start in initial_networks.values()],
            [[site] for site in initial_networks],
        )
        return checkpoint_dataframe(
            report_table(
                self._spark,
                map(_fit_result_to_row, initial_networks, results),
                _FIT_SCHEMA,
            )
        )


def fit_sites(
    examples: DataFrame, start: Network, rule: Optimizer, **layout: int
) -> DataFrame:
    """Return one trained flat model per site with its ``n``, ``start_loss`` and ``final_loss``. See ``SiteExamples``."""
    with SiteExamples(examples, start, **layout) as sites:
        return checkpoint_dataframe(sites.fit(start, rule)).withColumn(
            "topology", lit(list(start.topology))
        )


def run_federated_averaging(
    examples: DataFrame,
    start: Network,
    merges: int,
    steps: int,
    step_size: float,
    **layout: int,
) -> list[tuple[Network, float]]:
    """Run federated averaging (McMahan et al., 2017): train each site locally, then average the weights.

    Sites are weighted by row count. Return the global network and its loss before training and after
    each round, or an empty list if there are no examples.
    """
    history, global_network = [], start
    with SiteExamples(examples, start, **layout) as sites:
        if not sites.rows:
            return []
        for local_steps in [steps] * merges + [0]:
            results_df = sites.fit(
                global_network,
                partial(constant_steps, steps=local_steps, step_size=step_size),
            )
            exploded_df = results_df.select(
                "n", posexplode(array_prepend("weights", col("start_loss")))
            )
            sums = (
                exploded_df.groupBy("pos")
                .agg(F.sum(col("n") * col("col")).alias("total"))
                .toArrow()
                .sort_by("pos")
            )
            weighted_means = sums["total"].to_numpy() / sites.rows
            history.append((global_network, weighted_means[0].item()))
            global_network = global_network.with_weights(weighted_means[1:])
    return history


def _fit_small_sites(
    shared: Broadcast, rule: Optimizer, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    start: Network = shared.value[0]
    for batch in batches:
        initial_networks = start.with_weights(
            np.broadcast_to(start.weights, (batch.num_rows, start.weights.size))
        )
        yield from _fit_in_stacks(initial_networks, rule, batch)


def _continue_small_sites(
    rule: Optimizer, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        topology_keys = pc.binary_join(
            batch["topology"].cast(pa.list_(pa.string())), ","
        )
        for sites in (
            batch.filter(pc.equal(topology_keys, key)) for key in topology_keys.unique()
        ):
            topology = sites["topology"][0].as_py()
            initial_networks = Network(
                topology, to_matrix(sites["weights"], count_parameters(topology))
            )
            yield from _fit_in_stacks(initial_networks, rule, sites)


def _fit_in_stacks(
    networks: Network, rule: Optimizer, batch: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    """Pad each site's row count up to a power of two, and train sites of equal padded size in vectorized stacks."""
    row_counts = lengths(batch["values"]).astype(np.int64) // (
        networks.topology[0] + networks.topology[-1]
    )
    padded_sizes = 2 ** np.ceil(np.log2(row_counts)).astype(int)
    for padded_size in np.unique(padded_sizes):
        bucket_indices = np.flatnonzero(padded_sizes == padded_size)
        stack_size = math.ceil(
            _STACK_VALUES
            / (padded_size * sum(networks.topology) + networks.weights.shape[1])
        )
        for indices in np.array_split(
            bucket_indices, math.ceil(len(bucket_indices) / stack_size)
        ):
            sites = batch.take(indices)
            stack = networks.with_weights(
                np.ascontiguousarray(networks.weights[indices])
            )
            fit = _fit_stack(
                stack,
                rule,
                sites["values"].flatten().to_numpy(),
                row_counts[indices],
                padded_size,
            )
            yield pa.record_batch(
                {
                    **_fit_result_to_row(sites["site_id"], fit),
                    "weights": to_vectors(fit.network.weights),
                }
            )


def _fit_stack(
    start: Network,
    rule: Optimizer,
    values: np.ndarray,
    row_counts: np.ndarray,
    padded_size: int,
) -> FitResult:
    input_width, *_, output_width = start.topology
    padding_mask = np.arange(padded_size) >= row_counts[:, None]
    examples = np.zeros((*padding_mask.shape, input_width + output_width))
    examples[~padding_mask] = values.reshape(row_counts.sum(), -1)
    features, targets = np.split(examples, [input_width], axis=2)
    mean_input = input_sums(features) / row_counts[:, None]

    optimizer = rule(start)
    stack, active_mask = next(optimizer)
    while True:
        indices = np.flatnonzero(np.broadcast_to(active_mask, row_counts.shape))
        loss = np.zeros(len(row_counts))
        gradient = np.zeros_like(stack.weights)
        loss[indices], gradient[indices] = stack.with_weights(
            stack.weights[indices]
        ).total_loss_and_gradient(
            features[indices], targets[indices], padding_mask[indices]
        )
        try:
            stack, active_mask = optimizer.send(
                LossEvaluation(
                    stack,
                    loss / row_counts,
                    gradient / row_counts[:, None],
                    row_counts,
                    mean_input,
                )
            )
        except StopIteration as stop:
            return stop.value


def _fit_result_to_row(site: int | pa.Array, fit: FitResult) -> dict:
    losses = {"start_loss": fit.start_loss, "final_loss": fit.loss}
    return {"site_id": site, "n": fit.rows, **losses, "weights": fit.network.weights}
