"""Examples cached for iterative training, and the Spark pass that evaluates networks on them.

Rows are validated and packed into blocks once. In a pass, each block takes a few matrix multiplications and
every task returns one partial sum per network. After an executor loss, blocks are recomputed from the source
or, if they were rebalanced, from a checkpoint on shared storage.
"""

from __future__ import annotations

import gc
import math
from collections import defaultdict
from collections.abc import Callable, Collection, Iterable, Iterator, Sequence
from functools import cache, partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, monotonically_increasing_id
from pyspark.sql.pandas.types import from_arrow_schema

from layerloom.batches import FEATURES, TARGET, VectorColumn, select_vectors
from layerloom.network import Network
from layerloom.session import broadcast_networks, ship_package
from layerloom.sources.folders import checkpoint_dataframe
from layerloom.training.blocks import (
    BLOCK_SPARK_SCHEMA,
    InvalidExamplesError,
    decode_matrix,
    pack_blocks,
    decode_raw_matrix,
)
from layerloom.training.optimizers import FitResult, LossEvaluation, Search
from layerloom.training.strips import StripAccumulator, has_wide_output

MAX_GROUPS = 100_000

# Tasks smaller than this are not worth their overhead. Each row costs at least as much as 50 values.
_MIN_TASK_VALUES = 2**19
_MIN_ROW_VALUES = 50
_TASKS_PER_CORE = 2
# Partitions are not coalesced beyond this size (1 GiB of doubles), however few cores are currently available.
_MAX_TASK_VALUES = 2**27
# Repartition if any partition holds more than this multiple of the average rows per core.
_MAX_IMBALANCE = 1.5
# At this many values per core or more, the busiest core determines the pass time, so even mild skew is worth fixing.
_LONG_PASS_VALUES = 2**22
_MAX_LONG_IMBALANCE = 1.1
# Partial sums are merged on the executors until at most this many values remain to collect to the driver.
_MAX_FETCHED_VALUES = 2**22
_MERGE_FAN_IN = 32

_PARTIAL_COLUMNS = from_arrow_schema(
    pa.schema({"request": pa.int64(), "part": pa.int64(), "sums": pa.binary()})
)


class EvaluationRequest(NamedTuple):
    """A network to evaluate, and the groups of rows to evaluate it on (``None`` for all)."""

    network: Network
    groups: Collection[int] | None = None


class TrainingSet:
    """Validated, cached examples. Use as a context manager to release the cache on exit.

    Every row must have the same widths, finite values and targets within [0, 1]; otherwise
    ``InvalidExamplesError`` is raised. ``group`` is an optional non-null integer per row, such as a fold or
    a day, that requests can filter on.
    """

    def __init__(
        self,
        examples: DataFrame,
        inputs: VectorColumn = FEATURES,
        targets: VectorColumn = TARGET,
        group: Column | None = None,
    ):
        self._spark = examples.sparkSession
        self._divisors = (inputs.divisor, targets.divisor)
        ship_package(self._spark)
        group_column = (
            (lit(0) if group is None else group).cast("bigint").alias("group")
        )
        df = examples.select(group_column, *select_vectors(examples, inputs, targets))
        if group is not None:
            df = df.sortWithinPartitions("group")
        self._cached = df.mapInArrow(
            partial(pack_blocks, inputs, targets), BLOCK_SPARK_SCHEMA
        ).persist()
        try:
            self._take_census()
            self._spread_over_tasks()
        except BaseException:
            self._cached.unpersist()
            raise

    def __enter__(self) -> TrainingSet:
        return self

    def __exit__(self, *_) -> None:
        self._cached.unpersist()

    def rows(self, groups: Collection[int] | None = None) -> int:
        return sum(
            self.group_rows.get(group, 0)
            for group in (self.group_rows if groups is None else groups)
        )

    def topology(self, hidden: Sequence[int]) -> list[int]:
        """Return the layer widths: the data's input width, the hidden widths and the data's output width."""
        if not self.group_rows:
            raise InvalidExamplesError("there is no usable training row")
        return [self.input_width, *hidden, self.output_width]

    def losses(self, requests: Sequence[EvaluationRequest]) -> list[float]:
        """Compute each request's mean loss in one forward-only pass."""
        return [
            evaluation.loss
            for evaluation in self._run_pass(requests, with_gradient=False)
        ]

    def evaluate(self, requests: Sequence[EvaluationRequest]) -> list[LossEvaluation]:
        """Compute each request's mean loss and gradient in one pass."""
        return self._run_pass(requests, with_gradient=True)

    def fit(self, search: Search) -> FitResult:
        return self.fit_together([search])[0]

    def fit_together(
        self,
        searches: Sequence[Search],
        groups: Sequence[Collection[int]] | None = None,
    ) -> list[FitResult]:
        """Run independent searches in lockstep, each on its own groups, so that they share every pass."""
        pending = {index: next(search).network for index, search in enumerate(searches)}
        results = {}
        while pending:
            requests = [
                EvaluationRequest(network, groups[index] if groups else None)
                for index, network in pending.items()
            ]
            for index, evaluation in zip(list(pending), self.evaluate(requests)):
                try:
                    pending[index] = searches[index].send(evaluation).network
                except StopIteration as stop:
                    results[index] = stop.value
                    del pending[index]
        return [results[index] for index in range(len(searches))]

    def _take_census(self) -> None:
        stats_df = self._cached.groupBy(
            "group", "input_width", "output_width", "fault"
        ).agg(
            F.sum("rows").alias("rows"),
            F.max("part").alias("last_part"),
            F.max("part_rows").alias("part_rows"),
        )
        stats = stats_df.take(MAX_GROUPS + 1)
        widths = sorted(
            {(row.input_width, row.output_width) for row in stats if not row.fault}
        )
        if errors := sorted({row.fault for row in stats if row.fault}):
            raise InvalidExamplesError(f"some examples have {', '.join(errors)}")
        if len(widths) > 1:
            raise InvalidExamplesError(
                f"some examples have unequal widths: {widths[0]} and {widths[-1]}"
            )
        if len(stats) > MAX_GROUPS:
            raise ValueError(f"a training set holds at most {MAX_GROUPS} groups")
        self.input_width, self.output_width = widths[0] if widths else (0, 0)
        self.group_rows: dict[int, int] = dict(
            sorted((row.group, row.rows) for row in stats)
        )
        self._partitions = 1 + max((row.last_part for row in stats), default=0)
        self._fullest_partition = max((row.part_rows for row in stats), default=0)

    def _spread_over_tasks(self) -> None:
        """Repartition or coalesce blocks to suit the data size and core count, regardless of input file layout."""
        cores = self._spark.sparkContext.defaultParallelism
        num_values = self.rows() * max(
            self.input_width + self.output_width, _MIN_ROW_VALUES
        )
        max_tasks = max(1, math.ceil(num_values / _MIN_TASK_VALUES))
        partitions = self._partitions
        active_cores = min(max_tasks, cores)
        self.tasks = min(
            max_tasks,
            partitions,
            max(_TASKS_PER_CORE * cores, math.ceil(num_values / _MAX_TASK_VALUES)),
        )
        rows_per_core = self.rows() / active_cores
        if (
            num_values >= cores * _LONG_PASS_VALUES
            and self._busiest_core_rows(cores) > _MAX_LONG_IMBALANCE * rows_per_core
        ):
            self.tasks = partitions = cores * math.ceil(
                num_values / (cores * _MAX_TASK_VALUES)
            )
            self._deal_out(
                lambda blocks: _repartition_deterministically(blocks, self.tasks)
            )
        elif self._fullest_partition > _MAX_IMBALANCE * rows_per_core:
            self.tasks = partitions = active_cores
            self._deal_out(lambda blocks: blocks.repartition(self.tasks))
        blocks = self._cached.select("group", "rows", "inputs", "targets", "input_sums")
        self._blocks = (
            blocks.coalesce(self.tasks) if self.tasks < partitions else blocks
        )

    def _busiest_core_rows(self, cores: int) -> float:
        """Estimate the number of rows processed by the busiest core.

        Tasks run in waves, so with just one more task than cores, one core has to run two.
        """
        partitions_per_core = math.ceil(self.tasks / cores) * math.ceil(
            self._partitions / self.tasks
        )
        return (
            self._fullest_partition
            + (partitions_per_core - 1) * self.rows() / self._partitions
        )

    def _deal_out(self, repartition: Callable[[DataFrame], DataFrame]) -> None:
        # Checkpoint first so a shuffle retry does not repack, which could assign rows to different blocks.
        previous_cache, self._cached = (
            self._cached,
            repartition(checkpoint_dataframe(self._cached)).persist(),
        )
        previous_cache.unpersist()

    def _run_pass(
        self, requests: Sequence[EvaluationRequest], with_gradient: bool
    ) -> list[LossEvaluation]:
        if not requests:
            return []
        for network, groups in requests:
            if not self.rows(groups):
                raise InvalidExamplesError("there is no usable training row")
            if (network.topology[0], network.topology[-1]) != (
                self.input_width,
                self.output_width,
            ):
                raise ValueError(
                    f"{network} does not fit {self.input_width} inputs and {self.output_width} targets"
                )

        requests_by_group = defaultdict(list)
        for index, request in enumerate(requests):
            for group in self.group_rows if request.groups is None else request.groups:
                requests_by_group[group].append(index)
        blocks = self._blocks
        if self.group_rows.keys() - requests_by_group.keys():
            blocks = blocks.filter(
                col("group").between(min(requests_by_group), max(requests_by_group))
            )

        broadcast = broadcast_networks(
            self._spark, [request.network for request in requests]
        )
        try:
            sum_partition = (
                _sum_by_strips
                if all(has_wide_output(network) for network, _ in requests)
                else _sum_blocks
            )
            task = partial(
                sum_partition,
                broadcast,
                dict(requests_by_group),
                self._divisors,
                with_gradient,
            )
            sizes = [
                1 + self.input_width + with_gradient * request.network.weights.size
                for request in requests
            ]
            totals = _collect_totals(
                blocks.mapInArrow(task, _PARTIAL_COLUMNS), self.tasks, sum(sizes)
            )
        finally:
            broadcast.destroy()

        evaluations = []
        for index, (network, groups) in enumerate(requests):
            num_rows = self.rows(groups)
            loss, mean_input, gradient = np.split(
                totals[index] / num_rows, [1, 1 + self.input_width]
            )
            evaluations.append(
                LossEvaluation(network, loss.item(), gradient, num_rows, mean_input)
            )
        return evaluations


def _repartition_deterministically(blocks: DataFrame, num_partitions: int) -> DataFrame:
    """Repartition evenly and sort within partitions, so shuffle fetch order cannot affect floating-point sums."""
    numbered = blocks.withColumn("number", monotonically_increasing_id())
    return (
        numbered.repartition(num_partitions)
        .sortWithinPartitions("group", "number")
        .drop("number")
    )


def _sum_blocks(
    shared: Broadcast,
    readers: dict[int, list[int]],
    divisors: tuple[float, float],
    with_gradient: bool,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Sum the loss, inputs and gradient over a partition, concatenated into one vector per request."""
    _freeze_worker_gc()
    networks: list[Network] = shared.value
    input_width, *_, output_width = networks[0].topology
    totals: dict[int, np.ndarray] = {}
    for batch in batches:
        for group, num_rows, inputs, targets, input_sums in zip(*batch.columns):
            if not (request_indices := readers.get(group.as_py())):
                continue
            x = decode_matrix(inputs, num_rows.as_py(), input_width, divisors[0])
            y = (
                decode_matrix(targets, num_rows.as_py(), output_width, divisors[1])
                if targets.is_valid
                else x
            )
            for index in request_indices:
                if with_gradient:
                    loss, gradient = networks[index].total_loss_and_gradient(x, y)
                else:
                    loss = networks[index].total_loss(x, y)
                    gradient = ()
                _add(
                    totals,
                    index,
                    np.concatenate(
                        [[loss], np.frombuffer(input_sums.as_buffer()), gradient]
                    ),
                )
    yield from _partial_sum_batches(totals, TaskContext.get().partitionId())


def _sum_by_strips(
    shared: Broadcast,
    readers: dict[int, list[int]],
    divisors: tuple[float, float],
    with_gradient: bool,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Compute the same sums as ``_sum_blocks`` using ``StripAccumulator``, for networks with a wide output layer."""
    _freeze_worker_gc()
    networks: list[Network] = shared.value
    input_width, *_, output_width = networks[0].topology
    accumulators: dict[int, StripAccumulator] = {}
    totals: dict[int, np.ndarray] = {}
    for batch in batches:
        for group, num_rows, inputs, targets, input_sums in zip(*batch.columns):
            if not (request_indices := readers.get(group.as_py())):
                continue
            x = decode_raw_matrix(inputs, num_rows.as_py(), input_width)
            y = (
                decode_raw_matrix(targets, num_rows.as_py(), output_width)
                if targets.is_valid
                else None
            )
            for index in request_indices:
                if index not in accumulators:
                    accumulators[index] = StripAccumulator(
                        networks[index], divisors, with_gradient
                    )
                accumulators[index].add(x, y)
                _add(totals, index, np.frombuffer(input_sums.as_buffer()))
    for index in totals:
        loss, gradient = accumulators.pop(index).totals()
        totals[index] = np.concatenate([[loss], totals[index], gradient])
    yield from _partial_sum_batches(totals, TaskContext.get().partitionId())


@cache
def _freeze_worker_gc() -> None:
    """Exclude imported modules from the garbage collection that PySpark runs after every task.

    Traversing them takes longer than a short task, and training runs many short tasks in sequence.
    """
    gc.freeze()


def _add(totals: dict[int, np.ndarray], request: int, sums: np.ndarray) -> None:
    if request in totals:
        totals[request] += sums
    else:
        totals[request] = sums.copy()


def _partial_sum_batches(
    totals: dict[int, np.ndarray], part: int
) -> Iterator[pa.RecordBatch]:
    if totals:
        sums = [vector.tobytes() for vector in totals.values()]
        yield pa.record_batch(
            {"request": list(totals), "part": [part] * len(totals), "sums": sums}
        )


def _sum_partials_in_order(partials: pa.Table) -> dict[int, np.ndarray]:
    """Add partial sums in partition order, so task timing cannot affect floating-point rounding."""
    totals: dict[int, np.ndarray] = {}
    requests = partials["request"].to_pylist()
    for row_index in np.argsort(partials["part"].to_numpy(), kind="stable"):
        _add(
            totals,
            requests[row_index],
            np.frombuffer(partials["sums"][row_index].as_buffer()),
        )
    return totals


def _merge_partials(key: tuple[pa.Scalar, ...], partials: pa.Table) -> pa.Table:
    return pa.Table.from_batches(
        _partial_sum_batches(_sum_partials_in_order(partials), key[0].as_py())
    )


def _collect_totals(
    partials: DataFrame, num_partitions: int, values_per_partition: int
) -> dict[int, np.ndarray]:
    fan_in = max(2, min(_MERGE_FAN_IN, _MAX_FETCHED_VALUES // values_per_partition))
    while (
        num_partitions > 1
        and num_partitions * values_per_partition > _MAX_FETCHED_VALUES
    ):
        num_partitions = math.ceil(num_partitions / fan_in)
        grouped = partials.withColumn("into", col("part") % num_partitions).groupBy(
            "into"
        )
        partials = grouped.applyInArrow(_merge_partials, _PARTIAL_COLUMNS)
    return _sum_partials_in_order(partials.toArrow())
