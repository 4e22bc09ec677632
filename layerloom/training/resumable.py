"""Resumable training, checkpointed after each stage so an interrupted job loses at most the current stage."""

from __future__ import annotations

from pyspark.sql import DataFrame

from layerloom.batches import FEATURES, VectorColumn
from layerloom.network import Network
from layerloom.sources.models import ModelHistory
from layerloom.training.dataset import TrainingSet
from layerloom.training.optimizers import DEFAULT_ITERATIONS, DEFAULT_TOLERANCE, lbfgs


def train_in_stages(
    examples: DataFrame,
    initial_network: Network,
    path: str,
    stages: int,
    max_iterations: int = DEFAULT_ITERATIONS,
    tolerance: float = DEFAULT_TOLERANCE,
    inputs: VectorColumn = FEATURES,
) -> DataFrame:
    """Train until ``path`` holds ``stages`` model versions, each warm-started from the last, and return them all.

    A rerun resumes from the last completed version. If all versions exist, the examples are not read.
    """
    history = ModelHistory(examples.sparkSession, path)
    completed_stages, network = history.latest(initial_network)
    if completed_stages < stages:
        with TrainingSet(examples, inputs) as dataset:
            for stage in range(completed_stages + 1, stages + 1):
                fit = dataset.fit(lbfgs(network, max_iterations, tolerance))
                history.publish(stage, fit)
                network = fit.network
    return history.read()
