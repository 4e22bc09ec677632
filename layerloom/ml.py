"""``pyspark.ml`` stages that wrap the library for use in a ``Pipeline`` or a ``CrossValidator``.

Feature and target columns may be numeric arrays or dense or sparse ML vectors. Every stage supports
standard ML persistence.
"""

from __future__ import annotations

import math
from typing import Any

from pyspark.ml import Estimator, Model, Transformer
from pyspark.ml.evaluation import Evaluator
from pyspark.ml.functions import array_to_vector
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import (
    HasFeaturesCol,
    HasHandleInvalid,
    HasMaxIter,
    HasPredictionCol,
    HasSeed,
    HasTol,
)
from pyspark.ml.util import (
    DefaultParamsReadable,
    DefaultParamsReader,
    DefaultParamsWritable,
    DefaultParamsWriter,
)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, isnotnull, when

from layerloom.batches import VectorColumn
from layerloom.functions.vectors import squared_error
from layerloom.network import Network
from layerloom.operators.examples import DIGIT_CLASSES, DIGIT_PIXELS
from layerloom.operators.scoring import layer_output
from layerloom.operators.weights import explode_weights
from layerloom.sources.digit_lines import PIXEL_TEXT, LineFormat, scaled_pixels
from layerloom.sources.models import load_network, model_table, save_network
from layerloom.training.fitting import generate_seed, train
from layerloom.training.optimizers import (
    DEFAULT_ITERATIONS,
    DEFAULT_TOLERANCE,
    FitResult,
)


def _make_param(name: str, doc: str, converter) -> Param:
    return Param(Params._dummy(), name, doc, converter)


def _vector_size_metadata(size: int) -> dict:
    """Build column metadata that gives downstream stages the vector size without reading a row."""
    return {"ml_attr": {"num_attrs": size}}


class _HasTargetCol(Params):
    targetCol = _make_param(
        "targetCol", "target vector column name", TypeConverters.toString
    )

    def __init__(self):
        super().__init__()
        self._setDefault(targetCol="target")

    def getTargetCol(self) -> str:
        return self.getOrDefault(self.targetCol)


class DigitLineParser(
    Transformer, HasHandleInvalid, DefaultParamsReadable, DefaultParamsWritable
):
    """Parses the text column ``line`` into scaled ``features``, a ``label`` and its one-hot ``target``.

    ``handleInvalid`` controls how malformed lines are handled: "error" fails the query and "skip" drops them.
    """

    pixels = _make_param(
        "pixels", "number of grey values per line", TypeConverters.toInt
    )
    classes = _make_param("classes", "number of classes", TypeConverters.toInt)

    def __init__(self, **params: Any):
        super().__init__()
        self._setDefault(
            pixels=DIGIT_PIXELS, classes=DIGIT_CLASSES, handleInvalid="error"
        )
        self._set(**params)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        if self.getHandleInvalid() not in ("error", "skip"):
            raise ValueError(
                f"handleInvalid must be 'error' or 'skip', not {self.getHandleInvalid()!r}"
            )
        line_format = LineFormat(
            self.getOrDefault(self.pixels), self.getOrDefault(self.classes)
        )
        examples = line_format.good_lines(
            dataset, strict=self.getHandleInvalid() == "error"
        )
        return examples.withColumn("features", scaled_pixels()).drop(PIXEL_TEXT.name)


class NetworkEstimator(
    Estimator,
    HasFeaturesCol,
    _HasTargetCol,
    HasPredictionCol,
    HasMaxIter,
    HasTol,
    HasSeed,
    DefaultParamsReadable,
    DefaultParamsWritable,
):
    """Fits a sigmoid network to vector targets in [0, 1], minimizing squared error with full-batch L-BFGS.

    Training warm-starts from ``initialWeights`` or an initial model if one is set, and otherwise uses random
    weights. If ``seed`` is not set, one is generated and recorded on the model.
    """

    hiddenLayers = _make_param(
        "hiddenLayers",
        "widths of the hidden layers; may be empty",
        TypeConverters.toListInt,
    )
    initialWeights = _make_param(
        "initialWeights", "start weights in the flat layout", TypeConverters.toListFloat
    )
    initialTopology = _make_param(
        "initialTopology",
        "topology of a model that is continued",
        TypeConverters.toListInt,
    )

    def __init__(self, initialModel: NetworkModel | None = None, **params: Any):
        super().__init__()
        self._setDefault(
            hiddenLayers=[], maxIter=DEFAULT_ITERATIONS, tol=DEFAULT_TOLERANCE
        )
        self._set(**params)
        if initialModel is not None:
            self.setInitialModel(initialModel)

    def setParams(self, **params: Any) -> NetworkEstimator:
        return self._set(**params)

    def setInitialModel(self, model: NetworkModel) -> NetworkEstimator:
        """Warm-start from an existing model, whose topology overrides ``hiddenLayers``."""
        return self._set(
            initialTopology=model.network.topology, initialWeights=model.network.weights
        )

    def _fit(self, dataset: DataFrame) -> NetworkModel:
        warm_start = (
            self.getOrDefault(self.initialWeights)
            if self.isSet(self.initialWeights)
            else None
        )
        if self.isSet(self.initialTopology):
            warm_start = Network(self.getOrDefault(self.initialTopology), warm_start)
        seed = self.getSeed() if self.isSet(self.seed) else generate_seed()
        fit_result = train(
            dataset,
            self.getOrDefault(self.hiddenLayers),
            start=warm_start,
            seed=seed,
            max_iterations=self.getMaxIter(),
            tolerance=self.getTol(),
            inputs=VectorColumn(self.getFeaturesCol()),
            targets=VectorColumn(self.getTargetCol()),
        )
        column_params = {
            "featuresCol": self.getFeaturesCol(),
            "predictionCol": self.getPredictionCol(),
        }
        return NetworkModel(fit_result.network, fit_result, seed=seed, **column_params)


class NetworkModel(
    Model,
    HasFeaturesCol,
    HasPredictionCol,
    HasSeed,
    DefaultParamsReadable,
    DefaultParamsWritable,
):
    """Adds the outputs of ``network``, or of its ``outputLayer``, to a batch or streaming DataFrame.

    Outputs are arrays by default. Set ``outputVectors`` to get ML vectors that other stages accept as features.
    ``summary`` holds the training result and is not persisted.
    """

    outputLayer = _make_param(
        "outputLayer",
        "layer to output, 0 being the input; by default the last",
        TypeConverters.toInt,
    )
    outputVectors = _make_param(
        "outputVectors",
        "whether to give ML vectors instead of arrays",
        TypeConverters.toBoolean,
    )
    featureDivisor = _make_param(
        "featureDivisor",
        "what the features are divided by first",
        TypeConverters.toFloat,
    )

    def __init__(
        self,
        network: Network | None = None,
        summary: FitResult | None = None,
        **params: Any,
    ):
        super().__init__()
        self.network = network
        self.summary = summary
        self._setDefault(outputVectors=False, featureDivisor=1.0)
        self._set(**params)

    def setParams(self, **params: Any) -> NetworkModel:
        return self._set(**params)

    def weightTable(self) -> DataFrame:
        """Return a DataFrame with one row per weight or bias."""
        return explode_weights(model_table(SparkSession.active(), self.network), [])

    def _transform(self, dataset: DataFrame) -> DataFrame:
        layer = (
            self.getOrDefault(self.outputLayer)
            if self.isSet(self.outputLayer)
            else self.network.depth
        )
        inputs = VectorColumn(
            self.getFeaturesCol(), self.getOrDefault(self.featureDivisor)
        )
        scored_df = layer_output(
            dataset, self.network, layer, inputs, output_col := self.getPredictionCol()
        )
        if not self.getOrDefault(self.outputVectors):
            return scored_df
        vectors = when(isnotnull(output_col), array_to_vector(col(output_col)))
        return scored_df.withColumn(output_col, vectors).withMetadata(
            output_col, _vector_size_metadata(self.network.topology[layer])
        )

    def write(self) -> DefaultParamsWriter:
        return _ModelWriter(self)

    @classmethod
    def read(cls) -> DefaultParamsReader:
        return _ModelReader(cls)


class _ModelWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        super().saveImpl(path)
        save_network(self.sparkSession, self.instance.network, f"{path}/data")


class _ModelReader(DefaultParamsReader):
    def load(self, path: str) -> NetworkModel:
        model = super().load(path)
        model.network = load_network(self.sparkSession, f"{path}/data")
        return model


class RowErrorEvaluator(
    Evaluator,
    HasPredictionCol,
    _HasTargetCol,
    DefaultParamsReadable,
    DefaultParamsWritable,
):
    """Computes the squared error, summed over outputs and averaged over rows; NaN for an empty dataset."""

    def __init__(self, **params: Any):
        super().__init__()
        self._set(**params)

    def _evaluate(self, dataset: DataFrame) -> float:
        prediction, target = (
            VectorColumn(name).of(dataset)
            for name in (self.getPredictionCol(), self.getTargetCol())
        )
        (mean,) = dataset.select(avg(squared_error(prediction, target))).first()
        return math.nan if mean is None else mean

    def isLargerBetter(self) -> bool:
        return False
