"""Estimate class probabilities from a network's hidden layer using Spark ML logistic regression.

A network's outputs are scores that need not sum to 1. A classifier trained on one of its layers produces
probabilities that do. Both are combined in one ``PipelineModel``, which is saved and loaded as a unit.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, get, lit

from layerloom.batches import FEATURES, VectorColumn
from layerloom.functions.vectors import top_class
from layerloom.ml import NetworkModel
from layerloom.network import Network
from layerloom.sources.folders import checkpoint_dataframe
from layerloom.training.blocks import InvalidExamplesError


def fit_classifier(
    examples: DataFrame,
    network: Network,
    layer: int = 1,
    l2_penalty: float = 0.005,
    inputs: VectorColumn = FEATURES,
) -> PipelineModel:
    """Fit an L2-regularised logistic regression on one layer's activations, keeping the network frozen.

    Minimises the mean log loss of ``label`` plus ``l2_penalty`` times the sum of squared coefficients.
    """
    feature_extractor = NetworkModel(
        network,
        featuresCol=inputs.name,
        featureDivisor=inputs.divisor,
        outputLayer=layer,
        outputVectors=True,
        predictionCol="_hidden",
    )
    train_df = checkpoint_dataframe(
        feature_extractor.transform(examples).selectExpr("_hidden", "label AS _class")
    )
    # Index only classes present in the training data; an absent class has no finite optimal intercept.
    indexer = StringIndexer(
        inputCol="_class", outputCol="label", stringOrderType="alphabetAsc"
    ).fit(train_df)
    if not indexer.labels:
        raise InvalidExamplesError("there is no usable training row")
    estimator = LogisticRegression(
        featuresCol="_hidden",
        probabilityCol="_probability",
        rawPredictionCol="",
        predictionCol="",
        family="multinomial",
        regParam=2 * l2_penalty,
        standardization=False,
        maxIter=500,
        tol=1e-8,
    )
    return PipelineModel(
        [feature_extractor, indexer, estimator.fit(indexer.transform(train_df))]
    )


def class_probabilities(
    df: DataFrame, model: PipelineModel, num_classes: int
) -> DataFrame:
    """Add ``probabilities`` in class order and ``predicted_class``. Classes unseen in training get probability 0."""
    model_probs = vector_to_array(col("_probability"))
    label_to_index = {
        int(label): index for index, label in enumerate(model.stages[1].labels)
    }
    class_probs = array(
        *(
            (
                get("_found", label_to_index[label])
                if label in label_to_index
                else lit(0.0)
            )
            for label in range(num_classes)
        )
    )
    scored_df = (
        model.transform(df)
        .withColumn("_found", model_probs)
        .select(*df.columns, class_probs.alias("probabilities"))
    )
    return scored_df.withColumn("predicted_class", top_class("probabilities"))
