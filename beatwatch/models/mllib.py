"""Extract parameters from fitted MLlib models."""

from __future__ import annotations

import pyarrow as pa
from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.classification import (
    LogisticRegressionModel,
    MultilayerPerceptronClassificationModel,
    RandomForestClassificationModel,
)
from pyspark.ml.feature import MinMaxScalerModel, VectorAssembler
from pyspark.sql import SparkSession
from pyspark.sql.functions import col, get, when

from beatwatch.layout import CLASSES, LABEL, sample_columns
from beatwatch.models import ForestModel, LogisticModel, Model, PerceptronModel, Scaling
from beatwatch.workspace import create_scratch_folder


def from_classifier(
    spark: SparkSession, name: str, scaling: Scaling, classifier: Transformer
) -> Model:
    """Build a model for raw beats that is equivalent to applying ``scaling`` and then ``classifier``."""
    if getattr(classifier, "numClasses", None) != len(CLASSES):
        raise ValueError(f"model {name} is not a classifier of two classes")
    if isinstance(classifier, LogisticRegressionModel):
        return LogisticModel(
            name, scaling, classifier.coefficients.toArray(), classifier.intercept
        )
    if isinstance(classifier, RandomForestClassificationModel):
        return ForestModel(name, scaling, _read_forest_nodes(spark, classifier))
    if isinstance(classifier, MultilayerPerceptronClassificationModel):
        return PerceptronModel(
            name, scaling, tuple(classifier.getLayers()), classifier.weights.toArray()
        )
    raise ValueError(
        f"model {name} is a {type(classifier).__name__}, which can't be served"
    )


def from_stages(spark: SparkSession, name: str, pipeline: PipelineModel) -> Model:
    """Convert MLlib stages that assemble the sample columns, optionally min-max scale them, and classify.

    A model that uses the label as a feature is rejected as target leakage.
    """
    *feature_stages, classifier = pipeline.stages
    if not all(
        isinstance(stage, (VectorAssembler, MinMaxScalerModel))
        for stage in feature_stages
    ):
        raise ValueError(
            f"model {name} has stages other than assembly, min-max scaling and a classifier"
        )

    stage_by_output_col = {stage.getOutputCol(): stage for stage in feature_stages}
    input_cols = [classifier.getFeaturesCol()]
    scalers = []
    while len(input_cols) == 1 and input_cols[0] in stage_by_output_col:
        stage = stage_by_output_col.pop(input_cols[0])
        if isinstance(stage, MinMaxScalerModel):
            scalers.append(stage)
            input_cols = [stage.getInputCol()]
        else:
            input_cols = stage.getInputCols()

    if LABEL in input_cols:
        raise ValueError(
            f"model {name} uses the label as a feature; train it again on the samples alone"
        )
    if input_cols != sample_columns(classifier.numFeatures):
        raise ValueError(
            f"the features of model {name} are not the sample columns in time order"
        )
    if len(scalers) > 1 or any(
        (scaler.getMin(), scaler.getMax()) != (0.0, 1.0) for scaler in scalers
    ):
        raise ValueError(
            f"model {name} must scale its samples at most once, and to 0..1"
        )

    scaling = (
        extract_scaling(scalers[0]) if scalers else Scaling.identity(len(input_cols))
    )
    return from_classifier(spark, name, scaling, classifier)


def extract_scaling(scaler: MinMaxScalerModel) -> Scaling:
    return Scaling(scaler.originalMin.toArray(), scaler.originalMax.toArray())


def _read_forest_nodes(
    spark: SparkSession, forest: RandomForestClassificationModel
) -> pa.Table:
    """Save the forest and read its nodes back from Parquet, since MLlib doesn't otherwise expose them to Python."""
    path = f"{create_scratch_folder(spark, 'forest')}/model"
    forest.write().save(path)
    nodes = spark.read.parquet(f"{path}/data").select("treeID", "nodeData.*")
    is_split = col("leftChild") >= 0
    return nodes.select(
        col("treeID").alias("tree_no"),
        col("id").alias("node_no"),
        when(is_split, col("split.featureIndex") + 1).alias("sample_no"),
        when(is_split, get("split.leftCategoriesOrThreshold", 0)).alias("threshold"),
        when(is_split, col("leftChild")).alias("left_node"),
        when(is_split, col("rightChild")).alias("right_node"),
        *(
            get("impurityStats", label).cast("bigint").alias(f"count_{label}")
            for label in CLASSES
        ),
    ).toArrow()
