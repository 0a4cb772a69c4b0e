"""Export a model as an MLlib ``PipelineModel`` that plain Spark can apply to the columns ``t1``, ``t2``, ...

PySpark can't construct a fitted model from its parameters, but it can load one. Each stage is therefore written in
MLlib's persistence format, which is backward compatible across Spark versions, and loaded back.
"""

from __future__ import annotations

import json
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.classification import (
    LogisticRegressionModel,
    MultilayerPerceptronClassificationModel,
    RandomForestClassificationModel,
)
from pyspark.ml.feature import MinMaxScalerModel, VectorAssembler
from pyspark.ml.linalg import DenseMatrix, DenseVector
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    lit,
    struct,
    try_divide,
)

from beatwatch.layout import CLASSES, sample_columns
from beatwatch.models import ForestModel, LogisticModel, Model
from beatwatch.workspace import create_scratch_folder

_TREE_CLASS = "org.apache.spark.ml.classification.DecisionTreeClassificationModel"
_NONE = -1


def to_pipeline(spark: SparkSession, model: Model) -> PipelineModel:
    """Build a pipeline that adds the model's ``probability`` and ``prediction``. No label column is required."""
    assembler = VectorAssembler(
        inputCols=sample_columns(model.scaling.length), outputCol="unscaled_features"
    )
    ranges = Row(
        originalMin=DenseVector(model.scaling.minimum),
        originalMax=DenseVector(model.scaling.maximum),
    )
    scaler_settings = {"inputCol": assembler.getOutputCol(), "outputCol": "features"}
    scaler = _load_mllib_model(
        MinMaxScalerModel, {"data": _single_row_df(spark, ranges)}, scaler_settings
    )
    return PipelineModel([assembler, scaler, _to_mllib_classifier(spark, model)])


def _to_mllib_classifier(spark: SparkSession, model: Model) -> Transformer:
    if isinstance(model, ForestModel):
        return _to_mllib_forest(spark, model)
    if isinstance(model, LogisticModel):
        data = Row(
            numClasses=len(CLASSES),
            numFeatures=model.scaling.length,
            interceptVector=DenseVector([model.intercept]),
            coefficientMatrix=DenseMatrix(
                1, model.scaling.length, model.coefficients, isTransposed=True
            ),
            isMultinomial=False,
        )
        int_casts = {
            name: col(name).cast("int") for name in ("numClasses", "numFeatures")
        }
        return _load_mllib_model(
            LogisticRegressionModel,
            {"data": _single_row_df(spark, data).withColumns(int_casts)},
            {},
        )
    weights = _single_row_df(spark, Row(weights=DenseVector(model.weights)))
    return _load_mllib_model(
        MultilayerPerceptronClassificationModel,
        {"data": weights},
        {"layers": list(model.layers)},
    )


def _to_mllib_forest(spark: SparkSession, forest: ForestModel) -> Transformer:
    count_0 = col("count_0")
    count_1 = col("count_1")
    positive_share = coalesce(try_divide(count_1, count_0 + count_1), lit(0.0))
    split = struct(
        coalesce(col("sample_no") - 1, lit(_NONE)).cast("int").alias("featureIndex"),
        array_compact(array("threshold")).alias("leftCategoriesOrThreshold"),
        lit(_NONE).alias("numCategories"),
    )
    node = struct(
        col("node_no").alias("id"),
        (count_1 > count_0).cast("double").alias("prediction"),
        (2 * positive_share * (1 - positive_share)).alias("impurity"),
        array(count_0, count_1).cast("array<double>").alias("impurityStats"),
        (count_0 + count_1).alias("rawCount"),
        col("gain"),
        coalesce("left_node", lit(_NONE)).alias("leftChild"),
        coalesce("right_node", lit(_NONE)).alias("rightChild"),
        split.alias("split"),
    )
    n_trees = len(forest.trees.roots)
    settings = {"impurity": "gini"}
    nodes = spark.createDataFrame(_with_gains(forest))
    tables = {
        "data": nodes.select(col("tree_no").alias("treeID"), node.alias("nodeData")),
        "treesMetadata": spark.range(n_trees, numPartitions=1).select(
            col("id").cast("int").alias("treeID"),
            lit(_build_metadata(spark, _TREE_CLASS, settings)).alias("metadata"),
            lit(1.0).alias("weights"),
        ),
    }
    dimensions = {
        "numFeatures": forest.scaling.length,
        "numClasses": len(CLASSES),
        "numTrees": n_trees,
    }
    return _load_mllib_model(
        RandomForestClassificationModel,
        tables,
        {**settings, "numTrees": n_trees},
        **dimensions,
    )


def _with_gains(forest: ForestModel) -> pa.Table:
    """Return the nodes renumbered for MLlib, with each split's decrease in Gini impurity as ``gain``."""
    nodes = forest.numbered_from_the_top()
    count_0, count_1, node_no = (
        nodes[name].to_numpy() for name in ("count_0", "count_1", "node_no")
    )
    n_beats = np.maximum(count_0 + count_1, 1)
    impurity = 2 * count_0 * (count_1 / n_beats)
    root = np.arange(len(nodes)) - node_no
    left, right = (
        root + nodes[side].fill_null(0).to_numpy()
        for side in ("left_node", "right_node")
    )
    gain = (impurity - impurity[left] - impurity[right]) / n_beats
    return nodes.append_column("gain", pa.array(np.where(left == root, _NONE, gain)))


def _single_row_df(spark: SparkSession, row: Row) -> DataFrame:
    return spark.createDataFrame([row]).coalesce(1)


def _build_metadata(
    spark: SparkSession,
    java_class: str,
    settings: Mapping[str, object],
    **extra_metadata: int,
) -> str:
    uid = java_class.rpartition(".")[2]
    base_metadata = {
        "class": java_class,
        "uid": uid,
        "sparkVersion": spark.version,
        "timestamp": 0,
    }
    return json.dumps(
        {**base_metadata, "paramMap": settings, "defaultParamMap": {}, **extra_metadata}
    )


def _load_mllib_model(
    kind: type,
    tables: Mapping[str, DataFrame],
    settings: Mapping[str, object],
    **extra_metadata: int,
) -> Transformer:
    spark = tables["data"].sparkSession
    folder = create_scratch_folder(spark, "export")
    java_class = (
        f"{kind.__module__.replace('pyspark', 'org.apache.spark')}.{kind.__name__}"
    )
    metadata = lit(_build_metadata(spark, java_class, settings, **extra_metadata))
    spark.range(1, numPartitions=1).select(metadata).write.text(f"{folder}/metadata")
    for name, df in tables.items():
        df.write.parquet(f"{folder}/{name}")
    return kind.load(folder)
