"""Persist models as Parquet, with one row per model holding both its scaling and classifier parameters.

A model directory is a single-row table in this format, so it loads the same way as the archive's model tables.
Directories saved by MLlib's ``PipelineModel`` can also be loaded.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.ml.util import MLWritable
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col
from pyspark.sql.types import StructType

from beatwatch.filesystem import StoragePath
from beatwatch.models import (
    ForestModel,
    LogisticModel,
    Model,
    PerceptronModel,
    Scaling,
    kernels,
)
from beatwatch.models.export import to_pipeline
from beatwatch.models.mllib import from_stages
from beatwatch.sources.writers import overwrite_writer, require_replaceable

_BYTES_PER_WEIGHT = 8
_BYTES_PER_NODE = 48
_MLLIB_FOLDERS = ("metadata", "stages")

# Combined schema for all model types. Columns that don't apply to a type are missing or null in its table.
_MODEL_SCHEMA = """
    model_name string, feature_min array<double>, feature_max array<double>,
    coefficients array<double>, intercept double,
    nodes array<struct<tree_no int, node_no int, sample_no int, threshold double,
                       left_node int, right_node int, count_0 bigint, count_1 bigint>>,
    layers array<int>, weights array<double>
"""


def save_model(spark: SparkSession, model: Model, path: str) -> None:
    """Save the model to its own directory, overwriting any existing model."""
    row = {
        "model_name": [model.name],
        "feature_min": [model.scaling.minimum],
        "feature_max": [model.scaling.maximum],
        **_classifier_columns(model),
    }
    schema = StructType(
        [field for field in StructType.fromDDL(_MODEL_SCHEMA) if field.name in row]
    )
    overwrite_writer(
        spark.createDataFrame(pa.table(row)).to(schema),
        path,
        also_replaces=_MLLIB_FOLDERS,
    ).parquet(path)


def export_model(spark: SparkSession, model: Model, path: str) -> None:
    """Export the model so ``PipelineModel.load`` can read it without this library, overwriting any existing model."""
    save_mllib(spark, to_pipeline(spark, model), path)


def save_mllib(spark: SparkSession, model: MLWritable, path: str) -> None:
    """Save a fitted MLlib model in its native format, overwriting any existing model."""
    require_replaceable(
        spark,
        path,
        (
            [*_MLLIB_FOLDERS, "data"]
            if StoragePath(spark, f"{path}/metadata").exists()
            else ()
        ),
    )
    model.write().overwrite().save(path)


def load_model(spark: SparkSession, path: str, name: str | None = None) -> Model:
    """Load a model from a model directory, or by ``name`` from a model table."""
    if all(
        StoragePath(spark, f"{path}/{folder}").exists() for folder in _MLLIB_FOLDERS
    ):
        return from_stages(
            spark, name or path.rstrip("/").rpartition("/")[2], PipelineModel.load(path)
        )
    models_df = spark.read.schema(_MODEL_SCHEMA).parquet(path)
    models = _collect_models(
        (models_df.filter(col("model_name") == name) if name else models_df).limit(2)
    )
    if len(models) != 1:
        expected = f"one model called {name}" if name else "one model"
        raise LookupError(
            f"expected {expected} in {path}, found {'several' if models else 'none'}"
        )
    return models[0]


def load_models(spark: SparkSession, *paths: str) -> list[Model]:
    """Load all models from the given model tables and directories, sorted by name."""
    models_df = spark.read.schema(_MODEL_SCHEMA).parquet(*paths)
    array_columns = ("nodes", "feature_min", "feature_max", "coefficients", "weights")
    n_nodes, *n_weights = (
        n or 0
        for n in models_df.agg(*(F.sum(array_size(c)) for c in array_columns)).first()
    )
    if (
        n_nodes * _BYTES_PER_NODE + sum(n_weights) * _BYTES_PER_WEIGHT
        > kernels.MAX_MODEL_BYTES
    ):
        raise ValueError(
            f"together these models exceed {kernels.MAX_MODEL_BYTES} bytes; load them by name"
        )
    return _collect_models(models_df)


def _collect_models(models_df: DataFrame) -> list[Model]:
    table = models_df.toArrow()
    models = [
        _model_from_row({name: table[name][i] for name in table.column_names})
        for i in range(len(table))
    ]
    return sorted(models, key=lambda model: model.name)


def _model_from_row(row: dict[str, pa.Scalar]) -> Model:
    def get_vector(column: str) -> np.ndarray:
        return row[column].values.to_numpy()

    name = row["model_name"].as_py()
    scaling = Scaling(get_vector("feature_min"), get_vector("feature_max"))
    if row["coefficients"].is_valid:
        return LogisticModel(
            name, scaling, get_vector("coefficients"), row["intercept"].as_py()
        )
    if row["nodes"].is_valid:
        return ForestModel(
            name, scaling, pa.Table.from_struct_array(row["nodes"].values)
        )
    return PerceptronModel(
        name, scaling, tuple(row["layers"].as_py()), get_vector("weights")
    )


def _classifier_columns(model: Model) -> dict[str, object]:
    if isinstance(model, LogisticModel):
        return {
            "coefficients": [model.coefficients],
            "intercept": [float(model.intercept)],
        }
    if isinstance(model, ForestModel):
        nodes = model.nodes.to_struct_array().combine_chunks()
        return {"nodes": pa.ListArray.from_arrays([0, len(nodes)], nodes)}
    return {
        "layers": [np.array(model.layers, dtype=np.int32)],
        "weights": [model.weights],
    }
