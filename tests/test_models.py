"""Tests for scoring, saving and loading fitted models."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml import Pipeline
from pyspark.ml.classification import (
    LogisticRegression,
    MultilayerPerceptronClassifier,
    RandomForestClassifier,
)
from pyspark.ml.feature import MinMaxScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql.functions import col, explode, lit, sequence

from beatwatch.models import ForestModel, Scaling, kernels
from beatwatch.operators import beats, scoring
from beatwatch.operators.frames import create_literal_df
from beatwatch.sources.archive import Archive
from beatwatch.sources.model_store import (
    export_model,
    load_model,
    load_models,
    save_model,
)
from tests.support.compare import assert_same_rows, collect_records

SAMPLE_COLUMNS = ["t1", "t2", "t3"]
NODE_FIELDS = (
    "tree_no",
    "node_no",
    "sample_no",
    "threshold",
    "left_node",
    "right_node",
    "count_0",
    "count_1",
)
LEAF = (None, None, None, None)


def make_forest_model(*nodes):
    return ForestModel(
        "tiny",
        Scaling.identity(2),
        pa.Table.from_pylist([dict(zip(NODE_FIELDS, n)) for n in nodes]),
    )


def predict_scores(spark, model, signals):
    signals_df = create_literal_df(
        spark, enumerate(signals), "row_no int, samples array<double>"
    ).coalesce(1)
    return [row["score"] for row in collect_records(scoring.predict(signals_df, model))]


def fit_with_mllib(train_df, feature_cols, classifier):
    stages = [
        VectorAssembler(inputCols=feature_cols, outputCol="raw"),
        MinMaxScaler(inputCol="raw", outputCol="scaled"),
        VectorAssembler(inputCols=["scaled"], outputCol="features"),
        classifier,
    ]
    return Pipeline(stages=stages).fit(train_df)


@pytest.fixture(scope="module")
def wide_rows(spark):
    points = np.random.default_rng(1).normal(3, 2, (200, 3))
    rows = [(a, b, 7.0, int(a + noise > b + 3)) for a, b, noise in points.tolist()]
    return create_literal_df(
        spark, rows, "t1 double, t2 double, t3 double, label bigint"
    ).coalesce(1)


def test_scaling_does_not_clip_and_maps_constant_feature_to_midpoint(spark):
    scaling = Scaling(np.array([0.0, 5.0]), np.array([10.0, 5.0]))
    df = create_literal_df(spark, [([20.0, 7.0],)], "samples array<double>")
    assert df.select(scaling.apply()).first()[0] == [2.0, 0.5]
    assert scaling.of_beat(np.array([20.0, 7.0])).tolist() == [2.0, 0.5]


def test_forest_averages_leaf_probabilities_and_branches_left_at_threshold(spark):
    forest = make_forest_model(
        (5, 9, *LEAF, 0, 2),
        (5, 0, 2, 0.5, 4, 9, 3, 3),
        (5, 4, 1, 0.1, 1, 2, 3, 1),
        (5, 1, *LEAF, 2, 0),
        (5, 2, *LEAF, 1, 1),
        (8, 0, *LEAF, 3, 1),
    )
    signals = [[0.1, 0.5], [0.2, 0.5], None, [0.0, 0.6]]
    assert predict_scores(spark, forest, signals) == [0.125, 0.375, None, 0.625]


@pytest.mark.parametrize(
    ("right_node", "complaint"), [(7, "doesn't exist"), (0, "don't form trees")]
)
def test_rejects_malformed_forest(right_node, complaint):
    with pytest.raises(ValueError, match=complaint):
        make_forest_model(
            (0, 0, 1, 0.5, 1, right_node, 1, 1), (0, 1, *LEAF, 1, 0)
        ).score()


def test_rejects_model_too_large_for_executors(monkeypatch):
    monkeypatch.setattr(kernels, "MAX_MODEL_BYTES", 10)
    with pytest.raises(ValueError, match="can be sent to tasks"):
        make_forest_model((0, 0, *LEAF, 1, 1))


def test_score_is_independent_of_partition_batch_position_and_label(
    spark, awkward_archive, configure
):
    archive = Archive(spark, awkward_archive)
    beats_df = archive.usable_beats().select("beat_id", "label", "samples")
    replicated_df = beats_df.withColumn(
        "label", explode(sequence(lit(0), lit(12)))
    ).repartition(2)
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", kernels.BLOCK_ROWS + 1)
    assert_same_rows(
        scoring.score_per_model(replicated_df, archive.models())
        .drop("label")
        .distinct(),
        scoring.score_per_model(beats_df.drop("label"), archive.models()),
        tolerance=0,
    )


def test_logistic_scores_match_between_single_and_multi_model_scoring(
    spark, sample_archive
):
    archive = Archive(spark, sample_archive)
    single_model_df = scoring.predict(archive.usable_beats(), archive.logistic())
    multi_model_df = scoring.score_per_model(
        archive.usable_beats(), archive.models()
    ).filter("model_name = 'logistic_live'")
    assert_same_rows(
        multi_model_df.select("beat_id", "score"),
        single_model_df.select("beat_id", "score"),
        tolerance=0,
    )


def test_load_models_limits_total_size_not_model_count(
    spark, awkward_archive, tmp_path, monkeypatch
):
    models_df = spark.read.parquet(f"{awkward_archive}/logistic_models.parquet")
    models_df.withColumn("copy", explode(sequence(lit(1), lit(50)))).write.parquet(
        str(tmp_path / "models")
    )
    assert len(load_models(spark, str(tmp_path / "models"))) == 100
    monkeypatch.setattr(kernels, "MAX_MODEL_BYTES", 100_000)
    with pytest.raises(ValueError, match="load them by name"):
        load_models(spark, str(tmp_path / "models"))


def test_export_refuses_to_overwrite_non_model_directory(
    spark, awkward_archive, tmp_path
):
    (tmp_path / "data").mkdir()
    with pytest.raises(FileExistsError, match="data"):
        export_model(spark, Archive(spark, awkward_archive).logistic(), str(tmp_path))


def test_save_overwrites_any_model_type_and_round_trips_losslessly(
    spark, awkward_archive, tmp_path
):
    archive = Archive(spark, awkward_archive)
    path = str(tmp_path / "model")
    for model in archive.models():
        save_model(spark, model, path)
        loaded = load_model(spark, path)
        assert (loaded.name, loaded.kind) == (model.name, model.kind)
        assert_same_rows(loaded.describe(spark), model.describe(spark), tolerance=0)
        scores_df = scoring.score_as_array(archive.usable_beats(), [model, loaded])
        assert scores_df.filter("NOT scores[0] <=> scores[1]").isEmpty()


@pytest.mark.parametrize("name", [None, "no_such_model"])
def test_load_model_requires_exactly_one_match(spark, awkward_archive, name):
    with pytest.raises(LookupError, match="expected one model"):
        load_model(spark, f"{awkward_archive}/logistic_models.parquet", name)


@pytest.mark.parametrize(
    "make_classifier",
    [
        lambda: LogisticRegression(regParam=0.01),
        lambda: RandomForestClassifier(numTrees=7, maxDepth=4, seed=1),
        lambda: MultilayerPerceptronClassifier(layers=[3, 5, 4, 2], maxIter=15, seed=1),
    ],
    ids=["logistic", "forest", "mlp"],
)
def test_loaded_mllib_pipeline_matches_mllib_scores(
    spark, wide_rows, tmp_path, make_classifier
):
    pipeline_model = fit_with_mllib(wide_rows, SAMPLE_COLUMNS, make_classifier())
    pipeline_model.save(str(tmp_path / "model"))

    test_df = wide_rows.withColumns({"t1": col("t1") * 1.7, "t3": col("t2")})
    mllib_df = pipeline_model.transform(test_df).select(
        *SAMPLE_COLUMNS, vector_to_array("probability")[1].alias("expected")
    )
    rows = collect_records(
        scoring.predict(
            beats.pack_samples(mllib_df, SAMPLE_COLUMNS),
            load_model(spark, str(tmp_path / "model")),
        )
    )
    assert [row["score"] for row in rows] == pytest.approx(
        [row["expected"] for row in rows], abs=1e-12
    )


def test_rejects_mllib_model_with_label_leakage(spark, wide_rows, tmp_path):
    fit_with_mllib(
        wide_rows, [*SAMPLE_COLUMNS, "label"], LogisticRegression(maxIter=1)
    ).save(str(tmp_path / "model"))
    with pytest.raises(ValueError, match="uses the label as a feature"):
        load_model(spark, str(tmp_path / "model"))
