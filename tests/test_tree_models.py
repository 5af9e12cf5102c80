"""Tests for the tree model jobs, including their accuracy on held-out data."""

import numpy as np
import pandas as pd
import pytest
from pyspark import SparkContext
from pyspark.ml import PipelineModel
from pyspark.ml.evaluation import RegressionEvaluator

from stationcast.ml.catalog import (
    PARAM_GRIDS,
    SWEEPS,
    TUNED_SPECS,
    Sweep,
    get_tuned_spec,
)
from stationcast.ml.fitting import fit_model, predict, save_model
from stationcast.plans import models as jobs
from stationcast.queries import models
from stationcast.queries.dataset import get_split_paths, read_usable_splits
from tests.support import brute_force
from tests.support.compare import assert_same_rows, to_pandas


def test_random_forest_is_independent_of_partitioning_and_row_order(spark, small_dir):
    train_df, test_df = read_usable_splits(spark, small_dir)
    spec = get_tuned_spec("rf", {"trees": 5})
    shuffled_df = train_df.repartition(5).sortWithinPartitions("dew")
    first, second = (
        predict(fit_model(df, spec), test_df) for df in (train_df, shuffled_df)
    )
    assert_same_rows(first, second)


@pytest.mark.parametrize("kind", ["rf", "gbrt"])
def test_tree_models_are_independent_of_default_parallelism(spark, monkeypatch, kind):
    df = spark.range(60_000).selectExpr(
        "string(id % 7) AS station",
        "timestamp_seconds(id) AS date_ts",
        "double(id % 89) AS dew",
        "double(id % 89 + hash(id) % 10) AS tmp",
    )
    spec = get_tuned_spec(kind, {"trees": 2, "depth": 3, "row_share": 0.5})
    predictions = []
    for n_cores in (2, 64):
        monkeypatch.setattr(SparkContext, "defaultParallelism", n_cores)
        predictions.append(predict(fit_model(df, spec, ["dew"]), df.limit(89)))
    assert_same_rows(*predictions)


@pytest.mark.parametrize(
    ("spec", "expected"),
    [
        (TUNED_SPECS["gbrt"], (70, 4, 32, 1.0, 5, 0.2)),
        (PARAM_GRIDS["gbrt"][0], (80, 5, 32, 1.0, 5, 0.1)),
        (PARAM_GRIDS["gbrt"][1], (120, 7, 64, 0.8, 5, 0.1)),
        (SWEEPS["gbrt"].base, (20, 5, 32, 1.0, 1, 0.1)),
        (TUNED_SPECS["rf"], (100, 8, 32, 0.9, 5)),
        (PARAM_GRIDS["rf"][0], (80, 8, 32, 0.8, 1)),
        (SWEEPS["rf"].base, (20, 5, 32, 1.0, 1)),
    ],
)
def test_hyperparameters_are_passed_to_regressor(spark, spec, expected):
    tree_params = ["maxDepth", "maxBins", "subsamplingRate", "minInstancesPerNode"]
    param_names = (
        ["maxIter", *tree_params, "stepSize"]
        if spec.kind == "gbrt"
        else ["numTrees", *tree_params]
    )
    regressor = spec.estimator()
    assert tuple(map(regressor.getOrDefault, param_names)) == expected
    assert regressor.getSeed() == 42


def test_multi_model_sweep_matches_single_model_sweep(spark, small_dir, tmp_path):
    source = f"{small_dir}/train_features.parquet"
    param_values = {"trees": [2, 1]}
    values_by_model = {"gbrt": param_values, "elastic": {"penalty": [0.1]}}
    multi_report = jobs.sweep_models(
        spark, source, str(tmp_path), 0.5, 2, values_by_model
    )
    single_report = jobs.sweep(
        spark, "gbrt", source, str(tmp_path), 0.5, 2, param_values
    )
    assert [point["model_name"] for point in multi_report["curves"]] == [
        "gbrt",
        "gbrt",
        "elastic",
    ]
    assert multi_report["curves"][:2] == single_report["curves"]
    n_rows = len(brute_force.load_usable_rows(small_dir, "train"))
    assert (multi_report["n_rows"], multi_report["n_sampled"]) == (
        n_rows,
        (n_rows + 1) // 2,
    )


def test_sweep_rejects_non_numeric_values_before_fitting():
    with pytest.raises(ValueError, match="only numbers"):
        Sweep(SWEEPS["gbrt"].base, {"lossType": ["absolute"]})


@pytest.mark.parametrize("kind", ["rf", "gbrt"])
def test_saved_ensemble_loads_as_standard_pipeline_model(
    spark, small_dir, tmp_path, kind
):
    train_df, test_df = read_usable_splits(spark, small_dir)
    model = fit_model(train_df, get_tuned_spec(kind, {"trees": 3}), scaling="standard")
    save_model(model, str(tmp_path / "model"))
    assert "trees" not in vars(model.stages[-1])

    loaded = PipelineModel.load(str(tmp_path / "model"))
    assert type(loaded.stages[-1]).__module__ == "pyspark.ml.regression"
    assert len(loaded.stages[-1].trees) == len(model.stages[-1].trees) == 3
    assert_same_rows(predict(loaded, test_df), predict(model, test_df))


def test_reported_metrics_match_spark_evaluator(spark, small_dir, tmp_path):
    params = {"trees": 3}
    report = jobs.evaluate(
        spark, "gbrt", *get_split_paths(small_dir), str(tmp_path), params
    )

    train_df, test_df = read_usable_splits(spark, small_dir)
    predictions = predict(fit_model(train_df, get_tuned_spec("gbrt", params)), test_df)
    for metric in ("rmse", "mae", "r2"):
        expected = RegressionEvaluator(labelCol="tmp", metricName=metric).evaluate(
            predictions
        )
        assert report["test"][metric] == pytest.approx(expected)
    losses = pd.read_parquet(tmp_path / "diagnostics" / "loss_history")
    assert losses.test_mse.iloc[-1] == pytest.approx(report["test"]["rmse"] ** 2)
    assert len(pd.read_parquet(tmp_path / "diagnostics" / "importances")) == 24


def test_empty_test_set_yields_null_metrics(spark, small_dir, empty_dir, tmp_path):
    train_path = get_split_paths(small_dir)[0]
    test_path = get_split_paths(empty_dir)[1]
    report = jobs.evaluate(
        spark, "gbrt", train_path, test_path, str(tmp_path), {"trees": 2}
    )
    assert report["test"] == {
        "n_rows": 0,
        "rmse": None,
        "mae": None,
        "mape": None,
        "r2": None,
    }


def test_sweep_preserves_order_of_custom_param_values(spark, small_dir, tmp_path):
    source = f"{small_dir}/train_features.parquet"
    jobs.sweep(spark, "rf", source, str(tmp_path), 1.0, 2, values={"depth": [4, 0, 2]})
    curve = pd.read_parquet(tmp_path / "sweep_curves")
    assert curve.param_value.tolist() == [4, 0, 2]
    assert curve.avg_rmse.idxmax() == 1


@pytest.mark.slow
@pytest.mark.parametrize(
    ("analysis", "min_r2"),
    [(models.train_boosted_trees, 0.9), (models.train_random_forest, 0.7)],
)
def test_best_grid_search_model_is_accurate_on_test_set(
    spark, medium_dir, analysis, min_r2
):
    predictions = to_pandas(analysis(spark, medium_dir))
    assert len(predictions) == len(brute_force.load_usable_rows(medium_dir, "test"))
    assert predictions.candidate.nunique() == 1
    assert brute_force.errors(predictions.tmp, predictions.prediction)["r2"] > min_r2


@pytest.mark.slow
@pytest.mark.parametrize(
    ("analysis", "min_r2"),
    [(models.report_boosted_trees, 0.9), (models.report_random_forest, 0.7)],
)
def test_report_covers_all_train_and_test_rows(spark, medium_dir, analysis, min_r2):
    metrics = analysis(spark, medium_dir).collect()
    assert [row.split_name for row in metrics] == ["train", "test"]
    for row in metrics:
        labels = brute_force.load_usable_rows(medium_dir, row.split_name).tmp
        assert row.n_rows == len(labels)
        assert min_r2 < row.r2 == pytest.approx(1 - row.rmse**2 / np.var(labels))


@pytest.mark.slow
def test_all_model_types_are_ranked_by_test_rmse(spark, medium_dir):
    ranked = to_pandas(models.train_all_models(spark, medium_dir)).sort_values("rmse")
    assert set(ranked.model_name) == {"elastic", "gbrt", "rf"}
    assert ranked.place.tolist() == [1, 2, 3]
    assert set(ranked.n_test) == {len(brute_force.load_usable_rows(medium_dir, "test"))}
    assert ranked.mae.max() < 4


@pytest.mark.slow
def test_reduced_feature_forest_depends_only_on_time_gap(spark, small_dir):
    predictions = to_pandas(models.train_reduced_features(spark, small_dir))
    sorted_predictions = predictions.sort_values(
        ["date_ts", "station"]
    ).prediction.to_numpy()
    test_pdf = brute_force.load_usable_rows(small_dir, "test").assign(
        prediction=sorted_predictions
    )
    labels = brute_force.load_usable_rows(small_dir, "train").tmp
    assert test_pdf.groupby("dt_min").prediction.nunique().max() == 1
    assert test_pdf.prediction.between(labels.min(), labels.max()).all()


@pytest.mark.slow
def test_lagged_temperature_is_among_most_important_features(spark, medium_dir):
    importances = to_pandas(models.tree_feature_importances(spark, medium_dir))
    for name in ("rf", "gbrt"):
        ranked = importances[importances.model_name == name].sort_values("place")
        assert ranked.place.tolist() == list(range(1, 25))
        assert ranked.importance.is_monotonic_decreasing
        assert ranked.importance.sum() == pytest.approx(1)
        assert "tmp_lag1" in ranked.feature.tolist()[:3]


@pytest.mark.slow
def test_training_loss_decreases_with_each_boosting_iteration(spark, medium_dir):
    curve = to_pandas(models.boosting_loss_curve(spark, medium_dir))
    assert curve.n_trees.tolist() == list(range(1, 71))
    assert curve.train_mse.is_monotonic_decreasing
    assert curve.index[curve.is_best].tolist() == [curve.test_mse.idxmin()]
    assert (
        curve.test_mse.iloc[-1]
        < np.var(brute_force.load_usable_rows(medium_dir, "test").tmp) / 10
    )


@pytest.mark.slow
@pytest.mark.parametrize(
    ("analysis", "n_settings", "n_models"),
    [
        (models.sweep_boosted_step_size, 5, 5),
        (models.sweep_boosted_tree_shape, 20, 17),
        (models.sweep_random_forest, 16, 14),
    ],
)
def test_sweep_candidates_use_same_folds(
    spark, medium_dir, analysis, n_settings, n_models
):
    scores = to_pandas(analysis(spark, medium_dir))
    sample = brute_force.load_usable_rows(medium_dir, "train").tmp[::100]
    size = len(sample) // 4
    expected_folds = [
        (2, size, size),
        (3, 2 * size, size),
        (4, 3 * size, len(sample) - 3 * size),
    ]
    actual = scores.groupby(["fold", "n_train", "n_valid"]).size().to_dict()
    assert actual == dict.fromkeys(expected_folds, n_settings)
    assert scores.rmse.between(0, sample.max() - sample.min()).all()
    mean_rmse = scores.groupby(["param_name", "param_value"]).rmse.transform("mean")
    assert scores.avg_rmse.tolist() == pytest.approx(mean_rmse.tolist())
    assert 1 < scores.avg_rmse.nunique() <= n_models
