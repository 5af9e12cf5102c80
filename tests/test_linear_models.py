"""Tests for the linear model jobs against NumPy reference solutions."""

from types import SimpleNamespace

import numpy as np
import pandas as pd
import pytest

from stationcast.ml.catalog import TUNED_SPECS, ModelSpec
from stationcast.ml.fitting import fit_model, load_model, predict, save_model
from stationcast.ml.inspection import linear_loss_history
from stationcast.ml.least_squares import LEAKAGE_INPUT_SETS
from stationcast.operators.inputs import filter_usable_rows
from stationcast.plans import models as jobs
from stationcast.plans.forecast import forecast
from stationcast.queries import models
from stationcast.queries.common_sql import number, trim_and_split_cte
from stationcast.queries.dataset import get_split_paths, table, read_usable_train
from stationcast.queries.features_sql import CLEAN_OBSERVATIONS
from stationcast.schema import FEATURE_SCHEMA, MODEL_INPUTS
from tests.support import brute_force
from tests.support.compare import assert_same_rows, run_sql, to_pandas
from tests.support.tables import make_feature_row, make_df, write_parquet


@pytest.fixture(params=["medium", "awkward"])
def data_dir(request):
    return request.getfixturevalue(f"{request.param}_dir")


def make_folds(pdf):
    """Return (fold number, training rows, validation rows) for folds 2 to 4."""
    fold_size = len(pdf) // 4
    fold_ends = {2: 2 * fold_size, 3: 3 * fold_size, 4: len(pdf)}
    return [
        (k, pdf[: (k - 1) * fold_size], pdf[(k - 1) * fold_size : end])
        for k, end in fold_ends.items()
    ]


def test_coefficients_approximately_minimise_objective(spark, data_dir):
    train = brute_force.load_usable_rows(data_dir, "train")
    reference = brute_force.ElasticNet(train)
    terms = to_pandas(models.elastic_net_coefficients(spark, data_dir)).set_index(
        "term"
    )
    feature_terms = terms.loc[list(MODEL_INPUTS)]

    objective = reference.objective(
        feature_terms.coefficient.to_numpy(), terms.coefficient["intercept"]
    )
    assert objective <= 1.02 * reference.minimum
    assert feature_terms.scale_min.tolist() == train[list(MODEL_INPUTS)].min().tolist()
    assert feature_terms.scale_max.tolist() == train[list(MODEL_INPUTS)].max().tolist()


@pytest.mark.parametrize("data_dir", ["small", "medium", "awkward"], indirect=True)
def test_relative_loss_starts_at_one_and_converges_near_minimum(spark, data_dir):
    reference = brute_force.ElasticNet(brute_force.load_usable_rows(data_dir, "train"))
    curve = to_pandas(models.elastic_net_loss_curve(spark, data_dir))

    assert curve.iteration.tolist() == list(range(len(curve)))
    min_loss = reference.minimum / (reference.label.var() / 2)
    assert curve.relative_loss.iloc[[0, -1]].tolist() == [
        1,
        pytest.approx(min_loss, rel=0.02),
    ]


def test_loss_history_preserves_loss_increases(spark):
    stub_model = SimpleNamespace(
        summary=SimpleNamespace(objectiveHistory=[0.5, 0.25, 0.375, 0.125])
    )
    history_df = linear_loss_history(spark, SimpleNamespace(stages=[stub_model]))
    assert [row.relative_loss for row in history_df.collect()] == [1, 0.5, 0.75, 0.25]


def test_coefficients_reproduce_test_rmse_for_each_scaler(spark, data_dir):
    train, test = (
        brute_force.load_usable_rows(data_dir, split) for split in ("train", "test")
    )
    features = train[list(MODEL_INPUTS)]
    scaling_params = {
        "minmax": (features.min(), features.max() - features.min(), 0.5),
        "standard": (features.mean(), features.std() * (features.nunique() > 1), 0.0),
    }
    actual = to_pandas(models.compare_model_scalings(spark, data_dir))
    assert len(actual) == 50 and set(actual.n_test) == {len(test)}
    for scaling, (centre, scale, fill_value) in scaling_params.items():
        terms = actual[actual.scaling == scaling].set_index("term")
        feature_terms = terms.loc[list(MODEL_INPUTS)]
        assert feature_terms.centre.tolist() == pytest.approx(centre.tolist(), abs=1e-9)
        assert feature_terms.spread.tolist() == pytest.approx(scale.tolist(), abs=1e-9)
        scaled = ((test[features.columns] - centre) / scale.where(scale > 0)).fillna(
            fill_value
        )
        predictions = (
            scaled @ feature_terms.coefficient + terms.coefficient["intercept"]
        )
        assert terms.test_rmse.tolist() == pytest.approx(
            [brute_force.errors(test.tmp, predictions)["rmse"]] * 25
        )
    assert actual.test_rmse.max() < 1.1 * actual.test_rmse.min()


def test_forecast_label_is_temperature_at_exact_horizon(spark, tmp_path):
    def write_split(name, hours):
        # The temperature rises by 2 degrees per hour. Hour 3 is unusable (invalid elevation).
        rows = [
            make_feature_row("A", 60 * h, 2.0 * h, elevation="?" if h == 3 else "0")
            for h in hours
        ]
        return write_parquet(
            tmp_path / name, FEATURE_SCHEMA, [*rows, make_feature_row("B", 61, 0)]
        )

    split_paths = write_split("train", range(10)), write_split("test", [2, 3, 8])
    report = forecast(spark, *split_paths, str(tmp_path), [24, 1, 6])
    assert [metrics["n_train"] for metrics in report.values()] == [8, 3, 0]
    assert [metrics["test"]["n_rows"] for metrics in report.values()] == [1, 1, 0]

    forecasts = pd.read_parquet(tmp_path / "forecasts").query("station == 'A'")
    forecasts = forecasts.sort_values(["date_ts", "horizon_hours"]).fillna(-1)
    assert forecasts.actual.tolist() == [6, 16, -1, -1, -1, -1]
    assert forecasts.prediction.tolist() == pytest.approx(
        [6, 16, -1, 18, 28, -1], abs=0.01
    )
    assert (
        (forecasts.target_ts - forecasts.date_ts) / pd.Timedelta(hours=1)
    ).tolist() == [1, 6, 24] * 2
    rescored_df = predict(
        load_model(f"{tmp_path}/models/6h"), spark.read.parquet(split_paths[1])
    )
    assert rescored_df.first().prediction == pytest.approx(forecasts.prediction.iloc[1])


def test_cached_and_uncached_training_produce_same_model(
    spark, awkward_dir, monkeypatch
):
    cached = to_pandas(models.elastic_net_coefficients(spark, awkward_dir))
    monkeypatch.setattr("stationcast.ml.fitting.SMALL_TABLE_ROWS_PER_CORE", 0)
    uncached = to_pandas(models.elastic_net_coefficients(spark, awkward_dir))
    pd.testing.assert_frame_equal(uncached, cached, atol=1e-4)


def test_constant_label_requires_no_iterations(spark):
    df = make_df(
        spark,
        FEATURE_SCHEMA,
        [make_feature_row("A", n, 0.1, dew=n / 3) for n in range(77)],
    )
    model = fit_model(filter_usable_rows(df), TUNED_SPECS["elastic"])
    assert linear_loss_history(spark, model).collect() == [(0, 1.0)]


def test_report_covers_all_train_and_test_rows(spark, data_dir):
    reference = brute_force.ElasticNet(brute_force.load_usable_rows(data_dir, "train"))
    actual = to_pandas(models.report_elastic_net(spark, data_dir)).set_index(
        "split_name"
    )
    for split in ("train", "test"):
        pdf = brute_force.load_usable_rows(data_dir, split)
        expected = brute_force.errors(pdf.tmp, reference.predict(pdf))
        assert actual.n_rows[split] == len(pdf)
        assert actual.loc[split].to_dict() == pytest.approx(expected, rel=0.05)


def test_each_fold_is_scored_by_model_trained_on_earlier_rows(spark, awkward_dir):
    scores = to_pandas(models.elastic_net_grid_scores(spark, awkward_dir))
    tuned_scores = scores[scores.candidate == 3].set_index("fold")
    for fold, train, valid in make_folds(
        brute_force.load_usable_rows(awkward_dir, "train")
    ):
        expected = brute_force.errors(
            valid.tmp, brute_force.ElasticNet(train).predict(valid)
        )
        assert (tuned_scores.n_train[fold], tuned_scores.n_valid[fold]) == (
            len(train),
            len(valid),
        )
        assert tuned_scores.rmse[fold] == pytest.approx(expected["rmse"], rel=0.01)
    ranked = scores.groupby("place").mean()
    assert ranked.index.tolist() == [1, 2, 3, 4]
    assert ranked.avg_rmse.tolist() == pytest.approx(sorted(ranked.rmse))


def test_penalty_sweep_matches_ridge_regression_on_every_hundredth_row(
    spark, medium_dir
):
    scores = to_pandas(models.sweep_elastic_net(spark, medium_dir))
    rmse_lookup = scores.set_index(["param_name", "param_value", "fold"]).rmse
    for fold, train, valid in make_folds(
        brute_force.load_usable_rows(medium_dir, "train")[::100]
    ):
        non_constant_cols = [name for name in MODEL_INPUTS if train[name].nunique() > 1]
        mean, std = train[non_constant_cols].mean(), train[non_constant_cols].std(
            ddof=0
        )
        x_train, x_valid = (
            ((pdf[non_constant_cols] - mean) / std).to_numpy() for pdf in (train, valid)
        )
        for penalty in (0.01, 0.05, 0.1, 0.5, 1):
            ridge = (
                len(train)
                * penalty
                / train.tmp.std(ddof=0)
                * np.eye(len(non_constant_cols))
            )
            weights = np.linalg.solve(
                x_train.T @ x_train + ridge, x_train.T @ train.tmp.to_numpy()
            )
            expected = brute_force.errors(
                valid.tmp, x_valid @ weights + train.tmp.mean()
            )
            assert rmse_lookup["penalty", penalty, fold] == pytest.approx(
                expected["rmse"], rel=1e-4
            )
    assert len(scores) == 30
    assert scores[scores.param_name == "l1_share"].avg_rmse.nunique() == 1


def test_feature_set_rmse_matches_least_squares_solution(spark, data_dir):
    train, test = (
        brute_force.load_usable_rows(data_dir, split).assign(one=1)
        for split in ("train", "test")
    )
    for row in models.leak_free_model_comparison(spark, data_dir).collect():
        feature_cols = LEAKAGE_INPUT_SETS[row.input_set]
        design_cols = [
            "one",
            *(name for name in feature_cols if train[name].nunique() > 1),
        ]
        weights = np.linalg.lstsq(train[design_cols], train.tmp)[0]
        expected = [
            brute_force.errors(pdf.tmp, pdf[design_cols] @ weights)
            for pdf in (train, test)
        ]
        assert (row.n_inputs, row.n_train, row.n_test) == (
            len(feature_cols),
            len(train),
            len(test),
        )
        assert [row.train_rmse, row.test_rmse] == pytest.approx(
            [metrics["rmse"] for metrics in expected]
        )


def test_best_grid_search_candidate_predicts_test_rows(spark, data_dir):
    predictions = to_pandas(models.train_elastic_net(spark, data_dir))
    assert len(predictions) == len(brute_force.load_usable_rows(data_dir, "test"))
    assert predictions.candidate.nunique() == 1
    assert brute_force.errors(predictions.tmp, predictions.prediction)["mae"] < 2


def test_training_saves_model_scores_and_charts(spark, small_dir, tmp_path):
    grid = [{"penalty": 50.0}, {"penalty": 0.001}, {"regParam": 0.001}]
    report = jobs.train(
        spark, "elastic", *get_split_paths(small_dir), str(tmp_path), 0.5, grid=grid
    )

    assert [entry["candidate"] for entry in report["search"]] == [2, 3, 1]
    assert load_model(str(tmp_path / "model")).stages[-1].getRegParam() == 0.001
    predictions = pd.read_parquet(tmp_path / "predictions")
    expected = brute_force.errors(predictions.tmp, predictions.prediction)
    assert report["test"] == pytest.approx(expected)
    tables = {
        path.name: pd.read_parquet(path)
        for path in (tmp_path / "diagnostics").iterdir()
    }
    assert set(tables) == {
        "search_scores",
        "coefficients",
        "loss_history",
        *jobs.CHART_BUILDERS,
    }
    assert {tables[name].n_rows.sum() for name in jobs.CHART_BUILDERS} == {
        len(predictions)
    }


def test_save_load_round_trip_preserves_predictions(spark, awkward_dir, tmp_path):
    model = fit_model(read_usable_train(spark, awkward_dir), TUNED_SPECS["elastic"])
    expected_df = predict(model, table(spark, awkward_dir, "clean_features"))
    scored_df = models.score_with_saved_model(spark, awkward_dir)
    assert_same_rows(scored_df, expected_df.select(*scored_df.columns))
    unusable_rows_sql = f"SELECT station, date_ts FROM clean_features WHERE {number('elevation')} IS NULL"
    null_predictions_df = scored_df.where("prediction IS NULL").select(
        "station", "date_ts"
    )
    assert_same_rows(null_predictions_df, run_sql(unusable_rows_sql, awkward_dir))

    save_model(model, str(tmp_path / "model"))
    expected_df.drop("dew", "prediction").write.parquet(str(tmp_path / "partial"))
    with pytest.raises(ValueError, match="lacks needed columns: dew"):
        jobs.score(
            spark, str(tmp_path / "model"), str(tmp_path / "partial"), str(tmp_path)
        )


def test_end_to_end_pipeline_predicts_usable_test_rows(spark, medium_dir):
    predictions_df = models.raw_to_predictions(spark, medium_dir)
    sql = f"""WITH cleaned AS ({CLEAN_OBSERVATIONS}), {trim_and_split_cte("cleaned")}
        SELECT station, date_ts, tmp FROM sides
        WHERE split_name = 'test' AND {number("elevation")} IS NOT NULL"""
    assert_same_rows(predictions_df.drop("prediction"), run_sql(sql, medium_dir))
    pdf = to_pandas(predictions_df)
    assert brute_force.errors(pdf.tmp, pdf.prediction)["mae"] < 2


def test_model_outperforms_baselines_without_target_leakage(spark, medium_dir):
    scores = to_pandas(models.leak_free_forecast_scores(spark, medium_dir))
    for _, split_scores in scores.groupby("split_name"):
        assert split_scores.n_rows.nunique() == 1
        assert [*split_scores.sort_values("rmse").forecaster] == [
            "elastic",
            "persistence",
            "train_mean",
        ]


@pytest.mark.parametrize(
    ("model_name", "options", "message"),
    [
        ("svm", {}, "unknown model"),
        ("elastic", {"sample_fraction": 0}, "sample fraction"),
        ("elastic", {"n_folds": 0}, "fold count"),
        ("elastic", {"sample_fraction": 1e-6}, "no fold can be scored"),
        ("elastic", {"grid": []}, "no candidates"),
    ],
)
def test_training_rejects_invalid_arguments(
    spark, small_dir, tmp_path, model_name, options, message
):
    with pytest.raises(ValueError, match=message):
        jobs.train(
            spark, model_name, *get_split_paths(small_dir), str(tmp_path), **options
        )


def test_fitting_rejects_empty_input_and_unknown_hyperparameters(spark, empty_dir):
    with pytest.raises(ValueError, match="no usable training rows"):
        fit_model(read_usable_train(spark, empty_dir), TUNED_SPECS["elastic"])
    with pytest.raises(ValueError, match="has no setting depth"):
        ModelSpec("elastic", {"depth": 3}).estimator()
