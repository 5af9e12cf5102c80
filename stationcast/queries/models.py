"""Queries that train, compare and explain temperature models."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from stationcast.concurrency import run_actions_concurrently
from stationcast.ml import baselines, inspection, least_squares, search
from stationcast.ml.catalog import GBT_SWEEP_VALUES, PARAM_GRIDS, TUNED_SPECS
from stationcast.ml.fitting import fit_model, load_model, predict, training_set
from stationcast.operators.cleaning import CleaningRules
from stationcast.operators.splitting import SplitRules
from stationcast.plans import forecast, models, prepare, workflows
from stationcast.plans.reporting import Report
from stationcast.queries.dataset import (
    get_table_path,
    get_split_paths,
    table,
    read_usable_splits,
    read_usable_train,
)
from stationcast.schema import LABEL, PREDICTION, STATION, TIME
from stationcast.sources.scratch import allocate_scratch_folder, scratch_scope
from stationcast.sources.tables import read_table, create_small_table


def _read_best_model_predictions(
    spark: SparkSession, output: str, report: Report
) -> DataFrame:
    best_result = report["search"][0]
    return read_table(spark, f"{output}/predictions").select(
        STATION,
        TIME,
        LABEL,
        lit(best_result["candidate"]).alias("candidate"),
        lit(best_result["mean_rmse"]).alias("cv_rmse"),
        PREDICTION,
    )


def _train(spark: SparkSession, data_dir: str, model_name: str) -> DataFrame:
    output = allocate_scratch_folder(spark, f"train-{model_name}")
    report = models.train(spark, model_name, *get_split_paths(data_dir), output)
    return _read_best_model_predictions(spark, output, report)


def train_elastic_net(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return test predictions from the best elastic net in a time-ordered grid search."""
    return _train(spark, data_dir, "elastic").drop("cv_rmse")


def train_boosted_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return test predictions from the best GBT model in a time-ordered grid search."""
    return _train(spark, data_dir, "gbrt").drop("cv_rmse")


def train_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the random forest's test predictions and time-series cross-validation RMSE."""
    return _train(spark, data_dir, "rf")


def train_reduced_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return test predictions from the best random forest trained on the reporting gap alone."""
    output = allocate_scratch_folder(spark, "train-reduced")
    report = models.train_reduced(spark, *get_split_paths(data_dir), output)
    return _read_best_model_predictions(spark, output, report).drop("cv_rmse")


def train_all_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train all three model types with tuned hyperparameters and rank them by test error."""
    output = allocate_scratch_folder(spark, "compare")
    workflows.compare_models(spark, *get_split_paths(data_dir), output)
    return read_table(spark, f"{output}/comparison")


def _evaluate(spark: SparkSession, data_dir: str, model_name: str) -> DataFrame:
    output = allocate_scratch_folder(spark, f"evaluate-{model_name}")
    report = models.evaluate(spark, model_name, *get_split_paths(data_dir), output)
    metrics = ("n_rows", "rmse", "mae", "mape", "r2")
    return create_small_table(
        spark,
        [
            (split, *(report[split][metric] for metric in metrics))
            for split in ("train", "test")
        ],
        "split_name string, n_rows bigint, rmse double, mae double, mape double, r2 double",
    )


def report_elastic_net(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return train and test metrics for the tuned elastic net."""
    return _evaluate(spark, data_dir, "elastic")


def report_boosted_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return train and test metrics for the tuned GBT model."""
    return _evaluate(spark, data_dir, "gbrt")


def report_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return train and test metrics for the tuned random forest."""
    return _evaluate(spark, data_dir, "rf")


def _sweep(
    spark: SparkSession,
    data_dir: str,
    model_name: str,
    values: models.SweepValues | None = None,
) -> DataFrame:
    output = allocate_scratch_folder(spark, f"sweep-{model_name}")
    models.sweep(
        spark,
        model_name,
        get_table_path(data_dir, "train_features"),
        output,
        values=values,
    )
    return read_table(spark, f"{output}/sweep_scores").drop("model_name")


def sweep_elastic_net(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return elastic net validation error by regularization strength and by L1 ratio."""
    return _sweep(spark, data_dir, "elastic")


def sweep_boosted_step_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return GBT validation error by step size."""
    return _sweep(spark, data_dir, "gbrt")


def sweep_boosted_tree_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return GBT validation error for sweeps of depth, tree count, bins and subsampling rate."""
    return _sweep(spark, data_dir, "gbrt", GBT_SWEEP_VALUES)


def sweep_all_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the GBT and elastic net hyperparameter sweeps on the same sample and folds."""
    output = allocate_scratch_folder(spark, "sweep-all")
    models.sweep_models(spark, get_table_path(data_dir, "train_features"), output)
    return read_table(spark, f"{output}/sweep_scores")


def sweep_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return random forest validation error by tree count, by depth and by subsampling rate."""
    return _sweep(spark, data_dir, "rf")


def elastic_net_grid_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-fold scores from an elastic net grid search on all training rows."""
    with scratch_scope(spark):
        folds = search.sampled_folds(
            read_usable_train(spark, data_dir), sample_fraction=1.0
        )
        return search.score_table(
            spark, search.score_candidates(folds, PARAM_GRIDS["elastic"])
        )


def elastic_net_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tuned elastic net's coefficients and the scaling needed to apply them."""
    model = fit_model(read_usable_train(spark, data_dir), TUNED_SPECS["elastic"])
    return inspection.coefficients(spark, model)


def compare_model_scalings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare saved elastic net coefficients and test RMSE under min-max and standard scaling."""
    output = allocate_scratch_folder(spark, "scalings")
    report = models.compare_scalings(
        spark, "elastic", *get_split_paths(data_dir), output
    )
    coefficient_dfs = (
        inspection.get_scaled_coefficients(
            spark, load_model(f"{output}/{scaling}/model")
        ).select(
            lit(scaling).alias("scaling"),
            "term",
            "centre",
            "spread",
            "coefficient",
            lit(metrics["n_rows"]).cast("long").alias("n_test"),
            lit(metrics["rmse"]).cast("double").alias("test_rmse"),
        )
        for scaling, metrics in report.items()
    )
    return reduce(DataFrame.unionByName, coefficient_dfs)


def forecast_hours_ahead(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual temperatures at 1, 6 and 24-hour horizons for each test row."""
    output = allocate_scratch_folder(spark, "forecast")
    forecast.forecast(spark, *get_split_paths(data_dir), output)
    return read_table(spark, f"{output}/forecasts")


def elastic_net_loss_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tuned elastic net's loss per iteration, to check convergence."""
    model = fit_model(read_usable_train(spark, data_dir), TUNED_SPECS["elastic"])
    return inspection.linear_loss_history(spark, model)


def boosting_loss_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return train and test error per boosting iteration, to show where more trees stop helping."""
    train_df, test_df = read_usable_splits(spark, data_dir)
    return inspection.boosting_loss_history(
        fit_model(train_df, TUNED_SPECS["gbrt"]), train_df, test_df
    )


def tree_feature_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank features by importance in the tuned random forest and GBT models."""
    model_names = ("rf", "gbrt")
    with training_set(read_usable_train(spark, data_dir), for_trees=True) as train_set:
        fitted_models = run_actions_concurrently(
            spark, [partial(train_set.fit, TUNED_SPECS[name]) for name in model_names]
        )
    importance_dfs = (
        inspection.importances(spark, model).select(lit(name).alias("model_name"), "*")
        for name, model in zip(model_names, fitted_models, strict=True)
    )
    return reduce(DataFrame.unionByName, importance_dfs)


def score_with_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit, save and reload a linear model, then score the unsplit feature table."""
    output = allocate_scratch_folder(spark, "score")
    models.fit(spark, "elastic", get_table_path(data_dir, "train_features"), output)
    models.score(
        spark, f"{output}/model", get_table_path(data_dir, "clean_features"), output
    )
    return read_table(spark, f"{output}/predictions")


def raw_to_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and split the raw reports, fit a model and return its test predictions."""
    output = allocate_scratch_folder(spark, "predict")
    workflows.predict_from_reports(
        spark, get_table_path(data_dir, "observations"), output
    )
    return read_table(spark, f"{output}/predictions")


def leak_free_forecast_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the linear model with the baselines on leak-free features built from raw reports.

    Rates use earlier reports only, and the trimming bounds are fitted on the train split alone.
    """
    output = allocate_scratch_folder(spark, "leak-free")
    source = get_table_path(data_dir, "observations")
    prepare.clean_table(spark, source, output, CleaningRules(rates="past_only"))
    prepare.split(spark, f"{output}/features", output, SplitRules(trim_on_train=True))
    train_df, test_df = (
        models.read_usable_rows(spark, f"{output}/{split}")
        for split in ("train", "test")
    )
    model = fit_model(train_df, TUNED_SPECS["elastic"])
    model_forecasts = {"elastic": col(PREDICTION)}
    return baselines.score_baselines(
        predict(model, train_df), predict(model, test_df), model_forecasts
    )


def baseline_forecast_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the persistence (previous temperature) and training-mean baselines."""
    return baselines.score_baselines(*read_usable_splits(spark, data_dir))


def blend_weight_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank blends of the previous temperature and the historical mean by validation error."""
    train_df = table(spark, data_dir, "train_features")
    with scratch_scope(spark):
        folds = search.sampled_folds(
            train_df, sample_fraction=1.0, inputs=[baselines.PREVIOUS_LABEL]
        )
        return baselines.search_blend_weight(folds)


def single_input_fits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and evaluate a univariate linear regression of temperature on each feature."""
    return least_squares.fit_univariate_models(*read_usable_splits(spark, data_dir))


def leak_free_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare linear model error with all features, without leaky rates, and without history."""
    return least_squares.compare_input_sets(*read_usable_splits(spark, data_dir))
