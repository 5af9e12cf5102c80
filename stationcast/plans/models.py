"""Jobs that fit, tune and apply models. All of them fit and score usable rows only."""

import time
from collections.abc import Callable, Mapping, Sequence
from functools import partial, reduce
from typing import Any

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from stationcast.concurrency import run_actions_concurrently
from stationcast.functions.metrics import error_metrics
from stationcast.ml import inspection
from stationcast.ml.catalog import (
    PARAM_GRIDS,
    REDUCED_PARAM_GRID,
    REDUCED_INPUTS,
    SWEEPS,
    ModelSpec,
    Sweep,
    get_model_entry,
    get_tuned_spec,
)
from stationcast.ml.fitting import (
    DEFAULT_SCALING,
    SCALERS,
    validate_scaling,
    fit_model,
    load_model,
    predict,
    save_model,
    repartition_for_scoring,
)
from stationcast.ml.search import (
    DEFAULT_SAMPLE_FRACTION,
    Scores,
    run_sweep,
    sampled_folds,
    score_candidates,
    score_table,
)
from stationcast.operators import diagnostics
from stationcast.operators.folds import DEFAULT_FOLDS
from stationcast.operators.inputs import filter_usable_rows
from stationcast.operators.sampling import downsample
from stationcast.plans.reporting import Report, publish_report
from stationcast.schema import (
    FEATURE_COLUMNS,
    LABEL,
    MODEL_INPUTS,
    PREDICTION,
    STATION,
    TIME,
    require_columns,
)
from stationcast.sources.scratch import materialize, scratch_scope
from stationcast.sources.tables import read_table, write_table, write_tables

Settings = Mapping[str, Any]
SweepValues = Mapping[str, Sequence[float]]
TableBuilders = dict[str, Callable[[], DataFrame]]

CHART_BUILDERS = {
    "residual_summary": diagnostics.summarize_residuals,
    "residual_series": diagnostics.residual_curve,
    "predicted_vs_actual": diagnostics.scatter_grid,
    "predictions_over_time": diagnostics.daily_curves,
}


def read_usable_rows(spark: SparkSession, path: str) -> DataFrame:
    """Read a feature table and keep only the rows that models can use."""
    return filter_usable_rows(read_table(spark, path, FEATURE_COLUMNS))


def _score_features(model: PipelineModel, features_df: DataFrame) -> DataFrame:
    passthrough_columns = [
        name for name in (STATION, TIME, LABEL) if name in features_df.columns
    ]
    return predict(model, repartition_for_scoring(model, features_df)).select(
        *passthrough_columns, PREDICTION
    )


def _collect_error_metrics(predictions: DataFrame) -> Report:
    residuals_df = diagnostics.compute_residuals(predictions)
    return (
        residuals_df.agg(*error_metrics(col(LABEL), col(PREDICTION))).first().asDict()
    )


def _timed_fit(
    train_df: DataFrame,
    spec: ModelSpec,
    inputs: Sequence[str] = MODEL_INPUTS,
    scaling: str = DEFAULT_SCALING,
) -> tuple[PipelineModel, Report]:
    start_time = time.perf_counter()
    n_train = train_df.count()
    model = fit_model(train_df, spec, inputs, n_train, scaling=scaling)
    fit_seconds = round(time.perf_counter() - start_time, 3)
    report = {"model": spec.kind, "settings": dict(spec.settings), "n_train": n_train}
    return model, report | {"fit_seconds": fit_seconds}


def _chart_table_builders(predictions: DataFrame, model_name: str) -> TableBuilders:
    log_df = predictions.withColumns(
        {"model_name": lit(model_name), "split_name": lit("test")}
    )
    return {name: partial(builder, log_df) for name, builder in CHART_BUILDERS.items()}


def _model_table_builders(
    model: PipelineModel,
    model_name: str,
    train_df: DataFrame,
    test_df: DataFrame,
    n_train: int,
) -> TableBuilders:
    spark = train_df.sparkSession
    if model_name == "elastic":
        return {
            "coefficients": partial(inspection.coefficients, spark, model),
            "loss_history": partial(inspection.linear_loss_history, spark, model),
        }
    builders: TableBuilders = {
        "importances": partial(inspection.importances, spark, model)
    }
    if model_name == "gbrt":
        build_history = partial(
            inspection.boosting_loss_history, model, train_df, test_df, n_train
        )
        builders["loss_history"] = build_history
    return builders


def _make_table_writers(
    output: str, builders: TableBuilders
) -> list[Callable[[], DataFrame]]:
    def write_diagnostic_table(name: str) -> DataFrame:
        return write_table(builders[name](), f"{output}/diagnostics/{name}")

    return [partial(write_diagnostic_table, name) for name in builders]


def _build_search_report(scores: Scores) -> list[Report]:
    return [
        {
            "candidate": index + 1,
            "settings": dict(scores.candidates[index].settings),
            "mean_rmse": scores.mean(index),
            "fold_rmse": {row[0]: row[3] for row in scores.fold_rows(index)},
        }
        for index in scores.ranking()
    ]


def train(
    spark: SparkSession,
    model_name: str,
    train_source: str,
    test_source: str,
    output: str,
    sample_fraction: float = DEFAULT_SAMPLE_FRACTION,
    n_folds: int = DEFAULT_FOLDS,
    *,
    grid: Sequence[Settings] | None = None,
    inputs: Sequence[str] = MODEL_INPUTS,
    with_diagnostics: bool = True,
) -> Report:
    """Grid-search on a training sample, refit the best candidate and score the test set.

    The refit uses the full training set. Writes `model`, `predictions` and, under `diagnostics`,
    the search scores, chart data, and any coefficients, feature importances and loss history that
    the model type provides. The report lists the candidates best first, with per-fold scores, and
    the test metrics. `grid` lists each candidate's hyperparameters, replacing the default grid.
    """
    default_grid = get_model_entry(PARAM_GRIDS, model_name)
    candidates = (
        default_grid
        if grid is None
        else [ModelSpec(model_name, settings) for settings in grid]
    )
    train_df = read_usable_rows(spark, train_source)
    test_df = read_usable_rows(spark, test_source)
    with scratch_scope(spark):
        folds = sampled_folds(train_df, sample_fraction, n_folds, inputs)
        scores = score_candidates(folds, candidates, inputs)
    best_spec = candidates[scores.ranking()[0]]
    model, report = _timed_fit(train_df, best_spec, inputs)
    predictions = write_table(_score_features(model, test_df), f"{output}/predictions")

    builders: TableBuilders = {"search_scores": partial(score_table, spark, scores)}
    if with_diagnostics:
        builders |= _chart_table_builders(predictions, best_spec.kind)
        builders |= _model_table_builders(
            model, best_spec.kind, train_df, test_df, report["n_train"]
        )
    actions = [
        partial(_collect_error_metrics, predictions),
        partial(save_model, model, f"{output}/model"),
    ]
    with scratch_scope(spark):
        test_metrics, *_ = run_actions_concurrently(
            spark, actions + _make_table_writers(output, builders)
        )
    report |= {"search": _build_search_report(scores), "test": test_metrics}
    return publish_report(spark, output, "train", report)


def train_reduced(
    spark: SparkSession,
    train_source: str,
    test_source: str,
    output: str,
    sample_fraction: float = DEFAULT_SAMPLE_FRACTION,
    n_folds: int = DEFAULT_FOLDS,
    inputs: Sequence[str] = REDUCED_INPUTS,
) -> Report:
    """Run `train` with a wide random forest grid to measure how well a feature subset performs."""
    return train(
        spark,
        "rf",
        train_source,
        test_source,
        output,
        sample_fraction,
        n_folds,
        grid=[candidate.settings for candidate in REDUCED_PARAM_GRID],
        inputs=inputs,
        with_diagnostics=False,
    )


def evaluate(
    spark: SparkSession,
    model_name: str,
    train_source: str,
    test_source: str,
    output: str,
    settings: Settings | None = None,
) -> Report:
    """Fit a model with tuned hyperparameters and report metrics on the full train and test sets.

    Writes `diagnostics` like `train`, with chart data from about 10,000 random test rows.
    `settings` overrides individual hyperparameters.
    """
    spec = get_tuned_spec(model_name, settings)
    train_df = read_usable_rows(spark, train_source)
    test_df = read_usable_rows(spark, test_source)
    model, report = _timed_fit(train_df, spec)
    with scratch_scope(spark):
        chart_sample_df = _score_features(
            model, downsample(test_df, diagnostics.CHART_SAMPLE_ROWS)
        )
        builders = _chart_table_builders(
            materialize(chart_sample_df, "charted"), spec.kind
        )
        builders |= _model_table_builders(
            model, spec.kind, train_df, test_df, report["n_train"]
        )
        metric_actions = [
            partial(_collect_error_metrics, _score_features(model, df))
            for df in (train_df, test_df)
        ]
        train_metrics, test_metrics, *_ = run_actions_concurrently(
            spark, metric_actions + _make_table_writers(output, builders)
        )
    return publish_report(
        spark,
        output,
        "evaluate",
        report | {"train": train_metrics, "test": test_metrics},
    )


def _run_sweeps(
    train_df: DataFrame,
    sweeps: Sequence[Sweep],
    output: str,
    sample_fraction: float,
    n_folds: int,
) -> Report:
    spark = train_df.sparkSession
    with scratch_scope(spark):
        folds = sampled_folds(train_df, sample_fraction, n_folds)
        sweep_actions = [partial(run_sweep, folds, sweep_spec) for sweep_spec in sweeps]
        n_rows, *score_dfs = run_actions_concurrently(
            spark, [train_df.count, *sweep_actions]
        )
    scores_df = reduce(DataFrame.unionByName, score_dfs).coalesce(1)
    first_fold_df = scores_df.where(col("fold") == folds.scorable()[0].number)
    curves_df = first_fold_df.select(
        "model_name", "param_name", "point_no", "param_value", "avg_rmse"
    )
    write_tables(
        output, {"sweep_scores": scores_df.drop("point_no"), "sweep_curves": curves_df}
    )
    report = {
        "n_rows": n_rows,
        "n_sampled": folds.numbered.n_rows,
        "curves": [point.asDict() for point in curves_df.collect()],
    }
    return publish_report(spark, output, "sweep", report)


def sweep_models(
    spark: SparkSession,
    train_source: str,
    output: str,
    sample_fraction: float = DEFAULT_SAMPLE_FRACTION,
    n_folds: int = DEFAULT_FOLDS,
    values_by_model: Mapping[str, SweepValues | None] | None = None,
) -> Report:
    """Sweep several model types on the same sample and folds, so their curves are comparable.

    `values_by_model` maps each model type to its hyperparameter values, or to None for the
    defaults. If omitted, gradient-boosted trees and the linear model are swept. Writes the same
    tables as `sweep` and reports the total and sampled row counts.
    """
    sweeps = []
    for name, values in (values_by_model or dict.fromkeys(["gbrt", "elastic"])).items():
        default_sweep = get_model_entry(SWEEPS, name)
        sweeps.append(
            default_sweep if values is None else Sweep(default_sweep.base, values)
        )
    return _run_sweeps(
        read_usable_rows(spark, train_source), sweeps, output, sample_fraction, n_folds
    )


def sweep(
    spark: SparkSession,
    model_name: str,
    train_source: str,
    output: str,
    sample_fraction: float = DEFAULT_SAMPLE_FRACTION,
    n_folds: int = DEFAULT_FOLDS,
    values: SweepValues | None = None,
) -> Report:
    """Measure validation error, varying one hyperparameter at a time over `values` or the defaults.

    Writes per-fold scores to `sweep_scores` and mean RMSE, in the given order, to `sweep_curves`.
    """
    return sweep_models(
        spark, train_source, output, sample_fraction, n_folds, {model_name: values}
    )


def fit(
    spark: SparkSession,
    model_name: str,
    train_source: str,
    output: str,
    settings: Settings | None = None,
    scaling: str = DEFAULT_SCALING,
) -> Report:
    """Fit a model with tuned or given hyperparameters and save it, with its scaler, as `model`."""
    spec = get_tuned_spec(model_name, settings)
    model, report = _timed_fit(
        read_usable_rows(spark, train_source), spec, scaling=scaling
    )
    save_model(model, f"{output}/model")
    return publish_report(spark, output, "fit", report)


def score(
    spark: SparkSession,
    model_source: str,
    source: str,
    output: str,
    *,
    usable_only: bool = False,
) -> Report:
    """Apply a saved model to a feature table and write `predictions`.

    Unusable rows get a null prediction, or are dropped if `usable_only` is set. If the table has
    the label column, the report contains the error metrics.
    """
    features_df = read_table(spark, source)
    model = load_model(model_source)
    if usable_only:
        features_df = filter_usable_rows(require_columns(features_df, ["elevation"]))
    predictions = write_table(
        _score_features(model, features_df), f"{output}/predictions"
    )
    report = (
        _collect_error_metrics(predictions)
        if LABEL in predictions.columns
        else {"n_rows": predictions.count()}
    )
    return publish_report(spark, output, "score", report)


def compare_scalings(
    spark: SparkSession,
    model_name: str,
    train_source: str,
    test_source: str,
    output: str,
    scalings: Sequence[str] = tuple(SCALERS),
    settings: Settings | None = None,
) -> Report:
    """Fit and save one model per feature scaling method, and report the saved models' test metrics.

    Each method gets its own folder for `model`, `predictions` and `reports`.
    """

    def fit_and_score(scaling: str) -> Report:
        folder = f"{output}/{scaling}"
        fit(spark, model_name, train_source, folder, settings, scaling)
        return score(spark, f"{folder}/model", test_source, folder, usable_only=True)

    unique_scalings = list(dict.fromkeys(scalings))
    for scaling in unique_scalings:
        validate_scaling(scaling)
    metrics = run_actions_concurrently(
        spark, [partial(fit_and_score, scaling) for scaling in unique_scalings]
    )
    return publish_report(
        spark, output, "scalings", dict(zip(unique_scalings, metrics, strict=True))
    )
