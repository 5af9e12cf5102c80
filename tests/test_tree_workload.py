"""Tree models avoid recomputation, use all cores and keep per-row memory usage low."""

import pytest
from pyspark import SparkContext

from stationcast.ml import inspection
from stationcast.ml.catalog import PARAM_GRIDS, TUNED_SPECS, get_tuned_spec
from stationcast.ml.fitting import (
    fit_model,
    predict,
    save_model,
    repartition_for_scoring,
    training_set,
)
from stationcast.operators.diagnostics import compute_residuals
from stationcast.plans import models as jobs
from tests.support.compare import assert_same_rows


@pytest.fixture
def one_split(spark, monkeypatch):
    """Synthetic readings in a single partition, with default parallelism patched to 4."""
    monkeypatch.setattr(SparkContext, "defaultParallelism", 4)
    return spark.range(40_000, numPartitions=1).selectExpr(
        "string(id % 7) AS station",
        "timestamp_seconds(id) AS date_ts",
        "double(id % 89) AS dew",
        "double(id % 89 + hash(id) % 10) AS tmp",
    )


def fit_small_model(df, kind):
    return fit_model(df, get_tuned_spec(kind, {"trees": 2, "depth": 2}), ["dew"])


def test_filtering_predictions_does_not_duplicate_udf_calls(one_split, capsys):
    def count_udf_calls(df):
        df.explain()
        return capsys.readouterr().out.count("UDF(")

    predictions = predict(fit_small_model(one_split, "rf"), one_split)
    assert (
        count_udf_calls(compute_residuals(predictions))
        == count_udf_calls(predictions)
        > 0
    )


def test_scoring_repartitions_only_when_partition_count_is_low(one_split):
    model = fit_small_model(one_split, "rf")
    repartitioned_df = repartition_for_scoring(model, one_split)
    assert repartitioned_df.rdd.getNumPartitions() == 4
    assert_same_rows(repartitioned_df, one_split)
    assert repartition_for_scoring(model, repartitioned_df) is repartitioned_df


def test_saved_forest_scores_single_file_on_all_cores(spark, one_split, tmp_path):
    model_path = str(tmp_path / "model")
    source = str(tmp_path / "rows")
    save_model(fit_small_model(one_split, "rf"), model_path)
    one_split.write.parquet(source)
    assert jobs.score(spark, model_path, source, str(tmp_path))["n_rows"] == 40_000
    assert len(list((tmp_path / "predictions").glob("*.parquet"))) == 4


def test_loss_history_is_computed_on_all_cores(one_split, monkeypatch):
    model = fit_small_model(one_split, "gbrt")
    staged_mse = inspection.staged_mse
    partition_counts = []

    def staged_mse_spy(model, df, n_rows):
        partition_counts.append(df.rdd.getNumPartitions())
        return staged_mse(model, df, n_rows)

    monkeypatch.setattr(inspection, "staged_mse", staged_mse_spy)
    history = inspection.boosting_loss_history(model, one_split, one_split).collect()
    assert partition_counts == [4, 4]
    assert [row.test_mse for row in history] == pytest.approx(
        staged_mse(model, one_split, 40_000)
    )


def test_tuned_forest_predictions_are_unchanged_without_node_id_cache(one_split):
    assert not TUNED_SPECS["rf"].estimator().getCacheNodeIds()
    uncached_spec = get_tuned_spec("rf", {"trees": 3, "depth": 3})
    specs = uncached_spec, uncached_spec.with_setting("cacheNodeIds", True)
    models = [fit_model(one_split, spec, ["dew"]) for spec in specs]
    assert_same_rows(*(predict(model, one_split.limit(89)) for model in models))


def test_forest_grid_search_keeps_partition_size_constant_as_input_grows(one_split):
    assert not any(spec.estimator().getCacheNodeIds() for spec in PARAM_GRIDS["rf"])
    for n_rows, n_partitions in ((5_000_000, 10), (15_000_000, 30)):
        with training_set(
            one_split, ["dew"], for_trees=True, n_rows=n_rows
        ) as prepared:
            assert prepared.scaled.rdd.getNumPartitions() == n_partitions
