"""Check analyses against hand-calculated results on small tables."""

from datetime import date
from math import nan, sqrt

import pytest

from stationcast.queries import diagnostics, models, screening, training_data
from tests.support.tables import (
    DAY,
    TABLE_SCHEMAS,
    timestamp_at,
    make_feature_row,
    make_report,
    write_parquet,
)

# Station A's gaps are 60, 0, 0, 30 and 44,550 minutes. Station B is the sparse one.
OBSERVATIONS = [
    make_report(1, "A", 0, 10, elevation="9999.9"),
    make_report(2, "A", 60, 11),
    make_report(2, "A", 60, 11),
    make_report(3, "A", 60, 13.5, latitude="-999.999"),
    make_report(4, "A", 90, tmp="+9999,9"),
    make_report(5, "A", 31 * DAY, 12, wnd="240,1"),
    make_report(6, "B", 0, 1, obs_date="2024-02-30T00:00:00", latitude="north"),
]


def features(minute, tmp, lag, dew, **overrides):
    """Build a row whose rates reconstruct its label exactly: lag + 2 * (speed - 2 * 0.25)."""
    rates = {"dt_min": 2.0, "time_speed": (tmp - lag) / 2 + 0.5, "time_a": 0.25}
    return make_feature_row(
        "A", minute, tmp, tmp_lag1=lag, dew=dew, **rates | overrides
    )


# The usable training rows have labels 2, 4 and 9, and dew points 0, 2 and 4.
TRAIN = [
    features(0, 2.0, 1.0, 0.0),
    features(1, 4.0, 2.0, 2.0),
    features(2, 9.0, 7.0, 4.0),
    features(3, 5.0, 5.0, 10.0, elevation="high"),
]
TEST = [features(4, 0.0, 3.0, -2.0), features(5, 8.0, 4.0, 10.0)]

# Residuals are 1, -3 and 2 for the random forest, and 0.5 and 0.5 for the linear model.
PREDICTIONS = [
    ("A", timestamp_at(0), "rf", "test", 2.0, 1.0),
    ("A", timestamp_at(60), "rf", "test", 0.0, 3.0),
    ("B", timestamp_at(DAY), "rf", "test", 4.0, 2.0),
    ("B", timestamp_at(0), "rf", "test", 4.0, nan),
    ("A", timestamp_at(0), "elastic", "test", 2.0, 1.5),
    ("A", timestamp_at(60), "elastic", "test", 0.0, -0.5),
    *[
        ("C", timestamp_at(n), "gbrt", "train", 1.0, 0.0 if n else 11.0)
        for n in range(2000)
    ],
]

RANDOM_FOREST_FILTER = "model_name = 'rf'"

# Each case is (analysis, filter condition, selected columns, expected rows in sorted order).
EXAMPLES = [
    (
        screening.sentinel_profile,
        "n_valid < 7",
        "column_name n_sentinel n_unreadable n_valid",
        [
            ("elevation", 1, 0, 6),
            ("latitude", 1, 1, 5),
            ("tmp", 1, 0, 6),
            ("wnd_speed", 0, 1, 6),
        ],
    ),
    (
        screening.null_profile,
        "n_null > 0",
        "stage column_name n_rows n_null",
        [
            ("after", "date_ts", 5, 1),
            ("after", "latitude", 5, 2),
            ("before", "date_ts", 7, 1),
            ("before", "latitude", 7, 2),
            ("before", "tmp", 7, 1),
            ("before", "wnd_speed", 7, 1),
        ],
    ),
    (
        screening.gap_stats,
        "true",
        "stage n_gaps min_gap max_gap mean_gap threshold",
        [("after", 5, 0, 44_550, 8928, 44_550), ("before", 5, 0, 44_550, 8928, 44_550)],
    ),
    (
        screening.station_quality_report,
        "true",
        "station year_month n_rows n_complete n_times median_gap max_gap",
        [("A", "2024-01", 5, 4, 3, 30, 60), ("A", "2024-02", 1, 0, 1, 44_550, 44_550)],
    ),
    (
        screening.same_time_report_audit,
        "true",
        "station n_rows n_reports first_obs_id n_temperatures tmp_spread",
        [("A", 3, 2, 2, 2, 2.5)],
    ),
    (
        training_data.numeric_feature_profile,
        "feature IN ('dew', 'elevation')",
        "feature n_values n_null min_value max_value mean_value std_value",
        [("dew", 4, 0, 0, 10, 4, sqrt(56 / 3)), ("elevation", 3, 1, 0, 0, 0, 0)],
    ),
    (
        training_data.minmax_scale_features,
        "true",
        "tmp split_name dew vis",
        [
            (0, "test", -0.5, 0.5),
            (2, "train", 0, 0.5),
            (4, "train", 0.5, 0.5),
            (8, "test", 2.5, 0.5),
            (9, "train", 1, 0.5),
        ],
    ),
    (
        training_data.standard_scale_features,
        "true",
        "tmp dew vis",
        [(0, -2, 0), (2, -1, 0), (4, 0, 0), (8, 4, 0), (9, 1, 0)],
    ),
    (
        training_data.feature_range_drift,
        "feature IN ('dew', 'vis')",
        "feature train_min train_max n_below n_above mean_shift",
        [("dew", 0, 4, 1, 1, 1), ("vis", 0, 0, 0, 0, None)],
    ),
    (
        training_data.label_leak_audit,
        "source_table = 'train_features'",
        "formula n_rows n_recovered mean_error max_error leaks",
        [
            ("full", 4, 4, 0, 0, True),
            ("lag", 4, 1, 1.25, 2, False),
            ("speed", 4, 0, 1, 1, False),
        ],
    ),
    (
        models.baseline_forecast_scores,
        "true",
        "forecaster split_name n_rows rmse mae mape r2",
        [
            ("persistence", "test", 2, sqrt(12.5), 3.5, 1 / 2, 1 - 12.5 / 16),
            ("persistence", "train", 3, sqrt(3), 5 / 3, 11 / 27, 1 - 9 / 26),
            ("train_mean", "test", 2, sqrt(17), 4, 3 / 8, 1 - 17 / 16),
            ("train_mean", "train", 3, sqrt(26 / 3), 8 / 3, 79 / 108, 0),
        ],
    ),
    (
        # Each fold has a single row. The fold errors are 2, 6 - 4 * weight and 0.
        models.blend_weight_search,
        "weight IN (0.5, 0.9, 1)",
        "weight n_folds avg_rmse place",
        [(0.5, 3, 2, 5), (0.9, 3, 4.4 / 3, 4), (1, 3, 4 / 3, 1)],
    ),
    (
        models.single_input_fits,
        "feature IN ('dew', 'vis')",
        "feature slope intercept train_rmse test_rmse",
        [
            ("dew", 1.75, 1.5, sqrt(0.5), sqrt(62.5)),
            ("vis", 0, 5, sqrt(26 / 3), sqrt(17)),
        ],
    ),
    (
        diagnostics.prediction_metrics,
        "model_name != 'elastic'",
        "model_name n_rows n_mape rmse mae mape r2",
        [
            ("gbrt", 2000, 2000, sqrt(2099 / 2000), 1.0045, 1.0045, None),
            ("rf", 3, 2, sqrt(14 / 3), 2, 0.5, 1 - 14 / 8),
        ],
    ),
    (
        diagnostics.residual_series,
        f"{RANDOM_FOREST_FILTER} OR (model_name = 'gbrt' AND point_no IN (0, 999))",
        "model_name point_no first_idx n_rows min_residual max_residual mean_residual",
        [
            ("gbrt", 0, 0, 2, -10, 1, -4.5),
            ("gbrt", 999, 1998, 2, 1, 1, 1),
            ("rf", 0, 0, 1, 1, 1, 1),
            ("rf", 333, 1, 1, -3, -3, -3),
            ("rf", 666, 2, 1, 2, 2, 2),
        ],
    ),
    (
        diagnostics.residual_outliers,
        "true",
        "model_name station residual threshold error_share",
        [("gbrt", "C", -10, 1, 100 / 2099)],
    ),
    (
        diagnostics.predicted_vs_actual_grid,
        "model_name != 'rf'",
        "model_name actual_cell predicted_cell n_rows line_start line_end",
        [
            ("elastic", 0, -1, 1, 0, 2),
            ("elastic", 2, 1, 1, 0, 2),
            ("gbrt", 1, 0, 1999, 1, 1),
            ("gbrt", 1, 11, 1, 1, 1),
        ],
    ),
    (
        diagnostics.predictions_over_time,
        RANDOM_FOREST_FILTER,
        "obs_day n_rows mean_actual min_actual max_actual "
        "mean_predicted min_predicted max_predicted",
        [
            (date(2024, 1, 1), 2, 1, 0, 2, 2, 1, 3),
            (date(2024, 1, 2), 1, 4, 4, 4, 2, 2, 2),
        ],
    ),
    (
        diagnostics.station_model_ranking,
        "true",
        "station model_name n_rows rmse mae bias place",
        [("A", "elastic", 2, 0.5, 0.5, 0.5, 1), ("A", "rf", 2, sqrt(5), 2, -1, 2)],
    ),
]


@pytest.fixture(scope="module")
def tiny_dir(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("tiny")
    tables = {
        "observations": OBSERVATIONS,
        "clean_features": [],
        "train_features": TRAIN,
        "test_features": TEST,
        "past_predictions": PREDICTIONS,
    }
    for name, rows in tables.items():
        write_parquet(data_dir / f"{name}.parquet", TABLE_SCHEMAS[name], rows)
    return str(data_dir)


@pytest.mark.parametrize(
    ("analysis", "condition", "columns", "expected"),
    [pytest.param(*example, id=example[0].__name__) for example in EXAMPLES],
)
def test_worked_example(spark, tiny_dir, analysis, condition, columns, expected):
    actual = (
        analysis(spark, tiny_dir).where(condition).select(*columns.split()).collect()
    )
    assert sorted(map(tuple, actual)) == [pytest.approx(row) for row in expected]


def test_longest_of_twenty_gaps_exceeds_threshold(spark, tmp_path):
    minutes = [*range(0, 200, 10), 600]
    rows = [
        make_report(obs_id, "A", minute) for obs_id, minute in enumerate(minutes)
    ] + [make_report(99, "B", 0)]
    write_parquet(
        tmp_path / "observations.parquet", TABLE_SCHEMAS["observations"], rows
    )
    assert sorted(map(tuple, screening.gap_stats(spark, str(tmp_path)).collect())) == [
        ("after", 19, 10, 10, 10, 10),
        ("before", 20, 10, 410, 30, 10),
    ]
