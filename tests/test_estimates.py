"""Tests that approximate quantiles and random samples stay within their error bounds."""

import math
from collections import Counter

import pytest

from stationcast.queries import diagnostics, screening, training_data
from stationcast.queries.common_sql import DECODED_CTE, SCORED_CTE, gaps_cte
from tests.support.compare import run_sql
from tests.support.tables import read_rows, collect_records

GAPS_CTE = f"WITH {DECODED_CTE}, {gaps_cte('placed')}"
TEMPERATURES_SQL = f"WITH {DECODED_CTE} SELECT tmp FROM decoded WHERE tmp IS NOT NULL"
METRIC_QUERIES = {
    "station_rows": "SELECT count(*) FROM observations GROUP BY station",
    "gap_minutes": f"{GAPS_CTE} SELECT dt_min FROM gaps",
    "tmp_low": TEMPERATURES_SQL,
    "tmp_high": TEMPERATURES_SQL,
}


def get_values_within_rank_error(values, probability, rank_error):
    """Return the values within the relative rank error of a quantile, or [None] if empty."""
    min_rank = max(math.floor((probability - rank_error) * len(values)), 1)
    return sorted(values)[
        min_rank - 1 : math.ceil((probability + rank_error) * len(values))
    ] or [None]


def test_cleaning_thresholds_are_within_one_percent_rank_error(spark, any_dir):
    actual = screening.approx_cleaning_thresholds(spark, any_dir).collect()
    probabilities = {row.threshold_name: row.probability for row in actual}
    assert probabilities == dict(zip(METRIC_QUERIES, [0.05, 0.95, 0.05, 0.95]))
    for row in actual:
        values = (
            run_sql(METRIC_QUERIES[row.threshold_name], any_dir).column(0).to_pylist()
        )
        assert row.n_values == len(values)
        assert row.estimate in get_values_within_rank_error(
            values, row.probability, 0.01
        )


def test_residual_percentiles_are_within_rank_error(spark, any_dir):
    sql = f"WITH {SCORED_CTE} SELECT model_name, split_name, list(residual) FROM scored GROUP BY ALL"
    rows = [tuple(row.values()) for row in run_sql(sql, any_dir).to_pylist()]
    residuals_by_group = {(model, split): residuals for model, split, residuals in rows}
    actual = diagnostics.approx_residual_percentiles(spark, any_dir).collect()
    assert len(actual) == 4 * len(residuals_by_group)
    for row in actual:
        residuals = residuals_by_group[row.model_name, row.split_name]
        assert row.n_rows == len(residuals)
        assert row.estimate in get_values_within_rank_error(
            residuals, row.probability, 0.0002
        )


@pytest.mark.parametrize("folder", ["medium_dir", "awkward_dir"])
def test_approx_split_is_consistent_with_estimated_bounds(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    test, train = collect_records(
        training_data.approx_trim_and_split(spark, data_dir), "split_name"
    )
    rows = read_rows(data_dir, "clean_features")
    labels = [row["tmp"] for row in rows]
    lower = train["lower_bound"]
    upper = train["upper_bound"]
    cutoff = train["cutoff"]
    assert lower in get_values_within_rank_error(labels, 0.05, 0.01)
    assert upper in get_values_within_rank_error(labels, 0.95, 0.01)
    timestamps = [row["date_ts"] for row in rows if lower <= row["tmp"] <= upper]
    assert cutoff == min(timestamps) + (max(timestamps) - min(timestamps)) * 7 / 10
    assert train["n_rows"] == sum(ts <= cutoff for ts in timestamps)
    assert test == train | {
        "split_name": "test",
        "n_rows": len(timestamps) - train["n_rows"],
    }


def test_approx_split_has_null_bounds_for_empty_input(spark, empty_dir):
    actual = training_data.approx_trim_and_split(spark, empty_dir).collect()
    assert actual == [(split, 0, None, None, None) for split in ("train", "test")]


def test_sample_gaps_returns_about_one_percent_of_gaps(spark, any_dir):
    gaps = run_sql(
        f"{GAPS_CTE} SELECT obs_id, station, dt_min FROM gaps", any_dir
    ).to_pylist()
    sample = screening.sample_gaps(spark, any_dir).drop("date_ts").collect()
    assert Counter(map(tuple, sample)) <= Counter(tuple(gap.values()) for gap in gaps)
    assert abs(len(sample) - len(gaps) / 100) <= 5 * math.sqrt(len(gaps) / 100) + 1


def test_predictions_are_downsampled_uniformly_to_about_ten_thousand_rows(
    spark, medium_dir
):
    predictions = read_rows(medium_dir, "past_predictions")
    sample = collect_records(diagnostics.downsample_predictions(spark, medium_dir))

    def count_by(rows, *columns):
        return Counter(tuple(row[name] for name in columns) for row in rows)

    assert 9500 <= len(sample) <= 10_500 < len(predictions)
    key_cols = ("model_name", "station", "date_ts")
    assert count_by(sample, *key_cols) <= count_by(predictions, *key_cols)
    sample_counts = count_by(sample, "model_name", "split_name")
    for group, size in count_by(predictions, "model_name", "split_name").items():
        expected = size * 10_000 / len(predictions)
        assert abs(sample_counts[group] - expected) <= 5 * math.sqrt(expected) + 1
