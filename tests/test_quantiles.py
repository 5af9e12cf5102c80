"""Tests for count-based exact quantiles (checked against a local sort) and histograms."""

import math
import random
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql.functions import ceil, lit

from stationcast.operators.histogram import HistogramSpec, compute_histograms
from stationcast.operators.quantiles import (
    exact_quantiles,
    compute_order_statistics,
    percentiles_by_group,
    compute_quantiles,
)
from tests.support.tables import make_df, collect_records

RANDOM = random.Random(3)
SAMPLES = {
    "single": [4.2],
    "hundred": [float(i) for i in range(1, 101)],
    "spread": [RANDOM.gauss(0, 5) for _ in range(999)],
    "a third alike": [60.0] * 100 + [RANDOM.uniform(59.99, 60.01) for _ in range(200)],
    "adjacent doubles": [1.0001, *(1 + step * 2**-52 for step in range(300))],
    "extreme": [-1.7e308, -1e-300, -0.0, 0.0, 5e-324, 1e-300, 1e300, 1.7e308],
}
PROBABILITIES = (0, 0.07, 0.5, 0.95, 1)


def nearest_rank(values, probability):
    return sorted(values)[
        max(math.ceil(Fraction(str(probability)) * len(values)), 1) - 1
    ]


@pytest.fixture
def groups(spark):
    rows = [(name, value) for name, values in SAMPLES.items() for value in values]
    return make_df(
        spark, "name string, x double", [*rows, (None, 7.0), ("unmeasured", None)]
    )


@pytest.mark.parametrize("values", SAMPLES.values(), ids=list(SAMPLES))
def test_exact_quantiles_match_nearest_rank(spark, values):
    df = make_df(spark, "x double", [(value,) for value in [*values, None, math.nan]])
    expected = [nearest_rank(values, probability) for probability in PROBABILITIES]
    assert exact_quantiles(df, "x", PROBABILITIES) == expected


def test_exact_quantiles_apply_frequency_weights(spark):
    df = make_df(spark, "x double, n bigint", [(1.0, 95), (2.0, 4), (math.inf, 1)])
    assert exact_quantiles(df, "x", [0.95, 0.96, 1], weight="n") == [1, 2, math.inf]


@pytest.mark.parametrize("rank_error", [0, 0.01])
def test_quantiles_are_none_for_all_null_column(spark, rank_error):
    assert compute_quantiles(
        make_df(spark, "x double", [(None,)]), "x", [0.5], rank_error
    ) == [None]


@pytest.mark.parametrize(
    ("probability", "rank_error"), [(1.5, 0), (0.5, -0.1), (0.5, 1)]
)
def test_quantiles_reject_out_of_range_arguments(groups, probability, rank_error):
    with pytest.raises(ValueError, match="must lie in"):
        compute_quantiles(groups, "x", [probability], rank_error)


@pytest.mark.parametrize("max_bin_rows", [2, 1000])
def test_order_statistics_are_independent_of_max_bin_rows(groups, max_bin_rows):
    def get_target_ranks(n):
        return [lit(1), ceil(n / 2), n]

    actual = compute_order_statistics(
        groups, "x", get_target_ranks, ["name"], max_bin_rows
    ).collect()
    expected = {
        (name, target): nearest_rank(values, probability)
        for name, values in (SAMPLES | {None: [7.0]}).items()
        for target, probability in enumerate([0, 0.5, 1])
    }
    assert len(actual) == len(expected)
    assert {(row.name, row.target): row.value for row in actual} == expected


def test_percentiles_use_linear_interpolation(groups):
    actual_df = percentiles_by_group(
        groups.dropna(), "x", {"p25": 0.25, "p999": 0.999}, ["name"]
    )
    percentiles_by_name = {
        name: percentiles for name, *percentiles in actual_df.collect()
    }
    for name, values in SAMPLES.items():
        assert percentiles_by_name[name] == pytest.approx(
            np.quantile(values, [0.25, 0.999]), rel=1e-12
        )


def compute_histogram_bins(spark, values, spec, **options):
    counts_df = make_df(spark, "x double, n bigint", [(value, 1) for value in values])
    return collect_records(
        compute_histograms(counts_df, "x", "n", [spec], **options), "bin_no"
    )


def test_last_bin_includes_upper_edge_and_excludes_larger_values(spark):
    bins = compute_histogram_bins(
        spark, [0, 1, 2, 10, 11], HistogramSpec("zoom", 5, (0, 10))
    )
    assert [row["n"] for row in bins] == [2, 1, 0, 0, 1]


def test_bins_include_lower_edge_despite_rounding_error(spark):
    edges = [108 * i / 60 for i in range(100)]
    bins = compute_histogram_bins(
        spark, edges, HistogramSpec("zoom", 100, (0, 180)), steps_per_unit=60
    )
    assert [row["n"] for row in bins] == [1] * 100


def test_histogram_range_is_widened_for_constant_values(spark):
    bins = compute_histogram_bins(spark, [3, 3], HistogramSpec("full", 2))
    actual = [(row["lower_edge"], row["upper_edge"], row["n"]) for row in bins]
    assert actual == [(2.5, 3, 0), (3, 3.5, 2)]
