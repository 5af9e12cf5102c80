"""Tests for row indexing, cross-validation folds and sampling."""

import pytest
from pyspark.sql.functions import col, when

from stationcast.operators.folds import PrefixFolds
from stationcast.operators.ordering import IndexedRows, take_first_rows, add_row_index
from stationcast.operators.sampling import (
    capped_sample,
    downsample,
    hash_sample,
    fraction_to_stride,
    sample_and_reindex,
)

pytestmark = pytest.mark.usefixtures("many_partitions")


def numbered(spark, n_rows):
    return IndexedRows(spark.range(n_rows).withColumn("row_idx", col("id")), n_rows)


def collect_sorted_ids(df):
    return sorted(row.id for row in df.collect())


@pytest.mark.parametrize("n_partitions", [1, 7])
def test_row_index_follows_sort_order_with_skewed_keys(spark, n_partitions):
    sort_key = when(col("id") % 3 == 0, 500).when(col("id") > 9, col("id") * 37 % 1000)
    df = spark.range(900, numPartitions=n_partitions).select(sort_key.alias("key"))
    result = add_row_index(df, ["key"])
    actual = sorted(result.rows.select("row_idx", "key").collect())
    assert result.n_rows == 900
    assert actual == list(enumerate(row.key for row in df.orderBy("key").collect()))


@pytest.mark.parametrize("limit", [3, 200])
def test_take_first_rows_assigns_zero_based_index(spark, limit):
    df = spark.range(99, -1, -1, numPartitions=20)
    actual = take_first_rows(df, ["id"], limit).where("id >= 0").collect()
    assert sorted(actual) == [(i, i) for i in range(min(limit, 100))]


@pytest.mark.parametrize(
    ("n_rows", "expected"),
    [
        (10, [(1, 0, 2), (2, 2, 2), (3, 4, 2), (4, 6, 4)]),
        (2, [(1, 0, 1), (2, 1, 1)]),
        (0, []),
    ],
)
def test_each_fold_trains_on_all_preceding_rows(spark, n_rows, expected):
    folds = PrefixFolds(numbered(spark, n_rows))
    assert folds.non_empty() == expected
    for fold in folds.non_empty():
        fold_df = folds.members().where(col("fold") == fold.number)
        train_ids = range(fold.n_train)
        valid_ids = range(fold.n_train, fold.n_train + fold.n_valid)
        assert (
            collect_sorted_ids(folds.train(fold))
            == collect_sorted_ids(fold_df.where("side = 'train'"))
            == [*train_ids]
        )
        assert (
            collect_sorted_ids(folds.validation(fold))
            == collect_sorted_ids(fold_df.where("side = 'validation'"))
            == [*valid_ids]
        )


@pytest.mark.parametrize(("n_rows", "n_folds"), [(0, 4), (1, 4), (10, 1)])
def test_scorable_requires_fold_with_train_and_validation_rows(spark, n_rows, n_folds):
    with pytest.raises(ValueError, match="no fold can be scored"):
        PrefixFolds(numbered(spark, n_rows), n_folds).scorable()


def test_stride_sample_starts_at_first_row(spark):
    sample = sample_and_reindex(numbered(spark, 10), fraction_to_stride(0.3))
    assert sorted(sample.rows.collect()) == [(0, 0), (3, 1), (6, 2), (9, 3)]
    assert sample.n_rows == 4


def test_fraction_to_stride_handles_floating_point_error():
    assert [fraction_to_stride(fraction) for fraction in (1, 0.1, 0.00001)] == [
        1,
        10,
        100_000,
    ]


@pytest.mark.parametrize("fraction", [0, -0.1, 1.5, float("nan")])
def test_fraction_to_stride_rejects_out_of_range_fraction(fraction):
    with pytest.raises(ValueError, match="sample fraction"):
        fraction_to_stride(fraction)


def test_capped_sample_draws_from_entire_table(spark):
    sampled_ids = collect_sorted_ids(
        capped_sample(spark.range(100_000, numPartitions=8), 0.5, max_rows=1000)
    )
    assert len(sampled_ids) == len(set(sampled_ids)) == 1000
    for start in range(0, 100_000, 25_000):
        assert (
            180 < sum(start <= row_id < start + 25_000 for row_id in sampled_ids) < 320
        )


def test_downsample_keeps_all_rows_of_small_table(spark):
    assert collect_sorted_ids(downsample(spark.range(50), 50)) == list(range(50))


def test_hash_sample_is_stable_when_table_grows(spark):
    ids_before = collect_sorted_ids(
        hash_sample(spark.range(2000, numPartitions=1), "id", one_in=100)
    )
    ids_after = collect_sorted_ids(
        hash_sample(spark.range(4000, numPartitions=7), "id", one_in=100)
    )
    assert ids_before
    assert ids_before == [row_id for row_id in ids_after if row_id < 2000]
