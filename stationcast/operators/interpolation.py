"""Fill missing values in a series by linear interpolation over time.

A run of nulls can span several blocks, so each block is padded with two boundary rows holding the
nearest non-null values from earlier and later blocks. A window partitioned by block is then
sufficient, and the station-wide window processes only one row per block.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    inline,
    isnotnull,
    lit,
    max_by,
    min_by,
    struct,
    unix_seconds,
    when,
)

from stationcast.functions.logic import count_true
from stationcast.operators.series import BLOCK, Series
from stationcast.schema import TIME

BOUNDARY_MARKER = "_frame"
OPENING, INSIDE, CLOSING = -1, 0, 1


def _previous_non_null(column: str, window: WindowSpec) -> Column:
    return expr(f"lag(`{column}`) IGNORE NULLS").over(window)


def _next_non_null(column: str, window: WindowSpec) -> Column:
    """Find the next non-null in linear time, unlike `first` over an unbounded-following frame."""
    return expr(f"lead(`{column}`) IGNORE NULLS").over(window)


def _build_boundary_rows(series: Series, columns: Sequence[str]) -> DataFrame:
    """Build an opening and a closing row per block with the nearest non-null values outside it."""
    sort_key = struct(*series.order) if len(series.order) > 1 else col(*series.order)
    aggregates = [
        agg_func(name, when(isnotnull(name), sort_key)).alias(f"{prefix}_{name}")
        for name in columns
        for prefix, agg_func in {"first": min_by, "last": max_by}.items()
    ]
    blocks_df = series.rows.groupBy(*series.keys, BLOCK).agg(*aggregates)
    series_window = Window.partitionBy(*series.keys).orderBy(BLOCK)
    previous_values = [
        _previous_non_null(f"last_{name}", series_window).alias(name)
        for name in columns
    ]
    next_values = [
        _next_non_null(f"first_{name}", series_window).alias(name) for name in columns
    ]
    boundaries = array(
        struct(lit(OPENING).alias(BOUNDARY_MARKER), *previous_values),
        struct(lit(CLOSING).alias(BOUNDARY_MARKER), *next_values),
    )
    return blocks_df.withColumn("frames", boundaries).select(
        *series.keys, BLOCK, inline("frames")
    )


def with_nearest_non_null(series: Series, columns: Sequence[str]) -> Series:
    """Add the previous and next non-null values as `<column>_before` and `<column>_after`."""
    block_window = Window.partitionBy(*series.keys, BLOCK).orderBy(
        BOUNDARY_MARKER, *series.order
    )
    before = {
        f"{name}_before": _previous_non_null(name, block_window) for name in columns
    }
    after = {f"{name}_after": _next_non_null(name, block_window) for name in columns}

    def add_nearest_values(df: DataFrame) -> DataFrame:
        marked_df = df.withColumn(BOUNDARY_MARKER, lit(INSIDE))
        padded_df = marked_df.unionByName(
            _build_boundary_rows(series, columns), allowMissingColumns=True
        )
        return (
            padded_df.withColumns(before | after)
            .where(col(BOUNDARY_MARKER) == INSIDE)
            .drop(BOUNDARY_MARKER)
        )

    return series.transform(add_nearest_values)


def _interpolate_value(name: str) -> Column:
    """Interpolate linearly between non-null neighbours. Return null if the row has a value."""
    start, end = f"`{name}_before`", f"`{name}_after`"
    start_time = f"`{name}_at_before`"
    end_time = f"`{name}_at_after`"
    return expr(
        f"""CASE WHEN `{name}` IS NOT NULL THEN NULL WHEN {start_time} = {end_time} THEN {start} ELSE
            {start} + ({end} - {start}) * (unix_seconds({TIME}) - {start_time})
                / ({end_time} - {start_time})
        END"""
    )


def interpolate(series: Series, columns: Sequence[str]) -> Series:
    """Linearly interpolate nulls in `columns`, with no limit on gap length, and add `n_filled`.

    Leading and trailing nulls are not filled. If the two surrounding values share a timestamp,
    the earlier row's value is used.
    """
    epoch_seconds = unix_seconds(TIME)
    value_times = {
        f"{name}_at": when(isnotnull(name), epoch_seconds) for name in columns
    }
    with_neighbours = with_nearest_non_null(
        series.with_columns(value_times), [*columns, *value_times]
    )
    fill_values = {f"{name}_fill": _interpolate_value(name) for name in columns}
    filled_columns = {name: coalesce(name, f"{name}_fill") for name in columns}
    n_filled = {"n_filled": count_true(map(isnotnull, fill_values))}
    result = with_neighbours.with_columns(fill_values).with_columns(
        filled_columns | n_filled
    )
    return result.transform(lambda df: df.select(*series.rows.columns, "n_filled"))
