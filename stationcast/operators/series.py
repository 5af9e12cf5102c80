"""Per-station time series, split into blocks to limit partition skew.

A window partitioned only by station sends all rows of a high-volume station to a single task. Here
windows are partitioned by station and block, where a block is a bounded range of consecutive rows.
Only the few rows at each block boundary go through a second, per-station window.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import col, expr, isnull, lit, row_number, struct, when

from stationcast.functions.times import SECONDS_PER_DAY, time_slot
from stationcast.schema import STATION, TIME

BLOCK = "_block"
POSITION = "_position"

BLOCK_SECONDS = 7 * SECONDS_PER_DAY


@dataclass(frozen=True)
class Series:
    """Rows grouped by `keys` and ordered by `_block`, then by `order` within each block.

    If `members` names a boolean column, only rows where it is true are used to compute lags.
    """

    rows: DataFrame
    order: tuple[str, ...]
    keys: tuple[str, ...] = (STATION,)
    members: str | None = None

    @property
    def block_window(self) -> WindowSpec:
        """The window partitioned by `keys` and block, and sorted by `order`."""
        return Window.partitionBy(*self.keys, BLOCK).orderBy(*self.order)

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> "Series":
        """Apply `func` to filter rows or change columns. It must preserve the ordering columns."""
        return replace(self, rows=func(self.rows))

    def where(self, condition: Column) -> "Series":
        """Filter the series to rows that match `condition`."""
        return replace(self, rows=self.rows.where(condition))

    def divide(self, flag_col: str, condition: Column) -> "Series":
        """Split the series by `condition`, stored as the additional key column `flag_col`.

        Matching and non-matching rows stay in the same blocks, so no shuffle is needed.
        """
        return Series(
            self.rows.withColumn(flag_col, condition),
            self.order,
            (*self.keys, flag_col),
        )

    def among(self, flag_col: str, condition: Column) -> "Series":
        """Restrict lags to matching rows, marked in `flag_col`, without filtering or sorting."""
        return replace(
            self, rows=self.rows.withColumn(flag_col, condition), members=flag_col
        )

    def pinned(self) -> "Series":
        """Order the series by row number so that ties keep their order once materialized."""
        numbered = self.rows.withColumn(POSITION, row_number().over(self.block_window))
        return replace(self, rows=numbered, order=(POSITION,))

    def with_columns(self, columns: dict[str, Column]) -> "Series":
        """Return the series with `columns` added or replaced."""
        return replace(self, rows=self.rows.withColumns(columns))

    def to_frame(self) -> DataFrame:
        """Return the underlying DataFrame without the internal ordering columns."""
        return self.rows.drop(BLOCK, POSITION)


def with_week_block(df: DataFrame) -> DataFrame:
    """Add `_block`, the index of the week containing `date_ts`."""
    return df.withColumn(BLOCK, time_slot(col(TIME), BLOCK_SECONDS))


def build_distinct_series(df: DataFrame) -> Series:
    """Build a series from `df`, which must have at most one row per station and second.

    Each block spans one week, so it has at most 604,800 rows regardless of table size.
    """
    return Series(with_week_block(df), (TIME,))


def with_lags(series: Series, columns: Sequence[str], max_lag: int) -> Series:
    """Add `<column>_lag1` through `<column>_lag<max_lag>` from the preceding member rows.

    Non-member rows are skipped rather than partitioned separately, which avoids re-sorting input
    that is already in series order. Lag values on non-member rows are undefined.
    """
    offsets = range(1, max_lag + 1)
    is_member = col(series.members) if series.members else lit(True)
    packed = series.rows.withColumn("_values", when(is_member, struct(*columns)))

    def build_lag_columns(window: WindowSpec) -> dict[str, Column]:
        return {
            f"_lag{k}": expr(f"lag(_values, {k}) IGNORE NULLS").over(window)
            for k in offsets
        }

    # Row numbers become the new sort key, fixing the order of tied rows that get different lags.
    block_window = series.block_window
    lead_values = expr(f"lead(_values, {max_lag}) IGNORE NULLS").over(block_window)
    block_lags = packed.withColumns(
        {
            **build_lag_columns(block_window),
            "_closes_block": lead_values.isNull(),
            POSITION: row_number().over(block_window),
        }
    )
    is_block_head = is_member & isnull(f"_lag{max_lag}")
    flagged = block_lags.withColumn("_opens_block", is_block_head)
    boundary_rows = flagged.where(is_block_head | (is_member & col("_closes_block")))
    cross_block_window = Window.partitionBy(*series.keys).orderBy(BLOCK, POSITION)
    corrected_heads = boundary_rows.withColumns(
        build_lag_columns(cross_block_window)
    ).where("_opens_block")
    combined = flagged.where(~is_block_head).unionByName(corrected_heads)
    lag_cols = {
        f"{name}_lag{k}": col(f"_lag{k}")[name] for name in columns for k in offsets
    }
    temp_cols = (
        "_values",
        "_opens_block",
        "_closes_block",
        *(f"_lag{k}" for k in offsets),
    )
    return replace(
        series, rows=combined.withColumns(lag_cols).drop(*temp_cols), order=(POSITION,)
    )
