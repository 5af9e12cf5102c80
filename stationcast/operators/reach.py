"""Find the time ranges whose features must be recomputed when a station's reports change.

A feature row depends on the previous report and on the last few accepted reports, which can be
arbitrarily old after an outage. Each station's history is therefore split into time ranges, such as
weeks. A range is stable if it is unchanged and has produced enough feature rows to cover the
lookback of later ranges. Invalidation stops at a stable range, and recomputation can start from it.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import asc, coalesce, col, desc, last, lit, when

from stationcast.schema import STATION

# Rates look back up to three accepted reports, and a range's first report may lose its gap value.
MIN_STABLE_RESULTS = 4


def find_ranges_to_recompute(ranges: DataFrame, order_col: str) -> DataFrame:
    """Return the time ranges to re-read, with a `stale` flag on those whose results are outdated.

    `ranges` must contain every non-empty range of each affected station, with its sort key in
    `order_col`, a `changed` flag, and the number of results it previously produced in `n_results`.
    """
    is_stable = ~col("changed") & (col("n_results") >= MIN_STABLE_RESULTS)

    def has_change_since_stable(sort_order: Column) -> Column:
        """Check the preceding rows in `sort_order` for a change since the last stable range."""
        window = Window.partitionBy(STATION).orderBy(sort_order)
        frame = window.rowsBetween(Window.unboundedPreceding, -1)
        change_flag = when(is_stable | col("changed"), col("changed"))
        return coalesce(last(change_flag, ignorenulls=True).over(frame), lit(False))

    is_stale = col("changed") | has_change_since_stable(asc(order_col))
    flagged = ranges.withColumns(
        {"stale": is_stale, "leads_in": has_change_since_stable(desc(order_col))}
    )
    return flagged.where("stale OR leads_in").drop("leads_in")
