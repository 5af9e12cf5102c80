"""Summary aggregations with a fixed set of output rows."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql.functions import array, inline


def aggregate_to_rows(
    data: DataFrame | GroupedData, agg_structs: Iterable[Column]
) -> DataFrame:
    """Return one row per struct of aggregates (per group, if grouped), using a single scan.

    An ungrouped aggregation returns all of its rows even when the input is empty.
    """
    return data.agg(array(*agg_structs).alias("records")).select(inline("records"))
