"""The difference between two versions of a keyed table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    get,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
    zip_with,
)

DOUBLE_TOLERANCE = 1e-12


def _moved(before: Column, after: Column) -> Column:
    far_apart = coalesce(F.abs(before - after) >= DOUBLE_TOLERANCE, lit(True))
    return ~before.eqNullSafe(after) & far_apart


def _is_updated() -> Column:
    """Doubles are only looked at one by one in the few rows where they are not all identical."""
    before = col("old_doubles")
    after = col("new_doubles")
    any_moved = array_contains(zip_with(before, after, _moved), True)
    return (col("old_others") != col("new_others")) | ((before != after) & any_moved)


def table_changes(old: DataFrame, new: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per key that differs: `change_type` and the new values, which deletes don't have.

    `change_type` is 'insert', 'update' or 'delete'. Keys must be unique and not null.
    """
    values = {name: kind for name, kind in new.dtypes if name not in keys}
    doubles = [name for name, kind in values.items() if kind == "double"]
    others = [name for name in values if name not in doubles]

    def packed(rows: DataFrame, side: str) -> DataFrame:
        numbers = array(*doubles).cast("array<double>").alias(f"{side}_doubles")
        return rows.select(*keys, numbers, struct(*others).alias(f"{side}_others"))

    def unpacked(name: str) -> Column:
        if name in doubles:
            return get("new_doubles", doubles.index(name)).alias(name)
        return col("new_others")[name].alias(name)

    change_type = (
        when(isnull("old_others"), "insert")
        .when(isnull("new_others"), "delete")
        .when(_is_updated(), "update")
    )
    paired = packed(old, "old").join(packed(new, "new"), list(keys), "full")
    changes = paired.withColumn("change_type", change_type).where(
        isnotnull("change_type")
    )
    return changes.select(*keys, "change_type", *map(unpacked, values))
