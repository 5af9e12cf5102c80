"""Salted joins and group aggregations for heavily skewed keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, explode, lit, pmod

# Maximum number of salt buckets per group.
N_SALTS = 4096


def _add_salt(rows: DataFrame, spread_by: str | Column) -> DataFrame:
    return rows.withColumn("salt", pmod(F.hash(spread_by), lit(N_SALTS)))


def join_salted(
    rows: DataFrame, other: DataFrame, join_key: str, *, spread_by: str | Column
) -> DataFrame:
    """Inner-join on `join_key`, salting `rows` by `spread_by` to distribute hot keys across tasks.

    Rows of `other` are replicated only for the salts their key uses, so replication never exceeds
    the output size. `rows` is scanned twice and should be materialized first.
    """
    salted = _add_salt(rows, spread_by)
    replicated = other.join(salted.select(join_key, "salt").distinct(), join_key)
    return salted.join(replicated, [join_key, "salt"]).drop("salt")


def add_group_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    *,
    spread_by: str | Column,
    having: Column | None = None,
    **aggregates: Column,
) -> DataFrame:
    """Add `aggregates` to each row, like a window partitioned by `keys` but tolerant of skew.

    No single task has to process a whole group. Aggregates are partially computed map-side, then
    joined back on the keys and a salt derived from `spread_by`. They are replicated only for the
    salts their group uses, so small groups add no overhead. Rows with a null key are dropped, as
    are groups whose aggregates do not satisfy `having`.
    """
    salted = _add_salt(rows, spread_by)
    agg_exprs = [expr.alias(name) for name, expr in aggregates.items()]
    groups = salted.groupBy(*keys).agg(collect_set("salt").alias("salt"), *agg_exprs)
    if having is not None:
        groups = groups.where(having)
    return salted.join(
        groups.withColumn("salt", explode("salt")), [*keys, "salt"]
    ).drop("salt")
