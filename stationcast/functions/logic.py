"""Helpers for building and combining column predicates."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import isnotnull


def all_present(columns: Iterable[str]) -> Column:
    """Return whether all `columns` are non-null."""
    return reduce(operator.and_, map(isnotnull, columns))


def any_of(conditions: Iterable[Column]) -> Column:
    """Return whether at least one condition is true."""
    return reduce(operator.or_, conditions)


def count_true(conditions: Iterable[Column]) -> Column:
    """Count the conditions that are true for each row. Conditions must not be null."""
    return reduce(operator.add, (condition.cast("int") for condition in conditions))


def is_finite(value: Column) -> Column:
    """Return whether `value` is neither NaN nor infinite. Spark orders NaN above infinity."""
    return (value > float("-inf")) & (value < float("inf"))
