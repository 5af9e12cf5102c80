"""Strict parsers for raw text. Malformed input becomes null regardless of ANSI mode."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    explode,
    lit,
    substring,
    substring_index,
    when,
)

NUMBER_PATTERN = r"\A *+[+-]?+[0-9]++(?:\.[0-9]++)?+ *+\z"
TIME_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\z"


def get_subfield(cell: Column, index: int) -> Column:
    """Return the comma-separated subfield at 0-based `index`, or an empty string if missing."""
    if index == 0:
        return substring_index(cell, ",", 1)
    padded = concat(cell, lit("," * index))
    return substring_index(substring_index(padded, ",", index + 1), ",", -1)


def parse_number(text: Column) -> Column:
    """Parse plain decimal text as a double. Unlike a cast, this rejects `NaN`, `1e3` and `5d`."""
    return when(text.rlike(NUMBER_PATTERN), text.try_cast("double"))


def parse_mostly_whole_number(text: Column) -> Column:
    """Parse `text` like `parse_number`, with a fast path that skips the regex for integers.

    The first and last characters are checked because the cast also strips control characters.
    """
    is_unpadded = text.between("+", ":") & substring(text, -1, 1).between("0", "9")
    return coalesce(
        when(is_unpadded, text.try_cast("long").cast("double")), parse_number(text)
    )


def parse_time(text: Column) -> Column:
    """Parse `yyyy-MM-ddTHH:mm:ss` as UTC. Other formats and invalid timestamps become null."""
    return when(text.rlike(TIME_PATTERN), concat(text, lit("Z")).try_cast("timestamp"))


def prevent_filter_pushdown(value: Column) -> Column:
    """Wrap `value` in a generator so it is evaluated only once, even if a filter references it.

    Catalyst pushes a filter below a projection by inlining the projected expression, which doubles
    the cost of parsing. Filters on generator output are not pushed down.
    """
    return explode(array(value))
