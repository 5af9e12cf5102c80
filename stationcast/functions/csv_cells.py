"""Parse CSV lines whose column count and order are not known in advance."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    get,
    length,
    lit,
    regexp_extract_all,
    replace,
    substring,
    transform,
    when,
)

# Match a cell and its trailing comma. Possessive to avoid backtracking on long quoted cells.
CELL_PATTERN = r'("[^"]*+(?:""[^"]*+)*+"|[^,]*+),'


def split_cells(line: Column) -> Column:
    """Split `line` into cells, preserving quotes. Quoted commas are not delimiters."""
    return regexp_extract_all(concat(line, lit(",")), lit(CELL_PATTERN), 1)


def unquote(cell: Column) -> Column:
    """Strip a cell's outer quotes and unescape doubled inner quotes."""
    unquoted = replace(substring(cell, 2, length(cell) - 2), lit('""'), lit('"'))
    return when(cell.like('"%"'), unquoted).otherwise(cell)


def extract_cells(cells: Column, positions: Iterable[Column]) -> Column:
    """Return the unquoted cells at 1-based `positions`, with null for empty or missing cells."""
    selected = array(*[get(cells, position - 1) for position in positions])
    return transform(selected, lambda cell: when(~cell.isin("", '""'), unquote(cell)))
