"""Station CSV parsing that resolves columns by name from each file's header.

Spark's CSV reader uses one header for all files and maps cells by position, which silently
misaligns columns when headers differ. Here each row holds a file's text (`file_name`, `csv_text`),
so every line is parsed against its own header, in the JVM and without a shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    concat_ws,
    count,
    count_if,
    desc,
    explode_outer,
    get,
    lit,
    regexp_replace,
    replace,
    size,
    split,
    transform,
    when,
)

from stationcast.functions.csv_cells import extract_cells, split_cells, unquote
from stationcast.schema import CSV_HEADERS, RAW_COLUMNS
from stationcast.sources.scratch import materialize
from stationcast.sources.task_io import CSV_SUFFIX

BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"


def _get_source_columns(files_df: DataFrame) -> list[str]:
    """Return `file_name` and any other source metadata columns."""
    return [name for name in files_df.columns if name != "csv_text"]


def _explode_lines_with_layout(files_df: DataFrame) -> DataFrame:
    """Return one row per data `line`, with its file's `n_columns` and `layout`.

    The layout lists each required column's 1-based position, or 0 if it is missing from the
    header. A file with no data lines produces one row with a null line.
    """
    lines = split(replace("csv_text", lit("\r\n"), lit("\n")), "\n")
    lines_df = files_df.where(col("file_name").endswith(CSV_SUFFIX)).withColumn(
        "lines", lines
    )
    header = regexp_replace(col("lines")[0], f"^{BYTE_ORDER_MARK}", "")
    header_names = when(
        header != "", transform(split_cells(header), unquote)
    ).otherwise(array())
    layout = array(*[array_position("names", name) for name in CSV_HEADERS])
    with_layout_df = lines_df.withColumn("names", header_names).select(
        *_get_source_columns(files_df),
        size("names").alias("n_columns"),
        layout.cast("array<int>").alias("layout"),
        F.slice("lines", 2, size("lines")).alias("body"),
    )
    return with_layout_df.withColumn("line", explode_outer("body")).drop("body")


def parse_station_files(files_df: DataFrame) -> DataFrame:
    """Parse each non-empty data line into `file_name` and the required columns as strings.

    Cells that are empty, missing from a short line or not in the header are null.
    """
    lines_df = _explode_lines_with_layout(files_df).where(col("line") != "")
    cells_df = lines_df.withColumn("cells", split_cells(col("line")))
    positions = [get("layout", index) for index in range(len(RAW_COLUMNS))]
    extracted_df = cells_df.withColumn("needed", extract_cells(col("cells"), positions))
    required_cols = [
        get("needed", index).alias(name) for index, name in enumerate(RAW_COLUMNS)
    ]
    return extracted_df.select(*_get_source_columns(files_df), *required_cols)


def _missing_columns(layout: Column) -> Column:
    missing_exprs = {
        name: when(layout[index] == 0, name) for index, name in enumerate(CSV_HEADERS)
    }
    return concat_ws(",", *[missing_exprs[name] for name in sorted(missing_exprs)])


def audit_headers(files_df: DataFrame) -> DataFrame:
    """Report each CSV file's column, line and ragged line counts, and missing required columns.

    A file is `misaligned` if it can't safely be read by position: its layout differs from the
    most common one (ties are broken by the smallest file name).
    """
    lines_df = _explode_lines_with_layout(files_df)
    n_cells = when(col("line") != "", size(split_cells(col("line"))))
    by_file = lines_df.withColumn("n_cells", n_cells).groupBy(
        "file_name", "n_columns", "layout"
    )
    counts_df = by_file.agg(
        count("n_cells").alias("n_lines"),
        count_if(col("n_cells") < col("n_columns")).alias("n_short"),
        count_if(col("n_cells") > col("n_columns")).alias("n_long"),
    )
    audit_df = materialize(counts_df, "header-audit")
    layouts_df = audit_df.groupBy("layout").agg(
        count("*").alias("n_files"), F.min("file_name").alias("first_name")
    )
    most_common = layouts_df.orderBy(desc("n_files"), "first_name").first()
    layout = col("layout")
    is_misaligned = layout != lit(most_common.layout) if most_common else lit(False)
    check_cols = {
        "missing_columns": _missing_columns(layout),
        "misaligned": is_misaligned,
    }
    return audit_df.withColumns(check_cols).drop("layout")
