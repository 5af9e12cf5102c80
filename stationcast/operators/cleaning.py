"""Clean raw reports and build the feature table in six steps.

1. Remove sparse stations.
2. Compute the time gap since each station's previous report; a station's first report has none.
3. Drop reports that follow a long gap.
4. Decode the fields and drop reports with a missing measurement.
5. Add the lagged temperature and its rates of change, computed over the remaining reports.
6. Drop reports without coordinates or elevation, and add the periodic encodings.

An initial pass over station and date computes both thresholds. The reports are then read, parsed
and shuffled once, and every later step reuses that partitioning. Steps 3 to 6 only flag the rows
they reject, so the same pass can report drop counts and reasons.
"""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, struct, when

from stationcast.functions.fields import FIELDS, INTERPOLATED_MEASURES
from stationcast.operators.decoding import (
    decode_numbers,
    is_complete,
    filter_keyed_reports,
    parse_numeric_fields,
    with_periodic_encodings,
)
from stationcast.operators.gaps import (
    LONG_GAP_QUANTILE,
    gap_threshold,
    is_short_gap,
    compute_gaps,
)
from stationcast.operators.interpolation import interpolate
from stationcast.operators.rates import HAS_RATES, with_past_rates, with_rates
from stationcast.operators.stations import (
    SPARSE_STATION_QUANTILE,
    StationCounts,
    screen_stations,
)
from stationcast.operators.timetable import TimeIndex
from stationcast.schema import (
    FEATURE_COLUMNS,
    RAW_COLUMNS,
    STATION,
    TIME,
    require_columns,
)
from stationcast.sources.scratch import materialize

# Tiebreakers for reports with the same station and timestamp when there is no `obs_id` column.
TEXT_TIEBREAK_COLUMNS = (
    "tmp",
    "dew",
    "wnd",
    "vis",
    "cig",
    "slp",
    "latitude",
    "longitude",
    "elevation",
)

# SQL predicates selecting the rows that remain after each of steps 2 to 6.
STAGE_FILTERS = {
    "gaps": "true",
    "short_gaps": "short_gap",
    "complete": "complete",
    "rates": f"complete AND {HAS_RATES}",
    "located": f"""complete AND {HAS_RATES}
        AND latitude IS NOT NULL AND longitude IS NOT NULL AND elevation_text IS NOT NULL""",
}

RATE_MODES = {
    "raw_gaps": partial(with_rates, keep_gaps=True),
    "surviving_gaps": with_rates,
    "past_only": with_past_rates,
}


@dataclass(frozen=True)
class CleaningRules:
    """Configuration for the cleaning pipeline.

    Attributes:
        station_quantile: keep stations whose row count exceeds this quantile of all row counts.
        gap_quantile: keep reports whose preceding gap is at most this quantile of all gaps.
        interpolate: fill missing measurements, except wind direction, before step 4.
        rates: 'raw_gaps' divides by the step 2 gap even if the previous report was later dropped,
            'surviving_gaps' recomputes gaps over the remaining rows, and 'past_only' also excludes
            the row's own temperature from its rates to prevent target leakage.
        max_block_rows: maximum rows of one station that are sorted together. It limits task size
            and never changes the result; None derives it from the table size.
    """

    station_quantile: float = SPARSE_STATION_QUANTILE
    gap_quantile: float = LONG_GAP_QUANTILE
    interpolate: bool = False
    rates: str = "raw_gaps"
    max_block_rows: int | None = None

    def __post_init__(self) -> None:
        if not (0 <= self.station_quantile <= 1 and 0 <= self.gap_quantile <= 1):
            raise ValueError("the station and gap quantiles must lie in [0, 1]")
        if self.max_block_rows is not None and self.max_block_rows < 1:
            raise ValueError(
                f"a block must hold at least one row, got {self.max_block_rows}"
            )
        if self.rates not in RATE_MODES:
            raise ValueError(
                f"unknown rates {self.rates!r}; choose from {', '.join(RATE_MODES)}"
            )


@dataclass(frozen=True)
class CleaningResult:
    """The thresholds and output rows of a cleaning run.

    Attributes:
        census: the station counts from step 1.
        gap_threshold: the maximum gap that step 3 accepts; None if there are no gaps.
        rows: the decoded rows after step 2, lazily evaluated. Use `STAGE_FILTERS` to select the
            rows that pass each step.
    """

    census: StationCounts
    gap_threshold: float | None
    rows: DataFrame


def to_numbers(placed: DataFrame, tiebreak: str = "obs_id") -> DataFrame:
    """Parse keyed reports, selecting only the keys, numeric fields and `elevation_text`."""
    parsed_df = parse_numeric_fields(
        placed.withColumn("elevation_text", col("elevation"))
    )
    return parsed_df.select(STATION, TIME, tiebreak, *FIELDS, "elevation_text")


def clean_parsed_reports(
    parsed_df: DataFrame,
    time_index: TimeIndex,
    max_gap: float | None,
    rules: CleaningRules = CleaningRules(),
    tiebreak: str = "obs_id",
) -> DataFrame:
    """Apply steps 2 to 5 to the output of `to_numbers`, given its `time_index` and `max_gap`."""
    with_gaps = compute_gaps(parsed_df, time_index, tiebreak, rules.max_block_rows)
    sentinels = concat_ws(
        ",", *[when(FIELDS[name].is_sentinel, name) for name in FIELDS]
    )
    decoded = with_gaps.with_columns({"sentinels": sentinels}).transform(decode_numbers)
    if rules.interpolate:
        partitioned = decoded.pinned().divide("short_gap", is_short_gap(max_gap))
        materialized = partitioned.transform(
            lambda df: materialize(df.drop(tiebreak), "decoded")
        )
        series = interpolate(materialized, INTERPOLATED_MEASURES)
    else:
        series = decoded.with_columns({"short_gap": is_short_gap(max_gap)})
    complete = series.among("complete", col("short_gap") & is_complete())
    return RATE_MODES[rules.rates](complete).to_frame()


def clean_reports(
    reports_df: DataFrame, rules: CleaningRules = CleaningRules()
) -> CleaningResult:
    """Apply steps 1 to 5 to raw reports. Duplicate rows are treated as separate reports."""
    require_columns(reports_df, RAW_COLUMNS)
    station_counts, time_index = screen_stations(reports_df, rules.station_quantile)
    max_gap = gap_threshold(time_index.gap_counts(), rules.gap_quantile)
    tiebreak = (
        col("obs_id")
        if "obs_id" in reports_df.columns
        else struct(*TEXT_TIEBREAK_COLUMNS)
    )
    parsed_df = to_numbers(
        filter_keyed_reports(station_counts.keep(reports_df)).withColumn(
            "_tie", tiebreak
        ),
        "_tie",
    )
    flagged_df = clean_parsed_reports(parsed_df, time_index, max_gap, rules, "_tie")
    return CleaningResult(station_counts, max_gap, flagged_df)


def to_features(flagged_df: DataFrame, *extra_columns: str) -> DataFrame:
    """Build the feature table from the rows that pass every cleaning step (step 6)."""
    encoded_df = with_periodic_encodings(flagged_df.where(STAGE_FILTERS["located"]))
    features_df = encoded_df.withColumn("elevation", col("elevation_text"))
    return features_df.select(*FEATURE_COLUMNS, *extra_columns)
