"""Field definitions for raw reports and the expressions that decode them."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column
from pyspark.sql.functions import col, when

from stationcast.functions.logic import any_of
from stationcast.functions.text import (
    parse_mostly_whole_number,
    parse_number,
    get_subfield,
)


@dataclass(frozen=True)
class Field:
    """Specification of a numeric field in a raw report.

    The value is subfield `index` of the raw column `source`, or the whole cell if `index` is None.
    `sentinels` are the missing-value codes, matched before dividing by `divisor`.
    """

    name: str
    source: str
    index: int | None
    sentinels: tuple[float, ...]
    divisor: int = 1
    keeps_sentinel: bool = False

    @cached_property
    def number(self) -> Column:
        """The unscaled number parsed from the raw cell, or null if parsing fails."""
        cell = col(self.source)
        if self.index is None:
            return parse_number(cell)
        return parse_mostly_whole_number(get_subfield(cell, self.index))

    @cached_property
    def is_sentinel(self) -> Column:
        """Whether column `name` holds a missing-value code; null if the column is null."""
        return any_of(col(self.name) == sentinel for sentinel in self.sentinels)

    @cached_property
    def value(self) -> Column:
        """Column `name` scaled to its unit. Sentinels become null unless `keeps_sentinel`."""
        scaled = col(self.name) if self.divisor == 1 else col(self.name) / self.divisor
        return scaled if self.keeps_sentinel else when(~self.is_sentinel, scaled)


# Positions, missing-value codes and scale factors of the hourly surface report format.
MEASURE_FIELDS = (
    Field("tmp", "tmp", 0, (9999,), divisor=10),
    Field("dew", "dew", 0, (9999,), divisor=10),
    Field("wnd_dir", "wnd", 0, (999,)),
    Field("wnd_speed", "wnd", 3, (9999,), divisor=10),
    Field("vis", "vis", 0, (999999,)),
    Field("cig", "cig", 0, (99999,)),
    Field("slp", "slp", 0, (99999,), divisor=10),
)
SITE_FIELDS = (
    Field("latitude", "latitude", None, (999.999, -999.999)),
    Field("longitude", "longitude", None, (999.999, -999.999)),
    Field("elevation", "elevation", None, (9999.9,), keeps_sentinel=True),
)

FIELDS = {field.name: field for field in (*MEASURE_FIELDS, *SITE_FIELDS)}
MEASURES = tuple(field.name for field in MEASURE_FIELDS)

# Wind direction is an angle, so linear interpolation would be wrong.
INTERPOLATED_MEASURES = tuple(name for name in MEASURES if name != "wnd_dir")
