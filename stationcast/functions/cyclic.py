"""Cyclical sine/cosine encodings, which keep 23:00 close to 00:00 and 359 degrees close to 1."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import cos, sin

from stationcast.functions.times import calendar_parts

# Cycle length of each calendar field. Every month is treated as 31 days long.
CALENDAR_PERIODS = {"month": 12, "day": 31, "hour": 24, "minute": 60}


def _encode_sin_cos(name: str, radians: Column) -> dict[str, Column]:
    return {f"{name}_sin": sin(radians), f"{name}_cos": cos(radians)}


def encode_degrees(name: str, degrees: Column) -> dict[str, Column]:
    """Encode an angle in degrees as `<name>_sin` and `<name>_cos`."""
    return _encode_sin_cos(name, F.radians(degrees))


def encode_calendar(timestamp: Column) -> dict[str, Column]:
    """Encode month, day, hour and minute as sine/cosine pairs."""
    parts = calendar_parts(timestamp)
    encoded: dict[str, Column] = {}
    for name, period in CALENDAR_PERIODS.items():
        encoded |= _encode_sin_cos(name, math.tau * parts[name] / period)
    return encoded
