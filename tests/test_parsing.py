"""Tests for number and timestamp parsing, field decoding, calendar parts and validation."""

import math
import re
from datetime import UTC, datetime
from itertools import product

import pytest
from pyspark.sql.functions import col

from stationcast.functions.text import (
    parse_mostly_whole_number,
    parse_number,
    parse_time,
    get_subfield,
)
from stationcast.functions.times import calendar_parts, is_late, period_start
from stationcast.operators.decoding import (
    decode,
    with_periodic_encodings,
    with_report_time,
)
from stationcast.operators.validation import split_valid_invalid
from stationcast.schema import OBSERVATION_SCHEMA
from tests.support.awkward import EDGE_CASE_DATES, EDGE_CASE_NUMBERS
from tests.support.tables import (
    DAY,
    timestamp_at,
    make_df,
    collect_records,
    make_report,
)


def apply_to_texts(spark, parser, texts):
    df = make_df(spark, "text string", [(text,) for text in texts])
    return {
        row["text"]: row["value"]
        for row in collect_records(df.withColumn("value", parser("text")))
    }


@pytest.mark.parametrize("ansi", [True, False])
@pytest.mark.parametrize("parser", [parse_number, parse_mostly_whole_number])
def test_number_parsers_accept_only_plain_decimals(spark, configure, parser, ansi):
    configure("spark.sql.ansi.enabled", ansi)
    short_texts = [
        "".join(chars)
        for length in range(5)
        for chars in product("07+-. e\n", repeat=length)
    ]
    texts = [*short_texts, *EDGE_CASE_NUMBERS, "9" * 30]
    decimal_pattern = re.compile(r" *[+-]?[0-9]+(\.[0-9]+)? *")
    expected = {
        text: float(text) if decimal_pattern.fullmatch(text or "") else None
        for text in texts
    }
    assert apply_to_texts(spark, lambda name: parser(col(name)), texts) == expected


def test_parse_time_accepts_only_valid_timestamps_in_exact_format(spark, configure):
    configure("spark.sql.session.timeZone", "America/St_Johns")
    # 02:30 on this date falls in the session time zone's DST gap.
    texts = [*EDGE_CASE_DATES, "2024-03-10T02:30:00", "2024-01-01T10:00:00\n"]
    parsed = apply_to_texts(spark, lambda name: parse_time(col(name)), texts)
    valid_texts = [*EDGE_CASE_DATES[-3:], "2024-03-10T02:30:00"]
    expected = {
        text: datetime.fromisoformat(text).replace(tzinfo=UTC) for text in valid_texts
    }
    assert {text: ts for text, ts in parsed.items() if ts} == expected


def test_missing_subfield_returns_empty_string(spark):
    expected = {
        "a,b,c,d,e": "d",
        "a,b,c,d": "d",
        "a,b,c": "",
        "a": "",
        ",,,,e": "",
        None: None,
    }
    assert (
        apply_to_texts(spark, lambda name: get_subfield(col(name), 3), expected)
        == expected
    )


@pytest.mark.parametrize(
    ("cells", "expected"),
    [
        ({"tmp": "-0072,1", "dew": "+0123,1"}, {"tmp": -7.2, "dew": 12.3}),
        ({"tmp": "+9999,9", "dew": "-9999,1"}, {"tmp": None, "dew": -999.9}),
        ({"wnd": "310,1,N,0046,1"}, {"wnd_dir": 310, "wnd_speed": 4.6}),
        ({"wnd": "270,1"}, {"wnd_dir": 270, "wnd_speed": None}),
        ({"slp": "09999,1", "vis": "N,1"}, {"slp": 999.9, "vis": None}),
        (
            {"latitude": "-999.999", "elevation": "9999.9"},
            {"latitude": None, "elevation": 9999.9},
        ),
    ],
)
def test_fields_are_scaled_and_sentinels_become_null(spark, cells, expected):
    reports_df = make_df(spark, OBSERVATION_SCHEMA, [make_report(1, "A", 0, **cells)])
    assert collect_records(decode(reports_df).select(*expected)) == [expected]


def test_calendar_parts_use_utc_regardless_of_session_time_zone(spark, configure):
    configure("spark.sql.session.timeZone", "Asia/Kathmandu")
    timestamps = [timestamp_at(-1), datetime(1969, 12, 31, 23, 59, 59, tzinfo=UTC)]
    df = make_df(spark, "time timestamp", [(ts,) for ts in timestamps])
    for row in collect_records(df.withColumns(calendar_parts(col("time")))):
        ts = row.pop("time")
        assert row == {part: getattr(ts, part) for part in row}


def test_period_start_truncates_to_first_day(spark):
    df = make_df(spark, "time timestamp", [(timestamp_at(10 * DAY),)])
    start_cols = [
        period_start(col("time"), period) for period in ("day", "week", "month")
    ]
    assert tuple(df.select(*start_cols).first()) == (
        "2024-01-11",
        "2024-01-08",
        "2024-01-01",
    )
    with pytest.raises(ValueError, match="unknown period"):
        period_start(col("time"), "year")


def test_delay_of_exactly_one_day_is_not_late(spark):
    arrivals = [
        (timestamp_at(0), timestamp_at(DAY)),
        (timestamp_at(0), timestamp_at(DAY + 1e-6)),
        (None, timestamp_at(9 * DAY)),
    ]
    df = make_df(spark, "time timestamp, received_at timestamp", arrivals)
    late_flags_df = df.select(is_late(col("time"), col("received_at")))
    assert [row[0] for row in late_flags_df.collect()] == [False, True, False]


def test_periodic_encodings_match_sine_and_cosine(spark):
    reports_df = make_df(
        spark,
        OBSERVATION_SCHEMA,
        [make_report(1, "A", 0, obs_date="2024-02-29T18:10:59")],
    )
    [row] = collect_records(
        with_periodic_encodings(decode(with_report_time(reports_df)))
    )
    degrees = {
        "wnd": 90,
        "month": 60,
        "day": 360 * 29 / 31,
        "hour": 270,
        "minute": 60,
        "lat": 30,
    }
    for feature, angle in degrees.items():
        expected = (math.sin(math.radians(angle)), math.cos(math.radians(angle)))
        assert (row[f"{feature}_sin"], row[f"{feature}_cos"]) == pytest.approx(expected)


def test_validation_records_only_first_failed_check(spark):
    rows = [
        make_report(0, "A", 0, elevation="any text"),
        make_report(1, None, 0, tmp="x"),
        make_report(2, "A", 0, obs_date="", tmp=None),
        make_report(3, "A", 0, wnd="090,1,N,9999,9", slp=None),
        make_report(4, "A", 0, elevation=None),
    ]
    valid_df, invalid_df = split_valid_invalid(make_df(spark, OBSERVATION_SCHEMA, rows))
    assert collect_records(valid_df) == rows[:1]
    assert sorted(
        invalid_df.select("obs_id", "failed_check", "raw_text", "reason").collect()
    ) == [
        (1, "station", None, "null"),
        (2, "obs_date", "", "unreadable"),
        (3, "wnd_speed", "090,1,N,9999,9", "sentinel"),
        (4, "elevation", None, "null"),
    ]


def test_validation_error_lists_missing_columns(spark):
    with pytest.raises(ValueError, match="lacks needed columns: wnd, slp"):
        split_valid_invalid(make_df(spark, OBSERVATION_SCHEMA, []).drop("wnd", "slp"))
