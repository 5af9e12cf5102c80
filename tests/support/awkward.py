"""Generators for the edge-case dataset. All data is synthetic and intentionally corrupted."""

import csv
import io
import math
import random
from datetime import timedelta

from stationcast.schema import CSV_HEADERS, MODEL_INPUTS
from tests.support.tables import (
    DAY,
    WEEK,
    make_archive,
    timestamp_at,
    make_feature_row,
    make_report,
)

# The last two IDs sort differently by code point than by UTF-16 code unit.
STATIONS = ("007", "7", "a", "A", " A", "", "é", "ｚ", "\U0001f600")

EDGE_CASE_NUMBERS = (
    *(
        None,
        "",
        " ",
        "+",
        "-",
        ".",
        "1.",
        ".5",
        "1e3",
        "NaN",
        "Infinity",
        "5d",
        "0x10",
        "1 2",
    ),
    *(
        "\t12",
        "12\t",
        "12\x7f",
        "+-1",
        "1-",
        "١٢",
        "1１2",
        '4"2',
        " 12 ",
        "-0000",
        "+12.50",
    ),
    *(
        "999",
        "9999",
        "+9999",
        "-9999",
        "9999.0",
        "99999",
        "999999",
        "9999.9",
        "-999.999",
    ),
)
EDGE_CASE_DATES = (
    *(None, "", "2024-02-30T00:00:00", "2023-02-29T00:00:00", "2024-13-01T00:00:00"),
    *(
        "2024-01-01T24:00:00",
        "2024-01-01T23:59:60",
        "2024-01-01 10:00:00",
        "2024-1-1T1:00:00",
    ),
    *(
        "2024-01-01T10:00:00Z",
        " 2024-01-01T10:00:00",
        "2024-01-01T10:00:00.5",
        "2024-01-01",
    ),
    *(
        "0000-01-01T00:00:00",
        "2024-02-29T23:59:59",
        "1969-12-31T23:59:59",
        "1582-10-10T00:00:00",
    ),
)
GAPS = (*[60] * 30, 0, 0, 0, 1 / 60, 1.8, 20, 180, 180, 180 + 1 / 60, 600, 3 * WEEK)
DELAYS = (*[5] * 12, -90, 300, 20 * 60, DAY, DAY + 1 / 60, 5 * WEEK)


def _corrupt_row(rng: random.Random, row: dict) -> dict:
    column = rng.choice([*CSV_HEADERS.values()][1:])
    if column == "obs_date":
        return row | {column: rng.choice(EDGE_CASE_DATES)}
    value = rng.choice(EDGE_CASE_NUMBERS)
    templates = ["{}", "{}", "{},1", *(["090,1,N,{},1"] * 3 if column == "wnd" else [])]
    return row | {column: value and rng.choice(templates).format(value)}


def generate_observations(rng: random.Random) -> list[dict]:
    """Generate reports with tied timestamps, outages and late arrivals.

    Duplicates of a single report make up a third of the rows to simulate data skew.
    """
    ids = iter(rng.sample(range(-500, 5000), 2000))
    rows = []
    for station, n_reports in zip(
        (None, *STATIONS), (20, 300, 150, 90, 60, 40, 30, 4, 2, 2)
    ):
        minute = rng.choice([-WEEK, 2 * DAY, 29 * DAY])
        for _ in range(n_reports):
            minute = round((minute + rng.choice(GAPS)) * 60) / 60
            row = make_report(next(ids), station, minute, rng.randint(-150, 150) / 10)
            row["dew"] = f"{rng.randint(-99, 99):+05d},1"
            row["received_at"] = timestamp_at(minute) + timedelta(
                minutes=rng.choice(DELAYS)
            )
            rows.append(_corrupt_row(rng, row) if rng.random() < 0.4 else row)
    rows += [
        make_report(next(ids), "no pressure", 60 * hour, slp="99999,9")
        for hour in range(9)
    ]
    rows += rng.sample(rows, 30)
    rows += [make_report(next(ids), "7", 40 * DAY)] * (len(rows) // 2)
    return rng.sample(rows, len(rows))


def csv_text(
    rows: list[dict], header: list[str], line_end: str = "\n", quoted: bool = True
) -> str:
    """Serialize reports as station CSV text with the given header."""
    columns = CSV_HEADERS | {"NAME": "station_name"}
    buffer = io.StringIO()
    quoting = csv.QUOTE_ALL if quoted else csv.QUOTE_MINIMAL
    writer = csv.writer(buffer, lineterminator=line_end, quoting=quoting)
    writer.writerows(
        [header, *([row.get(columns.get(name)) for name in header] for row in rows)]
    )
    return buffer.getvalue()


def station_files(rng: random.Random) -> dict[str, str]:
    """Generate every supported CSV variant, with file names that are unsafe in Spark or URIs."""
    rows = generate_observations(rng)
    default_header = ["NAME", *CSV_HEADERS]
    wide_header = [*(f"X{i}" for i in range(60)), *reversed(default_header)]
    return {
        "plain.csv": csv_text(rows[:300], default_header),
        "_under.csv": "\ufeff" + csv_text(rows[280:500], list(CSV_HEADERS), "\r\n"),
        "é 100% [a]:b.csv": csv_text(rows[500:700], wide_header, quoted=False).rstrip(
            "\n"
        ),
        "ragged.csv": csv_text(rows[700:], default_header)
        + '\n\r\n,007\n \n""\n'
        + "1," * 30
        + "\n",
        "lacking.csv": csv_text(rows[:9], ["STATION", "tmp", "DATE ", "DEW"]),
        ".csv": csv_text([], default_header),
        "empty.csv": "",
        "mark only.csv": "\ufeff",
        "other.CSV": csv_text(rows[:9], default_header),
    }


def station_archives(files: dict[str, str]) -> dict[str, bytes]:
    """Build valid archives with overlapping member names, plus corrupt archives.

    The corrupt archives sort last, so they would take precedence if they were not skipped.
    """
    members = [(f"{'long/' * 30}{name}", text.encode()) for name, text in files.items()]
    latest_archive = make_archive(("plain.csv", b"STATION\nlost\n"), *members[1:3])
    return {
        "a.tar.gz": make_archive(
            ("plain.csv", b"old"), ("only here.csv", b"STATION\n7\n")
        ),
        "b.tar.gz": make_archive(
            ("../ragged.csv", b"old"), *members, ("plain.csv", None)
        ),
        "B.tar.gz": make_archive(("./only here.csv", b"old")),
        "no members.tar.gz": make_archive(),
        "x cut off.tar.gz": latest_archive[: len(latest_archive) // 2],
        "x cut at the checksum.tar.gz": latest_archive[:-4],
        "x wrong checksum.tar.gz": latest_archive[:-8] + bytes(8),
        "x not gzip.tar.gz": b"STATION,DATE\n",
        "x empty.tar.gz": b"",
    }


def features(rng: random.Random, first_hour: int, n_hours: int) -> list[dict]:
    """Generate feature rows with tied times and labels, constant inputs and invalid elevations."""
    rows = []
    for hour in range(first_hour, first_hour + n_hours):
        for station in rng.sample(STATIONS, 7):
            values = {name: rng.gauss(0, 1 + hour / 50) for name in MODEL_INPUTS}
            values |= {"minute_sin": 0.1, "minute_cos": float(first_hour)}
            values["elevation"] = rng.choice(
                ["5", " -3.5 ", "+120", "9999.9", "", "1e3"]
            )
            tmp = float(round(3 * values["tmp_lag1"] + rng.gauss(0, 1)))
            rows.append(make_feature_row(station, 60 * hour, tmp, **values))
    return rng.sample(rows, len(rows))


def past_predictions(rng: random.Random) -> list[tuple]:
    """Generate a log with duplicates, unscorable rows, a single-row group and a constant label."""
    invalid_values = [None, math.nan, math.inf, -math.inf]
    rows = [("7", timestamp_at(0), "lone", "train", 1.0, 3e19)]
    rows += [
        ("7", timestamp_at(hour * 60), "flat", "train", 0.0, hour - 2.0)
        for hour in range(5)
    ]
    for minute in range(-3 * DAY, 9 * DAY, 180):
        for station in rng.sample(STATIONS, 5):
            tmp = rng.choice(
                [rng.randint(-99, 99) / 10] * 30 + [0.0, 1e-6, *invalid_values]
            )
            for model in ("elastic", "rf"):
                prediction = round((tmp or 0) + rng.gauss(0, 2), rng.choice([0, 9]))
                row = (
                    station,
                    timestamp_at(minute),
                    model,
                    "train" if minute < 0 else "test",
                    tmp,
                )
                rows.append((*row, rng.choice([prediction] * 40 + invalid_values)))
    return (
        rows
        + rng.sample(rows[6:], 40)
        + [("A", timestamp_at(1), "rf", "test", 2.0, 1.5)] * 700
    )


def generate_tables() -> dict[str, list]:
    """Generate the rows of every table, using a fixed seed for reproducibility."""
    rng = random.Random(7)
    files = station_files(rng)
    return {
        "observations": generate_observations(rng),
        "station_files": list(files.items()),
        "station_archives": list(station_archives(files).items()),
        "clean_features": features(rng, 0, 41),
        "train_features": features(rng, 0, 151),
        "test_features": features(rng, 151, 30),
        "past_predictions": past_predictions(rng),
    }
