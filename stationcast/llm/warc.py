"""Read and write web archives (WARC, ISO 28500) as DataFrames of records.

Each record has a `header` (the verbatim text up to the blank line) and a binary `block`. Each task
streams one file at a time.
"""

import gzip
import io
import re
import uuid
import zlib
from collections.abc import Iterator
from functools import partial
from itertools import count
from typing import IO

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, nullif, regexp_extract, rtrim
from pyspark.sql.pandas.types import from_arrow_schema

from stationcast.llm.storage import store
from stationcast.llm.vectors import Batches
from stationcast.sources import task_io
from stationcast.sources.files import exists, create_folder
from stationcast.sources.folders import list_files, estimate_task_count

SUFFIXES = (".warc", ".warc.gz")
VERSION = "WARC/1.1"
LINE_END = "\r\n"

FILE_BYTES = 1 << 30
COMPRESSED_TASK_BYTES = 32 << 20
BATCH_BYTES = 4 << 20
MAX_HEADER_BYTES = 1 << 20

CONTENT_LENGTH = re.compile(
    rb"^content-length:[ \t]*([0-9]{1,18})[ \t]*\r?$", re.I | re.M
)

RECORDS_SCHEMA = pa.schema(
    {
        "file_name": pa.string(),
        "record_no": pa.int64(),
        "header": pa.string(),
        "block": pa.binary(),
        "error": pa.string(),
    }
)
FILES_SCHEMA = pa.schema(
    {"file_name": pa.string(), "n_records": pa.int64(), "n_bytes": pa.int64()}
)


class MalformedRecord(Exception):
    """Raised when the next record in a file is invalid or truncated."""


# Errors that indicate a corrupt file. Filesystem errors are excluded: they should fail the task.
CORRUPT_FILE_ERRORS = (MalformedRecord, gzip.BadGzipFile, zlib.error, EOFError)


def header_field(name: str) -> Column:
    """Extract the first value of the field `name` from a record's `header`, or null."""
    pattern = rf"(?i)\n{re.escape(name)}:[ \t]*([^\r\n]*)"
    return nullif(rtrim(regexp_extract("header", pattern, 1)), lit(""))


def parse_records(stream: IO[bytes]) -> Iterator[tuple[str, bytes]]:
    """Yield the header and block of each record in the uncompressed `stream`."""
    while header := stream.readline(MAX_HEADER_BYTES):
        if header.isspace():
            continue
        if not header.startswith(b"WARC/"):
            raise MalformedRecord("a record doesn't start with a version")
        while (line := stream.readline(MAX_HEADER_BYTES)) not in (b"\r\n", b"\n"):
            header += line
            if not line or len(header) > MAX_HEADER_BYTES:
                raise MalformedRecord("a header doesn't end")
        if not (length_match := CONTENT_LENGTH.search(header)):
            raise MalformedRecord("a header has no Content-Length")
        block = io.BytesIO()
        n_remaining = int(length_match[1])
        while chunk := stream.read(min(n_remaining, BATCH_BYTES)):
            n_remaining -= block.write(chunk)
        if n_remaining:
            raise MalformedRecord("a block is cut short")
        yield header.decode(errors="replace"), block.getvalue()


def _read_file_records(file: dict) -> Iterator[dict]:
    name = file["file_name"]
    filesystem, folder = task_io.open_folder(file["folder"])
    record_keys = ({"file_name": name, "record_no": record_no} for record_no in count())
    with io.BufferedReader(
        filesystem.open_input_file(f"{folder}/{name}"), BATCH_BYTES
    ) as raw:
        try:
            for header, block in parse_records(
                gzip.open(raw) if name.endswith(".gz") else raw
            ):
                yield next(record_keys) | {"header": header, "block": block}
        except CORRUPT_FILE_ERRORS as error:
            yield next(record_keys) | {"error": f"{type(error).__name__}: {error}"}


def _read_files(batches: Batches) -> Batches:
    buffer, n_bytes = [], 0
    for file in (file for batch in batches for file in batch.to_pylist()):
        for record in _read_file_records(file):
            buffer.append(record)
            n_bytes += len(record.get("header", "")) + len(record.get("block", b""))
            if n_bytes >= BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(buffer, RECORDS_SCHEMA)
                buffer, n_bytes = [], 0
    yield pa.RecordBatch.from_pylist(buffer, RECORDS_SCHEMA)


def read_warc(spark: SparkSession, source: str) -> DataFrame:
    """Read `.warc` and `.warc.gz` records from `source`, keyed by `file_name` and `record_no`.

    A corrupt file yields the records before the corruption, then one row with only an `error`.
    """
    listing = list_files(spark, source, SUFFIXES)
    repartitioned = listing.repartition(
        estimate_task_count(listing, COMPRESSED_TASK_BYTES)
    )
    return repartitioned.mapInArrow(_read_files, from_arrow_schema(RECORDS_SCHEMA))


def _compress_records(batches: Batches, level: int) -> Iterator[bytes]:
    """Compress each record as a separate gzip member so that readers can seek to any record."""
    crlf = LINE_END.encode()
    for batch in batches:
        for header, block in zip(*batch.to_pydict().values(), strict=True):
            yield zlib.compress(
                header.encode() + crlf + block + 2 * crlf, level, 16 + zlib.MAX_WBITS
            )


def _write_files(
    batches: Batches, folder_uri: str, file_bytes: int, level: int
) -> Batches:
    """Write a task's records to staged files, and move them into place once all are complete."""
    filesystem, folder = task_io.open_folder(folder_uri)
    members = _compress_records(batches, level)
    staged = {}
    for first_member in members:
        path = f"{folder}/_staging/{uuid.uuid4().hex}"
        with filesystem.open_output_stream(path, buffer_size=BATCH_BYTES) as sink:
            n_records, n_bytes = 1, sink.write(first_member)
            while n_bytes < file_bytes and (member := next(members, None)):
                n_records, n_bytes = n_records + 1, n_bytes + sink.write(member)
        name = f"{TaskContext.get().partitionId():06}-{len(staged):04}.warc.gz"
        staged[path] = {"file_name": name, "n_records": n_records, "n_bytes": n_bytes}
    for path, file in staged.items():
        filesystem.move(path, f"{folder}/{file['file_name']}")
    yield pa.RecordBatch.from_pylist(list(staged.values()), FILES_SCHEMA)


def write_warc(
    records: DataFrame, folder: str, *, file_bytes: int = FILE_BYTES, level: int = 3
) -> DataFrame:
    """Write `records` to a new `folder` and return each file's name, `n_records` and `n_bytes`.

    Files roll over once they reach `file_bytes`. Names are based on the partition id, so a retried
    task overwrites its own files. Rows with a null header or block are dropped.
    """
    spark = records.sparkSession
    if exists(spark, folder):
        raise FileExistsError(folder)
    write = partial(
        _write_files,
        folder_uri=create_folder(spark, folder),
        file_bytes=file_bytes,
        level=level,
    )
    create_folder(spark, f"{folder}/_staging")
    valid_records = records.select("header", "block").dropna()
    return store(
        valid_records.mapInArrow(write, from_arrow_schema(FILES_SCHEMA)), "warc-files"
    )
