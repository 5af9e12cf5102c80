"""Executor-side I/O for tar members and individual files, where Spark has no reader or writer.

This module imports nothing from the package and is pickled by value with the tasks, so the package
doesn't need to be installed on executors.
"""

import gzip
import hashlib
import io
import posixpath
import re
import sys
import tarfile
import uuid
import zlib
from collections.abc import Iterable, Iterator
from fnmatch import fnmatchcase
from itertools import chain, islice
from typing import IO

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

Batches = Iterator[pa.RecordBatch]

BUFFER_BYTES = 1 << 20
BATCH_ROWS = 10_000
CSV_SUFFIX = ".csv"

# A file, or a folder still to be listed. `patterns` has one glob per level; empty matches all.
ENTRY_SCHEMA = pa.schema(
    {
        "file_name": "string",
        "size": "int64",
        "modified": "int64",
        "patterns": pa.list_(pa.string()),
    }
)
MEMBER_CHUNK_SCHEMA = pa.schema(
    {"archive_name": "string", "file_name": "string", "csv_text": "string"}
)
MANIFEST_SCHEMA = pa.schema(
    {
        "file_name": "string",
        "archive_name": "string",
        "member_path": "string",
        "size_bytes": "int64",
        "sha256": "string",
    }
)
MEMBER_SCHEMA = pa.schema(
    [
        *MANIFEST_SCHEMA,
        ("member_no", "int64"),
        ("staged_name", "string"),
        ("error", "string"),
    ]
)

# Errors that indicate a corrupt archive. File system errors are excluded so they fail the task.
CORRUPT_ARCHIVE_ERRORS = (tarfile.TarError, gzip.BadGzipFile, zlib.error, EOFError)

_folders: dict[str, tuple[FileSystem, str]] = {}


class _StrictTarInfo(tarfile.TarInfo):
    """Raises on a corrupt header, which `tarfile` would treat as the end of the archive."""

    @classmethod
    def fromtarfile(cls, archive: tarfile.TarFile) -> tarfile.TarInfo:
        try:
            return super().fromtarfile(archive)
        except (tarfile.InvalidHeaderError, tarfile.TruncatedHeaderError) as error:
            raise tarfile.ReadError(str(error)) from error


def _iter_rows(batches: Batches) -> Iterator[dict]:
    for batch in batches:
        yield from batch.to_pylist()


def _iter_batches(
    rows: Iterable[dict], schema: pa.Schema, n_rows: int = BATCH_ROWS
) -> Batches:
    rows = iter(rows)
    while batch_rows := list(islice(rows, n_rows)):
        yield pa.RecordBatch.from_pylist(batch_rows, schema)


def open_folder(folder_uri: str) -> tuple[FileSystem, str]:
    """Return the Arrow file system and path for a Hadoop URI, caching the connection for reuse."""
    if folder_uri not in _folders:
        _folders[folder_uri] = FileSystem.from_uri(re.sub("^s3a:", "s3:", folder_uri))
    return _folders[folder_uri]


def _resolve_path(folder_uri: str, relative_path: str) -> tuple[FileSystem, str]:
    filesystem, base_path = open_folder(folder_uri)
    return filesystem, f"{base_path}/{relative_path}"


def _walk_folder(
    entry: dict, root_uri: str, suffixes: tuple[str, ...], deep: bool
) -> Iterator[dict]:
    """Yield the matching files and subfolders of `entry`, or its files recursively if `deep`."""
    filesystem, path = _resolve_path(root_uri, entry["file_name"])
    pattern, *remaining_patterns = entry["patterns"] or ["*"]
    for file_info in filesystem.get_file_info(FileSelector(path)):
        if not fnmatchcase(file_info.base_name, pattern):
            continue
        relative_path = posixpath.join(entry["file_name"], file_info.base_name)
        if file_info.type == FileType.Directory:
            subfolder = {"file_name": relative_path, "patterns": remaining_patterns}
            yield from (
                _walk_folder(subfolder, root_uri, suffixes, deep)
                if deep
                else [subfolder]
            )
        elif (
            file_info.is_file
            and not remaining_patterns
            and relative_path.endswith(suffixes)
        ):
            yield {
                "file_name": relative_path,
                "size": file_info.size,
                "modified": file_info.mtime_ns,
            }


def search_folders(
    entries: Batches, root_uri: str, suffixes: tuple[str, ...], deep: bool
) -> Batches:
    """Expand each folder in `entries` into its matching contents, passing files through."""
    for entry in _iter_rows(entries):
        matches = (
            [entry]
            if entry["patterns"] is None
            else _walk_folder(entry, root_uri, suffixes, deep)
        )
        yield from _iter_batches(matches, ENTRY_SCHEMA)


def _open_file(folder_uri: str, relative_path: str) -> IO[bytes]:
    filesystem, path = _resolve_path(folder_uri, relative_path)
    return io.BufferedReader(filesystem.open_input_file(path), BUFFER_BYTES)


def _open_archive(archive: dict) -> IO[bytes]:
    if "archive_bytes" in archive:
        return io.BytesIO(archive["archive_bytes"])
    return _open_file(archive["folder"], archive["archive_name"])


def _iter_csv_members(archive: dict) -> Iterator[tuple[int, str, IO[bytes]]]:
    """Yield the index, path and content stream of each regular CSV member, in archive order."""
    with _open_archive(archive) as compressed, gzip.open(compressed) as decompressed:
        options = {"tarinfo": _StrictTarInfo, "encoding": "utf-8", "errors": "replace"}
        with tarfile.open(fileobj=decompressed, mode="r|", **options) as tar:
            for index, member in enumerate(iter(tar.next, None)):
                # `tarfile` caches every header it reads; clear them to keep memory constant.
                tar.members.clear()
                if member.isreg() and member.name.endswith(CSV_SUFFIX):
                    yield index, member.name, tar.extractfile(member)
        # Drain the stream, as the gzip checksum is only verified at the very end.
        while decompressed.read(BUFFER_BYTES):
            pass


def _base_name(path: str) -> str:
    return path.rpartition("/")[2]


def _stage_member(stream: IO[bytes], staging_uri: str) -> dict:
    """Copy `stream` to a uniquely named staging file so that task attempts never collide."""
    staged_name = uuid.uuid4().hex
    digest = hashlib.sha256()
    size_bytes = 0
    filesystem, path = _resolve_path(staging_uri, staged_name)
    with filesystem.open_output_stream(path, compression=None) as sink:
        while chunk := stream.read(BUFFER_BYTES):
            sink.write(chunk)
            digest.update(chunk)
            size_bytes += len(chunk)
    return {
        "staged_name": staged_name,
        "size_bytes": size_bytes,
        "sha256": digest.hexdigest(),
    }


def _index_archive(archive: dict, staging_uri: str | None) -> Iterator[dict]:
    archive_fields = {"archive_name": archive["archive_name"]}
    try:
        for index, path, stream in _iter_csv_members(archive):
            member = {
                "member_no": index,
                "member_path": path,
                "file_name": _base_name(path),
            }
            yield archive_fields | member | (
                _stage_member(stream, staging_uri) if staging_uri else {}
            )
    except CORRUPT_ARCHIVE_ERRORS as error:
        yield archive_fields | {"error": f"{type(error).__name__}: {error}"}


def list_members(archives: Batches, staging_uri: str | None) -> Batches:
    """Return one row per CSV member, also copying the member to `staging_uri` if it is set.

    A corrupt archive produces the members read before the failure, then a row with an `error`.
    """
    members = chain.from_iterable(
        _index_archive(archive, staging_uri) for archive in _iter_rows(archives)
    )
    return _iter_batches(members, MEMBER_SCHEMA)


def publish_members(members: Batches, folder_uri: str, staging_uri: str) -> Batches:
    """Move staged `members` to `folder_uri`, skipping any moved by a previous task attempt."""
    for batch in members:
        for member in batch.to_pylist():
            filesystem, target_path = _resolve_path(folder_uri, member["file_name"])
            _, staged_path = _resolve_path(staging_uri, member["staged_name"])
            if filesystem.get_file_info(staged_path).is_file:
                filesystem.move(staged_path, target_path)
            elif filesystem.get_file_info(target_path).size != member["size_bytes"]:
                raise FileNotFoundError(
                    f"{staged_path} is gone, but has not become {target_path}"
                )
        yield batch.select(MANIFEST_SCHEMA.names)


def _iter_member_chunks(archive: dict, piece_bytes: int) -> Iterator[dict]:
    selected_indices = set(archive["wanted"])
    for index, path, stream in _iter_csv_members(archive):
        header = stream.readline()
        while index in selected_indices and (
            body := stream.read(piece_bytes) + stream.readline()
        ):
            text = (header + body).decode("utf-8", "replace")
            yield {
                "archive_name": archive["archive_name"],
                "file_name": path,
                "csv_text": text,
            }


def read_members(archives: Batches, piece_bytes: int) -> Batches:
    """Read the members in each archive's `wanted` list as header-prefixed chunks."""
    chunks = chain.from_iterable(
        _iter_member_chunks(archive, piece_bytes) for archive in _iter_rows(archives)
    )
    return _iter_batches(chunks, MEMBER_CHUNK_SCHEMA, n_rows=4)


def read_pieces(pieces: Batches) -> Batches:
    """For each chunk, read the file header and the lines starting in byte range `[start, end)`."""
    for chunk in _iter_rows(pieces):
        with _open_file(chunk["folder"], chunk["file_name"]) as file:
            header = file.readline()
            if chunk["start"] > len(header):
                file.seek(chunk["start"] - 1)
                file.readline()
            body = file.read(max(chunk["end"] - file.tell(), 0))
            if body and not body.endswith(b"\n"):
                body += file.readline()
        text = (header + body).decode("utf-8", "replace")
        yield pa.RecordBatch.from_pydict(
            {"file_name": [chunk["file_name"]], "csv_text": [text]}
        )
