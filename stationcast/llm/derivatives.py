"""Derive metadata and plain-text records from web crawl responses.

Both derived records reference their response by id, so text and metadata can be used without
the much larger crawl and still be traced back to it.
"""

import base64
import hashlib
import json
import uuid
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, isnotnull, lit, lower
from pyspark.sql.pandas.types import from_arrow_schema

from stationcast.llm.storage import store
from stationcast.llm.vectors import Batches, slice_by_size
from stationcast.llm.warc import (
    BATCH_BYTES,
    LINE_END,
    RECORDS_SCHEMA,
    VERSION,
    header_field,
    read_warc,
    write_warc,
)
from stationcast.llm.web_pages import (
    fields_to_dict,
    parse_fields,
    parse_response,
    read_page,
)
from stationcast.plans.reporting import Report, publish_report
from stationcast.sources.scratch import scratch_scope
from stationcast.sources.tables import write_counted

METADATA, CONVERSION = "metadata", "conversion"
CONTENT_TYPES = {METADATA: "application/json", CONVERSION: "text/plain; charset=utf-8"}
DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")

DERIVED_SCHEMA = pa.schema({"header": pa.string(), "block": pa.binary()})


def compute_digest(content: bytes) -> str:
    """Return the digest of `content` in the `sha1:<base32>` format used by crawlers."""
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def verify_digest(expected: str | None, content: bytes) -> bool | None:
    """Check `content` against a hex or base32 digest. Return None if it is missing or unsupported."""
    algorithm, _, value = (expected or "").lower().replace("-", "").partition(":")
    if algorithm not in DIGEST_ALGORITHMS:
        return None
    digest = hashlib.new(algorithm, content).digest()
    if value == digest.hex():
        return True
    return value.rstrip("=") == base64.b32encode(digest).decode().lower().rstrip("=")


def _record_id(name: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _derive_from_response(header: str, block: bytes) -> Iterator[dict]:
    """Yield the derived records for a single response."""
    source_fields = parse_fields(header)
    source = fields_to_dict(source_fields)
    source_id = source.get("warc-record-id") or _record_id(
        header + compute_digest(block)
    )
    response = parse_response(block)
    page = read_page(response)
    record_ids = {
        record_type: _record_id(source_id + record_type)
        for record_type in CONTENT_TYPES
    }
    payload_digest = source.get("warc-payload-digest") or compute_digest(
        response.payload
    )

    def build_record(record_type: str, content: str) -> dict:
        encoded = content.encode(errors="replace")
        fields = {
            "WARC-Type": record_type,
            "WARC-Record-ID": record_ids[record_type],
            "WARC-Date": source.get("warc-date"),
            "WARC-Target-URI": source.get("warc-target-uri"),
            "WARC-Refers-To": source_id,
            "WARC-Concurrent-To": (
                record_ids[CONVERSION] if page and record_type == METADATA else None
            ),
            "WARC-Source-Payload-Digest": payload_digest,
            "WARC-Block-Digest": compute_digest(encoded),
            "Content-Type": CONTENT_TYPES[record_type],
            "Content-Length": str(len(encoded)),
        }
        lines = [
            VERSION,
            *(f"{name}: {value}" for name, value in fields.items() if value),
            "",
        ]
        return {"header": LINE_END.join(lines), "block": encoded}

    metadata = {
        "warc_headers": source_fields,
        "http_status": response.status,
        "http_headers": response.fields,
        "payload_bytes": len(response.payload),
        "payload_digest_holds": verify_digest(
            source.get("warc-payload-digest"), response.payload
        ),
        "block_digest_holds": verify_digest(source.get("warc-block-digest"), block),
        "title": page.title if page else None,
        "links": page.links if page else [],
    }
    yield build_record(METADATA, json.dumps(metadata))
    if page:
        yield build_record(CONVERSION, page.text)


def _derive_batches(batches: Batches, schema: pa.Schema = DERIVED_SCHEMA) -> Batches:
    for batch in batches:
        for row_slice in slice_by_size(
            pc.binary_length(batch["block"]).to_numpy(), BATCH_BYTES
        ):
            responses = zip(*batch[row_slice].to_pydict().values(), strict=True)
            derived = [
                record
                for response in responses
                for record in _derive_from_response(*response)
            ]
            yield pa.RecordBatch.from_pylist(derived, schema)


def _derive_batches_with_errors(batches: Batches) -> Batches:
    """Apply `_derive_batches` to `read_warc` output, passing through rows that have an `error`."""
    for batch in batches:
        yield batch.filter(batch["error"].is_valid())
        responses = batch.filter(batch["error"].is_null()).select(DERIVED_SCHEMA.names)
        yield from _derive_batches([responses], RECORDS_SCHEMA)


def _has_type(record_type: str) -> Column:
    return lower(header_field("WARC-Type")) == record_type


def derive_records(records: DataFrame) -> DataFrame:
    """Return the `header` and `block` of each record derived from the responses in `records`.

    Every response produces a metadata record: JSON with all its WARC and HTTP headers in their
    original order, the digest verification results, and its title and links. A successful HTML or
    plain-text response also produces a conversion record with its full text. Both include the
    response's id, date, target URI and payload digest. Their own ids are derived from the response
    id, so the output is deterministic across reruns.

    Missing fields are omitted, except for the id and payload digest, which are computed from the
    content. A null block is treated as empty, an empty page produces empty text, and rows of other
    types or without a header are skipped. Duplicate responses produce duplicate records, other
    columns are ignored, and empty input gives empty output. No shuffle is required.
    """
    responses = records.where(_has_type("response"))
    filled = responses.select("header", coalesce("block", lit(b"")).alias("block"))
    return filled.mapInArrow(_derive_batches, from_arrow_schema(DERIVED_SCHEMA))


def build_derivatives(spark: SparkSession, source: str, output: str) -> Report:
    """Build the `metadata` and `conversion` WARC directories from the WARC files in `source`.

    The `damaged` table lists the files that could not be read completely. The crawl is scanned
    once, and only the derived data is materialized.
    """
    with scratch_scope(spark):
        records = read_warc(spark, source).where(
            _has_type("response") | isnotnull("error")
        )
        results = records.mapInArrow(
            _derive_batches_with_errors, from_arrow_schema(RECORDS_SCHEMA)
        )
        derived = store(results, "derived")
        damaged = derived.where(isnotnull("error")).drop("header", "block")
        report = {"damaged_files": write_counted(damaged, f"{output}/damaged")}
        for record_type in CONTENT_TYPES:
            files = write_warc(
                derived.where(_has_type(record_type)), f"{output}/{record_type}"
            )
            report[f"{record_type}_records"] = (
                files.agg(F.sum("n_records")).first()[0] or 0
            )
    return publish_report(spark, output, "derivatives", report)
