"""Tests for WARC round trips and the lineage from derived records to their source responses.

The crawl data is synthetic, and some records and files are intentionally malformed.
"""

import base64
import gzip
import hashlib
import json
from collections import Counter

import pytest

from stationcast.llm.derivatives import build_derivatives, derive_records
from stationcast.llm.warc import read_warc, write_warc
from stationcast.llm.web_pages import Page, parse_html, parse_response, read_page
from stationcast.sources.tables import create_small_table
from tests.llm.corpus import (
    sort_rows,
    generate_text,
    collect_sorted_tuples,
    with_colliding_columns,
)

HTML = (
    b"<!DOCTYPE html><title> A &amp; B </title><script>var p = '</p>';</script><!-- <p>no</p> -->"
    b"<h1>Caf\xc3\xa9</h1><p>one\n<b>t</b>wo <A title='>' HREF=\"/x?a&amp;b\">1 < 2</A><br>three"
)
EXPECTED_TEXT = "Café\none two 1 < 2\nthree"


def sha1(content):
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def make_http_response(body, *headers, status="200 OK"):
    return "\r\n".join([f"HTTP/1.1 {status}", *headers, "", ""]).encode() + body


def make_warc_record(block, *headers, kind="response"):
    lines = [
        "WARC/1.0",
        f"WARC-Type: {kind}",
        *headers,
        f"Content-Length: {len(block)}",
        "",
    ]
    return "\r\n".join(lines), block


def serialize_records(records):
    return b"".join(
        header.encode() + b"\r\n" + block + b"\r\n\r\n" for header, block in records
    )


def table(spark, records):
    df = with_colliding_columns(
        create_small_table(spark, records, "header string, content binary")
    )
    return df.withColumn("block", df["content"])


def parse_header_fields(header):
    return dict(line.split(": ", 1) for line in header.splitlines()[1:])


def test_parse_html_extracts_visible_text():
    assert parse_html(HTML.decode()) == Page("A & B", EXPECTED_TEXT, ["/x?a&b"])


@pytest.mark.parametrize("unit", ["<a ", "<!--", "<script>", "<a b='", "<", '<a "" '])
def test_parses_malformed_html_in_linear_time(unit):
    assert parse_html("start " + unit * 100_000).text.startswith("start")


def test_decodes_transfer_encoding_content_encoding_and_charset():
    gzipped = gzip.compress("<p>größer</p>".encode("latin-1"))
    chunked = b"5;x=y\r\n%s\r\n%x\r\n%s\r\n0\r\n\r\n" % (
        gzipped[:5],
        len(gzipped) - 5,
        gzipped[5:],
    )
    headers = [
        "Content-Type: text/html;\r\n charset=ISO-8859-1",
        "Transfer-Encoding: chunked",
    ]
    response = parse_response(
        make_http_response(chunked, *headers, "Content-Encoding: gzip")
    )
    assert read_page(response).text == "größer"
    assert (
        read_page(
            parse_response(
                make_http_response(chunked, *headers, "Content-Encoding: br")
            )
        )
        is None
    )


def test_derived_records_preserve_source_id_headers_and_digests(spark):
    source_headers = [
        "WARC-Record-ID: <urn:test:1>",
        "WARC-Date: 2024-05-06T07:08:09Z",
        "WARC-Target-URI: http://site.test/é",
        f"WARC-Payload-Digest: {sha1(HTML)}",
        f"WARC-Block-Digest: {sha1(b'something else')}",
    ]
    response = make_warc_record(
        make_http_response(HTML, "Content-Type: text/html", "Via: b", "Via: a"),
        *source_headers,
    )
    records = collect_sorted_tuples(derive_records(table(spark, [response])))
    derived = [(parse_header_fields(header), block) for header, block in records]
    (conversion, text), (metadata, metadata_json) = derived
    for fields, block in derived:
        assert fields["WARC-Refers-To"] == "<urn:test:1>"
        assert fields["WARC-Date"] == "2024-05-06T07:08:09Z"
        assert fields["WARC-Target-URI"] == "http://site.test/é"
        assert fields["WARC-Source-Payload-Digest"] == sha1(HTML)
        assert fields["WARC-Block-Digest"] == sha1(block)
        assert fields["Content-Length"] == str(len(block))
    assert metadata["WARC-Concurrent-To"] == conversion["WARC-Record-ID"]
    assert metadata["WARC-Record-ID"] != conversion["WARC-Record-ID"]
    assert text.decode() == EXPECTED_TEXT
    assert json.loads(metadata_json) == {
        "warc_headers": [
            list(field) for field in parse_header_fields(response[0]).items()
        ],
        "http_status": 200,
        "http_headers": [["Content-Type", "text/html"], ["Via", "b"], ["Via", "a"]],
        "payload_bytes": len(HTML),
        "payload_digest_holds": True,
        "block_digest_holds": False,
        "title": "A & B",
        "links": ["/x?a&b"],
    }


def test_derive_records_handles_edge_cases(spark):
    long_text = generate_text(200_000, 1).encode()
    text_header = "Content-Type: text/plain"
    duplicate = make_warc_record(
        make_http_response(b"", "Content-Type: text/html"),
        "WARC-Record-ID: <urn:test:2>",
    )
    with_text = [
        duplicate,
        duplicate,
        make_warc_record(make_http_response(long_text, text_header)),
    ]
    without_text = [
        make_warc_record(
            make_http_response(b"gone", text_header, status="404 Not Found")
        ),
        make_warc_record(make_http_response(b"\x89PNG", "Content-Type: image/png")),
        make_warc_record(b"no HTTP at all"),
        (make_warc_record(b"")[0], None),
    ]
    ignored = [
        make_warc_record(b"GET / HTTP/1.1", kind="request"),
        (None, None),
        ("", b"x"),
    ]
    derived = collect_sorted_tuples(
        derive_records(table(spark, with_text + without_text + ignored))
    )
    record_types = [parse_header_fields(header)["WARC-Type"] for header, _ in derived]
    assert Counter(record_types) == {"metadata": 7, "conversion": 3}
    assert sorted(block for _, block in derived[:3]) == [b"", b"", long_text]
    assert (
        len({parse_header_fields(header)["WARC-Refers-To"] for header, _ in derived})
        == 6
    )


def test_written_files_are_valid_warc_and_round_trip(spark, tmp_path):
    records = [
        make_warc_record(generate_text(50, n).encode() + b"\r\n\r\nWARC/1.0\r\n")
        for n in range(40)
    ]
    files = collect_sorted_tuples(
        write_warc(table(spark, records), str(tmp_path / "out"), file_bytes=2000)
    )
    assert len(files) > 3 and sum(n_records for _, n_records, _ in files) == 40
    gzipped = b"".join((tmp_path / "out" / name).read_bytes() for name, _, _ in files)
    assert gzip.decompress(gzipped) == serialize_records(records)
    assert collect_sorted_tuples(
        read_warc(spark, str(tmp_path / "out")), "header", "block"
    ) == sort_rows(records)


def test_job_keeps_records_before_corruption_and_reports_corrupt_files(spark, tmp_path):
    pages = [
        make_warc_record(make_http_response(b"page %d" % n, "Content-Type: text/plain"))
        for n in range(4)
    ]
    (crawl_dir := tmp_path / "crawl").mkdir()
    (crawl_dir / "whole.warc.gz").write_bytes(
        gzip.compress(serialize_records(pages[:2]))
    )
    (crawl_dir / "cut.warc").write_bytes(serialize_records(pages[2:])[:-9])
    (crawl_dir / "junk.warc.gz").write_bytes(b"junk")
    (crawl_dir / "empty.warc").write_bytes(b"")
    report = build_derivatives(spark, str(crawl_dir), str(tmp_path))
    assert report == {
        "damaged_files": 2,
        "metadata_records": 3,
        "conversion_records": 3,
    }
    corrupt_files = collect_sorted_tuples(
        spark.read.parquet(str(tmp_path / "damaged")), "file_name", "record_no"
    )
    assert corrupt_files == [("cut.warc", 1), ("junk.warc.gz", 0)]
    texts = collect_sorted_tuples(
        read_warc(spark, str(tmp_path / "conversion")), "block"
    )
    assert texts == [(b"page 0",), (b"page 1",), (b"page 2",)]


def test_empty_input_produces_no_records_or_files(spark, tmp_path):
    assert (
        write_warc(derive_records(table(spark, [])), str(tmp_path / "out")).count() == 0
    )
    assert read_warc(spark, str(tmp_path / "out")).count() == 0
