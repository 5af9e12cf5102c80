"""Parse a captured HTTP response, decode its body and extract the text from its HTML."""

import html
import re
import zlib
from typing import NamedTuple

Fields = list[tuple[str, str]]

# A body that decompresses beyond this size is treated as a decompression bomb.
MAX_INFLATED_BYTES = 256 << 20

BLANK_LINE = re.compile(rb"\r?\n\r?\n")
STATUS_LINE = re.compile(rb"HTTP/[0-9.]+ +([0-9]{3})")
HEADER_CONTINUATION = re.compile(r"\r?\n[ \t]+")
HEADER_FIELD = re.compile(r"\n([^:\r\n]+):[ \t]*([^\r\n]*)")
CHUNK_HEADER = re.compile(rb"(?:\r?\n)?([0-9A-Fa-f]{1,15})[ \t]*(?:;[^\n]*)?\r?\n")
CHARSET = re.compile(r"""charset\s*=\s*["']?([\w.:-]+)""", re.I)

# No pattern scans past the next `<` without consuming it, so malformed HTML parses in linear time.
ATTRIBUTES = r"""(?:[^<>"']++|"[^"<]*+"|'[^'<]*+'|["'])*+"""
HIDDEN_CONTENT = re.compile(
    r"<(?:!--.*?(?:-->|\Z)|(script|style|template|title)\b[^<>]*>(.*?)(?:</\1\s*>|\Z))",
    re.I | re.S,
)
TAG = re.compile(rf"<[/!?]?([A-Za-z][A-Za-z0-9]*+)({ATTRIBUTES})>")
HREF = re.compile(r"""\shref\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"']+))""", re.I)

# HTML elements that start a new line.
BLOCK_TAGS = frozenset(
    "address article aside blockquote br dd div dl dt figcaption figure footer form h1 h2 h3 h4 h5 "
    "h6 header hr li main nav ol p pre section table td th tr ul".split()
)


class Response(NamedTuple):
    """An HTTP response with its raw `payload`. `status` is None for non-HTTP content."""

    status: int | None
    fields: Fields
    payload: bytes


class Page(NamedTuple):
    """A page's title, visible text and unresolved link targets."""

    title: str | None
    text: str
    links: list[str]


def parse_fields(header: str) -> Fields:
    """Parse an HTTP or WARC `header` into ordered (name, value) pairs, skipping the first line."""
    return [
        (name, value.rstrip())
        for name, value in HEADER_FIELD.findall(HEADER_CONTINUATION.sub(" ", header))
    ]


def fields_to_dict(fields: Fields) -> dict[str, str]:
    """Map each lowercased field name to its first value."""
    return {name.lower(): value for name, value in reversed(fields)}


def parse_response(block: bytes) -> Response:
    """Parse the HTTP response in a WARC record's `block`."""
    if not (status := STATUS_LINE.match(block)):
        return Response(None, [], block)
    header, *payload = BLANK_LINE.split(block, maxsplit=1)
    return Response(
        int(status[1]), parse_fields(header.decode("latin-1")), b"".join(payload)
    )


def _decode_chunked(payload: bytes) -> bytes:
    """Decode `payload` if it is chunked. Some crawlers decode it but keep the header."""
    chunks, pos = [], 0
    while chunk_header := CHUNK_HEADER.match(payload, pos):
        pos = chunk_header.end() + int(chunk_header[1], 16)
        chunks.append(payload[chunk_header.end() : pos])
    return b"".join(chunks) if chunks else payload


def _decompress_body(body: bytes) -> bytes | None:
    for window_bits in (32 + zlib.MAX_WBITS, -zlib.MAX_WBITS):
        decompressor = zlib.decompressobj(window_bits)
        try:
            content = decompressor.decompress(body, MAX_INFLATED_BYTES)
        except zlib.error:
            continue
        return None if decompressor.unconsumed_tail else content
    return None


def _decode_body(body: bytes, content_type: str) -> str:
    """Decode with the charset in `content_type` or at the start of `body`, defaulting to UTF-8."""
    charset_match = CHARSET.search(content_type) or CHARSET.search(
        body[:1024].decode("latin-1")
    )
    try:
        text = body.decode(charset_match[1] if charset_match else "utf-8", "replace")
    except (LookupError, UnicodeError):
        text = body.decode("utf-8", "replace")
    return text.removeprefix("\N{BYTE ORDER MARK}")


def _normalize_text(text: str) -> str:
    return " ".join(html.unescape(text).split())


def parse_html(markup: str) -> Page:
    """Parse `markup` into one line per block element, stripping scripts, styles and comments."""
    segments = HIDDEN_CONTENT.split(markup)
    elements = zip(segments[1::3], segments[2::3], strict=True)
    title = next(
        (content for name, content in elements if name and name.lower() == "title"),
        None,
    )
    parts = TAG.split("".join(segments[::3]).replace("\n", " "))
    visible_text, links = [parts[0]], []
    for name, attributes, text in zip(
        parts[1::3], parts[2::3], parts[3::3], strict=True
    ):
        visible_text.append("\n" + text if name.lower() in BLOCK_TAGS else text)
        if name in ("a", "A") and (href_match := HREF.search(attributes)):
            links.append(html.unescape(href_match[href_match.lastindex]))
    lines = map(_normalize_text, "".join(visible_text).split("\n"))
    return Page(title and _normalize_text(title), "\n".join(filter(None, lines)), links)


def read_page(response: Response) -> Page | None:
    """Extract the page from a decodable 2xx HTML or plain-text `response`, or return None."""
    fields = fields_to_dict(response.fields)
    content_type = fields.get("content-type", "").lower()
    is_html = content_type.startswith(("text/html", "application/xhtml"))
    is_text = is_html or content_type.startswith("text/plain")
    if not is_text or response.status not in range(200, 300):
        return None
    body = response.payload
    if "chunked" in fields.get("transfer-encoding", "").lower():
        body = _decode_chunked(body)
    if (encoding := fields.get("content-encoding", "").lower()) not in ("", "identity"):
        body = (
            _decompress_body(body)
            if encoding in ("gzip", "x-gzip", "deflate")
            else None
        )
    if body is None:
        return None
    text = _decode_body(body, content_type)
    return parse_html(text) if is_html else Page(None, text, [])
