"""Parse and format WARC records (ISO 28500) and decode their HTTP responses. Malformed input raises ValueError."""

import base64
import codecs
import hashlib
import re
import zlib
from collections.abc import Mapping
from typing import NamedTuple

RECORD_END = b"\r\n\r\n"

_HEADER_END = re.compile(rb"\r?\n\r?\n")
_HEADER_FOLD = re.compile(r"\r?\n[ \t]+")
_STATUS_LINE = re.compile(r"HTTP/[0-9.]+ +([0-9]{3})\b")
_CHUNK_HEADER = re.compile(rb"\r?\n?([0-9A-Fa-f]+)[^\n]*\n")
_CHARSET = re.compile(rb"""charset\s*=\s*["']?([\w.:-]+)""", re.IGNORECASE)
_BYTE_ORDER_MARKS = {
    codecs.BOM_UTF8: "utf-8-sig",
    codecs.BOM_UTF16_LE: "utf-16",
    codecs.BOM_UTF16_BE: "utf-16",
}
# Number of leading bytes that browsers scan for a charset declaration.
_CHARSET_SNIFF_BYTES = 1024
_DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")


class Message(NamedTuple):
    """A WARC record or HTTP response: a start line, header `fields` in their original order and case, and a body."""

    first_line: str
    fields: list[tuple[str, str]]
    by_name: dict[str, str]
    body: bytes

    @classmethod
    def parse(cls, data: bytes) -> "Message":
        header_end = _HEADER_END.search(data)
        if not header_end:
            raise ValueError("the header has no end")
        first_line, *lines = _HEADER_FOLD.sub(
            " ", data[: header_end.start()].decode(errors="backslashreplace")
        ).split("\n")
        fields = [
            (name.strip(), value.strip())
            for name, _, value in (line.partition(":") for line in lines)
        ]
        return cls(
            first_line.strip(),
            fields,
            {name.lower(): value for name, value in fields},
            data[header_end.end() :],
        )

    def get(self, name: str, default: str | None = None) -> str | None:
        """Return the value of the last header matching `name`, case-insensitively."""
        return self.by_name.get(name.lower(), default)


def parse_record(data: bytes) -> Message:
    """Parse a WARC record. The returned body is the content block, without the record terminator."""
    record = Message.parse(data)
    length = record.get("Content-Length", "")
    if not (
        record.first_line.startswith("WARC/")
        and length.isdecimal()
        and record.get("WARC-Record-ID")
    ):
        raise ValueError("not a WARC record")
    if len(record.body) < int(length) or record.body[int(length) :].strip(b"\r\n"):
        raise ValueError("the block does not have the declared length")
    return record._replace(body=record.body[: int(length)])


def format_record(fields: Mapping[str, str | None], block: bytes) -> bytes:
    """Serialize a complete WARC record, omitting header fields whose value is None."""
    header = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return b"WARC/1.1\r\n%bContent-Length: %d\r\n\r\n%b%b" % (
        header.encode(),
        len(block),
        block,
        RECORD_END,
    )


def digest(data: bytes) -> str:
    """Return the Base32-encoded SHA-1 digest in the format used by web archives."""
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def verify_digest(declared_digest: str | None, data: bytes) -> bool | None:
    """Check a Base32 or hex digest against `data`. Return None if it is missing or its algorithm is unsupported."""
    algorithm, _, expected = (
        (declared_digest or "").lower().replace("-", "").partition(":")
    )
    if algorithm not in _DIGEST_ALGORITHMS:
        return None
    actual = hashlib.new(algorithm, data).digest()
    return expected == actual.hex() or expected.rstrip("=") == base64.b32encode(
        actual
    ).decode().lower().rstrip("=")


def parse_status_code(response: Message) -> int:
    """Parse the HTTP status code from the status line."""
    status_match = _STATUS_LINE.match(response.first_line)
    if not status_match:
        raise ValueError("the block is no HTTP response")
    return int(status_match[1])


def get_entity_body(response: Message) -> bytes:
    """Return the body with any chunked transfer encoding removed.

    Crawlers often dechunk the body but keep the header, so a body that does not parse as chunks is returned as is.
    """
    body, offset, chunks = response.body, 0, []
    if "chunked" not in response.get("Transfer-Encoding", "").lower():
        return body
    while chunk_header := _CHUNK_HEADER.match(body, offset):
        if not (chunk_size := int(chunk_header[1], 16)):
            return b"".join(chunks)
        offset = min(chunk_header.end() + chunk_size, len(body))
        chunks.append(body[chunk_header.end() : offset])
    return body


def decode_body(response: Message, max_inflated_bytes: int) -> str:
    """Decode the body using, in order of precedence, its BOM, the header charset, the page's charset or UTF-8."""
    content = _inflate(
        get_entity_body(response),
        response.get("Content-Encoding", "").lower(),
        max_inflated_bytes,
    )
    bom_charsets = [
        name for bom, name in _BYTE_ORDER_MARKS.items() if content.startswith(bom)
    ]
    charset_sources = (
        response.get("Content-Type", "").encode(),
        content[:_CHARSET_SNIFF_BYTES],
    )
    declared_charsets = (
        match[1].decode() for match in map(_CHARSET.search, charset_sources) if match
    )
    for charset in bom_charsets or declared_charsets:
        try:
            return content.decode(charset, "replace")
        except (LookupError, UnicodeError):
            continue
    return content.decode(errors="replace")


def _inflate(body: bytes, content_encoding: str, max_bytes: int) -> bytes:
    if content_encoding in ("", "identity", "none"):
        return body
    if content_encoding not in ("gzip", "x-gzip", "deflate"):
        raise ValueError(f"unknown content coding {content_encoding}")
    # Auto-detect a gzip or zlib header, then fall back to raw deflate.
    for wbits in (32 + zlib.MAX_WBITS, -zlib.MAX_WBITS):
        try:
            content = zlib.decompressobj(wbits).decompress(body, max_bytes + 1)
        except zlib.error:
            continue
        if len(content) > max_bytes:
            raise ValueError(f"the payload inflates to over {max_bytes} bytes")
        return content
    raise ValueError(f"the payload is not in {content_encoding}")
