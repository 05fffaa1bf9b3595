import base64
import gzip
import hashlib
import json

import pytest

from instalake.llm.page_text import parse_page
from instalake.llm.warc import derive_records, read_archives, write_archives
from tests.support import assert_same_rows, get_query_plan, table

# All pages and records here are synthetic, and some are deliberately malformed.
HTML = (
    '<title>Caf&eacute;</title><meta name="a" content="b"><script>"</p>"</script><!-- <p>no -->'
    "<p>One  <b>two</b><br>1 < 2 <a href='/x?a=1&amp;b=2'>link</a>"
)
TEXT = "Café\nOne two\n1 < 2 link"
SCHEMA = "place int, record binary"


def sha1(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def response(
    record_number: int,
    body: bytes,
    headers: str = "Content-Type: text/html",
    kind: str = "response",
) -> bytes:
    block = f"HTTP/1.1 200 OK\r\n{headers}\r\n\r\n".encode() + body
    warc_header = (
        f"WARC/1.0\r\nWARC-Type: {kind}\r\nWARC-Record-ID: <urn:test:{record_number}>\r\nWARC-Date: 2024-01-02T03:04:05Z\r\n"
        f"WARC-Target-URI: http://site.example/{record_number}\r\nWARC-Block-Digest: {sha1(block)}\r\n"
        f"WARC-Payload-Digest: sha256:{hashlib.sha256(body).hexdigest()}\r\ncontent-length: {len(block)}\r\n\r\n"
    )
    return warc_header.encode() + block + b"\r\n\r\n"


def parts(record: str) -> tuple[dict, str]:
    warc_header, block = record.removesuffix("\r\n\r\n").split("\r\n\r\n", 1)
    fields = dict(line.split(": ", 1) for line in warc_header.split("\r\n")[1:])
    assert int(fields["Content-Length"]) == len(block.encode()) and fields[
        "WARC-Block-Digest"
    ] == sha1(block.encode())
    return fields, block


@pytest.mark.parametrize(
    ("html", "text"),
    [
        (HTML, TEXT),
        ("", ""),
        ("a<style>b", "a"),
        ('<p title="x>y">z<div', "z"),
        ("<" * 50_000, "<" * 50_000),
    ],
    ids=["page", "empty", "open style", "open tag", "no tags"],
)
def test_visible_text(html, text):
    assert parse_page(html).text == text


def test_derived_records_are_linked_to_source_and_each_other(spark):
    source = response(
        1,
        HTML.encode(),
        "Content-Type: text/html\r\nSet-Cookie: a\r\nSet-Cookie: b,\r\n c",
    )
    derived_df = derive_records(
        table(spark, "error string, record binary", [("own", source)] * 2),
        keep=["error"],
    )
    assert "Exchange" not in get_query_plan(derived_df)
    metadata, conversion, *duplicates = derived_df.collect()
    assert (
        duplicates == [metadata, conversion]
        and metadata.record_id != conversion.record_id
    )
    for row, kind in ((metadata, "metadata"), (conversion, "conversion")):
        fields, _ = parts(row.record)
        assert (fields["WARC-Type"], fields["WARC-Refers-To"]) == (kind, "<urn:test:1>")
        assert (fields["WARC-Target-URI"], fields["WARC-Date"]) == (
            "http://site.example/1",
            "2024-01-02T03:04:05Z",
        )
        assert row.source_digests_hold and row.source_block_digest.encode() in source
        assert (row.input_error, row.error) == ("own", None)
    envelope = json.loads(parts(metadata.record)[1])
    assert (
        parts(conversion.record)[1] == TEXT
        and envelope["Conversion-Record-ID"] == conversion.record_id
    )
    assert (
        dict(envelope["WARC-Headers"])["WARC-Payload-Digest"]
        == metadata.source_payload_digest
    )
    assert envelope["HTTP-Response"]["Headers"][1:] == [
        ["Set-Cookie", "a"],
        ["Set-Cookie", "b, c"],
    ]
    assert envelope["HTTP-Response"]["HTML"] == {
        "Title": "Café",
        "Metas": [{"name": "a", "content": "b"}],
        "Links": [{"path": "A@/href", "url": "/x?a=1&b=2"}],
    }


def test_handles_encodings_and_malformed_records(spark):
    plain_headers = "Content-Type: text/plain"
    gzip_headers = "Content-Type: text/plain\r\nContent-Encoding: gzip"
    cases = [
        (
            response(
                0, "да".encode("cp1251"), f"{plain_headers}; charset=windows-1251"
            ),
            "да",
            False,
        ),
        (response(1, "<meta charset=latin-1>é".encode("latin-1")), "é", False),
        (response(2, b"a\xff", f"{plain_headers}; charset=base64"), "a�", False),
        (
            response(
                3,
                b"2\r\nab\r\n1;x\r\nc\r\n0\r\n\r\n",
                f"{plain_headers}\r\nTransfer-Encoding: chunked",
            ),
            "abc",
            False,
        ),
        (response(4, gzip.compress(b"abc"), gzip_headers), "abc", False),
        (response(5, b""), "", False),
        (response(6, b"<p>word" * 200_000), "\n".join(["word"] * 200_000), False),
        (response(7, b"abc").replace(b"\nabc", b"\nabd"), "abd", False),
        (response(8, b"\x89PNG", "Content-Type: image/png"), None, False),
        (response(9, gzip.compress(b"a" * 2000), gzip_headers), None, True),
        (response(10, b"abcdefgh")[:-9], None, True),
        (b"no record", None, True),
        (None, None, True),
    ]
    input_df = table(
        spark,
        SCHEMA,
        enumerate([*(case[0] for case in cases), response(13, b"", kind="request")]),
    )
    rows = derive_records(input_df, ["place"], max_inflated_bytes=1000).collect()
    texts = {
        row.place: parts(row.record)[1] for row in rows if row.warc_type == "conversion"
    }
    error_indices = {row.place for row in rows if row.error}
    assert [(texts.get(i), i in error_indices) for i in range(len(cases))] == [
        case[1:] for case in cases
    ]
    assert {row.place for row in rows if row.warc_type == "metadata"} == set(range(10))
    assert {row.place for row in rows if row.source_digests_hold is False} == {7}
    assert derive_records(input_df.limit(0)).collect() == []


def test_round_trip_through_files(spark, tmp_path):
    sources = [
        response(0, HTML.encode()),
        response(1, response(2, b"inner"), "Content-Type: text/plain"),
    ]
    (tmp_path / "a.warc.gz").write_bytes(b"".join(map(gzip.compress, sources)))
    (tmp_path / "b.warc").write_bytes(sources[0] + b"WARC/1.0\r\nWARC-Ty")
    source_df = read_archives(spark, str(tmp_path))
    assert_same_rows(
        source_df.select("record"),
        [(record,) for record in (*sources, sources[0], None)],
    )
    derived_df = derive_records(source_df)
    write_archives(derived_df, f"{tmp_path}/derived")
    written_df = read_archives(spark, f"{tmp_path}/derived").selectExpr(
        "string(record)"
    )
    assert_same_rows(written_df, derived_df.select("record").dropna())
