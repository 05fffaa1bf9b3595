"""Derive a metadata record and a plain-text conversion record from each response in a web archive.

Both reference their source in `WARC-Refers-To`. The metadata record is JSON containing the source's WARC and HTTP
headers and digests, the page's title, meta tags and links, and the ID of the conversion record. Records are processed
within their input partitions, without a shuffle.
"""

import gzip
import io
import json
import uuid
import zlib
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, left, length, lit, struct
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from instalake.llm import warc_records
from instalake.llm.page_text import parse_page
from instalake.llm.tasks import split_batches
from instalake.llm.warc_records import RECORD_END, Message, digest, verify_digest

DERIVED_SCHEMA = (
    "warc_type string, record_id string, refers_to string, target_uri string, warc_date string, http_status int, "
    "source_block_digest string, source_payload_digest string, source_digests_hold boolean, "
    "block_digest string, content_length long, record string, error string"
)
# Limit the decompressed payload size to guard against decompression bombs.
MAX_INFLATED_BYTES = 256 * 1024**2

_HTML_TYPES = ("text/html", "application/xhtml+xml")
_GZIP_MAGIC = b"\x1f\x8b"
_BATCH_BYTES = 4 * 1024**2


def derive_records(
    records: DataFrame,
    keep: Sequence[str] = (),
    max_inflated_bytes: int = MAX_INFLATED_BYTES,
) -> DataFrame:
    """Derive rows from the complete WARC records in `record`. Return the `keep` columns, then `DERIVED_SCHEMA`.

    Each response produces a `metadata` row, plus a `conversion` row if its payload is HTML or plain text, even if
    empty. Other record types are skipped. Source digests are copied as declared, or computed if missing;
    `source_digests_hold` indicates whether the declared digests are valid. IDs and dates are derived from the source,
    so reruns and duplicate rows produce byte-identical output.

    A null or malformed record produces one row with only `error` set. An undecodable payload produces a metadata
    row with an `error` and no conversion row. Columns not in `keep` are dropped, and passthrough columns whose names
    collide with derived columns are prefixed with `input_`.
    """
    derived_schema = StructType.fromDDL(DERIVED_SCHEMA)
    arrow_type = to_arrow_type(derived_schema)
    passthrough_cols = (
        records[name].alias(
            f"input_{name}" if name.lower() in derived_schema.names else name
        )
        for name in keep
    )
    sources = records.select(
        struct(*passthrough_cols, lit(0).alias("record")).alias("kept"),
        col("record").cast("binary"),
    )

    def derive_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            indexed_records = enumerate(batch["record"].to_pylist())
            rows = [
                (index, row)
                for index, record in indexed_records
                for row in _build_derived_rows(record or b"", max_inflated_bytes)
            ]
            if rows:
                indices, derived_rows = zip(*rows)
                yield pa.record_batch(
                    {
                        "kept": batch["kept"].take(list(indices)),
                        "made": pa.array(derived_rows, arrow_type),
                    }
                )

    results = sources.mapInArrow(
        derive_batches, sources.select("kept").schema.add("made", derived_schema)
    )
    passthrough_names = sources.schema["kept"].dataType.names[:-1]
    return results.select(
        *(col("kept")[name].alias(name) for name in passthrough_names), "made.*"
    )


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read plain or gzipped WARC files into one row per complete `record`, with its file `path`.

    Each file is read by a single task, so files should stay within the customary 1 GB. If a file is corrupt, its
    unreadable remainder is emitted as a final null record, which `derive_records` reports as an error.
    """
    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInArrow(_split_files, "path string, record binary")


def write_archives(derived_df: DataFrame, path: str) -> None:
    """Write the output of `derive_records` as gzipped WARC files, partitioned by record type."""
    # Strip the record terminator, since the writer appends it as the line separator.
    unterminated_record = left("record", length("record") - len(RECORD_END))
    output_df = derived_df.where(isnotnull("record")).select(
        "warc_type", unterminated_record.alias("record")
    )
    output_df.write.partitionBy("warc_type").text(
        path, compression="gzip", lineSep=RECORD_END.decode()
    )


def _build_derived_rows(data: bytes, max_inflated_bytes: int) -> list[dict]:
    try:
        source = warc_records.parse_record(data)
    except ValueError as exc:
        return [{"error": str(exc)}]
    if source.get("WARC-Type", "").lower() != "response":
        return []

    response_metadata = {}
    status = None
    text = None
    error = None
    payloads = [source.body]
    try:
        response = Message.parse(source.body)
        status = warc_records.parse_status_code(response)
        # Crawlers may compute the payload digest before or after removing the transfer encoding.
        payloads = [warc_records.get_entity_body(response), response.body]
        response_metadata |= {
            "Status-Line": response.first_line,
            "Headers": response.fields,
        }
        text = _extract_plain_text(response, response_metadata, max_inflated_bytes)
    except ValueError as exc:
        error = str(exc)

    block_digest = source.get("WARC-Block-Digest")
    payload_digest = source.get("WARC-Payload-Digest")
    payload_digest_valid = verify_digest(payload_digest, payloads[0]) or verify_digest(
        payload_digest, payloads[-1]
    )
    digest_checks = {verify_digest(block_digest, source.body), payload_digest_valid} - {
        None
    }
    common_fields = {
        "refers_to": source.get("WARC-Record-ID"),
        "target_uri": source.get("WARC-Target-URI"),
        "warc_date": source.get("WARC-Date"),
        "http_status": status,
        "source_block_digest": block_digest or digest(source.body),
        "source_payload_digest": payload_digest or digest(payloads[0]),
        "source_digests_hold": all(digest_checks) if digest_checks else None,
    }
    conversions = (
        []
        if text is None
        else [
            _build_derived_row(
                "conversion", "text/plain; charset=utf-8", text, common_fields
            )
        ]
    )
    envelope = {
        "Format": source.first_line,
        "WARC-Headers": source.fields,
        "Block-Digest": common_fields["source_block_digest"],
        "Payload-Digest": common_fields["source_payload_digest"],
        "Conversion-Record-ID": conversions[0]["record_id"] if conversions else None,
        "HTTP-Response": response_metadata,
    }
    metadata = _build_derived_row(
        "metadata", "application/json", json.dumps(envelope).encode(), common_fields
    )
    return [metadata | {"error": error}, *conversions]


def _extract_plain_text(
    response: Message, response_metadata: dict, max_inflated_bytes: int
) -> bytes | None:
    """Return the text of an HTML or plain-text response, or None. Add HTML metadata to `response_metadata` in place."""
    media_type = response.get("Content-Type", "").partition(";")[0].strip().lower()
    if media_type == "text/plain":
        return warc_records.decode_body(response, max_inflated_bytes).encode()
    if media_type in _HTML_TYPES or (
        not media_type and response.body.lstrip().startswith(b"<")
    ):
        page = parse_page(warc_records.decode_body(response, max_inflated_bytes))
        response_metadata["HTML"] = {
            "Title": page.title,
            "Metas": page.metas,
            "Links": page.links,
        }
        return page.text.encode()
    return None


def _build_derived_row(
    warc_type: str, content_type: str, block: bytes, common_fields: dict
) -> dict:
    record_id = f"<{uuid.uuid5(uuid.NAMESPACE_URL, common_fields['refers_to'] + warc_type).urn}>"
    headers = {
        "WARC-Type": warc_type,
        "WARC-Record-ID": record_id,
        "WARC-Date": common_fields["warc_date"],
        "WARC-Target-URI": common_fields["target_uri"],
        "WARC-Refers-To": common_fields["refers_to"],
        "WARC-Block-Digest": digest(block),
        "Content-Type": content_type,
    }
    return common_fields | {
        "warc_type": warc_type,
        "record_id": record_id,
        "block_digest": headers["WARC-Block-Digest"],
        "content_length": len(block),
        "record": warc_records.format_record(headers, block),
    }


def _split_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def build_batch(path: pa.Scalar, records: list) -> pa.RecordBatch:
        return pa.record_batch(
            {
                "path": pa.repeat(path, len(records)),
                "record": pa.array(records, pa.binary()),
            }
        )

    for batch in batches:
        for path, content in zip(batch["path"], batch["content"]):
            records, buffered_bytes = [], 0
            for record in _iter_records(content.as_py()):
                records.append(record)
                buffered_bytes += len(record or b"")
                if buffered_bytes >= _BATCH_BYTES:
                    yield build_batch(path, records)
                    records, buffered_bytes = [], 0
            yield build_batch(path, records)


def _iter_records(content: bytes) -> Iterator[bytes | None]:
    stream = (
        gzip.open(io.BytesIO(content))
        if content.startswith(_GZIP_MAGIC)
        else io.BytesIO(content)
    )
    header_lines = []
    try:
        while line := stream.readline():
            if line.strip():
                header_lines.append(line)
            elif header_lines:
                header, header_lines = b"".join([*header_lines, line]), []
                yield header + stream.read(
                    int(Message.parse(header).get("Content-Length", ""))
                ) + RECORD_END
        if header_lines:
            yield None
    except (ValueError, EOFError, OSError, OverflowError, zlib.error):
        yield None
