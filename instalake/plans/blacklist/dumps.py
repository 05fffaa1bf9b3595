"""The decoding job, which converts binary blacklist dumps to the blacklist CSV."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    length,
    lit,
    when,
)

from instalake.operators.messages import KEY_BYTES
from instalake.operators.records import (
    DEFAULT_LAYOUT,
    ENTRY_COLUMNS,
    RecordLayout,
    validate_csv_fields,
    decode_and_validate_records,
)
from instalake.operators.screening import (
    BLACKLIST_LIMITS,
    accepted,
    exceeds_limits,
    first_matching_condition,
    nullify_raw_columns_if_valid,
    rejected,
)
from instalake.sources import csv_files
from instalake.sources.datasets import read_table
from instalake.sources.fixed_width import chunk_payloads, read_chunks, split_records
from instalake.sources.quarantine import Quarantine
from instalake.workspace import materialize, new_scratch_path

AUDIT_STATUSES = ("bad_phone", "bad_time", "over_column", "over_key", "loadable")


class DecodingResult(NamedTuple):
    """The valid entries from one run and the CSV directory they were written to."""

    entries: DataFrame
    csv_path: str


def read_dump_records(
    spark: SparkSession, path: str, layout: RecordLayout = DEFAULT_LAYOUT
) -> DataFrame:
    """Read, decode and validate the records in the dump files at `path`. The files can be of any size."""
    return decode_and_validate_records(
        split_records(read_chunks(spark, path, layout.width), layout.width), layout
    )


def decode_payload_records(
    dumps: DataFrame, layout: RecordLayout = DEFAULT_LAYOUT
) -> DataFrame:
    """Decode and validate the records in each dump's `payload` column, preserving the dump's other columns."""
    return decode_and_validate_records(
        split_records(chunk_payloads(dumps, layout.width), layout.width), layout
    )


def read_stored_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read, decode and validate the dump records in `data_dir`, keeping each record's raw bytes."""
    return decode_payload_records(
        read_table(spark, data_dir, "blacklist_dumps").drop("modified_at")
    )


def run_decoding(
    records: DataFrame,
    output_dir: str,
    quarantine: Quarantine,
    load_id: str | None = None,
) -> DecodingResult:
    """Write the valid `records` to a new CSV directory in `output_dir`.

    Invalid records do not fail the job: they are quarantined under the 'decode' stage with their source file,
    position and raw bytes.
    """
    records = materialize(nullify_raw_columns_if_valid(records, "record"))
    quarantine.put("decode", rejected(records).drop(*ENTRY_COLUMNS), load_id)
    entries = accepted(records).drop("record")
    return DecodingResult(entries, csv_files.write_blacklist(entries, output_dir))


def audit_dumps(
    dumps: DataFrame, layout: RecordLayout = DEFAULT_LAYOUT, key_bytes: int = KEY_BYTES
) -> DataFrame:
    """Return each dump's complete record count, trailing bytes, time range and counts for each of `AUDIT_STATUSES`."""
    files = dumps.select(
        "dump_id", (length("payload") % layout.width).alias("tail_bytes"), "payload"
    )
    records = split_records(
        chunk_payloads(files, layout.width), layout.width, keep_empty_files=True
    )
    load_status = first_matching_condition(
        over_column=exceeds_limits(BLACKLIST_LIMITS, "id"),
        over_key=col("id") >= 256**key_bytes,
        loadable=lit(True),
    )
    classified = decode_and_validate_records(records, layout).withColumns(
        {
            "verdict": when(isnotnull("record_no"), coalesce("reason", load_status)),
            "valid_time": when(isnull("reason"), col("datetime")),
        }
    )
    return classified.groupBy("dump_id").agg(
        count("record_no").alias("records"),
        F.max("tail_bytes").alias("tail_bytes"),
        *(
            count_if(col("verdict") == status).alias(status)
            for status in AUDIT_STATUSES
        ),
        F.min("valid_time").alias("earliest"),
        F.max("valid_time").alias("latest"),
    )


def decode_blacklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the decoding job on all dumps and return the written entries with their dump id and record number."""
    return _decode_stored_dumps(spark, data_dir).entries.select(
        "dump_id", "record_no", *ENTRY_COLUMNS
    )


def blacklist_csv_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the decoding job and read its CSV back as raw string fields."""
    return csv_files.read_blacklist(
        spark, _decode_stored_dumps(spark, data_dir).csv_path
    ).select(*ENTRY_COLUMNS)


def blacklist_csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the decoding job and read its CSV back as typed entries."""
    fields = csv_files.read_blacklist(
        spark, _decode_stored_dumps(spark, data_dir).csv_path
    )
    return accepted(validate_csv_fields(fields)).select(*ENTRY_COLUMNS)


def decode_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every dump record with the fields that could be decoded and its rejection reason, if any."""
    return read_stored_records(spark, data_dir).select(
        "dump_id", "record_no", *ENTRY_COLUMNS, "reason"
    )


def dump_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit all dumps in `data_dir`, accounting for every record and trailing byte."""
    return audit_dumps(read_table(spark, data_dir, "blacklist_dumps"))


def _decode_stored_dumps(spark: SparkSession, data_dir: str) -> DecodingResult:
    output_dir = new_scratch_path(spark, "decoding")
    return run_decoding(
        read_stored_records(spark, data_dir),
        output_dir,
        Quarantine(spark, f"{output_dir}/quarantine"),
    )
