"""Tests for batch job outputs and idempotency. Phone and identity numbers are synthetic."""

import json
import struct
from contextlib import suppress
from datetime import datetime
from pathlib import Path

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col

from instalake import schemas
from instalake.operators.bloom import FILTER_BYTES_SETTING
from instalake.operators.decisions import APPROVED
from instalake.operators.screening import accepted
from instalake.plans.blacklist import dumps, screening, upkeep
from instalake.plans.lending.audit_log import LogArchive
from instalake.plans.lending.requests import (
    PARSED_APPLICATIONS_SCHEMA,
    DecisionOutputs,
    append_to_log,
    run_decisions,
    run_request_parsing,
)
from instalake.session import configured
from instalake.sources.database import scratch_table
from instalake.sources.datasets import read_table, read_tables
from instalake.sources.tables import FolderTable, VersionedTable
from tests.awkward import pack_record
from tests.support import (
    Crash,
    assert_same_rows,
    at,
    crashing,
    read_csv_rows,
    spark_hypothesis_settings,
    get_query_plan,
    records,
    table,
)


def test_decoding_writes_valid_records_and_quarantines_invalid_ones(
    spark, quarantine, tmp_path
):
    valid_record = bytes.fromhex("00000102 35353530303030303031 e607 09 0e 0a 1e 05")
    february_30 = bytes.fromhex("ffffffff 35353530303030303031 e607 02 1e 00 00 00")
    (tmp_path / "dump.bin").write_bytes(
        february_30 + valid_record + b"\xff" * 4 + valid_record[4:] + b"xy"
    )
    run = dumps.run_decoding(
        dumps.read_dump_records(spark, f"{tmp_path}/dump.bin"),
        str(tmp_path),
        quarantine,
    )
    expected = [
        (entry_id, "5550000001", "2022-09-14 10:30:05")
        for entry_id in ("258", "4294967295")
    ]
    assert_same_rows(read_csv_rows(run.csv_path, ["id", "phone", "datetime"]), expected)
    assert_same_rows(
        quarantine.read("decode"),
        [(f"file:{tmp_path}/dump.bin", 0, february_30, "bad_time", "decode")],
    )


@spark_hypothesis_settings
@given(
    st.lists(
        st.builds(
            pack_record,
            st.integers(0, 2**32 - 1),
            st.binary(max_size=10) | st.text(max_size=10).map(str.encode),
            *(st.integers(0, max_value) for max_value in (10_001, 13, 32, 24, 60, 60)),
        ),
        min_size=100,
        max_size=150,
    )
)
def test_decoding_matches_struct_unpack(spark, generated_records):
    expected = []
    for index, record in enumerate(generated_records):
        entry_id, phone = struct.unpack(">I10s", record[:14])
        with suppress(ValueError):
            expected.append(
                (
                    index,
                    entry_id,
                    phone.decode(),
                    datetime(*struct.unpack("<H5B", record[14:])),
                )
            )
    decoded = dumps.decode_payload_records(
        table(spark, "payload binary", [(b"".join(generated_records),)])
    )
    assert_same_rows(accepted(decoded).drop("record"), expected)


@pytest.mark.parametrize("in_database", [False, True])
def test_compaction_is_idempotent(spark, awkward_dir, tmp_path, in_database):
    entries = read_table(spark, awkward_dir, "blacklist")
    if in_database:
        blacklist = scratch_table(spark, "blacklist", schemas.BLACKLIST)
    else:
        blacklist = VersionedTable(spark, str(tmp_path), schemas.BLACKLIST)
    blacklist.replace(entries)
    upkeep.run_compaction(blacklist)
    assert {row.copies for row in upkeep.run_compaction(blacklist).collect()} == {1}
    assert_same_rows(blacklist.read(), entries.distinct())


def test_backfill_is_idempotent(spark, awkward_dir, quarantine, tmp_path):
    blacklist = upkeep.copy_blacklist(spark, awkward_dir, f"{tmp_path}/blacklist")
    dump_records = dumps.read_stored_records(spark, awkward_dir)
    inserted = upkeep.run_backfill(dump_records, blacklist, quarantine)
    assert {row.reason for row in quarantine.summary().collect()} == {
        "bad_phone",
        "bad_time",
        "too_wide",
    }
    assert upkeep.run_backfill(dump_records, blacklist, quarantine).isEmpty()
    assert_same_rows(
        blacklist.read(), read_table(spark, awkward_dir, "blacklist").union(inserted)
    )


def test_unordered_log_ids_have_no_gaps_across_errors_and_repeated_loads(
    spark, tmp_path
):
    body = json.dumps(
        {
            "ctn": "5020000002",
            "iin": "1",
            "smartphoneID": 0,
            "income": 50001,
            "creationDate": "",
        }
    )
    request_rows = [
        (n, "/decide", at(seconds=n), body if n % 3 else None) for n in range(90)
    ]
    requests = table(spark, schemas.API_REQUESTS, request_rows)
    blacklist = table(spark, schemas.BLACKLIST, [])
    catalog = table(spark, schemas.SMARTPHONES, [(0, "Acme", "One", 120000)])
    outputs = DecisionOutputs.under(spark, str(tmp_path), ids_by_arrival=False)
    for load_id in ("one", "two", "one"):
        run_decisions(requests, blacklist, catalog, outputs, load_id=load_id)
    log_rows = sorted(outputs.log.read().select("id", "request_id").collect())
    assert [row.id for row in log_rows] == list(range(1, 121))
    for load_rows in (log_rows[:60], log_rows[60:]):
        assert sorted(row.request_id for row in load_rows) == [
            n for n in range(90) if n % 3
        ]


def test_archive_loads_late_arriving_rows_and_recovers_from_partial_load(
    spark, awkward_dir, tmp_path
):
    logs = read_table(spark, awkward_dir, "decision_logs")
    archive = LogArchive(spark, str(tmp_path))
    dated_logs = logs.withColumn("log_date", col("log_timestamp").cast("date"))
    archive.load(logs.where("id < 300"))
    with crashing(DataFrameWriter, "parquet"), pytest.raises(Crash):
        archive.load(logs.where("id > 500 and id % 2 = 0"))
    # Simulate a killed Spark application: leave output from a finished task whose job was never committed.
    dated_logs.where("id > 850").write.partitionBy("log_date").parquet(
        f"{tmp_path}/_temporary/0/task_0_0000_m_000099"
    )
    archive.load(logs, loads=2)
    files = set(tmp_path.rglob("*.parquet"))
    archive.load(logs)
    assert set(tmp_path.rglob("*.parquet")) == files
    assert_same_rows(spark.read.parquet(str(tmp_path)), dated_logs)


def test_prescreen_filter_is_compact_and_has_no_false_negatives(
    spark, any_dir, tmp_path
):
    blacklisted = {row["phone"] for row in records(any_dir, "blacklist")} - {None}
    phones = {
        row["application_id"]: row["ctn"] for row in records(any_dir, "applications")
    }
    results = screening.blacklist_prescreen(spark, any_dir).collect()
    flagged, cleared = (
        {phones[app_id] for app_id, flag in results if flag is value}
        for value in (True, False)
    )
    assert len(results) == len(phones) and None in cleared
    assert not cleared & blacklisted and not cleared & flagged
    assert len(flagged - blacklisted) <= 0.02 * len(cleared) + 3

    screening.run_summary_publishing(
        read_table(spark, any_dir, "blacklist"), str(tmp_path)
    )
    assert (
        sum(path.stat().st_size for path in Path(tmp_path).rglob("*") if path.is_file())
        <= 4 * len(blacklisted) + 4096
    )


def test_prescreen_raises_when_summary_is_missing(spark, awkward_dir, tmp_path):
    with pytest.raises(FileNotFoundError):
        screening.prescreen(
            read_table(spark, awkward_dir, "applications"), str(tmp_path)
        )


@pytest.mark.parametrize("in_database", [False, True])
def test_repeated_load_returns_existing_log_ids(spark, tmp_path, in_database):
    log = FolderTable(spark, str(tmp_path), schemas.DECISION_LOGS)
    log = scratch_table(spark, "logs", log.schema) if in_database else log
    schema = "request_id bigint, url string, ctn string, result string, received_at timestamp_ntz"
    decisions = table(spark, schema, [(7, "/decide", "5", APPROVED, at())])
    assert [
        append_to_log(decisions, log, load_id).first().id
        for load_id in ("one", "two", "one")
    ] == [1, 2, 1]
    assert log.read().count() == 2


def test_parsing_writes_typed_rows_and_quarantines_malformed_requests(
    spark, quarantine, tmp_path
):
    body = json.dumps(
        {"ctn": "05", "iin": 1, "smartphoneID": "3", "income": 2.5, "creationDate": "x"}
    )
    requests = [(1, "/decide", at(), body), (2, "/decide", at(), body[:-1])]
    parsed_table = FolderTable(spark, f"{tmp_path}/typed", PARSED_APPLICATIONS_SCHEMA)
    run_request_parsing(
        table(spark, schemas.API_REQUESTS, requests), parsed_table, quarantine
    )
    assert_same_rows(parsed_table.read(), [(1, at(), "05", "1", 3, 2.5, "x")])
    assert_same_rows(quarantine.read("parse"), [(*requests[1], "bad_request", "parse")])


def test_prescreen_shuffles_applications_only_when_filter_exceeds_size_limit(
    spark, data_dir, as_if_huge, tmp_path
):
    applications, blacklist = read_tables(spark, data_dir, "applications", "blacklist")
    screening.run_summary_publishing(blacklist, str(tmp_path))
    within_limit = screening.prescreen(applications, str(tmp_path))
    with configured(spark, {FILTER_BYTES_SETTING: "8"}):
        over_limit = screening.prescreen(applications, str(tmp_path))
    assert "hashpartitioning" not in get_query_plan(
        within_limit
    ) and "hashpartitioning" in get_query_plan(over_limit)
    assert_same_rows(
        *(
            df.select("application_id", "maybe_listed")
            for df in (within_limit, over_limit)
        )
    )
