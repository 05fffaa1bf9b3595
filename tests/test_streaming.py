"""Tests that streaming results are independent of batching, input order, restarts and failures.

Phone and identity numbers are synthetic.
"""

import hashlib
import json
import random
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from instalake import schemas
from instalake.operators.catalog import MODEL_KEYS
from instalake.operators.decisions import REFUSED
from instalake.operators.screening import BLACKLIST_LIMITS, column_types
from instalake.plans.lending.requests import DecisionOutputs
from instalake.session import configured
from instalake.sources.database import DatabaseTable, embedded_database
from instalake.sources.datasets import BATCH_BYTES_SETTING, stream_table
from instalake.sources.fixed_width import stream_paths
from instalake.sources.tables import FolderTable, VersionedTable
from instalake.streaming import alerts, blacklist, catalog, decisions, sessions, sql
from instalake.streaming.progress import Progress
from tests.awkward import pack_record
from tests.support import (
    make_arrow_table,
    assert_matches_sql,
    assert_same_rows,
    at,
    crashing,
    records,
    table,
)

MINUTES_PER_DAY = 24 * 60


class MicroBatchSource:
    """A file source that populates input directories with one file per micro-batch."""

    PARTS = 3

    def __init__(self, spark, source_dir: str, base_dir: Path):
        self.spark = spark
        self.source_dir = source_dir
        self.folder = base_dir
        self.progress = Progress(f"{base_dir}/progress")
        self._rows = {}

    def stream(self, table_name: str):
        (self.folder / f"{table_name}.parquet").mkdir(exist_ok=True)
        rows = records(self.source_dir, table_name)
        self._rows[table_name] = random.Random(4).sample(rows, len(rows))
        return stream_table(self.spark, str(self.folder), table_name)

    def deliver(self, table_name: str, rows: list) -> None:
        input_dir = self.folder / f"{table_name}.parquet"
        pq.write_table(
            make_arrow_table(schemas.TABLES[table_name], rows), input_dir / ".arriving"
        )
        (input_dir / ".arriving").rename(
            input_dir / f"{len(list(input_dir.iterdir()))}.parquet"
        )

    def run_with_interruptions(self, start, target, write_method: str) -> None:
        """Process a third of the rows, crash after writing the next third, recover, then restart with no new data."""
        for batch_index in range(self.PARTS):
            for table_name, rows in self._rows.items():
                self.deliver(table_name, rows[batch_index :: self.PARTS])
            if batch_index == 0:
                start().awaitTermination()
        with crashing(target, write_method), pytest.raises(
            StreamingQueryException, match="Crash"
        ):
            start().awaitTermination()
        start().awaitTermination()
        start().awaitTermination()


def application(minutes: int, iin: str = "1") -> dict:
    return {
        "application_id": minutes,
        "received_at": at(minutes=minutes),
        "iin": iin,
        "ctn": "5",
    }


def corrupt_history_files(history_dir: Path, column: str, timestamp: datetime) -> None:
    """Overwrite the Parquet files containing `timestamp` with invalid bytes so that reading them fails."""
    files = [
        path
        for path in history_dir.rglob("*.parquet")
        if timestamp in pq.ParquetFile(path).read()[column].to_pylist()
    ]
    assert files
    for path in files:
        path.write_bytes(b"not a table")


@pytest.fixture
def feed(spark, awkward_dir, tmp_path):
    with configured(spark, {BATCH_BYTES_SETTING: "1"}):
        yield MicroBatchSource(spark, awkward_dir, tmp_path)


@pytest.mark.parametrize(
    ("start", "expected"),
    [
        (blacklist.start_ingest, sql.TOPIC_ENTRIES),
        (blacklist.start_distinct_ingest, sql.DISTINCT_TOPIC_ENTRIES),
    ],
    ids=["all", "distinct"],
)
def test_ingest(spark, feed, quarantine, tmp_path, start, expected):
    messages_df = feed.stream("blacklist_topic")
    target = FolderTable(spark, f"{tmp_path}/target", schemas.BLACKLIST)
    feed.run_with_interruptions(
        lambda: start(messages_df, target, quarantine, feed.progress), target, "append"
    )
    assert_matches_sql(target.read(), expected, feed.source_dir)
    invalid_messages_sql = f"WITH {sql.MESSAGES} SELECT topic_partition, topic_offset, status AS reason FROM messages WHERE status <> 'ok'"
    assert_matches_sql(
        quarantine.read("ingest").select("topic_partition", "topic_offset", "reason"),
        invalid_messages_sql,
        feed.source_dir,
    )


def test_database_ingest_and_replay_without_checkpoint(
    spark, feed, quarantine, tmp_path
):
    messages_df = feed.stream("blacklist_topic")
    target = DatabaseTable(
        spark,
        embedded_database(spark),
        "blacklist",
        schemas.BLACKLIST,
        column_types(BLACKLIST_LIMITS),
    )
    feed.run_with_interruptions(
        lambda: blacklist.start_ingest(messages_df, target, quarantine, feed.progress),
        target,
        "append",
    )
    assert_matches_sql(target.read(), sql.TOPIC_ENTRIES, feed.source_dir)
    rows_before_replay = target.read().collect()
    blacklist.start_ingest(
        messages_df, target, quarantine, Progress(f"{tmp_path}/elsewhere")
    ).awaitTermination()
    assert_same_rows(target.read(), rows_before_replay * 2)


@pytest.mark.parametrize(
    ("source", "start", "schema", "keys", "expected"),
    [
        (
            "offers",
            catalog.start_running_catalog,
            catalog.RUNNING_CATALOG_SCHEMA,
            MODEL_KEYS,
            sql.RUNNING_CATALOG,
        ),
        (
            "blacklist_topic",
            blacklist.start_phone_states,
            blacklist.PHONE_STATES_SCHEMA,
            ["phone"],
            sql.PHONE_STATES,
        ),
        (
            "decision_logs",
            alerts.start_refusal_alerts,
            alerts.REFUSAL_ALERTS_SCHEMA,
            ["ctn", "window_start"],
            sql.REFUSAL_ALERTS,
        ),
    ],
    ids=["catalog", "phones", "refusals"],
)
def test_running_aggregates(
    spark, feed, tmp_path, source, start, schema, keys, expected
):
    stream_df = feed.stream(source)
    target = VersionedTable(spark, f"{tmp_path}/target", schema, keys)
    feed.run_with_interruptions(
        lambda: start(stream_df, target, feed.progress), target, "upsert"
    )
    assert_matches_sql(target.read(), expected, feed.source_dir)


def test_running_catalog_preserves_precision_across_batches(spark, feed, tmp_path):
    offers_df = feed.stream("offers")
    target = VersionedTable(
        spark, f"{tmp_path}/target", catalog.RUNNING_CATALOG_SCHEMA, MODEL_KEYS
    )
    for prices in (["1" + "0" * 40, "-0." + "0" * 40 + "1"], ["-1" + "0" * 40], ["40"]):
        feed.deliver(
            "offers", [(at(), "Acme One", price, None, None, None) for price in prices]
        )
    feed.deliver("offers", [(at(), "Acme Two", "5", None, None, None)])
    catalog.start_running_catalog(offers_df, target, feed.progress).awaitTermination()
    assert_same_rows(
        target.read(), [("Acme", "One", 4, 9, at()), ("Acme", "Two", 1, 5, at())]
    )


def test_refusal_alerts_evict_state_for_expired_windows(spark, feed, tmp_path):
    logs_df = feed.stream("decision_logs")
    target = VersionedTable(
        spark,
        f"{tmp_path}/alerts",
        alerts.REFUSAL_ALERTS_SCHEMA,
        ["ctn", "window_start"],
    )
    for day in (0, 30):
        feed.deliver(
            "decision_logs",
            [(day + n, "/decide", "5", REFUSED, at(days=day)) for n in range(3)],
        )
        query = alerts.start_refusal_alerts(
            logs_df, target, feed.progress, forget_after="7 days"
        )
        query.awaitTermination()
    assert target.read().count() == 8
    assert query.lastProgress["stateOperators"][0]["numRowsTotal"] == 4


@pytest.mark.parametrize("crash_after", ["records", "files"])
def test_dump_loading(spark, feed, quarantine, tmp_path, crash_after):
    dumps_df = feed.stream("blacklist_dumps").withColumnRenamed("dump_id", "file")
    tables = {
        "records": FolderTable(
            spark, f"{tmp_path}/records", blacklist.LOADED_RECORDS_SCHEMA
        ),
        "files": FolderTable(spark, f"{tmp_path}/files", blacklist.LOADED_FILES_SCHEMA),
    }
    feed.run_with_interruptions(
        lambda: blacklist.start_dump_loading(
            dumps_df, *tables.values(), quarantine, feed.progress
        ),
        tables[crash_after],
        "append",
    )
    assert_matches_sql(
        tables["records"].read(), sql.RECORDS_OF_DISTINCT_DUMPS, feed.source_dir
    )


def test_duplicate_file_with_different_name_is_skipped(spark, quarantine, tmp_path):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    records_table = FolderTable(
        spark, f"{tmp_path}/records", blacklist.LOADED_RECORDS_SCHEMA
    )
    files_table = FolderTable(spark, f"{tmp_path}/files", blacklist.LOADED_FILES_SCHEMA)
    stream_config = Progress(f"{tmp_path}/progress")
    for name in ("first.bin", "again.bin"):
        (input_dir / name).write_bytes(
            pack_record(7, b"5550000001", 2024, 3, 1, 0, 0, 0) * 2
        )
        blacklist.start_dump_loading(
            stream_paths(spark, str(input_dir)),
            records_table,
            files_table,
            quarantine,
            stream_config,
        ).awaitTermination()
    assert_same_rows(
        records_table.read().drop("content_hash"),
        [(i, 7, "5550000001", at()) for i in (0, 1)],
    )


def test_large_file_is_read_in_byte_ranges(spark, quarantine, tmp_path):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    packed_records = [
        pack_record(i, b"5550000001", 2024, 3, 1, 0, 0, 0) for i in range(300)
    ]
    large_dump = b"".join(packed_records) + b"cut"
    small_dump = packed_records[0]
    for name, content in {
        "large [1]+.bin": large_dump,
        "copy{a,b}.bin": large_dump,
        "small.bin": small_dump,
        "empty": b"",
    }.items():
        (input_dir / name).write_bytes(content)
    records_table = FolderTable(
        spark, f"{tmp_path}/records", blacklist.LOADED_RECORDS_SCHEMA
    )
    files_table = FolderTable(spark, f"{tmp_path}/files", blacklist.LOADED_FILES_SCHEMA)
    stream_config = Progress(f"{tmp_path}/progress")
    small_limits_conf = {
        "spark.sql.sources.binaryFile.maxLength": "1000",
        "spark.sql.files.maxPartitionBytes": "2k",
    }
    with configured(spark, small_limits_conf):
        dumps_df = stream_paths(spark, str(input_dir))
        blacklist.start_dump_loading(
            dumps_df,
            records_table,
            files_table,
            quarantine,
            stream_config,
            records_per_range=9,
        ).awaitTermination()
    expected = [
        (hashlib.sha256(content).hexdigest(), i, i, "5550000001", at())
        for content, record_count in ((large_dump, 300), (small_dump, 1))
        for i in range(record_count)
    ]
    assert_same_rows(records_table.read(), expected)


@pytest.mark.parametrize("crash_after", ["answers", "log"])
def test_request_decisions(spark, feed, tmp_path, crash_after):
    requests_df = feed.stream("api_requests")
    lookups = decisions.Lookups.in_folder(spark, feed.source_dir)
    outputs = DecisionOutputs.under(spark, str(tmp_path))
    feed.run_with_interruptions(
        lambda: decisions.start_request_decisions(
            requests_df, lookups, outputs, feed.progress
        ),
        getattr(outputs, crash_after),
        "append",
    )
    log_df = outputs.log.read()
    actual_df = log_df.select("request_id", "url", "ctn", "result", "log_timestamp")
    assert_matches_sql(
        actual_df,
        f"SELECT * EXCLUDE (log_id) FROM ({sql.LOGGED_REQUESTS})",
        feed.source_dir,
    )
    assert sorted(row.id for row in log_df.collect()) == list(
        range(1, outputs.answers.read().count() + 1)
    )


def test_hourly_outcomes(spark, feed, tmp_path):
    applications_df = feed.stream("applications")
    lookups = decisions.Lookups.in_folder(spark, feed.source_dir)
    target = VersionedTable(
        spark, f"{tmp_path}/hours", decisions.HOURLY_OUTCOMES_SCHEMA, ["hour_start"]
    )
    feed.run_with_interruptions(
        lambda: decisions.start_hourly_outcomes(
            applications_df, lookups, target, feed.progress
        ),
        target,
        "upsert",
    )
    assert_matches_sql(
        target.read().drop("load_id"), sql.HOURLY_OUTCOMES, feed.source_dir
    )


def test_listing_alerts(spark, feed, tmp_path):
    streams = feed.stream("applications"), feed.stream("blacklist_topic")
    events_table = alerts.get_phone_events_table(spark, f"{tmp_path}/events")
    target = VersionedTable(
        spark, f"{tmp_path}/alerts", alerts.LISTING_ALERTS_SCHEMA, ["application_id"]
    )
    feed.run_with_interruptions(
        lambda: alerts.start_listing_alerts(
            *streams, events_table, target, feed.progress
        ),
        events_table,
        "append",
    )
    assert_matches_sql(target.read(), sql.LISTING_ALERTS, feed.source_dir)


@pytest.fixture
def session_job(spark, feed, tmp_path):
    applications_df, (activity_table, target) = feed.stream(
        "applications"
    ), sessions.get_session_tables(spark, str(tmp_path))
    return (
        lambda: sessions.start_sessions(
            applications_df, activity_table, target, feed.progress
        ),
        target,
    )


def test_sessions(feed, session_job):
    start, target = session_job
    feed.run_with_interruptions(start, target, "upsert")
    assert_matches_sql(target.read(), sql.SESSIONS, feed.source_dir)


def test_late_application_merges_two_sessions(feed, session_job):
    start, target = session_job
    for minutes in ([0, 60, 200], [30]):
        feed.deliver("applications", [application(minute) for minute in minutes])
        start().awaitTermination()
    assert_same_rows(
        target.read(),
        [
            ("1", at(), at(minutes=60), 3, 0, 1),
            ("1", at(minutes=200), at(minutes=200), 1, 0, 1),
        ],
    )


def test_late_session_batch_prunes_unaffected_days(feed, session_job, tmp_path):
    start, target = session_job
    feed.deliver(
        "applications", [application(day * MINUTES_PER_DAY + 60) for day in (0, 10, 20)]
    )
    start().awaitTermination()
    corrupt_history_files(tmp_path / "activity", "received_at", at(days=10, minutes=60))
    feed.deliver(
        "applications", [application(day * MINUTES_PER_DAY + 70) for day in (0, 20)]
    )
    start().awaitTermination()
    expected = [(0, 70, 2), (10, 60, 1), (20, 70, 2)]
    assert_same_rows(
        target.read(),
        [
            ("1", at(days=day, minutes=60), at(days=day, minutes=end), n, 0, 1)
            for day, end, n in expected
        ],
    )


def test_partially_read_session_is_preserved(feed, session_job):
    start, target = session_job
    # Applicant 2's session makes the batch read day 1, which contains only half of one of applicant 1's sessions.
    overnight_events = [
        (MINUTES_PER_DAY - 5, "2"),
        (MINUTES_PER_DAY + 5, "2"),
        (2 * MINUTES_PER_DAY - 5, "1"),
        (2 * MINUTES_PER_DAY + 5, "1"),
        (MINUTES_PER_DAY - 35, "2"),
    ]
    for batch in (
        overnight_events,
        [(MINUTES_PER_DAY - 40, "2"), (60, "1"), (9 * MINUTES_PER_DAY + 60, "1")],
    ):
        feed.deliver("applications", [application(*event) for event in batch])
        start().awaitTermination()
    expected = [
        ("1", 60, 1),
        ("1", 2 * MINUTES_PER_DAY - 5, 2),
        ("1", 9 * MINUTES_PER_DAY + 60, 1),
        ("2", MINUTES_PER_DAY - 40, 4),
    ]
    actual_df = target.read().select("iin", "session_start", "applications")
    assert_same_rows(
        actual_df, [(iin, at(minutes=minute), count) for iin, minute, count in expected]
    )


def test_backfilled_listing_prunes_unaffected_periods(spark, feed, tmp_path):
    streams = feed.stream("applications"), feed.stream("blacklist_topic")
    events_table = alerts.get_phone_events_table(spark, f"{tmp_path}/events")
    target = VersionedTable(
        spark, f"{tmp_path}/alerts", alerts.LISTING_ALERTS_SCHEMA, ["application_id"]
    )
    feed.deliver(
        "applications", [application(day * MINUTES_PER_DAY) for day in (0, 150, 300)]
    )
    alerts.start_listing_alerts(
        *streams, events_table, target, feed.progress
    ).awaitTermination()
    corrupt_history_files(tmp_path / "events", "time", at(days=150))
    entries = (
        json.dumps({"id": 1, "phone": "5", "datetime": str(at(days=day))})
        for day in (1, 301)
    )
    feed.deliver(
        "blacklist_topic",
        [
            (0, offset, at(), None, entry.encode())
            for offset, entry in enumerate(entries)
        ],
    )
    alerts.start_listing_alerts(
        *streams, events_table, target, feed.progress
    ).awaitTermination()
    assert_same_rows(
        target.read(),
        [(0, "5", at(days=1)), (300 * MINUTES_PER_DAY, "5", at(days=301))],
    )


def test_running_stream_picks_up_new_blacklist_entries(spark, feed, tmp_path):
    blacklist_table = FolderTable(spark, f"{tmp_path}/entries", schemas.BLACKLIST)
    blacklist_table.create()
    lookups = decisions.Lookups(
        blacklist_table.read,
        lambda: table(spark, schemas.SMARTPHONES, [(0, "Acme", "One", 12)]),
    )
    target = FolderTable(
        spark, f"{tmp_path}/decisions", "application_id bigint, outcome string"
    )
    stream_config = Progress(feed.progress.path, poll_seconds=0.1)
    query = decisions.start_application_decisions(
        feed.stream("applications"), lookups, target, stream_config
    )
    try:
        for application_id in (1, 2):
            feed.deliver(
                "applications", [(application_id, at(), "5", "1", 0, 100.0, None)]
            )
            query.processAllAvailable()
            blacklist_table.append(table(spark, schemas.BLACKLIST, [(1, "5", None)]))
    finally:
        query.stop()
    assert_same_rows(target.read(), [(1, "approve"), (2, "blacklist")])
