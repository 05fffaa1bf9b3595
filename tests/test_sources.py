"""Tests for file sources, tables, topics and the scratch workspace."""

import csv
import random
from datetime import datetime
from pathlib import Path

import pytest
from hypothesis import given
from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, SparkRuntimeException
from pyspark.sql.functions import assert_true, spark_partition_id, substring_index

from instalake import schemas, workspace
from instalake.operators.screening import BLACKLIST_LIMITS, column_types
from instalake.session import configured
from instalake.sources.database import (
    SETTINGS_PREFIX,
    DatabaseTable,
    configured_database,
    embedded_database,
)
from instalake.sources.fixed_width import chunk_payloads, read_chunks, split_records
from instalake.sources.quarantine import Quarantine, RejectedRowsError
from instalake.sources.tables import FolderTable, VersionedTable
from instalake.sources.topics import FolderTopic, from_kafka_records, to_kafka_records
from tests.support import assert_same_rows, at, table

ENTRIES = [
    (1, "0012345 ", at(hours=1)),
    (2**31 - 1, "скрыт", datetime(2024, 3, 10, 2, 30)),
    (None, None, None),
    (-5, "", at()),
]
SMALL_SPLITS_CONF = {"spark.sql.files.maxPartitionBytes": "2000"}


def inject_failure(df):
    """Return the DataFrame with an assertion that fails at execution time."""
    return df.repartition(2).where(assert_true(spark_partition_id() < 0).isNull())


@pytest.fixture(params=["folder", "database"])
def blacklist(request, spark, tmp_path):
    if request.param == "folder":
        return FolderTable(spark, f"{tmp_path}/blacklist", schemas.BLACKLIST)
    return DatabaseTable(
        spark,
        embedded_database(spark),
        "blacklist",
        schemas.BLACKLIST,
        column_types(BLACKLIST_LIMITS),
    )


def test_jdbc_options_are_forwarded_and_read_partitions_are_balanced(spark):
    options = {
        "url": embedded_database(spark).url,
        "connections": "3",
        "driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver",
    }
    with configured(
        spark, {SETTINGS_PREFIX + name: value for name, value in options.items()}
    ):
        database = configured_database(spark)
    assert database.properties == {"driver": options["driver"]}
    ids = [(None,), *((i**7 - 5,) for i in range(300))]
    db_table = DatabaseTable(spark, database, "numbers", "id bigint")
    db_table.replace(table(spark, "id bigint", ids))
    assert_same_rows(db_table.read(), ids)
    assert [
        90 < size < 110
        for _, size in db_table.read().groupBy(spark_partition_id()).count().collect()
    ] == [True] * 3


def test_binary_files_of_any_size_are_split_into_records(spark, tmp_path):
    rng = random.Random(5)
    contents = {
        "empty": b"",
        "short": b"abc",
        "small": rng.randbytes(75),
        "large 100% #1": rng.randbytes(7 * 3000 + 6),
    }
    contents |= {
        "a+mark": b"\xef\xbb\xbf" + rng.randbytes(7 * 1200 + 3) + b"\x07",
        "zeros": bytes(7 * 1200 + 6),
    }
    for name, content in contents.items():
        (tmp_path / name).write_bytes(content)
    with configured(spark, SMALL_SPLITS_CONF):
        actual_df = split_records(
            read_chunks(spark, str(tmp_path), 7, records_per_range=1100), 7
        )
    expected = [
        (name, n, content[7 * n : 7 * n + 7])
        for name, content in contents.items()
        for n in range(len(content) // 7)
    ]
    assert_same_rows(
        actual_df.withColumn("file", substring_index("file", "/", -1)), expected
    )


def test_large_payload_is_distributed_across_partitions(spark):
    chunks_df = chunk_payloads(
        table(spark, "name string, payload binary", [("huge", bytes(200_000))]), width=2
    )
    partition_sizes = dict(
        split_records(chunks_df, 2).groupBy(spark_partition_id()).count().collect()
    )
    assert sum(partition_sizes.values()) == 100_000
    assert max(partition_sizes.values()) < 40_000


def test_missing_table_is_not_treated_as_empty(blacklist):
    with pytest.raises((AnalysisException, Py4JJavaError)):
        blacklist.read()
    blacklist.create()
    assert blacklist.read().count() == 0
    assert blacklist.highest("id") is None


def test_append_preserves_values_and_skips_duplicate_load_ids(spark, blacklist):
    entries_df = table(spark, schemas.BLACKLIST, ENTRIES)
    blacklist.append(entries_df.where("id = 1"))
    assert blacklist.highest("id") == 1
    blacklist.append(entries_df, "it's monday")
    blacklist.append(entries_df, "it's monday")
    assert_same_rows(blacklist.read(), ENTRIES + ENTRIES[:1])
    assert blacklist.highest("id") == blacklist.highest("id") == 2**31 - 1


def test_failed_append_commits_nothing_and_can_be_retried(spark, blacklist):
    entries_df = table(spark, schemas.BLACKLIST, ENTRIES)
    blacklist.create()
    with pytest.raises((SparkRuntimeException, Py4JJavaError)):
        blacklist.append(inject_failure(entries_df), "monday")
    assert blacklist.read().count() == 0
    blacklist.append(entries_df, "monday")
    assert_same_rows(blacklist.read(), ENTRIES)


def test_database_replace_is_atomic(spark):
    blacklist = DatabaseTable(
        spark,
        embedded_database(spark),
        "blacklist",
        schemas.BLACKLIST,
        column_types(BLACKLIST_LIMITS),
    )
    blacklist.replace(table(spark, schemas.BLACKLIST, ENTRIES))
    blacklist.replace(table(spark, schemas.BLACKLIST, ENTRIES[:2]))
    with pytest.raises(Py4JJavaError, match="truncation"):
        blacklist.replace(
            table(spark, schemas.BLACKLIST, [(1, "far too long a phone", None)])
        )
    assert_same_rows(blacklist.read(), ENTRIES[:2])


def test_rows_staged_twice_by_task_retry_are_deduplicated(spark, monkeypatch):
    blacklist = DatabaseTable(
        spark, embedded_database(spark), "blacklist", schemas.BLACKLIST
    )
    original_save = blacklist._save
    attempt_counts = iter([2])

    def save_with_retry(df, mode, **options):
        for _ in range(next(attempt_counts, 1) if mode == "append" else 1):
            original_save(df, mode, **options)

    monkeypatch.setattr(blacklist, "_save", save_with_retry)
    blacklist.append(table(spark, schemas.BLACKLIST, ENTRIES))
    assert_same_rows(blacklist.read(), ENTRIES)


def test_sql_injection_in_table_name_is_rejected(spark):
    with pytest.raises(ValueError):
        DatabaseTable(
            spark,
            embedded_database(spark),
            "logs; DROP TABLE blacklist",
            schemas.DECISION_LOGS,
        )


def test_upserts_merge_by_key_and_are_compacted_into_snapshots(spark, tmp_path):
    schema, rng, expected = "key string, value int", random.Random(2), {}
    versioned_table = VersionedTable(
        spark, str(tmp_path), schema, ["key"], changes_per_snapshot=3
    )
    assert versioned_table.read().count() == 0
    for value in range(9):
        upserted_keys, deleted_keys = (
            rng.sample([None, *"abcde"], 2) for _ in range(2)
        )
        versioned_table.upsert(
            table(spark, schema, [(key, value) for key in upserted_keys]),
            table(spark, "key string", zip(deleted_keys)),
        )
        expected = {
            key: old for key, old in expected.items() if key not in deleted_keys
        } | dict.fromkeys(upserted_keys, value)
        assert_same_rows(versioned_table.read(), expected.items())
    assert len(list(tmp_path.glob("snapshots/version=*"))) == 3


def test_failed_replace_leaves_previous_version_readable(spark, tmp_path):
    versioned_table = VersionedTable(spark, str(tmp_path), schemas.BLACKLIST)
    versioned_table.replace(table(spark, schemas.BLACKLIST, ENTRIES))
    with pytest.raises((SparkRuntimeException, Py4JJavaError)):
        versioned_table.replace(inject_failure(versioned_table.read()))
    assert_same_rows(versioned_table.read(), ENTRIES)


def test_strict_quarantine_stores_rejected_rows_and_raises(spark, tmp_path):
    quarantine = Quarantine(spark, str(tmp_path), strict=True)
    rejected_df = table(spark, "line int, reason string", [(3, "bad_id")])
    quarantine.put("decode", rejected_df.limit(0))
    with pytest.raises(RejectedRowsError):
        quarantine.put("publish", rejected_df)
    assert_same_rows(quarantine.summary(), [("publish", "bad_id", 1)])


def test_folder_topic_assigns_unique_partition_offset_pairs(spark, tmp_path):
    topic = FolderTopic(spark, str(tmp_path))
    messages_df = table(spark, "msg_key binary, msg_value binary", [(b"k", b"v")] * 9)
    for load_id in ("one", "two", "two"):
        topic.publish(messages_df, load_id)
    assert (
        topic.messages.read().count()
        == topic.messages.read()
        .select("topic_partition", "topic_offset")
        .distinct()
        .count()
        == 18
    )


def test_kafka_records_round_trip_through_topic_schema(spark):
    kafka_schema = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, timestampType int"
    messages_df = from_kafka_records(
        table(spark, kafka_schema, [(b"k", b"v", "blacklist", 3, 7, at(), 0)])
    )
    assert messages_df.dtypes == table(spark, schemas.BLACKLIST_TOPIC, []).dtypes
    assert to_kafka_records(messages_df).first().asDict() == {
        "key": b"k",
        "value": b"v",
    }


def test_materialize_writes_to_checkpoint_dir(spark, tmp_path, monkeypatch):
    original_get = spark.conf.get
    monkeypatch.setattr(
        spark.conf,
        "get",
        lambda name, *args: (
            str(tmp_path)
            if name == "spark.checkpoint.dir"
            else original_get(name, *args)
        ),
    )
    files = workspace.materialize(spark.range(3)).inputFiles()
    assert files and all(
        tmp_path in Path(file.removeprefix("file://")).parents for file in files
    )


def test_only_short_lived_results_are_removed(spark):
    long_lived_df = workspace.materialize(spark.range(3))
    with workspace.short_lived(spark):
        files = workspace.materialize(long_lived_df).inputFiles()
    assert files and not any(
        Path(file.removeprefix("file://")).exists() for file in files
    )
    assert workspace.materialize(long_lived_df).count() == 3


def test_scratch_path_requires_checkpoint_dir_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(spark.conf, "get", lambda name, default=None: default)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.new_scratch_path(spark, "table")
