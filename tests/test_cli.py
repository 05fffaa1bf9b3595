"""Test the six jobs chained through the CLI, from files to database tables. Phone numbers are synthetic."""

import json

import pyarrow.parquet as pq
import pytest

from instalake import cli, schemas
from instalake.sources.database import NoDatabaseError
from instalake.sources.topics import KafkaTopic
from tests.support import assert_same_rows, at


def test_publish_quarantines_only_the_truncated_line(spark, quarantine, tmp_path):
    valid_lines = [
        f'{entry_id},"5550000001","2024-01-01 00:00:00"' for entry_id in range(11)
    ]
    (tmp_path / "in.csv").write_text(
        "\r\n".join(["id,phone,datetime", valid_lines[0], '2,"55500', *valid_lines[1:]])
    )
    cli.main(
        [
            "publish",
            f"--entries={tmp_path}/in.csv",
            f"--topic={tmp_path}/topic",
            "--quarantine",
            quarantine.path,
        ],
        spark,
    )
    assert cli.open_topic(spark, f"{tmp_path}/topic").messages.read().count() == 11
    assert_same_rows(
        quarantine.read("publish").select("line_no", "malformed_line"),
        [(3, '2,"55500')],
    )


def test_named_query_writes_result(spark, awkward_dir, tmp_path):
    cli.main(
        ["query", "policy_grid", "--data", awkward_dir, "--output", f"{tmp_path}/grid"],
        spark,
    )
    assert spark.read.parquet(f"{tmp_path}/grid").count() == 25


def test_open_topic_parses_servers_and_topic_from_kafka_uri(spark):
    topic = cli.open_topic(spark, "kafka://one.example:9092,two.example:9092/blacklist")
    assert isinstance(topic, KafkaTopic)
    assert (topic.name, topic.options) == (
        "blacklist",
        {"kafka.bootstrap.servers": "one.example:9092,two.example:9092"},
    )


def test_database_table_requires_configured_database(spark):
    with pytest.raises(NoDatabaseError):
        cli.open_table(spark, "db:blacklist", schemas.BLACKLIST)
