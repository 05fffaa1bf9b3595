"""The publishing job, which produces one keyed message per record in the blacklist CSV."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnull, lit

from instalake.functions.binary import to_hex
from instalake.functions.times import format_time, parse_time
from instalake.operators.messages import KEY_BYTES, with_messages
from instalake.operators.records import ENTRY_COLUMNS, validate_csv_fields
from instalake.operators.screening import (
    accepted,
    nullify_raw_columns_if_valid,
    rejected,
)
from instalake.operators.skew import repartition_if_small
from instalake.sources.csv_files import split_blacklist_lines
from instalake.sources.datasets import read_table
from instalake.sources.quarantine import Quarantine
from instalake.sources.topics import FolderTopic, Topic
from instalake.workspace import materialize, new_scratch_path


def run_publishing(
    csv_fields: DataFrame,
    topic: Topic,
    quarantine: Quarantine,
    key_bytes: int = KEY_BYTES,
    load_id: str | None = None,
) -> DataFrame:
    """Publish all valid records, including duplicates, and return them with their messages.

    `csv_fields` comes from one of the blacklist readers in `csv_files`. Malformed records and those whose id does not
    fit the key are quarantined under the 'publish' stage with their raw text.
    """
    records = materialize(_encode(csv_fields, key_bytes))
    quarantine.put(
        "publish",
        rejected(records).drop(*ENTRY_COLUMNS, "msg_key", "msg_value"),
        load_id,
    )
    published = accepted(records).drop("as_written", "malformed_line")
    topic.publish(published, load_id)
    return published


def publish_blacklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the publishing job on all pending lines and return each published line's message and fields."""
    _, published = _publish_pending_lines(spark, data_dir)
    datetime = format_time(col("datetime")).alias("datetime")
    return published.select(
        "file_id", "line_no", *_message_as_text(), "id", "phone", datetime
    )


def topic_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the publishing job and read the messages back from the topic."""
    topic, _ = _publish_pending_lines(spark, data_dir)
    return topic.messages.read().select(*_message_as_text())


def encode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the publishing job and return each pending line with its message or rejection reason."""
    return _encode(_read_pending_fields(spark, data_dir)).select(
        "file_id", "line_no", *_message_as_text(), "reason"
    )


def timestamp_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the timestamp of each well-formed pending line: raw, parsed and formatted for publishing."""
    parsed_time = parse_time(col("datetime"), padded=False)
    fields = _read_pending_fields(spark, data_dir).where(isnull("malformed_line"))
    raw_time = coalesce("datetime", lit("")).alias("written")
    return fields.select(
        "file_id",
        "line_no",
        raw_time,
        parsed_time.alias("parsed"),
        format_time(parsed_time).alias("formatted"),
    )


def _encode(csv_fields: DataFrame, key_bytes: int = KEY_BYTES) -> DataFrame:
    """Encode valid records as messages and keep the raw text of invalid ones."""
    return nullify_raw_columns_if_valid(
        with_messages(validate_csv_fields(csv_fields), key_bytes), "as_written"
    )


def _read_pending_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    return split_blacklist_lines(
        repartition_if_small(read_table(spark, data_dir, "blacklist_lines"))
    )


def _publish_pending_lines(
    spark: SparkSession, data_dir: str
) -> tuple[FolderTopic, DataFrame]:
    output_dir = new_scratch_path(spark, "publishing")
    topic = FolderTopic(spark, f"{output_dir}/topic")
    return topic, run_publishing(
        _read_pending_fields(spark, data_dir),
        topic,
        Quarantine(spark, f"{output_dir}/quarantine"),
    )


def _message_as_text() -> list[Column]:
    return [
        to_hex(col("msg_key")).alias("key_hex"),
        col("msg_value").cast("string").alias("value_json"),
    ]
