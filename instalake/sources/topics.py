"""Message topics backed by Kafka or, without a broker, by a folder. Both use the `schemas.BLACKLIST_TOPIC` schema."""

from collections.abc import Mapping
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, localtimestamp, spark_partition_id

from instalake import schemas
from instalake.operators.numbering import ROW_BITS, row_index_in_partition
from instalake.sources.datasets import stream_parquet
from instalake.sources.tables import FolderTable


class Topic(Protocol):
    """A log of keyed binary messages."""

    def publish(self, messages: DataFrame, load_id: str | None = None) -> None:
        """Append one message per row, using the `msg_key` and `msg_value` columns."""

    def stream(self) -> DataFrame:
        """Stream all messages, starting from the earliest offset."""


class FolderTopic:
    """A topic stored as Parquet files. Publishing is atomic and is skipped if `load_id` is already committed."""

    def __init__(self, spark: SparkSession, path: str):
        self.messages = FolderTable(spark, path, schemas.BLACKLIST_TOPIC)

    def publish(self, messages: DataFrame, load_id: str | None = None) -> None:
        """Append messages, mapping each Spark partition to a topic partition. Each load gets its own offset range."""
        base_offset = len(self.messages.loads()) << ROW_BITS
        metadata_columns = {
            "topic_partition": spark_partition_id(),
            "topic_offset": base_offset + row_index_in_partition(),
            "sent_at": localtimestamp(),
        }
        self.messages.append(messages.withColumns(metadata_columns), load_id)

    def stream(self) -> DataFrame:
        self.messages.create()
        return stream_parquet(
            self.messages.spark, self.messages.folder.path, schemas.BLACKLIST_TOPIC
        )


class KafkaTopic:
    """A Kafka topic. Requires the `spark-sql-kafka` package; `options` are passed through to the connector.

    Delivery is at-least-once, so a retried task may publish duplicates and `load_id` has no effect.
    """

    def __init__(
        self,
        spark: SparkSession,
        servers: str,
        name: str = "blacklist",
        options: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        self.name = name
        self.options = {"kafka.bootstrap.servers": servers, **(options or {})}

    def publish(self, messages: DataFrame, load_id: str | None = None) -> None:
        to_kafka_records(messages).write.format("kafka").options(**self.options).option(
            "topic", self.name
        ).save()

    def stream(self) -> DataFrame:
        options = {
            "subscribe": self.name,
            "startingOffsets": "earliest",
            **self.options,
        }
        return from_kafka_records(
            self.spark.readStream.format("kafka").options(**options).load()
        )


def to_kafka_records(messages: DataFrame) -> DataFrame:
    """Convert messages to the `key` and `value` columns that the Kafka sink expects."""
    return messages.select(col("msg_key").alias("key"), col("msg_value").alias("value"))


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka source records to the topic message schema."""
    return records.select(
        col("partition").cast("bigint").alias("topic_partition"),
        col("offset").alias("topic_offset"),
        col("timestamp").cast("timestamp_ntz").alias("sent_at"),
        col("key").alias("msg_key"),
        col("value").alias("msg_value"),
    )
