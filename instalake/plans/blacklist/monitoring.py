"""Health checks for the blacklist topic and reconciliation against the blacklist table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct, count_if, lit

from instalake.operators.messages import validate_messages, get_valid_entries
from instalake.operators.records import ENTRY_COLUMNS
from instalake.operators.screening import first_matching_condition
from instalake.operators.sequences import OrderedGroups, max_before
from instalake.operators.skew import repartition_if_small
from instalake.sources.datasets import read_table, read_tables


def reconcile(messages: DataFrame, blacklist: DataFrame) -> DataFrame:
    """Return the entries whose counts differ between the topic's valid messages and the table."""
    entries = get_valid_entries(repartition_if_small(messages)).withColumn(
        "is_message", lit(True)
    )
    entries = entries.unionByName(blacklist.withColumn("is_message", lit(False)))
    counts = entries.groupBy(*ENTRY_COLUMNS).agg(
        count_if("is_message").alias("in_topic"),
        count_if(~col("is_message")).alias("in_table"),
    )
    topic_count = col("in_topic")
    table_count = col("in_table")
    mismatch_type = first_matching_condition(
        not_loaded=table_count == 0,
        not_in_topic=topic_count == 0,
        extra_copies=table_count > topic_count,
        fewer_copies=table_count < topic_count,
    )
    return counts.where(topic_count != table_count).withColumn("finding", mismatch_type)


def check_partitions(messages: DataFrame) -> DataFrame:
    """Count missing offsets, out-of-order timestamps and byte-identical duplicate values per topic partition."""
    offset = col("topic_offset")
    ordered = OrderedGroups.of(messages, ["topic_partition"], ["topic_offset"]).fold(
        previous_offset=max_before(offset), latest_sent=max_before(col("sent_at"))
    )
    partition_stats = ordered.rows.groupBy("topic_partition").agg(
        count("*").alias("messages"),
        F.min(offset).alias("first_offset"),
        F.max(offset).alias("last_offset"),
        (F.max(offset) - F.min(offset) - count("*") + 1).alias("missing_offsets"),
        count_if(offset > col("previous_offset") + 1).alias("gaps"),
        count_if(col("sent_at") < col("latest_sent")).alias("out_of_order"),
    )
    duplicate_counts = messages.groupBy("topic_partition").agg(
        (count("msg_value") - count_distinct("msg_value")).alias("resent")
    )
    return partition_stats.join(duplicate_counts, "topic_partition")


def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each message's decoded key and entry, its validation status, and whether the key matches the id."""
    return validate_messages(
        repartition_if_small(read_table(spark, data_dir, "blacklist_topic"))
    ).select(
        "topic_partition",
        "topic_offset",
        "key_id",
        *ENTRY_COLUMNS,
        coalesce("reason", lit("ok")).alias("status"),
        coalesce(col("key_id") == col("id"), lit(False)).alias("key_matches"),
    )


def blacklist_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the entries that were lost, duplicated or altered between the topic and the table."""
    return reconcile(*read_tables(spark, data_dir, "blacklist_topic", "blacklist"))


def topic_partition_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return health metrics for each partition of the blacklist topic."""
    return check_partitions(read_table(spark, data_dir, "blacklist_topic"))
