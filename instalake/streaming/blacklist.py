"""Streaming ingestion of the blacklist from its topic and from dump files."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    current_timestamp,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from instalake import schemas
from instalake.operators.messages import validate_messages, get_valid_entries
from instalake.operators.records import (
    DEFAULT_LAYOUT,
    ENTRY_COLUMNS,
    RecordLayout,
    decode_and_validate_records,
)
from instalake.operators.screening import (
    accepted,
    nullify_raw_columns_if_valid,
    rejected,
)
from instalake.operators.skew import repartition_if_small
from instalake.plans.blacklist.upkeep import copy_blacklist
from instalake.sources.datasets import stream_table
from instalake.sources.fixed_width import RECORDS_PER_RANGE, BinaryFiles, split_records
from instalake.sources.quarantine import Quarantine
from instalake.sources.tables import AppendTable, FolderTable, VersionedTable
from instalake.streaming.progress import Progress
from instalake.workspace import materialize, new_scratch_path

PHONE_STATES_SCHEMA = "phone string, messages bigint, first_listed timestamp_ntz, last_listed timestamp_ntz, latest_id bigint"
LOADED_RECORDS_SCHEMA = f"content_hash string, record_no bigint, {schemas.BLACKLIST}"
LOADED_FILES_SCHEMA = "content_hash string, file string, load_id string"


def start_ingest(
    messages: DataFrame,
    blacklist: AppendTable,
    quarantine: Quarantine,
    progress: Progress,
) -> StreamingQuery:
    """Append the entry of every valid message to the blacklist, including duplicates.

    Invalid messages go to the quarantine's 'ingest' stage with their partition and offset.
    """

    def process_batch(batch: DataFrame, load_id: str) -> None:
        validated = materialize(
            nullify_raw_columns_if_valid(
                validate_messages(repartition_if_small(batch)), *batch.columns
            )
        )
        quarantine.put(
            "ingest", rejected(validated).select(*batch.columns, "reason"), load_id
        )
        blacklist.append(accepted(validated), load_id)

    blacklist.create()
    return progress.start(messages, process_batch)


def start_distinct_ingest(
    messages: DataFrame,
    blacklist: AppendTable,
    quarantine: Quarantine,
    progress: Progress,
) -> StreamingQuery:
    """Like `start_ingest`, but deduplicate entries across batches, no matter how late a duplicate arrives.

    `dropDuplicates` would send all duplicates of an entry to one task, whereas an aggregation combines them before
    the shuffle. An entry is new if its first and last batch times are equal. Each invalid message forms its own group.
    """
    validated = validate_messages(messages)
    is_valid = isnull("reason")
    occurrences = validated.select(
        *(when(is_valid, col(name)).alias(name) for name in ENTRY_COLUMNS),
        when(~is_valid, struct(*messages.columns, "reason")).alias("invalid"),
        current_timestamp().alias("batch_time"),
    )
    deduplicated = occurrences.groupBy(*ENTRY_COLUMNS, "invalid").agg(
        (F.min("batch_time") == F.max("batch_time")).alias("is_new")
    )

    def process_batch(batch: DataFrame, load_id: str) -> None:
        new_rows = materialize(batch.where("is_new"))
        quarantine.put(
            "ingest", new_rows.where(isnotnull("invalid")).select("invalid.*"), load_id
        )
        blacklist.append(new_rows.where(isnull("invalid")), load_id)

    blacklist.create()
    return progress.start(deduplicated, process_batch, "update")


def start_phone_states(
    messages: DataFrame, states: VersionedTable, progress: Progress
) -> StreamingQuery:
    """Upsert one row per blacklisted phone. `latest_id` is determined by event time, not arrival order."""
    phone_states = (
        get_valid_entries(messages)
        .groupBy("phone")
        .agg(
            count("*").alias("messages"),
            F.min("datetime").alias("first_listed"),
            F.max("datetime").alias("last_listed"),
            F.max(struct("datetime", "id"))["id"].alias("latest_id"),
        )
    )
    return progress.start_upserts(phone_states, states)


def start_dump_loading(
    dumps: DataFrame,
    records: AppendTable,
    loaded_files: AppendTable,
    quarantine: Quarantine,
    progress: Progress,
    layout: RecordLayout = DEFAULT_LAYOUT,
    records_per_range: int = RECORDS_PER_RANGE,
) -> StreamingQuery:
    """Append the valid records of each incoming dump, skipping content that has already been loaded.

    `dumps` either comes from `stream_paths`, which supports files of any size, or has a `payload` column and a unique
    `file` name. `loaded_files` holds one row per distinct SHA-256 content hash. Duplicate files are detected by hash
    alone, so their payloads are neither decoded nor shuffled to a single task.
    """

    def process_batch(batch: DataFrame, load_id: str) -> None:
        files = BinaryFiles.in_batch(batch, records_per_range * layout.width)
        distinct_files = (
            files.digests().groupBy("content_hash").agg(F.min("file").alias("file"))
        )
        loaded_hashes = (
            loaded_files.read().where(col("load_id") != load_id).drop("file")
        )
        new_files = materialize(
            distinct_files.join(loaded_hashes, "content_hash", "left")
            .where(isnull("load_id"))
            .drop("load_id")
        )
        decoded = decode_and_validate_records(
            split_records(files.chunks(layout.width, new_files), layout.width), layout
        )
        validated = materialize(nullify_raw_columns_if_valid(decoded, "file", "record"))
        quarantine.put("decode", rejected(validated).drop(*ENTRY_COLUMNS), load_id)
        records.append(accepted(validated), load_id)
        loaded_files.append(new_files.withColumn("load_id", lit(load_id)), load_id)

    records.create()
    loaded_files.create()
    return progress.start(dumps, process_batch)


def start_topic_archiving(
    messages: DataFrame, archive: AppendTable, progress: Progress
) -> StreamingQuery:
    """Archive every raw message to preserve the topic's history beyond the broker's retention period."""
    archive.create()
    return progress.start(messages, archive.append)


def ingest_blacklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all available topic messages into a copy of the blacklist and return that table."""
    blacklist = copy_blacklist(spark, data_dir, new_scratch_path(spark, "blacklist"))
    return _drain_topic(spark, data_dir, start_ingest, blacklist)


def blacklist_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the blacklist in a new table, using only the topic."""
    blacklist = FolderTable(
        spark, new_scratch_path(spark, "blacklist"), schemas.BLACKLIST
    )
    return _drain_topic(spark, data_dir, start_ingest, blacklist)


def stream_blacklist_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all available topic messages into a new table of deduplicated entries."""
    blacklist = FolderTable(
        spark, new_scratch_path(spark, "blacklist"), schemas.BLACKLIST
    )
    return _drain_topic(spark, data_dir, start_distinct_ingest, blacklist)


def stream_phone_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate all available topic messages into a lookup table with one row per phone."""
    output_dir = new_scratch_path(spark, "phone-states")
    states = VersionedTable(
        spark, f"{output_dir}/phones", PHONE_STATES_SCHEMA, ["phone"]
    )
    messages = stream_table(spark, data_dir, "blacklist_topic")
    start_phone_states(
        messages, states, Progress(f"{output_dir}/progress")
    ).awaitTermination()
    return states.read()


def stream_dump_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all dumps, deduplicating them by content hash, and return the loaded records."""
    output_dir = new_scratch_path(spark, "dump-loading")
    records = FolderTable(spark, f"{output_dir}/records", LOADED_RECORDS_SCHEMA)
    start_dump_loading(
        stream_table(spark, data_dir, "blacklist_dumps").withColumn(
            "file", concat_ws("/", "dump_id", "file_name")
        ),
        records,
        FolderTable(spark, f"{output_dir}/files", LOADED_FILES_SCHEMA),
        Quarantine(spark, f"{output_dir}/quarantine"),
        Progress(f"{output_dir}/progress"),
    ).awaitTermination()
    return records.read()


def topic_drain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all available topic messages, starting from the earliest offsets, and return the archive."""
    output_dir = new_scratch_path(spark, "topic-copy")
    archive = FolderTable(spark, f"{output_dir}/messages", schemas.BLACKLIST_TOPIC)
    messages = stream_table(spark, data_dir, "blacklist_topic")
    start_topic_archiving(
        messages, archive, Progress(f"{output_dir}/progress")
    ).awaitTermination()
    return archive.read()


def _drain_topic(
    spark: SparkSession,
    data_dir: str,
    start_query: Callable[..., StreamingQuery],
    blacklist: AppendTable,
) -> DataFrame:
    output_dir = new_scratch_path(spark, "ingest")
    messages = stream_table(spark, data_dir, "blacklist_topic")
    quarantine = Quarantine(spark, f"{output_dir}/quarantine")
    progress = Progress(f"{output_dir}/progress")
    start_query(messages, blacklist, quarantine, progress).awaitTermination()
    return blacklist.read()
