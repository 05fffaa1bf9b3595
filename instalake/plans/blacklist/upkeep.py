"""Blacklist table maintenance: deduplicating replayed rows and backfilling missing ones."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, coalesce, col, count, lit

from instalake import schemas
from instalake.operators.records import ENTRY_COLUMNS
from instalake.operators.screening import (
    BLACKLIST_LIMITS,
    accepted,
    exceeds_limits,
    first_matching_condition,
    nullify_raw_columns_if_valid,
    rejected,
)
from instalake.plans.blacklist.dumps import read_stored_records
from instalake.sources.database import DatabaseTable
from instalake.sources.datasets import read_table
from instalake.sources.quarantine import Quarantine
from instalake.sources.tables import AppendTable, FolderTable, VersionedTable
from instalake.workspace import materialize, new_scratch_path


def run_compaction(blacklist: VersionedTable | DatabaseTable) -> DataFrame:
    """Deduplicate the table and return its distinct rows with their original counts in `copies`."""
    entries = materialize(
        blacklist.read().groupBy(*ENTRY_COLUMNS).agg(count("*").alias("copies"))
    )
    blacklist.replace(entries)
    return entries


def run_backfill(
    records: DataFrame, blacklist: AppendTable, quarantine: Quarantine
) -> DataFrame:
    """Insert and return the distinct entries in the validated dump `records` that are missing from the table.

    Invalid records and those that exceed the table's column limits are quarantined under the 'backfill' stage.
    """
    reason = coalesce(
        "reason", first_matching_condition(too_wide=exceeds_limits(BLACKLIST_LIMITS))
    )
    records = materialize(
        nullify_raw_columns_if_valid(
            records.withColumn("reason", reason), "record_no", "record"
        )
    )
    quarantine.put("backfill", rejected(records).drop(*ENTRY_COLUMNS))
    incoming = accepted(records).select(*ENTRY_COLUMNS, lit(False).alias("stored"))
    combined = incoming.unionByName(blacklist.read().withColumn("stored", lit(True)))
    entries = combined.groupBy(*ENTRY_COLUMNS).agg(bool_or("stored").alias("stored"))
    missing = materialize(entries.where(~col("stored")).drop("stored"))
    blacklist.append(missing)
    return missing


def blacklist_compact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate a copy of the blacklist."""
    blacklist = VersionedTable(
        spark, new_scratch_path(spark, "blacklist"), schemas.BLACKLIST
    )
    blacklist.replace(read_table(spark, data_dir, "blacklist"))
    return run_compaction(blacklist)


def blacklist_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a copy of the blacklist from all dumps."""
    output_dir = new_scratch_path(spark, "backfill")
    blacklist = copy_blacklist(spark, data_dir, f"{output_dir}/blacklist")
    return run_backfill(
        read_stored_records(spark, data_dir),
        blacklist,
        Quarantine(spark, f"{output_dir}/quarantine"),
    )


def copy_blacklist(spark: SparkSession, data_dir: str, path: str) -> FolderTable:
    """Create a table at `path`, seeded with the blacklist from `data_dir`."""
    blacklist = FolderTable(spark, path, schemas.BLACKLIST)
    blacklist.append(read_table(spark, data_dir, "blacklist"), "initial")
    return blacklist
