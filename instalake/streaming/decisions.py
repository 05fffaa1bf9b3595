"""Streaming lending decisions for requests and applications."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, struct, window
from pyspark.sql.streaming import StreamingQuery

from instalake.operators.decisions import (
    DEFAULT_POLICY,
    OUTCOME_COUNTS,
    Policy,
    financed,
    outcome_counts,
    with_outcomes,
)
from instalake.plans.lending.requests import DecisionOutputs, run_decisions
from instalake.sources.datasets import read_table, stream_table
from instalake.sources.tables import AppendTable, VersionedTable
from instalake.streaming.progress import Progress
from instalake.workspace import new_scratch_path

HOURLY_TOTAL_COLUMNS = (*OUTCOME_COUNTS.values(), "financed")
HOURLY_OUTCOMES_SCHEMA = ", ".join(
    [
        "hour_start timestamp_ntz",
        *(f"{name} bigint" for name in HOURLY_TOTAL_COLUMNS),
        "load_id string",
    ]
)


class Lookups(NamedTuple):
    """Reader functions for the blacklist and catalog lookup tables.

    A DataFrame caches its initial file listing, so a stream calls these for every micro-batch to pick up the
    current table contents.
    """

    blacklist: Callable[[], DataFrame]
    catalog: Callable[[], DataFrame]

    @classmethod
    def in_folder(cls, spark: SparkSession, data_dir: str) -> "Lookups":
        return cls(
            lambda: read_table(spark, data_dir, "blacklist"),
            lambda: read_table(spark, data_dir, "smartphones"),
        )


def start_request_decisions(
    requests: DataFrame,
    lookups: Lookups,
    outputs: DecisionOutputs,
    progress: Progress,
    policy: Policy = DEFAULT_POLICY,
) -> StreamingQuery:
    """Run the decision job on each micro-batch of raw requests."""

    def process_batch(batch: DataFrame, load_id: str) -> None:
        run_decisions(
            batch, lookups.blacklist(), lookups.catalog(), outputs, policy, load_id
        )

    outputs.log.create()
    return progress.start(requests, process_batch)


def start_application_decisions(
    applications: DataFrame,
    lookups: Lookups,
    decisions: AppendTable,
    progress: Progress,
    policy: Policy = DEFAULT_POLICY,
) -> StreamingQuery:
    """Append each parsed application with its outcome. Later changes to the lookups do not affect past decisions."""

    def process_batch(batch: DataFrame, load_id: str) -> None:
        decisions.append(
            with_outcomes(batch, lookups.blacklist(), lookups.catalog(), policy),
            load_id,
        )

    decisions.create()
    return progress.start(applications, process_batch)


def start_hourly_outcomes(
    applications: DataFrame,
    lookups: Lookups,
    hourly_outcomes: VersionedTable,
    progress: Progress,
    policy: Policy = DEFAULT_POLICY,
) -> StreamingQuery:
    """Incrementally update the outcome counts and financed amount for each clock hour.

    A streaming join could not split a skewed phone key, so each micro-batch is processed as a static DataFrame and its
    totals are added to the stored ones. Each hour records its last load id so that a replay is not double-counted.
    """

    def process_batch(batch: DataFrame, load_id: str) -> None:
        batch_totals = (
            with_outcomes(batch, lookups.blacklist(), lookups.catalog(), policy)
            .groupBy(window("received_at", "1 hour")["start"].alias("hour_start"))
            .agg(*outcome_counts(), financed())
        )
        stored_totals = hourly_outcomes.read().select(
            "hour_start", struct(*HOURLY_TOTAL_COLUMNS, "load_id").alias("stored")
        )
        pending = batch_totals.join(stored_totals, "hour_start", "left").where(
            ~col("stored.load_id").eqNullSafe(load_id)
        )
        updated_totals = {
            name: col(name) + coalesce(f"stored.{name}", lit(0))
            for name in HOURLY_TOTAL_COLUMNS
        }
        hourly_outcomes.upsert(
            pending.withColumns({**updated_totals, "load_id": lit(load_id)})
        )

    return progress.start(applications, process_batch)


def decide_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all available requests through the decision job and return the resulting audit log."""
    output_dir = new_scratch_path(spark, "decision-stream")
    outputs = DecisionOutputs.under(spark, output_dir)
    requests = stream_table(spark, data_dir, "api_requests")
    lookups = Lookups.in_folder(spark, data_dir)
    start_request_decisions(
        requests, lookups, outputs, Progress(f"{output_dir}/progress")
    ).awaitTermination()
    return outputs.log.read().select(
        "request_id", col("id").alias("log_id"), "url", "ctn", "result", "log_timestamp"
    )


def stream_outcome_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all applications into the hourly outcomes table and return it."""
    output_dir = new_scratch_path(spark, "hourly-outcomes")
    hourly_outcomes = VersionedTable(
        spark, f"{output_dir}/hours", HOURLY_OUTCOMES_SCHEMA, ["hour_start"]
    )
    applications = stream_table(spark, data_dir, "applications")
    lookups = Lookups.in_folder(spark, data_dir)
    start_hourly_outcomes(
        applications, lookups, hourly_outcomes, Progress(f"{output_dir}/progress")
    ).awaitTermination()
    return hourly_outcomes.read().drop("load_id")
