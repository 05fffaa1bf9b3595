"""Streaming fraud alerts."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    timestamp_micros,
    unix_micros,
    window,
)
from pyspark.sql.streaming import StreamingQuery

from instalake.functions.times import epoch_micros, from_epoch_micros, interval_literal
from instalake.operators.decisions import REFUSED
from instalake.operators.joins import filter_by_time_spans
from instalake.operators.messages import get_valid_entries
from instalake.operators.periods import Periods
from instalake.operators.sequences import as_of_join
from instalake.sources.datasets import stream_table
from instalake.sources.history import HistoryTable
from instalake.sources.tables import VersionedTable
from instalake.streaming.progress import Progress
from instalake.workspace import materialize, new_scratch_path

REFUSAL_ALERTS_SCHEMA = (
    "ctn string, window_start timestamp_ntz, decisions bigint, refusals bigint"
)
LISTING_ALERTS_SCHEMA = "application_id bigint, ctn string, listed_at timestamp_ntz"

# A phone event is either an application or a blacklist listing. Listings have a null application_id.
PHONE_EVENTS_SCHEMA = "ctn string, time timestamp_ntz, application_id bigint"


def start_refusal_alerts(
    logs: DataFrame,
    alerts: VersionedTable,
    progress: Progress,
    min_refusals: int = 3,
    length: str = "1 hour",
    every: str = "15 minutes",
    forget_after: str | None = None,
) -> StreamingQuery:
    """Upsert one alert per phone and sliding window with at least `min_refusals` refusals.

    By default there is no watermark, so every window accepts late rows. Setting `forget_after` to a watermark delay
    such as '7 days' bounds the state, but drops rows that arrive later than that.
    """
    # Watermarks require a TIMESTAMP column, so treat the wall-clock time as UTC for windowing and convert it back.
    timestamped_logs = logs.where(isnotnull("ctn")).withColumn(
        "instant", timestamp_micros(epoch_micros(col("log_timestamp")))
    )
    window_counts = (
        (
            timestamped_logs.withWatermark("instant", forget_after)
            if forget_after
            else timestamped_logs
        )
        .groupBy("ctn", window("instant", length, every))
        .agg(
            count("*").alias("decisions"),
            count_if(col("result") == REFUSED).alias("refusals"),
        )
        .withColumn("window_start", from_epoch_micros(unix_micros("window.start")))
    )
    return progress.start_upserts(
        window_counts.where(col("refusals") >= min_refusals), alerts
    )


def get_phone_events_table(
    spark: SparkSession, path: str, partition_days: int = 15
) -> HistoryTable:
    """Return the event history table for listing alerts. Batches look back weeks, so partitions span many days."""
    return HistoryTable(spark, path, PHONE_EVENTS_SCHEMA, "time", partition_days)


def start_listing_alerts(
    applications: DataFrame,
    messages: DataFrame,
    events: HistoryTable,
    alerts: VersionedTable,
    progress: Progress,
    horizon: timedelta = timedelta(days=30),
) -> StreamingQuery:
    """Upsert one alert per application whose phone is blacklisted within `horizon` after it.

    Each alert holds the earliest such listing time. A stream-stream join would pair every application of a
    placeholder phone number with every listing of it. Instead, both streams are appended to `events` so that either
    side can arrive first, and each micro-batch recomputes only the phones and time ranges it can affect.
    """
    application_events = applications.where(isnotnull("ctn")).select(
        "ctn", col("received_at").alias("time"), "application_id"
    )
    listing_events = get_valid_entries(messages).select(
        col("phone").alias("ctn"), col("datetime").alias("time")
    )

    def process_batch(batch: DataFrame, load_id: str) -> None:
        new_events = events.append(batch, load_id)
        if not alerts.exists():
            alerts.replace(find_next_listings(events.read(), horizon))
            return
        since = col("time") - interval_literal(horizon)
        until = col("time") + interval_literal(horizon)
        # Also read gaps shorter than the horizon, or an application could miss a listing there and match a later one.
        history = events.read(
            Periods.covering(new_events, since, until, events.days, bridge=horizon)
        )
        time_spans = new_events.groupBy("ctn").agg(
            F.min(since).alias("since"), F.max(until).alias("until")
        )
        affected_events = filter_by_time_spans(history, time_spans, "ctn", "time")
        alerts.upsert(find_next_listings(affected_events, horizon))

    return progress.start(
        application_events.unionByName(listing_events, allowMissingColumns=True),
        process_batch,
    )


def find_next_listings(events: DataFrame, horizon: timedelta) -> DataFrame:
    """Match each application in `events` to its phone's first strictly later listing, keeping those within `horizon`."""
    is_listing = isnull("application_id")
    listings = (
        events.where(is_listing)
        .select("ctn", col("time").alias("listed_at"))
        .distinct()
    )
    # The as-of join looks backward, so negate the timestamps to find the next listing instead of the previous one.
    applied_at = col("time")
    listed_at = col("listed_at")
    negated_applied_at = -epoch_micros(applied_at)
    negated_listed_at = -epoch_micros(listed_at)
    matched = as_of_join(
        events.where(~is_listing),
        materialize(listings),
        ["ctn"],
        negated_applied_at,
        negated_listed_at,
        "application_id",
        strict=True,
    )
    return matched.where(listed_at <= applied_at + interval_literal(horizon)).select(
        "application_id", "ctn", "listed_at"
    )


def stream_velocity_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the audit log and return every one-hour sliding window in which a phone has three or more refusals."""
    output_dir = new_scratch_path(spark, "refusal-alerts")
    alerts = VersionedTable(
        spark, f"{output_dir}/alerts", REFUSAL_ALERTS_SCHEMA, ["ctn", "window_start"]
    )
    logs = stream_table(spark, data_dir, "decision_logs")
    start_refusal_alerts(
        logs, alerts, Progress(f"{output_dir}/progress")
    ).awaitTermination()
    return alerts.read()


def stream_listing_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream applications and the blacklist topic, and return applications whose phone was listed within 30 days."""
    output_dir = new_scratch_path(spark, "listing-alerts")
    alerts = VersionedTable(
        spark, f"{output_dir}/alerts", LISTING_ALERTS_SCHEMA, ["application_id"]
    )
    start_listing_alerts(
        stream_table(spark, data_dir, "applications"),
        stream_table(spark, data_dir, "blacklist_topic"),
        get_phone_events_table(spark, f"{output_dir}/events"),
        alerts,
        Progress(f"{output_dir}/progress"),
    ).awaitTermination()
    return alerts.read()
