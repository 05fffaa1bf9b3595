"""Sessionization: group each applicant's applications into shopping sessions separated by an inactivity gap.

Spark's `session_window` keeps an applicant's state in one task and requires a watermark, which drops late rows.
Instead, applications are appended to a history table partitioned by day, and each micro-batch rebuilds only the
affected sessions.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    isnotnull,
    lit,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from instalake.functions.times import interval_literal
from instalake.operators.joins import lookup_join, filter_by_time_spans
from instalake.operators.periods import Periods
from instalake.operators.sequences import OrderedGroups, max_before
from instalake.sources.datasets import stream_table
from instalake.sources.history import HistoryTable
from instalake.sources.tables import VersionedTable
from instalake.streaming.progress import Progress
from instalake.workspace import materialize, new_scratch_path

ACTIVITY_SCHEMA = "application_id bigint, received_at timestamp_ntz, iin string, ctn string, smartphone_id bigint"
SESSIONS_SCHEMA = (
    "iin string, session_start timestamp_ntz, session_end timestamp_ntz, "
    "applications bigint, models bigint, phones bigint"
)
SESSION_KEY = ["iin", "session_start"]
SESSION_GAP = timedelta(minutes=30)


def get_session_tables(
    spark: SparkSession, base_dir: str
) -> tuple[HistoryTable, VersionedTable]:
    """Return a stream's activity and sessions tables, stored under `base_dir`."""
    return (
        HistoryTable(spark, f"{base_dir}/activity", ACTIVITY_SCHEMA, "received_at"),
        VersionedTable(
            spark,
            f"{base_dir}/sessions",
            SESSIONS_SCHEMA,
            SESSION_KEY,
            sorted_by="session_end",
        ),
    )


def sessionize(activity: DataFrame, session_gap: timedelta = SESSION_GAP) -> DataFrame:
    """Return one row per session, with its time range and counts of applications, distinct models and distinct phones."""
    event_time = col("received_at")
    is_same_session = coalesce(
        event_time <= col("previous_time") + interval_literal(session_gap), lit(False)
    )
    new_session_start = when(~is_same_session, event_time)
    with_session_starts = (
        OrderedGroups.of(activity, ["iin"], ["received_at", "application_id"])
        .fold(previous_time=max_before(event_time))
        .fold(earlier_start=max_before(new_session_start))
    )
    return with_session_starts.rows.groupBy(
        "iin", coalesce(new_session_start, "earlier_start").alias("session_start")
    ).agg(
        F.max(event_time).alias("session_end"),
        count("*").alias("applications"),
        count_distinct("smartphone_id").alias("models"),
        count_distinct("ctn").alias("phones"),
    )


def start_sessions(
    applications: DataFrame,
    activity: HistoryTable,
    sessions: VersionedTable,
    progress: Progress,
    session_gap: timedelta = SESSION_GAP,
) -> StreamingQuery:
    """Maintain sessions, including open ones, for every non-null `iin`. A late application may merge two sessions.

    A micro-batch reads only the sessions near its applications' dates and the activity on the days they span.
    """
    event_time = col("received_at")
    start = col("session_start")
    end = col("session_end")
    gap = interval_literal(session_gap)

    def process_batch(batch: DataFrame, load_id: str) -> None:
        new_activity = activity.append(batch, load_id)
        if not sessions.exists():
            sessions.replace(sessionize(activity.read(), session_gap))
            return
        new_spans = new_activity.select(
            "iin", event_time.alias("session_start"), event_time.alias("session_end")
        )
        overlaps_batch_days = Periods.covering(
            new_spans, start - gap, end + gap
        ).may_overlap(start, end)
        affected_sessions = materialize(
            _find_mergeable_sessions(
                sessions.read().where(overlaps_batch_days), new_spans, session_gap
            )
        )
        affected_spans = new_spans.union(affected_sessions)
        history = activity.read(
            Periods.covering(affected_spans, start, end, activity.days)
        )
        rebuilt = sessionize(
            filter_by_time_spans(
                history, _get_time_bounds(affected_spans), "iin", "received_at"
            ),
            session_gap,
        )
        # Skip sessions on other days: they are unchanged, and their activity may have been only partially read.
        sessions.upsert(rebuilt.where(overlaps_batch_days), deletions=affected_sessions)

    return progress.start(applications.where(isnotnull("iin")), process_batch)


def stream_applicant_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all applications and return the sessions of every applicant."""
    output_dir = new_scratch_path(spark, "sessions")
    activity, sessions = get_session_tables(spark, output_dir)
    applications = stream_table(spark, data_dir, "applications")
    start_sessions(
        applications, activity, sessions, Progress(f"{output_dir}/progress")
    ).awaitTermination()
    return sessions.read()


def _find_mergeable_sessions(
    sessions: DataFrame, new_spans: DataFrame, session_gap: timedelta
) -> DataFrame:
    """Return the stored sessions that an applicant's new applications could extend or merge."""
    gap = interval_literal(session_gap)
    is_within_gap = (col("session_end") >= col("since") - gap) & (
        col("session_start") <= col("until") + gap
    )
    return (
        lookup_join(sessions, _get_time_bounds(new_spans), ["iin"], "inner")
        .where(is_within_gap)
        .select(new_spans.columns)
    )


def _get_time_bounds(sessions: DataFrame) -> DataFrame:
    return sessions.groupBy("iin").agg(
        F.min("session_start").alias("since"), F.max("session_end").alias("until")
    )
