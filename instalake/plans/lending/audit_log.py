"""Audit log archiving and analysis."""

import secrets
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    isnotnull,
    struct,
    trunc,
    when,
)

from instalake import schemas
from instalake.functions.times import interval_literal
from instalake.operators.decisions import APPROVED, REFUSED, listed_phones
from instalake.operators.joins import lookup_join
from instalake.operators.skew import estimate_partition_count
from instalake.sources.datasets import read_table, read_tables
from instalake.sources.filesystem import Folder
from instalake.workspace import materialize, new_scratch_path

RECOVERY_PERIODS = {
    "within_day": timedelta(days=1),
    "within_week": timedelta(days=7),
    "within_month": timedelta(days=30),
}


class LogArchive:
    """An audit log archive, partitioned by date and loaded incrementally by id."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._days = Folder(spark, path)
        self._progress = self._days.child("_progress")
        self._progress.create()

    def read(self) -> DataFrame:
        return self.spark.read.schema(
            f"{schemas.DECISION_LOGS}, log_date date"
        ).parquet(self._days.path)

    def archived_through(self) -> int | None:
        """Return the high-water mark: the highest id of the last completed load."""
        return max(map(int, self._progress.labels("through-")), default=None)

    def load(self, logs: DataFrame, loads: int = 1) -> None:
        """Append the rows above the high-water mark to their date partitions.

        A backlog can be split into several `loads`, so that only one has to be retried after a failure.
        """
        high_water_mark = self.archived_through()
        backlog = (
            logs if high_water_mark is None else logs.where(col("id") > high_water_mark)
        )
        min_id, max_id = backlog.agg(F.min("id"), F.max("id")).first()
        if min_id is None:
            return
        batch_size = (max_id - min_id) // loads + 1
        for start_id in range(min_id, max_id + 1, batch_size):
            self._load_range(logs, start_id, min(start_id + batch_size - 1, max_id))

    def _load_range(self, logs: DataFrame, start_id: int, end_id: int) -> None:
        """Archive an id range. Multi-partition writes are not atomic, so skip rows written by an interrupted load."""
        in_range = col("id").between(start_id, end_id)
        batch = logs.where(in_range).withColumn(
            "log_date", col("log_timestamp").cast("date")
        )
        if any(
            int(attempted_end_id) >= start_id
            for attempted_end_id in self._progress.labels("begun-")
        ):
            batch = batch.join(self.read().where(in_range), "id", "anti")
        self._progress.child(f"begun-{end_id}").create()
        partitioned = batch.repartitionByRange(
            estimate_partition_count(logs), "log_date", "id"
        )
        # With the default attempt id, Hadoop would also commit stale task output from a killed load.
        writer = partitioned.write.option(
            "mapreduce.job.application.attempt.id", secrets.randbits(31)
        )
        writer.mode("append").partitionBy("log_date").parquet(self._days.path)
        self._progress.child(f"through-{end_id}").create()


def daily_totals(archived_logs: DataFrame) -> DataFrame:
    """Return the row, result and distinct phone number counts and the id range for each archived day."""
    return archived_logs.groupBy("log_date").agg(
        count("*").alias("log_rows"),
        count_if(col("result") == APPROVED).alias("approved"),
        count_if(col("result") == REFUSED).alias("rejected"),
        count_distinct("ctn").alias("phones"),
        F.min("id").alias("first_id"),
        F.max("id").alias("last_id"),
    )


def find_blacklisted_approvals(logs: DataFrame, blacklist: DataFrame) -> DataFrame:
    """Return approvals of now-blacklisted phone numbers, labeled 'listed_later', 'already_listed' or 'undated'."""
    listed_at = col("listed_at")
    approved_at = col("log_timestamp")
    timing = (
        when(listed_at.isNull(), "undated")
        .when(listed_at > approved_at, "listed_later")
        .otherwise("already_listed")
    )
    approvals = lookup_join(
        logs.where(col("result") == APPROVED),
        listed_phones(blacklist),
        ["ctn"],
        "inner",
    )
    days_until = datediff(listed_at.cast("date"), approved_at.cast("date"))
    return approvals.select(
        col("id").alias("log_id"),
        "ctn",
        listed_at,
        timing.alias("timing"),
        days_until.alias("days_until"),
    )


def recovery_cohorts(logs: DataFrame) -> DataFrame:
    """Group phone numbers by week of first rejection and count those approved within each recovery period or ever."""
    events = logs.where(isnotnull("ctn")).withColumn(
        "place", struct(col("log_timestamp").alias("time"), "id")
    )
    first_rejections = materialize(
        events.where(col("result") == REFUSED)
        .groupBy("ctn")
        .agg(F.min("place").alias("refusal"))
    )
    rejected_at = col("refusal.time")
    later_approvals = (
        lookup_join(
            events.where(col("result") == APPROVED), first_rejections, ["ctn"], "inner"
        )
        .where(col("place") > col("refusal"))
        .select("ctn", "refusal", (col("log_timestamp") - rejected_at).alias("wait"))
    )
    recovery_times = (
        first_rejections.unionByName(later_approvals, allowMissingColumns=True)
        .groupBy("ctn", trunc(rejected_at.cast("date"), "week").alias("week_start"))
        .agg(F.min("wait").alias("wait"))
    )
    return recovery_times.groupBy("week_start").agg(
        count("*").alias("phones"),
        *(
            count_if(col("wait") <= interval_literal(period)).alias(name)
            for name, period in RECOVERY_PERIODS.items()
        ),
        count("wait").alias("ever"),
    )


def log_archive_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the full audit log in three loads and return the archive's daily totals."""
    archive = LogArchive(spark, new_scratch_path(spark, "log-archive"))
    archive.load(read_table(spark, data_dir, "decision_logs"), loads=3)
    return daily_totals(archive.read())


def approved_then_listed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check all logged approvals against the blacklist, distinguishing later additions from missed matches."""
    return find_blacklisted_approvals(
        *read_tables(spark, data_dir, "decision_logs", "blacklist")
    )


def log_reject_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many rejected customers reapply and are approved."""
    return recovery_cohorts(read_table(spark, data_dir, "decision_logs"))
