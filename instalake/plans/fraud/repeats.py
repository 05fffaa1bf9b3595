"""Repeat attempt detection: duplicate submissions, increased income and reformatted blacklisted phones."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, lit, struct, when

from instalake.functions.text import canonical_phone
from instalake.functions.times import interval_literal
from instalake.operators.decisions import ARRIVAL_ORDER, is_approved, listed_phones
from instalake.operators.joins import lookup_join
from instalake.operators.screening import with_columns_evaluated_once
from instalake.operators.sequences import (
    OrderedGroups,
    last_before,
    max_before,
    sum_before,
)
from instalake.operators.skew import RowSample
from instalake.plans.lending.batches import decided_applications
from instalake.sources.datasets import read_table, read_tables
from instalake.workspace import materialize

FORM_COLUMNS = ("ctn", "iin", "smartphone_id", "income", "creation_date")


def find_resubmissions(
    applications: DataFrame, max_gap: timedelta = timedelta(seconds=60)
) -> DataFrame:
    """Find duplicates of a form submitted at most `max_gap` earlier, and link each to the first in its chain."""
    received_at = col("received_at")
    is_duplicate = coalesce(
        received_at <= col("previous_time") + interval_literal(max_gap), lit(False)
    )
    chained = (
        OrderedGroups.of(applications, FORM_COLUMNS, ARRIVAL_ORDER)
        .fold(previous_time=max_before(received_at), place=sum_before(lit(1)))
        .fold(
            original=last_before(when(~is_duplicate, struct("application_id", "place")))
        )
    )
    return chained.rows.where(is_duplicate).select(
        "application_id",
        col("original.application_id").alias("original_id"),
        (col("place") - col("original.place")).alias("repeat_no"),
    )


def find_income_increases(
    decisions: DataFrame, max_gap: timedelta = timedelta(days=7)
) -> DataFrame:
    """Find approvals with a higher income that directly follow the same person's income rejection within `max_gap`."""
    columns = (*ARRIVAL_ORDER, "smartphone_id", "income", "outcome")
    attempts = materialize(decisions.where(isnotnull("iin")).select("iin", *columns))
    lagged = (
        OrderedGroups.of(attempts, ["iin"], ARRIVAL_ORDER)
        .fold(before=last_before(struct(*columns)))
        .rows
    )
    return lagged.where(
        is_approved()
        & (col("before.outcome") == "income")
        & (col("before.income") < col("income"))
        & (col("received_at") <= col("before.received_at") + interval_literal(max_gap))
    ).select(
        "application_id",
        col("before.application_id").alias("rejected_id"),
        col("before.income").alias("old_income"),
        col("income").alias("new_income"),
        (col("before.smartphone_id") == col("smartphone_id")).alias("same_model"),
    )


def find_phone_format_mismatches(
    applications: DataFrame, blacklist: DataFrame
) -> DataFrame:
    """Find applications whose phone matches the blacklist only after both sides are canonicalized."""

    def with_canonical_phone(df: DataFrame) -> DataFrame:
        return with_columns_evaluated_once(df, canonical=canonical_phone(col("ctn")))

    blacklisted = materialize(
        with_canonical_phone(listed_phones(blacklist).select("ctn", "hits"))
    )
    lookup = blacklisted.groupBy("canonical").agg(
        F.min("ctn").alias("listed_phone"), F.sum("hits").alias("hits")
    )
    sample = RowSample(applications, with_canonical_phone)
    canonical_matches = lookup_join(
        with_canonical_phone(applications), lookup, ["canonical"], "inner", sample
    )
    mismatches = lookup_join(
        canonical_matches, blacklisted.select("ctn"), ["ctn"], "anti", sample
    )
    return mismatches.select(
        "application_id", "ctn", "canonical", "listed_phone", "hits"
    )


def resubmitted_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link each duplicate submission to its original application."""
    return find_resubmissions(read_table(spark, data_dir, "applications"))


def income_raised_after_reject(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return applications approved with a higher declared income within a week of an income rejection."""
    return find_income_increases(decided_applications(spark, data_dir))


def blacklist_format_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return applications that pass the blacklist check only because of phone number formatting."""
    return find_phone_format_mismatches(
        *read_tables(spark, data_dir, "applications", "blacklist")
    )
