"""Approximate monitoring metrics computed from mergeable, bounded-size sketches."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    date_add,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    percentile_approx,
    sequence,
    when,
    xxhash64,
)

from instalake.functions.prices import is_finite
from instalake.operators.decisions import DEFAULT_POLICY, Policy, with_catalog
from instalake.sources.datasets import read_table, read_tables
from instalake.sources.tables import VersionedTable
from instalake.workspace import new_scratch_path

DAILY_SUMMARIES_SCHEMA = "received_date date, applications bigint, applicants binary"

# 2**14 registers: at most 16 KiB a day, with a standard error of 0.8%.
LOG2_REGISTERS = 14

QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9, "p99": 0.99}


def summarize_days(applications: DataFrame) -> DataFrame:
    """Return the application count and a HyperLogLog sketch of applicants for each day."""
    # Hash first: the sketch would skip empty strings, which are valid values here.
    applicant_hash = when(isnotnull("iin"), xxhash64("iin"))
    return applications.groupBy(
        col("received_at").cast("date").alias("received_date")
    ).agg(
        count("*").alias("applications"),
        hll_sketch_agg(applicant_hash, LOG2_REGISTERS).alias("applicants"),
    )


def trailing_applicants(summaries: DataFrame, window_days: int = 30) -> DataFrame:
    """Estimate distinct applicants per day and over the `window_days` days ending on it, from daily summaries alone."""
    window_end_dates = sequence(
        "received_date", date_add("received_date", window_days - 1)
    )
    rolling_counts = (
        summaries.select(explode(window_end_dates).alias("received_date"), "applicants")
        .groupBy("received_date")
        .agg(hll_sketch_estimate(hll_union_agg("applicants")).alias("month_applicants"))
    )
    day_applicants = hll_sketch_estimate("applicants").alias("day_applicants")
    return summaries.select("received_date", "applications", day_applicants).join(
        rolling_counts, "received_date"
    )


def burden_quantiles(
    applications: DataFrame,
    catalog: DataFrame,
    policy: Policy = DEFAULT_POLICY,
    rank_error: float = 0.0005,
) -> DataFrame:
    """Estimate quantiles of the monthly payment-to-income ratio per brand, for positive incomes only."""
    income = col("income")
    priced = with_catalog(
        applications.where(is_finite(income) & (income > 0)), catalog
    ).where(isnotnull("price"))
    quantiles = percentile_approx(
        policy.payment(col("price")) / income,
        list(QUANTILES.values()),
        math.ceil(1 / rank_error),
    )
    return priced.groupBy("brand").agg(
        count("*").alias("applications"),
        *(quantiles[index].alias(name) for index, name in enumerate(QUANTILES))
    )


def frequent_phones(logs: DataFrame, support: float = 0.01) -> DataFrame:
    """Per URL, return every phone number whose share of calls exceeds `support`, and none below half of `support`.

    A frequent-items sketch that tracks n items has an error of less than 3/n of the calls. With an error below a
    quarter of `support`, a threshold at three quarters of it satisfies both guarantees.
    """
    k = math.ceil(2 / support)
    max_tracked = math.ceil(12 / support)
    top_k = call_function("approx_top_k", col("ctn"), lit(k), lit(max_tracked))
    url_stats = (
        logs.where(isnotnull("ctn"))
        .groupBy("url")
        .agg(count("*").alias("logged"), top_k.alias("leaders"))
    )
    counts = url_stats.select(
        "url", "logged", inline("leaders").alias("ctn", "estimate")
    )
    return counts.where(col("estimate") >= 0.75 * support * col("logged")).select(
        "url", "ctn", "logged", "estimate"
    )


def approx_applicant_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the daily applicant sketches and estimate daily and 30-day distinct counts from the stored table."""
    summaries = VersionedTable(
        spark,
        new_scratch_path(spark, "daily-applicants"),
        DAILY_SUMMARIES_SCHEMA,
        ["received_date"],
    )
    summaries.upsert(summarize_days(read_table(spark, data_dir, "applications")))
    return trailing_applicants(summaries.read())


def approx_burden_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate payment-to-income quantiles per brand across all applications."""
    return burden_quantiles(
        *read_tables(spark, data_dir, "applications", "smartphones")
    )


def approx_frequent_phones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the phone numbers that account for more than 1% of the calls to an endpoint."""
    return frequent_phones(read_table(spark, data_dir, "decision_logs"))
