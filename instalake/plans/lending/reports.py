"""Reports on application decisions (the output of `with_outcomes`). Resubmissions are not deduplicated."""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    asc,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    isnotnull,
    isnull,
    lag,
    lit,
    max_by,
    sequence,
    struct,
    try_divide,
    when,
)

from instalake.functions.times import month_start
from instalake.operators.decisions import (
    ARRIVAL_ORDER,
    DEFAULT_POLICY,
    Policy,
    financed,
    is_approved,
    outcome_counts,
)
from instalake.operators.groups import SPLIT_COLUMN, repartition_groups
from instalake.operators.sequences import top_per_group
from instalake.operators.skew import RowSample
from instalake.operators.subtotals import with_subtotals
from instalake.plans.lending.batches import decided_applications
from instalake.sources.datasets import read_table
from instalake.workspace import materialize


def summarize_outcomes(
    decisions: DataFrame, sample: RowSample | None = None
) -> DataFrame:
    """Aggregate outcomes, distinct applicants and approval rate by month and brand, with all subtotals.

    A distinct count shuffles every applicant once per grain, so it is used only for the few hot keys whose rows span
    several tasks. All other applicants are counted by their first row in each group. Pass a `sample` of the
    applications to detect hot keys without materializing the decisions.
    """
    with_month = decisions.select(
        "iin", month_start(col("received_at")).alias("month_start"), "brand", "outcome"
    )
    flags = {
        grain: f"first_in_{grain}" for grain in ("month_brand", "month", "brand", "all")
    }
    totals = with_subtotals(
        _with_first_row_flags(repartition_groups(with_month, ["iin"], sample)),
        {
            "month_brand": ["month_start", "brand"],
            "month": ["month_start"],
            "brand": ["brand"],
        },
        *outcome_counts(),
        *(count_if(name).alias(name) for name in flags.values()),
        count_distinct(when(isnotnull(SPLIT_COLUMN), col("iin"))).alias("hot_people"),
    )
    non_hot_count = coalesce(
        *(when(col("grain") == grain, col(name)) for grain, name in flags.items())
    )
    totals = totals.withColumn("applicants", non_hot_count + col("hot_people")).drop(
        *flags.values(), "hot_people"
    )
    answered_count = col("approved") + col("blacklist_rejects") + col("income_rejects")
    return totals.withColumn("approval_rate", try_divide("approved", answered_count))


def project_payments(
    decisions: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Project the payments due from each monthly approval cohort in each subsequent month of its term."""
    cohorts = (
        decisions.where(is_approved())
        .groupBy(month_start(col("received_at")).alias("approved_month"))
        .agg(
            count("*").alias("plans"),
            policy.payment(F.sum("price")).alias("amount_due"),
        )
    )
    schedule = cohorts.withColumn(
        "instalment", explode(sequence(lit(1), lit(policy.term_months)))
    )
    due_month = add_months("approved_month", "instalment").alias("due_month")
    return schedule.select("approved_month", due_month, "plans", "amount_due")


def rank_models(decisions: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the `top_n` models by approvals per month and brand, with their share of the brand's approvals."""
    group_keys = ["month_start", "brand"]
    model_counts = materialize(
        decisions.where(isnotnull("brand"))
        .groupBy(
            month_start(col("received_at")).alias("month_start"),
            "brand",
            "smartphone_id",
        )
        .agg(count("*").alias("requested"), count_if(is_approved()).alias("approved"))
        .where(col("approved") > 0)
    )
    top_models = top_per_group(
        model_counts, group_keys, [desc("approved"), asc("smartphone_id")], top_n
    )
    brand_totals = model_counts.groupBy(*group_keys).agg(
        F.sum("approved").alias("brand_approved")
    )
    share = (col("approved") / col("brand_approved")).alias("brand_share")
    return top_models.join(brand_totals, group_keys).select(
        *group_keys, "place", "smartphone_id", "requested", "approved", share
    )


def profile_applicants(decisions: DataFrame) -> DataFrame:
    """Return one row per applicant: activity, outcomes, phone number count, and latest phone number and income.

    Outcomes are aggregated separately to keep timestamps and ids out of the lookup joins' shuffles. Both aggregates
    end up partitioned by applicant, so joining them needs no further shuffle.
    """
    identified = decisions.where(isnotnull("iin"))
    outcomes = identified.groupBy("iin").agg(
        count("*").alias("applications"),
        count_if(is_approved()).alias("approved"),
        count_if(col("outcome") == "blacklist").alias("blacklist_rejects"),
        financed(),
    )
    # Spark eliminates unused lookup joins under `min` and `max`, but not under `count` or `max_by`.
    phone_activity = identified.groupBy("iin", "ctn").agg(
        F.min("received_at").alias("first_seen"),
        F.max(struct(*ARRIVAL_ORDER)).alias("last_arrival"),
        F.max(when(isnotnull("income"), struct(*ARRIVAL_ORDER, "income"))).alias(
            "last_declared"
        ),
    )
    activity = phone_activity.groupBy("iin").agg(
        count("ctn").alias("phones"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_arrival.received_at").alias("last_seen"),
        max_by("ctn", when(isnotnull("ctn"), col("last_arrival"))).alias("latest_ctn"),
        F.max("last_declared")["income"].alias("latest_income"),
    )
    return outcomes.join(activity, "iin")


def outcome_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the outcomes of all applications by month and brand."""
    sample = RowSample(read_table(spark, data_dir, "applications"))
    return summarize_outcomes(decided_applications(spark, data_dir), sample)


def instalments_due(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the payments due each month, by approval month."""
    return project_payments(decided_applications(spark, data_dir))


def top_models_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three models by approvals for each month and brand."""
    return rank_models(decided_applications(spark, data_dir))


def applicant_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a profile for every applicant."""
    return profile_applicants(decided_applications(spark, data_dir))


def _with_first_row_flags(partitioned: DataFrame) -> DataFrame:
    """Flag each applicant's first row overall and per month, brand and month-brand pair, excluding hot keys."""
    applicant_window = Window.partitionBy("iin", SPLIT_COLUMN)
    by_brand = applicant_window.orderBy("brand")
    by_month = applicant_window.orderBy("month_start", "brand")

    def is_first(window: WindowSpec, *columns: str) -> Column:
        matches_previous = (
            lag(name).over(window).eqNullSafe(col(name)) for name in ("iin", *columns)
        )
        return isnotnull("iin") & isnull(SPLIT_COLUMN) & ~reduce(and_, matches_previous)

    return partitioned.withColumn(
        "first_in_brand", is_first(by_brand, "brand")
    ).withColumns(
        {
            "first_in_all": is_first(by_month),
            "first_in_month": is_first(by_month, "month_start"),
            "first_in_month_brand": is_first(by_month, "month_start", "brand"),
        }
    )
