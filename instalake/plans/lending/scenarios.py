"""What-if analysis of decisions: point-in-time replay, policy comparison, repricing and alternative phones."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
    when,
)

from instalake.operators.catalog import (
    MODEL_KEYS,
    average_prices_by_model,
    split_at_last_crawl,
    with_new_prices,
)
from instalake.operators.decisions import (
    DEFAULT_POLICY,
    Policy,
    listed_phones,
    outcome,
    with_blacklist_hits,
    with_outcomes,
)
from instalake.operators.joins import lookup_join
from instalake.operators.sequences import as_of_join
from instalake.operators.skew import RowSample
from instalake.plans.catalog.upkeep import crawl_prices
from instalake.plans.lending.batches import decided_applications, lending_tables
from instalake.sources.datasets import read_table
from instalake.workspace import materialize

TERMS = (6, 12, 18, 24, 36)
SHARES_PERCENT = (10, 15, 20, 25, 30)


def replay_decisions(
    applications: DataFrame,
    blacklist: DataFrame,
    catalog: DataFrame,
    offers: DataFrame,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Evaluate each application using only the data available as of its arrival time.

    The price comes from the latest crawl up to that time that priced the model; the catalog only identifies the model.
    A blacklist entry is effective from its timestamp onward, or always if it has no timestamp.
    """
    price_history = materialize(
        catalog.drop("smartphone_price")
        .join(crawl_prices(offers), list(MODEL_KEYS))
        .select(
            "smartphone_id",
            col("crawled_at").alias("priced_at"),
            col("smartphone_price").alias("price"),
        )
    )
    received_at = col("received_at")
    priced = as_of_join(
        applications,
        price_history,
        ["smartphone_id"],
        received_at,
        col("priced_at"),
        "application_id",
    )
    screened = lookup_join(
        priced, listed_phones(blacklist), ["ctn"], sample=RowSample(applications)
    )
    return screened.withColumn(
        "blacklisted", col("undated") | (col("listed_at") <= received_at)
    ).select(
        "application_id",
        "priced_at",
        "price",
        outcome(col("price"), policy).alias("outcome"),
    )


def compare_policies(
    decisions: DataFrame,
    terms: Sequence[int] = TERMS,
    shares_percent: Sequence[int] = SHARES_PERCENT,
) -> DataFrame:
    """Compute approvals and financed amounts for every combination of term and income share in a single pass."""
    price = col("price")

    def aggregate_policy(term: int, percent: int) -> Column:
        is_affordable = Policy(term, percent / 100).affords(price, col("income"))
        return struct(
            lit(term).alias("term_months"),
            lit(percent).alias("share_pct"),
            count_if(is_affordable).alias("approved"),
            (count("*") - count_if(is_affordable)).alias("income_rejects"),
            coalesce(F.sum(when(is_affordable, price)), lit(0)).alias("financed"),
        )

    eligible = decisions.where(col("outcome").isin("approve", "income"))
    grid = array(
        *(
            aggregate_policy(term, percent)
            for term, percent in product(terms, shares_percent)
        )
    )
    return eligible.agg(grid.alias("grid")).select(inline("grid"))


def find_repricing_outcome_changes(
    applications: DataFrame,
    blacklist: DataFrame,
    catalog: DataFrame,
    new_prices: DataFrame,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Return the applications whose outcome would change if the catalog were updated with `new_prices`."""
    repriced = with_new_prices(catalog, new_prices).select(
        "smartphone_id", col("smartphone_price").alias("old_price"), "new_price"
    )
    old_price = col("old_price")
    new_price = col("new_price")
    sample = RowSample(applications)
    affected = lookup_join(
        applications,
        repriced.where(~old_price.eqNullSafe(new_price)),
        ["smartphone_id"],
        "inner",
        sample,
    )
    return (
        with_blacklist_hits(affected, blacklist, sample)
        .select(
            "application_id",
            old_price,
            new_price,
            outcome(old_price, policy).alias("old_outcome"),
            outcome(new_price, policy).alias("new_outcome"),
        )
        .where(col("old_outcome") != col("new_outcome"))
    )


def suggest_alternatives(
    applications: DataFrame,
    blacklist: DataFrame,
    catalog: DataFrame,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """For each income rejection, find the most expensive affordable phone of the same brand, if any.

    The as-of join sorts budgets and payments together per brand, avoiding a cross join with all of the brand's phones.
    """
    decisions = with_outcomes(applications, blacklist, catalog, policy)
    rejected = materialize(
        decisions.where(col("outcome") == "income").select(
            "application_id", "brand", "income"
        )
    )
    price_points = (
        catalog.where(col("smartphone_price") > 0)
        .groupBy(
            col("smartphone_brand").alias("brand"),
            col("smartphone_price").alias("alternative_price"),
        )
        .agg(F.min("smartphone_id").alias("alternative_id"))
    )
    budget = policy.budget(col("income"))
    payment = policy.payment(col("alternative_price"))
    alternatives = as_of_join(
        rejected,
        price_points,
        ["brand"],
        budget,
        payment,
        "application_id",
        strict=True,
    )
    return alternatives.select("application_id", "alternative_id", "alternative_price")


def decide_point_in_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all applications against the blacklist and crawled prices as of their arrival time."""
    return replay_decisions(
        *lending_tables(spark, data_dir), read_table(spark, data_dir, "offers")
    )


def policy_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare policies across a grid of five terms and five income shares."""
    return compare_policies(decided_applications(spark, data_dir))


def reprice_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the decisions that would change if the latest crawl's prices were published."""
    _, last_crawl = split_at_last_crawl(read_table(spark, data_dir, "offers"))
    return find_repricing_outcome_changes(
        *lending_tables(spark, data_dir), average_prices_by_model(last_crawl)
    )


def affordable_alternative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest an alternative phone for every application rejected for insufficient income."""
    return suggest_alternatives(*lending_tables(spark, data_dir))
