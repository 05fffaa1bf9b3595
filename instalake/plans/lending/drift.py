"""Feature drift between historical applications and pending requests, as a population stability index (PSI)."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    broadcast,
    col,
    collect_list,
    count_if,
    explode,
    isnotnull,
    lit,
    ln,
    map_from_arrays,
    when,
    zeroifnull,
)

from instalake.functions.prices import is_finite
from instalake.operators.decisions import DEFAULT_POLICY, Policy, with_catalog
from instalake.operators.requests import parse_requests
from instalake.operators.sequences import OrderedGroups, group_sum, sum_before
from instalake.operators.skew import repartition_if_small
from instalake.sources.datasets import read_tables
from instalake.workspace import materialize, materialize_as_constant

FEATURES = ["income", "price", "burden"]
NUM_BINS = 10


def compute_population_stability(
    baseline: DataFrame,
    pending: DataFrame,
    catalog: DataFrame,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Return a row per feature and bin with both row counts, the bin's `contribution` and the feature's PSI.

    Bins 1 to 10 are bounded by the exact baseline deciles, and bin 0 holds null and non-finite values.
    Add-one smoothing of each bin keeps `stability_index` finite. `burden` is the monthly payment-to-income ratio,
    defined only for positive incomes.
    """
    input_cols = "smartphone_id", "income"
    combined = baseline.select(*input_cols, lit(True).alias("is_past")).union(
        pending.select(*input_cols, lit(False))
    )
    income = col("income")
    price = col("price").cast("double")
    value = col("value")
    payment_to_income = when(
        is_finite(income) & (income > 0), policy.payment(price) / income
    )
    features = map_from_arrays(lit(FEATURES), array(income, price, payment_to_income))
    feature_values = with_catalog(combined, catalog).select(
        "is_past", explode(features).alias("feature", "value")
    )
    histogram = materialize(
        feature_values.groupBy(
            "feature", when(is_finite(value), value).alias("value")
        ).agg(
            count_if("is_past").alias("past_rows"),
            count_if(~col("is_past")).alias("waiting_rows"),
        )
    )
    num_edges_below = zeroifnull(
        array_size(F.filter("cuts", lambda edge: edge < value))
    )
    binned = histogram.join(broadcast(_deciles(histogram)), "feature", "left").select(
        "feature",
        when(value.isNull(), 0).otherwise(1 + num_edges_below).alias("band"),
        "past_rows",
        "waiting_rows",
    )
    all_bins = baseline.sparkSession.range(NUM_BINS + 1).select(
        explode(lit(FEATURES)), col("id").cast("int")
    )
    counts = binned.unionByName(
        all_bins.toDF("feature", "band"), allowMissingColumns=True
    ).groupBy("feature", "band")
    counts = counts.agg(
        *(zeroifnull(F.sum(name)).alias(name) for name in ("past_rows", "waiting_rows"))
    )
    window = Window.partitionBy("feature")
    expected, actual = (
        (col(name) + 1) / F.sum(col(name) + 1).over(window)
        for name in ("past_rows", "waiting_rows")
    )
    contributions = counts.withColumn(
        "contribution", (actual - expected) * ln(actual / expected)
    )
    return contributions.withColumn(
        "stability_index", F.sum("contribution").over(window)
    )


def applicant_population_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure income, price and payment-to-income drift of well-formed pending requests against all applications."""
    applications, requests, catalog = read_tables(
        spark, data_dir, "applications", "api_requests", "smartphones"
    )
    pending = materialize(
        parse_requests(repartition_if_small(requests))
        .where("accepted")
        .select("smartphone_id", "income")
    )
    return compute_population_stability(applications, pending, catalog)


def _deciles(histogram: DataFrame) -> DataFrame:
    """Return the nine decile boundaries (`cuts`) of each feature that has a finite baseline value."""
    count = col("past_rows")
    groups = OrderedGroups.of(
        histogram.where(isnotnull("value") & (count > 0)), ["feature"], ["value"]
    )
    ranked = groups.fold(below=sum_before(count), size=group_sum(count)).rows
    scaled_rank = col("decile") * col("size")
    edges = ranked.withColumn("decile", explode(lit(list(range(1, NUM_BINS)))))
    edges = edges.where(
        (NUM_BINS * col("below") < scaled_rank)
        & (scaled_rank <= NUM_BINS * (col("below") + count))
    )
    return materialize_as_constant(
        edges.groupBy("feature").agg(collect_list("value").alias("cuts"))
    )
