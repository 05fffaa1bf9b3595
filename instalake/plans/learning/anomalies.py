"""Anomaly scoring to rank applications for manual review.

An application's score is its surprisal in bits, based on the frequency of its feature values across all
applications. Empirical frequencies require no distributional assumptions, score missing and invalid values by their
rarity, and do not flag values that look odd but are common, such as a placeholder phone number.

A feature interaction adds to the score if the combination is rarer than its marginal frequencies predict.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    floor,
    greatest,
    hour,
    lit,
    log2,
    percentile,
)

from instalake.operators.decisions import with_catalog
from instalake.operators.joins import lookup_join
from instalake.operators.numbering import add_row_numbers
from instalake.operators.screening import first_matching_condition
from instalake.operators.skew import RowSample
from instalake.plans.learning.traits import log_bucket
from instalake.sources.datasets import read_tables
from instalake.workspace import materialize


class AnomalyFactor(NamedTuple):
    """A score component measuring the rarity of the `judged` features conditional on the `given` features."""

    judged: tuple[str, ...]
    given: tuple[str, ...] = ()


FACTORS = {
    "income": AnomalyFactor(("income",), given=("price",)),
    "timing": AnomalyFactor(("hour", "same_day")),
    "model": AnomalyFactor(("price",)),
    "sharing": AnomalyFactor(("people", "phones")),
}
# Feature groups whose joint frequency is compared with the frequency expected if the groups were independent.
INTERACTION_FEATURES = (("quarter_of_day",), ("income",), ("people", "phones"))
REASONS = (*FACTORS, "mix")


def build_application_features(
    applications: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Build time-of-day and log-bucketed features for each application.

    The log-bucketed features are `income`, `price`, the applicant's counts of `phones` and `same_day` applications,
    the number of `people` using the phone, and the `demand` for the smartphone model.
    """
    dated = applications.withColumn("day", F.col("received_at").cast("date"))
    phone_person_pairs = materialize(
        applications.select("ctn", "iin").dropna().distinct()
    )
    counts_by_keys = {
        ("ctn",): phone_person_pairs.groupBy("ctn").agg(count("*").alias("people")),
        ("iin",): phone_person_pairs.groupBy("iin").agg(count("*").alias("phones")),
        ("iin", "day"): dated.groupBy("iin", "day").agg(count("*").alias("same_day")),
        ("smartphone_id",): applications.groupBy("smartphone_id").agg(
            count("*").alias("demand")
        ),
    }
    sample = RowSample(dated)
    enriched = with_catalog(dated, catalog, sample)
    for join_keys, counts in counts_by_keys.items():
        enriched = lookup_join(enriched, counts, join_keys, sample=sample)
    return enriched.select(
        "application_id",
        hour("received_at").alias("hour"),
        floor(hour("received_at") / 6).alias("quarter_of_day"),
        floor(log2(coalesce("demand", lit(1)))).alias("demand"),
        *(
            log_bucket(F.col(name), steps_per_doubling=2).alias(name)
            for name in ("income", "price")
        ),
        *(
            log_bucket(coalesce(name, lit(1))).alias(name)
            for name in ("same_day", "people", "phones")
        ),
    )


def rank_anomalies(applications: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return each application's 1-based `review_rank`, `score`, `main_factor` and per-factor surprisal in bits."""
    features = materialize(build_application_features(applications, catalog))
    feature_counts = materialize(
        features.groupBy(features.drop("application_id").columns).count()
    )
    sample, scored = RowSample(features), features
    for name, factor in FACTORS.items():
        surprisals = _factor_surprisal(feature_counts, factor).withColumnRenamed(
            "bits", f"{name}_bits"
        )
        scored = lookup_join(
            scored, surprisals, factor.judged + factor.given, sample=sample
        )
    scored = lookup_join(
        scored,
        materialize(_interaction_surprisal(feature_counts)),
        sum(INTERACTION_FEATURES, ()),
        sample=sample,
    )
    # Add one bit for each halving of a model's demand relative to the median across applications.
    median_demand = (
        feature_counts.agg(percentile("demand", 0.5, F.col("count"))).first()[0] or 0
    )
    scored = scored.withColumn(
        "model_bits",
        F.col("model_bits") + greatest(median_demand - F.col("demand"), lit(0)),
    )

    bits = {name: F.col(f"{name}_bits") for name in REASONS}
    main_factor = first_matching_condition(
        **{name: col == greatest(*bits.values()) for name, col in bits.items()}
    )
    review_queue = scored.select(
        "application_id", *bits.values(), (-sum(bits.values())).alias("ordinariness")
    )
    return add_row_numbers(
        review_queue, ["ordinariness", "application_id"], "review_rank", first=1
    ).select(
        "application_id",
        "review_rank",
        sum(bits.values()).alias("score"),
        main_factor.alias("main_factor"),
        *bits.values(),
    )


def application_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all applications by their combined anomaly score for income, timing, model and phone sharing."""
    return rank_anomalies(*read_tables(spark, data_dir, "applications", "smartphones"))


def _factor_surprisal(feature_counts: DataFrame, factor: AnomalyFactor) -> DataFrame:
    """Compute each bucket combination's surprisal in `bits`, relative to the most common one, which scores zero."""
    frequencies = feature_counts.groupBy(*factor.judged, *factor.given).agg(
        F.sum("count").alias("count")
    )
    if factor.given:
        max_count = F.max("count").over(Window.partitionBy(*factor.given))
    else:
        max_count = lit(frequencies.agg(F.max("count")).first()[0])
    return frequencies.withColumn("bits", log2(max_count / F.col("count"))).drop(
        "count"
    )


def _interaction_surprisal(feature_counts: DataFrame) -> DataFrame:
    """Compute `mix_bits`: how much rarer each bucket combination is than expected under independence.

    The windows run over aggregated buckets, not individual applications.
    """
    total = expected = lit(float(feature_counts.agg(F.sum("count")).first()[0] or 1))
    for group in INTERACTION_FEATURES:
        expected = expected * F.sum("count").over(Window.partitionBy(*group)) / total
    joint_counts = feature_counts.groupBy(*sum(INTERACTION_FEATURES, ())).agg(
        F.sum("count").alias("count")
    )
    return joint_counts.withColumn(
        "mix_bits", greatest(log2(expected / F.col("count")), lit(0.0))
    ).drop("count")
