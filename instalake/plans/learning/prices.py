"""Predicting prices for new or unpriced offers from their brand, RAM and storage."""

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    exp,
    lit,
    ln,
    percentile,
    sqrt,
    substring_index,
    zeroifnull,
)

from instalake.functions.prices import is_finite
from instalake.functions.specs import megabytes
from instalake.functions.text import extract_brand, normal_form
from instalake.operators.catalog import filter_priced_offers, split_at_last_crawl
from instalake.operators.joins import lookup_join
from instalake.plans.learning.traits import fit_feature_pipeline, traits
from instalake.sources.datasets import read_table
from instalake.workspace import materialize, new_scratch_path

CONFIGURATION_COLUMNS = ("brand", "ram", "memory")
BRAND_EFFECTS_SCHEMA = "maker string, effect double"

# Weight of the pseudo-observation that shrinks each brand effect towards zero.
PRIOR_WEIGHT = 0.1
# Backfitting iterations: the size model and brand effects are fitted alternately, each on the other's residuals.
FIT_ITERATIONS = 2


@dataclass(frozen=True)
class PriceModel:
    """Additive log-price model: the `sizes` prediction plus the effect from `brands`, which has one row per brand."""

    sizes: PipelineModel
    brands: DataFrame

    def save(self, path: str) -> None:
        self.sizes.save(f"{path}/sizes")
        self.brands.write.parquet(f"{path}/brands")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "PriceModel":
        return cls(
            PipelineModel.load(f"{path}/sizes"),
            spark.read.schema(BRAND_EFFECTS_SCHEMA).parquet(f"{path}/brands"),
        )


def train_price_model(offers: DataFrame) -> PriceModel | None:
    """Fit a ridge regression of log price on RAM and storage sizes, plus an effect per brand.

    Each configuration uses its median price, which is robust to mistyped amounts. Returns None if no offer has a price.
    """
    # Bucket prices in 0.1% steps to bound the percentile's memory use, even for heavily skewed groups.
    price_buckets = (
        filter_priced_offers(offers)
        .where(is_finite(ln("price")))
        .groupBy(
            extract_brand(col("title")).alias("brand"),
            "ram",
            "memory",
            F.round(ln("price"), 3),
        )
        .agg(F.min(ln("price")).alias("log_price"), count("*").alias("offers"))
    )
    medians = materialize(
        price_buckets.groupBy(
            _normalized_brand().alias("maker"), _size_features().alias("traits")
        ).agg(
            percentile("log_price", 0.5, col("offers")).alias("label"),
            sqrt(F.sum("offers")).alias("weight"),
        )
    )
    if medians.isEmpty():
        return None
    regression = LinearRegression(
        weightCol="weight", regParam=1e-4, standardization=False
    )
    residuals = medians
    effect = F.sum(col("weight") * (col("label") - col("prediction"))) / (
        F.sum("weight") + PRIOR_WEIGHT
    )
    for _ in range(FIT_ITERATIONS):
        size_model = fit_feature_pipeline(residuals, regression)
        brand_effects = materialize(
            size_model.transform(medians).groupBy("maker").agg(effect.alias("effect"))
        )
        residuals = lookup_join(medians, brand_effects, ["maker"]).withColumn(
            "label", col("label") - col("effect")
        )
    return PriceModel(size_model, brand_effects)


def with_predicted_prices(
    configurations: DataFrame, model: PriceModel | None
) -> DataFrame:
    """Add `predicted_price` from the raw `brand`, `ram` and `memory` columns, or null if `model` is None."""
    if model is None:
        return configurations.withColumn("predicted_price", lit(None).cast("double"))
    features = configurations.withColumns(
        {"maker": _normalized_brand(), "traits": _size_features()}
    )
    scored = model.sizes.transform(lookup_join(features, model.brands, ["maker"]))
    log_price = col("prediction") + zeroifnull("effect")
    return scored.select(
        *configurations.columns, exp(log_price).alias("predicted_price")
    )


def run_price_model(offers: DataFrame, model_path: str) -> DataFrame:
    """Train on all crawls but the last, save the model for `PriceModel.load`, and predict the last crawl's prices."""
    training_offers, last_crawl = split_at_last_crawl(offers)
    model = train_price_model(training_offers)
    if model is not None:
        model.save(model_path)
    configurations = (
        last_crawl.withColumn("brand", extract_brand(col("title")))
        .groupBy(*CONFIGURATION_COLUMNS)
        .agg(count("*").alias("offers"))
    )
    return with_predicted_prices(configurations, model)


def price_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a price for every configuration in the last crawl."""
    return run_price_model(
        read_table(spark, data_dir, "offers"), new_scratch_path(spark, "price-model")
    )


def _normalized_brand() -> Column:
    return coalesce(
        substring_index(extract_brand(normal_form(col("brand"))), "-", 1), lit("")
    )


def _size_features() -> Column:
    return traits(ram=megabytes(col("ram")), storage=megabytes(col("memory")))
