"""Median prices and outlier detection for offers with duplicate links and mistyped amounts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull

from instalake.operators.catalog import filter_priced_offers
from instalake.operators.joins import lookup_join
from instalake.operators.screening import first_matching_condition
from instalake.operators.sequences import exact_medians
from instalake.plans.pricing.sellers import MARKET_KEYS
from instalake.sources.datasets import read_table
from instalake.workspace import materialize


def market_medians(offers: DataFrame) -> DataFrame:
    """Compute the median of sellers' lowest prices and the mean of all offer prices, per title and crawl."""
    seller_prices = materialize(
        filter_priced_offers(offers)
        .where(col("title") != "")
        .groupBy(*MARKET_KEYS, "seller")
        .agg(
            F.min("price").alias("vote"),
            F.sum("price").alias("total"),
            count("*").alias("offers"),
        )
        .drop("seller")
    )
    market_stats = seller_prices.groupBy(*MARKET_KEYS).agg(
        count("*").alias("sellers"),
        (F.sum("total") / F.sum("offers")).alias("mean_price"),
    )
    medians = exact_medians(seller_prices, MARKET_KEYS, "vote", "median_price")
    return market_stats.join(medians, list(MARKET_KEYS)).select(
        *MARKET_KEYS, "sellers", "median_price", "mean_price"
    )


def find_outliers(offers: DataFrame, factor: float = 3.0) -> DataFrame:
    """Return offers more than `factor` times above ('high') or below ('low') their title's median across all crawls."""
    valid_offers = (
        filter_priced_offers(offers)
        .where(col("title") != "")
        .select("crawled_at", "title", "seller", "price")
    )
    price = col("price")
    median = col("median_price")
    direction = first_matching_condition(
        high=price > factor * median, low=factor * price < median
    )
    with_medians = lookup_join(
        valid_offers,
        exact_medians(valid_offers, ["title"], "price", "median_price"),
        ["title"],
        "inner",
    )
    return with_medians.select(
        *valid_offers.columns, median, direction.alias("side")
    ).where(isnotnull("side"))


def catalog_median_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the median and mean price per title and crawl."""
    return market_medians(read_table(spark, data_dir, "offers"))


def offer_price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return offers whose price deviates from their title's median by more than a factor of three."""
    return find_outliers(read_table(spark, data_dir, "offers"))
