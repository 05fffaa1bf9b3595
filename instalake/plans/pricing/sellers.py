"""Seller price comparisons. A seller's quote is its lowest price for a title in one crawl."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    avg,
    col,
    count,
    count_if,
    desc,
    exp,
    isnotnull,
    ln,
)

from instalake.operators.catalog import filter_priced_offers
from instalake.operators.joins import lookup_join
from instalake.operators.sequences import top_per_group
from instalake.sources.datasets import read_table
from instalake.workspace import materialize

MARKET_KEYS = ("title", "crawled_at")


def seller_quotes(offers: DataFrame) -> DataFrame:
    """Return each seller's lowest price per title and crawl, excluding null sellers and empty titles."""
    valid_offers = filter_priced_offers(offers).where(
        (col("title") != "") & isnotnull("seller")
    )
    return valid_offers.groupBy(*MARKET_KEYS, "seller").agg(
        F.min("price").alias("price")
    )


def rank_sellers(offers: DataFrame, top_n: int = 3) -> DataFrame:
    """Return each title's `top_n` cheapest sellers in its latest crawl with a quote, breaking ties by seller name."""
    sort_order = [desc("crawled_at"), asc("price"), asc("seller")]
    top_quotes = top_per_group(seller_quotes(offers), ["title"], sort_order, top_n)
    with_last_crawl = top_quotes.withColumn(
        "last_crawl", F.max("crawled_at").over(Window.partitionBy("title"))
    )
    return with_last_crawl.where(col("crawled_at") == col("last_crawl")).select(
        "title", "place", "seller", "price", "crawled_at"
    )


def compute_seller_price_index(offers: DataFrame) -> DataFrame:
    """Compute each seller's geometric mean price ratio to its competitors, excluding single-seller markets.

    The competitor mean is derived by subtracting the seller's log price from the market total, avoiding a self-join.
    """
    quotes = materialize(seller_quotes(offers))
    market_stats = quotes.groupBy(*MARKET_KEYS).agg(
        (count("*") - 1).alias("rivals"),
        F.sum(ln("price")).alias("log_total"),
        F.min("price").alias("lowest"),
    )
    competing_quotes = lookup_join(
        quotes, market_stats.where(col("rivals") > 0), MARKET_KEYS, "inner"
    )
    log_ratio = ln("price") - (col("log_total") - ln("price")) / col("rivals")
    return competing_quotes.groupBy("seller").agg(
        count("*").alias("markets"),
        count_if(col("price") == col("lowest")).alias("cheapest"),
        exp(avg(log_ratio)).alias("price_index"),
    )


def cheapest_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three cheapest sellers for each title."""
    return rank_sellers(read_table(spark, data_dir, "offers"))


def seller_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each seller's price index, where 1 means parity with its competitors."""
    return compute_seller_price_index(read_table(spark, data_dir, "offers"))
