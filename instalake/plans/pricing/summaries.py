"""Price ranges by brand, crawl and configuration."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_distinct, count_if, isnull

from instalake.functions.prices import usable_price
from instalake.functions.specs import megabytes
from instalake.functions.text import extract_brand
from instalake.operators.catalog import filter_priced_offers
from instalake.operators.subtotals import with_subtotals
from instalake.sources.datasets import read_table


def prices_by_configuration(offers: DataFrame) -> DataFrame:
    """Aggregate priced offers by brand, RAM and storage in megabytes, grouping unparseable sizes under null.

    Offers are pre-aggregated by their raw size strings, so sizes are parsed once per group rather than once per row.
    """
    raw_size_groups = filter_priced_offers(offers).groupBy(
        extract_brand(col("title")).alias("brand"), "ram", "memory"
    )
    return (
        raw_size_groups.agg(count("*").alias("offers"), *_price_range())
        .groupBy(
            "brand",
            megabytes(col("ram")).alias("ram_mb"),
            megabytes(col("memory")).alias("storage_mb"),
        )
        .agg(
            F.sum("offers").alias("offers"),
            F.min("min_price").alias("min_price"),
            F.max("max_price").alias("max_price"),
            (F.sum(col("mean_price") * col("offers")) / F.sum("offers")).alias(
                "mean_price"
            ),
        )
    )


def roll_up_brands(offers: DataFrame) -> DataFrame:
    """Roll up offer, title, seller and unpriced counts and price statistics by crawl and brand, by crawl, and overall."""
    parsed_offers = offers.withColumns(
        {"brand": extract_brand(col("title")), "price": usable_price(col("price"))}
    )
    return with_subtotals(
        parsed_offers,
        {"brand": ["crawled_at", "brand"], "crawl": ["crawled_at"]},
        count("*").alias("offers"),
        count_distinct("title").alias("titles"),
        count_distinct("seller").alias("sellers"),
        count_if(isnull("price")).alias("unpriced"),
        *_price_range(),
    )


def spec_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return price statistics for each brand, RAM and storage configuration."""
    return prices_by_configuration(read_table(spark, data_dir, "offers"))


def brand_price_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize all crawls by brand, with subtotals."""
    return roll_up_brands(read_table(spark, data_dir, "offers"))


def _price_range() -> list[Column]:
    return [
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        avg("price").alias("mean_price"),
    ]
