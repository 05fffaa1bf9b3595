"""Detect offer changes between consecutive crawls."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, isnotnull, posexplode, when

from instalake.operators.catalog import filter_priced_offers
from instalake.operators.joins import lookup_join
from instalake.operators.numbering import add_row_numbers
from instalake.operators.screening import first_matching_condition
from instalake.sources.datasets import read_table


def crawl_calendar(offers: DataFrame) -> DataFrame:
    """Return each crawl with its zero-based `crawl_no` and the `next_crawl` timestamp."""
    crawls = add_row_numbers(
        offers.select("crawled_at").distinct(), ["crawled_at"], "crawl_no"
    )
    next_crawls = crawls.select(
        (col("crawl_no") - 1).alias("crawl_no"), col("crawled_at").alias("next_crawl")
    )
    combined = crawls.unionByName(
        next_crawls.where(col("crawl_no") >= 0), allowMissingColumns=True
    )
    return combined.groupBy("crawl_no").agg(
        *(F.max(name).alias(name) for name in ("crawled_at", "next_crawl"))
    )


def compare_crawls(offers: DataFrame) -> DataFrame:
    """Return title-seller pairs 'added', 'removed' or 'repriced' since the previous crawl, using their lowest prices.

    Each offer is emitted as the new price for its own crawl and as the old price for the next, so a single
    aggregation aligns the two.
    """
    offers_with_crawls = lookup_join(
        filter_priced_offers(offers), crawl_calendar(offers), ["crawled_at"], "inner"
    )
    target_crawls = array(when(col("crawl_no") > 0, col("crawled_at")), "next_crawl")
    exploded = offers_with_crawls.select(
        "title", "seller", "price", posexplode(target_crawls).alias("age", "crawled_at")
    )
    compared = (
        exploded.where(isnotnull("crawled_at"))
        .groupBy("crawled_at", "title", "seller")
        .agg(
            F.min(when(col("age") == 1, col("price"))).alias("old_price"),
            F.min(when(col("age") == 0, col("price"))).alias("new_price"),
        )
    )
    old_price = col("old_price")
    new_price = col("new_price")
    change_kind = first_matching_condition(
        added=old_price.isNull(),
        removed=new_price.isNull(),
        repriced=old_price != new_price,
    ).alias("change_kind")
    return compared.select(
        "crawled_at", "title", "seller", change_kind, old_price, new_price
    ).where(isnotnull("change_kind"))


def crawl_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the offer changes between each pair of consecutive crawls."""
    return compare_crawls(read_table(spark, data_dir, "offers"))
