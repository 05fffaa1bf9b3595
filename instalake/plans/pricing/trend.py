"""Matched-item price index across crawls, unaffected by changes in the product mix."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    count,
    exp,
    explode,
    isnotnull,
    isnull,
    lag,
    lit,
    ln,
    when,
    zeroifnull,
)

from instalake.functions.text import extract_brand
from instalake.operators.catalog import filter_priced_offers
from instalake.operators.joins import lookup_join
from instalake.operators.skew import RowSample
from instalake.plans.pricing.changes import crawl_calendar
from instalake.sources.datasets import read_table

ITEM_KEYS = ["title", "seller"]


def compute_chained_price_index(
    offers: DataFrame, max_price_ratio: float = 3.0
) -> DataFrame:
    """Compute a chained price index (base 100) for each crawl, per brand and overall.

    An item is a (title, seller) pair at its lowest price in a crawl. It counts as `matched` if it also has a price in
    the previous crawl and neither price exceeds `max_price_ratio` times the other. A crawl's `price_ratio` is the
    geometric mean of the matched items' price ratios, or 1 if none match. A single shuffle and sort by item finds
    both the lowest and the previous price.
    """
    calendar = crawl_calendar(offers)
    sample = RowSample(offers, _filter_eligible_offers)
    prices = _deduplicate_hot_items(_filter_eligible_offers(offers), sample)
    crawl_prices = lookup_join(prices, calendar, ["crawled_at"], "inner", sample)
    item_window = Window.partitionBy(*ITEM_KEYS)
    crawl_no = col("crawl_no")
    price = col("price")
    is_lowest = (
        ~lag(crawl_no).over(item_window.orderBy(crawl_no, price)).eqNullSafe(crawl_no)
    )
    lowest_prices = crawl_prices.withColumn("is_lowest", is_lowest).where("is_lowest")
    history_window = item_window.orderBy(crawl_no)
    prev = when(
        lag(crawl_no).over(history_window) == crawl_no - 1,
        lag(price).over(history_window),
    )
    log_ratio = when(
        (price <= max_price_ratio * prev) & (prev <= max_price_ratio * price),
        ln(price / prev),
    )
    log_ratios = lowest_prices.select(
        crawl_no, extract_brand(col("title")).alias("brand"), log_ratio.alias("step")
    )
    grouped = log_ratios.withColumn(
        "brand", explode(array("brand", lit(None)))
    ).groupBy("brand", crawl_no)
    mean_log_ratios = grouped.agg(
        count("step").alias("matched"), zeroifnull(avg("step")).alias("step")
    )
    return mean_log_ratios.join(calendar, "crawl_no").select(
        when(isnull("brand"), "crawl").otherwise("brand").alias("grain"),
        "brand",
        "crawled_at",
        "matched",
        exp("step").alias("price_ratio"),
        (
            100
            * exp(F.sum("step").over(Window.partitionBy("brand").orderBy("crawled_at")))
        ).alias("price_level"),
    )


def market_price_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the price index for each crawl, per brand and overall."""
    return compute_chained_price_index(read_table(spark, data_dir, "offers"))


def _filter_eligible_offers(offers: DataFrame) -> DataFrame:
    eligible_offers = filter_priced_offers(offers).where(
        (col("title") != "") & isnotnull("seller")
    )
    return eligible_offers.select(*ITEM_KEYS, "crawled_at", "price")


def _deduplicate_hot_items(prices: DataFrame, sample: RowSample) -> DataFrame:
    """Pre-aggregate hot items to their lowest price per crawl to reduce skew. Other items are left unchanged."""
    hot_keys = sample.hot_keys(ITEM_KEYS)
    if hot_keys is None:
        return prices
    regular_rows, hot_rows = (
        prices.join(broadcast(hot_keys), ITEM_KEYS, how) for how in ("anti", "semi")
    )
    return regular_rows.unionByName(
        hot_rows.groupBy(*ITEM_KEYS, "crawled_at").agg(F.min("price").alias("price"))
    )
