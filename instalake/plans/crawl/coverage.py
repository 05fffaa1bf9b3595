"""Crawl coverage: which pages have been fetched and which still need fetching."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, isnotnull, lit, when

from instalake.operators.pages import (
    DEFAULT_SHOP,
    Shop,
    join_product_pages,
    cards,
    is_successful_fetch,
    latest_fetches,
    get_listing_statuses,
    listings,
    parse_html,
)
from instalake.sources.datasets import read_table
from instalake.workspace import materialize


def extract_listing_cards(fetches: DataFrame, shop: Shop = DEFAULT_SHOP) -> DataFrame:
    """Extract the product cards from the latest fetch of each listing page. Product pages are not parsed."""
    return materialize(
        cards(latest_fetches(parse_html(listings(fetches, shop), shop, has_cards=True)))
    )


def find_pages_to_recrawl(fetches: DataFrame, shop: Shop = DEFAULT_SHOP) -> DataFrame:
    """Return links whose page is 'missing' or 'failed', with counts of affected `cards` and `fetches` so far."""
    links = (
        extract_listing_cards(fetches, shop)
        .where(isnotnull("link"))
        .groupBy("link")
        .agg(count("*").alias("cards"))
    )
    pending = join_product_pages(links, latest_fetches(fetches.drop("html"))).where(
        ~is_successful_fetch()
    )
    state = when(col("stored"), "failed").otherwise("missing").alias("state")
    return pending.select(
        "link", state, "cards", coalesce("fetches", lit(0)).alias("fetches")
    )


def recrawl_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product links that the next crawl should fetch."""
    return find_pages_to_recrawl(read_table(spark, data_dir, "shop_pages"))


def listing_frontier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the URL, fetch count and fetch state of each listing page up to the highest stored page number."""
    return get_listing_statuses(
        latest_fetches(read_table(spark, data_dir, "shop_pages").drop("html"))
    )


def page_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored responses of successful fetches."""
    return read_table(spark, data_dir, "shop_pages").where(is_successful_fetch())


def listing_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each card's link and whether any fetch of it is stored."""
    fetches = read_table(spark, data_dir, "shop_pages")
    joined = join_product_pages(
        extract_listing_cards(fetches), fetches.select("url").distinct()
    )
    return joined.select("page_no", "card_no", "link", col("stored").alias("fetched"))


def follow_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each card with the latest status and fetch count of its linked product page."""
    fetches = read_table(spark, data_dir, "shop_pages")
    joined = join_product_pages(
        extract_listing_cards(fetches), latest_fetches(fetches.drop("html"))
    )
    return joined.select(
        "page_no", "card_no", "link", "stored", "status", "fetches"
    ).fillna({"fetches": 0})
