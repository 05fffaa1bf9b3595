"""Raw product page fields, for validating selectors and patterns against the shop's actual HTML."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, posexplode, split

from instalake.functions.prices import page_price
from instalake.functions.specs import ram_text, storage_text
from instalake.operators.pages import (
    DEFAULT_SHOP,
    PRODUCT_FIELDS,
    Shop,
    is_successful_fetch,
    latest_fetches,
    parse_html,
)
from instalake.sources.datasets import read_table

SPEC_SEPARATOR = ", "
LABEL_SEPARATOR = ": "


def product_fetches(fetches: DataFrame, shop: Shop = DEFAULT_SHOP) -> DataFrame:
    """Filter to product page fetches, regardless of status."""
    return fetches.where(col("url").startswith(shop.product_prefix))


def extract_specifications(fetches: DataFrame, shop: Shop = DEFAULT_SHOP) -> DataFrame:
    """Return one row per 'name: value' segment in the excerpt of each product's latest fetch.

    `piece_no` is the 1-based position among all segments, including unlabelled ones.
    """
    pages = latest_fetches(
        parse_html(product_fetches(fetches, shop), shop).select(
            "url", "fetched_at", "fetch_id", "excerpt"
        )
    )
    segments = pages.select(
        "url", posexplode(split("excerpt", SPEC_SEPARATOR)).alias("place", "piece")
    )
    parts = split("piece", LABEL_SEPARATOR, 2)
    return segments.where(col("piece").contains(LABEL_SEPARATOR)).select(
        "url",
        (col("place") + 1).alias("piece_no"),
        parts[0].alias("spec_name"),
        parts[1].alias("spec_value"),
    )


def product_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract title, seller, price text and excerpt from each successful product fetch, keeping incomplete rows."""
    fetches = product_fetches(read_table(spark, data_dir, "shop_pages")).where(
        is_successful_fetch()
    )
    return parse_html(fetches.select("fetch_id", "status", "html")).select(
        "fetch_id", *PRODUCT_FIELDS
    )


def excerpt_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract all labelled specifications for each product, not only RAM and storage."""
    return extract_specifications(read_table(spark, data_dir, "shop_pages"))


def parse_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw price text and parsed integer price of each product fetch."""
    return product_fields(spark, data_dir).select(
        "fetch_id", "price_text", page_price(col("price_text")).alias("price")
    )


def extract_ram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the RAM size from each product fetch's excerpt."""
    return product_fields(spark, data_dir).select(
        "fetch_id", ram_text(col("excerpt")).alias("ram")
    )


def extract_storage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the built-in storage size from each product fetch's excerpt."""
    return product_fields(spark, data_dir).select(
        "fetch_id", storage_text(col("excerpt")).alias("memory")
    )
