"""A catalog that treats titles differing only in case and whitespace as the same model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, min_by, struct

from instalake.functions.text import extract_brand, extract_model, normal_form
from instalake.operators.catalog import mean_prices_from_totals, aggregate_price_totals
from instalake.sources.datasets import read_table


def normalize_catalog(offers: DataFrame) -> DataFrame:
    """Return one row per normalized title, with its most frequent spelling as `display_title`.

    Offers are pre-aggregated by title, so each distinct title is normalized once.
    """
    title_totals = aggregate_price_totals(offers, ["title"])
    normalized_totals = title_totals.groupBy(
        normal_form(col("title")).alias("form"), "place"
    ).agg(
        min_by("title", struct(-col("offers"), "title")).alias("display_title"),
        count("*").alias("spellings"),
        *(F.sum(name).alias(name) for name in ("total", "numbers", "offers")),
    )
    mean_prices = mean_prices_from_totals(normalized_totals, ["form"], "price")
    normalized_title = col("form")
    return mean_prices.where(normalized_title.isNotNull()).select(
        extract_brand(normalized_title).alias("brand"),
        extract_model(normalized_title).alias("model"),
        "display_title",
        "spellings",
        "offers",
        "price",
    )


def catalog_normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the normalized catalog from all crawls."""
    return normalize_catalog(read_table(spark, data_dir, "offers"))
