"""Build the catalog, which holds one average price per brand and model."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    inline,
    isnotnull,
    sort_array,
    struct,
    when,
)

from instalake.functions.prices import mean_of_parts, split_price_parts, usable_price
from instalake.functions.text import extract_brand, extract_model
from instalake.functions.times import timestamp_literal
from instalake.operators.joins import null_safe_join
from instalake.operators.numbering import add_row_numbers
from instalake.operators.screening import with_columns_evaluated_once

MODEL_KEYS = ("smartphone_brand", "smartphone_model")


def with_brand_and_model(offers: DataFrame) -> DataFrame:
    """Split `title` into brand and model at its first space, with no trimming or case folding."""
    title = col("title")
    return offers.withColumns(
        {
            "smartphone_brand": extract_brand(title),
            "smartphone_model": extract_model(title),
        }
    )


def aggregate_price_totals(
    offers: DataFrame, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Aggregate `split_price_parts` by group and `place` into an exact `total` and counts of `numbers` and `offers`.

    Every offer has a part at place 0, so that row's counts and `extra_aggs` cover the whole group.
    """
    parts = offers.select(
        "*",
        inline(split_price_parts(col("price").cast("string"))).alias(
            "_place", "_digits"
        ),
    )
    return parts.groupBy(*keys, col("_place").alias("place")).agg(
        F.sum("_digits").alias("total"),
        count("_digits").alias("numbers"),
        count("*").alias("offers"),
        *extra_aggs,
    )


def mean_prices_from_totals(
    totals: DataFrame, keys: Sequence[str], output_col: str
) -> DataFrame:
    """Compute each group's exact mean price from `aggregate_price_totals`, truncated toward zero, as `output_col`.

    Prices that are not plain decimal numbers are ignored. The mean is null if there are no numeric prices or it
    overflows the catalog's 32-bit price column. Each group collects one value per 20 digits of its longest price.
    """
    extra_cols = [
        column
        for column in totals.columns
        if column not in (*keys, "place", "total", "numbers")
    ]
    aggregated = totals.groupBy(*keys).agg(
        sort_array(collect_list(struct("place", "total"))).alias("totals"),
        *(
            F.max(when(col("place") == 0, col(column))).alias(column)
            for column in ("numbers", *extra_cols)
        ),
    )
    return aggregated.select(
        *keys,
        mean_of_parts(col("totals"), col("numbers")).alias(output_col),
        *extra_cols,
    )


def average_prices_by_model(offers: DataFrame, *extra_keys: str) -> DataFrame:
    """Compute each model's mean `smartphone_price` and number of `offers`. Duplicate offers count toward the mean."""
    keys = [*MODEL_KEYS, *extra_keys]
    return mean_prices_from_totals(
        aggregate_price_totals(with_brand_and_model(offers), keys),
        keys,
        "smartphone_price",
    )


def assign_model_ids(models: DataFrame, first_id: int = 0) -> DataFrame:
    """Prepend a consecutive `smartphone_id`, ordered by brand and model so that rebuilds assign the same IDs."""
    return add_row_numbers(models, MODEL_KEYS, "smartphone_id", first_id).select(
        "smartphone_id", *models.columns
    )


def with_new_prices(catalog: DataFrame, prices: DataFrame) -> DataFrame:
    """Add `new_price` from the matching model in `prices`, falling back to the current catalog price."""
    joined = null_safe_join(
        catalog,
        prices.select(*MODEL_KEYS, col("smartphone_price").alias("new_price")),
        MODEL_KEYS,
    )
    return joined.withColumn("new_price", coalesce("new_price", "smartphone_price"))


def split_at_last_crawl(offers: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split offers into earlier crawls and the latest crawl. Both filters are pushed down to the scan."""
    latest_crawl = offers.agg(F.max("crawled_at")).first()[0]
    if latest_crawl is None:
        return offers, offers
    return offers.where(
        col("crawled_at") < timestamp_literal(latest_crawl)
    ), offers.where(col("crawled_at") == timestamp_literal(latest_crawl))


def filter_priced_offers(offers: DataFrame) -> DataFrame:
    """Return the offers with a positive price, with `price` cast to double."""
    parsed = with_columns_evaluated_once(
        offers.withColumnRenamed("price", "price_text"),
        price=usable_price(col("price_text")),
    )
    return parsed.where(isnotnull("price")).select(offers.columns)
