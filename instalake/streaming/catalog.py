"""Incremental catalog price updates from a stream of offers, without rereading old offers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull
from pyspark.sql.streaming import StreamingQuery

from instalake.operators.catalog import (
    MODEL_KEYS,
    mean_prices_from_totals,
    aggregate_price_totals,
    with_brand_and_model,
)
from instalake.sources.datasets import stream_table
from instalake.sources.tables import VersionedTable
from instalake.streaming.progress import Progress
from instalake.workspace import materialize, new_scratch_path

RUNNING_CATALOG_SCHEMA = "smartphone_brand string, smartphone_model string, offers bigint, smartphone_price int, last_crawled timestamp_ntz"
_OVERFLOW_DIGITS_SCHEMA = (
    "smartphone_brand string, smartphone_model string, place int, total decimal(38, 0)"
)


def start_running_catalog(
    offers: DataFrame, catalog: VersionedTable, progress: Progress
) -> StreamingQuery:
    """Upsert each model that has new offers. The state is an exact sum, so prices do not depend on batch boundaries.

    A micro-batch contains only the totals it updates. Totals for overflow digits (those far from the decimal point,
    which few prices have) are therefore also persisted in a table next to the stream's checkpoint.
    """

    def process_batch(batch: DataFrame, _load_id: str) -> None:
        overflow_digits = VersionedTable(
            batch.sparkSession,
            f"{progress.path}/far-digits",
            _OVERFLOW_DIGITS_SCHEMA,
            [*MODEL_KEYS, "place"],
        )
        updated_totals = materialize(batch)
        is_overflow = col("place") != 0
        if not updated_totals.where(is_overflow).isEmpty():
            overflow_digits.upsert(updated_totals.where(is_overflow))
        totals = updated_totals.where(~is_overflow).unionByName(
            overflow_digits.read(), allowMissingColumns=True
        )
        catalog.upsert(
            mean_prices_from_totals(totals, MODEL_KEYS, "smartphone_price").where(
                isnotnull("offers")
            )
        )

    running_totals = aggregate_price_totals(
        with_brand_and_model(offers),
        MODEL_KEYS,
        F.max("crawled_at").alias("last_crawled"),
    )
    return progress.start(running_totals, process_batch, "update")


def stream_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all offers into a running catalog and return it."""
    output_dir = new_scratch_path(spark, "running-catalog")
    catalog = VersionedTable(
        spark, f"{output_dir}/catalog", RUNNING_CATALOG_SCHEMA, MODEL_KEYS
    )
    offers = stream_table(spark, data_dir, "offers")
    start_running_catalog(
        offers, catalog, Progress(f"{output_dir}/progress")
    ).awaitTermination()
    return catalog.read()
