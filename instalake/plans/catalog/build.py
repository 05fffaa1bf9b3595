"""The catalog job, which averages products CSV prices by brand and model and writes them to files and a database."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from instalake import schemas
from instalake.operators.catalog import (
    MODEL_KEYS,
    average_prices_by_model,
    assign_model_ids,
    with_brand_and_model,
)
from instalake.operators.joins import null_safe_join
from instalake.operators.skew import repartition_if_small
from instalake.plans.catalog.upkeep import CATALOG_KEY
from instalake.sources import csv_files
from instalake.sources.database import DatabaseTable, scratch_table
from instalake.sources.datasets import read_table, read_tables
from instalake.sources.tables import VersionedTable
from instalake.workspace import new_scratch_path

FILES_ONLY_SETTING = "spark.instalake.catalogFilesOnly"


def optional_catalog_table(spark: SparkSession) -> DatabaseTable | None:
    """Return a scratch database table for the catalog, or None if `FILES_ONLY_SETTING` is enabled."""
    if spark.conf.get(FILES_ONLY_SETTING, "false").lower() == "true":
        return None
    return scratch_table(spark, "smartphones", schemas.SMARTPHONES)


def catalog_at(spark: SparkSession, catalog_dir: str) -> VersionedTable:
    """Return the catalog table in `catalog_dir`. Each rebuild or price update atomically commits a new version."""
    return VersionedTable(spark, catalog_dir, schemas.SMARTPHONES, CATALOG_KEY)


def publish_catalog(
    catalog: DataFrame, catalog_dir: str, db_table: DatabaseTable | None = None
) -> DataFrame:
    """Overwrite the Parquet catalog in `catalog_dir` and the optional `db_table`, and return the published rows.

    The database table is loaded from the Parquet files, so both copies have the same rows and ids.
    """
    parquet_table = catalog_at(catalog.sparkSession, catalog_dir)
    parquet_table.replace(catalog)
    published = parquet_table.read()
    if db_table is not None:
        db_table.replace(published)
    return published


def run_catalog_build(
    spark: SparkSession,
    products_csv: str,
    catalog_dir: str,
    db_table: DatabaseTable | None = None,
) -> DataFrame:
    """Build and publish the catalog from a products CSV, and return its rows with each model's `offers` count.

    The catalog is fully materialized in the workspace before either sink is written.
    """
    catalog = assign_model_ids(
        average_prices_by_model(csv_files.read_products(spark, products_csv))
    )
    publish_catalog(catalog, catalog_dir, db_table)
    return catalog


def renumber_catalog(offers: DataFrame, published: DataFrame) -> DataFrame:
    """Return the id a rebuild assigns to each model in `offers`, with its lowest published id as `previous_id`."""
    models = assign_model_ids(
        with_brand_and_model(offers).select(*MODEL_KEYS).distinct()
    )
    previous_ids = published.groupBy(*MODEL_KEYS).agg(
        F.min("smartphone_id").alias("previous_id")
    )
    return null_safe_join(models, previous_ids, MODEL_KEYS).select(
        *MODEL_KEYS, "smartphone_id", "previous_id"
    )


def build_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the offers from all crawls as a products CSV and run the catalog job on it."""
    output_dir = new_scratch_path(spark, "catalog")
    products_csv = csv_files.write_products(
        repartition_if_small(read_table(spark, data_dir, "offers")), output_dir
    )
    return run_catalog_build(
        spark, products_csv, f"{output_dir}/smartphones", optional_catalog_table(spark)
    ).drop("offers")


def catalog_dense_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map the ids of a rebuilt catalog to the published ones."""
    return renumber_catalog(*read_tables(spark, data_dir, "offers", "smartphones"))


def title_brand_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each offer's title with the brand and model extracted from it."""
    return with_brand_and_model(read_table(spark, data_dir, "offers")).select(
        "title", *MODEL_KEYS
    )


def avg_price_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's average price and offer count across all crawls."""
    return average_prices_by_model(read_table(spark, data_dir, "offers"))


def catalog_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the catalog from all crawls and assign model ids, without publishing it."""
    return assign_model_ids(avg_price_by_model(spark, data_dir).drop("offers"))


def catalog_parquet_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the catalog built from all crawls as Parquet and read it back."""
    return publish_catalog(
        catalog_ids(spark, data_dir), new_scratch_path(spark, "smartphones")
    )


def catalog_jdbc_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the catalog built from all crawls to a database table and read it back."""
    db_table = scratch_table(spark, "smartphones", schemas.SMARTPHONES)
    db_table.replace(catalog_ids(spark, data_dir))
    return db_table.read()
