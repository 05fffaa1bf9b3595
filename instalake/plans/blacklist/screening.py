"""Screening applications against the blacklist, by exact lookup or with a Bloom filter."""

from pyspark.sql import DataFrame, SparkSession

from instalake.operators.bloom import FILTER_SCHEMA, build_bloom_filter, with_membership
from instalake.operators.decisions import listed_phones, with_blacklist_hits
from instalake.operators.joins import lookup_join
from instalake.sources.datasets import read_tables
from instalake.sources.tables import VersionedTable
from instalake.workspace import new_scratch_path


def run_summary_publishing(blacklist: DataFrame, path: str) -> None:
    """Overwrite the Bloom filter of blacklisted phones at `path`.

    The filter has no false negatives and a false positive rate of about 1%.
    """
    VersionedTable(blacklist.sparkSession, path, FILTER_SCHEMA).replace(
        build_bloom_filter(blacklist, "phone")
    )


def prescreen(applications: DataFrame, filter_path: str) -> DataFrame:
    """Add `maybe_listed` using only the published Bloom filter. Only flagged applications need an exact lookup."""
    filter_table = VersionedTable(applications.sparkSession, filter_path, FILTER_SCHEMA)
    if not filter_table.exists():
        raise FileNotFoundError(
            f"no blacklist summary has been published at {filter_path}"
        )
    return with_membership(applications, "ctn", filter_table.read(), "maybe_listed")


def blacklist_prescreen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the blacklist's Bloom filter and prescreen all applications with it."""
    applications, blacklist = read_tables(spark, data_dir, "applications", "blacklist")
    path = new_scratch_path(spark, "blacklist-summary")
    run_summary_publishing(blacklist, path)
    return prescreen(applications, path).select("application_id", "maybe_listed")


def blacklist_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each application with the number of blacklist rows that match its phone."""
    screened = with_blacklist_hits(
        *read_tables(spark, data_dir, "applications", "blacklist")
    )
    return screened.select("application_id", "hits", "blacklisted")


def blacklist_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per application with a blacklisted phone, including when the phone was first listed."""
    applications, blacklist = read_tables(spark, data_dir, "applications", "blacklist")
    return lookup_join(applications, listed_phones(blacklist), ["ctn"], "inner").select(
        "application_id", "ctn", "listed_at"
    )
