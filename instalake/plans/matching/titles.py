"""Fuzzy title matching based on string similarity."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    isnotnull,
    lit,
    min_by,
    monotonically_increasing_id,
    struct,
)

from instalake.functions.text import normal_form
from instalake.operators.graphs import (
    connected_components,
    build_star_edges,
    with_component,
)
from instalake.operators.joins import lookup_join
from instalake.operators.screening import with_columns_evaluated_once
from instalake.operators.trigrams import best_matches, with_trigrams
from instalake.operators.typos import GAP_KEY_COLUMNS, generate_gap_keys
from instalake.sources.datasets import read_table, read_tables
from instalake.workspace import materialize


def get_normalized_titles(offers: DataFrame) -> DataFrame:
    """Return each distinct `normal_title` with its offer count and a `title_id`, stable only once materialized."""
    raw_titles = offers.groupBy("title").agg(count("*").alias("offers"))
    normalized = with_columns_evaluated_once(
        raw_titles, normal_title=normal_form(col("title"))
    ).where(isnotnull("normal_title"))
    title_counts = normalized.groupBy("normal_title").agg(
        F.sum("offers").alias("offers")
    )
    return title_counts.withColumn("title_id", monotonically_increasing_id())


def catalog_titles(catalog: DataFrame) -> DataFrame:
    """Return each catalog row's ID and `normal_title`, which is null if the brand or model is null."""
    title = concat("smartphone_brand", lit(" "), "smartphone_model")
    return catalog.select("smartphone_id", normal_form(title).alias("normal_title"))


def group_variants(offers: DataFrame) -> DataFrame:
    """Cluster normalized titles transitively linked by single edits, labelling each group by its most frequent title."""
    titles = materialize(get_normalized_titles(offers))
    gap_keys = materialize(generate_gap_keys(titles, "title_id", "normal_title"))
    members = materialize(
        with_component(
            titles,
            "title_id",
            connected_components(
                build_star_edges(gap_keys, GAP_KEY_COLUMNS, "title_id")
            ),
        )
    )
    groups = members.groupBy("component").agg(
        min_by("normal_title", struct(-col("offers"), "normal_title")).alias(
            "group_title"
        ),
        count("*").alias("group_size"),
    )
    return lookup_join(members, groups, ["component"]).select(
        "normal_title", "offers", "group_title", "group_size"
    )


def match_to_catalog(
    offers: DataFrame, catalog: DataFrame, threshold: float = 0.7
) -> DataFrame:
    """Return each normalized title's best catalog match with a trigram Jaccard similarity of at least `threshold`."""
    titles = materialize(
        with_trigrams(get_normalized_titles(offers), "normal_title").withColumnRenamed(
            "title_id", "query_id"
        )
    )
    models = with_trigrams(catalog_titles(catalog), "normal_title").withColumnRenamed(
        "smartphone_id", "target_id"
    )
    matches = best_matches(titles.select("query_id", "grams"), models, threshold)
    return titles.join(matches, "query_id").select(
        "normal_title", col("target_id").alias("smartphone_id"), "similarity"
    )


def title_variant_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group misspelled and near-duplicate titles across all offers."""
    return group_variants(read_table(spark, data_dir, "offers"))


def approx_title_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match all crawled titles to the published catalog, tolerating typos and extra words."""
    return match_to_catalog(*read_tables(spark, data_dir, "offers", "smartphones"))
