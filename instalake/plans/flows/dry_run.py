"""Dry run that reports what the jobs would reject without writing any output."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, lit

from instalake.operators.decisions import answer_requests
from instalake.operators.messages import validate_messages
from instalake.plans.blacklist.dumps import decode_records
from instalake.plans.blacklist.publishing import encode_messages
from instalake.plans.crawl.extraction import complete_products
from instalake.sources.datasets import read_table, read_tables


def count_rejects(stages: Mapping[str, DataFrame]) -> DataFrame:
    """Count `rejects` by stage and reason, along with their `share` of the stage's rows.

    `stages` maps each stage name to its validation results, where `reason` is null for valid rows.
    """
    reasons = (
        df.select(lit(stage).alias("stage"), "reason") for stage, df in stages.items()
    )
    counts = (
        reduce(DataFrame.union, reasons)
        .groupBy("stage", "reason")
        .agg(count("*").alias("rejects"))
    )
    share = col("rejects") / F.sum("rejects").over(Window.partitionBy("stage"))
    return counts.withColumn("share", share).where(isnotnull("reason"))


def reject_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize how much of each pending input would be quarantined, by reason."""
    responses = answer_requests(
        *read_tables(spark, data_dir, "api_requests", "blacklist", "smartphones")
    )
    return count_rejects(
        {
            "cards": complete_products(spark, data_dir),
            "decode": decode_records(spark, data_dir),
            "publish": encode_messages(spark, data_dir),
            "ingest": validate_messages(read_table(spark, data_dir, "blacklist_topic")),
            "decide": responses.select(col("error").alias("reason")),
        }
    )
