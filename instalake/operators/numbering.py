"""Assign consecutive row numbers across an entire table."""

from collections.abc import Sequence
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    monotonically_increasing_id,
    spark_partition_id,
)

from instalake.operators.joins import lookup_join
from instalake.workspace import materialize

# `monotonically_increasing_id` stores the row index within a partition in its lower 33 bits.
ROW_BITS = 33


def row_index_in_partition() -> Column:
    """Return the zero-based index of each row within its partition."""
    return monotonically_increasing_id().bitwiseAND(2**ROW_BITS - 1)


def add_row_numbers(
    df: DataFrame, order_by: Sequence[str], output_col: str, first: int = 0
) -> DataFrame:
    """Add row numbers as `output_col`, starting at `first` and ordered by `order_by` with nulls first.

    Rows are range-partitioned, sorted and materialized with their index within the partition. Only one count per
    partition is collected to compute the partition offsets. If `order_by` is unique, the result is independent of
    the input partitioning.
    """
    indexed_df = materialize(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumns(
            {"_partition": spark_partition_id(), output_col: row_index_in_partition()}
        )
    )
    counts = dict(indexed_df.groupBy("_partition").count().collect())
    offsets = accumulate(
        (counts.get(partition, 0) for partition in range(max(counts, default=0))),
        initial=first,
    )
    partition_offset = expr(f"array({', '.join(f'{offset}L' for offset in offsets)})")[
        col("_partition")
    ]
    return indexed_df.withColumn(output_col, partition_offset + col(output_col)).drop(
        "_partition"
    )


def add_row_numbers_in_file_order(
    df: DataFrame, output_col: str, first: int = 0
) -> DataFrame:
    """Add row numbers as `output_col`, starting at `first` and following the row order of the Parquet files.

    `df` must be a file scan, optionally filtered. One count per file is collected, and rows are not shuffled as
    long as those counts can be broadcast. Numbering is deterministic for the same files, with gaps only where a
    filtered-out row precedes a retained one.
    """
    indexed_df = df.select(
        "*",
        col("_metadata.file_path").alias("_file"),
        col("_metadata.row_index").alias(output_col),
    )
    counts = (
        indexed_df.groupBy("_file")
        .agg((F.max(output_col) + 1).alias("size"))
        .toArrow()
        .sort_by("_file")
    )
    offsets = pa.array(
        accumulate(counts["size"].to_pylist(), initial=first), pa.int64()
    )[:-1]
    file_offsets = df.sparkSession.createDataFrame(
        pa.table({"_file": counts["_file"], "_start": offsets})
    )
    joined_df = lookup_join(indexed_df, file_offsets, ["_file"], "inner")
    return joined_df.select(
        *df.columns, (col("_start") + col(output_col)).alias(output_col)
    )
