"""Detect data skew by finding groups that are too large for a single task.

Placeholder phone numbers, promoted links and best-selling titles can each account for a third of a table. These
hot keys are detected from a random sample whose size depends only on the task count. Sampling affects only
partitioning, never results.
"""

from collections.abc import Callable, Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    size,
    sort_array,
    struct,
)

from instalake.workspace import materialize_as_constant

MIN_SLICE_SETTING = "spark.instalake.minSliceRows"
DEFAULT_MIN_SLICE_ROWS = 20_000

SLICES_PER_TASK = 4
SAMPLED_ROWS_PER_SLICE = 32

# Spark's minimum file split size. Inputs with less than this per core leave cores idle.
SMALLEST_SPLIT_BYTES = 4 * 1024**2


def target_task_count(spark: SparkSession) -> int:
    """Return the number of tasks a stage needs to fully utilize the cluster."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate without triggering a Spark job."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def fits_in_broadcast(df: DataFrame) -> bool:
    """Whether `rows` are within `spark.sql.autoBroadcastJoinThreshold`."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimated_bytes(df) <= threshold


def estimate_partition_count(df: DataFrame) -> int:
    """Estimate the partition count for expensive work on `df`: at least one per core, scaling with input size."""
    spark = df.sparkSession
    num_splits = estimated_bytes(df) // SMALLEST_SPLIT_BYTES
    return max(
        spark.sparkContext.defaultParallelism, min(num_splits, target_task_count(spark))
    )


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a small input across all cores before expensive per-row work. Large inputs have enough splits."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df
        if df.isStreaming or estimated_bytes(df) > num_cores * SMALLEST_SPLIT_BYTES
        else df.repartition(num_cores)
    )


class RowSample:
    """A lazily computed sample of `df` for detecting hot keys.

    Slices are sized to give `SLICES_PER_TASK` slices per task, and a group is hot if it exceeds one slice. The
    number of hot groups and slice boundaries is therefore bounded by a multiple of the task count. Use `prepare`
    to derive expensive key columns on the sampled rows only.
    """

    def __init__(
        self, df: DataFrame, prepare: Callable[[DataFrame], DataFrame] = lambda df: df
    ):
        self._rows = df
        self._prepare = prepare
        self._hot_keys: dict[tuple[str, ...], DataFrame | None] = {}

    def hot_keys(self, keys: Sequence[str]) -> DataFrame | None:
        """Return the hot keys with their slice counts in `_slices`, or None if there are no hot keys."""
        if self._drawn is None:
            return None
        keys = tuple(keys)
        if keys not in self._hot_keys:
            sample_df, samples_per_slice = self._drawn
            counts = sample_df.groupBy(*keys).agg(
                ceil(count("*") / samples_per_slice).cast("int").alias("_slices")
            )
            self._hot_keys[keys] = _materialize_if_nonempty(
                counts.where(col("_slices") > 1)
            )
        return self._hot_keys[keys]

    def cut_points(
        self, keys: Sequence[str], order_by: Sequence[str]
    ) -> DataFrame | None:
        """Return the hot keys with `_cuts`, the sorted `order_by` values that start a new slice, or None if none."""
        if self._drawn is None:
            return None
        sample_df, samples_per_slice = self._drawn
        sort_keys = sort_array(collect_list(struct(*order_by)))
        boundaries = F.filter(
            sort_keys, lambda _, index: (index > 0) & (index % samples_per_slice == 0)
        )
        return _materialize_if_nonempty(
            sample_df.groupBy(*keys)
            .agg(boundaries.alias("_cuts"))
            .where(size("_cuts") > 0)
        )

    def all_rows_if_few(self) -> DataFrame | None:
        """Return all prepared rows if the row count is within the minimum slice size, otherwise None."""
        return self._prepare(self._rows) if self._drawn is None else None

    @cached_property
    def _drawn(self) -> tuple[DataFrame, int] | None:
        """The sample and the number of sampled rows per slice, or None if the table fits in a minimum-size slice."""
        spark = self._rows.sparkSession
        row_count = self._rows.count()
        min_slice_rows = int(
            spark.conf.get(MIN_SLICE_SETTING, str(DEFAULT_MIN_SLICE_ROWS))
        )
        if row_count <= min_slice_rows:
            return None
        rows_per_slice = max(
            min_slice_rows, row_count // (SLICES_PER_TASK * target_task_count(spark))
        )
        samples_per_slice = min(SAMPLED_ROWS_PER_SLICE, rows_per_slice)
        return (
            self._prepare(
                self._rows.sample(samples_per_slice / rows_per_slice, seed=0)
            ),
            samples_per_slice,
        )


def _materialize_if_nonempty(df: DataFrame) -> DataFrame | None:
    materialized_df = materialize_as_constant(df)
    return None if materialized_df.isEmpty() else materialized_df
