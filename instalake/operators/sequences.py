"""Skew-tolerant window calculations over ordered groups.

A standard window processes each group in a single task. Here, hot groups are split by sort key into slices that
run in separate tasks. Each slice is reduced to one row of partial aggregates, which is used to carry results
across slice boundaries.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    explode,
    get,
    greatest,
    isnotnull,
    last,
    lit,
    max_by,
    sequence,
    size,
    struct,
    when,
)

from instalake.operators.joins import null_safe_join
from instalake.operators.screening import with_columns_evaluated_once
from instalake.operators.skew import RowSample
from instalake.workspace import materialize, materialize_as_constant

SLICE = "_slice"

_PRECEDING_ROWS = (Window.unboundedPreceding, -1)
_ALL_ROWS = (Window.unboundedPreceding, Window.unboundedFollowing)


@dataclass(frozen=True)
class SliceAggregate:
    """A window aggregate that can be computed per slice and then combined."""

    value: Column
    over_window: Callable[[Column], Column]
    over_slice: Callable[[Column, Column], Column]
    combine: Callable[[Column, Column], Column]
    frame: tuple[int, int] = _PRECEDING_ROWS


def sum_before(value: Column) -> SliceAggregate:
    """Sum `value` over the preceding rows in the group, defaulting to 0 if there are none."""
    return SliceAggregate(
        value,
        over_window=F.sum,
        over_slice=lambda values, _: F.sum(values),
        combine=lambda local, carry: coalesce(local, lit(0)) + coalesce(carry, lit(0)),
    )


def max_before(value: Column) -> SliceAggregate:
    """Take the maximum `value` over the preceding rows in the group."""
    return SliceAggregate(
        value,
        over_window=F.max,
        over_slice=lambda values, _: F.max(values),
        combine=greatest,
    )


def last_before(value: Column) -> SliceAggregate:
    """Take the last non-null `value` from the preceding rows in the group."""
    return SliceAggregate(
        value,
        over_window=lambda values: last(values, ignorenulls=True),
        over_slice=lambda values, sort_key: max_by(
            values, when(values.isNotNull(), sort_key)
        ),
        combine=coalesce,
    )


def group_sum(value: Column) -> SliceAggregate:
    """Sum `value` over the entire group."""
    return replace(
        sum_before(value),
        combine=lambda local, carry: coalesce(carry, local),
        frame=_ALL_ROWS,
    )


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by `keys` (null-safe) and sorted ascending by `order`, which must be unique within each group.

    `sliced` includes the `SLICE` column, which holds the slice index for hot groups and null for all other groups.
    `hot_slices` lists the keys and indices of those slices, or is None if there are no hot groups.
    """

    sliced: DataFrame
    keys: Sequence[str]
    order: Sequence[str]
    hot_slices: DataFrame | None

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        sample: RowSample | None = None,
    ) -> "OrderedGroups":
        """Split hot groups into slices. `df` is scanned several times, so materialize it first if it is expensive."""
        boundaries = (sample or RowSample(df)).cut_points(keys, order_by)
        if boundaries is None:
            return cls(
                df.withColumn(SLICE, lit(None).cast("int")), keys, order_by, None
            )
        hot_slices = boundaries.select(
            *keys, explode(sequence(lit(0), size("_cuts"))).alias(SLICE)
        )
        return cls(
            _assign_slices(df, boundaries, keys, order_by), keys, order_by, hot_slices
        )

    @property
    def rows(self) -> DataFrame:
        return self.sliced.drop(SLICE)

    def fold(self, **aggregates: SliceAggregate) -> "OrderedGroups":
        """Add one column per aggregate. Chained calls can reference earlier results and share a single shuffle."""
        slice_window = Window.partitionBy(*self.keys, SLICE).orderBy(*self.order)
        df, carry = self.sliced, {name: lit(None) for name in aggregates}
        if self.hot_slices is not None:
            df = null_safe_join(
                df, broadcast(self._carried(aggregates)), [*self.keys, SLICE]
            )
            carry = {name: col("_carried")[name] for name in aggregates}
        result_columns = {
            name: agg.combine(
                agg.over_window(agg.value).over(slice_window.rowsBetween(*agg.frame)),
                carry[name],
            )
            for name, agg in aggregates.items()
        }
        return replace(self, sliced=df.withColumns(result_columns).drop("_carried"))

    def _carried(self, aggregates: dict[str, SliceAggregate]) -> DataFrame:
        """Return one row per slice of a hot group, with each aggregate computed over the slices in its frame."""
        sort_key = struct(*self.order)
        has_value = reduce(or_, (agg.value.isNotNull() for agg in aggregates.values()))
        partials_df = (
            self.sliced.where(isnotnull(SLICE) & has_value)
            .groupBy(SLICE, *self.keys)
            .agg(
                *(
                    agg.over_slice(agg.value, sort_key).alias(name)
                    for name, agg in aggregates.items()
                )
            )
        )
        group_window = Window.partitionBy(*self.keys).orderBy(SLICE)
        carry = (
            agg.over_window(col(name))
            .over(group_window.rowsBetween(*agg.frame))
            .alias(name)
            for name, agg in aggregates.items()
        )
        all_slices = null_safe_join(self.hot_slices, partials_df, [*self.keys, SLICE])
        return materialize_as_constant(
            all_slices.select(*self.keys, SLICE, struct(*carry).alias("_carried"))
        )


def as_of_join(
    df: DataFrame,
    history: DataFrame,
    keys: Sequence[str],
    as_of: Column,
    valid_from: Column,
    row_id: str,
    strict: bool = False,
) -> DataFrame:
    """Join each row to the `history` row with the same `keys` and the latest `valid_from` at or before `as_of`.

    With `strict`, `valid_from` must be before `as_of`. Unmatched rows get null history columns, and null keys never
    match. `history` must be unique by key and `valid_from`, and `row_id` must be unique in `df`. Both sides are
    unioned into one ordered sequence, so the cost is that of a sort regardless of how many rows share a key.
    """
    value_columns = [name for name in history.columns if name not in keys]
    versions = history.dropna(subset=list(keys)).select(
        *keys,
        valid_from.alias("_at"),
        lit(1 if strict else -1).alias("_side"),
        struct(*value_columns).alias("_version")
    )
    union_df = df.withColumns({"_at": as_of, "_side": lit(0)}).unionByName(
        versions, allowMissingColumns=True
    )
    groups = OrderedGroups.of(union_df, keys, ["_at", "_side", row_id]).fold(
        _found=last_before(col("_version"))
    )
    return groups.rows.where(col("_side") == 0).select(*df.columns, "_found.*")


def exact_medians(
    df: DataFrame, keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Compute the exact median of the non-null `value_col` per group, averaging the middle two for even counts.

    Uses a sorted histogram because Spark's built-in `median` buffers a group's values in a single task's memory.
    """
    histogram = materialize(
        df.groupBy(*keys, value_col).agg(F.count("*").alias("_count"))
    )
    count = col("_count")
    count_below = col("_below")
    group_size = col("_size")
    ranked_df = (
        OrderedGroups.of(histogram, keys, [value_col])
        .fold(_below=sum_before(count), _size=group_sum(count))
        .rows
    )
    middle_df = ranked_df.where(
        (2 * count_below <= group_size) & (group_size <= 2 * (count_below + count))
    )
    return middle_df.groupBy(*keys).agg(avg(value_col).alias(output_col))


def top_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column], n: int
) -> DataFrame:
    """Return the top `n` rows per group by `order_by`, with their one-based row number in `place`.

    Spark applies the `row_number` limit in each task before the shuffle, so even hot groups shuffle only a few rows.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).where(col("place") <= n)


def _assign_slices(
    df: DataFrame, boundaries: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Assign each row a slice index: the number of boundaries in its group at or before its sort key.

    Uses a binary search, unrolled so that it runs in Spark's generated code.
    """
    max_boundaries = max(row[0] for row in boundaries.select(size("_cuts")).collect())
    slice_index = col("_passed")
    search_df = null_safe_join(df, broadcast(boundaries), keys).withColumns(
        {"_passed": when(isnotnull("_cuts"), 0), "_position": struct(*order_by)}
    )
    for step in (2**bit for bit in reversed(range(max_boundaries.bit_length()))):
        reaches_boundary = get("_cuts", slice_index + (step - 1)) <= col("_position")
        search_df = search_df.withColumn(
            "_passed", slice_index + when(reaches_boundary, step).otherwise(0)
        )
    return with_columns_evaluated_once(search_df, **{SLICE: slice_index}).select(
        *df.columns, SLICE
    )
