"""Row validation helpers. The `reason` column is null for valid rows and otherwise names the failed check."""

from collections.abc import Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    char_length,
    coalesce,
    col,
    inline,
    isnotnull,
    lit,
    struct,
    when,
)

INT32 = range(-(2**31), 2**31)

# Database column limits, given as an integer range or a maximum length in characters.
BLACKLIST_LIMITS = {"id": INT32, "phone": 10}
LOG_LIMITS = {"url": 255, "ctn": 10, "result": 64}


def first_matching_condition(**conditions: Column) -> Column:
    """Return the name of the first true condition, or null if none is true."""
    return coalesce(*(when(condition, name) for name, condition in conditions.items()))


def accepted(validated_df: DataFrame) -> DataFrame:
    """Return the valid rows without the `reason` column."""
    return validated_df.where(col("reason").isNull()).drop("reason")


def rejected(validated_df: DataFrame) -> DataFrame:
    """Return the invalid rows, which have a non-null `reason`."""
    return validated_df.where(col("reason").isNotNull())


def nullify_raw_columns_if_valid(validated_df: DataFrame, *columns: str) -> DataFrame:
    """Set raw columns to null in valid rows to avoid storing them again. Only quarantined rows need them."""
    return validated_df.withColumns(
        {name: when(isnotnull("reason"), col(name)) for name in columns}
    )


def exceeds_limits(limits: Mapping[str, int | range], *columns: str) -> Column:
    """Check whether any of `columns` (by default, all in `limits`) exceeds its limit. Nulls are within limits."""

    def exceeds_limit(name: str) -> Column:
        limit = limits[name]
        return (
            ~col(name).between(limit[0], limit[-1])
            if isinstance(limit, range)
            else char_length(name) > limit
        )

    return coalesce(reduce(or_, map(exceeds_limit, columns or limits)), lit(False))


def column_types(limits: Mapping[str, int | range]) -> str:
    """Format the limits as SQL column definitions."""
    return ", ".join(
        f"{name} {'INT' if limit == INT32 else f'VARCHAR({limit})'}"
        for name, limit in limits.items()
    )


def with_columns_evaluated_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns, ensuring each is evaluated only once per row.

    The optimizer inlines a regular column's expression into every filter that references it. Wrapping the
    expressions in a single-row generator acts as an optimization barrier.
    """
    return df.select(
        "*",
        inline(array(struct(*(expr.alias(name) for name, expr in columns.items())))),
    )
