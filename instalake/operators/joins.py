"""Lookup joins that keep partitions balanced when join keys are skewed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)

from instalake.operators.skew import RowSample, fits_in_broadcast
from instalake.workspace import materialize


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join on `keys` using null-safe equality. Each key column appears once in the result."""
    right_keys = {key: f"_right_{key}" for key in keys}
    joined = left.join(
        right.withColumnsRenamed(right_keys),
        [col(key).eqNullSafe(col(right_key)) for key, right_key in right_keys.items()],
        how,
    )
    if how == "full":
        joined = joined.withColumns(
            {key: coalesce(key, right_key) for key, right_key in right_keys.items()}
        )
    return joined.drop(*right_keys.values())


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    sample: RowSample | None = None,
) -> DataFrame:
    """Join `df` to a `lookup` table with one or a few rows per key. `how` is left, inner, semi or anti.

    Spark broadcasts a lookup within the broadcast threshold; larger lookups use `salted_join`. Pass a `sample` of
    the underlying table if `df` is expensive to compute.
    """
    if fits_in_broadcast(lookup):
        return df.join(lookup, list(keys), how)
    return salted_join(df, lookup, keys, how, sample)


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    sample: RowSample | None = None,
) -> DataFrame:
    """Run a shuffle join, salting each hot key of `df`, including null, across as many tasks as it needs.

    Only the lookup rows for hot keys are replicated.
    """
    keys = list(keys)
    hot_keys = (sample or RowSample(df)).hot_keys(keys)
    if hot_keys is None:
        return df.join(lookup, keys, how)

    hot_keys = broadcast(hot_keys)
    num_salts = coalesce("_slices", lit(1))
    # Unlike a random salt, this is deterministic across task retries. The partition ID spreads out even identical
    # rows. Hashing just one other column spreads rows within a partition without preventing column pruning.
    hash_col = next((name for name in df.columns if name not in keys), keys[0])
    salt = (pmod(xxhash64(hash_col), num_salts) + spark_partition_id()) % num_salts
    salted = null_safe_join(df, hot_keys, keys).withColumn("_salt", salt.cast("int"))
    replicated = null_safe_join(lookup, hot_keys, keys).withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    )
    return (
        salted.drop("_slices")
        .join(replicated.drop("_slices"), [*keys, "_salt"], how)
        .drop("_salt")
    )


def prefilter_lookup(lookup: DataFrame, key: str, sample: RowSample) -> DataFrame:
    """Filter a large `lookup` to the keys of the sampled table if that table is small; otherwise return it as is.

    This lets a micro-batch scan a large lookup table once instead of shuffling it.
    """
    small_df = None if fits_in_broadcast(lookup) else sample.all_rows_if_few()
    if small_df is None or not fits_in_broadcast(small_df.select(key)):
        return lookup
    return lookup.join(small_df.select(key), key, "semi")


def filter_by_time_spans(
    history: DataFrame, spans: DataFrame, key: str, time_col: str
) -> DataFrame:
    """Keep `history` rows with `time_col` in their key's [`since`, `until`]. `spans` must have one row per key."""
    joined = lookup_join(history, materialize(spans), [key], "inner")
    return materialize(
        joined.where(col(time_col).between(col("since"), col("until"))).select(
            history.columns
        )
    )
