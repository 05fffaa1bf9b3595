"""Skew-aware repartitioning that lets several windows over the same keys share one shuffle."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, isnotnull, lit, spark_partition_id, when

from instalake.operators.joins import null_safe_join
from instalake.operators.skew import RowSample
from instalake.workspace import materialize

SPLIT_COLUMN = "_part"


def repartition_groups(
    df: DataFrame, keys: Sequence[str], sample: RowSample | None = None
) -> DataFrame:
    """Repartition `df` by `keys` and a new salt column, `SPLIT_COLUMN`, so windows over them need no further shuffle.

    A non-skewed group stays in one partition and has a null salt. Hot keys, including null, are spread across many
    partitions. If no `sample` of the underlying table is given, `df` is materialized first and then sampled.
    """
    if sample is None:
        df = materialize(df)
        sample = RowSample(df)
    hot_keys = sample.hot_keys(keys)
    if hot_keys is None:
        return df.repartition(*keys).withColumn(SPLIT_COLUMN, lit(None).cast("int"))

    # The salt is deterministic across task retries. Including the partition ID spreads out even identical rows.
    salt = when(isnotnull("_slices"), F.hash(*df.columns, spark_partition_id()))
    salted = null_safe_join(df, broadcast(hot_keys), keys).select(
        *df.columns, salt.alias(SPLIT_COLUMN)
    )
    return salted.repartition(*keys, SPLIT_COLUMN)
