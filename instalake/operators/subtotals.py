"""Aggregate at multiple named grains using grouping sets."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc_nulls_first, grouping_id, lit

from instalake.operators.screening import first_matching_condition
from instalake.operators.sequences import top_per_group


def with_subtotals(
    df: DataFrame, grains: Mapping[str, Sequence[str]], *aggregates: Column
) -> DataFrame:
    """Aggregate `df` at each grain in a single pass, including a grand total as the grain 'all'.

    The `grain` column distinguishes nulls introduced by subtotals from null grouping values.
    """
    grains = {**grains, "all": []}
    group_columns = list(
        dict.fromkeys(name for names in grains.values() for name in names)
    )

    def get_grouping_id(names: Sequence[str]) -> int:
        return sum(
            2**bit
            for bit, name in enumerate(reversed(group_columns))
            if name not in names
        )

    grain = first_matching_condition(
        **{
            label: grouping_id() == get_grouping_id(names)
            for label, names in grains.items()
        }
    )
    totals_df = df.groupingSets(list(grains.values()), *group_columns).agg(
        grain.alias("grain"), *aggregates
    )
    # Spark's grouping sets return no rows for empty input, so add a fallback grand total row.
    fallback_df = df.limit(0).agg(
        lit("all").alias("grain"), *aggregates, lit(True).alias("stand_in")
    )
    union_df = totals_df.unionByName(fallback_df, allowMissingColumns=True)
    deduplicated_df = top_per_group(
        union_df, ["grain", *group_columns], [asc_nulls_first("stand_in")], 1
    )
    return deduplicated_df.select(
        "grain", *(name for name in totals_df.columns if name != "grain")
    )
