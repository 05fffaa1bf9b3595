"""Apply the income rule cumulatively across each applicant's instalment plans to limit loan stacking.

Whether a plan is granted depends on which earlier plans were granted, so a window function cannot express this.
Instead, each task scans its sorted rows sequentially. Hot keys with too many rows for one task, such as a placeholder
IIN, are split into slices. Opening balances are computed in slice order, skipping slices where no plan can be
granted, and then all slices are evaluated in parallel. Each row is therefore evaluated at most twice.
"""

from collections import Counter
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, isnotnull, lit

from instalake.operators.decisions import (
    ARRIVAL_ORDER,
    DEFAULT_POLICY,
    Policy,
    is_approved,
)
from instalake.operators.sequences import SLICE, OrderedGroups
from instalake.plans.lending.batches import decided_applications
from instalake.workspace import materialize


def stack_plans(decisions: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Return the prior `committed` balance and a `granted` flag for each approved application with a non-null IIN.

    Plans never expire, and rejected plans do not add to the balance.
    """
    plans = materialize(
        decisions.where(is_approved() & isnotnull("iin")).select(
            "iin", *ARRIVAL_ORDER, "price", "income"
        )
    )
    groups = OrderedGroups.of(plans, ["iin"], ARRIVAL_ORDER)
    opening_balances = (
        None
        if groups.hot_slices is None
        else _opening_balances(groups.sliced.where(isnotnull(SLICE)), policy)
    )
    return _evaluate_plans_in_order(groups.sliced, opening_balances, policy).select(
        "application_id", "iin", "committed", "granted"
    )


def stacked_instalments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-evaluate approved applications against each applicant's cumulative balance."""
    return stack_plans(decided_applications(spark, data_dir))


def _opening_balances(hot_key_plans: DataFrame, policy: Policy) -> DataFrame:
    """Return one row per slice with the balance committed at the start of that slice."""

    def to_dataframe(rows: list[tuple]) -> DataFrame:
        return hot_key_plans.sparkSession.createDataFrame(
            rows, f"iin string, {SLICE} int, opening bigint"
        ).coalesce(1)

    hot_key_plans = materialize(
        hot_key_plans.repartition("iin", SLICE).sortWithinPartitions(SLICE)
    )
    slice_stats = (
        hot_key_plans.groupBy(SLICE, "iin")
        .agg(F.min("price"), F.max("income"))
        .collect()
    )
    balances, opening_balances = Counter(), []
    for slice_no, slices in groupby(sorted(slice_stats), itemgetter(0)):
        candidate_slices = []
        for _, iin, min_price, max_income in slices:
            opening_balances.append((iin, slice_no, balances[iin]))
            if policy.affords(balances[iin] + min_price, max_income):
                candidate_slices.append(opening_balances[-1])
        if candidate_slices:
            plans = hot_key_plans.where(
                (col(SLICE) == slice_no)
                & col("iin").isin([row[0] for row in candidate_slices])
            )
            granted = _evaluate_plans_in_order(
                plans, to_dataframe(candidate_slices), policy
            ).where("granted")
            balances.update(dict(granted.groupBy("iin").sum("price").collect()))
    return to_dataframe(opening_balances)


def _evaluate_plans_in_order(
    sliced_plans: DataFrame, opening_balances: DataFrame | None, policy: Policy
) -> DataFrame:
    def evaluate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        current_key, balance = None, 0
        for batch in batches:
            committed, granted = [], []
            columns = (
                batch[name].to_pylist()
                for name in ("iin", SLICE, "opening", "price", "income")
            )
            for iin, slice_no, opening_balance, price, income in zip(*columns):
                if (iin, slice_no) != current_key:
                    current_key = (iin, slice_no)
                    balance = opening_balance or 0
                committed.append(balance)
                granted.append(policy.affords(balance + price, income))
                balance += price if granted[-1] else 0
            batch = batch.append_column("committed", pa.array(committed, pa.int64()))
            yield batch.append_column("granted", pa.array(granted, pa.bool_()))

    if opening_balances is None:
        plans = sliced_plans.withColumn("opening", lit(0))
    else:
        plans = sliced_plans.join(broadcast(opening_balances), ["iin", SLICE], "left")
    sorted_plans = plans.repartition("iin", SLICE).sortWithinPartitions(
        "iin", SLICE, *ARRIVAL_ORDER
    )
    schema = f"{plans.schema.toNullable().toDDL()}, committed bigint, granted boolean"
    return sorted_plans.mapInArrow(evaluate_partition, schema)
