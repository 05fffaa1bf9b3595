"""Tests that the generic operators match brute-force results and distribute hot keys across tasks."""

import random
import statistics
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    greatest,
    isnull,
    least,
    lit,
    sha2,
    spark_partition_id,
    when,
)

from instalake.operators.bloom import build_bloom_filter, with_membership
from instalake.operators.groups import SPLIT_COLUMN, repartition_groups
from instalake.operators.joins import lookup_join, prefilter_lookup, null_safe_join
from instalake.operators.numbering import add_row_numbers_in_file_order, add_row_numbers
from instalake.operators.screening import with_columns_evaluated_once
from instalake.operators.sequences import (
    SLICE,
    OrderedGroups,
    as_of_join,
    exact_medians,
    group_sum,
    last_before,
    max_before,
    sum_before,
    top_per_group,
)
from instalake.operators.skew import RowSample
from instalake.session import configured
from tests.support import assert_same_rows, get_query_plan, table

pytestmark = pytest.mark.usefixtures("as_if_huge")


@pytest.fixture
def skewed_rows():
    rng = random.Random(1)
    keys = ["hot"] * 10 + [None] * 6 + [f"cold {n}" for n in range(14)]
    return [
        (
            row_id,
            rng.choice(keys),
            rng.randrange(40),
            rng.choice([None, None, None, *range(-3, 9)]),
        )
        for row_id in range(1500)
    ]


@pytest.fixture
def skewed(spark, skewed_rows):
    return table(spark, "id bigint, key string, time int, value int", skewed_rows)


@pytest.mark.parametrize(
    ("partitions", "columns"),
    [(16, ["key"]), (1, ["id", "key"])],
    ids=["copies", "one partition"],
)
def test_lookup_join_distributes_single_hot_key_across_partitions(
    spark, partitions, columns
):
    df = (
        spark.range(0, 4000, numPartitions=partitions)
        .withColumn("key", least("id", lit(0)))
        .select(columns)
    )
    joined = lookup_join(
        df, table(spark, "key bigint, label string", [(0, "hot"), (1, "cold")]), ["key"]
    )
    partition_sizes = dict(
        joined.groupBy(spark_partition_id()).agg(count("label")).collect()
    )
    assert sum(partition_sizes.values()) == 4000
    assert max(partition_sizes.values()) <= 2000


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
def test_lookup_join_matches_builtin_join(spark, skewed, how):
    lookup = table(
        spark,
        "key string, label int",
        [("hot", 1), ("cold 1", 2), ("cold 1", 3), (None, 4), ("unused", 5)],
    )
    assert_same_rows(
        lookup_join(skewed, lookup, ["key"], how), skewed.join(lookup, "key", how)
    )


def test_prefilter_lookup_prunes_keys_only_for_small_batches(spark):
    large_df = spark.range(1000)
    small_df = table(spark, "id bigint", [(5,), (5,), (None,)])
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "1000"}):
        assert_same_rows(prefilter_lookup(large_df, "id", RowSample(small_df)), [(5,)])
        assert prefilter_lookup(large_df, "id", RowSample(large_df)) is large_df


def test_full_null_safe_join_preserves_keys_from_both_sides(spark):
    left = table(spark, "key string, one int", [(None, 1), ("a", 2)])
    right = table(spark, "key string, other int", [(None, 3), ("b", 4)])
    assert_same_rows(
        null_safe_join(left, right, ["key"], "full"),
        [(None, 1, 3), ("a", 2, None), ("b", None, 4)],
    )


@pytest.mark.parametrize("hot_key", [0, None])
def test_repartition_groups_splits_only_hot_keys(spark, hot_key):
    key = when(col("id") % 2 == 0, lit(hot_key)).otherwise(col("id") % 1000)
    df = spark.range(0, 8000, numPartitions=16).select(key.alias("key"))
    repartitioned = repartition_groups(df, ["key"], RowSample(df))
    counts = (
        repartitioned.withColumn("task", spark_partition_id())
        .groupBy("key", "task", isnull(SPLIT_COLUMN))
        .count()
        .collect()
    )
    hot_split_sizes = [
        size for key, _, is_unsplit, size in counts if key == hot_key and not is_unsplit
    ]
    assert sum(hot_split_sizes) == 4000 and max(hot_split_sizes) <= 2500
    assert [size for _, _, is_unsplit, size in counts if is_unsplit] == [8] * 500


def test_hot_key_is_sliced_when_all_timestamps_are_equal(spark):
    df = spark.range(6000).withColumns(
        {"key": greatest("id", lit(2000)), "time": lit(0)}
    )
    slice_sizes = (
        OrderedGroups.of(df, ["key"], ["time", "id"])
        .sliced.groupBy("key", SLICE)
        .count()
    )
    assert slice_sizes.agg(F.max("count")).first()[0] < 600


def test_slice_filter_does_not_duplicate_binary_search(spark):
    with configured(spark, {"spark.sql.shuffle.partitions": "2000"}):
        sliced = OrderedGroups.of(
            spark.range(24_000).withColumn("key", col("id") < 0), ["key"], ["id"]
        ).sliced
    last_slice = sliced.where(col(SLICE) == 7999)
    assert get_query_plan(last_slice).count(" <= ") == 13
    assert [row.id for row in last_slice.collect()] == [23_997, 23_998, 23_999]


def test_fold_aggregates_across_slice_boundaries(skewed, skewed_rows):
    value = col("value")
    aggregated = (
        OrderedGroups.of(skewed, ["key"], ["time", "id"])
        .fold(
            total=sum_before(value),
            highest=max_before(value),
            last=last_before(value),
            whole=group_sum(value),
        )
        .fold(highest_total=max_before(col("total")))
    )
    expected = []
    values_by_key = defaultdict(list)
    running_totals = defaultdict(list)
    for row_id, key, _, row_value in sorted(
        skewed_rows, key=lambda row: (row[2], row[0])
    ):
        prior_values = values_by_key[key]
        group_total = sum(row[3] or 0 for row in skewed_rows if row[1] == key)
        expected.append(
            (
                row_id,
                sum(prior_values),
                max(prior_values, default=None),
                prior_values[-1] if prior_values else None,
                group_total,
                max(running_totals[key], default=None),
            )
        )
        running_totals[key].append(sum(prior_values))
        prior_values.extend([] if row_value is None else [row_value])
    assert_same_rows(aggregated.rows.drop("key", "time", "value"), expected)
    assert get_query_plan(aggregated.rows).count("Exchange hashpartitioning") == 1


@pytest.mark.parametrize("strict", [False, True])
def test_as_of_join(spark, skewed, skewed_rows, strict):
    versions = [
        (key, valid_from)
        for key in ("hot", "cold 3", None)
        for valid_from in (5, 6, 20, 39)
    ]
    joined = as_of_join(
        skewed,
        table(spark, "key string, since int", versions),
        ["key"],
        col("time"),
        col("since"),
        "id",
        strict,
    )

    def get_latest_version(key, time):
        return max(
            (
                valid_from
                for version_key, valid_from in versions
                if key and key == version_key and valid_from <= time - strict
            ),
            default=None,
        )

    assert_same_rows(
        joined, [(*row, get_latest_version(row[1], row[2])) for row in skewed_rows]
    )


def test_exact_medians(skewed, skewed_rows):
    expected = [
        (key, float(statistics.median(row[0] for row in skewed_rows if row[1] == key)))
        for key in {row[1] for row in skewed_rows}
    ]
    assert_same_rows(exact_medians(skewed, ["key"], "id", "median"), expected)


@pytest.mark.parametrize("partitions", [1, 7])
def test_row_numbers_do_not_depend_on_partitioning(skewed, skewed_rows, partitions):
    numbered = add_row_numbers(
        skewed.repartition(partitions), ["key", "id"], "number", first=-3
    )
    sorted_rows = sorted(skewed_rows, key=lambda row: (row[1] or "", row[0]))
    assert_same_rows(
        numbered, [(*row, row_number) for row_number, row in enumerate(sorted_rows, -3)]
    )


def test_file_order_row_numbers_ignore_split_size_and_shuffle_only_without_broadcast(
    spark, tmp_path
):
    spark.range(3000, numPartitions=3).write.option(
        "parquet.block.size", "1024"
    ).parquet(f"{tmp_path}/rows")
    df = spark.read.parquet(f"{tmp_path}/rows")
    expected_ids = [row_id for row_id in range(3000) if row_id % 1000 < 900]
    for split_bytes, broadcast_bytes in [
        ("2k", "10m"),
        ("128m", "10m"),
        ("128m", "-1"),
    ]:
        split_conf = {"spark.sql.files.maxPartitionBytes": split_bytes}
        with configured(
            spark,
            split_conf | {"spark.sql.autoBroadcastJoinThreshold": broadcast_bytes},
        ):
            numbered = add_row_numbers_in_file_order(
                df.where(col("id") % 1000 < 900), "number", first=5
            )
            assert_same_rows(
                numbered,
                [
                    (row_id, row_number)
                    for row_number, row_id in enumerate(expected_ids, 5)
                ],
            )
            assert ("partitioning(" in get_query_plan(numbered)) == (
                broadcast_bytes == "-1"
            )
    assert (
        add_row_numbers_in_file_order(df.where(col("id") < 0), "number").collect() == []
    )


def test_top_per_group_applies_limit_before_shuffle(skewed):
    assert "row_number(), 2, Partial" in get_query_plan(
        top_per_group(skewed, ["key"], [desc("id")], 2)
    )


def test_expensive_expression_is_not_inlined_into_filters(spark):
    df = with_columns_evaluated_once(
        spark.range(5), digest=sha2(col("id").cast("string"), 256)
    )
    assert (
        get_query_plan(df.where((col("digest") > "1") & (col("digest") < "f"))).count(
            "sha2"
        )
        == 1
    )


def test_bloom_filter_has_no_false_negatives_and_low_false_positive_rate(spark):
    keys = spark.range(40_000).select(
        "id", when(col("id") > 0, col("id").cast("string")).alias("key")
    )
    is_member = col("id") < 10_000
    probed = with_membership(
        keys, "key", build_bloom_filter(keys.where(is_member), "key"), "maybe"
    )
    positive_counts = dict(probed.groupBy(is_member).agg(count_if("maybe")).collect())
    assert positive_counts[True] == 9_999
    assert positive_counts[False] < 0.015 * 30_000
