"""Test that sketch estimates stay within their documented error bounds."""

import math
from collections import Counter, defaultdict

from pyspark.sql.functions import col, lit, when

from instalake.plans.lending import estimates
from tests.support import records


def test_applicant_counts(spark, any_dir):
    iins_by_day = defaultdict(list)
    for row in records(any_dir, "applications"):
        iins_by_day[row["received_at"].date()].append(row["iin"])
    actual = estimates.approx_applicant_counts(spark, any_dir).collect()
    assert sorted(row.received_date for row in actual) == sorted(iins_by_day)
    for day, application_count, *approx_counts in actual:
        assert application_count == len(iins_by_day[day])
        for window_days, approx_count in zip((1, 30), approx_counts):
            applicants = {
                iin
                for other_day in iins_by_day
                if 0 <= (day - other_day).days < window_days
                for iin in iins_by_day[other_day]
            } - {None}
            assert abs(approx_count - len(applicants)) <= 0.05 * len(applicants)


def test_burden_quantiles(spark, any_dir):
    catalog = {row["smartphone_id"]: row for row in records(any_dir, "smartphones")}
    burdens = defaultdict(list)
    for row in records(any_dir, "applications"):
        model = catalog.get(row["smartphone_id"])
        if (
            model
            and model["smartphone_price"] is not None
            and 0 < (row["income"] or 0) < math.inf
        ):
            burdens[model["smartphone_brand"]].append(
                model["smartphone_price"] / 12 / row["income"]
            )
    actual = estimates.approx_burden_quantiles(spark, any_dir).collect()
    assert {row.brand: row.applications for row in actual} == {
        brand: len(values) for brand, values in burdens.items()
    }
    for row in actual:
        sorted_burdens = sorted(burdens[row.brand])
        count = row.applications
        for name, quantile in estimates.QUANTILES.items():
            min_rank = max(math.floor((quantile - 0.005) * count), 1)
            max_rank = min(math.ceil((quantile + 0.005) * count) + 1, count)
            assert (
                sorted_burdens[min_rank - 1]
                <= row[name]
                <= sorted_burdens[max_rank - 1]
            )


def assert_frequent_phones(actual, calls):
    counts = Counter(calls)
    url_totals = Counter(url for url, _ in calls)
    assert {
        call for call, count in counts.items() if count > 0.01 * url_totals[call[0]]
    } <= {row[:2] for row in actual}
    for url, ctn, total, estimate in actual:
        assert total == url_totals[url]
        assert counts[url, ctn] >= 0.005 * total >= abs(estimate - counts[url, ctn])


def test_frequent_phones(spark, any_dir):
    calls = [
        (row["url"], row["ctn"])
        for row in records(any_dir, "decision_logs")
        if row["ctn"] is not None
    ]
    assert_frequent_phones(
        estimates.approx_frequent_phones(spark, any_dir).collect(), calls
    )


def test_frequent_phones_when_cardinality_exceeds_sketch_capacity(spark):
    row_id = col("id")
    ctn = (
        when(row_id % 99 == 0, "just above")
        .when(row_id % 205 == 0, "just below")
        .otherwise(row_id.cast("string"))
    )
    logs_df = spark.range(0, 100_000, numPartitions=8).select(
        lit("/decide").alias("url"), ctn.alias("ctn")
    )
    assert_frequent_phones(
        estimates.frequent_phones(logs_df).collect(),
        [tuple(row) for row in logs_df.collect()],
    )
