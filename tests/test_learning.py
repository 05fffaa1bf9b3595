"""Tests for the ML models. Predictions are evaluated on holdout data."""

import math
from collections import Counter
from datetime import date, datetime, timedelta
from statistics import median

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql.functions import col

from instalake import schemas
from instalake.functions.text import extract_brand
from instalake.functions.times import timestamp_literal
from instalake.operators.catalog import filter_priced_offers, split_at_last_crawl
from instalake.plans.learning import anomalies, demand, listing_risk, prices, segments
from instalake.sources.datasets import read_table, read_tables
from tests.support import assert_same_rows, at, records, table


def test_price_model_halves_baseline_error_and_can_be_reloaded(
    spark, data_dir, tmp_path
):
    offers = read_table(spark, data_dir, "offers")
    scored = prices.run_price_model(offers, f"{tmp_path}/model")
    predicted = {row[:3]: row.predicted_price for row in scored.collect()}
    train_rows, test_rows = (
        filter_priced_offers(split_df)
        .withColumn("brand", extract_brand(col("title")))
        .collect()
        for split_df in split_at_last_crawl(offers)
    )
    baseline_price = median(row.price for row in train_rows)
    error = median(
        abs(math.log(predicted[row.brand, row.ram, row.memory] / row.price))
        for row in test_rows
    )
    assert error <= 0.5 * median(
        abs(math.log(baseline_price / row.price)) for row in test_rows
    )
    reloaded = prices.PriceModel.load(spark, f"{tmp_path}/model")
    assert_same_rows(
        prices.with_predicted_prices(scored.drop("predicted_price"), reloaded), scored
    )


def test_price_model_handles_high_brand_cardinality(spark, tmp_path):
    brand_prices = {f"Brand{i}": int(100 * 1.001**i) for i in range(6000)}
    offers = [
        (at(days=day), f"{brand} One", str(brand_prices[brand]), "A", "4 Гб", "64 Гб")
        for brand in brand_prices
        for day in (0, 1)
    ]
    scored = prices.run_price_model(
        table(spark, schemas.OFFERS, offers), f"{tmp_path}/model"
    ).collect()
    assert (
        max(
            abs(math.log(row.predicted_price / brand_prices[row.brand]))
            for row in scored
        )
        < 0.3
    )


@pytest.mark.parametrize(
    ("earlier_price", "expected"), [("100", 100.0), ("1", 1.0), ("ask", None)]
)
def test_price_model_holds_out_last_crawl_and_handles_unseen_categories(
    spark, tmp_path, earlier_price, expected
):
    offers = [
        (at(), "Acme One", earlier_price, "A", "4 Гб", "64 Гб"),
        (at(days=1), None, "999999", "A", "3 Гб", None),
    ]
    scored = prices.run_price_model(
        table(spark, schemas.OFFERS, offers), f"{tmp_path}/model"
    )
    assert_same_rows(scored, [(None, "3 Гб", None, 1, expected)])


def test_listing_risk_meets_auc_threshold_without_data_leakage(
    spark, data_dir, tmp_path
):
    scored = listing_risk.listing_risk_model(spark, data_dir).collect()
    positive_scores, negative_scores = (
        np.array([row.risk for row in scored if row.label == label]) for label in (1, 0)
    )
    assert np.mean(np.sign(positive_scores[:, None] - negative_scores) + 1) / 2 >= 0.62

    applications, blacklist = read_tables(spark, data_dir, "applications", "blacklist")
    cutoff = timestamp_literal(datetime(2024, 5, 15))
    history = applications.where(col("received_at") < cutoff), blacklist.where(
        col("datetime") < cutoff
    )
    scored_at_cutoff = (
        listing_risk.run_risk_model(
            *history, f"{tmp_path}/model", listing_risk.TRAIN_BEFORE
        )
        .drop("label")
        .collect()
    )
    risks = {row.application_id: row.risk for row in scored}
    assert scored_at_cutoff
    assert_same_rows(
        scored_at_cutoff,
        [(row.application_id, risks[row.application_id]) for row in scored_at_cutoff],
    )

    rescored = listing_risk.with_predicted_risk(
        listing_risk.build_labeled_examples(applications, blacklist),
        PipelineModel.load(f"{tmp_path}/model"),
    )
    assert_same_rows(
        [
            row
            for row in rescored.select("application_id", "label", "risk").collect()
            if row[0] in risks
        ],
        scored,
    )


def test_listing_risk_labels_applications_blacklisted_within_30_days(
    spark, awkward_dir
):
    entries = sorted(
        (row["datetime"], row["phone"])
        for row in records(awkward_dir, "blacklist")
        if row["datetime"]
    )
    first_listed_at = {phone: time for time, phone in reversed(entries)}
    listing_delays = {
        row["application_id"]: first_listed_at.get(row["ctn"], datetime.max)
        - row["received_at"]
        for row in records(awkward_dir, "applications")
        if row["ctn"] is not None and row["received_at"] >= datetime(2024, 5, 1)
    }
    scored = listing_risk.listing_risk_model(spark, awkward_dir).collect()
    expected = [
        (app_id, int(delay <= timedelta(days=30)))
        for app_id, delay in listing_delays.items()
        if delay > timedelta(0)
    ]
    assert_same_rows([row[:2] for row in scored], expected)
    assert all(0 <= row.risk <= 1 for row in scored)


def test_segments_have_low_within_cluster_variance(spark, data_dir):
    model_prices = {
        row["smartphone_id"]: row["smartphone_price"]
        for row in records(data_dir, "smartphones")
        if row["smartphone_price"]
    }
    request_counts = Counter(
        row["smartphone_id"] for row in records(data_dir, "applications")
    )
    segmented = segments.catalog_segments(spark, data_dir).collect()
    assert_same_rows(
        [row[:2] for row in segmented],
        [(model, request_counts[model]) for model in model_prices],
    )

    points = np.log(
        [(model_prices[row.smartphone_id], 1 + row.requests) for row in segmented]
    )
    points, labels = (points - points.mean(axis=0)) / points.std(axis=0), np.array(
        [row.segment for row in segmented]
    )
    assert set(labels) == set(range(6))
    centroids = np.array(
        [points[labels == segment].mean(axis=0) for segment in range(6)]
    )
    assert (
        np.mean(
            ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1) == labels
        )
        >= 0.95
    )
    assert ((points - centroids[labels]) ** 2).sum() <= 0.35 * (points**2).sum()


@pytest.mark.parametrize("distinct_prices", [1, 6, 7])
def test_segment_count_equals_distinct_points_up_to_k(spark, distinct_prices):
    catalog = table(
        spark,
        schemas.SMARTPHONES,
        [(n, "Acme", str(n), 10 + min(n, distinct_prices - 1)) for n in range(200)],
    )
    segmented = segments.segment_catalog(
        catalog, table(spark, schemas.APPLICATIONS, [])
    ).collect()
    assert {row.segment for row in segmented} == set(range(min(distinct_prices, 6)))


def test_forecast_beats_seasonal_naive_baseline(spark, data_dir):
    brands = {
        row["smartphone_id"]: row["smartphone_brand"]
        for row in records(data_dir, "smartphones")
    }
    counts = Counter(
        (brands.get(row["smartphone_id"]), row["received_at"].date())
        for row in records(data_dir, "applications")
    )
    first_day = max(day for _, day in counts) - timedelta(days=13)
    forecasts = demand.demand_forecast(spark, data_dir).collect()
    train_brands = {
        brand for brand, day in counts if brand is not None and day < first_day
    }
    days = [first_day + timedelta(days=offset) for offset in range(14)]
    assert_same_rows(
        [row[:3] for row in forecasts],
        [(brand, day, counts[brand, day]) for brand in train_brands for day in days],
    )

    def predict_baseline(row):
        return counts[
            row.brand,
            first_day + timedelta(days=(row.forecast_date - first_day).days % 7 - 7),
        ]

    assert sum(abs(row.forecast - row.actual) for row in forecasts) < sum(
        abs(predict_baseline(row) - row.actual) for row in forecasts
    )


def test_forecast_captures_trend_and_weekly_seasonality(spark):
    def compute_volume(offset):
        return int(10_000 * 1.004**offset * (3 if offset % 7 == 5 else 1))

    first_day = date(2024, 6, 1)
    history = [
        (first_day + timedelta(days=offset), "Acme", compute_volume(offset))
        for offset in range(-100, 0)
    ]
    for row in demand.forecast_demand(
        table(spark, "day date, brand string, actual bigint", history), first_day
    ).collect():
        assert row.forecast == pytest.approx(
            compute_volume((row.forecast_date - first_day).days), rel=0.005
        )


def test_injected_anomalies_rank_in_top_percentile(spark, data_dir):
    applications, catalog = read_tables(spark, data_dir, "applications", "smartphones")
    # Synthetic burst: one applicant applies at night from many phone numbers with an extremely high income.
    injected = [
        (-n, at(hours=3, minutes=n), f"59999999{n:02}", "999999999999", 0, 7e8, None)
        for n in range(1, 21)
    ]
    ranked = anomalies.rank_anomalies(
        applications.union(table(spark, schemas.APPLICATIONS, injected)), catalog
    )
    queue = sorted(ranked.collect(), key=lambda row: row.review_rank)
    assert [row.review_rank for row in queue] == list(
        range(1, applications.count() + 21)
    )
    assert [row.score for row in queue] == sorted(
        (row.score for row in queue), reverse=True
    )
    assert all(
        row.review_rank <= 0.01 * len(queue) for row in queue if row.application_id < 0
    )


def test_every_application_gets_a_finite_anomaly_score(spark, awkward_dir, as_if_huge):
    ranked = anomalies.application_anomalies(spark, awkward_dir).collect()
    assert len(ranked) == len(records(awkward_dir, "applications"))
    assert all(
        0 <= row.score < math.inf and row.main_factor in anomalies.REASONS
        for row in ranked
    )


def test_old_observations_affect_forecast(spark):
    first_day = date(2024, 6, 1)

    def run_forecast(old_count):
        history = [
            (first_day - timedelta(days=age), "Acme", old_count if age == 100 else 1000)
            for age in range(1, 150)
        ]
        return demand.forecast_demand(
            table(spark, "day date, brand string, actual bigint", history), first_day
        ).collect()

    assert sorted(run_forecast(1000)) != sorted(run_forecast(9000))


def test_rare_phone_model_and_rare_feature_combination_are_top_anomalies(spark):
    # Synthetic data: low-income applicants apply in the morning and high-income applicants in the evening.
    features = [(9, 1e3, 0), (20, 1e5, 0)] * 200 + [(9, 1e5, 0), (9, 1e3, 1)]
    rows = [
        (n, at(hours=hour), str(n), str(n), model, income, None)
        for n, (hour, income, model) in enumerate(features)
    ]
    catalog = table(
        spark,
        schemas.SMARTPHONES,
        [(model, "Acme", str(model), 500) for model in (0, 1)],
    )
    ranked = anomalies.rank_anomalies(
        table(spark, schemas.APPLICATIONS, rows), catalog
    ).where("review_rank <= 2")
    assert_same_rows(
        ranked.select("application_id", "main_factor"), [(400, "mix"), (401, "model")]
    )
