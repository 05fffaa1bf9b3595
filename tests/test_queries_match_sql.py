"""Tests that every query expressible in SQL returns the same rows as its DuckDB reference query."""

import pytest

from instalake.plans.blacklist import dumps, monitoring, publishing, screening
from instalake.plans.blacklist import sql as blacklist_sql
from instalake.plans.blacklist import upkeep as blacklist_upkeep
from instalake.plans.catalog import build, normalized
from instalake.plans.catalog import sql as catalog_sql
from instalake.plans.crawl import coverage
from instalake.plans.crawl import sql as crawl_sql
from instalake.plans.fraud import repeats, velocity
from instalake.plans.fraud import sql as fraud_sql
from instalake.plans.lending import (
    audit_log,
    drift,
    reports,
    requests,
    scenarios,
    stacking,
)
from instalake.plans.lending import sql as lending_sql
from instalake.plans.pricing import changes, medians, sellers, summaries, trend
from instalake.plans.pricing import sql as pricing_sql
from instalake.session import configured
from instalake.streaming import alerts, sessions
from instalake.streaming import blacklist as blacklist_streams
from instalake.streaming import catalog as catalog_streams
from instalake.streaming import decisions as decision_streams
from instalake.streaming import sql as streaming_sql
from tests.support import LARGE_DATA_CONF, assert_matches_sql, side_by_side

QUERIES_AND_SQL = [
    (coverage.listing_frontier, crawl_sql.LISTING_STATES),
    (coverage.page_scan, crawl_sql.SUCCESSFUL_FETCHES),
    (build.build_catalog, catalog_sql.NUMBERED_CATALOG),
    (build.title_brand_model, catalog_sql.BRANDS_AND_MODELS),
    (build.avg_price_by_model, catalog_sql.AVERAGE_PRICES),
    (build.catalog_ids, catalog_sql.NUMBERED_CATALOG),
    (build.catalog_parquet_sink, catalog_sql.NUMBERED_CATALOG),
    (build.catalog_jdbc_sink, catalog_sql.NUMBERED_CATALOG),
    (build.catalog_dense_ids, catalog_sql.NEW_AND_PREVIOUS_IDS),
    (normalized.catalog_normalized, catalog_sql.NORMALIZED_CATALOG),
    (summaries.spec_prices, pricing_sql.PRICES_BY_CONFIGURATION),
    (summaries.brand_price_rollup, pricing_sql.BRAND_ROLLUP),
    (trend.market_price_trend, pricing_sql.PRICE_LEVELS),
    (drift.applicant_population_shift, lending_sql.POPULATION_STABILITY),
    (medians.catalog_median_prices, pricing_sql.MARKET_MEDIANS),
    (medians.offer_price_outliers, pricing_sql.PRICE_OUTLIERS),
    (sellers.cheapest_sellers, pricing_sql.CHEAPEST_SELLERS),
    (sellers.seller_price_index, pricing_sql.SELLER_INDEXES),
    (changes.crawl_changes, pricing_sql.CHANGES_BETWEEN_CRAWLS),
    (dumps.decode_blacklist, blacklist_sql.VALID_RECORDS),
    (dumps.decode_records, blacklist_sql.VALIDATED_RECORDS),
    (dumps.dump_file_audit, blacklist_sql.DUMP_AUDIT),
    (dumps.blacklist_csv_sink, blacklist_sql.DUMP_ENTRIES_AS_TEXT),
    (dumps.blacklist_csv_scan, blacklist_sql.DUMP_ENTRIES),
    (publishing.publish_blacklist, blacklist_sql.PUBLISHED_LINES),
    (publishing.encode_messages, blacklist_sql.ENCODED_LINES),
    (publishing.timestamp_text, blacklist_sql.LINE_TIMES),
    (publishing.topic_publish, blacklist_sql.PUBLISHED_MESSAGES),
    (blacklist_upkeep.blacklist_compact, blacklist_sql.DISTINCT_ENTRIES),
    (blacklist_upkeep.blacklist_merge, blacklist_sql.MISSING_ENTRIES),
    (monitoring.decode_messages, blacklist_sql.DECODED_MESSAGES),
    (monitoring.blacklist_reconcile, blacklist_sql.TOPIC_AND_TABLE_DIFFERENCES),
    (monitoring.topic_partition_health, blacklist_sql.PARTITION_HEALTH),
    (screening.blacklist_hits, blacklist_sql.HITS_PER_APPLICATION),
    (screening.blacklist_match, blacklist_sql.BLACKLISTED_APPLICATIONS),
    (requests.decide_applications, lending_sql.ANSWERS_AND_ERRORS),
    (requests.parse_applications, lending_sql.PARSED_REQUESTS),
    (requests.request_shape_drift, lending_sql.REQUEST_SHAPES),
    (requests.decision_json, lending_sql.RESPONSES),
    (requests.audit_rows, lending_sql.AUDIT_ROWS),
    (requests.log_column_limits, lending_sql.LOG_COLUMN_LENGTH_CHECKS),
    (scenarios.decide_point_in_time, lending_sql.POINT_IN_TIME_OUTCOMES),
    (scenarios.policy_grid, lending_sql.POLICY_TOTALS),
    (scenarios.reprice_impact, lending_sql.REPRICED_OUTCOMES),
    (scenarios.affordable_alternative, lending_sql.MOST_EXPENSIVE_AFFORDABLE_PHONES),
    (stacking.stacked_instalments, lending_sql.STACKED_PLANS),
    (reports.outcome_cube, lending_sql.OUTCOME_CUBE),
    (reports.instalments_due, lending_sql.PAYMENTS_DUE),
    (reports.top_models_monthly, lending_sql.TOP_MODELS),
    (reports.applicant_profiles, lending_sql.APPLICANT_PROFILES),
    (audit_log.log_archive_by_day, lending_sql.DAILY_LOG_TOTALS),
    (audit_log.approved_then_listed, lending_sql.BLACKLISTED_APPROVALS),
    (audit_log.log_reject_recovery, lending_sql.RECOVERY_COHORTS),
    (velocity.application_velocity, fraud_sql.PHONE_ACTIVITY),
    (repeats.income_raised_after_reject, fraud_sql.INCOME_INCREASES),
    (repeats.resubmitted_applications, fraud_sql.RESUBMISSIONS),
    (repeats.blacklist_format_misses, fraud_sql.PHONE_FORMAT_MISMATCHES),
    (blacklist_streams.ingest_blacklist, streaming_sql.EXTENDED_BLACKLIST),
    (blacklist_streams.blacklist_ingest, streaming_sql.TOPIC_ENTRIES),
    (blacklist_streams.topic_drain, streaming_sql.ALL_MESSAGES),
    (blacklist_streams.stream_blacklist_dedup, streaming_sql.DISTINCT_TOPIC_ENTRIES),
    (blacklist_streams.stream_phone_state, streaming_sql.PHONE_STATES),
    (blacklist_streams.stream_dump_files, streaming_sql.RECORDS_OF_DISTINCT_DUMPS),
    (catalog_streams.stream_catalog, streaming_sql.RUNNING_CATALOG),
    (decision_streams.decide_stream, streaming_sql.LOGGED_REQUESTS),
    (decision_streams.stream_outcome_windows, streaming_sql.HOURLY_OUTCOMES),
    (alerts.stream_velocity_alerts, streaming_sql.REFUSAL_ALERTS),
    (alerts.stream_listing_alerts, streaming_sql.LISTING_ALERTS),
    (sessions.stream_applicant_sessions, streaming_sql.SESSIONS),
]


@pytest.fixture(scope="module", params=["sample", "awkward"])
def comparisons(request, spark, data_dir, awkward_dir):
    input_dir, conf = (
        (data_dir, {}) if request.param == "sample" else (awkward_dir, LARGE_DATA_CONF)
    )

    def compare(case):
        query, sql = case
        assert_matches_sql(query(spark, input_dir), sql, input_dir)

    with configured(spark, conf), side_by_side(request, compare) as futures:
        yield futures


@pytest.mark.parametrize("case", QUERIES_AND_SQL, ids=lambda case: case[0].__name__)
def test_query_matches_reference_sql(comparisons, case):
    comparisons[case].result()
