"""Tests for report shuffles and results on edge cases and skewed data. Phone and identity numbers are synthetic."""

from datetime import date

import pytest

from instalake import schemas
from instalake.plans.lending import sql as lending_sql
from instalake.plans.lending.reports import applicant_profiles, outcome_cube
from instalake.plans.pricing import sql as pricing_sql
from instalake.plans.pricing.trend import (
    market_price_trend,
    compute_chained_price_index,
)
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    at,
    get_query_plan,
    get_planned_shuffles,
    table,
    write_tables,
)

LOOKUPS = {
    "blacklist": [(1, "listed", None), (1, "listed", None), (2, None, None)],
    "smartphones": [(1, "A", "one", 120), (2, "B", "one", 1200), (3, None, None, None)],
}
EDGE_CASE_APPLICATIONS = [
    (9, at(), "x", "p", 1, 900.0, None),
    (2, at(days=1), "y", "p", 2, 200.0, None),
    *[(3, at(days=1), "listed", "p", 1, 100.0, None)] * 2,
    (1, at(days=31), None, "p", 1, None, None),
    (4, at(), None, "q", None, None, None),
    (5, at(days=31), None, "q", 3, None, None),
    (6, at(), "", "", 1, 100.0, None),
    (6, at(days=2), "", "", 1, 90.0, None),
    (7, at(), "x", None, 2, 900.0, None),
]
EDGE_CASE_CRAWLS = [
    [
        ("A one", "100", "S"),
        ("A one", "100", "S"),
        ("A one", "900", "S"),
        (" two", "10", ""),
        ("A one", "1", None),
    ],
    [
        ("A one", "250", "S"),
        ("A one", "200", "S"),
        ("A one", "0", "S"),
        (" two", "5", ""),
        ("A one", "2", None),
    ],
    [("A one", None, "S"), ("", "5", "S"), (None, "5", "S")],
    [("A one", "300", "S"), ("", "5", "S")],
]
EDGE_CASE_OFFERS = [
    (at(days=day), *offer, None, None)
    for day, crawl in enumerate(EDGE_CASE_CRAWLS)
    for offer in crawl
]


@pytest.fixture(params=["small", "huge"])
def either_size(request):
    if request.param == "huge":
        request.getfixturevalue("as_if_huge")


@pytest.fixture
def odd_dir(spark, tmp_path):
    return write_tables(
        tmp_path,
        {**LOOKUPS, "applications": EDGE_CASE_APPLICATIONS, "offers": EDGE_CASE_OFFERS},
    )


@pytest.fixture
def hot_dir(spark, tmp_path):
    """Write skewed applications: a third share one IIN with many phone numbers, and a third have a null IIN."""
    applications = [
        (
            n,
            at(days=n % 70),
            str(n % 101) if n % 5 else "listed",
            ["hot", None, str(n % 83)][n % 3],
            n % 4,
            n,
            None,
        )
        for n in range(1200)
    ]
    return write_tables(tmp_path, {**LOOKUPS, "applications": applications})


def test_profiles_prune_timestamps_and_application_ids_from_lookup_shuffles(
    spark, as_if_huge, hot_dir
):
    lookup_shuffles = [
        columns
        for keys, columns in get_planned_shuffles(applicant_profiles(spark, hot_dir))
        if "iin" not in keys
    ]
    assert sum("iin" in columns for columns in lookup_shuffles) == 2
    assert not any(
        columns & {"received_at", "application_id"} for columns in lookup_shuffles
    )


def test_profiles_handle_nulls_empty_strings_and_duplicates(
    spark, either_size, odd_dir
):
    expected = [
        ("p", 5, 1, 2, 120, 3, at(), at(days=31), "listed", 100.0),
        ("q", 2, 0, 0, 0, 0, at(), at(days=31), None, None),
        ("", 2, 2, 0, 240, 1, at(), at(days=2), "", 90.0),
    ]
    assert_same_rows(applicant_profiles(spark, odd_dir), expected)


def test_profiles_match_sql_on_skewed_data(spark, as_if_huge, hot_dir):
    assert_matches_sql(
        applicant_profiles(spark, hot_dir), lending_sql.APPLICANT_PROFILES, hot_dir
    )


def test_cube_shuffles_by_applicant_once_for_all_grouping_sets(spark, odd_dir):
    applicant_shuffles = [
        shuffle
        for shuffle in get_planned_shuffles(outcome_cube(spark, odd_dir))
        if "iin" in shuffle[0]
    ]
    assert applicant_shuffles == [({"iin"}, {"iin", "month_start", "brand", "outcome"})]


def test_cube_handles_nulls_empty_strings_and_duplicates(spark, either_size, odd_dir):
    march, april = date(2024, 3, 1), date(2024, 4, 1)
    expected = [
        ("month_brand", march, "A", 3, 2, 0, 0, 2, 3 / 5),
        ("month_brand", march, "B", 1, 0, 1, 0, 1, 1 / 2),
        ("month_brand", march, None, 0, 0, 0, 1, 1, None),
        ("month_brand", april, "A", 0, 0, 0, 1, 1, None),
        ("month_brand", april, None, 0, 0, 0, 1, 1, None),
        ("month", march, None, 4, 2, 1, 1, 3, 4 / 7),
        ("month", april, None, 0, 0, 0, 2, 2, None),
        ("brand", None, "A", 3, 2, 0, 1, 2, 3 / 5),
        ("brand", None, "B", 1, 0, 1, 0, 1, 1 / 2),
        ("brand", None, None, 0, 0, 0, 2, 1, None),
        ("all", None, None, 4, 2, 1, 3, 3, 4 / 7),
    ]
    assert_same_rows(outcome_cube(spark, odd_dir), expected)


def test_price_trend_shuffles_titles_once(spark, odd_dir):
    title_shuffles = [
        shuffle
        for shuffle in get_planned_shuffles(market_price_trend(spark, odd_dir))
        if "title" in shuffle[1]
    ]
    assert title_shuffles == [
        ({"title", "seller"}, {"title", "seller", "crawl_no", "price"})
    ]


def test_price_trend_handles_nulls_empty_strings_and_duplicates(spark, either_size):
    offers = table(
        spark,
        schemas.OFFERS,
        [*EDGE_CASE_OFFERS, (None, "A one", "50", "S", None, None)],
    )
    expected = [
        ("brand", "A", at(), 0, 1.0, 100.0),
        ("brand", "A", at(days=1), 1, 2.0, 200.0),
        ("brand", "A", at(days=3), 0, 1.0, 200.0),
        ("brand", "", at(), 0, 1.0, 100.0),
        ("brand", "", at(days=1), 1, 0.5, 50.0),
        ("crawl", None, at(), 0, 1.0, 100.0),
        ("crawl", None, at(days=1), 2, 1.0, 100.0),
        ("crawl", None, at(days=3), 0, 1.0, 100.0),
    ]
    assert_same_rows(compute_chained_price_index(offers), expected)


def test_price_trend_partially_aggregates_hot_key_before_shuffle(
    spark, as_if_huge, tmp_path
):
    offers = [
        (
            at(days=n % 5),
            f"B {n % 97}" if n % 3 else "A hot",
            str(100 + n % 211),
            "S",
            None,
            None,
        )
        for n in range(1200)
    ]
    input_dir = write_tables(tmp_path, {"offers": offers})
    trend = market_price_trend(spark, input_dir)
    assert "partial_min(price" in get_query_plan(trend)
    assert_matches_sql(trend, pricing_sql.PRICE_LEVELS, input_dir)
