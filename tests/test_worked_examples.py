"""Small test cases with hand-calculated expected results. Phone and identity numbers are synthetic."""

from instalake import schemas
from instalake.operators.decisions import APPROVED, REFUSED
from instalake.plans.fraud.velocity import phone_activity
from instalake.plans.lending.audit_log import recovery_cohorts
from instalake.plans.lending.drift import compute_population_stability
from instalake.plans.lending.scenarios import (
    compare_policies,
    replay_decisions,
    suggest_alternatives,
)
from instalake.plans.lending.stacking import stack_plans
from instalake.plans.pricing.changes import compare_crawls
from instalake.plans.pricing.sellers import compute_seller_price_index
from instalake.plans.pricing.trend import compute_chained_price_index
from tests.support import assert_same_rows, at, table

CRAWLS = [
    {"A one": "100", "A two": "10", "B one": "7"},
    {"A one": "200", "A two": "40"},
    {"A one": "200", "B one": "9"},
]
OFFERS = [
    (at(days=day), title, price, "S", None, None)
    for day, crawl in enumerate(CRAWLS)
    for title, price in crawl.items()
]


def test_refused_plan_does_not_count_toward_credit_limit(spark, as_if_huge):
    # With an income of 100, accepted plans must total less than 240.
    plans = [
        (100, 100),
        (100, 100),
        (40, 100),
        (39, 100),
        *[(1, 100)] * 7,
        (200, 200),
        (41, 200),
        (40, 200),
    ]
    schema = "application_id bigint, received_at timestamp_ntz, iin string, outcome string, price int, income double"
    decisions_df = table(
        spark,
        schema,
        [(i, at(), "1", "approve", *plan) for i, plan in enumerate(plans)],
    )
    expected = [
        (0, True),
        (100, True),
        (200, False),
        (200, True),
        *[(239, False)] * 7,
        (239, True),
        (439, False),
        (439, True),
    ]
    assert [row[2:] for row in sorted(stack_plans(decisions_df).collect())] == expected


def test_velocity_window_bounds_are_inclusive(spark):
    events = [(0, "a"), (60, "b"), (61, "a"), (24 * 60 + 61, None)]
    rows = [
        (i, at(minutes=minute), "5", iin, 0, 1.0, None)
        for i, (minute, iin) in enumerate(events)
    ]
    expected = [(0, 1, 1, 1, None), (1, 2, 2, 2, 0), (2, 2, 3, 2, 1), (3, 1, 2, 1, 2)]
    assert_same_rows(phone_activity(table(spark, schemas.APPLICATIONS, rows)), expected)


def test_changes_between_crawls(spark):
    expected = [
        (at(days=1), "A one", "S", "repriced", 100.0, 200.0),
        (at(days=1), "A two", "S", "repriced", 10.0, 40.0),
        (at(days=1), "B one", "S", "removed", 7.0, None),
        (at(days=2), "A two", "S", "removed", 40.0, None),
        (at(days=2), "B one", "S", "added", None, 9.0),
    ]
    assert_same_rows(compare_crawls(table(spark, schemas.OFFERS, OFFERS)), expected)


def test_price_index_ignores_outliers_and_items_missing_from_previous_crawl(spark):
    overall_index_df = (
        compute_chained_price_index(table(spark, schemas.OFFERS, OFFERS))
        .where("grain = 'crawl'")
        .drop("grain", "brand")
    )
    assert_same_rows(
        overall_index_df,
        [
            (at(), 0, 1.0, 100.0),
            (at(days=1), 1, 2.0, 200.0),
            (at(days=2), 1, 1.0, 200.0),
        ],
    )


def test_boundary_value_falls_in_lower_bin(spark):
    baseline_df, pending_df = (
        table(
            spark,
            "smartphone_id bigint, income double",
            [(0, income) for income in incomes],
        )
        for incomes in (range(1, 21), [2, 2.5, 99, float("inf")])
    )
    psi_rows = compute_population_stability(
        baseline_df, pending_df, table(spark, schemas.SMARTPHONES, [])
    ).collect()
    assert len(psi_rows) == 33
    income_bins = [
        row[1:4]
        for row in sorted(psi_rows)
        if row.feature == "income" and row.waiting_rows
    ]
    assert income_bins == [(0, 0, 1), (1, 2, 1), (2, 2, 1), (10, 2, 1)]


def test_replay_uses_point_in_time_prices_and_blacklist(spark):
    # With an income of 60, the price must be below 144.
    timestamps = [at(seconds=-1), at(), at(days=1), at(days=3)]
    applications_df = table(
        spark,
        schemas.APPLICATIONS,
        [(n, ts, "5", "1", 0, 60.0, "") for n, ts in enumerate(timestamps)],
    )
    blacklist_df = table(spark, schemas.BLACKLIST, [(1, "5", at(days=3))])
    catalog_df = table(spark, schemas.SMARTPHONES, [(0, "A", "one", 1)])
    expected = [
        (0, None, None, "error"),
        (1, at(), 100, "approve"),
        (2, at(days=1), 200, "income"),
        (3, at(days=2), 200, "blacklist"),
    ]
    assert_same_rows(
        replay_decisions(
            applications_df,
            blacklist_df,
            catalog_df,
            table(spark, schemas.OFFERS, OFFERS),
        ),
        expected,
    )


def test_alternative_is_highest_priced_affordable_model_of_same_brand(spark):
    # The price must be below 240 for an income of 100, and below 24 for an income of 10.
    phones = [
        ("A", 1000),
        ("A", 240),
        ("A", 230),
        ("A", 230),
        ("A", 30),
        ("A", 0),
        ("B", 239),
        ("B", 1),
    ]
    catalog_df = table(
        spark,
        schemas.SMARTPHONES,
        [(n, brand, str(n), price) for n, (brand, price) in enumerate(phones)],
    )
    rows = [
        (n, at(), "5", "1", 0, income, None)
        for n, income in enumerate([100.0, 10.0, 9000.0])
    ]
    alternatives_df = suggest_alternatives(
        table(spark, schemas.APPLICATIONS, rows),
        table(spark, schemas.BLACKLIST, []),
        catalog_df,
    )
    assert_same_rows(alternatives_df, [(0, 2, 230), (1, None, None)])


def test_payment_to_income_ratio_at_policy_limit_is_refused(spark):
    rows = [
        ("approve", 120, 100.0),
        ("income", 300, 100.0),
        ("blacklist", 1, 100.0),
        ("error", None, 100.0),
    ]
    policy_grid_df = compare_policies(
        table(spark, "outcome string, price int, income double", rows),
        [6, 12],
        [10, 30],
    )
    assert_same_rows(
        policy_grid_df,
        [(6, 10, 0, 2, 0), (6, 30, 1, 1, 120), (12, 10, 0, 2, 0), (12, 30, 2, 0, 420)],
    )


def test_seller_price_index_compares_lowest_quotes_with_competitors(spark):
    quotes_by_title = {
        "A one": [("S", "100"), ("S", "900"), ("T", "400"), ("U", "free")],
        "A two": [("S", "50"), ("T", "50")],
        "A three": [("S", "7"), (None, "1")],
    }
    rows = [
        (at(), title, price, seller, None, None)
        for title, quotes in quotes_by_title.items()
        for seller, price in quotes
    ]
    assert_same_rows(
        compute_seller_price_index(table(spark, schemas.OFFERS, rows)),
        [("S", 2, 2, 0.5), ("T", 2, 1, 2.0)],
    )


def test_recovery_counts_only_approvals_after_first_refusal(spark):
    hours_to_approval = {"1": 24, "2": 25, "3": 720, "4": 721}
    events = [
        ("5", APPROVED, 0),
        ("5", REFUSED, 0),
        (None, REFUSED, 0),
        ("6", REFUSED, 72),
        ("3", REFUSED, 719),
    ]
    events += [
        event
        for ctn, hours in hours_to_approval.items()
        for event in ((ctn, REFUSED, 0), (ctn, APPROVED, hours))
    ]
    rows = [
        (n, "/decide", ctn, result, at(hours=hours))
        for n, (ctn, result, hours) in enumerate(events)
    ]
    expected = [(at(days=-4).date(), 5, 1, 2, 3, 4), (at(days=3).date(), 1, 0, 0, 0, 0)]
    assert_same_rows(
        recovery_cohorts(table(spark, schemas.DECISION_LOGS, rows)), expected
    )
