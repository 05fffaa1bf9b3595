"""Test that every named query handles empty input tables."""

import pytest

from instalake.cli import discover_queries
from tests.support import side_by_side

# Grids and grand totals return rows even when the input is empty.
EMPTY_INPUT_ROW_COUNTS = {
    "policy_grid": 25,
    "outcome_cube": 1,
    "brand_price_rollup": 1,
    "applicant_population_shift": 33,
}


@pytest.fixture(scope="module")
def results(request, spark, empty_dir):
    with side_by_side(
        request, lambda query: query(spark, empty_dir).collect()
    ) as futures:
        yield futures


@pytest.mark.parametrize("case", discover_queries().values())
def test_query_accepts_empty_tables(results, case):
    assert len(results[case].result()) == EMPTY_INPUT_ROW_COUNTS.get(case.__name__, 0)
