"""Test that every query with a SQL equivalent returns the same result as its SQL statement."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from farelane.plans.catalog import get_query_registry
from farelane.plans.statements import list_sql_queries
from tests.comparing import assert_matches_sql
from tests.odd_tables import write_tables

# This job fails on invalid lines by design, so it is only tested on the realistic tables.
STRICT_PARSING_QUERY = "distance_distribution_job"

QUERIES_BY_TABLES = {
    "odd": [name for name in list_sql_queries() if name != STRICT_PARSING_QUERY],
    "realistic": [
        STRICT_PARSING_QUERY,
        "airport_daily_revenue",
        "airport_total_revenue_job",
        "time_ordered_trips",
    ],
    "empty": [
        "airport_filter_funnel",
        "airport_revenue_rollup",
        "airport_revenue_trend",
        "distance_histogram_binned",
        "distance_quantiles",
        "status_rule_revenue",
        "stream_speed_alerts",
        "taxi_stops",
        "trip_open_data_release",
        "zone_driving_totals",
    ],
}


@pytest.fixture(scope="module")
def comparisons(request, spark, odd_dir, sample_dir, tmp_path_factory):
    """Run the selected comparisons concurrently, since each is dominated by single-threaded query planning."""
    data_dirs = {
        "odd": odd_dir,
        "realistic": sample_dir,
        "empty": write_tables(tmp_path_factory.mktemp("empty")),
    }

    def compare(tables, name):
        result = get_query_registry()[name](spark, data_dirs[tables])
        assert_matches_sql(
            result, name, data_dirs[tables], may_be_empty=tables == "empty"
        )

    selected_cases = [
        test.callspec.params
        for test in request.session.items
        if test.module is request.module
    ]
    with ThreadPoolExecutor(max_workers=6) as pool:
        yield {
            (case["tables"], case["name"]): pool.submit(compare, **case)
            for case in selected_cases
        }


@pytest.mark.parametrize(
    ("tables", "name"),
    [(tables, name) for tables, names in QUERIES_BY_TABLES.items() for name in names],
)
def test_query_matches_sql(comparisons, tables, name):
    comparisons[tables, name].result()
