"""Tests that sketch and sample estimates stay within their documented error bounds."""

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from farelane.operators.sampling import stratified_sample
from farelane.plans.areas.demand import approx_distinct_taxis
from farelane.plans.areas.traffic import approx_frequent_flows
from farelane.plans.distance.distribution import approx_distance_quantiles
from farelane.plans.revenue.reports import sampled_airport_revenue
from tests.comparing import run_duckdb_query
from tests.odd_tables import write_tables


@pytest.fixture(params=["odd_dir", "sample_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_percentile_rank_error_is_within_half_a_percent(spark, data_dir):
    distances_by_file = dict(
        run_duckdb_query(
            data_dir,
            "SELECT file_name, list(km ORDER BY km) FROM rides GROUP BY ROLLUP (file_name)",
        )
    )
    rows = approx_distance_quantiles(spark, data_dir).collect()
    assert Counter(row[:2] for row in rows) == Counter(
        (file_name, percentile)
        for file_name in distances_by_file
        for percentile in range(1, 100)
    )
    for file_name, percentile, n, estimate in rows:
        min_rank = math.floor((percentile - 0.5) * n / 100)
        max_rank = math.ceil((percentile + 0.5) * n / 100) + 1
        assert n == len(distances_by_file[file_name])
        assert (
            distances_by_file[file_name][max(min_rank, 1) - 1] - 1e-6
            <= estimate
            <= distances_by_file[file_name][min(max_rank, n) - 1] + 1e-6
        )


def test_approx_distinct_taxis_is_within_five_percent(spark, data_dir):
    reference_sql = """
        SELECT start_cell, coalesce(trip_month, 'all'), count(*), count(DISTINCT taxi_id)
        FROM filed_trips WHERE paid GROUP BY start_cell, ROLLUP (trip_month)
    """
    expected = sorted(run_duckdb_query(data_dir, reference_sql))
    rows = sorted(approx_distinct_taxis(spark, data_dir).collect())
    assert [row[:3] for row in rows] == [row[:3] for row in expected]
    assert [row.taxis for row in rows] == pytest.approx(
        [row[3] for row in expected], rel=0.05
    )


def test_finds_all_frequent_flows(spark, data_dir):
    flow_counts = Counter(
        run_duckdb_query(data_dir, "SELECT start_cell, end_cell FROM rides")
    )
    total = flow_counts.total()
    rows = approx_frequent_flows(spark, data_dir).collect()
    required_flows, allowed_flows = (
        {flow for flow, rides in flow_counts.items() if rides >= min_support * total}
        for min_support in (0.005, 0.004)
    )
    assert set() < required_flows <= {row[:2] for row in rows} <= allowed_flows
    assert all(
        row.all_rides == total
        and abs(row.rides - flow_counts[row[:2]]) <= 0.001 * total
        for row in rows
    )


def test_empty_input_returns_no_flows(spark, tmp_path):
    assert approx_frequent_flows(spark, write_tables(tmp_path)).collect() == []


def test_sampled_revenue_is_within_five_standard_errors(spark, data_dir):
    reference_sql = """
        SELECT file_name, count(*), sum(if(airport_trip, fare, 0)), sum(if(airport_trip, fare * fare, 0))
        FROM filed_trips GROUP BY file_name
    """
    rows = sorted(sampled_airport_revenue(spark, data_dir).collect())
    for row, (file_name, trip_count, revenue, sum_of_squares) in zip(
        rows, sorted(run_duckdb_query(data_dir, reference_sql)), strict=True
    ):
        assert row[:3] == (file_name, trip_count, math.ceil(trip_count / 10))
        assert abs(row.estimated_revenue - revenue) <= 5 * math.sqrt(
            sum_of_squares * trip_count / row.sampled
        )


def test_stratified_sample_is_independent_of_partitioning(spark):
    def sample_ids(num_partitions):
        df = spark.range(0, 1001, numPartitions=num_partitions).withColumn(
            "stratum", F.col("id") < 30
        )
        return sorted(
            row.id for row in stratified_sample(df, ["stratum"], "id", 0.1).collect()
        )

    sampled_ids = sample_ids(1)
    assert sampled_ids == sample_ids(5)
    assert Counter(row_id < 30 for row_id in sampled_ids) == {True: 3, False: 98}
