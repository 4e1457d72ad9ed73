"""Check the physical plans of the core queries for scalability regressions."""

import re

import pytest

from farelane.plans.catalog import get_query_registry
from farelane.sources.tables import load_table


@pytest.fixture
def plan_of(spark, odd_dir, capsys, use_settings):
    use_settings({"spark.sql.maxMetadataStringLength": "2000"})

    def explain(name, tables=odd_dir):
        get_query_registry()[name](spark, tables).explain()
        return capsys.readouterr().out

    return explain


def test_trip_chaining_shuffles_by_slice_with_column_pruning_and_filter_pushdown(
    plan_of,
):
    plan = plan_of("airport_daily_revenue")
    shuffle_keys = [
        re.findall(r"(\w+)#", exchange)
        for exchange in re.findall(r"Exchange (.*)", plan)
    ]
    assert shuffle_keys == [
        ["trip_date"],
        ["taxi_id", "is_full", "_lane"],
        ["taxi_id", "is_full", "_slice"],
    ]
    scan = plan[plan.index("FileScan") :]
    assert "LessThanOrEqual(start_lat,90.0)" in scan and "StartsWith(end_status" in scan
    assert "received_at" not in scan and "start_status" not in scan


def test_caller_filter_is_pushed_down_to_scan(spark, odd_dir, plan_of):
    single_taxi_df = load_table(spark, odd_dir, "gps_segments").where("taxi_id = 3")
    assert "EqualTo(taxi_id,3)" in plan_of(
        "taxi_shifts", {"gps_segments": single_taxi_df}
    )


def test_lines_are_split_once_and_filtered_by_flags_before_parsing(plan_of):
    plan = plan_of("airport_share_by_week_hour")
    assert plan.count("split(") == 1
    assert re.search(r"Generate inline.*\n.*Filter .*true.*\n.*Generate explode", plan)


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("segment_metrics", 0),
        ("airport_filter_funnel", 1),
        ("airport_threshold_sweep", 3),
        ("taxi_shifts", 2),
        ("track_breaks", 2),
    ],
)
def test_plan_has_single_scan_and_no_python_udfs_or_joins(plan_of, name, shuffles):
    plan = plan_of(name)
    assert (plan.count("FileScan"), plan.count("Exchange")) == (1, shuffles)
    assert not re.search("EvalPython|InArrow|InPandas|Join", plan)
