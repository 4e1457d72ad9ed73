"""Open data release of trip counts and revenue between grid cells, suppressing groups with too few taxis."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelane.functions.flags import calculate_fare, is_paid
from farelane.functions.geometry import point_from_prefix
from farelane.functions.grid import cell_name_for_point
from farelane.functions.times import utc_date
from farelane.operators.skew import join_materialized
from farelane.rules import DEFAULT_RULES, Rules
from farelane.storage.outputs import require_disjoint_paths, write_table
from farelane.storage.scratch import materialize, scratch_scope

MIN_TAXIS = 5

# Length of the yyyy-MM-dd prefix that identifies a period at each grain, ordered from finest to coarsest.
GRAIN_PREFIX_LENGTHS = {"day": 10, "month": 7, "year": 4}

_GROUP_COLUMNS = ["period", "from_cell", "to_cell"]


@scratch_scope()
def publish_trips(
    trips: DataFrame,
    release_path: str,
    counts_path: str,
    min_taxis: int = MIN_TAXIS,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Write and return aggregated paid trips, and write a summary row of ``released_trips`` and ``withheld_trips``.

    Trips are grouped by date, origin cell and destination cell, and a group is released if it has at least
    ``min_taxis`` distinct taxis. Remaining trips are rolled up and rechecked by month, then by year; the rest are
    withheld. Each trip counts toward at most one row, and the release contains no ids, times of day or coordinates.
    """
    require_disjoint_paths(trips.sparkSession, release_path, counts_path)
    sum_exprs = [F.sum(name).alias(name) for name in ("trips", "revenue")]
    remaining_df = trips.filter(is_paid()).select(
        utc_date("start_ts").cast("string").alias("period"),
        cell_name_for_point(point_from_prefix("start_")).alias("from_cell"),
        cell_name_for_point(point_from_prefix("end_")).alias("to_cell"),
        "taxi_id",
        F.lit(1).alias("trips"),
        calculate_fare(rules).alias("revenue"),
    )
    grain_dfs = []
    for grain, prefix_length in GRAIN_PREFIX_LENGTHS.items():
        truncated_df = remaining_df.withColumn(
            "period", F.substring("period", 1, prefix_length)
        )
        per_taxi_df = materialize(
            truncated_df.groupBy(*_GROUP_COLUMNS, "taxi_id").agg(*sum_exprs)
        )
        groups_df = per_taxi_df.groupBy(*_GROUP_COLUMNS).agg(
            F.count("*").alias("taxis"), *sum_exprs
        )
        eligible_df = materialize(groups_df.filter(F.col("taxis") >= min_taxis))
        grain_dfs.append(
            eligible_df.select(
                F.lit(grain).alias("grain"),
                *_GROUP_COLUMNS,
                "trips",
                "taxis",
                "revenue"
            )
        )
        remaining_df = join_materialized(
            per_taxi_df,
            eligible_df.select(*_GROUP_COLUMNS),
            _GROUP_COLUMNS,
            "left_anti",
        )

    published_df = write_table(reduce(DataFrame.union, grain_dfs), release_path)
    released_df = published_df.select("trips", F.lit(0))
    withheld_df = remaining_df.select(F.lit(0), "trips")
    counts_df = released_df.union(withheld_df).toDF("released_trips", "withheld_trips")
    write_table(
        counts_df.agg(
            *(F.zeroifnull(F.sum(name)).alias(name) for name in counts_df.columns)
        ),
        counts_path,
    )
    return published_df
