"""Monthly taxi summaries per grid cell that can be rolled up to any longer period."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelane.functions.geometry import point_from_prefix
from farelane.functions.grid import cell_name_for_point
from farelane.functions.times import utc_month
from farelane.storage.outputs import write_table

# 2^14 HyperLogLog registers: a standard error of 0.8% in at most 16 KB.
SKETCH_BITS = 14


def store_taxi_summaries(trips: DataFrame, path: str) -> DataFrame:
    """Write the trip count and a HyperLogLog sketch of taxi ids per start cell and month, and return the table."""
    grouped = trips.groupBy(
        cell_name_for_point(point_from_prefix("start_")).alias("cell"),
        utc_month("start_ts").alias("month"),
    )
    sketch = F.hll_sketch_agg("taxi_id", SKETCH_BITS)
    return write_table(
        grouped.agg(F.count("*").alias("trips"), sketch.alias("sketch")), path
    )


def estimate_distinct_taxis(summaries: DataFrame, period: Column) -> DataFrame:
    """Return trip counts and approximate distinct taxi counts per cell and ``period``, an expression over ``month``."""
    taxi_count = F.hll_sketch_estimate(F.hll_union_agg("sketch"))
    return summaries.groupBy("cell", period.alias("period")).agg(
        F.sum("trips").alias("trips"), taxi_count.alias("taxis")
    )
