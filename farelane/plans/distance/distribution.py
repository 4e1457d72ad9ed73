"""The distribution of straight-line ride distances."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farelane.functions.geometry import (
    haversine_km,
    has_valid_coordinates,
    point_from_prefix,
)
from farelane.jobs.distance_report import report_distances
from farelane.operators.distance import coarsen_histogram, drift_between_files
from farelane.operators.quantiles import approximate_quantiles, exact_quantiles
from farelane.sources.replay import restored_files
from farelane.sources.report_files import read_histogram
from farelane.sources.tables import Tables, load_rides
from farelane.storage.scratch import materialize, create_scratch_folder

BINS_PER_KM = 2
MAX_BIN_INDEX = 100
QUANTILES = {
    "p25_km": 0.25,
    "p50_km": 0.5,
    "p75_km": 0.75,
    "p90_km": 0.9,
    "p99_km": 0.99,
}
BAND_LOWER_BOUNDS_KM = (0, 1, 10, 100, 1000)
ERROR_THRESHOLD_KM = 0.001


def distance_distribution_job(spark: SparkSession, tables: Tables) -> DataFrame:
    """Run the distance report on the ride files and return its histogram, with distances rounded to the millimetre."""
    output_dir = create_scratch_folder(spark, "histogram")
    with restored_files(spark, tables, "trip_end_lines") as input_dir:
        report_distances(spark, input_dir, output_dir)
    return coarsen_histogram(read_histogram(spark, output_dir), decimals=6)


def distance_histogram_binned(spark: SparkSession, tables: Tables) -> DataFrame:
    """Count rides per 0.5 km bin, with cumulative shares. Empty bins are included and the last bin is open-ended."""
    bin_no = F.least(F.floor(F.col("km") * BINS_PER_KM), F.lit(MAX_BIN_INDEX)).cast(
        "int"
    )
    counts = load_rides(spark, tables).groupBy(bin_no.alias("bin_no")).count()

    def count_rides_up_to(last_bin: Column | int) -> Column:
        included_bins = F.filter("bins", lambda entry: entry["bin_no"] <= last_bin)
        return F.aggregate(
            included_bins,
            F.lit(0).cast("bigint"),
            lambda acc, entry: acc + entry["count"],
        )

    cumulative_rides = count_rides_up_to(F.col("bin_no"))
    total_rides = count_rides_up_to(MAX_BIN_INDEX)
    bin_rides = cumulative_rides - count_rides_up_to(F.col("bin_no") - 1)
    return (
        counts.agg(F.collect_list(F.struct("bin_no", "count")).alias("bins"))
        .filter(F.size("bins") > 0)
        .withColumn("bin_no", F.explode(F.sequence(F.lit(0), F.lit(MAX_BIN_INDEX))))
        .select(
            "bin_no",
            (F.col("bin_no") / BINS_PER_KM).alias("from_km"),
            bin_rides.alias("n"),
            (bin_rides / total_rides).alias("share"),
            (cumulative_rides / total_rides).alias("cumulative_share"),
        )
    )


def distance_quantiles(spark: SparkSession, tables: Tables) -> DataFrame:
    """Compute exact quantiles, mean and maximum of ride distance per file, plus an overall row with a null ``file_name``."""
    rides = _with_overall_group(
        materialize(load_rides(spark, tables).select("file_name", "km"))
    )
    scoped_rides = rides.withColumn("scope", F.struct("file_name"))
    stats = exact_quantiles(
        scoped_rides, ["scope"], "km", {**QUANTILES, "max_km": 1}, also={"km": F.sum}
    )
    return stats.select(
        "scope.file_name",
        "n",
        (F.col("km") / F.col("n")).alias("mean_km"),
        *QUANTILES,
        "max_km"
    )


def approx_distance_quantiles(spark: SparkSession, tables: Tables) -> DataFrame:
    """Estimate percentiles 1 to 99 of ride distance per file and overall, in a single pass."""
    rides = _with_overall_group(load_rides(spark, tables))
    probabilities = [percent / 100 for percent in range(1, 100)]
    return (
        approximate_quantiles(rides, ["file_name"], "km", probabilities)
        .select(
            "file_name", "n", F.posexplode("quantiles").alias("index", "distance_km")
        )
        .select(
            "file_name", (F.col("index") + 1).alias("percent_no"), "n", "distance_km"
        )
    )


def distance_distribution_drift(spark: SparkSession, tables: Tables) -> DataFrame:
    """Measure the drift in the distance distribution between consecutive monthly files."""
    return drift_between_files(load_rides(spark, tables))


def distance_formula_error(spark: SparkSession, tables: Tables) -> DataFrame:
    """Compare the equirectangular distance used for fares with the great-circle distance, per distance band."""
    start = point_from_prefix("start_")
    end = point_from_prefix("end_")
    km = F.col("km")
    band = F.greatest(
        *(
            F.when(km >= lower_bound, lower_bound)
            for lower_bound in BAND_LOWER_BOUNDS_KM
        )
    )
    return (
        load_rides(spark, tables)
        .filter(has_valid_coordinates(start) & has_valid_coordinates(end))
        .withColumn("arc_km", haversine_km(start, end))
        .groupBy(band.alias("band_from_km"))
        .agg(
            F.count("*").alias("rides"),
            F.sum(km).alias("flat_km"),
            F.sum("arc_km").alias("sphere_km"),
            F.count_if(F.abs(km - F.col("arc_km")) > ERROR_THRESHOLD_KM).alias(
                "off_rides"
            ),
        )
    )


def _with_overall_group(rides: DataFrame) -> DataFrame:
    return rides.withColumn("file_name", F.explode(F.array("file_name", F.lit(None))))
