"""Model queries. Each predictor is trained on rows before a cutoff date, saved, and used to score the rest."""

import math
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farelane.functions.flags import (
    airport_center,
    is_at_airport,
    is_paid,
    is_plausible_segment,
)
from farelane.functions.geometry import point_from_prefix
from farelane.functions.grid import cell_name_for_point
from farelane.functions.times import utc_date
from farelane.models.mixture import fit_mixture
from farelane.models.predictors import (
    AIRPORT_DESTINATION,
    MAX_TRIP_HOURS,
    OCCUPANCY,
    TRIP_DURATION,
    Predictor,
)
from farelane.models.stands import place_stands
from farelane.operators.ordered import track_order, with_previous
from farelane.operators.segments import COORDINATES
from farelane.sources.tables import (
    Tables,
    load_archived_trips,
    load_rides,
    load_segments,
)
from farelane.storage.scratch import materialize, create_scratch_folder

TRIP_HOLDOUT_START = date(2022, 11, 1)
SEGMENT_HOLDOUT_START = date(2023, 3, 1)

NUM_STANDS = 20
SERVICE_RADIUS_KM = 100
# Kilometres per degree of longitude and of latitude around the airport.
KM_PER_DEGREE_EAST = 88
KM_PER_DEGREE_NORTH = 111

# Distance boundaries used to initialise the short, cross-town and long ride components.
RIDE_BANDS_KM = (0.1, 1, 10, 100)
MIN_MIXTURE_RIDES = 100


def trip_duration_model(
    spark: SparkSession, tables: Tables, held_out_from: date = TRIP_HOLDOUT_START
) -> DataFrame:
    """Return the recorded and predicted duration in hours for each paid trip in the holdout set."""
    hours = F.col("hours")
    trips = load_archived_trips(spark, tables).filter(
        is_paid() & (hours > 0) & (hours <= MAX_TRIP_HOURS)
    )
    trips = trips.select("line_id", hours, "start_ts", "straight_km", *COORDINATES)
    predictions = _predict_holdout(
        TRIP_DURATION, trips, _starts_before(held_out_from), "predicted_hours"
    )
    return predictions.select("line_id", hours, "predicted_hours")


def airport_destination_model(
    spark: SparkSession, tables: Tables, held_out_from: date = TRIP_HOLDOUT_START
) -> DataFrame:
    """Return whether each paid holdout trip ended at the airport, and the probability predicted at pickup."""
    paid_trips = load_archived_trips(spark, tables).filter(is_paid())
    trips = paid_trips.select(
        "line_id",
        is_at_airport(point_from_prefix("end_")).alias("to_airport"),
        "start_ts",
        "start_lat",
        "start_lon",
    )
    predictions = _predict_holdout(
        AIRPORT_DESTINATION, trips, _starts_before(held_out_from), "probability"
    )
    return predictions.select("line_id", "to_airport", "probability")


def occupancy_status_model(
    spark: SparkSession, tables: Tables, held_out_from: date = SEGMENT_HOLDOUT_START
) -> DataFrame:
    """Predict the probability that the meter was running for plausible segments that are held out or unlabelled."""
    status = F.col("end_status")
    plausible_segments = load_segments(spark, tables).filter(is_plausible_segment())
    segments = with_previous(plausible_segments, track_order(), ["speed_kmh"]).select(
        "segment_id",
        F.when(status.isin("M", "E"), status == "M").alias("metered"),
        "start_ts",
        "end_lat",
        "end_lon",
        "speed_kmh",
        "previous",
    )
    is_training = F.isnotnull("metered") & _starts_before(held_out_from)
    return _predict_holdout(OCCUPANCY, segments, is_training, "probability").select(
        "segment_id", "metered", "probability"
    )


def taxi_stand_placement(spark: SparkSession, tables: Tables) -> DataFrame:
    """Place twenty stands near paid-trip pickups, with coordinates in kilometres east and north of the airport."""
    start = point_from_prefix("start_")
    x = KM_PER_DEGREE_EAST * (start.lon - airport_center().lon)
    y = KM_PER_DEGREE_NORTH * (start.lat - airport_center().lat)
    trips = load_archived_trips(spark, tables).filter(
        is_paid() & (F.hypot(x, y) <= SERVICE_RADIUS_KM)
    )
    return place_stands(
        trips.select(
            x.alias("x"), y.alias("y"), cell_name_for_point(start).alias("cell")
        ),
        NUM_STANDS,
    )


def distance_mixture_model(spark: SparkSession, tables: Tables) -> DataFrame:
    """Fit a three-component Gaussian mixture to the logarithm of ride distance."""
    rides_in_range = load_rides(spark, tables).filter(
        F.col("km").between(RIDE_BANDS_KM[0], RIDE_BANDS_KM[-1])
    )
    log_distances = materialize(rides_in_range.select(F.log("km").alias("x")))
    ride_count, components = log_distances.count(), []
    if ride_count >= MIN_MIXTURE_RIDES:
        mixture = fit_mixture(log_distances, [math.log(km) for km in RIDE_BANDS_KM])
        components = sorted(
            zip(*(param.tolist() for param in mixture)),
            key=lambda component: component[1],
        )
    rows = [
        (component_no, *component, ride_count)
        for component_no, component in enumerate(components, start=1)
    ]
    schema = "component_no int, weight double, mean_log_km double, sd_log_km double, rides bigint"
    return spark.createDataFrame(rows, schema)


def _starts_before(day: date) -> Column:
    return utc_date("start_ts") < F.lit(day)


def _predict_holdout(
    predictor: Predictor, df: DataFrame, is_training: Column, name: str
) -> DataFrame:
    """Fit on the training rows and score the rest. Return an empty DataFrame if there are no training rows."""
    df = materialize(df)
    training_df = df.filter(is_training)
    if training_df.isEmpty():
        return training_df.withColumn(name, F.lit(None).cast("double"))
    model_path = f"{create_scratch_folder(df.sparkSession, 'model')}/model"
    predictor.train(training_df, model_path)
    return predictor.predict(df.filter(~is_training), model_path, name)
