"""Test that models outperform simple baselines on held-out data."""

import math
from collections import defaultdict
from datetime import date

import numpy as np
import pytest

from farelane.models.mixture import fit_mixture
from farelane.models.stands import place_stands
from farelane.plans.learning import fits
from farelane.plans.revenue.over_time import airport_revenue_forecast
from tests.brute_force import roc_auc
from tests.comparing import run_duckdb_query, assert_same_rows
from tests.odd_tables import (
    VALID_RIDE_LINE,
    VALID_TRIP_LINE,
    make_df,
    replace_field,
    write_tables,
)


def columns(rows):
    return [np.array(column) for column in zip(*sorted(rows, key=lambda row: row[0]))]


def test_duration_model_beats_linear_distance_baseline(spark, sample_dir):
    trips_sql = """
        SELECT line_id, km, hours, start_ts < '2022-11-01'
        FROM filed_trips WHERE paid AND hours > 0 AND hours <= 3
    """
    ids, km, hours, is_train = columns(run_duckdb_query(sample_dir, trips_sql))
    baseline = np.polyval(np.polyfit(km[is_train], hours[is_train], 1), km[~is_train])
    scored_ids, actual, predicted = columns(
        fits.trip_duration_model(spark, sample_dir).collect()
    )
    assert np.array_equal(scored_ids, ids[~is_train]) and np.array_equal(
        actual, hours[~is_train]
    )
    assert predicted.min() > 0
    assert np.abs(predicted - actual).mean() <= 0.85 * np.abs(baseline - actual).mean()


def test_airport_destination_model_beats_hour_of_day_baseline(spark, sample_dir):
    trips_sql = "SELECT line_id, ends_at_airport, hour(start_ts), start_ts < '2022-11-01' FROM filed_trips WHERE paid"
    ids, ends_at_airport, hours, is_train = columns(
        run_duckdb_query(sample_dir, trips_sql)
    )
    baseline = np.array(
        [ends_at_airport[is_train & (hours == hour)].mean() for hour in range(24)]
    )[hours[~is_train]]
    scored_ids, outcomes, probabilities = columns(
        fits.airport_destination_model(spark, sample_dir).collect()
    )
    assert np.array_equal(scored_ids, ids[~is_train]) and np.array_equal(
        outcomes, ends_at_airport[~is_train]
    )
    assert probabilities.mean() == pytest.approx(outcomes.mean(), abs=0.05)
    assert roc_auc(outcomes, probabilities) >= roc_auc(outcomes, baseline) + 0.02


def test_occupancy_model_beats_speed_baseline(spark, sample_dir):
    segments_sql = """
        SELECT segment_id, coalesce(end_status IN ('E', 'M'), false), coalesce(end_status = 'M', false),
            km / secs, start_ts < '2023-03-01'
        FROM segments WHERE steady
    """
    ids, is_labeled, is_metered, speed, before_cutoff = columns(
        run_duckdb_query(sample_dir, segments_sql)
    )
    is_scored = ~(is_labeled & before_cutoff)
    is_test = is_labeled & ~before_cutoff
    scored_ids, labels, probabilities = columns(
        fits.occupancy_status_model(spark, sample_dir).collect()
    )
    assert np.array_equal(scored_ids, ids[is_scored])
    assert labels.tolist() == np.where(is_labeled, is_metered, None)[is_scored].tolist()
    probabilities = probabilities[is_labeled[is_scored]]
    outcomes = is_metered[is_test]
    assert roc_auc(outcomes, probabilities) >= roc_auc(outcomes, speed[is_test])
    assert ((probabilities - outcomes) ** 2).mean() < (
        (is_metered[~is_scored].mean() - outcomes) ** 2
    ).mean()


@pytest.mark.parametrize(
    "query", [fits.trip_duration_model, fits.airport_destination_model]
)
def test_models_require_one_training_trip_and_handle_extreme_coordinates(
    spark, tmp_path, query
):
    holdout_line = replace_field(VALID_TRIP_LINE, 9, "2022-12-01 00:00:00")
    lines = [VALID_TRIP_LINE, holdout_line, replace_field(holdout_line, 2, "1e300")]
    data_dir = write_tables(
        tmp_path,
        trip_lines=[(line_id, "file", line) for line_id, line in enumerate(lines)],
    )
    assert query(spark, data_dir, date(2020, 1, 1)).isEmpty()
    ids, _, predictions = columns(query(spark, data_dir).collect())
    assert ids.tolist() == [1, 2] and np.isfinite(predictions).all()


@pytest.mark.parametrize("tables", ["odd_dir", "sample_dir"])
def test_stand_placement_converges_and_beats_busiest_cells_baseline(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    pickups_sql = """
        SELECT start_cell, 88 * (start_lon + 122.37896) AS x, 111 * (start_lat - 37.62131) AS y
        FROM filed_trips WHERE paid AND x * x + y * y <= 10000
    """
    cells, x, y = columns(run_duckdb_query(data_dir, pickups_sql))
    points = x + 1j * y

    def compute_inertia(centroids):
        return (np.abs(points[:, None] - np.array(centroids)).min(axis=1) ** 2).sum()

    stand_ids, stand_x, stand_y, trip_counts = columns(
        fits.taxi_stand_placement(spark, data_dir).collect()
    )
    stands = stand_x + 1j * stand_y
    nearest_stand = np.abs(points[:, None] - stands).argmin(axis=1)
    busiest_cells = sorted(set(cells), key=lambda cell: (-(cells == cell).sum(), cell))[
        :20
    ]
    assert stand_ids.tolist() == list(range(1, 21)) and stand_y.tolist() == sorted(
        stand_y
    )
    assert trip_counts.tolist() == np.bincount(nearest_stand).tolist()
    assert compute_inertia(
        [points[nearest_stand == index].mean() for index in range(20)]
    ) >= 0.99 * compute_inertia(stands)
    assert compute_inertia(stands) <= compute_inertia(
        [points[cells == cell].mean() for cell in busiest_cells]
    )


def test_each_distinct_point_is_a_stand_when_points_are_fewer_than_stands(spark):
    points = make_df(
        spark,
        [(2.0, 1.0, "a"), (1.0, 1.0, "a"), (2.0, 1.0, "a")],
        "x double, y double, cell string",
    )
    assert_same_rows(place_stands(points, 20), [(1, 1.0, 1.0, 1), (2, 2.0, 1.0, 2)])


def component_densities(x, weights, means, sds):
    return (
        weights
        * np.exp(-(((x[:, None] - means) / sds) ** 2) / 2)
        / (sds * math.sqrt(2 * math.pi))
    )


def mean_log_likelihood(x, *mixture):
    return np.log(component_densities(x, *mixture).sum(axis=1)).mean()


def estimate_mixture_params(x, responsibilities):
    responsibilities = responsibilities[
        :, responsibilities.any(axis=0)
    ] / responsibilities.sum(axis=1, keepdims=True)
    sizes = responsibilities.sum(axis=0)
    means = x @ responsibilities / sizes
    sds = np.sqrt((responsibilities * (x[:, None] - means) ** 2).sum(axis=0) / sizes)
    return sizes / len(x), means, np.maximum(sds, 0.01)


@pytest.mark.parametrize("tables", ["odd_dir", "sample_dir"])
def test_mixture_converges_and_beats_fixed_bins_baseline(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    (km,) = columns(
        run_duckdb_query(data_dir, "SELECT km FROM rides WHERE km BETWEEN 0.1 AND 100")
    )
    x = np.log(km)
    component_ids, *mixture, ride_counts = columns(
        fits.distance_mixture_model(spark, data_dir).collect()
    )
    weights, means, sds = mixture
    assert component_ids.tolist() == [1, 2, 3] and set(ride_counts) == {len(x)}
    assert (
        weights.sum() == pytest.approx(1)
        and means.tolist() == sorted(means)
        and sds.min() >= 0.01
    )
    assert mean_log_likelihood(x, *mixture) >= mean_log_likelihood(
        x, *estimate_mixture_params(x, np.eye(3)[np.digitize(km, [1, 10])])
    )
    assert (
        mean_log_likelihood(
            x, *estimate_mixture_params(x, component_densities(x, *mixture))
        )
        - mean_log_likelihood(x, *mixture)
        < 0.001
    )


def test_mixture_has_three_components_for_constant_input(spark):
    mixture = fit_mixture(make_df(spark, [(0.5,)] * 100, "x double"), [0, 1, 2, 3])
    assert mixture.weights.min() > 0
    assert mixture.means == pytest.approx([0.5] * 3) and mixture.sds == pytest.approx(
        [0.01] * 3
    )


def test_mixture_is_empty_below_minimum_ride_count(spark, tmp_path):
    data_dir = write_tables(tmp_path, trip_end_lines=[("file", VALID_RIDE_LINE)] * 99)
    assert fits.distance_mixture_model(spark, data_dir).isEmpty()


def test_forecast_error_is_within_tolerance_of_weekday_mean_baseline(spark, sample_dir):
    revenue_by_day = defaultdict(
        float,
        run_duckdb_query(
            sample_dir,
            "SELECT trip_date - DATE '2023-01-01', revenue FROM daily_series",
        ),
    )
    dates, actual, forecast = columns(
        airport_revenue_forecast(spark, sample_dir).collect()
    )
    weekday_means = [
        np.mean([revenue_by_day[day % 7 - 7 * weeks] for weeks in range(1, 9)])
        for day in range(28)
    ]
    assert dates.tolist() == [date(2023, 1, day) for day in range(1, 29)]
    assert actual == pytest.approx([revenue_by_day[day] for day in range(28)])
    assert (
        np.abs(forecast - actual).mean() <= 1.25 * np.abs(weekday_means - actual).mean()
    )


def test_forecast_has_no_data_leakage_from_forecast_horizon(spark, tmp_path):
    lines = [
        (day, "file", replace_field(VALID_TRIP_LINE, 9, f"2023-01-{day:02} 00:00:00"))
        for day in range(1, 29)
    ]
    _, actual, forecast = columns(
        airport_revenue_forecast(
            spark, write_tables(tmp_path, trip_lines=lines)
        ).collect()
    )
    assert actual.min() > 0 and forecast.tolist() == [0] * 28
