from farelane.plans.distance import distribution
from tests.comparing import assert_same_rows
from tests.worked.town import STEP_KM, table


def rides(spark, *extra_lines, **steps_per_file):
    lines = [
        (file_name, f"7 0 0 0 60 {steps / 100} 0")
        for file_name, distances in steps_per_file.items()
        for steps in distances
    ]
    return table(
        spark, "trip_end_lines", lines + [("other", line) for line in extra_lines]
    )


def test_distance_quantiles(spark):
    expected_in_steps = [
        ("a", 4, 3, 0, 1, 2, 9, 9, 9),
        ("b", 1, 8, 8, 8, 8, 8, 8, 8),
        (None, 5, 4, 1, 2, 8, 9, 9, 9),
    ]
    assert_same_rows(
        distribution.distance_quantiles(
            spark, rides(spark, "noise", a=[9, 0, 2, 1], b=[8])
        ),
        [
            (file_name, count, *(STEP_KM * steps for steps in stats))
            for file_name, count, *stats in expected_in_steps
        ],
    )


def test_distance_histogram_binned(spark):
    # Ride distances are 0, 1.11, 1.11 and 111 km.
    expected = [
        (0, 0.0, 1, 0.25, 0.25),
        (1, 0.5, 0, 0.0, 0.25),
        (2, 1.0, 2, 0.5, 0.75),
        (100, 50.0, 1, 0.25, 1.0),
    ]
    expected += [(bin_no, bin_no / 2, 0, 0.0, 0.75) for bin_no in range(3, 100)]
    assert_same_rows(
        distribution.distance_histogram_binned(
            spark, rides(spark, "", a=[0, 1, 1, 100])
        ),
        expected,
    )


def test_distance_distribution_drift(spark):
    tables = rides(spark, "noise", a=[1, 2, 3, 4], b=[3, 5], c=[3, 3.0001, 5, 5], z=[9])
    assert_same_rows(
        distribution.distance_distribution_drift(spark, tables),
        [("b", "a", 2, 4, 0.5), ("c", "b", 4, 2, 0.0), ("z", "c", 1, 4, 1.0)],
    )


def test_distance_formula_error(spark):
    # Opposite points on the 60th parallel are 90 degrees of arc apart along the parallel, but 60 over the pole.
    tables = rides(spark, "7 0 60 -90 60 60 90", "7 0 91 0 60 0 0", a=[0, 0.5, 1, 2])
    assert_same_rows(
        distribution.distance_formula_error(spark, tables),
        [
            (0, 2, 0.5 * STEP_KM, 0.5 * STEP_KM, 0),
            (1, 2, 3 * STEP_KM, 3 * STEP_KM, 0),
            (1000, 1, 9000 * STEP_KM, 6000 * STEP_KM, 1),
        ],
    )
