"""Supervised models of trip duration, airport demand and occupancy.

All three are linear MLlib models over hashed features such as the hour and the grid cell. They need
no cell vocabulary, train in a few passes of tree aggregation, and have a small, fixed size.
"""

from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass

from pyspark.ml import Estimator, Model
from pyspark.ml.classification import (
    Classifier,
    LogisticRegression,
    LogisticRegressionModel,
)
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelane.functions.flags import is_at_airport
from farelane.functions.geometry import is_finite, point_from_prefix
from farelane.functions.grid import cell_name_for_point
from farelane.functions.times import utc_hour, utc_week_day
from farelane.storage.scratch import materialize, scratch_scope

MAX_TRIP_HOURS = 3.0


@dataclass(frozen=True)
class Predictor:
    """A model specification: its features, label, estimator and prediction expression."""

    features: Callable[[], Mapping[str, Column]]
    width: int
    label: Callable[[], Column]
    estimator: Callable[[], Estimator]
    load: Callable[[str], Model]
    prediction: Callable[[], Column]

    @scratch_scope()
    def train(self, df: DataFrame, path: str) -> None:
        """Fit a model on a non-empty DataFrame and save it to ``path``, which must not exist yet.

        Rows with identical features are aggregated into weighted examples: one per class for a
        classifier, or one with the mean label for a regressor.
        """
        estimator = self.estimator()
        features = self._feature_columns()
        label = self.label().cast("double")
        class_keys = [label] if isinstance(estimator, Classifier) else []
        grouped = df.withColumns(features).groupBy(*features, *class_keys)
        weighted_examples = materialize(
            grouped.agg(F.avg(label).alias("label"), F.count("*").alias("weight"))
        )
        estimator.setWeightCol("weight").fit(
            self._hasher(features).transform(weighted_examples)
        ).save(path)

    def predict(self, df: DataFrame, path: str, output_col: str) -> DataFrame:
        """Load the model saved at ``path`` and add its prediction as ``output_col``."""
        features = self._feature_columns()
        scored = self.load(path).transform(
            self._hasher(features).transform(df.withColumns(features))
        )
        return scored.select(*df.columns, self.prediction().alias(output_col))

    def _feature_columns(self) -> dict[str, Column]:
        return {f"feature_{name}": value for name, value in self.features().items()}

    def _hasher(self, input_cols: Iterable[str]) -> FeatureHasher:
        return FeatureHasher(
            inputCols=list(input_cols), outputCol="features", numFeatures=self.width
        )


def _categorical_feature(*columns: Column) -> Column:
    return F.concat_ws("/", *(column.cast("string") for column in columns))


def _positive_class_probability() -> Column:
    return vector_to_array(F.col("class_probabilities"))[1]


def _build_classifier(reg_param: float) -> LogisticRegression:
    return LogisticRegression(
        regParam=reg_param, maxIter=30, tol=1e-4, probabilityCol="class_probabilities"
    )


def _duration_features() -> Mapping[str, Column]:
    start = point_from_prefix("start_")
    end = point_from_prefix("end_")
    log_km = F.when(is_finite(F.col("straight_km")), F.log(F.col("straight_km") + 0.2))
    # On a street grid, a diagonal trip is longer than an axis-aligned one with the same straight-line distance.
    bearing = F.nanvl(
        F.atan2(F.abs(end.lat - start.lat), F.abs(end.lon - start.lon)), F.lit(0.0)
    )
    return {
        "log_km": F.zeroifnull(F.rint(log_km * 16) / 16),
        "length": _categorical_feature(F.floor(log_km * 3)),
        "bearing": _categorical_feature(F.floor(bearing * 5)),
        "hour": _categorical_feature(utc_hour("start_ts")),
        "week_day": _categorical_feature(utc_week_day("start_ts")),
        "from": cell_name_for_point(start, 25),
        "to": cell_name_for_point(end, 25),
    }


def _demand_features() -> Mapping[str, Column]:
    start = point_from_prefix("start_")
    return {
        "hour": _categorical_feature(utc_hour("start_ts")),
        "part_of_day": _categorical_feature(F.floor(utc_hour("start_ts") / 3)),
        "at_airport": is_at_airport(start),
        "district": cell_name_for_point(start, 25),
    }


def _movement_features() -> Mapping[str, Column]:
    def bucketize(speed_col: str, scale: float) -> Column:
        return F.floor(F.sqrt(speed_col) * scale)

    end = point_from_prefix("end_")
    return {
        "speed": _categorical_feature(bucketize("speed_kmh", 3)),
        "speed_change": _categorical_feature(
            bucketize("speed_kmh", 1), bucketize("previous.speed_kmh", 1)
        ),
        "speed_by_hour": _categorical_feature(
            bucketize("speed_kmh", 0.7), utc_hour("start_ts")
        ),
        "speed_by_district": _categorical_feature(
            bucketize("speed_kmh", 0.4), cell_name_for_point(end, 25)
        ),
        "at_airport": is_at_airport(end),
    }


TRIP_DURATION = Predictor(
    features=_duration_features,
    width=512,
    label=lambda: F.log("hours"),
    estimator=lambda: LinearRegression(solver="normal", regParam=0.002),
    load=LinearRegressionModel.load,
    prediction=lambda: F.least(F.exp("prediction"), F.lit(MAX_TRIP_HOURS)),
)
"""Predicts trip hours from the endpoints and start time. Fits log duration because delays are multiplicative."""

AIRPORT_DESTINATION = Predictor(
    features=_demand_features,
    width=4096,
    label=lambda: F.col("to_airport"),
    estimator=lambda: _build_classifier(0.01),
    load=LogisticRegressionModel.load,
    prediction=_positive_class_probability,
)
"""Predicts the probability of ``to_airport`` from a trip's start location and time."""

OCCUPANCY = Predictor(
    features=_movement_features,
    width=4096,
    label=lambda: F.col("metered"),
    estimator=lambda: _build_classifier(0.01),
    load=LogisticRegressionModel.load,
    prediction=_positive_class_probability,
)
"""Predicts the probability of ``metered`` from current and ``previous`` segment movement. Status is not a feature."""
