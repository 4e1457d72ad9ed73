"""Taxi-fleet analytics on Spark: from raw GPS segments to trips, fares and reports."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the few helpers that run inside tasks by value, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
