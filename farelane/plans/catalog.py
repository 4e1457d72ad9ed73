"""Registry of named queries, used by the CLI and other callers that look up a query by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from farelane.plans.areas import demand, traffic
from farelane.plans.distance import distribution
from farelane.plans.feed import quality
from farelane.plans.fleet import activity, dispatch
from farelane.plans.ingest import loads
from farelane.plans.learning import fits
from farelane.plans.revenue import fares, over_time, reports, what_if
from farelane.plans.streams import replays
from farelane.plans.trips import building, routes

_QUERY_MODULES = (
    reports,
    fares,
    over_time,
    what_if,
    building,
    routes,
    distribution,
    loads,
    quality,
    activity,
    dispatch,
    demand,
    traffic,
    replays,
    fits,
)


def get_query_registry() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return every public function defined in the query modules, keyed by function name."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
