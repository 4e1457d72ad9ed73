"""Aggregation helpers shared across reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def sum_if(condition: Column, amount: Column) -> Column:
    """Sum ``amount`` over the rows matching ``condition``, returning 0 if none match."""
    return F.coalesce(F.sum(F.when(condition, amount)), F.lit(0.0))


def record(**fields: object) -> Column:
    """Build a struct with named fields from the given columns or literals."""
    return F.struct(*(F.lit(value).alias(name) for name, value in fields.items()))
