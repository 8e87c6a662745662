"""Numeric helpers for null and NaN handling, ratios and formatting."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from aerolens.functions.columns import ColumnOrName, as_column


def nan_to_null(value: ColumnOrName) -> Column:
    """Replace NaN with null so that aggregates ignore it."""
    return F.nanvl(value, F.lit(None))


def is_known(value: ColumnOrName) -> Column:
    """Return true if ``value`` is neither null nor NaN."""
    return F.isnotnull(value) & ~F.isnan(value)


def exceeds(value: ColumnOrName, threshold: float) -> Column:
    """Return ``value > threshold``, but false for NaN, which Spark treats as greater than any number."""
    return (as_column(value) > threshold) & ~F.isnan(value)


def ratio_or_zero(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def percent(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return a percentage rounded half-even to two decimal places, or null if ``denominator`` is 0."""
    return F.bround(F.try_divide(as_column(numerator) * 100.0, denominator), 2)


def format_one_decimal(value: Column) -> Column:
    """Format ``value`` in fixed-point notation with one decimal place, rounding half away from zero."""
    return F.format_string("%.1f", F.round(value, 1))
