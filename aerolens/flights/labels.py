"""Delay labels and filters that select the flights usable for training."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerolens.flights.records import FEATURES
from aerolens.functions.binning import OutOfRange, bin_index
from aerolens.functions.numbers import exceeds, is_known

# Delay threshold and binary class labels.
DELAY_THRESHOLD_MINUTES = 40.0
ON_TIME, DELAYED = 0.0, 1.0


def delay_label(on_negative: OutOfRange = "null") -> Column:
    """Return 0.0 for a departure delay under 40 minutes, 1.0 for 40 or more, and null if the delay is missing.

    ``on_negative`` controls how negative delays are handled: leave them unlabelled (``"null"``), label them
    on time (``"clamp"``), or fail the query (``"error"``, which also rejects NaN).
    """
    return bin_index(
        "depdelay", (0.0, DELAY_THRESHOLD_MINUTES, math.inf), on_negative
    ).cast("double")


def has_label() -> Column:
    """Return true where :func:`delay_label` is not null, in a form that allows Parquet predicate pushdown."""
    return is_known("depdelay") & (F.col("depdelay") >= 0)


def is_late() -> Column:
    """Return true for a departure delay strictly over 40 minutes. Exactly 40 is labelled delayed but is not late."""
    return exceeds("depdelay", DELAY_THRESHOLD_MINUTES)


def unusable_reason() -> Column:
    """Return why a flight is unusable for training (``no_label`` or ``missing_number``), or null if it is usable."""
    return F.when(~has_label(), "no_label").when(
        ~FEATURES.has_numbers(), "missing_number"
    )


def get_labelled_flights(flights: DataFrame) -> DataFrame:
    """Filter to flights that can be labelled and add the ``label`` column."""
    return flights.filter(has_label()).withColumn("label", delay_label())


def get_usable_flights(flights: DataFrame) -> DataFrame:
    """Return labelled flights with no missing numeric features."""
    return get_labelled_flights(flights).filter(FEATURES.has_numbers())
