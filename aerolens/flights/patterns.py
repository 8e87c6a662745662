"""Delay aggregations by carrier, airport, route, time and period."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerolens.flights.labels import (
    DELAY_THRESHOLD_MINUTES,
    DELAYED,
    is_late,
    get_labelled_flights,
)
from aerolens.functions.binning import bin_index
from aerolens.functions.numbers import is_known, nan_to_null
from aerolens.operators.merging import union_with_source
from aerolens.operators.profiling import unpivot_as_strings
from aerolens.runtime.sizing import coalesce_partitions

# Delay band boundaries in minutes, and the default grouping columns for delay rates.
DELAY_BANDS = (0.0, 15.0, 40.0, 120.0, math.inf)
DELAY_FACTORS = ("carrier", "origin", "dest", "dofw", "crsdephour")


def count_by_delay_band(
    flights: DataFrame, splits: Sequence[float] = DELAY_BANDS
) -> DataFrame:
    """Count flights by carrier and delay ``band``, with each band's share of the carrier's total."""
    return (
        flights.groupBy("carrier", bin_index("depdelay", splits).alias("band"))
        .agg(F.count("*").alias("n"))
        .withColumn(
            "carrier_share", F.col("n") / F.sum("n").over(Window.partitionBy("carrier"))
        )
    )


def compute_delay_rates(
    flights: DataFrame, factors: Sequence[str] = DELAY_FACTORS
) -> DataFrame:
    """Compute the labelled flight count, delay rate and mean delay for each factor value in a single pass."""
    return (
        unpivot_as_strings(
            get_labelled_flights(flights), factors, keep=["label", "depdelay"]
        )
        .groupBy(
            F.col("column_name").alias("factor"),
            F.col("category").alias("factor_value"),
        )
        .agg(
            F.count("*").alias("n_flights"),
            F.count_if(F.col("label") == DELAYED).alias("n_delayed"),
            F.avg("label").alias("delay_rate"),
            F.avg("depdelay").alias("avg_delay"),
        )
    )


def compute_route_stats(flights: DataFrame) -> DataFrame:
    """Compute the flight count, distinct carrier count and delay statistics per origin-destination pair."""
    delay = nan_to_null("depdelay")
    return flights.groupBy("origin", "dest").agg(
        F.count("*").alias("n_flights"),
        F.count_distinct("carrier").alias("n_carriers"),
        F.avg(delay).alias("avg_depdelay"),
        F.stddev_samp(delay).alias("stddev_depdelay"),
        F.max(delay).alias("max_depdelay"),
        F.avg(nan_to_null("arrdelay")).alias("avg_arrdelay"),
        F.count_if(is_late()).alias("n_late"),
    )


def compare_periods(periods: Mapping[str, DataFrame]) -> DataFrame:
    """Pivot each carrier's labelled count ``n_NAME``, delay rate ``rate_NAME`` and mean delay ``avg_NAME`` by period."""
    metrics = {
        "n": (F.count, "label"),
        "rate": (F.avg, "label"),
        "avg": (F.avg, "depdelay"),
    }
    agg_exprs = [
        agg_func(F.when(F.col("period") == period, F.col(column))).alias(
            f"{name}_{period}"
        )
        for name, (agg_func, column) in metrics.items()
        for period in periods
    ]
    return (
        get_labelled_flights(union_with_source(periods, "period"))
        .groupBy("carrier")
        .agg(*agg_exprs)
    )


def compute_delay_recovery(flights: DataFrame) -> DataFrame:
    """Count each carrier's delayed departures and recoveries, and compute the mean minutes gained.

    A flight recovers if its arrival delay is below the threshold. Flights with a missing arrival delay are excluded.
    """
    return (
        get_labelled_flights(flights)
        .filter((F.col("label") == DELAYED) & is_known("arrdelay"))
        .groupBy("carrier")
        .agg(
            F.count("*").alias("n_delayed"),
            F.count_if(F.col("arrdelay") < DELAY_THRESHOLD_MINUTES).alias(
                "n_recovered"
            ),
            F.avg(F.col("depdelay") - F.col("arrdelay")).alias("avg_minutes_gained"),
        )
    )


def estimate_delay_quantiles(flights: DataFrame, by: str) -> DataFrame:
    """Count non-missing departure delays per group and estimate p50, p90 and p99 within a 0.1% rank error."""
    quantiles = F.percentile_approx("depdelay", [0.5, 0.9, 0.99], accuracy=1250)
    return (
        coalesce_partitions(flights.filter(is_known("depdelay")).select(by, "depdelay"))
        .groupBy(by)
        .agg(F.count("*").alias("n"), quantiles.alias("points"))
        .selectExpr(by, "n", "points[0] AS p50", "points[1] AS p90", "points[2] AS p99")
    )
