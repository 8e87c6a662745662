"""Flight delay reports by carrier, airport and route."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolens.flights.labels import delay_label
from aerolens.flights.patterns import (
    compare_periods,
    count_by_delay_band,
    compute_delay_rates,
    compute_delay_recovery,
    estimate_delay_quantiles,
    compute_route_stats,
)
from aerolens.flights.reports import (
    SQL_VIEW,
    count_late_departures,
    longest_delays,
    compute_mean_delays,
    register_flights_view,
    rank_delays,
)
from aerolens.sources.tables import read_all_flights, read_flight_sets, read_table


def avg_delay_by_carrier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean departure delay per carrier in the training set, in descending order.

    Early departures lower the mean. Carriers with no known delays have a null mean and sort last.
    """
    return compute_mean_delays(read_table(spark, data_dir, "flights_train")).orderBy(
        F.desc_nulls_last("avg_delay")
    )


def late_count_by_carrier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count departures over 40 minutes late per carrier in the training set, in descending order."""
    return count_late_departures(read_table(spark, data_dir, "flights_train")).orderBy(
        F.desc("count_depdelay")
    )


def longest_departure_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five longest departure delays in the training set. Also registers the ``train_flights`` view."""
    flights_df = read_table(spark, data_dir, "flights_train")
    register_flights_view(flights_df)
    return longest_delays(flights_df)


def longest_departure_delays_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the same report as :func:`longest_departure_delays`, using Spark SQL."""
    register_flights_view(read_table(spark, data_dir, "flights_train"))
    order_by = """ORDER BY depdelay DESC, carrier NULLS LAST, origin NULLS LAST, dest NULLS LAST,
                        crsdephour NULLS LAST, dist NULLS LAST, dofw NULLS LAST"""
    return spark.sql(f"""
        SELECT row_number() OVER ({order_by}) AS place, carrier, origin, dest, depdelay, crsdephour, dist, dofw
        FROM (SELECT * FROM {SQL_VIEW} WHERE depdelay IS NOT NULL AND NOT isnan(depdelay) {order_by} LIMIT 5)
    """)


def longest_delays_per_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five longest departure delays per origin airport across the training and hold-out sets.

    Ties are broken by id, carrier and destination. Duplicate rows are ranked separately.
    """
    ranked_df = rank_delays(
        read_all_flights(spark, data_dir), ("_id", "carrier", "dest"), 5, per=["origin"]
    )
    return ranked_df.select("origin", "place", "_id", "carrier", "dest", "depdelay")


def delay_labels(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Label each training flight as delayed or on time, with a status explaining any null label.

    ``delayed_clamped`` counts early departures as on time. ``strict`` fails on a negative or NaN delay.
    """
    status = (
        F.when(F.isnull("depdelay"), "missing")
        .when(F.isnan("depdelay"), "not_a_number")
        .when(F.col("depdelay") < 0, "negative")
        .otherwise("ok")
    )
    flights_df = read_table(spark, data_dir, "flights_train")
    return flights_df.select(
        "_id", "dofw", "carrier", "origin", "dest", "depdelay"
    ).withColumns(
        {
            "delay_status": status,
            "delayed": delay_label("error" if strict else "null"),
            "delayed_clamped": delay_label("clamp"),
        }
    )


def delay_bands_by_carrier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of each carrier's training flights across delay bands.

    The bands start at 0, 15, 40 and 120 minutes. Early departures and unknown delays have a null band and
    count towards the carrier's total, so its shares sum to 1.
    """
    return count_by_delay_band(read_table(spark, data_dir, "flights_train"))


def delay_rate_by_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute training set delay rates by carrier, origin, destination, weekday and hour in a single pass.

    Helps identify predictive features. Only labelled flights are included, and null is its own category.
    """
    return compute_delay_rates(read_table(spark, data_dir, "flights_train"))


def route_delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute traffic and delay statistics per route across the training and hold-out sets.

    A route is a directed origin-destination pair. ``n_late`` counts departures over 40 minutes
    late.
    """
    return compute_route_stats(read_all_flights(spark, data_dir))


def carrier_delay_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each carrier's flight count, delay rate and mean delay between the training and hold-out sets.

    Large drift suggests a model will perform worse on the hold-out set. Only labelled flights are included.
    """
    return compare_periods(read_flight_sets(spark, data_dir))


def delay_recovery_by_carrier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each carrier's in-flight recovery from delayed departures across the training and hold-out sets.

    A flight has recovered if it arrives under 40 minutes late. Flights with an unknown arrival delay are excluded.
    """
    return compute_delay_recovery(read_all_flights(spark, data_dir))


def approx_delay_quantiles_by_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile departure delay per origin airport, with 0.1% rank error."""
    return estimate_delay_quantiles(read_all_flights(spark, data_dir), by="origin")
