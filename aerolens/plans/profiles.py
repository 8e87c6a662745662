"""Profiling queries for the flight tables: previews, missing values, distinct counts and distributions."""

from pyspark.sql import DataFrame, SparkSession

from aerolens.flights.checks import find_duplicate_ids
from aerolens.flights.records import FEATURES, FLIGHT_COLUMNS
from aerolens.flights.reports import SUMMARY_COLUMNS
from aerolens.operators.merging import union_strict, union_with_source
from aerolens.operators.profiling import (
    count_distinct_values,
    count_missing,
    estimate_distinct_values,
    estimate_split_points,
    summarize_numeric_columns,
)
from aerolens.sources.tables import (
    read_all_flights,
    read_flight_sets,
    read_table,
    table_path,
)


def flights_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the training and holdout flights and drop ``_id``. Fail if their stored columns differ."""
    raw_dfs = [
        spark.read.parquet(table_path(data_dir, name))
        for name in ("flights_train", "flights_test")
    ]
    return union_strict(*raw_dfs).select(*FLIGHT_COLUMNS).drop("_id")


def flight_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ten arbitrary flights."""
    return read_all_flights(spark, data_dir).limit(10)


def flight_numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize distance, scheduled duration, and departure and arrival delay for the training flights.

    Null and NaN values are ignored. ``stddev`` is the sample standard deviation.
    """
    return summarize_numeric_columns(
        read_table(spark, data_dir, "flights_train"), SUMMARY_COLUMNS
    )


def flight_completeness_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and per-column null, NaN and empty value counts for each flight dataset."""
    profiles = {
        name: count_missing(flights)
        for name, flights in read_flight_sets(spark, data_dir).items()
    }
    return union_with_source(profiles, "data_set")


def repeated_flight_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate IDs in the combined flight datasets, distinguishing exact duplicates from revisions.

    ``in_both_sets`` flags train/test leakage: a model could be evaluated on a flight it was trained on.
    """
    return find_duplicate_ids(*read_flight_sets(spark, data_dir).values())


def category_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training-set cardinality of each categorical feature, which determines the encoding width."""
    return count_distinct_values(
        read_table(spark, data_dir, "flights_train"), FEATURES.categories
    )


def distinct_carrier_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct carrier and route combinations across both flight datasets."""
    return (
        read_all_flights(spark, data_dir).select("carrier", "origin", "dest").distinct()
    )


def approx_flight_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of every flight column. Only sketches are shuffled."""
    return estimate_distinct_values(read_all_flights(spark, data_dir))


def approx_split_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate split points that divide each numeric training feature into 32 equal-frequency bins.

    Each is an observed value whose rank is within 0.1% of the target quantile. Frequent values may repeat.
    """
    flights = read_table(spark, data_dir, "flights_train")
    return estimate_split_points(
        flights, FEATURES.numbers, n_bins=32, rank_error=0.0004
    )
