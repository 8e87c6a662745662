"""Sampling, class rebalancing and cross-validation fold assignment for the training flights."""

from pyspark.sql import DataFrame, SparkSession

from aerolens.flights.labels import DELAYED, ON_TIME, get_labelled_flights
from aerolens.flights.rebalancing import (
    SEED,
    in_id_hash_sample,
    rebalance_at_random,
    rebalance_by_id,
)
from aerolens.flights.reports import compute_class_distribution
from aerolens.operators.sampling import (
    downsample_to_minority_class,
    hash_sample_predicate,
    random_sample_predicate,
    row_position_columns,
    with_fold,
)
from aerolens.sources.tables import read_table
from aerolens.trees.selection import N_FOLDS

# Sampling fractions for the two inspection samples.
SAMPLE_RATE, SMALL_SAMPLE_RATE = 0.01, 0.001


def flight_random_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a seeded 1% random sample of the flights.

    Rows are sampled independently. The same input files produce the same sample on any cluster.
    """
    flights = read_table(spark, data_dir, "flights_train")
    return flights.filter(
        random_sample_predicate(SAMPLE_RATE, SEED, row_position_columns(flights))
    )


def repeatable_flight_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample 1% of flights by ID hash and flag the nested 0.1% sample. Both are deterministic across clusters."""
    sample = read_table(spark, data_dir, "flights_train").filter(
        hash_sample_predicate("_id", SAMPLE_RATE)
    )
    in_small_sample = hash_sample_predicate("_id", SMALL_SAMPLE_RATE).alias(
        "in_small_sample"
    )
    return sample.select(
        "_id", "carrier", "origin", "dest", "depdelay", in_small_sample
    )


def stratified_downsample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all delayed flights and a random 29% sample of on-time flights.

    This reduces class imbalance so that a tree learns to predict delays. Unlabelled flights are
    excluded.
    """
    flights = get_labelled_flights(read_table(spark, data_dir, "flights_train"))
    return rebalance_at_random(flights).withColumnRenamed("label", "delayed")


def repeatable_stratified_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all delayed flights and 29% of on-time flights, sampled by ID hash.

    Unlike :func:`stratified_downsample`, sample membership is stable across table rewrites and appends.
    """
    flights = get_labelled_flights(read_table(spark, data_dir, "flights_train"))
    return rebalance_by_id(flights).withColumnRenamed("label", "delayed")


def balanced_downsample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the minority class and downsample the majority class to match, at a rate derived from class counts."""
    flights = get_labelled_flights(read_table(spark, data_dir, "flights_train"))
    balanced = downsample_to_minority_class(flights, "_id", "label", (ON_TIME, DELAYED))
    return balanced.selectExpr("_id", "depdelay", "label AS delayed", "keep_rate")


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the delayed/on-time class distribution before and after rebalancing by ID hash.

    Unlabelled flights form a separate class before rebalancing. Percentages are rounded half-even to two decimals.
    """
    return compute_class_distribution(
        read_table(spark, data_dir, "flights_train"), in_id_hash_sample()
    )


def fold_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each flight to one of three cross-validation folds.

    Folds are based on the ID hash, so all duplicates and revisions of a flight are in the same fold.
    """
    return with_fold(
        read_table(spark, data_dir, "flights_train"), "_id", N_FOLDS
    ).select("_id", "fold")
