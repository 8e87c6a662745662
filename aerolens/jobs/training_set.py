"""Prepare the training table: label, rebalance, encode."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolens.flights.labels import get_usable_flights, unusable_reason
from aerolens.flights.rebalancing import rebalance_by_id
from aerolens.flights.records import FEATURES
from aerolens.operators.vectors import assemble_vectors
from aerolens.operators.vocabulary import Vocabulary
from aerolens.runtime.folders import publish, read_parquet_paths, write_table
from aerolens.runtime.scratch import scratch_path
from aerolens.runtime.session import run_concurrently
from aerolens.sources.tables import read_typed_flights, table_path

_VECTOR_SCHEMA = (
    "_id string, label double, n_slots int, slots array<int>, entries array<double>"
)


def run_training_set(spark: SparkSession, flights: str, output: str) -> DataFrame:
    """Write the labeled feature vectors of the rebalanced flights to ``output/vectors``, and return them.

    Use ``output/vocabulary`` to apply the same encoding to other flights (see ``Vocabulary.load``). Flights missing
    a label or a feature are quarantined in ``output/unusable`` and counted in ``output/unusable_counts``.
    """
    with publish(spark, output) as staging_dir:
        flights_df = read_typed_flights(spark, flights)
        run_concurrently(
            spark,
            lambda: _write_vectors(flights_df, staging_dir),
            lambda: _quarantine_unusable_flights(flights_df, staging_dir),
        )
    return read_parquet_paths(spark, [f"{output}/vectors"], _VECTOR_SCHEMA)


def flight_training_set_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the training table from ``flights_train``."""
    return run_training_set(
        spark,
        table_path(data_dir, "flights_train"),
        scratch_path(spark, "training_set"),
    )


def _write_vectors(flights: DataFrame, output_dir: str) -> None:
    rebalanced = rebalance_by_id(
        get_usable_flights(flights).filter(FEATURES.has_categories())
    )
    vocabulary = Vocabulary.fit(rebalanced, FEATURES.categories)
    vectors = assemble_vectors(rebalanced, vocabulary, FEATURES.numbers).select(
        "_id", "label", "n_slots", "slots", "entries"
    )
    run_concurrently(
        flights.sparkSession,
        lambda: vectors.write.parquet(f"{output_dir}/vectors"),
        lambda: vocabulary.save(f"{output_dir}/vocabulary"),
    )


def _quarantine_unusable_flights(flights: DataFrame, output_dir: str) -> None:
    reason = F.coalesce(
        unusable_reason(), F.when(~FEATURES.has_categories(), "missing_category")
    )
    unusable = write_table(
        flights.withColumn("reason", reason).filter(F.isnotnull("reason")),
        f"{output_dir}/unusable",
    )
    unusable.groupBy("reason").count().write.parquet(f"{output_dir}/unusable_counts")
