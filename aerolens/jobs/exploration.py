"""Build the exploration report from raw training files."""

from pyspark.sql import DataFrame, SparkSession

from aerolens.flights.records import TRAIN
from aerolens.flights.reports import build_exploration_report, register_flights_view
from aerolens.runtime.scratch import materialized
from aerolens.sources.flight_json import read_flights
from aerolens.sources.tables import table_path


def run_exploration(spark: SparkSession, training: str) -> DataFrame:
    """Profile the JSON flights: row count, statistics, longest delays, delays by carrier and class distribution.

    Lines are parsed once into a scratch table, which remains available as the SQL view ``train_flights``.
    """
    flights = materialized(read_flights(spark, training, TRAIN).drop("_id"))
    register_flights_view(flights)
    return build_exploration_report(flights)


def flight_exploration_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exploration report for the archived training lines."""
    return run_exploration(spark, table_path(data_dir, "flight_lines"))
