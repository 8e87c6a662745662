"""Merge the training and holdout JSON files into one CSV export."""

from pyspark.sql import DataFrame, SparkSession

from aerolens.flights.records import FLIGHT_SCHEMA, HOLDOUT, TRAIN
from aerolens.operators.merging import union_strict
from aerolens.runtime.folders import publish
from aerolens.runtime.scratch import scratch_path
from aerolens.sources.exports import CSV
from aerolens.sources.flight_json import read_flights
from aerolens.sources.tables import table_path


def run_merge_export(
    spark: SparkSession,
    training: str,
    holdout: str,
    output: str,
    overwrite: bool = False,
) -> DataFrame:
    """Write the union of both datasets to ``output`` as CSV files with a header, and read it back.

    Each non-blank line produces one row. Raises if ``output`` already exists, unless ``overwrite`` is set.
    """
    with publish(spark, output, overwrite) as staging_dir:
        CSV.write(
            union_strict(
                read_flights(spark, training, TRAIN),
                read_flights(spark, holdout, HOLDOUT),
            ),
            staging_dir,
        )
    return CSV.read(spark, output, FLIGHT_SCHEMA)


def flight_merge_export_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the archived flight lines as CSV and read them back."""
    archive_path = table_path(data_dir, "flight_lines")
    return run_merge_export(
        spark, archive_path, archive_path, scratch_path(spark, "export")
    )
