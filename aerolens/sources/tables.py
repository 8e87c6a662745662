"""Schemas and readers for the Parquet tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from aerolens.flights.records import FLIGHT_SCHEMA, HOLDOUT, TRAIN
from aerolens.operators.merging import union_strict
from aerolens.photos.records import PHOTO_SCHEMA, TIME_SCHEMA
from aerolens.trees.nodes import NODE_SCHEMA

_LINE_SCHEMA = "file_name string, line_no bigint, raw_line string"

SCHEMAS = {
    "flights_train": FLIGHT_SCHEMA,
    "flights_test": FLIGHT_SCHEMA,
    "flight_lines": "file_name string, line_no bigint, data_set string, raw_line string",
    "saved_trees": NODE_SCHEMA,
    "photos": PHOTO_SCHEMA,
    "photo_times": TIME_SCHEMA,
    "photo_lines": _LINE_SCHEMA,
    "photo_time_lines": _LINE_SCHEMA,
    "documents": "doc_id bigint, text string",
}


def table_path(data_dir: str, table_name: str) -> str:
    """Return the table's path, which may be a single Parquet file or a directory."""
    return f"{data_dir}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table with its declared schema, regardless of its partition layout."""
    return _read_with_schema(
        spark, table_path(data_dir, table_name), SCHEMAS[table_name]
    )


def read_typed_flights(spark: SparkSession, path: str) -> DataFrame:
    """Read the twelve flight columns from any Parquet table, such as the output of a load job."""
    return _read_with_schema(spark, path, FLIGHT_SCHEMA)


def read_flight_sets(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read the training and holdout flights, in that order, keyed by dataset name."""
    return {
        TRAIN: read_table(spark, data_dir, "flights_train"),
        HOLDOUT: read_table(spark, data_dir, "flights_test"),
    }


def read_all_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the union of the training and holdout flights."""
    return union_strict(*read_flight_sets(spark, data_dir).values())


def read_photo_sides(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the photo and creation-time tables."""
    return read_table(spark, data_dir, "photos"), read_table(
        spark, data_dir, "photo_times"
    )


def _read_with_schema(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read with an explicit schema to skip schema inference, dropping any partition columns Spark appends."""
    return (
        spark.read.schema(schema)
        .parquet(path)
        .select(StructType.fromDDL(schema).fieldNames())
    )
