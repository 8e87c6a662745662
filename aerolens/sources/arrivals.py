"""Structured Streaming file sources."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType


def create_file_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Create a stream reader that picks up every new file, regardless of its age.

    By default, Spark silently skips files more than a week older than the newest one, which can drop
    late-arriving files that are moved into the directory.
    """
    return spark.readStream.option("maxFileAge", "36500d")


def read_parquet_stream(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Stream Parquet files from ``path`` recursively. Partition columns must be stored in the files themselves."""
    return (
        create_file_stream_reader(spark)
        .schema(schema)
        .parquet(path, recursiveFileLookup=True)
    )
