"""Read raw input files as rows of ``file_name``, ``line_no``, ``raw_line`` and ``data_set``.

A path refers either to text files (a file, directory or glob) or, if it ends in ``.parquet``, to an
archive: a table that stores such files as one row per line. Only flight lines have a ``data_set``.
"""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from aerolens.operators.joins import lookup_join
from aerolens.operators.sampling import relative_path
from aerolens.runtime.scratch import scratch_tables
from aerolens.sources.arrivals import create_file_stream_reader

# Key columns that uniquely identify a numbered line.
LINE_POSITION = ("file_name", "line_no")

_ARCHIVE_SCHEMA = "file_name string, line_no bigint, raw_line string, data_set string"


def read_lines(
    spark: SparkSession, path: str, data_set: str | None = None
) -> DataFrame:
    """Read the lines at ``path``. Lines from text files have no ``line_no`` until :func:`numbered` adds it.

    ``data_set`` is the flight dataset name, used to filter an archive or to label lines from text files.
    """
    return _lines(spark.read, path, data_set)


def stream_lines(
    spark: SparkSession, path: str, data_set: str | None = None
) -> DataFrame:
    """Like :func:`read_lines`, but stream files as they arrive. Assign line numbers per micro-batch."""
    return _lines(create_file_stream_reader(spark), path, data_set)


def portable_position(lines: DataFrame) -> list[Column]:
    """Return key columns for :func:`read_lines` output, once numbered, that stay stable if its directory moves."""
    file_column = (
        F.col("file_name")
        if "line_no" in lines.columns
        else relative_path(lines, "file_name")
    )
    return [file_column, F.col("line_no")]


@contextmanager
def numbered(lines: DataFrame) -> Iterator[DataFrame]:
    """Yield ``lines`` with a 1-based ``line_no``, valid within the block. The input must contain complete files."""
    with placed(lines) as positioned_lines:
        yield with_line_numbers(positioned_lines, among=positioned_lines)


@contextmanager
def placed(lines: DataFrame) -> Iterator[DataFrame]:
    """Prepare ``lines`` for :func:`with_line_numbers` within the block. The input must contain complete files.

    Input splits depend on the number of available cores and can differ between scans, so text lines are materialized
    once in a scratch table; drop unneeded columns first. Archives are yielded unchanged.
    """
    if "line_no" in lines.columns:
        yield lines
        return
    # Identify splits by hash to keep the offset table small enough to broadcast, even with millions of splits.
    position_columns = {
        "split": F.xxhash64("file_name", "split_start"),
        "position": F.monotonically_increasing_id(),
    }
    with scratch_tables(lines.sparkSession) as materialize:
        yield materialize(lines.withColumns(position_columns))


def with_line_numbers(lines: DataFrame, among: DataFrame) -> DataFrame:
    """Add ``line_no`` to ``lines``, which may be any subset of ``among``, the full output of :func:`placed`.

    Each input split's offset is derived from cumulative line counts. The lines themselves are never sorted or
    repartitioned by file, so this scales to files of any size.
    """
    if "line_no" in lines.columns:
        return lines
    cumulative_line_count = F.sum("n_lines").over(
        Window.partitionBy("file_name").orderBy("split_start")
    )
    split_offsets = (
        among.groupBy("file_name", "split_start", "split")
        .agg(F.count("*").alias("n_lines"), F.max("position").alias("last_position"))
        .select(
            "split", (cumulative_line_count - F.col("last_position")).alias("shift")
        )
    )
    return (
        lookup_join(lines, split_offsets, ["split"])
        .withColumn("line_no", F.col("position") + F.col("shift"))
        .drop("split", "split_start", "position", "shift")
    )


def _lines(
    reader: DataFrameReader | DataStreamReader, path: str, data_set: str | None
) -> DataFrame:
    if path.rstrip("/").endswith(".parquet"):
        archive = reader.schema(_ARCHIVE_SCHEMA).parquet(path, recursiveFileLookup=True)
        return archive.filter(F.col("data_set") == data_set) if data_set else archive
    lines = reader.text(path).selectExpr(
        "_metadata.file_path AS file_name",
        "_metadata.file_block_start AS split_start",
        "value AS raw_line",
    )
    return lines.withColumn("data_set", F.lit(data_set).cast("string"))
