"""Replay stored tables into a streaming job, e.g. for a backfill. Every row is delivered exactly once, unchanged.

Requested batch counts are minimums. Large tables are split into more batches, which limits each batch, and the data
reprocessed after a failure, to about ``MAX_BATCH_BYTES``.
"""

import math
from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aerolens.runtime.folders import move, read_parquet_paths, write_tables
from aerolens.runtime.scratch import checkpoint_dataframe, scratch_path
from aerolens.runtime.sizing import broadcast_if_small, estimated_bytes
from aerolens.sources.arrivals import create_file_stream_reader
from aerolens.sources.tables import read_table, table_path

MAX_BATCH_BYTES = 64 * 2**30

_MIN_ROWS_PER_TASK = 50_000
_WAVE_GROWTH = 8


def replay_table(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    columns: Sequence[str] = ("*",),
    n_batches: int = 3,
) -> DataFrame:
    """Read ``table_name`` as a stream of at least ``n_batches`` micro-batches, in no particular order.

    Micro-batches consume whole files, so a table with enough files is streamed in place, and one with too few
    is first copied into smaller files.
    """
    source_df = read_table(spark, data_dir, table_name)
    folder = table_path(data_dir, table_name)
    projected_df = source_df.select(*columns)
    if len(projected_df.inputFiles()) < n_batches:
        folder = scratch_path(spark, "inbox")
        projected_df.write.option(
            "maxRecordsPerFile", _rows_per_file(spark, projected_df.count() / n_batches)
        ).parquet(folder)
        source_df = read_parquet_paths(spark, [folder], projected_df.schema)
    if estimated_bytes(source_df) > n_batches * MAX_BATCH_BYTES:
        rate_limit = {"maxBytesPerTrigger": MAX_BATCH_BYTES}
    else:
        rate_limit = {
            "maxFilesPerTrigger": max(1, round(len(source_df.inputFiles()) / n_batches))
        }
    return (
        create_file_stream_reader(spark)
        .schema(projected_df.schema)
        .options(**rate_limit)
        .parquet(folder)
        .select(*projected_df.columns)
    )


def deliver_files(lines: DataFrame, inbox: str, n_waves: int) -> Iterator[None]:
    """Stage an archive for delivery in file name order, without splitting any file across waves.

    A *wave* is one staged folder, and each step of the returned iterator moves the next one into ``inbox``. There are
    at least ``n_waves``, with roughly equal line counts, and their contents are the same on any cluster.
    """
    return _replay_in_waves(lines, F.col("file_name"), F.lit(0), inbox, n_waves)


def replay_lines(
    lines: DataFrame, inbox: str, n_waves: int, first_wave: int
) -> Iterator[None]:
    """Like :func:`deliver_files`, but waves may split files and ramp up exponentially from ``first_wave`` lines."""
    return _replay_in_waves(
        lines, F.col("file_name"), F.col("line_no") - 1, inbox, n_waves, first_wave
    )


def replay_rows(df: DataFrame, inbox: str, n_waves: int) -> Iterator[None]:
    """Like :func:`deliver_files`, but for the rows of a Parquet table in storage order."""
    return _replay_in_waves(
        df, F.col("_metadata.file_path"), F.col("_metadata.row_index"), inbox, n_waves
    )


def count_required_waves(n_waves: int, *tables: DataFrame) -> int:
    """Return ``n_waves``, increased if needed to keep each wave of ``tables`` within ``MAX_BATCH_BYTES``."""
    return max(n_waves, math.ceil(sum(map(estimated_bytes, tables)) / MAX_BATCH_BYTES))


def _replay_in_waves(
    df: DataFrame,
    file_col: Column,
    row_index: Column,
    inbox: str,
    n_waves: int,
    first_wave: int | None = None,
) -> Iterator[None]:
    """Split ``df`` into waves by global rank: the row count of all earlier files plus the in-file ``row_index``."""
    spark = df.sparkSession
    indexed_df = df.withColumns({"_file": file_col, "_place": row_index})
    # The unpartitioned window only processes one row per file.
    file_offset = F.sum("_size").over(Window.orderBy("_file")) - F.col("_size")
    file_stats = checkpoint_dataframe(
        indexed_df.groupBy("_file")
        .agg(F.count("*").alias("_size"))
        .withColumn("_before", file_offset)
    )
    n_rows, n_waves = file_stats.agg(F.sum("_size")).first()[
        0
    ] or 0, count_required_waves(n_waves, df)

    wave_starts = [0]
    while (
        first_wave
        and (wave_size := first_wave * _WAVE_GROWTH ** (len(wave_starts) - 1))
        < n_rows / n_waves / 2
    ):
        wave_starts.append(wave_starts[-1] + wave_size)
    rank = F.col("_before") + F.greatest(
        F.lit(0), F.least(F.col("_place"), F.col("_size") - 1)
    )
    wave_id = (
        len(wave_starts)
        - 1
        + F.floor((rank - wave_starts[-1]) / max(1, n_rows - wave_starts[-1]) * n_waves)
    )
    for i in reversed(range(len(wave_starts) - 1)):
        wave_id = F.when(rank < wave_starts[i + 1], i).otherwise(wave_id)

    staging_dir = scratch_path(spark, "waiting")
    wave_names = [f"wave-{i}" for i in range(len(wave_starts) - 1 + n_waves)]
    wave_name = F.concat(F.lit("wave-"), wave_id).alias("table")
    waves_df = indexed_df.join(broadcast_if_small(file_stats), "_file").select(
        *df.columns, wave_name
    )
    write_tables(
        waves_df,
        staging_dir,
        wave_names,
        maxRecordsPerFile=_rows_per_file(spark, n_rows / n_waves),
    )
    return (
        move(spark, f"{staging_dir}/{wave_name}", f"{inbox}/{wave_name}")
        for wave_name in wave_names
    )


def _rows_per_file(spark: SparkSession, rows_per_batch: float) -> int:
    """Return the rows per file that give a sufficiently large batch one file per core."""
    files_per_batch = min(
        spark.sparkContext.defaultParallelism,
        max(1, rows_per_batch // _MIN_ROWS_PER_TASK),
    )
    return math.ceil(rows_per_batch / files_per_batch)
