"""Join photo files to creation-time files on the photo id, in batch or incrementally.

Lines are split on every comma and all values remain strings. An id with n photo lines and m time lines produces
n * m rows.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolens.operators.merging import union_strict
from aerolens.photos.matching import join_photos
from aerolens.photos.records import is_photo
from aerolens.runtime.folders import publish
from aerolens.runtime.scratch import scratch_path
from aerolens.runtime.session import run_concurrently
from aerolens.sources.exports import TSV
from aerolens.sources.lines import (
    LINE_POSITION,
    numbered,
    placed,
    read_lines,
    stream_lines,
    with_line_numbers,
)
from aerolens.sources.photo_csv import (
    PHOTOS,
    TIMES,
    CsvLayout,
    classify_lines,
    is_joinable,
    is_rejected,
)
from aerolens.sources.tables import read_table, table_path
from aerolens.streaming.batches import BatchFolders, PendingBatch
from aerolens.streaming.growing_join import IncrementalJoin
from aerolens.streaming.replay import deliver_files, count_required_waves

_JOINED_SCHEMA = "photo_id string, created_dt string, likes string"
_LINE_JOIN = IncrementalJoin(
    photo_fields="photo_file string, photo_line bigint, likes string",
    time_fields="time_file string, time_line bigint, created_dt string",
)


def run_photo_join(
    spark: SparkSession, photos: str, times: str, output: str
) -> DataFrame:
    """Write the joined id, creation time and likes to ``output/joined`` as TSV files, and return them.

    Lines missing an id or a value are written to ``output/rejected`` with their join side, file and line number.
    Raises if ``output`` already exists. A failed run raises and leaves no partial ``output``.
    """
    with (
        publish(spark, output) as staging_dir,
        placed(_parse_lines(spark, photos, PHOTOS)) as photo_lines,
        placed(_parse_lines(spark, times, TIMES)) as time_lines,
    ):
        join_inputs = photo_lines.filter(is_joinable()), time_lines.filter(
            is_joinable()
        )
        run_concurrently(
            spark,
            lambda: TSV.write(join_photos(*join_inputs), f"{staging_dir}/joined"),
            lambda: union_strict(
                _get_rejected_lines(photo_lines), _get_rejected_lines(time_lines)
            ).write.parquet(f"{staging_dir}/rejected"),
        )
    return TSV.read(spark, f"{output}/joined", _JOINED_SCHEMA)


def run_incremental_photo_join(
    spark: SparkSession, photos: str, times: str, output: str
) -> DataFrame:
    """Ingest files not processed by earlier runs on ``output``, and append the new matches.

    Returns all joined rows so far. A run with no new files is a no-op, and an interrupted run is completed
    by the next one. Files must be immutable after arrival, and both sources must have the same format: text
    files or archives.
    """
    photo_lines = classify_lines(stream_lines(spark, photos), PHOTOS)
    time_lines = classify_lines(stream_lines(spark, times), TIMES)
    input_stream = photo_lines.unionByName(time_lines, allowMissingColumns=True)
    BatchFolders(spark, output).follow(
        input_stream, _add_lines_to_join
    ).awaitTermination()
    return read_line_pairs(spark, output)


def read_line_pairs(spark: SparkSession, output: str) -> DataFrame:
    """Read all rows of an incremental join so far, with the source file and line number of each side."""
    source_columns = "photo_file", "photo_line", "time_file", "time_line"
    return _LINE_JOIN.pairs(BatchFolders(spark, output)).select(
        *source_columns, "photo_id", "created_dt", "likes"
    )


def photo_join_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the archived photo and time lines, write the result as TSV files and read it back."""
    photos_path = table_path(data_dir, "photo_lines")
    times_path = table_path(data_dir, "photo_time_lines")
    return run_photo_join(spark, photos_path, times_path, scratch_path(spark, "join"))


def photo_join_incremental(
    spark: SparkSession, data_dir: str, n_runs: int = 3
) -> DataFrame:
    """Replay the archived files in name order over several incremental runs, and return the joined table."""
    scratch_dir = scratch_path(spark, "incremental")
    tables = "photo_lines", "photo_time_lines"
    lines_by_input_dir = {
        table_path(scratch_dir, table): read_table(spark, data_dir, table)
        for table in tables
    }
    n_runs = count_required_waves(n_runs, *lines_by_input_dir.values())
    replay_tasks = [
        partial(deliver_files, lines, input_dir, n_runs)
        for input_dir, lines in lines_by_input_dir.items()
    ]
    for _ in zip(*run_concurrently(spark, *replay_tasks)):
        joined = run_incremental_photo_join(
            spark, *lines_by_input_dir, f"{scratch_dir}/output"
        )
    return joined


def _parse_lines(spark: SparkSession, path: str, layout: CsvLayout) -> DataFrame:
    """Parse each line into its id and value, retaining the raw text only for rejected lines."""
    lines = classify_lines(read_lines(spark, path), layout)
    return lines.withColumn("raw_line", F.when(is_rejected(), F.col("raw_line")))


def _get_rejected_lines(lines: DataFrame) -> DataFrame:
    rejected = with_line_numbers(lines.filter(is_rejected()), among=lines)
    return rejected.select("side", *LINE_POSITION, "verdict", "raw_line")


def _add_lines_to_join(classified: DataFrame, batch: PendingBatch) -> None:
    """Add non-header lines to the incremental join. Rejected lines retain ``raw_line`` and have a null join key."""
    with numbered(classified) as lines:
        new_records = lines.filter(is_joinable() | is_rejected()).select(
            "side",
            F.when(is_joinable(), F.col("photo_id")).alias("photo_id"),
            F.when(is_photo(), F.col("file_name")).alias("photo_file"),
            F.when(is_photo(), F.col("line_no")).alias("photo_line"),
            "likes",
            F.when(~is_photo(), F.col("file_name")).alias("time_file"),
            F.when(~is_photo(), F.col("line_no")).alias("time_line"),
            "created_dt",
            F.when(is_rejected(), F.col("raw_line")).alias("raw_line"),
        )
        _LINE_JOIN.add(new_records, batch)
