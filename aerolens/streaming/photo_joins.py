"""Stream-stream join of photos and their creation times, where either side may arrive first."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from aerolens.photos.records import union_join_sides
from aerolens.runtime.scratch import scratch_path
from aerolens.runtime.session import run_concurrently
from aerolens.sources.arrivals import read_parquet_stream
from aerolens.sources.tables import read_table
from aerolens.streaming.batches import BatchFolders
from aerolens.streaming.growing_join import IncrementalJoin
from aerolens.streaming.replay import replay_rows, replay_table, count_required_waves

_JOIN = IncrementalJoin(
    photo_fields="likes bigint", time_fields="created_dt timestamp_ntz"
)


def start_photo_join(
    photos: DataFrame,
    times: DataFrame,
    output: str,
    patience: int | None = None,
    interval: str | None = None,
) -> StreamingQuery:
    """Append each matched pair to ``output`` once both of its rows have arrived.

    ``patience`` is the state TTL: a row is retained for that many further batches and then evicted, so the
    cost of a batch depends on the input rate rather than the age of the stream. If it is None, rows never
    expire. The TTL is measured in batches so that no row expires while the job is down, and it must not
    change across restarts.
    """
    if patience is not None and patience < 0:
        raise ValueError(f"patience must not be negative, got {patience}")
    combined_stream = union_join_sides(
        photos.select("photo_id", "likes"), times.select("photo_id", "created_dt")
    )
    return BatchFolders(photos.sparkSession, output).follow(
        combined_stream, partial(_JOIN.add, patience=patience), interval
    )


def read_photo_pairs(spark: SparkSession, output: str) -> DataFrame:
    """Read the photo ID, creation time and likes of all pairs joined so far."""
    return _JOIN.pairs(BatchFolders(spark, output))


def read_join_outcomes(spark: SparkSession, output: str) -> DataFrame:
    """Read a TTL join's outcomes: ``joined`` for pairs; ``overdue``, ``waiting`` or ``no_id`` for unmatched rows."""
    return _JOIN.outcomes(BatchFolders(spark, output))


def stream_photo_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the stored photos and creation times through the join and return all matched pairs."""
    output = scratch_path(spark, "join")
    photos, times = run_concurrently(
        spark,
        lambda: replay_table(spark, data_dir, "photos", ["photo_id", "likes"]),
        lambda: replay_table(spark, data_dir, "photo_times"),
    )
    start_photo_join(photos, times, output).awaitTermination()
    return read_photo_pairs(spark, output)


def stream_photo_join_with_expiry(
    spark: SparkSession, data_dir: str, n_batches: int = 4, patience: int = 1
) -> DataFrame:
    """Replay photos and creation times in storage order through a TTL join and return each row's outcome.

    ``n_batches`` is a minimum. Large tables use more batches, which bounds the size of the join state.
    """
    folder = scratch_path(spark, "expiry")
    photos = read_table(spark, data_dir, "photos").select("photo_id", "likes")
    times = read_table(spark, data_dir, "photo_times")
    n_batches = count_required_waves(n_batches, photos, times)
    replay_iterators = run_concurrently(
        spark,
        lambda: replay_rows(photos, f"{folder}/photos", n_batches),
        lambda: replay_rows(times, f"{folder}/times", n_batches),
    )
    for _ in zip(*replay_iterators):
        photos_stream = read_parquet_stream(spark, f"{folder}/photos", photos.schema)
        times_stream = read_parquet_stream(spark, f"{folder}/times", times.schema)
        start_photo_join(
            photos_stream, times_stream, f"{folder}/output", patience
        ).awaitTermination()
    return read_join_outcomes(spark, f"{folder}/output")
