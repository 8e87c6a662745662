"""A stream's row history, stored so that a micro-batch can join against it without shuffling it.

Compaction is tiered: every fourth batch merges the last four into one sorted *run*, every sixteenth merges the last
four runs, and so on. Both the folders read per batch and the rewrites per row therefore grow logarithmically with the
number of batches. Each run is bucketed and sorted by join key, so only the incoming batch's keys are shuffled. Hot
keys are stored separately to avoid skewed buckets.

A run is committed with the batch that wrote it, so an interrupted compaction neither loses nor duplicates rows.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolens.functions.sql_text import sql_name
from aerolens.operators.joins import find_hot_keys, lookup_join
from aerolens.operators.merging import union_strict
from aerolens.runtime.folders import list_partition_values, read_parquet_paths
from aerolens.runtime.sizing import estimated_bytes
from aerolens.streaming.batches import PendingBatch

BATCHES_PER_RUN = 4

_BYTES_PER_BUCKET = 64 * 2**20
_MAX_BUCKETS = 100_000


@dataclass(frozen=True)
class BatchHistory:
    """Rows written to ``table`` before ``batch``, read with ``schema`` and filtered by ``is_kept``."""

    batch: PendingBatch
    table: str
    schema: str
    key: str
    is_kept: Column

    def recent(self) -> DataFrame:
        """Return the rows from batches that have not been compacted yet."""
        return self.batch.earlier(
            self.table, self.schema, self.batch.batch_id % BATCHES_PER_RUN
        ).filter(self.is_kept)

    def partners_in_runs(self, new_df: DataFrame, side_col: str) -> DataFrame | None:
        """Return compacted rows that match a ``new_df`` row on key but differ in ``side_col``; None if no runs exist."""
        lookup_keys = new_df.select(
            F.col(self.key).alias("_key"), F.col(side_col).alias("_side")
        ).distinct()
        join_condition = (F.col(self.key) == F.col("_key")) & (
            F.col(side_col) != F.col("_side")
        )
        matches = []
        for run_path in self._runs(self.batch.batch_id):
            hot_df = self._read(f"{run_path}/hot")
            matched_hot_keys = (
                hot_df.select(self.key, side_col)
                .distinct()
                .join(lookup_keys, join_condition, "left_semi")
            )
            matches.append(
                lookup_join(
                    hot_df, matched_hot_keys, [self.key, side_col], "left_semi"
                ).select(*hot_df.columns)
            )
            matches.append(
                self._buckets(run_path).join(lookup_keys, join_condition, "left_semi")
            )
        return union_strict(*matches) if matches else None

    def merge_if_due(self, new_df: DataFrame) -> None:
        """If the pending batch completes a run, compact its rows (``new_df``) with earlier ones into its folder."""
        run_length = _run_length(self.batch.batch_id + 1)
        if run_length == 1:
            return
        run_paths = self._runs(
            self.batch.batch_id, since=self.batch.batch_id + 1 - run_length
        )
        run_dfs = [
            self._read(folder)
            for run_path in run_paths
            for folder in (f"{run_path}/hot", self._bucket_folder(run_path))
        ]
        merged_df = union_strict(new_df, self.recent(), *run_dfs)
        folder = f"{self.batch.folder}/run"
        is_hot = F.xxhash64(self.key).isin(
            [hot_key.key_hash for hot_key in find_hot_keys([self.key], merged_df)]
        )
        n_buckets = min(estimated_bytes(merged_df) // _BYTES_PER_BUCKET, _MAX_BUCKETS)
        n_buckets = max(n_buckets, self._spark.sparkContext.defaultParallelism)
        merged_df.filter(is_hot).write.parquet(f"{folder}/hot")
        with _temporary_external_table(self._spark) as table_name:
            writer = (
                merged_df.filter(~is_hot)
                .repartition(n_buckets, self.key)
                .write.bucketBy(n_buckets, self.key)
                .sortBy(self.key)
            )
            writer.saveAsTable(
                table_name, format="parquet", path=f"{folder}/buckets={n_buckets}"
            )

    @property
    def _spark(self) -> SparkSession:
        return self.batch.finished.spark

    def _runs(self, n_batches: int, since: int = 0) -> Iterator[str]:
        """Yield the paths of the fewest runs that cover the compacted batches in ``[since, n_batches)``."""
        n_batches -= n_batches % BATCHES_PER_RUN
        while n_batches > since:
            yield f"{self.batch.finished.folder(n_batches - 1)}/run"
            n_batches -= _run_length(n_batches)

    def _read(self, folder: str) -> DataFrame:
        return read_parquet_paths(self._spark, [folder], self.schema)

    def _bucket_folder(self, run_path: str) -> str:
        (n_buckets,) = list_partition_values(self._spark, run_path, "buckets")
        return f"{run_path}/buckets={n_buckets}"

    def _buckets(self, run_path: str) -> DataFrame:
        folder = self._bucket_folder(run_path)
        quoted_key = sql_name(self.key)
        location = folder.replace("\\", "\\\\").replace("'", "\\'")
        with _temporary_external_table(self._spark) as table_name:
            self._spark.sql(
                f"CREATE TABLE {table_name} ({self.schema}) USING parquet CLUSTERED BY ({quoted_key}) SORTED BY ({quoted_key})"
                f" INTO {folder.rpartition('=')[2]} BUCKETS LOCATION '{location}'"
            )
            return self._spark.table(table_name)


def _run_length(n_batches: int) -> int:
    """Return the number of batches in the run ending after ``n_batches``, or 1 if no run ends there."""
    length = 1
    while n_batches % (length * BATCHES_PER_RUN) == 0:
        length *= BATCHES_PER_RUN
    return length


@contextmanager
def _temporary_external_table(spark: SparkSession) -> Iterator[str]:
    """Yield an external table name, as bucketing requires the catalog. On exit, drop the table but keep its files."""
    table_name = f"aerolens_run_{uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
