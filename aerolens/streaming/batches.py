"""Exactly-once streaming sink that atomically commits one directory of tables per micro-batch."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from aerolens.runtime.folders import (
    exists,
    list_partition_values,
    publish,
    read_parquet_paths,
)


def _start_query(
    writer: DataStreamWriter, output_dir: str, interval: str | None
) -> StreamingQuery:
    """Start or resume a streaming query. Without an ``interval``, it processes all available data and stops."""
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        writer.option("checkpointLocation", f"{output_dir}/checkpoint")
        .trigger(**trigger)
        .start()
    )


@dataclass(frozen=True)
class BatchFolders:
    """The ``path/batch=N`` output directories of a stream. Batch ids are consecutive, starting at 0."""

    spark: SparkSession
    path: str

    def batch_ids(self) -> list[int]:
        """Return the ids of all committed batches in ascending order."""
        return sorted(map(int, list_partition_values(self.spark, self.path, "batch")))

    def folder(self, batch_id: int) -> str:
        """Return the output directory of a committed batch."""
        return f"{self.path}/batch={batch_id}"

    def read(
        self, table: str, schema: str, batch_ids: Iterable[int] | None = None
    ) -> DataFrame:
        """Read ``table`` from the given batches, or from all committed batches by default."""
        batch_ids = self.batch_ids() if batch_ids is None else batch_ids
        return read_parquet_paths(
            self.spark,
            [f"{self.folder(batch_id)}/{table}" for batch_id in batch_ids],
            schema,
        )

    def follow(
        self,
        stream: DataFrame,
        write_batch: Callable[[DataFrame, PendingBatch], object],
        interval: str | None = None,
        output_mode: str = "append",
    ) -> StreamingQuery:
        """Start a query that calls ``write_batch(batch_df, batch)`` for each uncommitted batch of ``stream``."""

        def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
            if exists(self.spark, self.folder(batch_id)):
                # Spark replays an interrupted batch on restart. Stateful operators still need it to be evaluated.
                batch_df.write.format("noop").mode("append").save()
                return
            with publish(self.spark, self.folder(batch_id)) as staging_dir:
                write_batch(batch_df, PendingBatch(batch_id, staging_dir, self))

        return _start_query(
            stream.writeStream.outputMode(output_mode).foreachBatch(commit_batch),
            self.path,
            interval,
        )


@dataclass(frozen=True)
class PendingBatch:
    """An uncommitted batch staged in ``folder``. ``finished`` provides access to the committed batches."""

    batch_id: int
    folder: str
    finished: BatchFolders

    def write(self, table: str, df: DataFrame) -> DataFrame:
        """Write ``df`` as this batch's output for ``table`` and read it back."""
        df.write.parquet(f"{self.folder}/{table}")
        # Use the caller's warm session; the stream's private session has separate Python workers and generated code.
        return read_parquet_paths(
            self.finished.spark, [f"{self.folder}/{table}"], df.schema
        )

    def earlier(
        self, table: str, schema: str, n_batches: int | None = None
    ) -> DataFrame:
        """Read ``table`` from the previous ``n_batches`` batches, or from all previous batches by default."""
        first_batch_id = 0 if n_batches is None else max(0, self.batch_id - n_batches)
        return self.finished.read(table, schema, range(first_batch_id, self.batch_id))
