"""Incremental stream-stream join of photos and creation times.

Join state is stored as Parquet rather than in Spark's state store, where all rows for a hot key would land
in one partition and the partitioning cannot change once the stream has started. Instead, each batch detects
its own hot keys. When the history is large, only rows that match the current batch are shuffled.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from aerolens.operators.joins import skew_join, find_unmatched_rows
from aerolens.operators.merging import union_strict, union_with_source
from aerolens.photos.records import has_photo_id, is_photo
from aerolens.runtime.scratch import scratch_tables
from aerolens.runtime.session import run_concurrently
from aerolens.streaming.batches import BatchFolders, PendingBatch
from aerolens.streaming.history import BatchHistory


@dataclass(frozen=True)
class IncrementalJoin:
    """Incremental join on ``photo_id``, configured with each side's non-key fields. Each batch writes these tables:

    * ``arrivals``: the batch's input rows, including those without an id;
    * ``pairs``: the new joined rows produced by the batch;
    * ``unmatched``: with ``patience``, the unmatched rows and their ``batches_left`` before they expire;
    * ``run``: without it, a periodic compaction of earlier batches (see :mod:`aerolens.streaming.history`).
    """

    photo_fields: str
    time_fields: str

    def add(
        self, input_df: DataFrame, batch: PendingBatch, patience: int | None = None
    ) -> None:
        """Process a batch of rows from both inputs, distinguished by the ``side`` column.

        Rows with the same id match if they arrive at most ``patience`` batches apart, so older batches
        are not read. With None, the join window is unbounded and every row must be retained.
        """
        new_df = self._joinable(batch.write("arrivals", input_df))
        if patience is None:
            self._add_to_history(new_df, batch)
            return
        old_df = self._joinable(
            batch.earlier("arrivals", self._arrival_schema, patience)
        )
        run_concurrently(
            new_df.sparkSession,
            lambda: batch.write("pairs", self._new_pairs(old_df, new_df)),
            lambda: batch.write(
                "unmatched", self._still_unmatched(old_df, new_df, batch, patience)
            ),
        )

    def pairs(self, output: BatchFolders) -> DataFrame:
        """Read the joined rows from all committed batches."""
        return output.read("pairs", self._pair_schema)

    def outcomes(self, output: BatchFolders) -> DataFrame:
        """Return the status of every row as of the last committed batch, for a join with ``patience`` set.

        ``outcome`` is ``joined`` for a matched pair. For an unmatched row from one ``side``, it is ``overdue`` if
        the join window has expired, ``waiting`` if it is still open, and ``no_id`` if the join key is missing.
        """
        batch_ids = output.batch_ids()
        overdue_df = output.read("unmatched", self._unmatched_schema, batch_ids).filter(
            "batches_left = 0"
        )
        waiting_df = output.read(
            "unmatched", self._unmatched_schema, batch_ids[-1:]
        ).filter("batches_left > 0")
        dfs_by_outcome = {
            "joined": output.read("pairs", self._pair_schema, batch_ids).selectExpr(
                "'both' AS side", "*"
            ),
            "overdue": overdue_df.drop("batches_left"),
            "waiting": waiting_df.drop("batches_left"),
            "no_id": output.read("arrivals", self._arrival_schema, batch_ids).filter(
                ~has_photo_id()
            ),
        }
        return union_with_source(dfs_by_outcome, "outcome")

    @property
    def _pair_schema(self) -> str:
        return f"photo_id string, {self.time_fields}, {self.photo_fields}"

    @property
    def _arrival_schema(self) -> str:
        return f"side string, {self._pair_schema}"

    @property
    def _unmatched_schema(self) -> str:
        return f"{self._arrival_schema}, batches_left int"

    def _add_to_history(self, new_df: DataFrame, batch: PendingBatch) -> None:
        history = BatchHistory(
            batch, "arrivals", self._arrival_schema, "photo_id", has_photo_id()
        )
        old_df = history.recent()
        matches = history.partners_in_runs(new_df, "side")
        with scratch_tables(new_df.sparkSession) as materialize:
            batch.write(
                "pairs",
                self._new_pairs(
                    old_df if matches is None else old_df.union(materialize(matches)),
                    new_df,
                ),
            )
        history.merge_if_due(new_df)

    def _new_pairs(self, old_df: DataFrame, new_df: DataFrame) -> DataFrame:
        (old_photos, old_times), (new_photos, new_times) = self._sides(
            old_df
        ), self._sides(new_df)
        return union_strict(
            skew_join(old_photos.union(new_photos), new_times, ["photo_id"]),
            skew_join(new_photos, old_times, ["photo_id"]),
        )

    def _still_unmatched(
        self, old_df: DataFrame, new_df: DataFrame, batch: PendingBatch, patience: int
    ) -> DataFrame:
        waiting_df = batch.earlier(
            "unmatched", self._unmatched_schema, n_batches=1
        ).filter("batches_left > 0")
        candidates_df = union_strict(
            new_df.withColumn("batches_left", F.lit(patience)),
            waiting_df.withColumn("batches_left", F.col("batches_left") - 1),
        )
        return find_unmatched_rows(
            candidates_df, "photo_id", is_photo(), among=old_df.union(new_df)
        )

    def _joinable(self, input_df: DataFrame) -> DataFrame:
        return input_df.filter(has_photo_id()).select(
            _parse_field_names(self._arrival_schema)
        )

    def _sides(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        photos = df.filter(is_photo()).select(
            "photo_id", *_parse_field_names(self.photo_fields)
        )
        times = df.filter(~is_photo()).select(
            "photo_id", *_parse_field_names(self.time_fields)
        )
        return photos, times


def _parse_field_names(schema_ddl: str) -> list[str]:
    return StructType.fromDDL(schema_ddl).fieldNames()
