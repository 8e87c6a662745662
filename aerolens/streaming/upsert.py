"""Streaming upsert that keeps the latest record per flight ID as duplicates and updates arrive.

Flight IDs contain a date and records arrive roughly in date order, so the table is partitioned by day, with undated
IDs hashed into additional partitions. A merge reads and rewrites only the partitions affected by its batch. A small
manifest (``catalogue``) maps each partition to the batch that wrote its current version. Reads are plain scans.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from aerolens.flights.records import FLIGHT_COLUMNS, FLIGHT_SCHEMA, flight_date
from aerolens.operators.ranking import get_top_k
from aerolens.runtime.folders import read_parquet_paths
from aerolens.runtime.scratch import scratch_path, scratch_tables
from aerolens.runtime.sizing import create_local_dataframe
from aerolens.sources.flight_json import parse_flight_lines
from aerolens.sources.lines import LINE_POSITION, numbered
from aerolens.streaming.batches import BatchFolders, PendingBatch
from aerolens.streaming.replay import replay_table

_RECORD_SCHEMA = f"{FLIGHT_SCHEMA}, file_name string, line_no bigint"

# The manifest is safe to collect: it has one row per calendar day, regardless of the number of flights.
_CATALOGUE_SCHEMA = "part string, batch_id bigint"
_UNDATED_PARTS = 16


def start_upsert(
    lines: DataFrame, output: str, interval: str | None = None
) -> StreamingQuery:
    """Upsert by ``_id``, keeping the last record by file name and then line number, regardless of arrival order."""
    return BatchFolders(lines.sparkSession, output).follow(lines, _merge, interval)


def read_current_flights(spark: SparkSession, output: str) -> DataFrame:
    """Read the latest record for each flight, with its source file and line number."""
    folders = BatchFolders(spark, output)
    return _read_parts(
        folders,
        dict(
            folders.read(
                "catalogue", _CATALOGUE_SCHEMA, folders.batch_ids()[-1:]
            ).collect()
        ),
    )


def stream_flight_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the archived lines through the upsert job and return the latest record for each flight."""
    output = scratch_path(spark, "upsert")
    start_upsert(
        replay_table(spark, data_dir, "flight_lines"), output
    ).awaitTermination()
    return read_current_flights(spark, output)


def _merge(arrived: DataFrame, batch: PendingBatch) -> None:
    manifest = dict(
        batch.earlier("catalogue", _CATALOGUE_SCHEMA, n_batches=1).collect()
    )
    with numbered(arrived) as lines, scratch_tables(
        arrived.sparkSession
    ) as materialize:
        updates_df = materialize(
            parse_flight_lines(lines)
            .filter(F.isnotnull("_id"))
            .select(*FLIGHT_COLUMNS, *LINE_POSITION)
        )
        affected_partitions = [
            partition
            for (partition,) in updates_df.select(_part()).distinct().collect()
        ]
        existing_df = _read_parts(
            batch.finished,
            {
                partition: manifest[partition]
                for partition in affected_partitions
                if partition in manifest
            },
        )
        latest_df = get_top_k(
            existing_df.union(updates_df),
            [F.desc(column) for column in LINE_POSITION],
            1,
            per=["_id"],
        ).drop("place")
        partitioned_df = latest_df.withColumn("part", _part()).hint("rebalance", "part")
        partitioned_df.write.partitionBy("part").parquet(f"{batch.folder}/records")
    manifest |= dict.fromkeys(affected_partitions, batch.batch_id)
    batch.write(
        "catalogue",
        create_local_dataframe(
            batch.finished.spark, manifest.items(), _CATALOGUE_SCHEMA
        ).coalesce(1),
    )


def _part() -> Column:
    undated_partition = F.concat(
        F.lit("undated-"), F.pmod(F.xxhash64("_id"), F.lit(_UNDATED_PARTS))
    )
    return F.coalesce(flight_date().cast("string"), undated_partition)


def _read_parts(folders: BatchFolders, manifest: Mapping[str, int]) -> DataFrame:
    paths = [
        f"{folders.folder(batch_id)}/records/part={partition}"
        for partition, batch_id in manifest.items()
    ]
    return read_parquet_paths(folders.spark, paths, _RECORD_SCHEMA)
