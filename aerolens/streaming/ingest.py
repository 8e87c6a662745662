"""Streaming ingestion of JSON flight files into a typed table, processing each line exactly once."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from aerolens.flights.records import FLIGHT_COLUMNS, FLIGHT_SCHEMA
from aerolens.runtime.folders import write_tables
from aerolens.runtime.scratch import scratch_path
from aerolens.sources.flight_json import BLANK, is_record, parse_flight_lines
from aerolens.sources.lines import numbered
from aerolens.streaming.batches import BatchFolders, PendingBatch
from aerolens.streaming.replay import replay_table

_SOURCE_SCHEMA = "file_name string, line_no bigint, data_set string"


def start_ingest(
    lines: DataFrame, output: str, interval: str | None = None
) -> StreamingQuery:
    """Append each JSON object as a typed flight record and quarantine all other non-blank lines."""
    return BatchFolders(lines.sparkSession, output).follow(
        lines, _ingest_batch, interval
    )


def read_ingested(spark: SparkSession, output: str) -> DataFrame:
    """Read the flights ingested so far, with their source file and line number."""
    return BatchFolders(spark, output).read(
        "flights", f"{_SOURCE_SCHEMA}, {FLIGHT_SCHEMA}"
    )


def read_quarantine(spark: SparkSession, output: str) -> DataFrame:
    """Read the malformed lines quarantined so far."""
    return BatchFolders(spark, output).read(
        "quarantine", f"{_SOURCE_SCHEMA}, raw_line string"
    )


def stream_flight_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the archived flight lines through the ingest job and return the typed table."""
    output = scratch_path(spark, "ingest")
    start_ingest(
        replay_table(spark, data_dir, "flight_lines"), output
    ).awaitTermination()
    return read_ingested(spark, output)


def _ingest_batch(arrived: DataFrame, batch: PendingBatch) -> None:
    with numbered(arrived) as lines:
        parsed_df = parse_flight_lines(lines).filter(F.col("status") != BLANK)
        routed_df = parsed_df.select(
            F.when(is_record(), "flights").otherwise("quarantine").alias("table"),
            "file_name",
            "line_no",
            "data_set",
            *FLIGHT_COLUMNS,
            F.when(~is_record(), F.col("raw_line")).alias("raw_line"),
        )
        write_tables(routed_df, batch.folder, ["flights", "quarantine"])
