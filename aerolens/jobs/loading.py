"""Load JSON flight files into a typed table, either quarantining malformed lines or rejecting entire files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolens.flights.records import FLIGHT_COLUMNS
from aerolens.operators.joins import lookup_join
from aerolens.runtime.folders import (
    publish,
    read_parquet_paths,
    write_table,
    write_tables,
)
from aerolens.runtime.scratch import scratch_path, scratch_tables
from aerolens.sources.flight_json import BLANK, OK, is_malformed, parse_flight_lines
from aerolens.sources.lines import LINE_POSITION, numbered, read_lines
from aerolens.sources.tables import table_path

_SOURCE_COLUMNS = (*LINE_POSITION, "data_set")
_QUARANTINE_SCHEMA = "file_name string, line_no bigint, reason string, bad_fields string, raw_line string"


def run_quarantine_load(
    spark: SparkSession, source: str, output: str, data_set: str | None = None
) -> DataFrame:
    """Write valid lines to ``output/flights`` and malformed lines to ``output/quarantine``.

    Blank lines are skipped. Returns the quarantined rows, each with its raw line and rejection reason.
    """
    with publish(spark, output) as staging_dir, numbered(
        read_lines(spark, source, data_set)
    ) as lines:
        parsed = parse_flight_lines(lines).filter(F.col("status") != BLANK)
        routed = parsed.select(
            F.when(is_malformed(), "quarantine").otherwise("flights").alias("table"),
            *_SOURCE_COLUMNS,
            *FLIGHT_COLUMNS,
            F.when(is_malformed(), F.col("status")).alias("reason"),
            "bad_fields",
            F.when(is_malformed(), F.col("raw_line")).alias("raw_line"),
        )
        write_tables(routed, staging_dir, ["flights", "quarantine"])
    return read_parquet_paths(spark, [f"{output}/quarantine"], _QUARANTINE_SCHEMA)


def run_strict_load(
    spark: SparkSession, source: str, output: str, data_set: str | None = None
) -> DataFrame:
    """Load flights into ``output/flights``, rejecting an entire file if any of its lines is malformed.

    Returns the per-file validation summary, which is also written to ``output/files``.
    """
    with publish(spark, output) as staging_dir, scratch_tables(spark) as materialize:
        with numbered(read_lines(spark, source, data_set)) as lines:
            parsed = materialize(
                parse_flight_lines(lines).select(
                    *_SOURCE_COLUMNS, "status", *FLIGHT_COLUMNS
                )
            )
        validation_summary = write_table(
            _summarize_file_validation(parsed), f"{staging_dir}/files"
        )
        accepted_files = validation_summary.filter("accepted").select("file_name")
        flights = lookup_join(
            parsed.filter(F.col("status") == OK),
            accepted_files,
            ["file_name"],
            "left_semi",
        )
        flights.drop("status").write.parquet(f"{staging_dir}/flights")
    return read_parquet_paths(spark, [f"{output}/files"], validation_summary.schema)


def flight_json_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the archived flight lines and return the quarantined rows."""
    return run_quarantine_load(
        spark, table_path(data_dir, "flight_lines"), scratch_path(spark, "load")
    )


def flight_file_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which archived flight files pass a strict load, and the first malformed line of each rejected file."""
    return run_strict_load(
        spark, table_path(data_dir, "flight_lines"), scratch_path(spark, "load")
    )


def _summarize_file_validation(parsed: DataFrame) -> DataFrame:
    n_malformed = F.count_if(is_malformed())
    return parsed.groupBy("file_name").agg(
        F.count("*").alias("n_lines"),
        F.count_if(F.col("status") == BLANK).alias("n_blank"),
        n_malformed.alias("n_malformed"),
        F.min(F.when(is_malformed(), F.col("line_no"))).alias("first_bad_line"),
        (n_malformed == 0).alias("accepted"),
    )
