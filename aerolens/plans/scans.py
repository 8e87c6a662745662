"""Parsing and validation queries for raw input lines and text."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolens.flights.records import FLIGHT_COLUMNS
from aerolens.functions.text import normalize_whitespace
from aerolens.operators.merging import union_strict
from aerolens.sources.flight_json import parse_flight_lines
from aerolens.sources.photo_csv import (
    PHOTOS,
    TIMES,
    classify_lines,
    parse_photo_lines,
    parse_time_lines,
)
from aerolens.sources.tables import read_table


def flight_json_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each JSON flight line into a typed row with a parse status."""
    parsed = parse_flight_lines(read_table(spark, data_dir, "flight_lines"))
    return parsed.select("file_name", "line_no", "status", *FLIGHT_COLUMNS)


def photo_csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the photo CSV files into typed rows, flagging malformed lines.

    Quoted fields are supported. Empty lines and headers are skipped, and numeric fields with non-digits become null.
    """
    return parse_photo_lines(read_table(spark, data_dir, "photo_lines"))


def photo_time_csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the creation-time CSV files into timestamps, keeping the raw text alongside.

    Only ``YYYY-MM-DD hh:mm:ss`` with up to six fractional digits is parsed. Other formats are ambiguous and yield null.
    """
    return parse_time_lines(read_table(spark, data_dir, "photo_time_lines"))


def photo_input_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the line count and first line number per validation status for each photo join input file.

    Run this before the join to find files with lines that would be rejected or parsed incorrectly.
    """
    classified_dfs = [
        classify_lines(read_table(spark, data_dir, table), layout).select(
            "side", "file_name", "verdict", "line_no"
        )
        for table, layout in (("photo_lines", PHOTOS), ("photo_time_lines", TIMES))
    ]
    return (
        union_strict(*classified_dfs)
        .groupBy("side", "file_name", "verdict")
        .agg(F.count("*").alias("n_lines"), F.min("line_no").alias("first_line"))
    )


def collapse_whitespace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip line margins and collapse whitespace in every document.

    A margin is a newline followed by indentation and ``|``. Text is not trimmed, and Unicode spaces are preserved.
    """
    return read_table(spark, data_dir, "documents").select(
        "doc_id", normalize_whitespace("text").alias("clean_text")
    )
