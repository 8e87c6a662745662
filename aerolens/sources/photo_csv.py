"""Parsers for the photo and creation-time CSV files.

There are two parsing modes. The typed parsers handle quoting and cast numbers and timestamps. The join
parser splits on every comma and keeps the id and value as raw strings.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerolens.functions.columns import prevent_pushdown
from aerolens.functions.delimited import field_at, split_plain, split_quoted
from aerolens.functions.text import parse_strict_bigint, parse_strict_timestamp
from aerolens.photos.records import PHOTO_SIDE, TIME_SIDE


@dataclass(frozen=True)
class CsvLayout:
    """CSV layout for one side of the photo join: its header and the value field it contributes to the output."""

    side: str
    header: tuple[str, ...]
    value_field: str
    value_column: str


# Field names as they appear in the header of each input.
ID_FIELD = "PhotoId"
PHOTOS = CsvLayout(
    PHOTO_SIDE, ("UserId", "PhotoId", "Filter", "Likes"), "Likes", "likes"
)
TIMES = CsvLayout(
    TIME_SIDE, ("PhotoId", "CreatedDtTime"), "CreatedDtTime", "created_dt"
)


def parse_photo_lines(lines: DataFrame) -> DataFrame:
    """Parse lines into typed photo rows. ``malformed`` flags an incorrect field count or an invalid number."""
    numeric_columns = {
        "user": parse_strict_bigint("UserId"),
        "count": parse_strict_bigint("Likes"),
    }
    typed_df = _parse_csv_fields(lines, PHOTOS).withColumns(numeric_columns)
    has_invalid_number = (F.isnotnull("UserId") & F.isnull("user")) | (
        F.isnotnull("Likes") & F.isnull("count")
    )
    return typed_df.select(
        "file_name",
        "line_no",
        F.col("user").alias("user_id"),
        F.col("PhotoId").alias("photo_id"),
        F.col("Filter").alias("filter_name"),
        F.col("count").alias("likes"),
        (has_invalid_number | (F.col("n_fields") != len(PHOTOS.header))).alias(
            "malformed"
        ),
    )


def parse_time_lines(lines: DataFrame) -> DataFrame:
    """Parse lines into creation timestamps. ``created_text`` keeps the raw value, even if it is not in ISO format."""
    return _parse_csv_fields(lines, TIMES).select(
        "file_name",
        "line_no",
        F.col("PhotoId").alias("photo_id"),
        F.col("CreatedDtTime").alias("created_text"),
        parse_strict_timestamp("CreatedDtTime").alias("created_dt"),
    )


def classify_lines(lines: DataFrame, layout: CsvLayout) -> DataFrame:
    """Parse lines for the join, adding ``side``, ``photo_id``, the layout's value column and ``verdict``.

    ``verdict`` is the first match among ``blank``, ``header``, ``short`` (too few fields),
    ``empty_field`` (missing id or value), ``surplus`` (too many fields) and ``ok``.
    """
    photo_id = field_at("fields", layout.header.index(ID_FIELD))
    value = field_at("fields", layout.header.index(layout.value_field))
    line_status = (
        F.when(F.col("raw_line") == "", "blank")
        .when(photo_id == ID_FIELD, "header")
        .when(F.size("fields") < len(layout.header), "short")
        .when(photo_id.isNull() | value.isNull(), "empty_field")
        .when(F.size("fields") > len(layout.header), "surplus")
        .otherwise("ok")
    )
    return lines.withColumn("fields", prevent_pushdown(split_plain("raw_line"))).select(
        F.lit(layout.side).alias("side"),
        *lines.columns,
        photo_id.alias("photo_id"),
        value.alias(layout.value_column),
        line_status.alias("verdict"),
    )


def is_joinable() -> Column:
    """Return a predicate for classified lines that are eligible for the join."""
    return F.col("verdict").isin("ok", "surplus")


def is_rejected() -> Column:
    """Return a predicate for classified lines missing an id or value. Headers are neither joinable nor rejected."""
    return F.col("verdict").isin("blank", "short", "empty_field")


def _parse_csv_fields(lines: DataFrame, layout: CsvLayout) -> DataFrame:
    """Split lines into one string column per field plus ``n_fields``, skipping blank lines and headers."""
    return (
        lines.filter(
            (F.trim("raw_line") != "") & (F.col("raw_line") != ",".join(layout.header))
        )
        .withColumn("fields", prevent_pushdown(split_quoted("raw_line")))
        .select(
            "file_name",
            "line_no",
            F.size("fields").alias("n_fields"),
            *[
                field_at("fields", position).alias(name)
                for position, name in enumerate(layout.header)
            ],
        )
    )
