"""Schemas and helpers for the photo join inputs. Ids match byte for byte; null and empty ids never match."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PHOTO_SCHEMA = "user_id bigint, photo_id string, filter_name string, likes bigint"
TIME_SCHEMA = "photo_id string, created_dt timestamp_ntz"

# Values of the ``side`` column.
PHOTO_SIDE, TIME_SIDE = "photos", "times"


def has_photo_id() -> Column:
    """Return a predicate for rows with a non-null, non-empty join key."""
    return F.isnotnull("photo_id") & (F.col("photo_id") != "")


def union_join_sides(photos_df: DataFrame, times_df: DataFrame) -> DataFrame:
    """Union both inputs, tagging each row with its ``side`` and filling missing columns with null."""
    tagged_photos_df = photos_df.select(F.lit(PHOTO_SIDE).alias("side"), "*")
    return tagged_photos_df.unionByName(
        times_df.withColumn("side", F.lit(TIME_SIDE)), allowMissingColumns=True
    )


def is_photo() -> Column:
    """Return a predicate for rows from the photos ``side``."""
    return F.col("side") == PHOTO_SIDE
