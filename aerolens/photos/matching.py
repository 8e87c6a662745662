"""Joins between photos and creation times, with diagnostics for dropped rows and fan-out."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerolens.operators.joins import skew_join, find_unmatched_rows
from aerolens.operators.merging import union_with_source
from aerolens.photos.records import union_join_sides, has_photo_id, is_photo


def join_photos(photos_df: DataFrame, times_df: DataFrame) -> DataFrame:
    """Inner join photos to creation times on ``photo_id``, returning the id, creation time and likes."""
    likes_df = photos_df.filter(has_photo_id()).select("photo_id", "likes")
    created_df = times_df.filter(has_photo_id()).select("photo_id", "created_dt")
    return skew_join(likes_df, created_df, ["photo_id"]).select(
        "photo_id", "created_dt", "likes"
    )


def join_photos_deduplicated(photos_df: DataFrame, times_df: DataFrame) -> DataFrame:
    """Like :func:`join_photos`, but return one row per id with its earliest creation time and maximum likes."""
    return (
        _aggregate_by_id(photos_df, times_df)
        .filter("n_photos > 0 AND n_times > 0")
        .select("photo_id", "created_dt", "likes")
    )


def count_rows_by_join_key(photos_df: DataFrame, times_df: DataFrame) -> DataFrame:
    """Count the rows per ``photo_id`` in each input and in the join output."""
    return _aggregate_by_id(photos_df, times_df).selectExpr(
        "photo_id", "n_photos", "n_times", "n_photos * n_times AS joined_rows"
    )


def summarize_fanout(photos_df: DataFrame, times_df: DataFrame) -> DataFrame:
    """Aggregate :func:`count_rows_by_join_key` by key multiplicity (zero, one or many rows) on each side."""
    return (
        count_rows_by_join_key(photos_df, times_df)
        .groupBy(
            _multiplicity("n_photos").alias("photo_side"),
            _multiplicity("n_times").alias("time_side"),
        )
        .agg(
            F.count("*").alias("n_keys"),
            F.sum("n_photos").alias("n_photo_rows"),
            F.sum("n_times").alias("n_time_rows"),
            F.sum("joined_rows").alias("joined_rows"),
            F.max("joined_rows").alias("max_joined_rows"),
            F.expr(
                "min(struct(-n_photos - n_times, photo_id)).photo_id AS heaviest_id"
            ),
        )
    )


def find_dropped_rows(photos_df: DataFrame, times_df: DataFrame) -> DataFrame:
    """Return the rows dropped by the join, with their ``side`` and ``reason`` (``no_id`` or ``no_partner``)."""
    combined_df = union_join_sides(photos_df, times_df).select(
        "side", "photo_id", "likes", "created_dt"
    )
    dropped_by_reason = {
        "no_id": combined_df.filter(~has_photo_id()),
        "no_partner": find_unmatched_rows(
            combined_df.filter(has_photo_id()), "photo_id", is_photo()
        ),
    }
    return union_with_source(dropped_by_reason, "reason").select(
        "side", "reason", "photo_id", "likes", "created_dt"
    )


def _aggregate_by_id(photos_df: DataFrame, times_df: DataFrame) -> DataFrame:
    """Compute each id's row count per side, maximum likes and earliest time, with one shuffle and no join."""
    return (
        union_join_sides(photos_df, times_df)
        .filter(has_photo_id())
        .groupBy("photo_id")
        .agg(
            F.count_if(is_photo()).alias("n_photos"),
            F.count_if(~is_photo()).alias("n_times"),
            F.max("likes").alias("likes"),
            F.min("created_dt").alias("created_dt"),
        )
    )


def _multiplicity(count_col: str) -> Column:
    return (
        F.when(F.col(count_col) == 0, "zero")
        .when(F.col(count_col) == 1, "one")
        .otherwise("many")
    )
