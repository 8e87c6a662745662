"""Queries for the photo/creation-time join, including dropped-row and fan-out diagnostics and reports."""

from pyspark.sql import DataFrame, SparkSession

from aerolens.photos import matching, reports
from aerolens.sources.tables import read_photo_sides


def photo_time_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join photos to creation times on photo ID, returning one row per matching pair."""
    return matching.join_photos(*read_photo_sides(spark, data_dir))


def matched_photos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the join deduplicated by photo ID, with the earliest creation time and maximum like count."""
    return matching.join_photos_deduplicated(*read_photo_sides(spark, data_dir))


def photo_join_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per join key in each input and in the join output.

    Keys missing from either side are dropped by the join, and keys duplicated on both sides fan out.
    """
    return matching.count_rows_by_join_key(*read_photo_sides(spark, data_dir))


def photo_join_fanout_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize join size by cardinality (unmatched, one-to-one, one-to-many, ...) without running the join.

    ``heaviest_id`` is the key in each group with the highest combined row count across both sides.
    """
    return matching.summarize_fanout(*read_photo_sides(spark, data_dir))


def photo_join_dropped_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows from either side that the join drops because of a missing or unmatched join key."""
    return matching.find_dropped_rows(*read_photo_sides(spark, data_dir))


def likes_by_creation_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate photo counts and likes by creation day.

    Photos are deduplicated as in :func:`matched_photos`. Null creation times are grouped under a null day.
    """
    return reports.daily_likes(*read_photo_sides(spark, data_dir))


def top_liked_photos_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most liked photos per creation month.

    Photos are deduplicated as in :func:`matched_photos`. Ties are broken by ascending photo ID.
    """
    return reports.monthly_top_photos(*read_photo_sides(spark, data_dir))


def likes_by_filter_and_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute joined row count, distinct photo count and mean likes by photo filter and creation hour."""
    return reports.filter_and_hour_likes(*read_photo_sides(spark, data_dir))


def user_photo_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute joined row count, distinct photo count, first and last creation time, and maximum likes per user.

    A photo posted by several users counts for each of them. Photos with no matching time row are excluded.
    """
    return reports.user_activity(*read_photo_sides(spark, data_dir))


def approx_monthly_photo_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute joined row count and approximate distinct user and photo counts per creation month."""
    return reports.estimate_monthly_users(*read_photo_sides(spark, data_dir))
