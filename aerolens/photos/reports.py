"""Reports on photos joined to their creation times.

A single id can fan out to billions of rows, so the full join is never materialized. Each side is
pre-aggregated, and the resulting rows are weighted by the number of joined rows they represent.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerolens.operators.joins import Reduction, join_preaggregated
from aerolens.operators.profiling import estimate_distinct
from aerolens.operators.ranking import get_top_k
from aerolens.photos.matching import join_photos_deduplicated
from aerolens.photos.records import has_photo_id


def daily_likes(photos_df: DataFrame, times_df: DataFrame) -> DataFrame:
    """Compute the count and the total, mean and maximum likes of deduplicated photos per creation date."""
    return (
        join_photos_deduplicated(photos_df, times_df)
        .groupBy(F.col("created_dt").cast("date").alias("created_day"))
        .agg(
            F.count("*").alias("n_photos"),
            F.sum("likes").alias("total_likes"),
            F.avg("likes").alias("avg_likes"),
            F.max("likes").alias("max_likes"),
        )
    )


def monthly_top_photos(
    photos_df: DataFrame, times_df: DataFrame, k: int = 5
) -> DataFrame:
    """Return the ``k`` most liked photos per creation month, excluding those with null likes or a null time."""
    joined_df = (
        join_photos_deduplicated(photos_df, times_df)
        .dropna()
        .withColumn("created_month", _created_month())
    )
    ranked_df = get_top_k(
        joined_df, [F.desc("likes"), "photo_id"], k, per=["created_month"]
    )
    return ranked_df.select("created_month", "place", "photo_id", "created_dt", "likes")


def filter_and_hour_likes(photos_df: DataFrame, times_df: DataFrame) -> DataFrame:
    """Compute the joined row count, distinct photo count and mean likes per photo filter and creation hour."""

    def aggregate_by_filter(df: DataFrame) -> DataFrame:
        return df.groupBy("photo_id", "filter_name").agg(
            F.count("*").alias("n_readings"),
            F.count("likes").alias("n_likes"),
            F.expr("sum(double(likes)) AS likes"),
        )

    def count_by_hour(df: DataFrame) -> DataFrame:
        return df.groupBy("photo_id", F.hour("created_dt").alias("created_hour")).agg(
            F.count("*").alias("n_times")
        )

    return (
        _join_preaggregated(photos_df, times_df, aggregate_by_filter, count_by_hour)
        .groupBy("filter_name", "created_hour")
        .agg(
            F.expr("sum(n_readings * n_times) AS n_rows"),
            F.count("*").alias("n_photos"),
            F.expr(
                "try_divide(sum(likes * n_times), sum(n_likes * n_times)) AS avg_likes"
            ),
        )
    )


def user_activity(photos_df: DataFrame, times_df: DataFrame) -> DataFrame:
    """Compute each user's joined row count, distinct photo count, first and last creation time, and maximum likes."""

    def aggregate_by_user(df: DataFrame) -> DataFrame:
        return df.groupBy("photo_id", "user_id").agg(
            F.count("*").alias("n_readings"), F.max("likes").alias("likes")
        )

    def aggregate_time_ranges(df: DataFrame) -> DataFrame:
        return df.groupBy("photo_id").agg(
            F.count("*").alias("n_times"),
            F.min("created_dt").alias("first"),
            F.max("created_dt").alias("last"),
        )

    return (
        _join_preaggregated(
            photos_df, times_df, aggregate_by_user, aggregate_time_ranges
        )
        .groupBy("user_id")
        .agg(
            F.expr("sum(n_readings * n_times) AS n_rows"),
            F.count("*").alias("n_photos"),
            F.min("first").alias("first_created"),
            F.max("last").alias("last_created"),
            F.max("likes").alias("max_likes"),
        )
    )


def estimate_monthly_users(photos_df: DataFrame, times_df: DataFrame) -> DataFrame:
    """Compute the joined row count and approximate distinct user and photo counts per creation month."""

    def select_photo_users(df: DataFrame) -> DataFrame:
        return df.select("photo_id", "user_id")

    def count_by_month(df: DataFrame) -> DataFrame:
        return df.groupBy("photo_id", _created_month().alias("created_month")).agg(
            F.count("*").alias("n_times")
        )

    return (
        _join_preaggregated(photos_df, times_df, select_photo_users, count_by_month)
        .groupBy("created_month")
        .agg(
            F.sum("n_times").alias("n_rows"),
            estimate_distinct("user_id").alias("approx_users"),
            estimate_distinct("photo_id").alias("approx_photos"),
        )
    )


def _join_preaggregated(
    photos_df: DataFrame,
    times_df: DataFrame,
    reduce_photos: Reduction,
    reduce_times: Reduction,
) -> DataFrame:
    join_inputs = photos_df.filter(has_photo_id()), times_df.filter(has_photo_id())
    return join_preaggregated(*join_inputs, ["photo_id"], reduce_photos, reduce_times)


def _created_month() -> Column:
    return F.trunc(F.col("created_dt").cast("date"), "month")
