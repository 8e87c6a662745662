"""Column-level profiling. Each function scans the input once, regardless of the number of columns."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerolens.functions.columns import ColumnOrName, explode_rows
from aerolens.functions.numbers import nan_to_null
from aerolens.runtime.sizing import coalesce_partitions

# The sketch retains 2**14 hashes: exact up to that cardinality, with a 0.8% standard error above it.
_SKETCH_LG_NOM_ENTRIES = 14


def summarize_numeric_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the count, mean, sample standard deviation, min and max of each column, ignoring null and NaN."""
    agg_funcs = {
        "n": F.count,
        "mean": F.avg,
        "stddev": F.stddev_samp,
        "min_value": F.min,
        "max_value": F.max,
    }
    return df.select(*[nan_to_null(column).alias(column) for column in columns]).agg(
        explode_rows(
            {
                "column_name": column,
                **{name: agg_func(column) for name, agg_func in agg_funcs.items()},
            }
            for column in columns
        )
    )


def count_missing(df: DataFrame) -> DataFrame:
    """Return the total row count and the null, NaN and empty string counts for each column."""
    zero = F.lit(0).cast("bigint")
    n_rows = F.count("*")
    return df.agg(
        explode_rows(
            {
                "column_name": column,
                "n_rows": n_rows,
                "n_null": n_rows - F.count(column),
                "n_nan": (
                    F.count_if(F.isnan(column))
                    if dtype in ("double", "float")
                    else zero
                ),
                "n_empty": (
                    F.count_if(F.col(column) == "") if dtype == "string" else zero
                ),
            }
            for column, dtype in df.dtypes
        )
    )


def unpivot_as_strings(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot ``columns`` into ``column_name`` and a string ``category``, with ``keep`` as the id columns."""
    string_df = df.select(*keep, *[F.col(column).cast("string") for column in columns])
    return string_df.unpivot(list(keep), list(columns), "column_name", "category")


def count_distinct_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the exact distinct count of each column, counting null as a value."""
    return (
        unpivot_as_strings(df, columns)
        .distinct()
        .agg(
            explode_rows(
                {
                    "column_name": column,
                    "n_distinct": F.count_if(F.col("column_name") == column),
                }
                for column in columns
            )
        )
    )


def estimate_distinct(column: ColumnOrName, count_null: bool = False) -> Column:
    """Return an aggregate expression that estimates the distinct count with a theta sketch.

    The estimate depends only on the set of values, not on ordering, duplicates or partitioning.
    """
    is_null = F.isnull(column)
    hashed = (
        F.xxhash64(is_null, column)
        if count_null
        else F.when(~is_null, F.xxhash64(column))
    )
    return F.theta_sketch_estimate(F.theta_sketch_agg(hashed, _SKETCH_LG_NOM_ENTRIES))


def estimate_distinct_values(df: DataFrame) -> DataFrame:
    """Return each column's non-null count and approximate distinct count (counting null as a value)."""
    return coalesce_partitions(df).agg(
        explode_rows(
            {
                "column_name": column,
                "n_filled": F.count(column),
                "approx_distinct": estimate_distinct(column, count_null=True),
            }
            for column in df.columns
        )
    )


def estimate_split_points(
    df: DataFrame, columns: Sequence[str], n_bins: int, rank_error: float
) -> DataFrame:
    """Estimate the split points for ``n_bins`` equal-frequency bins per column, ignoring null and NaN.

    Split point ``k`` is within ``rank_error`` of the quantile ``k / n_bins``; ``n`` is the number of values.
    """
    quantiles = F.expr(
        f"array({', '.join(f'{k / n_bins!r}D' for k in range(1, n_bins))})"
    )
    numeric_df = df.select(
        *[nan_to_null(F.col(column).cast("double")).alias(column) for column in columns]
    )
    percentiles_df = coalesce_partitions(numeric_df).agg(
        explode_rows(
            {
                "feature": column,
                "points": F.percentile_approx(column, quantiles, round(1 / rank_error)),
                "n": F.count(column),
            }
            for column in columns
        )
    )
    splits_df = percentiles_df.select(
        "feature", F.posexplode("points").alias("k", "split_point"), "n"
    )
    return splits_df.withColumn("k", F.col("k") + 1)
