"""Add group aggregates to each row under heavy skew, where one hot key may hold a third of all rows."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerolens.functions.columns import ColumnOrName

Aggregation = tuple[Callable[[ColumnOrName], Column], ColumnOrName]

_NUM_SALTS = 256


def with_group_aggregates(
    df: DataFrame, key: str, salt_by: ColumnOrName, **aggs: Aggregation
) -> DataFrame:
    """Add aggregate columns to ``df``, equivalent to a window partitioned by a non-null ``key``.

    Each entry in ``aggs`` is a ``(function, column)`` pair. The function must be able to merge its own partial results
    (min, max or sum). Groups are salted with a hash of ``salt_by`` to spread them across tasks, so the final
    aggregation sees only one row per key and salt. ``df`` is scanned twice.
    """
    salted = df.withColumn("salt", F.pmod(F.xxhash64(salt_by), F.lit(_NUM_SALTS)))
    partials = salted.groupBy(key, "salt").agg(
        *[agg_fn(column).alias(name) for name, (agg_fn, column) in aggs.items()]
    )
    totals = {
        name: agg_fn(name).over(Window.partitionBy(key))
        for name, (agg_fn, _) in aggs.items()
    }
    return salted.join(partials.withColumns(totals), [key, "salt"]).select(
        *df.columns, *aggs
    )
