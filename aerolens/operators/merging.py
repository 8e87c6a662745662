"""Union DataFrames with schema validation."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_strict(first: DataFrame, *others: DataFrame) -> DataFrame:
    """Union DataFrames by column name, preserving duplicates.

    Raise ``ValueError`` if column names or types differ, rather than letting Spark coerce types silently.
    """
    for other in others:
        if sorted(other.dtypes) != sorted(first.dtypes):
            schema_diff = sorted(set(first.dtypes) ^ set(other.dtypes))
            raise ValueError(f"cannot merge tables whose columns differ: {schema_diff}")
    return reduce(lambda acc, df: acc.unionByName(df), others, first)


def union_with_source(tables: Mapping[str, DataFrame], source_column: str) -> DataFrame:
    """Like :func:`union_strict`, but prepend ``source_column`` with the name of each row's source table."""
    return union_strict(
        *[
            df.select(F.lit(name).alias(source_column), "*")
            for name, df in tables.items()
        ]
    )
