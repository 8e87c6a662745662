"""Model input columns and feature naming."""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from aerolens.functions.columns import ColumnOrName
from aerolens.functions.sql_text import sql_name

_INDICATOR_INFIX = "_encoded_"


@dataclass(frozen=True)
class FeatureSet:
    """The categorical and numeric input columns of a model.

    Numeric features use their column name. A categorical column ``C`` is one-hot encoded into one indicator
    ``C_encoded_V`` per value ``V``, which is 1 where the column, cast to string, equals ``V`` and 0 otherwise.
    """

    categories: tuple[str, ...]
    numbers: tuple[str, ...]

    @property
    def columns(self) -> tuple[str, ...]:
        return self.categories + self.numbers

    def has_numbers(self) -> Column:
        """Return a predicate for rows that can be scored: no numeric feature is null or NaN."""
        return _all_of(
            f"{column} IS NOT NULL AND NOT isnan({column})"
            for column in map(sql_name, self.numbers)
        )

    def has_categories(self) -> Column:
        """Return a predicate for rows in which no categorical feature is null."""
        return _all_of(
            f"{column} IS NOT NULL" for column in map(sql_name, self.categories)
        )

    def resolve(self, feature: str) -> tuple[str, str | None]:
        """Return a feature's source column and category value (``None`` for a numeric feature)."""
        if feature in self.numbers:
            return feature, None
        column, infix, category = feature.partition(_INDICATOR_INFIX)
        if not infix or column not in self.categories:
            raise ValueError(f"unknown feature: {feature!r}")
        return column, category

    def value_of(self, feature: Column) -> Column:
        """Return each row's value for the feature named in the ``feature`` column."""
        active_indicators = [
            indicator_name(F.lit(column), F.col(column).cast("string"))
            for column in self.categories
        ]
        value = F.when(feature.isin(*active_indicators), 1.0).otherwise(0.0)
        for numeric_column in self.numbers:
            value = F.when(
                feature == numeric_column, F.col(numeric_column).cast("double")
            ).otherwise(value)
        return value


def indicator_name(column_name: ColumnOrName, category: ColumnOrName) -> Column:
    """Return the one-hot feature name for a category value, or null if the value is null."""
    return F.concat(column_name, F.lit(_INDICATOR_INFIX), category)


def _all_of(conditions: Iterable[str]) -> Column:
    return F.expr(" AND ".join(conditions) or "TRUE")
