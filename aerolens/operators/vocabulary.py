"""Frequency-ordered indexing of categorical values."""

from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Literal, Self, get_args

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from aerolens.operators.joins import lookup_join
from aerolens.operators.profiling import unpivot_as_strings
from aerolens.operators.ranking import with_preceding_aggregates
from aerolens.runtime.scratch import checkpoint_dataframe
from aerolens.runtime.sizing import collect_if_small, create_local_dataframe

UnknownCategoryPolicy = Literal["null", "keep", "skip", "error"]

MAX_INLINE_VALUES = 50_000

_ENTRY_SCHEMA = "column_name string, category string, category_index int, n bigint"


@dataclass(frozen=True)
class Vocabulary:
    """Each column's non-null values as exact strings, ordered by descending frequency, then by code point.

    ``entries`` has ``column_name``, ``category``, ``category_index`` (0-based) and ``n``. Small vocabularies
    are stored ``inline`` in the query plan and broadcast. Larger ones stay distributed.
    """

    entries: DataFrame
    sizes: Mapping[str, int]
    inline: bool

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> Self:
        """Fit a vocabulary for all ``columns`` in a single pass over ``df``."""
        counts_df = (
            unpivot_as_strings(df, columns)
            .filter(F.isnotnull("category"))
            .groupBy("column_name", "category")
            .agg(F.count("*").alias("n"))
        )
        return cls.from_counts(counts_df, columns)

    @classmethod
    def from_counts(cls, counts_df: DataFrame, columns: Sequence[str]) -> Self:
        """Build a vocabulary from a DataFrame with one count ``n`` per ``column_name`` and ``category``."""
        counts_df = counts_df.select("column_name", "category", "n")
        local_rows = collect_if_small(counts_df, MAX_INLINE_VALUES)
        if local_rows is not None:
            entries_df = create_local_dataframe(
                counts_df.sparkSession, _index_on_driver(local_rows), _ENTRY_SCHEMA
            )
            sizes = Counter(row.column_name for row in local_rows)
        else:
            entries_df = checkpoint_dataframe(_index_distributed(counts_df))
            sizes = dict(entries_df.groupBy("column_name").count().collect())
        return cls(
            entries_df,
            {column: sizes.get(column, 0) for column in columns},
            inline=local_rows is not None,
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str, columns: Sequence[str]) -> Self:
        """Load the vocabulary for ``columns`` from a table written by :meth:`save`."""
        saved_df = spark.read.schema(_ENTRY_SCHEMA).parquet(path)
        return cls.from_counts(
            saved_df.filter(F.col("column_name").isin(*columns)), columns
        )

    def save(self, path: str) -> None:
        """Write the entries as a new Parquet table."""
        (self.entries.coalesce(1) if self.inline else self.entries).write.parquet(path)

    def index(
        self, df: DataFrame, unknown: UnknownCategoryPolicy = "null"
    ) -> DataFrame:
        """Add the category index as ``COLUMN_indexed`` for each column in the vocabulary.

        ``unknown`` controls how null and unseen values are handled: assign a null index (``"null"``), assign
        the last index plus one (``"keep"``), drop the row (``"skip"``), or fail the query (``"error"``).
        """
        if unknown not in get_args(UnknownCategoryPolicy):
            raise ValueError(
                f"unknown must be one of {get_args(UnknownCategoryPolicy)}, got {unknown!r}"
            )
        for column, size in self.sizes.items():
            index_col = f"{column}_indexed"
            df = self._look_up(df, column, index_col)
            if unknown == "keep":
                df = df.withColumn(index_col, F.coalesce(index_col, F.lit(size)))
            elif unknown == "skip":
                df = df.filter(F.isnotnull(index_col))
            elif unknown == "error":
                message = F.concat_ws(
                    " ",
                    F.lit(f"null or unseen {column}:"),
                    F.col(column).cast("string"),
                )
                df = df.withColumn(
                    index_col, F.coalesce(index_col, F.raise_error(message))
                )
        return df

    def _look_up(self, df: DataFrame, column: str, index_col: str) -> DataFrame:
        lookup_df = self.entries.filter(F.col("column_name") == column).select(
            F.col("category").alias("_category"),
            F.col("category_index").alias(index_col),
        )
        keyed_df = df.withColumn("_category", F.col(column).cast("string"))
        if self.inline:
            return keyed_df.join(F.broadcast(lookup_df), "_category", "left").drop(
                "_category"
            )
        return lookup_join(keyed_df, lookup_df, ["_category"], "left").drop("_category")


def _index_on_driver(counts: Sequence[Row]) -> list[tuple]:
    entries, next_index = [], Counter()
    for column_name, category, n in sorted(
        counts, key=lambda row: (-row.n, row.category)
    ):
        entries.append((column_name, category, next_index[column_name], n))
        next_index[column_name] += 1
    return entries


def _index_distributed(counts_df: DataFrame) -> DataFrame:
    ranked_df = with_preceding_aggregates(
        counts_df.withColumn("entry", F.lit(1)),
        ["column_name"],
        [F.desc("n"), "category"],
        ["entry"],
        large_groups=True,
    )
    return ranked_df.selectExpr(
        "column_name", "category", "CAST(entry_before AS INT) AS category_index", "n"
    )
