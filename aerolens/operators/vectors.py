"""One-hot and sparse feature vectors, represented as plain arrays.

A vector has one slot per vocabulary category, grouped by column, followed by the numeric features.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerolens.functions.columns import ColumnOrName, as_column
from aerolens.operators.features import indicator_name
from aerolens.operators.vocabulary import Vocabulary
from aerolens.runtime.sizing import create_local_dataframe


def one_hot(index: ColumnOrName, size: int, drop_last: bool = False) -> Column:
    """One-hot encode ``index`` as an array of length ``size``, or return null for a null index.

    With ``drop_last``, the last element is omitted, so the last category is encoded as all zeros.
    """
    index, zero = as_column(index), F.lit(0.0)
    vector = F.concat(
        F.array_repeat(zero, index),
        F.array(F.lit(1.0)),
        F.array_repeat(zero, size - 1 - index),
    )
    return F.slice(vector, 1, max(0, size - 1)) if drop_last else vector


def assemble_vectors(
    df: DataFrame, vocabulary: Vocabulary, numeric_cols: Sequence[str]
) -> DataFrame:
    """Add a sparse vector as ``n_slots`` (size), ``slots`` (ascending indices) and ``entries`` (non-zero values).

    Null and unseen categories set no slot. ``numeric_cols`` must not contain nulls.
    """
    offsets, numeric_offset = _compute_slot_offsets(vocabulary)
    slots, values = [], []
    for column, offset in offsets.items():
        index = F.col(f"{column}_indexed")
        slots.append(F.coalesce(index + offset, F.lit(-1)))
        values.append(index.isNotNull().cast("double"))
    for slot, numeric_col in enumerate(numeric_cols, numeric_offset):
        slots.append(F.when(F.col(numeric_col) == 0, -1).otherwise(slot))
        values.append(F.col(numeric_col).cast("double"))
    return vocabulary.index(df).select(
        *df.columns,
        F.lit(numeric_offset + len(numeric_cols)).alias("n_slots"),
        F.array_remove(F.array(*slots), -1).alias("slots"),
        F.array_remove(F.array(*values), 0.0).alias("entries"),
    )


def get_slot_names(vocabulary: Vocabulary, numeric_cols: Sequence[str]) -> DataFrame:
    """Return the ``feature`` name for each ``slot`` in the vectors from :func:`assemble_vectors`."""
    offsets, numeric_offset = _compute_slot_offsets(vocabulary)
    offset = F.create_map(*[F.lit(item) for pair in offsets.items() for item in pair])[
        F.col("column_name")
    ]
    indicators_df = vocabulary.entries.select(
        (offset + F.col("category_index")).alias("slot"),
        indicator_name("column_name", "category").alias("feature"),
    )
    return indicators_df.union(
        create_local_dataframe(
            indicators_df.sparkSession,
            enumerate(numeric_cols, numeric_offset),
            indicators_df.schema,
        )
    )


def _compute_slot_offsets(vocabulary: Vocabulary) -> tuple[dict[str, int], int]:
    """Return the slot offset of each categorical column and the offset of the numeric features."""
    *offsets, numeric_offset = accumulate(vocabulary.sizes.values(), initial=0)
    return dict(zip(vocabulary.sizes, offsets)), numeric_offset
