"""Binning of numeric columns by split points."""

from collections.abc import Sequence
from itertools import pairwise
from typing import Literal, get_args

from pyspark.sql import Column
from pyspark.sql import functions as F

from aerolens.functions.columns import ColumnOrName, as_column

OutOfRange = Literal["null", "clamp", "error"]


def bin_index(
    value: ColumnOrName, splits: Sequence[float], out_of_range: OutOfRange = "null"
) -> Column:
    """Return the 0-based bin index of ``value``. Bins are ``[lower, upper)``; the last includes its upper bound.

    ``out_of_range`` controls how values outside the splits are handled: ``"null"`` returns null,
    ``"clamp"`` returns the nearest bin, and ``"error"`` fails the query. NaN returns null, or fails under
    ``"error"``. Null input returns null.
    """
    if len(splits) < 2 or not all(low < high for low, high in pairwise(splits)):
        raise ValueError(
            f"need two or more strictly rising split points, got {list(splits)}"
        )
    if out_of_range not in get_args(OutOfRange):
        raise ValueError(
            f"out_of_range must be one of {get_args(OutOfRange)}, got {out_of_range!r}"
        )

    value = as_column(value)
    last_bin = len(splits) - 2
    on_invalid = F.lit(None)
    if out_of_range == "error":
        message = f"value outside [{splits[0]}, {splits[-1]}]: "
        on_invalid = F.raise_error(F.concat(F.lit(message), value.cast("string")))
    underflow_bin, overflow_bin = (
        (0, last_bin) if out_of_range == "clamp" else (on_invalid, on_invalid)
    )

    bin_expr = F.when(F.isnan(value), on_invalid).when(value < splits[0], underflow_bin)
    for index, upper in enumerate(splits[1:-1]):
        bin_expr = bin_expr.when(value < upper, index)
    return bin_expr.when(value <= splits[-1], last_bin).when(
        value > splits[-1], overflow_bin
    )
