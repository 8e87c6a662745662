"""Helpers for building column expressions."""

import json
from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a ``Column``, passing an existing ``Column`` through unchanged."""
    return F.col(value) if isinstance(value, str) else value


def item_at(constants: Sequence[object], data_type: str, index: ColumnOrName) -> Column:
    """Return the element of ``constants`` at the 0-based ``index``, or null if the index is null.

    The constants are sent to the JVM as one JSON string, which Catalyst constant-folds into an array. ``lit``
    would require a Py4J call per element.
    """
    return F.get(
        F.from_json(F.lit(json.dumps(constants)), f"array<{data_type}>"), index
    )


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once per row no matter how often ``func`` references it."""
    return F.transform(F.array(value), func)[0]


def prevent_pushdown(value: Column) -> Column:
    """Wrap ``value`` in a generator so it is not inlined into downstream filters.

    Catalyst pushes a filter below a projection by inlining the projected expression into the predicate,
    which would re-parse a line for every condition. It does not push filters through a generator.
    """
    return F.explode(F.array(value))


def explode_rows(rows: Iterable[Mapping[str, object]]) -> Column:
    """Return a generator expression that emits one row per mapping; values may be columns or literals.

    Used to unpivot the single wide row of a global aggregate into long format.
    """
    structs = [
        F.struct(*[F.lit(value).alias(name) for name, value in row.items()])
        for row in rows
    ]
    return F.inline(F.array(*structs))
