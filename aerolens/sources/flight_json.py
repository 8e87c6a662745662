"""Parse flight records from JSON lines using the declared schema.

Spark's typed JSON parser is fast but lenient: it ignores trailing text, accepts a quoted ``"NaN"``, and
does not distinguish a corrupt line from a single invalid field. Every line is parsed with the typed schema
first, and only lines that fail the fast-path check are reparsed: once with an all-string schema, which accepts
any value, and once with non-finite literals replaced by zero, which reveals how they were written.
"""

import math
from collections.abc import Mapping
from functools import cache
from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolens.flights.records import FLIGHT_COLUMNS, FLIGHT_TYPES
from aerolens.functions.columns import bind_once
from aerolens.functions.text import is_blank
from aerolens.runtime.sizing import repartition_if_small
from aerolens.sources.lines import read_lines

ReadMode = Literal["permissive", "drop", "fail"]

# Parse status values.
OK = "ok"
BAD_FIELD = "bad_field"
UNREADABLE = "unreadable"
BLANK = "blank"

# JSON field names and types. Names are case-sensitive, and only the weekday differs from its column name.
_TYPES = {
    "dofW" if column == "dofw" else column: dtype
    for column, dtype in FLIGHT_TYPES.items()
}
_NUMERIC_FIELDS = sorted(name for name, dtype in _TYPES.items() if dtype != "string")
_DOUBLES = {name: dtype for name, dtype in _TYPES.items() if dtype == "double"}

# Non-finite literals that Spark parses as numbers, quoted or not, although they are not valid JSON numbers.
_NON_FINITE_NAMES = "NaN|[+-]?(Infinity|INF)"


def parse_flight_lines(lines: DataFrame) -> DataFrame:
    """Parse ``raw_line`` and add ``status``, ``bad_fields`` and the twelve flight columns.

    ``status`` is ``blank`` for whitespace, ``unreadable`` for anything but one complete JSON object,
    ``bad_field`` if a numeric field has the wrong type, and ``ok`` otherwise. Invalid fields become null
    without affecting the others; ``bad_fields`` is a comma-separated list of their JSON names.
    """
    return repartition_if_small(lines).select(
        "*", F.inline(F.array(_build_parse_expr()))
    )


def is_record() -> Column:
    """Return a predicate for parsed lines that contain one complete JSON object, even with invalid fields."""
    return F.col("status").isin(OK, BAD_FIELD)


def is_malformed() -> Column:
    """Return a predicate for parsed lines that are unreadable or have an invalid field."""
    return F.col("status").isin(BAD_FIELD, UNREADABLE)


def read_flights(
    spark: SparkSession,
    path: str,
    data_set: str | None = None,
    mode: ReadMode = "permissive",
) -> DataFrame:
    """Read flights from the JSON lines at ``path``, skipping blank lines.

    ``mode`` controls how malformed lines are handled: ``"permissive"`` keeps them with nulls for unparseable
    fields, ``"drop"`` filters them out, and ``"fail"`` fails the query on the first one.
    """
    malformed_error = F.raise_error(
        F.concat(F.lit("malformed flight line in "), "file_name")
    )
    conditions = {
        "permissive": F.col("status") != BLANK,
        "drop": F.col("status") == OK,
        "fail": F.when(is_malformed(), malformed_error).otherwise(
            F.col("status") == OK
        ),
    }
    if mode not in conditions:
        raise ValueError(f"mode must be one of {tuple(conditions)}, got {mode!r}")
    return (
        parse_flight_lines(read_lines(spark, path, data_set))
        .filter(conditions[mode])
        .select(*FLIGHT_COLUMNS)
    )


@cache
def _build_parse_expr() -> Column:
    """Build the struct of ``status``, ``bad_fields`` and flight columns. Cached because streams use it every batch."""
    line = F.col("raw_line")

    def validate_if_needed(typed: Column) -> Column:
        fast_result = _build_result_struct(
            F.lit(OK), F.lit(None), {name: typed[name] for name in _TYPES}
        )
        return F.when(_can_use_fast_path(line, typed), fast_result).otherwise(
            _parse_with_validation(line, typed)
        )

    return bind_once(_from_json(line, _to_ddl(_TYPES)), validate_if_needed)


def _can_use_fast_path(line: Column, typed: Column) -> Column:
    """Check that the typed parse succeeded, all numbers are finite, and the line ends at its first ``}``."""
    total = sum(F.coalesce(typed[name], F.lit(0.0)) for name in _DOUBLES)
    ends_at_first_brace = F.octet_length(
        F.substring_index(line, "}", 1)
    ) + 1 == F.octet_length(F.rtrim(line))
    return typed["corrupt"].isNull() & (F.abs(total) < math.inf) & ends_at_first_brace


def _parse_with_validation(line: Column, typed: Column) -> Column:
    """Parse a line with full validation. A numeric field is invalid if it is present but not of its declared type."""

    def validate_fields(reparsed: Column) -> Column:
        strings = reparsed["texts"]
        values = {
            name: _typed_field_value(name, strings, typed, reparsed["zeroed"])
            for name in _TYPES
        }
        invalid_names = [
            F.when(strings[name].isNotNull() & values[name].isNull(), name)
            for name in _NUMERIC_FIELDS
        ]

        def build_result(bad_fields: Column) -> Column:
            status = (
                F.when(bad_fields != "", BAD_FIELD)
                .when(strings.isNotNull(), OK)
                .when(is_blank(line), BLANK)
            )
            return _build_result_struct(
                status.otherwise(UNREADABLE),
                F.when(bad_fields != "", bad_fields),
                values,
            )

        return bind_once(F.concat_ws(",", *invalid_names), build_result)

    zeroed = _from_json(
        F.regexp_replace(line, _NON_FINITE_NAMES, "0"), _to_ddl(_DOUBLES)
    )
    return bind_once(
        F.struct(_parse_json_object(line).alias("texts"), zeroed.alias("zeroed")),
        validate_fields,
    )


def _parse_json_object(line: Column) -> Column:
    """Parse all fields as strings, returning null unless the line is exactly one complete JSON object."""
    # Wrap the line in an array, followed by a sentinel. The sentinel is the second item only if the line is a single
    # value. It contains the line's own hash, so the input cannot spoof it.
    sentinel = F.md5(line)
    wrapped = F.concat(
        F.lit('{"items":['), line, F.lit(',{"_id":"'), sentinel, F.lit('"}]}')
    )

    def extract_record(parsed: Column) -> Column:
        items = parsed["items"]
        reached_sentinel = (F.size(items) == 2) & (F.get(items, 1)["_id"] == sentinel)
        return F.when(parsed["corrupt"].isNull() & reached_sentinel, F.get(items, 0))

    return bind_once(
        _from_json(
            wrapped, f"items array<struct<{_to_ddl(dict.fromkeys(_TYPES, 'string'))}>>"
        ),
        extract_record,
    )


def _typed_field_value(
    name: str, strings: Column, typed: Column, zeroed: Column
) -> Column:
    """Return the typed value, or null on a type mismatch. Unquoted NaN is the only non-finite literal accepted."""
    text, number = strings[name], typed[name]
    if _TYPES[name] == "string":
        return text
    is_number = text.rlike(r"^-?\d")
    if name in _DOUBLES:
        is_overflow = (zeroed[name] == number) & ~text.rlike(f"^({_NON_FINITE_NAMES})")
        is_valid_non_finite = F.when(F.isnan(number), zeroed[name] == 0).when(
            F.abs(number) == math.inf, is_overflow
        )
        is_number = is_valid_non_finite.otherwise(is_number)
    return F.when(text.isNotNull() & is_number, number)


def _build_result_struct(
    status: Column, bad_fields: Column, values: Mapping[str, Column]
) -> Column:
    flight_columns = [value.alias(name.lower()) for name, value in values.items()]
    return F.struct(
        status.alias("status"),
        bad_fields.cast("string").alias("bad_fields"),
        *flight_columns,
    )


def _from_json(text: Column, schema_ddl: str) -> Column:
    """Parse ``text`` using ``schema_ddl``, adding a ``corrupt`` field that is null unless parsing failed."""
    options = {"allowSingleQuotes": "false", "columnNameOfCorruptRecord": "corrupt"}
    return F.from_json(text, f"{schema_ddl}, corrupt string", options)


def _to_ddl(types: Mapping[str, str]) -> str:
    return ", ".join(f"{name} {dtype}" for name, dtype in types.items())
