"""String normalization and strict parsing of strings to other types."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from aerolens.functions.columns import ColumnOrName, as_column

# A margin is a newline followed by optional indentation and a pipe character.
_MARGIN_PATTERN = r"\n[ \t]*\|"
_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,6})?"


def normalize_whitespace(text: ColumnOrName) -> Column:
    """Collapse each run of margins and ASCII whitespace into a single space."""
    separator_pattern = rf"(?:{_MARGIN_PATTERN}|\s)"
    # Skip single spaces, which are already normalized, to avoid one replacement per word.
    return F.regexp_replace(text, rf"(?=\s)(?! \S){separator_pattern}++", " ")


def is_blank(text: ColumnOrName) -> Column:
    """Return true if ``text`` is empty or contains only whitespace."""
    return _matches(text, r"(?U)\s*+")


def parse_strict_bigint(text: ColumnOrName) -> Column:
    """Parse optionally signed ASCII digits as a 64-bit integer; null if invalid."""
    return _cast_if_matches(text, r"[+-]?\d++", "bigint")


def parse_strict_date(text: ColumnOrName) -> Column:
    """Parse ``YYYY-MM-DD`` as a calendar date; null if invalid."""
    return _cast_if_matches(text, _DATE_PATTERN, "date")


def parse_strict_timestamp(text: ColumnOrName) -> Column:
    """Parse ``YYYY-MM-DD hh:mm:ss[.ffffff]`` as a timestamp without time zone; null if invalid."""
    return _cast_if_matches(text, f"{_DATE_PATTERN} {_TIME_PATTERN}", "timestamp_ntz")


def _matches(text: ColumnOrName, pattern: str) -> Column:
    return as_column(text).rlike(rf"\A{pattern}\z")


def _cast_if_matches(text: ColumnOrName, pattern: str, data_type: str) -> Column:
    return F.when(_matches(text, pattern), as_column(text).try_cast(data_type))
