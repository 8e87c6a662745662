"""Split comma-separated lines into fields.

Spark's ``from_csv`` pads or truncates a line to fit the schema. These functions preserve every field, so
callers can detect lines with too few or too many fields.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from aerolens.functions.columns import ColumnOrName, as_column

# Contents of a quoted field. Possessive quantifiers keep matching linear and avoid stack overflow on long input.
_QUOTED_TEXT = r'(?:[^"]++|"")*+'


def split_plain(line: ColumnOrName) -> Column:
    """Split on every comma, preserving empty fields and treating quotes as literal characters."""
    return F.split(line, ",")


def split_quoted(line: ColumnOrName) -> Column:
    """Split a CSV line, allowing commas and escaped (doubled) quotes in fields that start with a quote.

    An unclosed quote extends to the end of the line. Lines without quotes skip the costlier regex parsing.
    """
    field_pattern = F.lit(rf',((?:"{_QUOTED_TEXT}"?)?+[^,]*+)')
    raw_fields = F.regexp_extract_all(F.concat(F.lit(","), line), field_pattern, 1)
    return F.when(
        as_column(line).contains('"'), F.transform(raw_fields, _unquote)
    ).otherwise(split_plain(line))


def field_at(fields: ColumnOrName, index: int) -> Column:
    """Return the field at the 0-based ``index``, or null if it is missing or empty."""
    return F.nullif(F.get(fields, index), F.lit(""))


def _unquote(field: Column) -> Column:
    pattern = rf'(?s)\A"({_QUOTED_TEXT})"?(.*)'
    unescaped = F.replace(F.regexp_extract(field, pattern, 1), F.lit('""'), F.lit('"'))
    return F.when(
        field.startswith('"'), F.concat(unescaped, F.regexp_extract(field, pattern, 2))
    ).otherwise(field)
