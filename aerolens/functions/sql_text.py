"""Helpers for generating Spark SQL expression strings.

An expression with hundreds of terms, such as a list of rules, is much faster to parse from SQL than to build
from ``Column`` objects.
"""

import math


def sql_name(name: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def sql_string_literal(text: str) -> str:
    """Return a string literal, hex-encoding non-trivial text to bypass escape handling and variable substitution."""
    if text.isascii() and text.replace("_", "").isalnum():
        return f"'{text}'"
    return f"CAST(X'{text.encode().hex()}' AS STRING)"


def sql_double_literal(number: float) -> str:
    """Return a double literal that round-trips to exactly ``number``."""
    return f"{number!r}D" if math.isfinite(number) else f"CAST('{number}' AS DOUBLE)"
