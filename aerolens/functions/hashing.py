"""Hash-based alternatives to random numbers that are deterministic across runs and task retries."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from aerolens.functions.columns import ColumnOrName, as_column

_DOUBLE_BITS = 53


def hash_bucket(key: ColumnOrName, n_buckets: int) -> Column:
    """Return the first 32 bits of the MD5 of ``key`` modulo ``n_buckets``, hashing null as an empty string.

    The bucket assignment is reproducible in any SQL engine.
    """
    digest = F.md5(F.coalesce(as_column(key).cast("string"), F.lit("")))
    return (F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") % n_buckets).cast(
        "int"
    )


def hash_fraction(seed: int, values: Sequence[ColumnOrName]) -> Column:
    """Hash ``seed`` and ``values`` to a uniformly distributed double in [0, 1)."""
    return (
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), *values), 64 - _DOUBLE_BITS)
        / 2.0**_DOUBLE_BITS
    )
