"""Shuffle-free row sampling, class rebalancing and fold assignment.

Random sampling selects each row independently, including duplicates. Hash sampling keeps or drops all rows
with the same key together, so it does not depend on the file layout.

Spark's ``sample`` and ``rand`` seed a generator per partition, so they select different rows whenever the
input partitioning changes, such as after an executor is lost. Random sampling here instead hashes the seed
with the table-relative file path and the row's index in that file.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerolens.functions.columns import ColumnOrName
from aerolens.functions.hashing import hash_bucket, hash_fraction

# Hash sampling rates have a resolution of 1 / _BUCKETS.
_BUCKETS = 10_000


def row_position_columns(df: DataFrame) -> list[Column]:
    """Return columns that uniquely identify each row of a Parquet table and are stable if the table is moved."""
    return [relative_path(df, "_metadata.file_path"), F.col("_metadata.row_index")]


def relative_path(df: DataFrame, path: ColumnOrName) -> Column:
    """Return the input file ``path`` relative to the common parent directory of all input files of ``df``.

    The file name alone is not unique: a partitioned table reuses file names across partition directories.
    """
    string_utils = getattr(df.sparkSession._jvm, "org.apache.commons.lang3.StringUtils")
    common_prefix = string_utils.getCommonPrefix(df._jdf.inputFiles()).replace(
        ":///", ":/", 1
    )
    return F.substr(path, F.lit(common_prefix.rfind("/") + 2))


def random_sample_predicate(
    rate: float, seed: int, row_id_cols: Sequence[ColumnOrName]
) -> Column:
    """Return a predicate that selects each row with probability ``rate``. ``row_id_cols`` must be a unique key."""
    return hash_fraction(seed, row_id_cols) < _validate_rate(rate)


def random_stratified_predicate(
    stratum_col: str,
    rates: Mapping[object, float],
    seed: int,
    row_id_cols: Sequence[ColumnOrName],
) -> Column:
    """Like :func:`random_sample_predicate`, with one rate per stratum. Strata without a rate are excluded."""
    return _lookup_by_stratum(
        stratum_col,
        {
            value: random_sample_predicate(rate, seed, row_id_cols)
            for value, rate in rates.items()
        },
        False,
    )


def hash_sample_predicate(key: ColumnOrName, rate: float) -> Column:
    """Return a predicate that selects a fraction ``rate`` of keys. Each sample contains all lower-rate samples."""
    return _in_first_buckets(key, round(_validate_rate(rate) * _BUCKETS))


def hash_stratified_predicate(
    key: ColumnOrName, stratum_col: str, rates: Mapping[object, float]
) -> Column:
    """Like :func:`hash_sample_predicate`, with one rate per stratum. Strata without a rate are excluded."""
    return _lookup_by_stratum(
        stratum_col,
        {value: hash_sample_predicate(key, rate) for value, rate in rates.items()},
        False,
    )


def downsample_to_minority_class(
    df: DataFrame, key: str, label_col: str, classes: Sequence[object]
) -> DataFrame:
    """Downsample each class to roughly the minority class size by hashing ``key``, and add ``keep_rate``.

    Rows outside ``classes`` are dropped. If any class has no rows, the result is empty.
    """
    counts = df.agg(
        *[F.count_if(F.col(label_col) == label) for label in classes]
    ).first()
    minority_size = min(counts)
    class_sizes = {label: size for label, size in zip(classes, counts) if size}
    # Integer ceiling division keeps the bucket threshold exact for any class size.
    predicates = {
        label: _in_first_buckets(key, -(-_BUCKETS * minority_size // size))
        for label, size in class_sizes.items()
    }
    rates = {label: minority_size / size for label, size in class_sizes.items()}
    return df.filter(_lookup_by_stratum(label_col, predicates, False)).withColumn(
        "keep_rate", _lookup_by_stratum(label_col, rates, 0.0)
    )


def with_fold(df: DataFrame, key: str, n_folds: int) -> DataFrame:
    """Add a 0-based ``fold`` column. Rows with the same key share a fold, so duplicates cannot leak across folds."""
    if n_folds < 2:
        raise ValueError(f"need at least two folds, got {n_folds}")
    return df.withColumn("fold", hash_bucket(key, n_folds))


def _in_first_buckets(key: ColumnOrName, n_buckets: int) -> Column:
    return (
        F.lit(True) if n_buckets == _BUCKETS else hash_bucket(key, _BUCKETS) < n_buckets
    )


def _lookup_by_stratum(
    stratum_col: str, values: Mapping[object, object], default: object
) -> Column:
    case_expr = F.lit(default)
    for stratum_value, value in values.items():
        case_expr = F.when(F.col(stratum_col) == stratum_value, value).otherwise(
            case_expr
        )
    return case_expr


def _validate_rate(rate: float) -> float:
    if not 0 <= rate <= 1:
        raise ValueError(f"a sampling rate must lie between 0 and 1, got {rate}")
    return rate
