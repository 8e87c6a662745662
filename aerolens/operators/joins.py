"""Equi-joins that use salting to handle skewed join keys.

Each hot key gets a grid of salt cells: a left row is assigned to one grid row and replicated across its columns,
and a right row is assigned to one grid column and replicated across its rows. Every pair matches in exactly one cell,
and the shuffle spreads cells across partitions. The choice of hot keys affects only partitioning, never the result.

In a many-to-many join, a key with few rows can still dominate the output with its n x m pairs, so keys are
counted exactly. In a many-to-one join, hot keys are simply the frequent ones, so sampling is enough to detect them.
"""

import math
from collections.abc import Callable, Sequence
from typing import Literal, NamedTuple, get_args

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerolens.runtime.scratch import checkpoint_dataframe
from aerolens.runtime.sizing import (
    estimated_bytes,
    is_auto_broadcast,
    create_local_dataframe,
    measure_size_bytes,
)

LeftJoinType = Literal["inner", "left", "left_semi", "left_anti"]
Reduction = Callable[[DataFrame], DataFrame]

MAX_BROADCAST_BYTES = 128 * 2**20

# A key is hot if its workload exceeds one cell's. Many small cells balance out when hashed to partitions.
_CELLS_PER_PARTITION = 32
_SAMPLE_BYTES_PER_CELL = 1024
_MIN_SAMPLE_FRACTION = 1e-4
# A key needs at least this many sampled rows for its estimated count to be reliable.
_MIN_SAMPLE_COUNT = 10

# Capping the rows per key on the broadcast side keeps each task's output proportional to its input.
_MAX_SAFE_FANOUT = 32


class HotKey(NamedTuple):
    """The 64-bit hash of a hot key and the dimensions of its salt grid."""

    key_hash: int
    left_slices: int
    right_slices: int


def skew_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner join two DataFrames, either or both of which may have hot keys."""
    if _is_safe_to_broadcast(right, keys):
        return salted_join(left, F.broadcast(right), keys, [])
    if _is_safe_to_broadcast(left, keys):
        return salted_join(F.broadcast(left), right, keys, [])
    return salted_join(left, right, keys, find_hot_keys(keys, left, right))


def lookup_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: LeftJoinType = "inner"
) -> DataFrame:
    """Join ``df``, which may have hot keys, to a ``lookup`` table with few rows per key.

    Broadcast the lookup table if its measured size is small enough. Otherwise, salt hot keys and shuffle both sides.
    """
    if is_auto_broadcast(lookup):
        return df.join(lookup, list(keys), how)
    lookup = checkpoint_dataframe(lookup)
    if measure_size_bytes(lookup) <= MAX_BROADCAST_BYTES:
        return df.join(F.broadcast(lookup), list(keys), how)
    return salted_join(df, lookup, keys, find_hot_keys(keys, df), how)


def join_preaggregated(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    reduce_left: Reduction,
    reduce_right: Reduction,
) -> DataFrame:
    """Inner join ``reduce_left(left)`` and ``reduce_right(right)`` with one shuffle per side.

    Reductions may only aggregate within a join key, and ``reduce_right`` must return few rows per key.
    Non-skewed keys are repartitioned first, so the aggregation and the join share a shuffle. Hot keys are aggregated
    first and then joined with :func:`lookup_join`.
    """
    _check_key_types(left, right, keys)
    if is_auto_broadcast(right):
        return reduce_left(left).join(reduce_right(right), list(keys))
    hot_hashes = [
        hot_key.key_hash
        for hot_key in find_hot_keys(
            keys, left.select(*keys).union(right.select(*keys))
        )
    ]
    is_hot = F.xxhash64(*keys).isin(hot_hashes)
    non_skewed_left, non_skewed_right = (
        side.filter(~is_hot).repartition(*keys) for side in (left, right)
    )
    non_skewed = reduce_left(non_skewed_left).join(
        reduce_right(non_skewed_right), list(keys)
    )
    if not hot_hashes:
        return non_skewed
    return non_skewed.union(
        lookup_join(
            reduce_left(left.filter(is_hot)), reduce_right(right.filter(is_hot)), keys
        )
    )


def find_unmatched_rows(
    df: DataFrame, key: str, is_left: Column, among: DataFrame | None = None
) -> DataFrame:
    """Return rows whose non-null key occurs on only one side, given a DataFrame containing both sides of a join.

    Matches are searched for in ``among``, which defaults to ``df`` and must contain all of its rows.
    """
    key_flags = (
        (df if among is None else among)
        .groupBy(key)
        .agg((F.min(is_left) == F.max(is_left)).alias("one_sided"))
    )
    return lookup_join(
        df, key_flags.filter("one_sided").select(key), [key], "left_semi"
    )


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    hot_keys: Sequence[HotKey],
    how: LeftJoinType = "inner",
) -> DataFrame:
    """Compute ``left.join(right, keys, how)``, distributing each of ``hot_keys`` across its salt grid."""
    if how not in get_args(LeftJoinType):
        raise ValueError(
            f"the join type must be one of {get_args(LeftJoinType)}, got {how!r}"
        )
    if how != "inner" and any(hot_key.right_slices > 1 for hot_key in hot_keys):
        raise ValueError(
            "only an inner join can copy left rows: the others must see all partners of a row at once"
        )
    _check_key_types(left, right, keys)
    if not hot_keys:
        return left.join(right, list(keys), how)

    grids = F.broadcast(
        create_local_dataframe(
            left.sparkSession, hot_keys, "_key_hash bigint, _height int, _width int"
        )
    )
    grid_row = "sequence(pmod(_salt, _height) * _width, pmod(_salt, _height) * _width + _width - 1)"
    grid_column = "sequence(pmod(_salt, _width), _height * _width - 1, _width)"
    salted_left, salted_right = _add_salt(left, keys, grids, grid_row), _add_salt(
        right, keys, grids, grid_column
    )
    if (
        any(hot_key.right_slices > 1 for hot_key in hot_keys)
        or is_auto_broadcast(left)
        or is_auto_broadcast(right)
    ):
        # Small inputs can have high fan-out. An explicit partition count keeps the shuffle from being coalesced
        # or replaced by a broadcast.
        n_partitions = _get_shuffle_partitions(left)
        salted_left, salted_right = (
            side.repartition(n_partitions, *keys, "_cell")
            for side in (salted_left, salted_right)
        )
    return salted_left.join(salted_right, [*keys, "_cell"], how).drop("_cell")


def find_hot_keys(
    keys: Sequence[str], left: DataFrame, right: DataFrame | None = None
) -> list[HotKey]:
    """Find the keys with too many input or output rows for a single task.

    If ``right`` is omitted, each key is assumed to have one match. Hot keys cannot outnumber cells, so the
    result size is bounded by the shuffle partition count rather than the data volume.
    """
    n_cells = _CELLS_PER_PARTITION * _get_shuffle_partitions(left)
    key_counts = (
        _estimate_rows_per_key(keys, left, n_cells)
        if right is None
        else _count_rows_per_key(keys, left, right)
    )
    key_counts = key_counts.withColumn("work", F.col("n") * F.col("m"))
    top_keys = (
        key_counts.filter("is_sure").orderBy(F.desc("work"), "key_hash").limit(n_cells)
    )
    rows = top_keys.unionByName(
        key_counts.agg(F.sum("work").alias("total")), allowMissingColumns=True
    ).collect()
    work_per_cell = max(
        sum(row.total or 0 for row in rows) / n_cells, _MIN_SAMPLE_COUNT
    )
    return [
        _plan_salt_grid(row.key_hash, row.n, row.m, work_per_cell)
        for row in rows
        if (row.work or 0) > work_per_cell
    ]


def _count_rows_per_key(
    keys: Sequence[str], left: DataFrame, right: DataFrame
) -> DataFrame:
    """Count left (``n``) and right (``m``) rows per non-null key, with a minimum of 1. Only counts are shuffled."""
    left, right = (side.dropna(subset=list(keys)) for side in (left, right))
    hashes = left.select(
        F.xxhash64(*keys).alias("key_hash"), F.lit(True).alias("is_left")
    )
    n, m = (
        F.greatest(F.count_if(predicate), F.lit(1.0))
        for predicate in (F.col("is_left"), ~F.col("is_left"))
    )
    hashes = hashes.union(right.select(F.xxhash64(*keys), F.lit(False)))
    return hashes.groupBy("key_hash").agg(
        n.alias("n"), m.alias("m"), F.lit(True).alias("is_sure")
    )


def _estimate_rows_per_key(
    keys: Sequence[str], df: DataFrame, n_cells: int
) -> DataFrame:
    """Approximate :func:`_count_rows_per_key` from a sample, assuming one match per key."""
    hashes = df.select(F.xxhash64(*keys).alias("key_hash"))
    fraction = min(
        1.0,
        max(
            _MIN_SAMPLE_FRACTION,
            n_cells * _SAMPLE_BYTES_PER_CELL / max(1, estimated_bytes(hashes)),
        ),
    )
    n_sampled = F.count("*")
    aggs = (
        (n_sampled / fraction).alias("n"),
        F.lit(1.0).alias("m"),
        (n_sampled >= _MIN_SAMPLE_COUNT).alias("is_sure"),
    )
    return hashes.sample(fraction=fraction, seed=0).groupBy("key_hash").agg(*aggs)


def _is_safe_to_broadcast(df: DataFrame, keys: Sequence[str]) -> bool:
    return is_auto_broadcast(df) and _max_rows_per_key(df, keys) <= _MAX_SAFE_FANOUT


def _max_rows_per_key(df: DataFrame, keys: Sequence[str]) -> int:
    """Return the largest row count of any key, in one task with no shuffle. ``df`` must be broadcast-sized."""
    return (
        df.coalesce(1).groupBy(*keys).count().agg(F.max("count")).collect()[0][0] or 0
    )


def _get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _check_key_types(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> None:
    """Validate that the join keys have the same types on both sides.

    Equal values of different types hash differently, so a key could otherwise be treated as hot on only one side.
    """
    if any(left.schema[key].dataType != right.schema[key].dataType for key in keys):
        raise ValueError(
            f"the join keys {list(keys)} must have the same types on both sides"
        )


def _plan_salt_grid(
    key_hash: int, n_left: float, n_right: float, work_per_cell: float
) -> HotKey:
    """Choose grid dimensions that provide enough cells for a key while minimizing row replication."""
    n_cells = math.ceil(n_left * n_right / work_per_cell)
    left_slices = min(n_cells, max(1, round(math.sqrt(n_cells * n_left / n_right))))
    return HotKey(key_hash, left_slices, math.ceil(n_cells / left_slices))


def _add_salt(
    df: DataFrame, keys: Sequence[str], grids: DataFrame, cells_sql: str
) -> DataFrame:
    """Add a ``_cell`` column, replicating hot-key rows once per cell in ``cells_sql``. Other rows get cell 0."""
    # A retried task must route every row to the same partition, so the salt is deterministic and excludes
    # floating-point columns, which may hold order-dependent sums. The partition id spreads out duplicate rows.
    non_float_columns = [
        column for column, dtype in df.dtypes if dtype not in ("double", "float")
    ]
    salt = F.hash(*keys, *non_float_columns).cast("bigint") + F.spark_partition_id()
    return (
        df.join(grids, F.xxhash64(*keys) == F.col("_key_hash"), "left")
        .withColumn("_salt", F.when(F.isnotnull("_key_hash"), salt))
        .select(
            *df.columns,
            F.expr(f"explode(IF(_salt IS NULL, array(0L), {cells_sql})) AS _cell"),
        )
    )
