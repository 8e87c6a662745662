"""Size checks that guard every collect or broadcast whose size could grow with the input."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

MAX_COLLECTED_BYTES = 32 * 2**20

# Per-row memory overhead, excluding the values themselves.
_ROW_OVERHEAD_BYTES = 48

# Spark starts roughly one scan task per 4 MiB of input. Expensive per-line processing benefits from much smaller tasks.
_BYTES_PER_SCAN_TASK = 4 * 2**20
_BYTES_PER_COSTLY_TASK = 2**18

_BYTES_PER_LARGE_TASK = 2**30
_LARGE_TASKS_PER_CORE = 4


def collect_if_small(rows: DataFrame, max_rows: int) -> list[Row] | None:
    """Collect ``rows``, or return None if they exceed the row or byte limit. The result is never truncated."""
    within_limits = (F.count("*") <= max_rows) & (_total_bytes() <= MAX_COLLECTED_BYTES)
    return (
        rows.limit(max_rows + 1)
        .agg(F.when(within_limits, F.collect_list(F.struct("*"))))
        .collect()[0][0]
    )


def measure_size_bytes(rows: DataFrame) -> int:
    """Scan ``rows`` and return their approximate in-memory size in bytes."""
    return rows.agg(_total_bytes()).collect()[0][0]


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Add a broadcast hint if the measured size is within the limit. ``rows`` should be cheap to scan twice."""
    return (
        F.broadcast(rows) if measure_size_bytes(rows) <= MAX_COLLECTED_BYTES else rows
    )


def estimated_bytes(rows: DataFrame) -> int:
    """Return Catalyst's size estimate for ``rows``. It needs no scan but is rough, so use it only for tuning."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def is_auto_broadcast(rows: DataFrame) -> bool:
    """Return whether the estimated size of ``rows`` is within Spark's auto-broadcast join threshold."""
    return (
        estimated_bytes(rows)
        <= rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def repartition_if_small(rows: DataFrame) -> DataFrame:
    """Repartition a small input so that it uses more cores. Large inputs are never shuffled."""
    if rows.isStreaming:
        return rows
    size_bytes = estimated_bytes(rows)
    n_cores = rows.sparkSession.sparkContext.defaultParallelism
    n_partitions = min(n_cores, size_bytes // _BYTES_PER_COSTLY_TASK)
    return (
        rows.repartition(n_partitions)
        if n_partitions >= 2 * max(1, size_bytes // _BYTES_PER_SCAN_TASK)
        else rows
    )


def coalesce_partitions(rows: DataFrame) -> DataFrame:
    """Coalesce ``rows`` without a shuffle, keeping several partitions per core.

    Intended for aggregations with large partial results, such as sketches: fewer tasks produce fewer
    partial results to shuffle and merge.
    """
    min_partitions = (
        _LARGE_TASKS_PER_CORE * rows.sparkSession.sparkContext.defaultParallelism
    )
    return rows.coalesce(
        min(
            max(min_partitions, estimated_bytes(rows) // _BYTES_PER_LARGE_TASK),
            2**31 - 1,
        )
    )


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame backed by a local relation. Using Arrow avoids starting Python workers."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.fieldNames(), row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def _total_bytes() -> Column:
    return F.expr(
        f"coalesce(sum(octet_length(to_json(struct(*))) + {_ROW_OVERHEAD_BYTES}), 0)"
    )
