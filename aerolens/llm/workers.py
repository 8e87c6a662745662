"""Run this package's NumPy code on executors in Arrow batches of a few megabytes."""

import ctypes
import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import suppress
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from aerolens.llm.arrays import lengths_to_offsets, run_offsets
from aerolens.runtime.folders import resolve_hadoop_path
from aerolens.runtime.scratch import scratch_path

Columns = Mapping[str, object]

# A worker's intermediate arrays take a few dozen times as much memory as the text in a batch.
BATCH_BYTES = 3 * 2**20
# For operations that allocate several values per byte of text.
SMALL_BATCH_BYTES = 3 * 2**18

# Below this size, a group frees too little memory to justify releasing it after every call.
_LARGE_GROUP_BYTES = 2**16

_contexts_with_library = WeakSet()


def map_batches(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    small: bool = False,
) -> DataFrame:
    """Apply ``func`` to batches of about ``BATCH_BYTES``, or ``SMALL_BATCH_BYTES`` if ``small`` is set.

    ``func`` must return a mapping from each column name in ``schema`` to its values.
    """
    return map_tasks(df, lambda batches: map(func, batches), schema, small)


def map_tasks(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
    small: bool = False,
) -> DataFrame:
    """Like :func:`map_batches`, but ``func`` iterates over a partition's batches and can keep state between them."""
    arrow_schema = _prepare_arrow_map(df.sparkSession, schema)
    batch_bytes = min(BATCH_BYTES, SMALL_BATCH_BYTES) if small else BATCH_BYTES

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(
            part for batch in batches for part in slice_batch(batch, batch_bytes)
        ):
            yield _to_record_batch(columns, arrow_schema)
        _release_memory()

    return df.mapInArrow(process_partition, schema)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
) -> DataFrame:
    """Group by ``keys`` and apply ``func`` to each group as a single batch. The caller must bound the group size."""
    arrow_schema = _prepare_arrow_map(df.sparkSession, schema)

    def process_group(group: pa.Table) -> pa.Table:
        result = _to_record_batch(
            func(pa.concat_batches(group.to_batches())), arrow_schema
        )
        if group.nbytes >= _LARGE_GROUP_BYTES:
            _release_memory()
        return pa.Table.from_batches([result])

    return df.groupBy(*keys).applyInArrow(process_group, schema)


def slice_batch(batch: pa.RecordBatch, batch_bytes: int) -> Iterator[pa.RecordBatch]:
    """Split a batch into slices of about ``batch_bytes``. Rows are never split, regardless of size."""
    row_sizes = np.full(batch.num_rows, 8 * batch.num_columns)
    for column in batch.columns:
        if column.type in (
            pa.string(),
            pa.large_string(),
            pa.binary(),
            pa.large_binary(),
        ):
            row_sizes += pc.binary_length(column).fill_null(0).to_numpy()
        elif pa.types.is_list(column.type):
            row_sizes += 4 * column.value_lengths().fill_null(0).to_numpy()
    boundaries = run_offsets(lengths_to_offsets(row_sizes)[:-1] // batch_bytes)
    return (
        batch.slice(start, end - start)
        for start, end in zip(boundaries, boundaries[1:])
    )


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch([columns[name] for name in schema.names], schema=schema)


def _release_memory() -> None:
    """Release freed memory to the OS. Workers outlive their tasks, and idle ones count against the executor's limit."""
    pa.default_memory_pool().release_unused()
    with suppress(AttributeError, OSError, TypeError):
        ctypes.CDLL(None).malloc_trim(0)


def _prepare_arrow_map(spark: SparkSession, schema: str) -> pa.Schema:
    if spark.sparkContext not in _contexts_with_library:
        _distribute_library(spark)
        _contexts_with_library.add(spark.sparkContext)
    return to_arrow_schema(StructType.fromDDL(schema))


def _distribute_library(spark: SparkSession) -> None:
    """Ship the library's source to current and future executors, unless it was already deployed as an archive."""
    package_dir = Path(__file__).resolve().parents[1]
    if not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source in package_dir.rglob("*.py"):
            archive.writestr(
                source.relative_to(package_dir.parent).as_posix(), source.read_bytes()
            )
    path = scratch_path(spark, f"{package_dir.name}-source.zip")
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    stream = file_system.create(hadoop_path)
    try:
        stream.write(buffer.getvalue())
    finally:
        stream.close()
    spark.sparkContext.addPyFile(path)
