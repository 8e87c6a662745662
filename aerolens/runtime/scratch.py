"""Checkpointing, materialization and caching of intermediate results, resilient to executor loss."""

import tempfile
from collections.abc import Callable, Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from aerolens.runtime.folders import resolve_hadoop_path, read_parquet_paths

# A scratch table supersedes its upstream shuffles, so their files can be deleted without waiting for garbage collection.
_EARLY_CLEANUP = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
# With wide rows, default Arrow batches reach 64 MB, and both the JVM and Python hold several copies.
_SMALL_BATCHES = {"spark.sql.execution.arrow.maxBytesPerBatch": "2MB"}


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return ``spark.checkpoint.dir``, the directory for intermediate data shared by all executors.

    The setting is optional only in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="aerolens-")
        file_system, hadoop_path = resolve_hadoop_path(spark, checkpoint_dir)
        file_system.deleteOnExit(hadoop_path)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return an unused path in a new checkpoint subdirectory that is deleted when the application exits."""
    file_system, scratch_dir = resolve_hadoop_path(
        spark, f"{get_checkpoint_dir(spark)}/aerolens-{uuid4().hex}"
    )
    file_system.mkdirs(scratch_dir)
    file_system.deleteOnExit(scratch_dir)
    return f"{scratch_dir.toString()}/{purpose}"


def checkpoint_dataframe(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the checkpoint directory, truncating the lineage."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def materialized(rows: DataFrame) -> DataFrame:
    """Like :func:`checkpoint_dataframe`, but write Parquet so large tables benefit from column pruning."""
    return _write_scratch_table(rows, scratch_path(rows.sparkSession, "table"))


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function like :func:`materialized` whose tables are deleted when the block exits."""
    scratch_dir = scratch_path(spark, "tables")
    try:
        yield lambda rows: _write_scratch_table(rows, f"{scratch_dir}/{uuid4().hex}")
    finally:
        file_system, hadoop_path = resolve_hadoop_path(spark, scratch_dir)
        file_system.delete(hadoop_path.getParent(), True)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of the block. Lineage is preserved, so lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def limit_arrow_batch_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily limit the size of Arrow batches sent to Python, unless the session already sets a limit."""
    return _temporary_conf_defaults(spark, _SMALL_BATCHES)


def _write_scratch_table(rows: DataFrame, path: str) -> DataFrame:
    with _temporary_conf_defaults(rows.sparkSession, _EARLY_CLEANUP | _SMALL_BATCHES):
        rows.write.option("compression", "zstd").parquet(path)
    return read_parquet_paths(rows.sparkSession, [path], rows.schema)


@contextmanager
def _temporary_conf_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any ``settings`` that are not already set on the session.

    A cloned session would start its own Python workers and repeat code generation. These settings do not affect
    results, so it is safe for concurrent queries to see them.
    """
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
