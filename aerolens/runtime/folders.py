"""File system helpers for reading and publishing directories on any Hadoop-compatible file system.

These helpers only delete directories that they created in the same run.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from aerolens.runtime.sizing import create_local_dataframe


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and fully qualified ``Path`` for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    file_system = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return file_system, file_system.makeQualified(hadoop_path)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def list_partition_values(spark: SparkSession, path: str, column: str) -> list[str]:
    """List the values of the ``column=value`` partitions under ``path``. A missing path gives an empty list."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        return []
    names = [
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    ]
    return [
        name.removeprefix(f"{column}=")
        for name in names
        if name.startswith(f"{column}=")
    ]


def move(spark: SparkSession, source: str, destination: str) -> None:
    """Rename a directory, failing if ``destination`` already exists."""
    file_system, target = resolve_hadoop_path(spark, destination)
    if file_system.exists(target):
        raise FileExistsError(f"folder exists already: {destination}")
    file_system.mkdirs(target.getParent())
    if not file_system.rename(resolve_hadoop_path(spark, source)[1], target):
        raise OSError(f"could not rename {source} to {destination}")


def read_parquet_paths(
    spark: SparkSession, paths: Sequence[str], schema: StructType | str
) -> DataFrame:
    """Read the Parquet files in ``paths`` into one DataFrame, which is empty if no paths are given."""
    return (
        spark.read.schema(schema).parquet(*paths)
        if paths
        else create_local_dataframe(spark, [], schema)
    )


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as a new Parquet table and read it back, so downstream steps do not recompute it."""
    df.write.parquet(path)
    return read_parquet_paths(df.sparkSession, [path], df.schema)


def write_tables(
    df: DataFrame, path: str, table_names: Sequence[str], **options: int | str
) -> None:
    """Split ``df`` by its ``table`` column into Parquet tables at ``path/NAME``, in a single pass.

    The tables share one schema; all-null columns take no storage space. ``options`` are passed
    to the writer.
    """
    spark = df.sparkSession
    df.write.options(**options).partitionBy("table").parquet(path)
    non_empty_tables = list_partition_values(spark, path, "table")
    for name in table_names:
        if name in non_empty_tables:
            move(spark, f"{path}/table={name}", f"{path}/{name}")
        else:
            file_system, table_dir = resolve_hadoop_path(spark, f"{path}/{name}")
            file_system.mkdirs(table_dir)


@contextmanager
def publish(spark: SparkSession, path: str, overwrite: bool = False) -> Iterator[str]:
    """Yield a hidden staging directory and rename it to ``path`` if the block succeeds.

    All tables in the output become visible to readers atomically. An existing ``path`` raises an error
    unless ``overwrite`` is set, in which case it stays in place until the new output is complete and is
    then kept as a sibling backup named ``.NAME.replaced-ID``.
    """
    file_system, target = resolve_hadoop_path(spark, path)
    if not overwrite and file_system.exists(target):
        raise FileExistsError(f"output folder exists already: {path}")
    hidden_prefix = f"{target.getParent().toString()}/.{target.getName()}"
    staging_dir = f"{hidden_prefix}.staging-{uuid4().hex}"
    try:
        yield f"{staging_dir}/output"
        if overwrite and file_system.exists(target):
            move(spark, path, f"{hidden_prefix}.replaced-{uuid4().hex}")
        move(spark, f"{staging_dir}/output", path)
    finally:
        file_system.delete(resolve_hadoop_path(spark, staging_dir)[1], True)
