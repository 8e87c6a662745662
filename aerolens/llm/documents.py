"""Helpers for reading corpus tables and handling document ids."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolens.sources.tables import table_path


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read all columns of the ``documents``, ``labels`` or ``benchmark`` table from ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def select_texts(docs: DataFrame, *extra_cols: str | Column) -> DataFrame:
    """Select ``doc_id``, ``text`` and ``extra_cols``, replacing null text with an empty string."""
    return docs.select(
        F.col("doc_id").cast("bigint"),
        F.coalesce("text", F.lit("")).alias("text"),
        *extra_cols
    )


def deduplicate_by_doc_id(docs: DataFrame) -> DataFrame:
    """Return one row per ``doc_id``, as required by cross-document operators.

    Rows with a null id are dropped, since no result could reference them. Among duplicates, the row whose text sorts
    last is kept. Text is only shuffled if an initial count finds null or duplicate ids.
    """
    rows, n_distinct_ids = docs.agg(F.count("*"), F.count_distinct("doc_id")).first()
    if rows == n_distinct_ids:
        return docs
    sort_key = F.struct(F.coalesce("text", F.lit("")), F.to_json(F.struct("*")))
    rows = docs.filter(F.col("doc_id").isNotNull()).select(
        "doc_id", F.struct("*").alias("row"), sort_key.alias("order")
    )
    return (
        rows.groupBy("doc_id")
        .agg(F.max_by("row", "order").alias("row"))
        .select("row.*")
    )


def in_fold(fold: int, n_folds: int) -> Column:
    """Return whether the CRC-32 of ``doc_id`` as a string, modulo ``n_folds``, equals ``fold``; false for a null id."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)
