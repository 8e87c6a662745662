"""Detect benchmark contamination in training documents using the positional index. Runs entirely in the JVM."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolens.functions.columns import prevent_pushdown
from aerolens.llm.documents import deduplicate_by_doc_id, select_texts
from aerolens.llm.positional_index import (
    build_postings,
    search_phrases,
    term_of,
    extract_words,
)
from aerolens.runtime.scratch import materialized, scratch_tables
from aerolens.runtime.sizing import broadcast_if_small, repartition_if_small


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window_words: int = 10, slop: int = 0
) -> DataFrame:
    """Return the word positions that match a benchmark window, and the matching items, for each document.

    A window is ``window_words`` consecutive words of an item's ``text``. A shorter item yields a single window, and
    an item without words yields none. A positive ``slop`` also matches words displaced by up to that many positions.
    A null ``item_id`` is treated as the empty string, and items sharing an id are treated as one item.

    The output columns are ``doc_id``, ``n_words``, ``hit_positions`` (zero-based, ascending), ``items`` (sorted string
    ids) and ``contaminated``. Null text has no words. Documents are deduplicated with
    :func:`~aerolens.llm.documents.deduplicate_by_doc_id`. Empty ``docs`` yields no rows; an empty benchmark, no hits.
    """
    docs = deduplicate_by_doc_id(select_texts(docs))
    with scratch_tables(docs.sparkSession) as checkpoint:
        postings = checkpoint(build_postings(repartition_if_small(docs)))
        windows = checkpoint(build_benchmark_windows(benchmark, window_words))
        matches = search_phrases(
            postings, checkpoint(windows.drop("item").distinct()), slop
        )

        lengths = postings.groupBy("doc_id").agg(F.count("*").alias("n_words"))
        hits = _collect_sorted_sets(
            matches.select("doc_id", F.explode("positions").alias("hit_positions"))
        )
        lookup = broadcast_if_small(
            windows.select("phrase", F.col("item").alias("items"))
        )
        items = _collect_sorted_sets(
            matches.select("doc_id", "phrase")
            .distinct()
            .join(lookup, "phrase")
            .drop("phrase")
        )
        joined = (
            docs.select("doc_id")
            .join(lengths, "doc_id", "left")
            .join(hits.join(items, "doc_id"), "doc_id", "left")
        )
        return materialized(
            joined.select(
                "doc_id",
                F.coalesce("n_words", F.lit(0)).alias("n_words"),
                F.coalesce("hit_positions", F.array()).alias("hit_positions"),
                F.coalesce("items", F.array()).alias("items"),
                F.col("items").isNotNull().alias("contaminated"),
            )
        )


def build_benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Return one row per ``item`` and distinct window of ``terms``. Identical windows share a ``phrase`` id."""
    terms = F.col("terms")
    last_start = F.greatest(F.size(terms) - window_words + 1, F.lit(1))
    return (
        benchmark.select(
            F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item"),
            prevent_pushdown(F.transform(extract_words(F.col("text")), term_of)).alias(
                "terms"
            ),
        )
        .filter(F.size(terms) > 0)
        .withColumn("start", F.explode(F.sequence(F.lit(1), last_start)))
        .select("item", F.slice(terms, F.col("start"), window_words).alias("terms"))
        .distinct()
        .withColumn("phrase", F.xxhash64(terms))
    )


def _collect_sorted_sets(df: DataFrame) -> DataFrame:
    """Collect the second column into a sorted set per document, bounded by document length or benchmark item count."""
    _, value_col = df.columns
    return df.groupBy("doc_id").agg(
        F.sort_array(F.collect_set(value_col)).alias(value_col)
    )
