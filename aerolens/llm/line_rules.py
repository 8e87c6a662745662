"""Quality rules: remove boilerplate lines repeated across a host's documents, and reject documents left too short.

Uses only built-in DataFrame functions and runs entirely in the JVM.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerolens.functions.columns import prevent_pushdown, bind_once
from aerolens.llm.documents import deduplicate_by_doc_id, select_texts
from aerolens.runtime.scratch import materialized, scratch_tables
from aerolens.runtime.sizing import repartition_if_small

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_SYMBOL_PATTERN = r"[#*$%&|<>]"

# Salting spreads the occurrences of a single line across up to this many tasks.
_NUM_SALTS = 256


@dataclass(frozen=True)
class LineThresholds:
    """Thresholds for boilerplate detection and document filtering.

    A line is boilerplate if it appears in more than ``max_documents`` of a host's documents. On a small host, it is
    enough to appear in more than ``max_host_share`` of them, provided the count also exceeds ``harmless_documents``.

    A document fails the base rules if it has fewer than ``min_words`` words, or if more than ``max_repeat_percent`` of
    them are in repeated trigrams. It is also rejected if fewer than ``min_words_left`` words, or less than
    ``min_share_left`` of its words, remain after boilerplate removal.
    """

    max_documents: int = 10
    max_host_share: float = 0.2
    harmless_documents: int = 3
    min_words: int = 50
    max_repeat_percent: int = 50
    min_words_left: int = 25
    min_share_left: float = 0.3


def apply_line_rules(
    docs: DataFrame, host_col: str = "source", limits: LineThresholds = LineThresholds()
) -> DataFrame:
    """Evaluate the quality rules for each document and remove its boilerplate lines.

    Lines are compared after lowercasing, replacing digit runs with ``0`` and normalising whitespace. Blank lines are
    never removed. Documents with identical text count once, so exact duplicates do not cause rejections; they are left
    for deduplication. All documents with a null ``host_col`` are treated as one host. Null and empty texts have no
    words and fail. Ids go through :func:`~aerolens.llm.documents.deduplicate_by_doc_id`; empty input yields no rows.

    Returns the columns of :func:`compute_text_statistics`, followed by ``base_failed``, ``kept``, ``n_removed_lines``,
    ``n_removed_words`` and ``clean_text``. Text is only shuffled if ``clean_text`` is used.
    """
    docs = repartition_if_small(
        deduplicate_by_doc_id(select_texts(docs, F.col(host_col).alias("host")))
    )
    n_words = F.col("n_words")
    removed_indices = F.coalesce("removed", F.array())
    n_removed_words = F.coalesce("n_removed_words", F.lit(0))
    is_repetitive = 100 * F.col("n_repeat_words") > limits.max_repeat_percent * n_words
    base_failed = (n_words < limits.min_words) | is_repetitive
    is_too_short = n_words - n_removed_words < F.greatest(
        F.lit(limits.min_words_left), limits.min_share_left * n_words
    )
    statistics = compute_text_statistics(docs)
    return statistics.join(_find_boilerplate(docs, limits), "doc_id", "left").select(
        *statistics.drop("text").columns,
        base_failed.alias("base_failed"),
        (~base_failed & ~is_too_short).alias("kept"),
        F.size(removed_indices).cast("bigint").alias("n_removed_lines"),
        n_removed_words.alias("n_removed_words"),
        _remove_lines(F.col("text"), removed_indices).alias("clean_text"),
    )


def compute_text_statistics(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``text`` and five counts for each row. Words are delimited by ASCII whitespace.

    The counts are ``n_words``, ``word_chars`` (code points in words), ``n_symbols`` (characters in ``#*$%&|<>``),
    ``n_dup_lines`` (non-blank lines that duplicate an earlier line) and ``n_repeat_words`` (words covered by a
    trigram that occurs more than once in the text).
    """
    text = F.col("text")
    words = F.col("words")
    lines = F.col("lines")
    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.concat_ws("", words)),
        "n_symbols": F.regexp_count(text, F.lit(_SYMBOL_PATTERN)),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": _count_repeated_window_words(F.col("windows")),
    }
    return (
        select_texts(docs)
        .withColumn("words", prevent_pushdown(_words(text)))
        .withColumn("windows", prevent_pushdown(_sorted_windows(words)))
        .withColumn(
            "lines",
            F.filter(F.split(text, "\n"), lambda line: line.rlike(_WORD_PATTERN)),
        )
        .select(
            "doc_id",
            "text",
            *[count.cast("bigint").alias(name) for name, count in counts.items()],
        )
    )


def _find_boilerplate(docs: DataFrame, limits: LineThresholds) -> DataFrame:
    """Return the ``removed`` line indices and ``n_removed_words`` for each document that contains boilerplate."""
    with scratch_tables(docs.sparkSession) as checkpoint:
        lines = checkpoint(_hash_lines(docs)).withColumn(
            "salt", F.pmod(F.xxhash64("doc_id"), F.lit(_NUM_SALTS))
        )
        host_counts = lines.groupBy("host").agg(
            F.count_distinct("content").alias("on_host")
        )
        doc_freq = F.col("n_documents")
        boilerplate = (
            lines.groupBy("host", "line")
            .agg(F.count_distinct("content").alias("n_documents"))
            .filter(doc_freq > min(limits.harmless_documents, limits.max_documents))
            .join(host_counts, "host")
            .filter(
                (doc_freq > limits.max_documents)
                | (doc_freq > limits.max_host_share * F.col("on_host"))
            )
        )
        salted_keys = (
            lines.select("host", "line", "salt")
            .distinct()
            .join(boilerplate, ["host", "line"], "left_semi")
        )
        return materialized(
            lines.join(salted_keys, ["host", "line", "salt"], "left_semi")
            .groupBy("doc_id")
            .agg(
                F.collect_list("line_no").alias("removed"),
                F.sum("n_words").alias("n_removed_words"),
            )
        )


def _hash_lines(docs: DataFrame) -> DataFrame:
    """Return one compact row per non-blank line, with hashes of the host, document text and normalised line."""
    normalized_line = F.regexp_replace(
        F.lower(F.concat_ws(" ", "words")), "[0-9]+", "0"
    )
    return (
        docs.select(
            "doc_id",
            "text",
            F.xxhash64("host").alias("host"),
            F.xxhash64("text").alias("content"),
        )
        .select(
            "doc_id",
            "host",
            "content",
            F.posexplode(F.split("text", "\n")).alias("line_no", "raw"),
        )
        .withColumn("words", prevent_pushdown(_words(F.col("raw"))))
        .withColumns({"n_words": F.size("words"), "line": F.xxhash64(normalized_line)})
        .filter(F.col("n_words") > 0)
        .drop("raw", "words")
    )


def _words(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(_WORD_PATTERN), 0)


def _sorted_windows(words: Column) -> Column:
    """Return all word trigrams with their positions, sorted so that duplicates are adjacent."""
    count = F.greatest(F.size(words) - 2, F.lit(0))
    slices = [
        F.slice(words, start, count).alias(name)
        for start, name in enumerate(("first", "second", "third"), 1)
    ]
    return F.sort_array(
        F.arrays_zip(
            *slices, F.slice(F.sequence(F.lit(0), count), 1, count).alias("at")
        )
    )


def _count_repeated_window_words(windows: Column) -> Column:
    def equals_next(index: Column) -> Column:
        lhs = F.get(windows, index)
        rhs = F.get(windows, index + 1)
        return (
            (lhs["third"] == rhs["third"])
            & (lhs["second"] == rhs["second"])
            & (lhs["first"] == rhs["first"])
        )

    def get_word_positions(index: Column) -> Column:
        return F.array(
            *[
                F.get(windows, index + step)["at"] + offset
                for step in (0, 1)
                for offset in range(3)
            ]
        )

    duplicate_indices = F.filter(F.sequence(F.lit(0), F.size(windows)), equals_next)
    return F.size(
        F.array_distinct(F.flatten(F.transform(duplicate_indices, get_word_positions)))
    )


def _remove_lines(text: Column, removed_indices: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), removed_indices
        )
        return F.array_join(
            F.transform(remaining_indices, lambda index: F.get(lines, index)), "\n"
        )

    return bind_once(F.split(text, "\n"), join_remaining_lines)
