"""Exact substring deduplication: remove long substrings that also occur in an earlier document.

:mod:`~aerolens.llm.shared_passages` prunes suffixes that cannot match another document's and deduplicates
identical passages. :mod:`~aerolens.llm.prefix_doubling` sorts the remaining suffixes.
"""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerolens.functions.columns import bind_once
from aerolens.llm.arrays import lengths_to_offsets, offsets_to_segment_ids
from aerolens.llm.documents import deduplicate_by_doc_id, select_texts
from aerolens.llm.hot_groups import with_group_aggregates
from aerolens.llm.prefix_doubling import find_later_occurrences
from aerolens.llm.shared_passages import SPANS_TYPE, classify_passages, merge_spans
from aerolens.llm.workers import Columns, map_batches
from aerolens.runtime.scratch import materialized, scratch_tables
from aerolens.runtime.sizing import broadcast_if_small, repartition_if_small

# Target passage bytes per suffix-ranking block. Fingerprints that exceed it are split into individual windows.
BLOCK_BYTES = 2**18
_BLOCKS_PER_TASK = 8

_MAX_THRESHOLD = 2**12


def find_repeated_spans(docs: DataFrame, threshold: int = 50) -> DataFrame:
    """Return the ``spans`` to remove per affected ``doc_id``, as maximal UTF-8 byte ranges from ``start`` to ``end``.

    A byte is removed if it lies in a substring of ``threshold`` bytes that also occurs in a document with a smaller
    id. Substrings never cross documents, and repeats within a document are ignored. ``doc_id`` must be a unique key.
    """
    if not 2 <= threshold <= _MAX_THRESHOLD:
        raise ValueError(f"threshold must be from 2 to {_MAX_THRESHOLD} bytes")
    with scratch_tables(docs.sparkSession) as materialize:
        classified = materialize(
            classify_passages(repartition_if_small(docs), threshold)
        )
        contested = docs.join(classified.filter(F.size("contested") > 0), "doc_id")
        contested = contested.select(
            "doc_id", F.col("text").cast("binary").alias("bytes"), "contested"
        )
        passage_bytes = F.substring("bytes", F.col("start") + 1, F.col("length"))
        passages = materialize(
            contested.select("doc_id", "bytes", F.inline("contested")).withColumn(
                "bytes", passage_bytes
            )
        )
        doc_spans = _find_repeated_windows(passages, threshold, materialize).union(
            classified.select("doc_id", "copies")
        )
        doc_spans = (
            doc_spans.filter("size(spans) > 0")
            .groupBy("doc_id")
            .agg(F.flatten(F.collect_list("spans")).alias("spans"))
        )
        return materialized(
            map_batches(
                doc_spans, _merge_batch_spans, f"doc_id bigint, spans {SPANS_TYPE}"
            )
        )


def remove_repeated_substrings(docs: DataFrame, threshold: int = 50) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, the removed ``spans``, ``kept_bytes`` and ``kept_text`` for each document.

    See :func:`find_repeated_spans`. A span may split a multi-byte character: ``kept_bytes`` holds the exact remaining
    bytes, while ``kept_text`` drops the whole character. Null and empty texts have no bytes and no spans. Ids are
    handled by :func:`~aerolens.llm.documents.deduplicate_by_doc_id`. Empty input produces an empty result.
    """
    docs = deduplicate_by_doc_id(select_texts(docs))
    data, spans = F.col("bytes"), F.col("spans")
    return (
        docs.select("doc_id", F.col("text").cast("binary").alias("bytes"))
        .join(find_repeated_spans(docs, threshold), "doc_id", "left")
        .withColumn("spans", F.coalesce(spans, F.array()))
        .select(
            "doc_id",
            F.length(data).cast("bigint").alias("n_bytes"),
            spans,
            bind_once(
                data,
                lambda data: _concat_outside_spans(data, spans["start"], spans["end"]),
            )
            .cast("binary")
            .alias("kept_bytes"),
            remove_spans(data, spans).alias("kept_text"),
        )
    )


def remove_spans(text: Column, spans: Column) -> Column:
    """Remove every character of ``text`` that overlaps a byte range in ``spans``."""
    starts, ends = spans["start"], spans["end"]
    return bind_once(
        text.cast("binary"),
        lambda data: _concat_outside_spans(
            data,
            _align_to_char_boundaries(data, starts, -1),
            _align_to_char_boundaries(data, ends, 1),
        ),
    )


def _find_repeated_windows(
    passages: DataFrame, threshold: int, materialize: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Partition passages into blocks by fingerprint and return their repeated windows as ``doc_id`` and ``spans``.

    The end of a very common line produces a hot fingerprint with many distinct passages. These are exploded into
    individual windows and aggregated with salting. That finds all their duplicates, so they need no suffix sort.
    """
    fingerprint_sizes = passages.groupBy("fingerprint").agg(
        F.sum("length").alias("size")
    )
    total_bytes, max_bytes = (
        fingerprint_sizes.agg(F.sum("size"), F.max("size")).fillna(0).first()
    )
    hot_repeats = None
    if max_bytes > BLOCK_BYTES:
        hot_keys = broadcast_if_small(
            materialize(
                fingerprint_sizes.filter(F.col("size") > BLOCK_BYTES).select(
                    "fingerprint"
                )
            )
        )
        windows = _explode_windows(
            passages.join(hot_keys, "fingerprint", "left_semi"), threshold
        )
        windows = with_group_aggregates(
            windows, "bytes", F.struct("doc_id", "start"), first_doc=(F.min, "doc_id")
        )
        span = F.struct("start", (F.col("start") + threshold).alias("end"))
        hot_repeats = windows.filter("doc_id > first_doc").select(
            "doc_id", F.array(span)
        )
        passages = passages.join(hot_keys, "fingerprint", "left_anti")
    num_partitions = max(
        total_bytes // (BLOCK_BYTES * _BLOCKS_PER_TASK),
        passages.sparkSession.sparkContext.defaultParallelism,
    )
    blocks = passages.withColumn(
        "block", F.pmod("fingerprint", F.lit(num_partitions * _BLOCKS_PER_TASK))
    )
    repeats = find_later_occurrences(
        blocks.repartition(num_partitions, "block").sortWithinPartitions("block"),
        threshold,
    )
    return repeats if hot_repeats is None else repeats.union(hot_repeats)


def _explode_windows(passages: DataFrame, threshold: int) -> DataFrame:
    offset = F.col("offset")
    return passages.withColumn(
        "offset", F.explode(F.sequence(F.lit(0), F.col("length") - threshold))
    ).select(
        "doc_id",
        (F.col("start") + offset).alias("start"),
        F.substring("bytes", offset + 1, threshold).alias("bytes"),
    )


def _merge_batch_spans(batch: pa.RecordBatch) -> Columns:
    row_indices = offsets_to_segment_ids(
        lengths_to_offsets(batch["spans"].value_lengths().to_numpy())
    )
    starts, ends = (field.to_numpy() for field in batch["spans"].flatten().flatten())
    return {
        "doc_id": batch["doc_id"],
        "spans": merge_spans(row_indices, starts, ends, batch.num_rows),
    }


def _concat_outside_spans(data: Column, starts: Column, ends: Column) -> Column:
    """Concatenate the bytes outside the spans into one string. Casts between binary and string are lossless."""
    gap_starts = F.array_prepend(ends, 0)
    gap_ends = F.array_append(starts, F.length(data))
    segments = F.zip_with(
        gap_starts,
        gap_ends,
        lambda start, end: F.substring(data, start + 1, end - start).cast("string"),
    )
    return F.array_join(segments, "")


def _align_to_char_boundaries(
    data: Column, positions: Column, direction: int
) -> Column:
    """Move each of ``positions`` in ``direction`` to the nearest UTF-8 character boundary."""

    def align(position: Column) -> Column:
        candidates = [position + direction * distance for distance in range(4)]
        boundaries = [
            F.when(~F.substring(data, offset + 1, 1).between(b"\x80", b"\xbf"), offset)
            for offset in candidates
        ]
        return F.coalesce(*boundaries, position)

    return F.transform(positions, align)
