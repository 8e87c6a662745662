"""Count the terms in a corpus and sum per-term lookup values for each document.

Term frequencies are highly skewed, so the join is split. Frequent terms, capped in number and length, are
broadcast and joined map-side. Only the rare terms are shuffled, and none of those is a hot key.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolens.llm.arrays import (
    Terms,
    list_array,
    offsets_to_segment_ids,
    reduce_segments,
)
from aerolens.llm.workers import Columns, map_batches
from aerolens.runtime.scratch import materialized

Splitter = Callable[[pa.Array], Terms]

MAX_BROADCAST_TERMS = 2**19
MAX_BROADCAST_TERM_BYTES = 64

_STEPS_PER_DOUBLING = 16


def count_terms(docs: DataFrame, split: Splitter) -> DataFrame:
    """Return each distinct ``term`` in the corpus, as bytes, with its occurrence count ``n``."""

    def count_batch(batch: pa.RecordBatch) -> Columns:
        terms = split(batch["text"])
        return {
            "term": terms.distinct,
            "n": np.bincount(terms.codes, minlength=len(terms.distinct)),
        }

    return (
        map_batches(docs.select("text"), count_batch, "term binary, n bigint")
        .groupBy("term")
        .agg(F.sum("n").alias("n"))
    )


def most_frequent(counts: DataFrame, limit: int) -> DataFrame:
    """Return at most ``limit`` rows of ``counts`` with ``n`` above a cutoff, so ties are kept or dropped together.

    The cutoff comes from a log-scale histogram of at most about a thousand bins, which avoids sorting ``counts``.
    """
    bin_col = F.floor(F.log2("n") * _STEPS_PER_DOUBLING)
    cumulative_rows = 0
    for bin_id, num_rows in sorted(
        counts.groupBy(bin_col).count().collect(), reverse=True
    ):
        cumulative_rows += num_rows
        if cumulative_rows > limit:
            return counts.filter(bin_col > bin_id)
    return counts


def collect_frequent_terms(counts: DataFrame, limit: int) -> pa.Table:
    """Collect at most ``limit`` of the most frequent terms no longer than ``MAX_BROADCAST_TERM_BYTES``."""
    return (
        most_frequent(
            counts.filter(F.length("term") <= MAX_BROADCAST_TERM_BYTES), limit
        )
        .toArrow()
        .combine_chunks()
    )


def sum_over_terms(
    docs: DataFrame,
    split: Splitter,
    lookup_df: DataFrame,
    metrics_fn: Callable[[pa.Array, Terms], Columns],
    metrics_schema: str,
) -> DataFrame:
    """Sum every column of ``lookup_df`` except ``term`` and ``n`` over each document's terms.

    Terms missing from ``lookup_df`` contribute zero. ``metrics_fn`` computes additional per-document columns,
    described by ``metrics_schema``, in the same pass. ``doc_id`` must be a unique key.
    """
    value_types = dict(lookup_df.drop("term", "n").dtypes)
    lookup_broadcast = docs.sparkSession.sparkContext.broadcast(
        collect_frequent_terms(lookup_df, MAX_BROADCAST_TERMS).drop_columns("n")
    )

    def join_frequent_terms(batch: pa.RecordBatch) -> Columns:
        terms = split(batch["text"])
        frequent_terms = lookup_broadcast.value
        lookup_indices = pc.index_in(
            terms.distinct, frequent_terms["term"].cast(terms.distinct.type)
        )
        sums = {
            name: reduce_segments(
                np.add,
                frequent_terms[name]
                .take(lookup_indices)
                .fill_null(0)
                .to_numpy()[terms.codes],
                terms.offsets,
            )
            for name in value_types
        }
        rare_terms = _term_frequencies(
            terms, lookup_indices.is_null().to_numpy(zero_copy_only=False)
        )
        return {
            "doc_id": batch["doc_id"],
            **metrics_fn(batch["text"], terms),
            **sums,
            "rare": rare_terms,
        }

    sums_schema = ", ".join(map(" ".join, value_types.items()))
    schema = f"doc_id bigint, {metrics_schema}, {sums_schema}, rare array<struct<term: binary, frequency: int>>"
    partial_sums = materialized(
        map_batches(docs.select("doc_id", "text"), join_frequent_terms, schema)
    )
    rare_sums = (
        partial_sums.select("doc_id", F.inline("rare"))
        .join(lookup_df, "term")
        .groupBy("doc_id")
        .agg(
            F.struct(
                *[
                    F.sum(F.col("frequency") * F.col(name)).alias(name)
                    for name in value_types
                ]
            ).alias("rest")
        )
    )
    totals = {
        name: F.col(name) + F.coalesce(F.col("rest")[name], F.lit(0))
        for name in value_types
    }
    return (
        partial_sums.drop("rare")
        .join(rare_sums, "doc_id", "left")
        .withColumns(totals)
        .drop("rest")
    )


def _term_frequencies(terms: Terms, term_mask: np.ndarray) -> pa.Array:
    """Return each text's term frequencies, restricted to the distinct terms selected by ``term_mask``."""
    is_selected = term_mask[terms.codes]
    pairs, counts = np.unique(
        offsets_to_segment_ids(terms.offsets)[is_selected] << 32
        | terms.codes[is_selected],
        return_counts=True,
    )
    entries = pa.StructArray.from_arrays(
        [terms.distinct.take(pairs & 0xFFFFFFFF), counts], ["term", "frequency"]
    )
    return list_array(
        entries, np.searchsorted(pairs >> 32, np.arange(len(terms.offsets)))
    )
