"""Suffix sorting by prefix doubling (Manber and Myers, 1993) with discarding (Dementiev et al., 2008).

Each position holds the rank of the prefix starting there. A round pairs that rank with the rank at an offset that
grows every round. Spark sorts the pairs, and ranking them gives the ranks of prefixes about twice as long. A position
is discarded once its prefix is unique to one document. Iteration stops when no positions remain or the prefix length
reaches the threshold.

Suffixes are ranked within *blocks*, and identical windows always fall in the same block. Spark can therefore sort
each partition independently, with no shuffle in any round. Ranks also stay small enough to pack a pair into one
integer, which lets Spark use radix sort.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolens.llm.arrays import (
    binary_array,
    flat_bytes,
    list_array,
    offsets_to_segment_ids,
    concat_ranges,
    run_offsets,
)
from aerolens.llm.packed_records import Records, select
from aerolens.llm.shared_passages import SPANS_TYPE, merge_spans
from aerolens.llm.workers import Columns, map_tasks
from aerolens.runtime.scratch import checkpoint_dataframe

# Maximum length of the initial prefixes, which are ranked directly by their bytes.
_MAX_SEED_BYTES = 16

# One row per block. A slot is a position in the block's passages, padded so that no offset reaches the next passage.
_PAIRS_SCHEMA = (
    "pair array<bigint>, slot array<int>, doc_id array<bigint>, position array<int>"
)

# Number of low sort key bits that hold the rank pair. The higher bits identify the block within its partition.
_PAIR_BITS = 46


def prefix_lengths(threshold: int) -> list[int]:
    """Return the initial prefix length and the length after each round, e.g. ``[13, 25, 50]`` for 50 bytes."""
    lengths = [-(-threshold // 2), threshold]
    while lengths[0] > _MAX_SEED_BYTES:
        lengths.insert(0, -(-lengths[0] // 2))
    return lengths


def find_later_occurrences(passages: DataFrame, threshold: int) -> DataFrame:
    """Return ``doc_id`` and ``spans`` covering the windows that also occur in a document with a smaller id.

    Each row of ``passages`` has ``block``, ``doc_id``, ``start`` and ``bytes``, and represents all its windows of
    ``threshold`` bytes. A block's rows must be contiguous within one partition and total less than 8 MB.
    """
    seed, *_ = lengths = prefix_lengths(threshold)
    offsets = [longer - shorter for shorter, longer in zip(lengths, lengths[1:])]
    pairs = map_tasks(
        passages, partial(_build_initial_pairs, seed, offsets), _PAIRS_SCHEMA
    )
    for offset in offsets[1:]:
        pairs = checkpoint_dataframe(
            map_tasks(
                _sort_pairs(pairs), partial(_build_next_pairs, offset), _PAIRS_SCHEMA
            )
        )
        if pairs.isEmpty():
            break
    return map_tasks(
        _sort_pairs(pairs),
        partial(_extract_repeated_spans, threshold),
        f"doc_id bigint, spans {SPANS_TYPE}",
    )


def _sort_pairs(pairs: DataFrame) -> DataFrame:
    df = pairs.withColumn(
        "block", F.monotonically_increasing_id() % 2 ** (63 - _PAIR_BITS)
    )
    df = df.select("block", F.inline(F.arrays_zip(*pairs.columns)))
    sort_key = F.shiftleft("block", _PAIR_BITS) + F.col("pair")
    return df.withColumn("pair", sort_key).drop("block").sortWithinPartitions("pair")


def _build_initial_pairs(
    seed: int, offsets: list[int], batches: Iterable[pa.RecordBatch]
) -> Iterator[Columns]:
    """Build the first round's rank pairs, only at positions that later rounds need for the passages' windows."""
    for block in _rebatch_by_block(batches, "block", shift=0):
        data, bounds = flat_bytes(block["bytes"])
        is_needed = np.zeros(len(data), bool)
        is_needed[
            concat_ranges(bounds[:-1], np.diff(bounds) - seed - sum(offsets) + 1)
        ] = True
        for offset in offsets:
            is_needed[offset:] = is_needed[offset:] | is_needed[:-offset]
        positions = np.flatnonzero(is_needed)
        passage_idx = offsets_to_segment_ids(np.searchsorted(positions, bounds))
        suffixes = {
            "slot": positions + passage_idx * offsets[-1],
            "doc_id": block["doc_id"].to_numpy()[passage_idx],
            "position": positions
            + (block["start"].to_numpy() - bounds[:-1])[passage_idx],
        }
        prefixes = binary_array(
            sliding_window_view(data, seed)[positions].ravel(),
            seed * np.arange(len(positions) + 1),
        )
        prefixes = prefixes.dictionary_encode()
        ranks = (
            pc.rank(prefixes.dictionary)
            .to_numpy()
            .astype(np.int64)[prefixes.indices.to_numpy()]
        )
        yield from _pair_ranks(suffixes, ranks, offsets[0])


def _build_next_pairs(
    offset: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[Columns]:
    for suffixes, run_bounds in _runs_of_equal_pairs(batches):
        yield from _pair_ranks(suffixes, offsets_to_segment_ids(run_bounds) + 1, offset)


def _pair_ranks(suffixes: Records, ranks: np.ndarray, offset: int) -> Iterator[Columns]:
    """Pair each of a block's one-based ``ranks`` with the rank ``offset`` positions later.

    Prefixes unique to one document are discarded, along with the longer prefixes that contain them. Yields nothing
    if no suffixes remain.
    """
    if ranks.max() >> _PAIR_BITS // 2:
        raise ValueError("a block has too many different prefixes")
    slots = suffixes["slot"]
    doc_ids = suffixes["doc_id"]
    doc_id_by_rank = np.empty(len(ranks) + 1, np.int64)
    is_shared = np.zeros(len(ranks) + 1, bool)
    doc_id_by_rank[ranks] = doc_ids
    is_shared[ranks[doc_ids != doc_id_by_rank[ranks]]] = True
    rank_by_slot = np.zeros(slots.max() + offset + 1, np.int64)
    rank_by_slot[slots] = left_ranks = ranks * is_shared[ranks]
    right_ranks = rank_by_slot[slots + offset]
    active_idx = np.flatnonzero((left_ranks > 0) & (right_ranks > 0))
    if len(active_idx):
        columns = select(
            {**suffixes, "pair": left_ranks << _PAIR_BITS // 2 | right_ranks},
            active_idx,
        )
        yield {
            name: list_array(values, [0, len(active_idx)])
            for name, values in columns.items()
        }


def _extract_repeated_spans(
    threshold: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[Columns]:
    for suffixes, run_bounds in _runs_of_equal_pairs(batches):
        min_doc_ids = np.repeat(
            np.minimum.reduceat(suffixes["doc_id"], run_bounds[:-1]),
            np.diff(run_bounds),
        )
        duplicates = select(suffixes, np.flatnonzero(suffixes["doc_id"] > min_doc_ids))
        doc_ids = pa.array(duplicates["doc_id"]).dictionary_encode()
        starts = duplicates["position"]
        spans = merge_spans(
            doc_ids.indices.to_numpy(),
            starts,
            starts + threshold,
            len(doc_ids.dictionary),
        )
        yield {"doc_id": doc_ids.dictionary, "spans": spans}


def _runs_of_equal_pairs(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[Records, np.ndarray]]:
    for block in _rebatch_by_block(batches, "pair", _PAIR_BITS):
        suffixes = {name: block[name].to_numpy() for name in block.schema.names}
        yield suffixes, run_offsets(suffixes["pair"])


def _rebatch_by_block(
    batches: Iterable[pa.RecordBatch], key_col: str, shift: int
) -> Iterator[pa.RecordBatch]:
    """Regroup a stream of rows into one batch per run of equal ``key_col >> shift``."""

    def iter_block_slices() -> Iterator[tuple[int, pa.RecordBatch]]:
        for batch in batches:
            block_ids = batch[key_col].to_numpy() >> shift
            bounds = run_offsets(block_ids)
            yield from (
                (block_ids[start], batch.slice(start, end - start))
                for start, end in zip(bounds, bounds[1:])
            )

    for _, block_slices in groupby(iter_block_slices(), key=lambda item: item[0]):
        yield pa.concat_batches([batch_slice for _, batch_slice in block_slices])
