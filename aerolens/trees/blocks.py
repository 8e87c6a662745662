"""The map side of tree training: pack rows into blocks and compute per-class value histograms.

Each level of each tree needs counts per node, column and value. Spark's hash aggregation would require one
update per row, column and tree. Pre-aggregating dictionary codes with NumPy leaves Spark only the per-task
partial counts to sum. A worker holds one small block and a bounded number of running counts at a time,
regardless of partition size.

This module is serialized to the executors by value, so it must not import anything from the library.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

BLOCK_SCHEMA = "block binary"
COUNT_SCHEMA = "segment int, column_name string, value double, category string, n bigint, n_delayed bigint"

_COUNTS_PER_BATCH = 2**16

# Flush counts to Spark early when the total histogram size or one column's cardinality exceeds these limits.
MAX_TALLY_BYTES = 32 * 2**20
MAX_TALLY_VALUES = 2**16


class Condition(NamedTuple):
    """One side of a split on a numeric feature or, if ``category`` is given, on that category's one-hot indicator."""

    column: str
    category: str | None
    threshold: float
    at_most: bool


# A conjunction of conditions that selects a subset of rows, such as those that reach a tree node.
Segment = tuple[Condition, ...]

_IS_DELAYED = Condition("label", None, 0, at_most=False)


class _DictEncodedColumn(NamedTuple):
    """A dictionary-encoded column: its distinct ``values`` and each row's index into them."""

    values: pa.Array
    codes: np.ndarray


class _ColumnHistogram:
    """Running counts for one column over the segment IDs in ``numbers``, with a *cell* per value, segment and class."""

    def __init__(self, name: str, numbers: Sequence[int], kind: pa.DataType):
        self.name = name
        self.numbers = np.array(numbers, np.int32)
        self.values = pa.array([], kind)
        self.counts = np.zeros(0, np.int64)

    @property
    def nbytes(self) -> int:
        return (
            self.counts.nbytes + self.values.get_total_buffer_size()
            if len(self.values)
            else 0
        )

    def add(
        self, column: _DictEncodedColumn, slots: np.ndarray, max_bytes: int
    ) -> Iterator[pa.RecordBatch]:
        """Add rows to the histogram, flushing all counts if it would exceed ``max_bytes`` or ``MAX_TALLY_VALUES``.

        A row's slot is twice the index of its segment in ``numbers``, plus one if it is delayed.
        """
        merged = pa.concat_arrays([self.values, column.values]).dictionary_encode(
            null_encoding="encode"
        )
        values = merged.dictionary
        stride = 2 * len(self.numbers)
        value_offsets = (
            merged.indices.to_numpy()[len(self.values) :].astype(np.int64) * stride
        )
        cells = value_offsets.take(column.codes) + slots
        n_cells = len(values) * stride
        if (
            len(values) > MAX_TALLY_VALUES
            or 8 * n_cells + values.get_total_buffer_size() > max_bytes
        ):
            yield from self.drain()
            yield from self._rows(values, *np.unique(cells, return_counts=True))
        else:
            counts = np.bincount(cells, minlength=n_cells)
            counts[: len(self.counts)] += self.counts
            self.values, self.counts = values, counts

    def drain(self) -> Iterator[pa.RecordBatch]:
        """Yield the accumulated counts and reset the histogram."""
        cells = np.flatnonzero(self.counts)
        yield from self._rows(self.values, cells, self.counts[cells])
        self.values, self.counts = pa.array([], self.values.type), np.zeros(0, np.int64)

    def _rows(
        self, values: pa.Array, cells: np.ndarray, counts: np.ndarray
    ) -> list[pa.RecordBatch]:
        """Convert ``counts`` to ``COUNT_SCHEMA`` record batches. ``cells`` must be in ascending order."""
        if not len(cells):
            return []
        group_starts = np.flatnonzero(np.diff(cells // 2, prepend=-1))
        codes, segment_indices = np.divmod(cells[group_starts] // 2, len(self.numbers))
        values, is_numeric = values.take(codes), pa.types.is_floating(values.type)
        columns = {
            "segment": self.numbers[segment_indices],
            "column_name": pa.repeat(self.name, len(values)),
            "value": values if is_numeric else pa.nulls(len(values), pa.float64()),
            "category": (
                pa.nulls(len(values), pa.string())
                if is_numeric
                else values.cast(pa.string())
            ),
            "n": np.add.reduceat(counts, group_starts),
            "n_delayed": np.add.reduceat(counts * (cells % 2), group_starts),
        }
        return pa.table(columns).to_batches(_COUNTS_PER_BATCH)


def pack(batches: Iterable[pa.RecordBatch], max_bytes: int) -> Iterator[pa.RecordBatch]:
    """Yield one dictionary-encoded block for every ``max_bytes`` of input."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= max_bytes:
            yield _serialize_block(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield _serialize_block(buffer)


def count(
    batches: Iterable[pa.RecordBatch],
    segments: Sequence[Segment],
    columns: Sequence[str],
    bin_edges: Mapping[Condition, Mapping[str, Sequence[float]]],
) -> Iterator[pa.RecordBatch]:
    """Yield partial counts of rows and delayed rows per segment, column and value. Bins are keyed by upper edge.

    Each segment uses the ``bin_edges`` of its first condition.
    """
    segments_by_subset = defaultdict(dict)
    histograms = {}
    used_bytes = 0
    for segment_id, segment in enumerate(segments):
        segments_by_subset[segment[0]][segment_id] = segment
    for serialized in (scalar for batch in batches for scalar in batch["block"]):
        block = _deserialize_block(serialized.as_buffer())
        for subset, subset_segments in segments_by_subset.items():
            row_indices, slots = _assign_slots(block, list(subset_segments.values()))
            for name in columns:
                column = _DictEncodedColumn(
                    block[name].values, block[name].codes.take(row_indices)
                )
                column = _bin_column(column, bin_edges.get(subset, {}).get(name))
                if (subset, name) not in histograms:
                    histograms[subset, name] = _ColumnHistogram(
                        name, list(subset_segments), column.values.type
                    )
                histogram = histograms[subset, name]
                used_bytes -= histogram.nbytes
                yield from histogram.add(column, slots, MAX_TALLY_BYTES - used_bytes)
                used_bytes += histogram.nbytes
    for histogram in histograms.values():
        yield from histogram.drain()


def _serialize_block(batches: Sequence[pa.RecordBatch]) -> pa.RecordBatch:
    table = pa.Table.from_batches(batches)
    columns = []
    for column in table.columns:
        encoded = column.combine_chunks().dictionary_encode(null_encoding="encode")
        index_type = pa.from_numpy_dtype(np.min_scalar_type(len(encoded.dictionary)))
        columns.append(
            pa.DictionaryArray.from_arrays(
                encoded.indices.cast(index_type), encoded.dictionary
            )
        )
    block = pa.record_batch(columns, table.column_names)
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, block.schema) as writer:
        writer.write_batch(block)
    return pa.record_batch({"block": [sink.getvalue().to_pybytes()]})


def _deserialize_block(serialized: pa.Buffer) -> dict[str, _DictEncodedColumn]:
    batch = pa.ipc.open_stream(serialized).read_next_batch()
    return {
        name: _DictEncodedColumn(batch[name].dictionary, batch[name].indices.to_numpy())
        for name in batch.column_names
    }


def _bin_column(
    column: _DictEncodedColumn, edges: Sequence[float] | None
) -> _DictEncodedColumn:
    if edges is None:
        return column
    return _DictEncodedColumn(
        pa.array(edges),
        np.searchsorted(edges, column.values.to_numpy()).take(column.codes),
    )


def _iter_segment_rows(
    block: Mapping[str, _DictEncodedColumn],
    row_indices: np.ndarray,
    segments: Mapping[int, Segment],
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each segment ID with its matching ``row_indices``. Shared condition prefixes are evaluated once."""
    branches = defaultdict(dict)
    for segment_id, segment in segments.items():
        if segment:
            branches[segment[0]][segment_id] = segment[1:]
        else:
            yield segment_id, row_indices
    for condition, suffixes in branches.items():
        yield from _iter_segment_rows(
            block,
            row_indices.compress(_evaluate_condition(block, row_indices, condition)),
            suffixes,
        )


def _evaluate_condition(
    block: Mapping[str, _DictEncodedColumn],
    row_indices: np.ndarray,
    condition: Condition,
) -> np.ndarray:
    values, codes = block[condition.column]
    if condition.category is None:
        feature = values.to_numpy()
    else:
        feature = np.arange(len(values)) == values.index(condition.category).as_py()
    value_mask = (feature <= condition.threshold) == condition.at_most
    return value_mask.take(codes.take(row_indices))


def _assign_slots(
    block: Mapping[str, _DictEncodedColumn], segments: Sequence[Segment]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated row indices of all segments and their slots; see :meth:`_ColumnHistogram.add`."""
    segment_indices, segment_rows = zip(
        *_iter_segment_rows(
            block, np.arange(len(block["label"].codes)), dict(enumerate(segments))
        )
    )
    row_indices = np.concatenate(segment_rows)
    return row_indices, 2 * np.repeat(
        segment_indices, list(map(len, segment_rows))
    ) + _evaluate_condition(block, row_indices, _IS_DELAYED)
