"""Shuffle large numbers of small NumPy records by packing thousands into each Spark row.

With one row per record, a record of a few bytes would take several times its size and a microsecond per step.
"""

from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolens.llm.arrays import to_python_list, run_offsets
from aerolens.llm.workers import Columns, map_batches, map_groups

Records = dict[str, np.ndarray]

PACKED_SCHEMA = "route bigint, count int, payload binary"

# Maximum fan-out per shuffle. Higher bucket counts use multiple stages so that each row still holds many records.
MAX_FANOUT = 512


@dataclass(frozen=True)
class RecordExchange:
    """Hash-partitions records into ``buckets`` groups. ``fields`` maps each field name to its NumPy dtype."""

    fields: Mapping[str, str]
    buckets: int

    def pack(self, records: Records, hashes: np.ndarray) -> Columns:
        """Pack records into ``PACKED_SCHEMA`` rows, routing each record to its hash bucket."""
        return self._pack(
            {**records, "bucket": hashes % self.buckets}, self._widths()[0]
        )

    def map_buckets(
        self, packed: DataFrame, func: Callable[[Records], Columns], schema: str
    ) -> DataFrame:
        """Call ``func`` once per bucket with all of that bucket's records."""
        for width in self._widths()[1:]:
            # Salt the partition key so that a route still covering many buckets is spread across tasks.
            repartitioned = packed.repartition(
                "route",
                F.pmod(F.xxhash64("payload"), F.lit(width * MAX_FANOUT // 4 + 1)),
            )
            packed = map_batches(
                repartitioned.sortWithinPartitions("route"),
                self._forward(width),
                PACKED_SCHEMA,
            )
        return map_groups(
            packed, ["route"], lambda batch: func(self._unpack(batch)), schema
        )

    def _widths(self) -> list[int]:
        """Return the number of buckets per route at each shuffle stage."""
        widths = [1]
        while widths[0] * MAX_FANOUT < self.buckets:
            widths.insert(0, widths[0] * MAX_FANOUT)
        return widths

    def _forward(self, width: int) -> Callable[[pa.RecordBatch], Columns]:
        return lambda batch: self._pack(self._unpack(batch), width)

    def _types(self) -> dict[str, np.dtype]:
        return {
            name: np.dtype(dtype)
            for name, dtype in {**self.fields, "bucket": "u4"}.items()
        }

    def _pack(self, records: Records, width: int) -> Columns:
        keys = np.sort(
            (records["bucket"] // width).astype(np.int64) << 32
            | np.arange(len(records["bucket"]))
        )
        routes, order = keys >> 32, keys & 0xFFFFFFFF
        columns = [
            records[name].astype(dtype, copy=False).take(order)
            for name, dtype in self._types().items()
        ]
        offsets = run_offsets(routes)
        codec = pa.Codec("zstd")
        payloads = [
            codec.compress(
                b"".join([column[start:end] for column in columns]), asbytes=True
            )
            for start, end in zip(offsets, offsets[1:])
        ]
        return {
            "route": routes[offsets[:-1]],
            "count": np.diff(offsets),
            "payload": payloads,
        }

    def _unpack(self, batch: pa.RecordBatch) -> Records:
        dtypes, codec = self._types(), pa.Codec("zstd")
        record_size = sum(dtype.itemsize for dtype in dtypes.values())
        chunks = [
            _unpack_columns(
                codec.decompress(payload, count * record_size), count, dtypes.values()
            )
            for payload, count in zip(
                to_python_list(batch["payload"]), batch["count"].to_pylist()
            )
        ]
        return dict(zip(dtypes, map(np.concatenate, zip(*chunks))))


def select(records: Records, indices: np.ndarray) -> Records:
    """Return the records at the given ``indices``."""
    return {name: column.take(indices) for name, column in records.items()}


def _unpack_columns(
    data: pa.Buffer, count: int, dtypes: Iterable[np.dtype]
) -> Iterator[np.ndarray]:
    offset = 0
    for dtype in dtypes:
        yield np.frombuffer(data, dtype, count, offset)
        offset += count * dtype.itemsize
