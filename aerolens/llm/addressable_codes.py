"""Directly addressable codes (Brisaboa, Ladra and Navarro, 2013): variable-length integer codes with random access.

A value is split into chunks, low bits first. Level 0 holds the first chunk of every value, level 1 the second
chunk of the values that need one, and so on. Each level except the last has a continuation bitmap. A value's rank
(the number of set bits before it) is its position on the next level, and a rank directory gives that rank from one
counter and at most 64 bytes of the bitmap.

The layout is little-endian::

    number of levels (8 bytes), then per level: chunk width in bits (8), number of chunks (8)
    per level: packed chunks; except on the last level: bitmap, rank at every 512th bit (4 bytes each)
"""

import struct
from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np

from aerolens.llm.arrays import lengths_to_offsets

_VALUE_BITS = 32
_BLOCK_BITS = 512
_COUNTER_BYTES = 4
_BITS_PER_FLAG = 1 + 8 * _COUNTER_BYTES / _BLOCK_BITS


class _Level(NamedTuple):
    width: int
    count: int
    chunks_at: int
    bitmap_at: int
    directory_at: int


def find_optimal_widths(values: np.ndarray) -> list[int]:
    """Return the per-level chunk widths that minimize the encoded size of ``values``."""
    max_bits = max(1, int(values.max(initial=0)).bit_length())
    best = {max_bits: (0.0, [])}
    for low in reversed(range(max_bits)):
        count = np.count_nonzero(values >= 1 << low) if low else len(values)
        best[low] = min(
            (
                count * (high - low + _BITS_PER_FLAG * (high < max_bits))
                + best[high][0],
                [high - low, *best[high][1]],
            )
            for high in range(low + 1, max_bits + 1)
        )
    return best[0][1]


def encode(values: np.ndarray, widths: Sequence[int] | None = None) -> bytes:
    """Encode fewer than 2**32 unsigned 32-bit ``values`` in chunks of ``widths`` bits (optimal widths by default)."""
    remaining = values.astype(np.uint32, copy=False)
    widths = widths or find_optimal_widths(remaining)
    if (
        min(widths) < 1
        or not int(remaining.max(initial=0)).bit_length() <= sum(widths) <= _VALUE_BITS
    ):
        raise ValueError(f"chunks of {list(widths)} bits do not fit the values")
    header, body = [len(widths)], []
    for level, width in enumerate(widths, 1):
        header += [width, len(remaining)]
        body.append(_pack(remaining & ((1 << width) - 1), width))
        if level < len(widths):
            has_next_chunk = remaining >= 1 << width
            bitmap = np.packbits(has_next_chunk, bitorder="little")
            rank_directory = lengths_to_offsets(np.bitwise_count(bitmap))[
                : -1 : _BLOCK_BITS // 8
            ]
            body += [bitmap.tobytes(), rank_directory.astype("<u4").tobytes()]
            remaining = remaining.compress(has_next_chunk) >> width
    return struct.pack(f"<{len(header)}Q", *header) + b"".join(body)


class AddressableCodeReader:
    """Random-access reader for encoded values via ``read(offset, size)``. A lookup reads only a few bytes per level."""

    def __init__(self, read: Callable[[int, int], bytes]):
        self._read = read
        n_levels = self._number(0, 8)
        self._levels = []
        offset = 8 + 16 * n_levels
        for width, count in struct.iter_unpack("<2Q", read(8, 16 * n_levels)):
            bitmap_offset = offset + _ceil_div(count * width, 8)
            directory_offset = bitmap_offset + _ceil_div(count, 8)
            self._levels.append(
                _Level(width, count, offset, bitmap_offset, directory_offset)
            )
            offset = directory_offset + _COUNTER_BYTES * _ceil_div(count, _BLOCK_BITS)

    def __len__(self) -> int:
        return self._levels[0].count

    def __getitem__(self, position: int) -> int:
        if not 0 <= position < len(self):
            raise IndexError(f"no value at position {position}")
        value = shift = 0
        for level in self._levels:
            byte, bit = divmod(position * level.width, 8)
            chunk = (
                self._number(level.chunks_at + byte, _ceil_div(bit + level.width, 8))
                >> bit
            )
            value |= (chunk & ((1 << level.width) - 1)) << shift
            shift += level.width
            if level is self._levels[-1]:
                break
            block, bit = divmod(position, _BLOCK_BITS)
            flags = self._number(
                level.bitmap_at + block * _BLOCK_BITS // 8, bit // 8 + 1
            )
            if not flags >> bit & 1:
                break
            block_rank = self._number(
                level.directory_at + _COUNTER_BYTES * block, _COUNTER_BYTES
            )
            position = block_rank + (flags & ((1 << bit) - 1)).bit_count()
        return value

    def to_array(self) -> np.ndarray:
        """Decode all values in order, for sequential access."""
        high_bits = None
        for level in reversed(self._levels):
            values = _unpack(
                self._read(level.chunks_at, level.bitmap_at - level.chunks_at),
                level.width,
                level.count,
            )
            if high_bits is not None:
                bitmap = np.frombuffer(
                    self._read(level.bitmap_at, level.directory_at - level.bitmap_at),
                    np.uint8,
                )
                values[
                    np.flatnonzero(np.unpackbits(bitmap, bitorder="little").view(bool))
                ] |= (high_bits << level.width)
            high_bits = values
        return high_bits

    def _number(self, offset: int, size: int) -> int:
        return int.from_bytes(self._read(offset, size), "little")


def _pack(chunks: np.ndarray, width: int) -> bytes:
    """Bit-pack ``chunks`` at ``width`` bits each.

    Eight chunks fill exactly ``width`` bytes, so every eighth chunk has the same shift and one vectorized
    operation writes them all.
    """
    rows = np.zeros((_ceil_div(len(chunks), 8), width + 8), np.uint8)
    for lane in range(8):
        byte, bit = divmod(lane * width, 8)
        shifted = chunks[lane::8].astype(np.uint64) << bit
        rows[: len(shifted), byte : byte + 8].view("<u8")[:, 0] |= shifted
    return rows[:, :width].tobytes()[: _ceil_div(len(chunks) * width, 8)]


def _unpack(packed: bytes, width: int, count: int) -> np.ndarray:
    padded = packed + bytes(width + 8)
    chunks = np.empty(count, np.uint32)
    for lane in range(min(8, count)):
        byte, bit = divmod(lane * width, 8)
        words = np.ndarray(len(chunks[lane::8]), "<u8", padded, byte, strides=(width,))
        chunks[lane::8] = (words >> bit) & ((1 << width) - 1)
    return chunks


def _ceil_div(dividend: int, divisor: int) -> int:
    return -(-dividend // divisor)
